"""Sinks: versioned result tables, routed outputs and message publishing.

A batch result table is a folder holding one sub-folder per run,
``run-<epoch ms>-<id>``; the newest run is the table's current content. A
rerun therefore replaces what readers see, without adding duplicates and
without deleting anything: earlier runs stay until an operator removes them.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _run_folder() -> str:
    return f"run-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_dir: str, format: str = "parquet", partition_by=None) -> str:
    """Write ``df`` as a new run of the table at ``table_dir``; returns the run's path."""
    path = os.path.join(table_dir, _run_folder())
    writer = df.write.mode("errorifexists").format(format)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)
    return path


def write_results(df: DataFrame, table_dir: str | None = None, format: str = "parquet", label: str | None = None,
                  preview_rows: int = 20) -> str | None:
    """Emit a batch result: as a new run of a table, or labelled on the console.

    ``format="console"`` prints ``label`` and a preview of at most
    ``preview_rows`` rows (never the whole result); other formats write a new
    run under ``table_dir`` and return its path.
    """
    if format == "console":
        if label:
            print(label)
        df.show(preview_rows, truncate=False)
        return None
    return write_version(df, table_dir, format=format)


def _fs_list(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def complete_versions(spark: SparkSession, table_dir: str) -> Iterator[str]:
    """Paths of a table's complete runs, newest first."""
    for name in sorted((n for n in _fs_list(spark, table_dir) if n.startswith("run-")), reverse=True):
        path = os.path.join(table_dir, name)
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
        if marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
            yield path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete run of a table, or None."""
    return next(complete_versions(spark, table_dir), None)


def read_table_dir(spark: SparkSession, table_dir: str, format: str = "parquet") -> DataFrame:
    """The current content of a versioned table."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete run under {table_dir}")
    return spark.read.format(format).load(path)


def route(spark: SparkSession, df: DataFrame, by: str, table_dir: str) -> DataFrame:
    """Send each row to the output named by its ``by`` value, computing ``df`` once.

    One partitioned write produces one folder per value (``<by>=<value>``)
    inside a new run of ``table_dir``, so the rows are computed in a single
    job. Returns the union of the outputs in the original column order.
    """
    path = write_version(df, table_dir, partition_by=by)
    return read_run(spark, path, df)


def read_run(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """A run read back with the columns of what was written; a run without rows has them too."""
    return spark.read.option("basePath", path).schema(written.schema).parquet(path).select(written.columns)


def routed_output(spark: SparkSession, run_path: str, by: str, value: str) -> DataFrame:
    """Read one routed output of a run back."""
    return spark.read.parquet(os.path.join(run_path, f"{by}={value}"))


def publish_lines(df: DataFrame, value_col="line", format: str = "kafka", table_dir: str | None = None,
                  **options) -> str | None:
    """Publish one keyless message per row whose value is ``value_col`` unchanged.

    ``value_col`` is a column name or a Column, for example
    ``F.to_csv(F.struct(...))`` to publish typed rows as CSV lines.

    ``format="kafka"`` needs the Kafka connector plus ``topic`` and
    ``kafka.bootstrap.servers`` options. ``format="text"`` writes the messages
    as lines of text files in a new run of ``table_dir``, for places with no
    broker, and fails on a message with a line break; other file formats keep
    every message. The run's path is returned.
    """
    value = F.col(value_col) if isinstance(value_col, str) else value_col
    out = df.select(value.cast("string").alias("value"))
    if format == "kafka":
        out.write.format("kafka").options(**options).save()
        return None
    if format == "text":
        broken = F.raise_error(F.lit("a message with a line break does not fit a text file; use another format"))
        out = out.select(F.when(F.contains("value", F.lit("\n")), broken).otherwise(F.col("value")).alias("value"))
    path = os.path.join(table_dir, _run_folder())
    out.write.mode("errorifexists").options(**options).format(format).save(path)
    return path
