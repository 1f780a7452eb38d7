"""Staged input: raw lines parsed once into typed rows and a quarantine.

``parsed/<name>`` below an output folder has a ``status=valid`` partition with
the typed columns and a ``status=rejected`` partition, the quarantine, with each
rejected line, its source and the reason. One write makes both, so the raw lines
are read once, and what follows starts from the typed rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources import parsers, tables
from eventlens.sources.sinks import latest_version, write_version


def _stage(spark: SparkSession, annotated: DataFrame, columns: list[str], name: str, output_dir: str) -> DataFrame:
    rejected = F.col("reason").isNotNull()
    staged = annotated.select(
        *columns,
        F.when(rejected, F.col("line")).alias("line"),
        "reason",
        F.lit(name).alias("source"),
        F.when(rejected, "rejected").otherwise("valid").alias("status"),
    )
    run = write_version(staged, os.path.join(output_dir, "parsed", name), partition_by="status")
    parsed = spark.read.schema(staged.schema).option("basePath", run).parquet(run)
    return parsed.filter(F.col("status") == "valid").select(*columns)


def stage_feed(spark: SparkSession, input_dir: str, feed: str, output_dir: str) -> DataFrame:
    """Parse one CSV feed into its staged table and return the valid typed rows."""
    annotated = parsers.annotate_feed(tables.feed_lines(spark, input_dir, feed), feed)
    return _stage(spark, annotated, parsers.feed_columns(feed), feed, output_dir)


def stage_access_log(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Parse the access log into its staged table and return the valid typed rows."""
    annotated = parsers.annotate_access_log(tables.access_lines(spark, input_dir))
    return _stage(spark, annotated, parsers.ACCESS_COLUMNS, "access", output_dir)


def quarantine(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """The rejected lines of the latest run for one input: source, line, reason."""
    run = latest_version(spark, os.path.join(output_dir, "parsed", name))
    if run is None:
        raise FileNotFoundError(f"no parsed {name} table under {output_dir}")
    schema = "source string, line string, reason string, status string"
    return (spark.read.schema(schema).option("basePath", run).parquet(run).filter(F.col("status") == "rejected")
            .select("source", "line", "reason"))
