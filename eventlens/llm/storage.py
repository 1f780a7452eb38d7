"""Intermediate results and small files in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import saved, shared_dir


def new_folder(spark: SparkSession, what: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{what}-{uuid.uuid4().hex}"


def ship(spark: SparkSession, what: str, content: bytes) -> str:
    """Put a small file where every executor finds it; returns its name for ``SparkFiles.get``.

    It is written to the shared folder, so executors that start later get it too.
    """
    jvm, name = spark.sparkContext._jvm, f"{what}-{uuid.uuid4().hex}"
    path = jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(content)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows, saved, with ``rank`` from 1 in the given order; no task sorts or counts more than its share.

    Rows are dealt out by ranges of the order, numbered inside their partition,
    and moved up by the sizes of the partitions before theirs.
    """
    sorted_rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = sorted_rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))  # one row per partition
    found = sorted_rows.join(F.broadcast(starts), part == F.col("part"))
    return found.select(*rows.columns, (F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1).alias("rank"))
