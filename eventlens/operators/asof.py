"""The latest of something at every row's time, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_ms


def with_latest(rows: DataFrame, key: str, value: str, t: str = "t", block="1 hour") -> DataFrame:
    """The rows with ``latest``: the largest ``value`` among the key's rows at or before their time; NULLs are passed over.

    With a struct that starts with a time as ``value``, this joins each row to the
    latest event before it. ``t`` is in microseconds. Time is cut into blocks, and
    what a block takes over from those before it follows from one row per
    block, so a busy key is spread over its blocks.
    """
    placed = rows.withColumn("_block", F.floor(F.col(t) / (duration_ms(block) * 1000)))
    so_far = F.max(value).over(Window.partitionBy(key, "_block").orderBy(t))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(key, "_block").agg(F.max(value).alias("_most")).select(
        F.col(key).alias("_of"), F.col("_block").alias("_in"), F.max("_most").over(earlier).alias("_carried"))
    found = placed.withColumn("_own", so_far).join(carried, F.col(key).eqNullSafe(F.col("_of")) & F.col("_block").eqNullSafe(F.col("_in")))
    return found.select(*rows.columns, F.greatest("_own", "_carried").alias("latest"))
