"""Named queries over tables that keep their order of arrival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import seconds_to_ts
from eventlens.operators.arrival import late_rows
from eventlens.session import use_utc
from eventlens.sources import parsers
from eventlens.sources.tables import read_table

#: What the streaming jobs allow for each table: the watermark's delay, and lateness beyond it.
ALLOWED = {
    "behavior_arrivals": ("1 millisecond", 0), "access_arrivals": ("1 second", "60 seconds"), "marketing_arrivals": ("1 millisecond", 0),
    "ad_click_arrivals": ("1 millisecond", 0), "login_arrivals": ("5 seconds", 0), "order_arrivals": ("1 millisecond", 0),
    "receipt_arrivals": ("1 millisecond", 0),
}


def arrivals(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """(ingest_seq, ts) of a table's rows; rejected log lines are left out."""
    rows = read_table(spark, data_dir, name)
    if name == "access_arrivals":
        return parsers.valid_rows(parsers.annotate_access_log(rows, keep=("ingest_seq",)), ["ingest_seq", "ts"])
    return rows.select("ingest_seq", "ts" if name == "marketing_arrivals" else seconds_to_ts("ts").alias("ts"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each table and UTC hour came later than the streaming jobs wait."""
    use_utc(spark)
    reports = [late_rows(arrivals(spark, data_dir, name), *allowed).withColumn("source", F.lit(name)) for name, allowed in ALLOWED.items()]
    return reduce(DataFrame.unionByName, reports).select("source", "hour", "events", "late", "droppable", "max_lag_ms")
