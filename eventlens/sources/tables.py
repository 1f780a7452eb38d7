"""Readers for the event tables.

Each loader reads one Parquet table with only the columns the event record
needs (so the scan prunes the rest) and converts integer epoch-second times
into timestamps. Filters applied later by the operators push down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import seconds_to_ts


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _with_ts(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[seconds_to_ts("ts").alias("ts") if c == "ts" else F.col(c) for c in cols])


def behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """User actions: user_id, item_id, category_id, behavior, ts (timestamp)."""
    cols = ["user_id", "item_id", "category_id", "behavior", "ts"]
    return _with_ts(read_table(spark, data_dir, "behavior_events"), cols)


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web-server log lines: one ``line`` column."""
    return read_table(spark, data_dir, "access_log").select("line")


def marketing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-marketing actions; ts is already a millisecond timestamp."""
    return read_table(spark, data_dir, "marketing_events").select(
        "user_id", "behavior", "channel", F.col("ts").cast("timestamp").alias("ts")
    )


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks: user_id, ad_id, province, city, ts (timestamp)."""
    return _with_ts(read_table(spark, data_dir, "ad_clicks"), ["user_id", "ad_id", "province", "city", "ts"])


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login attempts: user_id, ip, event_type, ts (timestamp)."""
    return _with_ts(read_table(spark, data_dir, "login_events"), ["user_id", "ip", "event_type", "ts"])


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order creations and payments: order_id, event_type, tx_id, ts (timestamp)."""
    return _with_ts(read_table(spark, data_dir, "order_events"), ["order_id", "event_type", "tx_id", "ts"])


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-provider receipts: tx_id, pay_channel, ts (timestamp)."""
    return _with_ts(read_table(spark, data_dir, "receipts"), ["tx_id", "pay_channel", "ts"])


def feed_lines(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """Raw CSV feed lines (feed, line); optionally only one feed."""
    df = read_table(spark, data_dir, "feed_lines").select("feed", "line")
    return df if feed is None else df.filter(F.col("feed") == feed)


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Scan plain-text log files as a ``line`` column, in batch or as a file stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumnRenamed("value", "line")
