"""Named parsing queries over a data folder: typed rows from raw feed and log lines,
and the quarantine of every rejected line.

Each query writes what it rejects to a quarantine table below its output folder
(by default a folder of its own below the shared one); ``staging.quarantine``
reads the one of a parsing query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import default_output_dir, use_utc
from eventlens.sources import parsers, tables
from eventlens.sources.sinks import read_run, write_version
from eventlens.sources.staging import stage_access_log, stage_feed


def _feed(spark: SparkSession, data_dir: str, feed: str, output_dir: str | None) -> DataFrame:
    use_utc(spark)
    return stage_feed(spark, data_dir, feed, output_dir or default_output_dir(spark, "parse", data_dir))


def parse_behavior_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed user actions from the behaviour feed (user_id, item_id, category_id, behavior, ts)."""
    return _feed(spark, data_dir, "behavior", output_dir)


def parse_ad_click_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed ad clicks from the ad-click feed (user_id, ad_id, province, city, ts)."""
    return _feed(spark, data_dir, "ad_click", output_dir)


def parse_login_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed login attempts from the login feed (user_id, ip, event_type, ts)."""
    return _feed(spark, data_dir, "login", output_dir)


def parse_order_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed order events from the order feed (order_id, event_type, tx_id, ts)."""
    return _feed(spark, data_dir, "order", output_dir)


def parse_receipt_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed receipts from the receipt feed (tx_id, pay_channel, ts)."""
    return _feed(spark, data_dir, "receipt", output_dir)


def parse_access_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed requests from web-server log lines (ip, user_id, ts, method, url)."""
    use_utc(spark)
    return stage_access_log(spark, data_dir, output_dir or default_output_dir(spark, "parse", data_dir))


def ingest_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every rejected line of the access log and the five CSV feeds: source, line, reason."""
    use_utc(spark)
    access = parsers.access_rejects(tables.access_lines(spark, data_dir))
    feeds = parsers.feed_rejects(tables.feed_lines(spark, data_dir))
    rejected = access.unionByName(feeds)
    out = output_dir or default_output_dir(spark, "ingest_quarantine", data_dir)
    return read_run(spark, write_version(rejected, f"{out}/quarantine"), rejected)
