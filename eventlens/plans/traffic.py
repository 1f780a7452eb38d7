"""Named traffic queries over a data folder: page views, visitors, hot items and URLs.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import sessions
from eventlens.operators import traffic as T
from eventlens.session import use_utc
from eventlens.sources import tables
from eventlens.sources import parsers


def _page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.only_behavior(tables.behavior_events(spark, data_dir), "pv")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return parsers.parse_access_log(tables.access_lines(spark, data_dir))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items by page views in every 1 hour window sliding by 5 s."""
    return T.hot_items(_page_views(spark, data_dir), 3, "1 hour", "5 seconds")


def hot_items_5min_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items by page views in every 1 hour window sliding by 5 minutes."""
    return T.hot_items(_page_views(spark, data_dir), 3, "1 hour", "5 minutes")


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views of every item in every 1 hour window sliding by 5 minutes."""
    return T.item_view_counts(_page_views(spark, data_dir), "1 hour", "5 minutes")


def hot_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items by page views per UTC day."""
    return T.hot_items_daily(_page_views(spark, data_dir), 3)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable ranking block per window end of ``hot_items``."""
    return T.hot_items_report(hot_items(spark, data_dir))


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 URLs by requests in every 10 minute window sliding by 5 s."""
    return T.hot_urls(_requests(spark, data_dir), 5, "10 minutes", "5 seconds")


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable ranking block per window end of ``hot_urls``."""
    return T.hot_urls_report(hot_urls(spark, data_dir))


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC hour."""
    return T.page_views(_page_views(spark, data_dir))


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC hour."""
    return T.unique_visitors(_page_views(spark, data_dir))


def hashed_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct one-hash bitmap positions (2^29 bits, seed 61) of page viewers per UTC hour."""
    return T.hashed_visitors(_page_views(spark, data_dir))


def running_hashed_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """So-far hashed visitor count of the hour after every page view."""
    return T.running_hashed_visitors(_page_views(spark, data_dir))


def approx_unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct page viewers per UTC hour (1% standard error)."""
    return T.approx_visitors(_page_views(spark, data_dir))


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, exact and hashed visitors and the hashing undercount per UTC hour."""
    return T.traffic_summary(_page_views(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, cut after 30 minutes without an event."""
    use_utc(spark)
    return sessions.visitor_sessions(tables.behavior_events(spark, data_dir), "30 minutes")


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item category, viewers who go on to the cart and to buying."""
    use_utc(spark)
    return T.category_conversion(tables.behavior_events(spark, data_dir))
