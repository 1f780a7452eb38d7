"""Named app-marketing and ad-click queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import marketing as M
from eventlens.session import use_utc
from eventlens.sources import tables


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-uninstall marketing events per channel and behaviour, 1 hour windows sliding by 10 s."""
    use_utc(spark)
    return M.marketing_by_channel(tables.marketing_events(spark, data_dir), "1 hour", "10 seconds")


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-uninstall marketing events over all channels, 1 hour windows sliding by 10 s."""
    use_utc(spark)
    return M.marketing_total(tables.marketing_events(spark, data_dir), "1 hour", "10 seconds")


def marketing_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of non-uninstall events per 1 hour window sliding by 10 s."""
    use_utc(spark)
    return M.marketing_channel_share(tables.marketing_events(spark, data_dir), "1 hour", "10 seconds")


def capped_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks passing the 100-per-user-ad-and-UTC-day fraud cap."""
    use_utc(spark)
    return M.cap_clicks(tables.ad_clicks(spark, data_dir), max_clicks=100)


def blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning per user, ad and UTC day with more than 100 clicks, at click 101."""
    use_utc(spark)
    return M.blacklist_warnings(tables.ad_clicks(spark, data_dir), max_clicks=100)


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped clicks per province in 1 hour windows sliding by 5 s."""
    use_utc(spark)
    passed = M.cap_clicks(tables.ad_clicks(spark, data_dir), max_clicks=100)
    return M.clicks_by_province(passed, "1 hour", "5 seconds")


def province_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, passed and dropped clicks and warned pairs per UTC day and province."""
    use_utc(spark)
    return M.province_clicks_daily(tables.ad_clicks(spark, data_dir), max_clicks=100)


def channel_install_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and channel, installs that are uninstalled again within 24 hours."""
    use_utc(spark)
    return M.install_retention(tables.marketing_events(spark, data_dir), "24 hours")
