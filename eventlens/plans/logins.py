"""Named login-failure queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import sequences as S
from eventlens.session import use_utc
from eventlens.sources import tables


def consecutive_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warning whenever a user's failure follows their previous attempt, also failed, within 2 s."""
    use_utc(spark)
    return S.consecutive_failures(tables.login_events(spark, data_dir), "2 seconds")


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both attempts of each adjacent failure pair of one user within 2 s."""
    use_utc(spark)
    return S.failure_pairs(tables.login_events(spark, data_dir), "2 seconds")


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of at least 2 failures within 2 s of the burst's first failure, uninterrupted."""
    use_utc(spark)
    return S.failure_bursts(tables.login_events(spark, data_dir), "2 seconds", 2)
