"""Whole batch jobs over the event tables: each writes its result as a new run of a table.

The newest run is what readers see, so a rerun replaces the earlier results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import accounts, arrival, marketing, traffic
from eventlens.session import default_output_dir, use_utc
from eventlens.sources import tables
from eventlens.sources.sinks import write_version
from eventlens.sources.staging import stage_access_log


def _saved(spark: SparkSession, rows: DataFrame, job: str, input_dir: str, output_dir: str | None, name: str) -> DataFrame:
    out = output_dir or default_output_dir(spark, job, input_dir)
    return spark.read.parquet(write_version(rows, os.path.join(out, name)))


def account_takeover_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, within="2 seconds",
                         min_failures: int = 2) -> DataFrame:
    """Login attempts -> logins that succeed right after quickly guessed passwords, for the security team."""
    logins = tables.login_events(use_utc(spark), input_dir)
    return _saved(spark, accounts.takeovers(logins, within, min_failures), "account_takeover_job", input_dir, output_dir, "alerts")


def linked_accounts_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Login attempts -> groups of accounts that share client addresses, for the fraud team."""
    logins = tables.login_events(use_utc(spark), input_dir)
    return _saved(spark, accounts.linked_accounts(logins), "linked_accounts_job", input_dir, output_dir, "groups")


def install_attribution_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Marketing events -> installs per day, credited to the channel of the user's latest click before.

    The credited click of every single install is kept in the table ``installs``.
    """
    events = tables.marketing_events(use_utc(spark), input_dir)
    installs = _saved(spark, marketing.credited_installs(events), "install_attribution_job", input_dir, output_dir, "installs")
    return _saved(spark, marketing.attribution(installs), "install_attribution_job", input_dir, output_dir, "attribution")


def item_page_audit_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Access log and behaviour log -> item pages requested against page views, per item and day, to find lost tracking."""
    out = output_dir or default_output_dir(use_utc(spark), "item_page_audit_job", input_dir)
    requests = stage_access_log(use_utc(spark), input_dir, out)
    audit = traffic.item_page_audit(requests, tables.behavior_events(spark, input_dir))
    return _saved(spark, audit, "item_page_audit_job", input_dir, out, "audit")


def next_item_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, n: int = 5, within="30 minutes") -> DataFrame:
    """Behaviour log -> the ``n`` items that an item's viewers most often turn to next, for product pages."""
    views = traffic.only_behavior(tables.behavior_events(use_utc(spark), input_dir), "pv")
    return _saved(spark, traffic.next_items(views, n, within), "next_item_job", input_dir, output_dir, "recommendations")


def traffic_restatement_job(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Behaviour log in order of arrival -> every figure published per traffic hour, first and corrected.

    ``figures`` keeps them all; ``latest`` has each hour's newest. Both are
    computed from everything that has arrived, so a run that was stopped is
    simply run again, and nothing is lost or counted twice.
    """
    arrived = tables.read_table(use_utc(spark), input_dir, "behavior_arrivals")
    figures = _saved(spark, arrival.restated_traffic(arrived), "traffic_restatement_job", input_dir, output_dir, "figures")
    newest = figures.groupBy("hour").agg(F.max_by(F.struct("page_views", "visitors"), "loaded_hour").alias("last")).select("hour", "last.*")
    _saved(spark, newest, "traffic_restatement_job", input_dir, output_dir, "latest")
    return figures
