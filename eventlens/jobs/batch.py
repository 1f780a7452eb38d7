"""Whole batch jobs: raw lines in, quarantine plus result tables out.

Every job takes the input location (a folder holding the raw ``feed_lines``
or ``access_log`` table), an output location and its parameters. The raw lines
are read once: one write stores the typed valid rows and, as the quarantine,
the rejected lines with their text and a reason (``parsed/<feed>``), so
malformed lines never fail a job. Results are written as a new run of each
output table (see ``eventlens.sources.sinks``), so a rerun supersedes the
previous outputs. Derived outputs such as reports are computed from the
written result table. Each job returns its main result, read back.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import marketing as M
from eventlens.operators import payments as P
from eventlens.operators import sequences as S
from eventlens.operators import traffic as T
from eventlens.operators.windows import duration_ms
from eventlens.session import default_output_dir, use_utc
from eventlens.sources import tables
from eventlens.sources.sinks import publish_lines, read_run, route, write_version
from eventlens.sources.staging import stage_access_log, stage_feed


def _out(spark: SparkSession, job: str, input_dir: str, output_dir: str | None) -> str:
    use_utc(spark)
    return output_dir or default_output_dir(spark, job, input_dir)


def _save(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    return spark.read.parquet(write_version(df, os.path.join(out, name)))


def hot_items_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, n: int = 3,
                  size="1 hour", slide="5 seconds") -> DataFrame:
    """Behaviour lines -> top ``n`` viewed items per sliding window, with text reports."""
    out = _out(spark, "hot_items_job", input_dir, output_dir)
    pv = T.only_behavior(stage_feed(spark, input_dir, "behavior", out), "pv")
    ranked = _save(spark, T.hot_items(pv, n, size, slide), out, "rankings")
    _save(spark, T.hot_items_report(ranked), out, "reports")
    return ranked


def hot_urls_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, n: int = 5,
                 size="10 minutes", slide="5 seconds") -> DataFrame:
    """Access-log lines -> top ``n`` requested URLs per sliding window, with text reports."""
    out = _out(spark, "hot_urls_job", input_dir, output_dir)
    requests = stage_access_log(spark, input_dir, out)
    ranked = _save(spark, T.hot_urls(requests, n, size, slide), out, "rankings")
    _save(spark, T.hot_urls_report(ranked), out, "reports")
    return ranked


def page_view_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, size="1 hour") -> DataFrame:
    """Behaviour lines -> page views per tumbling UTC hour."""
    out = _out(spark, "page_view_job", input_dir, output_dir)
    pv = T.only_behavior(stage_feed(spark, input_dir, "behavior", out), "pv")
    return _save(spark, T.page_views(pv, size), out, "page_views")


def unique_visitor_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                       size="1 hour") -> DataFrame:
    """Behaviour lines -> exact distinct page-viewing users per tumbling UTC hour."""
    out = _out(spark, "unique_visitor_job", input_dir, output_dir)
    pv = T.only_behavior(stage_feed(spark, input_dir, "behavior", out), "pv")
    return _save(spark, T.unique_visitors(pv, size), out, "unique_visitors")


def hashed_visitor_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, size="1 hour",
                       bits: int = 2**29, seed: int = 61) -> DataFrame:
    """Behaviour lines -> distinct one-hash bitmap positions of page viewers per UTC hour.

    The bitmap is the set of distinct positions per hour inside this run's
    aggregation, so no state survives the run or leaks into a rerun.
    """
    out = _out(spark, "hashed_visitor_job", input_dir, output_dir)
    pv = T.only_behavior(stage_feed(spark, input_dir, "behavior", out), "pv")
    return _save(spark, T.hashed_visitors(pv, size, bits, seed), out, "hashed_visitors")


def ad_geo_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, max_clicks: int = 100,
               size="1 hour", slide="5 seconds") -> DataFrame:
    """Ad-click lines -> fraud cap, blacklist warnings (side table), passed clicks per province."""
    out = _out(spark, "ad_geo_job", input_dir, output_dir)
    clicks = stage_feed(spark, input_dir, "ad_click", out)
    _save(spark, M.blacklist_warnings(clicks, max_clicks=max_clicks), out, "blacklist")
    passed = M.cap_clicks(clicks, max_clicks=max_clicks)
    return _save(spark, M.clicks_by_province(passed, size, slide), out, "province_clicks")


def login_fail_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                   within="2 seconds") -> DataFrame:
    """Login lines -> a warning per adjacent failure pair of a user within ``within``."""
    out = _out(spark, "login_fail_job", input_dir, output_dir)
    logins = stage_feed(spark, input_dir, "login", out)
    return _save(spark, S.consecutive_failures(logins, within, message="login fail in 2 seconds."), out, "alerts")


def login_fail_pattern_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                           within="2 seconds") -> DataFrame:
    """Login lines -> a match per failure immediately followed by another within ``within``."""
    out = _out(spark, "login_fail_pattern_job", input_dir, output_dir)
    logins = stage_feed(spark, input_dir, "login", out)
    return _save(spark, S.consecutive_failures(logins, within, message="login fail"), out, "alerts")


def order_timeout_pattern_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                              within="15 minutes") -> DataFrame:
    """Order lines -> each create paired with the next pay within ``within``; timeouts to a side output."""
    out = _out(spark, "order_timeout_pattern_job", input_dir, output_dir)
    orders = stage_feed(spark, input_dir, "order", out)
    pairs = S.followed_by(orders, "order_id", "create", "pay", within).select(
        "order_id", F.col("first_time").alias("create_time"), F.col("second_time").alias("pay_time"),
        F.when(F.col("matched"), "payed successfully").otherwise("timeout").alias("result"))
    results = pairs.withColumn("output", F.when(F.col("result") == "timeout", "timeouts").otherwise("paid"))
    run = write_version(results, os.path.join(out, "results"), partition_by="output")
    return read_run(spark, run, results).select("order_id", "create_time", "pay_time", "result")


def order_status_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                     timeout="15 minutes") -> DataFrame:
    """Order lines -> one final status per order; paid to the main output, others to side outputs."""
    out = _out(spark, "order_status_job", input_dir, output_dir)
    orders = stage_feed(spark, input_dir, "order", out)
    status = P.payment_status(orders, timeout)
    run = write_version(status, os.path.join(out, "status"), partition_by="status")
    return read_run(spark, run, status).select("order_id", "status", "create_time", "pay_time")


def tx_match_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                 tolerance="5 seconds") -> DataFrame:
    """Order and receipt lines -> matched pairs, unmatched pays and unmatched receipts (three outputs)."""
    out = _out(spark, "tx_match_job", input_dir, output_dir)
    pays = P.pays_of(stage_feed(spark, input_dir, "order", out))
    recs = P.receipt_rows(stage_feed(spark, input_dir, "receipt", out))
    result = P.reconcile(pays, recs, tolerance)
    run = write_version(result, os.path.join(out, "reconciliation"), partition_by="status")
    return read_run(spark, run, result).select(*P.RECONCILE_COLUMNS)


def tx_match_join_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                      lower="-5 seconds", upper="5 seconds") -> DataFrame:
    """Order and receipt lines -> every pay-receipt pair of one tx id within the bounds."""
    out = _out(spark, "tx_match_join_job", input_dir, output_dir)
    pays = P.pays_of(stage_feed(spark, input_dir, "order", out))
    recs = P.receipt_rows(stage_feed(spark, input_dir, "receipt", out))
    return _save(spark, P.interval_join(pays, recs, lower, upper), out, "pairs")


def alert_feed_job(spark: SparkSession, input_dir: str, output_dir: str | None = None, max_clicks: int = 100, within="2 seconds",
                   timeout="15 minutes", tolerance="5 seconds") -> DataFrame:
    """All feed lines -> one feed of alerts for the people on call: kind, subject, alert_time.

    Kinds: blacklist, login_fail (subject: the user), timeout, paid_late,
    pay_without_create (the order), unmatched_pay, unmatched_receipt (the
    transaction id). Each kind is an output of its own, ``alerts/<run>/kind=<kind>``.
    One write makes them all, so readers never see new alerts of one kind
    beside old ones of another, also if the job is stopped midway.
    """
    out = _out(spark, "alert_feed_job", input_dir, output_dir)
    clicks, logins, orders, receipts = (stage_feed(spark, input_dir, feed, out) for feed in ("ad_click", "login", "order", "receipt"))

    def alerts(rows: DataFrame, kind, subject: str, alert_time) -> DataFrame:
        return rows.select(kind.alias("kind"), F.col(subject).cast("string").alias("subject"), alert_time.alias("alert_time"))

    late = P.payment_status(orders, timeout).where("status <> 'paid'")
    deadline = F.timestamp_micros(F.unix_micros("create_time") + duration_ms(timeout) * 1000)
    lone = P.reconcile(P.pays_of(orders), P.receipt_rows(receipts), tolerance).where("status <> 'matched'")
    feed = reduce(DataFrame.unionByName, [
        alerts(M.blacklist_warnings(clicks, max_clicks=max_clicks), F.lit("blacklist"), "user_id", F.col("warning_time")),
        alerts(S.consecutive_failures(logins, within), F.lit("login_fail"), "user_id", F.col("last_fail_time")),
        alerts(late, F.col("status"), "order_id", F.coalesce(deadline, "pay_time")),
        alerts(lone, F.col("status"), "tx_id", F.coalesce("pay_time", "receipt_time")),
    ])
    return route(spark, feed, "kind", os.path.join(out, "alerts"))


def behavior_replay_publish_job(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                                format: str = "parquet", **options) -> DataFrame:
    """Publish every behaviour feed line, valid or not, as one keyless message.

    With ``format="kafka"`` the lines go to a topic (pass ``topic`` and
    ``kafka.bootstrap.servers``) and the published lines are returned as read
    from the input. Otherwise they are written as files of that format, by
    default as a table with a ``value`` column, and read back.
    """
    out = _out(spark, "behavior_replay_publish_job", input_dir, output_dir)
    lines = tables.feed_lines(spark, input_dir, "behavior")
    path = publish_lines(lines, "line", format, os.path.join(out, f"messages-{format}"), **options)
    if path is None:
        return lines.select(F.col("line").alias("value"))
    return spark.read.format(format).schema("value string").options(**({"lineSep": "\n"} if format == "text" else {})).load(path)
