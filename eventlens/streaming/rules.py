"""Per-key rules on streams, for ``eventlens.streaming.ordered``.

Each applies a batch operator to what is new and what was left open, writes the
results that have become final to its log, and returns what is still open. A
rule looks back by a bounded time only, so that is little. Late rows are used
as far as what they concern is still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.marketing import ranked_clicks
from eventlens.operators.payments import first_times, status_of, verdicts
from eventlens.operators.sequences import bursts_of_attempts, consecutive_failures, counted_attempts, followed_by
from eventlens.operators.windows import duration_ms
from eventlens.streaming.core import log_read, log_write
from eventlens.streaming.ordered import Rule

DAY_MS = 86_400_000


def _at(ms: int) -> Column:
    return F.timestamp_millis(F.lit(ms))


def adjacent_failures(root: str, within="2 seconds") -> Rule:
    """A warning when a failure follows the user's previous attempt, also failed, within ``within``."""
    def rule(rows: DataFrame, before: int | None, now: int, batch_id: int) -> DataFrame:
        found = consecutive_failures(rows.where(F.col("ts") < _at(now)), within)
        log_write(found if before is None else found.where(F.col("last_fail_time") >= _at(before)), root, batch_id)
        return rows.where(F.col("ts") >= _at(now - duration_ms(within)))
    return rule


def failure_bursts(root: str, span="2 seconds", min_failures: int = 2, failure: str = "fail") -> Rule:
    """Bursts of failures within ``span`` of the first, uninterrupted, once the watermark has passed that span.

    An open burst is left as its first and last failure, with the number of attempts that each stands for.
    """
    span_us = duration_ms(span) * 1000

    def rule(rows: DataFrame, before: int | None, now: int, batch_id: int) -> DataFrame:
        passed, ends = rows.where(F.col("ts") < _at(now)), F.col("first") + span_us
        bursts = bursts_of_attempts(counted_attempts(passed, "n"), span, min_failures, failure).where(ends < now * 1000)
        log_write(bursts.select("user_id", F.timestamp_micros("first").alias("first_fail_time"),
                                F.timestamp_micros("last").alias("last_fail_time"), "failures"), root, batch_id)
        # Only users with a recent attempt can have an open burst.
        recent = passed.where(F.col("ts") >= _at(now - duration_ms(span))).select(F.col("user_id").alias("of")).distinct()
        theirs = passed.join(recent, F.col("user_id").eqNullSafe(F.col("of")), "left_semi")
        still = bursts_of_attempts(counted_attempts(theirs, "n"), span, 1, failure).where(ends >= now * 1000)
        ends_of = F.array(F.struct(F.col("first").alias("t"), (F.col("failures") - 1).alias("n")),
                          F.struct(F.col("last").alias("t"), F.lit(1).cast("bigint").alias("n")))
        left = still.select("user_id", F.inline(ends_of)).where("n > 0").select(
            "user_id", F.lit(failure).alias("event_type"), F.timestamp_micros("t").alias("ts"), "n")
        return left.unionByName(rows.where(F.col("ts") >= _at(now)).select("user_id", "event_type", "ts", "n"))
    return rule


def create_then_pay(root: str, within="15 minutes") -> Rule:
    """Each create with the order's next pay if it comes within ``within``, else a timeout; one folder per status."""
    within_ms = duration_ms(within)

    def rule(rows: DataFrame, before: int | None, now: int, batch_id: int) -> DataFrame:
        passed, due = rows.where(F.col("ts") < _at(now)), _at(now - within_ms)
        found = followed_by(passed, "order_id", "create", "pay", within).where(F.col("matched") | (F.col("first_time") <= due))
        log_write(found.select("order_id", F.col("first_time").alias("create_time"), F.col("second_time").alias("pay_time"),
                               F.when(F.col("matched"), "matched").otherwise("timeout").alias("status")),
                  root, batch_id, partition_by="status")
        unpaid = followed_by(passed.where(F.col("ts") > due), "order_id", "create", "pay", within).where(~F.col("matched"))
        return unpaid.select("order_id", F.lit("create").alias("event_type"), F.lit(None).cast("string").alias("tx_id"),
                             F.col("first_time").alias("ts")).unionByName(rows.where(F.col("ts") >= _at(now)))
    return rule


VERDICTS = "order_id bigint, status string, deadline timestamp"


def deadline_verdict(spark: SparkSession, root: str, timeout="15 minutes") -> Rule:
    """One verdict per order, when its first pay or the end of its time has passed.

    Orders whose pay came before any create are logged without a status. An order
    in the log is never judged again, however late its next row comes.
    """
    timeout_ms = duration_ms(timeout)

    def rule(rows: DataFrame, before: int | None, now: int, batch_id: int) -> DataFrame:
        fresh = rows
        if before is not None:
            judged = log_read(spark, root, VERDICTS, upto=batch_id - 1).select(F.col("order_id").alias("of"))
            same = F.col("order_id").eqNullSafe(F.col("of"))
            fresh = rows.join(judged.join(rows.select("order_id").distinct(), same, "left_semi"), same, "left_anti")
        final = (F.col("pay_time") < _at(now)) | (F.col("create_time") < _at(now - timeout_ms))
        log_write(verdicts(first_times(fresh).where(final), timeout), root, batch_id)
        return rows.where(F.col("ts") >= _at(now - timeout_ms))
    return rule


TRANSITIONS = "order_id bigint, status string, create_time timestamp, pay_time timestamp, first timestamp, version bigint"


def status_transitions(spark: SparkSession, root: str, timeout="15 minutes", retention="24 hours") -> Rule:
    """An order's status from its first create and first pay, logged on every change.

    'timeout' comes once the watermark has passed the create by ``timeout``
    without a pay; a later pay turns it into 'paid_late'. The log is also the
    state: an order's newest row says what is known of it, without a status while
    it waits. Orders are looked up there until ``retention`` after their first
    event; what comes later is logged on its own, so readers take the earliest
    times over all of an order's rows.
    """
    timeout_ms, retention_ms = duration_ms(timeout), duration_ms(retention)

    def rule(rows: DataFrame, before: int | None, now: int, batch_id: int) -> DataFrame:
        new = rows.groupBy("order_id").agg(
            F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_time"),
            F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_time"), F.min("ts").alias("first"))
        if before is None:
            known = new.withColumn("last", F.lit(None).cast(TRANSITIONS_ROW))
        else:
            since = before - retention_ms
            log = log_read(spark, root, TRANSITIONS, upto=batch_id - 1, since=since - timeout_ms)
            row = F.struct("status", "create_time", "pay_time", "first", "version")
            last = log.groupBy("order_id").agg(F.max_by(row, "_batch").alias("last")).where(
                (F.col("last.first") >= _at(since)) | F.col("last.status").isNull())
            both = new.unionByName(last.select("order_id", "last.create_time", "last.pay_time", "last.first", "last"), allowMissingColumns=True)
            known = both.groupBy("order_id").agg(F.min("create_time").alias("create_time"), F.min("pay_time").alias("pay_time"),
                                                 F.min("first").alias("first"), F.first("last", ignorenulls=True).alias("last"))
        waits = F.col("pay_time").isNull() & (F.col("create_time").isNull() | (F.col("create_time") > _at(now - timeout_ms)))
        status = F.when(~waits, status_of("create_time", "pay_time", timeout_ms * 1000))
        found = known.withColumn("status", status)
        same = [F.col(c).eqNullSafe(F.col(f"last.{c}")) for c in ("status", "create_time", "pay_time", "first")]
        changed = found.where(F.col("last").isNull() | ~(same[0] & same[1] & same[2] & same[3]))
        log_write(changed.select("order_id", "status", "create_time", "pay_time", "first",
                                 (F.coalesce("last.version", F.lit(0)) + 1).cast("bigint").alias("version")), root, batch_id, newest=now)
        return rows.limit(0)
    return rule


TRANSITIONS_ROW = "struct<status:string,create_time:timestamp,pay_time:timestamp,first:timestamp,version:bigint>"


def click_cap(warnings_root: str, passed_on, max_clicks: int = 100) -> Rule:
    """Pass the first ``max_clicks`` clicks of a (user, ad, UTC day); warn once at the next.

    ``passed_on(clicks, batch_id, now)`` gets the clicks that pass. For days that
    are not over, the number of clicks so far is left as a row with ``n``.
    """
    keys = ["user_id", "ad_id"]

    def rule(rows: DataFrame, before: int | None, now: int, batch_id: int) -> DataFrame:
        clicks = rows.where(F.col("n").isNull())
        ready = clicks.where(F.col("ts") < _at(now))
        ranked = ranked_clicks(ready, keys, max_clicks + 1)
        counts = rows.where(F.col("n").isNotNull())
        if before is not None:
            so_far = counts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.to_date("ts").alias("_day"), "n")
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, "day"]]
            ranked = ranked.join(so_far, same[0] & same[1] & same[2], "left").withColumn("_n", F.col("_n") + F.coalesce("n", F.lit(0)))
        log_write(ranked.where(F.col("_n") == max_clicks + 1).select(
            *keys, "day", F.col("ts").alias("warning_time"), F.lit(f"Click over {max_clicks} times today").alias("message")),
            warnings_root, batch_id)
        passed_on(ranked.where(F.col("_n") <= max_clicks).select(F.col("_province").alias("province"), "ts"), batch_id, now)
        today = _at(now // DAY_MS * DAY_MS)
        seen = ready.where(F.col("ts") >= today).withColumn("n", F.lit(1).cast("bigint")).unionByName(counts.where(F.col("ts") >= today))
        held = seen.groupBy(*keys, F.date_trunc("day", "ts").alias("ts")).agg(F.sum("n").alias("n"))
        return clicks.where(F.col("ts") >= _at(now)).unionByName(held, allowMissingColumns=True)
    return rule
