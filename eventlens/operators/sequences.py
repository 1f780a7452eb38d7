"""Sequence detection per key: adjacent failures, failure bursts, and a
create-then-pay pattern with a timeout.

Order within a key is total and deterministic: event time first, then the
tie-break columns each operator names. None of these sort a key's whole
history in one task. Where a match needs only a bounded look-back or
look-ahead ``d``, rows are bucketed by ``floor(ts / d)`` and each row is also
copied into its neighbour bucket, so a partition (key, bucket) holds every
row that can pair with the bucket's own rows. A hot key is thus spread over
its time buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.sessions import with_run
from eventlens.operators.windows import duration_ms

LOGIN_ORDER = ["ts", "event_type", "ip"]


def _micros(ts="ts"):
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def adjacent_pairs(df: DataFrame, key: str, within, order_cols: list[str], payload: list[str]) -> DataFrame:
    """Each row with its immediate predecessor of the same key, if that is recent.

    Order per key is ``order_cols`` (NULL first); the first of them is the event
    time. Returns ``key, prev, cur`` (structs of ``payload`` columns) for every
    row whose predecessor lies in the same or the previous ``within``-wide
    bucket, which includes every predecessor less than ``within`` older.
    Callers filter on the exact gap.
    """
    width = duration_ms(within) * 1000
    cols = list(dict.fromkeys(order_cols + payload))
    base = df.select(key, *cols, F.floor(_micros(order_cols[0]) / width).cast("bigint").alias("_b"))
    copies = base.select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift")
    ).withColumn("_pb", F.col("_b") + F.col("_shift"))
    order = [F.asc_nulls_first(c) for c in order_cols]
    w = Window.partitionBy(key, "_pb").orderBy(*order, F.desc("_shift"))
    row = F.struct(*[F.col(c) for c in payload])
    paired = copies.select(key, "_shift", row.alias("cur"), F.lag(row).over(w).alias("prev"))
    return paired.filter((F.col("_shift") == 0) & F.col("prev").isNotNull()).select(key, "prev", "cur")


def match_next(df: DataFrame, key: str, first, second, within, order_cols: list[str] | None = None,
               payload: list[str] | None = None) -> DataFrame:
    """Two adjacent events of one key: one matching ``first``, the next matching ``second``.

    ``first`` and ``second`` are boolean Columns over the input rows. The
    second must come less than ``within`` after the first; events in between
    are not skipped, so any other event breaks the pattern. Matches overlap.
    Returns ``key, first, second`` as structs of ``payload`` columns (default:
    all columns but the key).
    """
    order_cols = order_cols or ["ts"]
    payload = payload or [c for c in df.columns if c != key]
    limit = duration_ms(within) * 1000
    flagged = df.withColumn("_is_first", first).withColumn("_is_second", second)
    pairs = adjacent_pairs(flagged, key, within, order_cols, payload + ["_is_first", "_is_second"])
    ok = (F.col("prev._is_first") & F.col("cur._is_second")
          & (_micros(F.col(f"cur.{order_cols[0]}")) - _micros(F.col(f"prev.{order_cols[0]}")) < limit))
    return pairs.filter(ok).select(
        key,
        F.struct(*[F.col(f"prev.{c}").alias(c) for c in payload]).alias("first"),
        F.struct(*[F.col(f"cur.{c}").alias(c) for c in payload]).alias("second"),
    )


def failure_pairs(logins: DataFrame, within="2 seconds", failure: str = "fail", key: str = "user_id") -> DataFrame:
    """Adjacent attempts of one user that are both failures, less than ``within`` apart.

    Order per user: ts, event_type, ip (NULL first). Any attempt that is not a
    failure breaks a run, so it is kept in the sequence. Pairs overlap: three
    quick failures give two pairs. Returns user_id, first_attempt, second_attempt
    (structs of ip, ts).
    """
    is_fail = F.col("event_type") == failure
    pairs = match_next(logins.select(key, "ip", "ts", "event_type"), key, is_fail, is_fail, within,
                       LOGIN_ORDER, ["ip", "ts", "event_type"])
    return pairs.select(
        key,
        F.struct(F.col("first.ip").alias("ip"), F.col("first.ts").alias("ts")).alias("first_attempt"),
        F.struct(F.col("second.ip").alias("ip"), F.col("second.ts").alias("ts")).alias("second_attempt"),
    )


def consecutive_failures(logins: DataFrame, within="2 seconds", failure: str = "fail",
                         message: str = "login fail in 2 seconds.", key: str = "user_id") -> DataFrame:
    """One warning per adjacent failure pair: user_id, first_fail_time, last_fail_time, message."""
    return failure_pairs(logins, within, failure, key).select(
        key,
        F.col("first_attempt.ts").alias("first_fail_time"),
        F.col("second_attempt.ts").alias("last_fail_time"),
        F.lit(message).alias("message"),
    )


PIECE = 1024


def fold_rows(rows: str, state: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """A state machine over an array column: the rows that it gives out, and its last state.

    ``step(state, row)`` returns the next state and an array of output rows, of
    the type of ``none``. A fold copies what it has gathered at every step, so
    the array is folded in pieces, and only a piece's output is copied often.
    """
    def one(seen: Column, row: Column) -> Column:
        after, more = step(seen["state"], row)
        return F.struct(after.alias("state"), F.concat(seen["out"], more).alias("out"))

    def piece(seen: Column, number: Column) -> Column:
        start = F.struct(seen["state"].alias("state"), none.alias("out"))
        done = F.array(F.aggregate(F.slice(rows, number * PIECE + 1, PIECE), start, one))
        return F.transform(done, lambda d: F.struct(d["state"].alias("state"), F.concat(seen["out"], d["out"]).alias("out")))[0]

    numbers = F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / PIECE).cast("int"))
    return F.aggregate(numbers, F.struct(state.alias("state"), none.alias("out")), piece)


def failure_bursts(logins: DataFrame, span="2 seconds", min_failures: int = 2, failure: str = "fail") -> DataFrame:
    """Bursts of failed logins per user, read in (ts, event_type, ip) order.

    With no open burst, a failure opens one at t0. While open, a failure with
    ts <= t0 + span joins, any other attempt cancels it, and a later attempt
    closes it and is read afresh. Closed bursts with at least ``min_failures``
    failures give user_id, first_fail_time, last_fail_time, failures.

    No burst lasts over a pause longer than ``span``, so each user's attempts
    are cut there and every run is read on its own. The ip only breaks ties
    between attempts of one type at one time, which act alike, so these are
    counted first, with map-side combining.
    """
    bursts = bursts_of_attempts(counted_attempts(logins), span, min_failures, failure)
    return bursts.select("user_id", F.timestamp_micros("first").alias("first_fail_time"), F.timestamp_micros("last").alias("last_fail_time"), "failures")


def counted_attempts(logins: DataFrame, weight: str | None = None) -> DataFrame:
    """Attempts per user, time and type: user_id, t (microseconds), event_type, n.

    A row stands for as many attempts as ``weight`` says, or for one if that is NULL.
    """
    n = F.count("*") if weight is None else F.sum(F.coalesce(weight, F.lit(1).cast("bigint")))
    return logins.where("ts is not null").groupBy("user_id", _micros("ts").alias("t"), "event_type").agg(n.alias("n"))


def bursts_of_attempts(counted: DataFrame, span="2 seconds", min_failures: int = 2, failure: str = "fail") -> DataFrame:
    """``failure_bursts`` of ``counted_attempts``: user_id, first, last (microseconds), failures."""
    span_us = duration_ms(span) * 1000
    attempts = F.sort_array(F.collect_list(F.struct("t", "event_type", "n"))).alias("attempts")
    failures = F.sum(F.when(F.col("event_type") == failure, F.col("n")))
    runs = with_run(counted, "user_id", span_us).groupBy("user_id", "run").agg(attempts, failures.alias("failures"))

    burst = "struct<first:bigint,last:bigint,failures:bigint>"
    nothing, no_burst = F.array().cast(f"array<{burst}>"), F.lit(None).cast(burst)

    def closed(state: Column) -> Column:
        return F.when(state["failures"] >= min_failures, F.array(state)).otherwise(nothing)

    def step(state: Column, row: Column) -> tuple[Column, Column]:
        over = row["t"] > state["first"] + span_us
        joins = state.isNotNull() & ~over
        opened = F.struct(F.when(joins, state["first"]).otherwise(row["t"]).alias("first"), row["t"].alias("last"),
                          (F.when(joins, state["failures"]).otherwise(F.lit(0)) + row["n"]).alias("failures"))
        return F.when(row["event_type"] == failure, opened), F.when(over, closed(state)).otherwise(nothing)

    found = runs.where(F.col("failures") >= min_failures).select("user_id", fold_rows("attempts", no_burst, nothing, step).alias("f"))
    return found.select("user_id", F.inline(F.concat("f.out", closed(F.col("f.state")))))


def followed_by(events: DataFrame, key: str, first: str, second: str, within,
                type_col: str = "event_type", tie_col: str = "tx_id") -> DataFrame:
    """Pair each ``first`` event with the key's next ``second`` event, if less than ``within`` later.

    Order per key: ts, then ``first`` before ``second`` at equal times, then
    ``tie_col`` (NULL first); unrelated rows in between are skipped. Returns
    key, first_time, second_time (NULL when none comes in time), matched.
    A ``second`` without an earlier ``first`` gives nothing.

    Only a ``second`` event less than ``within`` after a ``first`` matters, so
    rows are bucketed by ``within`` and ``second`` events are copied into the
    previous bucket: partition (key, bucket) then holds every candidate.
    """
    width = duration_ms(within) * 1000
    rel = events.filter(F.col(type_col).isin(first, second)).select(
        key, type_col, tie_col, "ts", _micros("ts").alias("_t"))
    rel = rel.withColumn("_b", F.floor(F.col("_t") / width).cast("bigint"))
    rel = rel.withColumn("_is_first", F.col(type_col) == first)
    copies = rel.select("*", F.explode(
        F.when(F.col("_is_first"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(-1)))
    ).alias("_shift")).withColumn("_pb", F.col("_b") + F.col("_shift"))
    w = (Window.partitionBy(key, "_pb")
         .orderBy(F.desc("_t"), F.asc("_is_first"), F.desc_nulls_last(tie_col))
         .rowsBetween(Window.unboundedPreceding, -1))
    # In reverse order the next event is the last one seen, which a growing frame keeps at hand.
    nxt = F.last(F.when(~F.col("_is_first"), F.struct("_t", "ts")), ignorenulls=True).over(w)
    starts = copies.select(key, "_is_first", "_shift", "_t", "ts", nxt.alias("_next"))
    starts = starts.filter(F.col("_is_first") & (F.col("_shift") == 0))
    in_time = F.col("_next").isNotNull() & (F.col("_next._t") - F.col("_t") < width)
    return starts.select(
        key,
        F.col("ts").alias("first_time"),
        F.when(in_time, F.col("_next.ts")).alias("second_time"),
        in_time.alias("matched"),
    )
