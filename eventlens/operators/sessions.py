"""Runs of events of one key, cut where nothing happens for longer than a gap.

Time is divided into buckets as wide as the gap. Events of one bucket are always
in one run, and only neighbouring buckets can belong together, so the runs follow
from the first and last time of every bucket. These few rows are what is put in
order; a key with very many events is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_ms

BLOCK = 4096


def gap_bucket(t, gap_us: int) -> Column:
    return F.floor(F.col(t) / gap_us)


def run_starts(events: DataFrame, key: str, gap_us: int, first: str = "t", last: str = "t") -> DataFrame:
    """(key, bucket, run): the time in microseconds at which the run of every key's ``gap_bucket`` starts.

    ``first`` and ``last`` are the times that a row stands for, both within one
    bucket. A gap of exactly ``gap_us`` doesn't end a run. A NULL key is a key.
    """
    held = events.groupBy(key, gap_bucket(first, gap_us).alias("bucket")).agg(F.min(first).alias("low"), F.max(last).alias("high"))
    none = F.lit(None).cast("bigint")
    told = held.select(key, F.inline(F.array(
        F.struct("bucket", "low", none.alias("before")), F.struct((F.col("bucket") + 1).alias("bucket"), none.alias("low"), F.col("high").alias("before")))))
    met = told.groupBy(key, "bucket").agg(F.max("low").alias("low"), F.max("before").alias("before")).where("low is not null")
    begins = F.when(F.col("before").isNull() | (F.col("low") - F.col("before") > gap_us), F.col("low"))
    marked = met.select(key, "bucket", F.floor(F.col("bucket") / BLOCK).alias("block"), begins.alias("start"))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy(key, "block").agg(F.max("start").alias("newest")).select(
        F.col(key).alias("of"), F.col("block").alias("in"), F.max("newest").over(earlier).alias("carried"))
    so_far = F.max("start").over(Window.partitionBy(key, "block").orderBy("bucket"))
    found = marked.withColumn("own", so_far).join(carried, F.col(key).eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    return found.select(key, "bucket", F.coalesce("own", "carried").alias("run"))


def with_run(events: DataFrame, key: str, gap_us: int, first: str = "t", last: str = "t") -> DataFrame:
    """The rows with ``run``, see ``run_starts``; NULL for rows without a time."""
    runs = run_starts(events, key, gap_us, first, last).select(F.col(key).alias("of"), "bucket", "run")
    placed = events.withColumn("in", gap_bucket(first, gap_us))
    return placed.join(runs, F.col(key).eqNullSafe(F.col("of")) & (F.col("in") == F.col("bucket")), "left").drop("of", "bucket", "in")


# Gaps per part of the time in which a user's visits are first looked for.
PART = 8


def visitor_sessions(events: DataFrame, gap="30 minutes") -> DataFrame:
    """One row per visit of a user: user_id, session_start, session_end, events, page_views, items, purchases.

    A visit ends when the user does nothing for longer than ``gap``. Repeated
    rows count each time. Rows without a user or a time are left out.

    The rows are shuffled once, by user and part of the time, and cut into visits
    there. Only what comes within a gap of a part's ends can go on in the next
    part, so only that is put together again.
    """
    gap_us, kind = duration_ms(gap) * 1000, F.btrim("behavior", F.lit(" "))
    part_us = gap_us * PART
    timed = events.where("user_id is not null and ts is not null").select(
        "user_id", "item_id", (kind == "pv").alias("viewed"), (kind == "buy").alias("bought"), F.unix_micros("ts").alias("t"))
    in_order = Window.partitionBy("user_id", "part").orderBy("t")
    before = F.lag("t").over(in_order)
    marked = timed.withColumn("part", gap_bucket("t", part_us)).withColumn("begins", F.when(before.isNull() | (F.col("t") - before > gap_us), F.col("t")))
    placed = marked.withColumn("run", F.max("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = placed.groupBy("user_id", "part", "run").agg(
        F.max("t").alias("end"), F.count("*").alias("events"), F.count_if("viewed").alias("page_views"),
        F.count_if("bought").alias("purchases"), F.collect_set("item_id").alias("seen"))
    open_ended = (F.col("run") - F.col("part") * part_us <= gap_us) | ((F.col("part") + 1) * part_us - F.col("end") <= gap_us)
    closed = runs.where(~open_ended).select("user_id", "run", "end", "events", "page_views", "purchases", F.size("seen").cast("bigint").alias("items"))

    by_user = Window.partitionBy("user_id").orderBy("run")
    behind = F.lag("end").over(by_user)
    joined = runs.where(open_ended).withColumn("begins", F.when(behind.isNull() | (F.col("run") - behind > gap_us), F.col("run"))).withColumn(
        "run", F.max("begins").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # One row per item, the first of them with the figures.
    once = joined.select("user_id", "run", "end", "events", "page_views", "purchases", F.posexplode_outer("seen").alias("pos", "item_id"))
    own = F.coalesce("pos", F.lit(0)) == 0
    across = once.groupBy("user_id", "run").agg(
        F.max("end").alias("end"), *[F.sum(F.when(own, F.col(c)).otherwise(0)).alias(c) for c in ("events", "page_views", "purchases")],
        F.count_distinct("item_id").alias("items"))
    return closed.unionByName(across).select(
        "user_id", F.timestamp_micros("run").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
        "events", "page_views", "items", "purchases")
