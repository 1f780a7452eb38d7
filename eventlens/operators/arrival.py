"""What the order of arrival decides: how late rows are, and what a window held when it closed.

Both need, for every row, the largest event time that arrived before it. That is a
running maximum over a whole table, so the arrival order is cut into blocks of
about equal size: each block's running maximum starts from the maximum of all
blocks before it, and no task sorts more than one block.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_ms, segments_from_deltas, top_k_from_segments

BLOCK_ROWS = 2_000_000
MOST_BLOCKS = 10_000


def _with_block(rows: DataFrame, order: str, block_rows: int) -> DataFrame:
    """``_block``: the rows' place in a division of ``order`` into blocks of about ``block_rows`` rows."""
    blocks = min(MOST_BLOCKS, 1 + rows.count() // block_rows)
    if blocks == 1:
        return rows.withColumn("_block", F.lit(0.0))
    shares = [i / blocks for i in range(1, blocks)]
    cuts = rows.agg(F.percentile_approx(order, shares, 10 * blocks)).first()[0]
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    return Bucketizer(splits=splits, inputCol=order, outputCol="_block").transform(rows)


def with_latest_before(rows: DataFrame, value: str, order: str = "ingest_seq", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows with ``latest_before``: the largest ``value`` of all rows earlier in ``order``, NULL for the first.

    ``order`` is a column of distinct numbers without NULLs; NULL values count for nothing.
    """
    placed = _with_block(rows, order, block_rows)
    largest = placed.groupBy("_block").agg(F.max(value).alias("_largest"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = largest.select("_block", F.max("_largest").over(before).alias("_carried"))  # at most MOST_BLOCKS rows
    within = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("_within", F.max(value).over(within)).join(F.broadcast(carried), "_block")
    return found.withColumn("latest_before", F.greatest("_within", "_carried")).drop("_block", "_within", "_carried")


def late_rows(rows: DataFrame, delay, lateness=0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per UTC hour of ``ts``: hour, events, late, droppable, max_lag_ms, from rows (ingest_seq, ts).

    A row lags by the largest ts that arrived before it minus its own. It is late
    beyond ``delay`` and droppable beyond ``delay`` plus ``lateness``. Rows
    without a time are left out.
    """
    timed = rows.where("ts is not null").select("ingest_seq", F.unix_micros("ts").alias("t"))
    lag = F.greatest(F.coalesce(F.col("latest_before") - F.col("t"), F.lit(0)), F.lit(0))
    lagging = with_latest_before(timed, "t", block_rows=block_rows).select("t", lag.alias("lag"))
    allowed = duration_ms(delay) * 1000
    hour = F.floor(F.col("t") / 3_600_000_000)
    return lagging.groupBy(hour.alias("h")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("lag") > allowed).alias("late"),
        F.count_if(F.col("lag") > allowed + duration_ms(lateness) * 1000).alias("droppable"),
        F.floor(F.max("lag") / 1000).alias("max_lag_ms"),
    ).select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "events", "late", "droppable", "max_lag_ms")


def first_rankings(rows: DataFrame, key: str, k: int, size, slide, disorder, count_name: str = "count",
                   after: int | None = None, ended: bool = True, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top ``k`` keys of each sliding window as it stood when it closed: window_end, rank, key, count.

    ``rows`` have ingest_seq, ts and the key. A window closes at the first row, by
    arrival, whose ts is at least its end plus ``disorder``; what arrives from
    then on doesn't count. ``after`` (a window end in milliseconds) leaves out
    the windows up to it. Windows that nothing has closed yet are ranked only if
    the input has ``ended``.

    A row counts for the windows over its time that were still open when it
    came, which are consecutive, so it adds one change point at the first of
    them and one behind the last, as in the operators on panes.
    """
    size_ms, slide_ms, disorder_ms = duration_ms(size), duration_ms(slide), duration_ms(disorder)
    timed = rows.where("ts is not null").select("ingest_seq", key, F.unix_millis("ts").alias("t"))
    if after is not None:
        timed = timed.where(F.col("t") >= after - size_ms)
    seen = with_latest_before(timed, "t", block_rows=block_rows)
    pane = F.floor(F.col("t") / slide_ms)
    still_open = F.floor((F.col("latest_before") - disorder_ms) / slide_ms) + 1
    counted = seen.select(key, F.greatest(pane + 1, still_open).alias("first"), (pane + size_ms // slide_ms + 1).alias("behind"))
    counted = counted.where("first < behind").groupBy(key, "first", "behind").agg(F.count("*").alias("n"))
    deltas = counted.select(key, F.inline(F.array(
        F.struct(F.col("first").alias("e"), F.col("n").alias("d")), F.struct(F.col("behind").alias("e"), (-F.col("n")).alias("d")))))
    ranked = top_k_from_segments(segments_from_deltas(deltas, [key]), key, k, size_ms // slide_ms)
    if after is not None:
        ranked = ranked.where(F.col("w") * slide_ms > after)
    if not ended:
        newest = timed.agg(F.max("t")).first()[0]
        ranked = ranked.where(F.col("w") * slide_ms + disorder_ms <= F.lit(newest))
    return ranked.select(F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"), "rank", key, F.col("cnt").alias(count_name))


def restated_traffic(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Page views and visitors of each UTC hour as known at the end of every hour in which some of it arrived.

    ``rows`` have ingest_seq, user_id, behavior and ts in epoch seconds. The clock is
    the largest ts that has arrived. Returns hour, loaded_hour, page_views,
    visitors. A visitor counts from the first loading hour on that has a view of theirs.
    """
    timed = rows.where("ts is not null").select("ingest_seq", "user_id", "behavior", "ts")
    clocked = with_latest_before(timed, "ts", block_rows=block_rows).where(F.btrim("behavior", F.lit(" ")) == "pv")
    loaded = F.floor(F.greatest("latest_before", "ts") / 3600)
    counted = clocked.groupBy(F.floor(F.col("ts") / 3600).alias("h"), "user_id", loaded.alias("l")).agg(F.count("*").alias("n"))
    seen_first = counted.groupBy("h", "user_id").agg(F.min("l").alias("l")).groupBy("h", "l").agg(F.count("user_id").alias("new"))
    views = counted.groupBy("h", "l").agg(F.sum("n").alias("n")).join(seen_first, ["h", "l"], "left")
    so_far = Window.partitionBy("h").orderBy("l")
    return views.select(
        F.timestamp_seconds(F.col("h") * 3600).alias("hour"), F.timestamp_seconds(F.col("l") * 3600).alias("loaded_hour"),
        F.sum("n").over(so_far).alias("page_views"), F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("visitors"))
