"""Page views and visitors per hour, and the most-viewed items and URLs.

Visitor counts come in three strengths: exact distinct users, the one-hash
bitmap count (distinct bitmap positions, which can only undercount), and a
HyperLogLog estimate with a bounded error and bounded memory per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import BITMAP_BITS, BITMAP_SEED, hash_position, trim_spaces, utc_day
from eventlens.operators.sequences import adjacent_pairs
from eventlens.operators.windows import (
    daily_top_k,
    duration_ms,
    ranking_report,
    sliding_counts,
    sliding_top_k,
    top_n_per_group,
    tumbling_counts,
)


def only_behavior(df: DataFrame, value: str = "pv", col: str = "behavior") -> DataFrame:
    """Keep rows whose behaviour, trimmed of U+0020 spaces, equals ``value`` (case matters)."""
    return df.filter(trim_spaces(col) == value)


def _hour(ts: str = "ts", size="1 hour"):
    size_ms = duration_ms(size)
    return (F.floor(F.unix_millis(F.col(ts)) / size_ms).cast("bigint") * size_ms).alias("_start")


def _with_bounds(df: DataFrame, size="1 hour") -> DataFrame:
    size_ms = duration_ms(size)
    rest = [c for c in df.columns if c != "_start"]
    return df.select(
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        *rest,
    )


def page_views(pv: DataFrame, size="1 hour") -> DataFrame:
    """Page views per tumbling window: window_start, window_end, page_views."""
    return tumbling_counts(pv, None, size, count_name="page_views")


def unique_visitors(pv: DataFrame, size="1 hour") -> DataFrame:
    """Exact distinct non-NULL users per tumbling window: window_start, window_end, visitors."""
    out = pv.groupBy(_hour("ts", size)).agg(F.count_distinct("user_id").alias("visitors"))
    return _with_bounds(out, size)


def hashed_visitors(pv: DataFrame, size="1 hour", bits: int = BITMAP_BITS, seed: int = BITMAP_SEED) -> DataFrame:
    """Distinct one-hash bitmap positions of users per window: hashed_visitors.

    Each window starts from an empty bitmap, so no state outlives the query.
    NULL users have no position and are skipped. Users are made distinct per
    window first (combined map-side), so the hash runs once per user and window.
    """
    users = pv.filter(F.col("user_id").isNotNull()).select(_hour("ts", size), "user_id").distinct()
    out = users.groupBy("_start").agg(
        F.count_distinct(hash_position("user_id", bits, seed)).alias("hashed_visitors"))
    return _with_bounds(out, size)


def approx_visitors(pv: DataFrame, size="1 hour", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window: approx_visitors.

    ``rsd = 0.01`` keeps the standard error at 1% with a fixed-size sketch per
    window (a few KB), and the sketches merge map-side before the shuffle.
    """
    out = pv.groupBy(_hour("ts", size)).agg(F.approx_count_distinct("user_id", rsd).alias("approx_visitors"))
    return _with_bounds(out, size)


def traffic_summary(pv: DataFrame, size="1 hour", bits: int = BITMAP_BITS, seed: int = BITMAP_SEED) -> DataFrame:
    """Page views, exact visitors, hashed visitors and the undercount per window.

    One scan and three partial aggregations: per (window, user) first, so the
    raw rows shrink to distinct user-windows before any exchange, then per
    (window, position), then per window.
    """
    per_user = pv.groupBy(_hour("ts", size), "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_pos = per_user.groupBy("_start", hash_position("user_id", bits, seed).alias("pos")).agg(
        F.sum("n").alias("n"), F.count("user_id").alias("users"))
    out = per_pos.groupBy("_start").agg(
        F.sum("n").cast("bigint").alias("page_views"),
        F.sum("users").cast("bigint").alias("visitors"),
        F.count("pos").alias("hashed_visitors"),
    ).withColumn("undercount", F.col("visitors") - F.col("hashed_visitors"))
    return _with_bounds(out, size)


def running_hashed_visitors(pv: DataFrame, size="1 hour", bits: int = BITMAP_BITS,
                            seed: int = BITMAP_SEED) -> DataFrame:
    """After every page view, the so-far count of distinct positions in its window.

    Order within a window is (ts, user_id); rows equal in both share a value.
    A position counts from its first (ts, user_id) in the window. Repeated
    views collapse to one row with a multiplicity first. The running total is
    built in two levels so that no task holds a whole window: a count of new
    positions per (window, second) with a prefix sum over the window's
    seconds, plus a prefix within each second over its users.
    """
    rows = pv.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        _hour("ts", size), "user_id", "ts",
        F.unix_seconds("ts").alias("sec"), F.unix_micros("ts").alias("t"))
    # Distinct (time, user) with a multiplicity: repeats collapse before any sort.
    views = rows.groupBy("_start", "sec", "t", "ts", "user_id").agg(F.count(F.lit(1)).alias("_m"))
    w_pos = Window.partitionBy("_start", "_pos").orderBy("t", "user_id")
    marked = views.withColumn("_pos", hash_position("user_id", bits, seed)).withColumn(
        "new", (F.row_number().over(w_pos) == 1).cast("int"))
    per_second = marked.groupBy("_start", "sec").agg(F.sum("new").alias("new_sec"))
    w_hour = Window.partitionBy("_start").orderBy("sec")
    before = per_second.select(
        "_start", "sec", (F.sum("new_sec").over(w_hour) - F.col("new_sec")).alias("before"))
    w_sec = (Window.partitionBy("_start", "sec").orderBy("t", "user_id")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    within = marked.select("_start", "sec", "ts", "user_id", "_m", F.sum("new").over(w_sec).alias("within"))
    so_far = within.join(before, ["_start", "sec"]).select(
        "_start", "user_id", "ts", "_m", (F.col("before") + F.col("within")).cast("bigint").alias("so_far"))
    out = so_far.select("_start", "user_id", "ts", "so_far",
                        F.explode(F.array_repeat(F.lit(0), F.col("_m").cast("int"))).alias("_r")).drop("_r")
    return _with_bounds(out, size)


def hot_items(pv: DataFrame, n: int = 3, size="1 hour", slide="5 seconds") -> DataFrame:
    """Most-viewed items per sliding window: window_end, rank, item_id, views."""
    return sliding_top_k(pv, "item_id", n, size, slide, count_name="views")


def item_view_counts(pv: DataFrame, size="1 hour", slide="5 minutes") -> DataFrame:
    """Views of every item in every sliding window (no cut): window_start, window_end, item_id, views."""
    return sliding_counts(pv, ["item_id"], size, slide, count_name="views")


def hot_items_daily(pv: DataFrame, n: int = 3) -> DataFrame:
    """Most-viewed items per UTC day: day, rank, item_id, views."""
    return daily_top_k(pv, "item_id", n, count_name="views")


def hot_urls(requests: DataFrame, n: int = 5, size="10 minutes", slide="5 seconds") -> DataFrame:
    """Most-requested URLs per sliding window: window_end, rank, url, requests."""
    return sliding_top_k(requests, "url", n, size, slide, count_name="requests")


def hot_items_report(top: DataFrame) -> DataFrame:
    """Text block per window end for an item ranking."""
    return ranking_report(top, "item_id", "views", 18)


def hot_urls_report(top: DataFrame) -> DataFrame:
    """Text block per window end for a URL ranking."""
    return ranking_report(top, "url", "requests", 20)


def category_conversion(events: DataFrame) -> DataFrame:
    """Per category, the users who viewed it, and those who then put something in the cart or bought: category_id,
    viewers, carted, buyers, conversion.

    Only what follows a user's first view of the category counts, at the same
    time included. A NULL category is one of its own; rows without a user are
    left out.
    """
    kind = F.btrim("behavior", F.lit(" "))
    timed = events.where("user_id is not null").select("category_id", "user_id", kind.alias("kind"), "ts")
    per_user = timed.groupBy("category_id", "user_id").agg(
        F.min(F.when(F.col("kind") == "pv", F.col("ts"))).alias("viewed"),
        F.max(F.when(F.col("kind") == "cart", F.col("ts"))).alias("carted"),
        F.max(F.when(F.col("kind") == "buy", F.col("ts"))).alias("bought")).where("viewed is not null")
    return per_user.groupBy("category_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"), F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers")
    ).withColumn("conversion", F.col("buyers") / F.col("viewers"))


def item_page_audit(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Requests for ``/item/<id>`` pages against page views, per UTC day and item: day, item_id, requests, page_views.

    Only GET requests count, whatever their query string. Repeated rows count each time.
    """
    path = F.substring_index("url", "?", 1)
    item = F.when(path.rlike(r"\A/item/[0-9]+\z"), F.substring(path, 7, 2**31 - 1).try_cast("bigint"))
    asked = requests.where("method = 'GET'").select("ts", item.alias("item_id"), F.lit(1).alias("asked")).where("item_id is not null")
    seen = only_behavior(events).select("ts", "item_id", F.lit(0).alias("asked"))
    return asked.unionByName(seen).groupBy(utc_day(F.unix_seconds("ts")).alias("day"), "item_id").agg(
        F.sum("asked").alias("requests"), F.sum(1 - F.col("asked")).alias("page_views"))


def next_items(views: DataFrame, n: int = 5, within="30 minutes") -> DataFrame:
    """The items that an item's viewers most often turn to next: item_id, rank, next_item_id, moves, share.

    A move is a user's next view, of another item and at most ``within`` later.
    Views of one item at one time count once; views at one time are taken in
    the order of item_id. ``share`` is of all moves away from the item.
    """
    limit_ms = duration_ms(within)
    known = views.where("user_id is not null").select("user_id", "item_id", "ts").distinct()
    pairs = adjacent_pairs(known, "user_id", f"{limit_ms + 1} ms", ["ts", "item_id"], ["ts", "item_id"])
    apart = F.unix_micros("cur.ts") - F.unix_micros("prev.ts")
    moves = pairs.where((F.col("cur.item_id") != F.col("prev.item_id")) & (apart <= limit_ms * 1000)).groupBy(
        F.col("prev.item_id").alias("item_id"), F.col("cur.item_id").alias("next_item_id")).agg(F.count("*").alias("moves"))
    total = moves.groupBy("item_id").agg(F.sum("moves").alias("all_moves"))
    best = top_n_per_group(moves, ["item_id"], [F.desc("moves"), F.asc("next_item_id")], n)
    return best.join(total, "item_id").select("item_id", "rank", "next_item_id", "moves", (F.col("moves") / F.col("all_moves")).alias("share"))
