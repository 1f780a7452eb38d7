"""App-marketing counts per channel and behaviour, and ad clicks with a fraud cap.

The click cap passes a user's first ``max_clicks`` clicks per ad and UTC day
and drops the rest, never retracting a passed click. It is a ``row_number``
filter, which Spark plans with a partial per-group limit before the shuffle,
so even a click farm's hottest (user, ad, day) sends at most ``max_clicks + 1``
rows per input partition across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import trim_spaces, utc_day
from eventlens.operators.asof import with_latest
from eventlens.operators.windows import duration_ms, sliding_counts, top_n_per_group


def exclude_behavior(df: DataFrame, value: str = "UNINSTALL", col: str = "behavior") -> DataFrame:
    """Drop rows whose behaviour equals ``value`` exactly; other spellings stay."""
    return df.filter(F.col(col) != value)


def marketing_by_channel(df: DataFrame, size="1 hour", slide="10 seconds") -> DataFrame:
    """Non-uninstall events per channel and behaviour in sliding windows."""
    return sliding_counts(exclude_behavior(df), ["channel", "behavior"], size, slide, count_name="events")


def marketing_total(df: DataFrame, size="1 hour", slide="10 seconds") -> DataFrame:
    """Non-uninstall events over all channels in sliding windows."""
    return sliding_counts(exclude_behavior(df), None, size, slide, count_name="events")


def marketing_channel_share(df: DataFrame, size="1 hour", slide="10 seconds") -> DataFrame:
    """Each channel's events, the window's total and the channel's share of it."""
    per_channel = sliding_counts(exclude_behavior(df), ["channel"], size, slide, count_name="events")
    w = Window.partitionBy("window_start")
    return per_channel.select(
        "window_start", "window_end", "channel", "events",
        F.sum("events").over(w).cast("bigint").alias("total"),
    ).withColumn("share", F.col("events") / F.col("total"))


def _click_order():
    return [F.asc("ts"), F.asc("_province"), F.asc_nulls_first("city")]


def ranked_clicks(clicks: DataFrame, keys, limit: int) -> DataFrame:
    """The first ``limit`` clicks per keys and UTC day, numbered by ``_n``: keys, _province, city, ts, day, _n."""
    keys = list(keys)
    prepared = clicks.select(
        *keys, trim_spaces("province").alias("_province"), "city", "ts",
        utc_day(F.unix_seconds("ts")).alias("day"))
    return top_n_per_group(prepared, keys + ["day"], _click_order(), limit, rank_col="_n")


def cap_clicks(clicks: DataFrame, keys=("user_id", "ad_id"), max_clicks: int = 100) -> DataFrame:
    """First ``max_clicks`` clicks per keys and UTC day, ordered by ts, trimmed province, city."""
    keys = list(keys)
    return ranked_clicks(clicks, keys, max_clicks).select(
        *keys, F.col("_province").alias("province"), "city", "ts")


def blacklist_warnings(clicks: DataFrame, keys=("user_id", "ad_id"), max_clicks: int = 100) -> DataFrame:
    """One warning per keys and UTC day whose clicks exceed ``max_clicks``, at the first click over."""
    keys = list(keys)
    ranked = ranked_clicks(clicks, keys, max_clicks + 1)
    return ranked.filter(F.col("_n") == max_clicks + 1).select(
        *keys, "day", F.col("ts").alias("warning_time"),
        F.lit(f"Click over {max_clicks} times today").alias("message"))


def clicks_by_province(passed: DataFrame, size="1 hour", slide="5 seconds") -> DataFrame:
    """Passed clicks per province in sliding windows: window_start, window_end, province, clicks."""
    return sliding_counts(passed, ["province"], size, slide, count_name="clicks")


def province_clicks_daily(clicks: DataFrame, keys=("user_id", "ad_id"), max_clicks: int = 100) -> DataFrame:
    """Per UTC day and province: all clicks, passed, dropped, and warned pairs."""
    keys = list(keys)
    every = clicks.groupBy(
        utc_day(F.unix_seconds("ts")).alias("day"), trim_spaces("province").alias("province")
    ).agg(F.count(F.lit(1)).alias("clicks"))
    ranked = ranked_clicks(clicks, keys, max_clicks + 1)
    capped = ranked.groupBy("day", F.col("_province").alias("province")).agg(
        F.count(F.when(F.col("_n") <= max_clicks, 1)).alias("passed"),
        F.count(F.when(F.col("_n") == max_clicks + 1, 1)).alias("warned_pairs"),
    )
    return every.join(capped, ["day", "province"], "left").select(
        "day", "province", "clicks",
        F.coalesce("passed", F.lit(0)).alias("passed"),
        (F.col("clicks") - F.coalesce("passed", F.lit(0))).alias("dropped"),
        F.coalesce("warned_pairs", F.lit(0)).alias("warned_pairs"),
    )


def install_retention(events: DataFrame, within="24 hours") -> DataFrame:
    """Per UTC day and channel, the installs and how many were undone: day, channel, installs, lost, retention.

    An install is lost if its user uninstalls later, but at most ``within``
    later, through whatever channel. An unknown user's installs are never lost.

    Time is divided into buckets as wide as ``within``, and uninstalls also go
    into the bucket before theirs, so each install meets all that can undo it.
    """
    width = duration_ms(within) * 1000
    timed = events.where("ts is not null").select("user_id", "channel", "behavior", "ts", F.unix_micros("ts").alias("t"), F.floor(F.unix_micros("ts") / width).alias("b"))
    none = F.lit(None).cast("bigint")
    installs = timed.where(F.col("behavior") == "INSTALL").select("user_id", "b", "t", "channel", "ts", none.alias("undone"))
    gone = timed.where((F.col("behavior") == "UNINSTALL") & F.col("user_id").isNotNull()).select("user_id", "b", "t").distinct()
    gone = gone.select("user_id", F.explode(F.array("b", F.col("b") - 1)).alias("b"), "t", F.lit(None).cast("string").alias("channel"),
                       F.lit(None).cast("timestamp").alias("ts"), F.col("t").alias("undone"))
    later = Window.partitionBy("user_id", "b").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    met = installs.unionByName(gone).withColumn("next", F.min("undone").over(later)).where("undone is null")
    return met.groupBy(utc_day(F.unix_seconds("ts")).alias("day"), "channel").agg(
        F.count("*").alias("installs"), F.count_if(F.col("next") <= F.col("t") + width).alias("lost")
    ).withColumn("retention", (F.col("installs") - F.col("lost")) / F.col("installs"))


def credited_installs(events: DataFrame) -> DataFrame:
    """Every install with the user's latest click at or before it: user_id, install_time, install_channel, click_time, click_channel.

    Any channel's click counts, however old; of several at one time, the first
    channel in alphabetical order. Repeated installs count each time.
    """
    timed = events.where("ts is not null").select("user_id", "behavior", "channel", F.unix_micros("ts").alias("t"))
    clicks = timed.where("behavior = 'CLICK' and user_id is not null").groupBy("user_id", "t").agg(F.min("channel").alias("from"))
    both = clicks.select("user_id", "t", F.struct("t", "from").alias("click")).unionByName(
        timed.where("behavior = 'INSTALL'").select("user_id", "t", "channel", F.lit(True).alias("installed")), allowMissingColumns=True)
    return with_latest(both, "user_id", "click").where("installed").select(
        "user_id", F.timestamp_micros("t").alias("install_time"), F.col("channel").alias("install_channel"),
        F.timestamp_micros("latest.t").alias("click_time"), F.col("latest.from").alias("click_channel"))


def attribution(installs: DataFrame) -> DataFrame:
    """``credited_installs`` per UTC day and pair of channels: day, install_channel, click_channel, installs, mean_delay_s."""
    delay = F.unix_micros("install_time") - F.unix_micros("click_time")
    return installs.groupBy(utc_day(F.unix_seconds("install_time")).alias("day"), "install_channel", "click_channel").agg(
        F.count("*").alias("installs"), (F.sum(delay) / F.count(delay) / 1_000_000).alias("mean_delay_s"))
