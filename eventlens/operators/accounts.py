"""Who is behind login accounts: break-ins after guessed passwords, and accounts that share addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.components import connected
from eventlens.operators.windows import duration_ms
from eventlens.session import saved


def takeovers(logins: DataFrame, within="2 seconds", min_failures: int = 2, block="10 minutes") -> DataFrame:
    """Successful logins that directly follow a run of quick failures.

    Order per user: ts, event_type, ip (NULL first). A run is a longest row of
    failures, each less than ``within`` after the one before; the next attempt
    may come at any time. Returns user_id, login_time, ip, failures,
    first_fail_time, last_fail_time, known_ip (an earlier success came from the
    same address; NULL without an address). Attempts without a time are left out.

    A run and the login after it may lie anywhere in a user's history, but no
    task reads all of it: attempts are numbered inside blocks of time, and what
    a block needs to know of those before it (the last attempt, the number of
    attempts and where the last run began) follows from one row per block.
    """
    within_us, block_us = duration_ms(within) * 1000, duration_ms(block) * 1000
    fail = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    attempts = logins.where("ts is not null").select("user_id", F.unix_micros("ts").alias("t"), "event_type", "ip", fail.alias("fail"))
    inside = Window.partitionBy("user_id", "block").orderBy("t", F.asc_nulls_first("event_type"), F.asc_nulls_first("ip"))
    placed = attempts.withColumn("block", F.floor(F.col("t") / block_us)).select(
        "*", F.row_number().over(inside).alias("n"), F.lag(F.struct("t", "fail")).over(inside).alias("prev"))

    def begins(row: str, prev: str):
        """A run of failures begins with ``row``: the attempt before it is no failure, or too old."""
        goes_on = F.col(f"{prev}.fail") & (F.col(f"{row}t") - F.col(f"{prev}.t") < within_us)
        return F.col(f"{row}fail") & ~F.coalesce(goes_on, F.lit(False))

    # The first attempt of a block is judged once the block before it is known.
    start = F.when((F.col("n") > 1) & begins("", "prev"), F.struct("n", "t"))
    blocks = placed.withColumn("start", start).groupBy("user_id", "block").agg(
        F.count("*").alias("size"), F.min_by(F.struct("t", "fail"), "n").alias("head"), F.max_by(F.struct("t", "fail"), "n").alias("tail"), F.max("start").alias("start"))
    in_order = Window.partitionBy("user_id").orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    linked = blocks.select("*", F.lag("tail").over(in_order).alias("before"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("passed"))
    head = F.when(begins("head.", "before"), F.struct((F.col("passed") + 1).alias("n"), F.col("head.t").alias("t")))
    inner = F.when(F.col("start").isNotNull(), F.struct((F.col("passed") + F.col("start.n")).alias("n"), F.col("start.t").alias("t")))
    carried = linked.withColumn("head_start", head).withColumn("newest", F.coalesce(inner, head)).select(
        F.col("user_id").alias("of"), F.col("block").alias("in"), "before", "passed",
        F.coalesce("head_start", F.last("newest", ignorenulls=True).over(earlier)).alias("run"))

    own = F.max(start).over(inside)
    seen = placed.withColumn("own", own).where(F.col("event_type") == "success").join(
        carried, F.col("user_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    previous = F.when(F.col("n") > 1, F.col("prev")).otherwise(F.col("before"))
    number = F.when(F.col("own").isNotNull(), F.col("n") - F.col("own.n")).otherwise(F.col("passed") + F.col("n") - F.col("run.n"))
    found = seen.withColumn("previous", previous).where("previous.fail").select(
        "user_id", "t", "ip", number.alias("failures"), F.coalesce("own.t", "run.t").alias("first"), F.col("previous.t").alias("last"))
    first_use = attempts.where("event_type = 'success' and ip is not null").groupBy(F.col("user_id").alias("of"), F.col("ip").alias("from")).agg(F.min("t").alias("used"))
    known = found.where(F.col("failures") >= min_failures).join(
        first_use, F.col("user_id").eqNullSafe(F.col("of")) & (F.col("ip") == F.col("from")), "left")
    return known.select(
        "user_id", F.timestamp_micros("t").alias("login_time"), "ip", "failures", F.timestamp_micros("first").alias("first_fail_time"),
        F.timestamp_micros("last").alias("last_fail_time"), (F.col("used") < F.col("t")).alias("known_ip"))


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Accounts that share client addresses, directly or through others: user_id, group_id, accounts, ips.

    group_id is the smallest user_id of the group; ips counts all addresses that
    its accounts used. Accounts that share no address are absent. NULL and empty
    addresses link nobody.

    Each address links its accounts to the smallest of them, so an address
    with very many accounts gives one link for each, not one for each pair.
    """
    used = saved(logins.where("user_id is not null and ip != ''").select("user_id", "ip").distinct())
    least = used.groupBy("ip").agg(F.min("user_id").alias("b"))
    groups = saved(connected(used.join(least, "ip").select(F.col("user_id").alias("a"), "b")))
    ips = least.join(groups, F.col("b") == F.col("node")).groupBy("root").agg(F.count("*").alias("ips"))
    sizes = groups.groupBy("root").agg(F.count("*").alias("accounts"))
    return groups.join(sizes.join(ips, "root"), "root").select(F.col("node").alias("user_id"), F.col("root").alias("group_id"), "accounts", "ips")
