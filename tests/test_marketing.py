"""Click cap boundaries and marketing window laws."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlens.operators import marketing as M
from eventlens.plans import marketing as plans


def _clicks(spark, rows):
    return spark.createDataFrame(rows, "user_id long, ad_id long, province string, city string, t long").select(
        "user_id", "ad_id", "province", "city", F.timestamp_seconds("t").alias("ts"))


def test_cap_boundaries(spark):
    day = 86_400 * 20_000
    rows = ([(1, 1, "a", "x", day + i) for i in range(3)]            # exactly max: all pass
            + [(2, 1, " b ", None, day + i) for i in range(4)]       # max + 1: one warning
            + [(3, 1, "c", "y", day + i) for i in range(5)]          # max + 2
            + [(4, 1, "d", "z", day - 1), (4, 1, "d", "z", day - 2),  # both sides of midnight
               (4, 1, "d", "z", day), (4, 1, "d", "z", day + 1)])
    df = _clicks(spark, rows)
    passed = M.cap_clicks(df, max_clicks=3)
    per_user = {r.user_id: r["count"] for r in passed.groupBy("user_id").count().collect()}
    assert per_user == {1: 3, 2: 3, 3: 3, 4: 4}
    assert {r.province for r in passed.filter("user_id = 2").collect()} == {"b"}
    warns = sorted((r.user_id, r.warning_time.second) for r in M.blacklist_warnings(df, max_clicks=3).collect())
    assert [w[0] for w in warns] == [2, 3]
    assert M.blacklist_warnings(df, max_clicks=3).first().message == "Click over 3 times today"


def test_cap_order_uses_province_then_city(spark):
    rows = [(1, 1, "b", "x", 10), (1, 1, "a", "y", 10), (1, 1, "a", None, 10)]
    kept = M.cap_clicks(_clicks(spark, rows), max_clicks=2).collect()
    assert {(r.province, r.city) for r in kept} == {("a", None), ("a", "y")}


def test_marketing_total_is_sum_of_channels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    by_channel = plans.marketing_by_channel(spark, data_dir).groupBy("window_start").agg(F.sum("events").alias("s"))
    total = plans.marketing_total(spark, data_dir)
    diff = total.join(by_channel, "window_start", "full_outer").filter(
        F.col("events").isNull() | F.col("s").isNull() | (F.col("events") != F.col("s")))
    assert diff.count() == 0
    shares = plans.marketing_channel_share(spark, data_dir).groupBy("window_start").agg(F.sum("share").alias("s"))
    assert shares.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
