"""Streams over very many keys finish soon: no key costs a call of its own."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from eventlens.operators import windows
from eventlens.streaming import jobs as streams

KEYS = 300_000


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Half of the orders are paid after a minute; every user fails to log in twice; one user clicks too often."""
    out = str(tmp_path_factory.mktemp("crowd"))
    key, second = F.col("id"), F.col("id") % 3000 + 1_700_000_000
    ids = spark.range(KEYS)
    orders = ids.select(key.alias("order_id"), F.lit("create").alias("event_type"), F.lit("").alias("tx_id"), second.alias("ts")).unionByName(
        ids.where("id % 2 = 0").select(key.alias("order_id"), F.lit("pay").alias("event_type"), key.cast("string").alias("tx_id"), (second + 60).alias("ts")))
    logins = ids.select(key.alias("user_id"), F.lit("10.0.0.1").alias("ip"), F.lit("fail").alias("event_type"), F.explode(F.array(second, second + 1)).alias("ts"))
    clicks = ids.unionByName(spark.range(101).select(F.lit(7).cast("long").alias("id"))).select(
        key.alias("user_id"), F.lit(1).cast("long").alias("ad_id"), F.lit("x").alias("province"), F.lit("y").alias("city"), second.alias("ts"))
    for name, table in (("order_events", orders), ("login_events", logins), ("ad_clicks", clicks)):
        table.write.parquet(f"{out}/{name}.parquet")
    return out


CASES = [
    (streams.order_deadline_stream, "count_if(status = 'paid')", KEYS // 2),
    (streams.order_pay_within_timeout_stream, "count_if(status = 'timeout')", KEYS // 2),
    (streams.ad_geo_stream, "sum(clicks)", 720 * (KEYS + 99)),
    (streams.ad_geo_stream_blacklist, "count(*)", 1),
    (streams.order_status_stream, "count_if(status = 'paid')", KEYS // 2),
    (streams.login_failure_bursts_stream, "sum(failures)", 2 * KEYS),
    (streams.login_failures_stream, "count(*)", KEYS),
]


@pytest.mark.parametrize("stream,total,want", CASES, ids=[c[0].__name__ for c in CASES])
def test_many_keys(spark, crowd, tmp_path, stream, total, want):
    begun = time.time()
    assert stream(spark, crowd, str(tmp_path)).agg(F.expr(total)).first()[0] == want
    assert time.time() - begun < 60


def test_pane_counts_are_kept_on_disk(spark, tmp_path):
    # One row of Spark's in-memory state per item and 5 seconds would outgrow any executor.
    views = spark.range(5000).select(F.lit(1).cast("long").alias("user_id"), (F.col("id") % 50).alias("item_id"), F.lit(1).alias("category_id"),
                                     F.lit("pv").alias("behavior"), (F.col("id") + 1_700_000_000).alias("ts"))
    views.write.parquet(str(tmp_path / "in" / "behavior_events.parquet"))
    top = streams.hot_items_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert top.where("rank = 1").agg(F.max("views")).first()[0] == 72
    assert not (tmp_path / "out" / "_checkpoints" / "hot_items" / "state").exists()


def test_the_stream_ranks_only_items_that_can_win(spark, tmp_path, monkeypatch):
    ranked, whole = [], windows.segments_from_panes
    monkeypatch.setattr(windows, "segments_from_panes", lambda panes, *rest: ranked.append(panes.select("item_id").distinct().count()) or whole(panes, *rest))
    item = F.when(F.col("id") % 2 == 0, F.col("id") % 5).otherwise(F.col("id") + 10)  # five popular items, 10,000 seen once
    views = spark.range(20_000).select(F.lit(1).cast("long").alias("user_id"), item.alias("item_id"), F.lit(1).alias("category_id"),
                                       F.lit("pv").alias("behavior"), (F.col("id") + 1_700_000_000).alias("ts"))
    views.write.parquet(str(tmp_path / "in" / "behavior_events.parquet"))
    top = streams.hot_items_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert top.where("rank = 1").agg(F.max("views")).first()[0] == 360
    assert max(ranked) < 5000
