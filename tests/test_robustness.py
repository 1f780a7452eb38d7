"""Odd numbers in text, inputs without matching rows, busy keys, and input that comes after the end of a stream."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from eventlens.functions.columns import seconds_to_ts, strict_int, strict_long
from eventlens.jobs import batch
from eventlens.operators.sequences import followed_by
from eventlens.plans import traffic
from eventlens.sources.sinks import route
from eventlens.streaming import jobs as streams

LONGEST = 2**63 - 1


def test_only_digits_are_numbers(spark):
    texts = ["7", "-7", "7\r", "7\n", "\n7", "", "7 ", str(LONGEST), str(-LONGEST - 1), str(LONGEST + 1)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_long("t").alias("n"), strict_int("t").alias("i")).collect()
    assert [r.n for r in rows] == [7, -7, None, None, None, None, None, LONGEST, -LONGEST - 1, None]
    assert [r.i for r in rows] == [7, -7] + [None] * 8


def test_times_beyond_timestamps_are_null(spark):
    times = spark.createDataFrame([(0,), (LONGEST,), (-LONGEST - 1,)], "t bigint").select(seconds_to_ts("t").isNull().alias("none"))
    assert [r.none for r in times.collect()] == [False, True, True]


def test_jobs_without_matching_lines_give_empty_results(spark, tmp_path):
    lines = spark.createDataFrame([("order", "broken"), ("receipt", "broken")], "feed string, line string")
    lines.write.parquet(str(tmp_path / "in" / "feed_lines.parquet"))
    for job in (batch.order_status_job, batch.tx_match_job, batch.order_timeout_pattern_job):
        result = job(spark, str(tmp_path / "in"), str(tmp_path / job.__name__))
        assert result.count() == 0 and "order_id" in result.columns or "tx_id" in result.columns
    none = spark.createDataFrame([], "kind string, n bigint")
    assert route(spark, none, "kind", str(tmp_path / "routed")).collect() == []


def test_a_busy_key_is_matched_in_linear_time(spark):
    n = 60_000
    kind = F.when(F.col("id") % 2 == 0, "create").otherwise("pay")
    events = spark.range(n).select(F.lit(1).alias("order_id"), kind.alias("event_type"), F.lit("x").alias("tx_id"), F.timestamp_millis(F.col("id") * 10).alias("ts"))
    start = time.time()
    found = followed_by(events, "order_id", "create", "pay", "15 minutes")
    late = found.where("not matched or second_time != first_time + interval 10 milliseconds").count()
    assert late == 0 and time.time() - start < 30


def test_input_after_the_end_of_a_stream_is_an_error(spark, sf001, tmp_path):
    source, table = tmp_path / "in", tmp_path / "in" / "behavior_events.parquet"
    os.makedirs(table)
    shutil.copy(os.path.join(sf001, "behavior_events.parquet"), table / "a.parquet")
    whole = traffic.page_views_hourly(spark, str(source)).count()
    assert streams.page_views_stream(spark, str(source), str(tmp_path / "out")).count() == whole
    shutil.copy(os.path.join(sf001, "behavior_events.parquet"), table / "b.parquet")
    with pytest.raises(RuntimeError, match="after the end of input"):
        streams.page_views_stream(spark, str(source), str(tmp_path / "out"))


def test_settings_have_their_own_default_results(spark, sf001):
    one, two = (streams.hot_items_stream(spark, sf001, k=k, slide="30 minutes") for k in (1, 2))
    assert one.agg(F.max("rank")).first()[0] == 1 and two.agg(F.max("rank")).first()[0] == 2
