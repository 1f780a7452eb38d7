"""Visitor counts: the bitmap hash, its laws, the running count and the estimate's error bound."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens.functions.columns import hash_position
from eventlens.plans import traffic as plans


def test_hash_examples(spark):
    df = spark.createDataFrame([(7,), (98765,), (12345678901234,), (543462,)], "u long")
    got = [r.p for r in df.select(hash_position("u").alias("p")).collect()]
    assert got == [55, 265260963, 178699163, 398203944]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visitor_laws(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = plans.unique_visitors_hourly(spark, data_dir)
    hashed = plans.hashed_visitors_hourly(spark, data_dir)
    views = plans.page_views_hourly(spark, data_dir)
    joined = exact.join(hashed, "window_start", "left").join(views, "window_start")
    assert joined.filter(F.coalesce("hashed_visitors", F.lit(0)) > F.col("visitors")).count() == 0
    assert joined.filter(F.col("visitors") > F.col("page_views")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_visitors_within_bound(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = plans.unique_visitors_hourly(spark, data_dir)
    approx = plans.approx_unique_visitors_hourly(spark, data_dir)
    both = exact.join(approx, ["window_start", "window_end"], "full_outer")
    assert both.filter(F.col("visitors").isNull() | F.col("approx_visitors").isNull()).count() == 0
    bad = both.filter(F.abs(F.col("approx_visitors") - F.col("visitors")) > 0.05 * F.col("visitors") + 2)
    assert bad.count() == 0


def test_running_visitors_end_at_hourly_count(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    running = plans.running_hashed_visitors(spark, data_dir)
    last = running.groupBy("window_start").agg(F.max("so_far").alias("so_far"))
    hashed = plans.hashed_visitors_hourly(spark, data_dir)
    diff = last.join(hashed, "window_start", "full_outer").filter(
        F.col("so_far").isNull() | F.col("hashed_visitors").isNull() | (F.col("so_far") != F.col("hashed_visitors")))
    assert diff.count() == 0
