"""Pane-based sliding counts and the pruned top-k equal the plain F.window form."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import windows as W
from eventlens.operators.windows import sliding_counts, sliding_top_k, top_n_per_group, tumbling_counts, window_segments

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("ts", T.TimestampType())])


def _rows(spark, seed, n=400, keys=12, span=900):
    rnd = random.Random(seed)
    base = 1_748_822_400
    rows = [(rnd.choice(range(keys)) if rnd.random() > 0.05 else None,
             base + rnd.randint(0, span)) for _ in range(n)]
    # one hot key, an event exactly on a window end, and repeated rows
    rows += [(3, base + 100)] * 30 + [(5, base + 300)] * 2 + [(7, base + 299)]
    return spark.createDataFrame(rows, "k long, t long").select("k", F.timestamp_seconds("t").alias("ts"))


def _by_window(df, size, slide):
    w = F.window("ts", size, slide)
    return df.groupBy(w.alias("w"), "k").count().select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "k", "count")


@pytest.mark.parametrize("size,slide", [("60 seconds", "5 seconds"), ("300 seconds", "60 seconds"),
                                        ("50 seconds", "20 seconds"), ("10 seconds", "10 seconds")])
def test_sliding_counts_equal_window(spark, size, slide):
    df = _rows(spark, 1)
    got = Counter(map(tuple, sliding_counts(df, ["k"], size, slide).collect()))
    want = Counter(map(tuple, _by_window(df, size, slide).collect()))
    assert got == want


@pytest.mark.parametrize("k", [1, 3, 20])
@pytest.mark.parametrize("size,slide", [("120 seconds", "5 seconds"), ("60 seconds", "20 seconds")])
def test_sliding_top_k_equals_brute_force(spark, k, size, slide):
    df = _rows(spark, 2)
    got = Counter(map(tuple, sliding_top_k(df, "k", k, size, slide, count_name="count").collect()))
    counts = _by_window(df, size, slide)
    want = Counter(map(tuple, top_n_per_group(counts, ["window_end"], [F.desc("count"), F.asc_nulls_first("k")], k)
                       .select("window_end", "rank", "k", "count").collect()))
    assert got == want


def test_top_k_ties_and_few_keys(spark):
    rows = [(1, 1_000), (2, 1_000), (3, 1_001), (4, 1_002)]
    df = spark.createDataFrame(rows, "k long, t long").select("k", F.timestamp_seconds("t").alias("ts"))
    out = sliding_top_k(df, "k", 3, "10 seconds", "10 seconds", count_name="count").collect()
    assert [(r["rank"], r["k"], r["count"]) for r in out] == [(1, 1, 1), (2, 2, 1), (3, 3, 1)]


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert sliding_counts(df, ["k"], "60 seconds", "5 seconds").count() == 0
    assert sliding_top_k(df, "k", 3, "60 seconds", "5 seconds").count() == 0
    assert tumbling_counts(df, ["k"], "1 hour").count() == 0


def test_window_bounds_are_half_open(spark):
    df = spark.createDataFrame([(1, 3600)], "k long, t long").select("k", F.timestamp_seconds("t").alias("ts"))
    rows = tumbling_counts(df, None, "1 hour").collect()
    assert [(r.window_start.hour, r.window_end.hour) for r in rows] == [(1, 2)]


def test_keyless_runs_cross_blocks(spark, monkeypatch):
    from eventlens.operators import windows as W
    monkeypatch.setattr(W, "KEYLESS_BLOCK", 7)   # many small blocks, including empty ones between events
    df = _rows(spark, 5, n=300, span=2000)
    got = Counter(map(tuple, W.sliding_counts(df, None, "300 seconds", "5 seconds").collect()))
    w = F.window("ts", "300 seconds", "5 seconds")
    want = Counter(map(tuple, df.groupBy(w.alias("w")).count().select(
        F.col("w.start"), F.col("w.end"), "count").collect()))
    assert got == want


def test_a_far_future_event_adds_no_empty_blocks(spark):
    events = spark.sql("select timestamp_seconds(s) as ts from values (0), (5), (250000000000) as t(s)")
    runs = window_segments(events, [], "1 hour", "10 seconds")
    assert sorted((r.e, r.cnt, r.e_next) for r in runs.collect()) == [(1, 2, 361), (25000000001, 1, 25000000361)]


@pytest.mark.parametrize("n", [1, 12, 120])
def test_top_k_of_runs_equals_expansion(spark, n):
    rng, runs, at = random.Random(n), [], {}
    for key in range(400):
        e = rng.randrange(-50, 300)
        behind, cnt = e + rng.randint(1, 2 * n), rng.choice([1, 1, 1, 2, 5])
        runs.append((key, e, behind, cnt))
        for w in range(e, behind):
            at.setdefault(w, []).append((-cnt, key))
    want = {(w, i + 1, key, -c) for w, found in at.items() for i, (c, key) in enumerate(sorted(found)[:3])}
    df = spark.createDataFrame(runs, "k long, e long, e_next long, cnt long")
    got = W.top_k_from_segments(df, "k", 3, n).select("w", "rank", "k", "cnt").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("n", [2, 5, 12, 120])
def test_top_k_sorts_only_contenders(spark, monkeypatch, n):
    # Five keys are seen again and again, 3000 others once each; some panes come in several rows.
    rng, sorted_keys, whole = random.Random(n), [], W.segments_from_panes
    counts = [(key, p, rng.randint(1, 9)) for key in range(5) for p in range(-40, 400) for _ in range(2)]
    counts += [(key, rng.randrange(-40, 400), 1) for key in range(100, 3100)]
    monkeypatch.setattr(W, "segments_from_panes", lambda panes, *rest: sorted_keys.append(panes.select("k").distinct().count()) or whole(panes, *rest))
    got = W.top_k_from_panes(spark.createDataFrame(counts, "k long, p long, c long"), "k", 3, n).select("w", "rank", "k", "cnt").collect()
    at = {}
    for key, p, c in counts:
        for w in range(p + 1, p + n + 1):
            at.setdefault(w, Counter())[key] += c
    want = {(w, i + 1, key, c) for w, found in at.items() for i, (key, c) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:3])}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sorted_keys[0] < 1500
