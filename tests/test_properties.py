"""Property tests: pane-based sliding counts equal F.window for any slide that
divides the size, and reconciliation accounts for every input row."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import payments as P
from eventlens.operators.windows import sliding_counts, sliding_top_k, top_n_per_group

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_st = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 400)), min_size=0, max_size=60)
shape_st = st.tuples(st.integers(1, 6), st.sampled_from([1, 2, 5, 10])).map(lambda x: (x[0] * x[1], x[1]))


@SETTINGS
@given(rows=rows_st, shape=shape_st)
def test_sliding_counts_equal_window(spark, rows, shape):
    size, slide = shape
    df = spark.createDataFrame(rows, "k long, t long").select("k", F.timestamp_seconds("t").alias("ts"))
    got = Counter(map(tuple, sliding_counts(df, ["k"], f"{size} seconds", f"{slide} seconds", count_name="n")
                      .collect()))
    w = F.window("ts", f"{size} seconds", f"{slide} seconds")
    want = Counter(map(tuple, df.groupBy(w.alias("w"), "k").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start"), F.col("w.end"), "k", "n").collect()))
    assert got == want


@SETTINGS
@given(rows=rows_st, k=st.integers(1, 3))
def test_top_k_equals_window_ranking(spark, rows, k):
    df = spark.createDataFrame(rows, "k long, t long").select("k", F.timestamp_seconds("t").alias("ts"))
    got = Counter(map(tuple, sliding_top_k(df, "k", k, "60 seconds", "2 seconds", count_name="n").collect()))
    w = F.window("ts", "60 seconds", "2 seconds")
    counts = df.groupBy(w.alias("w"), "k").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.end").alias("window_end"), "k", "n")
    want = Counter(map(tuple, top_n_per_group(counts, ["window_end"], [F.desc("n"), F.asc("k")], k)
                       .select("window_end", "rank", "k", "n").collect()))
    assert got == want


side_st = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 30)), min_size=0, max_size=25)


@SETTINGS
@given(pays=side_st, recs=side_st)
def test_reconcile_accounts_for_every_row(spark, pays, recs):
    # every pay has its own order id and every receipt its own channel, so each input row is identifiable
    p = spark.createDataFrame([(i, f"t{tx}", t) for i, (tx, t) in enumerate(pays)],
                              "order_id long, tx_id string, t long").select(
        "order_id", "tx_id", F.timestamp_seconds("t").alias("pay_time"))
    r = spark.createDataFrame([(f"t{tx}", f"c{i}", t) for i, (tx, t) in enumerate(recs)],
                              "tx_id string, pay_channel string, t long").select(
        "tx_id", "pay_channel", F.timestamp_seconds("t").alias("receipt_time"))
    rec = P.reconcile(p, r).collect()
    assert {x.order_id for x in rec if x.order_id is not None} == set(range(len(pays)))
    assert {x.pay_channel for x in rec if x.pay_channel is not None} == {f"c{i}" for i in range(len(recs))}
    one_slot = P.reconcile_one_slot(p, r).collect()
    assert sorted(x.order_id for x in one_slot if x.order_id is not None) == list(range(len(pays)))
    assert sorted(x.pay_channel for x in one_slot if x.pay_channel is not None) == sorted(
        f"c{i}" for i in range(len(recs)))
