"""Runs cut at gaps, and what is folded over them, equal plain loops."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from eventlens.operators import sessions
from eventlens.operators import sequences as S
from eventlens.operators.marketing import install_retention


def test_runs_are_cut_only_after_the_gap(spark, monkeypatch):
    monkeypatch.setattr(sessions, "BLOCK", 3)
    rng, t, rows, want, run = random.Random(5), 0, [], {}, {}
    for _ in range(2000):
        t += rng.choice([0, 1, 5, 9, 10, 11, 40])
        key = rng.choice([None, 1, 1, 1, 2])
        rows.append((key, t))
        start, last = run.get(key, (None, None))
        run[key] = (t if last is None or t - last > 10 else start, t)
        want[key, t] = run[key][0]
    got = sessions.with_run(spark.createDataFrame(rows, "k long, t long"), "k", 10).collect()
    assert len(got) == len(rows) and {(r.k, r.t): r.run for r in got} == want


def test_a_user_who_never_pauses_is_one_session(spark):
    rows = spark.range(200_000).select(F.lit(1).cast("long").alias("user_id"), (F.col("id") % 7).alias("item_id"),
                                       F.lit(" pv").alias("behavior"), F.timestamp_seconds(F.col("id") * 60).alias("ts"))
    assert [tuple(r)[3:] for r in sessions.visitor_sessions(rows).collect()] == [(200_000, 200_000, 7, 0)]
    assert sessions.visitor_sessions(rows.limit(0)).count() == 0


def test_bursts_of_a_constant_attack(spark):
    # An account that is attacked every second, without a pause, for 14 hours: each burst takes three failures.
    rows = spark.range(50_000).select(F.lit(1).cast("long").alias("user_id"), F.lit(None).cast("string").alias("ip"),
                                      F.lit("fail").alias("event_type"), F.timestamp_seconds("id").alias("ts"))
    bursts = S.failure_bursts(rows)
    assert "Arrow" not in bursts._jdf.queryExecution().toString() and "Python" not in bursts._jdf.queryExecution().toString()
    begun = time.time()
    got = bursts.agg(F.count("*"), F.sum("failures"), F.max("failures")).first()
    assert tuple(got) == (16_667, 50_000, 3) and time.time() - begun < 60


def test_retention_at_the_edges(spark):
    day = 86400
    rows = [("a", "INSTALL", "x", 0), ("a", "UNINSTALL", "y", day), ("b", "INSTALL", "x", 0), ("b", "UNINSTALL", "x", day + 1),
            ("c", "INSTALL", "x", 5), ("c", "UNINSTALL", "x", 5), (None, "INSTALL", "x", 1), (None, "UNINSTALL", "x", 2), ("a", "INSTALL", "x", 0)]
    events = spark.createDataFrame(rows, "user_id string, behavior string, channel string, t long").withColumn("ts", F.timestamp_seconds("t"))
    assert [tuple(r)[1:] for r in install_retention(events).collect()] == [("x", 5, 2, 0.6)]


def test_visits_across_parts_of_the_time(spark):
    rng, rows, want = random.Random(3), [], {}
    for user in range(30):
        t, visit = rng.randrange(-500, 500), None
        for _ in range(80):
            gap = rng.choice([0, 1, 5, 9, 10, 11, 40, 200])
            t += gap
            item, kind = rng.randrange(6), rng.choice(["pv", " pv ", "buy", "PV"])
            visit = want.setdefault((user, t), [t, 0, 0, set(), 0]) if visit is None or gap > 10 else visit
            visit[0], visit[1] = t, visit[1] + 1
            visit[2] += kind.strip() == "pv"
            visit[3].add(item)
            visit[4] += kind == "buy"
            rows.append((user, item, kind, t))
    events = spark.createDataFrame(rows, "user_id long, item_id long, behavior string, t long").withColumn("ts", F.timestamp_seconds("t"))
    found = sessions.visitor_sessions(events, "10 seconds")
    got = found.select("user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events", "page_views", "items", "purchases").collect()
    assert sorted(map(tuple, got)) == sorted((u, s, end, n, pv, len(items), buys) for (u, s), (end, n, pv, items, buys) in want.items())
    # The rows themselves are shuffled once (for either half of the plan), not for each step.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 5
