"""Login failure pairs, bursts and the create-then-pay pattern on hand-built rows,
and against straightforward brute-force Python versions on random rows."""

from __future__ import annotations

import calendar
import random

from pyspark.sql import functions as F

from eventlens.operators import sequences as S


def _logins(spark, rows):
    df = spark.createDataFrame(rows, "user_id long, ip string, event_type string, t long")
    return df.select("user_id", "ip", "event_type", F.timestamp_seconds("t").alias("ts"))


def _sec(ts):
    return calendar.timegm(ts.timetuple())


def test_pairs_rules(spark):
    rows = [
        (1, "a", "fail", 100), (1, "a", "fail", 101), (1, "a", "fail", 102),   # three quick: two warnings
        (2, "b", "fail", 100), (2, "b", "fail", 102),                          # exactly 2 s: none
        (3, "c", "fail", 100), (3, "c", "success", 100), (3, "c", "fail", 101),  # success breaks the run
        (4, "d", "fail", 100), (5, "e", "fail", 100), (4, "d", "fail", 101),   # users interleaved
        (6, "f", "fail", 200), (6, "f", "FAIL", 201), (6, "f", "fail", 201),   # "FAIL" is not a failure
        (7, None, "fail", 300), (7, None, "fail", 300),                        # repeated row warns
    ]
    got = sorted((r.user_id, _sec(r.first_fail_time), _sec(r.last_fail_time))
                 for r in S.consecutive_failures(_logins(spark, rows)).collect())
    assert got == [(1, 100, 101), (1, 101, 102), (4, 100, 101), (7, 300, 300)]


def _brute_pairs(rows, within=2):
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for u, rs in by.items():
        rs.sort(key=lambda r: (r[3], r[2], (r[1] is not None, r[1] or "")))
        for a, b in zip(rs, rs[1:]):
            if a[2] == "fail" and b[2] == "fail" and b[3] - a[3] < within:
                out.append((u, a[3], b[3]))
    return sorted(out)


def _brute_bursts(rows, span=2, min_failures=2):
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for u, rs in by.items():
        rs.sort(key=lambda r: (r[3], r[2], (r[1] is not None, r[1] or "")))
        t0 = None
        for _, _, et, t in rs:
            if t0 is not None and t > t0 + span:
                if n >= min_failures:
                    out.append((u, t0, last, n))
                t0 = None
            if t0 is None:
                if et == "fail":
                    t0, last, n = t, t, 1
            elif et == "fail":
                last, n = t, n + 1
            else:
                t0 = None
        if t0 is not None and n >= min_failures:
            out.append((u, t0, last, n))
    return sorted(out)


def _random_logins(seed, n=600):
    rnd = random.Random(seed)
    rows, t = [], 1_000
    for _ in range(n):
        t += rnd.choice([0, 0, 1, 1, 2, 3, 7])
        rows.append((rnd.choice([1, 2, 3, 3, 3]), rnd.choice(["10.0.0.1", "10.0.0.2", None]),
                     rnd.choice(["fail", "fail", "fail", "success", "FAIL"]), t))
    rnd.shuffle(rows)   # arrival order is not event-time order
    return rows


def test_pairs_match_brute_force_on_random_rows(spark):
    rows = _random_logins(7)
    got = sorted((r.user_id, _sec(r.first_attempt.ts), _sec(r.second_attempt.ts))
                 for r in S.failure_pairs(_logins(spark, rows)).collect())
    assert got == _brute_pairs(rows)


def test_bursts_match_brute_force(spark):
    rows = _random_logins(11) + [(9, "x", "fail", 50), (9, "x", "fail", 52), (9, "x", "fail", 53),
                                 (9, "x", "fail", 60), (9, "x", "success", 61), (9, "x", "fail", 61)]
    got = sorted((r.user_id, _sec(r.first_fail_time), _sec(r.last_fail_time), r.failures)
                 for r in S.failure_bursts(_logins(spark, rows)).collect())
    want = _brute_bursts(rows)
    assert got == want
    assert (9, 50, 52, 2) in got


def test_followed_by_rules(spark):
    rows = [
        (1, "create", None, 0), (1, "pay", "t1", 899),        # paid just in time
        (2, "create", None, 0), (2, "pay", "t2", 900),        # exactly 900 s: timeout
        (3, "pay", "t3", 0), (3, "create", None, 10),         # pay before create: timeout, no pay row
        (4, "create", None, 0), (4, "create", None, 5), (4, "pay", "t4", 20),  # both creates take the pay
        (5, "pay", "t5", 0),                                  # pay without create: nothing
        (6, "create", None, 0), (6, "pay", "t6", 0),          # equal times: create comes first
        (7, "create", None, 0), (7, "pay", "t7", 5000),       # far pay: timeout
    ]
    df = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, t long").select(
        "order_id", "event_type", "tx_id", F.timestamp_seconds("t").alias("ts"))
    got = sorted((r.order_id, _sec(r.first_time), _sec(r.second_time) if r.second_time else None, r.matched)
                 for r in S.followed_by(df, "order_id", "create", "pay", "15 minutes").collect())
    assert got == [(1, 0, 899, True), (2, 0, None, False), (3, 10, None, False), (4, 0, 20, True),
                   (4, 5, 20, True), (6, 0, 0, True), (7, 0, None, False)]


def test_match_next_generic_pattern(spark):
    rows = [(1, "a", "create", 0), (1, "a", "pay", 5), (1, "a", "pay", 6), (2, "b", "create", 0), (2, "b", "pay", 20)]
    df = _logins(spark, rows)
    got = S.match_next(df, "user_id", F.col("event_type") == "create", F.col("event_type") == "pay", "10 seconds",
                       ["ts", "event_type", "ip"], ["ip", "ts"]).collect()
    assert [(r.user_id, _sec(r.first.ts), _sec(r.second.ts)) for r in got] == [(1, 0, 5)]
