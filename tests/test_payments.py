"""Order statuses, deadlines and reconciliation on hand-built rows, plus a
per-tx_id brute-force Python version of the one-slot matcher."""

from __future__ import annotations

import calendar
import random

from pyspark.sql import functions as F

from eventlens.operators import payments as P


def _sec(ts):
    return None if ts is None else calendar.timegm(ts.timetuple())


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, t long").select(
        "order_id", "event_type", "tx_id", F.timestamp_seconds("t").alias("ts"))


def test_status_and_deadline(spark):
    rows = [
        (1, "create", "", 0), (1, "pay", "a", 899),
        (2, "create", "", 0), (2, "pay", "b", 900),
        (3, "create", None, 0),
        (4, "pay", "d", 0),
        (5, "pay", "e", 0), (5, "create", "", 10),
        (6, "create", "", 0), (6, "create", "", 0), (6, "pay", "f", 1000), (6, "pay", "f", 10),
        (7, "refund", "g", 0),
    ]
    df = _orders(spark, rows)
    status = {r.order_id: r.status for r in P.payment_status(df).collect()}
    assert status == {1: "paid", 2: "paid_late", 3: "timeout", 4: "pay_without_create", 5: "paid", 6: "paid"}
    deadline = {r.order_id: (r.status, _sec(r.deadline)) for r in P.deadline_check(df).collect()}
    assert deadline == {1: ("paid", 900), 2: ("paid", 900), 3: ("timeout", 900), 6: ("paid", 900)}


def _sides(spark, pays, recs):
    p = spark.createDataFrame(pays, "order_id long, tx_id string, t long").select(
        "order_id", "tx_id", F.timestamp_seconds("t").alias("pay_time"))
    r = spark.createDataFrame(recs, "tx_id string, pay_channel string, t long").select(
        "tx_id", "pay_channel", F.timestamp_seconds("t").alias("receipt_time"))
    return p, r


def test_interval_bounds_and_reconcile(spark):
    pays = [(1, "a", 100), (2, "b", 100), (3, "c", 100), (4, "d", 100), (5, "e", 100), (5, "e", 100)]
    recs = [("a", "w", 105), ("b", "w", 95), ("c", "w", 106), ("d", "w", 94), ("e", "w", 101), ("z", "w", 1)]
    p, r = _sides(spark, pays, recs)
    pairs = sorted((x.order_id, x.tx_id) for x in P.interval_join(p, r).collect())
    assert pairs == [(1, "a"), (2, "b"), (5, "e"), (5, "e")]
    rec = sorted((x.status, x.tx_id) for x in P.reconcile(p, r).collect())
    assert rec == sorted([("matched", "a"), ("matched", "b"), ("matched", "e"), ("matched", "e"),
                          ("unmatched_pay", "c"), ("unmatched_pay", "d"),
                          ("unmatched_receipt", "c"), ("unmatched_receipt", "d"), ("unmatched_receipt", "z")])
    assert sorted(x.tx_id for x in P.unmatched_pays(p, r).collect()) == ["c", "d"]
    assert sorted(x.tx_id for x in P.unmatched_receipts(p, r).collect()) == ["c", "d", "z"]


def _brute_one_slot(pays, recs, tol=5):
    rows = [(tx, t, 0, oid, None) for oid, tx, t in pays] + [(tx, t, 1, None, ch) for tx, ch, t in recs]
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    out = []
    for tx, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3] if r[3] is not None else -1, r[4] or ""))
        slot = [None, None]

        def lone(s, w):
            out.append((tx, "unmatched_pay", w[1], w[0], None, None) if s == 0
                       else (tx, "unmatched_receipt", None, None, w[1], w[0]))
        for _, t, side, oid, ch in rs:
            for s in (0, 1):
                if slot[s] is not None and t - slot[s][0] > tol:
                    lone(s, slot[s])
                    slot[s] = None
            mine = (t, oid if side == 0 else ch)
            if slot[1 - side] is not None:
                pay, rec = (mine, slot[1]) if side == 0 else (slot[0], mine)
                out.append((tx, "matched", pay[1], pay[0], rec[1], rec[0]))
                slot[1 - side] = None
            elif slot[side] is not None:
                lone(side, slot[side])
                slot[side] = mine
            else:
                slot[side] = mine
        for s in (0, 1):
            if slot[s] is not None:
                lone(s, slot[s])
    return sorted(out, key=repr)


def test_one_slot_matcher_matches_brute_force(spark):
    rnd = random.Random(3)
    pays = [(rnd.randint(1, 40), f"t{rnd.randint(1, 25)}", rnd.randint(0, 60)) for _ in range(120)]
    recs = [(f"t{rnd.randint(1, 25)}", rnd.choice(["wechat", "alipay"]), rnd.randint(0, 60)) for _ in range(110)]
    pays += [(99, "solo", 5), (98, "one", 10)]
    recs += [("one", "wechat", 16), ("only", "alipay", 3), ("only", "alipay", 3)]
    # runs of identical rows on both sides, and a run meeting a waiting row
    pays += [(7, "dup", 10)] * 3 + [(8, "dup2", 10)] * 2 + [(9, "dup3", 20)]
    recs += [("dup", "wechat", 12)] * 2 + [("dup2", "alipay", 30)] + [("dup3", "wechat", 19)] * 4
    p, r = _sides(spark, pays, recs)
    got = sorted(((x.tx_id, x.status, x.order_id, _sec(x.pay_time), x.pay_channel, _sec(x.receipt_time))
                  for x in P.reconcile_one_slot(p, r).collect()), key=repr)
    assert got == _brute_one_slot(pays, recs)
    assert len(got) - sum(1 for g in got if g[1] == "matched") + 2 * sum(
        1 for g in got if g[1] == "matched") == len(pays) + len(recs)


def test_a_busy_transaction_id_is_cut_at_pauses(spark):
    rnd = random.Random(8)
    pays = [(rnd.randint(1, 9), "busy", rnd.randrange(0, 6000)) for _ in range(900)] + [(1, "busy", 7000 + i) for i in range(60)]
    recs = [("busy", rnd.choice(["wechat", None]), rnd.randrange(0, 6000)) for _ in range(900)] + [(None, "wechat", 1), (None, "wechat", 2)]
    p, r = _sides(spark, pays, recs)
    result = P.reconcile_one_slot(p, r)
    assert "Arrow" not in result._jdf.queryExecution().toString()
    got = sorted(((x.tx_id, x.status, x.order_id, _sec(x.pay_time), x.pay_channel, _sec(x.receipt_time)) for x in result.collect()), key=repr)
    assert got == _brute_one_slot(pays, recs)


def test_reconciling_equals_comparing_all_rows(spark):
    rng = random.Random(3)
    pays = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(300)])) for i in range(300)]
    recs = [(rng.choice(["a", "b", "b", None]), rng.choice(["x", None]), rng.choice([None, *range(300)])) for _ in range(150)]
    pays, recs = pays + pays[:20], recs + recs[:20]

    def match(p, r):
        return None not in (p[1], p[2], r[2]) and p[1] == r[0] and abs(p[2] - r[2]) <= 5

    want = [(p[1], "matched", p[0], p[2], r[1], r[2]) for p in pays for r in recs if match(p, r)]
    lone_pays = [p for p in pays if not any(match(p, r) for r in recs)]
    lone_recs = [r for r in recs if not any(match(p, r) for p in pays)]
    want += [(p[1], "unmatched_pay", p[0], p[2], None, None) for p in lone_pays] + [(r[0], "unmatched_receipt", None, None, r[1], r[2]) for r in lone_recs]
    p = spark.createDataFrame(pays, "order_id long, tx_id string, t long").select("order_id", "tx_id", F.timestamp_seconds("t").alias("pay_time"))
    r = spark.createDataFrame(recs, "tx_id string, pay_channel string, t long").select("tx_id", "pay_channel", F.timestamp_seconds("t").alias("receipt_time"))
    got = [(x.tx_id, x.status, x.order_id, _sec(x.pay_time), x.pay_channel, _sec(x.receipt_time)) for x in P.reconcile(p, r).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert P.unmatched_pays(p, r).count() == len(lone_pays) and P.unmatched_receipts(p, r).count() == len(lone_recs)
    assert P.reconcile(p, r)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
