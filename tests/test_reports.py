"""Operators behind the reporting jobs equal plain loops, also where time is cut into many blocks."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from eventlens.jobs import batch as jobs
from eventlens.operators import accounts, arrival, marketing, traffic
from eventlens.operators.asof import with_latest
from eventlens.sources.sinks import latest_version


def _timed(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("ts", F.timestamp_seconds("ts"))


def _seconds(*names):
    return [F.unix_seconds(n).alias(n) for n in names]


def test_break_ins_over_many_blocks(spark):
    # Made-up login attempts of three accounts; one row has no user, some no type or address.
    rng, t, rows = random.Random(11), 0, []
    for _ in range(4000):
        t += rng.choice([0, 1, 1, 1, 2, 7, 30])
        rows.append((rng.choice([1, 1, 1, 2, None]), rng.choice(["10.0.0.1", "10.0.0.2", "", None]), rng.choice(["fail"] * 4 + ["success", "FAIL", None]), t))
    want = Counter()
    for user in (1, 2, None):
        run, used = [], set()
        for _, ip, kind, at in sorted((r for r in rows if r[0] == user), key=lambda r: (r[3], r[2] or "", r[1] is not None, r[1] or "")):
            if kind == "success":
                if len(run) > 1:
                    want[user, at, ip, len(run), run[0], run[-1], None if ip is None else ip in used] += 1
                used.add(ip)
            run = [] if kind != "fail" else run + [at] if run and at - run[-1] < 2 else [at]
    found = accounts.takeovers(_timed(spark, rows, "user_id long, ip string, event_type string, ts long"), block="5 seconds")
    got = found.select("user_id", *_seconds("login_time"), "ip", "failures", *_seconds("first_fail_time", "last_fail_time"), "known_ip")
    assert Counter(map(tuple, got.collect())) == want and len(want) > 50


def test_accounts_linked_by_a_long_chain(spark):
    chain = [(i, f"ip{i // 2}") for i in range(300)] + [(i, f"ip{(i + 1) // 2 + 1000}") for i in range(300)]
    alone = [(1000, "x"), (1000, "y"), (1001, None), (1002, None), (1003, ""), (1004, ""), (None, "ip3"), (None, "x")]
    got = accounts.linked_accounts(spark.createDataFrame(chain + alone + chain[:9], "user_id long, ip string")).collect()
    assert sorted(map(tuple, got)) == [(i, 0, 300, 150 + 151) for i in range(300)]
    assert accounts.linked_accounts(spark.createDataFrame(alone, "user_id long, ip string")).count() == 0


def test_latest_value_over_many_blocks(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(3000), rng.choice([None, None, rng.randrange(99)])) for _ in range(900)]
    got = with_latest(spark.createDataFrame(rows, "k string, t long, v long"), "k", "v", block="1 ms").collect()
    want = [(k, t, v, max((x for key, at, x in rows if key == k and at <= t and x is not None), default=None)) for k, t, v in rows]
    assert Counter(map(tuple, got)) == Counter(want)


def test_installs_are_credited_to_the_latest_click(spark):
    day = 86400
    rows = [("a", "CLICK", "y", 0), ("a", "CLICK", "x", 0), ("a", "INSTALL", "z", 0), ("a", "INSTALL", "z", 3 * day), ("a", "INSTALL", "z", 3 * day),
            ("a", "CLICK", "y", 3 * day + 1), ("b", "INSTALL", "z", 5), ("b", "CLICK", "x", 6), ("b", "Click", "x", 1), ("a", "INSTALL", "z", -1)]
    installs = marketing.credited_installs(_timed(spark, rows, "user_id string, behavior string, channel string, ts long"))
    got = {(str(r.day), r.click_channel): (r.installs, r.mean_delay_s) for r in marketing.attribution(installs).collect()}
    assert got == {("1970-01-01", "x"): (1, 0.0), ("1970-01-04", "x"): (2, 3.0 * day), ("1970-01-01", None): (1, None), ("1969-12-31", None): (1, None)}


def test_item_pages_and_moves_at_the_edges(spark):
    urls = ["/item/007?a=/item/9", "/item/7", "/item/", "/item/7/", "/item/99999999999999999999", "/item/7\n", "/Item/7", "/item/8"]
    requests = _timed(spark, [("GET", u, 0) for u in urls] + [("POST", "/item/7", 0)], "method string, url string, ts long")
    views = [(1, 7, " pv", 0), (None, 7, "pv", 86399), (1, 7, "PV", 0), (1, 9, "pv", 86400)]
    events = _timed(spark, views, "user_id long, item_id long, behavior string, ts long")
    audit = {(r.day.day, r.item_id): (r.requests, r.page_views) for r in traffic.item_page_audit(requests, events).collect()}
    assert audit == {(1, 7): (2, 2), (1, 8): (1, 0), (2, 9): (0, 1)}
    steps = [(1, 5, 0), (1, 5, 0), (1, 6, 1800), (1, 7, 3601), (1, 7, 3602), (1, 5, 3602), (2, 5, 0), (2, 4, 0), (None, 5, 0), (None, 6, 1)]
    moves = traffic.next_items(_timed(spark, steps, "user_id long, item_id long, ts long"))
    assert sorted(map(tuple, moves.collect())) == [(4, 1, 5, 1, 1.0), (5, 1, 6, 1, 0.5), (5, 2, 7, 1, 0.5), (7, 1, 5, 1, 1.0)]


def test_figures_are_restated_as_late_views_arrive(spark):
    rng, rows = random.Random(4), []
    for i in range(3000):
        rows.append((3 * i, rng.choice([1, 2, 3, 4, 5, None]), rng.choice(["pv", "pv ", "buy"]), i * 12 - rng.choice([0, 0, 30, 4000, 9000])))
    want, clock, seen = {}, -10**9, {}
    for _, user, kind, t in rows:
        clock = max(clock, t)
        if kind.strip() == "pv":
            seen.setdefault(t // 3600, []).append(user)
            hour = seen[t // 3600]
            want[t // 3600, clock // 3600] = len(hour), len(set(hour) - {None})
    rng.shuffle(rows)
    found = arrival.restated_traffic(spark.createDataFrame(rows, "ingest_seq long, user_id long, behavior string, ts long"), block_rows=500)
    got = {(r.h // 3600, r.l // 3600): (r.page_views, r.visitors) for r in found.select(
        F.unix_seconds("hour").alias("h"), F.unix_seconds("loaded_hour").alias("l"), "page_views", "visitors").collect()}
    assert got == want and len(want) > 15


def test_alert_feed_holds_what_the_single_jobs_find(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed = jobs.alert_feed_job(spark, data_dir, str(tmp_path / "feed"))
    jobs.ad_geo_job(spark, data_dir, str(tmp_path / "ads"))
    warned = spark.read.parquet(latest_version(spark, str(tmp_path / "ads" / "blacklist")))
    orders, matched = (job(spark, data_dir, str(tmp_path / job.__name__)) for job in (jobs.order_status_job, jobs.tx_match_job))
    logins = jobs.login_fail_job(spark, data_dir, str(tmp_path / "logins"))
    want = Counter(("blacklist", str(r.user_id), r.warning_time) for r in warned.collect())
    want += Counter(("login_fail", str(r.user_id), r.last_fail_time) for r in logins.collect())
    due = orders.where("status <> 'paid'").withColumn("at", F.coalesce(F.col("create_time") + F.expr("INTERVAL 900 SECONDS"), "pay_time"))
    want += Counter((r.status, str(r.order_id), r["at"]) for r in due.collect())
    want += Counter((r.status, r.tx_id, r.pay_time or r.receipt_time) for r in matched.where("status <> 'matched'").collect())
    assert Counter(map(tuple, feed.collect())) == want and len({kind for kind, *_ in want}) >= 6
    run = latest_version(spark, str(tmp_path / "feed" / "alerts"))
    assert spark.read.parquet(f"{run}/kind=timeout").count() == orders.where("status = 'timeout'").count()
