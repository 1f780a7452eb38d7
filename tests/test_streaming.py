"""Streaming jobs equal their batch forms when no row is late.

The tables are replayed as several files in event-time order, one file per
micro-batch, so windows, timers and per-key state cross micro-batch
boundaries. One job is also stopped before the end of input and resumed from
its checkpoint.
"""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventlens.plans import logins, marketing, orders, traffic
from eventlens.sources.sinks import read_table_dir
from eventlens.streaming import jobs as streams

TABLES = ["behavior_events", "access_log", "marketing_events", "ad_clicks", "login_events", "order_events",
          "receipts"]


def _split_copy(src: str, parts: int = 4) -> str:
    """Copy each table as ``parts`` files in event-time order, oldest first."""
    dst = tempfile.mkdtemp(prefix="eventlens-replay-")
    for t in TABLES:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        if "ts" in table.column_names:
            table = table.sort_by("ts")
        out = os.path.join(dst, f"{t}.parquet")
        os.makedirs(out)
        step = -(-table.num_rows // parts)
        for i in range(parts):
            path = os.path.join(out, f"part-{i}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (time.time() + i, time.time() + i))
    return dst


@pytest.fixture(scope="module")
def replay_dir(sf001):
    return _split_copy(sf001)


@pytest.fixture()
def one_file_per_batch(spark):
    spark.conf.set("eventlens.stream.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("eventlens.stream.maxFilesPerTrigger")


def _same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


CASES = [
    (streams.page_views_stream, traffic.page_views_hourly),
    (streams.unique_visitors_stream, traffic.unique_visitors_hourly),
    (streams.running_visitors_stream, traffic.hashed_visitors_hourly),
    (streams.hot_items_stream, traffic.hot_items),
    (streams.hot_urls_stream, traffic.hot_urls),
    (streams.marketing_total_job, marketing.marketing_total),
    (streams.ad_geo_stream, marketing.ad_clicks_by_province),
    (streams.login_failures_stream, logins.consecutive_login_failures),
    (streams.login_failure_bursts_stream, logins.login_failure_bursts),
    (streams.order_pay_within_timeout_stream, orders.order_pay_within_timeout),
    (streams.order_deadline_stream, orders.order_deadline_check),
    (streams.order_status_stream, orders.order_payment_status),
    (streams.reconcile_stream, orders.pay_receipt_reconcile),
    (streams.pay_receipt_pairs_stream, orders.pay_receipt_pairs),
]


@pytest.mark.parametrize("stream,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch_over_micro_batches(spark, replay_dir, sf001, one_file_per_batch, stream, batch):
    out = tempfile.mkdtemp(prefix="eventlens-stream-")
    assert _same(stream(spark, replay_dir, out), batch(spark, sf001))


def test_resume_from_checkpoint(spark, replay_dir, sf001, one_file_per_batch):
    out = tempfile.mkdtemp(prefix="eventlens-resume-")
    partial = streams.marketing_channel_job(spark, replay_dir, out, end_of_input=False).count()
    final = streams.marketing_channel_job(spark, replay_dir, out)
    assert partial < final.count()
    assert _same(final, marketing.marketing_by_channel(spark, sf001))


@pytest.mark.parametrize("stream,batch", CASES[2:5:2] + [(streams.order_status_stream, orders.order_payment_status)], ids=["visitors", "urls", "orders"])
def test_any_program_can_read_current_results(spark, replay_dir, sf001, one_file_per_batch, tmp_path, stream, batch):
    early = stream(spark, replay_dir, str(tmp_path), end_of_input=False)
    assert _same(read_table_dir(spark, str(tmp_path / "results")), early)
    stream(spark, replay_dir, str(tmp_path))
    newest = sorted(p for p in (tmp_path / "results").iterdir() if (p / "_SUCCESS").exists())[-1]
    got, want = pq.read_table(newest).num_rows, batch(spark, sf001)
    assert got == want.count() and _same(spark.read.parquet(str(newest)), want)


def test_revision_log_ends_at_current_rankings(spark, replay_dir, one_file_per_batch):
    out = tempfile.mkdtemp(prefix="eventlens-revisions-")
    current = streams.hot_urls_stream(spark, replay_dir, out)
    log = streams.hot_urls_revision_log(spark, replay_dir, out)
    assert log.select("window_end").distinct().count() == current.select("window_end").distinct().count()
    assert log.count() >= current.count()


def _arrival_copy(src: str, tables: list[str], parts: int = 5) -> str:
    """Copy tables as ``parts`` files in stored (arrival) order, so rows can be late."""
    dst = tempfile.mkdtemp(prefix="eventlens-arrival-")
    for t in tables:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        out = os.path.join(dst, f"{t}.parquet")
        os.makedirs(out)
        step = -(-table.num_rows // parts)
        for i in range(parts):
            path = os.path.join(out, f"part-{i}.parquet")
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (time.time() + i, time.time() + i))
    return dst


def _late_rows(src: str, table: str, delay_s: float) -> list[dict]:
    """Rows whose ts lies more than ``delay_s`` below the largest ts before them in stored order."""
    rows = pq.read_table(os.path.join(src, f"{table}.parquet")).to_pylist()
    late, top = [], None
    for r in rows:
        if top is not None and r["ts"] < top - delay_s:
            late.append(r)
        top = r["ts"] if top is None else max(top, r["ts"])
    return late


def test_late_rows_only_touch_their_own_windows(spark, odd, one_file_per_batch):
    import calendar
    replay = _arrival_copy(odd, ["behavior_events"])
    late = Counter(r["ts"] // 3600 * 3600 for r in _late_rows(odd, "behavior_events", 0.001)
                   if (r["behavior"] or "").strip(" ") == "pv")
    got = {calendar.timegm(r.window_start.timetuple()): r.page_views for r in
           streams.page_views_stream(spark, replay, tempfile.mkdtemp(prefix="eventlens-late-")).collect()}
    want = {calendar.timegm(r.window_start.timetuple()): r.page_views
            for r in traffic.page_views_hourly(spark, odd).collect()}
    assert late, "the arrival-order replay should hold late rows"
    for hour, count in want.items():
        assert count - late[hour] <= got.get(hour, 0) <= count, hour


def test_late_logins_only_touch_their_own_users(spark, odd, one_file_per_batch):
    replay = _arrival_copy(odd, ["login_events"])
    late_users = {r["user_id"] for r in _late_rows(odd, "login_events", 5)}
    got = Counter(tuple(r) for r in streams.login_failures_stream(
        spark, replay, tempfile.mkdtemp(prefix="eventlens-late-")).collect() if r.user_id not in late_users)
    want = Counter(tuple(r) for r in logins.consecutive_login_failures(spark, odd).collect()
                   if r.user_id not in late_users)
    assert got == want


def test_orders_that_go_on_for_days(spark, tmp_path, one_file_per_batch):
    import pyarrow as pa
    day, table = 86400, tmp_path / "in" / "order_events.parquet"
    table.mkdir(parents=True)
    events = [(1, "create", None, 1000), (2, "create", None, 1000), (2, "pay", "a", 1100), (3, "pay", "b", 1000),
              (9, "create", None, 2 * day), (9, "pay", "z", 2 * day + 5),
              (1, "pay", "c", 3 * day), (2, "create", None, 3 * day), (3, "create", None, 3 * day + 1), (8, "create", None, 3 * day + 9)]
    for i, part in enumerate((events[:4], events[4:6], events[6:])):
        path = table / f"{i}.parquet"
        pq.write_table(pa.table(dict(zip(("order_id", "event_type", "tx_id", "ts"), map(list, zip(*part))))), path)
        os.utime(path, (time.time() + i, time.time() + i))
    schema = "order_id bigint, event_type string, tx_id string, ts bigint"
    spark.createDataFrame(events, schema).coalesce(1).write.parquet(str(tmp_path / "whole" / "order_events.parquet"))
    for stream, batch in ((streams.order_status_stream, orders.order_payment_status), (streams.order_deadline_stream, orders.order_deadline_check)):
        assert _same(stream(spark, str(tmp_path / "in"), str(tmp_path / stream.__name__)), batch(spark, str(tmp_path / "whole")))
