"""The landing job takes up what arrives while it runs, and neither loses nor repeats lines over a restart."""

from __future__ import annotations

import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventlens.plans import ingest
from eventlens.sources import parsers, tables
from eventlens.streaming import jobs as streams
from eventlens.streaming.landing import feed_landing_job, landed_lines, start_landing


def _expected(spark, data_dir):
    """Lines per source and hour, from the batch parsers."""
    feeds, out = tables.feed_lines(spark, data_dir), Counter()
    typed = {f: parsers.parse_feed(feeds, f) for f in parsers.FEED_LAYOUTS} | {"access": parsers.parse_access_log(tables.access_lines(spark, data_dir))}
    for source, rows in typed.items():
        out.update((source, r.ts.replace(minute=0, second=0, microsecond=0)) for r in rows.select("ts").collect())
    out.update((r.source, None) for r in parsers.access_rejects(tables.access_lines(spark, data_dir)).collect() + parsers.feed_rejects(feeds).collect())
    return out


def _counts(df):
    return Counter({(r.source, r.hour): r.lines for r in df.collect()})


def _wait_for(spark, out, lines):
    until = time.time() + 90
    while time.time() < until:
        try:
            if sum(_counts(landed_lines(spark, out)).values()) >= lines:
                return
        except Exception as error:  # a table can be empty until its first file is committed
            assert "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER" in str(error), error
        time.sleep(1)
    raise AssertionError(f"{lines} lines have not landed: {_counts(landed_lines(spark, out)).total()}")


def test_landing_runs_until_stopped_and_resumes(spark, odd, tmp_path):
    data, out, texts = tmp_path / "in", str(tmp_path / "out"), tmp_path / "texts"
    parts = {}
    for name in ("access_log", "feed_lines"):
        (data / f"{name}.parquet").mkdir(parents=True)
        table = pq.read_table(f"{odd}/{name}.parquet")
        parts[name] = [table.slice(0, 500), table.slice(500, 700), table.slice(1200)]

    def add(i):
        for name, tables_ in parts.items():
            pq.write_table(tables_[i], data / f"{name}.parquet" / f"{i}.parquet")
        return sum(len(t[i]) for t in parts.values())

    landed = add(0)
    queries = start_landing(spark, str(data), out, str(texts), every="1 second")
    try:
        _wait_for(spark, out, landed)
        landed += add(1)
        (texts / "login" / "a.log").write_text("7,1.2.3.4,fail,1748822400\nbroken\n")
        (texts / "access" / "b.log").write_text("1.2.3.4 - - 02/06/2025:00:00:01 +0000 GET /x\n")
        _wait_for(spark, out, landed + 3)
    finally:
        for query in queries:
            query.stop()
    add(2)
    got = _counts(feed_landing_job(spark, str(data), out, str(texts)))
    hour = spark.sql("select timestamp_seconds(1748822400) as t").first().t
    assert got == _expected(spark, odd) + Counter({("login", hour): 1, ("login", None): 1, ("access", hour): 1})
    assert _counts(feed_landing_job(spark, str(data), out, str(texts))) == got
    assert {r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).where("line = 'broken'").collect()} == {"fewer than 4 fields"}
    assert spark.read.parquet(os.path.join(out, "login")).columns == ["user_id", "ip", "event_type", "ts"]


def test_a_closed_stream_refuses_new_input_every_time(spark, odd, tmp_path):
    table = tmp_path / "in" / "behavior_events.parquet"
    table.mkdir(parents=True)
    events = pq.read_table(f"{odd}/behavior_events.parquet").slice(0, 1000)
    pq.write_table(events, table / "a.parquet")
    views = streams.page_views_stream(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert streams.page_views_stream(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect() == views
    pq.write_table(events, table / "b.parquet")
    for _ in range(2):
        with pytest.raises(RuntimeError, match="new input"):
            streams.page_views_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_quarantine_query_agrees(spark, odd, tmp_path):
    rejected = Counter(r.source for r in ingest.ingest_quarantine(spark, odd, str(tmp_path)).collect())
    landed = _counts(feed_landing_job(spark, odd, str(tmp_path / "landing")))
    assert {s: n for (s, hour), n in landed.items() if hour is None} == rejected
