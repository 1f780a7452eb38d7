"""Operators that depend on the order of arrival equal a plain loop over the rows in that order."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.operators.arrival import late_rows, with_latest_before
from eventlens.streaming.first_rankings import hot_urls_stream_early_rankings


@pytest.fixture(scope="module")
def arrived():
    """(ingest_seq, seconds, url) with gaps in the numbers, ties, and rows up to three minutes late."""
    rng, rows, seq, now = random.Random(3), [], 10, 1_700_000_000
    for _ in range(3000):
        seq += rng.choice([1, 1, 1, 2, 5000])
        now += rng.choice([0, 0, 1, 1, 2, 9])
        rows.append((seq, now - rng.choice([0] * 8 + [1, 6, 30, 170]), f"/{rng.choice('aaabbcdefgh')}"))
    return rows


@pytest.mark.parametrize("block_rows", [70, 10_000])
def test_latest_before_in_blocks(spark, arrived, block_rows):
    rows = arrived + [(10**9, None, "/x"), (10**9 + 1, 5, "/x")]
    shuffled = random.Random(1).sample(rows, len(rows))
    got = with_latest_before(spark.createDataFrame(shuffled, "ingest_seq long, t long, url string"), "t", block_rows=block_rows).collect()
    want, latest = {}, None
    for seq, t, _ in rows:
        want[seq] = latest
        latest = t if latest is None else max(latest, t or 0)
    assert {r.ingest_seq: r.latest_before for r in got} == want and len(got) == len(rows)


def test_late_rows_equal_a_loop(spark, arrived):
    events, late, droppable, most, latest = Counter(), Counter(), Counter(), Counter(), 0
    for _, t, _ in arrived:
        hour, lag = t // 3600 * 3600, max(0, latest - t) if latest else 0
        events[hour] += 1
        late[hour] += lag > 5
        droppable[hour] += lag > 65
        most[hour] = max(most[hour], lag * 1000)
        latest = max(latest, t)
    rows = spark.createDataFrame(arrived, "ingest_seq long, t long, url string").select("ingest_seq", F.timestamp_seconds("t").alias("ts"))
    got = late_rows(rows, "5 seconds", "60 seconds", block_rows=100).select(F.unix_seconds("hour").alias("h"), "*").collect()
    assert {r.h: (r.events, r.late, r.droppable, r.max_lag_ms) for r in got} == {h: (events[h], late[h], droppable[h], most[h]) for h in events}
    assert late_rows(rows.limit(0), "5 seconds").count() == 0


def rankings_by_loop(rows, ended=True):
    """Windows of 10 minutes every 5 s, closed by the first request 1 s past their end."""
    counts, closed, out = {}, -1, {}

    def publish(upto):
        for w in [w for w in counts if w <= upto]:
            top = sorted(counts.pop(w).items(), key=lambda x: (-x[1], x[0]))[:5]
            out.update({(w * 5, rank): found for rank, found in enumerate(top, 1)})

    for _, t, url in rows:
        closed = max(closed, (t - 1) // 5)
        publish(closed)
        for w in range(max(t // 5, closed) + 1, t // 5 + 121):
            counts.setdefault(w, Counter())[url] += 1
    if ended:
        publish(10**12)
    return out


def write_log(path, rows):
    """Made-up log lines, each file shuffled; every tenth is followed by a broken one."""
    import datetime as dt
    lines = []
    for seq, t, url in random.Random(2).sample(rows, len(rows)):
        when = dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%d/%m/%Y:%H:%M:%S")
        lines.append((seq, f"1.2.3.4 - - {when} +0000 GET {url}"))
        if seq % 10 == 0:
            lines.append((seq + 0, "broken"))
    pq.write_table(pa.table({"ingest_seq": [s for s, _ in lines], "line": [x for _, x in lines]}), path)


def test_early_rankings_equal_a_loop_over_stops_and_restarts(spark, arrived, tmp_path):
    rows, table = arrived[:1200], tmp_path / "in" / "access_arrivals.parquet"
    table.mkdir(parents=True)
    data, out = str(tmp_path / "in"), str(tmp_path / "out")

    def seen(df):
        return {(r.t, r["rank"]): (r.url, r.requests) for r in df.select("*", F.unix_seconds("window_end").alias("t")).collect()}

    spark.conf.set("eventlens.stream.maxFilesPerTrigger", "1")
    try:
        write_log(table / "a.parquet", rows[1::2][:200] + rows[0:400:2])
        write_log(table / "b.parquet", rows[400:500])
        first = seen(hot_urls_stream_early_rankings(spark, data, out, end_of_input=False))
        assert first == rankings_by_loop(rows[:500], ended=False)
        write_log(table / "c.parquet", rows[500:])
        final = hot_urls_stream_early_rankings(spark, data, out)
        assert seen(final) == rankings_by_loop(rows) and final.count() == len(seen(final))
        assert seen(hot_urls_stream_early_rankings(spark, data, out)) == rankings_by_loop(rows)
        write_log(table / "d.parquet", arrived[1200:1210])
        for _ in range(2):
            with pytest.raises(RuntimeError, match="new input"):
                hot_urls_stream_early_rankings(spark, data, out)
    finally:
        spark.conf.unset("eventlens.stream.maxFilesPerTrigger")
