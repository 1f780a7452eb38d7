"""Whole jobs: quarantine law, reruns supersede earlier outputs, routing, publishing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from eventlens.jobs import batch as jobs
from eventlens.plans import ingest, orders
from eventlens.sources.sinks import latest_version, read_table_dir
from eventlens.sources.staging import quarantine


def _data(folder="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_quarantine_law(spark):
    data_dir = _data("odd")
    rejected = {r.source: r["count"] for r in ingest.ingest_quarantine(spark, data_dir).groupBy("source").count().collect()}
    lines = {r.feed: r["count"] for r in spark.read.parquet(os.path.join(data_dir, "feed_lines.parquet"))
             .groupBy("feed").count().collect()}
    parsed = {
        "behavior": ingest.parse_behavior_lines, "ad_click": ingest.parse_ad_click_lines,
        "login": ingest.parse_login_lines, "order": ingest.parse_order_lines, "receipt": ingest.parse_receipt_lines,
    }
    for feed, fn in parsed.items():
        assert fn(spark, data_dir).count() + rejected.get(feed, 0) == lines[feed]
    access = spark.read.parquet(os.path.join(data_dir, "access_log.parquet")).count()
    assert ingest.parse_access_log(spark, data_dir).count() + rejected.get("access", 0) == access


def test_rerun_supersedes(spark):
    out = tempfile.mkdtemp(prefix="eventlens-job-")
    first = jobs.page_view_job(spark, _data(), out).count()
    second = jobs.page_view_job(spark, _data(), out).count()
    assert first == second == read_table_dir(spark, os.path.join(out, "page_views")).count()
    assert latest_version(spark, os.path.join(out, "page_views")).endswith(
        sorted(os.listdir(os.path.join(out, "page_views")))[-1])
    rejected = quarantine(spark, out, "behavior")
    assert rejected.count() > 0 and rejected.filter(F.col("source") != "behavior").count() == 0
    assert rejected.count() == ingest.ingest_quarantine(spark, _data()).filter(F.col("source") == "behavior").count()


def test_routed_outputs_hold_only_their_status(spark):
    out = tempfile.mkdtemp(prefix="eventlens-route-")
    union = orders.order_status_routed(spark, _data(), out)
    run = latest_version(spark, os.path.join(out, "status"))
    for status in ["paid", "paid_late", "timeout", "pay_without_create"]:
        part = spark.read.parquet(os.path.join(run, f"status={status}"))
        assert part.count() == union.filter(F.col("status") == status).count()
    assert union.count() == orders.order_payment_status(spark, _data()).count()


def test_publish_keeps_lines_exact(spark):
    out = tempfile.mkdtemp(prefix="eventlens-publish-")
    got = sorted(r.value for r in jobs.behavior_replay_publish_job(spark, _data("odd"), out).collect())
    want = sorted(r.line for r in spark.read.parquet(os.path.join(_data("odd"), "feed_lines.parquet"))
                  .filter("feed = 'behavior'").collect())
    assert got == want


def test_command_line_runs_a_job(spark, capsys):
    from eventlens.jobs.__main__ import main
    out = tempfile.mkdtemp(prefix="eventlens-cli-")
    assert main(["page_view_job", "--input", _data(), "--output", out, "--param", "size=1 hour"]) == 0
    assert "page_view_job:" in capsys.readouterr().out
    assert read_table_dir(spark, os.path.join(out, "page_views")).count() > 0


def test_console_results_and_csv_publishing(spark, capsys):
    from eventlens.sources.sinks import publish_lines, write_results
    df = spark.createDataFrame([(1, "pv"), (2, "buy")], "user_id long, behavior string")
    assert write_results(df, format="console", label="made-up rows") is None
    assert "made-up rows" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="eventlens-publish-")
    path = publish_lines(df, F.to_csv(F.struct("user_id", "behavior")), "text", out)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["1,pv", "2,buy"]


def test_parsing_writes_its_rejected_lines(spark):
    out = tempfile.mkdtemp(prefix="eventlens-parse-")
    ingest.parse_login_lines(spark, _data("odd"), out)
    ingest.parse_access_log(spark, _data("odd"), out)
    whole = ingest.ingest_quarantine(spark, _data("odd"), out)
    assert read_table_dir(spark, os.path.join(out, "quarantine")).count() == whole.count()
    for name in ("login", "access"):
        want = sorted(r.line for r in whole.filter(F.col("source") == name).collect())
        assert want and sorted(r.line for r in quarantine(spark, out, name).collect()) == want


def test_published_lines_keep_line_breaks(spark, tmp_path):
    # A made-up feed line with a line break inside.
    spark.createDataFrame([("behavior", "1,2\n3")], "feed string, line string").write.parquet(f"{tmp_path}/in/feed_lines.parquet")
    got = jobs.behavior_replay_publish_job(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert [r.value for r in got] == ["1,2\n3"]
