"""Streaming jobs over the event tables read as file streams.

Every job takes ``(spark, data_dir, output_dir=None, ...)``, runs its
Structured Streaming query over the tables of ``data_dir`` until the input is
used up (closing the last windows with the end-of-input marker, see
``eventlens.streaming.core``), and returns the final content of its result
table. Outputs and checkpoints live under ``output_dir`` (by default a stable
folder below ``spark.checkpoint.dir``), so rerunning resumes from the
checkpoint instead of repeating work. ``end_of_input=False`` leaves the last
windows open, as for an unbounded source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import BITMAP_BITS, BITMAP_SEED, hash_position, seconds_to_ts
from eventlens.operators.marketing import exclude_behavior
from eventlens.operators.payments import pays_of, receipt_rows, status_of
from eventlens.operators.traffic import only_behavior
from eventlens.operators.windows import duration_ms
from eventlens.session import default_output_dir, use_utc
from eventlens.sources import parsers
from eventlens.sources.sinks import write_version
from eventlens.streaming import rules
from eventlens.streaming.core import (
    MARKER_SECONDS,
    log_read,
    log_write,
    path_exists,
    run_to_end,
    table_stream,
)
from eventlens.streaming.ordered import open_log, ordered_handler
from eventlens.streaming.windows import (
    counts_compute,
    latest_results,
    output_paths,
    top_k_compute,
    window_batch_handler,
)



def _before_marker(col: str):
    return F.col(col) < F.timestamp_seconds(F.lit(MARKER_SECONDS))


def _out(spark: SparkSession, job: str, data_dir: str, output_dir: str | None, *settings) -> str:
    use_utc(spark)
    return output_dir or default_output_dir(spark, job, data_dir, *settings)


def _file_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append", partition_by=None):
    def start():
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        if partition_by:
            w = w.partitionBy(partition_by)
        return w.outputMode(mode)
    return start


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _published(current: DataFrame, out: str) -> DataFrame:
    """Write what a revising stream's results come to now, and read it back.

    ``results`` below the output folder has one plain Parquet folder for each run of
    the job; the newest complete one holds the current rows only, for any program
    to read (``read_table_dir`` finds it).
    """
    path = write_version(current, os.path.join(out, "results"))
    return current.sparkSession.read.schema(current.schema).parquet(path)


def _page_view_stream(spark, data_dir, out):
    raw = table_stream(spark, data_dir, "behavior_events", out)
    return only_behavior(raw).select("user_id", "item_id", seconds_to_ts("ts").alias("ts"))


# -- tumbling windows ------------------------------------------------------

def page_views_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      end_of_input: bool = True) -> DataFrame:
    """Page views per UTC hour, each hour appended once the watermark (1 ms) passes its end."""
    out = _out(spark, "page_views_stream", data_dir, output_dir)
    pv = _page_view_stream(spark, data_dir, out)
    counts = (pv.withWatermark("ts", "1 millisecond").groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("page_views"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "page_views"))
    path = os.path.join(out, "page_views")
    run_to_end(spark, _file_sink(counts, path, os.path.join(out, "_checkpoints", "page_views")),
               out, data_dir, ["behavior_events"], end_of_input=end_of_input)
    schema = "window_start timestamp, window_end timestamp, page_views bigint"
    return _read_sink(spark, path, schema).filter(_before_marker("window_start"))


def unique_visitors_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           end_of_input: bool = True) -> DataFrame:
    """Exact distinct page-viewing users per UTC hour, appended once each hour closes.

    Two chained aggregations: (hour, user) groups, then users per hour. State
    per hour lives only until the watermark passes the hour's end.
    """
    out = _out(spark, "unique_visitors_stream", data_dir, output_dir)
    pv = _page_view_stream(spark, data_dir, out)
    per_user = (pv.withWatermark("ts", "1 millisecond")
                .groupBy(F.window("ts", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("n")))
    per_hour = per_user.groupBy("w").agg(F.count("user_id").alias("visitors")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visitors")
    path = os.path.join(out, "unique_visitors")
    run_to_end(spark, _file_sink(per_hour, path, os.path.join(out, "_checkpoints", "unique_visitors")),
               out, data_dir, ["behavior_events"], end_of_input=end_of_input)
    schema = "window_start timestamp, window_end timestamp, visitors bigint"
    return _read_sink(spark, path, schema).filter(_before_marker("window_start"))


def running_visitors_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            end_of_input: bool = True, bits: int = BITMAP_BITS, seed: int = BITMAP_SEED) -> DataFrame:
    """Hashed visitors per UTC hour with early results at every trigger.

    The per-hour bitmap is split into Spark's 32768-bit bitmap buckets; an
    update-mode aggregation keeps one bitmap per (hour, bucket) in state and
    emits the buckets that changed. Each trigger logs the changed buckets' bit
    counts; an hour's so-far count is the sum of its buckets' latest counts.
    """
    out = _out(spark, "running_visitors_stream", data_dir, output_dir, bits, seed)
    pv = _page_view_stream(spark, data_dir, out).filter(F.col("user_id").isNotNull())
    pos = hash_position("user_id", bits, seed)
    bitmaps = (pv.select("ts", pos.alias("pos")).withWatermark("ts", "1 millisecond")
               .groupBy(F.window("ts", "1 hour").alias("w"), F.bitmap_bucket_number("pos").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("pos")).alias("bm")))
    root = os.path.join(out, "bucket_counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log_write(batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                               "bucket", F.bitmap_count("bm").alias("bits_set")), root, batch_id)

    def start():
        return (bitmaps.writeStream.foreachBatch(handle).outputMode("update")
                .option("checkpointLocation", os.path.join(out, "_checkpoints", "running_visitors")))
    run_to_end(spark, start, out, data_dir, ["behavior_events"], end_of_input=end_of_input)
    log = log_read(spark, root, "window_start timestamp, window_end timestamp, bucket bigint, bits_set bigint")
    latest = log.groupBy("window_start", "window_end", "bucket").agg(F.max_by("bits_set", "_batch").alias("n"))
    so_far = latest.groupBy("window_start", "window_end").agg(F.sum("n").cast("bigint").alias("so_far"))
    return _published(so_far.filter(_before_marker("window_start")), out)


# -- stream-stream joins ----------------------------------------------------

def _pay_receipt_streams(spark, data_dir, out):
    orders = table_stream(spark, data_dir, "order_events", out).select(
        "order_id", "event_type", "tx_id", seconds_to_ts("ts").alias("ts"))
    pays = pays_of(orders).withWatermark("pay_time", "1 millisecond")
    recs = receipt_rows(table_stream(spark, data_dir, "receipts", out).select(
        "tx_id", "pay_channel", seconds_to_ts("ts").alias("ts")))
    recs = recs.withColumnRenamed("tx_id", "r_tx_id").withWatermark("receipt_time", "1 millisecond")
    return pays, recs


def _within(pays, recs, tolerance_s: int):
    return ((pays["tx_id"] == recs["r_tx_id"])
            & (recs["receipt_time"] >= pays["pay_time"] - F.expr(f"INTERVAL {tolerance_s} SECONDS"))
            & (recs["receipt_time"] <= pays["pay_time"] + F.expr(f"INTERVAL {tolerance_s} SECONDS")))


def pay_receipt_pairs_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             end_of_input: bool = True, tolerance_s: int = 5) -> DataFrame:
    """Every pay-receipt pair of one tx_id within the tolerance, emitted as both sides arrive.

    A stream-stream inner join with a time-range condition; each side's state
    is dropped once the watermark passes its time plus the tolerance.
    """
    out = _out(spark, "pay_receipt_pairs_stream", data_dir, output_dir, tolerance_s)
    pays, recs = _pay_receipt_streams(spark, data_dir, out)
    pairs = pays.join(recs, _within(pays, recs, tolerance_s), "inner").select(
        "order_id", "tx_id", "pay_time", "pay_channel", "receipt_time")
    path = os.path.join(out, "pairs")
    run_to_end(spark, _file_sink(pairs, path, os.path.join(out, "_checkpoints", "pairs")), out, data_dir,
               ["order_events", "receipts"], end_of_input=end_of_input)
    schema = "order_id bigint, tx_id string, pay_time timestamp, pay_channel string, receipt_time timestamp"
    return _read_sink(spark, path, schema)


def reconcile_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     end_of_input: bool = True, tolerance_s: int = 5) -> DataFrame:
    """Matched pairs as they meet, and each unmatched side once the watermark passes it plus the tolerance.

    A stream-stream full outer join; its rows are labelled and written to one
    output folder per status (matched, unmatched_pay, unmatched_receipt).
    """
    out = _out(spark, "reconcile_stream", data_dir, output_dir, tolerance_s)
    pays, recs = _pay_receipt_streams(spark, data_dir, out)
    joined = pays.join(recs, _within(pays, recs, tolerance_s), "full_outer")
    status = (F.when(F.col("order_id").isNotNull() & F.col("r_tx_id").isNotNull(), "matched")
              .when(F.col("order_id").isNotNull(), "unmatched_pay").otherwise("unmatched_receipt"))
    rows = joined.select(F.coalesce("tx_id", "r_tx_id").alias("tx_id"), status.alias("status"), "order_id",
                         "pay_time", "pay_channel", "receipt_time")
    path = os.path.join(out, "reconciliation")
    run_to_end(spark, _file_sink(rows, path, os.path.join(out, "_checkpoints", "reconciliation"),
                                 partition_by="status"), out, data_dir, ["order_events", "receipts"], end_of_input=end_of_input)
    schema = ("tx_id string, order_id bigint, pay_time timestamp, pay_channel string, receipt_time timestamp, "
              "status string")
    return _read_sink(spark, path, schema).select(
        "tx_id", "status", "order_id", "pay_time", "pay_channel", "receipt_time")


# -- sliding windows on the pane log -----------------------------------------

def _sliding_job(spark, out, data_dir, name, events, keys, keys_ddl, size, slide, delay, compute_fn, tables,
                 end_of_input, revise=False):
    slide_ms = duration_ms(slide)
    n = duration_ms(size) // slide_ms
    pane_root, result_root, checkpoint = output_paths(out, name)
    handler = window_batch_handler(spark, keys, keys_ddl, slide_ms, n, pane_root, result_root, compute_fn(n), delay, revise)

    def start():
        return events.select(*keys, "ts").writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    run_to_end(spark, start, out, data_dir, tables, end_of_input=end_of_input, keyed_state=False)
    return result_root, slide_ms, n


def hot_items_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3,
                     size="1 hour", slide="5 seconds", end_of_input: bool = True) -> DataFrame:
    """Top ``k`` items per sliding window, appended once per window as event time passes its end."""
    out = _out(spark, "hot_items_stream", data_dir, output_dir, k, size, slide)
    pv = _page_view_stream(spark, data_dir, out).select("item_id", "ts")
    root, slide_ms, _ = _sliding_job(spark, out, data_dir, "hot_items", pv, ["item_id"], "item_id bigint", size, slide,
                                     "1 millisecond", lambda n: top_k_compute(n, k, "views"),
                                     ["behavior_events"], end_of_input)
    res = latest_results(spark, root, "w bigint, rank int, item_id bigint, views bigint", slide_ms)
    return res.select(F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"), "rank", "item_id", "views")


def _url_requests(spark, data_dir, out):
    lines = table_stream(spark, data_dir, "access_log", out)
    return parsers.annotate_access_log(lines)


def hot_urls_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5,
                    size="10 minutes", slide="5 seconds", disorder="1 second", lateness="60 seconds",
                    end_of_input: bool = True) -> DataFrame:
    """Top ``k`` URLs per sliding window, published early and revised by late requests.

    Pane counts stay open for ``disorder + lateness`` of event time; every
    trigger re-ranks the windows whose panes changed, always over the whole
    window. Rejected lines go to a quarantine table by a second query.
    Returns the current rankings: each window's latest revision.
    """
    out = _run_hot_urls(spark, data_dir, output_dir, k, size, slide, disorder, lateness, end_of_input)
    slide_ms = duration_ms(slide)
    res = latest_results(spark, os.path.join(out, "hot_urls"), "w bigint, rank int, url string, requests bigint",
                         slide_ms)
    current = res.select(F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"), "rank", "url", "requests")
    return _published(current, out)


def hot_urls_revision_log(spark: SparkSession, data_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Every ranking the streaming hot-URLs job published, early and revised, with its revision number."""
    out = _run_hot_urls(spark, data_dir, output_dir, **params)
    slide_ms = duration_ms(params.get("slide", "5 seconds"))
    log = log_read(spark, os.path.join(out, "hot_urls"), "w bigint, rank int, url string, requests bigint")
    return log.filter(F.col("w") * slide_ms <= MARKER_SECONDS * 1000).select(
        F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"), "rank", "url", "requests",
        F.col("_batch").alias("revision"))


def _run_hot_urls(spark, data_dir, output_dir=None, k=5, size="10 minutes", slide="5 seconds",
                  disorder="1 second", lateness="60 seconds", end_of_input=True) -> str:
    out = _out(spark, "hot_urls_stream", data_dir, output_dir, k, size, slide, disorder, lateness)
    annotated = _url_requests(spark, data_dir, out)
    rejected = parsers.rejected_rows(annotated, "access").filter(~F.col("line").endswith("\u0000end-of-input"))
    run_to_end(spark, _file_sink(rejected, os.path.join(out, "quarantine"), os.path.join(out, "_checkpoints", "q")),
               out, data_dir, [], end_of_input=False)
    requests = parsers.valid_rows(annotated, ["url", "ts"])
    delay_s = (duration_ms(disorder) + duration_ms(lateness)) / 1000
    _sliding_job(spark, out, data_dir, "hot_urls", requests, ["url"], "url string", size, slide, f"{delay_s} seconds",
                 lambda n: top_k_compute(n, k, "requests"), ["access_log"], end_of_input, revise=True)
    return out


def _marketing_events(spark, data_dir, out):
    raw = table_stream(spark, data_dir, "marketing_events", out)
    return exclude_behavior(raw)


def marketing_channel_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, size="1 hour",
                          slide="10 seconds", end_of_input: bool = True) -> DataFrame:
    """Non-uninstall marketing events per channel and behaviour per sliding window, appended as windows close."""
    out = _out(spark, "marketing_channel_job", data_dir, output_dir, size, slide)
    events = _marketing_events(spark, data_dir, out).select("channel", "behavior", "ts")
    keys = ["channel", "behavior"]
    root, slide_ms, n = _sliding_job(spark, out, data_dir, "by_channel", events, keys, "channel string, behavior string",
                                     size, slide, "1 millisecond", lambda n: counts_compute(n, "events"),
                                     ["marketing_events"], end_of_input)
    res = latest_results(spark, root, "channel string, behavior string, events bigint, w bigint", slide_ms)
    return res.select(F.timestamp_millis((F.col("w") - n) * slide_ms).alias("window_start"),
                      F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"), "channel", "behavior", "events")


def marketing_total_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, size="1 hour",
                        slide="10 seconds", end_of_input: bool = True) -> DataFrame:
    """Non-uninstall marketing events over all channels per sliding window, appended as windows close."""
    out = _out(spark, "marketing_total_job", data_dir, output_dir, size, slide)
    events = _marketing_events(spark, data_dir, out).select("ts")
    root, slide_ms, n = _sliding_job(spark, out, data_dir, "total", events, [], "", size, slide, "1 millisecond",
                                     lambda n: counts_compute(n, "events"), ["marketing_events"], end_of_input)
    res = latest_results(spark, root, "events bigint, w bigint", slide_ms)
    return res.select(F.timestamp_millis((F.col("w") - n) * slide_ms).alias("window_start"),
                      F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"), "events")


# -- per-key rules in event-time order ----------------------------------------

def _rule_job(spark, out, data_dir, name, events, rule, open_schema, delay, tables, end_of_input):
    handler = ordered_handler(spark, rule, open_log(out, name), open_schema, delay)

    def start():
        return events.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(out, "_checkpoints", name))
    run_to_end(spark, start, out, data_dir, tables, end_of_input=end_of_input, keyed_state=False)


def _login_stream(spark, data_dir, out):
    raw = table_stream(spark, data_dir, "login_events", out)
    return raw.select("user_id", "event_type", "ip", seconds_to_ts("ts").alias("ts"))


LOGINS = "user_id bigint, event_type string, ip string, ts timestamp"


def login_failures_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None, delay="5 seconds",
                          end_of_input: bool = True) -> DataFrame:
    """Warnings for a failure following the user's previous attempt, also failed, within 2 s.

    Attempts wait until the watermark (``delay`` of disorder) passes them, then
    are matched in event-time order; a warning is appended once and never revised.
    """
    out = _out(spark, "login_failures_stream", data_dir, output_dir, delay)
    root = os.path.join(out, "alerts")
    _rule_job(spark, out, data_dir, "alerts", _login_stream(spark, data_dir, out), rules.adjacent_failures(root), LOGINS, delay,
              ["login_events"], end_of_input)
    return log_read(spark, root, "user_id bigint, first_fail_time timestamp, last_fail_time timestamp, "
                                 "message string").drop("_batch")


def login_failure_bursts_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                delay="5 seconds", end_of_input: bool = True) -> DataFrame:
    """Failure bursts per user, each emitted once the watermark passes its first failure plus 2 s."""
    out = _out(spark, "login_failure_bursts_stream", data_dir, output_dir, delay)
    root = os.path.join(out, "bursts")
    _rule_job(spark, out, data_dir, "bursts", _login_stream(spark, data_dir, out), rules.failure_bursts(root), LOGINS + ", n bigint",
              delay, ["login_events"], end_of_input)
    return log_read(spark, root, "user_id bigint, first_fail_time timestamp, last_fail_time timestamp, "
                                 "failures bigint").drop("_batch")


ORDERS = "order_id bigint, event_type string, tx_id string, ts timestamp"


def _order_job(spark, out, data_dir, name, rule, end_of_input):
    events = table_stream(spark, data_dir, "order_events", out).select("order_id", "event_type", "tx_id", seconds_to_ts("ts").alias("ts"))
    _rule_job(spark, out, data_dir, name, events, rule, ORDERS, "1 millisecond", ["order_events"], end_of_input)


def order_pay_within_timeout_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                    end_of_input: bool = True) -> DataFrame:
    """Each create paired with the order's next pay within 15 minutes; timeouts to a side output.

    Matched rows go out when the watermark passes the pay; a timeout is final once
    it passes the create time plus 15 minutes. One folder per status.
    """
    out = _out(spark, "order_pay_within_timeout_stream", data_dir, output_dir)
    root = os.path.join(out, "pattern")
    _order_job(spark, out, data_dir, "pattern", rules.create_then_pay(root), end_of_input)
    return log_read(spark, root, "order_id bigint, create_time timestamp, pay_time timestamp", routed=True).select(
        "order_id", "create_time", "pay_time", F.when(F.col("pay_time").isNull(), "timeout").otherwise("matched").alias("status"))


def order_deadline_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          end_of_input: bool = True) -> DataFrame:
    """One verdict per created order, when event time reaches its deadline or a pay comes first."""
    out = _out(spark, "order_deadline_stream", data_dir, output_dir)
    root = os.path.join(out, "verdicts")
    _order_job(spark, out, data_dir, "verdicts", rules.deadline_verdict(spark, root), end_of_input)
    return log_read(spark, root, rules.VERDICTS).where("status is not null").drop("_batch")


def order_status_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        end_of_input: bool = True) -> DataFrame:
    """Status transitions per order as they happen; returns the latest status per order.

    Transitions are appended with the create and pay times that led to them. The
    current status follows from an order's earliest times, so it is right also
    for orders that go on after their state has expired.
    """
    out = _out(spark, "order_status_stream", data_dir, output_dir)
    root = os.path.join(out, "transitions")
    _order_job(spark, out, data_dir, "transitions", rules.status_transitions(spark, root), end_of_input)
    times = log_read(spark, root, rules.TRANSITIONS).where("status is not null").groupBy("order_id").agg(
        F.min("create_time").alias("create_time"), F.min("pay_time").alias("pay_time"))
    status = status_of("create_time", "pay_time", duration_ms("15 minutes") * 1000)
    return _published(times.select("order_id", status.alias("status"), "create_time", "pay_time"), out)


def ad_geo_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None, max_clicks: int = 100,
                  size="1 hour", slide="5 seconds", end_of_input: bool = True) -> DataFrame:
    """Click cap per user, ad and UTC day, blacklist warnings, and passed clicks per province per sliding window.

    The cap counts each (user, ad, day) in event-time order and forgets it when
    the day is over; each micro-batch logs its warnings and adds its passed clicks
    to province pane counts, from which the windows that became complete are counted.
    """
    out = _out(spark, "ad_geo_stream", data_dir, output_dir, max_clicks, size, slide)
    clicks = table_stream(spark, data_dir, "ad_clicks", out).select("user_id", "ad_id", "province", "city", seconds_to_ts("ts").alias("ts"))
    slide_ms = duration_ms(slide)
    n = duration_ms(size) // slide_ms
    pane_root, result_root = output_paths(out, "province_clicks")[:2]
    windows = window_batch_handler(spark, ["province"], "province string", slide_ms, n, pane_root, result_root, counts_compute(n, "clicks"))
    _rule_job(spark, out, data_dir, "province_clicks", clicks, rules.click_cap(os.path.join(out, "blacklist"), windows, max_clicks),
              "user_id bigint, ad_id bigint, province string, city string, ts timestamp, n bigint", "1 millisecond", ["ad_clicks"], end_of_input)
    res = latest_results(spark, result_root, "province string, clicks bigint, w bigint", slide_ms)
    return res.select(F.timestamp_millis((F.col("w") - n) * slide_ms).alias("window_start"),
                      F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"), "province", "clicks")


def ad_geo_stream_blacklist(spark: SparkSession, data_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """The blacklist side output of ``ad_geo_stream`` (running the job if needed)."""
    out = _out(spark, "ad_geo_stream_blacklist", data_dir, output_dir, *sorted(params.items()))
    ad_geo_stream(spark, data_dir, out, **params)
    return log_read(spark, os.path.join(out, "blacklist"),
                    "user_id bigint, ad_id bigint, day date, warning_time timestamp, message string").drop("_batch")
