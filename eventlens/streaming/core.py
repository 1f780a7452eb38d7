"""Structured Streaming plumbing shared by the streaming jobs.

Sources. Each event table is read as a file stream with its fixed schema
(``spark.readStream.schema(...).parquet``), unioned with a small *marker*
stream owned by the job. A bounded replay ends by writing an end-of-input
marker row far in the future into that marker stream: it passes every filter,
advances the event-time watermark past all real data, and so closes the last
windows and fires the last timers, just as the end of a bounded input does in
engines that emit a final watermark. Marker rows carry reserved keys and a time
beyond any real window; jobs drop whatever they produce.

Runs. ``run_to_end`` drives a query with ``availableNow`` triggers: once over
the input, then once more after the marker is written. Both runs share one
checkpoint, so a stopped job resumes where it stopped, without losing or
repeating output.

Batch logs. ``foreachBatch`` outputs are written to ``<root>/batch=<id>/
attempt=<uuid>``. A replayed micro-batch whose earlier attempt committed is
skipped, so every batch is written exactly once, and nothing is ever deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.sources.sinks import _fs_list

# Raw schemas of the event tables, by position as stored.
TABLE_SCHEMAS = {
    "behavior_events": "user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
    "access_log": "line string",
    "marketing_events": "user_id string, behavior string, channel string, ts timestamp",
    "ad_clicks": "user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login_events": "user_id bigint, ip string, event_type string, ts bigint",
    "order_events": "order_id bigint, event_type string, tx_id string, ts bigint",
    "receipts": "tx_id string, pay_channel string, ts bigint",
    "feed_lines": "feed string, line string",
    "access_arrivals": "ingest_seq bigint, line string",
}

# End-of-input marker: 2200-01-01T00:00:00Z, and a key no real row uses.
MARKER_SECONDS = 7_258_118_400
MARKER_KEY = -9_223_372_036_854_775_807
MARKER_TEXT = "\u0000end-of-input"


def marker_rows(table: str, seconds: int) -> list[tuple]:
    """One marker row per table that passes the jobs' filters."""
    if table == "behavior_events":
        return [(MARKER_KEY, MARKER_KEY, 0, "pv", seconds)]
    if table == "access_log":
        return [("0.0.0.0 - - 01/01/2200:00:00:00 +0000 GET " + MARKER_TEXT,)]
    if table == "marketing_events":
        import datetime as dt
        return [(MARKER_TEXT, "CLICK", MARKER_TEXT, dt.datetime.fromtimestamp(seconds, dt.timezone.utc))]
    if table == "ad_clicks":
        return [(MARKER_KEY, MARKER_KEY, MARKER_TEXT, None, seconds)]
    if table == "login_events":
        return [(MARKER_KEY, None, MARKER_TEXT, seconds)]
    if table == "order_events":
        return [(MARKER_KEY, "create", MARKER_TEXT + "-pay", seconds)]
    if table == "receipts":
        return [(MARKER_TEXT + "-receipt", MARKER_TEXT, seconds)]
    raise ValueError(table)


def _table_glob(data_dir: str, table: str) -> str:
    # A file stream needs a folder or a glob; the table may be one Parquet file.
    path = os.path.join(data_dir, f"{table}.parquet")
    return path[:-1] + "[" + path[-1] + "]"


def marker_dir(out_dir: str, table: str) -> str:
    return os.path.join(out_dir, "_markers", table)


def raw_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream of raw rows; files that are added later are taken up.

    ``max_files_per_trigger`` (or the session setting
    ``eventlens.stream.maxFilesPerTrigger``) bounds each micro-batch's input.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger is None:
        max_files_per_trigger = spark.conf.get("eventlens.stream.maxFilesPerTrigger", None)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_table_glob(data_dir, table))


def table_stream(spark: SparkSession, data_dir: str, table: str, out_dir: str) -> DataFrame:
    """``raw_stream`` unioned with the job's marker stream."""
    mdir = marker_dir(out_dir, table)
    make_folder(spark, mdir)
    return raw_stream(spark, data_dir, table).unionByName(spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(mdir))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def make_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def write_markers(spark: SparkSession, out_dir: str, tables: list[str],
                  times: tuple[int, ...] = (MARKER_SECONDS,)) -> None:
    """Append end-of-input marker rows to the marker streams of ``tables``."""
    for table in tables:
        rows = [r for t in times for r in marker_rows(table, t)]
        spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(
            marker_dir(out_dir, table))


def _markers_written(spark: SparkSession, out_dir: str, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(marker_dir(out_dir, table))
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    return any(s.getPath().getName().startswith("part-") for s in fs.listStatus(jpath) if s.isFile())


def input_state(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """How many files and bytes the tables hold; changes whenever input is added."""
    out = []
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{table}.parquet"))
        held = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path)
        out.append(f"{table}: {held.getFileCount()} files, {held.getLength()} bytes")
    return "\n".join(out)


def refuse_new_input(spark: SparkSession, out_dir: str, data_dir: str, tables: list[str]) -> str:
    """The present state of the input; raises an error if the job has ended its input and more has come since.

    Nothing is read, so the new rows are neither lost nor half used.
    """
    state, closing = input_state(spark, data_dir, tables), os.path.join(out_dir, "closing", "-".join(tables))
    if tables and path_exists(spark, closing):
        before = "\n".join(r.value for r in spark.read.text(closing).collect())
        if sorted(before.split("\n")) != sorted(state.split("\n")):
            raise RuntimeError(f"new input came after the end of input ({before} before, {state} now); replay all input into another folder than {out_dir}")
    return state


def end_input(spark: SparkSession, out_dir: str, tables: list[str], state: str) -> None:
    """Note that the input ends with ``state``, as ``refuse_new_input`` returned it before the input was read."""
    closing = os.path.join(out_dir, "closing", "-".join(tables))
    if not path_exists(spark, closing):
        spark.createDataFrame([(line,) for line in state.split("\n")], "value string").coalesce(1).write.text(closing)


def run_to_end(spark: SparkSession, start: Callable[[], DataStreamWriter], out_dir: str, data_dir: str, tables: list[str],
               times: tuple[int, ...] = (MARKER_SECONDS,), end_of_input: bool = True, keyed_state: bool = True) -> None:
    """Process everything available, then (for a bounded replay) the end-of-input marker.

    ``start`` returns a configured writer (sink, checkpoint, output mode); it
    is started with an ``availableNow`` trigger and awaited, twice when the
    marker has to be written. ``keyed_state=False`` is for queries without
    state of Spark's own, which keep the session's number of shuffle partitions.

    The marker ends the stream for good: every later row would count as late.
    So a rerun that finds new input in ``tables`` raises an error before it
    reads any, every time; use ``end_of_input=False`` while more may come.
    """
    ended = os.path.join(out_dir, "ended", "-".join(tables))
    state = refuse_new_input(spark, out_dir, data_dir, tables)
    if tables and path_exists(spark, ended):
        return
    _run_available(spark, start, keyed_state)
    if end_of_input and tables:
        end_input(spark, out_dir, tables, state)
        if not all(_markers_written(spark, out_dir, t) for t in tables):
            write_markers(spark, out_dir, tables, times)
        _run_available(spark, start, keyed_state)
        make_folder(spark, ended)


def state_partitions(spark: SparkSession) -> int:
    """State-store partitions for a new streaming query.

    ``eventlens.stream.statePartitions`` if set, else the cluster's default
    parallelism: enough tasks to spread keyed state over every core, without
    the fixed per-partition cost of a large batch-oriented shuffle setting.
    """
    value = spark.conf.get("eventlens.stream.statePartitions", None)
    return int(value) if value else max(1, spark.sparkContext.defaultParallelism)


def _run_available(spark: SparkSession, start: Callable[[], DataStreamWriter], keyed_state: bool = True) -> None:
    # A query copies the session settings when it starts, and the number of
    # state partitions is fixed by its first run (later runs read it from the
    # checkpoint), so the setting is changed only around the start.
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if keyed_state:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions(spark)))
    try:
        query = start().trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def log_write(df: DataFrame, root: str, batch_id: int, partition_by=None, newest: int | None = None) -> None:
    """Write one micro-batch's rows to the batch log exactly once.

    ``newest`` is kept in the folder's name, so that readers can tell which
    batches they need without opening them (see ``log_batches``).
    """
    spark = df.sparkSession
    batch_dir = os.path.join(root, f"batch={batch_id}")
    if committed_attempts(spark, batch_dir):
        return
    writer = df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    mark = "" if newest is None else f"{NEWEST}{newest}"
    writer.parquet(os.path.join(batch_dir, f"attempt={uuid.uuid4().hex[:12]}{mark}"))


def committed_attempts(spark: SparkSession, batch_dir: str) -> list[str]:
    out = []
    for name in sorted(_fs_list(spark, batch_dir)):
        path = os.path.join(batch_dir, name)
        jvm = spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
        if marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
            out.append(path)
    return out


NEWEST = "-newest="

# Committed attempt per (log root, batch id). A committed batch never changes,
# so only batches not seen yet are checked again.
_COMMITTED: dict[str, dict[int, str]] = {}


def log_batches(spark: SparkSession, root: str, upto: int | None = None) -> dict[int, tuple[str, int | None]]:
    """(path, newest) of one committed attempt per logged batch, for batches up to ``upto``."""
    known = _COMMITTED.setdefault(root, {})
    for name in _fs_list(spark, root):
        if not name.startswith("batch="):
            continue
        batch = int(name.split("=", 1)[1])
        if batch in known:
            continue
        attempts = committed_attempts(spark, os.path.join(root, name))
        if attempts:
            known[batch] = attempts[0]
    return {
        batch: (path, int(path.rsplit(NEWEST, 1)[1]) if NEWEST in os.path.basename(path) else None)
        for batch, path in sorted(known.items()) if upto is None or batch <= upto
    }


def log_read(spark: SparkSession, root: str, schema: str, upto: int | None = None,
             since: int | None = None, routed: bool = False) -> DataFrame:
    """Logged rows (with ``_batch``) up to a batch; empty with ``schema`` if none.

    ``since`` leaves out batches whose ``newest`` value is smaller. ``routed``
    reads a log with one folder per value of a column, without that column.
    """
    batches = log_batches(spark, root, upto).values()
    paths = [path for path, newest in batches if since is None or (newest is not None and newest >= since)]
    if not paths:
        return spark.createDataFrame([], f"{schema}, _batch bigint")
    return spark.read.schema(f"{schema}, _batch bigint").option("recursiveFileLookup", routed).parquet(*paths)
