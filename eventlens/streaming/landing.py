"""Landing raw lines: a job that keeps reading feed and log lines until it is stopped.

Lines come from the ``access_log`` and ``feed_lines`` tables and, if a folder is
given, from plain text files in one sub-folder per source. Every source has a
typed table of its own, and what its parser rejects goes to a quarantine table.
All of them are plain Parquet folders written by Spark's file sink, which takes
up each input file exactly once, also over stops and restarts.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.session import default_output_dir, use_utc
from eventlens.sources import parsers
from eventlens.sources.tables import read_lines
from eventlens.streaming.core import make_folder, path_exists, raw_stream

ACCESS = "access"
SOURCES = [ACCESS, *parsers.FEED_LAYOUTS]
QUARANTINE = "quarantine"


def _text_lines(spark: SparkSession, text_dir: str | None, source: str) -> list[DataFrame]:
    if text_dir is None:
        return []
    folder = os.path.join(text_dir, source)
    make_folder(spark, folder)
    return [read_lines(spark, folder, streaming=True)]


def _parsed(spark: SparkSession, data_dir: str, text_dir: str | None) -> dict[str, DataFrame]:
    """Every source's lines as a stream of typed columns, line and reason."""
    feeds, out = raw_stream(spark, data_dir, "feed_lines"), {}
    for source in SOURCES:
        table = raw_stream(spark, data_dir, "access_log") if source == ACCESS else feeds.where(F.col("feed") == source).select("line")
        lines = reduce(DataFrame.unionByName, [table, *_text_lines(spark, text_dir, source)])
        out[source] = parsers.annotate_access_log(lines) if source == ACCESS else parsers.annotate_feed(lines, source)
    return out


def start_landing(spark: SparkSession, data_dir: str, output_dir: str, text_dir: str | None = None, every: str | None = None) -> list[StreamingQuery]:
    """Start one query per output table; each looks for new input ``every`` so often, or ends with what there is.

    Tables under ``output_dir``: access, behavior, ad_click, login, order and
    receipt with typed columns, and quarantine (source, line, reason), which also
    gets the lines of unknown feeds.
    """
    use_utc(spark)
    parsed = _parsed(spark, data_dir, text_dir)
    columns = {s: parsers.ACCESS_COLUMNS if s == ACCESS else parsers.feed_columns(s) for s in SOURCES}
    tables = {source: parsers.valid_rows(rows, columns[source]) for source, rows in parsed.items()}
    feeds = parsers.feed_rejects(raw_stream(spark, data_dir, "feed_lines"))
    texts = [parsers.rejected_rows(parsers.annotate_feed(lines, s), s) for s in SOURCES[1:] for lines in _text_lines(spark, text_dir, s)]
    tables[QUARANTINE] = reduce(DataFrame.unionByName, [parsers.rejected_rows(parsed[ACCESS], ACCESS), feeds, *texts])
    when = {"processingTime": every} if every else {"availableNow": True}
    return [
        rows.writeStream.format("parquet").option("checkpointLocation", os.path.join(output_dir, "_checkpoints", name))
        .queryName(f"landing {name}").trigger(**when).start(os.path.join(output_dir, name))
        for name, rows in tables.items()
    ]


def landed_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Valid lines per source and UTC hour, and rejected lines per source with a NULL hour: source, hour, lines."""
    use_utc(spark)
    counts = []
    for source in SOURCES:
        path = os.path.join(output_dir, source)
        if path_exists(spark, path):
            hours = spark.read.schema("ts timestamp").parquet(path).select(F.lit(source).alias("source"), F.date_trunc("hour", "ts").alias("hour"))
            counts.append(hours.groupBy("source", "hour").agg(F.count("*").alias("lines")))
    path = os.path.join(output_dir, QUARANTINE)
    if path_exists(spark, path):
        rejected = spark.read.schema("source string").parquet(path).groupBy("source").agg(F.count("*").alias("lines"))
        counts.append(rejected.select("source", F.lit(None).cast("timestamp").alias("hour"), "lines"))
    return reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "source string, hour timestamp, lines bigint"))


def feed_landing_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, text_dir: str | None = None,
                     every: str | None = None) -> DataFrame:
    """Land all raw lines as typed tables; returns how many lines each source and hour has.

    With ``every`` (such as "10 seconds") the job runs until it is stopped and
    takes up new lines as they arrive. Without it, it ends when it has read what
    there is. Either way the next run goes on where this one stopped.
    """
    out = output_dir or default_output_dir(spark, "feed_landing_job", data_dir)
    queries = start_landing(spark, data_dir, out, text_dir, every)
    try:
        if every:
            spark.streams.awaitAnyTermination()
        else:
            for query in queries:
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return landed_lines(spark, out)
