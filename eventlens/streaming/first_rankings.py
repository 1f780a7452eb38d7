"""URL rankings as first published: each window's top URLs at the moment it closed.

Requests are landed as they come, by Spark's file sink. After that, the windows
that have closed since the last run are ranked and appended to the results; a
window that has been published is never touched again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.arrival import first_rankings
from eventlens.operators.windows import duration_ms
from eventlens.session import default_output_dir, use_utc
from eventlens.sources import parsers
from eventlens.sources.sinks import complete_versions, write_version
from eventlens.streaming.core import end_input, raw_stream, refuse_new_input

TABLE = "access_arrivals"
SCHEMA = "window_end timestamp, rank int, url string, requests bigint"


def _published(spark: SparkSession, table_dir: str) -> DataFrame:
    runs = list(complete_versions(spark, table_dir))
    return spark.read.schema(SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], SCHEMA)


def hot_urls_stream_early_rankings(spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5, size="10 minutes",
                                   slide="5 seconds", disorder="1 second", end_of_input: bool = True) -> DataFrame:
    """Top ``k`` URLs of each sliding window before late requests: window_end, rank, url, requests.

    A window closes at the first request, in the order of ingest_seq, that is
    ``disorder`` past its end. How the input is stored or cut into files and
    micro-batches doesn't matter, as long as a later run gets later arrivals.
    With ``end_of_input=False`` the windows that are still open wait for the
    next run; otherwise they close, and the job takes no more input.
    """
    use_utc(spark)
    out = output_dir or default_output_dir(spark, "hot_urls_stream_early_rankings", data_dir, k, size, slide, disorder)
    state = refuse_new_input(spark, out, data_dir, [TABLE])
    requests = parsers.annotate_access_log(raw_stream(spark, data_dir, TABLE), keep=("ingest_seq",))
    valid = parsers.valid_rows(requests, ["ingest_seq", "ts", "url"]).withColumn("day", F.to_date("ts"))
    landed, rankings = os.path.join(out, "requests"), os.path.join(out, "rankings")
    query = valid.writeStream.format("parquet").option("checkpointLocation", os.path.join(out, "_checkpoints", "requests"))
    query.partitionBy("day").trigger(availableNow=True).start(landed).awaitTermination()
    if end_of_input:
        end_input(spark, out, [TABLE], state)

    last = _published(spark, rankings).agg(F.unix_millis(F.max("window_end"))).first()[0]
    rows = spark.read.schema("ingest_seq bigint, ts timestamp, url string, day date").parquet(landed)
    if last is not None:  # earlier days hold no request of an open window
        rows = rows.where(F.col("day") >= F.to_date(F.timestamp_millis(F.lit(last - duration_ms(size)))))
    write_version(first_rankings(rows, "url", k, size, slide, disorder, "requests", after=last, ended=end_of_input), rankings)
    return _published(spark, rankings)
