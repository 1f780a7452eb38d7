"""Streams in event-time order, as one batch query per micro-batch.

Rows arrive in any order, but the rules here (adjacent failures, bursts,
create-then-pay, the click cap) are defined in event-time order. So a row is
used once the watermark, the latest event time less the allowed disorder, has
passed it. What later micro-batches still need (rows that wait, orders that are
open) goes to the *open log*: each micro-batch reads what the one before it
left, and leaves its own. Everything in between is the batch operators' work on
whole columns, so no key costs a call of its own, and a large state is a table
on disk instead of objects in memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_ms
from eventlens.streaming.core import MARKER_SECONDS, log_batches, log_write

# rule(rows, before, now, batch_id) -> what the next micro-batch needs; writes its results itself.
# ``before`` and ``now`` are the watermark in milliseconds before (None at first) and after this micro-batch.
Rule = Callable[[DataFrame, "int | None", int, int], DataFrame]


def latest_time(batch: DataFrame, ts: str = "ts") -> int | None:
    """The greatest event time in milliseconds, the end-of-input marker's included."""
    return batch.agg(F.unix_millis(F.max(ts))).first()[0]


def without_markers(batch: DataFrame, ts: str = "ts") -> DataFrame:
    return batch.where(F.col(ts) < F.timestamp_seconds(F.lit(MARKER_SECONDS)))


def ordered_handler(spark: SparkSession, rule: Rule, open_root: str, open_schema: str, delay) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that gives a rule the new rows and those left open before.

    ``open_schema`` holds at least the stream's columns; the rule finds the others NULL in new rows.
    """
    delay_ms = duration_ms(delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        left = log_batches(spark, open_root, upto=batch_id - 1)
        path, newest = left[max(left)] if left else (None, None)
        times = [t for t in (newest, latest_time(batch)) if t is not None]
        if not times:
            return
        rows = without_markers(batch)
        held = spark.read.schema(open_schema).parquet(path) if path else spark.createDataFrame([], open_schema)
        rows = rows.unionByName(held, allowMissingColumns=True)
        before = None if newest is None else newest - delay_ms
        still_open = rule(rows, before, max(times) - delay_ms, batch_id)
        log_write(still_open, open_root, batch_id, newest=max(times))

    return handle


def open_log(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "_open", name)
