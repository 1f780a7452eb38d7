"""Sliding-window counts and rankings on streams, incrementally per micro-batch.

A streaming ``F.window(ts, size, slide)`` aggregation would copy each event
into ``size / slide`` windows (720 for 1 hour / 5 s) inside the state store.
Instead each micro-batch's counts per slide-wide *pane* are appended to a pane
log on disk, and the windows that became complete (or, in revising mode,
changed) are computed from the log with the same segment and pruned top-k code
as the batch jobs. A pane's count is the sum of what the batches logged for it.
The results go to a batch log; a window is read back from its latest revision.

Append mode (``revise=False``): a window is final once the watermark, the
latest event time less the allowed disorder, reaches its end, and is computed
exactly once.

Revising mode (``revise=True``): a window is first published once any event is
at or after its end, and republished whenever a later batch changes one of its
panes, until the watermark (disorder plus allowed lateness) has passed the pane.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import duration_ms, pane_counts, segments_from_panes, top_k_from_panes, whole_panes
from eventlens.streaming.core import MARKER_SECONDS, log_batches, log_read, log_write
from eventlens.streaming.ordered import latest_time, without_markers


def window_batch_handler(spark: SparkSession, keys: list[str], keys_ddl: str, slide_ms: int, n: int, pane_root: str,
                         result_root: str, compute: Callable[[DataFrame, list[str]], DataFrame], delay=0,
                         revise: bool = False) -> Callable[..., None]:
    """``foreachBatch`` function over rows (keys..., ts): log pane counts, then compute the due windows.

    ``compute(panes, keys)`` turns pane counts, one row for each micro-batch that
    added to a pane, into rows keyed by a window end ``w`` (slide units); only rows
    with ``w`` in the due set are kept. Rows whose
    pane the watermark, ``delay`` behind the latest event, had passed before they
    came are left out. ``latest`` sets the latest event time for callers that hold
    rows back.
    """
    schema = f"{keys_ddl}, p bigint, c bigint" if keys_ddl else "p bigint, c bigint"
    delay_ms = duration_ms(delay)
    wait_ms = 0 if revise else delay_ms

    def handle(batch: DataFrame, batch_id: int, latest: int | None = None) -> None:
        earlier = [t for _, t in log_batches(spark, pane_root, upto=batch_id - 1).values() if t is not None]
        before = max(earlier, default=None)
        times = [t for t in (before, latest_time(batch) if latest is None else latest) if t is not None]
        if not times:
            return
        panes = pane_counts(without_markers(batch), keys, slide_ms / 1000)
        if before is not None:
            panes = panes.where((F.col("p") + 1) * slide_ms > before - delay_ms)
        log_write(panes, pane_root, batch_id, newest=max(times))
        _compute_due(before, max(times), batch_id)

    def _compute_due(before: int | None, latest: int, batch_id: int) -> None:
        prev = None if before is None else (before - wait_ms) // slide_ms
        cur = lo = (latest - wait_ms) // slide_ms
        if prev is not None:
            lo = prev
            if revise:
                changed = log_read(spark, pane_root, schema, upto=batch_id).where(F.col("_batch") == batch_id)
                late = changed.where(F.col("p") < prev).select("p").distinct()
                oldest = late.agg(F.min("p")).first()[0]
                lo = prev if oldest is None else oldest
            if cur <= lo:
                return
        # The due windows reach back to this pane; batches with older panes only are not opened.
        first = None if prev is None else lo + 1 - n
        log = log_read(spark, pane_root, schema, upto=batch_id, since=None if first is None else first * slide_ms).where(F.col("p") < cur)
        panes = log if first is None else log.where(F.col("p") >= first)
        rows = compute(panes, keys).where(F.col("w") <= cur)
        if prev is not None:
            rows = rows.where(F.col("w") > lo)
        if revise and prev is not None:
            # Windows already published are redone only when one of their panes changed.
            touched = late.select(F.explode(F.sequence(F.col("p") + 1, F.col("p") + n)).alias("w")).distinct()
            rows = rows.join(touched.withColumn("_touched", F.lit(True)), "w", "left").filter(
                (F.col("w") > prev) | F.col("_touched").isNotNull()).drop("_touched")
        log_write(rows, result_root, batch_id)

    return handle


def latest_results(spark: SparkSession, result_root: str, schema: str, slide_ms: int) -> DataFrame:
    """Each window's rows from its latest publication, without marker windows."""
    log = log_read(spark, result_root, schema)
    w = Window.partitionBy("w")
    newest = log.withColumn("_last", F.max("_batch").over(w)).filter(F.col("_batch") == F.col("_last"))
    return newest.filter(F.col("w") * slide_ms <= MARKER_SECONDS * 1000).drop("_last")


def counts_compute(n: int, count_name: str):
    def compute(panes: DataFrame, keys: list[str]) -> DataFrame:
        seg = segments_from_panes(whole_panes(panes, keys), keys, n)
        return seg.select(*keys, F.col("cnt").alias(count_name),
                          F.explode(F.sequence("e", F.col("e_next") - 1)).alias("w"))
    return compute


def top_k_compute(n: int, k: int, count_name: str):
    def compute(panes: DataFrame, keys: list[str]) -> DataFrame:
        ranked = top_k_from_panes(panes.select(keys[0], "p", "c"), keys[0], k, n)
        return ranked.select("w", "rank", keys[0], F.col("cnt").alias(count_name))
    return compute


def output_paths(out_dir: str, name: str) -> tuple[str, str, str]:
    return (os.path.join(out_dir, "_panes", name), os.path.join(out_dir, name),
            os.path.join(out_dir, "_checkpoints", name))
