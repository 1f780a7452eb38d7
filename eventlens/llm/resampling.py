"""Drawing documents that resemble a target: importance resampling over hashed word runs.

A document's weight says how much more likely its word runs are in the target
texts than in the corpus; Gumbel noise from a hash of its id turns the highest
scores into a weighted sample without replacement.

Line breaks separate words, so texts fall into lines. Corpora repeat lines
(headers, licences, menus), so equal lines are brought together first, the runs
of each distinct line are counted once, and the counts are multiplied by the
line's occurrences. Runs that cross a line break are added separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import bounded
from eventlens.llm.storage import ranked
from eventlens.session import saved

#: A-Z become a-z; other ASCII characters than letters, digits and line breaks are blanks.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 or b == 10 else 32 for b in range(256))


def buckets_of(words: list[bytes], most: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of 1 to ``most`` consecutive words, repeats included."""
    runs = chain(words, *(map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, most + 1)))
    return np.fromiter(map(crc32, runs), np.uint32).astype(np.int64) % buckets


def crossing(lines: list[list[bytes]], most: int, buckets: int) -> np.ndarray:
    """Buckets of the runs that begin in one line and end in a later one."""
    found, before = [], []
    for line in lines if most > 1 else []:
        for end, word in enumerate(line[:most - 1]):
            run = b" ".join([*line[:end], word])
            for back in range(1, min(len(before), most - 1 - end) + 1):
                run = before[-back] + b" " + run
                found.append(crc32(run) % buckets)
        before = [*before, *line][1 - most:]
    return np.array(found, np.int64)


def _counted(totals: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(totals)
    return pa.RecordBatch.from_pydict({"bucket": pa.array(at, pa.int32()), "n": pa.array(totals[at], pa.int64())})


def _count_lines(batches: Iterator[pa.RecordBatch], most: int, buckets: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(buckets, np.int64)
    for batch in bounded(batches):
        for line, times in zip(batch["text"].to_pylist(), batch["times"].to_pylist()):
            totals += times * np.bincount(buckets_of(line.encode().translate(LETTERS).split(), most, buckets), minlength=buckets)
    yield _counted(totals)


def _count_crossing(batches: Iterator[pa.RecordBatch], most: int, buckets: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(buckets, np.int64)
    for batch in bounded(batches):
        for text in batch["text"]:
            lines = (text.as_py() or "").encode().translate(LETTERS).split(b"\n")
            totals += np.bincount(crossing([line.split() for line in lines], most, buckets), minlength=buckets)
    yield _counted(totals)


def run_counts(docs: DataFrame, most: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    counts = lines.mapInArrow(partial(_count_lines, most=most, buckets=buckets), "bucket int, n long")
    if most > 1:
        counts = counts.union(docs.select("text").mapInArrow(partial(_count_crossing, most=most, buckets=buckets), "bucket int, n long"))
    totals = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a document's weight, in thousandths."""
    n, total_corpus, total_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (total_corpus + n) / ((s + 1) * (total_target + n))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], most: int, gain: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's words, runs and weight; a line that a batch repeats is weighed once."""
    def weight(found: np.ndarray) -> tuple[int, int]:
        return len(found), int(gain[found].sum())

    for batch in bounded(batches):
        known: dict[bytes, tuple[int, int, int]] = {}
        rows = []
        for text in batch["text"]:
            lines = (text.as_py() or "").encode().translate(LETTERS).split(b"\n")
            for line in lines:
                if line not in known:
                    words = line.split()
                    known[line] = (len(words), *weight(buckets_of(words, most, len(gain))))
            across = weight(crossing([line.split() for line in lines], most, len(gain))) if most > 1 else (0, 0)
            n_words, n_runs, total = map(sum, zip(*map(known.__getitem__, lines)))
            rows.append((n_words, n_runs + across[0], total + across[1]))
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_words", "n_features", "weight"])


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null"))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, most: int = 2, buckets: int = 10000, seed: int = 2024, least_words: int = 20
) -> DataFrame:
    """One row per document: (doc_id, n_words, n_features, weight, score, rank).

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are
    drawn, rounded down; their rank counts from 1 by falling score (ties: by
    doc_id, nulls first), and others have none. Runs of 1 to ``most`` words
    count. A null text is empty. Repeated rows are documents of their own with
    the same score. Columns other than doc_id and text are ignored, and an
    empty target or corpus only makes weights less telling.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    gain = gains(*(run_counts(texts, most, buckets) for texts in (rows, target)))
    weighed = rows.mapInArrow(partial(_weigh, most=most, gain=gain), "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("short", F.col("n_words") < least_words)
    placed = ranked(saved(scored), F.col("short"), F.desc("score"), F.col("doc_id"), F.col("n_features"), F.col("weight"))
    drawn = placed.where("not short").count() * percent // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
