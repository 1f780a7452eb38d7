"""Ranked search of all documents for a set of items, with term-partitioned postings.

Postings are built in blocks of documents and divided among owners by term, rare
terms first. Every item sends a bundle through each block's owners, one after
another: the bundle holds the scores of the block's documents so far, an owner
adds what its terms contribute, and the last one hands on the best.

An owner drops a document from the bundle if the terms that are still to come
could not lift it to the current place ``top``, so bundles stay small and the
result is still exact. All scores are integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.batches import bounded, word_runs
from eventlens.llm.benchmark_leaks import PLAIN
from eventlens.llm.encoding import pack
from eventlens.llm.storage import ship
from eventlens.session import saved

OWNERS = 4
BLOCK_BYTES = 32 << 20
SLICE_BYTES = 16 << 20
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BUNDLE = "block long, item int, at array<int>, score array<long>"


@lru_cache(maxsize=2)
def shipped(name: str) -> dict[str, np.ndarray]:
    """The arrays of a shipped file, memory-mapped once per Python worker."""
    batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
    return {column: batch[column].values.to_numpy() for column in batch.schema.names}


@lru_cache(maxsize=1)
def vocabulary(name: str) -> dict[bytes, int]:
    arrays = shipped(name)
    raw, ends = arrays["text"].tobytes(), arrays["ends"].tolist()
    return {raw[a:b]: i for i, (a, b) in enumerate(zip([0, *ends[:-1]], ends))}


def _count_terms(batches: Iterator[pa.RecordBatch], terms: str) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their ids and lengths, and how often each holds which of the items' terms."""
    known = vocabulary(terms)
    for batch in bounded(batches, most=BLOCK_BYTES):
        lengths, found = np.zeros(len(batch), np.int64), []
        for row, text in enumerate(batch["text"]):
            for words in word_runs((text.as_py() or "").encode().translate(PLAIN), 1):
                lengths[row] += len(words)
                ids = np.array([i for i in map(known.get, words) if i is not None], np.int64)
                found.append(row << 32 | ids)
        keys, times = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int64),) * 2
        columns = {
            "docs": (batch["doc_id"], pa.int64()), "lengths": (lengths, pa.int64()), "at": (keys >> 32, pa.int32()),
            "term": (keys & 0xFFFFFFFF, pa.int32()), "times": (times, pa.int32()),
        }
        lists = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v.astype(kind.to_pandas_dtype()))) for k, (v, kind) in columns.items()}
        yield pa.RecordBatch.from_pydict(lists | {"n_docs": pa.array([int((lengths > 0).sum())], pa.int64()), "n_terms": pa.array([int(lengths.sum())], pa.int64())})


def shares(row: dict[str, np.ndarray], n_docs: int, n_terms: int) -> np.ndarray:
    """For each posting, how much of its term's weight the document gets, in millionths."""
    damping = 50 + 50 * row["lengths"] * n_docs // max(1, n_terms)
    return 10**9 * row["times"].astype(np.int64) // (1000 * row["times"].astype(np.int64) + 20 * damping[row["at"]])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, dict[str, np.ndarray]]]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch["block"][i].as_py(), batch["docs"][i].values, {k: batch[k][i].values.to_numpy() for k in ("lengths", "at", "term", "times")}


def _term_figures(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    """For each block's terms: the documents that hold them, and the largest share that one of these gets."""
    for _, _, row in unpacked(batches):
        order = np.argsort(row["term"], kind="stable")
        terms, first, df = np.unique(row["term"][order], return_index=True, return_counts=True)
        most = np.maximum.reduceat(shares(row, n_docs, n_terms)[order], first) if len(first) else first
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.int32()), "df": pa.array(df, pa.int64()), "most": pa.array(most, pa.int64())})


def _postings(batches: Iterator[pa.RecordBatch], plan: str, owner: int, n_docs: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    """One owner's postings of each block, by term; the last owner also gets the ids of the block's documents."""
    figures = shipped(plan)
    for block, docs, row in unpacked(batches):
        own = figures["owner"][row["term"]] == owner
        score = (figures["weight"][row["term"]] * shares(row, n_docs, n_terms))[own]
        order = np.argsort(row["term"][own], kind="stable")
        lists = [pa.array(x[own][order]) for x in (row["term"], row["at"])] + [pa.array(score[order]), docs if owner == OWNERS - 1 else docs.slice(0, 0)]
        ends = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([len(docs)], pa.int32()), *ends], names=["block", "n", "term", "at", "score", "docs"])


def keep_best(at: np.ndarray, score: np.ndarray, to_come: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that can still be among the ``top`` when up to ``to_come`` is added to any of them."""
    if len(score) > top:
        held = score + to_come >= np.partition(score, -top)[-top]
        return at[held], score[held]
    return at, score


def _adder(plan: str, owner: int, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an owner does with a block: from its postings and the bundles so far to the bundles with its contributions."""
    return lambda postings, bundles: _add(postings, bundles, plan, owner, top)


def _add(postings: pa.Table, bundles: pa.Table, plan: str, owner: int, top: int) -> pa.Table:
    figures, n = shipped(plan), postings["n"][0].as_py()
    term, at, score = (postings[k].combine_chunks().values.to_numpy() for k in ("term", "at", "score"))
    held = {item: (a.values.to_numpy(), s.values.to_numpy()) for item, a, s in zip(bundles["item"].to_pylist(), bundles["at"], bundles["score"])}
    items, places, sums = [], [], []
    for item, end in enumerate(figures["item_ends"].tolist()):
        wanted = figures["item_terms"][figures["item_ends"][item - 1] if item else 0:end]
        own = wanted[figures["owner"][wanted] == owner]
        total = np.zeros(n, np.int64)
        if item in held:
            total[held[item][0]] = held[item][1]
        for a, b in zip(np.searchsorted(term, own), np.searchsorted(term, own, "right")):
            total[at[a:b]] += score[a:b]
        found = np.flatnonzero(total)
        to_come = int(figures["most"][wanted[figures["owner"][wanted] > owner]].sum())
        found, best = keep_best(found, total[found], to_come, top)
        if len(found):
            items.append(item)
            places.append(found.astype(np.int32))
            sums.append(best)
    if owner < OWNERS - 1:
        block = np.full(len(items), postings["block"][0].as_py())
        return pa.table({"block": pa.array(block, pa.int64()), "item": pa.array(items, pa.int32()), "at": pa.array(places, pa.list_(pa.int32())), "score": pa.array(sums, pa.list_(pa.int64()))})
    docs = postings["docs"].combine_chunks().values
    number = np.repeat(np.array(items, np.int32), list(map(len, places)))
    where = np.concatenate([np.zeros(0, np.int32), *places])
    return pa.table({"item": pa.array(number), "doc_id": docs.take(pa.array(where)), "score": pa.array(np.concatenate([np.zeros(0, np.int64), *sums]))})


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms): each item's distinct terms, over all rows that share its id."""
    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    found = items.select("item_id", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))).alias("term"))
    return found.groupBy("item_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def _search_slice(docs: DataFrame, items: list, top: int) -> DataFrame:
    """Every item's candidates for its ``top`` places: (item_id, doc_id, score)."""
    spark: SparkSession = docs.sparkSession
    terms = sorted({t.encode() for r in items for t in r.terms})
    place = {t: i for i, t in enumerate(terms)}
    words = ship(spark, "terms", pack({"text": np.frombuffer(b"".join(terms), np.uint8), "ends": np.cumsum([len(t) for t in terms], dtype=np.int64)}))
    lists = "docs array<long>, lengths array<long>, at array<int>, term array<int>, times array<int>"
    counted = docs.mapInArrow(partial(_count_terms, terms=words), f"{lists}, n_docs long, n_terms long")
    blocks = saved(counted.withColumn("block", F.monotonically_increasing_id()))
    n_docs, n_terms = (x or 0 for x in blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first())

    size = {"n_docs": n_docs, "n_terms": n_terms}
    figures = blocks.mapInArrow(partial(_term_figures, **size), "term int, df long, most long").groupBy("term").agg(F.sum("df").alias("df"), F.max("most").alias("most"))
    df, most = np.zeros((2, len(terms)), np.int64)
    for row in figures.collect():  # at most a row for each term of the slice
        df[row.term], most[row.term] = row.df, row.most
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * k + 1))) for k in df.tolist()], np.int64)
    rare_first = np.argsort(df, kind="stable")
    owner = np.zeros(len(terms), np.int32)
    owner[rare_first] = np.cumsum(df[rare_first]) * OWNERS // (df.sum() + 1)
    ends = np.cumsum([len(r.terms) for r in items], dtype=np.int64)
    wanted = np.fromiter(chain.from_iterable((place[t.encode()] for t in r.terms) for r in items), np.int64)
    plan = ship(spark, "search-plan", pack({"weight": weight, "most": weight * most, "owner": owner, "item_ends": ends, "item_terms": wanted}))

    bundles = spark.createDataFrame([], BUNDLE)
    for k in range(OWNERS):
        own = blocks.mapInArrow(partial(_postings, plan=plan, owner=k, **size), "block long, n int, term array<int>, at array<int>, score array<long>, docs array<long>")
        form = BUNDLE if k < OWNERS - 1 else "item int, doc_id long, score long"
        bundles = own.groupBy("block").cogroup(bundles.groupBy("block")).applyInArrow(_adder(plan, k, top), form)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], "item int, item_id long")
    return bundles.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with a score above 0 for each item, ties by doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text. Null texts have no
    terms. Repeated documents are ranked one by one; rows with the same item_id
    make one item. Items without terms, or whose terms no document holds, have no
    rows. The items are taken in slices of about 16 MB of terms; each slice
    reads the documents once.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    wanted = saved(item_terms(items.select(F.col("item_id").cast("long"), "text")))
    size = wanted.agg(F.sum(F.octet_length(F.array_join("terms", " ")))).first()[0] or 0
    slices = 1 + size // SLICE_BYTES
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for k in range(slices):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == k).orderBy("item_id").collect()
        if part:
            found = found.union(_search_slice(rows, part, top))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
