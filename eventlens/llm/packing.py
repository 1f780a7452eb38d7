"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are spread over islands of bounded size. An island's candidate is a
complete packing, and its genes are whole sequences. A child takes over the
best-filled sequences of one parent, loses those of the other parent that would
hold a document twice, and puts the displaced documents where they fit best.
After each epoch the islands pass their best packing on to the next island.

Only lengths matter to a packing, so documents of equal length stand in for each
other: a sequence is a tuple of lengths, and one that arrives from another
island is used as far as this island has documents of these lengths.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventlens.llm.batches import bounded
from eventlens.llm.text_tokens import ship_tokenizer, text_tokenizer
from eventlens.session import saved

ISLAND = 8192
PARENTS = 5
CHILDREN = 12
MOST_TASKS = 10_000

Packing = list[tuple[int, ...]]


def cut(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """(start, ids) of a document's pieces: only the first may be shorter than ``capacity`` if there are several."""
    start, end = 0, (len(ids) - 1) % capacity + 1 if len(ids) else 0
    while start < len(ids):
        yield start, ids[start:end]
        start, end = end, end + capacity


def piece_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[tuple[object, int, int, np.ndarray]]:
    """(doc_id, piece, start, ids) of all pieces of the texts in Arrow batches of (doc_id, text)."""
    end = np.array([end_id], np.uint32)
    for batch in bounded(batches):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.concatenate([text_tokenizer(tokenizer).encode(text.as_py() or ""), end])
            for piece, (start, part) in enumerate(cut(ids, capacity)):
                yield doc_id, piece, start, part


def _token_pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    def table(rows: list) -> pa.RecordBatch:
        ids, pieces, starts, parts = zip(*rows)
        columns = [pa.array(ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(map(len, parts), pa.int64())]
        return pa.RecordBatch.from_arrays([*columns, pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))], names=["doc_id", "piece", "start", "length", "ids"])

    rows: list = []
    for row in piece_batches(batches, tokenizer, capacity, end_id):
        rows.append(row)
        if len(rows) == 2048:
            yield table(rows)
            rows = []
    if rows:
        yield table(rows)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids): every text's token ids and ``end_id``, cut where they exceed ``capacity``.

    A null or empty text has the end id alone. Repeated rows are documents of
    their own; columns other than doc_id and text are ignored.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer_file)
    work = partial(_token_pieces, tokenizer=name, capacity=capacity, end_id=end_id)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, piece int, start long, length long, ids array<int>")


def best_fit(kept: Packing, loose: list[int], capacity: int) -> Packing:
    """``kept`` with the loose lengths put in the given order, each into the fullest sequence that has room for it."""
    room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some sequence has room for r
    for sequence in kept:
        left = capacity - sum(sequence)
        room[left].append(list(sequence))
        rooms |= 1 << left
    for length in loose:
        fits = rooms >> length
        left = length + (fits & -fits).bit_length() - 1 if fits else capacity
        sequence = room[left].pop() if fits else []
        if fits and not room[left]:
            rooms ^= 1 << left
        sequence.append(length)
        room[left - length].append(sequence)
        rooms |= 1 << left - length
    return [tuple(s) for sequences in room for s in sequences]


def available(packing: Packing, left: Counter) -> Packing:
    """The sequences whose documents are all still left; takes these documents out of ``left``."""
    out = []
    for sequence in packing:
        for i, length in enumerate(sequence):
            if not left[length]:
                for taken in sequence[:i]:
                    left[taken] += 1
                break
            left[length] -= 1
        else:
            out.append(sequence)
    return out


def cross(one: Packing, other: Packing, sizes: Counter, capacity: int, rng: random.Random) -> Packing:
    """A child: well-filled sequences of ``one``, then what ``other`` has without repeating a document, then the rest by best fit."""
    least = capacity - rng.choice((0, 0, 1, 2, 4, 8))
    left = sizes.copy()
    kept = available([s for s in one if sum(s) >= least and rng.random() < 0.9], left)
    kept += available([s for s in other if sum(s) >= least or rng.random() < 0.3], left)
    return best_fit(kept, sorted(left.elements(), reverse=True), capacity)


def evolve(sizes: Counter, arrived: list[Packing], capacity: int, rng: random.Random) -> Packing:
    """The best packing that an epoch finds for the lengths; it stops at the least possible number of sequences."""
    def rank(packing: Packing) -> tuple[int, int]:
        return len(packing), -sum(sum(s) ** 2 for s in packing)

    longest_first, least = sorted(sizes.elements(), reverse=True), -(-sum(n * k for n, k in sizes.items()) // capacity)
    parents = [best_fit([], longest_first, capacity)]
    for packing in arrived:
        left = sizes.copy()
        parents.append(best_fit(available(packing, left), sorted(left.elements(), reverse=True), capacity))
    while len(parents) < PARENTS and min(map(len, parents)) > least:
        parents.append(best_fit([], sorted(longest_first, key=lambda n: -n * rng.uniform(0.7, 1)), capacity))
    parents.sort(key=rank)
    for _ in range(CHILDREN):
        if len(parents[0]) <= least:
            break
        parents.append(cross(*rng.sample(parents, 2), sizes, capacity, rng))
        parents = sorted(parents, key=rank)[:PARENTS]
    return parents[0]


def _packings(table: pa.Table) -> list[Packing]:
    return [list(map(tuple, p)) for p in sorted(table["packing"].to_pylist())]


def _epoch(capacity: int, epoch: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What an island does in an epoch: from its lengths and the packings that arrived to its best packing."""
    def work(sizes: pa.Table, arrived: pa.Table) -> pa.Table:
        island = sizes["island"][0].as_py()
        counts = Counter(dict(zip(sizes["length"].to_pylist(), sizes["n"].to_pylist())))
        best = evolve(counts, _packings(arrived), capacity, random.Random(f"{island}/{epoch}"))
        return pa.table({"island": pa.array([island], pa.int64()), "packing": pa.array([best], pa.list_(pa.list_(pa.int64())))})

    return work


def _place(rows: pa.Table, packings: pa.Table) -> pa.Table:
    """An island's rows with the sequences and offsets that its packing gives to their lengths."""
    rows, packing = rows.sort_by([("length", "ascending"), ("number", "ascending")]), _packings(packings)[0]
    sequence = np.repeat(np.arange(len(packing)), list(map(len, packing)))
    before = np.concatenate([np.cumsum([0, *s[:-1]]) for s in packing])
    # The packing's places in order of length meet the rows in order of length.
    order = np.argsort(np.concatenate(packing), kind="stable")
    first = rows["island"][0].as_py() << 32
    return pa.table({"row": rows["row"], "sequence_id": pa.array(first + sequence[order], pa.int64()), "offset": pa.array(before[order], pa.int64())})


def pack(rows: DataFrame, capacity: int = 1024, length_col: str = "length", epochs: int = 2) -> DataFrame:
    """The rows with ``sequence_id`` and ``offset``: sequences without gaps that hold ``capacity`` at most, as few as possible.

    A row that fills a sequence alone, or is longer than one, gets its own. Null
    and negative lengths count as zero. Columns named sequence_id or offset are
    replaced; all others are kept, and go through one shuffle.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in ("sequence_id", "offset")]
    length = F.greatest(F.coalesce(F.col(length_col).cast("long"), F.lit(0)), F.lit(0))
    numbered = saved(rows.select(F.struct(*columns).alias("row"), length.alias("length"), F.monotonically_increasing_id().alias("number")))
    short, whole = numbered.where(F.col("length") < capacity), numbered.where(F.col("length") >= capacity)
    islands = max(1, -(-short.count() // ISLAND))
    tasks = min(islands, MOST_TASKS)  # set here, since an island's data is small for the time that it takes
    settled = short.withColumn("island", F.pmod(F.xxhash64("number"), F.lit(islands)))
    sizes = settled.groupBy("island", "length").agg(F.count("*").alias("n")).repartition(tasks, "island")
    form = "island long, packing array<array<long>>"
    packings = spark.createDataFrame([], form)
    for epoch in range(epochs):
        here = F.col("island")
        arrived = packings.select(F.explode(F.array_distinct(F.array(here, (here + 1) % islands))).alias("island"), "packing").repartition(tasks, "island")
        packings = sizes.groupBy("island").cogroup(arrived.groupBy("island")).applyInArrow(_epoch(capacity, epoch), form)
    schema = StructType([numbered.schema["row"]]).add("sequence_id", LongType()).add("offset", LongType())
    # Saved first, so that no task runs the algorithm and the placing in two Python workers at once.
    placed = settled.repartition(tasks, "island").groupBy("island").cogroup(saved(packings).groupBy("island")).applyInArrow(_place, schema)
    alone = whole.select("row", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(alone).select("row.*", "sequence_id", "offset")
