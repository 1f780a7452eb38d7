"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints are computed next to the text; from then on only distinct 64-bit
values move. A vantage-point tree splits them by Hamming distance into shards.
A value just outside a split radius is also sent inside it (the triangle bound
says how far "just outside" reaches), so every pair within the radius meets in
at least one shard. Shards report, for each value with a neighbour, one link to
a representative instead of all pairs, and the links are joined up to groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import bounded, word_runs
from eventlens.operators.components import connected
from eventlens.session import saved

BLOCK = 1024


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of the ``width``-word shingles, as a signed 64-bit integer.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    if more than half of the shingles' XXH64 values (seed 42), repeats
    included, have it. Fewer words than ``width`` make one shingle; no words
    give zero.
    """
    ones, total = np.zeros(64, np.int64), 0
    for words in word_runs((text or "").encode().lower(), width):
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)] if words else []
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at:at + (1 << 16)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        prints = [fingerprint(t.as_py(), width) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints, pa.int64())], names=["id", "fp"])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.bitwise_xor(a, b).view(np.uint64))


def grow(sample: np.ndarray, radius: int, depth: int) -> tuple | None:
    """A tree of (vantage point, split radius, inside, outside) over a sample; None is a shard.

    Of a few vantage points the one that splits best is taken: both sides small,
    with what has to go to both counted twice.
    """
    if depth == 0 or len(sample) < 16:
        return None
    best = None
    for vantage in sample[:: max(1, len(sample) // 8)][:8]:
        away = distances(sample, vantage)
        for split in np.unique(np.quantile(away, (0.3, 0.5, 0.7)).astype(int)):
            inside, outside = int((away <= split + radius).sum()), int((away > split).sum())
            cost = max(inside, outside) + (inside + outside - len(sample))
            if outside and (best is None or cost < best[0]):
                best = cost, vantage, int(split), away
    if best is None or best[0] >= 0.95 * len(sample):
        return None
    _, vantage, split, away = best
    return vantage, split, grow(sample[away <= split + radius], radius, depth - 1), grow(sample[away > split], radius, depth - 1)


def shards(tree: tuple | None, prints: np.ndarray, radius: int, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard number, values) for every shard that values belong to or border on."""
    if not len(prints):
        return
    if tree is None:
        yield path, prints
        return
    vantage, split, inside, outside = tree
    away = distances(prints, vantage)
    yield from shards(inside, prints[away <= split + radius], radius, 2 * path)
    yield from shards(outside, prints[away > split], radius, 2 * path + 1)


def _shard_batches(batches: Iterator[pa.RecordBatch], tree: tuple | None, radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, prints in shards(tree, batch["fp"].to_numpy(), radius):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(prints), shard)), pa.array(prints)], names=["shard", "fp"])


def link_block(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each value the position of its group's first member, groups being linked by distances up to ``radius``."""
    label = np.arange(len(prints))
    while True:
        new = label.copy()
        for at in range(0, len(prints), BLOCK):
            rows = slice(at, at + BLOCK)
            for to in range(0, len(prints), 8 * BLOCK):
                near = distances(prints[rows, None], prints[None, to:to + 8 * BLOCK]) <= radius
                new[rows] = np.minimum(new[rows], np.where(near, label[None, to:to + 8 * BLOCK], len(prints)).min(1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (value, representative) that connect all values within ``radius`` of each other.

    Large sets are split by a local tree. A set that no vantage point splits
    lies in a thin shell of near-equal values and is compared in blocks.
    """
    if len(prints) > BLOCK and (tree := grow(prints[:: max(1, len(prints) // 4096)], radius, 1)):
        for _, part in shards(tree, prints, radius):
            if len(part) >= len(prints):
                break
        else:
            for _, part in shards(tree, prints, radius):
                yield from links(part, radius)
            return
    label = link_block(prints, radius)
    linked = label != np.arange(len(prints))
    yield prints[linked], prints[label[linked]]


def _link_shard(table: pa.Table, radius: int) -> pa.Table:
    found = list(links(np.unique(table["fp"].to_numpy()), radius))
    a, b = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(
    docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text", sample: int = 16384
) -> DataFrame:
    """One row per document: (``id_col``, fingerprint bigint, component_id).

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    component_id is the smallest id that links reach. A null text counts as
    empty, and documents without words share fingerprint zero. Repeated rows
    stay repeated; null ids get their group's id but never name one. Other
    columns are ignored. ``sample`` bounds the fingerprints that place the
    tree's splits, which affects speed only.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = saved(texts.mapInArrow(partial(_fingerprint_batches, width=width), "id long, fp long"))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    some = distinct.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(sample).collect()
    tree = grow(np.array([r.fp for r in some], np.int64), radius, 12)
    found = (
        distinct.select("fp")
        .mapInArrow(partial(_shard_batches, tree=tree, radius=radius), "shard long, fp long")
        .groupBy("shard")
        .applyInArrow(lambda shard: _link_shard(shard, radius), "a long, b long")
    )
    groups = connected(found)
    root = F.coalesce("root", "fp")
    labelled = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", root.alias("root"))
    names = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    members = labelled.join(names, "root").select("fp", "component_id")
    return prints.join(members, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """The rows, unchanged, but one of each group of near-duplicates; a repeated row counts as its own copy."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct(*docs.columns).alias("row"))
    groups = near_duplicates(keyed, width, radius, id_col="row_key", text_col="row.text")
    chosen = groups.where("row_key = component_id").select("row_key").distinct()
    return keyed.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
