"""Benchmark passages inside documents.

A window with as many shingles as a benchmark item, or a whole text that has
fewer, is compared with the item in three steps. Only windows that have enough
benchmark shingles to be similar at all get a SimHash fingerprint. A multi-index
over blocks of the items' fingerprints then names every item within a Hamming
radius: if two 64-bit values differ in at most RADIUS bits, some 8-bit block
differs in at most two. The exact weighted similarity of the shingles decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eventlens.llm.batches import bounded, word_runs

WIDTH = 5
#: A-Z become a-z, and ASCII punctuation separates words.
PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
SLICE_BYTES = 16 << 20
RUN = 1 << 20
BLOCKS = 8
RADIUS = 3 * BLOCKS - 1
#: What two blocks can differ in: at most two bits.
FLIPS = [v for v in range(256) if v.bit_count() <= 2]


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of all runs of five words, repeats included."""
    each, n = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), len(words) - WIDTH + 1
    out = np.zeros(max(0, n), np.uint64)
    for i in range(WIDTH if n > 0 else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n]
    return out


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """SimHash of shingles as eight bytes: the bits that more than half of the hashes have."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little")


class Items:
    """Benchmark items with the shingles they hold and a multi-index over their fingerprints."""

    def __init__(self, items: list[tuple[object, str]], similarity: float):
        self.similarity = similarity
        found = [(name, shingles(text.encode().translate(PLAIN).split())) for name, text in items]
        found = [(name, h) for name, h in found if len(h)]
        self.names, self.counts = [n for n, _ in found], [Counter(h.tolist()) for _, h in found]
        self.sizes = np.array([len(h) for _, h in found], np.int64)
        self.lengths = np.unique(self.sizes)
        self.by_size = {n: np.unique(np.concatenate([h for _, h in found if len(h) == n])) for n in self.lengths.tolist()}
        self.shingles = np.unique(np.concatenate([*self.by_size.values(), np.zeros(0, np.uint64)]))
        self.prints = np.array([fingerprint(h) for _, h in found], np.uint8).reshape(-1, BLOCKS)
        self.index: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        for i, (size, blocks) in enumerate(zip(self.sizes.tolist(), self.prints.tolist())):
            for block, value in enumerate(blocks):
                self.index[size, block, value].append(i)

    def near(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Items of a size whose fingerprints differ from that of a window in at most RADIUS bits."""
        own = fingerprint(hashes)
        keys = ((size, block, value ^ flip) for block, value in enumerate(own.tolist()) for flip in FLIPS)
        items = np.array(sorted({i for key in keys if key in self.index for i in self.index[key]}), np.int64)
        return items[np.bitwise_count(self.prints[items] ^ own).sum(1) <= RADIUS]

    def _search(self, hashes: np.ndarray, first: int) -> Iterator[tuple[int, int, int, float]]:
        at = np.minimum(np.searchsorted(self.shingles, hashes), len(self.shingles) - 1)
        held = np.flatnonzero(self.shingles[at] == hashes)
        for size in self.lengths.tolist():
            length = min(size, len(hashes))
            least = ceil(self.similarity * (length + size) / (1 + self.similarity) - 1e-6)  # shingles that similar texts share
            if len(held) < least:
                break
            known = np.zeros(len(hashes) + 1, np.int64)
            known[held + 1] = np.isin(hashes[held], self.by_size[size])
            known = np.cumsum(known)
            for start in np.flatnonzero(known[length:] - known[:-length] >= least).tolist():
                window = hashes[start:start + length]
                items = self.near(window, size)
                if len(items):
                    have = Counter(window.tolist())
                    for i in items.tolist():
                        shared = sum((have & self.counts[i]).values())
                        if shared >= self.similarity * (length + size - shared):
                            yield i, first + start, length + WIDTH - 1, shared / (length + size - shared)

    def search(self, text: str | None) -> dict[int, tuple[int, int, float]]:
        """Per item found in a text: first word, number of words and similarity of its best (first) window."""
        best: dict[int, tuple[int, int, float]] = {}
        if not text or not self.names:
            return best
        first, reach = 0, int(self.lengths[-1]) + WIDTH - 1
        for words in word_runs(text.encode().translate(PLAIN), reach, RUN):
            for i, start, length, similarity in self._search(shingles(words), first):
                if i not in best or similarity > best[i][2]:
                    best[i] = start, length, similarity
            first += len(words) - reach + 1
        return best


def item_slices(benchmark: DataFrame, similarity: float) -> Iterator[Broadcast]:
    """The benchmark in broadcasts of about 16 MB of text each, however large it is."""
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = 1 + size // SLICE_BYTES
    for k in range(slices):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).orderBy("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Items([(r.item_id, r.text) for r in part], similarity))


def _leak_batches(batches: Iterator[pa.RecordBatch], items: Broadcast, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    known = items.value
    for batch in bounded(batches):
        rows = [(row, i, *hit) for row, text in enumerate(batch["text"]) for i, hit in known.search(text.as_py()).items()]
        at, item, start, length, similarity = zip(*rows) if rows else [()] * 5
        columns = [
            batch["doc_id"].take(pa.array(at, pa.int64())), pa.array([known.names[i] for i in item], kind),
            pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(similarity, pa.float64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "first_word", "n_words", "similarity"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): the best window of each benchmark item in each document.

    Words are runs of letters, digits and non-ASCII characters in lower case;
    similarity is the weighted Jaccard similarity of five-word shingles. A text
    shorter than an item is compared with it as a whole. Items
    under five words are no evidence and match nothing. Copies near 0.8 can lie
    outside the fingerprints' radius; of 12,000 made-up ones none did. Null and empty texts
    match nothing; repeated documents are each reported. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    kinds = [rows.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType]
    schema = f"doc_id {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, first_word long, n_words long, similarity double"
    found = [
        rows.mapInArrow(partial(_leak_batches, items=items, kind=to_arrow_type(kinds[1])), schema) for items in item_slices(benchmark, similarity)
    ]
    return reduce(DataFrame.unionAll, found)


def _clean_batches(batches: Iterator[pa.RecordBatch], items: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        yield batch.filter(pa.array([not items.value.search(text.as_py()) for text in batch["text"]], pa.bool_()))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows, unchanged, whose text holds no benchmark item."""
    for items in item_slices(benchmark, similarity):
        docs = docs.mapInArrow(partial(_clean_batches, items=items), docs.schema)
    return docs
