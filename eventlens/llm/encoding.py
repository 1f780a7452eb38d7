"""Byte-level BPE encoding and decoding of whole corpora.

A first pass counts the words of all texts. The most frequent ones, with their
token ids, become an automaton (``lexicon``) that is shipped to the executors as
one file and memory-mapped there. In the second pass each batch looks up its
distinct words in the automaton and merges the words that it doesn't hold by the
tokenizer's own merge list, so the ids are exact for every word.

A *word* here is a run of non-blank characters with one space before it if there
is one, or a run of blanks. The tokenizer's split pattern never cuts across such
words, only inside them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import bounded
from eventlens.llm.lexicon import compile_words, places
from eventlens.llm.storage import ship
from eventlens.session import saved
from eventlens.llm.vocabulary import Vocabulary, read_vocabulary

#: White space as Unicode defines it.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(rf" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?{other}+|\s+(?!\S)|\s+"
#: Letters and numbers of recent Unicode versions, which the tokenizers library still treats as symbols.
RECENT = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
USUAL_PARTS = regex.compile(PARTS.format(L=r"\p{L}", N=r"\p{N}", other=r"[^\s\p{L}\p{N}]"))
RECENT_PARTS = regex.compile(
    "(?V1)" + PARTS.format(L=rf"[\p{{L}}--[{RECENT}]]", N=rf"[\p{{N}}--[{RECENT}]]", other=rf"[[^\s\p{{L}}\p{{N}}]||[{RECENT}]]")
)
HAS_RECENT = re.compile(f"[{RECENT}]")
LONGEST = 32
REMEMBERED = 150_000
PIECE = 1 << 20


def stretches(text: str, most: int = PIECE) -> Iterator[str]:
    """A text in pieces of about ``most`` characters, cut only before a space between words."""
    start = 0
    while len(text) - start > most:
        cut = WORD_START.search(text, start + most)
        if not cut:
            break
        yield text[start:cut.start() + 1]
        start = cut.start() + 1
    yield text[start:] if start else text


WORD_START = re.compile(rf"[^{BLANK}](?= [^{BLANK}])")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counts: Counter = Counter()
    for batch in bounded(batches):
        for text in batch["text"]:
            for piece in stretches(text.as_py() or ""):
                counts.update(WORDS.findall(piece))
        if len(counts) > REMEMBERED:
            yield table(counts)
            counts = Counter()
    yield table(counts)


def frequent_words(docs: DataFrame, text_col: str, most: int) -> list[str]:
    """The ``most`` frequent words over all texts (ties: in word order), up to LONGEST characters each."""
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_count_words, "word string, n long")
    totals = counts.where(F.length("word") <= LONGEST).groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in saved(totals.orderBy(F.desc("n"), "word").limit(most)).collect()]


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Named arrays as one Arrow file, which can be memory-mapped."""
    columns = {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for k, v in arrays.items()}
    batch, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


class Coder:
    """Encodes and decodes texts with a packed vocabulary and lexicon."""

    def __init__(self, path: str):
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        self.vocabulary, self.known = Vocabulary(self.arrays), {}
        self.pieces = self.vocabulary.pieces
        self.special = {self.pieces[i].decode(): int(i).to_bytes(4, "little") for i in self.arrays["special"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _ids(self, words: list[str]) -> list[bytes]:
        """Token ids of distinct words: by the automaton, else by merging the word's parts."""
        at = places(self.arrays, [w.encode() for w in words])
        ends, ids = self.arrays["id_ends"], self.arrays["ids"]
        return [
            ids[ends[i - 1] if i else 0:ends[i]].tobytes() if i >= 0 else self.vocabulary.merge(split_word(word))
            for i, word in zip(at.tolist(), words)
        ]

    def _plain(self, texts: list[str]) -> list[bytes]:
        words = [WORDS.findall(t) for t in texts]
        new = list(set().union(*words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*words))
        self.known.update(zip(new, self._ids(new)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        pieces, owner, out = [], [], [[] for _ in texts]
        for i, text in enumerate(texts):
            for part in self.cut.split(text) if self.cut else [text]:
                for piece in [part] if part in self.special else stretches(part):
                    owner.append(i)
                    pieces.append(piece)
        plain = iter(self._plain([p for p in pieces if p not in self.special]))
        for i, piece in zip(owner, pieces):
            out[i].append(self.special[piece] if piece in self.special else next(plain))
        return [b"".join(x) for x in out]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(b"".join(map(self.pieces.__getitem__, ids[at:at + PIECE].tolist())) for at in range(0, len(ids), PIECE)).decode("utf-8", "replace")


def split_word(word: str) -> list[str]:
    """A word's parts by the tokenizer's split pattern."""
    if word.removeprefix(" ").isalpha():
        return [word]
    return (RECENT_PARTS if not word.isascii() and HAS_RECENT.search(word) else USUAL_PARTS).findall(word)


@lru_cache(maxsize=1)
def coder(name: str) -> Coder:
    """The coder of a shipped file, loaded once per Python worker."""
    return Coder(SparkFiles.get(name))


def prepare(docs: DataFrame, tokenizer_file: str, text_col: str = "text", lexicon_size: int = 1 << 16) -> str:
    """Compile the corpus's frequent words for a tokenizer and ship them; returns the name for ``encode`` and ``decode``."""
    arrays = read_vocabulary(tokenizer_file)
    vocabulary = Vocabulary(arrays)
    words = sorted(frequent_words(docs, text_col, lexicon_size), key=str.encode)
    ids = [vocabulary.merge(split_word(w)) for w in words]
    lexicon = compile_words([w.encode() for w in words])
    lexicon |= {"ids": np.frombuffer(b"".join(ids), np.int32), "id_ends": np.cumsum([len(i) // 4 for i in ids], dtype=np.int64)}
    return ship(docs.sparkSession, "lexicon", pack(arrays | lexicon))


def as_lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))]))


def _encode_batches(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        ids = coder(name).encode([t or "" for t in batch["text"].to_pylist()])
        yield pa.RecordBatch.from_arrays([batch["id"], as_lists(ids)], names=["id", "ids"])


def encode(docs: DataFrame, prepared: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ids array<int>) for every row. A null or empty text has no ids; other columns are ignored.

    The ids equal those of the tokenizers library with special tokens neither
    added nor ignored: their strings inside a text become their ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(partial(_encode_batches, name=prepared), f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def _decode_batches(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    for batch in bounded_lists(batches):
        texts = [coder(name).decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch["ids"]]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], pa.array(texts, pa.string())], names=["id", "ids", "decoded"])


def bounded_lists(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``most`` ids (one longer list stands alone)."""
    for batch in batches:
        start = total = 0
        for row, n in enumerate(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_pylist()):
            if total and total + n > most:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += n
        if start < len(batch):
            yield batch.slice(start)


def decode(encoded: DataFrame, prepared: str, id_col: str = "doc_id") -> DataFrame:
    """(``id_col``, ids, decoded string) for every row of ``encode``'s result; null ids decode to an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(partial(_decode_batches, name=prepared), f"id {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)


def _round_trip(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    return _decode_batches(_encode_batches(batches, name), name)


def round_trip(docs: DataFrame, prepared: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``decode`` of ``encode``'s result, in one Python worker per task instead of two."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    out = texts.mapInArrow(partial(_round_trip, name=prepared), f"id {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)
