"""Language identification with error-correcting output codes.

Every language gets a codeword of bits that differs from all others in many
places. One linear classifier over byte n-grams predicts each bit, and decoding
chooses the language whose codeword costs least, where a bit's loss is weighted
by how reliable its classifier was in training. A few wrong bits do not change
the answer; two codewords at nearly the same cost flag a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.batches import SLICE_BYTES, bounded

FEATURES = 1 << 12
LETTER = regex.compile(r"\p{L}")
#: ASCII characters that are no letters count as blanks.
ONLY_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


def features(text: str) -> np.ndarray:
    """Square roots of the shares of a whole text's hashed 2- and 3-byte sequences."""
    raw = np.frombuffer(text.lower().encode().translate(ONLY_LETTERS), np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(raw), SLICE_BYTES):
        part = raw[at:at + SLICE_BYTES + 2].astype(np.uint32)
        two = part[:-1] << 8 | part[1:]
        three = two[:-1] << 8 | part[2:]
        for codes in (two[:SLICE_BYTES] + (1 << 24), three):
            counts += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 for each class; of random codes, the one whose closest rows differ most."""
    rng, bits, best = np.random.default_rng(seed), 15 + 4 * int(np.ceil(np.log2(max(2, classes)))), None
    for _ in range(max(1, min(200, 10_000 // max(1, classes)))):
        code = rng.choice(np.array([-1, 1], np.float32), (classes, bits))
        alike = code @ code.T
        np.fill_diagonal(alike, -bits)
        if best is None or alike.max() < best[0]:
            best = alike.max(), code
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the weights of each bit's classifier, and each bit's reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, x: np.ndarray) -> np.ndarray:
        """Weighted loss of every language for each row of features."""
        bits = 2 * (x @ self.weights[:-1] + self.weights[-1])
        return (np.exp(-bits) * self.trust) @ (self.code > 0).T + (np.exp(bits) * self.trust) @ (self.code < 0).T

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """(language, score from 0 to 1, ambiguous) of each text."""
        out = [(UNKNOWN, 0.0, False)] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        if not rows or not self.languages:
            return out
        share = np.exp(-4 * self.losses(np.stack([features(texts[i]) for i in rows])))
        share /= share.sum(1, keepdims=True)
        ranked = np.sort(share, 1)
        unsure = ranked[:, -1] < 1.2 * ranked[:, -2] if len(self.languages) > 1 else np.zeros(len(rows), bool)
        for i, best, score, close in zip(rows, share.argmax(1), ranked[:, -1].tolist(), unsure.tolist()):
            out[i] = self.languages[best], min(1.0, score), close
        return out


def fit(x: np.ndarray, labels: list[str], rounds: int = 60) -> LanguageModel:
    """Ridge regression of all codeword bits on the features, by conjugate gradients: only the features take memory."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES + 1, 1)), np.ones(1))
    code = codewords(len(languages))
    where = np.searchsorted(languages, labels)
    y, share = code[where], 1 / np.bincount(where)[where]
    root = np.sqrt(share / share.mean()).astype(np.float32)[:, None]

    def kernel(parts: np.ndarray) -> np.ndarray:
        weighted = root * parts
        return root * (x @ (x.T @ weighted) + weighted.sum(0)) + np.float32(0.02) * parts  # a constant feature is in every row

    parts, rest = np.zeros_like(y), root * y
    way, size = rest, (rest * rest).sum(0)
    for _ in range(rounds):
        ahead = kernel(way)
        step = size / np.maximum((way * ahead).sum(0), 1e-12)
        parts, rest = parts + step * way, rest - step * ahead
        size, before = (rest * rest).sum(0), size
        if size.max() < 1e-4:
            break
        way = rest + size / np.maximum(before, 1e-12) * way
    weights = np.vstack([x.T @ (root * parts), (root * parts).sum(0, keepdims=True)])
    right = ((x @ weights[:-1] + weights[-1]) * y > 0).mean(0)
    return LanguageModel(languages, code, weights, (right / right.sum()).astype(np.float32))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        rows = [features(t).astype(np.float16).tobytes() for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], names=["lang", "x"])


def train(labelled: DataFrame, rows: int = 2400) -> LanguageModel:
    """Learn from (doc_id, text, lang). At most ``rows`` rows are used, shared equally among the languages.

    With more languages than ``rows``, the most frequent ones are learnt, from a
    row each. The sample is chosen by a hash of doc_id. Rows without a language
    or without letters are left out. No rows give a model that answers ``und``.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    frequent = labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(rows).select("lang").collect()
    share = rows // max(1, len(frequent))
    if len(frequent) == rows:
        learnt = labelled.sparkSession.createDataFrame(frequent, "lang string")
        labelled = labelled.join(F.broadcast(learnt), "lang")
    chosen = labelled.select("lang", "doc_id", F.xxhash64("doc_id").alias("h"))
    for parts in (512, 8, 1):  # first within parts of a language, so that a common one is spread
        order = Window.partitionBy("lang", F.pmod("h", F.lit(parts))).orderBy("h", "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= share)
    chosen = chosen.select("doc_id").distinct()
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
    found = sample.mapInArrow(_feature_batches, "lang string, x binary").limit(2 * rows).toArrow()
    labels, raw = found["lang"].to_pylist(), [x for chunk in found["x"].chunks for x in chunk]
    order = sorted(range(len(labels)), key=lambda i: (labels[i], crc32(raw[i].as_buffer())))
    x = np.empty((len(order), FEATURES), np.float32)
    for at, i in enumerate(order):
        x[at] = np.frombuffer(raw[i].as_buffer(), np.float16)
    del found, raw
    return fit(x, [labels[i] for i in order])


def _predict_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        found = model.predict(batch["text"].to_pylist())
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "lang_pred", "score", "ambiguous"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) of every row, from its whole text alone.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_predict_batches, model=model), f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def _known_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        texts, place = batch["text"].to_pylist(), batch.schema.get_field_index("lang")
        found = model.predict(texts)
        known = [lang != UNKNOWN for lang, _, _ in found] if model.languages else [bool(t and LETTER.search(t)) for t in texts]
        if place >= 0:
            sure = pa.array([None if lang == UNKNOWN or unsure else lang for lang, _, unsure in found], pa.string())
            batch = batch.set_column(place, batch.schema.field(place), pc.coalesce(batch["lang"].cast(pa.string()), sure))
        yield batch.filter(pa.array(known, pa.bool_()))


def keep_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows that are in some language: ``und`` goes, ambiguous texts stay.

    A missing ``lang`` becomes the predicted language unless that is ambiguous;
    all else is unchanged. A model that knows no language can't tell, so every
    text with a letter stays.
    """
    return docs.mapInArrow(partial(_known_batches, model=model), docs.schema)
