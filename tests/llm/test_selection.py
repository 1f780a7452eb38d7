"""Packing, ranked search and resampling against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import packing, queries, ranked_search, resampling
from eventlens.llm.text_tokens import TextTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, length string, score string, item string, part int"


def table(spark, texts):
    """Documents with the given (id, text) and columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", None, "y", 3) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé日", k=rng.randrange(1, 5))) for _ in range(300)]
    marks = [" ", " ", " ", "\n", ", ", "_", "\r\n", "-"]
    made = [(i, "".join(rng.choice(words).title() + rng.choice(marks) for _ in range(rng.randrange(90)))) for i in range(250)]
    same = "the same line\n" * 30
    return made + [(7, made[7][1])] * 3 + [(None, None), (None, "a b"), (900, ""), (901, None), (902, same), (903, same), (904, "zz " * 40000), (905, "\n\n")]


def test_text_tokenizer_equals_the_library(texts):
    library, own = Tokenizer.from_file(TOKENIZER), TextTokenizer(TOKENIZER)
    odd = ["a<|endoftext|> b", "<|endoftext|>", " \n  x", "ends in blanks   ", "࢏꟒x 1\U0001e6e0", "it's 12½ ²x", "!" * 5000]
    for text in [t or "" for _, t in texts] + odd:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_sequences_hold_every_document_once(spark, texts):
    library = Tokenizer.from_file(TOKENIZER)
    pieces = packing.token_pieces(table(spark, texts), TOKENIZER, capacity=64, end_id=2)
    rows = packing.pack(pieces.withColumn("offset", pieces.start), capacity=64).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) <= 64 and (r.piece == 0 or r.length == 64)
        whole[r.doc_id].append((r.start, tuple(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for i, text in texts:
        want[i] += library.encode(text or "", add_special_tokens=False).ids + [2]
    assert {i: Counter(ids) for i, ids in want.items()} == {i: Counter(x for _, p in parts for x in p) for i, parts in whole.items()}
    assert [x for _, p in sorted(whole[904]) for x in p] == want[904]
    for places in sequences.values():
        assert sum(n for _, n in places) <= 64
        assert [at for at, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))])[:-1].tolist()
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_odd_lengths_are_packed_too(spark):
    rows = spark.createDataFrame([(1, None), (2, 0), (3, -4), (4, 10), (5, 99), (6, 3), (7, 7)], "k int, length long")
    got = {r.k: (r.sequence_id, r.offset) for r in packing.pack(rows, capacity=10).collect()}
    assert len(got) == 7 and got[6][0] == got[7][0] and len({got[k][0] for k in (4, 5, 6)}) == 3


def test_crossover_keeps_all_lengths():
    rng = random.Random(1)
    sizes = Counter(rng.randrange(1, 100) for _ in range(2000))
    one, two = (packing.best_fit([], sorted(sizes.elements(), key=lambda n: -n * rng.uniform(x, 1)), 100) for x in (1, 0.5))
    stranger = packing.best_fit([], [rng.randrange(1, 100) for _ in range(2000)], 100)
    for parents in ((one, two), (two, one), (one, stranger), (stranger, stranger)):
        child = packing.cross(*parents, sizes, 100, rng)
        assert Counter(n for s in child for n in s) == sizes and max(map(sum, child)) <= 100
    assert len(packing.evolve(sizes, [stranger], 100, rng)) <= min(len(one), len(two))


def test_islands_pass_their_packings_on(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND", 100)
    rng = random.Random(2)
    rows = spark.createDataFrame([(i, rng.randrange(1, 60)) for i in range(1000)], "k int, length long")
    got = packing.pack(rows, capacity=100, epochs=3).collect()
    full = Counter()
    for r in got:
        full[r.sequence_id] += r.length
    assert len({r.k for r in got}) == len(got) == 1000 and max(full.values()) <= 100
    assert len(full) <= -(-sum(r.length for r in got) // 100) + 12


def plain_search(texts, items, top):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans(ranked_search.UPPER, ranked_search.LOWER)
    counts = [Counter(pattern.findall((t or "").translate(lower))) for _, t in texts]
    n, total, df = sum(map(bool, counts)), sum(c.total() for c in counts), Counter(w for c in counts for w in c)
    wanted = defaultdict(set)
    for i, text in items:
        wanted[i] |= set(pattern.findall((text or "").translate(lower)))
    out = []
    for i, terms in wanted.items():
        scores = []
        for (doc_id, _), c in zip(texts, counts):
            m = 50 + (50 * c.total() * n) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in terms if c[w])
            scores.append((-score, -1 if doc_id is None else doc_id))
        out += [(i, rank, d, -s) for rank, (s, d) in enumerate(sorted(x for x in scores if x[0])[:top], 1)]
    return out


@pytest.mark.parametrize("slice_bytes", [1 << 24, 300])
def test_search_equals_a_scan(spark, texts, monkeypatch, slice_bytes):
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", slice_bytes)
    rng = random.Random(9)
    items = [(i, " ".join(rng.choices((texts[i][1] or "x").split() or ["x"], k=12))) for i in range(12)] + [(50, None), (51, "notfound"), (3, "zz the"), (52, "a a A")]
    docs, asked = table(spark, texts).repartition(5), spark.createDataFrame(items, "item_id long, text string")
    for top in (3, 50):
        got = ranked_search.search(docs, asked, top).collect()
        assert sorted((r.item_id, r["rank"], -1 if r.doc_id is None else r.doc_id, r.score) for r in got) == sorted(plain_search(texts, items, top))
    assert ranked_search.search(docs.limit(0), asked).count() == ranked_search.search(docs, asked.limit(0)).count() == 0


def plain_sample(texts, target, percent, most, buckets):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(ranked_search.UPPER, ranked_search.LOWER)))
        return len(words), [crc32(" ".join(words[i:i + k]).encode()) % buckets for k in range(1, most + 1) for i in range(len(words) - k + 1)]

    found, wanted = [(i, *runs(t)) for i, t in texts], Counter(b for t in target for b in runs(t)[1])
    held = Counter(b for _, _, r in found for b in r)
    s, t = held.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((held[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for i, n, r in found:
        h = int(hashlib.sha256(f"2024:{'null' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in r)
        rows.append((i, n, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-score, -1 if i is None else i, k) for k, (i, n, _, _, score) in enumerate(rows) if n >= 20)
    rank = {k: place for place, (_, _, k) in enumerate(able[:percent * len(able) // 100], 1)}
    return [(*row, rank.get(k)) for k, row in enumerate(rows)]


@pytest.mark.parametrize("most", [1, 2, 4])
def test_resampling_equals_plain_counts(spark, texts, most):
    target = [t for _, t in texts[:20]] + [None, ""]
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = resampling.resample(table(spark, texts), asked, percent=30, most=most, buckets=500).collect()

    def key(row):
        return tuple(-1 if x is None else x for x in row)

    assert sorted(key(r) for r in got) == sorted(key(r) for r in plain_sample(texts, target, 30, most, 500))
    assert resampling.resample(table(spark, []), asked).count() == 0
    assert resampling.resample(table(spark, texts[:9]), asked.limit(0)).count() == 9


def test_queries_return_a_row_for_each_piece_and_document(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    packed = queries.packed_documents(spark, odd).collect()
    library, texts = Tokenizer.from_file(TOKENIZER), Counter()
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], np.uint32)
        texts.update((r.doc_id, piece, start, len(part), crc32(part)) for piece, (start, part) in enumerate(packing.cut(ids, 1024)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == texts
    assert queries.resampled_documents(spark, odd).count() == docs.count()
    ranks = Counter((r.item_id, r["rank"]) for r in queries.benchmark_search(spark, odd).collect())
    assert set(ranks.values()) == {1} and max(rank for _, rank in ranks) <= 50
