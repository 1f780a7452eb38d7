"""Whole-corpus queries: ``(spark, data_dir) -> DataFrame`` over the tables of a data folder."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    benchmark_leaks, encoding, language, packing, personal_data, quality, ranked_search, resampling, secret_scan, sharding, simhash, spans, token_files,
)
from eventlens.llm.storage import new_folder
from eventlens.llm.text_tokens import ship_tokenizer
from eventlens.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ids by their CRC-32 as little-endian 32-bit integers."""
    for batch in batches:
        sums = pa.array([zlib.crc32(ids.values.to_numpy()) for ids in batch["ids"]], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def _coding_digests(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Digests of each row's ids and of the text that they decode to."""
    for batch in encoding.bounded_lists(batches):
        ids = [row.values.to_numpy() for row in batch["ids"]]
        hashes = [[hashlib.sha256(x).hexdigest() for x in part] for part in (ids, (encoding.coder(name).decode(i).encode() for i in ids))]
        columns = [batch["doc_id"], pa.array(map(len, ids), pa.int64()), *(pa.array(h, pa.string()) for h in hashes)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    prepared = encoding.prepare(docs, tokenizer_path())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encoding.encode(docs, prepared).mapInArrow(partial(_coding_digests, name=prepared), schema)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), width=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path())
    return token_files.read_tokens(spark, path).mapInArrow(_id_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def held_out() -> Column:
    """Documents that language models never learn from: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model learnt from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out()))
    return language.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with their place and similarity."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [spans.number_of(F.col("fixed"), k).alias(f"n_{k}") for k in personal_data.BASE]
    return found.select("doc_id", *counts, F.sha2(spans.listed(F.col("fixed")), 256).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the common kinds, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    common = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE))
    counts = [spans.number_of(F.col("spans"), k).alias(f"n_{k}") for k in secret_scan.BASE]
    return found.select("doc_id", *counts, F.sha2(spans.listed(common), 256).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, data_dir, "documents")).drop("lang", "source", "n_lines")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over eight shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(rows, 8, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def _piece_checksums(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """Place, length and CRC-32 of every piece of the texts; the ids themselves stay in the task."""
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    pieces = ((i, piece, start, len(ids), zlib.crc32(ids)) for i, piece, start, ids in packing.piece_batches(batches, tokenizer, capacity=1024, end_id=2))
    while rows := list(islice(pieces, 10000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())], names=list(kinds))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024; one row per piece of a document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    work = partial(_piece_checksums, tokenizer=ship_tokenizer(spark, tokenizer_path()))
    return packing.pack(docs.mapInArrow(work, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), top=50)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the tenth of the documents that resembles the benchmark texts, by single words."""
    drawn = resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, most=1)
    return drawn.drop("n_words")
