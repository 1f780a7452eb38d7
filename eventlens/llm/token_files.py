"""Token ids on disk: sorted Parquet files that readers can open at any document or position.

``files``: one Parquet file per range of document ids, rows in ascending id
order. Ids of tokens are dictionary-encoded (a vocabulary fits the dictionary);
document ids and positions are delta-encoded. Row groups and pages have set
sizes, and Parquet's page indexes let a reader that asks for some documents, or
only for the numbers beside the tokens, skip the rest. ``offsets``: how many
tokens lie before each file, one row per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.batches import bounded
from eventlens.llm.encoding import as_lists
from eventlens.llm.text_tokens import ship_tokenizer, text_tokenizer

LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": 64 << 20,
    "parquet.page.size": 1 << 20,
    "parquet.page.row.count.limit": 5000,
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "compression": "zstd",
}
TEXT_BYTES_PER_FILE = 64 << 20


def _encode_sorted(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Rows of one file: tokens with the end id, and how many tokens of the file lie before them."""
    before, part, end = 0, TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
    for batch in bounded(batches):
        ids = [text_tokenizer(tokenizer).encode(t or "").tobytes() + end for t in batch["text"].to_pylist()]
        counts = np.array([len(i) // 4 for i in ids], np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(before + np.cumsum(counts) - counts), pa.array(counts), as_lists(ids)],
            names=["doc_id", "file", "place", "n_tokens", "ids"],
        )
        before += int(counts.sum())


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, files: int | None = None) -> None:
    """Encode every text and write token files to ``path``, which must not exist.

    Documents go in ascending doc_id order (null ids first; repeated ids by
    text), each followed by ``end_id``. A null text has the end id alone.
    Columns other than doc_id and text are ignored. ``files`` defaults to one
    for each 64 MB of text.
    """
    spark, rows = docs.sparkSession, docs.select(F.col("doc_id").cast("long"), F.col("text"))
    if files is None:
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        files = max(spark.sparkContext.defaultParallelism, -(-size // TEXT_BYTES_PER_FILE))
    tokenizer = ship_tokenizer(spark, tokenizer_file)
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    schema = "doc_id long, file int, place long, n_tokens long, ids array<int>"
    ordered.mapInArrow(partial(_encode_sorted, tokenizer=tokenizer, end_id=end_id), schema).write.options(**LAYOUT).parquet(f"{path}/files")
    ends = spark.read.parquet(f"{path}/files").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    ends.select("file", F.coalesce(before, F.lit(0)).alias("before")).coalesce(1).write.parquet(f"{path}/offsets")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; start counts the tokens of all documents before it.

    Filters on doc_id reach the files' page indexes, and a query that leaves
    ids out reads none of them.
    """
    rows, offsets = spark.read.parquet(f"{path}/files"), spark.read.parquet(f"{path}/offsets")
    return rows.join(offsets, "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
