"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage gets what the one before it kept. ``run`` writes every result as
Parquet below the cluster's shared folder and reads it back, so a stage that
fails can start again from the stage before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import benchmark_leaks, encoding, language, secret_scan, simhash
from eventlens.llm.queries import tokenizer_path
from eventlens.llm.storage import new_folder
from eventlens.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language at all, and name the language where it is missing."""
    return language.keep_known(docs, language.train(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, width=3, radius=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark, and count the characters anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; the result has the ids and the text that they decode to."""
    return encoding.round_trip(docs, encoding.prepare(docs, tokenizer_path()))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("benchmark_leaks", without_benchmarks),
    ("secrets", without_secrets),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, over the documents table."""
    docs, folder = read_table(spark, data_dir, "documents"), new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
