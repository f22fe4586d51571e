"""Clean a corpus of documents and encode it for training, stage by stage.

Every stage works on what the one before kept, written as Parquet, so a failed
stage can start again from its input. `run` does all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm import chunk_encoding, decontamination, language_id, near_copies, secret_scan
from powerloom.llm.storage import written
from powerloom.session import scratch_path
from powerloom.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-copies: 3-word shingles, at most 3 differing bits."""
    return near_copies.keep_one_of_each(docs, words=3, distance=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.keep_clean(docs, read_table(spark, base_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secret_scan.redact(docs, secret_scan.scan_versions(docs, scratch_path(spark, "secret-ledger")))


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document."""
    found = chunk_encoding.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", identified),
    ("near-copies", one_of_each),
    ("benchmark items", without_benchmark),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the cleaned documents of the folder of tables `base_dir`."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
