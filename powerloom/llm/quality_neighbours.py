"""Document quality by the vote of the most similar labelled documents.

Documents become vectors of hashed character trigrams, weighted by how few
documents of the whole table hold them, and reduced to a latent-semantic space
by a singular value decomposition of the labelled sample. Word order is lost
on the way, so the share of words that repeat the word before them and the
share of words in capitals join the vector. The labelled vectors
are few by parameter, so every task holds them all and computes the exact
cosines of its documents with them, block by block. The nearest ones vote,
each with the weight of its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.language_id import trigrams
from powerloom.llm.storage import slices
from powerloom.sources.tables import read_table

# Hashed features of a document: 2 ** 11.
FEATURE_BITS = 11
# Documents whose cosines are computed at once.
BLOCK = 256
# Cosines this close count as equal; rounding differs with the place in a block.
TIE = 1e-6


def features(texts: list[str], rarity: np.ndarray) -> np.ndarray:
    """Unit vectors (rows) of damped trigram counts times rarity; texts without any stay zero."""
    x = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for row, text in zip(x, texts):
        if text:
            row += np.log1p(np.bincount(trigrams(text) >> (16 - FEATURE_BITS), minlength=1 << FEATURE_BITS))
    return unit(x * rarity)


def shape(texts: list[str]) -> np.ndarray:
    """Shares of words that repeat the one before, and of words in capitals, in each text."""
    found = np.zeros((len(texts), 2), np.float32)
    for row, text in zip(found, texts):
        words = text.split()
        row[:] = sum(map(eq, words, words[1:])) / max(1, len(words)), sum(map(str.isupper, words)) / max(1, len(words))
    return found


def latent(x: np.ndarray, axes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Unit vectors in the latent space, with the shape of each text beside."""
    return unit(np.hstack([unit(x @ axes), shapes]))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def bucket_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each feature over all rows of `texts`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                held[np.unique(trigrams(text) >> (16 - FEATURE_BITS))] += 1
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(held))), pa.array([rows, *held])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(1 + (1 << FEATURE_BITS))
    n[counts["bucket"] + 1] = counts["n"]
    return np.log((1 + n[0]) / (1 + n[1:])).astype(np.float32) + 1


def latent_axes(x: np.ndarray, size: int) -> np.ndarray:
    """Leading right singular vectors of `x` (columns), by subspace iteration from a fixed start."""
    size = min(size, *x.shape)
    axes = np.random.default_rng(0).standard_normal((x.shape[1], size)).astype(np.float32)
    for _ in range(6):
        axes, _ = np.linalg.qr(x.T @ (x @ axes))
    return axes


def vote(vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, neighbours: int) -> np.ndarray:
    """Similarity-weighted share of label 1 among each vector's nearest examples; their plain share for zero vectors.

    All examples as near as the last of the `neighbours` vote too.
    """
    near = min(neighbours, len(labels))
    cosines = vectors @ examples.T
    last = np.partition(cosines, -near, axis=1)[:, -near, None]
    weights = np.where(cosines >= last - TIE, np.maximum(cosines, 1e-6), 0)
    found = weights @ labels / weights.sum(axis=1, dtype=np.float64)
    return np.where(vectors.any(axis=1), np.clip(found, 0, 1), labels.mean())


def held_out(doc_id: Column | str) -> Column:
    """The fifth of documents that is never learned from, told by the id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, dimensions: int = 64, neighbours: int = 15) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher: better) of each row of `docs`.

    At most `sample` labelled documents, drawn by the hash of their ids, are
    learned from; rows of `labels` with a null id or quality are left out, and
    of repeated ids the lowest label counts. Null texts count as empty; texts
    without features get the sample's mean label. Fails if no document is
    labelled, unless `docs` is empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity = bucket_rarity(texts)
    drawn = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")) \
        .join(texts.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for i in range(0, len(batch), BLOCK):
                block = batch.slice(i, BLOCK)
                listed = block.column("text").to_pylist()
                x = np.hstack([features(listed, rarity), shape(listed)])
                yield pa.RecordBatch.from_arrays([block.column("label"), pa.array([row.tobytes() for row in x], pa.binary())], ["label", "x"])

    known = texts.join(F.broadcast(drawn), "doc_id").select("text", "label").mapInArrow(to_features, "label int, x binary").toPandas()
    if known.empty:
        if docs.isEmpty():
            return docs.select("doc_id", F.lit(None).cast("double").alias("score"))
        raise ValueError("no labelled documents to learn from")
    known = known.sort_values(["label", "x"], ignore_index=True)  # whatever the order of the files
    x = np.frombuffer(b"".join(known["x"]), np.float32).reshape(len(known), -1)
    x, shapes = x[:, :-2], x[:, -2:]
    axes = latent_axes(x, dimensions)
    shared = docs.sparkSession.sparkContext.broadcast((rarity, axes, latent(x, axes, shapes), known["label"].to_numpy(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, axes, examples, quality = shared.value
        for batch in slices(batches):
            blocks = [batch.column("text").slice(i, BLOCK).to_pylist() for i in range(0, len(batch), BLOCK)]
            scores = [vote(latent(features(texts, rarity), axes, shape(texts)), examples, quality, neighbours) for texts in blocks]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"])

    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth; 0.3 and more counts as good."""
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id"))
    return score_quality(read_table(spark, base_dir, "documents"), labels) \
        .select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
