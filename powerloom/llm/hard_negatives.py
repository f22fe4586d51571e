"""Hard negatives: rows of other labels that score close below an anchor's best rows of its own label.

Scores are inner products of whole numbers and exact. They are computed in a
residue number system: the components modulo a few small primes are multiplied
as matrices of 32-bit floats, each product small enough to be exact, and the
signed score follows from its residues by Chinese remaindering.

Anchors are sent to all rows in blocks of bounded size, one block after the
other. Each task keeps only the best candidates of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.llm.storage import slices, written
from powerloom.llm.vectors import finite_vectors
from powerloom.sources.tables import read_table

# Moduli; their product exceeds 2 ** 49.
PRIMES = (1021, 1019, 1013, 1009, 997)
# Columns multiplied at once: 64 products of residues up to 510 stay below 2 ** 24, where 32-bit floats are exact.
DEPTH = 64
# Longest vector after scaling; scores stay below its square, 2 ** 48.
LONGEST = 1 << 24
# Anchors sent out at once, and those compared at once.
BLOCK, PART = 16384, 256
# Rows compared at once; their places fit into the low bits of a 64-bit number beside a score.
ROWS = 8192
# Stands for no score.
NONE = np.iinfo(np.int64).min
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def signed_rest(x: np.ndarray, prime: int) -> np.ndarray:
    """The residue of each whole number nearest to zero, computed in the type of `x`."""
    for _ in range(2):  # the first quotient of a large number may be off by one
        x = x - prime * np.rint(x / x.dtype.type(prime))
    return x


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of `a` with those of `b` (whole numbers); shorter rows count as if zeros followed."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width].astype(float), b[:, :width].astype(float)
    largest = np.sqrt(np.square(a).sum(axis=1).max(initial=0) * np.square(b).sum(axis=1).max(initial=0)) * 1.001 + 1
    total, modulus = np.zeros((len(a), len(b))), 1
    for prime in PRIMES:
        if modulus > 2 * largest:
            break
        ra, rb = (signed_rest(x, prime).astype(np.float32) for x in (a, b))
        rest = np.zeros((len(a), len(b)), np.float32)
        for i in range(0, width, DEPTH):
            rest = signed_rest(rest + signed_rest(ra[:, i:i + DEPTH] @ rb[:, i:i + DEPTH].T, prime), prime)
        # The next digit of the score in mixed radix.
        digit = signed_rest(signed_rest(rest - signed_rest(total, prime), prime) * pow(modulus, -1, prime), prime)
        total += digit * float(modulus)
        modulus *= prime
    return total.astype(np.int64)


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray


def whole_rows(batch: pa.RecordBatch, scale: int) -> Iterator[Rows]:
    """Rows that take part, in the order of their ids, each once; apart for each length of vector."""
    present = batch.filter(pc.and_(batch.column("vec_id").is_valid(), batch.column("label").is_valid()))
    ids, labels = (present.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
    for places, x in finite_vectors(present.column("embedding")):
        x = np.floor(x * scale)
        short = np.sqrt(np.square(x).sum(axis=1)) < LONGEST
        places, x = places[short], x[short]
        order = np.argsort(ids[places], kind="stable")
        places, x = places[order], x[order]
        again = (ids[places][1:] == ids[places][:-1]) & (labels[places][1:] == labels[places][:-1]) & (x[1:] == x[:-1]).all(axis=1)
        new = np.r_[np.ones(min(1, len(x)), bool), ~again]
        yield Rows(ids[places][new], labels[places][new], x[new])


class Search(NamedTuple):
    """Anchors of one block, and bounds (inclusive) of the scores wanted for each of their slots."""
    anchors: Rows
    scale: int
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int


def best_rows(search: Search, rows: Rows, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the first `count` rows for each slot of the anchors from `begin` to `end`; places without a row have the score `NONE`."""
    anchors = Rows(*(x[begin:end] for x in search.anchors))
    # A score and the place of its row in one number: the larger the better, of equal scores the smaller id.
    keys = exact_products(anchors.parts, rows.parts) * ROWS + (ROWS - 1 - np.arange(len(rows.ids)))
    wanted = (anchors.labels[:, None] == rows.labels) == search.same_label
    keys[~wanted | (anchors.ids[:, None] == rows.ids)] = NONE
    keys.sort(axis=1)
    ends = np.stack([np.searchsorted(k, (high + 1) * ROWS) for k, high in zip(keys, search.high[begin:end])])
    places = ends[:, :, None] - 1 - np.arange(search.count)
    found = np.where(places >= 0, np.take_along_axis(keys[:, None, :], np.maximum(places, 0), axis=2), NONE)
    scores = found // ROWS
    used = (found != NONE) & (scores >= search.low[begin:end, :, None])
    return np.where(used, scores, NONE), np.where(used, rows.ids[np.minimum(ROWS - 1 - found % ROWS, len(rows.ids) - 1)], 0)


def search_rows(vectors: DataFrame, search: Search) -> DataFrame:
    """`anchor_id`, `slot`, `found_id` and `score` of the best rows that each task found."""
    sent = vectors.sparkSession.sparkContext.broadcast(search)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = sent.value
        shape = (*search.high.shape, search.count)
        scores, ids = np.full(shape, NONE), np.zeros(shape, np.int64)
        for batch in slices(batches, ROWS):
            for rows in whole_rows(batch, search.scale):
                for i in range(0, len(scores) if len(rows.ids) else 0, PART):
                    new_scores, new_ids = best_rows(search, rows, i, i + PART)
                    both, both_ids = np.concatenate([scores[i:i + PART], new_scores], axis=2), np.concatenate([ids[i:i + PART], new_ids], axis=2)
                    # Descending scores by their complements, as the least number has no negative.
                    order = np.lexsort((both_ids, ~both), axis=2)[:, :, :search.count]
                    scores[i:i + PART], ids[i:i + PART] = np.take_along_axis(both, order, axis=2), np.take_along_axis(both_ids, order, axis=2)
        anchor, slot, place = np.nonzero(scores != NONE)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (search.anchors.ids[anchor], slot.astype(np.int32), ids[anchor, slot, place], scores[anchor, slot, place])],
                                         ["anchor_id", "slot", "found_id", "score"])

    return vectors.mapInArrow(scan, "anchor_id long, slot int, found_id long, score long")


def first_rows(found: DataFrame, count: int) -> DataFrame:
    """The first `count` of the rows found for each slot, with their `rank` from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def negatives_of(queries: Rows, rows: DataFrame, scale: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The result for one block of anchors."""
    bound = np.full((len(queries.ids), 1), LONGEST ** 2)
    best = first_rows(search_rows(rows, Search(queries, scale, -bound, bound, True, positives)), positives).toArrow()
    anchor, rank = best.column("anchor_id").to_numpy(), best.column("rank").to_numpy()
    scores = np.full((len(queries.ids), positives), NONE)
    scores[np.searchsorted(queries.ids, anchor), rank - 1] = best.column("score").to_numpy()
    # Nothing lies between the bounds of a slot without a positive.
    least, most = np.where(scores != NONE, -(-low * scores // 100), 1), np.where(scores != NONE, high * scores // 100, -LONGEST ** 2)
    chosen = rows.sparkSession.createDataFrame(pa.table({"anchor_id": anchor, "slot": rank - 1, "positive_id": best.column("found_id"), "positive_score": best.column("score")}))
    negative = first_rows(search_rows(rows, Search(queries, scale, least, most, False, negatives)), negatives)
    return negative.join(chosen, ["anchor_id", "slot"]) \
        .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `vectors` has `vec_id`, `embedding` and `label`; `is_anchor` picks the
    anchors. Scores are inner products of the components' floors after scaling.
    An anchor's positives are its best rows of the same label. The negatives of
    each are the best rows of other labels that score from `low` to `high`
    percent of it. Of equal scores the smaller id comes first.

    Rows without an id, label or vector, or with null, infinite, undefined or
    huge components (`LONGEST`) take no part. A repeated row counts once, and a
    row with its anchor's id never; of anchors with one id, that of the smallest
    label and vector counts. Shorter vectors count as if zeros followed.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long"))
    anchors = written(rows.where(is_anchor).where("label IS NOT NULL AND embedding IS NOT NULL")
                      .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("first")).select("vec_id", "first.*"), "anchors")
    blocks = anchors.count() // BLOCK + 1
    found = vectors.sparkSession.createDataFrame([], RESULT)
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        for queries in (q for batch in block.to_batches() for q in whole_rows(batch, scale) if len(q.ids)):
            found = found.union(written(negatives_of(queries, rows, scale, positives, negatives, low, high), "hard-negatives"))
    return found


def run_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding among all; where the id is divisible by 7, the label counts as the next one of ten."""
    vectors = read_table(spark, base_dir, "embeddings")
    turned = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", turned), F.col("vec_id") % 100 == 0)
