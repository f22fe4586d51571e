"""Clusters of vectors around centroids, with distances ruled out by Ptolemy's inequality.

Vectors and centroids are whole numbers, so every distance and mean is exact
and a rerun gives the same clusters. For any four points x, c, p and q,

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|.

The pairs (p, q) of pivots are fixed. Each vector's distances to them are
stored once; a round needs only those of the few centroids to bound all
distances from below. Bounds are rounded down, and centroids that they don't
rule out are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.storage import written
from powerloom.llm.vectors import finite_vectors
from powerloom.sources.tables import read_table

# Pairs of pivots, taken from the first centroids.
PIVOT_PAIRS = 4
# Components stay below this size, so that a squared distance fits a 64-bit number for up to 512 of them.
LARGEST = 1 << 26
# Relative error that the bounds allow for; that of doubles is far smaller.
ROUNDING = 1e-13


def squared_distances(x: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.square(x - point).sum(axis=1)


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector to each pivot."""
    return np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1).astype(float)) if len(pivots) else np.zeros((len(x), 0))


def lower_bounds(to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each vector to each centroid are at least these."""
    from_centroids = pivot_distances(centroids, pivots)
    best = np.zeros((len(to_pivots), len(centroids)))
    for p in range(0, len(pivots), 2):
        apart = pivot_distances(pivots[p:p + 1], pivots[p + 1:p + 2])[0, 0]
        if apart > 0:
            one, other = np.outer(to_pivots[:, p], from_centroids[:, p + 1]), np.outer(to_pivots[:, p + 1], from_centroids[:, p])
            best = np.maximum(best, (np.abs(one - other) - ROUNDING * (one + other)) / apart)
    return np.square(best) * (1 - ROUNDING)


def nearest(x: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller one of equally near) and the squared distance to it."""
    bounds = lower_bounds(to_pivots, pivots, centroids)
    cluster = bounds.argmin(axis=1)
    distance = np.square(x - centroids[cluster]).sum(axis=1)
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
        found = squared_distances(x[open_rows], centroid)
        closer = (found < distance[open_rows]) | ((found == distance[open_rows]) & (number < cluster[open_rows]))
        cluster[open_rows[closer]], distance[open_rows[closer]] = number, found[closer]
    return cluster, distance


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """`vec_id` and `parts` (floor of each component times `scale`) of the vectors that take part."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in finite_vectors(batch.column("embedding")):
                if x.shape[1] == width:
                    x = np.floor(x * scale)
                    small = (np.abs(x) < LARGEST).all(axis=1)
                    yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(places[small])), number_lists(x[small].astype(np.int32))], ["vec_id", "parts"])

    return vectors.select("vec_id", "embedding").mapInArrow(scaled, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, parts array<int>")


def number_lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """`vec_id`, `cluster` and squared `distance` of each vector, and the centroids.

    Components count as the floor of `scale` times their value. Vectors of
    another length than `width`, null ones, and those with null, non-finite or
    huge components (`LARGEST` after scaling) are left out. The first centroids
    are the `clusters` vectors whose seeded id has the smallest SHA-256; a
    missing id counts as an empty text. With fewer vectors there are fewer
    centroids, with none there is no row. Each round moves a centroid to the
    floor of the mean of its vectors; one without vectors stays. Repeated rows
    count as often as they occur. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, width, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["parts"] for r in whole.orderBy(order, "parts").limit(clusters).collect()], np.int64).reshape(-1, width)
    pivots = centroids[:2 * min(PIVOT_PAIRS, len(centroids) // 2)]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of(batch.column("parts"), width).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, number_lists(pivot_distances(x, pivots))], ["vec_id", "parts", "to_pivots"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    stored = written(whole.mapInArrow(measured, f"vec_id {id_type}, parts array<int>, to_pivots array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = rows_of(batch.column("parts"), width).astype(np.int64)
        return x, *nearest(x, rows_of(batch.column("to_pivots"), len(pivots)) if len(pivots) else np.zeros((len(x), 0)), pivots, centroids)

    for _ in range(rounds if len(centroids) else 0):
        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                x, cluster, _ = assigned(batch, centroids)
                for number in np.unique(cluster):
                    total[number] += x[cluster == number].sum(axis=0)
                count += np.bincount(cluster, minlength=len(centroids))
            held = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held]), number_lists(total[held])], ["cluster", "n", "total"])

        summed = stored.mapInArrow(sums, "cluster long, n long, total array<long>").select("cluster", "n", F.posexplode("total").alias("place", "part")) \
            .groupBy("cluster", "place").agg(F.sum("part").alias("part"), F.sum("n").alias("n")).collect()
        centroids = centroids.copy()
        for row in summed:
            centroids[row["cluster"], row["place"]] = row["part"] // row["n"]

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return written(stored.mapInArrow(final, f"vec_id {id_type}, cluster int, distance long"), "vector-clusters"), centroids


def run_centroid_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids in three rounds.

    Per vector: its cluster and squared distance, the distances summed over its
    cluster and over all (null beyond 64 bits), and a digest of its centroid.
    """
    found, centroids = cluster_vectors(read_table(spark, base_dir, "embeddings"))
    inertia = {r["cluster"]: int(r["inertia"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    rows = [(number, fits(total), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
            for number, total in inertia.items()]
    return found.join(F.broadcast(spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
