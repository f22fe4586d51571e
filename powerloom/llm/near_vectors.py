"""Groups of nearly parallel vectors, found by sorting them along random projections.

A hash of a vector is the axis nearest to it after a random rotation; close
vectors mostly share it. Each pass concatenates a few such hashes to a key of
its own and sorts all vectors by it, so that close vectors come to lie near
each other. Every vector is compared with the `WINDOW` before it. Passes are
independent: a pair that one of them misses is found by another.

Windows are bounded, but groups are not. So the passes only tell which vectors
hang together, and each such neighbourhood is then linked exactly. Members
within half the largest linked angle of its mean direction are all linked to
each other, which needs no comparison; only the others are compared with all,
in slices. Even a group with a large part of all vectors thus costs little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.near_copies import components
from powerloom.llm.storage import written
from powerloom.llm.vectors import finite_vectors, join_roots
from powerloom.llm.worker_state import remembered
from powerloom.sources.tables import read_table

PASSES = 6
# Hashes in a key, and random axes (with two directions each) of a hash.
HASHES, AXES = 4, 64
# Vectors before it that each one is compared with in a pass.
WINDOW = 1024
# Members of a neighbourhood that one task compares with as many others.
SLICE = 2048
# Passes compare 16-bit floats, whose products are off by less than this.
HALF_ERROR = 2e-3


def directions(length: int) -> np.ndarray:
    """Random axes for vectors of a length, the same in every process."""
    return remembered(("axes", length), lambda: np.random.default_rng(length).standard_normal((length, PASSES * HASHES * AXES), np.float32))


def sort_keys(x: np.ndarray) -> np.ndarray:
    """A key per vector and pass: the pass, the vector's length, and its hashes in order."""
    turned = (x.astype(np.float32) @ directions(x.shape[1])).reshape(len(x), PASSES, HASHES, AXES)
    axis = np.abs(turned).argmax(axis=3)
    digits = 2 * axis + (np.take_along_axis(turned, axis[..., None], axis=3)[..., 0] > 0)
    keys = np.arange(PASSES, dtype=np.int64) << 16 | min(x.shape[1], 0xFFFF)
    return sum(digits[:, :, i] << 7 * (HASHES - 1 - i) for i in range(HASHES)) | keys << 7 * HASHES


def units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and directions of the vectors that can be compared, for each length."""
    for places, x in finite_vectors(column):
        x = x / np.maximum(np.abs(x).max(axis=1, initial=0), 1e-300)[:, None]  # squares of huge components would overflow
        norm = np.sqrt(np.square(x).sum(axis=1))
        yield places[norm > 0], x[norm > 0] / norm[norm > 0, None]


def window_links(codes: pa.Array, start: int, least: float) -> np.ndarray:
    """For each of the sorted `codes` the smallest place it is linked to, directly or not; those before `start` are not compared with each other."""
    root = np.arange(len(codes))
    lengths = pc.binary_length(codes).to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        x = np.frombuffer(b"".join(codes.take(pa.array(places)).to_pylist()), np.float16).reshape(len(places), -1).astype(np.float32)
        for i in range(int(np.searchsorted(places, start)), len(x), WINDOW):
            first = max(0, i - WINDOW)
            a, b = np.nonzero(x[i:i + WINDOW] @ x[first:i + WINDOW].T >= least)
            a, b = a + i, b + first
            near = (b < a) & (a - b <= WINDOW)
            join_roots(root, places[a[near]], places[b[near]])
    return root


def pass_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links (`a`, `b`) that connect the ids of vectors that some pass found close."""
    least = cosine - HALF_ERROR

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in units(batch.column("embedding")):
                keys = sort_keys(x)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(places)), pa.array([row.tobytes() for row in x.astype(np.float16)], pa.binary()),
                                                  pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * PASSES), pa.array(keys.ravel()))],
                                                 ["vec_id", "code", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within a task, and its first and last rows (by `edge`) for the windows that reach into the next task."""
        task, carried = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("code")], ["a", "code"])
            if carried is None and len(rows):
                yield edge(rows.slice(0, WINDOW), task, 0)
            before = len(carried) if carried else 0
            both = pa.concat_batches([carried, rows]) if carried else rows
            root = window_links(both.column("code"), before, least)
            linked = np.flatnonzero(root != np.arange(len(root)))
            ids = both.column("a")
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked])), *[pa.nulls(len(linked), t) for t in (pa.int32(), pa.int32(), pa.binary())]], names)
            carried = both.slice(max(0, len(both) - WINDOW))
        if carried:
            yield edge(carried, task + 1, -len(carried))

    names = ["a", "b", "edge", "place", "code"]

    def edge(rows: pa.RecordBatch, number: int, first: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column("a"), pa.nulls(len(rows), pa.int64()), pa.array(np.full(len(rows), number, np.int32)),
                                           pa.array(np.arange(first, first + len(rows), dtype=np.int32)), rows.column("code")], names)

    def across(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place").combine_chunks()
        root = window_links(rows.column("code").combine_chunks(), int(np.sum(rows.column("place").to_numpy() < 0)), least)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": rows.column("a").take(pa.array(linked)), "b": rows.column("a").take(pa.array(root[linked]))})

    rows = vectors.mapInArrow(coded, "vec_id long, code binary, keys array<long>").select("vec_id", "code", F.explode("keys").alias("key"))
    found = written(rows.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")
                    .mapInArrow(compare, "a long, b long, edge int, place int, code binary"), "projection-passes")
    return found.where("edge IS NULL").select("a", "b").union(found.where("edge IS NOT NULL").groupBy("edge").applyInArrow(across, "a long, b long")).distinct()


def exact_links(members: DataFrame, cosine: float) -> DataFrame:
    """`a`, `b` and `n` of the members (`vec_id`, `root`, `embedding`) of neighbourhoods.

    The values of `n` for an `a` add up to the number of vectors linked with it;
    the links `a`-`b` connect all that are linked, directly or not.
    """
    half = math.cos(math.acos(cosine) / 2 - 1e-9)

    def directed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in units(batch.column("embedding")):
                yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(places)) for c in ("vec_id", "root")], pa.array(list(x), pa.list_(pa.float64()))], ["vec_id", "root", "unit"])

    def near_mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_core = [float(np.dot(x, mean)) >= half * math.sqrt(np.dot(mean, mean)) for x, mean in zip(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("unit", "mean")))]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("vec_id", "root", "unit")], pa.array(is_core, pa.bool_())], ["vec_id", "root", "unit", "core"])

    def compare(table: pa.Table) -> pa.Table:
        """Links of one slice of outer members with one slice of all."""
        outer = table.column("outer").to_numpy()
        x, ids, core = np.array(table.column("unit").to_pylist()), table.column("vec_id").to_numpy(), table.column("core").to_numpy()
        linked = (x[outer] @ x[~outer].T >= cosine) & (ids[outer][:, None] != ids[~outer])
        a, b = np.nonzero(linked)
        places = np.r_[np.flatnonzero(outer), np.flatnonzero(~outer)]
        root = np.arange(len(places))
        join_roots(root, a, b + int(outer.sum()))
        # An outer member counts its links itself, whichever slice the other end is in.
        n = np.r_[linked.sum(axis=1), linked.sum(axis=0) * core[~outer]]
        held = np.flatnonzero((root != np.arange(len(root))) | (n > 0))
        return pa.table({"a": ids[places[held]], "b": ids[places[root[held]]], "n": n[held]})

    single = members.groupBy("vec_id", "root").agg(F.min("embedding").alias("embedding"))
    units_of = written(single.mapInArrow(directed, "vec_id long, root long, unit array<double>"), "near-vector-units")
    means = written(units_of.groupBy("root").agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("mean")), "near-vector-means")
    placed = written(units_of.join(means, "root").select("vec_id", "root", "unit", "mean").mapInArrow(near_mean, "vec_id long, root long, unit array<double>, core boolean"), "near-vectors")
    sizes = written(placed.groupBy("root").agg(F.min(F.when(F.col("core"), F.col("vec_id"))).alias("first"), F.count_if("core").alias("cores"), F.count("*").alias("size")), "near-vector-groups")
    cores = placed.where("core").select("vec_id", "root").join(sizes, "root").select(F.col("vec_id").alias("a"), F.col("first").alias("b"), (F.col("cores") - 1).alias("n"))
    crowds = sizes.where("cores < size").select("root", F.ceil((F.col("size") - F.col("cores")) / SLICE).cast("int").alias("outer_slices"), F.ceil(F.col("size") / SLICE).cast("int").alias("slices"))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    sliced = placed.join(crowds, "root")
    row = ["root", "vec_id", "unit", "core"]
    tasks = sliced.where("NOT core").select(*row, F.lit(True).alias("outer"), own("outer_slices").alias("i"), every("slices").alias("j")) \
        .union(sliced.select(*row, F.lit(False), every("outer_slices").alias("i"), own("slices").alias("j")).select(*row, "false", "i", "j"))
    return cores.union(tasks.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long, n long"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` of each row of `vectors` (`vec_id`, `embedding`).

    Vectors of one length are linked if their cosine is `cosine` or more.
    `component_id` is the smallest id that links lead to, and its row is kept.
    Null and zero vectors and those with null, infinite or undefined components
    have no links, nor have rows without an id, which are all kept. Ids should
    be unique; of several vectors with one id the smallest counts, for each of
    its rows. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    named = rows.where("vec_id IS NOT NULL")
    neighbourhoods = written(components(pass_links(named, cosine)), "neighbourhoods")
    links = written(exact_links(named.join(neighbourhoods, F.col("vec_id") == F.col("node")).select("vec_id", "root", "embedding"), cosine), "near-vector-links")
    groups = components(links.select("a", "b")).select(F.col("node").alias("vec_id"), F.col("root").alias("component_id"))
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    return rows.select("vec_id").join(counts.join(groups, "vec_id", "left"), "vec_id", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
