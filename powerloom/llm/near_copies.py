"""Near-copies of documents by SimHash, found through a Gray-ordered hierarchical index.

A fingerprint has a bit per majority of its shingles' hashes, so similar texts
have fingerprints that differ in few bits. Equal fingerprints are merged
before anything else. To find those within `distance` bits:

- The 64 bits are dealt into blocks. Fingerprints that close agree on some two
  blocks whole, so the upper level of the index has one node for each pair of
  blocks and bit pattern, and only members of one node are compared. Spark
  shuffles members to their nodes. Crowded nodes are cut into slices, and each
  pair of slices is a task of its own.
- Within a node, members lie in the order of their Gray rank, in which
  neighbours differ in few bits. Runs of them form lower nodes that keep only
  the bits all members share. The differences between the shared bits of two
  nodes bound those of their members from below, which rules out whole groups.

A node reports links that connect its members, never all pairs; connected
components over all nodes give the groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from collections.abc import Iterator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.storage import slices, slot_test, text_key, without, written
from powerloom.operators.graph import union_find
from powerloom.sources.tables import read_table

SEED = 42
# Members of an upper node that one task compares with as many others.
SLICE = 4096
# Children of a lower node.
FAN = 16
# Node pairs that are opened at once.
PAIRS = 4096


def fingerprint(text: str, words: int) -> int:
    """SimHash over the XXH64 hashes of `words`-word shingles of the text in lower case (A-Z), as a signed number."""
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*[found[i:] for i in range(words)])) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """`doc_id`, `text_key` and `fingerprint` of each row."""
    rows = docs.select("doc_id", text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(text, words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(found, pa.int64())], ["doc_id", "text_key", "fingerprint"])

    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_key long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def levels(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Shared bits (mask, pattern) of ever larger runs of the ordered `values`, members first."""
    mask, pattern = np.full(len(values), ~np.uint64(0)), values
    found = [(mask, pattern)]
    while len(mask) > FAN:
        starts = np.arange(0, len(mask), FAN)
        ones = np.bitwise_and.reduceat(pattern, starts)
        # A bit is shared if it is in every mask and as often set as in the first pattern.
        first = np.repeat(pattern[starts], FAN)[:len(mask)]
        mask = np.bitwise_and.reduceat(mask & ~(pattern ^ first), starts)
        pattern = ones & mask
        found.append((mask, pattern))
    return found


def group_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all `values` (distinct) that chains of at most `distance` differing bits connect."""
    values = values[np.argsort(gray_rank(values))]
    root = np.arange(len(values))
    index = levels(values)

    def open_pairs(level: int, a: np.ndarray, b: np.ndarray) -> None:
        """Compare the nodes `a` with the nodes `b` of a level and go down where they may hold links."""
        nonlocal root
        mask, pattern = index[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            joined = np.unique(np.stack([root[a], root[b]])[:, root[a] != root[b]], axis=1)
            if joined.size:
                relabel = np.arange(len(values))
                for member, smallest in union_find(joined.T.tolist()).items():
                    relabel[member] = smallest
                root = relabel[root]
            return
        below, children = len(index[level - 1][0]), np.arange(FAN)
        for i in range(0, len(a), PAIRS):
            left = np.repeat(a[i:i + PAIRS, None] * FAN + children, FAN, axis=1).ravel()
            right = np.tile(b[i:i + PAIRS, None] * FAN + children, (1, FAN)).ravel()
            inside = (right < below) & (left < right + (level > 1))
            open_pairs(level - 1, left[inside], right[inside])

    top = len(index[-1][0])
    a, b = np.triu_indices(top, k=1 if len(index) == 1 else 0)
    open_pairs(len(index) - 1, a, b)
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (`a`, `b`) that connect the fingerprints within `distance` bits of each other, from the index."""
    blocks = distance + 2
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (bounds[k + 1] - bounds[k])) - 1) << bounds[k] for k in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    node = ["node", "pattern"]
    members = distinct.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias(*node))
    crowds = members.groupBy(*node).count().where("count > 1").withColumn("slices", F.ceil(F.col("count") / SLICE).cast("int")).drop("count")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    tasks = members.join(crowds, node).select("fingerprint", *node, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")) \
        .select("fingerprint", *node, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        a, b = group_links(table.column("fingerprint").to_numpy().view(np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return tasks.groupBy(*node, "low", "high").applyInArrow(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """`node` and `root` (smallest member) of every node of `links` (`a`, `b`).

    Each round first points every node's larger neighbours, then its smaller
    ones, at the smallest neighbour. Chains thus halve, and what a node knows
    is reduced before it is joined. Done when a round changes no link.
    """
    def towards_smallest(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        return edges.join(smallest, "u")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "component-links")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        large = towards_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        found = towards_smallest(large)
        small = found.select(F.col("v").alias("u"), F.col("m").alias("v")).union(found.select("u", F.col("m").alias("v")))
        edges = written(small.where("u != v").distinct(), "component-links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())


def near_copies(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """`doc_id`, `text_key`, `fingerprint`, `root` and `component_id` of each row of `docs`.

    Rows whose fingerprints are linked by chains of at most `distance`
    differing bits share a `root` (a fingerprint) and a `component_id`, their
    smallest document id. Null, empty and blank texts have fingerprint 0 and
    are linked like others. Rows without an id take part; a group of such rows
    alone has a null `component_id`. Other columns are ignored.
    """
    rows = written(fingerprints(docs, words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(distinct.select("fingerprint"), distance))
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(members.join(groups, "root").drop("first"), "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """`docs` with one row of each group of near-copies: that of the smallest id, of its texts the one hashed lowest."""
    grouped = written(near_copies(docs, words, distance).select("doc_id", "text_key", "root"), "near-copies")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    chosen = grouped.groupBy("root").agg(F.min(row).alias("chosen")).select(F.col("chosen.doc_id").alias("_id"), F.col("chosen.text_key").alias("_key"))
    # Joined by document, as a group may hold a large part of all rows.
    dropped = grouped.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left_anti") \
        .select("doc_id", "text_key").distinct()
    left = without(docs, written(dropped, "near-copies-dropped"))
    repeats = written(grouped.groupBy("doc_id", "text_key").count().where("count > 1").select(F.xxhash64("doc_id", "text_key").alias("key")), "repeated-rows")
    may_repeat = slot_test(repeats)(F.xxhash64(F.col("doc_id"), text_key()))
    return left.where(~may_repeat).union(left.where(may_repeat).dropDuplicates(["doc_id", "text"]))


def run_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: 3-word shingles, at most 3 differing bits."""
    return near_copies(read_table(spark, base_dir, "documents")) \
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
