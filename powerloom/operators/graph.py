"""Connected components of edge tables.

Min-label propagation with DataFrame joins: every node starts with its own id
as label; each round, every edge offers the smaller label to both ends and a
node keeps the minimum it is offered. The loop stops when a round changes no
label. Rounds are bounded by the graph diameter, which is small for the
equipment graphs here (plants link a handful of boilers, generators and
units). Lineage is cut with a reliable checkpoint every few rounds so long
loops neither grow the plan nor lose work when an executor dies.

Groups of nodes that share an attribute (a unit code, say) should be
connected through one extra hub node per group instead of all pairs, which
keeps the edge count linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powerloom.session import checkpoint_root


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         max_rounds: int = 100, checkpoint_every: int = 4) -> DataFrame:
    """Label each node with the smallest node id of its component.

    `edges` has string columns `src`, `dst`; `nodes` (optional) has `id` and
    adds isolated nodes. Returns (`id`, `component`). Labels are the minimum
    member id, so they do not depend on row order or partitioning.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col("src").cast("string").alias("src"), F.col("dst").cast("string").alias("dst")) \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    # Both directions, each undirected edge once.
    und = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    und = und.checkpoint(eager=True)
    ids = und.select(F.col("a").alias("id")).union(und.select(F.col("b").alias("id")))
    if nodes is not None:
        ids = ids.union(nodes.select(F.col("id").cast("string")))
    labels = ids.distinct().select("id", F.col("id").alias("component"))
    labels = labels.checkpoint(eager=True)
    for rnd in range(1, max_rounds + 1):
        la = labels.select(F.col("id").alias("a"), F.col("component").alias("la"))
        lb = labels.select(F.col("id").alias("b"), F.col("component").alias("lb"))
        paired = und.join(la, "a").join(lb, "b")
        m = F.least("la", "lb")
        offers = paired.select(F.col("a").alias("id"), m.alias("c")).union(
            paired.select(F.col("b").alias("id"), m.alias("c")))
        new = (labels.select("id", F.col("component").alias("c")).union(offers)
               .groupBy("id").agg(F.min("c").alias("component")))
        new = new.checkpoint(eager=True) if rnd % checkpoint_every == 0 else new.persist()
        changed = new.join(labels.withColumnRenamed("component", "old"), "id") \
            .where(F.col("component") != F.col("old")).limit(1).count()
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    return labels


def union_find(pairs) -> dict:
    """Component label (smallest member) of every node in an iterable of (a, b) pairs."""
    parent: dict = {}

    def find(x):
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            if ra < rb:
                parent[rb] = ra
            else:
                parent[ra] = rb
    return {n: find(n) for n in parent}


def components_within(edges: DataFrame, group_cols: list[str], nodes: DataFrame | None = None) -> DataFrame:
    """Connected components of graphs that never cross a group (such as one plant's equipment).

    `edges` has the group columns plus string `src` and `dst`; `nodes`
    (optional) has the group columns plus `id`. Each group's graph is solved
    with union-find in one task: one shuffle, no rounds. Use it when a group's
    node count is bounded (equipment of a plant, records of a utility); the
    rows that reference the nodes may be many, the graph itself stays small.
    Returns (group..., id, component) with the smallest member id as label.
    """
    import pandas as pd

    e = edges.select(*group_cols, F.col("src").cast("string").alias("src"), F.col("dst").cast("string").alias("dst"))
    e = e.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    if nodes is not None:
        e = e.unionByName(nodes.select(*group_cols, F.col("id").cast("string").alias("src"),
                                       F.col("id").cast("string").alias("dst")))
    e = e.distinct()
    types = dict(e.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in group_cols) + ", id string, component string"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        labels = union_find(zip(pdf["src"], pdf["dst"]))
        out = pd.DataFrame({"id": list(labels), "component": list(labels.values())})
        for c in group_cols:
            out.insert(0, c, pdf[c].iloc[0])
        return out[[*group_cols, "id", "component"]]

    return e.groupBy(*group_cols).applyInPandas(solve, schema)
