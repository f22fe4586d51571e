"""Operators against brute-force versions on rows built here."""

import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from powerloom.operators.aggregate import keep_first, sum_or_zero, sum_strict, weighted_mean
from powerloom.operators.graph import connected_components
from powerloom.operators.quantiles import weighted_quantiles


def test_three_sums_and_weighted_mean(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", None, 3.0), ("b", None, 1.0), ("c", 4.0, 0.0)],
                               "k string, x double, w double")
    r = {row.k: row for row in df.groupBy("k").agg(
        sum_strict("x").alias("strict"), F.sum("x").alias("nonnull"), sum_or_zero("x").alias("zero"),
        weighted_mean("x", "w").alias("wm")).collect()}
    assert (r["a"].strict, r["a"].nonnull, r["a"].zero, r["a"].wm) == (None, 1.0, 1.0, 1.0)
    assert (r["b"].strict, r["b"].nonnull, r["b"].zero, r["b"].wm) == (None, None, 0.0, None)
    assert r["c"].wm is None


def test_keep_first_is_order_independent(spark):
    rows = [(1, "x", 3.0), (1, "y", 5.0), (1, "y", 5.0), (2, None, 1.0), (2, "z", None)]
    a = keep_first(spark.createDataFrame(rows, "k long, s string, v double"), ["k"],
                   [F.coalesce(-F.col("v"), F.lit(float("inf")))])
    b = keep_first(spark.createDataFrame(rows[::-1], "k long, s string, v double").repartition(3), ["k"],
                   [F.coalesce(-F.col("v"), F.lit(float("inf")))])
    assert sorted(a.collect()) == sorted(b.collect())
    assert {r.k: (r.s, r.v) for r in a.collect()} == {1: ("y", 5.0), 2: (None, 1.0)}


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: min(groups[find(n)]) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)] + [("n001", "n001")]
    e = spark.createDataFrame(edges, "src string, dst string").repartition(5)
    got = {r.id: r.component for r in connected_components(e, spark.createDataFrame([(n,) for n in nodes], "id string"))
           .collect()}
    assert got == _union_find(edges, nodes)


def test_weighted_quantiles_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in ["a", "b"]:
        for _ in range(200):
            rows.append((g, float(rng.integers(0, 30)), float(rng.uniform(0.1, 5))))
    rows += [("a", None, 1.0), ("a", 3.0, None), ("a", float("inf"), 1.0), ("c", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double, w double")
    got = {(r.g, r.q): r.value for r in weighted_quantiles(df, ["g"], "x", "w", [0.0, 0.05, 0.5, 0.95, 1.0],
                                                           num_slices=4).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x", "w"]).dropna()
    pdf = pdf[np.isfinite(pdf.x) & np.isfinite(pdf.w)]
    for g, part in pdf.groupby("g"):
        s = part.groupby("x", as_index=False).w.sum().sort_values("x")
        pts = (s.w.cumsum() - s.w / 2) / s.w.sum()
        for q in [0.0, 0.05, 0.5, 0.95, 1.0]:
            assert np.isclose(got[(g, q)], np.interp(q, pts, s.x))
    assert got[("c", 0.5)] is None


def _grams(s):
    p = f" {s} "
    return {p[i:i + 3] for i in range(len(p) - 2)}
