"""Polygon jobs on DataFrames: areas, overlays with area-weighted ratios, and dissolves.

Polygons are rings, `array<struct<x double, y double>>`, without a repeated last
point. Areas and overlays are Spark expressions and joins over edges, exact for
shapes of any form; there are no geometries in Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powerloom.operators.validation import require_empty
from powerloom.session import cut_lineage


def ring_area(ring) -> Column:
    """Absolute shoelace area of a ring."""
    r = F.col(ring) if isinstance(ring, str) else ring
    n = F.size(r)
    terms = F.transform(F.sequence(F.lit(0), n - 1), lambda i: (
        F.get(r, i)["x"] * F.get(r, F.pmod(i + 1, n))["y"] - F.get(r, F.pmod(i + 1, n))["x"] * F.get(r, i)["y"]))
    return F.abs(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)) / 2


def ring_bbox(ring) -> list[Column]:
    r = F.col(ring) if isinstance(ring, str) else ring
    return [F.array_min(F.transform(r, lambda p: p["x"])).alias("xmin"),
            F.array_min(F.transform(r, lambda p: p["y"])).alias("ymin"),
            F.array_max(F.transform(r, lambda p: p["x"])).alias("xmax"),
            F.array_max(F.transform(r, lambda p: p["y"])).alias("ymax")]


def check_polygons(df: DataFrame, ring: str = "ring") -> DataFrame:
    """Rows whose geometry is missing, has fewer than three points or has no area (should be empty)."""
    return df.where(F.col(ring).isNull() | (F.size(ring) < 3) | (ring_area(ring) <= 0))


def explode_parts(df: DataFrame, parts_col: str, ratios: Sequence[str] = ()) -> DataFrame:
    """One row per polygon part of a multipolygon column, ratio columns scaled by the part's area share."""
    d = df.withColumn("__total", F.aggregate(F.transform(parts_col, lambda r: ring_area(r)), F.lit(0.0),
                                             lambda a, v: a + v))
    x = d.select("*", F.posexplode(parts_col).alias("part", "ring")).drop(parts_col)
    share = ring_area("ring") / F.col("__total")
    for c in ratios:
        x = x.withColumn(c, F.col(c) * share)
    return x.drop("__total")


def signed_area(ring) -> Column:
    """Shoelace area of a ring, positive if it runs counter-clockwise."""
    r = F.col(ring) if isinstance(ring, str) else ring
    ahead = F.concat(F.slice(r, 2, F.size(r)), F.slice(r, 1, 1))
    return F.aggregate(F.zip_with(r, ahead, lambda p, q: p["x"] * q["y"] - q["x"] * p["y"]), F.lit(0.0), lambda a, t: a + t) / 2


def ring_edges(ring) -> Column:
    """Directed edges of a ring as an array of (x0, y0, x1, y1)."""
    r = F.col(ring) if isinstance(ring, str) else ring
    ahead = F.concat(F.slice(r, 2, F.size(r)), F.slice(r, 1, 1))
    return F.zip_with(r, ahead, lambda p, q: F.struct(p["x"].alias("x0"), p["y"].alias("y0"), q["x"].alias("x1"), q["y"].alias("y1")))


def _trapezoids(layer: DataFrame, ident: str, cell: float) -> DataFrame:
    """What lies below each edge, as pieces that reach over one column of grid cells at most.

    `sign` is 1 for edges that bound their shape from above and -1 for those
    that bound it from below, so the pieces of a shape add up to it.
    """
    turned = F.signum(F.sum(signed_area("ring")).over(Window.partitionBy(ident)))
    edges = layer.select(ident, "ring", turned.alias("turned")).select(ident, "turned", F.inline(ring_edges("ring"))).where("x0 != x1")
    left, right = F.least("x0", "x1"), F.greatest("x0", "x1")
    slope = (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))
    return edges.select(ident, (F.col("turned") * F.signum(F.col("x0") - F.col("x1"))).alias("sign"), slope.alias("slope"), (F.col("y0") - slope * F.col("x0")).alias("offset"),
                        left.alias("left"), right.alias("right"), F.explode(F.sequence(F.floor(left / cell), F.ceil(right / cell) - 1)).alias("column")) \
        .withColumns({"left": F.greatest("left", F.col("column") * cell), "right": F.least("right", (F.col("column") + 1) * cell)})


def overlap_areas(a: DataFrame, b: DataFrame, a_id: str, b_id: str, cell: float = 1.0) -> DataFrame:
    """Area that each shape of `a` shares with each of `b`: (a_id, b_id, area), for shapes of any form.

    A shape is one or more rows with its id and a `ring`; holes are rings that
    run the other way round than their shape. Shapes meet through the grid
    cells of their bounding boxes. The common area is the signed sum of what
    lies below both of two edges, over all edges of the two shapes.
    """
    boxes = [layer.groupBy(ident).agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
             .select(ident, F.explode(_cells(cell)).alias("cell")) for layer, ident in ((a.select(a_id, *ring_bbox("ring")), a_id), (b.select(b_id, *ring_bbox("ring")), b_id))]
    pairs = boxes[0].join(boxes[1], "cell").select(a_id, b_id).distinct()
    below = [_trapezoids(layer, ident, cell).select(ident, "column", F.struct("sign", "slope", "offset", "left", "right").alias(name)) for layer, ident, name in ((a, a_id, "p"), (b, b_id, "q"))]
    met = pairs.join(below[0], a_id).join(below[1], [b_id, "column"]) \
        .withColumns({"left": F.greatest("p.left", "q.left"), "right": F.least("p.right", "q.right")}).where("left < right")
    # The lower of two lines changes where they cross.
    cross = F.try_divide(F.col("q.offset") - F.col("p.offset"), F.col("p.slope") - F.col("q.slope"))
    middle = F.least(F.greatest(F.coalesce(cross, F.col("left")), F.col("left")), F.col("right"))
    lower = lambda x: F.least(F.col("p.slope") * x + F.col("p.offset"), F.col("q.slope") * x + F.col("q.offset"))
    under = lambda x, y: (y - x) * (lower(x) + lower(y)) / 2
    area = F.sum(F.col("p.sign") * F.col("q.sign") * (under(F.col("left"), middle) + under(middle, F.col("right"))))
    return met.groupBy(a_id, b_id).agg(area.alias("area"))


def overlay(a: DataFrame, b: DataFrame, a_id: str, b_id: str, ratios_a: Sequence[str] = (), ratios_b: Sequence[str] = (), how: str = "intersection", cell: float = 1.0) -> DataFrame:
    """Pieces of two layers laid over each other: (a_id, b_id, area) and ratio columns scaled by the piece's share of its shape.

    `how` is "intersection", "identity" (with what `b` leaves of `a`, under a
    null b_id), "union" (also with what `a` leaves of `b`) or "difference" (only
    what `b` leaves of `a`). What is left is right only where the shapes of the
    other layer don't overlap each other. Ratio columns hold the same value in
    all rows of a shape. Pieces smaller than a billionth of their shape are
    rounding and left out.
    """
    common = cut_lineage(overlap_areas(a, b, a_id, b_id, cell))
    sizes = [layer.groupBy(ident).agg(F.abs(F.sum(signed_area("ring"))).alias(whole), *[F.first(c).alias(c) for c in ratios])
             for layer, ident, whole, ratios in ((a, a_id, "whole_a", ratios_a), (b, b_id, "whole_b", ratios_b))]

    def left_of(size: DataFrame, ident: str, whole: str, other: str) -> DataFrame:
        covered = common.groupBy(ident).agg(F.sum("area").alias("covered"))
        other_type = common.schema[other].dataType
        return size.join(covered, ident, "left").select(ident, F.lit(None).cast(other_type).alias(other), (F.col(whole) - F.coalesce("covered", F.lit(0.0))).alias("area"))

    pieces = {"intersection": [common], "identity": [common, left_of(sizes[0], a_id, "whole_a", b_id)], "difference": [left_of(sizes[0], a_id, "whole_a", b_id)],
              "union": [common, left_of(sizes[0], a_id, "whole_a", b_id), left_of(sizes[1], b_id, "whole_b", a_id)]}[how]
    found = reduce(DataFrame.unionByName, pieces).join(sizes[0], a_id, "left").join(sizes[1], b_id, "left")
    return found.where(F.col("area") > 1e-9 * F.least("whole_a", "whole_b")) \
        .select(a_id, b_id, "area", *[(F.col(c) * F.col("area") / F.col("whole_a")).alias(c) for c in ratios_a], *[(F.col(c) * F.col("area") / F.col("whole_b")).alias(c) for c in ratios_b])


def outline(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Borders per group that are left when those between members cancel out: points `p` < `q`, and `n`, above 0 if the shape lies left of the way from p to q."""
    point = lambda x, y: F.struct(F.round(x, 9).alias("x"), F.round(y, 9).alias("y"))
    edges = df.where("ring IS NOT NULL").select(*by, F.when(signed_area("ring") < 0, F.reverse("ring")).otherwise(F.col("ring")).alias("ring")) \
        .select(*by, F.inline(ring_edges("ring"))).select(*by, point("x0", "y0").alias("p"), point("x1", "y1").alias("q")).where("p != q")
    ahead = F.col("p") < F.col("q")
    return edges.groupBy(*by, F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")).agg(F.sum(F.when(ahead, 1).otherwise(-1)).alias("n")).where("n != 0")


def outline_rings(borders: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rings that each group's `outline` forms, outer ones counter-clockwise and holes clockwise; one task holds a group's outline."""
    start, end = F.when(F.col("n") > 0, F.col("p")).otherwise(F.col("q")), F.when(F.col("n") > 0, F.col("q")).otherwise(F.col("p"))
    edges = borders.select(*by, start["x"].alias("x0"), start["y"].alias("y0"), end["x"].alias("x1"), end["y"].alias("y1"))
    types = dict(borders.dtypes)

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        rings = chain_edges([((x0, y0), (x1, y1)) for x0, y0, x1, y1 in zip(pdf["x0"], pdf["y0"], pdf["x1"], pdf["y1"])])
        out = pdf[list(by)].iloc[[0] * len(rings)].copy()
        out["ring_number"] = range(1, len(rings) + 1)
        out["ring"] = [[{"x": x, "y": y} for x, y in ring] for ring in rings]
        return out

    schema = ", ".join(f"`{c}` {types[c]}" for c in by) + ", ring_number int, ring array<struct<x: double, y: double>>"
    return edges.groupBy(*by).applyInPandas(chain, schema)


def dissolve(df: DataFrame, by: Sequence[str], sums: Sequence[str] = ()) -> DataFrame:
    """One shape per group from members that share borders, as a row per ring: `ring_number`, `ring`, `area` of the shape, `n_members` and summed attributes.

    Members are simple rings that may touch but not overlap, and file shared
    borders with the same points. Each such edge then occurs once in either
    direction and cancels out in one aggregate; what is left is the outline. It
    is chained into rings in one task per group, which does not hold the members.
    """
    members = df.groupBy(*by).agg(F.sum(F.abs(signed_area("ring"))).alias("area"), F.count("ring").alias("n_members"), *[F.sum(c).alias(c) for c in sums])
    return outline_rings(outline(df, by), by).join(members, list(by))


def dissolve_parts(parts: DataFrame, groups: DataFrame, part: str, by: Sequence[str]) -> DataFrame:
    """What `dissolve` returns for `groups` (`by` and `part`, each pair once) joined with the rings of `parts`, where many groups share a part.

    Borders within a part cancel out once, not again in every group that has it,
    so only the outlines of the parts are joined with the groups.
    """
    borders = outline(parts, [part]).join(groups, part).groupBy(*by, "p", "q").agg(F.sum("n").alias("n")).where("n != 0")
    sizes = parts.groupBy(part).agg(F.sum(F.abs(signed_area("ring"))).alias("area"), F.count("ring").alias("n_members"))
    return outline_rings(borders, by).join(sizes.join(groups, part).groupBy(*by).agg(F.sum("area").alias("area"), F.sum("n_members").alias("n_members")), list(by))


def chain_edges(edges: list[tuple]) -> list[list[tuple]]:
    """Rings (without their last point, which is the first) that directed edges form; where several leave a point, the leftmost goes on."""
    leaving = {}
    for p, q in sorted(edges):
        leaving.setdefault(p, []).append(q)
    rings = []
    for start in leaving:
        while leaving[start]:
            ring, at = [start], leaving[start].pop()
            while at != start:
                (x0, y0), (x1, y1) = ring[-1], at
                turn = lambda q: math.atan2((x1 - x0) * (q[1] - y1) - (y1 - y0) * (q[0] - x1), (x1 - x0) * (q[0] - x1) + (y1 - y0) * (q[1] - y1))
                ring.append(at)
                leaving[at].remove(chosen := max(leaving[at], key=turn))
                at = chosen
            rings.append(ring)
    return rings


def _cells(size: float) -> Column:
    xs = F.sequence(F.floor(F.col("xmin") / size).cast("int"), F.floor(F.col("xmax") / size).cast("int"))
    ys = F.sequence(F.floor(F.col("ymin") / size).cast("int"), F.floor(F.col("ymax") / size).cast("int"))
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(x.alias("cx"), y.alias("cy")))))


def self_union_rectangles(df: DataFrame, id_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Cut overlapping axis-aligned rectangles into disjoint pieces tagged with the ids covering them.

    Within each group the rectangles' edges split the plane into cells
    (coordinate compression); each covered cell is one piece with its sorted
    source ids and area. One task per group, so groups should be bounded
    (a region's features, not a whole layer). Fails on other shapes.
    """
    by = list(group_cols)
    box = df.select(id_col, ring_area("ring").alias("area"), *ring_bbox("ring"))
    require_empty(box.where("abs(area - (xmax - xmin) * (ymax - ymin)) > 1e-9 * area"), "shapes that are no axis-aligned rectangles")
    boxes = df.select(*by, id_col, *ring_bbox("ring"))
    types = dict(boxes.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in by] +
                       [f"sources array<{types[id_col]}>", "xmin double", "ymin double", "xmax double",
                        "ymax double", "area double"])

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        xs = np.unique(np.concatenate([pdf["xmin"], pdf["xmax"]]))
        ys = np.unique(np.concatenate([pdf["ymin"], pdf["ymax"]]))
        cover: dict = {}
        for ident, x0, y0, x1, y1 in zip(pdf[id_col], pdf["xmin"], pdf["ymin"], pdf["xmax"], pdf["ymax"]):
            for i in range(np.searchsorted(xs, x0), np.searchsorted(xs, x1)):
                for j in range(np.searchsorted(ys, y0), np.searchsorted(ys, y1)):
                    cover.setdefault((i, j), []).append(ident)
        rows = []
        for (i, j), ids in sorted(cover.items()):
            rows.append({**{c: pdf[c].iloc[0] for c in by}, "sources": sorted(ids), "xmin": xs[i], "ymin": ys[j],
                         "xmax": xs[i + 1], "ymax": ys[j + 1], "area": (xs[i + 1] - xs[i]) * (ys[j + 1] - ys[j])})
        return pd.DataFrame(rows, columns=[*by, "sources", "xmin", "ymin", "xmax", "ymax", "area"])

    if not by:
        return self_union_rectangles(df.withColumn("__all", F.lit(0)), id_col, ["__all"]).drop("__all")
    return boxes.groupBy(*by).applyInPandas(cut, schema)
