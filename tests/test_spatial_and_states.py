"""Polygon overlay, dissolve and state demand allocation on small made-up shapes and series."""

import datetime
from pyspark.sql import functions as F

from powerloom.operators.geometry import check_polygons, dissolve, dissolve_parts, outline, overlay, ring_area, signed_area
from powerloom.plans.demand import state_hourly_demand


def _rect(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}]


RING = "ring array<struct<x: double, y: double>>"


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


# An L, a square with a square hole, and a triangle across both.
ELL = ring((0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4))
FRAME, HOLE = ring((10, 0), (14, 0), (14, 4), (10, 4)), ring((11, 1), (11, 3), (13, 3), (13, 1))
TRIANGLE = ring((0, 0), (4, 0), (0, 4))


def test_overlay_of_concave_shapes_and_holes(spark):
    a = spark.createDataFrame([("ell", ELL, 7.0), ("frame", FRAME, 12.0), ("frame", HOLE, 12.0)], f"ida string, {RING}, people double")
    b = spark.createDataFrame([("triangle", TRIANGLE[::-1], 1.0), ("band", ring((10, 2), (20, 2), (20, 3), (10, 3)), 1.0)], f"idb string, {RING}, money double")
    for how, want in (("intersection", {("ell", "triangle"): (6.0, 6.0, 0.75), ("frame", "band"): (2.0, 2.0, 0.2)}), ("difference", {("ell", None): (1.0, 1.0, None), ("frame", None): (10.0, 10.0, None)}),
                      ("union", {("ell", "triangle"): (6.0, 6.0, 0.75), ("frame", "band"): (2.0, 2.0, 0.2), ("ell", None): (1.0, 1.0, None), ("frame", None): (10.0, 10.0, None),
                                 (None, "triangle"): (2.0, None, 0.25), (None, "band"): (8.0, None, 0.8)})):
        for cell in (1.0, 0.7, 50.0):
            got = {(r.ida, r.idb): tuple(None if v is None else round(v, 9) for v in r[2:]) for r in overlay(a, b, "ida", "idb", ["people"], ["money"], how, cell).collect()}
            assert got == want


def test_dissolve_gives_outlines_and_holes(spark):
    square = lambda x, y: ring((x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1))
    around = [(1, square(x, y), 1.0) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    rows = [*around[:4], (1, around[4][1][::-1], 1.0), *around[5:], (2, square(0, 0), 1.0), (2, square(1, 0), 1.0), (2, square(0, 1), 1.0), (3, square(0, 0), 1.0), (3, square(1, 1), 1.0)]
    shapes = dissolve(spark.createDataFrame(rows, f"u long, {RING}, n double"), ["u"], ["n"]).withColumn("own", signed_area("ring"))
    got = {(r.u, r.ring_number): r for r in shapes.collect()}
    assert {k: (r.area, r.n_members, r.n, r.own) for k, r in got.items()} == {(1, 1): (8.0, 8, 8.0, 9.0), (1, 2): (8.0, 8, 8.0, -1.0), (2, 1): (3.0, 3, 3.0, 3.0), (3, 1): (2.0, 2, 2.0, 1.0), (3, 2): (2.0, 2, 2.0, 1.0)}
    assert {(p.x, p.y) for p in got[1, 2].ring} == {(1, 1), (2, 1), (1, 2), (2, 2)}


def test_groups_that_share_parts_join_only_their_outlines(spark):
    square = lambda x, y: ring((x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1))
    # A frame around a hole, the square that fills it, and a block beside them.
    squares = [("frame", square(x, y)) for x in range(3) for y in range(3) if (x, y) != (1, 1)] + [("core", square(1, 1))] + [("block", square(x, y)) for x in (3, 4, 5) for y in range(3)]
    parts = spark.createDataFrame(squares, f"part string, {RING}")
    groups = spark.createDataFrame([(1, "frame"), (2, "frame"), (2, "core"), (3, "frame"), (3, "block"), (4, "block"), (5, "gone")], "u long, part string")
    rows = lambda df: sorted((r.u, r.ring_number, [(p.x, p.y) for p in r.ring], r.area, r.n_members) for r in df.collect())
    got = rows(dissolve_parts(parts, groups, "part", ["u"]))
    assert got == rows(dissolve(groups.join(parts, "part"), ["u"])) and [r[0] for r in got] == [1, 1, 2, 3, 3, 4]
    assert outline(parts, ["part"]).where("part = 'block'").count() == 12  # of 36 edges


def test_areas_and_checks(spark):
    df = spark.createDataFrame([("ok", _rect(0.0, 0.0, 2.0, 3.0)), ("flat", _rect(0.0, 0.0, 0.0, 3.0)),
                                ("none", None)], f"id string, {RING}")
    assert {r.id for r in check_polygons(df).collect()} == {"flat", "none"}
    assert df.where(F.col("id") == "ok").select(ring_area("ring")).first()[0] == 6.0


def test_state_demand_split_and_scaled(spark):
    ts = datetime.datetime(2021, 3, 1, 5)
    hourly = spark.createDataFrame([(1, ts, 100.0), (2, ts, 50.0)], "respondent_id long, utc_datetime timestamp, "
                                                                    "demand_mwh double")
    assign = spark.createDataFrame([(1, 2021, 1), (1, 2021, 13), (1, 2021, 13), (2, 2021, 13), (2, 2021, None)],
                                   "respondent_id long, report_year int, county_id long")
    pop = spark.createDataFrame([(1, "AL", 300), (13, "GA", 100)], "county_id long, state string, population long")
    totals = spark.createDataFrame([("AL", 2021, 150.0)], "state string, report_year int, demand_mwh double")
    out = {r.state: r for r in state_hourly_demand(hourly, assign, pop, totals).collect()}
    assert out["AL"].demand_mwh == 75.0 and out["GA"].demand_mwh == 75.0
    assert out["AL"].scaled_demand_mwh == 150.0 and out["GA"].scaled_demand_mwh is None
    mean = {r.state: r.demand_mwh for r in state_hourly_demand(hourly, assign, pop, mean_overlaps=True).collect()}
    assert mean["GA"] == 25.0 / 2 + 50.0 / 2


def test_self_union_cuts_disjoint_pieces(spark):
    from powerloom.operators.geometry import self_union_rectangles
    df = spark.createDataFrame([("g", "A", _rect(0.0, 0.0, 3.0, 1.0)), ("g", "B", _rect(2.0, 0.0, 4.0, 1.0))],
                               f"grp string, id string, {RING}")
    pieces = self_union_rectangles(df, "id", ["grp"]).collect()
    by_sources = {tuple(r.sources): r.area for r in pieces}
    assert by_sources[("A", "B")] == 1.0
    assert sum(r.area for r in pieces) == 4.0
    assert sum(r.area for r in pieces if "A" in r.sources) == 3.0
