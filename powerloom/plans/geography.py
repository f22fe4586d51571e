"""Geographic lookups: FIPS codes from names and time zones from coordinates.

Lookups that the original tooling did with per-row libraries are joins here:
names join a gazetteer (a few thousand counties, broadcast as a bounded
dimension), and coordinates join zone polygons through a grid of cells
(an equi-join on the cell id, then an exact point-in-polygon test on the few
candidates of each cell).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerloom.functions.strings import simplify_text
from powerloom.operators.geometry import overlay

# Grid cell size in degrees for point-in-polygon candidate joins.
CELL_DEGREES = 1.0


def place_name(c) -> Column:
    """County or state name in comparable form: simplified, without a trailing county/parish word."""
    s = simplify_text(c)
    s = F.regexp_replace(s, r"\s+(county|parish|borough|census area|municipality)$", "")
    return F.trim(F.regexp_replace(s, r"[^a-z0-9 ]", ""))


def add_fips(df: DataFrame, gazetteer: DataFrame, state_col: str = "state", county_col: str = "county") -> DataFrame:
    """State and county FIPS codes by name; unmatched names get null codes.

    `gazetteer` has state (postal code), county name, state_id_fips and
    county_id_fips. It is bounded by the number of counties, so it is broadcast.
    """
    g = gazetteer.select(F.upper(F.trim("state")).alias("__st"), place_name("county").alias("__cn"),
                         "state_id_fips", "county_id_fips")
    states = gazetteer.select(F.upper(F.trim("state")).alias("__st"), "state_id_fips").distinct() \
        .withColumnRenamed("state_id_fips", "__state_fips")
    d = df.withColumn("__st", F.upper(F.trim(state_col))).withColumn("__cn", place_name(county_col))
    d = d.join(F.broadcast(g), ["__st", "__cn"], "left").join(F.broadcast(states), "__st", "left")
    return d.withColumn("state_id_fips", F.coalesce("state_id_fips", "__state_fips")) \
        .drop("__st", "__cn", "__state_fips")


def _cells_of_box(xmin, ymin, xmax, ymax, size: float) -> Column:
    """All grid cell ids covering a bounding box."""
    xs = F.sequence(F.floor(xmin / size).cast("int"), F.floor(xmax / size).cast("int"))
    ys = F.sequence(F.floor(ymin / size).cast("int"), F.floor(ymax / size).cast("int"))
    return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.concat_ws(":", x, y))))


def point_in_polygon(x: Column, y: Column, ring: Column) -> Column:
    """Even-odd rule test of a point against a polygon ring (array of struct<x, y>), JVM-side."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)

    def crosses(i):
        a = F.get(ring, i)
        b = F.get(ring, F.when(i == n - 1, F.lit(0)).otherwise(i + 1))
        straddle = (a["y"] > y) != (b["y"] > y)
        x_at = (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return F.when(straddle & (x < x_at), 1).otherwise(0)

    hits = F.aggregate(F.transform(idx, crosses), F.lit(0), lambda acc, v: acc + v)
    return (hits % 2) == 1


def find_timezones(points: DataFrame, zones: DataFrame, state_zones: DataFrame, id_col: str = "plant_id_eia",
                   lon: str = "longitude", lat: str = "latitude", state: str = "state",
                   cell: float = CELL_DEGREES) -> DataFrame:
    """Time zone of each point from zone polygons, falling back to its state's zone.

    `zones` has (timezone, ring: array<struct<x double, y double>>); polygons
    are cut into grid cells by bounding box, points look up their cell, and
    the exact ring test keeps true hits (the smallest zone name wins on
    overlaps). `state_zones` maps state to a zone for points outside every
    polygon or without coordinates.
    """
    z = zones.select("timezone", "ring",
                     F.aggregate("ring", F.lit(float("inf")), lambda a, p: F.least(a, p["x"])).alias("xmin"),
                     F.aggregate("ring", F.lit(float("-inf")), lambda a, p: F.greatest(a, p["x"])).alias("xmax"),
                     F.aggregate("ring", F.lit(float("inf")), lambda a, p: F.least(a, p["y"])).alias("ymin"),
                     F.aggregate("ring", F.lit(float("-inf")), lambda a, p: F.greatest(a, p["y"])).alias("ymax"))
    z = z.select("timezone", "ring", F.explode(_cells_of_box(F.col("xmin"), F.col("ymin"), F.col("xmax"),
                                                             F.col("ymax"), cell)).alias("__cell"))
    p = points.select(id_col, lon, lat, state).withColumn(
        "__cell", F.concat_ws(":", F.floor(F.col(lon) / cell).cast("int"), F.floor(F.col(lat) / cell).cast("int")))
    hits = (p.join(z, "__cell").where(point_in_polygon(F.col(lon), F.col(lat), F.col("ring")))
            .groupBy(id_col).agg(F.min("timezone").alias("__tz")))
    sz = state_zones.select(F.upper(F.trim("state")).alias("__st"), F.col("timezone").alias("__state_tz"))
    out = p.join(hits, id_col, "left").withColumn("__st", F.upper(F.trim(state))).join(sz, "__st", "left")
    return out.select(id_col, lon, lat, state, F.coalesce("__tz", "__state_tz").alias("timezone"),
                      F.when(F.col("__tz").isNotNull(), "coordinates").when(F.col("__state_tz").isNotNull(), "state")
                      .alias("timezone_source"))


def zone_population(zones: DataFrame, counties: DataFrame) -> DataFrame:
    """Population of zones whose borders don't follow county lines.

    `zones` (`zone`, `ring`) and `counties` (`county_id`, `population`, `ring`)
    are laid over each other, and each county's people are spread evenly over
    its area. People outside all zones are listed under a null zone.
    """
    return overlay(counties, zones, "county_id", "zone", ratios_a=["population"], how="identity") \
        .groupBy("zone").agg(F.sum("population").alias("population"), F.count_distinct("county_id").alias("n_counties"), F.sum("area").alias("county_area"))
