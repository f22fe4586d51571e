"""Smaller cleaning and reshaping steps on rows built here, odd values included."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from powerloom.functions.dates import build_date
from powerloom.functions.numbers import correct_units
from powerloom.functions.strings import categorize, first_number, phone_number, zero_pad_numeric
from powerloom.operators.columns import (apply_sign_conventions, apply_steps, column_step, combine_axis_columns,
                                         drop_invalid_rows, not_null_or_zero, organize_columns, simplify_columns)
from powerloom.operators.reshape import suffixed_to_rows
from powerloom.plans.demand import categorize_respondents
from powerloom.sources.code_tables import code_tables, label_map, publish_code_tables
from powerloom.sources.ingest import append_provisional


def test_text_functions(spark):
    df = spark.createDataFrame([("about -12.5 MW",), ("n/a",), ("3",), (None,)], "v string")
    assert [r[0] for r in df.select(first_number("v")).collect()] == [-12.5, None, 3.0, None]
    ids = spark.createDataFrame([("7",), ("123",), ("12345",), ("000",), ("A1",), ("42.0",)], "v string")
    assert [r[0] for r in ids.select(zero_pad_numeric("v", 3)).collect()] == ["007", "123", None, None, None, "042"]
    cats = {"coal": ["coal", "bit coal"], "gas": ["gas", "natural gas"], "na": ["n/a"]}
    t = spark.createDataFrame([(" Coal",), ("NATURAL  gas",), ("n/a",), ("wood",), (None,)], "v string")
    assert [r[0] for r in t.select(categorize("v", cats, nullable_category="na")).collect()] == \
        ["coal", "gas", None, None, None]
    assert [r[0] for r in t.select(categorize("v", cats, unknown="other")).collect()][3] == "other"
    p = spark.createDataFrame([("555", "123", "4567"), ("55", "123", "4567"), (None, "1", "2")], "a string, b string, c string")
    assert [r[0] for r in p.select(phone_number("a", "b", "c")).collect()] == ["555-123-4567", None, None]


def test_units_and_dates(spark):
    df = spark.createDataFrame([(500.0,), (500000.0,), (-3.0,), (None,), (5e9,)], "v double")
    out = [r[0] for r in df.select(correct_units("v", [0.001], (0.0, 4000.0))).collect()]
    assert out == [500.0, 500.0, None, None, None]
    d = spark.createDataFrame([(2020, 2, 30), (2020, 2, 29), (2019, None, None), (2019, 13, 1), (None, 1, 1)],
                              "y int, m int, d int")
    got = [str(r[0]) if r[0] else None for r in d.select(build_date("y", "m", "d")).collect()]
    assert got == [None, "2020-02-29", "2019-01-01", None, None]


def test_column_steps(spark):
    df = spark.createDataFrame([(1, 2.0, None, "x"), (2, None, None, "y"), (3, 0.0, 0.0, "z")],
                               "`Plant Code (EIA)` long, `Net MWh` double, `Fuel MMBtu` double, Name string")
    s = simplify_columns(df)
    assert s.columns == ["plant_code_eia", "net_mwh", "fuel_mmbtu", "name"]
    assert organize_columns(s, ["name"]).columns[0] == "name"
    kept = drop_invalid_rows(s, {"net_mwh": not_null_or_zero, "fuel_mmbtu": not_null_or_zero})
    assert [r.plant_code_eia for r in kept.collect()] == [1]
    piped = apply_steps(s, [column_step(["name"], F.upper), lambda d: d.where(F.col("plant_code_eia") > 1)])
    assert [r.name for r in piped.orderBy("plant_code_eia").collect()] == ["Y", "Z"]


def test_axes_and_signs(spark):
    df = spark.createDataFrame([(1, "a", None, 5.0, "credit"), (2, None, "b", 6.0, "debit")],
                               "id long, ax1 string, ax2 string, v double, kind string")
    out = apply_sign_conventions(combine_axis_columns(df, ["ax1", "ax2"], "axis"), ["v"], F.col("kind") == "credit")
    assert sorted((r.id, r.axis, r.v) for r in out.collect()) == [(1, "a", -5.0), (2, "b", 6.0)]
    bad = spark.createDataFrame([(1, "a", "b")], "id long, ax1 string, ax2 string")
    try:
        combine_axis_columns(bad, ["ax1", "ax2"], "axis").collect()
        raise AssertionError("two axes in one row must fail")
    except Exception as e:
        assert "several of" in str(e)


def test_suffix_unpivot(spark):
    df = spark.createDataFrame([(1, 10.0, 2.0, 30.0, "note")],
                               "id long, plant_additions double, plant_retirements double, land_additions double, "
                               "memo string")
    rows = {r.account: r for r in suffixed_to_rows(df, ["id"], ["additions", "retirements"], "account",
                                                   expected_dropped=1).collect()}
    assert rows["plant"].additions == 10.0 and rows["plant"].retirements == 2.0
    assert rows["land"].additions == 30.0 and rows["land"].retirements is None


def test_provisional_append_and_code_tables(spark, tmp_path):
    annual = spark.createDataFrame([(1, 10.0)], "plant_id_eia long, capacity_mw double")
    monthly = spark.createDataFrame([(1, 11.0, None, "x"), (2, 3.0, "provisional", "y")],
                                    "plant_id_eia long, capacity_mw double, data_maturity string, extra string")
    out = sorted((r.plant_id_eia, r.data_maturity, r.extra) for r in append_provisional(annual, monthly).collect())
    assert out == [(1, "final", None), (1, "monthly_update", "x"), (2, "provisional", "y")]
    names = publish_code_tables(spark, str(tmp_path / "codes"))
    assert names == sorted(code_tables(spark))
    pm = spark.read.parquet(os.path.join(str(tmp_path / "codes"), "prime_movers"))
    assert pm.where(F.col("code") == "ST").first().label == "steam turbine"
    codes = spark.createDataFrame([("ST",), ("ZZ",)], "c string")
    assert [r[0] for r in codes.select(label_map("c", {"ST": "steam"}, "unknown")).collect()] == ["steam", "unknown"]


def test_respondent_categories(spark):
    r = spark.createDataFrame([(1, 100), (2, 200), (3, 300), (4, 400)], "respondent_id long, eia_code long")
    ba = spark.createDataFrame([(100,), (300,)], "id long")
    ut = spark.createDataFrame([(200,), (300,)], "id long")
    got = {x.respondent_id: x.respondent_type for x in categorize_respondents(r, ba, ut).collect()}
    assert got == {1: "balancing_authority", 2: "utility", 3: "balancing_authority", 4: None}
    got = {x.respondent_id: x.respondent_type for x in categorize_respondents(r, ba, ut, priority="utility").collect()}
    assert got[3] == "utility"
