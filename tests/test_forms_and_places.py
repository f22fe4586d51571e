"""Form lines, balances, row maps, archives, places and unit rules on rows made up here."""

import io
import zipfile
from datetime import date

import numpy as np
import pytest
from pyspark.sql.types import StructType
from powerloom.plans import ferc_forms, geography
from powerloom.sources.ingest import ingest_zipped_csvs


@pytest.fixture(scope="module")
def lines(spark):
    names = [("Steam plants:", None), ("Alder (a)", 10.0), ("Birch", 20.0), ("Diesel", None), ("Cedar (b)", 5.0), ("Total", None),
             ("(a) owned with others since 1987", None), ("(b) see project 2145", None)]
    rows = [(f"r{i}", 1, 2020, i, name, mw) for i, (name, mw) in enumerate(names)]
    # Another filing ends with a line of data and has no header.
    rows += [("s0", 2, 2020, 0, "Dogwood (a)", 7.0)]
    df = spark.createDataFrame(rows, "record_id string, utility int, report_year int, line int, name string, capacity_mw double")
    return ferc_forms.classify_form_rows(df, ["utility", "report_year"], "line", "name", ["capacity_mw"])


def test_form_lines_get_a_kind_and_their_header(lines):
    got = {r.record_id: r for r in lines.collect()}
    assert [got[f"r{i}"].row_type for i in range(8)] == ["header", "data", "data", "header", "data", "total", "note", "note"]
    assert got["r1"].header_category.startswith("steam") and got["r4"].header_category == "diesel"
    assert (got["r2"].header_plant_type, got["r2"].header_fuel) == ("steam", None)
    assert (got["r4"].header_plant_type, got["r4"].header_fuel) == ("internal_combustion", "oil")
    assert got["s0"].row_type == "data" and got["s0"].header_category is None


def test_footnotes_join_within_their_filing(lines):
    got = {r.record_id: r for r in ferc_forms.attach_footnotes(lines, ["utility", "report_year"], ["name"]).collect()}
    assert got.keys() == {"r1", "r4", "s0"}
    assert "owned with others" in got["r1"].note_text and got["r1"].license_numbers == []
    assert got["r4"].license_numbers == ["2145"] and got["s0"].note_text is None


def test_year_end_facts_become_balances(spark):
    facts = spark.createDataFrame([(1, "a", date(2019, 12, 31), 5.0), (1, "a", date(2020, 12, 31), 8.0)], "utility int, account string, date date, value double")
    balances = ferc_forms.unstack_balances(facts, ["utility"])
    assert {(r.report_year, r.starting_balance, r.ending_balance) for r in balances.collect()} == {(2019, None, 5.0), (2020, 5.0, 8.0), (2021, 8.0, None)}
    for change, fits in ((3.0, True), (4.0, False)):
        changes = spark.createDataFrame([(1, "a", 2020, change)], "utility int, account string, report_year int, change double")
        report = ferc_forms.start_end_balance_report(balances, changes, ["utility", "account", "report_year"])
        assert [r.balanced for r in report.collect()] == [fits]
    with pytest.raises(ValueError, match="0 of 1 balances"):
        ferc_forms.check_start_end_balance(report)


def test_two_year_reports_pair_up_and_must_agree(spark):
    rows = [(1, 2020, "net_current_year", 8.0), (1, 2020, "net_previous_year", 5.0), (1, 2021, "net_current_year", 9.0)]
    schema = "utility int, report_year int, earnings_type string, value double"
    keys = ["utility", "report_year"]
    for previous in (8.0, 7.0):
        filed = spark.createDataFrame([*rows, (1, 2021, "net_previous_year", previous)], schema)
        if previous == 8.0:
            got = ferc_forms.condense_two_year(filed, keys).collect()
            assert {(r.report_year, r.base_type, r.starting_balance, r.ending_balance) for r in got} == {(2020, "net", 5.0, 8.0), (2021, "net", 8.0, 9.0)}
        else:
            with pytest.raises(ValueError, match="1 of 1 previous-year values"):
                ferc_forms.condense_two_year(filed, keys)


def test_instant_and_duration_facts_merge_one_to_one(spark):
    instant = spark.createDataFrame([(1, "x", 10.0), (2, "x", 20.0)], "utility int, axes string, balance double")
    duration = spark.createDataFrame([(1, "x", 1.0), (3, "x", 3.0)], "utility int, axes string, change double")
    got = ferc_forms.merge_instant_duration(instant, duration, ["utility"]).collect()
    assert {(r.utility, r.balance, r.change) for r in got} == {(1, 10.0, 1.0), (2, 20.0, None), (3, None, 3.0)}
    with pytest.raises(ValueError, match="repeated instant"):
        ferc_forms.merge_instant_duration(instant.union(instant), duration, ["utility"])
    with pytest.raises(ValueError, match="axes differ"):
        ferc_forms.merge_instant_duration(instant, duration.replace("x", "y"), ["utility"])


def test_row_labels_follow_the_layout_of_their_year(spark):
    row_map = spark.createDataFrame([(2000, 1, "plant"), (2000, 2, "land"), (2010, 1, "land"), (2010, 2, "plant")], "report_year int, row_number int, row_literal string")
    filed = spark.createDataFrame([(2005, 1), (2009, 2), (2010, 1), (2020, 2)], "report_year int, row_number int")
    got = {(r.report_year, r.row_number): r.row_literal for r in ferc_forms.row_map_join(filed, row_map).collect()}
    assert got == {(2005, 1): "plant", (2009, 2): "land", (2010, 1): "land", (2020, 2): "plant"}
    with pytest.raises(ValueError, match="without a label"):
        ferc_forms.row_map_join(spark.createDataFrame([(1999, 1)], filed.schema), row_map)


def test_county_codes_by_name(spark):
    gazetteer = spark.createDataFrame([("LA", "Orleans Parish", "22", "22071"), ("NM", "Dona Ana County", "35", "35013")],
                                      "state string, county string, state_id_fips string, county_id_fips string")
    df = spark.createDataFrame([(1, " la", "ORLEANS"), (2, "NM", "Dona Ana"), (3, "NM", "Orleans"), (4, "ZZ", "Orleans"), (5, None, None)], "id int, state string, county string")
    got = {r.id: (r.state_id_fips, r.county_id_fips) for r in geography.add_fips(df, gazetteer).collect()}
    assert got == {1: ("22", "22071"), 2: ("35", "35013"), 3: ("35", None), 4: (None, None), 5: (None, None)}


def test_time_zone_by_shape_then_by_state(spark):
    # An L-shaped zone: the square from (0, 0) to (4, 4) without its upper right quarter.
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 2.0), (2.0, 2.0), (2.0, 4.0), (0.0, 4.0)]
    zones = spark.createDataFrame([("East", ring)], "timezone string, ring array<struct<x double, y double>>")
    states = spark.createDataFrame([("TX", "West")], "state string, timezone string")
    points = spark.createDataFrame([(1, 1.0, 3.0, "TX"), (2, 3.0, 3.0, "tx"), (3, None, None, "TX"), (4, 9.0, 9.0, "ZZ")],
                                   "plant_id_eia long, longitude double, latitude double, state string")
    got = {r.plant_id_eia: (r.timezone, r.timezone_source) for r in geography.find_timezones(points, zones, states).collect()}
    assert got == {1: ("East", "coordinates"), 2: ("West", "state"), 3: ("West", "state"), 4: (None, None)}


def test_archive_members_ruled_out_stay_closed(spark, tmp_path):
    # Made-up archives; every member but the wanted one is damaged on purpose, so that opening it would fail.
    for state in ("tx", "ok"):
        (tmp_path / f"label=2020-{state}").mkdir()
        with zipfile.ZipFile(tmp_path / f"label=2020-{state}" / "hours.zip", "w") as outer:
            for month in ("01", "02"):
                inner = io.BytesIO()
                with zipfile.ZipFile(inner, "w") as z:
                    z.writestr("hours.csv", f"STATE,LOAD\n{state},{month}\n")
                outer.writestr(f"{month}.zip", inner.getvalue() if (state, month) == ("tx", "02") else b"damaged")
    schema = StructType.fromDDL("state string, load double")
    read = lambda **choice: ingest_zipped_csvs(spark, str(tmp_path), schema, {"STATE": "state", "LOAD": "load"}, **choice).collect()
    assert [tuple(r) for r in read(archives="label = '2020-tx'", members=r"^02\.")] == [("tx", 2.0)]
    assert read(archives="label = '1999-tx'") == []
    with pytest.raises(Exception, match="BadZipFile"):
        read(archives="label = '2020-tx'")
