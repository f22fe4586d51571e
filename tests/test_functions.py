"""Column functions on small rows built here, including blanks, nulls and odd characters."""

from pyspark.sql import functions as F

from powerloom.functions.codes import nerc_region_norm, yes_no
from powerloom.functions.dates import hours_in_month, mmyy_to_date
from powerloom.functions.strings import (normalize_ascii, sentinel_to_null, simplify_text, snake_case,
                                         strip_numeric_leading_zeros, zip5)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_ascii_examples(spark):
    out = _apply(spark, ["Bélford Sta ", "東京", None, "püma", "wolf?", "A\tB  {C}$", "  x"],
                 normalize_ascii)
    assert out == ["belford sta", "", "", "puma", "wolf", "a b c", "x"]


def test_normalize_ascii_is_idempotent(spark):
    vals = ["Bélford  Sta", "ÅNGSTRÖM\tPlant", "", "  ", "x=y"]
    once = _apply(spark, vals, normalize_ascii)
    assert _apply(spark, once, normalize_ascii) == once


def test_simplify_text(spark):
    out = _apply(spark, ["  Big\tPlant  #2 ", None, "   ", "ÉCOLE"], simplify_text)
    assert out == ["big plant #2", None, "", "école"]
    assert _apply(spark, out, simplify_text) == out


def test_snake_case_examples(spark):
    out = _apply(spark, ["STEAM - COAL", "comb. cycle", "Outdoor Boiler", None, "--"], snake_case)
    assert out == ["steam_coal", "comb_cycle", "outdoor_boiler", None, ""]


def test_zip_codes(spark):
    out = _apply(spark, ["2134", ".", "07001-1234", "12345.0", "00000", "123456", " 9876 ", None], zip5)
    assert out == ["02134", None, None, "12345", None, None, "09876", None]


def test_sentinels_and_ids(spark):
    assert _apply(spark, [".", " .. ", "", "  ", "a.", None], sentinel_to_null) == [None, None, None, None, "a.", None]
    assert _apply(spark, ["01", " 0A1", "007 ", "GT1", "0"], strip_numeric_leading_zeros) == ["1", "0A1", "7", "GT1", "0"]


def test_codes(spark):
    assert _apply(spark, ["TRE, SERC", "serc", "xx/RFC", None], nerc_region_norm) == ["SERC_TRE", "SERC", "RFC_UNK", None]
    assert _apply(spark, ["Y", " n", "", None, "yes"], yes_no) == [True, False, None, None, None]


def test_dates(spark):
    out = _apply(spark, ["0520", "1399", "ab12", None, " 1201"], mmyy_to_date)
    assert [str(v) if v else None for v in out] == ["2020-05-01", None, None, None, "2001-12-01"]
    df = spark.createDataFrame([("2020-02-01",), ("2021-02-01",), ("2022-12-01",)], "d string")
    hours = [r[0] for r in df.select(hours_in_month(F.to_date("d"))).collect()]
    assert hours == [29 * 24.0, 28 * 24.0, 31 * 24.0]
