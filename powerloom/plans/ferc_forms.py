"""Utility financial form processing: row classification, footnotes, balances and row maps.

Form lines arrive in filing order within a utility-year. Classification is a
gaps-and-islands problem over that order (`lag` and running sums in a window
partitioned by filing); balances and row maps are joins and pivots keyed by
filing, so every step shuffles by utility and year only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.functions.strings import simplify_text
from powerloom.sources.tables import read_table

# Words that mark header lines naming a plant category.
HEADER_KEYWORDS = ["steam", "nuclear", "hydro", "combustion", "internal combustion", "other", "solar", "wind",
                   "production plants", "generation", "gas", "diesel", "coal", "geothermal", "pumped storage"]
# What headers say about the plants below them: pattern -> category, the first match counts.
HEADER_PLANT_TYPES = {r"internal combustion|diesel": "internal_combustion", r"turbine|^combustion": "combustion_turbine", r"nuclear": "nuclear",
                      r"pumped": "pumped_storage", r"hydro": "hydro", r"steam": "steam", r"solar": "solar", r"wind\b": "wind", r"geothermal": "geothermal"}
HEADER_FUELS = {r"coal": "coal", r"\bgas\b": "gas", r"diesel|\boil\b": "oil", r"nuclear": "nuclear"}

STEAM_NUMERIC = ["capacity_mw", "peak_demand_mw", "net_generation_mwh", "capex_total", "opex_production_total"]


def header_says(header: str, patterns: Mapping[str, str]) -> Column:
    return F.coalesce(*[F.when(F.col(header).rlike(pattern), category) for pattern, category in patterns.items()])


def classify_form_rows(lines: DataFrame, filing: Sequence[str], order_col: str, text_col: str,
                       numeric_cols: Sequence[str]) -> DataFrame:
    """Label lines as header, total, note or data, and carry header categories down.

    Lines with no numbers are candidates. A candidate starting with 'total' is
    a total; a candidate naming a category keyword is a header; other
    candidates in runs of two or more, or a candidate closing the filing, are
    notes. Data lines take the category of the nearest header above them, and
    the plant type and fuel that it names.
    """
    w = Window.partitionBy(*filing).orderBy(order_col)
    text = simplify_text(F.col(text_col))
    empty = F.lit(True)
    for c in numeric_cols:
        empty = empty & F.col(c).isNull()
    keyword = F.lit(False)
    for k in HEADER_KEYWORDS:
        keyword = keyword | text.rlike(r"^\W*" + k + r"\b")
    d = lines.withColumn("__cand", empty).withColumn("__text", text)
    is_total = F.col("__cand") & F.col("__text").startswith("total")
    is_header = F.col("__cand") & ~is_total & keyword & (F.length("__text") < 60)
    d = d.withColumn("__kind", F.when(is_total, "total").when(is_header, "header")
                     .when(F.col("__cand"), "candidate").otherwise("data"))
    # Runs of consecutive candidate lines: a new run starts where the kind changes.
    changed = F.coalesce(F.lag("__kind").over(w) != F.col("__kind"), F.lit(True))
    d = d.withColumn("__run", F.sum(changed.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run_w = Window.partitionBy(*filing, "__run")
    last_line = F.lead(order_col).over(w).isNull()
    note = (F.col("__kind") == "candidate") & ((F.count(F.lit(1)).over(run_w) >= 2) | last_line)
    d = d.withColumn("row_type", F.when(note, "note").when(F.col("__kind") == "candidate", "data")
                     .otherwise(F.col("__kind")))
    header = F.when(F.col("row_type") == "header", F.col("__text"))
    d = d.withColumn("header_category", F.last(header, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return d.drop("__cand", "__text", "__kind", "__run").withColumns({
        "header_plant_type": header_says("header_category", HEADER_PLANT_TYPES), "header_fuel": header_says("header_category", HEADER_FUELS)})


def run_classify_form_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    steam = read_table(spark, base_dir, "ferc_steam_plants")
    out = classify_form_rows(steam, ["utility_id_ferc1", "report_year"], "row_number", "plant_name_ferc1",
                             STEAM_NUMERIC)
    return out.select("record_id", "utility_id_ferc1", "report_year", "row_number", "plant_name_ferc1", "row_type",
                      "header_category", "header_plant_type", "header_fuel")


# Footnote markers such as (1), (a) or (*) and licence numbers of three or more digits.
MARKER_PATTERN = r"\((\d{1,2}|[a-z]|\*+)\)"
LICENSE_PATTERN = r"\b(\d{3,})\b"


def attach_footnotes(classified: DataFrame, filing: Sequence[str], text_cols: Sequence[str]) -> DataFrame:
    """Data lines joined to the note lines of the same filing that share a footnote marker.

    Returns one row per data line and marker, with the note text (null when the
    filing has no note for the marker) and licence numbers found in the note:
    runs of three or more digits, excluding those that read as years (19xx, 20xx).
    """
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols]))
    marked = classified.select("*", F.explode(F.regexp_extract_all(text, F.lit(MARKER_PATTERN), 1)).alias("marker"))
    data = marked.where(F.col("row_type") == "data").select("record_id", *filing, "marker")
    notes = marked.where(F.col("row_type") == "note").select(*filing, "marker", text.alias("note_text"))
    j = data.join(notes, [*filing, "marker"], "left")
    nums = F.regexp_extract_all(F.coalesce("note_text", F.lit("")), F.lit(LICENSE_PATTERN), 1)
    licenses = F.filter(nums, lambda n: ~n.rlike(r"^(19|20)\d\d$"))
    return j.select("record_id", *filing, "marker", "note_text", F.array_distinct(licenses).alias("license_numbers"))


def run_attach_footnotes(spark: SparkSession, base_dir: str) -> DataFrame:
    classified = read_table(spark, base_dir, "ferc_steam_plants").transform(
        lambda s: classify_form_rows(s, ["utility_id_ferc1", "report_year"], "row_number", "plant_name_ferc1",
                                     STEAM_NUMERIC))
    return attach_footnotes(classified, ["utility_id_ferc1", "report_year"], ["plant_name_ferc1", "plant_type"])


def unstack_balances(instant: DataFrame, entity_cols: Sequence[str], account_col: str = "account",
                     date_col: str = "date", value_col: str = "value") -> DataFrame:
    """Year-end instant facts to starting and ending balances per entity, report year and account.

    The prior year's year-end fact is the starting balance, the current one the
    ending balance; a pivot with explicit values needs no extra pass.
    """
    d = instant.select(*entity_cols, account_col, F.year(date_col).alias("__y"), value_col)
    both = d.select(*entity_cols, account_col, (F.col("__y") + 1).alias("report_year"), F.lit("start").alias("t"),
                    value_col).unionByName(
        d.select(*entity_cols, account_col, F.col("__y").alias("report_year"), F.lit("end").alias("t"), value_col))
    out = both.groupBy(*entity_cols, account_col, "report_year").pivot("t", ["start", "end"]).agg(F.first(value_col))
    return out.withColumnRenamed("start", "starting_balance").withColumnRenamed("end", "ending_balance")


def start_end_balance_report(balances: DataFrame, changes: DataFrame, keys: Sequence[str],
                             change_col: str = "change", rel_tol: float = 1e-6) -> DataFrame:
    """Rows where starting balance plus the period's change differs from the ending balance."""
    j = balances.join(changes, list(keys), "inner")
    diff = F.col("starting_balance") + F.col(change_col) - F.col("ending_balance")
    ok = F.abs(diff) <= F.lit(rel_tol) * F.greatest(F.abs("ending_balance"), F.lit(1.0))
    return j.withColumn("balanced", ok)


def check_start_end_balance(report: DataFrame, min_fraction: float = 0.995) -> None:
    r = report.agg(F.count("balanced").alias("n"), F.count_if("balanced").alias("k")).first()
    if r["n"] and r["k"] / r["n"] < min_fraction:
        raise ValueError(f"only {r['k']} of {r['n']} balances satisfy start + change = end")


def condense_two_year(lines: DataFrame, keys: Sequence[str], type_col: str = "earnings_type",
                      value_col: str = "value", max_mismatch: float = 0.02) -> DataFrame:
    """Pair `<type>_current_year` and `<type>_previous_year` lines of one filing into balances.

    A full outer self-join on the filing keys and the base type yields the
    ending (current) and starting (previous) balance. The previous-year value
    of one filing should equal the current-year value of the filing a year
    before; the job fails when more than `max_mismatch` of comparable pairs
    disagree.
    """
    base = F.regexp_replace(F.col(type_col), r"_(current|previous)_year$", "")
    cur = lines.where(F.col(type_col).endswith("_current_year")).select(
        *keys, base.alias("base_type"), F.col(value_col).alias("ending_balance"))
    prev = lines.where(F.col(type_col).endswith("_previous_year")).select(
        *keys, base.alias("base_type"), F.col(value_col).alias("starting_balance"))
    out = cur.join(prev, [*keys, "base_type"], "full_outer")
    year_keys = [k for k in keys if k != "report_year"]
    earlier = out.select(*year_keys, "base_type", (F.col("report_year") + 1).alias("report_year"),
                         F.col("ending_balance").alias("__prior_end"))
    cmp_ = out.join(earlier, [*year_keys, "base_type", "report_year"], "left")
    stats = cmp_.where(F.col("__prior_end").isNotNull() & F.col("starting_balance").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.abs(F.col("__prior_end") - F.col("starting_balance")) > 1e-6 * F.abs("starting_balance") + 1e-9)
        .alias("bad")).first()
    if stats["n"] and stats["bad"] / stats["n"] > max_mismatch:
        raise ValueError(f"{stats['bad']} of {stats['n']} previous-year values disagree with the prior filing")
    return out


def merge_instant_duration(instant: DataFrame, duration: DataFrame, keys: Sequence[str],
                           axes_col: str = "axes") -> DataFrame:
    """One-to-one full outer merge of point-in-time and period facts on entity, year, table and axes.

    Facts of one key whose axes differ between the two tables fail the merge.
    """
    ia = instant.groupBy(*keys).agg(F.array_sort(F.collect_set(axes_col)).alias("__ia"))
    da = duration.groupBy(*keys).agg(F.array_sort(F.collect_set(axes_col)).alias("__da"))
    bad = ia.join(da, list(keys)).where(F.col("__ia") != F.col("__da")).limit(5).collect()
    if bad:
        raise ValueError(f"instant and duration axes differ: {[r.asDict() for r in bad]}")
    for kind, facts in (("instant", instant), ("duration", duration)):
        repeated = facts.groupBy(*keys, axes_col).count().where("count > 1").limit(5).collect()
        if repeated:
            raise ValueError(f"repeated {kind} facts: {[r.asDict() for r in repeated]}")
    return instant.join(duration, [*keys, axes_col], "full_outer")


def row_map_join(lines: DataFrame, row_map: DataFrame, year_col: str = "report_year",
                 row_col: str = "row_number", label_col: str = "row_literal") -> DataFrame:
    """Labels of legacy form rows by year and row number, each layout carried forward over years.

    `row_map` gives (layout start year, row number, label) for the years a
    layout changed. Each layout is valid until the next one starts (`lead`
    over the distinct layout years, a handful of rows), and lines join to it by
    row number and year range. Lines whose row has no label fail the job.
    """
    starts = row_map.select(F.col(year_col).alias("__start")).distinct()
    # The layout years are a handful of rows, so ordering them in one task is cheap.
    nxt = starts.select("__start", F.lead("__start").over(Window.orderBy("__start")).alias("__next"))
    layouts = row_map.withColumnRenamed(year_col, "__start").join(nxt, "__start")
    j = lines.join(layouts, (lines[row_col] == layouts[row_col]) & (lines[year_col] >= layouts["__start"])
                   & (layouts["__next"].isNull() | (lines[year_col] < layouts["__next"])), "left")
    out = j.select(lines["*"], layouts[label_col])
    missing = out.where(F.col(label_col).isNull()).limit(5).collect()
    if missing:
        raise ValueError(f"form rows without a label: {[r.asDict() for r in missing]}")
    return out
