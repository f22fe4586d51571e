"""Plant survey jobs: name and code cleaning, entity harvesting, spot fixes and backfills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.functions.codes import nerc_region_norm, yes_no
from powerloom.functions.strings import blank_to_null, sentinel_to_null, simplify_text, upper_code, zip5
from powerloom.operators.entities import consistency_vote, strict_mode
from powerloom.sources.tables import read_table


def simplify_plant_names(plants: DataFrame) -> DataFrame:
    """Plant and utility names simplified for comparison; every row kept."""
    return plants.select(
        "plant_id_eia", "report_year",
        simplify_text("plant_name").alias("plant_name"),
        simplify_text("utility_name").alias("utility_name"),
    )


def run_simplify_name_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    return simplify_plant_names(read_table(spark, base_dir, "plant_reports"))


def _vote_name(c) -> F.Column:
    """Name cleaning used before votes: control characters removed, simplified."""
    c = F.col(c) if isinstance(c, str) else c
    return blank_to_null(simplify_text(F.regexp_replace(c, r"\p{Cc}", "")))


# Share a static plant attribute must strictly exceed to be accepted.
PLANT_VOTE_STRICTNESS = 0.7


def harvest_plants(plants: DataFrame) -> DataFrame:
    """One static record per plant from all of its yearly reports.

    State, coordinates (rounded to 2 decimals) and time zone win with a share
    strictly above 70% of the plant's non-null reports; the name is the most
    frequent cleaned value, ties to the latest year then the smallest string.
    """
    reports = plants.distinct()
    cleaned = reports.select(
        "plant_id_eia", "report_year",
        _vote_name("plant_name").alias("plant_name"),
        upper_code("state").alias("state"),
        F.round("latitude", 2).alias("latitude"),
        F.round("longitude", 2).alias("longitude"),
        blank_to_null("timezone").alias("timezone"),
    )
    attrs = ["plant_name", "state", "latitude", "longitude", "timezone"]
    strict = {"plant_name": None, "state": PLANT_VOTE_STRICTNESS, "latitude": PLANT_VOTE_STRICTNESS,
              "longitude": PLANT_VOTE_STRICTNESS, "timezone": PLANT_VOTE_STRICTNESS}
    voted = consistency_vote(cleaned, ["plant_id_eia"], attrs, strict, recency_col="report_year")
    n_reports = reports.groupBy("plant_id_eia").agg(F.count(F.lit(1)).alias("n_reports"))
    return n_reports.join(voted, "plant_id_eia", "left").select(
        "plant_id_eia", *attrs, "n_reports")


def check_state_coverage(plants_entity: DataFrame, min_fraction: float = 0.9) -> None:
    """Fail when fewer than `min_fraction` of harvested plants have a state."""
    row = plants_entity.agg(F.count(F.lit(1)).alias("n"), F.count("state").alias("k")).first()
    if row["n"] and row["k"] / row["n"] < min_fraction:
        raise ValueError(f"only {row['k']} of {row['n']} plants have a consistent state")


def run_plant_entity_harvest(spark: SparkSession, base_dir: str) -> DataFrame:
    return harvest_plants(read_table(spark, base_dir, "plant_reports"))


def normalize_zip_codes(plants: DataFrame) -> DataFrame:
    return plants.select("plant_id_eia", "report_year", zip5("zip_code").alias("zip_code")).distinct()


def run_normalize_zip_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_zip_codes(read_table(spark, base_dir, "plant_reports"))


def apply_spot_fixes(df: DataFrame, fixes: DataFrame, key_cols: Sequence[str],
                     columns: Sequence[str]) -> DataFrame:
    """Overwrite cells named by `fixes` (key..., column, value as text), null values included.

    A fix for a key that matches no row changes nothing; two fixes for one
    cell fail the job. Fixes are a small hand-made list, so they are pivoted
    to one row per key and broadcast.
    """
    dupes = fixes.groupBy(*key_cols, "column").count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"two fixes for one cell: {dupes[0].asDict()}")
    types = dict(df.dtypes)
    wide = fixes.groupBy(*key_cols).agg(*[
        F.max(F.when(F.col("column") == c, F.lit(True))).alias(f"__has_{c}") for c in columns
    ], *[
        F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"__val_{c}") for c in columns
    ])
    joined = df.join(F.broadcast(wide), list(key_cols), "left")
    out_cols = []
    for c in df.columns:
        if c in columns:
            out_cols.append(F.when(F.col(f"__has_{c}"), F.col(f"__val_{c}").cast(types[c]))
                            .otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)


SPOT_FIX_COLUMNS = ["state", "county", "latitude", "longitude", "balancing_authority_code"]


def spot_fix_plants(plants: DataFrame, fixes: DataFrame) -> DataFrame:
    cols = ["plant_id_eia", "report_year", *SPOT_FIX_COLUMNS]
    return apply_spot_fixes(plants.select(*cols), fixes, ["plant_id_eia", "report_year"], SPOT_FIX_COLUMNS)


def county_and_region_lists(plants: DataFrame) -> DataFrame:
    """Multi-county cells split into rows; region lists normalized to one token string."""
    p = plants.select("plant_id_eia", "report_year", "county", "nerc_region").distinct()
    pieces = F.split(F.col("county"), r"(?i)[,;]|\band\b")
    cleaned = F.filter(F.transform(pieces, lambda s: F.initcap(F.trim(s))), lambda s: s != "")
    exploded = p.select(
        "plant_id_eia", "report_year",
        nerc_region_norm("nerc_region").alias("nerc_region_norm"),
        F.explode_outer(F.when(F.col("county").isNull(), F.lit(None)).otherwise(F.array_distinct(cleaned)))
        .alias("county"),
    )
    return exploded.select("plant_id_eia", "report_year", "county", "nerc_region_norm")


def run_county_and_region_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_and_region_lists(read_table(spark, base_dir, "plant_reports"))


def region_report_consistency(plants: DataFrame) -> DataFrame:
    """Plants whose normalized reliability region differs across years."""
    p = plants.select("plant_id_eia", nerc_region_norm("nerc_region").alias("r")).where(F.col("r").isNotNull())
    per = p.groupBy("plant_id_eia", "r").count()
    return (per.groupBy("plant_id_eia")
            .agg(F.count(F.lit(1)).alias("n_values"), F.array_join(F.array_sort(F.collect_list("r")), ",").alias("regions"))
            .where(F.col("n_values") > 1))


def run_region_report_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_report_consistency(read_table(spark, base_dir, "plant_reports"))


def backfill_ba_codes(plants: DataFrame) -> DataFrame:
    """A missing balancing authority code takes the plant's nearest later non-null code."""
    p = plants.select("plant_id_eia", "report_year",
                      upper_code("balancing_authority_code").alias("code")).distinct()
    # Copies share the key by promise, but keep one row per key regardless.
    p = p.groupBy("plant_id_eia", "report_year").agg(F.max("code").alias("code"))
    w = Window.partitionBy("plant_id_eia").orderBy("report_year").rowsBetween(1, Window.unboundedFollowing)
    later = F.first("code", ignorenulls=True).over(w)
    return p.select(
        "plant_id_eia", "report_year",
        F.coalesce("code", later).alias("balancing_authority_code"),
        (F.col("code").isNull() & later.isNotNull()).alias("backfilled"),
    )


def run_backfill_ba_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return backfill_ba_codes(read_table(spark, base_dir, "plant_reports"))


def strict_mode_ba_codes(plants: DataFrame, min_frequency: float = 0.5) -> DataFrame:
    p = plants.distinct().select("plant_id_eia", upper_code("balancing_authority_code").alias("code"))
    return strict_mode(p, ["plant_id_eia"], "code", min_frequency)


def run_strict_mode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return strict_mode_ba_codes(read_table(spark, base_dir, "plant_reports"))


def yes_no_flags(plants: DataFrame, generators: DataFrame) -> DataFrame:
    """Cogeneration flag of each plant-year and whether any generator is combined heat and power."""
    p = plants.select("plant_id_eia", "report_year", yes_no("ferc_cogen_status").alias("cogen")) \
        .groupBy("plant_id_eia", "report_year").agg(F.max("cogen").alias("cogen"))
    g = generators.select("plant_id_eia", "report_year", yes_no("associated_combined_heat_power").alias("chp")) \
        .groupBy("plant_id_eia", "report_year").agg(F.max("chp").alias("chp_any"))
    return p.join(g, ["plant_id_eia", "report_year"], "left")


def run_yes_no_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return yes_no_flags(read_table(spark, base_dir, "plant_reports"), read_table(spark, base_dir, "generator_reports"))


def sentinel_strings_to_null(plants: DataFrame, gen_fuel: DataFrame) -> DataFrame:
    """Placeholder strings to null in plant text columns and reactor ids, tagged by source."""
    p = plants.distinct().select(
        F.lit("plant_reports").alias("source"), "plant_id_eia", "report_year",
        sentinel_to_null("zip_code").alias("zip_code"), sentinel_to_null("county").alias("county"),
        sentinel_to_null("ferc_cogen_status").alias("ferc_cogen_status"),
        F.lit(None).cast("string").alias("nuclear_unit_id"))
    g = gen_fuel.select(
        F.lit("generation_fuel_wide").alias("source"), "plant_id_eia", "report_year",
        F.lit(None).cast("string").alias("zip_code"), F.lit(None).cast("string").alias("county"),
        F.lit(None).cast("string").alias("ferc_cogen_status"),
        sentinel_to_null("nuclear_unit_id").alias("nuclear_unit_id"))
    return p.unionByName(g)


def run_sentinel_strings_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentinel_strings_to_null(read_table(spark, base_dir, "plant_reports"),
                                    read_table(spark, base_dir, "generation_fuel_wide"))
