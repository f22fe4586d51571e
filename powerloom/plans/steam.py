"""Utility steam-plant statistics from both filing formats: cleaning, capital additions, name pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.functions.numbers import rescale_above, safe_divide
from powerloom.functions.strings import normalize_ascii, snake_case
from powerloom.operators.similarity import similar_name_pairs
from powerloom.plans.plants import run_plant_entity_harvest
from powerloom.sources.tables import read_table

# Capacity above this many MW is taken to be filed in kW.
STEAM_CAPACITY_KW_THRESHOLD = 4000.0
# Hours in a leap year: generation above capacity times this is taken to be in kWh.
MAX_HOURS_PER_YEAR = 8784.0
CONSTRUCTION_YEAR_BOUNDS = (1850, 2050)


def plant_type_category(c) -> F.Column:
    """Free-text plant type to a category, first matching rule wins."""
    t = F.lower(F.col(c) if isinstance(c, str) else c)
    return (F.when(t.contains("turb") | t.rlike(r"\bct\b") | t.contains("peaking"), F.lit("combustion_turbine"))
            .when(t.startswith("comb") | (F.trim(t) == "cc"), F.lit("combined_cycle"))
            .when(t.contains("nuclear"), F.lit("nuclear"))
            .when(t.contains("steam"), F.lit("steam")))


def first_year(c) -> F.Column:
    """First run of four digits in free text, if within the plausible construction years."""
    y = F.regexp_extract(F.col(c) if isinstance(c, str) else c, r"(\d{4})", 1)
    y = F.when(y == "", None).otherwise(y).cast("int")
    lo, hi = CONSTRUCTION_YEAR_BOUNDS
    return F.when(y.between(lo, hi), y)


def is_total_line(df_name_col: str = "plant_name_ferc1") -> F.Column:
    """Total lines: the name starts with 'total' and the main data columns are empty."""
    return (F.lower(F.trim(F.col(df_name_col))).startswith("total")
            & F.col("capacity_mw").isNull() & F.col("net_generation_mwh").isNull() & F.col("capex_total").isNull())


def clean_steam_plants(steam: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned row per record: total lines dropped, names normalized, units repaired. Columns in `keep` stay as filed."""
    d = steam.where(~is_total_line())
    cap = rescale_above("capacity_mw", STEAM_CAPACITY_KW_THRESHOLD)
    gen = F.when(F.col("net_generation_mwh") > F.lit(MAX_HOURS_PER_YEAR) * cap,
                 F.col("net_generation_mwh") / 1000.0).otherwise(F.col("net_generation_mwh"))
    return d.select(
        "record_id", "report_year", "utility_id_ferc1",
        normalize_ascii("plant_name_ferc1").alias("plant_name"),
        plant_type_category("plant_type").alias("plant_type_category"),
        first_year("construction_year").alias("construction_year"),
        cap.alias("capacity_mw"), gen.alias("net_generation_mwh"), "capex_total", "opex_production_total", *keep,
    )


def run_steam_plant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_steam_plants(read_table(spark, base_dir, "ferc_steam_plants"))


def known_plant() -> F.Column:
    """The one EIA plant that hand-made links of a utility's records of one name agree on, in whatever year; null if there is none or several."""
    same_name = Window.partitionBy("utility_id_ferc1", "plant_name")
    first, last = F.min("known_plant_id_eia").over(same_name), F.max("known_plant_id_eia").over(same_name)
    return F.when(first == last, first)


def steam_plant_details(steam: DataFrame, plants: DataFrame) -> DataFrame:
    """Each steam-plant record with its utility's and its plant's names, capacity factor and costs per MWh.

    `plants` has one row per plant.
    """
    nonfuel = F.col("opex_production_total") - F.coalesce("opex_fuel", F.lit(0.0))
    return clean_steam_plants(steam, ["utility_name_ferc1", "opex_fuel", "known_plant_id_eia"]).withColumn("plant_id_eia", known_plant()) \
        .join(plants.select("plant_id_eia", F.col("plant_name").alias("plant_name_eia")), "plant_id_eia", "left") \
        .select("record_id", "report_year", "utility_id_ferc1", "utility_name_ferc1", "plant_name", "plant_id_eia", "plant_name_eia", "capacity_mw", "net_generation_mwh",
                F.try_divide("net_generation_mwh", 8760 * F.col("capacity_mw")).alias("capacity_factor"),
                F.try_divide("opex_fuel", F.col("net_generation_mwh")).alias("opex_fuel_per_mwh"), nonfuel.alias("opex_nonfuel"),
                F.when(F.col("net_generation_mwh") > 0, nonfuel / F.col("net_generation_mwh")).alias("opex_nonfuel_per_mwh"))


def run_steam_plant_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return steam_plant_details(read_table(spark, base_dir, "ferc_steam_plants"), run_plant_entity_harvest(spark, base_dir))


def normalize_ascii_names(steam: DataFrame) -> DataFrame:
    return steam.select("record_id", normalize_ascii("plant_name_ferc1").alias("plant_name_norm"))


def run_normalize_ascii_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_ascii_names(read_table(spark, base_dir, "ferc_steam_plants"))


def snake_case_codes(steam: DataFrame) -> DataFrame:
    return steam.select("record_id", snake_case("plant_type").alias("plant_type"),
                        snake_case("construction_type").alias("construction_type"))


def run_snake_case_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return snake_case_codes(read_table(spark, base_dir, "ferc_steam_plants"))


def capital_additions(clean: DataFrame, window: int = 3) -> DataFrame:
    """Annual additions to cumulative capital cost per plant, their rolling mean and per-MW rate.

    A plant is (utility, normalized name). Ordering windows are partitioned by
    plant, whose rows are one per year.
    """
    plant = ["utility_id_ferc1", "plant_name"]
    y = clean.groupBy(*plant, "report_year").agg(
        F.sum("capex_total").alias("capex_total"), F.sum("capacity_mw").alias("capacity_mw"))
    w = Window.partitionBy(*plant).orderBy("report_year")
    add = F.col("capex_total") - F.lag("capex_total").over(w)
    y = y.withColumn("capex_annual_addition", add)
    roll = F.avg("capex_annual_addition").over(w.rowsBetween(-(window - 1), 0))
    return y.select(*plant, "report_year", "capex_total", "capex_annual_addition",
                    roll.alias("capex_annual_addition_rolling"),
                    safe_divide("capex_annual_addition", "capacity_mw").alias("capex_per_mw"))


def run_steam_capital_additions(spark: SparkSession, base_dir: str) -> DataFrame:
    return capital_additions(run_steam_plant_job(spark, base_dir))


# Name similarity of record pairs considered the same plant name.
NAME_PAIR_THRESHOLD = 0.6


def steam_name_candidate_pairs(clean: DataFrame, threshold: float = NAME_PAIR_THRESHOLD) -> DataFrame:
    """Record pairs of one utility in different years with similar normalized names (exact Jaccard)."""
    recs = clean.select(F.col("record_id").alias("id"), F.col("utility_id_ferc1").alias("block"),
                        F.col("report_year").alias("year"), F.col("plant_name").alias("text"))
    pairs = similar_name_pairs(recs, recs, threshold, same_side=True)
    return pairs.where(F.col("year_a") != F.col("year_b")).select(
        F.col("id_a").alias("record_id_a"), F.col("id_b").alias("record_id_b"),
        F.col("block").alias("utility_id_ferc1"), "similarity")


def run_steam_name_candidate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return steam_name_candidate_pairs(run_steam_plant_job(spark, base_dir))
