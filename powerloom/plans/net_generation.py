"""Monthly generator output: final-over-provisional merging and calendar joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.functions.dates import hours_in_month, year_start
from powerloom.functions.numbers import null_outside, safe_divide
from powerloom.functions.strings import strip_numeric_leading_zeros
from powerloom.operators.aggregate import keep_first
from powerloom.operators.temporal import date_merge, expand_timeseries
from powerloom.plans.generators import clean_generators
from powerloom.sources.tables import read_table

NET_GEN_KEY = ["plant_id_eia", "generator_id", "report_date"]

# Rank of filing maturities: a smaller rank replaces a larger one for the same key.
MATURITY_RANK = {"final": 0, "provisional": 1}


def maturity_rank(c: str = "data_maturity") -> F.Column:
    rank = F.lit(len(MATURITY_RANK))
    for name, r in MATURITY_RANK.items():
        rank = F.when(F.col(c) == name, F.lit(r)).otherwise(rank)
    return rank


def latest_net_generation(output: DataFrame) -> DataFrame:
    """One row per generator-month; a final filing replaces a provisional one.

    The winner is chosen by a map-side-combinable min over (maturity rank,
    value), so the result does not depend on arrival order and applying the
    same rows again changes nothing.
    """
    d = output.select("plant_id_eia", F.trim("generator_id").alias("generator_id"), "report_date",
                      "net_generation_mwh", "data_maturity")
    order = [maturity_rank(), F.col("net_generation_mwh").isNull(), F.col("net_generation_mwh")]
    return keep_first(d, NET_GEN_KEY, order, ["net_generation_mwh", "data_maturity"])


def upsert_net_generation(spark: SparkSession, output: DataFrame, table_dir: str) -> DataFrame:
    """Merge filed output rows into the stored monthly table; final rows replace provisional ones.

    Only the months present in `output` are rewritten; a rerun with the same
    rows, or after a stop, leaves the table unchanged.
    """
    from powerloom.sources.store import upsert
    d = output.select("plant_id_eia", F.trim("generator_id").alias("generator_id"), "report_date",
                      "net_generation_mwh", "data_maturity").withColumn("report_month", F.trunc("report_date", "month"))
    order = [maturity_rank(), F.col("net_generation_mwh").isNull(), F.col("net_generation_mwh")]
    return upsert(spark, d, table_dir, NET_GEN_KEY, order, "report_month")


def run_net_generation_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_net_generation(read_table(spark, base_dir, "generator_output"))


def _clean_id_output(output: DataFrame) -> DataFrame:
    return latest_net_generation(output).withColumn("generator_id", strip_numeric_leading_zeros("generator_id"))


def mixed_frequency_join(output: DataFrame, plants: DataFrame) -> DataFrame:
    """Annual plant attributes attached to every monthly output row by plant and year."""
    p = (plants.select("plant_id_eia", "report_year", "plant_name", "state", "utility_id_eia")
         .groupBy("plant_id_eia", "report_year")
         .agg(F.min(F.struct("plant_name", "state", "utility_id_eia")).alias("a"))
         .select("plant_id_eia", year_start("report_year").alias("report_date"), "a.*"))
    out = date_merge(output.select("plant_id_eia", "generator_id", "report_date", "net_generation_mwh"),
                     p, on=["plant_id_eia"], how="left")
    return out.select("plant_id_eia", "generator_id", "report_date", "net_generation_mwh", "plant_name", "state",
                      "utility_id_eia")


def run_mixed_frequency_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return mixed_frequency_join(read_table(spark, base_dir, "generator_output"),
                                read_table(spark, base_dir, "plant_reports"))


def join_and_fill_calendar(net_gen: DataFrame, gens_clean: DataFrame) -> DataFrame:
    """Monthly output joined to annual capacity, then a gap-free monthly calendar per generator."""
    g = gens_clean.select("plant_id_eia", "generator_id", "report_date", "capacity_mw")
    j = date_merge(net_gen.select("plant_id_eia", "generator_id", "report_date", "net_generation_mwh"),
                   g, on=["plant_id_eia", "generator_id"], how="inner")
    j = j.select("plant_id_eia", "generator_id", "report_date", "net_generation_mwh", "capacity_mw")
    return expand_timeseries(j, ["plant_id_eia", "generator_id"], filled_col="filled")


def run_join_and_fill_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_and_fill_calendar(_clean_id_output(read_table(spark, base_dir, "generator_output")),
                                  clean_generators(read_table(spark, base_dir, "generator_reports"),
                                                   ["report_date", "capacity_mw"]))


def expand_generators_monthly(gens_clean: DataFrame) -> DataFrame:
    g = gens_clean.select("plant_id_eia", "generator_id", "report_date", "capacity_mw", "prime_mover_code",
                          "operational_status")
    return expand_timeseries(g, ["plant_id_eia", "generator_id"])


def run_expand_and_forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_generators_monthly(clean_generators(
        read_table(spark, base_dir, "generator_reports"),
        ["report_date", "capacity_mw", "prime_mover_code", "operational_status"]))


def capacity_factor_monthly(net_gen: DataFrame, gens_clean: DataFrame,
                            min_cf: float = 0.0, max_cf: float = 1.5) -> DataFrame:
    """Generation over capacity times calendar hours, nulled outside [min_cf, max_cf]."""
    g = gens_clean.select("plant_id_eia", "generator_id", "report_date", "capacity_mw")
    j = date_merge(net_gen.select("plant_id_eia", "generator_id", "report_date", "net_generation_mwh"),
                   g, on=["plant_id_eia", "generator_id"], how="inner")
    cf = safe_divide("net_generation_mwh", F.col("capacity_mw") * hours_in_month("report_date"))
    return j.select("plant_id_eia", "generator_id", "report_date", "net_generation_mwh", "capacity_mw",
                    null_outside(cf, min_cf, max_cf).alias("capacity_factor"))


def run_capacity_factor_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity_factor_monthly(_clean_id_output(read_table(spark, base_dir, "generator_output")),
                                   clean_generators(read_table(spark, base_dir, "generator_reports"),
                                                    ["report_date", "capacity_mw"]))


def period_bounded_scan(output: DataFrame, gens: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Monthly and yearly tables read within [start_date, end_date], tagged by source.

    The date bounds are plain column predicates on the scanned columns, so
    they reach the Parquet reader as pushed filters.
    """
    s, e = F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date))
    m = output.where(F.col("report_date").between(s, e)).select(
        F.lit("generator_output").alias("source"), "plant_id_eia", "generator_id",
        F.col("report_date").alias("period_date"), "net_generation_mwh",
        F.lit(None).cast("double").alias("capacity_mw"))
    y = gens.where(F.col("report_year").between(F.year(s), F.year(e))).select(
        F.lit("generator_reports").alias("source"), "plant_id_eia", "generator_id",
        year_start("report_year").alias("period_date"),
        F.lit(None).cast("double").alias("net_generation_mwh"), "capacity_mw")
    return m.unionByName(y)


def run_period_bounded_scan(spark: SparkSession, base_dir: str,
                            start_date: str = "2019-03-01", end_date: str = "2020-12-31") -> DataFrame:
    return period_bounded_scan(read_table(spark, base_dir, "generator_output"),
                               read_table(spark, base_dir, "generator_reports"), start_date, end_date)


def date_frequency_check(output: DataFrame, gens: DataFrame, mult: int = 12) -> DataFrame:
    """Per shared year, monthly dates must number `mult` times the annual dates."""
    m = output.groupBy(F.year("report_date").alias("report_year")).agg(
        F.count_distinct("report_date").alias("n_dates_monthly"))
    a = gens.groupBy("report_year").agg(F.count_distinct("report_year").alias("n_dates_annual"))
    j = m.join(a, "report_year")
    ratio = F.col("n_dates_monthly") / F.col("n_dates_annual")
    return j.select("report_year", "n_dates_monthly", "n_dates_annual", ratio.alias("ratio"),
                    (ratio == F.lit(float(mult))).alias("ok"))


def run_date_frequency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_frequency_check(read_table(spark, base_dir, "generator_output"),
                                read_table(spark, base_dir, "generator_reports"))
