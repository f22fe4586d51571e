"""Validation jobs over the filed and cleaned tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.functions.codes import GENERATOR_STATUS_CODES
from powerloom.functions.strings import strip_numeric_leading_zeros
from powerloom.operators.validation import foreign_key_errors, row_count_report
from powerloom.sources.tables import read_table

GEN_KEY_NAMES = ["plant_id_eia", "generator_id", "report_year"]


def foreign_key_check(gens: DataFrame, plants: DataFrame, own: DataFrame, links: DataFrame,
                      output: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Child keys without a parent across the survey tables, after generator id cleaning."""
    gid = strip_numeric_leading_zeros("generator_id")
    parent_gens = gens.select("plant_id_eia", gid.alias("generator_id"), "report_year")
    plant_rel = [
        ("generator_reports", gens, [F.col("plant_id_eia"), F.col("report_year")]),
        ("fuel_deliveries", deliveries, [F.col("plant_id_eia"), F.year("report_date")]),
    ]
    gen_rel = [
        ("ownership_reports", own, [F.col("plant_id_eia"), gid, F.col("report_year")]),
        ("boiler_generator_links", links, [F.col("plant_id_eia"), gid, F.col("report_year")]),
        ("generator_output", output, [F.col("plant_id_eia"), gid, F.year("report_date")]),
    ]
    parts = []
    for child_name, child, key in plant_rel:
        e = foreign_key_errors(child, plants, key, ["plant_id_eia", "report_year"], ["plant_id_eia", "report_year"])
        parts.append(e.select(F.lit(child_name).alias("child_table"), F.lit("plant_reports").alias("parent_table"),
                              "plant_id_eia", F.lit(None).cast("string").alias("generator_id"),
                              F.col("report_year").cast("int").alias("report_year"), "n_rows"))
    for child_name, child, key in gen_rel:
        e = foreign_key_errors(child, parent_gens, key, GEN_KEY_NAMES, GEN_KEY_NAMES)
        parts.append(e.select(F.lit(child_name).alias("child_table"),
                              F.lit("generator_reports").alias("parent_table"), "plant_id_eia", "generator_id",
                              F.col("report_year").cast("int").alias("report_year"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_foreign_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = {n: read_table(spark, base_dir, n) for n in ("generator_reports", "plant_reports", "ownership_reports",
                                                     "boiler_generator_links", "generator_output", "fuel_deliveries")}
    return foreign_key_check(t["generator_reports"], t["plant_reports"], t["ownership_reports"],
                             t["boiler_generator_links"], t["generator_output"], t["fuel_deliveries"])


# Capacity bounds of the generator table's field constraint, in MW.
GENERATOR_CAPACITY_BOUNDS = (0.0, 3000.0)


def generator_constraint_violations(gens: DataFrame) -> DataFrame:
    """One row per filed generator row and broken rule, rows numbered by position in the table.

    The position in a file comes from the Parquet reader's row index. Each
    file, in the order of their paths, starts where the one before it ends;
    only one row count per file is ordered, never the rows.
    """
    d = gens.select("*", F.col("_metadata.row_index").alias("__i"), F.col("_metadata.file_path").alias("__f"))
    files = d.groupBy("__f").agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__f")) - F.col("__rows")
    d = d.join(files.select("__f", before.alias("__start")), "__f").withColumn("row_index", F.col("__start") + F.col("__i"))
    key = ["plant_id_eia", "generator_id", "report_year"]
    counts = d.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).dropna(subset=key)
    d = d.join(counts, key, "left")
    lo, hi = GENERATOR_CAPACITY_BOUNDS
    status = F.upper(F.trim("operational_status_code"))
    rules = [
        ("null_key", F.col("plant_id_eia").isNull() | F.col("generator_id").isNull() | F.col("report_year").isNull()),
        ("duplicate_key", F.coalesce(F.col("__n") > 1, F.lit(False))),
        ("capacity_range", (F.col("capacity_mw") < lo) | (F.col("capacity_mw") > hi)),
        ("status_enum", ~F.coalesce(status.isin(GENERATOR_STATUS_CODES), F.lit(False))),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return d.select("row_index", F.explode(broken).alias("rule"), *key)


def run_generator_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return generator_constraint_violations(read_table(spark, base_dir, "generator_reports"))


# Keys whose distinct count is compared with the row count of each table.
ROW_COUNT_KEYS = {
    "plant_reports": ["plant_id_eia", "report_year"],
    "generator_reports": ["plant_id_eia", "generator_id", "report_year"],
    "generator_output": ["plant_id_eia", "generator_id", "report_date", "data_maturity"],
    "unit_emissions_hourly": ["plant_id_epa", "emissions_unit_id_epa", "op_date", "op_hour", "submitted_at"],
}


def row_count_bounds(spark: SparkSession, base_dir: str, expected: Mapping[str, int],
                     margin: float = 0.05) -> DataFrame:
    tables = {n: read_table(spark, base_dir, n) for n in expected}
    return row_count_report(tables, expected, ROW_COUNT_KEYS, margin)


def write_generators_with_quarantine(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write filed rows that break a rule to a quarantine table, then the cleaned generator table.

    The clean table is written only when no key rule holds after cleaning:
    every cleaned key is non-null and unique.
    """
    import os

    from powerloom.operators.validation import key_violations, require_empty
    from powerloom.plans.generators import GENERATOR_COLUMNS, GENERATOR_KEY, clean_generators

    filed = read_table(spark, base_dir, "generator_reports")
    violations = generator_constraint_violations(filed)
    violations.write.mode("overwrite").parquet(os.path.join(out_dir, "generator_quarantine"))
    clean = clean_generators(filed, GENERATOR_COLUMNS).select(*GENERATOR_COLUMNS)
    require_empty(key_violations(clean, GENERATOR_KEY), "generators: key rule broken after cleaning")
    clean.write.mode("overwrite").parquet(os.path.join(out_dir, "generators"))
    return spark.read.parquet(os.path.join(out_dir, "generator_quarantine"))
