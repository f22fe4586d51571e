"""Generator survey jobs: cleaning, ids, fuel stacking, code checks and ownership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.functions.codes import PRIME_MOVER_CODES, operational_status
from powerloom.functions.dates import year_start
from powerloom.functions.numbers import rescale_above
from powerloom.functions.strings import strip_numeric_leading_zeros, upper_code
from powerloom.operators.aggregate import keep_first
from powerloom.operators.entities import sole_values
from powerloom.sources.tables import read_table

GENERATOR_KEY = ["plant_id_eia", "generator_id", "report_year"]

# Columns of the cleaned generator table, in order.
GENERATOR_COLUMNS = [
    "plant_id_eia", "generator_id", "report_year", "report_date", "utility_id_eia", "capacity_mw", "summer_capacity_mw", "prime_mover_code",
    *[f"energy_source_code_{i}" for i in range(1, 7)], "operational_status_code", "operational_status", "generator_operating_date",
    "generator_retirement_date", "unit_id_eia", "technology_description", "associated_combined_heat_power", "data_maturity", "source_page",
]

# Capacity above this many MW is taken to be filed in kW.
CAPACITY_KW_THRESHOLD = 3000.0

ENERGY_SOURCE_COLS = [f"energy_source_code_{i}" for i in range(1, 7)]


def clean_generators(gens: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per (plant, generator, year), with every filed column kept (or only `columns`).

    Ids are trimmed and all-digit ids lose leading zeros; prime mover, first
    fuel and status codes are trimmed and upper-cased, other columns stay as filed; kW capacities are rescaled and negatives nulled. When cleaning
    leaves two rows on one key, the row with more non-null output columns wins,
    then the larger capacity, then the smaller filed id. Exact repeats collapse
    in the same aggregate (it combines map-side). Passing `columns` keeps the
    aggregate to those columns; which row wins does not depend on them.
    """
    cap = rescale_above("capacity_mw", CAPACITY_KW_THRESHOLD)
    cleaned = gens.select(
        "plant_id_eia",
        strip_numeric_leading_zeros("generator_id").alias("generator_id"),
        "report_year",
        year_start("report_year").alias("report_date"),
        F.when(cap < 0, F.lit(None).cast("double")).otherwise(cap).alias("capacity_mw"),
        upper_code("prime_mover_code").alias("prime_mover_code"),
        upper_code("energy_source_code_1").alias("energy_source_code_1"), *ENERGY_SOURCE_COLS[1:],
        upper_code("operational_status_code").alias("operational_status_code"),
        operational_status("operational_status_code").alias("operational_status"),
        "generator_retirement_date", "data_maturity",
        F.col("generator_id").alias("generator_id_filed"),
        "utility_id_eia", "summer_capacity_mw", "generator_operating_date", "unit_id_eia",
        "technology_description", "associated_combined_heat_power", "source_page",
    )
    non_null = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in GENERATOR_COLUMNS)
    order = [
        -non_null,
        F.coalesce(-F.col("capacity_mw"), F.lit(float("inf"))),
        F.col("generator_id_filed"),
    ]
    rest = [c for c in cleaned.columns if c not in GENERATOR_KEY and c != "generator_id_filed"]
    if columns is not None:
        rest = [c for c in rest if c in columns]
    return keep_first(cleaned, GENERATOR_KEY, order, rest)


def run_generator_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_generators(read_table(spark, base_dir, "generator_reports"), GENERATOR_COLUMNS) \
        .select(*GENERATOR_COLUMNS)


def records_per_plant_year(gens: DataFrame) -> DataFrame:
    g = gens.select("plant_id_eia", "report_year", strip_numeric_leading_zeros("generator_id").alias("gid"))
    return g.groupBy("plant_id_eia", "report_year").agg(
        F.count_distinct("gid").alias("n_generators"), F.count(F.lit(1)).alias("n_rows"))


def run_records_per_plant_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return records_per_plant_year(read_table(spark, base_dir, "generator_reports"))


def generator_record_ids(gens: DataFrame) -> DataFrame:
    g = gens.select("plant_id_eia", strip_numeric_leading_zeros("generator_id").alias("generator_id"),
                    "report_year").distinct().dropna()
    rid = F.concat_ws("_", F.col("plant_id_eia").cast("string"), "generator_id",
                      F.col("report_year").cast("string"), F.lit("plant_gen"))
    return g.select(rid.alias("record_id"), "plant_id_eia", "generator_id", "report_year")


def run_generator_record_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return generator_record_ids(read_table(spark, base_dir, "generator_reports"))


def stack_energy_source_codes(gens: DataFrame) -> DataFrame:
    """The six numbered fuel columns as one row per distinct fuel, renumbered from 1."""
    g = gens.select(
        "plant_id_eia", strip_numeric_leading_zeros("generator_id").alias("generator_id"), "report_year",
        F.array(*[upper_code(c) for c in ENERGY_SOURCE_COLS]).alias("codes"),
    )
    # Copies of a generator-year file the same codes; keep one list per key.
    g = g.groupBy(*GENERATOR_KEY).agg(F.min("codes").alias("codes"))
    codes = F.array_distinct(F.array_compact(F.col("codes")))
    return g.select(*GENERATOR_KEY, F.posexplode(codes).alias("pos", "energy_source_code")).select(
        *GENERATOR_KEY, (F.col("pos") + 1).cast("int").alias("energy_source_code_num"), "energy_source_code")


def run_stack_energy_source_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return stack_energy_source_codes(read_table(spark, base_dir, "generator_reports"))


def encode_codes(df: DataFrame, column: str, good_codes: list[str]) -> DataFrame:
    """Replace `column` by its encoded code; fail naming any value outside the code table.

    Case variants of good codes are fixed; null and empty become null. The
    unknown-value check is one distinct aggregate over the column.
    """
    code = upper_code(column)
    good = F.array(*[F.lit(c) for c in good_codes])
    bad = (df.select(F.col(column).alias("v"), code.alias("c"))
           .where(F.col("c").isNotNull() & ~F.array_contains(good, F.col("c")))
           .select("v").distinct().collect())
    if bad:
        raise ValueError(f"unknown {column} values: {sorted(r['v'] for r in bad)}")
    return df.withColumn(column, code)


def encode_prime_mover_codes(gens: DataFrame) -> DataFrame:
    return encode_codes(gens.select("plant_id_eia", "generator_id", "report_year", "prime_mover_code"),
                        "prime_mover_code", PRIME_MOVER_CODES)


def run_encode_prime_mover_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode_prime_mover_codes(read_table(spark, base_dir, "generator_reports"))


def fill_technology_from_usual(gens: DataFrame) -> DataFrame:
    """A missing technology takes the generator's most frequent value over its years.

    Ties go to the value of the latest year, then the smallest string.
    """
    g = gens.select("plant_id_eia", strip_numeric_leading_zeros("generator_id").alias("generator_id"),
                    "report_year", F.col("technology_description").alias("tech"))
    g = g.withColumn("tech", F.when(F.trim(F.col("tech")) == "", None).otherwise(F.col("tech")))
    g = g.groupBy(*GENERATOR_KEY).agg(F.max("tech").alias("tech"))
    votes = (g.where(F.col("tech").isNotNull())
             .groupBy("plant_id_eia", "generator_id", "tech")
             .agg(F.count(F.lit(1)).alias("n"), F.max("report_year").alias("latest")))
    usual = votes.groupBy("plant_id_eia", "generator_id").agg(
        F.min(F.struct(-F.col("n"), -F.col("latest"), F.col("tech"))).alias("best")
    ).select("plant_id_eia", "generator_id", F.col("best.tech").alias("usual"))
    out = g.join(usual, ["plant_id_eia", "generator_id"], "left")
    return out.select(
        *GENERATOR_KEY,
        F.coalesce("tech", "usual").alias("technology_description"),
        (F.col("tech").isNull() & F.col("usual").isNotNull()).alias("filled"),
    )


def run_fill_technology_from_usual(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_technology_from_usual(read_table(spark, base_dir, "generator_reports"))


def active_generators(gens_clean: DataFrame, gen_output: DataFrame) -> DataFrame:
    """Generators operating, retiring within the year, or still reporting output that year."""
    reporting = (gen_output
                 .where(F.col("net_generation_mwh").isNotNull() & (F.col("net_generation_mwh") != 0))
                 .select("plant_id_eia", strip_numeric_leading_zeros("generator_id").alias("generator_id"),
                         F.year("report_date").alias("report_year"))
                 .distinct().withColumn("reporting", F.lit(True)))
    g = gens_clean.select(*GENERATOR_KEY, "operational_status", "generator_retirement_date")
    j = g.join(reporting, GENERATOR_KEY, "left")
    reason = (F.when(F.col("operational_status") == "existing", F.lit("existing"))
              .when((F.col("operational_status") == "retired")
                    & (F.year("generator_retirement_date") >= F.col("report_year")), F.lit("retiring"))
              .when(F.col("reporting"), F.lit("reporting")))
    return j.select(*GENERATOR_KEY, "operational_status", reason.alias("reason")).where(F.col("reason").isNotNull())


def run_active_generators(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_generators(clean_generators(read_table(spark, base_dir, "generator_reports"),
                                              ["operational_status", "generator_retirement_date"]),
                             read_table(spark, base_dir, "generator_output"))


def ownership_fractions(own: DataFrame) -> DataFrame:
    """Ownership shares as fractions of one; generator-years filed in percent are divided by 100."""
    o = own.distinct().select(
        "plant_id_eia", strip_numeric_leading_zeros("generator_id").alias("generator_id"),
        "report_year", "owner_utility_id_eia", "fraction_owned")
    key = ["plant_id_eia", "generator_id", "report_year", "owner_utility_id_eia"]
    o = o.groupBy(*key).agg(F.max("fraction_owned").alias("fraction_owned"))
    gy = ["plant_id_eia", "generator_id", "report_year"]
    w = Window.partitionBy(*gy)
    raw_sum = F.sum("fraction_owned").over(w)
    frac = F.when(raw_sum > 1.5, F.col("fraction_owned") / 100.0).otherwise(F.col("fraction_owned"))
    o = o.withColumn("fraction_owned", frac)
    o = o.withColumn("fraction_owned", F.when((F.col("fraction_owned") >= 0) & (F.col("fraction_owned") <= 1),
                                              F.col("fraction_owned")))
    return o.withColumn("share_sum", F.sum("fraction_owned").over(w))


def run_ownership_shares_to_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    return ownership_fractions(read_table(spark, base_dir, "ownership_reports"))


def scale_by_ownership(gens_clean: DataFrame, fractions: DataFrame) -> DataFrame:
    """Per generator-year and owner: an 'owned' row scaled by share and a 'total' row.

    Generators with no owner rows belong wholly to their operator.
    """
    g = gens_clean.select(*GENERATOR_KEY, "utility_id_eia", "capacity_mw")
    o = fractions.select(*GENERATOR_KEY, "owner_utility_id_eia", "fraction_owned", F.lit(True).alias("has_owner"))
    j = g.join(o, GENERATOR_KEY, "left")
    owner = F.when(F.col("has_owner"), F.col("owner_utility_id_eia")).otherwise(F.col("utility_id_eia"))
    frac = F.when(F.col("has_owner"), F.col("fraction_owned")).otherwise(F.lit(1.0))
    rows = F.array(
        F.struct(F.lit("owned").alias("t"), frac.alias("f"), (F.col("capacity_mw") * frac).alias("c")),
        F.struct(F.lit("total").alias("t"), F.lit(1.0).alias("f"), F.col("capacity_mw").alias("c")),
    )
    return j.select(*GENERATOR_KEY, owner.alias("owner_utility_id_eia"), F.inline(rows)).select(
        *GENERATOR_KEY, "owner_utility_id_eia", F.col("t").alias("ownership_record_type"),
        F.col("f").alias("fraction_owned"), F.col("c").alias("capacity_mw"))


def run_scale_by_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    gens = clean_generators(read_table(spark, base_dir, "generator_reports"))
    fr = ownership_fractions(read_table(spark, base_dir, "ownership_reports"))
    return scale_by_ownership(gens, fr)


def plant_part_capacity_rollup(owned: DataFrame, gens_clean: DataFrame) -> DataFrame:
    """Capacity per owner and year at plant, prime mover, fuel and generator levels in one pass.

    One `GROUPING SETS` aggregate: Spark expands each row once per level
    and shuffles once, instead of one job per level.
    """
    attrs = gens_clean.select(*GENERATOR_KEY, "prime_mover_code", "energy_source_code_1")
    d = owned.join(attrs, GENERATOR_KEY, "left")
    d.createOrReplaceTempView("__owned_parts")
    base = "plant_id_eia, report_year, owner_utility_id_eia, ownership_record_type"
    sql = f"""
        SELECT
          CASE WHEN grouping(prime_mover_code) = 0 THEN 'plant_prime_mover'
               WHEN grouping(energy_source_code_1) = 0 THEN 'plant_fuel'
               WHEN grouping(generator_id) = 0 THEN 'plant_gen'
               ELSE 'plant' END AS plant_part,
          {base},
          CASE WHEN grouping(prime_mover_code) = 0 THEN prime_mover_code
               WHEN grouping(energy_source_code_1) = 0 THEN energy_source_code_1
               WHEN grouping(generator_id) = 0 THEN generator_id END AS part_value,
          sum(capacity_mw) AS capacity_mw,
          count(DISTINCT generator_id) AS n_generators
        FROM __owned_parts
        GROUP BY GROUPING SETS (({base}), ({base}, prime_mover_code), ({base}, energy_source_code_1), ({base}, generator_id))
    """
    return d.sparkSession.sql(sql)


def run_plant_part_capacity_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    gens = clean_generators(read_table(spark, base_dir, "generator_reports"))
    fr = ownership_fractions(read_table(spark, base_dir, "ownership_reports"))
    return plant_part_capacity_rollup(scale_by_ownership(gens, fr), gens)


def aggregate_generator_attributes(gens: DataFrame, own: DataFrame, links: DataFrame,
                                   output: DataFrame) -> DataFrame:
    """Pool generator attributes from every table holding the generator key and reduce each field.

    Tables lacking a key column are ignored. Returns 'value' rows (one per key)
    and 'error' rows (one per key and conflicting field).
    """
    fields = {"utility_id_eia": "bigint", "prime_mover_code": "string"}
    pooled = None
    for df in (gens, own, links, output):
        if not {"plant_id_eia", "generator_id"} <= set(df.columns):
            continue
        cols = [F.col("plant_id_eia"), strip_numeric_leading_zeros("generator_id").alias("generator_id")]
        for f, t in fields.items():
            if f not in df.columns:
                cols.append(F.lit(None).cast(t).alias(f))
            elif f == "prime_mover_code":
                cols.append(upper_code(f).alias(f))
            else:
                cols.append(F.col(f).cast(t).alias(f))
        part = df.select(*cols)
        pooled = part if pooled is None else pooled.unionByName(part)
    values, errors = sole_values(pooled, ["plant_id_eia", "generator_id"], list(fields))
    v = values.select(F.lit("value").alias("kind"), "plant_id_eia", "generator_id",
                      F.lit(None).cast("string").alias("field"), "utility_id_eia", "prime_mover_code",
                      F.lit(None).cast("string").alias("values"))
    e = errors.select(F.lit("error").alias("kind"), "plant_id_eia", "generator_id", "field",
                      F.lit(None).cast("bigint").alias("utility_id_eia"),
                      F.lit(None).cast("string").alias("prime_mover_code"), "values")
    return v.unionByName(e)


def run_aggregate_with_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = [read_table(spark, base_dir, n) for n in
         ("generator_reports", "ownership_reports", "boiler_generator_links", "generator_output")]
    return aggregate_generator_attributes(*t)


def utility_plant_associations(plants: DataFrame, gens: DataFrame, own: DataFrame) -> DataFrame:
    """Every distinct utility-plant-year seen in any survey, labelled operator or owner."""
    parts = [
        plants.select("utility_id_eia", "plant_id_eia", "report_year", F.lit(1).alias("op")),
        gens.select("utility_id_eia", "plant_id_eia", "report_year", F.lit(1).alias("op")),
        own.select("utility_id_eia", "plant_id_eia", "report_year", F.lit(1).alias("op")),
        own.select(F.col("owner_utility_id_eia").alias("utility_id_eia"), "plant_id_eia", "report_year",
                   F.lit(0).alias("op")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.dropna(subset=["utility_id_eia", "plant_id_eia", "report_year"])
    return u.groupBy("utility_id_eia", "plant_id_eia", "report_year").agg(
        F.when(F.max("op") == 1, F.lit("operator")).otherwise(F.lit("owner")).alias("role"))


def run_utility_plant_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    return utility_plant_associations(read_table(spark, base_dir, "plant_reports"),
                                      read_table(spark, base_dir, "generator_reports"),
                                      read_table(spark, base_dir, "ownership_reports"))
