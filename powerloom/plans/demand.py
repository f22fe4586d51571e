"""Hourly planning-area demand: reshaping to UTC, summaries, screening and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.functions.codes import DEMAND_TZ_OFFSET_HOURS, lookup
from powerloom.functions.numbers import safe_divide
from powerloom.operators.aggregate import keep_first
from powerloom.operators import timeseries as ts
from powerloom.operators.temporal import fill_years
from powerloom.plans import utilities
from powerloom.sources.tables import read_table

KEY = "respondent_id"
TS = "utc_datetime"
VAL = "demand_mwh"


def hourly_demand(wide: DataFrame) -> DataFrame:
    """Daily rows of 24 local standard-time hours become one UTC-stamped row per respondent-hour.

    An unknown time zone code fails the job as soon as it is evaluated
    (`raise_error` inside the projection, no extra pass). Exact repeated rows
    need no separate pass: their hours tie on every ordering term, so the
    one-row-per-hour aggregate collapses them. Respondent-years whose values
    sum below zero are filed with a flipped sign and are negated.
    """
    hours = [f"hour{h:02d}" for h in range(1, 25)]
    tz = F.upper(F.trim("timezone"))
    offset = lookup(DEMAND_TZ_OFFSET_HOURS, tz)
    offset = F.when(offset.isNull(), F.raise_error(F.concat(F.lit("unknown time zone code: "), F.col("timezone")))) \
        .otherwise(offset)
    local_date = F.to_date(F.regexp_extract("report_date", r"^\s*(\d{1,2}/\d{1,2}/\d{4})", 1), "M/d/yyyy")
    # Dates and offsets are parsed once per daily row, before the 24-way unpivot.
    d = wide.select(KEY, "report_year", local_date.alias("local_date"), offset.cast("int").alias("offset"), *hours)
    d = d.select(KEY, "report_year", "local_date", "offset",
                 F.inline(F.array(*[F.struct(F.lit(i).alias("hour"), F.col(h).alias(VAL))
                                    for i, h in enumerate(hours)])))
    utc = F.to_timestamp(F.col("local_date")) + F.make_dt_interval(F.lit(0), F.col("hour") - F.col("offset"))
    d = d.select(KEY, "report_year", utc.alias(TS), VAL, "local_date", "hour")
    d = keep_first(d, [KEY, TS], [F.col("local_date"), F.col("hour"), F.col(VAL)], ["report_year", VAL])
    sums = d.groupBy(KEY, "report_year").agg(F.sum(VAL).alias("__total"))
    d = d.join(sums, [KEY, "report_year"])
    flipped = F.when(F.col("__total") < 0, -F.col(VAL)).otherwise(F.col(VAL))
    return d.select(KEY, "report_year", TS, flipped.alias(VAL))


def run_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_demand(read_table(spark, base_dir, "demand_hourly_wide"))


def missing_demand_days(wide: DataFrame) -> DataFrame:
    """Respondent-years that lack one or more calendar days, with the count missing."""
    local_date = F.to_date(F.regexp_extract("report_date", r"^\s*(\d{1,2}/\d{1,2}/\d{4})", 1), "M/d/yyyy")
    days = wide.select(KEY, "report_year", local_date.alias("d")).distinct()
    n = days.groupBy(KEY, "report_year").agg(F.count(F.lit(1)).alias("n_days"))
    expected = F.datediff(F.make_date(F.col("report_year") + 1, F.lit(1), F.lit(1)),
                          F.make_date("report_year", F.lit(1), F.lit(1)))
    return n.select(KEY, "report_year", (expected - F.col("n_days")).alias("n_missing_days")) \
        .where(F.col("n_missing_days") > 0)


def run_missing_demand_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_demand_days(read_table(spark, base_dir, "demand_hourly_wide"))


def annual_demand_summary(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy(KEY, "report_year").agg(
        F.sum(VAL).alias("demand_mwh"), F.max(VAL).alias("peak_demand_mw"), F.avg(VAL).alias("mean_demand_mw"),
        F.count(VAL).alias("n_hours"))


def run_annual_demand_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return annual_demand_summary(run_hourly_demand(spark, base_dir))


# Percentiles reported by the approximate screen; relative error 1/accuracy.
SCREEN_PERCENTILES = [0.01, 0.5, 0.99]
PERCENTILE_ACCURACY = 10000


def approx_demand_percentiles(hourly: DataFrame) -> DataFrame:
    """Approximate percentiles per respondent-year with a mergeable sketch (partial aggregation)."""
    v = hourly.where(F.col(VAL).isNotNull())
    agg = v.groupBy(KEY, "report_year").agg(
        F.percentile_approx(VAL, SCREEN_PERCENTILES, PERCENTILE_ACCURACY).alias("vals"))
    return agg.select(KEY, "report_year", F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in SCREEN_PERCENTILES]).alias("p"), F.col("vals").alias("value"))))


def run_approx_demand_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_demand_percentiles(run_hourly_demand(spark, base_dir))


def respondent_year_grid(wide: DataFrame) -> DataFrame:
    """Every respondent for every report year in the table, with whether it filed that year."""
    # The year list is bounded by the filing span, so it is a scalar subquery
    # (one small array) exploded per respondent rather than a join.
    years = wide.select(F.array_sort(F.collect_set("report_year"))).scalar()
    filed = wide.select(KEY, "report_year").distinct().withColumn("has_data", F.lit(True))
    grid = wide.select(KEY).distinct().select(KEY, F.explode(years).alias("report_year"))
    return grid.join(filed, [KEY, "report_year"], "left").select(
        KEY, "report_year", F.coalesce("has_data", F.lit(False)).alias("has_data"))


def run_respondent_year_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return respondent_year_grid(read_table(spark, base_dir, "demand_hourly_wide"))


def flag_nonpositive(hourly: DataFrame) -> DataFrame:
    return hourly.select(KEY, TS, VAL, (F.col(VAL) <= 0).alias("flagged"))


def run_flag_nonpositive_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_nonpositive(run_hourly_demand(spark, base_dir))


def run_flag_identical_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.flag_identical_runs(run_hourly_demand(spark, base_dir), KEY, TS, VAL)


def run_flag_global_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.flag_global_outliers(run_hourly_demand(spark, base_dir), KEY, TS, VAL)


def coverage_filter(hourly: DataFrame, min_span: int = 100, min_fraction: float = 0.9) -> DataFrame:
    """Null respondent-years (UTC years) covering too few hours or too sparsely; drop empty respondents."""
    d = hourly.select(KEY, TS, VAL, F.year(TS).alias("__y"))
    nn = F.col(VAL).isNotNull()
    stats = d.groupBy(KEY, "__y").agg(
        F.min(F.when(nn, F.col(TS))).alias("t0"), F.max(F.when(nn, F.col(TS))).alias("t1"),
        F.count(VAL).alias("n"))
    span = (F.unix_timestamp("t1") - F.unix_timestamp("t0")) / 3600 + 1
    frac = F.col("n") / span
    bad = (span < min_span) | ((frac > 0) & (frac < min_fraction))
    stats = stats.select(KEY, "__y", F.coalesce(bad, F.lit(True)).alias("__null"))
    j = d.join(stats, [KEY, "__y"], "left")
    out = j.select(KEY, TS, F.when(F.col("__null"), F.lit(None).cast("double")).otherwise(F.col(VAL)).alias(VAL))
    keep = out.where(F.col(VAL).isNotNull()).select(KEY).distinct()
    return out.join(keep, KEY, "left_semi")


def run_demand_coverage_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage_filter(run_hourly_demand(spark, base_dir))


def demand_grid(hourly: DataFrame) -> DataFrame:
    """The hourly values the per-series operators need; they complete each series' grid in its task."""
    return hourly.select(KEY, TS, VAL)


def rolling_median_and_iqr(hourly: DataFrame) -> DataFrame:
    st = ts.rolling_statistics(demand_grid(hourly), KEY, TS, VAL)
    return st.select(KEY, TS, VAL, "rolling_median", "offset", "offset_iqr", "diff", "diff_iqr")


def run_rolling_median_and_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_median_and_iqr(run_hourly_demand(spark, base_dir))


def seasonal_median_prediction(hourly: DataFrame) -> DataFrame:
    st = ts.rolling_statistics(demand_grid(hourly), KEY, TS, VAL)
    return st.select(KEY, TS, "seasonal_offset", "long_median", "prediction", "relative_prediction")


def run_seasonal_median_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_median_prediction(run_hourly_demand(spark, base_dir))


def flag_local_outliers(hourly: DataFrame, upper: float = 3.5, lower: float = 2.5) -> DataFrame:
    st = ts.rolling_statistics(demand_grid(hourly), KEY, TS, VAL).where(F.col(VAL).isNotNull())
    v, p, iqr = F.col(VAL), F.col("prediction"), F.col("offset_iqr")
    hit = (v > p + upper * iqr) | (v < p - lower * iqr)
    return st.select(KEY, TS, VAL, hit.alias("flagged"))


def run_flag_local_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_local_outliers(run_hourly_demand(spark, base_dir))


def flag_double_delta(hourly: DataFrame, multiplier: float = 2.0) -> DataFrame:
    st = ts.rolling_statistics(demand_grid(hourly), KEY, TS, VAL)
    w = Window.partitionBy(KEY).orderBy(TS)
    a = F.col(VAL) - F.lag(VAL, 1).over(w)
    b = F.col(VAL) - F.lead(VAL, 1).over(w)
    iqr = F.col("diff_iqr")
    hit = (F.least(a, b) > multiplier * iqr) | (F.greatest(a, b) < -multiplier * iqr)
    known = a.isNotNull() & b.isNotNull() & iqr.isNotNull()
    out = st.select(KEY, TS, VAL, F.when(known, F.coalesce(hit, F.lit(False))).alias("flagged"))
    return out.where(F.col(VAL).isNotNull())


def run_flag_double_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_double_delta(run_hourly_demand(spark, base_dir))


def run_flag_single_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return ts.flag_single_delta(demand_grid(run_hourly_demand(spark, base_dir)), KEY, TS, VAL)


def flag_anomalous_regions(hourly: DataFrame) -> DataFrame:
    """Anomalous regions around hours flagged by the sign, identical-run and global-outlier rules."""
    runs = ts.flag_identical_runs(hourly, KEY, TS, VAL)
    glob = ts.flag_global_outliers(hourly, KEY, TS, VAL).select(KEY, TS, "flag")
    prior = runs.join(glob, [KEY, TS]).select(
        KEY, TS, VAL,
        F.coalesce((F.col(VAL) <= 0) | F.col("flagged") | F.col("flag").isNotNull(), F.lit(False)).alias("__prior"))
    return ts.flag_anomalous_regions(prior, KEY, TS, VAL, "__prior")


def run_flag_anomalous_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_anomalous_regions(run_hourly_demand(spark, base_dir))


def demand_screen(hourly: DataFrame) -> DataFrame:
    """Full ordered screen of seven rules per respondent; flagged hours are nulled in `demand_mwh`."""
    s = ts.screen(demand_grid(hourly), KEY, TS, VAL)
    return s.where(F.col(VAL).isNotNull()).select(
        KEY, TS, F.col(VAL).alias("demand_mwh_filed"), "flag", F.col("cleaned").alias(VAL))


def run_demand_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_screen(run_hourly_demand(spark, base_dir))


def demand_imputation(hourly: DataFrame, **kwargs) -> DataFrame:
    """Missing and non-positive hourly demand filled by low-rank completion, year by year."""
    from powerloom.operators.impute import impute_hourly
    return impute_hourly(hourly, KEY, TS, VAL, **kwargs)


def run_demand_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_imputation(run_hourly_demand(spark, base_dir))


# Share of present positive values hidden to score the imputation, and its seed.
HOLDOUT_FRACTION = 0.01
HOLDOUT_SEED = 42


def imputation_error_metrics(hourly: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED,
                             **kwargs) -> DataFrame:
    """Hide a fixed random share of present values, impute, and score the filled values against them."""
    from powerloom.operators.impute import holdout, imputation_errors, impute_hourly
    marked = holdout(hourly, KEY, TS, VAL, fraction, seed)
    masked = marked.select(KEY, TS, F.when(F.col("held_out"), F.lit(None).cast("double")).otherwise(F.col(VAL))
                           .alias(VAL))
    filled = impute_hourly(masked, KEY, TS, VAL, **kwargs)
    truth = marked.where(F.col("held_out"))
    return imputation_errors(truth, filled, KEY, TS, VAL)


def run_imputation_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation_error_metrics(run_hourly_demand(spark, base_dir))


def demand_territory_summary(hourly: DataFrame, served: DataFrame, counties: DataFrame) -> DataFrame:
    """Annual demand of each respondent beside the population and area of the counties it serves.

    A county that several respondents serve counts in full for each.
    """
    key = [KEY, "report_year"]
    demand = hourly.groupBy(*key).agg(F.sum(VAL).alias("demand_annual_mwh"))
    territory = served.select(*key, "county_id").distinct().join(counties, "county_id").groupBy(*key).agg(
        F.sum("population").alias("population"), F.sum("land_area_km2").alias("area_km2"))
    return demand.join(territory, key).select(
        *key, "demand_annual_mwh", "population", "area_km2", safe_divide("population", "area_km2").alias("population_density_km2"),
        safe_divide("demand_annual_mwh", "population").alias("demand_annual_per_capita_mwh"),
        safe_divide("demand_annual_mwh", "area_km2").alias("demand_density_mwh_km2"))


def run_demand_territory_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_territory_summary(run_hourly_demand(spark, base_dir), read_table(spark, base_dir, "respondent_counties"),
                                    read_table(spark, base_dir, "counties"))


def state_hourly_demand(hourly: DataFrame, served: DataFrame, counties: DataFrame,
                        state_totals: DataFrame | None = None, mean_overlaps: bool = False) -> DataFrame:
    """Respondent demand split to counties by population, summed per state and hour, scaled to state totals.

    `served` lists (respondent_id, report_year, county_id); `counties` gives
    (county_id, state, population). With `mean_overlaps`, a county served by
    several respondents takes the mean of their allocations instead of the
    sum. With `state_totals` (state, report_year, demand_mwh), each
    state-year's hours are scaled so that they add up to the annual total.
    The split is linear, so a respondent's county shares are summed per state
    before they meet its hours.
    """
    key = [KEY, "report_year"]
    a = served.select(*key, "county_id").distinct().join(counties, "county_id")
    a = a.join(a.groupBy(*key).agg(F.sum("population").alias("__all")), key)
    n = a.groupBy("county_id", "report_year").agg(F.count(F.lit(1) if mean_overlaps else F.lit(None)).alias("__n"))
    a = a.join(n, ["county_id", "report_year"]).withColumn("__share", F.try_divide("population", "__all") / F.greatest("__n", F.lit(1)))
    shares = a.groupBy(*key, "state").agg(F.sum("__share").alias("__share"))
    h = hourly.select(KEY, TS, VAL, F.year(TS).alias("report_year"))
    state = h.join(shares, key).groupBy("state", "report_year", TS).agg(F.sum(F.col(VAL) * F.col("__share")).alias(VAL)) \
        .select("state", TS, VAL, "report_year")
    if state_totals is not None:
        sums = state.groupBy("state", "report_year").agg(F.sum(VAL).alias("__sum"))
        t = state_totals.select("state", "report_year", F.col(VAL).alias("__total"))
        state = (state.join(sums, ["state", "report_year"]).join(t, ["state", "report_year"], "left")
                 .withColumn("scaled_demand_mwh",
                             F.when(F.col("__sum") != 0, F.col(VAL) * F.col("__total") / F.col("__sum")))
                 .drop("__sum", "__total"))
    return state


def run_state_hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly demand per state, scaled to the retail sales of the state's utilities.

    Energy that one company sells and another delivers is filed by both, so
    only bundled and delivered sales count.
    """
    totals = utilities.run_utility_sales(spark, base_dir).where(F.col("service_type").isin("bundled", "delivery")) \
        .groupBy("state", "report_year").agg(F.sum("sales_mwh").alias(VAL))
    return state_hourly_demand(run_hourly_demand(spark, base_dir), read_table(spark, base_dir, "respondent_counties"),
                               read_table(spark, base_dir, "counties"), totals)


def categorize_respondents(respondents: DataFrame, ba_ids: DataFrame, util_ids: DataFrame,
                           priority: str = "balancing_authority") -> DataFrame:
    """Label each respondent's code as a balancing authority or a utility, with a priority when both.

    `respondents` has (respondent_id, eia_code); `ba_ids` and `util_ids` list
    the known ids of each kind. Two left semi-flag joins, one `when`.
    """
    ba = ba_ids.select(F.col(ba_ids.columns[0]).alias("eia_code")).distinct().withColumn("__ba", F.lit(True))
    ut = util_ids.select(F.col(util_ids.columns[0]).alias("eia_code")).distinct().withColumn("__ut", F.lit(True))
    j = respondents.join(ba, "eia_code", "left").join(ut, "eia_code", "left")
    both_first = "balancing_authority" if priority == "balancing_authority" else "utility"
    kind = (F.when(F.col("__ba") & F.col("__ut"), F.lit(both_first))
            .when(F.col("__ba"), F.lit("balancing_authority"))
            .when(F.col("__ut"), F.lit("utility")))
    return j.select(*respondents.columns, kind.alias("respondent_type"))


def respondent_territory(demand: DataFrame, assignments: DataFrame, counties: DataFrame, utility_ids: DataFrame, authority_ids: DataFrame) -> DataFrame:
    """Counties that each demand respondent serves in each year it reports demand, with what kind of company it is.

    Years without an assignment are taken from the nearest year with one
    (`filled_from`). The kind is null for respondents that neither list holds.
    """
    reported = demand.select("respondent_id", "report_year").distinct()
    years = sorted(r["report_year"] for r in reported.select("report_year").distinct().collect() if r["report_year"] is not None)
    served = fill_years(assignments.where("county_id IS NOT NULL").select("respondent_id", "report_year", "county_id").distinct(), ["respondent_id"], years)
    kinds = categorize_respondents(reported.select("respondent_id", F.col("respondent_id").cast("string").alias("eia_code")).distinct(), authority_ids, utility_ids)
    return reported.join(served, ["respondent_id", "report_year"], "left").join(kinds.select("respondent_id", "respondent_type"), "respondent_id") \
        .join(counties.select("county_id", "state", "county", "population"), "county_id", "left") \
        .select("respondent_id", "respondent_type", "report_year", "county_id", "state", "county", "population", "filled_from")


def run_respondent_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = read_table(spark, base_dir, "utility_sales_wide")
    return respondent_territory(read_table(spark, base_dir, "demand_hourly_wide"), read_table(spark, base_dir, "respondent_counties"), read_table(spark, base_dir, "counties"),
                                sales.select(F.col("utility_id_eia").cast("string")), sales.select(F.upper(F.trim("balancing_authority_code"))))
