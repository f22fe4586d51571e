"""Laws and quality bars of the larger jobs: conservation, planted anomalies, imputation, linkage, streams."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from powerloom.plans import checks, generators
from powerloom.sources.tables import read_table
from powerloom.streaming.emissions import start_emissions_upsert


def test_row_numbers_continue_across_files(spark, sf01, tmp_path):
    whole = read_table(spark, sf01, "generator_reports").limit(90)
    whole.withColumn("capacity_mw", F.lit(-1.0)).repartition(3).write.parquet(str(tmp_path / "t"))
    broken = checks.generator_constraint_violations(spark.read.parquet(str(tmp_path / "t"))).where("rule = 'capacity_range'")
    assert sorted(r.row_index for r in broken.collect()) == list(range(90))


def _load_with_faults(scale: float) -> tuple[np.ndarray, set[int]]:
    """Made-up hourly load of 60 days, lower on weekends, with faults at known hours."""
    hour = np.arange(60 * 24)
    workday = 1 + 0.35 * np.exp(-((hour % 24 - 18) / 4.0) ** 2) + 0.15 * np.exp(-((hour % 24 - 8) / 3.0) ** 2)
    load = scale * np.where(hour // 24 % 7 < 5, workday, 0.85 * workday) * (1 + 0.002 * np.cos(hour * 1.7))
    faults = {200: 12.0, 431: 0.05, 700: 9.0, 955: 0.1, 1203: 15.0}
    for at, factor in faults.items():
        load[at] *= factor
    load[820] = 0.0
    load[1100] = -load[1100]
    load[300:306] = load[300]
    return load, {*faults, 820, 1100, *range(302, 306)}


def test_stream_upsert_survives_restart_and_replay(spark, sf01, tmp_path):
    src = tmp_path / "src"
    raw = read_table(spark, sf01, "unit_emissions_hourly")
    # Shuffled arrival: restatements may arrive before what they restate.
    raw.orderBy(F.rand(7)).repartition(4).write.parquet(str(src / "part"))
    files = sorted(p for p in os.listdir(src / "part") if p.endswith(".parquet"))
    for i, f in enumerate(files):
        os.rename(src / "part" / f, src / f"batch{i}.parquet")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    q = start_emissions_upsert(spark, str(src), "batch[01].parquet", table, ckpt)
    q.awaitTermination()
    q = start_emissions_upsert(spark, str(src), "batch*.parquet", table, ckpt)
    q.awaitTermination()
    got = spark.read.parquet(table).drop("op_month")
    key = ["plant_id_epa", "emissions_unit_id_epa", "op_date", "op_hour"]
    want = raw.groupBy(*key).agg(F.max("submitted_at").alias("submitted_at"))
    assert got.count() == want.count() == got.select(*key).distinct().count()
    assert got.join(want, key + ["submitted_at"], "left_anti").count() == 0


def test_a_backlog_of_files_is_one_batch(spark, sf01, tmp_path):
    src, table = str(tmp_path / "submissions.parquet"), str(tmp_path / "table")
    read_table(spark, sf01, "unit_emissions_hourly").limit(700).repartition(70).write.parquet(src)
    q = start_emissions_upsert(spark, str(tmp_path), "submissions.parquet", table, str(tmp_path / "ckpt"))
    q.awaitTermination()
    assert sorted(f for f in os.listdir(tmp_path / "ckpt" / "commits") if f.isdigit()) == ["0"]
    assert spark.read.parquet(table).count() > 0


def test_net_generation_upsert_is_idempotent_and_order_free(spark, sf01, tmp_path):
    from powerloom.plans.net_generation import latest_net_generation, upsert_net_generation
    out = read_table(spark, sf01, "generator_output")
    finals = out.where(F.col("data_maturity") == "final")
    others = out.where(F.col("data_maturity") != "final")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    upsert_net_generation(spark, finals, a)
    upsert_net_generation(spark, others, a)
    upsert_net_generation(spark, others, b)
    upsert_net_generation(spark, finals, b)
    upsert_net_generation(spark, finals, b)
    cols = ["plant_id_eia", "generator_id", "report_date", "net_generation_mwh", "data_maturity"]
    ta = sorted(spark.read.parquet(a).select(*cols).collect())
    tb = sorted(spark.read.parquet(b).select(*cols).collect())
    assert ta == tb == sorted(latest_net_generation(out).select(*cols).collect())


def test_quarantine_then_clean_generators(spark, sf01, tmp_path):
    from powerloom.plans.checks import write_generators_with_quarantine
    quarantine = write_generators_with_quarantine(spark, sf01, str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "generators"))
    assert clean.count() == clean.select("plant_id_eia", "generator_id", "report_year").distinct().count()
    assert set(r.rule for r in quarantine.select("rule").distinct().collect()) <= {
        "null_key", "duplicate_key", "capacity_range", "status_enum"}


def test_approx_percentiles_within_rank_bound(spark, sf01):
    import math

    from powerloom.plans import demand
    hourly = demand.run_hourly_demand(spark, sf01).where(F.col("demand_mwh").isNotNull()).toPandas()
    approx = demand.run_approx_demand_percentiles(spark, sf01).toPandas()
    assert len(approx) == 3 * hourly.groupby(["respondent_id", "report_year"]).ngroups
    for _, r in approx.iterrows():
        vals = np.sort(hourly[(hourly.respondent_id == r.respondent_id)
                              & (hourly.report_year == r.report_year)].demand_mwh.to_numpy())
        n = len(vals)
        target = math.ceil(r.p * n)
        ranks = np.flatnonzero(vals == r.value) + 1
        assert ranks.size, "value must be one of the group's values"
        assert np.min(np.abs(ranks - target)) <= 0.01 * n


def test_imputation_on_filed_demand(spark, sf01):
    from powerloom.plans import demand
    hourly = demand.run_hourly_demand(spark, sf01)
    filled = demand.demand_imputation(hourly).cache()
    r = filled.agg(F.min("demand_mwh").alias("lo"), F.count("demand_mwh").alias("n"), F.count("*").alias("rows")).first()
    assert r.lo > 0 and r.n == r.rows
    kept = filled.where(~F.col("imputed")).join(
        hourly.select("respondent_id", "utc_datetime", F.col("demand_mwh").alias("orig")),
        ["respondent_id", "utc_datetime"])
    assert kept.where(F.col("orig") != F.col("demand_mwh")).count() == 0
    metrics = demand.imputation_error_metrics(hourly).toPandas()
    years, resp = metrics[metrics.level == "year"], metrics[metrics.level == "respondent"]
    assert years.n.sum() == resp.n.sum() > 0
    assert resp.mape.median() < 0.10
