"""Hourly emissions submissions consumed as a stream.

Submissions arrive in any order and restate earlier unit-hours. Each
micro-batch is merged into a stored table keyed by unit-hour with
`foreachBatch`: the batch is reduced to its latest submission per key, the
month partitions it touches are read back, merged with latest-wins, and
rewritten with dynamic partition overwrite. Latest-wins is idempotent, so a
batch replayed after a failure (Spark re-delivers uncommitted epochs from the
checkpoint) leaves the table unchanged, and nothing is double counted.

A daily per-plant totals table is maintained the same way, recomputed for
the touched months from the deduplicated unit-hours rather than incremented.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.plans.emissions import UNIT_HOUR
from powerloom.session import checkpoint_root, scratch_path
from powerloom.sources.store import upsert

STREAM_COLUMNS = ["submitted_at", "gross_load_mw", "heat_content_mmbtu", "co2_mass_tons", "so2_mass_lbs",
                  "nox_mass_lbs"]


def merge_latest(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch into the stored unit-hour table; returns the touched months' merged rows."""
    rows = batch.select(*UNIT_HOUR, *STREAM_COLUMNS).withColumn("op_month", F.trunc("op_date", "month"))
    order = [-F.unix_micros("submitted_at")] + [F.col(c) for c in STREAM_COLUMNS if c != "submitted_at"]
    return upsert(spark, rows, table_dir, UNIT_HOUR, order, "op_month")


def daily_plant_totals(unit_hours: DataFrame) -> DataFrame:
    """Per plant and local day: distinct unit-hours and sums of the measures (null when all null)."""
    return unit_hours.groupBy("plant_id_epa", "op_date").agg(
        F.count(F.lit(1)).alias("n_unit_hours"),
        F.sum("co2_mass_tons").alias("co2_mass_tons"), F.sum("so2_mass_lbs").alias("so2_mass_lbs"),
        F.sum("nox_mass_lbs").alias("nox_mass_lbs"), F.sum("heat_content_mmbtu").alias("heat_content_mmbtu"))


def start_emissions_upsert(spark: SparkSession, source_dir: str, file_glob: str, table_dir: str,
                           checkpoint_dir: str, daily_dir: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Start the streaming upsert of emissions submissions from what `file_glob` matches in `source_dir`: Parquet files or folders of them.

    Each batch rewrites the months that it touches. A backlog is therefore taken
    as one batch, unless `max_files_per_trigger` cuts it: in many batches, the
    work would grow with the square of its size.
    """
    source = os.path.join(source_dir, file_glob)
    schema = spark.read.parquet(source).schema
    # A stream takes a path without wildcards for a folder; as a pattern, it may also be a single file.
    source = f"{source[:-1]}[{source[-1]}]" if source[-1].isalnum() else source
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        merged = merge_latest(batch.sparkSession, batch, table_dir)
        if daily_dir is not None:
            totals = daily_plant_totals(merged).withColumn("op_month", F.trunc("op_date", "month"))
            (totals.repartition("op_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("op_month").parquet(daily_dir))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(spark: SparkSession, base_dir: str, daily: bool):
    checkpoint_root(spark)
    root = scratch_path(spark, "emissions_stream")
    table_dir, daily_dir = os.path.join(root, "unit_hours"), os.path.join(root, "daily")
    q = start_emissions_upsert(spark, base_dir, "unit_emissions_hourly.parquet", table_dir,
                               os.path.join(root, "checkpoint"), daily_dir if daily else None)
    q.awaitTermination()
    return table_dir, daily_dir


def run_emissions_stream_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    table_dir, _ = _run(spark, base_dir, daily=False)
    return spark.read.parquet(table_dir).select(*UNIT_HOUR, "submitted_at", "gross_load_mw", "heat_content_mmbtu",
                                                "co2_mass_tons")


def run_emissions_stream_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    _, daily_dir = _run(spark, base_dir, daily=True)
    return spark.read.parquet(daily_dir).drop("op_month")
