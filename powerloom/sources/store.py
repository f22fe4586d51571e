"""Keyed upserts into Parquet tables partitioned by a coarse column (such as a month).

An upsert reads back only the partitions that the incoming rows touch
(partition pruning), moves stored and incoming rows once, to the tasks that
keep the preferred row per key and write the files, and rewrites just those
partitions with dynamic partition overwrite. Choosing rows by a total preference order makes the upsert
idempotent and independent of arrival order: replaying a batch, or applying
batches in another order, yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from powerloom.operators.aggregate import keep_first
from powerloom.session import scratch_path


ROWS_PER_FILE = 250_000


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert(spark: SparkSession, updates: DataFrame, table_dir: str, key: Sequence[str], order: Sequence[Column],
           partition_col: str) -> DataFrame:
    """Merge `updates` into the table at `table_dir`; returns the rewritten partitions' rows, to be read before the next upsert.

    `order` ranks competing rows of one key (smallest first wins); `updates`
    must already carry `partition_col`, which must be a function of the key.
    """
    payload = [c for c in updates.columns if c not in key and c != partition_col]
    stored, rows = read_if_exists(spark, table_dir), updates
    if stored is not None:
        touched = updates.select(partition_col).distinct()
        rows = stored.join(F.broadcast(touched), partition_col, "left_semi").select(*updates.columns).unionByName(updates)
    largest = rows.groupBy(partition_col).count().agg(F.max("count")).first()[0] or 0
    # Grouped in the order in which files are written, so rows are neither moved nor sorted again.
    dealt = rows.withColumn("__file", F.pmod(F.xxhash64(*key), F.lit(1 + largest // ROWS_PER_FILE))).repartition(partition_col, "__file")
    merged = keep_first(dealt, [partition_col, "__file", *[k for k in key if k != partition_col]], order, payload).select(*updates.columns)

    def write(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
        return spark.read.schema(updates.schema).parquet(path)

    if stored is None:
        return write(merged, table_dir)
    # Files can't be replaced while they are read.
    staged = write(merged, scratch_path(spark, "upsert"))
    write(staged, table_dir)
    return staged
