"""Reading the filed tables.

Tables are single Parquet datasets named after the filing they hold. Readers
never collect; they return lazy DataFrames so Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table `name` under `base_dir` (a folder of `<name>.parquet`)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one filed table, optionally projecting columns at the scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, d).plant_reports`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
