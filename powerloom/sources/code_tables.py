"""Static code tables published as small dimension tables, and code-to-label mapping."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.functions.codes import (DELIVERY_FUEL_GROUP, GENERATOR_STATUS_CODES, NERC_REGIONS, OPERATIONAL_STATUS,
                                       PRIME_MOVER_CODES, map_literal)

# Labels of the prime mover codes.
PRIME_MOVER_LABELS = {
    "ST": "steam turbine", "CT": "combined cycle combustion turbine part", "CA": "combined cycle steam part",
    "CS": "combined cycle single shaft", "CC": "combined cycle total unit", "GT": "combustion gas turbine",
    "IC": "internal combustion engine", "HY": "hydraulic turbine", "PS": "hydraulic turbine reversible",
    "WT": "wind turbine onshore", "WS": "wind turbine offshore", "PV": "photovoltaic", "BA": "battery storage",
    "FC": "fuel cell", "OT": "other",
}


def code_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The code tables used by the cleaning jobs, as DataFrames of (code, label)."""
    return {
        "prime_movers": spark.createDataFrame([(c, PRIME_MOVER_LABELS.get(c)) for c in PRIME_MOVER_CODES],
                                              "code string, label string"),
        "operational_status": spark.createDataFrame(
            [(c, OPERATIONAL_STATUS.get(c)) for c in GENERATOR_STATUS_CODES], "code string, label string"),
        "delivery_fuel_groups": spark.createDataFrame(list(DELIVERY_FUEL_GROUP.items()), "code string, label string"),
        "nerc_regions": spark.createDataFrame([(r, r) for r in NERC_REGIONS], "code string, label string"),
    }


def publish_code_tables(spark: SparkSession, out_dir: str) -> list[str]:
    """Write every code table under `out_dir`, replacing earlier copies; returns the table names."""
    tables = code_tables(spark)
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return sorted(tables)


def label_map(c, mapping: dict, null_value: str | None = None) -> Column:
    """Label of a code from a small mapping; unknown codes get `null_value`."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.try_element_at(map_literal(mapping), c)
    return out if null_value is None else F.coalesce(out, F.lit(null_value))
