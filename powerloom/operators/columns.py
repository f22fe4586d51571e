"""Table-level cleaning steps: column naming, invalid-row drops, axis folding, sign conventions
and declarative step pipelines."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snake_label(label: str) -> str:
    """A filed column label as a snake-case name ('Plant Code (EIA)' -> 'plant_code_eia')."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", label.strip().lower())
    return re.sub(r"_+", "_", s).strip("_")


def simplify_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case label (metadata only, no data pass)."""
    return df.toDF(*[snake_label(c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def organize_columns(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Put the given (key) columns first, keeping the rest in their order."""
    head = [c for c in first if c in df.columns]
    return df.select(*head, *[c for c in df.columns if c not in head])


def drop_invalid_rows(df: DataFrame, checks: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Drop rows in which every checked column is invalid; `checks` maps a column to a validity test."""
    any_valid = F.lit(False)
    for col, valid in checks.items():
        any_valid = any_valid | F.coalesce(valid(F.col(col)), F.lit(False))
    return df.where(any_valid)


def not_null_or_zero(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def combine_axis_columns(df: DataFrame, axes: Sequence[str], new_axis: str) -> DataFrame:
    """Fold several dimension columns into one; a row with two or more set fails the job."""
    n_set = sum(F.when(F.col(a).isNotNull(), 1).otherwise(0) for a in axes)
    folded = F.when(n_set > 1, F.raise_error(F.lit(f"several of {list(axes)} are set in one row"))) \
        .otherwise(F.coalesce(*[F.col(a) for a in axes]))
    return df.withColumn(new_axis, folded.cast("string")).drop(*axes)


def apply_sign_conventions(df: DataFrame, value_cols: Sequence[str], negate_when: Column) -> DataFrame:
    """Negate the value columns where `negate_when` holds (credits, retirements) so amounts add up."""
    sign = F.when(negate_when, F.lit(-1.0)).otherwise(F.lit(1.0))
    return df.withColumns({c: F.col(c) * sign for c in value_cols})


def apply_steps(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Run configured cleaning steps in order (each a DataFrame -> DataFrame function)."""
    for step in steps:
        df = df.transform(step)
    return df


def column_step(columns: Sequence[str], fn: Callable[[Column], Column]) -> Callable[[DataFrame], DataFrame]:
    """A step applying one column function to several columns in a single projection."""
    def step(df: DataFrame) -> DataFrame:
        return df.withColumns({c: fn(F.col(c)) for c in columns if c in df.columns})
    return step
