"""Aggregation building blocks.

All reducers here are declarative Spark aggregates, so a `groupBy` using them
is planned as a partial (map-side) aggregate followed by one shuffle of the
partial results: a key that holds a third of all rows still costs one small
row per map task, never one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Three kinds of sums appear in filings; each is explicit here.

def sum_nonnull(c) -> Column:
    """Sum of non-null values; null when all are null (Spark's `sum`)."""
    return F.sum(_col(c))


def sum_strict(c) -> Column:
    """Sum that is null as soon as any contributing value is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def sum_or_zero(c) -> Column:
    """Sum of non-null values; 0 when all are null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def weighted_mean(x, w) -> Column:
    """sum(x*w) / sum(w over rows where x is not null); null for a zero or empty weight."""
    x, w = _col(x), _col(w)
    num = F.sum(x * w)
    den = F.sum(F.when(x.isNotNull(), w))
    return F.try_divide(num, F.when(den != 0, den))


def weighted_mean_both(x, w) -> Column:
    """Weighted mean over rows where both value and weight are non-null."""
    x, w = _col(x), _col(w)
    both = x.isNotNull() & w.isNotNull()
    num = F.sum(F.when(both, x * w))
    den = F.sum(F.when(both, w))
    return F.try_divide(num, F.when(den != 0, den))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first by `order` (ascending).

    Implemented as `min(struct(order..., payload...))` so it aggregates map-side
    instead of ranking every row of a key in one task. Include enough `order`
    terms for a total order; remaining payload columns break any leftover tie
    deterministically.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    payload = [F.col(c).alias(c) for c in columns]
    packed = F.struct(*order_fields, F.struct(*payload).alias("__p"))
    out = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return out.select(*keys, *[F.col("__best.__p")[c].alias(c) for c in columns])


def distinct_sorted_join(c, sep: str = ",") -> Column:
    """Distinct non-null values of a group, sorted and joined (bounded by distinct count)."""
    return F.array_join(F.array_sort(F.collect_set(_col(c))), sep)
