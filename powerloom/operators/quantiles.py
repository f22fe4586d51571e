"""Exact weighted quantiles without a one-task window per group.

With distinct values x sorted, each carrying the summed weight w_n of its
rows, and cumulative weight S_n, value n sits at point
(S_n - w_n / 2) / S_total; the q-quantile interpolates x linearly between
the points around q and is clamped to the first and last x outside them.

The cumulative weight is a distributed prefix sum: rows are range-partitioned
on (group, x), so a group holding a third of all rows is spread over many
tasks; each task sums its own slice, per-slice totals (one row per task and
group) give each slice its offset, and the quantile itself is a pair of
`max_by`/`min_by` aggregates around q.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from powerloom.session import cut_lineage


def weighted_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, weight: str,
                       quantiles: Sequence[float], num_slices: int | None = None) -> DataFrame:
    """One row per group and q: (group..., q, value). Null or infinite values and weights are ignored."""
    g = list(group_cols)
    finite = F.col(value).isNotNull() & F.col(weight).isNotNull() & ~F.isnan(value) & ~F.isnan(weight) \
        & (F.abs(value) != float("inf")) & (F.abs(weight) != float("inf"))
    d = df.where(finite).select(*g, F.col(value).cast("double").alias("x"), F.col(weight).cast("double").alias("w"))
    # Equal values merge into one point carrying their summed weight, so the
    # order of tied rows cannot change the result (and duplicates shrink map-side).
    d = d.groupBy(*g, "x").agg(F.sum("w").alias("w"))
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, since a second range shuffle could draw other borders.
    d = cut_lineage(d.repartitionByRange(n, *g, "x").withColumn("__slice", F.spark_partition_id()))
    local_w = Window.partitionBy("__slice", *g).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("__local", F.sum("w").over(local_w))
    slices = d.groupBy(*g, "__slice").agg(F.sum("w").alias("__slice_w"))
    prior = Window.partitionBy(*g).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*g, "__slice", F.coalesce(F.sum("__slice_w").over(prior), F.lit(0.0)).alias("__offset"),
                           F.sum("__slice_w").over(Window.partitionBy(*g)).alias("__total"))
    # One row per (slice, group): at most slices + groups rows, since slices hold
    # contiguous ranges of the group order.
    d = d.join(slices, [*g, "__slice"])
    point = (F.col("__offset") + F.col("__local") - F.col("w") / 2) / F.col("__total")
    d = d.select(*g, "x", point.alias("pt"))
    aggs = [F.min_by("x", "pt").alias("__first"), F.max_by("x", "pt").alias("__last"),
            F.min("pt").alias("__pmin"), F.max("pt").alias("__pmax")]
    for i, q in enumerate(quantiles):
        below = F.col("pt") <= q
        above = F.col("pt") >= q
        aggs += [F.max_by(F.when(below, F.struct("pt", "x")), F.when(below, F.col("pt"))).alias(f"__lo{i}"),
                 F.min_by(F.when(above, F.struct("pt", "x")), F.when(above, F.col("pt"))).alias(f"__hi{i}")]
    a = d.groupBy(*g).agg(*aggs)
    rows = []
    for i, q in enumerate(quantiles):
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        span = hi["pt"] - lo["pt"]
        interp = F.when(span == 0, lo["x"]).otherwise(lo["x"] + (hi["x"] - lo["x"]) * (F.lit(q) - lo["pt"]) / span)
        val = (F.when(F.lit(q) <= F.col("__pmin"), F.col("__first"))
               .when(F.lit(q) >= F.col("__pmax"), F.col("__last"))
               .otherwise(interp))
        rows.append(F.struct(F.lit(float(q)).alias("q"), val.alias("value")))
    out = a.select(*g, F.inline(F.array(*rows)))
    groups = df.select(*g).distinct()
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return groups.select(*g, F.explode(qs).alias("q")).join(out, [*g, "q"], "left")
