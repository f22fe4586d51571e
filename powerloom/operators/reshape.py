"""Wide-to-long reshaping.

Unpivots are expressed as `inline(array(struct...))` generators so they stay
inside the scan's codegen stage; no shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december"]


def months_to_rows(df: DataFrame, id_cols: Sequence[str], measures: Sequence[str],
                   drop_all_null: bool = True) -> DataFrame:
    """Columns `<measure>_<month name>` become one row per month (column `month`, 1-12).

    Months whose measures are all null are dropped unless `drop_all_null` is False.
    """
    structs = [
        F.struct(F.lit(i + 1).alias("month"), *[F.col(f"{m}_{name}").alias(m) for m in measures])
        for i, name in enumerate(MONTH_NAMES)
    ]
    out = df.select(*id_cols, F.inline(F.array(*structs)))
    if drop_all_null:
        out = out.where(F.greatest(*[F.col(m).isNotNull() for m in measures]))
    return out


def prefixed_to_rows(df: DataFrame, id_cols: Sequence[str], prefixes: Sequence[str],
                     measures: Sequence[str], label: str, keep_totals: bool = False,
                     total_prefix: str = "total") -> DataFrame:
    """Columns `<prefix>_<measure>` become one row per prefix (column `label`).

    Rows whose measures are all null are kept; the `total` prefix is dropped
    unless `keep_totals`.
    """
    use = [p for p in prefixes if keep_totals or p != total_prefix]
    structs = []
    for p in use:
        fields = [F.lit(p).alias(label)]
        for m in measures:
            name = f"{p}_{m}"
            fields.append((F.col(name) if name in df.columns else F.lit(None).cast("double")).alias(m))
        structs.append(F.struct(*fields))
    return df.select(*id_cols, F.inline(F.array(*structs)))


def suffixed_to_rows(df: DataFrame, id_cols: Sequence[str], value_types: Sequence[str], label: str,
                     expected_dropped: int | None = None) -> DataFrame:
    """Columns `<account>_<value type>` become one row per account with one column per value type.

    Columns that match no value type are dropped; `expected_dropped` asserts
    how many (a schema check, no data pass).
    """
    accounts: dict[str, dict[str, str]] = {}
    used = set(id_cols)
    for c in df.columns:
        for vt in value_types:
            if c.endswith("_" + vt) and c not in id_cols:
                accounts.setdefault(c[: -len(vt) - 1], {})[vt] = c
                used.add(c)
                break
    dropped = [c for c in df.columns if c not in used]
    if expected_dropped is not None and len(dropped) != expected_dropped:
        raise ValueError(f"expected {expected_dropped} unmatched columns, found {dropped}")
    structs = [F.struct(F.lit(acct).alias(label), *[
        (F.col(cols[vt]) if vt in cols else F.lit(None)).cast("double").alias(vt) for vt in value_types])
        for acct, cols in sorted(accounts.items())]
    return df.select(*id_cols, F.inline(F.array(*structs)))
