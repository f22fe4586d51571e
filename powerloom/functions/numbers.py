"""Numeric column expressions: bounds, unit repairs and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_outside(c, lower=None, upper=None) -> Column:
    """Null a value outside the inclusive bounds; a missing bound is open."""
    c = _col(c)
    bad = F.lit(False)
    if lower is not None:
        bad = bad | (c < F.lit(lower))
    if upper is not None:
        bad = bad | (c > F.lit(upper))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c.cast("double"))


def convert_units(c, multiplier: float = 1.0, adder: float = 0.0) -> Column:
    return _col(c) * F.lit(multiplier) + F.lit(adder)


def rescale_above(c, threshold: float, divisor: float = 1000.0) -> Column:
    """Divide values above `threshold` (e.g. kW filed as MW) by `divisor`."""
    c = _col(c)
    return F.when(c > F.lit(threshold), c / F.lit(divisor)).otherwise(c)


def safe_divide(num, den) -> Column:
    """num / den, null when den is 0 or null (never an error or infinity)."""
    return F.try_divide(_col(num), F.when(_col(den) != 0, _col(den)))


def correct_units(c, conversions: list[float], valid_range: tuple[float | None, float | None]) -> Column:
    """Repair unit errors: keep in-range values, else apply the first conversion factor that lands
    the value in range; values no conversion rescues become null."""
    c = _col(c)
    lo, hi = valid_range

    def inside(x):
        ok = x.isNotNull()
        if lo is not None:
            ok = ok & (x >= F.lit(lo))
        if hi is not None:
            ok = ok & (x <= F.lit(hi))
        return ok

    out = F.when(inside(c), c)
    for factor in conversions:
        converted = c * F.lit(factor)
        out = out.when(inside(converted), converted)
    return out
