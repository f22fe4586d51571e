"""Column expressions that clean free text.

All are `Column -> Column` and run inside whole-stage codegen, except the
Unicode decomposition in `normalize_ascii`, which Spark SQL lacks and which
therefore runs as one Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regex classes: \p{Cc} is the Unicode control category (tab, CR, NUL ...);
# white space also covers the Unicode space separators such as the
# non-breaking space.
_CONTROL = r"\p{Cc}"
_SPACE_RUN = r"[\s\p{Z}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def simplify_text(c) -> Column:
    """Control characters to spaces, lower case, one space per white-space run, trimmed.

    Nulls stay null; a value of only spaces becomes the empty string. Accents
    and other characters are kept.
    """
    c = _col(c)
    out = F.regexp_replace(c, _CONTROL, " ")
    out = F.lower(out)
    out = F.regexp_replace(out, _SPACE_RUN, " ")
    return F.trim(out)


@F.pandas_udf(StringType())
def _nfkd_ascii(s: pd.Series) -> pd.Series:
    """NFKD decomposition, then every non-ASCII code point dropped."""
    return s.map(
        lambda v: None if v is None else
        unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii"),
        na_action="ignore",
    )


def normalize_ascii(c, drop_chars: str = "$?={}", nullable: bool = False) -> Column:
    """Canonical ASCII form of a name.

    Decomposes to NFKD and keeps ASCII only, lower-cases, removes `drop_chars`
    and the control codes 0x00 and 0x02, collapses white space and trims.
    A null becomes the empty string unless `nullable`.
    """
    c = _col(c)
    out = F.lower(_nfkd_ascii(c))
    pattern = "[" + "".join("\\" + ch for ch in drop_chars) + "\\x00\\x02]"
    out = F.regexp_replace(out, pattern, "")
    out = F.trim(F.regexp_replace(out, r"\s+", " "))
    return out if nullable else F.coalesce(out, F.lit(""))


def snake_case(c) -> Column:
    """Lower-case, trim, drop symbols other than `_`, white-space runs to `_`."""
    c = _col(c)
    out = F.trim(F.lower(c))
    out = F.regexp_replace(out, r"[^\p{L}\p{N}_\s]", "")
    return F.regexp_replace(out, r"\s+", "_")


def sentinel_to_null(c) -> Column:
    """Empty, all-blank or dots-only placeholders (such as ".") become null."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*(\.+)?\s*$"), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c) -> Column:
    """Trimmed text, with the empty string as null."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def upper_code(c) -> Column:
    """A code trimmed and upper-cased; empty becomes null."""
    return blank_to_null(F.upper(_col(c)))


def strip_numeric_leading_zeros(c) -> Column:
    """Trim an id and drop leading zeros of all-digit ids ('01' -> '1', '0A1' stays)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^0+\d+$"), F.regexp_replace(t, r"^0+", "")).otherwise(t)


def zip5(c) -> Column:
    """Five-digit zip code, or null when the value cannot be one.

    Drops a decimal point and what follows, removes white space, nulls values
    with any other non-digit (ZIP+4 included), empty values and values longer
    than five digits, left-pads with zeros and nulls '00000'.
    """
    out = F.regexp_replace(_col(c), r"\.\d*", "")
    out = F.regexp_replace(out, r"\s+", "")
    padded = F.lpad(out, 5, "0")
    return (
        F.when(out.rlike(r"[^0-9]") | (out == "") | (F.length(out) > 5), F.lit(None).cast("string"))
        .when(padded == "00000", F.lit(None).cast("string"))
        .otherwise(padded)
    )


def title_case(c) -> Column:
    """Trim and capitalize each word."""
    return F.initcap(F.trim(_col(c)))


def clean_supplier_name(c) -> Column:
    """Trimmed, lower-cased, single-spaced, without trailing commas."""
    out = F.regexp_replace(F.lower(_col(c)), r"\s+", " ")
    out = F.regexp_replace(F.trim(out), r"[,\s]+$", "")
    return F.trim(out)


def first_number(c) -> Column:
    """First signed decimal number found in free text, as a double (null when there is none)."""
    found = F.regexp_extract(_col(c), r"([-+]?\d*\.?\d+)", 1)
    return F.when(found == "", F.lit(None).cast("double")).otherwise(found.try_cast("double"))


def zero_pad_numeric(c, n_digits: int) -> Column:
    """Left-pad an all-digit id to `n_digits`; null for non-digit, too-long or all-zero ids."""
    t = F.regexp_replace(F.trim(_col(c)), r"\.0+$", "")
    padded = F.lpad(t, n_digits, "0")
    bad = ~t.rlike(r"^\d+$") | (F.length(t) > n_digits) | (padded == "0" * n_digits)
    return F.when(bad, F.lit(None).cast("string")).otherwise(padded)


def categorize(c, categories: dict, unknown=None, nullable_category: str | None = None) -> Column:
    """Map spellings to categories: `categories` is {category: [spellings...]} on simplified text.

    Values matching no spelling become `unknown` (null by default); a category
    named `nullable_category` (such as an explicit "not available") also maps
    to null.
    """
    items = []
    for cat, spellings in categories.items():
        for sp in spellings:
            items += [F.lit(sp), F.lit(None).cast("string") if cat == nullable_category else F.lit(cat)]
    lookup = F.create_map(*items)
    key = simplify_text(c)
    fallback = F.lit(None).cast("string") if unknown is None else F.lit(unknown)
    return F.when(F.map_contains_key(lookup, key), F.try_element_at(lookup, key)).otherwise(fallback)


def phone_number(area, exchange, number) -> Column:
    """Three filed phone parts joined as NNN-NNN-NNNN, null unless all parts are digits of the right length."""
    parts = [F.regexp_replace(F.trim(_col(p).cast("string")), r"\.0+$", "") for p in (area, exchange, number)]
    ok = parts[0].rlike(r"^\d{3}$") & parts[1].rlike(r"^\d{3}$") & parts[2].rlike(r"^\d{4}$")
    return F.when(ok, F.concat_ws("-", *parts))
