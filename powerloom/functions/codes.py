"""Code tables and the expressions that apply them.

Code tables are tiny and fixed, so they become map literals evaluated inside
the projection instead of broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from powerloom.functions.strings import upper_code

# Prime mover codes accepted in the generator survey.
PRIME_MOVER_CODES = ["ST", "CT", "CA", "CS", "CC", "GT", "IC", "HY", "PS", "WT", "WS", "PV", "BA", "FC", "OT"]

# Operational status codes allowed by the generator table's field constraint.
GENERATOR_STATUS_CODES = ["OP", "SB", "OS", "OA", "RE", "P", "L", "T", "U", "V", "TS"]

# Status code -> simplified operational status.
OPERATIONAL_STATUS = {
    "OP": "existing", "SB": "existing", "OS": "existing",
    "RE": "retired",
    "P": "proposed", "V": "proposed",
}

# Energy source code -> fuel group of delivered fuel.
DELIVERY_FUEL_GROUP = {
    "BIT": "coal", "SUB": "coal", "LIG": "coal",
    "PC": "petroleum_coke",
    "NG": "natural_gas",
    "DFO": "petroleum", "RFO": "petroleum",
}

# Energy source code -> fuel group for plant fuel mixes.
PLANT_FUEL_GROUP = {
    "BIT": "coal", "SUB": "coal", "LIG": "coal",
    "NG": "natural_gas",
    "DFO": "petroleum", "RFO": "petroleum",
    "NUC": "nuclear",
}

# Reliability regions recognized in region lists; anything else is UNK.
NERC_REGIONS = ["TRE", "SERC", "RFC", "MRO", "WECC", "NPCC", "SPP", "FRCC", "HICC", "ASCC"]

# Demand filing time zone spellings -> standard UTC offset in hours.
DEMAND_TZ_OFFSET_HOURS = {
    "EST": -5, "EDT": -5, "EASTERN": -5,
    "CST": -6, "CDT": -6, "CENTRAL": -6, "CS": -6,
    "MST": -7, "MDT": -7, "MOUNTAIN": -7,
    "PST": -8, "PDT": -8, "PACIFIC": -8,
}

# Physical unit spellings of delivered fuel -> canonical unit.
FUEL_UNITS = {"TONS": "tons", "TON": "tons", "MCF": "mcf", "BARRELS": "barrels", "BAR": "barrels"}


def map_literal(mapping: dict) -> Column:
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup(mapping: dict, key: Column, default=None) -> Column:
    """Value of `key` in a small constant mapping (null, or `default`, when absent)."""
    out = F.try_element_at(map_literal(mapping), key)
    return out if default is None else F.coalesce(out, F.lit(default))


def operational_status(code) -> Column:
    return lookup(OPERATIONAL_STATUS, upper_code(code))


def delivery_fuel_group(code) -> Column:
    return lookup(DELIVERY_FUEL_GROUP, upper_code(code), "other")


def plant_fuel_group(code) -> Column:
    return lookup(PLANT_FUEL_GROUP, upper_code(code), "other")


def fuel_unit(c) -> Column:
    return lookup(FUEL_UNITS, F.upper(F.trim(F.col(c) if isinstance(c, str) else c)))


def nerc_region_norm(c) -> Column:
    """Letter runs upper-cased, unknown ones as UNK, distinct, sorted, joined by '_'."""
    c = F.col(c) if isinstance(c, str) else c
    tokens = F.regexp_extract_all(F.upper(c), F.lit(r"([A-Za-z]+)"), 1)
    known = F.array(*[F.lit(r) for r in NERC_REGIONS])
    mapped = F.transform(tokens, lambda t: F.when(F.array_contains(known, t), t).otherwise(F.lit("UNK")))
    joined = F.array_join(F.array_sort(F.array_distinct(mapped)), "_")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(joined)


def yes_no(c) -> Column:
    """'Y' -> true, 'N' -> false (trimmed, any case), anything else null."""
    c = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(c == "Y", F.lit(True)).when(c == "N", F.lit(False))
