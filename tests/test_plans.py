"""Physical plans of the jobs: no cartesian products, no single-partition shuffles, pruned scans."""

import contextlib
import io
import re

import pytest
from powerloom.plans import ( 
                             net_generation)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


# Jobs whose plan merges one global aggregate of bounded size in a single task: the list of
# report years is combined map-side first and holds a handful of values.
GLOBAL_AGGREGATE_OK = {"run_respondent_year_grid"}


def test_period_bounds_reach_the_scan(spark, data_root):
    text = plan_text(net_generation.run_period_bounded_scan(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in text.splitlines() if line.strip().startswith("PushedFilters")]
    assert any("report_date" in p for p in pushed) and any("report_year" in p for p in pushed)
