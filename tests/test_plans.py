"""Physical plans stay JVM-side, never multiply rows pairwise, and read only what
they need from the raw value table."""

from __future__ import annotations

import pytest

from alignkit.plans import views

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["country_summary", "dashboard", "site_top20", "pivot_stats",
                                  "concordance_rollup", "facility_discordance_rank",
                                  "user_ous", "weight_sum_check", "value_revision_audit"])
def test_no_python_and_no_pairwise_operators(spark, sf0001, name):
    plan = plan_of(getattr(views, name)(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
    assert not any(op in plan for op in PAIRWISE), plan


def test_raw_value_scan_is_pruned_and_filtered(spark, sf0001):
    plan = plan_of(views.country_summary_filtered(spark, sf0001))
    scans = [line for line in plan.splitlines()
             if "FileScan parquet" in line and "indicator_values" in line]
    assert scans
    for line in scans:
        assert "comment" not in line.split("ReadSchema:")[1]       # column pruning
        assert "period" in line.split("DataFilters:")[1].split("]")[0]  # year filter pushed


def scans_of(df, table: str) -> int:
    """Scans of a table in the plan that ran, reused exchanges not counted."""
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    return sum("FileScan parquet" in line and f"/{table}.parquet" in line for line in final.splitlines())


@pytest.mark.parametrize("name", ["country_summary", "dashboard", "site_top20", "concordance_by_snu2",
                                  "pivot_totals", "facility_discordance_rank", "approx_site_counts",
                                  "weight_sum_check"])
def test_the_raw_values_are_scanned_once(spark, sf0001, name):
    assert scans_of(getattr(views, name)(spark, sf0001), "indicator_values") == 1


def test_the_site_page_reads_neither_emr_values_nor_attributes(spark, sf0001):
    plan = plan_of(views.site_top20(spark, sf0001))
    assert "emr_values" not in plan and "site_attributes" not in plan
