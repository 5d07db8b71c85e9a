"""Plan shape of the reports: no Python evaluation and no pairing of rows."""

from __future__ import annotations

import inspect

import pytest

from quire.plans import reports

SKIP = {"ebook_summary_tables", "trimmed_mean_of"}
NAMES = sorted(n for n, f in inspect.getmembers(reports, inspect.isfunction)
               if f.__module__ == reports.__name__ and not n.startswith("_") and n not in SKIP)


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_and_never_pairs_rows(spark, data_dir, name):
    df = getattr(reports, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in plan, f"{name} plans {bad}"
    # Nested-loop joins only ever meet one-row aggregates, or the month x
    # currency grid of the rate table.
    if "BroadcastNestedLoopJoin" in plan:
        assert name in {"build_monthly_fx_table", "frontlist_revenue_bounds", "frontlist_trimmed_rows", "frontlist_trimmed_mean",
                        "revenue_dashboard", "dashboard_display", "approx_ebook_title_units"}, name


def test_scans_prune_columns(spark, data_dir):
    df = reports.title_year_report(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "loaded_at" not in plan and "imprint" not in plan and "author_name" not in plan
