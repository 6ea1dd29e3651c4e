"""Plan shape: no Python row UDFs or nested-loop joins on fact tables, pruned scans."""

import pytest

from touchcredit.plans import queries as q
from tests.conftest import sf_dir

FACT_JOBS = ["user_sessions", "conversion_touchpoints", "position_based_credit", "attribution_view",
             "channel_roi", "channel_roi_aggregated", "top_conversion_paths", "assisted_conversions",
             "channel_traffic_daily", "event_key_violations", "time_decay_credit", "new_vs_returning_sessions"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_no_python_or_nested_loops(spark, name):
    plan = _plan(getattr(q, name)(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_event_scan_is_pruned(spark):
    plan = _plan(q.assign_event_ids(spark, sf_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "page_url" not in scan and "referrer" not in scan


def test_export_scan_is_pruned(spark):
    plan = _plan(q.coerce_cost(spark, sf_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "Campaign_ID" in scan and "Company" not in scan and "Language" not in scan


def test_session_windows_are_partitioned_by_user(spark):
    plan = _plan(q.user_sessions(spark, sf_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert windows and all("_user" in w.split("],", 1)[1] for w in windows)
