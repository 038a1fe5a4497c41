"""Physical plans of the main jobs: no Python in the hot path, no pair explosions, pruned scans."""

import os

import pytest

from orderstar import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = ["clean_staged_rows", "constraint_violations", "dedup_orders", "orders_analytics",
            "revenue_by_region", "top_products", "quality_profile", "file_quality_scorecard",
            "order_status_history", "late_updates", "load_counts", "name_conflicts", "sampled_audit_rows",
            "parse_export_lines", "delivery_lead_time", "rep_region_matrix", "revenue_rollup_region_rep"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_pair_explosion(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.revenue_by_region(spark, os.path.join(data_dir, "sf0.001")))
    facts_scan = [line for line in text.splitlines() if "order_facts" in line and "ReadSchema" in line]
    assert facts_scan and all("operational_data" not in line and "sales_rep" not in line for line in facts_scan)


def test_dedup_limits_rows_before_the_shuffle(spark, data_dir):
    text = plan_text(jobs.sampled_audit_rows(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text
