"""Physical plans of the batch analyses: no Python in the plan, filters and
column selections at the Parquet scan."""

from __future__ import annotations

import math
import re

import pytest

from shopsight import jobs, session
from shopsight.sources.tables import load_sales

# Analyses whose plans are checked; jobs that write or stream are left out.
BATCH_JOBS = [
    "customer_metrics",
    "order_value_by_country",
    "customer_ltv_detail",
    "monthly_sales",
    "kpi_trends",
    "mom_kpi_change",
    "yoy_monthly_growth",
    "sales_by_country",
    "product_performance",
    "category_sales",
    "category_trend",
    "cohort_activity",
    "cohort_retention",
    "cohort_revenue",
    "cohort_retention_export",
    "flag_order_rules",
    "order_line_reconciliation",
    "deduplicate_orders",
    "constraint_violations",
    "quarantine_bad_lines",
    "approx_monthly_buyers",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(spark, df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, data_root, scratch, name):
    job = getattr(jobs, name)
    kwargs = {"output_root": scratch} if "output_root" in job.__code__.co_varnames else {}
    plan = _plan(spark, job(spark, f"{data_root}/sf0.001", **kwargs))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(spark, jobs.monthly_revenue(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,Completed)]" in plan
    assert "ReadSchema: struct<order_date:date,order_amount:decimal(12,2),order_status:string>" in plan


def test_customer_grain_join(spark, data_root):
    """Orders are folded per customer before meeting the customers table."""
    plan = _plan(spark, jobs.customer_metrics(spark, f"{data_root}/sf0.001"))
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]


def test_lines_of_the_sales_cube_are_dealt_by_their_number(spark, data_root, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    sf = f"{data_root}/sf0.001"
    tasks = math.ceil(load_sales(spark, sf).order_items.count() / 50)
    assert tasks > 8 and re.search(rf"hashpartitioning\(order_id#\d+L, {tasks}\)", _plan(spark, jobs.sales_cube(spark, sf)))
