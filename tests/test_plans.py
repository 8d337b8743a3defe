"""Physical plans: no cartesian products or nested-loop joins, no per-row Python, pushdown."""

import pytest

from conftest import data_dir
from jobs import job

# Jobs whose plans are checked (the lazy ones: their result is the plan itself).
LAZY_JOBS = [
    "orphan_orders", "units_by_status", "deployed_by_industry", "revenue_summary", "field_units_latest",
    "field_orders_dedup", "late_field_orders", "load_audit_by_file", "field_fleet_reconcile",
    "deployed_units", "reorder_list", "revenue_by_industry", "revenue_by_industry_as_written",
    "expiring_warranties", "proposal_status_share", "warranty_status", "units_by_industry_approx",
    "customer_fleet_summary", "industry_consumables_spend", "unit_consumables_usage",
    "consumable_monthly_demand", "shipping_lag", "unshipped_orders", "deployed_without_warranty",
    "warranty_coverage_by_industry", "warranty_renewal_pipeline", "consumable_stock_cover",
    "null_violations", "bound_violations", "foreign_key_violations", "duplicate_keys",
    "fleet_constraint_report", "cost_schedule", "savings_schedule", "investment_schedule",
    "investment_statement", "best_scenarios", "deals_by_status", "deals_by_industry",
    "win_share_by_industry", "deals_by_rep", "deals_by_month", "segment_projections",
    "top_opportunity", "competitor_landscape", "market_size_by_year", "unit_status_history",
    "monthly_kpi_dashboard", "warranty_gaps", "sql_over_tables", "investment_sensitivity", "investment_returns",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_forbidden_operators(spark, name):
    plan = _plan(job(name)(spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(job("expiring_warranties")(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(end_date), GreaterThanOrEqual(end_date," in plan
    assert "ReadSchema: struct<warranty_id:bigint,unit_id:bigint,end_date:date,warranty_type:string>" in plan


def test_investment_model_needs_no_shuffle(spark):
    for name in ["investment_schedule", "investment_statement", "cost_schedule"]:
        assert "Exchange" not in _plan(job(name)(spark, data_dir("sf0.001")))
