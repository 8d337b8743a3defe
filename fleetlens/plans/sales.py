"""Sales jobs over the deal sheet and the proposals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import forecast as fc
from fleetlens.operators import pricing
from fleetlens.operators import sales as sa
from fleetlens.plans.common import job_output, load
from fleetlens.sources.tables import replace_table


def deals_by_status(spark: SparkSession, root: str, statuses=sa.DEFAULT_STATUSES) -> DataFrame:
    (deals,) = load(spark, root, "deals")
    return sa.pipeline_by_status(deals, statuses)


def deals_by_industry(spark: SparkSession, root: str, industries=sa.DEFAULT_INDUSTRIES) -> DataFrame:
    (deals,) = load(spark, root, "deals")
    return sa.pipeline_by_industry(deals, industries)


def win_share_by_industry(spark: SparkSession, root: str) -> DataFrame:
    proposals, customers = load(spark, root, "proposals", "customers")
    return sa.win_share_by_industry(proposals, customers)


def deals_by_rep(spark: SparkSession, root: str) -> DataFrame:
    (deals,) = load(spark, root, "deals")
    return sa.deals_by_rep(deals)


def deals_by_month(spark: SparkSession, root: str, statuses=sa.DEFAULT_STATUSES) -> DataFrame:
    (deals,) = load(spark, root, "deals")
    return sa.deals_by_month(deals, statuses)


def sales_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The weekly sales report, rebuilt from the deal sheet and replacing the previous one."""
    (deals,) = load(spark, root, "deals")
    return replace_table(sa.sales_report(deals), job_output(spark, "sales_report", out))


def deal_win_forecast(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Win probability and expected value of every open proposal (logistic regression)."""
    proposals, customers = load(spark, root, "proposals", "customers")
    return fc.forecast_open_proposals(proposals, customers, threshold)


def price_demand_curve(spark: SparkSession, root: str) -> DataFrame:
    proposals, customers = load(spark, root, "proposals", "customers")
    return pricing.price_demand_curve(proposals, customers)
