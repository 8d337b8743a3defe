"""Investment model jobs over the ``scenarios`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import investment as inv
from fleetlens.plans.common import job_output, load, run_concurrently
from fleetlens.sources.tables import replace_table


def _scenarios(spark: SparkSession, root: str) -> DataFrame:
    (scenarios,) = load(spark, root, "scenarios")
    return scenarios


def cost_schedule(spark: SparkSession, root: str, horizon: int = 5) -> DataFrame:
    return inv.cost_schedule(_scenarios(spark, root), horizon)


def savings_schedule(spark: SparkSession, root: str, horizon: int = 5) -> DataFrame:
    return inv.savings_schedule(_scenarios(spark, root), horizon)


def investment_schedule(spark: SparkSession, root: str, horizon: int = 5) -> DataFrame:
    return inv.investment_schedule(_scenarios(spark, root), horizon)


def investment_schedule_as_written(spark: SparkSession, root: str, horizon: int = 5) -> DataFrame:
    return inv.investment_schedule(_scenarios(spark, root), horizon, as_written=True)


def investment_statement(spark: SparkSession, root: str, horizon: int = 5) -> DataFrame:
    return inv.investment_statement(_scenarios(spark, root), horizon)


def _model(spark: SparkSession, root: str, out: str | None, as_written: bool) -> DataFrame:
    scenarios = _scenarios(spark, root)
    suffix = "_as_written" if as_written else ""
    base = job_output(spark, f"investment_model{suffix}", out)
    tasks = {
        "schedule": lambda: replace_table(inv.investment_schedule(scenarios, 5, as_written), f"{base}/schedule"),
        "kpis": lambda: replace_table(inv.investment_kpis(scenarios, 5, as_written), f"{base}/kpis"),
    }
    if not as_written:
        tasks["statement"] = lambda: replace_table(inv.investment_statement(scenarios, 5), f"{base}/statement")
    return run_concurrently(tasks)["kpis"]


def investment_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Schedule, statement and KPI tables for every scenario; returns the KPIs."""
    return _model(spark, root, out, as_written=False)


def investment_model_as_written(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The KPIs exactly as the original workbook's formulas compute them."""
    return _model(spark, root, out, as_written=True)


def best_scenarios(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return inv.best_scenarios(_scenarios(spark, root), k)


def investment_sensitivity(spark: SparkSession, root: str, percent: float = 10) -> DataFrame:
    return inv.investment_sensitivity(_scenarios(spark, root), percent)


def investment_returns(spark: SparkSession, root: str, discount_rate: float = 0.1, horizon: int = 5) -> DataFrame:
    return inv.investment_returns(_scenarios(spark, root), discount_rate, horizon)
