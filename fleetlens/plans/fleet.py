"""Fleet database jobs: installed base, warranties, inventory, proposals and data quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import consumables as co
from fleetlens.operators import dashboard
from fleetlens.operators import fleet as fl
from fleetlens.operators import quality as qa
from fleetlens.operators.defaults import apply_defaults as _apply_defaults
from fleetlens.operators.defaults import insert_rows
from fleetlens.plans.common import REPORT_DATE, fleet_tables, job_output, load, run_concurrently
from fleetlens.sources.tables import append_rows, read_table, replace_table


def deployed_units(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    units, customers = load(spark, root, "units", "customers")
    return fl.deployed_units(units, customers, as_of)


def reorder_list(spark: SparkSession, root: str) -> DataFrame:
    (consumables,) = load(spark, root, "consumables")
    return fl.reorder_list(consumables)


def revenue_by_industry(spark: SparkSession, root: str) -> DataFrame:
    customers, units, proposals = load(spark, root, "customers", "units", "proposals")
    return fl.revenue_by_industry(customers, units, proposals)


def revenue_by_industry_as_written(spark: SparkSession, root: str) -> DataFrame:
    customers, units, proposals = load(spark, root, "customers", "units", "proposals")
    return fl.revenue_by_industry(customers, units, proposals, as_written=True)


def expiring_warranties(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, days: int = 90) -> DataFrame:
    warranties, units, customers = load(spark, root, "warranties", "units", "customers")
    return fl.expiring_warranties(warranties, units, customers, as_of, days)


def proposal_status_share(spark: SparkSession, root: str) -> DataFrame:
    (proposals,) = load(spark, root, "proposals")
    return fl.proposal_status_share(proposals)


def warranty_status(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    (warranties,) = load(spark, root, "warranties")
    return fl.warranty_status(warranties, as_of)


def units_by_industry_approx(spark: SparkSession, root: str) -> DataFrame:
    customers, units = load(spark, root, "customers", "units")
    return fl.units_by_industry_approx(customers, units)


def fleet_report(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """The whole fleet report as of one date: five sections, each written as a table.

    Returns one row per section with its position, name, row count and report date.
    """
    t = fleet_tables(spark, root)
    base = job_output(spark, "fleet_report", out)
    sections = {
        "deployed_units": fl.deployed_units(t["units"], t["customers"], as_of),
        "reorder_list": fl.reorder_list(t["consumables"]),
        "revenue_by_industry": fl.revenue_by_industry(t["customers"], t["units"], t["proposals"]),
        "expiring_warranties": fl.expiring_warranties(t["warranties"], t["units"], t["customers"], as_of),
        "proposal_status_share": fl.proposal_status_share(t["proposals"]),
    }
    written = run_concurrently({
        name: (lambda df=df, name=name: replace_table(df, f"{base}/{name}")) for name, df in sections.items()
    })
    index = None
    for position, name in enumerate(sections, start=1):
        row = written[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(position).alias("position"), F.lit(name).alias("section"), "rows",
            F.lit(as_of).alias("as_of"),
        )
        index = row if index is None else index.unionByName(row)
    return index


def customer_fleet_summary(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    t = fleet_tables(spark, root)
    return fl.customer_fleet_summary(
        t["customers"], t["units"], t["warranties"], t["proposals"], t["consumable_orders"], as_of
    )


def deployed_without_warranty(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    units, warranties = load(spark, root, "units", "warranties")
    return fl.deployed_without_warranty(units, warranties, as_of)


def warranty_coverage_by_industry(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    units, warranties, customers = load(spark, root, "units", "warranties", "customers")
    return fl.warranty_coverage_by_industry(units, warranties, customers, as_of)


def industry_consumables_spend(spark: SparkSession, root: str) -> DataFrame:
    orders, units, customers = load(spark, root, "consumable_orders", "units", "customers")
    return co.industry_consumables_spend(orders, units, customers)


def unit_consumables_usage(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = load(spark, root, "consumable_orders")
    return co.unit_consumables_usage(orders)


def consumable_monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = load(spark, root, "consumable_orders")
    return co.consumable_monthly_demand(orders)


def shipping_lag(spark: SparkSession, root: str) -> DataFrame:
    (orders,) = load(spark, root, "consumable_orders")
    return co.shipping_lag(orders)


def unshipped_orders(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, days: int = 14) -> DataFrame:
    (orders,) = load(spark, root, "consumable_orders")
    return co.unshipped_orders(orders, as_of, days)


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return qa.null_violations(fleet_tables(spark, root))


def bound_violations(spark: SparkSession, root: str) -> DataFrame:
    return qa.bound_violations(fleet_tables(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return qa.foreign_key_violations(fleet_tables(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return qa.duplicate_keys(fleet_tables(spark, root))


def fleet_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.constraint_report(fleet_tables(spark, root))


def apply_defaults(batch: DataFrame, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Complete a batch of new proposals with the declared defaults of omitted columns."""
    return _apply_defaults(batch, "proposals", as_of=as_of)


def insert_into_fleet_table(batch: DataFrame, table_path: str, table: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Append a batch naming only some columns to the managed fleet table at ``table_path``.

    Defaults, new keys and the declared rules are applied first (see ``insert_rows``);
    the checked rows are staged once so the checks and the append see the same rows.
    Returns the appended rows. Assumes a single writer.
    """
    existing = read_table(batch.sparkSession, table_path)
    staged = replace_table(insert_rows(batch, existing, table, as_of=as_of), f"{table_path}_staged")
    append_rows(staged, table_path)
    return staged


def warranty_renewal_pipeline(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE, days: int = 90) -> DataFrame:
    warranties, units, customers, proposals = load(spark, root, "warranties", "units", "customers", "proposals")
    return fl.warranty_renewal_pipeline(warranties, units, customers, proposals, as_of, days)


def consumable_stock_cover(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    consumables, orders = load(spark, root, "consumables", "consumable_orders")
    return co.consumable_stock_cover(consumables, orders, as_of)


def consumable_reorder_forecast(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    consumables, orders, units = load(spark, root, "consumables", "consumable_orders", "units")
    return co.reorder_forecast(consumables, orders, units, as_of)


def consumables_bought_together(spark: SparkSession, root: str, min_percent: float = 1) -> DataFrame:
    return co.bought_together(load(spark, root, "consumable_orders")[0], min_percent)


def monthly_kpi_dashboard(spark: SparkSession, root: str) -> DataFrame:
    units, proposals, orders = load(spark, root, "units", "proposals", "consumable_orders")
    return dashboard.monthly_kpis(units, proposals, orders)


def consumable_stock_allocation(spark: SparkSession, root: str) -> DataFrame:
    consumables, orders = load(spark, root, "consumables", "consumable_orders")
    return co.stock_allocation(consumables, orders)


def warranty_gaps(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    units, warranties = load(spark, root, "units", "warranties")
    return fl.warranty_gaps(units, warranties, as_of)
