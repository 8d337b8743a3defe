"""Field data jobs: load the landing-folder feeds, clean, validate, write and summarise.

Each job reads ``field_units`` and/or ``field_orders`` from ``root``. Jobs that write
take ``out``, the folder for their tables (default: the session's output location). The
cleaned tables ``field_units`` and ``field_orders`` there are the same for every job.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import field as fo
from fleetlens.operators import history, registry
from fleetlens.plans.common import LOAD_TIME, job_output, load, run_concurrently, run_folder
from fleetlens.sources.tables import append_rows, read_table, replace_table, write_csv

log = logging.getLogger(__name__)


class MalformedOrderDates(ValueError):
    """A load was refused because some order dates are not ISO dates."""


def _clean_units(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    (raw,) = load(spark, root, "field_units")
    return fo.clean_field_units(raw, loaded_at)


def _clean_orders(spark: SparkSession, root: str, loaded_at=None, strict: bool = True) -> DataFrame:
    (raw,) = load(spark, root, "field_orders")
    return fo.clean_field_orders(raw, loaded_at, strict=strict)


def _clean_table(spark: SparkSession, name: str, out: str | None) -> str:
    """The one table ``name`` that all field jobs with the same ``out`` share."""
    return f"{out.rstrip('/')}/{name}" if out else job_output(spark, name, None)


def _write_clean_orders(raw_orders: DataFrame, target: str, loaded_at) -> DataFrame:
    """Write cleaned orders as a new version; a malformed order date refuses the load.

    Dates are validated while the version is written, so a refused load commits nothing
    and the previous table stays current.
    """
    try:
        return replace_table(fo.clean_field_orders(raw_orders, loaded_at), target)
    except Exception as exc:
        if "malformed order_date" in str(exc):
            raise MalformedOrderDates("field orders have a malformed order_date; nothing was loaded") from exc
        raise


def field_units_ingest(spark: SparkSession, root: str, out: str | None = None,
                       loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Clean every raw unit row and replace the cleaned units table in full."""
    return replace_table(_clean_units(spark, root, loaded_at), _clean_table(spark, "field_units", out))


def field_orders_ingest(spark: SparkSession, root: str, out: str | None = None,
                        loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Clean every raw order row and replace the cleaned orders table in full.

    Order dates are validated strictly while the new version is written: a malformed
    non-blank date fails the write before it commits, so the load is refused and the
    previous table stays current. Orphan orders are then counted on the written table
    and logged as a warning, but loaded.
    """
    raw_orders, raw_units = load(spark, root, "field_orders", "field_units")
    written = _write_clean_orders(raw_orders, _clean_table(spark, "field_orders", out), loaded_at)
    orphans = fo.orphan_orders(written.select("serial_number"), fo.clean_field_units(raw_units)).count()
    if orphans:
        log.warning("%d field orders name a serial that no reported unit has; loading them anyway", orphans)
    return written


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders whose serial matches no reported unit."""
    return fo.orphan_orders(_clean_orders(spark, root), _clean_units(spark, root))


def field_orders_quarantine(spark: SparkSession, root: str, out: str | None = None,
                            loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Load orders without failing: quarantine malformed dates and orphans, load the rest.

    Both outputs are written straight from the same classification of the raw rows, the
    accepted ones as the cleaned orders table. Returns the quarantined rows with their reason.
    """
    raw_orders, raw_units = load(spark, root, "field_orders", "field_units")
    classified = fo.quarantine_orders(raw_orders, fo.clean_field_units(raw_units))
    accepted = fo.clean_field_orders(
        classified.filter(F.col("reason").isNull()).drop("reason"), loaded_at, strict=False
    )
    quarantined = classified.filter(F.col("reason").isNotNull()).select(*fo.ORDER_COLUMNS, "reason")
    written = run_concurrently({
        "accepted": lambda: replace_table(accepted, _clean_table(spark, "field_orders", out)),
        "quarantined": lambda: replace_table(quarantined, _clean_table(spark, "field_orders_quarantine", out)),
    })
    return written["quarantined"]


def units_by_status(spark: SparkSession, root: str) -> DataFrame:
    return fo.units_by_status(_clean_units(spark, root))


def deployed_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return fo.deployed_by_industry(_clean_units(spark, root))


def consumables_spend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Spend per item over all cleaned orders, also exported as headed CSV."""
    export = job_output(spark, "consumables_spend_csv", out)
    spend = replace_table(fo.consumables_spend(_clean_orders(spark, root)), f"{export}/table")
    write_csv(spend, export)
    return spend


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return fo.revenue_summary(_clean_units(spark, root))


def field_etl(spark: SparkSession, root: str, out: str | None = None,
              loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """The whole field load; returns the load audit (units, orders, orphan orders).

    Order dates are validated while the orders are written, before any other table, so
    a refused load replaces no table. The four
    summaries are computed from the tables just written, not from the workbooks again,
    and are written side by side.
    """
    base = job_output(spark, "field_etl", out)
    raw_units, raw_orders = load(spark, root, "field_units", "field_orders")
    # Orders first: a refused load stops here, before the units table is replaced.
    orders = _write_clean_orders(raw_orders, _clean_table(spark, "field_orders", out), loaded_at)
    units = replace_table(fo.clean_field_units(raw_units, loaded_at), _clean_table(spark, "field_units", out))
    orphans = fo.orphan_orders(orders, units)

    def spend_and_export():
        spend = replace_table(fo.consumables_spend(orders), f"{base}/consumables_spend")
        write_csv(spend.orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("item_name")),
                  f"{base}/consumables_spend_csv")

    results = run_concurrently({
        "audit": lambda: replace_table(fo.load_audit(units, orders, orphans), f"{base}/load_audit"),
        "units_by_status": lambda: replace_table(fo.units_by_status(units), f"{base}/units_by_status"),
        "deployed_by_industry": lambda: replace_table(fo.deployed_by_industry(units), f"{base}/deployed_by_industry"),
        "consumables_spend": spend_and_export,
        "revenue_summary": lambda: replace_table(fo.revenue_summary(units), f"{base}/revenue_summary"),
    })
    audit = results["audit"]
    n_orphans = audit.first()["orphan_orders"]
    if n_orphans:
        log.warning("%d field orders name a serial that no reported unit has; loaded anyway", n_orphans)
    return audit


def field_units_latest(spark: SparkSession, root: str) -> DataFrame:
    return fo.latest_unit_reports(_clean_units(spark, root))


def field_orders_dedup(spark: SparkSession, root: str) -> DataFrame:
    return fo.dedup_orders(_clean_orders(spark, root))


def field_orders_assign_ids(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Consecutive repeatable ids for every cleaned order, from ``start``."""
    order = ["received_at", "source_file", "serial_number", "item_name", "order_date", "quantity", "unit_price"]
    return fo.assign_ids(_clean_orders(spark, root), order, start=start, id_col="order_id")


def late_field_orders(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return fo.late_orders(_clean_orders(spark, root), days)


def load_audit_by_file(spark: SparkSession, root: str) -> DataFrame:
    raw_orders, raw_units = load(spark, root, "field_orders", "field_units")
    return fo.audit_by_file(raw_orders, fo.clean_field_units(raw_units))


def _fleet_units_table(spark: SparkSession, root: str, job: str, out: str | None, table: str | None) -> str:
    """The managed units table to change: ``table`` if given, else a fresh copy of the input."""
    if table:
        return table
    target = f"{run_folder(spark, job, out)}/units"
    (units,) = load(spark, root, "units")
    replace_table(units, target)
    return target


def units_append_from_field(spark: SparkSession, root: str, out: str | None = None,
                            table: str | None = None) -> DataFrame:
    """Append reported units whose serial the fleet table lacks; returns the new rows.

    ``table`` is the managed units table to append to; without it the job starts from a
    fresh copy of the input ``units``. The new ids and serials are checked against the
    table before the append. The new rows are staged once, so the check and the append
    see the same ids.
    """
    target = _fleet_units_table(spark, root, "units_append_from_field", out, table)
    units = read_table(spark, target)
    latest = fo.latest_unit_reports(_clean_units(spark, root))
    staged = replace_table(registry.new_units(units, latest), f"{target}_staged")
    registry.check_new_units(units, staged)
    append_rows(staged, target)
    return staged


def units_status_merge(spark: SparkSession, root: str, out: str | None = None,
                       table: str | None = None) -> DataFrame:
    """Upsert the latest field reports into the units table; returns the merged table.

    ``table`` is the managed units table to change; without it the job merges the input
    ``units`` into a table of its own. The merged rows are written as a new version, which
    readers see only once it is complete. The latest reports are stored once, because
    known and new serials both read them.
    """
    target = table or f"{run_folder(spark, 'units_status_merge', out)}/units"
    units = read_table(spark, table) if table else load(spark, root, "units")[0]
    latest = replace_table(fo.latest_unit_reports(_clean_units(spark, root)), f"{target}_reports")
    return replace_table(registry.merge_units(units, latest), target)


def field_fleet_reconcile(spark: SparkSession, root: str) -> DataFrame:
    (units,) = load(spark, root, "units")
    latest = fo.latest_unit_reports(_clean_units(spark, root))
    return registry.reconcile(units, latest)


def unit_service_history(spark: SparkSession, root: str) -> DataFrame:
    """Timeline per fleet unit of field reports, consumable orders and warranty dates."""
    units, orders, warranties = load(spark, root, "units", "consumable_orders", "warranties")
    return registry.unit_service_history(units, _clean_units(spark, root), orders, warranties)


def unit_status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.unit_status_periods(load(spark, root, "field_units")[0])
