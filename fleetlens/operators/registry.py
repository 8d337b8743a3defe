"""Keeping the fleet's ``units`` and ``customers`` in step with field reports and the sales sheet.

Field workbooks report units by serial number as typed; the fleet table is keyed by
``unit_id``. Matching is on the serial stripped and upper-cased on both sides. The
latest report per serial (by arrival) is the source of truth for status and deployment.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import is_blank, normalize_key, strip
from fleetlens.operators.defaults import apply_defaults
from fleetlens.operators.ordering import number_rows

UNITS_COLUMNS = [
    "unit_id", "serial_number", "model_version", "manufacture_date", "status",
    "customer_id", "deployed_date", "notes",
]


def fleet_serials(units: DataFrame) -> DataFrame:
    """Distinct normalised serials of the fleet table (NULL excluded)."""
    return (
        units.select(normalize_key("serial_number").alias("_fleet_serial"))
        .filter(F.col("_fleet_serial").isNotNull())
        .distinct()
    )


def max_unit_id(units: DataFrame) -> int:
    """Largest existing ``unit_id`` (0 for an empty table): one scalar aggregate."""
    value = units.agg(F.max("unit_id")).first()[0]
    return int(value or 0)


def new_units(units: DataFrame, latest_reports: DataFrame, first_id: int | None = None) -> DataFrame:
    """Units rows for reported serials the fleet table lacks.

    One row per non-NULL, non-empty reported serial that no fleet serial (normalised)
    equals, built from its latest report. Ids continue after the fleet's maximum in
    ascending serial order; numbering is distributed (see ``number_rows``).
    """
    start = max_unit_id(units) + 1 if first_id is None else int(first_id)
    unknown = (
        latest_reports.filter(F.col("serial_number").isNotNull() & (F.col("serial_number") != F.lit("")))
        .join(fleet_serials(units), F.col("serial_number") == F.col("_fleet_serial"), "left_anti")
        .select(
            "serial_number",
            F.col("model_version"),
            F.lit(None).cast("date").alias("manufacture_date"),
            F.col("status"),
            F.lit(None).cast("bigint").alias("customer_id"),
            F.to_date("deployed_date").alias("deployed_date"),
            F.lit(None).cast("string").alias("notes"),
        )
    )
    numbered = number_rows(unknown, [F.col("serial_number").asc()], start=start, id_col="unit_id")
    return numbered.select(*UNITS_COLUMNS)


def check_new_units(units: DataFrame, candidates: DataFrame) -> None:
    """Refuse an append whose ids or serials already exist in the fleet table."""
    clash_ids = candidates.join(units.select("unit_id"), "unit_id", "left_semi").limit(1).count()
    clash_serials = (
        candidates.select(F.col("serial_number").alias("_new"))
        .join(fleet_serials(units), F.col("_new") == F.col("_fleet_serial"), "left_semi")
        .limit(1).count()
    )
    if clash_ids or clash_serials:
        raise ValueError("new units clash with existing unit ids or serial numbers")


def merge_units(units: DataFrame, latest_reports: DataFrame, first_id: int | None = None) -> DataFrame:
    """The units table after applying the latest field reports.

    Known serials (all units sharing one) take the report's status and deployment date
    when those are non-NULL; other columns keep their values. Units with NULL or
    unreported serials are unchanged. Unknown serials are appended as in
    :func:`new_units`. Applying the same reports again changes nothing.
    """
    reports = latest_reports.filter(F.col("serial_number").isNotNull()).select(
        F.col("serial_number").alias("_rep_serial"),
        F.col("status").alias("_rep_status"),
        F.to_date("deployed_date").alias("_rep_deployed"),
    )
    keyed = units.withColumn("_key", normalize_key("serial_number"))
    updated = keyed.join(reports, keyed["_key"] == reports["_rep_serial"], "left").select(
        "unit_id", "serial_number", "model_version", "manufacture_date",
        F.coalesce("_rep_status", "status").alias("status"),
        "customer_id",
        F.coalesce("_rep_deployed", "deployed_date").alias("deployed_date"),
        "notes",
    )
    return updated.unionByName(new_units(units, latest_reports, first_id))


def reconcile(units: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Differences between the latest field reports and the fleet table.

    ``missing_in_fleet``: a reported serial no unit carries (unit and fleet status NULL).
    ``status_differs``: a unit whose serial matches a report with a different status,
    compared NULL-safely. Units never reported are not listed.
    """
    reports = latest_reports.select("serial_number", F.col("status").alias("field_status"))
    missing = reports.join(
        fleet_serials(units), F.col("serial_number") == F.col("_fleet_serial"), "left_anti"
    ).select(
        "serial_number",
        F.lit(None).cast("bigint").alias("unit_id"),
        F.lit("missing_in_fleet").alias("issue"),
        "field_status",
        F.lit(None).cast("string").alias("fleet_status"),
    )
    keyed = units.select("unit_id", normalize_key("serial_number").alias("_key"), F.col("status").alias("fleet_status"))
    differs = (
        keyed.join(reports, keyed["_key"] == reports["serial_number"], "inner")
        .filter(~F.col("fleet_status").eqNullSafe(F.col("field_status")))
        .select(
            "serial_number", "unit_id", F.lit("status_differs").alias("issue"),
            "field_status", "fleet_status",
        )
    )
    return missing.unionByName(differs)


def unit_service_history(
    units: DataFrame, clean_reports: DataFrame, consumable_orders: DataFrame, warranties: DataFrame
) -> DataFrame:
    """One timeline per fleet unit: field reports, consumable orders, warranty starts and ends.

    Columns: ``unit_id``, ``event_time`` (timestamp), ``event_type`` (``field_report``,
    ``consumable_order``, ``warranty_start``, ``warranty_end``) and the event's own facts
    (``status``, ``source_file``, ``consumable_id``, ``quantity``, ``amount``,
    ``warranty_id``; NULL where they do not apply). Field reports attach to every unit
    whose normalised serial matches; blank serials match nothing. Events without a time are left out. Each source is
    a narrow projection; only the reports are joined, on the serial.
    """
    def event(df: DataFrame, unit_id, time, kind: str, status=None, source=None,
              consumable=None, quantity=None, amount=None, warranty=None) -> DataFrame:
        def col(c, dtype):
            return (c if c is not None else F.lit(None)).cast(dtype)
        return df.select(
            col(unit_id, "bigint").alias("unit_id"),
            col(time, "timestamp_ntz").alias("event_time"),
            F.lit(kind).alias("event_type"),
            col(status, "string").alias("status"),
            col(source, "string").alias("source_file"),
            col(consumable, "bigint").alias("consumable_id"),
            col(quantity, "bigint").alias("quantity"),
            col(amount, "decimal(22,2)").alias("amount"),
            col(warranty, "bigint").alias("warranty_id"),
        )

    keyed_units = units.select("unit_id", normalize_key("serial_number").alias("_key")).filter(F.col("_key") != "")
    reports = clean_reports.join(keyed_units, clean_reports["serial_number"] == keyed_units["_key"], "inner")
    frames = [
        event(reports, F.col("unit_id"), F.col("received_at"), "field_report",
              status=F.col("status"), source=F.col("source_file")),
        event(consumable_orders, F.col("unit_id"), F.col("order_date"), "consumable_order",
              consumable=F.col("consumable_id"), quantity=F.col("quantity"), amount=F.col("total_cost")),
        event(warranties, F.col("unit_id"), F.col("start_date"), "warranty_start", warranty=F.col("warranty_id")),
        event(warranties, F.col("unit_id"), F.col("end_date"), "warranty_end", warranty=F.col("warranty_id")),
    ]
    timeline = frames[0]
    for f in frames[1:]:
        timeline = timeline.unionByName(f)
    return timeline.filter(F.col("unit_id").isNotNull() & F.col("event_time").isNotNull())


def new_customers(customers: DataFrame, deals: DataFrame, loaded_at: str | dt.datetime) -> DataFrame:
    """Customers rows for companies that ``deals`` names and ``customers`` lacks.

    Names compare stripped and upper-cased; blank ones are no company. One row per company: its
    least spelling, an industry that its deals give, an id after the largest existing one in the
    order of the compared names. All other columns take their declared defaults, with
    ``loaded_at`` as the clock. Deals are reduced to one row per company before the comparison.
    """
    name, industry = strip("customer"), strip("industry")
    named = deals.select(F.upper(name).alias("_key"), name.alias("company_name"), F.nullif(industry, F.lit("")).alias("industry"))
    companies = named.where("_key <> ''").groupBy("_key").agg(
        F.min("company_name").alias("company_name"), F.min("industry").alias("industry"))
    known = customers.select(normalize_key("company_name").alias("_key")).where("_key IS NOT NULL").distinct()
    last = int(customers.agg(F.max("customer_id")).first()[0] or 0)
    numbered = number_rows(companies.join(known, "_key", "left_anti"), [F.col("_key").asc()], start=last + 1, id_col="customer_id")
    return apply_defaults(numbered.drop("_key"), "customers", now=loaded_at)


def _company() -> Column:
    """What records of one company share: the name, or the record's own id if that is blank."""
    blank = is_blank("company_name")
    return F.struct(F.when(~blank, normalize_key("company_name")).alias("name"),
                    F.when(blank, F.col("customer_id")).alias("alone")).alias("_company")


def merge_customers(customers: DataFrame) -> DataFrame:
    """One row per company, with the number of its records as ``merged_records``.

    Records with the same name, stripped and upper-cased, are one company; a blank name equals no
    other. The least id is kept. Name and industry come from the company's first record that has
    them, by id; country with state and contact name with e-mail are taken together from the first
    record with either. ``created_at`` is the earliest.
    """
    filled = lambda *names: reduce(lambda a, b: a | b, [~is_blank(name) for name in names])
    first = lambda *names: F.min_by(F.when(filled(*names), F.struct(*names)), F.when(filled(*names), F.col("customer_id")))
    merged = customers.groupBy(_company()).agg(
        F.min("customer_id").alias("_kept"), first("company_name").alias("_n"), first("industry").alias("_i"),
        first("country", "state").alias("_c"), first("contact_name", "contact_email").alias("_p"),
        F.min("created_at").alias("_at"), F.count(F.lit(1)).alias("merged_records"),
    )
    return merged.select(
        F.col("_kept").alias("customer_id"), "_n.company_name", "_i.industry", "_c.country", "_c.state", "_p.contact_name",
        "_p.contact_email", F.col("_at").alias("created_at"), "merged_records")


def removed_customers(customers: DataFrame) -> DataFrame:
    """``removed_id`` and ``kept_id`` of every record that merging drops."""
    records = customers.select(_company(), F.col("customer_id").alias("removed_id"))
    kept = records.groupBy("_company").agg(F.min("removed_id").alias("kept_id"))
    return records.join(kept, "_company").where("removed_id <> kept_id").select("removed_id", "kept_id")


def repoint(rows: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """``rows`` with removed customer ids replaced by the kept ones; other references stay as they are."""
    moved = rows.join(kept_ids.withColumnRenamed("removed_id", "customer_id"), "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(rows.columns)
