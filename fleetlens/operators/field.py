"""Field workbook data: cleaning, orphan checks, de-duplication and load summaries.

Raw rows come from workbooks that service teams drop into a landing folder (sheet
``Units`` and sheet ``Orders``). Every row carries its ``source_file`` and ``received_at``.
All operators here are lazy DataFrame transformations; none collects rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import (
    as_timestamp,
    clean_text,
    is_blank,
    line_total,
    malformed_date,
    normalize_key,
    parse_date_lenient,
    parse_date_strict,
    status_flag,
    strip,
)
from fleetlens.operators.ordering import number_rows

UNIT_COLUMNS = [
    "serial_number", "model_version", "customer", "industry", "status",
    "deployed_date", "unit_price_usd", "source_file", "received_at",
]
# Precedence of reports of one serial: latest arrival, then greatest file name; the
# remaining columns only break ties between different reports of one file and time.
LATEST_ORDER = [
    "received_at", "source_file", "status", "deployed_date", "model_version", "customer",
    "industry", "unit_price_usd",
]
ORDER_COLUMNS = [
    "serial_number", "item_name", "quantity", "order_date", "unit_price",
    "source_file", "received_at",
]


def stamp_load(df: DataFrame, loaded_at: str | dt.datetime | Column) -> DataFrame:
    """Add ``loaded_at``, one load time fixed once per run, to every row."""
    value = loaded_at if isinstance(loaded_at, Column) else as_timestamp(loaded_at)
    return df.withColumn("loaded_at", value)


def _with_loaded_at(df: DataFrame, loaded_at) -> DataFrame:
    return df if loaded_at is None else stamp_load(df, loaded_at)


def clean_field_units(raw: DataFrame, loaded_at: str | dt.datetime | Column | None = None) -> DataFrame:
    """Clean raw ``Units`` rows; one output row per input row.

    Serial stripped and upper-cased; customer defaults to ``''`` and industry to
    ``'Unknown'`` before stripping; status stripped with case kept; deployment date parsed
    leniently; ``is_deployed`` is an exact match on ``'Deployed'``. Cleaning is idempotent.
    ``loaded_at`` (when given) is stamped on every row.
    """
    status = strip("status")
    df = raw.select(
        normalize_key("serial_number").alias("serial_number"),
        F.col("model_version"),
        clean_text("customer", "").alias("customer"),
        clean_text("industry", "Unknown").alias("industry"),
        status.alias("status"),
        parse_date_lenient(F.col("deployed_date").cast("string")).alias("deployed_date"),
        F.col("unit_price_usd"),
        F.col("source_file"),
        F.col("received_at"),
        status_flag(status, "Deployed").alias("is_deployed"),
    )
    return _with_loaded_at(df, loaded_at)


def clean_field_orders(
    raw: DataFrame,
    loaded_at: str | dt.datetime | Column | None = None,
    strict: bool = True,
) -> DataFrame:
    """Clean raw ``Orders`` rows; one output row per input row.

    Serial stripped and upper-cased; ``item_name`` kept as typed. Order dates: NULL or
    blank gives NULL; other text must be an ISO date (optionally with a time) or, when
    ``strict``, the job fails. ``total_cost`` is the exact unrounded line total.
    """
    parse = parse_date_strict if strict else (lambda c, what=None: parse_date_lenient(c))
    df = raw.select(
        normalize_key("serial_number").alias("serial_number"),
        F.col("item_name"),
        F.col("quantity"),
        parse(F.col("order_date").cast("string"), "order_date").alias("order_date"),
        F.col("unit_price"),
        F.col("source_file"),
        F.col("received_at"),
        line_total("quantity", "unit_price").alias("total_cost"),
    )
    return _with_loaded_at(df, loaded_at)


def unit_serials(clean_units: DataFrame) -> DataFrame:
    """Distinct cleaned serials of the reported units (NULL included once).

    This is the build side of every orphan check: at most one row per unit, so it is
    small next to the orders; adaptive execution broadcasts it when its measured size
    allows and sort-merges otherwise.
    """
    return clean_units.select(F.col("serial_number").alias("_unit_serial")).distinct()


def _orphan_condition(orders: DataFrame, serials: DataFrame) -> Column:
    # NULL matches NULL, as set membership does.
    return orders["serial_number"].eqNullSafe(serials["_unit_serial"])


def orphan_orders(clean_orders: DataFrame, clean_units: DataFrame) -> DataFrame:
    """Cleaned orders whose serial matches no reported unit; repeats are all returned.

    An anti join rather than a set difference, so duplicate orders stay. A NULL serial is
    an orphan only when no unit row has a NULL serial.
    """
    serials = unit_serials(clean_units)
    out = clean_orders.join(serials, _orphan_condition(clean_orders, serials), "left_anti")
    return out.drop("loaded_at") if "loaded_at" in out.columns else out


def flag_orphans(clean_orders: DataFrame, clean_units: DataFrame) -> DataFrame:
    """Add boolean ``is_orphan`` to every cleaned order (no row added or lost)."""
    serials = unit_serials(clean_units).withColumn("_known", F.lit(True))
    joined = clean_orders.join(serials, _orphan_condition(clean_orders, serials), "left")
    return joined.withColumn("is_orphan", F.col("_known").isNull()).drop("_unit_serial", "_known")


def quarantine_orders(raw_orders: DataFrame, clean_units: DataFrame) -> DataFrame:
    """Split raw orders into accepted and quarantined rows without failing.

    Returns every raw row with ``reason``: ``'bad_date'`` for a non-blank order date that
    is not an ISO date, else ``'orphan'`` for an orphan serial, else NULL (accepted).
    Callers split on ``reason``; every input row lands in exactly one part.
    """
    serials = unit_serials(clean_units).withColumn("_known", F.lit(True))
    keyed = raw_orders.withColumn("_serial", normalize_key("serial_number"))
    joined = keyed.join(serials, keyed["_serial"].eqNullSafe(serials["_unit_serial"]), "left")
    reason = (
        F.when(malformed_date(F.col("order_date").cast("string")), F.lit("bad_date"))
        .when(F.col("_known").isNull(), F.lit("orphan"))
    )
    return joined.withColumn("reason", reason).drop("_serial", "_unit_serial", "_known")


def units_by_status(clean_units: DataFrame) -> DataFrame:
    """Rows per cleaned status (case kept, NULL a group), largest count first."""
    return (
        clean_units.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("status"))
    )


def deployed_by_industry(clean_units: DataFrame) -> DataFrame:
    """Deployed rows and their revenue per cleaned industry, highest revenue first."""
    return (
        clean_units.filter(F.col("is_deployed"))
        .groupBy("industry")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("unit_price_usd").cast("decimal(22,2)").alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("industry"))
    )


def consumables_spend(clean_orders: DataFrame) -> DataFrame:
    """Quantity and spend per item name exactly as typed, highest spend first.

    Spend is summed exactly as a decimal and rounded half away from zero afterwards.
    """
    return (
        clean_orders.groupBy("item_name")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_qty"),
            F.round(F.sum("total_cost"), 2).cast("decimal(38,2)").alias("total_spend"),
        )
        .orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("item_name"))
    )


def revenue_summary(clean_units: DataFrame) -> DataFrame:
    """One row: unit rows, deployed revenue and the whole pipeline value.

    A global aggregate always yields one row; on no input it is (0, NULL, NULL).
    """
    price = F.col("unit_price_usd")
    return clean_units.agg(
        F.count(F.lit(1)).alias("total_units"),
        F.sum(F.when(F.col("is_deployed"), price).otherwise(F.lit(0).cast("decimal(12,2)")))
        .cast("decimal(22,2)").alias("deployed_revenue"),
        F.sum(price).cast("decimal(22,2)").alias("total_pipeline"),
    )


def load_audit(clean_units: DataFrame, clean_orders: DataFrame, orphans: DataFrame) -> DataFrame:
    """One row: rows in the cleaned units and orders, and orphan orders.

    The three inputs are tagged and unioned, so a single global aggregate counts them.
    """
    tagged = (
        clean_units.select(F.lit(1).alias("_part"))
        .unionByName(clean_orders.select(F.lit(2).alias("_part")))
        .unionByName(orphans.select(F.lit(3).alias("_part")))
    )
    return tagged.agg(
        F.count(F.when(F.col("_part") == 1, 1)).alias("units_loaded"),
        F.count(F.when(F.col("_part") == 2, 1)).alias("orders_loaded"),
        F.count(F.when(F.col("_part") == 3, 1)).alias("orphan_orders"),
    )


def latest_unit_reports(clean_units: DataFrame) -> DataFrame:
    """The latest report per non-NULL cleaned serial, with the number of reports.

    Latest means greatest ``received_at``, then greatest ``source_file``; reports that
    still tie are told apart by their remaining columns (see ``LATEST_ORDER``), so reruns
    pick the same report. A single
    aggregation with ``max_by`` over a struct: partial aggregates combine map-side, so a
    serial reported in a third of all rows still costs one small row per task.
    """
    cols = [c for c in UNIT_COLUMNS + ["is_deployed"] if c != "serial_number"]
    latest = F.max_by(F.struct(*cols), F.struct(*LATEST_ORDER))
    agg = (
        clean_units.filter(F.col("serial_number").isNotNull())
        .groupBy("serial_number")
        .agg(latest.alias("_r"), F.count(F.lit(1)).alias("reports"))
    )
    return agg.select("serial_number", *[F.col(f"_r.{c}").alias(c) for c in cols], "reports")


def dedup_orders(clean_orders: DataFrame) -> DataFrame:
    """One row per distinct order (serial, item, quantity, date, price; NULL equals NULL).

    Keeps the first arrival (least ``received_at``, then least ``source_file``) and the
    number of copies. Pre-aggregated map-side, so repeated hot orders shuffle once per task.
    Spark sorts to find the first arrival; a hash as first key lets it compare numbers
    instead of serials, which mostly begin alike.
    """
    keys = ["serial_number", "item_name", "quantity", "order_date", "unit_price"]
    first = F.min(F.struct("received_at", "source_file"))
    agg = clean_orders.groupBy(F.hash(*keys).alias("_hash"), *keys).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        *keys,
        line_total("quantity", "unit_price").alias("total_cost"),
        F.col("_first.source_file").alias("source_file"),
        F.col("_first.received_at").alias("first_received_at"),
        "copies",
    )


def late_orders(clean_orders: DataFrame, days: int = 30) -> DataFrame:
    """Orders that reached the landing folder more than ``days`` after they were placed."""
    delay = F.datediff(F.to_date("received_at"), F.to_date("order_date"))
    return (
        clean_orders.filter(F.col("order_date").isNotNull())
        .withColumn("delay_days", delay.cast("int"))
        .filter(F.col("delay_days") > F.lit(days))
        .select("serial_number", "item_name", "quantity", "order_date", "source_file",
                "received_at", "delay_days")
    )


def audit_by_file(raw_orders: DataFrame, clean_units: DataFrame) -> DataFrame:
    """Per order workbook: arrival, rows, orphan rows and rows without an order date.

    Only serials and file names are shuffled for the orphan check. All rows and the orphans
    among them are then counted per workbook, map-side first, so no task holds more than a few
    numbers for each workbook.
    """
    serials = raw_orders.select(normalize_key("serial_number").alias("serial_number"), "source_file")
    orphans = orphan_orders(serials, clean_units).select("source_file", F.lit(True).alias("_orphan"))
    rows = raw_orders.select("source_file", "received_at", F.lit(False).alias("_orphan"),
                             is_blank(F.col("order_date").cast("string")).alias("_undated"))
    return rows.unionByName(orphans, allowMissingColumns=True).groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.when(~F.col("_orphan"), 1)).alias("rows"),
        F.count(F.when(F.col("_orphan"), 1)).alias("orphan_rows"),
        F.count(F.when(F.col("_undated"), 1)).alias("undated_rows"),
    )


def assign_ids(df: DataFrame, order_by: list[str], start: int = 1, id_col: str = "order_id") -> DataFrame:
    """Consecutive, repeatable surrogate ids ``start, start+1, ...`` in ``order_by`` order.

    Columns sort ascending with NULLs first. Rows equal in every ordering column get
    consecutive ids in arbitrary order. See :func:`fleetlens.operators.ordering.number_rows`.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    return number_rows(df, order, start=start, id_col=id_col)


__all__ = [
    "ORDER_COLUMNS",
    "UNIT_COLUMNS",
    "assign_ids",
    "audit_by_file",
    "clean_field_orders",
    "clean_field_units",
    "consumables_spend",
    "dedup_orders",
    "deployed_by_industry",
    "flag_orphans",
    "late_orders",
    "latest_unit_reports",
    "load_audit",
    "orphan_orders",
    "quarantine_orders",
    "revenue_summary",
    "stamp_load",
    "unit_serials",
    "units_by_status",
]
