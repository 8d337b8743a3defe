"""Jobs that load, change and query the fleet database as a whole."""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import malformed_date
from fleetlens.operators import field as fo
from fleetlens.operators import loading, posting, registry
from fleetlens.operators.dashboard import monthly_kpis
from fleetlens.operators.defaults import FLEET_SCHEMAS
from fleetlens.plans.common import LOAD_TIME, job_output, load, run_concurrently, run_folder
from fleetlens.sources.csv import read_csv
from fleetlens.sources.sql import query_tables
from fleetlens.sources.tables import append_rows, current_version, read_table, replace_table, table_exists
from fleetlens.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)

# Texts that stand for NULL in database exports.
EXPORTED_NULLS = ("NA", "null")

# Consumable use per model version, the default question to the tables.
USE_PER_MODEL = """
SELECT u.model_version, COUNT(DISTINCT o.unit_id) AS ordering_units, SUM(o.quantity) AS total_qty,
    SUM(o.total_cost) AS total_spend
FROM units u JOIN consumable_orders o ON o.unit_id = u.unit_id
GROUP BY u.model_version
"""


def read_export(spark: SparkSession, folder: str, table: str, workbooks: bool = False) -> DataFrame:
    """Fleet table ``table`` from its export in ``folder``: headed CSV files, or workbooks.

    A workbook's sheet is named like the table. Empty fields and those that hold exactly ``NA``
    or ``null`` are NULL; a field that doesn't fit its column's type fails the job.
    """
    columns = FLEET_SCHEMAS[table]
    if workbooks:
        schema = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in columns))
        return read_workbooks(spark, folder, table.capitalize(), schema, null_values=EXPORTED_NULLS).drop("source_file")
    text = T.StructType([T.StructField(name, T.StringType()) for name, _ in columns])
    raw = read_csv(spark, folder, text, multi_line=True, null_values=EXPORTED_NULLS, escape='"')

    def typed(name: str, kind: str) -> F.Column:
        if kind == "string":
            return F.col(name)
        wrong = F.raise_error(F.concat(F.lit(f"{table}.{name} is not a {kind}: "), F.col(name)))
        return F.coalesce(F.col(name).try_cast(kind), F.when(F.col(name).isNotNull(), wrong).cast(kind)).alias(name)

    return raw.select(*[typed(name, kind) for name, kind in columns])


def load_fleet_database(spark: SparkSession, exports: str, out: str | None = None,
                        workbooks: tuple[str, ...] = ("consumables",)) -> DataFrame:
    """Load all six fleet tables from ``exports/<table>``, refusing rows that break the schema.

    Returns the refused rows: ``table_name``, ``row_id`` and ``reason`` (see ``refused_rows``). A
    row that refers to a refused one is refused too, so the loaded database is consistent.
    ``workbooks`` names the tables that come as workbooks instead of CSV.

    The exports are read once and stored with their types. Parents are checked before the tables
    that refer to them, on keys and references only. The six tables are replaced at the end, so
    an unreadable export replaces none of them.
    """
    base = job_output(spark, "fleet_database", out)
    landed = run_concurrently({
        table: (lambda table=table: replace_table(
            read_export(spark, f"{exports}/{table}", table, table in workbooks), f"{base}/landed/{table}"))
        for table in loading.LOAD_ORDER
    })
    refused, loaded = {}, {}
    for table in loading.LOAD_ORDER:
        rows = loading.refused_rows(table, landed[table], loaded)
        refused[table] = replace_table(rows, f"{base}/refused/{table}")
        loaded[table] = loading.without_refused(table, landed[table], refused[table])
    run_concurrently({
        table: (lambda table=table, rows=rows: replace_table(rows, f"{base}/{table}")) for table, rows in loaded.items()
    })
    found = None
    for table, rows in refused.items():
        named = rows.select(F.lit(table).alias("table_name"), "row_id", "reason")
        found = named if found is None else found.unionByName(named)
    return found


def _changed_table(spark: SparkSession, root: str, name: str, job: str, out: str | None, table: str | None) -> str:
    """The managed table that a job changes: ``table`` if given, else a fresh copy of the input."""
    if table:
        return table
    target = f"{run_folder(spark, job, out)}/{name}"
    replace_table(load(spark, root, name)[0], target)
    return target


def post_orders(orders: DataFrame, units: DataFrame, consumables: DataFrame, table: str) -> DataFrame:
    """Post cleaned field orders (one row each) to the managed order table ``table``; returns the new rows.

    Each order is posted once. What was posted is recorded in ``<table>_posted``, by serial, item,
    quantity, date and price, so orders that come again add nothing. The record is written first;
    if a run dies before the order table follows, the next run completes the table from it.
    Orders that can't be posted yet are kept with the reason in ``<table>_unposted``, counted in a
    warning and tried again next time. Assumes a single writer.
    """
    spark, record = orders.sparkSession, f"{table}_posted"
    largest = lambda path: int(read_table(spark, path).agg(F.max("order_id")).first()[0] or 0)
    last = largest(table)
    if table_exists(spark, record):
        recorded = read_table(spark, record)
        if largest(record) > last:
            append_rows(posting.order_rows(recorded.where(F.col("order_id") > last)), table)
            last = largest(table)
        orders = posting.orders_not_in(orders, recorded)
    resolved = replace_table(posting.resolve_orders(orders, units, consumables), f"{table}_resolved")
    unposted = replace_table(resolved.where("refusal IS NOT NULL"), f"{table}_unposted")
    reasons = {r.refusal: r["count"] for r in unposted.groupBy("refusal").count().collect()}
    if reasons:
        log.warning("%d field orders were not posted: %s", sum(reasons.values()), reasons)
    append_rows(posting.number_orders(resolved, last), record)
    posted = posting.order_rows(read_table(spark, record).where(F.col("order_id") > last))
    append_rows(posted, table)
    return posted


def field_orders_post(spark: SparkSession, root: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Post the field order workbooks to the fleet's order table; returns the posted rows.

    ``table`` is the managed order table to append to; without it the job starts from a fresh
    copy of the input ``consumable_orders``.
    """
    raw, units, consumables = load(spark, root, "field_orders", "units", "consumables")
    target = _changed_table(spark, root, "consumable_orders", "field_orders_post", out, table)
    return post_orders(fo.dedup_orders(fo.clean_field_orders(raw)), units, consumables, target)


def customers_append_from_deals(spark: SparkSession, root: str, out: str | None = None, table: str | None = None,
                                loaded_at: dt.datetime = LOAD_TIME) -> DataFrame:
    """Register companies that only the sales sheet names; returns the appended customers.

    ``table`` is the managed customers table to append to; without it the job starts from a
    fresh copy of the input ``customers``. A second run on the same table appends nothing.
    """
    target = _changed_table(spark, root, "customers", "customers_append_from_deals", out, table)
    new = registry.new_customers(read_table(spark, target), load(spark, root, "deals")[0], loaded_at)
    staged = replace_table(new, f"{target}_staged")
    append_rows(staged, target)
    return staged


def customers_merge(spark: SparkSession, root: str, out: str | None = None, tables: str | None = None) -> DataFrame:
    """Merge customer records of one company, and repoint their units and proposals.

    ``tables`` is the folder of the managed tables ``customers``, ``units`` and ``proposals`` to
    change; without it the job writes its own from the inputs. The map of removed ids is written
    first, the customers last: kept ids exist before and after, so a run that dies in between
    leaves no reference without its customer, and the next run completes it. A table that merging
    doesn't change is not written again. Returns the merged customers with their record counts.
    """
    names = ("customers", "units", "proposals")
    base = tables or run_folder(spark, "customers_merge", out)
    customers, units, proposals = [read_table(spark, f"{base}/{n}") for n in names] if tables else load(spark, root, *names)
    merged = replace_table(registry.merge_customers(customers), f"{base}/merged")
    removed = replace_table(registry.removed_customers(customers), f"{base}/removed_customers")
    counts = {}
    for name, rows in (("units", units), ("proposals", proposals)):
        moved = not tables or rows.join(removed, F.col("customer_id") == F.col("removed_id"), "left_semi").limit(1).count()
        now = replace_table(registry.repoint(rows, removed), f"{base}/{name}") if moved else rows
        counts[name] = now.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name))
    kept = merged.drop("merged_records")
    if not tables or kept.exceptAll(customers).limit(1).count() or removed.limit(1).count():
        replace_table(kept, f"{base}/customers")
    found = merged.join(counts["units"], "customer_id", "left").join(counts["proposals"], "customer_id", "left")
    return found.fillna(0, ["units", "proposals"])


def published_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The folders that make up each table as of the last complete nightly update in ``folder``."""
    paths: dict[str, list[str]] = {}
    if table_exists(spark, f"{folder}/published"):
        for name, path in read_table(spark, f"{folder}/published").orderBy("place").select("name", "path").collect():
            paths.setdefault(name, []).append(path)
    return paths


def nightly_fleet_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Update units, order table and monthly key figures from the field workbooks, all together or not at all.

    The latest field reports are merged into the units first, then field orders are posted
    against the merged units, so orders of new units post too. Orders with a malformed date are
    set aside in ``set_aside``. Returns the key figures.

    Every table is written to a folder of this run. One small table, ``published``, names the
    folders that count, and replacing it at the end is the only step that readers see; a run that
    fails at any point leaves everything as it was. The order table is never copied: a run adds a
    folder with its new orders. The first run in ``out`` starts from the input tables. A second
    run over the same workbooks finds nothing to post.
    """
    folder = job_output(spark, "nightly_fleet_update", out)
    run = run_folder(spark, "nightly_fleet_update", out)
    raw_units, raw_orders, consumables, proposals = load(spark, root, "field_units", "field_orders", "consumables", "proposals")
    paths = published_paths(spark, folder) or {
        "units": [f"{root}/units.parquet"], "consumable_orders": [f"{root}/consumable_orders.parquet"]}
    units, orders = spark.read.parquet(*paths["units"]), spark.read.parquet(*paths["consumable_orders"])

    reports = replace_table(fo.latest_unit_reports(fo.clean_field_units(raw_units)), f"{run}/reports")
    merged = replace_table(registry.merge_units(units, reports), f"{run}/units")
    bad_date = malformed_date(F.col("order_date").cast("string"))
    replace_table(raw_orders.where(bad_date), f"{run}/set_aside")
    arrived = fo.clean_field_orders(raw_orders.where(~bad_date), strict=False)
    if "posted" in paths:  # before repeats are collapsed, as most workbooks were there the night before
        arrived = posting.orders_not_in(arrived, spark.read.parquet(*paths["posted"]))
    # Stored, since numbering reads the orders twice: once to find its ranges.
    resolved = replace_table(posting.resolve_orders(fo.dedup_orders(arrived), merged, consumables), f"{run}/resolved")
    last = int(orders.agg(F.max("order_id")).first()[0] or 0)
    posted = replace_table(posting.number_orders(resolved, last), f"{run}/posted")
    added = replace_table(posting.order_rows(posted), f"{run}/consumable_orders")
    figures = replace_table(monthly_kpis(merged, proposals, orders.unionByName(added)), f"{run}/monthly_kpis")

    written = lambda name: current_version(spark, f"{run}/{name}")
    paths |= {"units": [written("units")], "monthly_kpis": [written("monthly_kpis")]}
    if posted.limit(1).count():
        for name in ("posted", "consumable_orders"):
            paths[name] = [*paths.get(name, []), written(name)]
    rows = [(name, place, path) for name, folders in paths.items() for place, path in enumerate(folders)]
    replace_table(spark.createDataFrame(rows, "name string, place int, path string"), f"{folder}/published")
    return figures


def sql_over_tables(spark: SparkSession, root: str, sql: str = USE_PER_MODEL) -> DataFrame:
    """The result of an analyst's SELECT statement over the input tables that it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName().removesuffix(".parquet") for f in files if f.getPath().getName().endswith(".parquet")]
    named = [name for name in names if re.search(rf"\b{re.escape(name)}\b", sql, re.IGNORECASE)]
    return query_tables(spark, dict(zip(named, load(spark, root, *named))), sql)
