"""The streams load every landed file once, however old, also across restarts."""

import os

import pytest
from pyspark.sql import functions as F

import samples as S
from fleetlens.operators.field import clean_field_orders
from fleetlens.plans import field
from fleetlens.sources.tables import append_rows, read_table
from fleetlens.streaming import field_feeds

DAY = 24 * 3600


def land(df, folder, name, age_days, tmp_path):
    """Land ``df`` as one file last changed ``age_days`` ago."""
    df.coalesce(1).write.parquet(str(tmp_path / f"made-{name}"))
    (part,) = (tmp_path / f"made-{name}").glob("part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    os.link(part, f"{folder}/{name}.parquet")
    changed = os.stat(part).st_mtime - age_days * DAY
    os.utime(f"{folder}/{name}.parquet", (changed, changed))


def test_batch_and_stream_fill_one_table_with_late_files_too(spark, tmp_path):
    orders = spark.createDataFrame(S.field_orders_rows(), S.FIELD_ORDERS_SCHEMA)
    orders.write.parquet(str(tmp_path / "input" / "field_orders.parquet"))
    spark.createDataFrame(S.field_units_rows(), S.FIELD_UNITS_SCHEMA).write.parquet(str(tmp_path / "input" / "field_units.parquet"))
    field.field_orders_ingest(spark, str(tmp_path / "input"), out=str(tmp_path))
    paths = [str(tmp_path / n) for n in ("landing", "field_orders", "checkpoint")]
    land(orders, paths[0], "new", 0, tmp_path)
    field_feeds.load_orders_stream(spark, *paths)
    land(orders.limit(3), paths[0], "late", 30, tmp_path)
    field_feeds.load_orders_stream(spark, *paths)
    n = orders.count()
    assert read_table(spark, paths[1]).count() == n + n + 3


def test_repeated_append_counts_once(spark, tmp_path):
    table = str(tmp_path / "table")
    for key in ("first", "second", "first"):
        append_rows(spark.range(4), table, key=key)
    assert read_table(spark, table).count() == 8


def test_fleet_status_counts_latest_reports_across_restarts(spark, tmp_path):
    units = spark.createDataFrame(S.field_units_rows(), S.FIELD_UNITS_SCHEMA)
    paths = [str(tmp_path / n) for n in ("landing", "status", "checkpoint")]
    land(units, paths[0], "first", 0, tmp_path)
    field_feeds.fleet_status_stream(spark, *paths)
    later = (
        units.where("serial_number IN ('SN-0001', 'SN-0002')").withColumn("status", F.lit("Returned"))
        .withColumn("deployed_date", F.lit("9999-12-31")).withColumn("received_at", F.expr("received_at + INTERVAL 1 DAY"))
    )
    land(later, paths[0], "second", 40, tmp_path)
    field_feeds.fleet_status_stream(spark, *paths)
    assert {tuple(r) for r in field_feeds.read_fleet_status(spark, paths[1]).collect()} == {("Deployed", 2), ("Returned", 3)}
    # The second run wrote its own changes only: one serial left each of two statuses for a third.
    changes = spark.read.parquet(paths[1]).where("batch > 0").select("status", "change").collect()
    assert {tuple(r) for r in changes} == {("Deployed", -1), ("Demo", -1), ("Returned", 2)}


def test_a_repeated_or_older_report_changes_nothing(spark, tmp_path):
    units = spark.createDataFrame(S.field_units_rows(), S.FIELD_UNITS_SCHEMA)
    paths = [str(tmp_path / n) for n in ("landing", "status", "checkpoint")]
    land(units, paths[0], "first", 5, tmp_path)
    field_feeds.fleet_status_stream(spark, *paths)
    before = {tuple(r) for r in field_feeds.read_fleet_status(spark, paths[1]).collect()}
    older = units.withColumn("status", F.lit("Demo")).withColumn("received_at", F.expr("received_at - INTERVAL 1 DAY"))
    land(older.unionByName(units), paths[0], "second", 0, tmp_path)
    field_feeds.fleet_status_stream(spark, *paths)
    assert {tuple(r) for r in field_feeds.read_fleet_status(spark, paths[1]).collect()} == before
    assert spark.read.parquet(paths[1]).where("batch > 0").count() == 0


@pytest.mark.parametrize("start, kind", [
    (field_feeds.load_orders_stream, "orders"), (field_feeds.daily_spend_stream, "orders"), (field_feeds.fleet_status_stream, "units")])
def test_many_small_files_share_a_batch(spark, tmp_path, start, kind):
    rows, schema = {"orders": (S.field_orders_rows(), S.FIELD_ORDERS_SCHEMA), "units": (S.field_units_rows(), S.FIELD_UNITS_SCHEMA)}[kind]
    paths = [str(tmp_path / n) for n in ("landing", "table", "checkpoint")]
    many = spark.createDataFrame(rows * 30, schema)
    many.repartition(120).write.parquet(paths[0])
    query = start(spark, *paths)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [many.count()]


def test_small_workbooks_share_the_files_of_the_table(spark, tmp_path):
    paths = [str(tmp_path / n) for n in ("landing", "table", "checkpoint")]
    many = spark.createDataFrame(S.field_orders_rows() * 30, S.FIELD_ORDERS_SCHEMA)
    many.repartition(60).write.parquet(paths[0])
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4m")
    try:
        field_feeds.load_orders_stream(spark, *paths)
    finally:
        spark.conf.set(key, before)
    table = read_table(spark, paths[1])
    assert len(table.inputFiles()) <= 15
    columns = ["serial_number", "item_name", "quantity", "order_date", "source_file", "received_at", "total_cost"]
    cleaned = clean_field_orders(many).select(columns)
    assert table.count() == many.count()
    assert table.select(columns).exceptAll(cleaned).count() == 0
