"""Jobs that write: full replaces, refused loads, reruns and exports read back."""

import csv
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetlens.plans import field, fleet, investment, market, sales
from fleetlens.sources.tables import current_version, read_table


def _csv_rows(folder):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder.replace("file:", ""), "part-*.csv"))):
        with open(path, encoding="utf-8", newline="") as fh:
            rows += list(csv.DictReader(fh))
    return rows


def test_field_etl_writes_tables_and_reruns_identically(spark, out_dir):
    root = data_dir("sf0.001")
    first = field.field_etl(spark, root, out=out_dir).collect()
    units = read_table(spark, f"{out_dir}/field_units")
    assert first[0].units_loaded == units.count()
    second = field.field_etl(spark, root, out=out_dir).collect()
    assert first == second
    assert read_table(spark, f"{out_dir}/field_units").count() == units.count()
    exported = _csv_rows(current_version(spark, f"{out_dir}/consumables_spend_csv"))
    assert len(exported) == read_table(spark, f"{out_dir}/consumables_spend").count()
    assert set(exported[0]) == {"item_name", "total_qty", "total_spend"}
    for table in ["units_by_status", "deployed_by_industry", "revenue_summary", "field_orders"]:
        assert current_version(spark, f"{out_dir}/{table}") is not None


def test_malformed_order_date_refuses_the_load(spark, tmp_path, out_dir):
    # A copy of the smallest tables with one made-up malformed order date.
    src = data_dir("sf0.001")
    root = str(tmp_path / "input")
    os.makedirs(root)
    shutil.copy(f"{src}/field_units.parquet", root)
    orders = spark.read.parquet(f"{src}/field_orders.parquet")
    broken = orders.limit(20).withColumn("order_date", F.lit("2024-02-30"))
    orders.unionByName(broken).write.parquet(f"{root}/field_orders.parquet")
    field.field_etl(spark, src, out=out_dir)
    before = current_version(spark, f"{out_dir}/field_orders")
    units_before = current_version(spark, f"{out_dir}/field_units")
    with pytest.raises(field.MalformedOrderDates):
        field.field_etl(spark, root, out=out_dir)
    assert current_version(spark, f"{out_dir}/field_orders") == before
    assert current_version(spark, f"{out_dir}/field_units") == units_before
    with pytest.raises(field.MalformedOrderDates):
        field.field_orders_ingest(spark, root, out=f"{out_dir}/other")
    assert current_version(spark, f"{out_dir}/other/field_orders") is None
    quarantined = field.field_orders_quarantine(spark, root, out=f"{out_dir}/q")
    assert quarantined.filter("reason = 'bad_date'").count() == 20
    accepted = read_table(spark, f"{out_dir}/q/field_orders").count()
    assert accepted + quarantined.count() == orders.count() + 20


def test_market_report_writes_three_files(spark, out_dir):
    scored = market.market_report(spark, data_dir("sf0.001"), out=out_dir)
    assert "rank" not in scored.columns
    projections = _csv_rows(current_version(spark, f"{out_dir}/segment_projections"))
    assert len(projections) == 5 * scored.count()
    competitors = _csv_rows(current_version(spark, f"{out_dir}/competitor_landscape"))
    assert len(competitors) == spark.read.parquet(f"{data_dir('sf0.001')}/competitors.parquet").count()


def test_investment_model_and_sales_report_write(spark, out_dir):
    root = data_dir("sf0.001")
    kpis = investment.investment_model(spark, root, out=out_dir)
    n = spark.read.parquet(f"{root}/scenarios.parquet").count()
    assert kpis.count() == n
    assert read_table(spark, f"{out_dir}/schedule").count() == 5 * n
    assert read_table(spark, f"{out_dir}/statement").count() == 13 * n
    first = sales.sales_report(spark, root, out=f"{out_dir}/sales").collect()
    again = sales.sales_report(spark, root, out=f"{out_dir}/sales").collect()
    assert first == again and len(first) == 9


def test_units_jobs_on_their_own_copy(spark, out_dir):
    root = data_dir("sf0.001")
    appended = field.units_append_from_field(spark, root, out=out_dir)
    merged = field.units_status_merge(spark, root, out=out_dir)
    units = spark.read.parquet(f"{root}/units.parquet")
    assert merged.count() == units.count() + appended.count()
    assert merged.select("unit_id").distinct().count() == merged.count()


def test_fleet_report_sections(spark, out_dir):
    index = fleet.fleet_report(spark, data_dir("sf0.001"), out=out_dir).orderBy("position").collect()
    assert [r.section for r in index] == ["deployed_units", "reorder_list", "revenue_by_industry",
                                          "expiring_warranties", "proposal_status_share"]
    assert read_table(spark, f"{out_dir}/reorder_list").count() == index[1].rows
