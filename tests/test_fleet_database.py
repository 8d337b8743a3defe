"""Loading, changing and querying the fleet database, worked out by hand on made-up rows."""

import datetime as dt
import logging
import random
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import samples as S
from fleetlens.operators import consumables as co
from fleetlens.operators import dashboard, history, posting, pricing
from fleetlens.operators import fleet as fl
from fleetlens.operators import investment as inv
from fleetlens.operators.ordering import number_rows, running_total
from fleetlens.plans import database
from fleetlens.sources import query_tables, read_table, replace_table
from fleetlens.sources import tables as managed
from test_sources import _workbook

DAY = dt.date
NOW = dt.datetime(2025, 1, 1)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def write_inputs(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        frame(spark, rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# Loading exports ---------------------------------------------------------------------------

# Made-up exports. Customer 2 has no name, so unit 11 and proposal 2 go, and with the unit its
# warranty and order. Units 12 and 13 share a serial; 14 shares it too but is refused anyway.
EXPORTS = {
    "customers": 'customer_id,company_name,industry,country,state,contact_name,contact_email,created_at\n'
                 '1,"Ab ""C"", \\Ltd\n2nd line",,NA,null,  x ,Null,2024-01-01 10:00:00\n2,NA,Rail,,,,,\n',
    "units": "unit_id,serial_number,model_version,manufacture_date,status,customer_id,deployed_date,notes\n"
             "10,A,m,2024-01-01,Deployed,1,,\n11,B,m,,Deployed,2,,\n13,C,m,,Demo,,,\n12,C,m,,Demo,1,,\n"
             "9,C,m,,Demo,77,,\n15,null,m,,Demo,,,\n",
    "warranties": "warranty_id,unit_id,start_date,end_date,warranty_type\n1,10,2024-01-01,2025-01-01,NA\n"
                  "2,11,2024-01-01,2025-01-01,\n3,,2024-01-01,2025-01-01,\n4,12,2024-01-01,NA,\n5,13,2024-01-01,2025-01-01,\n",
    "consumable_orders": "order_id,unit_id,consumable_id,quantity,order_date,shipped_date,total_cost\n1,10,1,2,2024-02-01,,5.00\n"
                         "2,11,1,2,2024-02-01,,5.00\n3,10,2,2,,,NA\n4,10,1,2,,,100000000.00\n5,10,1,2,,,-99999999.99\n",
    "proposals": "proposal_id,customer_id,created_date,status,units_quoted,quoted_price,notes\n1,1,2024-01-01,Won,1,9.00,\n2,2,,,,,\n",
}


def export(spark, folder, changes=None):
    for table, text in {**EXPORTS, **(changes or {})}.items():
        (folder / table).mkdir(parents=True, exist_ok=True)
        (folder / table / "part.csv").write_text(text, encoding="utf-8")
    (folder / "consumables").mkdir(exist_ok=True)
    header = ["consumable_id", "item_name", "sku", "unit_price", "stock_qty", "reorder_level"]
    sheet = [header, [1, "belt", "NA", 2.5, 7, "null"], [2, "y" * 101, "k", 1, 1, 1]]
    cell = lambda v: f'<c t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str) else f"<c><v>{v}</v></c>"
    (folder / "consumables" / "w.xlsx").write_bytes(_workbook(["".join(map(cell, row)) for row in sheet], sheet="Consumables"))


def test_refusals_cascade_through_the_database(spark, tmp_path):
    export(spark, tmp_path / "exports")
    refused = database.load_fleet_database(spark, str(tmp_path / "exports"), out=str(tmp_path / "db"))
    assert sorted(map(tuple, refused.collect())) == sorted([
        ("customers", 2, "not_null"), ("consumables", 2, "bound"), ("units", 11, "foreign_key"), ("units", 9, "foreign_key"),
        ("units", 13, "unique"), ("units", 15, "not_null"), ("warranties", 2, "foreign_key"), ("warranties", 4, "not_null"),
        ("warranties", 5, "foreign_key"), ("consumable_orders", 2, "foreign_key"), ("consumable_orders", 3, "foreign_key"),
        ("consumable_orders", 4, "bound"), ("proposals", 2, "foreign_key")])
    loaded = lambda table: read_table(spark, f"{tmp_path}/db/{table}")
    assert tuple(loaded("customers").first()) == (
        1, 'Ab "C", \\Ltd\n2nd line', None, None, None, "  x ", "Null", dt.datetime(2024, 1, 1, 10))
    assert tuple(loaded("consumables").first()) == (1, "belt", None, D("2.50"), 7, None)
    assert {r.unit_id for r in loaded("units").collect()} == {10, 12}
    assert {r.order_id for r in loaded("consumable_orders").collect()} == {1, 5}
    assert loaded("warranties").count() == 2 and loaded("proposals").count() == 1


def test_unreadable_export_replaces_no_table(spark, tmp_path):
    export(spark, tmp_path / "exports")
    load = lambda: database.load_fleet_database(spark, str(tmp_path / "exports"), out=str(tmp_path / "db"))
    load()
    versions = [managed.current_version(spark, f"{tmp_path}/db/{t}") for t in EXPORTS]
    # A made-up malformed date.
    export(spark, tmp_path / "exports", {"proposals": EXPORTS["proposals"].replace("2024-01-01", "2024-02-30")})
    with pytest.raises(Exception, match="created_date is not a date"):
        load()
    assert [managed.current_version(spark, f"{tmp_path}/db/{t}") for t in EXPORTS] == versions


# Posting field orders ----------------------------------------------------------------------

def field_order(serial, item, quantity=1, date="2024-05-01", price="2.00", day=1):
    return serial, item, quantity, date, D(price), f"/landing/{day}.xlsx", dt.datetime(2024, 6, day)


def post_inputs(spark, folder, orders):
    return write_inputs(
        spark, folder, field_orders=(orders, S.FIELD_ORDERS_SCHEMA),
        units=([(7, " sn-1 ", None, None, None, None, None, None), (5, "SN-1", None, None, None, None, None, None),
                (6, None, None, None, None, None, None, None)], S.UNITS_SCHEMA),
        consumables=([(3, "Sanding\u00a0 belt", None, None, 1, 1), (4, None, None, None, 1, 1)], S.CONSUMABLES_SCHEMA),
        consumable_orders=([(40, 5, 3, 1, None, None, D("1.00"))], S.ORDERS_SCHEMA))


def test_orders_are_posted_once(spark, tmp_path, caplog):
    orders = [
        field_order("sn-1", "sanding belt ", 2, day=2), field_order("SN-1", "SANDING  BELT", None, None, day=1),
        field_order("SN-1", "SANDING  BELT", None, None, day=3),  # sent again
        field_order("SN-9", "sanding belt"), field_order(None, "sanding belt"), field_order("SN-1", None),
        field_order("SN-1", "sanding belt", 50, price="2000000.00"),
    ]
    table = str(tmp_path / "orders")
    root = post_inputs(spark, tmp_path / "first", orders)
    replace_table(spark.read.parquet(f"{root}/consumable_orders.parquet"), table)
    with caplog.at_level(logging.WARNING):
        posted = sorted(map(tuple, database.field_orders_post(spark, root, table=table).collect()))
    assert posted == [(41, 5, 3, None, None, None, None), (42, 5, 3, 2, DAY(2024, 5, 1), None, D("4.00"))]
    assert "4 field orders were not posted" in caplog.text
    assert database.field_orders_post(spark, root, table=table).count() == 0
    assert read_table(spark, table).count() == 3
    # The next workbook repeats an order and brings a new one.
    later = post_inputs(spark, tmp_path / "later", [*orders[:2], field_order("SN-1", "sanding belt", 9, day=9)])
    assert [r.order_id for r in database.field_orders_post(spark, later, table=table).collect()] == [43]
    assert sorted(r.order_id for r in read_table(spark, table).collect()) == [40, 41, 42, 43]


def test_names_are_cleaned_once_for_each_order(spark):
    order = lambda serial, item: (serial, item, 1, None, D("2.00"), D("2.00"), "/landing/o.xlsx", NOW, 1)
    given = [order(*names) for names in (("SN-1", "BELT"), ("SN-1", " bElt\u3000"), ("SN-9", "belt"), (None, "belt"), ("", None), ("SN-1", "Belt"))]
    orders = spark.createDataFrame(given, "serial_number string, item_name string, quantity long, order_date timestamp_ntz, "
                                   "unit_price decimal(10,2), total_cost decimal(31,2), source_file string, first_received_at timestamp_ntz, copies long")
    units = spark.createDataFrame([(7, "Sn-1 "), (8, "SN-1"), (9, None), (10, " ")], "unit_id long, serial_number string")
    items = spark.createDataFrame([(3, " belt"), (4, None)], "consumable_id long, item_name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = posting.resolve_orders(orders, units, items)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = [(*r[:2], r.unit_id, r.consumable_id, r.refusal) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(rows, key=repr) == sorted([
        ("SN-1", "BELT", 7, 3, None), ("SN-1", " bElt\u3000", 7, 3, None), ("SN-9", "belt", None, 3, "unknown_unit"),
        (None, "belt", None, 3, "unknown_unit"), ("", None, 10, None, "unknown_item"), ("SN-1", "Belt", 7, 3, None)], key=repr)
    # Sorting by an expression would clean the names again in every comparison.
    sorts = [line for line in plan.splitlines() if "Sort [" in line]
    assert len(sorts) == 4 and not any("upper(" in line for line in sorts)


def test_posting_recovers_from_a_run_that_died_between_its_writes(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "orders")
    root = post_inputs(spark, tmp_path / "in", [field_order("SN-1", "sanding belt"), field_order("SN-1", "sanding belt", 2)])
    replace_table(spark.read.parquet(f"{root}/consumable_orders.parquet"), table)

    def die_at_the_table(df, path, key=None):
        if path == table:
            raise OSError("lost")
        managed.append_rows(df, path, key)

    monkeypatch.setattr(database, "append_rows", die_at_the_table)
    with pytest.raises(OSError):
        database.field_orders_post(spark, root, table=table)
    assert read_table(spark, table).count() == 1
    monkeypatch.undo()
    assert database.field_orders_post(spark, root, table=table).count() == 0
    assert sorted(r.order_id for r in read_table(spark, table).collect()) == [40, 41, 42]


def test_new_companies_are_registered_once(spark, tmp_path):
    deal = lambda customer, industry: (customer, industry, None, None, None, None, None)
    root = write_inputs(
        spark, tmp_path / "in", customers=(S.customers_rows(), S.CUSTOMERS_SCHEMA),
        deals=([deal(" ALPHA air", "Rail"), deal("Zeta", None), deal("zeta ", " Rail "), deal("ZETA", " "), deal("  ", "Rail"),
                deal(None, "Rail"), deal("Brio\u3000", "  ")], S.DEALS_SCHEMA))
    table = str(tmp_path / "customers")
    replace_table(spark.read.parquet(f"{root}/customers.parquet"), table)
    run = lambda: sorted(map(tuple, database.customers_append_from_deals(spark, root, table=table, loaded_at=NOW).collect()))
    assert run() == [(6, "Brio", None, None, None, None, None, NOW), (7, "ZETA", "Rail", None, None, None, None, NOW)]
    assert run() == [] and read_table(spark, table).count() == 7


# Questions to the tables -------------------------------------------------------------------

def test_names_are_known_to_one_statement_only(spark):
    spark.range(3).createOrReplaceTempView("units")
    units = spark.createDataFrame([(1, "{a}"), (2, "b")], "id long, name string")
    found = query_tables(spark, {"units": units, "other": spark.range(1)}, "SELECT name FROM units WHERE name LIKE '{%' -- braces\n;")
    assert [r.name for r in found.collect()] == ["{a}"]
    assert spark.table("units").count() == 3
    assert [t.name for t in spark.catalog.listTables() if t.isTemporary] == ["units"]
    for statement in ["DROP VIEW units", "INSERT INTO units VALUES (1)", "CREATE TEMP VIEW x AS SELECT 1", "SELECT 1; DROP VIEW units"]:
        with pytest.raises(ValueError):
            query_tables(spark, {"units": units}, statement)
    spark.catalog.dropTempView("units")


def test_status_periods(spark):
    report = lambda serial, status, day, file="a": (serial, None, None, None, status, None, None, file, dt.datetime(2024, 1, day))
    rows = [
        report("s1", "Demo", 1), report(" S1", "demo ", 2), report("S1", "Deployed", 5), report("S1", "Deployed", 5),
        report("S1", "Returned", 5, "b"), report("S1", "Demo", 9), report("S2", "Demo", 3), report("S1", "  ", 7),
        report("S1", None, 8), report(None, "Demo", 1), report(" ", "Demo", 1), report("S2", "Sent", 3), report("S2", "sent", 4),
    ]
    rows += [report("HOT", "Demo", 1 + i % 3) for i in range(300)]
    periods = history.unit_status_periods(frame(spark, rows, S.FIELD_UNITS_SCHEMA))
    at = lambda day: dt.datetime(2024, 1, day)
    assert sorted(map(tuple, periods.collect())) == [
        ("HOT", "Demo", at(1), None, 3), ("S1", "Demo", at(1), at(5), 2), ("S1", "Demo", at(9), None, 1),
        ("S1", "Returned", at(5), at(9), 1), ("S2", "Sent", at(3), None, 2)]
    assert sorted(map(tuple, history.status_at(periods, "2024-01-05").collect())) == [
        ("HOT", "Demo"), ("S1", "Returned"), ("S2", "Sent")]


def test_bundles_with_a_unit_that_orders_everything(spark):
    # Unit 0 orders 300 items, units 1 to 99 order items 1 and 2 or 2 and 3.
    order = lambda unit, item: (0, unit, item, 1, None, None, None)
    rows = [order(0, i) for i in range(300)] * 2 + [order(None, 1), order(5, None)]
    rows += [order(u, i) for u in range(1, 100) for i in ((1, 2) if u < 40 else (2, 3))]
    orders = frame(spark, rows, S.ORDERS_SCHEMA)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in co.bought_together(orders, 40).collect()}
    assert found == {(1, 2): (40, 100, 40, 1.0), (2, 3): (100, 61, 61, 1.0)}
    assert set((r.item_a, r.item_b) for r in co.bought_together(orders, 41).collect()) == {(2, 3)}
    everything = co.bought_together(orders, 1)
    assert everything.count() == 300 * 299 // 2 == everything.where("item_a < item_b").distinct().count()


def test_months_with_one_kind_of_event(spark):
    unit = lambda i, status, day: (i, None, None, None, status, None, day, None)
    units = frame(spark, [unit(1, "Deployed", DAY(2024, 1, 31)), unit(2, "Returned", DAY(2024, 1, 1)), unit(3, "Deployed", None),
                          unit(4, "Deployed", DAY(2024, 5, 1))], S.UNITS_SCHEMA)
    proposals = frame(spark, [(1, 9, DAY(2024, 2, 1), "Won", 1, D("5.00"), None), (2, None, DAY(2024, 2, 2), "won", 1, D("7.00"), None),
                              (3, 9, None, "Won", 1, D("9.00"), None), (4, 9, DAY(2024, 5, 3), "Won", 1, None, None)], S.PROPOSALS_SCHEMA)
    orders = frame(spark, [(1, 1, 1, 1, DAY(2023, 12, 31), None, D("-2.50")), (2, 1, 1, 1, None, None, D("1.00"))], S.ORDERS_SCHEMA)
    zero = D("0.00")
    assert sorted(map(tuple, dashboard.monthly_kpis(units, proposals, orders).collect())) == [
        (DAY(2023, 12, 1), 0, 0, 0, zero, 1, D("-2.50")), (DAY(2024, 1, 1), 2, 1, 0, zero, 0, zero),
        (DAY(2024, 2, 1), 0, 1, 2, D("5.00"), 0, zero), (DAY(2024, 5, 1), 1, 2, 1, zero, 0, zero)]


def test_reorder_forecast_counts_service_days_only(spark):
    unit = lambda i, status, day: (i, None, None, None, status, None, day, None)
    # Unit 1 served all 365 days, unit 2 the last 73: 438 days by two units.
    units = frame(spark, [unit(1, "Deployed", DAY(2020, 1, 1)), unit(2, "Deployed", DAY(2024, 10, 20)), unit(3, "Returned", DAY(2020, 1, 1)),
                          unit(4, "Deployed", DAY(2025, 1, 1))], S.UNITS_SCHEMA)
    order = lambda unit_id, item, quantity, day: (0, unit_id, item, quantity, day, None, None)
    orders = frame(spark, [
        order(1, 1, 30, DAY(2024, 1, 2)), order(1, 1, 9, DAY(2024, 1, 1)), order(2, 1, 15, DAY(2024, 10, 20)), order(2, 1, -1, DAY(2024, 12, 31)),
        order(2, 1, 99, DAY(2024, 10, 19)), order(3, 1, 99, DAY(2024, 6, 1)), order(2, 2, None, DAY(2024, 12, 1)), order(1, 3, -4, DAY(2024, 12, 1)),
    ], S.ORDERS_SCHEMA)
    found = {r.consumable_id: r for r in co.reorder_forecast(frame(spark, S.consumables_rows(), S.CONSUMABLES_SCHEMA), orders, units, "2024-12-31").collect()}
    demand = 44 / 438 * 2 * 365 / 12
    assert found[1].expected_monthly_demand == pytest.approx(demand) and found[1].months_covered == pytest.approx(12 / demand)
    assert found[2].expected_monthly_demand == 0 and found[2].months_covered is None
    assert found[3].expected_monthly_demand < 0 and found[3].months_covered is None
    nobody = co.reorder_forecast(frame(spark, S.consumables_rows(), S.CONSUMABLES_SCHEMA), orders, units.where("false"), "2024-12-31")
    assert {r.expected_monthly_demand for r in nobody.collect()} == {0.0}


def test_sensitivity_of_the_base_case(spark):
    rows = [(0, *S.BASE_SCENARIO), (1, *[None if c == "injury_cost" else v for c, v in zip(S.SCENARIO_COLUMNS, S.BASE_SCENARIO)]),
            (2, *[0.0] * 18)]
    scenarios = frame(spark, rows, S.SCENARIOS_SCHEMA)
    found = {(r.scenario_id, r.input): tuple(r)[2:] for r in inv.investment_sensitivity(scenarios).collect()}
    assert len(found) == 48
    assert found[0, "purchase_price"] == pytest.approx((1_260_500, 1_190_500, -70_000))
    assert found[0, "hourly_wage"] == pytest.approx((1_085_500, 1_365_500, 280_000))
    assert {v for (i, _), v in found.items() if i == 1} == {(None, None, None)}
    assert {v[2] for (i, _), v in found.items() if i == 2} == {0.0}
    # Changing an input by hand gives what the model itself computes.
    halved = scenarios.where("scenario_id = 0").withColumn("workers", F.col("workers") * 0.5)
    low = inv.investment_sensitivity(scenarios, percent=50).where("scenario_id = 0 AND input = 'workers'").first().low_net_benefit
    assert low == pytest.approx(inv.investment_kpis(halved).first().net_benefit)
    assert "Exchange" not in inv.investment_sensitivity(scenarios)._jdf.queryExecution().executedPlan().toString()


# Merging customers and the nightly update --------------------------------------------------

def test_records_of_one_company_become_one(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day)
    customers = [
        (3, "Zeta ", " ", None, None, "P", None, at(5)), (1, " ", None, "USA", None, None, None, None),
        (7, "ZETA", "Rail", " ", "WA", "Q", "q@z.example", at(2)), (9, "zeta", "Marine", "CAN", "ON", None, None, None),
        (2, None, None, None, None, None, None, at(1))]
    unit = lambda i, customer: (i, f"s{i}", None, None, None, customer, None, "note")
    quote = lambda i, customer: (i, customer, None, "Won", 1, D("1.00"), None)
    tables = {"customers": (customers, S.CUSTOMERS_SCHEMA), "proposals": ([quote(1, 9), quote(2, 3)], S.PROPOSALS_SCHEMA),
              "units": ([unit(1, 7), unit(2, 1), unit(3, None), unit(4, 99), unit(5, 9)], S.UNITS_SCHEMA)}
    base = str(tmp_path / "db")
    for name, (rows, schema) in tables.items():
        replace_table(frame(spark, rows, schema), f"{base}/{name}")
    merge = lambda: sorted(map(tuple, database.customers_merge(spark, "", tables=base).collect()))
    expected = [(1, None, None, "USA", None, None, None, None, 1, 1, 0), (2, None, None, None, None, None, None, at(1), 1, 0, 0),
                (3, "Zeta ", "Rail", " ", "WA", "P", None, at(2), 3, 2, 2)]
    assert merge() == expected
    assert sorted(map(tuple, read_table(spark, f"{base}/removed_customers").collect())) == [(7, 3), (9, 3)]
    assert {r.unit_id: r.customer_id for r in read_table(spark, f"{base}/units").collect()} == {1: 3, 2: 1, 3: None, 4: 99, 5: 3}
    versions = [managed.current_version(spark, f"{base}/{t}") for t in tables]
    again = merge()
    assert [r[:8] + r[9:] for r in again] == [r[:8] + r[9:] for r in expected]
    assert [managed.current_version(spark, f"{base}/{t}") for t in tables] == versions


def nightly_inputs(spark, folder, orders, status="Deployed"):
    report = ("sn-2", "m", "Zeta", None, status, "2024-06-02", None, "/landing/u.xlsx", NOW)
    write_inputs(spark, folder, field_units=([report], S.FIELD_UNITS_SCHEMA), proposals=([], S.PROPOSALS_SCHEMA))
    return post_inputs(spark, folder, orders)


def test_nightly_update_is_published_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    # An order for a unit that only the field reports know, and one with a made-up impossible date.
    orders = [field_order("SN-2", "sanding belt", 3), field_order("SN-1", "sanding belt", 1, "2024-02-30")]
    root, out = nightly_inputs(spark, tmp_path / "in", orders), str(tmp_path / "out")
    expected = [(DAY(2024, 5, 1), 0, 0, 0, D("0.00"), 1, D("6.00")), (DAY(2024, 6, 1), 1, 1, 0, D("0.00"), 0, D("0.00"))]
    run = lambda folder: sorted(map(tuple, database.nightly_fleet_update(spark, folder, out=out).collect()))
    table = lambda name: spark.read.parquet(*database.published_paths(spark, out)[name])
    assert run(root) == expected == run(root)
    assert sorted(map(tuple, table("consumable_orders").select("order_id", "unit_id").collect())) == [(40, 5), (41, 8)]
    assert table("units").count() == 4
    before = database.published_paths(spark, out)
    later = nightly_inputs(spark, tmp_path / "later", [field_order("SN-2", "sanding belt", 5)], "Returned")
    monkeypatch.setattr(database, "monthly_kpis", lambda *tables: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run(later)
    assert database.published_paths(spark, out) == before
    monkeypatch.undo()
    run(later)
    assert table("consumable_orders").count() == 3 and table("units").where("status = 'Returned'").count() == 1


def test_nightly_update_looks_up_each_order_once(spark, tmp_path, monkeypatch):
    sources, number = [], database.posting.number_orders
    monkeypatch.setattr(database.posting, "number_orders", lambda rows, last: sources.extend(rows.inputFiles()) or number(rows, last))
    root = nightly_inputs(spark, tmp_path / "in", [field_order("SN-2", "sanding belt", 3)])
    database.nightly_fleet_update(spark, root, out=str(tmp_path / "out"))
    assert sources and all("/resolved/" in path for path in sources)


def test_nightly_update_collapses_only_orders_not_yet_posted(spark, tmp_path, monkeypatch):
    seen, dedup = [], database.fo.dedup_orders
    monkeypatch.setattr(database.fo, "dedup_orders", lambda rows: seen.append(rows.count()) or dedup(rows))
    first = [field_order("SN-2", "sanding belt", None, None), field_order(" sn-2", "sanding belt", None, None, day=2),
             field_order("SN-1", "sanding belt", 3), field_order(None, "sanding belt")]
    later = [*first, field_order("SN-1", "sanding belt", 4, day=5), field_order("SN-1", "sanding belt", 4, day=4)]
    out = str(tmp_path / "out")
    for name, orders in (("first", first), ("later", later)):
        database.nightly_fleet_update(spark, nightly_inputs(spark, tmp_path / name, orders), out=out)
    # Of the later ones, the order without a serial was never posted, and two are copies of a new one.
    assert seen == [4, 3]
    posted = spark.read.parquet(*database.published_paths(spark, out)["posted"])
    assert sorted((r.order_id, r.quantity) for r in posted.collect() if r.quantity) == [(41, 3), (43, 4)]
    assert posted.count() == 3


def test_numbering_stores_little(spark):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for top in (folder, folder.parent) for f in top.rglob("*") if f.is_file())
    before = stored()
    rows = spark.range(50_000).select("id", F.lit("/landing/field/north/orders.xlsx").alias("source_file"))
    numbered = number_rows(rows, [F.col("id").desc()])
    assert stored() - before < 2_000_000
    assert numbered.where("row_no + id <> 50000").count() == 0 and numbered.count() == 50_000


# Stock, warranties, returns and prices -----------------------------------------------------

def test_running_totals_of_a_hot_group_are_exact(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("item"), "id", (F.col("id") % 7).alias("n"))
    totals = running_total(rows.repartition(5), "item", [F.col("id").desc()], "n")
    found = [r.running_total for r in totals.where("item = 1").orderBy(F.desc("id")).collect()]
    expected, total = [], 0
    for i in reversed([i for i in range(3000) if i % 3 > 0 or i == 1]):
        total += i % 7
        expected.append(total)
    assert found == expected and totals.count() == 3000


def test_oldest_orders_get_the_stock(spark):
    order = lambda i, item, quantity, day, shipped=None: (i, None, item, quantity, day and DAY(2024, 1, day), shipped, None)
    consumables = frame(spark, [(1, None, None, None, 10, None), (2, None, None, None, None, None), (3, None, None, None, -5, None)], S.CONSUMABLES_SCHEMA)
    orders = frame(spark, [
        order(5, 1, 4, 2), order(4, 1, 5, 2), order(1, 1, 3, None), order(2, 1, 9, 1, DAY(2024, 1, 3)), order(6, 1, -3, 1), order(7, 1, 2, 3),
        order(8, 2, 1, 1), order(9, 3, 1, 1), order(10, 99, 1, 1), order(11, None, 1, 1)], S.ORDERS_SCHEMA)
    found = {r.order_id: (r.allocated, r.shortage, r.outcome) for r in co.stock_allocation(consumables, orders).collect()}
    assert found == {4: (5, 0, "full"), 5: (4, 0, "full"), 7: (1, 1, "part"), 1: (0, 3, "none"), 8: (0, 1, "none"), 9: (0, 1, "none")}


def test_warranty_gaps(spark):
    unit = lambda i, status="Deployed", day=DAY(2024, 1, 10): (i, f"s{i}", None, None, status, None, day, None)
    cover = lambda unit_id, a, b: (0, unit_id, a and DAY(2024, 1, a), b and DAY(2024, 1, b), None)
    units = frame(spark, [unit(1), unit(2), unit(3), unit(4, "Demo"), unit(5, day=None), unit(6, day=DAY(2024, 2, 1)), unit(7)], S.UNITS_SCHEMA)
    warranties = frame(spark, [
        cover(1, 1, 12), cover(1, 13, 20), cover(1, 14, 15), cover(1, 14, 15), cover(1, 22, 25),  # nested, adjoining, repeated
        cover(2, 5, 31), cover(3, 15, 12), cover(3, None, 20), cover(3, 11, None), cover(3, 31, 31), cover(7, 1, 5)], S.WARRANTIES_SCHEMA)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in fl.warranty_gaps(units, warranties, "2024-01-30").collect()) == [
        (1, DAY(2024, 1, 21), DAY(2024, 1, 21), 1), (1, DAY(2024, 1, 26), DAY(2024, 1, 30), 5),
        (3, DAY(2024, 1, 10), DAY(2024, 1, 30), 21), (7, DAY(2024, 1, 10), DAY(2024, 1, 30), 21)]


def test_returns_of_an_investment(spark):
    scenario = lambda i, **changes: (i, *[changes.get(c, v) for c, v in zip(S.SCENARIO_COLUMNS, S.BASE_SCENARIO)])
    scenarios = frame(spark, [
        scenario(0), scenario(1, injury_cost=None), scenario(2, purchase_price=-20_000.0), scenario(3, workers=1.0, manual_rework_rate=0.0),
        scenario(4, purchase_price=9e9), scenario(5, purchase_price=0.0, installation=1.0, training=0.0)], S.SCENARIOS_SCHEMA)
    found = {r.scenario_id: r for r in inv.investment_returns(scenarios).collect()}
    assert found[0].npv == pytest.approx(839_640.058, abs=1e-3) and found[0].irr == pytest.approx(0.819142, abs=1e-6)
    assert found[0].payback_years == 2
    assert tuple(found[1])[1:] == (None, None, None)
    assert found[2].irr is None and found[2].payback_years == 0
    assert found[3].irr is None and found[3].payback_years is None and found[3].npv < 0
    for i, horizon in ((0, 5), (4, 5), (5, 5), (0, 1), (4, 30), (0, 30)):
        rate = inv.investment_returns(scenarios.where(f"scenario_id = {i}"), horizon=horizon).first().irr
        at_rate = inv.investment_returns(scenarios.where(f"scenario_id = {i}"), rate, horizon).first()
        assert at_rate.npv == pytest.approx(0, abs=1e-5 * (1 + abs(found[i].npv)))
    undiscounted = inv.investment_returns(scenarios.where("scenario_id = 0"), 0).first().npv
    assert undiscounted == pytest.approx(inv.investment_kpis(scenarios.where("scenario_id = 0")).first().net_benefit)


def test_price_steps_are_the_best_falling_fit(spark):
    draw = random.Random(3)
    prices = {"Rail": [draw.randint(1, 60) for _ in range(400)], "Marine": [5, 5, 7]}
    quotes, customers = [], [(1, "a", "Rail"), (2, "b", "Rail"), (3, "c", "Marine"), (4, "d", None)]
    for industry, values in prices.items():
        for p in values:
            customer = 3 if industry == "Marine" else draw.choice([1, 2])
            quotes.append((len(quotes), customer, None, draw.choice(["Won"] * (60 - p) + ["Lost"] * p), 3, D(3 * p), None))
    odd = [(0, 1, None, "won", 1, D(1), None), (0, 1, None, "Won", 0, D(1), None), (0, 4, None, "Won", 1, D(1), None),
           (0, 1, None, "Lost", 1, None, None), (0, None, None, "Lost", 1, D(1), None)]
    companies = frame(spark, [(*c, None, None, None, None, None) for c in customers], S.CUSTOMERS_SCHEMA)
    found = pricing.price_demand_curve(frame(spark, quotes + odd, S.PROPOSALS_SCHEMA), companies).orderBy("industry", "min_price").collect()
    # The fitted rate at a price is the least, over lower starts, of the greatest mean up to a higher end.
    points = {}
    for _, customer, _, status, _, total, _ in quotes:
        points.setdefault("Marine" if customer == 3 else "Rail", {}).setdefault(int(total / 3), []).append(status == "Won")
    for industry, by_price in points.items():
        steps = [r for r in found if r.industry == industry]
        rates = [r.win_rate for r in steps]
        assert rates == sorted(set(rates), reverse=True) and sum(r.best for r in steps) == 1
        mean = lambda a, b: sum(sum(by_price[p]) for p in by_price if a <= p <= b) / sum(len(by_price[p]) for p in by_price if a <= p <= b)
        for p in by_price:
            fitted = min(max(mean(a, b) for b in by_price if b >= p) for a in by_price if a <= p)
            assert next(r.win_rate for r in steps if r.min_price <= p <= r.max_price) == pytest.approx(fitted)
