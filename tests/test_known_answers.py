"""Known answers on small hand-built tables, including the edge cases of each rule."""

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import samples as S
from fleetlens.operators import consumables as co
from fleetlens.operators import field as fo
from fleetlens.operators import fleet as fl
from fleetlens.operators import investment as inv
from fleetlens.operators import market as mk
from fleetlens.operators import quality as qa
from fleetlens.operators import registry
from fleetlens.operators import sales as sa
from fleetlens.operators.defaults import apply_defaults

AS_OF = dt.date(2025, 3, 1)


@pytest.fixture()
def field_units(spark):
    return spark.createDataFrame(S.field_units_rows(), S.FIELD_UNITS_SCHEMA)


@pytest.fixture()
def field_orders(spark):
    return spark.createDataFrame(S.field_orders_rows(), S.FIELD_ORDERS_SCHEMA)


@pytest.fixture()
def fleet(spark):
    return {
        "customers": spark.createDataFrame(S.customers_rows(), S.CUSTOMERS_SCHEMA),
        "units": spark.createDataFrame(S.units_rows(), S.UNITS_SCHEMA),
        "warranties": spark.createDataFrame([], S.WARRANTIES_SCHEMA),
        "consumables": spark.createDataFrame(S.consumables_rows(), S.CONSUMABLES_SCHEMA),
        "consumable_orders": spark.createDataFrame([], S.ORDERS_SCHEMA),
        "proposals": spark.createDataFrame([], S.PROPOSALS_SCHEMA),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


# Field load ------------------------------------------------------------------------------

def test_field_summaries(field_units, field_orders):
    units = fo.clean_field_units(field_units)
    orders = fo.clean_field_orders(field_orders)
    assert rows(fo.units_by_status(units)) == [("Deployed", 3), ("Demo", 1), ("Returned", 1)]
    assert sorted(rows(fo.deployed_by_industry(units))) == [
        ("Aerospace", 2, D("170000.50")), ("Rail", 1, D("120000.00"))]
    assert rows(fo.revenue_summary(units)) == [(5, D("290000.50"), D("360010.50"))]
    spend = {r[0]: (r[1], r[2]) for r in rows(fo.consumables_spend(orders))}
    assert spend == {"belt": (10, D("41.00")), "hose": (3, D("181.35")), "nozzle": (12, D("11.88")), "Belt": (1, D("9.05"))}
    assert fo.orphan_orders(orders, units).count() == 0
    unknown = units.filter(F.col("serial_number") == "SN-0005").first()
    assert unknown.industry == "Unknown" and unknown.customer == ""


def test_cleaning_edge_cases(spark):
    raw = spark.createDataFrame([
        ("\t sn-0009\xa0", None, None, "   ", None, "2024-02-30", D("1.00"), "/f", S.RECEIVED),
        ("SN-0010", None, "  Zed ", " marine ", " Deployed ", " 2024-01-05T08:00:00 ", None, "/f", S.RECEIVED),
    ], S.FIELD_UNITS_SCHEMA)
    got = fo.clean_field_units(raw).collect()
    assert got[0].serial_number == "SN-0009" and got[0].industry == "" and got[0].is_deployed is False
    assert got[0].deployed_date is None and got[0].status is None
    assert got[1].customer == "Zed" and got[1].industry == "marine" and got[1].status == "Deployed"
    assert got[1].is_deployed is True and got[1].deployed_date == dt.datetime(2024, 1, 5, 8)


def test_cleaning_is_idempotent(field_units):
    once = fo.clean_field_units(field_units)
    twice = fo.clean_field_units(once.drop("is_deployed").withColumn(
        "deployed_date", F.col("deployed_date").cast("string")))
    assert sorted(rows(once)) == sorted(rows(twice))


def test_orphans_keep_repeats_and_match_null(spark, field_units):
    orders = spark.createDataFrame([
        ("SN-9999", "x", 1, "2024-01-01", D("1.00"), "/o", S.RECEIVED),
        ("sn-9999 ", "x", 1, "2024-01-01", D("1.00"), "/o", S.RECEIVED),
        (None, "y", 1, None, D("1.00"), "/o", S.RECEIVED),
        (" sn-0001", "z", 1, "", D("1.00"), "/o", S.RECEIVED),
    ], S.FIELD_ORDERS_SCHEMA)
    units = fo.clean_field_units(field_units)
    clean = fo.clean_field_orders(orders)
    got = sorted(r.serial_number or "" for r in fo.orphan_orders(clean, units).collect())
    assert got == ["", "SN-9999", "SN-9999"]
    with_null = units.unionByName(units.limit(1).withColumn("serial_number", F.lit(None).cast("string")))
    assert sorted(r.serial_number for r in fo.orphan_orders(clean, with_null).collect()) == ["SN-9999", "SN-9999"]


def test_quarantine_reasons(spark, field_units):
    orders = spark.createDataFrame([
        ("SN-0001", "a", 1, "2024-02-30", D("1.00"), "/o", S.RECEIVED),
        ("SN-9999", "b", 1, "2024-02-01", D("1.00"), "/o", S.RECEIVED),
        ("SN-9999", "c", 1, "TBD", D("1.00"), "/o", S.RECEIVED),
        ("SN-0001", "d", 1, "", D("1.00"), "/o", S.RECEIVED),
    ], S.FIELD_ORDERS_SCHEMA)
    got = {r.item_name: r.reason for r in fo.quarantine_orders(orders, fo.clean_field_units(field_units)).collect()}
    assert got == {"a": "bad_date", "b": "orphan", "c": "bad_date", "d": None}


def test_latest_reports_and_dedup(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    raw = spark.createDataFrame([
        ("SN-1", "v1", "A", "Marine", "Demo", "2023-01-01", D("1.00"), "/b.xlsx", t1),
        ("sn-1 ", "v1", "A", "Marine", "Deployed", "2022-01-01", D("1.00"), "/a.xlsx", t2),
        ("SN-1", "v1", "A", "Marine", "Returned", "2024-01-01", D("1.00"), "/a.xlsx", t1),
        (None, "v1", "A", "Marine", "Demo", None, D("1.00"), "/a.xlsx", t1),
    ], S.FIELD_UNITS_SCHEMA)
    latest = fo.latest_unit_reports(fo.clean_field_units(raw)).collect()
    assert len(latest) == 1 and latest[0].status == "Deployed" and latest[0].reports == 3
    orders = spark.createDataFrame([
        ("SN-1", "pad", 2, "2024-01-01", D("3.00"), "/b.xlsx", t2),
        (" sn-1", "pad", 2, "2024-01-01", D("3.00"), "/a.xlsx", t2),
        ("SN-1", "pad", 2, "2024-01-01", D("3.00"), "/c.xlsx", t1),
        ("SN-1", "pad", None, None, D("3.00"), "/c.xlsx", t1),
    ], S.FIELD_ORDERS_SCHEMA)
    got = sorted(rows(fo.dedup_orders(fo.clean_field_orders(orders))), key=lambda r: r[2] or 0)
    assert got[0][2] is None and got[0][5] is None and got[0][8] == 1
    assert got[1][6] == "/c.xlsx" and got[1][7] == t1 and got[1][8] == 3 and got[1][5] == D("6.00")


def test_assign_ids_consecutive_and_repeatable(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), (F.col("id") % 5).alias("g"))
    a = fo.assign_ids(df.repartition(7), ["k", "g"], start=11)
    b = fo.assign_ids(df.repartition(3), ["k", "g"], start=11)
    ids = sorted(r.order_id for r in a.collect())
    assert ids == list(range(11, 511))
    assert sorted(rows(a)) == sorted(rows(b))
    ordered = [(r.k, r.g) for r in a.orderBy("order_id").collect()]
    assert ordered == sorted(ordered)


def test_late_orders_and_audit(spark, field_units):
    orders = spark.createDataFrame([
        ("SN-0001", "a", 1, "2024-01-01", D("1.00"), "/o1", dt.datetime(2024, 1, 31, 23, 0)),
        ("SN-0001", "b", 1, "2024-01-01", D("1.00"), "/o1", dt.datetime(2024, 2, 1, 1, 0)),
        ("SN-9999", "c", 1, "  ", D("1.00"), "/o2", dt.datetime(2024, 3, 1)),
    ], S.FIELD_ORDERS_SCHEMA)
    late = fo.late_orders(fo.clean_field_orders(orders), 30).collect()
    assert [(r.item_name, r.delay_days) for r in late] == [("b", 31)]
    audit = {r.source_file: tuple(r)[2:] for r in fo.audit_by_file(orders, fo.clean_field_units(field_units)).collect()}
    assert audit == {"/o1": (2, 0, 0), "/o2": (1, 1, 1)}


# Fleet -----------------------------------------------------------------------------------

def test_deployed_units_ages(fleet):
    got = rows(fl.deployed_units(fleet["units"], fleet["customers"], AS_OF))
    assert [(r[0], r[6], r[7], r[8]) for r in got] == [(4, 3, 8, 0), (1, 2, 0, 2), (2, 0, 2, 17)]


def test_revenue_by_industry_counts_quotes_once(spark, fleet):
    customers = spark.createDataFrame(
        [(10, "X", "Rail", None, None, None, None, None), (11, "Y", "Rail", None, None, None, None, None),
         (12, "Z", None, None, None, None, None, None)], S.CUSTOMERS_SCHEMA)
    units = spark.createDataFrame(
        [(1, "S1", None, None, "Deployed", 10, None, None), (2, "S2", None, None, "Demo", 10, None, None)],
        S.UNITS_SCHEMA)
    proposals = spark.createDataFrame(
        [(1, 10, None, "Won", 1, D("100.00"), None), (2, 11, None, "Won", 1, D("400.00"), None),
         (3, 11, None, "won", 1, D("999.00"), None), (4, 11, None, "Won", 1, None, None)], S.PROPOSALS_SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in fl.revenue_by_industry(customers, units, proposals).collect()}
    assert got == {"Rail": (2, D("500.00"), 250.0), None: (0, None, None)}
    written = {r[0]: tuple(r)[1:] for r in fl.revenue_by_industry(customers, units, proposals, True).collect()}
    assert written["Rail"] == (2, D("600.00"), 200.0)


def test_reorder_list_boundaries(spark):
    df = spark.createDataFrame([(1, "a", "s", None, 5, 5), (2, "b", "s", None, None, 5),
                                (3, "c", "s", None, 1, 9), (4, "d", "s", None, 2, 10)], S.CONSUMABLES_SCHEMA)
    assert [(r.consumable_id, r.units_to_order) for r in fl.reorder_list(df).collect()] == [(3, 8), (4, 8)]


def test_expiring_warranties_window(spark, fleet):
    ends = {1: -1, 2: 0, 3: 90, 4: 91}
    w = spark.createDataFrame(
        [(k, 1, dt.date(2020, 1, 1), AS_OF + dt.timedelta(days=d), "Standard") for k, d in ends.items()]
        + [(5, 5, None, AS_OF, "Standard")], S.WARRANTIES_SCHEMA)
    got = [(r.warranty_id, r.days_remaining) for r in
           fl.expiring_warranties(w, fleet["units"], fleet["customers"], AS_OF).collect()]
    assert got == [(2, 0), (3, 90)]


def test_proposal_status_share_rounds_half_up(spark):
    props = spark.createDataFrame([(i, 1, None, "Won" if i == 0 else "Lost", 1, None, None) for i in range(16)],
                                  S.PROPOSALS_SCHEMA)
    got = {r.status: r.pct for r in fl.proposal_status_share(props).collect()}
    assert got == {"Won": D("6.3"), "Lost": D("93.8")}


def test_report_date_defaults_to_today(spark):
    w = spark.createDataFrame([(1, 1, None, dt.date.today() + dt.timedelta(days=1), None),
                               (2, 1, None, dt.date.today() - dt.timedelta(days=1), None)], S.WARRANTIES_SCHEMA)
    assert [r.is_active for r in fl.warranty_status(w, None).collect()] == [True, False]


def test_warranty_status_ignores_start(spark):
    w = spark.createDataFrame([(1, 1, dt.date(2030, 1, 1), dt.date(2031, 1, 1), None),
                               (2, 1, dt.date(2020, 1, 1), dt.date(2021, 1, 1), None),
                               (3, 1, None, None, None)], S.WARRANTIES_SCHEMA)
    assert [r.is_active for r in fl.warranty_status(w, AS_OF).collect()] == [True, False, None]


def test_customer_summary_counts_each_source_once(spark, fleet):
    w = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), dt.date(2026, 1, 1), "Standard"),
                               (2, 1, dt.date(2024, 1, 1), dt.date(2024, 6, 1), "Standard")], S.WARRANTIES_SCHEMA)
    p = spark.createDataFrame([(1, 1, None, "Won", 1, D("10.00"), None), (2, 1, None, "Draft", 1, D("5.00"), None),
                               (3, 1, None, "Lost", 1, D("7.00"), None)], S.PROPOSALS_SCHEMA)
    o = spark.createDataFrame([(1, 1, 1, 1, None, None, D("2.00")), (2, 1, 1, 1, None, None, D("3.00")),
                               (3, None, 1, 1, None, None, D("9.00"))], S.ORDERS_SCHEMA)
    got = {r.customer_id: tuple(r)[3:] for r in fl.customer_fleet_summary(
        fleet["customers"], fleet["units"], w, p, o, AS_OF).collect()}
    assert got[1] == (1, 1, 1, D("10.00"), D("5.00"), D("5.00"))
    assert got[5] == (0, 0, 0, D("0.00"), D("0.00"), D("0.00"))


def test_coverage_and_missing_warranty(spark, fleet):
    w = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), dt.date(2026, 1, 1), "Standard"),
                               (2, 2, dt.date(2025, 4, 1), dt.date(2026, 1, 1), "Standard"),
                               (3, 99, dt.date(2024, 1, 1), dt.date(2026, 1, 1), "Standard")], S.WARRANTIES_SCHEMA)
    assert sorted(r.unit_id for r in fl.deployed_without_warranty(fleet["units"], w, AS_OF).collect()) == [2, 4]
    cov = {r.industry: (r.deployed_units, r.covered_units, r.coverage)
           for r in fl.warranty_coverage_by_industry(fleet["units"], w, fleet["customers"], AS_OF).collect()}
    assert cov == {"Aerospace": (1, 1, 1.0), "Defense": (1, 0, 0.0), "Marine": (1, 0, 0.0)}


def test_consumables_attribution(spark, fleet):
    o = spark.createDataFrame([(1, 1, 1, 10, dt.date(2024, 1, 5), dt.date(2024, 1, 9), D("2.00")),
                               (2, 1, 1, -2, dt.date(2024, 1, 20), None, D("-1.00")),
                               (3, None, 2, 5, dt.date(2024, 2, 1), dt.date(2024, 1, 30), None),
                               (4, 77, 2, None, None, None, D("4.00"))], S.ORDERS_SCHEMA)
    spend = {r.industry: tuple(r)[1:] for r in co.industry_consumables_spend(o, fleet["units"], fleet["customers"]).collect()}
    assert spend == {"Aerospace": (2, 8, D("1.00")), None: (2, 5, D("4.00"))}
    lag = {r.consumable_id: tuple(r)[1:] for r in co.shipping_lag(o).collect()}
    assert lag == {1: (1, 4.0, 4, 1), 2: (1, -2.0, -2, 1)}
    waiting = [(r.order_id, r.days_waiting) for r in co.unshipped_orders(o, dt.date(2024, 2, 3), 14).collect()]
    assert waiting == [(2, 14)]
    usage = {r.unit_id: tuple(r)[1:] for r in co.unit_consumables_usage(o).collect()}
    assert usage[1] == (2, 8, D("1.00"), dt.date(2024, 1, 5), dt.date(2024, 1, 20))
    assert usage[77] == (1, None, D("4.00"), None, None)


def test_stock_cover_and_renewals(spark, fleet):
    o = spark.createDataFrame([(1, 1, 1, 120, AS_OF - dt.timedelta(days=10), None, D("1.00")),
                               (2, 1, 1, 365, AS_OF - dt.timedelta(days=400), None, D("1.00")),
                               (3, 1, 4, -5, AS_OF - dt.timedelta(days=3), None, D("1.00")),
                               (4, 1, 2, 10, AS_OF, None, D("1.00"))], S.ORDERS_SCHEMA)
    cover = {r.consumable_id: r for r in co.consumable_stock_cover(fleet["consumables"], o, AS_OF).collect()}
    assert cover[1].monthly_demand == pytest.approx(120 / (365 / 30.4375))
    assert cover[1].months_of_stock == pytest.approx(90 / cover[1].monthly_demand)
    assert cover[1].reorder_now is False
    assert cover[2].monthly_demand == 0.0 and cover[2].months_of_stock is None
    assert cover[4].months_of_stock is None and cover[4].reorder_now is False
    w = spark.createDataFrame([(1, 1, None, AS_OF + dt.timedelta(days=5), "Standard"),
                               (2, 5, None, AS_OF + dt.timedelta(days=5), "Standard")], S.WARRANTIES_SCHEMA)
    p = spark.createDataFrame([(1, 1, None, "Sent", 1, D("10.00"), None), (2, 1, None, "Draft", 1, None, None),
                               (3, 1, None, "Won", 1, D("99.00"), None)], S.PROPOSALS_SCHEMA)
    got = [(r.warranty_id, r.days_remaining, r.open_proposals, r.open_value)
           for r in fl.warranty_renewal_pipeline(w, fleet["units"], fleet["customers"], p, AS_OF).collect()]
    assert got == [(1, 5, 2, D("10.00"))]


def test_units_by_industry_approx_close_to_exact(spark):
    customers = spark.range(1, 201).select(
        F.col("id").alias("customer_id"), F.lit("c").alias("company_name"),
        (F.col("id") % 4).cast("string").alias("industry"))
    units = spark.range(1, 20001).select(F.col("id").alias("unit_id"), ((F.col("id") % 200) + 1).alias("customer_id"))
    got = {r.industry: r.approx_units for r in fl.units_by_industry_approx(customers, units).collect()}
    for value in got.values():
        assert abs(value - 5000) <= 0.05 * 5000


# Registry --------------------------------------------------------------------------------

def test_merge_and_append(spark, fleet):
    t = dt.datetime(2025, 1, 1)
    reports = spark.createDataFrame([
        (" sn-0005", "v2.3", "Echo Air", "Aerospace", "Deployed", "2025-01-02", D("1.00"), "/u", t),
        ("SN-0100", "v3.0", "", None, "Demo", None, D("1.00"), "/u", t),
        ("SN-0050", "v3.0", "", None, None, "2025-01-03T10:00:00", D("1.00"), "/u", t),
        ("   ", "v3.0", "", None, "Demo", None, D("1.00"), "/u", t),
    ], S.FIELD_UNITS_SCHEMA)
    latest = fo.latest_unit_reports(fo.clean_field_units(reports))
    new = rows(registry.new_units(fleet["units"], latest))
    assert [(r[0], r[1], r[4], r[6]) for r in new] == [(6, "SN-0050", None, dt.date(2025, 1, 3)),
                                                       (7, "SN-0100", "Demo", None)]
    merged = {r.unit_id: r for r in registry.merge_units(fleet["units"], latest).collect()}
    assert merged[5].status == "Deployed" and merged[5].deployed_date == dt.date(2025, 1, 2)
    assert merged[1].status == "Deployed" and len(merged) == 7
    issues = sorted((r.serial_number, r.issue) for r in registry.reconcile(fleet["units"], latest).collect())
    assert issues == [("", "missing_in_fleet"), ("SN-0005", "status_differs"),
                      ("SN-0050", "missing_in_fleet"), ("SN-0100", "missing_in_fleet")]


def test_apply_defaults_only_for_omitted(spark):
    batch = spark.createDataFrame([(1, 2, 3, None, None)],
                                  "proposal_id long, customer_id long, units_quoted long, quoted_price decimal(12,2), notes string")
    (row,) = apply_defaults(batch, "proposals", as_of="2025-06-30").collect()
    assert row.created_date == dt.date(2025, 6, 30) and row.status == "Draft" and row.quoted_price is None
    explicit = batch.withColumn("status", F.lit(None).cast("string"))
    assert apply_defaults(explicit, "proposals", as_of="2025-06-30").first().status is None


# Data quality ----------------------------------------------------------------------------

def test_constraint_checks_find_planted_violations(spark, fleet):
    t = dict(fleet)
    t["customers"] = fleet["customers"].unionByName(spark.createDataFrame(
        [(6, None, "x" * 61, None, None, None, None, None), (6, "ok", None, None, None, None, None, None)],
        S.CUSTOMERS_SCHEMA))
    t["units"] = fleet["units"].unionByName(spark.createDataFrame(
        [(7, "SN-0001", None, None, None, 42, None, None), (8, None, None, None, None, None, None, None)], S.UNITS_SCHEMA))
    t["consumables"] = fleet["consumables"].unionByName(spark.createDataFrame(
        [(6, "big", None, D("100000000.00"), 1, 1), (7, "fine", None, D("99999999.99"), 1, 1)], S.CONSUMABLES_SCHEMA))
    assert sorted(rows(qa.null_violations(t))) == [("customers", "company_name", 6), ("units", "serial_number", 8)]
    assert sorted(rows(qa.bound_violations(t))) == [("consumables", "unit_price", 6), ("customers", "industry", 6)]
    assert rows(qa.foreign_key_violations(t)) == [("units", "customer_id", 7, 42)]
    assert sorted(rows(qa.duplicate_keys(t))) == [("customers", "customer_id", "6", 2),
                                                  ("units", "serial_number", "SN-0001", 2)]
    report = {(r.table_name, r.column_name, r.rule): r.violations for r in qa.constraint_report(t).collect()}
    assert len(report) == 39
    assert report[("customers", "customer_id", "unique")] == 1
    assert report[("units", "customer_id", "foreign_key")] == 1
    assert report[("consumables", "unit_price", "numeric")] == 1
    assert sum(report.values()) == 7


# Sales -----------------------------------------------------------------------------------

def test_status_and_industry_pipeline(spark):
    deals = spark.createDataFrame(S.deals_rows(), S.DEALS_SCHEMA)
    status = [(r.status, r.deals, r.units_quoted, int(r.total_value), r.avg_deal_size,
               round(r.running_share, 6), round(r.deal_share, 6)) for r in sa.pipeline_by_status(deals).collect()]
    assert status == [
        ("Won", 2, 3, 800, 400.0, 1.0, round(2 / 6, 6)),
        ("Negotiating", 1, 3, 100, 100.0, round(1 / 3, 6), round(1 / 6, 6)),
        ("Sent", 2, 5, 150, 75.0, round(2 / 5, 6), round(2 / 6, 6)),
        ("Draft", 0, 0, 0, 0.0, 0.0, 0.0),
        ("Lost", 1, 5, 200, 200.0, round(1 / 6, 6), round(1 / 6, 6)),
    ]
    industry = [(r.industry, r.deals, r.units_quoted, int(r.total_value), int(r.won_value), round(r.win_rate, 6))
                for r in sa.pipeline_by_industry(deals).collect()]
    assert industry == [("Aerospace", 3, 5, 450, 300, round(2 / 3, 6)), ("Defense", 0, 0, 0, 0, 0.0),
                        ("Marine", 2, 6, 600, 500, round(5 / 6, 6)), ("Windpower", 1, 5, 200, 0, 0.0)]
    report = sa.sales_report(deals)
    assert report.count() == 9 and report.filter("report = 'industry'").first().avg_deal_size is None


def test_status_pipeline_edge_cases(spark):
    deals = spark.createDataFrame([
        ("a", "Marine", "won", 1, D("5.00"), "r", None), ("b", "Marine", "Won", None, D("100.00"), "r", None),
        ("c", "Marine", "Won", 2, None, "r", None), ("d", None, None, 1, D("1.00"), None, None),
    ], S.DEALS_SCHEMA)
    got = {r.status: (r.deals, r.units_quoted, r.total_value, r.avg_deal_size)
           for r in sa.pipeline_by_status(deals).collect()}
    assert got["Won"] == (2, 2, D("100.00"), 50.0)
    assert got["Lost"] == (0, 0, D("0.00"), 0.0)
    reps = {r.rep: (r.deals, r.win_rate) for r in sa.deals_by_rep(deals).collect()}
    assert reps == {"r": (3, 100.0 / 105.0), None: (1, 0.0)}


# Market and investment -------------------------------------------------------------------

def test_market_golden_values(spark):
    seg = spark.createDataFrame(S.segments_rows(), S.SEGMENTS_SCHEMA)
    proj = {}
    for r in mk.project_growth(seg).collect():
        proj.setdefault(r.segment, []).append((r.year, r.projected_size))
    assert [v for _, v in sorted(proj["tools"])] == [220.0, 242.0, 266.2, 292.82, 322.1]
    assert [v for _, v in sorted(proj["rails"])] == [4.0, 2.0, 1.0, 0.5, 0.25]
    ranked = [(r.rank, r.segment, r.addressable_market, r.opportunity_score) for r in mk.rank_segments(seg).collect()]
    assert ranked == [(1, "pumps", 40.0, 5.4), (2, "rails", 0.03, 3.86), (3, "tools", 80.53, 2.95)]
    assert mk.top_opportunity(seg).first().segment == "pumps"
    assert mk.top_opportunity(seg, "tools").first().addressable_market == 80.53
    assert mk.top_opportunity(seg, "zz").count() == 0
    with pytest.raises(ValueError):
        mk.project_growth(seg, horizon=0)


def test_investment_base_case_both_modes(spark):
    sc = spark.createDataFrame([tuple([0] + S.BASE_SCENARIO)], S.SCENARIOS_SCHEMA)
    sched = inv.investment_schedule(sc).orderBy("year").collect()
    assert [r.cumulative_net_benefit for r in sched] == [-50900.0, 268200.0, 587300.0, 906400.0, 1225500.0]
    assert round(sched[0].roi, 6) == 0.870976 and round(sched[1].roi, 6) == 14.02449
    kpi = inv.investment_kpis(sc).first()
    assert (kpi.total_cost, kpi.total_savings, kpi.net_benefit, kpi.headcount_reduction) == (492500.0, 1718000.0, 1225500.0, 5.0)
    assert round(kpi.payback_years, 6) == 1.148137 and round(kpi.mean_roi, 6) == 11.393787
    aw = inv.investment_kpis(sc, as_written=True).first()
    assert (aw.total_savings, aw.net_benefit, aw.payback_years, aw.mean_roi, aw.headcount_reduction) == (
        150000.0, 5500.0, 13.15, 0.0, 5.98)
    aws = inv.investment_schedule(sc, as_written=True).orderBy("year").collect()
    assert (aws[0].labour_savings, aws[0].rework_savings, aws[0].total_savings) == (334880.0, -295680.0, 39200.0)
    assert [r.net_benefit for r in aws][:2] == [-364500.0, 5500.0]
    statement = inv.investment_statement(sc).orderBy("line_no").collect()
    assert [r.line_item for r in statement][-3:] == ["net_benefit", "cumulative_net_benefit", "roi"]
    assert statement[11].year_5 == 1225500.0


def test_investment_zero_and_null_inputs(spark):
    zero = [0.0] * 5 + [6.0, 28.0, 8.0, 250.0, 0.12, 420.0, 800.0, 2.0, 15000.0, 2.3, 0.02, 1.0, 0.95]
    null_purchase = [None] + S.BASE_SCENARIO[1:]
    no_savings = S.BASE_SCENARIO[:5] + [1.0, 28.0, 8.0, 250.0, 0.02, 420.0, 800.0, 0.0, 15000.0, 2.3, 0.02, 1.0, 0.95]
    sc = spark.createDataFrame([tuple([1] + zero), tuple([2] + null_purchase), tuple([3] + no_savings)],
                               S.SCENARIOS_SCHEMA)
    kpi = {r.scenario_id: r for r in inv.investment_kpis(sc).collect()}
    assert kpi[1].mean_roi is None and kpi[1].payback_years == 0.0
    assert kpi[2].total_cost is None and kpi[2].net_benefit is None
    assert kpi[3].payback_years is None
    costs = {(r.scenario_id, r.year): r.purchase_price for r in inv.cost_schedule(sc).collect()}
    assert costs[(2, 1)] is None and costs[(2, 2)] == 0.0
    best = inv.best_scenarios(sc, k=5).collect()
    assert [r.scenario_id for r in best] == [1, 3] and [r.rank for r in best] == [1, 2]


def test_file_audit_keeps_no_serials_in_memory(spark):
    units = spark.createDataFrame([("SN-1",)], "serial_number string")
    orders = spark.createDataFrame([("SN-1", "2024-01-01", "a", None), ("SN-2", " ", "a", None)],
                                   "serial_number string, order_date string, source_file string, received_at timestamp_ntz")
    audit = fo.audit_by_file(orders, units)
    assert [tuple(r) for r in audit.collect()] == [("a", None, 2, 1, 1)]
    groupings = re.findall(r"Aggregate \[([^\]]*)\]", audit._jdf.queryExecution().optimizedPlan().toString())
    assert groupings and not any("source_file" in g and "serial" in g for g in groupings)


def test_numbering_spreads_a_hot_group(spark):
    from fleetlens.operators.ordering import number_rows

    df = spark.range(0, 30000).select(F.when(F.col("id") < 10000, F.lit(0)).otherwise(F.col("id")).alias("k"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = number_rows(df, [F.col("k").asc()], start=1, id_col="n")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
        hot_last = out.filter("k = 0").agg(F.max("n")).first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(sizes) < 0.25 * 30000
    assert hot_last == 10000


# Worked out by hand -----------------------------------------------------------------------

def test_win_share_by_industry(spark):
    customers = spark.createDataFrame([(1, "A", "Rail", None, None, None, None, None), (2, "B", "Rail", None, None, None, None, None),
                                       (3, "C", "Energy", None, None, None, None, None)], S.CUSTOMERS_SCHEMA)
    proposals = spark.createDataFrame([
        (1, 1, None, "Won", 2, D("30.00"), None), (2, 2, None, "Lost", 1, D("70.00"), None),
        (3, 2, None, "Won", None, D("20.00"), None), (4, 3, None, "Sent", 4, D("10.00"), None)], S.PROPOSALS_SCHEMA)
    got = {r.industry: (r.deals, r.units_quoted, r.total_value, r.won_value, r.win_rate)
           for r in sa.win_share_by_industry(proposals, customers).collect()}
    assert got["Rail"] == (3, 3, D("120.00"), D("50.00"), pytest.approx(5 / 12))
    assert got["Energy"] == (1, 4, D("10.00"), D("0.00"), 0.0)


def test_deals_by_month(spark):
    day = dt.date
    deals = spark.createDataFrame([
        ("a", None, "Won", 1, D("10.00"), None, day(2024, 1, 1)), ("b", None, "Won", 1, None, None, day(2024, 1, 31)),
        ("c", None, "Lost", 1, D("4.50"), None, day(2024, 1, 9)), ("d", None, "Won", 1, D("7.00"), None, day(2024, 2, 1)),
        ("e", None, "won", 1, D("1.00"), None, day(2024, 2, 1)), ("f", None, "Won", 1, D("1.00"), None, None),
    ], S.DEALS_SCHEMA)
    assert {tuple(r) for r in sa.deals_by_month(deals).collect()} == {
        (day(2024, 1, 1), "Won", 2, D("10.00")), (day(2024, 1, 1), "Lost", 1, D("4.50")), (day(2024, 2, 1), "Won", 1, D("7.00"))}


def test_monthly_demand_and_market_size(spark):
    o = spark.createDataFrame([(1, 1, 7, 10, dt.date(2024, 1, 5), None, D("2.00")), (2, 1, 7, -4, dt.date(2024, 1, 31), None, D("3.50")),
                               (3, 1, 7, 1, dt.date(2024, 2, 1), None, None), (4, 1, None, 9, dt.date(2024, 2, 1), None, D("1.00"))], S.ORDERS_SCHEMA)
    got = {(r[0], str(r[1])[:10]): tuple(r)[2:] for r in co.consumable_monthly_demand(o).collect()}
    assert got == {(7, "2024-01-01"): (2, 6, D("5.50")), (7, "2024-02-01"): (1, 1, None)}
    segments = spark.createDataFrame([("p", 100.0, 10.0, 1.0, "", 1.0), ("q", 50.0, 0.0, 1.0, "", 1.0)], S.SEGMENTS_SCHEMA)
    sizes = {r.year: (r.segments, r.total_size) for r in mk.market_size_by_year(segments, 2023, 2).collect()}
    assert {size for _, size in sizes.values()} >= {160.0, 171.0}


def test_service_history_matches_no_blank_serials(spark):
    units = spark.createDataFrame([(i, s, None, None, None, None, None, None) for i, s in ((1, "SN-1"), (2, ""), (3, "  "), (4, None))], S.UNITS_SCHEMA)
    reports = fo.clean_field_units(spark.createDataFrame(
        [(s, None, None, None, "Demo", None, None, "/f", S.RECEIVED) for s in (" sn-1", "", " ", None)], S.FIELD_UNITS_SCHEMA))
    none = spark.createDataFrame([], S.ORDERS_SCHEMA), spark.createDataFrame([], S.WARRANTIES_SCHEMA)
    got = registry.unit_service_history(
        units=units, clean_reports=reports, consumable_orders=none[0], warranties=none[1]).collect()
    assert [(r.unit_id, r.event_type) for r in got] == [(1, "field_report")]
