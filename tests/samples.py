"""Small hand-built tables for known-answer tests.

Company names, serials and people are made up for the tests; only the numbers matter.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

D0 = dt.date

FIELD_UNITS_SCHEMA = (
    "serial_number string, model_version string, customer string, industry string, status string, "
    "deployed_date string, unit_price_usd decimal(12,2), source_file string, received_at timestamp_ntz"
)
FIELD_ORDERS_SCHEMA = (
    "serial_number string, item_name string, quantity bigint, order_date string, "
    "unit_price decimal(10,2), source_file string, received_at timestamp_ntz"
)
RECEIVED = dt.datetime(2024, 10, 1, 9, 0, 0)


def field_units_rows():
    f = "/landing/north.xlsx"
    return [
        ("SN-0004", "m7", "Harbor Nine", "Rail", "Deployed", "2023-02-11", D("120000.00"), f, RECEIVED),
        ("SN-0001", "m4", "Kestrel", "Aerospace", "Deployed", "2023-11-05", D("90000.50"), f, RECEIVED),
        ("SN-0005", "m4", None, None, "Returned", None, D("70000.00"), f, RECEIVED),
        ("SN-0003", "m7", "Kestrel", "Aerospace", "Deployed", "2024-01-19", D("80000.00"), f, RECEIVED),
        ("SN-0002", "m9", "Ostrel", "Energy", "Demo", "2022-12-30", D("10.00"), f, RECEIVED),
    ]


def field_orders_rows():
    """Two orders of one item for one unit, an item that two units order, and an undated order."""
    f = "/landing/o1.xlsx"
    return [
        ("SN-0002", "belt", 7, "2023-03-02", D("4.10"), f, RECEIVED),
        ("SN-0005", "hose", 1, "2023-05-20", D("61.35"), f, RECEIVED),
        ("SN-0002", "belt", 3, "2023-04-11", D("4.10"), f, RECEIVED),
        ("SN-0004", "nozzle", 12, None, D("0.99"), f, RECEIVED),
        (" sn-0001", "hose", 2, "2022-12-09", D("60.00"), f, RECEIVED),
        ("SN-0003", "Belt", 1, "2022-12-09", D("9.05"), f, RECEIVED),
    ]


CUSTOMERS_SCHEMA = (
    "customer_id bigint, company_name string, industry string, country string, state string, "
    "contact_name string, contact_email string, created_at timestamp_ntz"
)
UNITS_SCHEMA = (
    "unit_id bigint, serial_number string, model_version string, manufacture_date date, status string, "
    "customer_id bigint, deployed_date date, notes string"
)
WARRANTIES_SCHEMA = "warranty_id bigint, unit_id bigint, start_date date, end_date date, warranty_type string"
CONSUMABLES_SCHEMA = (
    "consumable_id bigint, item_name string, sku string, unit_price decimal(12,2), stock_qty bigint, "
    "reorder_level bigint"
)
ORDERS_SCHEMA = (
    "order_id bigint, unit_id bigint, consumable_id bigint, quantity bigint, order_date date, "
    "shipped_date date, total_cost decimal(12,2)"
)
PROPOSALS_SCHEMA = (
    "proposal_id bigint, customer_id bigint, created_date date, status string, units_quoted bigint, "
    "quoted_price decimal(12,2), notes string"
)
DEALS_SCHEMA = (
    "customer string, industry string, status string, units_quoted bigint, quote_value decimal(12,2), "
    "rep string, deal_date date"
)


def customers_rows():
    t = dt.datetime(2024, 1, 1)
    return [
        (1, "Alpha Air", "Aerospace", "USA", "WA", "A. Person", "a@alpha.example", t),
        (2, "Bravo Def", "Defense", "USA", "VA", "B. Person", "b@bravo.example", t),
        (3, "Charlie Wind", "Windpower", "USA", "TX", "C. Person", "c@charlie.example", t),
        (4, "Delta Marine", "Marine", "USA", "ME", "D. Person", "d@delta.example", t),
        (5, "Echo Air", "Aerospace", "USA", "KS", "E. Person", "e@echo.example", t),
    ]


def units_rows():
    return [
        (1, "SN-0001", "m4", D0(2022, 12, 1), "Deployed", 1, D0(2023, 2, 27), "ceiling mount"),
        (2, "SN-0002", "m9", None, "Deployed", 2, D0(2024, 12, 15), None),
        (3, "SN-0003", "m4", D0(2020, 5, 5), "Under Repair", 3, None, None),
        (4, "SN-0004", "m7", D0(2021, 6, 1), "Deployed", 4, D0(2021, 7, 1), None),
        (5, "SN-0005", "m9", D0(2025, 1, 2), "In Stock", None, None, None),
    ]


def consumables_rows():
    return [
        (1, "sanding belt", "C-11", D("7.20"), 90, 12),
        (2, "dust bag", "C-12", D("1.15"), 75, 20),
        (3, "hose", "C-13", D("64.00"), 8, 3),
        (4, "nozzle", "C-14", D("12.40"), 41, 15),
    ]


def deals_rows():
    d = D0(2023, 9, 14)
    return [
        ("Ostrel", "Marine", "Sent", 4, D("100.00"), "rep-x", d),
        ("Kestrel", "Aerospace", "Won", 1, D("300.00"), "rep-y", d),
        ("Ostrel", "Marine", "Won", 2, D("500.00"), "rep-y", D0(2023, 10, 1)),
        ("Harbor Nine", "Windpower", "Lost", 5, D("200.00"), "rep-x", d),
        ("Kestrel", "Aerospace", "Negotiating", 3, D("100.00"), "rep-x", None),
        ("Kestrel", "Aerospace", "Sent", 1, D("50.00"), "rep-z", D0(2023, 10, 30)),
    ]


SEGMENTS_SCHEMA = (
    "segment string, base_size double, cagr_pct double, adoption_pct double, pain_point string, fit_score double"
)


def segments_rows():
    """A growing, a steady and a halving market."""
    return [
        ("tools", 200.0, 10.0, 25.0, "dust", 4.0),
        ("pumps", 50.0, 0.0, 80.0, None, 6.0),
        ("rails", 8.0, -50.0, 12.0, "noise", 9.0),
    ]


SCENARIO_COLUMNS = [
    "purchase_price", "installation", "training", "annual_maintenance", "annual_consumables",
    "workers", "hourly_wage", "hours_per_day", "days_per_year", "manual_rework_rate", "rework_cost",
    "jobs_per_year", "injuries_per_year", "injury_cost", "throughput_ratio", "automated_rework_rate",
    "operators", "uptime_rate",
]
SCENARIOS_SCHEMA = "scenario_id bigint, " + ", ".join(f"{c} double" for c in SCENARIO_COLUMNS)
BASE_SCENARIO = [350000.0, 12000.0, 8000.0, 18000.0, 6500.0, 6.0, 28.0, 8.0, 250.0, 0.12, 420.0, 800.0,
                 2.0, 15000.0, 2.3, 0.02, 1.0, 0.95]
