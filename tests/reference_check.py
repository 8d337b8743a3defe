"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

INPUT_TABLES = [
    "customers", "units", "warranties", "consumables", "consumable_orders", "proposals",
    "field_units", "field_orders", "deals", "segments", "competitors", "scenarios",
]


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int = 9):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return ("num", float(value)) if isinstance(value, decimal.Decimal) else ("num", float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        if value == 0:
            return ("num", 0.0)
        return ("num", float(f"{value:.{places}g}"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, places: int = 9) -> Counter:
    """Rows as a multiset of tuples, numbers compared to ``places`` significant digits."""
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def compare(spark_rows, duck_rows, places: int = 9) -> tuple[bool, str]:
    a, b = normalise(spark_rows, places), normalise(duck_rows, places)
    # Two values a rounding error apart may round to different last places; one place less tells.
    coarser = lambda rows: Counter(tuple(("num", float(f"{v[1]:.{places - 1}g}")) if isinstance(v, tuple) and v[1] != "nan" else v
                                         for v in row) for row in rows.elements())
    if a == b or coarser(a - b) == coarser(b - a):
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
        f"only in spark: {only_a}; only in duckdb: {only_b}"
    )
