"""Declared column defaults of the fleet tables, applied to batches of new rows.

A batch of new rows may leave out columns. Omitted columns take the declared default;
columns that are present keep their values, explicit NULLs included. This is what an
``INSERT`` naming only some columns does, and differs from ``fillna``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import as_date, as_timestamp

# Column order and types of the fleet tables.
FLEET_SCHEMAS = {
    "customers": [("customer_id", "bigint"), ("company_name", "string"), ("industry", "string"),
                  ("country", "string"), ("state", "string"), ("contact_name", "string"),
                  ("contact_email", "string"), ("created_at", "timestamp_ntz")],
    "units": [("unit_id", "bigint"), ("serial_number", "string"), ("model_version", "string"),
              ("manufacture_date", "date"), ("status", "string"), ("customer_id", "bigint"),
              ("deployed_date", "date"), ("notes", "string")],
    "warranties": [("warranty_id", "bigint"), ("unit_id", "bigint"), ("start_date", "date"),
                   ("end_date", "date"), ("warranty_type", "string")],
    "consumables": [("consumable_id", "bigint"), ("item_name", "string"), ("sku", "string"),
                    ("unit_price", "decimal(12,2)"), ("stock_qty", "bigint"), ("reorder_level", "bigint")],
    "consumable_orders": [("order_id", "bigint"), ("unit_id", "bigint"), ("consumable_id", "bigint"),
                          ("quantity", "bigint"), ("order_date", "date"), ("shipped_date", "date"),
                          ("total_cost", "decimal(12,2)")],
    "proposals": [("proposal_id", "bigint"), ("customer_id", "bigint"), ("created_date", "date"),
                  ("status", "string"), ("units_quoted", "bigint"), ("quoted_price", "decimal(12,2)"),
                  ("notes", "string")],
}


def declared_defaults(table: str, as_of: str | dt.date | None = None,
                      now: str | dt.datetime | None = None) -> dict[str, Column]:
    """Declared defaults of ``table``; the clock is ``as_of`` (date) and ``now`` (timestamp).

    Without them the session's current date and local time are used.
    """
    today = as_date(as_of)
    clock = F.localtimestamp() if now is None else as_timestamp(now)
    defaults = {
        "customers": {"created_at": clock},
        "units": {"status": F.lit("In Stock")},
        "consumables": {"stock_qty": F.lit(0), "reorder_level": F.lit(10)},
        "consumable_orders": {"order_date": today},
        "proposals": {"created_date": today, "status": F.lit("Draft")},
    }
    return defaults.get(table, {})


def apply_defaults(batch: DataFrame, table: str, as_of: str | dt.date | None = None,
                   now: str | dt.datetime | None = None) -> DataFrame:
    """Complete ``batch`` to the full column list of ``table``.

    Omitted columns take the declared default, or NULL without one; supplied columns are
    kept as they are, NULLs included.
    """
    defaults = declared_defaults(table, as_of, now)
    present = set(batch.columns)
    cols = []
    for name, dtype in FLEET_SCHEMAS[table]:
        if name in present:
            value = F.col(name)
        else:
            value = defaults.get(name, F.lit(None))
        cols.append(value.cast(dtype).alias(name))
    return batch.select(*cols)


def insert_rows(batch: DataFrame, existing: DataFrame, table: str, as_of: str | dt.date | None = None,
                now: str | dt.datetime | None = None) -> DataFrame:
    """Rows ready to append to fleet table ``table`` from a batch that names some columns.

    Omitted columns take their declared default or NULL; when the primary key is omitted,
    new keys continue after the largest existing key in batch order of the supplied
    columns (a distributed numbering, see ``number_rows``). The completed rows are then
    checked against the table's declared rules: NOT NULL, lengths and amounts, and
    uniqueness of the key and unique columns against the existing rows and the batch.
    Raises ``ValueError`` naming the broken rules; nothing is appended by this function.
    """
    from fleetlens.operators import quality
    from fleetlens.operators.ordering import number_rows

    key = quality.PRIMARY_KEYS[table]
    completed = apply_defaults(batch, table, as_of, now)
    if key not in batch.columns:
        start = int(existing.agg(F.max(key)).first()[0] or 0) + 1
        order = [F.col(c).asc_nulls_first() for c in batch.columns]
        numbered = number_rows(completed.drop(key), order, start=start, id_col=key)
        completed = numbered.select(*[F.col(n).cast(t).alias(n) for n, t in FLEET_SCHEMAS[table]])
    broken = []
    checks = quality.row_rules(table)
    counts = completed.agg(*[F.count(F.when(r.broken, 1)).alias(f"_r{i}") for i, r in enumerate(checks)]).first()
    broken += [f"{r.rule} {r.column}" for i, r in enumerate(checks) if counts[f"_r{i}"]]
    for col in [key] + quality.UNIQUE.get(table, []):
        # Values that only existing rows repeat are no fault of the batch.
        clash = (
            completed.select(F.col(col).alias("_v"), F.lit(1).alias("_new"))
            .unionByName(existing.select(F.col(col).alias("_v"), F.lit(0).alias("_new")))
            .filter(F.col("_v").isNotNull())
            .groupBy("_v").agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new"))
            .filter("_n > 1 AND _new = 1").limit(1).count()
        )
        if clash:
            broken.append(f"unique {col}")
    if broken:
        raise ValueError(f"batch breaks the {table} rules: {', '.join(broken)}")
    return completed
