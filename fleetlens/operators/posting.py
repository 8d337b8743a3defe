"""Posting field orders to the fleet database's order table.

Field teams name units by serial and consumables by name; the order table knows both by id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import line_total, normalize_key, normalize_name
from fleetlens.operators.ordering import number_rows

# What makes two field orders the same order.
ORDER_KEY = ["serial_number", "item_name", "order_date", "quantity", "unit_price"]
ARRIVAL = ["first_received_at", "source_file", *ORDER_KEY]
# The order table's amounts are NUMERIC(10,2).
COST_LIMIT = 10**8


def orders_not_in(orders: DataFrame, posted: DataFrame) -> DataFrame:
    """Field orders whose key the ``posted`` record lacks; NULL equals NULL."""
    keys = posted.select(*[F.col(c).alias(f"_{c}") for c in ORDER_KEY])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER_KEY])
    return orders.join(keys, same, "left_anti")


def resolve_orders(orders: DataFrame, units: DataFrame, consumables: DataFrame) -> DataFrame:
    """Field orders (one row each) with ``unit_id``, ``consumable_id`` and ``refusal``.

    Serials match stripped and upper-cased, item names also with single spaces inside. Where
    several rows of the fleet tables match, the least id counts; NULL matches nothing.
    ``refusal`` says why an order can't be posted (``unknown_unit``, ``unknown_item``,
    ``amount``), or is NULL. Both lookups have one row per name, so orders are never multiplied.
    The total is computed again after the lookups, so that they needn't shuffle it.

    Cleaned names are columns, since a join on an expression works it out again in every comparison
    of its sort. ``orders`` come cleaned, so this leaves their serials as they are.
    """
    serials = units.groupBy(normalize_key("serial_number").alias("_serial")).agg(F.min("unit_id").alias("unit_id"))
    items = consumables.groupBy(normalize_name("item_name").alias("_name")).agg(F.min("consumable_id").alias("consumable_id"))
    refusal = (
        F.when(F.col("unit_id").isNull(), "unknown_unit").when(F.col("consumable_id").isNull(), "unknown_item")
        .when(F.abs(F.round("total_cost", 2)) >= COST_LIMIT, "amount")
    )
    found = (
        orders.drop("total_cost").withColumn("serial_number", normalize_key("serial_number"))
        .join(serials, F.col("serial_number") == F.col("_serial"), "left")
        .withColumn("_item", normalize_name("item_name"))
        .join(items, F.col("_item") == F.col("_name"), "left")
        .withColumn("total_cost", line_total("quantity", "unit_price"))
    )
    return found.select(*orders.columns, "unit_id", "consumable_id", refusal.alias("refusal"))


def number_orders(resolved: DataFrame, last_id: int) -> DataFrame:
    """Rows for the order table with ids after ``last_id`` in order of arrival, and their order key.

    The total is computed again here too, so that numbering needn't shuffle and store it.
    """
    order = [F.col(c).asc_nulls_first() for c in ARRIVAL]
    numbered = number_rows(resolved.where("refusal IS NULL").select(*ARRIVAL, "unit_id", "consumable_id"),
                           order, start=last_id + 1, id_col="order_id")
    total_cost = line_total("quantity", "unit_price").cast("decimal(12,2)").alias("total_cost")
    return numbered.select("order_id", "unit_id", "consumable_id", total_cost, *ORDER_KEY)


def order_rows(posted: DataFrame) -> DataFrame:
    """Rows of the posted record as the order table holds them; a posted order isn't shipped yet."""
    return posted.select(
        "order_id", "unit_id", "consumable_id", "quantity", F.to_date("order_date").alias("order_date"),
        F.lit(None).cast("date").alias("shipped_date"), "total_cost",
    )
