"""Consumable orders: demand, usage, spend attribution and shipping performance.

``consumable_orders`` is the largest fleet table and is skewed (one unit and one
consumable each carry about a twentieth of all orders). Every operator here aggregates
with partial (map-side) aggregation before any shuffle, and attribution to customers
joins only the per-unit aggregates, never the raw orders.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import as_date, month_start
from fleetlens.operators.ordering import running_total
from fleetlens.session import checkpoint_dir


def industry_consumables_spend(consumable_orders: DataFrame, units: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, quantity and spend per customer industry of the ordering unit.

    Orders without a unit, with a dangling unit, a unit without a matching customer or a
    customer without an industry all land in the NULL group, so the order counts add up
    to the table's rows. Built from tagged unions grouped three times (by unit, by
    customer, by industry) instead of joins; each grouping combines partial sums
    map-side, so a unit or customer with a large share of the orders stays cheap.
    """
    no_id = F.lit(None).cast("bigint")
    no_qty = F.lit(None).cast("bigint")
    no_money = F.lit(None).cast("decimal(22,2)")
    per_unit = (
        units.select("unit_id", F.col("customer_id").alias("_owner"), F.lit(0).alias("_orders"),
                     no_qty.alias("_qty"), no_money.alias("_spend"))
        .unionByName(consumable_orders.select(
            "unit_id", no_id.alias("_owner"), F.lit(1).alias("_orders"),
            F.col("quantity").alias("_qty"), F.col("total_cost").cast("decimal(22,2)").alias("_spend")))
        .groupBy("unit_id")
        .agg(F.max("_owner").alias("customer_id"), F.sum("_orders").alias("_orders"),
             F.sum("_qty").alias("_qty"), F.sum("_spend").alias("_spend"))
        .filter(F.col("_orders") > 0)
    )
    per_customer = (
        customers.select("customer_id", "industry", F.lit(0).alias("_orders"),
                         no_qty.alias("_qty"), no_money.alias("_spend"))
        .unionByName(per_unit.select("customer_id", F.lit(None).cast("string").alias("industry"),
                                     "_orders", "_qty", "_spend"))
        .groupBy("customer_id")
        .agg(F.max("industry").alias("industry"), F.sum("_orders").alias("_orders"),
             F.sum("_qty").alias("_qty"), F.sum("_spend").alias("_spend"))
        .filter(F.col("_orders") > 0)
    )
    return per_customer.groupBy("industry").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_qty").cast("bigint").alias("total_qty"),
        F.sum("_spend").cast("decimal(22,2)").alias("total_spend"),
    )


def unit_consumables_usage(consumable_orders: DataFrame) -> DataFrame:
    """Ordering history per unit id seen in the orders, whether or not the unit exists."""
    return (
        consumable_orders.filter(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("total_qty"),
            F.sum("total_cost").cast("decimal(22,2)").alias("total_cost"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def consumable_monthly_demand(consumable_orders: DataFrame) -> DataFrame:
    """Orders, quantity and cost per consumable and calendar month of the order date."""
    return (
        consumable_orders.filter(F.col("consumable_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("consumable_id", month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("total_qty"),
            F.sum("total_cost").cast("decimal(22,2)").alias("total_cost"),
        )
    )


def shipping_lag(consumable_orders: DataFrame) -> DataFrame:
    """Shipped and unshipped order counts and days from order to shipment per consumable."""
    shipped = F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()
    lag = F.when(shipped, F.datediff("shipped_date", "order_date"))
    return (
        consumable_orders.filter(F.col("consumable_id").isNotNull())
        .groupBy("consumable_id")
        .agg(
            F.count(F.when(shipped, 1)).alias("shipped_orders"),
            F.avg(lag).alias("mean_lag_days"),
            F.max(lag).cast("int").alias("max_lag_days"),
            F.count(F.when(F.col("shipped_date").isNull(), 1)).alias("unshipped_orders"),
        )
    )


def unshipped_orders(consumable_orders: DataFrame, as_of: str | dt.date, days: int = 14) -> DataFrame:
    """Orders still unshipped ``days`` or more after ordering, longest waiting first."""
    day = as_date(as_of)
    return (
        consumable_orders.filter(
            F.col("shipped_date").isNull() & (F.col("order_date") <= F.date_sub(day, days))
        )
        .select(
            "order_id", "unit_id", "consumable_id", "quantity", "order_date",
            F.datediff(day, F.col("order_date")).cast("int").alias("days_waiting"),
        )
        .orderBy(F.desc("days_waiting"), "order_id")
    )


def consumable_stock_cover(
    consumables: DataFrame, consumable_orders: DataFrame, as_of: str | dt.date,
    window_days: int = 365, lead_months: float = 1.0,
) -> DataFrame:
    """Months of stock left per consumable at its recent rate of demand.

    Demand is the quantity ordered (credits included) in the ``window_days`` before
    ``as_of``, as a monthly rate (window / 30.4375 days per month). ``months_of_stock`` =
    stock / monthly demand, NULL without positive demand or stock. ``reorder_now`` when
    stock is below the reorder level or covers less than ``lead_months``. Orders are
    aggregated per consumable before the join.
    """
    day = as_date(as_of)
    months = float(window_days) / 30.4375
    demand = (
        consumable_orders.filter(
            F.col("consumable_id").isNotNull()
            & (F.col("order_date") >= F.date_sub(day, int(window_days)))
            & (F.col("order_date") < day)
        )
        .groupBy("consumable_id")
        .agg(F.sum("quantity").alias("_qty"))
    )
    monthly = F.coalesce(F.col("_qty"), F.lit(0)).cast("double") / F.lit(months)
    cover = F.when(monthly > 0, F.col("stock_qty").cast("double") / monthly)
    below_level = F.coalesce(F.col("stock_qty") < F.col("reorder_level"), F.lit(False))
    short_cover = F.coalesce(cover < F.lit(float(lead_months)), F.lit(False))
    return (
        consumables.select("consumable_id", "item_name", "stock_qty", "reorder_level")
        .join(demand, "consumable_id", "left")
        .select(
            "consumable_id", "item_name", "stock_qty", "reorder_level",
            monthly.alias("monthly_demand"),
            cover.alias("months_of_stock"),
            (below_level | short_cover).alias("reorder_now"),
        )
    )


def reorder_forecast(consumables: DataFrame, consumable_orders: DataFrame, units: DataFrame,
                     as_of: str | dt.date | None = None) -> DataFrame:
    """Expected monthly demand per consumable from the installed base, and the months its reorder level covers.

    Over the 365 days up to ``as_of``, what installed units used while in service is divided by
    their days of service, which gives the demand of one unit and day; times the number of
    installed units and the days of a mean month. So units deployed lately count in full, though
    they have ordered little yet. Orders from before a unit's deployment, or by units that are
    not installed now, don't count.

    Orders are summed per unit, item and day before they meet the units, so a unit with a large
    share of all orders brings few rows.
    """
    last = as_date(as_of)
    first = F.date_sub(last, 364)
    installed = units.where((F.col("status") == "Deployed") & (F.col("deployed_date") <= last)).select(
        "unit_id", F.greatest("deployed_date", first).alias("_since"))
    base = installed.agg(F.count(F.lit(1)), F.sum(F.datediff(last, "_since") + 1)).first()
    count, unit_days = base[0], base[1] or 1
    used = (
        consumable_orders.where(F.col("order_date").between(first, last))
        .groupBy("unit_id", "consumable_id", "order_date").agg(F.sum("quantity").alias("_qty"))
        .join(installed, "unit_id").where("order_date >= _since")
        .groupBy("consumable_id").agg(F.sum("_qty").alias("_used"))
    )
    demand = F.coalesce("_used", F.lit(0)) / F.lit(float(unit_days)) * F.lit(float(count)) * F.lit(365.0) / F.lit(12.0)
    return consumables.join(used, "consumable_id", "left").select(
        "consumable_id", "item_name", "reorder_level", demand.alias("expected_monthly_demand"),
        F.when(demand > 0, F.col("reorder_level") / demand).alias("months_covered"),
    )


# Items of a basket whose pairs one row lists; larger baskets are spread over several rows.
PAIR_BLOCK = 32


def bought_together(consumable_orders: DataFrame, min_percent: float = 1) -> DataFrame:
    """Pairs of consumables that at least ``min_percent`` percent of all ordering units order both of.

    ``lift`` above 1 means ordered together more often than by chance. Dates, quantities and
    repeated orders don't matter.

    A pair is never more frequent than its rarer item, so rarer items are dropped first. That
    leaves at most (mean items per unit) x 100 / ``min_percent`` items, whatever the number of
    orders, and bounds every basket. A basket's items are dealt in blocks: each row pairs one
    block with the items after it, and the rows are spread over all tasks, so a unit that orders
    everything is worked on by many. Pairs are counted where they arise.
    """
    checkpoint_dir(consumable_orders.sparkSession)
    ordered = consumable_orders.select("unit_id", "consumable_id").dropna().distinct().checkpoint()
    everyone = ordered.select("unit_id").distinct().count()
    enough = max(1, math.ceil(Decimal(str(min_percent)) * everyone / 100))
    frequent = ordered.groupBy("consumable_id").agg(F.count(F.lit(1)).alias("units")).where(F.col("units") >= enough)
    baskets = (
        ordered.join(frequent, "consumable_id", "left_semi").groupBy("unit_id")
        .agg(F.array_sort(F.collect_list("consumable_id")).alias("items")).where("size(items) > 1")
    )
    blocks = baskets.select(
        "unit_id", "items", F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(PAIR_BLOCK))).alias("start"),
    ).repartition("unit_id", "start")
    firsts = blocks.select("items", "start", F.posexplode(F.slice("items", F.col("start"), PAIR_BLOCK)).alias("place", "item_a"))
    pairs = firsts.select("item_a", F.explode(
        F.slice("items", F.col("start") + F.col("place") + 1, F.size("items"))).alias("item_b"))
    both = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("units_both")).where(F.col("units_both") >= enough)
    support = lambda side: frequent.select(F.col("consumable_id").alias(f"item_{side}"), F.col("units").alias(f"units_{side}"))
    lift = F.col("units_both") * F.lit(float(everyone)) / (F.col("units_a").cast("double") * F.col("units_b"))
    return both.join(support("a"), "item_a").join(support("b"), "item_b").select(
        "item_a", "item_b", "units_a", "units_b", "units_both", lift.alias("lift"))


def stock_allocation(consumables: DataFrame, consumable_orders: DataFrame) -> DataFrame:
    """What each unshipped order gets of its item's stock, and what is short: one row per order.

    Orders are served in full before the next gets anything, oldest first (no date last, then by
    id). Orders without a positive quantity or a known item don't wait for anything. The running
    demand of an item is summed in chunks, so an item that most orders wait for is no burden.
    """
    waiting = consumable_orders.where("shipped_date IS NULL AND quantity > 0").select(
        "order_id", "consumable_id", "unit_id", "order_date", "quantity")
    known = waiting.join(consumables.select("consumable_id", F.greatest("stock_qty", F.lit(0)).alias("_stock")), "consumable_id")
    order = [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()]
    demand = running_total(known, "consumable_id", order, "quantity", "_demand")
    left = F.greatest(F.col("_stock") - (F.col("_demand") - F.col("quantity")), F.lit(0))
    return demand.withColumn("allocated", F.least("quantity", left)).select(
        "order_id", "consumable_id", "unit_id", "order_date", "quantity", "allocated",
        (F.col("quantity") - F.col("allocated")).alias("shortage"),
        F.when(F.col("allocated") == F.col("quantity"), "full").when(F.col("allocated") == 0, "none").otherwise("part").alias("outcome"),
    )
