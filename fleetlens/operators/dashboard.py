"""Monthly key figures of the whole business."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import month_start

_MONEY = "decimal(22,2)"


def monthly_kpis(units: DataFrame, proposals: DataFrame, consumable_orders: DataFrame) -> DataFrame:
    """One row per calendar month in which a unit was deployed, a proposal created or a consumable ordered.

    ``installed_units`` counts units that are deployed now and were deployed by the month's end:
    a running total over the months. All other figures are of the month alone. Rows without a
    date count nowhere; sums over nothing are 0.

    Each table is summed by month before the three are put together, so no more than one row per
    month and task is shuffled, and the running total sees one row per month.
    """
    def by_month(df: DataFrame, date: str, **figures: Column) -> DataFrame:
        dated = df.where(F.col(date).isNotNull()).groupBy(month_start(date).alias("month"))
        return dated.agg(*[figure.alias(name) for name, figure in figures.items()])

    rows = F.count(F.lit(1))
    events = [
        by_month(units, "deployed_date", new_deployments=rows, installed_units=F.count(F.when(F.col("status") == "Deployed", 1))),
        by_month(proposals, "created_date", proposals=rows, won_value=F.sum(F.when(F.col("status") == "Won", F.col("quoted_price")))),
        by_month(consumable_orders, "order_date", orders=rows, consumable_spend=F.sum("total_cost")),
    ]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    figures = months.groupBy("month").agg(
        total("new_deployments", "bigint"), total("installed_units", "bigint"), total("proposals", "bigint"),
        total("won_value", _MONEY), total("orders", "bigint"), total("consumable_spend", _MONEY),
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return figures.withColumn("installed_units", F.sum("installed_units").over(so_far))
