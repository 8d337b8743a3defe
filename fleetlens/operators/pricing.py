"""How the chance of winning a proposal falls as its unit price rises."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import fleetlens
from fleetlens.session import ship_package

_STEP = ["min_price", "max_price", "won", "proposals"]
_STEPS_SCHEMA = "industry string, min_price decimal(12,2), max_price decimal(12,2), won long, proposals long"


def pool_steps(steps: Iterable[tuple]) -> list[tuple]:
    """Merge neighbouring price steps until the share won strictly falls from each to the next.

    Steps are (lowest price, highest price, won, proposals) in ascending order. Merging whatever
    rises gives the least-squares fit among all rates that never rise with the price, in whatever
    order it is done; so parts of a price range may be merged first and their results again.
    """
    merged: list[tuple] = []
    for step in steps:
        while merged and merged[-1][2] * step[3] <= step[2] * merged[-1][3]:
            low, _, won, proposals = merged.pop()
            step = (low, step[1], won + step[2], proposals + step[3])
        merged.append(step)
    return merged


def _pool_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pooled steps of each industry, from rows sorted by industry and price; batches may cut an industry."""
    industry, steps = None, []

    def pooled() -> pd.DataFrame:
        return pd.DataFrame([(industry, *step) for step in steps], columns=["industry", *_STEP])

    for batch in batches:
        for name, rows in batch.groupby("industry", sort=False):
            if name != industry:
                yield pooled()
                industry, steps = name, []
            steps = pool_steps([*steps, *rows[_STEP].itertuples(index=False, name=None)])
    yield pooled()


def price_demand_curve(proposals: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of decided proposals won per customer industry and price step, and the price that earns most.

    The share won is fitted as a function of the unit price that never rises with it. A step is a
    range of prices with one share. ``revenue_per_unit`` is the step's highest price times its
    share; ``best`` marks the industry's step with the most (the lower price on a tie).

    Proposals are counted per customer and price before the join and per industry and price after
    it. The prices are then dealt to the tasks in ranges, each range is pooled into few steps on
    its own, and only these come together per industry.
    """
    spark = proposals.sparkSession
    ship_package(spark, fleetlens)
    price = F.round(F.col("quoted_price") / F.col("units_quoted"), 2).cast("decimal(12,2)")
    count = [F.sum("won").alias("won"), F.sum("proposals").alias("proposals")]
    decided = proposals.where("status IN ('Won', 'Lost') AND quoted_price > 0 AND units_quoted > 0").select(
        "customer_id", price.alias("min_price"), (F.col("status") == "Won").cast("long").alias("won"), F.lit(1).alias("proposals"))
    points = (
        decided.groupBy("customer_id", "min_price").agg(*count)
        .join(customers.select("customer_id", "industry").where("industry IS NOT NULL"), "customer_id")
        .groupBy("industry", "min_price").agg(*count).withColumn("max_price", F.col("min_price"))
        .select("industry", *_STEP)
    )
    in_order = ["industry", "min_price"]
    ranges = points.repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInPandas(_pool_sorted, _STEPS_SCHEMA)
    steps = ranges.repartition("industry").sortWithinPartitions(*in_order).mapInPandas(_pool_sorted, _STEPS_SCHEMA)
    rate = F.col("won") / F.col("proposals")
    by_revenue = Window.partitionBy("industry").orderBy(F.desc("revenue_per_unit"), "min_price")
    return steps.select(
        "industry", "min_price", "max_price", "proposals", rate.alias("win_rate"),
        (F.col("max_price").cast("double") * rate).alias("revenue_per_unit"),
    ).withColumn("best", F.row_number().over(by_revenue) == 1)
