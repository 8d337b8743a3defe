"""Sales pipeline summaries over the deal sheet and the proposals table.

The weekly report lists a fixed set of statuses and industries in business order. The
list is a parameter; it becomes a tiny DataFrame (one row per listed value, bounded by
the list the caller passes) that is joined to the aggregated deals, so listed values
without deals still appear, with zeros.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions import safe_ratio, sum_or_zero

# Business order of the status summary.
DEFAULT_STATUSES = ("Won", "Negotiating", "Sent", "Draft", "Lost")
# Business order of the industry summary.
DEFAULT_INDUSTRIES = ("Aerospace", "Defense", "Marine", "Windpower")
WON = "Won"

_MONEY = "decimal(22,2)"


def _listed(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """(position, value) rows for the listed values, built as a local relation."""
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(v).cast("string").alias(name))
        for i, v in enumerate(values)
    ])
    return spark.range(1).select(F.inline(rows))


def _zero_money():
    return F.lit(0).cast(_MONEY)


def pipeline_by_status(deals: DataFrame, statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """One row per listed status, in list order, with running and overall deal shares.

    Statuses match exactly (``'won'``, ``'Won '`` and NULL match nothing). Missing units
    and values count as 0, so the average is total value over matching rows.
    ``running_share`` divides by the deals of positions 1..n; ``deal_share`` by all
    listed deals; a zero denominator gives 0.
    """
    listed = _listed(deals.sparkSession, "status", statuses)
    agg = (
        deals.filter(F.col("status").isin(list(statuses)))
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            sum_or_zero("units_quoted").alias("units_quoted"),
            sum_or_zero("quote_value").alias("total_value"),
        )
    )
    rows = F.broadcast(listed).join(agg, "status", "left").select(
        "position",
        "status",
        F.coalesce("deals", F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce("units_quoted", F.lit(0)).cast("bigint").alias("units_quoted"),
        F.coalesce(F.col("total_value").cast(_MONEY), _zero_money()).alias("total_value"),
    )
    # Windows over the listed rows only (one per status in the list).
    running = F.sum("deals").over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0))
    overall = F.sum("deals").over(Window.partitionBy())
    return rows.select(
        "position", "status", "deals", "units_quoted", "total_value",
        safe_ratio("total_value", "deals").alias("avg_deal_size"),
        safe_ratio(F.col("deals"), running).alias("running_share"),
        safe_ratio(F.col("deals"), overall).alias("deal_share"),
    ).orderBy("position")


def _win_columns(df: DataFrame) -> list:
    return [
        F.coalesce("deals", F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce("units_quoted", F.lit(0)).cast("bigint").alias("units_quoted"),
        F.coalesce(F.col("total_value").cast(_MONEY), _zero_money()).alias("total_value"),
        F.coalesce(F.col("won_value").cast(_MONEY), _zero_money()).alias("won_value"),
    ]


def _win_aggregates(value_col: str) -> list:
    return [
        F.count(F.lit(1)).alias("deals"),
        sum_or_zero("units_quoted").alias("units_quoted"),
        sum_or_zero(value_col).alias("total_value"),
        sum_or_zero(F.when(F.col("status") == F.lit(WON), F.col(value_col))).alias("won_value"),
    ]


def pipeline_by_industry(deals: DataFrame, industries: Sequence[str] = DEFAULT_INDUSTRIES) -> DataFrame:
    """One row per listed industry with a value-based win rate (won / total value).

    Deals of every status count, open ones included; a rate with no positive total is 0.
    """
    listed = _listed(deals.sparkSession, "industry", industries)
    agg = (
        deals.filter(F.col("industry").isin(list(industries)))
        .groupBy("industry")
        .agg(*_win_aggregates("quote_value"))
    )
    rows = F.broadcast(listed).join(agg, "industry", "left").select(
        "position", "industry", *_win_columns(agg)
    )
    return rows.withColumn("win_rate", safe_ratio("won_value", "total_value")).orderBy("position")


def win_share_by_industry(proposals: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of quoted value won per customer industry, from the proposals table.

    Proposals are summed per customer first (map-side combine absorbs the largest
    accounts, by hash, as the sums hold numbers only), then joined to the customers and
    grouped by industry. Every non-NULL industry appears; industries without proposals get
    zeros; proposals of unknown customers drop out.
    """
    per_customer = (
        proposals.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*_win_aggregates("quoted_price"))
    )
    known = customers.filter(F.col("industry").isNotNull()).select("customer_id", "industry")
    per_industry = known.join(per_customer, "customer_id", "left").groupBy("industry").agg(
        F.sum("deals").alias("deals"),
        F.sum("units_quoted").alias("units_quoted"),
        F.sum("total_value").alias("total_value"),
        F.sum("won_value").alias("won_value"),
    )
    rows_out = per_industry.select("industry", *_win_columns(per_industry))
    return rows_out.withColumn("win_rate", safe_ratio("won_value", "total_value"))


def deals_by_rep(deals: DataFrame) -> DataFrame:
    """Deals, quoted value and value-based win rate per rep as typed (NULL a group)."""
    agg = deals.groupBy("rep").agg(
        F.count(F.lit(1)).alias("deals"),
        sum_or_zero("quote_value").alias("total_value"),
        sum_or_zero(F.when(F.col("status") == F.lit(WON), F.col("quote_value"))).alias("won_value"),
    )
    return agg.select(
        "rep",
        F.col("deals").cast("bigint").alias("deals"),
        F.col("total_value").cast(_MONEY).alias("total_value"),
        F.col("won_value").cast(_MONEY).alias("won_value"),
        safe_ratio("won_value", "total_value").alias("win_rate"),
    )


def deals_by_month(deals: DataFrame, statuses: Sequence[str] = DEFAULT_STATUSES) -> DataFrame:
    """Deals and value per calendar month and listed status (months with deals only)."""
    return (
        deals.filter(F.col("status").isin(list(statuses)) & F.col("deal_date").isNotNull())
        .groupBy(F.trunc("deal_date", "month").alias("month"), "status")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            sum_or_zero("quote_value").cast(_MONEY).alias("total_value"),
        )
    )


def sales_report(
    deals: DataFrame,
    statuses: Sequence[str] = DEFAULT_STATUSES,
    industries: Sequence[str] = DEFAULT_INDUSTRIES,
) -> DataFrame:
    """The weekly report: status rows, then industry rows, in one table.

    Columns a summary lacks are NULL. Both summaries come from one scan each of the
    deal sheet and are rebuilt in full on every run.
    """
    null_money = F.lit(None).cast(_MONEY)
    null_double = F.lit(None).cast("double")
    status = pipeline_by_status(deals, statuses).select(
        F.lit("status").alias("report"), "position", F.col("status").alias("label"),
        "deals", "units_quoted", "total_value", "avg_deal_size", "running_share", "deal_share",
        null_money.alias("won_value"), null_double.alias("win_rate"),
    )
    industry = pipeline_by_industry(deals, industries).select(
        F.lit("industry").alias("report"), "position", F.col("industry").alias("label"),
        "deals", "units_quoted", "total_value",
        null_double.alias("avg_deal_size"), null_double.alias("running_share"),
        null_double.alias("deal_share"), "won_value", "win_rate",
    )
    return status.unionByName(industry)
