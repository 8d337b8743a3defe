"""Installed-fleet reporting over the fleet database tables.

Tables: ``customers``, ``units``, ``warranties``, ``consumables``, ``consumable_orders``
and ``proposals``. Joins between a large child table and a parent are done after the
child has been aggregated to one row per parent key wherever the measure allows, so a hot
key (one customer with a twentieth of all proposals, one unit with a twentieth of all
orders) is combined map-side instead of flooding one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import as_date, calendar_age

DEPLOYED = "Deployed"


def deployed_units(units: DataFrame, customers: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Units with status exactly ``'Deployed'`` and a matching customer, oldest first.

    Adds the calendar age (years, months, days) from ``deployed_date`` to ``as_of``.
    """
    deployed = units.filter(F.col("status") == F.lit(DEPLOYED)).select(
        "unit_id", "serial_number", "model_version", "customer_id", "deployed_date"
    )
    cust = customers.select("customer_id", "company_name", "industry")
    years, months, days = calendar_age(F.col("deployed_date"), as_date(as_of))
    return (
        deployed.join(cust, "customer_id", "inner")
        .select(
            "unit_id", "serial_number", "model_version", "company_name", "industry",
            "deployed_date",
            years.alias("age_years"), months.alias("age_months"), days.alias("age_days"),
        )
        .orderBy(F.asc_nulls_last("deployed_date"), "unit_id")
    )


def reorder_list(consumables: DataFrame) -> DataFrame:
    """Consumables with stock strictly below the reorder level, largest shortfall first."""
    return (
        consumables.filter(F.col("stock_qty") < F.col("reorder_level"))
        .select(
            "consumable_id", "item_name", "sku", "stock_qty", "reorder_level",
            (F.col("reorder_level") - F.col("stock_qty")).alias("units_to_order"),
        )
        .orderBy(F.desc("units_to_order"), "consumable_id")
    )


def _customer_level(customers: DataFrame, units: DataFrame, proposals: DataFrame) -> DataFrame:
    """Per customer of ``customers``: industry, units of any status, won quote sum and count.

    Units and won proposals are summed per customer before they meet the customers. The
    sums hold numbers only, so raw rows are combined by hash and never sorted.
    """
    sums = (
        units.filter(F.col("customer_id").isNotNull())
        .select("customer_id", F.lit(1).alias("_u"), F.lit(None).cast("decimal(12,2)").alias("_price"))
        .unionByName(
            proposals.filter((F.col("status") == F.lit("Won")) & F.col("customer_id").isNotNull())
            .select("customer_id", F.lit(0).alias("_u"), F.col("quoted_price").alias("_price")))
        .groupBy("customer_id")
        .agg(F.sum("_u").alias("_placed"), F.sum("_price").alias("_won_sum"), F.count("_price").alias("_won_n"))
    )
    return (
        customers.select("customer_id", "industry").join(sums, "customer_id", "left")
        .withColumn("_units", F.coalesce("_placed", F.lit(0)))
    )


def revenue_by_industry(
    customers: DataFrame, units: DataFrame, proposals: DataFrame, as_written: bool = False
) -> DataFrame:
    """Per customer industry: units placed and won quote value.

    Every customer industry appears (NULL is a group). Units of any status count once.
    By default each won proposal counts once. ``as_written=True`` reproduces the legacy
    report's join fan-out, where a won quote repeats once per unit of its customer: each
    customer's won sum and count are weighted by ``greatest(units, 1)``, which equals the
    fan-out without materialising it.
    """
    per_customer = _customer_level(customers, units, proposals)
    if as_written:
        weight = F.greatest(F.col("_units"), F.lit(1))
        quoted = F.col("_won_sum") * weight.cast("decimal(20,0)")
        count = F.col("_won_n") * weight
        total_type = "decimal(32,2)"
    else:
        quoted = F.col("_won_sum")
        count = F.col("_won_n")
        total_type = "decimal(22,2)"
    agg = per_customer.groupBy("industry").agg(
        F.sum("_units").cast("bigint").alias("units_deployed"),
        F.sum(quoted).alias("_total"),
        F.sum(count).alias("_n"),
    )
    return agg.select(
        "industry",
        "units_deployed",
        F.col("_total").cast(total_type).alias("total_quoted"),
        F.when(F.col("_n") > 0, F.col("_total").cast("double") / F.col("_n")).alias("avg_deal_size"),
    ).orderBy(F.desc_nulls_last("total_quoted"), F.asc_nulls_last("industry"))


def units_by_industry_approx(customers: DataFrame, units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct units per customer industry (HyperLogLog++).

    Sketches are merged map-side, so the shuffle carries one small sketch per industry and
    task whatever the fleet size. ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    industries = customers.select("industry").distinct()
    placed = (
        units.filter(F.col("customer_id").isNotNull())
        .select("unit_id", "customer_id")
        .join(customers.select("customer_id", "industry"), "customer_id", "inner")
        .groupBy("industry")
        .agg(F.approx_count_distinct("unit_id", rsd).alias("_n"))
    )
    return industries.join(placed, industries["industry"].eqNullSafe(placed["industry"]), "left").select(
        industries["industry"], F.coalesce(placed["_n"], F.lit(0)).cast("bigint").alias("approx_units")
    )


def expiring_warranties(
    warranties: DataFrame, units: DataFrame, customers: DataFrame, as_of: str | dt.date, days: int = 90
) -> DataFrame:
    """Warranties of customer units ending within ``days`` of ``as_of`` (both ends inclusive).

    The date window is a constant range, so it is pushed into the Parquet scan.
    """
    start = as_date(as_of)
    end = F.date_add(start, days)
    expiring = warranties.filter(F.col("end_date").between(start, end)).select(
        "warranty_id", "unit_id", "end_date", "warranty_type"
    )
    return (
        expiring.join(units.select("unit_id", "serial_number", "customer_id"), "unit_id", "inner")
        .join(customers.select("customer_id", "company_name"), "customer_id", "inner")
        .select(
            "warranty_id", "serial_number", "company_name", "end_date", "warranty_type",
            F.datediff(F.col("end_date"), start).cast("int").alias("days_remaining"),
        )
        .orderBy("end_date", "warranty_id")
    )


def proposal_status_share(proposals: DataFrame) -> DataFrame:
    """Count and percentage of all proposals per observed status, largest first.

    The percentage is computed in decimal and rounded half away from zero to one place.
    The total is a window over the grouped rows, one per distinct status.
    """
    counts = proposals.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    pct = F.round(F.col("count").cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)"), 1)
    return counts.select("status", "count", pct.cast("decimal(4,1)").alias("pct")).orderBy(
        F.desc("count"), F.asc_nulls_last("status")
    )


def warranty_status(warranties: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every warranty with ``is_active = as_of <= end_date`` (start date ignored)."""
    return warranties.select(
        "warranty_id", "unit_id", "start_date", "end_date", "warranty_type",
        (as_date(as_of) <= F.col("end_date")).alias("is_active"),
    )


def customer_fleet_summary(
    customers: DataFrame,
    units: DataFrame,
    warranties: DataFrame,
    proposals: DataFrame,
    consumable_orders: DataFrame,
    as_of: str | dt.date,
) -> DataFrame:
    """One line per customer: units, deployed units, active warranties, won and open
    quote value and consumable spend.

    Built from tagged unions and two groupings: unit-level facts (the unit's owner and
    status, its active warranties, its consumable spend) are grouped by ``unit_id``; those
    rows and the proposals are then grouped by ``customer_id`` and joined to the customers.
    The groupings hold numbers only, so hot units and customers are combined map-side by
    hash. No source row is counted twice, and customers with nothing get zeros.
    """
    zero = F.lit(0).cast("decimal(22,2)")
    no_money = F.lit(None).cast("decimal(22,2)")
    no_id = F.lit(None).cast("bigint")
    unit_facts = (
        units.filter(F.col("unit_id").isNotNull()).select(
            "unit_id", F.col("customer_id").alias("_owner"), F.lit(1).alias("_unit"),
            F.when(F.col("status") == F.lit(DEPLOYED), 1).otherwise(0).alias("_deployed"),
            F.lit(0).alias("_warranties"), no_money.alias("_spend"))
        .unionByName(
            warranties.filter(F.col("unit_id").isNotNull() & (F.col("end_date") >= as_date(as_of))).select(
                "unit_id", no_id.alias("_owner"), F.lit(0).alias("_unit"), F.lit(0).alias("_deployed"),
                F.lit(1).alias("_warranties"), no_money.alias("_spend")))
        .unionByName(
            consumable_orders.filter(F.col("unit_id").isNotNull()).select(
                "unit_id", no_id.alias("_owner"), F.lit(0).alias("_unit"), F.lit(0).alias("_deployed"),
                F.lit(0).alias("_warranties"), F.col("total_cost").cast("decimal(22,2)").alias("_spend")))
        .groupBy("unit_id")
        .agg(
            F.max("_owner").alias("customer_id"),
            F.sum("_unit").alias("_units"),
            F.sum("_deployed").alias("_deployed"),
            F.sum("_warranties").alias("_warranties"),
            F.sum("_spend").alias("_spend"),
        )
        # Units hold the owner; warranties and orders of unknown units drop out here.
        .filter((F.col("_units") > 0) & F.col("customer_id").isNotNull())
    )
    status = F.col("status")
    price = F.col("quoted_price").cast("decimal(22,2)")
    combined = unit_facts.select(
        "customer_id", "_units", "_deployed", "_warranties", "_spend", no_money.alias("_won"), no_money.alias("_open")
    ).unionByName(
        proposals.filter(F.col("customer_id").isNotNull()).select(
            "customer_id", F.lit(0).alias("_units"), F.lit(0).alias("_deployed"), F.lit(0).alias("_warranties"),
            no_money.alias("_spend"),
            F.when(status == F.lit("Won"), price).alias("_won"),
            F.when(status.isin("Negotiating", "Sent", "Draft"), price).alias("_open"))
    )
    per_customer = combined.groupBy("customer_id").agg(
        F.sum("_units").alias("units"),
        F.sum("_deployed").alias("deployed_units"),
        F.sum("_warranties").alias("active_warranties"),
        F.sum("_won").alias("won_value"),
        F.sum("_open").alias("open_value"),
        F.sum("_spend").alias("consumable_spend"),
    )
    counts = ("units", "deployed_units", "active_warranties")
    named = customers.select("customer_id", "company_name", "industry")
    return named.join(per_customer, "customer_id", "left").select(
        "customer_id", "company_name", "industry",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.col("won_value").cast("decimal(22,2)"), zero).alias("won_value"),
        F.coalesce(F.col("open_value").cast("decimal(22,2)"), zero).alias("open_value"),
        F.coalesce(F.col("consumable_spend").cast("decimal(22,2)"), zero).alias("consumable_spend"),
    )


def _covering_units(warranties: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Distinct units with a warranty in force on ``as_of`` (start <= as_of <= end)."""
    day = as_date(as_of)
    return (
        warranties.filter((F.col("start_date") <= day) & (F.col("end_date") >= day))
        .select("unit_id").filter(F.col("unit_id").isNotNull()).distinct()
    )


def deployed_without_warranty(units: DataFrame, warranties: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Deployed units that no warranty covers on ``as_of``, whatever their customer."""
    deployed = units.filter(F.col("status") == F.lit(DEPLOYED)).select(
        "unit_id", "serial_number", "customer_id", "deployed_date"
    )
    return deployed.join(_covering_units(warranties, as_of), "unit_id", "left_anti")


def warranty_coverage_by_industry(
    units: DataFrame, warranties: DataFrame, customers: DataFrame, as_of: str | dt.date
) -> DataFrame:
    """Share of deployed customer units under warranty on ``as_of``, per industry."""
    covered = _covering_units(warranties, as_of).withColumn("_covered", F.lit(1))
    deployed = (
        units.filter(F.col("status") == F.lit(DEPLOYED))
        .select("unit_id", "customer_id")
        .join(customers.select("customer_id", "industry"), "customer_id", "inner")
        .join(covered, "unit_id", "left")
    )
    agg = deployed.groupBy("industry").agg(
        F.count(F.lit(1)).alias("deployed_units"),
        F.count("_covered").alias("covered_units"),
    )
    return agg.withColumn("coverage", F.col("covered_units").cast("double") / F.col("deployed_units"))


def warranty_renewal_pipeline(
    warranties: DataFrame, units: DataFrame, customers: DataFrame, proposals: DataFrame,
    as_of: str | dt.date, days: int = 90,
) -> DataFrame:
    """Expiring warranties with the open quotes of the unit's customer, to plan renewals.

    The warranties of :func:`expiring_warranties`, each with the customer's open
    proposals (Negotiating, Sent or Draft) and their quoted value. Proposals are
    aggregated per customer before the join, so a customer with many quotes adds one row.
    """
    expiring = warranties.filter(F.col("end_date").between(as_date(as_of), F.date_add(as_date(as_of), days)))
    open_quotes = (
        proposals.filter(F.col("status").isin("Negotiating", "Sent", "Draft") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("open_proposals"), F.sum("quoted_price").alias("open_value"))
    )
    return (
        expiring.select("warranty_id", "unit_id", "end_date", "warranty_type")
        .join(units.select("unit_id", "serial_number", "customer_id"), "unit_id", "inner")
        .join(customers.select("customer_id", "company_name"), "customer_id", "inner")
        .join(open_quotes, "customer_id", "left")
        .select(
            "warranty_id", "serial_number", "customer_id", "company_name", "end_date", "warranty_type",
            F.datediff(F.col("end_date"), as_date(as_of)).cast("int").alias("days_remaining"),
            F.coalesce("open_proposals", F.lit(0)).cast("bigint").alias("open_proposals"),
            F.coalesce(F.col("open_value").cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)")).alias("open_value"),
        )
        .orderBy("end_date", "warranty_id")
    )


def warranty_gaps(units: DataFrame, warranties: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Periods from a unit's deployment to ``as_of`` in which no warranty covered it.

    One row per deployed unit and gap, with its first and last day. Both days of a warranty are
    covered; one with a missing date, or an end before its start, covers nothing.

    Warranties are reduced to the latest end per unit and start day first, so a unit brings no
    more rows to its window than there are days. There, a gap opens where a warranty starts after
    everything before it has ended; a closing row after ``as_of`` finds the last gap.
    """
    today = as_date(as_of)
    deployed = units.where((F.col("status") == "Deployed") & (F.col("deployed_date") <= today)).select(
        "unit_id", "serial_number", "deployed_date")
    covers = warranties.where("start_date <= end_date").groupBy("unit_id", F.col("start_date").alias("_from")).agg(
        F.max("end_date").alias("_to")).where((F.col("_from") <= today))
    closing = deployed.select("*", F.date_add(today, 1).alias("_from"), F.lit(None).cast("date").alias("_to"))
    earlier = Window.partitionBy("unit_id").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.greatest(F.max("_to").over(earlier), F.date_sub("deployed_date", 1))
    return (
        deployed.join(covers, "unit_id").unionByName(closing)
        .select("unit_id", "serial_number", F.date_add(covered_to, 1).alias("gap_start"), F.date_sub("_from", 1).alias("gap_end"))
        .where("gap_start <= gap_end")
        .withColumn("gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("int"))
    )
