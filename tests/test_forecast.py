"""Win forecasting: held-out accuracy on made-up proposals with a planted rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import forecast as fc


def _made_up(spark, n=4000):
    # Made-up proposals: cheap quotes in industry "A" are won, the rest mostly lost.
    customers = spark.range(1, 101).select(
        F.col("id").alias("customer_id"), F.lit("c").alias("company_name"),
        F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("industry"))
    props = spark.range(1, n + 1).select(
        F.col("id").alias("proposal_id"),
        ((F.col("id") % 100) + 1).alias("customer_id"),
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") * 31 % 365).cast("int")).alias("created_date"),
        (F.col("id") % 7 + 1).alias("units_quoted"),
        ((F.col("id") * 7919 % 1000) * 1000 + 1000).cast("decimal(12,2)").alias("quoted_price"),
        F.lit(None).cast("string").alias("notes"),
    )
    cheap = F.col("quoted_price") < 500000
    a = (F.col("customer_id") % 2) == 0
    status = (F.when(F.col("proposal_id") % 10 == 0, "Sent")
              .when(cheap & a, "Won").when(~cheap & ~a, "Lost")
              .when(F.col("proposal_id") % 3 == 0, "Won").otherwise("Lost"))
    return props.withColumn("status", status), customers


def test_held_out_auc_finds_planted_rule(spark):
    proposals, customers = _made_up(spark)
    auc = fc.held_out_auc(fc.feature_rows(proposals, customers))
    assert auc > 0.85


def test_forecast_scores_every_open_proposal(spark):
    proposals, customers = _made_up(spark)
    out = fc.forecast_open_proposals(proposals, customers)
    assert out.count() == proposals.filter(F.col("status").isin(*fc.OPEN)).count()
    row = out.agg(F.min("win_probability"), F.max("win_probability")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0


def test_history_holds_earlier_days_only(spark):
    day = lambda n: dt.date(2025, 1, n)
    rows = spark.createDataFrame(
        [(1, 1, day(2), 1.0), (2, 1, day(2), 0.0), (3, 1, day(3), None), (4, 1, day(4), 1.0), (5, 1, None, 0.0),
         (6, 2, day(9), 1.0), (7, None, day(9), None)],
        "proposal_id long, customer_id long, created_date date, label double")
    got = {r.proposal_id: (r.customer_closed, r.customer_win_rate) for r in fc.with_history(rows).collect()}
    smoothed = lambda n, wins: (n, pytest.approx((wins + 5 * 0.6) / (n + 5)))
    assert got == {1: smoothed(1, 0), 2: smoothed(1, 0), 3: smoothed(3, 1), 4: smoothed(3, 1), 5: smoothed(0, 0),
                   6: smoothed(0, 0), 7: smoothed(0, 0)}
