"""Market sizing: growth projections, addressable market and opportunity scores.

Every segment is computed independently, so projections and scores are narrow
(map-only) transformations; only ranking needs an ordering across segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import round_exact, round_scaled
from fleetlens.operators.ordering import number_rows

# Weights of the opportunity score: fit, adoption (per 10 points), growth (per 10 points).
SCORE_WEIGHTS = (0.5, 0.3, 0.2)

SEGMENT_COLUMNS = ["segment", "base_size", "cagr_pct", "adoption_pct", "pain_point", "fit_score"]


def _check_horizon(horizon: int) -> None:
    if int(horizon) < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")


def _growth(n) -> F.Column:
    return F.pow(F.lit(1.0) + F.col("cagr_pct") / F.lit(100.0), n)


def project_growth(segments: DataFrame, base_year: int = 2023, horizon: int = 5) -> DataFrame:
    """Projected size per segment for years ``base_year+1 .. base_year+horizon``.

    ``size * (1 + cagr/100)^n``, always compounded from the unrounded base and rounded
    to 2 places as Python rounds a double. The base year itself is not emitted.
    """
    _check_horizon(horizon)
    years = segments.select(
        "segment", "base_size", "cagr_pct",
        F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("n"),
    )
    return years.select(
        "segment",
        (F.lit(int(base_year)) + F.col("n")).cast("int").alias("year"),
        round_exact(F.col("base_size") * _growth(F.col("n").cast("double")), 2).alias("projected_size"),
    )


def addressable_market(horizon: int = 5) -> F.Column:
    """``size * (1 + cagr/100)^horizon * (adoption/100)``, rounded once to 2 places."""
    return round_exact(
        F.col("base_size") * _growth(F.lit(float(horizon))) * (F.col("adoption_pct") / F.lit(100.0)), 2
    )


def opportunity_score(weights: tuple[float, float, float] = SCORE_WEIGHTS) -> F.Column:
    """``fit*w1 + adoption/10*w2 + cagr/10*w3``, rounded as NumPy rounds (half to even)."""
    w_fit, w_adopt, w_growth = (F.lit(float(w)) for w in weights)
    raw = (
        F.col("fit_score") * w_fit
        + F.col("adoption_pct") / F.lit(10.0) * w_adopt
        + F.col("cagr_pct") / F.lit(10.0) * w_growth
    )
    return round_scaled(raw, 2)


def score_segments(segments: DataFrame, horizon: int = 5) -> DataFrame:
    """All segment columns plus ``addressable_market`` and ``opportunity_score``."""
    return segments.select(
        *SEGMENT_COLUMNS,
        addressable_market(horizon).alias("addressable_market"),
        opportunity_score().alias("opportunity_score"),
    )


def rank_segments(segments: DataFrame) -> DataFrame:
    """Scored segments with ``rank`` 1, 2, ... by score (highest first, NULLs last), then name.

    Ranks are consecutive across the whole table without funnelling it through one task
    (see :func:`fleetlens.operators.ordering.number_rows`).
    """
    scored = score_segments(segments).select(
        "segment", "base_size", "cagr_pct", "adoption_pct", "fit_score",
        "addressable_market", "opportunity_score",
    )
    ranked = number_rows(
        scored, [F.col("opportunity_score").desc_nulls_last(), F.col("segment").asc()], id_col="rank"
    )
    return ranked.withColumn("rank", F.col("rank").cast("int")).orderBy("rank")


def top_opportunity(segments: DataFrame, segment: str | None = None) -> DataFrame:
    """The named segment, or else the best scorer (NULL scores never chosen); at most one row.

    The best scorer is a distributed top-1: each task keeps its best row.
    """
    scored = score_segments(segments)
    if segment is not None:
        picked = scored.filter(F.col("segment") == F.lit(segment)).limit(1)
    else:
        picked = (
            scored.filter(F.col("opportunity_score").isNotNull())
            .orderBy(F.desc("opportunity_score"), F.asc("segment"))
            .limit(1)
        )
    return picked.select("segment", "base_size", "cagr_pct", "adoption_pct", "addressable_market")


def competitor_landscape(competitors: DataFrame) -> DataFrame:
    """The competitor table, unchanged and typed; nothing is computed or claimed."""
    return competitors.select(
        F.col("company").cast("string"),
        F.col("automation_type").cast("string"),
        F.col("target_market").cast("string"),
        F.col("price_usd_k").cast("bigint"),
        F.col("ai_integrated").cast("boolean"),
        F.col("works_alongside_humans").cast("boolean"),
    )


def market_size_by_year(segments: DataFrame, base_year: int = 2023, horizon: int = 5) -> DataFrame:
    """Total projected market over all segments per projection year (sum of rounded sizes).

    The rounded sizes are summed as exact decimals, so the total does not depend on the
    order in which partial sums are combined.
    """
    return (
        project_growth(segments, base_year, horizon)
        .groupBy("year")
        .agg(
            F.count("projected_size").alias("segments"),
            F.sum(F.col("projected_size").cast("decimal(38,2)")).cast("double").alias("total_size"),
        )
        .orderBy("year")
    )
