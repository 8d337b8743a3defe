"""Market study jobs over the ``segments`` and ``competitors`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import market as mk
from fleetlens.plans.common import job_output, load, run_concurrently
from fleetlens.sources.tables import write_csv


def segment_projections(spark: SparkSession, root: str, base_year: int = 2023, horizon: int = 5) -> DataFrame:
    (segments,) = load(spark, root, "segments")
    return mk.project_growth(segments, base_year, horizon)


def segment_scores(spark: SparkSession, root: str) -> DataFrame:
    (segments,) = load(spark, root, "segments")
    return mk.rank_segments(segments)


def top_opportunity(spark: SparkSession, root: str, segment: str | None = None) -> DataFrame:
    (segments,) = load(spark, root, "segments")
    return mk.top_opportunity(segments, segment)


def competitor_landscape(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The competitor table, unchanged, also exported as UTF-8 CSV."""
    (competitors,) = load(spark, root, "competitors")
    table = mk.competitor_landscape(competitors)
    write_csv(table, job_output(spark, "competitor_landscape_csv", out))
    return table


def market_size_by_year(spark: SparkSession, root: str) -> DataFrame:
    (segments,) = load(spark, root, "segments")
    return mk.market_size_by_year(segments)


def market_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The market study: projections, scored segments and competitors as three CSV files.

    Returns the scored segment table. A rerun writes new versions of the three files.
    """
    segments, competitors = load(spark, root, "segments", "competitors")
    base = job_output(spark, "market_report", out)
    scored = mk.score_segments(segments)
    run_concurrently({
        "projections": lambda: write_csv(mk.project_growth(segments).orderBy("segment", "year"),
                                         f"{base}/segment_projections"),
        "scores": lambda: write_csv(scored, f"{base}/segment_scores"),
        "competitors": lambda: write_csv(mk.competitor_landscape(competitors), f"{base}/competitor_landscape"),
    })
    return scored
