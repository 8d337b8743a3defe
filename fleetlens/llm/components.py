"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import scratch_table

# Rows of one node are spread over so many join keys, so a hub does not fill one task.
_SALTS = 8


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (``a``, ``b``) with ``low``, the smallest of ``a`` and all its ``b``."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    salted = low.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return edges.withColumn("_salt", F.pmod(F.hash("b"), F.lit(_SALTS))).join(salted, ["a", "_salt"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node (``node``) can reach (``component``).

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Alternates large-star and
    small-star steps: each rewires neighbours to the smallest node seen, until every node
    points at its component's smallest. Each step is stored in the shared checkpoint
    folder. Nodes that are their component's smallest, or have no edges, are not listed.
    """
    larger_first = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = scratch_table(edges.where("a <> b").select(*larger_first).distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _with_smallest(large)
        links = scratch_table(
            small.select("a", F.col("low").alias("b"))
            .union(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
