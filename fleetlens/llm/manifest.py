"""A Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Each row is a leaf. The leaves of a group stand in key order; neighbours, ``width`` at a time,
are hashed into a parent until one node is left, the group's subroot. The subroots, in group
order, are hashed likewise into the root. Whoever holds the root can check any single row with
its proof, without the rest of the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import scratch_table, small_side
from fleetlens.operators.ordering import number_rows

WIDTH = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in order, as lower-case hex.

    Each value counts with its length in bytes, and NULL as ``-``, so values can't trade
    characters and NULL differs from empty text.
    """
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a row's ``digest`` and its ``proof`` lead to."""
    up = lambda node, siblings: F.sha2(F.concat(siblings["before"], node, siblings["after"]), 256)
    return F.aggregate(proof, digest, up)


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id", group: str = "lang",
                   width: int = WIDTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """The key, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row of ``docs``.

    ``leaf`` is the digest of ``columns``. ``proof`` lists the siblings on the way up, level by
    level, joined into the text ``before`` and ``after`` the row's own node; ``fold_proof``
    folds it. Columns in ``keep`` are passed on, all others are ignored, whatever their names.

    NULL keys and groups come first. Rows with the same key stand in the order of their
    digests, so equal rows may swap places without changing any digest. A group of one row has
    its leaf as subroot, and a single group's subroot is the root. No rows give no rows.
    """
    leaves = scratch_table(docs.select(
        F.col(key).alias("key"), F.col(group).alias("part"), row_digest(*map(F.col, columns)).alias("digest"),
        F.struct(F.lit(0), *keep).alias("kept"),
    ))
    order = [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest").asc()]
    numbered = number_rows(leaves, order, start=0, id_col="place")
    groups = numbered.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = scratch_table(number_rows(groups, [F.col("first").asc()], start=0, id_col="tree"))
    trees = numbered.join(small_side(groups), numbered["part"].eqNullSafe(groups["part"]))
    levels = _grow(scratch_table(trees.select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "size", "digest", "key", "kept")), width)

    subroots = reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "digest") for level in levels])
    top = scratch_table(subroots.select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), F.lit(groups.count()).cast("bigint").alias("size"),
        "digest"))
    over = scratch_table(_prove(_grow(top, width), width).select(
        F.col("at").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest")))
    return _prove(levels, width).join(small_side(over), "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("proof", "rest").alias("proof"), *[F.col("kept")[name].alias(name) for name in keep])


def _grow(nodes: DataFrame, width: int) -> list[DataFrame]:
    """All levels of the trees that stand on ``nodes``, lowest first.

    A node has its ``tree``, its place ``at`` there, the ``size`` of its level and its digest.
    The first node of every run joins the ones 1, 2, ... places after it, found by their
    computed places, and emits the parent, which keeps its children's digests. Places spread
    evenly over the tasks, however large one tree is. Each level is a stored table.
    """
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        slot = F.col("at") % width
        runs = levels[-1].where("size > 1").where(slot == 0).select("tree", "at", "size", F.col("digest").alias("child_0"))
        for shift in range(1, width):
            sibling = levels[-1].where(slot == shift).select(
                "tree", (F.col("at") - shift).alias("at"), F.col("digest").alias(f"child_{shift}"))
            runs = runs.join(sibling, ["tree", "at"], "left")
        children = F.array_compact(F.array(*[f"child_{shift}" for shift in range(width)]))
        levels.append(scratch_table(runs.select(
            "tree", F.expr(f"at div {width}").alias("at"), F.expr(f"(size + {width - 1}) div {width}").alias("size"),
            F.sha2(F.array_join(children, ""), 256).alias("digest"), children.alias("children"))))
        largest = -(-largest // width)
    return levels


def _prove(levels: list[DataFrame], width: int) -> DataFrame:
    """The lowest level with each node's ``proof`` and the ``top`` digest of its tree.

    From the top down, a node's proof is its own siblings followed by its parent's proof.
    """
    proven = None
    for level in reversed(levels):
        tops = level.where("size = 1").withColumns({"top": F.col("digest"), "proof": F.array().cast(_PROOF)})
        if proven is None:
            proven = tops
            continue
        parents = proven.select("tree", F.col("at").alias("run"), "top", "proof", F.col("children").alias("siblings"))
        slot = (F.col("at") % width).cast("int")
        own = F.struct(
            F.array_join(F.slice("siblings", 1, slot), "").alias("before"),
            F.array_join(F.slice("siblings", slot + 2, width), "").alias("after"))
        under = level.where("size > 1").withColumn("run", F.expr(f"at div {width}")).join(parents, ["tree", "run"])
        proven = tops.unionByName(under.withColumn("proof", F.concat(F.array(own), "proof")).select(tops.columns))
    return proven
