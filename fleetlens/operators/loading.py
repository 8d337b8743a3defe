"""Enforcing the fleet schema while a whole database is loaded.

A dump may hold rows that its own schema forbids. Such rows are refused, and so is every row
that refers to a refused one, down the whole reference graph.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE, row_rules

# Parents stand before the tables that refer to them.
LOAD_ORDER = ["customers", "consumables", "units", "warranties", "consumable_orders", "proposals"]


def refused_rows(table: str, df: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """``row_id`` and ``reason`` of the rows of ``df`` that may not load as fleet table ``table``.

    ``loaded`` holds the parent tables as loaded. The reason is the first that applies:
    ``not_null``, ``bound`` (text too long or amount too large), ``foreign_key`` (a reference to
    no loaded row; NULL refers to nothing) and ``unique``. Of rows that share a unique value, the
    one with the least key loads; rows refused for another reason don't compete.

    Only keys, references and unique columns are shuffled. Unique values are reduced to the key
    that keeps them and joined by that key, so a value that most rows share loads no single task.
    """
    def any_of(kinds: set[str]) -> Column:
        rules = [rule.broken for rule in row_rules(table) if rule.rule in kinds]
        return reduce(lambda a, b: a | b, rules, F.lit(False))

    references = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == table]
    unique = UNIQUE.get(table, [])
    checked = df.select(
        F.col(PRIMARY_KEYS[table]).alias("row_id"), *[column for column, _ in references], *unique,
        F.when(any_of({"not_null"}), "not_null").when(any_of({"max_length", "numeric"}), "bound").alias("reason"),
    )

    def refuse(reason: str, column: str, allowed: DataFrame, condition: Column) -> DataFrame:
        """Refuse rows whose ``column`` is not among the ``allowed`` values, where ``condition`` holds."""
        joined = checked.join(allowed.toDF("_allowed"), F.col(column) == F.col("_allowed"), "left")
        late = F.when(condition & F.col("_allowed").isNull(), reason)
        return joined.withColumn("reason", F.coalesce("reason", late)).drop("_allowed")

    for column, parent in references:
        keys = loaded[parent].select(PRIMARY_KEYS[parent]).distinct()
        checked = refuse("foreign_key", column, keys, F.col(column).isNotNull())
    for column in unique:
        keepers = checked.where("reason IS NULL").groupBy(column).agg(F.min("row_id").alias("_keeper")).select("_keeper")
        checked = refuse("unique", "row_id", keepers, F.lit(True))
    return checked.where("reason IS NOT NULL").select(F.col("row_id").cast("bigint").alias("row_id"), "reason")


def without_refused(table: str, df: DataFrame, refused: DataFrame) -> DataFrame:
    """The rows of ``df`` that load: those with a key that is not refused."""
    key = PRIMARY_KEYS[table]
    return df.where(F.col(key).isNotNull()).join(refused.select(F.col("row_id").alias(key)), key, "left_anti").select(df.columns)
