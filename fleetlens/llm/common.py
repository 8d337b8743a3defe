"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import fleetlens
from fleetlens.session import checkpoint_dir, ship_package

# The columns of a document that the operators work on.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage with files that outlive any executor. Each call uses a new folder;
    the folder's own retention removes them, since results may still read them lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows.

    Larger tables are returned unmarked, so the join shuffles both sides instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def hash_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """At most ``rows`` rows, picked by a hash of ``columns``; all of a table that small.

    Unlike sorting by the hash, this never gathers ``rows`` rows from every partition.
    """
    total, steps = df.count(), 1_000_000_000
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*columns), F.lit(steps)) < int(0.95 * steps * rows / total)).limit(rows)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new ``text``, and ``n_chars`` brought in line where that column exists."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def shielded(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` makes of ``docs``, with all columns of ``docs``.

    ``stage`` sees only the columns of a document and passes the others on unseen, so nothing
    that it computes can replace an input column of the same name.
    """
    others = [c for c in docs.columns if c not in DOCUMENT]
    packed = docs.select(*[c for c in docs.columns if c in DOCUMENT], F.struct(F.lit(0), *others).alias("_others"))
    return stage(packed).select(*[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor."""
    ship_package(spark, fleetlens)
