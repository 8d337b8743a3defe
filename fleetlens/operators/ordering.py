"""Consecutive numbering of a whole table without a single-task window."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir
from fleetlens.sources.tables import COMPRESSION

_POSITION_BITS = 33


def _stored(df: DataFrame) -> DataFrame:
    """``df`` from the shared checkpoint folder, so that what partitions gave its rows stays as it is.

    Parquet takes a fraction of the space of ``checkpoint``, which also computes the rows twice.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order: list[Column], start: int = 1, id_col: str = "row_no") -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order`` (a list of sort columns).

    ``row_number()`` over an unpartitioned window moves every row into one task. Here the
    rows are range-partitioned and sorted on ``order`` and then stored with what
    ``monotonically_increasing_id`` gives them: the partition's index (upper bits) and the
    position inside it (lower 33 bits). Both stay fixed even if executors are lost. The row
    count per partition (one row per partition, so a bounded broadcast) gives each
    partition's offset. The numbering is repeatable for the same input and order; rows
    equal in every ordering column get consecutive numbers in arbitrary order, and a
    random tie-breaker keeps a large group of such rows from landing in one task.
    """
    # Rows equal in every ordering column may be numbered in any order; a seeded random
    # last key lets the range partitioner split a large group of such rows across tasks. It is
    # a small number, as every row carries it through the shuffle.
    spread = order + [(F.rand(seed=17) * 32767).cast("smallint")]
    ranged = df.repartitionByRange(*spread).sortWithinPartitions(*spread)
    tagged = _stored(ranged.withColumn("_mid", F.monotonically_increasing_id())).withColumn(
        "_part", F.shiftright(F.col("_mid"), _POSITION_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.col("_mid") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(int(start)) + F.col("_offset") + position).cast("bigint")
    )
    return numbered.select(id_col, *df.columns)


def running_total(df: DataFrame, group: str, order: list[Column], value: str, name: str = "running_total") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` up to this one in ``order``.

    A window over a group puts all its rows into one task. Here the rows are range-partitioned by
    group and order, which cuts large groups into chunks, and stored, which fixes the cuts.
    Totals run inside each chunk; what the chunks before it add up to comes from one row per
    chunk. ``order`` must tell the rows of a group apart.
    """
    chunks = _stored(df.repartitionByRange(F.col(group), *order).withColumn("_chunk", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.groupBy(group, "_chunk").agg(F.sum(value).alias("_sum")).select(
        group, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return chunks.withColumn("_inside", F.sum(value).over(inside)).join(before, [group, "_chunk"]).select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias(name))
