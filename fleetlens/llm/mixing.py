"""Mix sources to target weights.

Every document gets a random key from a hash. Within a source, documents are taken in key
order until the source's budget of words is used up; a budget above the source's size
repeats the whole source first. Key ranges are summed with map-side aggregation, so the
prefix sums run over at most ``KEY_RANGES`` rows per source and only the one range in
which a budget ends is sorted document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import WORD, replace_text, scratch_table, shielded, small_side
from fleetlens.operators.ordering import number_rows

KEY_RANGES = 1024
_RANGE_BITS = 10


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with its size, random key and the key's range."""
    return (
        docs.withColumn("_size", _size())
        .withColumn("_key", F.xxhash64(F.lit("mix"), "doc_id", "text"))
        .withColumn("_range", F.shiftrightunsigned("_key", 64 - _RANGE_BITS).cast("int"))
    )


def _level(sources: DataFrame, max_epochs: int) -> float:
    """Words per unit of weight at which capped targets add up to all words.

    Sources whose share would pass ``max_epochs`` times their size stop there, and the
    excess raises the level of the others, until no further source is capped.
    """
    limit = F.lit(max_epochs) * F.col("source_size")
    level = 0.0
    while True:
        free = F.col("weight") * F.lit(level) <= limit
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(~free, limit)).alias("capped"),
            F.sum(F.when(free, F.col("weight"))).alias("weight"),
        ).first()
        if not row.total or not row.weight:
            return level
        raised = (row.total - (row.capped or 0)) / row.weight
        if raised <= level:
            return level
        level = raised


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row per source: its size, target, whole epochs and where its last epoch is cut.

    Sources in code-point order, null last, get ``weights`` in turn. An empty table gives
    an empty plan; a source without words gets target 0.
    """
    keyed = _keyed(docs.select("doc_id", "text", "source"))
    ranges = scratch_table(keyed.groupBy("source", "_range").agg(F.sum("_size").alias("_words")))
    totals = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()], start=0, id_col="_rank")
    turn = F.pmod("_rank", F.lit(len(weights))).cast("int")
    sources = scratch_table(
        ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).drop("_rank")
    )
    level = _level(sources, max_epochs)
    target = F.least(F.lit(max_epochs) * F.col("source_size"), F.col("weight") * F.lit(level)).cast("double")
    targets = (
        sources.withColumn("target", target)
        .withColumn("epochs", F.expr("IF(source_size > 0, CAST(target AS BIGINT) DIV source_size, 0)"))
        .withColumn("_rest", F.col("target").cast("long") - F.col("epochs") * F.col("source_size"))
    )

    # The range in which the last, partial epoch ends.
    upto = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.withColumn("_before", F.sum("_words").over(upto) - F.col("_words"))
    ends = scratch_table(
        targets.join(running.withColumnRenamed("source", "_of"), targets["source"].eqNullSafe(F.col("_of")))
        .where("_before <= _rest AND _rest < _before + _words")
        .select("source", "source_size", "target", "epochs", "_range", (F.col("_rest") - F.col("_before")).alias("_left"))
    )
    # Inside that range, documents in key order; equal keys are repeated rows and share evenly.
    cut = small_side(ends.select(F.col("source").alias("_of"), F.col("_range").alias("_end"), "_left"))
    last = (
        keyed.select("source", "_range", "_key", "_size")
        .join(cut, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_end")))
        .groupBy("source", "_left", "_key")
        .agg(F.sum("_size").alias("_words"), F.count(F.lit(1)).alias("_n"))
    )
    in_range = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    stops = (
        last.withColumn("_before", F.sum("_words").over(in_range) - F.col("_words"))
        .where("_before <= _left AND _left < _before + _words")
        .select(F.col("source").alias("_of"), "_key", F.floor((F.col("_left") - F.col("_before")) / F.col("_n")).alias("_part"))
    )
    ended = ends.join(stops, ends["source"].eqNullSafe(F.col("_of"))).drop("_of", "_left")
    wordless = targets.where("source_size = 0").select(
        "source", "source_size", "target", "epochs", F.lit(0).alias("_range"),
        F.lit(0).cast("long").alias("_key"), F.lit(0).cast("long").alias("_part"),
    )
    return scratch_table(ended.unionByName(wordless))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is the document's number of words (0 for a null text) and ``taken`` how many
    of its words the mix holds, repeats counted: whole epochs, plus the document's share
    of the last one. Reruns agree, because keys come from id and text. Input columns that
    have one of the new names are replaced.
    """
    made = ["size", "source_size", "target", "taken"]
    docs = docs.drop(*made)
    plan = mixing_plan(docs, weights, max_epochs)
    plan = small_side(plan.select(*[F.col(c).alias(f"_plan_{c.strip('_')}") for c in plan.columns]))
    before = (F.col("_range") < F.col("_plan_range")) | (
        (F.col("_range") == F.col("_plan_range")) & (F.col("_key") < F.col("_plan_key"))
    )
    at = (F.col("_range") == F.col("_plan_range")) & (F.col("_key") == F.col("_plan_key"))
    partial = F.when(before, F.col("_size")).when(at, F.col("_plan_part")).otherwise(0)
    return (
        _keyed(docs)
        .join(plan, F.col("source").eqNullSafe(F.col("_plan_source")))
        .select(
            *docs.columns,
            F.col("_size").alias("size"),
            F.col("_plan_source_size").alias("source_size"),
            F.col("_plan_target").alias("target"),
            (F.col("_size") * F.col("_plan_epochs") + partial).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    The document at which a source's budget ends is cut after its last word taken.
    Documents without words stay out.
    """
    return shielded(docs, lambda plain: _mixed(plain, weights, max_epochs))


def _mixed(docs: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    mixed = mix_sources(docs, weights, max_epochs)
    copies = mixed.where("taken > 0").withColumn(
        "_left", F.explode(F.expr("transform(sequence(0, CAST((taken - 1) DIV size AS INT)), i -> taken - i * size)"))
    )
    start = F.expr(r"regexp_substr(text, concat('^(?:[\\x20\\x09-\\x0D]*+[^\\x20\\x09-\\x0D]++){', _left, '}+'))")
    text = F.when(F.col("_left") < F.col("size"), start).otherwise(F.col("text"))
    return replace_text(copies, text).select(*docs.columns)
