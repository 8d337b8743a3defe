"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import scratch_table, ship_code, small_side
from fleetlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, 32, dtype=np.uint64)

# Fingerprints that share a posting key are compared in groups of at most twice this size.
GROUP_ROWS = 1024


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the text's word shingles, A-Z in lower case, repeats counted."""
    import xxhash

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(min(words, len(tokens)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (a long holding the 64 bits)."""
    ship_code(docs.sparkSession)

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", computed("text"))


def _posting_keys(bits: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints at most ``max_bits`` apart share at least one.

    The 64 bits fall into ``max_bits + 2`` blocks. Near fingerprints agree on two or more
    whole blocks, so each pair of blocks makes a key.
    """
    blocks = np.array_split(np.arange(64), max_bits + 2)
    masks = [sum(1 << int(i) for i in block) for block in blocks]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return F.array(*[
        F.struct(F.lit(i).alias("table"), bits.bitwiseAND(F.lit(signed(a | b)).cast("long")).alias("key"))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ])


def near_pairs(bits: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Index pairs of ``bits`` (uint64) that differ in at most ``max_bits`` bits.

    The table holds every fingerprint's distance to random pivots. By the triangle
    inequality a pair whose distances to any pivot differ by more than ``max_bits`` is out;
    the others are verified.
    """
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    found = []
    for i in range(len(bits) - 1):
        rest = np.arange(i + 1, len(bits))
        for at in range(0, len(PIVOTS), 8):
            apart = np.abs(table[rest, at : at + 8] - table[i, at : at + 8]).max(axis=1)
            rest = rest[apart <= max_bits]
        rest = rest[np.bitwise_count(bits[rest] ^ bits[i]) <= max_bits]
        if len(rest):
            found.append(np.stack([np.full(len(rest), i), rest], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)


def spanning_links(size: int, pairs: np.ndarray) -> np.ndarray:
    """Links from each of ``size`` nodes to the first node that ``pairs`` connect it with."""
    label = np.arange(size)
    while len(pairs):
        low = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        before = label.copy()
        np.minimum.at(label, pairs[:, 0], low)
        np.minimum.at(label, pairs[:, 1], low)
        label = label[label]
        if np.array_equal(before, label):
            break
    linked = np.flatnonzero(label != np.arange(size))
    return np.stack([linked, label[linked]], axis=1)


def _grouped(postings: DataFrame) -> DataFrame:
    """Nodes that share a key, in groups of bounded size that together hold every pair.

    A key with more than ``GROUP_ROWS`` nodes is dealt into parts, and each pair of parts
    makes a group.
    """
    large = scratch_table(
        postings.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP_ROWS)
        .select("table", "key", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    dealt = postings.join(small_side(large), ["table", "key"], "left").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts").cast("int")
    )
    pairs = F.expr("transform(sequence(0, parts - 1), i -> struct(least(i, part) AS low, greatest(i, part) AS high))")
    return (
        dealt.select("table", "key", F.explode(pairs).alias("pair"), "node")
        .groupBy("table", "key", "pair").agg(F.collect_list("node").alias("nodes"))
        .where("size(nodes) > 1").select("nodes")
    )


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row of ``docs`` as ``doc_id``, ``text_hash``, ``fingerprint`` and ``component``.

    Fingerprints at most ``max_bits`` apart are linked, and so are equal ones.
    ``component`` is the smallest document reachable over links, as a struct that starts
    with ``missing`` (its id is null) and ``doc_id``; null ids come last. A text without words has
    fingerprint zero. Repeated rows belong to the same component.
    """
    prints = scratch_table(
        with_fingerprints(docs.select("doc_id", "text"), words)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint")
    )
    row = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "text_hash", "fingerprint")
    nodes = scratch_table(prints.groupBy("fingerprint").agg(F.min(row).alias("node")))
    postings = nodes.select(F.inline(_posting_keys(F.col("fingerprint"), max_bits)), "node")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0):
                nodes = group.values
                bits = nodes.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
                linked = spanning_links(len(bits), near_pairs(bits, max_bits))
                if len(linked):
                    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(i)) for i in linked.T], ["a", "b"])

    kind = nodes.schema["node"].dataType.simpleString()
    edges = _grouped(postings).mapInArrow(link, f"a {kind}, b {kind}")
    roots = connected_components(edges)
    members = scratch_table(
        nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    return prints.join(members, "fingerprint")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Rows that repeat both id and text are one document and appear once.
    """
    groups = near_copy_groups(docs, words, max_bits)
    kept = scratch_table(
        groups.where("component.doc_id <=> doc_id AND component.text_hash = text_hash")
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    )
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
