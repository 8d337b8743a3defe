"""Remove passages that repeat within and across documents.

Texts are cut into sentence parts. From each part on, the shortest run of several parts
with enough words is hashed; equal runs anywhere in the corpus are repeats, and all but
the first are removed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import scratch_table, ship_code, small_side

RUN_PARTS = 3
RUN_WORDS = 20
# A part with more words than this is cut further, after about every fourth of its later words.
LONG_PART = 8
CUT_EVERY, MOST_WORDS = 4, 64

# Commas end a part too: a copied passage often starts and ends inside a sentence. After the
# ASCII marks come the ellipsis and the marks of Chinese and Japanese, Arabic and Urdu, and Hindi.
_ENDS = ".!?,;:\n…。！？，；：、؟،؛۔।॥"
_PART = re.compile(f"[^{_ENDS}]*[{_ENDS}]*")
# Scripts written without spaces: Thai and Lao, Burmese, Khmer, Japanese and Chinese. Each character is a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_NO_SPACES = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def sentence_parts(text: str) -> Iterator[tuple[list[str], int, int]]:
    """Words (lower case), start and end (code points) of each part of ``text`` that has words.

    Long parts also end after words picked by their hash, so that copies of a passage are cut
    alike wherever they begin. Only words that repeat endlessly are cut by their number, ``MOST_WORDS``.
    """
    split = _WORD.findall if _NO_SPACES.search(text) else str.split
    for match in _PART.finditer(text):
        start, end = match.span()
        words = split(match[0].lower())
        if len(words) > LONG_PART + 1:
            found, first = list(_WORD.finditer(text, start, end)), 0
            words = [word[0].lower() for word in found]
            for i in range(LONG_PART, len(words) - 1):
                if zlib.crc32(words[i].encode()) % CUT_EVERY == 0 or i - first >= MOST_WORDS:
                    yield words[first : i + 1], start, found[i].end()
                    first, start = i + 1, found[i].end()
            words = words[first:]
        if words:
            yield words, start, end


def sentence_runs(text: str | None, parts: int = RUN_PARTS, words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (code points) of the shortest run from each sentence part on.

    A run has at least ``parts`` parts and ``words`` words. Case and white space don't
    matter. Parts near the end of the text that no run can start from have none.
    """
    import xxhash

    hashes, sizes, starts, ends = [], [], [], []
    for found, start, end in sentence_parts(text or ""):
        hashes.append(xxhash.xxh64_intdigest(" ".join(found)))
        sizes.append(len(found))
        starts.append(start)
        ends.append(end)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    first = np.arange(len(sizes))
    last = np.maximum(np.searchsorted(total, total[first] + words), first + parts)
    first = first[last <= len(sizes)]
    last = last[: len(first)]
    packed = np.array(hashes, dtype="<u8").tobytes()
    runs = [xxhash.xxh64_intdigest(packed[8 * a : 8 * b]) for a, b in zip(first.tolist(), last.tolist())]
    return (np.array(runs, np.uint64).view(np.int64), np.array(starts, np.int32)[first],
            np.array(ends, np.int32)[last - 1] if len(first) else np.empty(0, np.int32))


def _runs(docs: DataFrame, parts: int, words: int) -> DataFrame:
    """One row per run: ``id`` and ``text_hash`` of its document, ``run``, ``start``, ``end``."""
    ship_code(docs.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                few = batch.iloc[at : at + 500]
                found = [sentence_runs(text, parts, words) for text in few["text"]]
                sizes = [len(runs) for runs, *_ in found]
                rows = few[["id", "text_hash"]].loc[few.index.repeat(sizes)].reset_index(drop=True)
                for i, name in enumerate(("run", "start", "end")):
                    rows[name] = np.concatenate([f[i] for f in found])
                yield rows

    # Null ids sort last; a document is its id and text, so repeated rows are one document.
    source = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                         F.xxhash64("text").alias("text_hash"), "text")
    return source.mapInPandas(find, "id long, text_hash long, run long, start int, end int")


def repeated_passages(docs: DataFrame, parts: int = RUN_PARTS, words: int = RUN_WORDS) -> DataFrame:
    """Passages to remove: ``id``, ``text_hash`` and ``spans`` of each document that has any.

    Of equal runs the one in the document with the smallest id, there the earliest, stays.
    Overlapping runs are merged into one span of code points.
    """
    runs = scratch_table(_runs(docs, parts, words))
    place = F.struct("id", "text_hash", "start")
    repeated = scratch_table(
        runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").drop("last")
    )
    later = runs.join(small_side(repeated), "run").where(place != F.col("first"))
    merged = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda acc, s: F.when(
            (F.size(acc) > 0) & (s["start"] <= F.get(acc, F.size(acc) - 1)["end"]),
            F.concat(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))), F.array(F.struct(
                F.get(acc, F.size(acc) - 1)["start"].alias("start"),
                F.greatest(F.get(acc, F.size(acc) - 1)["end"], s["end"]).alias("end"),
            ))),
        ).otherwise(F.concat(acc, F.array(s))),
    )
    return later.groupBy("id", "text_hash").agg(merged.alias("spans"))


def remove_repeated_passages(docs: DataFrame, parts: int = RUN_PARTS, words: int = RUN_WORDS) -> DataFrame:
    """The documents that repeat a passage: ``doc_id``, removed ``spans`` and the ``text`` left.

    Documents without repeats, null or empty texts among them, need no change and are not
    returned. Rows that repeat both id and text get the same result each.
    """
    spans = repeated_passages(docs, parts, words)
    last = F.lit((1 << 63) - 1)
    keyed = docs.select("doc_id", "text", F.coalesce(docs["doc_id"].cast("long"), last).alias("id"), F.xxhash64("text").alias("text_hash"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    step = lambda acc, s: F.struct(
        s["end"].alias("at"),
        F.concat(acc["text"], F.substring("text", acc["at"] + 1, s["start"] - acc["at"])).alias("text"),
    )
    left = F.aggregate("spans", start, step, lambda acc: F.concat(acc["text"], F.substring("text", acc["at"] + 1, F.length("text"))))
    return keyed.join(spans, ["id", "text_hash"]).select("doc_id", "spans", left.alias("text"))
