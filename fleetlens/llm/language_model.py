"""Score texts with a hashed maximum-entropy language model.

The frequent words have an output each, the others share outputs by their ending. Outputs
form classes of classes of words, all three levels equally wide, so a token costs three
short softmaxes instead of one over all outputs. Each level predicts from hashed features of
the words before. Words that share an output are as likely as they are frequent.

The model grows with the corpus: it has about as many outputs as the square root of the
number of tokens, and its weight tables widen and lengthen with them. The counts of frequent
words are sent to every task, those of all other words are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import scratch_table, ship_code

HEAD_WORDS = 200_000  # frequent words whose counts every task holds
LEVELS = 3  # classes, classes within them, words
LEAST_WIDTH = 8
TOP_ROWS = 1 << 12  # feature rows of the first level
ROWS_A_CHOICE = 2048  # and of the others, for each choice that a level has
ROUNDS = 2
LEARNING_RATE = np.float32(0.2)
BATCH_TOKENS = 1 << 15
CACHED_TOKENS = 1 << 11  # whose softmax is taken at a time, to stay in a core's cache
ENCODED_BYTES = 1 << 24  # of texts that are split into words at a time
MERGED_MODELS = 8

END = b"\n"  # can't be a word


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text."""
    found = (text or "").encode().lower().split()
    found.append(END)
    return found


def all_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The ``tokens`` of all ``texts``, one text after the other, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().cast(pa.binary())
    filled = pc.binary_length(words).to_numpy() > 0  # white space at the start or end leaves an empty word
    counts = np.bincount(pc.list_parent_indices(split).to_numpy()[filled], minlength=len(texts))
    order = np.insert(np.flatnonzero(filled), np.cumsum(counts), len(words))
    return pa.concat_arrays([words, pa.array([END], pa.binary())]).take(pa.array(order)), counts + 1


def held_out(doc_id: Column) -> Column:
    """Documents that the model doesn't learn from; those without an id are learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (bytes) and its count ``c`` over all of ``docs``, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _pieces(batch["text"]):
                found = all_tokens(some)[0].value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "c"])

    return docs.select("text").mapInArrow(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def frequent_words(words: DataFrame, most: int) -> list:
    """At most ``most`` rows of ``words``, the most frequent first.

    Words are taken by bands of counts, as long as a whole band still fits, so that the
    driver never receives more rows than it keeps.
    """
    band = F.floor(8 * F.log2("c"))
    lowest = None
    for row in sorted(words.groupBy(band.alias("band")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            break
        lowest = row["band"]
    found = words.where(band >= lowest).collect() if lowest is not None else []
    return sorted(found, key=lambda row: (-row["c"], bytes(row["word"])))


class Vocabulary:
    """Frequent words in order of frequency, and the output (slot) of every word.

    Of the ``width`` to the power of ``LEVELS`` slots, an eighth is shared by words that have
    none of their own. ``ending_totals`` holds, for each shared slot, the sum of count + 1 of all
    words with its endings.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, width: int, ending_totals: dict[int, int]):
        self.width = width
        self.words = pa.array(words, pa.binary())
        total, self.shared = slot_numbers(width)
        self.own = total - self.shared
        slots = [i if i < self.own else self.ending_slot(w) for i, w in enumerate(words)]
        self.slots = np.array(slots + list(range(self.own, total)), np.int64)
        self.log_count = np.append(np.log10(counts + 1.0), np.zeros(self.shared))
        totals = np.zeros(total)
        for ending, n in ending_totals.items():
            totals[self.own + ending] = n
        for i, word in enumerate(words[: self.own]):
            totals[i] = counts[i] + 1
            totals[self.ending_slot(word)] -= counts[i] + 1
        self.log_slot = np.log10(totals + 1.0)

    def ending_slot(self, word: bytes) -> int:
        return self.own + zlib.crc32(word[-3:]) % self.shared

    def encode(self, found: pa.Array) -> np.ndarray:
        """Ids of tokens. That of a token which isn't frequent stands for its slot and follows those of frequent words."""
        ids = pc.fill_null(pc.index_in(found, value_set=self.words), -1).to_numpy().astype(np.int64)
        rare = ids < 0
        endings = pc.binary_slice(found.filter(pa.array(rare)), -3, None).dictionary_encode()
        slots = np.array([self.ending_slot(ending) for ending in endings.dictionary.to_pylist()], np.int64)
        ids[rare] = len(self.words) - self.own + slots[endings.indices.to_numpy()]
        return ids


def slot_numbers(width: int) -> tuple[int, int]:
    """All slots of a model of that width, and how many of them are shared."""
    return width**LEVELS, width**LEVELS // 8


def model_width(tokens_seen: int) -> int:
    """Choices at each level, so that slots grow with the square root of the tokens."""
    return max(LEAST_WIDTH, round(tokens_seen ** (1 / (2 * LEVELS))))


class SlotModel:
    """Weights of the softmax levels: a row of ``width`` outputs for every hashed feature."""

    def __init__(self, width: int, packed: bytes | None = None):
        self.width = width
        rows = 1 << round(np.log2(ROWS_A_CHOICE * width))
        self.sizes = [TOP_ROWS] + [rows] * (LEVELS - 1)
        flat = np.zeros(sum(self.sizes) * width, np.float32) if packed is None else np.frombuffer(packed, np.float32).copy()
        self.weights = np.split(flat.reshape(-1, width), np.cumsum(self.sizes)[:-1])

    @staticmethod
    def features(slots: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Hashed features of each token's history: none, the word before, and words skipped to.

        ``position`` counts from the start of the text; what lies before it is 0.
        """
        history = np.zeros((4, len(slots)), np.int64)
        for n in range(1, len(history)):
            history[n, n:] = slots[:-n] + 1
            history[n, position < n] = 0
        return (history * 8 + np.arange(1, len(history) + 1)[:, None]) * 0x9E3779B1

    def levels(self, features: np.ndarray, slots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level the weight rows used, which depend on the classes so far, and the true choice."""
        for level, size in enumerate(self.sizes):
            path = slots // self.width ** (LEVELS - level)
            yield (features + (path + level) * 0x85EBCA6B >> 15) & (size - 1), slots // self.width ** (LEVELS - 1 - level) % self.width

    @staticmethod
    def _logits(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sums of the weights in use, a row for each choice, at most 0, so that they can be raised safely."""
        z = weights.take(rows[0], axis=0)
        for row in rows[1:]:
            z += weights.take(row, axis=0)
        z = np.ascontiguousarray(z.T)
        z -= z.max(axis=0)
        return z

    def log_probability(self, features: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token's slot."""
        found = np.zeros(len(slots))
        for part in _parts(len(slots), CACHED_TOKENS):
            at = np.arange(len(slots[part]))
            for weights, (rows, true) in zip(self.weights, self.levels(features[:, part], slots[part])):
                z = self._logits(weights, rows)
                found[part] += z[true, at]
                found[part] -= np.log(np.exp(z, out=z).sum(axis=0))
        return found / np.log(10)

    def learn(self, features: np.ndarray, slots: np.ndarray, squares: list[np.ndarray], used: list[np.ndarray]) -> None:
        """One adaptive gradient step on a batch of tokens; ``used`` counts the uses of each row."""
        for weights, square, uses, (rows, true) in zip(self.weights, squares, used, self.levels(features, slots)):
            error = np.empty((self.width, len(slots)), np.float32)
            for part in _parts(len(slots), CACHED_TOKENS):
                odds = np.exp(self._logits(weights, rows[:, part]))
                np.divide(odds, -odds.sum(axis=0), out=error[:, part])
            error[true, np.arange(len(true))] += 1
            sums = np.empty((self.width, len(weights)), np.float32)
            for choice, column in enumerate(error):
                column = column.astype(float)
                sums[choice] = sum(np.bincount(row, column, len(weights)) for row in rows)
            uses += np.bincount(rows.ravel(), minlength=len(weights))
            for part in _parts(len(weights), CACHED_TOKENS):
                step = np.ascontiguousarray(sums[:, part].T)
                square[part] += step * step
                step *= LEARNING_RATE
                step /= np.sqrt(square[part])
                weights[part] += step


def _parts(size: int, most: int) -> Iterator[slice]:
    return (slice(at, at + most) for at in range(0, size, most))


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``ENCODED_BYTES``."""
    return (texts[part] for part in _parts(len(texts), max(1, len(texts) * ENCODED_BYTES // max(1, texts.nbytes))))


def _batches(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple]:
    """Texts in batches of about ``BATCH_TOKENS``: tokens, ids, slots, features and sizes of the texts."""
    for some in _pieces(texts):
        found, counts = all_tokens(some)
        ids = vocabulary.encode(found)
        ends = np.cumsum(counts)
        first = start = 0
        while first < len(ends):
            last = min(np.searchsorted(ends, start + BATCH_TOKENS), len(ends) - 1)
            sizes, part = counts[first : last + 1], slice(start, ends[last])
            slots = vocabulary.slots[ids[part]]
            position = np.arange(len(slots)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield found[part], ids[part], slots, SlotModel.features(slots, position), sizes
            first, start = last + 1, ends[last]


def train_model(docs: DataFrame, vocabulary, tokens_seen: int, rounds: int = ROUNDS) -> bytes:
    """Packed weights trained on all of ``docs``, each text once, in synchronous ``rounds``.

    In a round every task takes gradient steps over its texts from the shared weights. Each
    weight row then becomes the mean over the tasks, weighted by how often they used it; the
    sums are added up a few tasks at a time until one is left. Beyond one for each core, no
    more tasks learn than have a token for each weight, so what they pass on stays in
    proportion to the corpus.
    """
    width = vocabulary.value.width
    packed = np.concatenate(SlotModel(width).weights)
    context = docs.sparkSession.sparkContext
    tasks = max(context.defaultParallelism, tokens_seen // rounds // packed.size)
    for number in range(rounds):
        start = context.broadcast(packed.tobytes())

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = SlotModel(width, start.value)
            squares = [np.full(w.shape, 1e-6, np.float32) for w in own.weights]
            used = [np.zeros(len(w), np.float32) for w in own.weights]
            for batch in batches:
                for _, _, slots, features, _ in _batches(batch["text"], vocabulary.value):
                    for part in _parts(len(slots), BATCH_TOKENS):
                        own.learn(features[:, part], slots[part], squares, used)
            uses = np.concatenate(used)[:, None]
            if uses.any():
                sums = np.hstack([np.concatenate(own.weights) * uses, uses])
                yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "sums": [sums.tobytes()]})

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(sums, np.float32) for sums in rows["sums"])
            return pd.DataFrame({"part": [rows["part"].min() // MERGED_MODELS], "sums": [total.tobytes()]})

        schema = "part long, sums binary"
        share = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text")
        models = scratch_table(share.coalesce(tasks).mapInArrow(learn, schema))
        while models.count() > 1:
            models = scratch_table(models.groupBy(F.floor(F.col("part") / MERGED_MODELS)).applyInPandas(add, schema))
        learnt = models.first()
        if learnt:
            sums = np.frombuffer(bytes(learnt["sums"]), np.float32).reshape(-1, width + 1)
            packed = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.maximum(sums[:, -1:], 1), packed)
    return packed.astype(np.float32).tobytes()


def score_documents(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its log10 probability under the model and a base model.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, one added to every count) and
    ``score``. A null or empty text is one token, its end. Each slot holds one unseen word.
    Rows are scored one by one, so repeated rows get equal scores.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = docs.select("doc_id", "text", held_out(docs["doc_id"]).alias("held_out"))
    learnt = docs.where(~F.col("held_out"))
    words = scratch_table(count_words(learnt))
    size = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    width = model_width(size["n"])
    head = frequent_words(words, HEAD_WORDS)
    ending = F.crc32(F.expr("substring(word, -3, 3)")) % slot_numbers(width)[1]
    endings = words.groupBy(ending.alias("ending")).agg(F.sum(F.col("c") + 1).alias("n")).collect()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(
        [bytes(row["word"]) for row in head], np.array([row["c"] for row in head], float), width,
        {row["ending"]: row["n"] for row in endings},
    ))
    model = spark.sparkContext.broadcast(train_model(learnt, vocabulary, size["n"]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own_model = vocabulary.value, SlotModel(width, model.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for found, ids, slots, features, sizes in _batches(batch["text"], known):
                starts = np.cumsum(sizes) - sizes
                rare = ids >= len(known.words)
                rare_words = np.add.reduceat(rare, starts, dtype=np.int64)
                few = batch.slice(at, len(sizes))
                yield pa.RecordBatch.from_pydict({
                    "row": row + at + np.arange(len(sizes)), "doc_id": few["doc_id"], "held_out": few["held_out"],
                    "n_tokens": sizes, "frequent": sizes - rare_words,
                    "counts": np.add.reduceat(known.log_count[ids], starts),
                    "slots": np.add.reduceat(own_model.log_probability(features, slots) - known.log_slot[slots], starts),
                    "rare": pa.ListArray.from_arrays(np.append(0, np.cumsum(rare_words)).astype(np.int32), found.filter(pa.array(rare))),
                })
                at += len(sizes)
            row += at

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = scratch_table(docs.mapInArrow(
        score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, frequent long, counts double, slots double, "
        "rare array<binary>",
    ))
    rest = (
        scored.select("row", F.explode("rare").alias("word")).join(words, "word")
        .groupBy("row").agg(F.count(F.lit(1)).alias("seen"), F.sum(F.log10(F.col("c") + 1)).alias("more"))
    )
    counts = F.col("counts") + F.coalesce("more", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("frequent") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(size["n"]).cast("long").alias("train_tokens"),
        (counts - F.col("n_tokens") * F.log10(F.lit(float(size["n"] + size["v"] + 1)))).alias("base_score"),
        (counts + F.col("slots")).alias("score"),
    )
