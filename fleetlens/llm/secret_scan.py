"""Find secrets in text with patterns and character Markov models.

Patterns find what names or shapes give away. Two models of character pairs, one of
random strings and one of ordinary identifiers, find the rest: a long token is a secret
if the first explains it far better than the second. All of it is built-in expressions.
"""

from __future__ import annotations

import json
import string
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import replace_text, scratch_table, shielded

# Kind, pattern, the shortest value that counts. The last two patterns demand that length
# themselves, as their matches are whole runs; the many short runs of a text then cost nothing.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
)

RANDOM = "random"
LONG_TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SAMPLE_TOKEN = r"[A-Za-z0-9+/_=-]{12,}"  # ordinary tokens to learn from are more common when shorter
_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_WIDTH = 128

# How much more likely, as a natural logarithm, a token must be as a random string.
THRESHOLD = 12.0
SETTLED = 0.001  # share of the ordinary samples that may still go when fitting ends
REPLACEMENT = "[secret]"

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _located(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Every match of ``pattern``, leftmost and non-overlapping, with code-point offsets.

    Splitting the text at the pattern gives the gaps; gaps and matches add up to offsets.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    step = lambda acc, part: F.struct(
        (acc["at"] + F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"),
        F.when(part["match"].isNull(), acc["spans"]).otherwise(
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(part["gap"])).alias("start"),
                F.lit(rank).alias("rank"),
                (acc["at"] + F.length(part["gap"]) + F.length(part["match"])).alias("end"),
                F.lit(kind).alias("kind"),
                part["match"].alias("value"),
            )))
        ).alias("spans"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    spans = F.aggregate(parts, start, step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def pattern_spans(text: Column) -> Column:
    """Spans that the patterns find; matches with too short a value are dropped."""
    def long_enough(spans: Column, kind: str, pattern: str, least: int) -> Column:
        value = lambda s: F.regexp_extract(s["value"], pattern, 2) if kind == "assign" else s["value"]
        return F.filter(spans, lambda s: F.length(value(s)) >= least)

    return F.concat(*[
        long_enough(_located(text, pattern, kind, rank), kind, pattern, least)
        for rank, (kind, pattern, least) in enumerate(PATTERNS)
    ])


def _pairs(token: Column) -> Column:
    """The token's neighbouring characters as numbers, first times 128 plus second."""
    code = lambda i: F.ascii(F.substring(token, i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: code(i) * _WIDTH + code(i + 1))


def _score(pairs: Column, ratios: list[float]) -> Column:
    """Sum of the ``ratios`` of a token's character pairs."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    return F.aggregate(pairs, F.lit(0.0), lambda acc, pair: acc + F.get(table, pair))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, from ``samples`` (``token``, ``random``).

    Known random strings may all be of one make, so half of their model's probability is
    spread evenly over all characters, and a tenth of the other's for unusual identifiers.
    A pair counts once for each other token that has it, so that no unlabelled secret
    vouches for itself. Nor do such secrets vouch for each other: samples that evenly drawn
    characters explain better than the ordinary model are left out of it, and it is fitted
    again until hardly any more go. Without samples all ratios are 0.
    Rows with a null in either column are left out, and so are one-character tokens.
    The driver receives at most one row for each label and pair of characters.
    """
    tokens = scratch_table(
        samples.where("random IS NOT NULL AND length(token) > 1").select("token", "random").distinct()
        .select("random", _pairs(F.col("token")).alias("pairs"))
    )
    codes = [ord(c) for c in _ALPHABET]
    even = 1 / len(codes)

    def count(some: DataFrame) -> tuple[dict[int, int], int]:
        """For each pair the tokens that have it, less one, and the number of all tokens."""
        pairs = some.select(F.explode(F.array_append(F.array_distinct("pairs"), F.lit(-1))).alias("pair"))
        found = {row.pair: row.n for row in pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).collect()}
        total = found.pop(-1, 0)
        return {pair: n - 1 for pair, n in found.items()}, total

    def model(counts: dict[int, int]) -> dict[int, float]:
        """Probability of each pair's second character; rare first ones rely on all pairs."""
        single = {c: 1 + sum(counts.get(a * _WIDTH + c, 0) for a in codes) for c in codes}
        total, found = sum(single.values()), {}
        for a in codes:
            row = [counts.get(a * _WIDTH + c, 0) for c in codes]
            found |= {a * _WIDTH + c: (n + single[c] / total) / (sum(row) + 1) for c, n in zip(codes, row)}
        return found

    def compare(likely: dict[int, float], ordinary: dict[int, float]) -> list[float]:
        ratios = [0.0] * (_WIDTH * _WIDTH)
        for pair, p in ordinary.items():
            ratios[pair] = log(likely[pair]) - log(0.9 * p + 0.1 * even)
        return ratios

    unlabelled = tokens.where(~F.col("random"))
    counts, kept = count(unlabelled)
    gone = kept
    while gone > SETTLED * kept:
        ordinary = model(counts)
        evenly = compare(dict.fromkeys(ordinary, even), ordinary)
        counts, left = count(unlabelled.where(_score(F.col("pairs"), evenly) < 0))
        kept, gone = left, kept - left
    likely = {pair: (p + even) / 2 for pair, p in model(count(tokens.where("random"))[0]).items()}
    return compare(likely, model(counts))


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Samples for ``train_markov`` from all of ``docs``.

    Values that a pattern finds are random strings; other tokens of some length are ordinary.
    """
    found = docs.select(
        F.regexp_extract_all("text", F.lit(SAMPLE_TOKEN), F.lit(0)).alias("long"),
        F.transform(pattern_spans(F.col("text")), lambda s: F.regexp_extract(s["value"], "[A-Za-z0-9+/_=-]+$", 0)).alias("secret"),
    ).where("size(long) > 0 OR size(secret) > 0")
    ordinary = F.filter("long", lambda t: ~F.exists("secret", lambda s: F.contains(t, s)))
    label = lambda tokens, value: F.transform(tokens, lambda t: F.struct(t.alias("token"), F.lit(value).alias("random")))
    return found.select(F.inline(F.concat(label(ordinary, False), label(F.col("secret"), True))))


def secret_spans(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """All secrets in ``text``: pattern spans, and long tokens that look random.

    An array sorted by start of (start, rank, end, kind, value) with code-point offsets;
    empty for a null or empty text. Tokens that overlap a pattern span are not repeated.
    """
    known = pattern_spans(text)
    tokens = F.filter(_located(text, LONG_TOKEN, RANDOM, len(PATTERNS)), lambda s: _score(_pairs(s["value"]), ratios) >= threshold)
    new = lambda k: F.filter(tokens, lambda s: ~F.exists(k, lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    # One-element transform: names the pattern spans, so that they are computed once.
    merged = F.transform(F.array(known), lambda k: F.array_sort(F.concat(k, new(k))))
    return F.coalesce(F.get(merged, F.lit(0)), F.array().cast(_SPAN))


def scan_secrets(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``secrets``, the spans found with models trained on ``docs`` itself."""
    ratios = train_markov(labelled_tokens(docs))
    return docs.withColumn("secrets", secret_spans(F.col("text"), ratios, threshold))


def redact_secrets(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; clean texts stay as they are."""
    return shielded(docs, lambda plain: _redacted(plain, threshold))


def _redacted(docs: DataFrame, threshold: float) -> DataFrame:
    found = scan_secrets(docs, threshold)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    step = lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["text"]).otherwise(
            F.concat(acc["text"], F.substring("text", acc["at"] + 1, s["start"] - acc["at"]), F.lit(REPLACEMENT))
        ).alias("text"),
    )
    cut = F.aggregate("secrets", start, step, lambda acc: F.concat(acc["text"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    return replace_text(found, F.when(F.size("secrets") > 0, cut).otherwise(F.col("text"))).select(*docs.columns)
