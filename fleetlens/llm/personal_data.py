"""Find personal data with patterns and a semi-Markov conditional random field.

Patterns find well-formed addresses and numbers. The random field scores whole spans of
words, their shape and the word before them, and a dynamic programme picks the best
boundaries and types together. It learns from the spans that the patterns find and from
copies of them in other spellings, as people write them to hide or to tidy them. So it adds
spans that no pattern matches: numbers without a plus sign or with other separators, and
addresses with a bracketed "at" or dot.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import ship_code

KINDS = ("email", "ip", "card", "phone")
TRAINING_WINDOWS = 3000  # at most; from as many texts, chosen by a hash
ENTITY_WORDS = 4
MARGIN = 4.0  # how much better, as a natural logarithm, an added entity must be than none

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT = r"[(\[][Aa][Tt][)\]]"
_TELLING = re.compile(rf"[0-9@]|{_AT}")
_WORD = re.compile(r"\S+")
_EDGE = ".,;:!?\"'<>[]{}"
_WEIGHTS = 1 << 14


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from each @, so that long texts take one pass."""
    last = 0
    at = text.find("@")
    while at >= 0:
        before = text[last:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
            last = domain.end()
        else:
            last = max(last, at + 1)
        at = text.find("@", last)


def pattern_entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the patterns find, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    if _TELLING.search(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_byte, m[0].split(".")))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and _luhn(d)]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


def windows(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Neighbouring words with digits or an at, without edge signs, and the word before them.

    Words of over 100 characters end a window, and so does its 64th word.
    """
    if not _TELLING.search(text):
        return
    before, words = "", []
    for match in _WORD.finditer(text):
        word = match[0]
        if len(word) <= 100 and _TELLING.search(word):
            start = match.start() + len(word) - len(word.lstrip(_EDGE))
            words.append((start, match.start() + len(word.rstrip(_EDGE))))
            if len(words) < 64:
                continue
        if words:
            yield before, words
            words = []
        before = word
    if words:
        yield before, words


def span_features(span: str, words: int, before: str) -> list[str]:
    """What a candidate span as a whole looks like."""
    digits = re.sub("[^0-9]", "", span)
    shape = re.sub("[0-9]+", "9", re.sub("[^\\W\\d_]+", "a", span))
    return [
        "bias", f"words:{words}", f"digits:{min(len(digits), 20)}", f"shape:{shape[:20]}",
        f"signs:{''.join(sorted(set(re.sub('[a9]', '', shape))))}", f"letters:{'a' in shape}",
        f"at:{span.count('@')}", f"bracketed:{re.search(_AT, span) is not None}", f"dots:{min(span.count('.'), 5)}", f"plus:{span[:1] == '+'}",
        f"luhn:{len(digits) > 11 and _luhn(digits)}", f"before:{before.lower().strip(_EDGE)[:12]}",
    ]


def _hashed(features: list[str], kind: int) -> np.ndarray:
    return np.array([zlib.crc32(f"{kind}|{f}".encode()) % _WEIGHTS for f in features])


class SpanField:
    """Scores of segmentations of a window into single plain words and typed entities."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros(_WEIGHTS) if weights is None else weights

    def segments(self, text: str, before: str, words: list[tuple[int, int]]) -> dict[tuple[int, int, int], np.ndarray]:
        """Hashed features of each segment (first word, end word, kind; kind 0 is plain)."""
        found = {}
        for i in range(len(words)):
            for j in range(i + 1, min(i + ENTITY_WORDS, len(words)) + 1):
                features = span_features(text[words[i][0] : words[j - 1][1]], j - i, before if i == 0 else "")
                for kind in range(0 if j == i + 1 else 1, len(KINDS) + 1):
                    found[i, j, kind] = _hashed(features, kind)
        return found

    def best(self, size: int, segments: dict) -> list[tuple[int, int, int, float]]:
        """The best segmentation's entities, each with its lead over plain words."""
        scores = {s: float(self.weights[f].sum()) for s, f in segments.items()}
        top = [(0.0, None)] + [(-np.inf, None)] * size
        for i, j, kind in sorted(scores, key=lambda s: s[1]):
            top[j] = max(top[j], (top[i][0] + scores[i, j, kind], (i, j, kind)), key=lambda t: t[0])
        found, at = [], size
        while at:
            i, j, kind = top[at][1]
            if kind:
                found.append((i, j, kind, scores[i, j, kind] - sum(scores[k, k + 1, 0] for k in range(i, j))))
            at = i
        return found[::-1]

    def learn(self, size: int, segments: dict, truth: set[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the log-likelihood of the true segmentation."""
        scores = {s: float(self.weights[f].sum()) for s, f in segments.items()}
        ahead, back = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        ahead[0] = back[size] = 0.0
        for i, j, kind in sorted(scores, key=lambda s: s[1]):
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + scores[i, j, kind])
        for i, j, kind in sorted(scores, key=lambda s: -s[0]):
            back[i] = np.logaddexp(back[i], back[j] + scores[i, j, kind])
        for s, features in segments.items():
            expected = np.exp(ahead[s[0]] + scores[s] + back[s[1]] - ahead[size])
            np.add.at(self.weights, features, rate * ((s in truth) - expected))


def _truth(words: list[tuple[int, int]], entities: list[tuple[str, int, int]]) -> set[tuple[int, int, int]]:
    """The true segmentation of a window, as far as words and entities share boundaries."""
    starts, ends = {s: i for i, (s, _) in enumerate(words)}, {e: i + 1 for i, (_, e) in enumerate(words)}
    truth, taken = set(), set()
    for kind, start, end in entities:
        i, j = starts.get(start), ends.get(end)
        if i is not None and j is not None and i < j <= i + ENTITY_WORDS and not taken & set(range(i, j)):
            truth.add((i, j, KINDS.index(kind) + 1))
            taken |= set(range(i, j))
    return truth | {(i, i + 1, 0) for i in range(len(words)) if i not in taken}


def _fours(card: str, sign: str) -> str:
    digits = re.sub("[^0-9]", "", card)
    return sign.join(digits[i : i + 4] for i in range(0, len(digits), 4))


# Other ways to write an entity that a pattern has found.
SPELLINGS = {
    "email": [
        lambda v: v.replace("@", "(at)"), lambda v: v.replace("@", "[at]"),
        lambda v: v.replace("@", "[at]").replace(".", "[dot]"), lambda v: v.replace("@", "(at)").replace(".", "(dot)"),
    ],
    "ip": [lambda v: v.replace(".", "[.]"), lambda v: "[.]".join(v.rsplit(".", 1)), lambda v: v.replace(".", "(.)")],
    "card": [lambda v: _fours(v, "."), lambda v: _fours(v, "/"), lambda v: _fours(v, "_"), lambda v: _fours(v, "  ")],
    "phone": [
        lambda v: v[1:], lambda v: "00" + v[1:], lambda v: re.sub("[^0-9]+", ".", v[1:]),
        lambda v: re.sub("[^0-9]+", "/", v[1:]), lambda v: re.sub("[^0-9]+", "-", v[1:]),
    ],
}


def respelled(text: str, entities: list[tuple[str, int, int]], way: int) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with its entities in another spelling, and where they are now."""
    pieces, found, at, size = [], [], 0, 0
    for kind, start, end in sorted(entities, key=lambda entity: entity[1]):
        if start >= at:
            ways = SPELLINGS[kind]
            value = ways[way % len(ways)](text[start:end])
            pieces += [text[at:start], value]
            size += start - at + len(value)
            found.append((kind, size - len(value), size))
            at = end
    return "".join(pieces) + text[at:], found


def train_field(samples: list[str], rounds: int = 4) -> SpanField:
    """Fit a field on texts of one window each, labelled by the patterns.

    Texts with entities are learnt twice: as they are, and with the entities respelled. Texts
    may hold entities that no pattern knows; a first field finds windows with likely ones, and
    the final field is fitted without them, so that it doesn't learn to overlook them.
    """
    cases = []
    for number, sample in enumerate(samples):
        known = pattern_entities(sample)
        for text, entities in [(sample, known)] + [respelled(sample, known, number)] * bool(known):
            for before, words in windows(text):
                cases.append((len(words), SpanField().segments(text, before, words), _truth(words, entities)))

    def fit(some: list) -> SpanField:
        field = SpanField()
        for number in range(rounds):
            for case in some:
                field.learn(*case, rate=0.2 / (1 + number))
        return field

    Random(0).shuffle(cases)  # or the last ones would weigh most
    first = fit(cases)
    sure = [case for case in cases if {found[:3] for found in first.best(*case[:2])} <= case[2]]
    return fit(sure)


def find_personal_data(docs: DataFrame, training_windows: int = TRAINING_WINDOWS) -> DataFrame:
    """``doc_id`` and ``entities`` of every row of ``docs``.

    ``entities`` is an array of (kind, start, end, added) in the order of kind and start, with
    code-point offsets: the patterns' spans, and those that the random field adds, which never
    overlap them. Null and empty texts have none. Patterns search texts of any length whole.
    The random field learns from at most ``training_windows`` different samples, so that no
    repeated text fills them.
    """
    ship_code(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [f"{before} {text[words[0][0] : words[-1][1]]}" for text in batch["text"] for before, words in windows(text)]
            yield pd.DataFrame({"sample": pd.Series(found, dtype=object)})

    telling = docs.select("text").where(F.col("text").rlike(_TELLING.pattern))
    texts, steps = telling.agg(F.approx_count_distinct("text")).first()[0], 1_000_000
    picked = telling.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < steps * training_windows // max(texts, 1))
    sampled = (
        picked.distinct().mapInPandas(cut, "sample string").distinct()
        .orderBy(F.xxhash64("sample"), "sample").limit(training_windows)
    )
    weights = docs.sparkSession.sparkContext.broadcast(train_field([row[0] for row in sampled.collect()]).weights)

    def entities(text: str | None, field: SpanField) -> list[tuple[str, int, int, bool]]:
        text = text or ""
        known = pattern_entities(text)
        found = [(*entity, False) for entity in known]
        for before, words in windows(text):
            if all(any(s <= a and b <= e for _, s, e in known) for a, b in words):
                continue
            for i, j, kind, lead in field.best(len(words), field.segments(text, before, words)):
                start, end = words[i][0], words[j - 1][1]
                if lead >= MARGIN and not any(start < e and s < end for _, s, e in known):
                    found.append((KINDS[kind - 1], start, end, True))
        return sorted(found, key=lambda entity: (KINDS.index(entity[0]), entity[1]))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        field = SpanField(weights.value)
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "added"), e)) for e in entities(text, field)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "entities": rows})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        find, f"doc_id {kind}, entities array<struct<kind:string,start:int,end:int,added:boolean>>"
    )
