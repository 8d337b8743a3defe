"""Rows made up for the tests of the text operators."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed: int, words: int = 120) -> str:
    """Invented words with sentence marks."""
    draw = random.Random(seed)
    syllables = ["ba", "ko", "ri", "ten", "mu", "sol", "vey", "dra", "lin", "po"]
    found = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + draw.choice(["", "", "", "", ".", ","]) for w in found)


def odd_documents(spark):
    """Null and empty values, a repeated row, a long text and a column whose name clashes."""
    row = lambda i, text, source="a": (i, text, "en", source, len(text or ""), "extra")
    rows = [row(i, prose(i), "ab"[i % 2]) for i in range(1, 21)]
    rows += [rows[2], rows[2], row(None, prose(50), None), row(31, None), row(32, ""), row(33, " \t\n", None)]
    rows += [row(34, prose(60, 30_000)), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
