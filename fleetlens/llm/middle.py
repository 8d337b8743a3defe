"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, with the middle moved last.

A model trained on them learns to write what is missing between two given parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line with its line break; the last one may lack it. Possessive, so nothing is tried twice.
LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def fill_in_middle(docs: DataFrame, key: str = "doc_id", unit: str = LINE, percent: int = 100,
                   suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """One row per document: its key, the number of ``units``, the ``form`` and the new ``text``.

    ``percent`` of the texts are cut between two of their units, at places drawn from a hash of
    ``seed`` and the key, so reruns agree. In form ``psm`` prefix, suffix and middle follow each
    other, in ``spm`` the suffix comes first; ``read_parts`` takes them apart again. A text that
    is empty, NULL (read as empty), or holds one of the marks itself stays as it is, in form
    ``plain``. A NULL key is drawn like an empty one; repeated rows give repeated results; no
    rows give no rows. Other columns are left out.

    The number of units is counted first. Then a pattern made for the row, with counted
    possessive groups, captures all three parts in one match; the groups loop without
    backtracking or recursion, so very long texts need no deep stack.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("bigint")
    counted = docs.select(key, text.alias("text"), F.regexp_count(text, F.lit(unit)).cast("bigint").alias("units"),
                          *[number(i).alias(f"h{i + 1}") for i in range(4)])
    cuts = [F.col(h) % (F.col("units") + 1) for h in ("h1", "h2")]
    form = (
        F.when((F.col("text") == "") | F.col("text").rlike(_MARK) | (F.col("h3") % 100 >= percent), "plain")
        .when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    cut = counted.select("*", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("last"), form.alias("form"))
    pattern = F.format_string(rf"\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)((?s:.*+))\z", "first", F.col("last") - F.col("first"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    moved = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return cut.select(key, "units", "form", moved.alias("text"))


def read_parts(text: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a formatted text; a plain text is all prefix."""
    parts = F.split(text, _MARK, -1)
    struct = lambda prefix, middle, suffix: F.struct(
        prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"))
    return (
        F.when(form == "plain", struct(text, F.lit(""), F.lit("")))
        .when(form == "psm", struct(parts[1], parts[3], parts[2])).otherwise(struct(parts[2], parts[3], parts[1]))
    )
