"""Chat formatting: conversations as training texts, one example for each reply.

An example holds a reply with everything said before it, and only the reply is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY = "assistant"
# What ends a reply, and what opens and ends any other turn.
END_OF_REPLY, OPEN, CLOSE = "</s>", "[INST]", "[/INST]"
# A control string with any number of backslashes after its first character.
_INSIDE = r"(\\*)(/s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, rf"([<\[]){_INSIDE}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\{_INSIDE}", "$1$2$3")


def chat_examples(turns: DataFrame) -> DataFrame:
    """One row per reply: ``conv_id``, its place ``turn`` (from 1), ``text``, ``loss_start``, ``loss_chars``, ``whole``.

    ``text`` is the formatted conversation up to and with the reply. Of it, ``loss_chars``
    characters after the first ``loss_start`` are trained on: the reply's words. The last row of
    a conversation is marked ``whole``. If the conversation ends with another role, one more row
    without a trained part holds it to its end, so nothing said is lost.

    Turns stand in the order of ``turn``, NULL first; turns with the same number are ordered by
    role and text, repeated rows stay repeated. NULL roles and texts are read as empty. Rows
    without ``conv_id`` form one conversation. Other columns are left out; no rows give no rows.

    Each conversation is put together in one row, as its examples need all of it. The examples
    are made from there row by row, without another shuffle. Written out, they grow with the
    square of a conversation's turns, as every reply repeats what came before.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    shown = lambda t: F.when(t["role"] == REPLY, F.concat(escape(t["text"]), F.lit(END_OF_REPLY))).otherwise(
        F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(CLOSE)))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns")).select(
        "conv_id", F.size("turns").alias("n"), F.transform("turns", shown).alias("shown"))
    is_reply = lambda k: F.endswith(F.get("shown", k - 1), F.lit(END_OF_REPLY))
    ends = F.filter(F.sequence(F.lit(1), F.col("n")), lambda k: (k == F.col("n")) | is_reply(k))
    each = talks.select("conv_id", "n", "shown", F.explode(ends).alias("turn")).select(
        "conv_id", "turn", (F.col("turn") == F.col("n")).alias("whole"),
        F.array_join(F.slice("shown", F.lit(1), F.col("turn") - 1), "").alias("context"),
        F.get("shown", F.col("turn") - 1).alias("last"))
    trained = F.when(F.endswith("last", F.lit(END_OF_REPLY)), F.length("last") - len(END_OF_REPLY)).otherwise(0)
    return each.select("conv_id", "turn", F.concat("context", "last").alias("text"),
                       F.length("context").alias("loss_start"), trained.alias("loss_chars"), "whole")


def loss_text(example: DataFrame) -> Column:
    """The words that an example trains on, as they were said."""
    return unescape(F.substring(example["text"], example["loss_start"] + 1, example["loss_chars"]))


def read_turns(text: Column) -> Column:
    """Role and text of every turn in a formatted text."""
    def turn(piece: Column) -> Column:
        inner = F.substring(piece, F.lit(len(OPEN) + 1), F.length(piece) - len(OPEN) - len(CLOSE))
        reply = F.substring(piece, F.lit(1), F.length(piece) - len(END_OF_REPLY))
        line = F.instr(inner, "\n")
        read = lambda role, said: F.struct(role.alias("role"), unescape(said).alias("text"))
        return F.when(F.endswith(piece, F.lit(END_OF_REPLY)), read(F.lit(REPLY), reply)).otherwise(
            read(F.url_decode(F.substring(inner, F.lit(1), line - 1)), F.substring(inner, line + 1, F.length(inner))))

    pieces = F.split(text, r"(?<=\[/INST\]|</s>)", -1)
    return F.transform(F.filter(pieces, lambda p: p != ""), turn)
