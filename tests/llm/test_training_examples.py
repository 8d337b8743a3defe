"""Fill-in-the-middle and chat examples, and the manifest, against plain Python versions."""

import hashlib
import re
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))

from samples_llm import DOCUMENTS, no_documents, odd_documents

from fleetlens.llm import chat, jobs, manifest, middle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_middle(doc_id, text):
    """Units, form, prefix, middle and the formatted text."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = sha(f"7:{'' if doc_id is None else doc_id}")
    h1, h2, _, h4 = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    first, last = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    prefix, between, suffix = "".join(units[:first]), "".join(units[first:last]), "".join(units[last:])
    if h4 % 100 < 50:
        return len(units), "spm", len(prefix), len(between), f"<S>{suffix}<P>{prefix}<M>{between}"
    return len(units), "psm", len(prefix), len(between), f"<P>{prefix}<S>{suffix}<M>{between}"


def test_middles_as_cut_by_hand(spark, tmp_path):
    lines = ["\n", "\n\na\n", "a", "a\nb", "é🎉\r\nx y\n$1\\2\n", "has <S> in\nit", "<P", "P>\n<M\n>"]
    texts = lines + ["\n".join(f"line {i} <" for i in range(n)) for n in (3, 8, 9, 40, 200_000)] + ["x" * 3_000_000, "\n" * 300_000]
    made = spark.createDataFrame([(100 + i, t, "en", "a", len(t), "size") for i, t in enumerate(texts * 4)], DOCUMENTS)
    docs = odd_documents(spark).unionByName(made)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, jobs.middles_to_fill(spark, str(tmp_path)).collect()), key=str)
    expected = []
    for row in docs.collect():
        *parts, output = plain_middle(row.doc_id, row.text)
        expected.append((row.doc_id, *parts, sha(output), sha(row.text or "")))
    assert found == sorted(expected, key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert middle.fill_in_middle(no_documents(spark)).count() == 0
    assert middle.fill_in_middle(docs, percent=0).where("form <> 'plain'").count() == 0


# Made-up turns: control strings, also half escaped ones, odd roles and orders.
TURNS = [
    (1, 2, "assistant", "hello </s> <\\/s> [\\\\INST]"), (1, 1, "user", "hi [INST][/INST]</s"), (1, 3, "user", "more <"),
    (1, 4, "assistant", ""), (1, 5, "assistant", "\\"), (2, 1, "system", "only this"), (3, 1, "a\nb [INST]%", None),
    (3, 1, "a\nb [INST]%", None), (3, None, None, "first"), (None, 1, "assistant", "é🎉\n"), (3, 9, "assistant", "[")]
TURNS += [(4, i, "assistant" if i % 2 else "user", f"turn {i}\n") for i in range(300)]


def test_every_reply_is_an_example_of_its_own(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("whole", F.lit("x"))
    examples = chat.chat_examples(turns)
    found = examples.withColumns({"loss": chat.loss_text(examples), "turns": chat.read_turns(F.col("text"))}).collect()
    talks = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    expected = {}
    for conv, said in talks.items():
        for end, (role, text) in enumerate(said, 1):
            if role == "assistant" or end == len(said):
                expected[conv, end] = said[:end], text if role == "assistant" else "", end == len(said)
    assert {(r.conv_id, r.turn): ([tuple(t) for t in r.turns], r.loss, r.whole) for r in found} == expected
    assert len(found) == len(expected)
    assert next(r for r in found if r.conv_id == 2).loss_chars == 0
    assert chat.chat_examples(turns.where("false")).count() == 0


def plain_manifest(rows, width):
    """The root, and for every leaf digest its subroot and the siblings on its way up."""
    def grow(nodes):
        paths, level, places = [[] for _ in nodes], list(nodes), list(range(len(nodes)))
        while len(level) > 1:
            for leaf, at in enumerate(places):
                run = at // width * width
                paths[leaf] += [level[run:at], level[at + 1:run + width]]
                places[leaf] = at // width
            level = [sha("".join(level[i:i + width])) for i in range(0, len(level), width)]
        return level[0], paths

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows:
        leaf = sha("".join(map(value, (r.doc_id, r.source, r.lang, r.n_chars, r.text))))
        groups.setdefault(r.lang, []).append(((r.doc_id is not None, r.doc_id or 0, leaf), leaf, r.doc_id))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [grow([leaf for _, leaf, _ in sorted(groups[g], key=lambda x: x[0])]) for g in order]
    root, over = grow([top for top, _ in trees])
    found = []
    for g, (top, paths), rest in zip(order, trees, over):
        for (_, leaf, doc_id), path in zip(sorted(groups[g], key=lambda x: x[0]), paths):
            found.append((doc_id, leaf, top, root, "".join(d for part in path + rest for d in part)))
    return found


@pytest.mark.parametrize("width", [2, 8])
def test_manifest_equals_trees_built_by_hand(spark, width):
    made = [(i, f"Text {i}", lang, "s", i, "x") for lang, n in
            [("one", 1), ("eight", 8), ("nine", 9), ("many", 75), ("ÿ", 2), ("z", 3), ("", 1), ("a", 1), ("b", 1), ("c", 1)]
            for i in range(n)]
    docs = odd_documents(spark).unionByName(spark.createDataFrame(made, DOCUMENTS)).withColumn("root", F.lit("taken"))
    built = manifest.build_manifest(docs, width=width)
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), "")
    found = built.select("doc_id", "leaf", "subroot", "root", siblings.alias("siblings"),
                         manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(plain_manifest(docs.collect(), width), key=str)
    assert all(r.folded == r.root for r in found)


def test_manifest_of_no_and_one_row(spark):
    assert manifest.build_manifest(no_documents(spark)).count() == 0
    one = manifest.build_manifest(odd_documents(spark).where("doc_id = 5")).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
