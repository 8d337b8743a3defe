"""Judge documents by their text and by the sites that they come from.

A classifier trained on labelled documents gives each text its evidence. Grouped sums of
that evidence give every site and every section of a site a share of good documents;
sparse ones are shrunk towards the level above, the site and then the whole table. A
document's verdict joins its own evidence with the share expected of its section.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import hash_sample, scratch_table, shielded, ship_code, small_side

FEATURES = 1 << 16
MAX_LABELLED = 20_000  # labelled documents that the text classifier is fitted on, at most
LEVELS = ("source", "lang")  # site and section; documents carry no address
KEEP_FROM = 0.5

_LETTERS = re.compile(rb"[a-z]+")


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed features: the words, bare of signs, and ten-step shape measures."""
    words = (text or "").encode().lower().split()
    n = max(len(words), 1)
    distinct = set(words)
    joined = b"".join(words)
    letters = b"".join(_LETTERS.findall(joined)) if len(joined) else b""
    other = sum(joined.count(c) for c in b"0123456789|$#%&*@<>{}[]=_~^\\/")
    shape = {
        "distinct": len(distinct) / n,
        "same": sum(map(bytes.__eq__, words, words[1:])) / n,
        "signs": other / max(len(joined), 1),
        "plain": len(letters) / max(len(joined), 1),
        "length": min(len(joined) / n / 20, 1.0),
        "size": min(np.log10(n) / 5, 1.0),
    }
    named = [f"{name}:{int(value * 10)}".encode() for name, value in shape.items()]
    named.append(b"sign-words:%d" % min(int(20 * other / n), 20))
    named.extend(b"w:" + word.strip(b".,;:!?") for word in distinct)
    return np.unique(np.fromiter(map(zlib.crc32, named), np.uint32, len(named)) % FEATURES).astype(np.int32)


def fit_classifier(features: list[np.ndarray], good: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Logistic regression weights (the last is the intercept) by adaptive gradient steps.

    A word feature counts 1/sqrt(number of features) of its text, so long texts are not
    more certain than short ones. Without both labels all weights are 0.
    """
    weights = np.zeros(FEATURES + 1)
    if len(np.unique(good)) < 2:
        return weights
    sizes = np.array([len(f) for f in features])
    flat, rows = np.concatenate(features), np.repeat(np.arange(len(features)), sizes)
    scale = np.repeat(1 / np.sqrt(sizes), sizes)
    squares = np.full(FEATURES + 1, 1e-8)
    for _ in range(rounds):
        z = weights[-1] + np.bincount(rows, weights[flat] * scale, len(features))
        error = (good - 1 / (1 + np.exp(-z))) / len(features)
        step = np.append(np.bincount(flat, error[rows] * scale, FEATURES), error.sum()) - 1e-6 * weights
        squares += step**2
        weights += 0.5 * step / np.sqrt(squares)
    return weights


def train_classifier(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Fit on ``docs`` joined with ``labels`` (``doc_id``, boolean ``good``).

    At most ``max_labelled`` labels are used, chosen by a hash of the id; rows with a null
    id or label are skipped.
    """
    ship_code(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", "good")
    sample = hash_sample(known, max_labelled, "doc_id")

    def featurize(batches):
        for batch in batches:
            found = [text_features(text) for text in batch["text"]]
            yield pd.DataFrame({"good": batch["good"], "features": [f.tobytes() for f in found]})

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "good")
        .mapInPandas(featurize, "good boolean, features binary").toPandas()
    )
    return fit_classifier([np.frombuffer(f, np.int32) for f in rows["features"]], rows["good"].to_numpy(float))


def _evidence(docs: DataFrame, weights: np.ndarray) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def computed(texts: pd.Series) -> pd.Series:
        w = shared.value
        found = map(text_features, texts)
        return pd.Series([w[-1] + w[f].sum() / np.sqrt(len(f)) for f in found], dtype=float)

    return computed("text")


def _logit(p: Column) -> Column:
    return F.ln(p / (1 - p))


def _strength(groups: DataFrame, above: Column) -> float:
    """Prior documents that a group's share weighs against, by the method of moments.

    ``above`` is the share of the level above each group. Groups that hold all of that
    level can't differ from it, so the caller leaves them out.
    """
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - above, 2)).alias("spread"), F.sum("n").alias("n"),
        F.sum(above * (1 - above)).alias("chance"), F.sum(F.col("n") * above * (1 - above)).alias("within"),
    ).first()
    if not row["n"]:
        return 1e4
    within, between = row["within"] / row["n"], (row["spread"] - row["chance"]) / row["n"]
    return float(np.clip(within / max(between, 1e-9) - 1, 1, 1e4))


def judge_documents(docs: DataFrame, labels: DataFrame, levels: tuple[str, str] = LEVELS,
                    max_labelled: int = MAX_LABELLED, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with ``evidence``, ``site_share``, ``quality`` and ``keep``.

    ``evidence`` is the text classifier's log-odds, ``site_share`` the share of good
    documents expected of the document's section without the document itself, ``quality``
    the probability after both. Null sites and sections form groups of their own. Input
    columns that have one of the new names are replaced. A null text counts as empty and is
    judged by its shape and site; repeated rows are judged alike, and an empty table gives an
    empty result.
    """
    docs = docs.drop("evidence", "site_share", "quality", "keep")
    evidence = _evidence(docs, train_classifier(docs, labels, max_labelled))
    site, section = levels
    good = 1 / (1 + F.exp(-F.col("_evidence")))
    sections = scratch_table(
        docs.select(F.col(site).alias("site"), F.col(section).alias("section"), evidence.alias("_evidence"))
        .groupBy("site", "section").agg(F.sum(good).alias("good"), F.count(F.lit(1)).alias("n"))
    )
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = sections.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    mean = float(np.clip((total["good"] or 0) / total["n"], 1e-6, 1 - 1e-6)) if total["n"] else 0.5
    names = {"site": "_site", "good": "_site_good", "n": "_site_n"}
    both = scratch_table(
        sections.join(sites.withColumnsRenamed(names), F.col("site").eqNullSafe(F.col("_site")))
        .select(F.col("site").alias("_site"), F.col("section").alias("_section"), F.col("good").alias("_good"),
                F.col("n").alias("_n"), "_site_good", "_site_n")
    )
    parts = both.where("_n < _site_n").select(F.col("_good").alias("good"), F.col("_n").alias("n"), "_site_good", "_site_n")
    site_strength = _strength(sites, F.lit(mean))
    section_strength = _strength(parts, F.col("_site_good") / F.col("_site_n"))
    site_share = (F.col("_site_good") - good + site_strength * mean) / (F.col("_site_n") - 1 + site_strength)
    share = (F.col("_good") - good + section_strength * site_share) / (F.col("_n") - 1 + section_strength)
    share = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = F.col("evidence") + _logit(F.col("site_share")) - float(np.log(mean / (1 - mean)))
    return (
        docs.withColumn("_evidence", evidence)
        .join(small_side(both), F.col(site).eqNullSafe(F.col("_site")) & F.col(section).eqNullSafe(F.col("_section")))
        .select(*docs.columns, F.col("_evidence").alias("evidence"), share.alias("site_share"))
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("keep", F.col("quality") >= keep_from)
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their own columns unchanged."""
    return shielded(docs, lambda plain: judge_documents(plain, labels).where("keep"))
