"""Jobs of ``(spark, root)`` that run the operators on whole tables and return results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    language_model,
    middle,
    mixing,
    near_copies,
    packing,
    passages,
    personal_data,
    quality,
    secret_scan,
    vectors,
)
from fleetlens.llm.common import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer definition in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def good_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    return read_table(spark, root, "labels").select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of being good, and whether to keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    judged = quality.judge_documents(docs, good_labels(spark, root))
    return judged.select("doc_id", "source", "lang", "evidence", "site_share", "quality", "keep")


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_path(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id it is linked with."""
    groups = near_copies.near_copy_groups(read_table(spark, root, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component.doc_id").alias("component_id"),
    )


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by pattern, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    patterns = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.PATTERNS],
        F.sha2(joined_spans(patterns), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat a passage, with the spans removed and the text left."""
    return passages.remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's number of near duplicates and the smallest id it is linked with."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every hundredth one."""
    embeddings = read_table(spark, root, "embeddings")
    return vectors.nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % vectors.QUERY_EVERY == 0))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by pattern, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    known = F.filter("entities", lambda e: ~e["added"])
    of = lambda kind: F.size(F.filter(known, lambda e: e["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(joined_spans(known), 256).alias("base_sha256"), joined_spans(F.col("entities")).alias("spans"),
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is, learnt from six sevenths of the documents."""
    return language_model.score_documents(read_table(spark, root, "documents"))


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """How each document was cut for filling in its middle, and the text read back."""
    cut = middle.fill_in_middle(read_table(spark, root, "documents"))
    parts = middle.read_parts(F.col("text"), F.col("form"))
    chars = lambda part: F.when(F.col("form") != "plain", F.length(F.col("parts")[part])).cast("long")
    return cut.withColumn("parts", parts).select(
        "doc_id", F.col("units").alias("n"), "form", chars("prefix").alias("prefix_chars"),
        chars("middle").alias("middle_chars"), F.sha2("text", 256).alias("output_sha256"),
        F.sha2(F.concat("parts.prefix", "parts.middle", "parts.suffix"), 256).alias("restored_sha256"),
    )
