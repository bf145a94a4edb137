"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage is a function of (session, documents, extracts folder). All but the
last return documents with the columns they came with; what a stage decides
takes effect for all that follow. ``run`` writes each stage's result to the
shared folder and goes on from there, so a failure repeats one stage at most.

Rows whose ``doc_id`` is NULL cannot be named by a decision and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe_codec, decontamination, host_quality, jaccard_join, secret_scan
from tidewater.llm.storage import stored
from tidewater.sources.extracts import read_extract

# Texts are near copies when this share of their runs of so many words is common.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` except those named in ``ids``; the stored list tells the planner its size."""
    return docs.join(stored(ids.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, host_quality.judge_documents(docs).where("NOT kept"), "rejected")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-equal documents keep the one with the smallest id."""
    groups = jaccard_join.near_duplicates(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)
    return _without(docs, groups.where("doc_id != component_id"), "near_copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    leaks = decontamination.find_leaks(docs, read_extract(spark, folder, "benchmark"))
    return _without(docs, leaks, "leaks")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; documents stay."""
    clean = docs.withColumn("text", secret_scan.redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to exactly that text."""
    codec = bpe_codec.BpeCodec(spark, bpe_codec.rank_file())
    ids = docs.select("doc_id", "lang", "source", "text", codec.encode_text("text").alias("token_ids"))
    decoded = ids.withColumn("decoded", codec.decode_ids("token_ids"))
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        bpe_codec.token_count("token_ids").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("exact"),
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder`` and return the encoded corpus."""
    docs = read_extract(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
