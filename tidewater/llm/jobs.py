"""Corpus jobs with their production parameters, over a folder of extracts.

Each job takes a session and the folder that holds ``documents.parquet`` and
its companions, works on whole tables and returns a lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe_codec,
    decontamination,
    fill_in_middle,
    host_quality,
    jaccard_join,
    license_scan,
    repeated_text,
    secret_scan,
    spelling_variants,
    token_shards,
    toxic_passages,
    warc_archive,
)
from tidewater.sources.extracts import read_extract


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark passage, and which."""
    return decontamination.find_leaks(
        read_extract(spark, folder, "documents"), read_extract(spark, folder, "benchmark")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, and digests of the token ids and of the bytes they decode to."""
    codec = bpe_codec.BpeCodec(spark, bpe_codec.rank_file())
    docs = read_extract(spark, folder, "documents")
    ids = docs.select("doc_id", codec.encode_text("text").alias("ids"))
    return ids.select("doc_id", "ids", codec.decode_ids("ids").alias("decoded")).select(
        "doc_id",
        bpe_codec.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licence, if its whole text is one, and the notices it carries."""
    return license_scan.scan(
        read_extract(spark, folder, "documents"), license_scan.known_digests(spark)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    judged = host_quality.judge_documents(read_extract(spark, folder, "documents"))
    return judged.select("doc_id", *host_quality.METRICS, "base_failed", "kept", "host_verdict")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with one gzip member per record, and list what the archives hold."""
    archives = warc_archive.archive_pages(read_extract(spark, folder, "pages"))
    return warc_archive.read_members(archives).drop("payload")


def tokenized_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents into binary shards, and list the documents as read back."""
    shards = token_shards.write_shards(
        read_extract(spark, folder, "documents"), token_shards.tokenizer_file()
    )
    return token_shards.read_shards(shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the base kinds and all spans found."""
    docs = read_extract(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans("text").alias("found"))
    base = ("assign", "access", "hex")
    counts = [secret_scan.count_kind("found", kind).alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.span_list(F.col("found"), base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("found")).alias("spans"),
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in four, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on labels that are not held out."""
    docs = read_extract(spark, folder, "documents")
    model = toxic_passages.train(docs, read_extract(spark, folder, "labels").where(~held_out()))
    judged = docs.select("doc_id", toxic_passages.toxicity(model, docs).alias("judged"))
    return judged.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("judged.score").alias("score"),
        (F.col("judged.score") >= 0.3).cast("int").alias("predicted"),
        F.size("judged.passages").alias("n_passages"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return jaccard_join.near_duplicates(read_extract(spark, folder, "documents"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its 400-byte strings that occur elsewhere, too."""
    docs = read_extract(spark, folder, "documents")
    cut = repeated_text.remove_repeats(docs).select(
        "doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256")
    )
    text = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """All frequent words of the documents with their near words and usual spelling."""
    docs = read_extract(spark, folder, "documents")
    return spelling_variants.group_variants(spelling_variants.count_words(docs))


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their middle last: form, sizes, and digests of the result and the restored text."""
    docs = read_extract(spark, folder, "documents")
    out = docs.select("doc_id", fill_in_middle.rearranged("doc_id", "text").alias("out"))
    return out.select(
        "doc_id",
        "out.n",
        "out.form",
        "out.prefix_chars",
        "out.middle_chars",
        F.sha2("out.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("out.output", "out.form"), 256).alias("restored_sha256"),
    )
