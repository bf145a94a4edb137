"""Recognising licence texts by the digest of their canonical form.

Case, punctuation, copyright lines and spelling variants do not change what a
licence says, so they are normalised away first. What remains is hashed and
joined with the digests of known licences: two texts match when they are the
same licence from first to last word. Besides each document as a whole, each
of its lines is looked up, which finds one-line notices inside documents.

NULL, empty and punctuation-only texts have an empty canonical form and match
nothing; rows that share a ``doc_id`` are one document whose notices are
listed together. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.known_licenses import EQUIVALENT_SPELLINGS, KNOWN_LICENSES
from tidewater.llm.storage import stored

# A line that states who holds the copyright, or that all rights are reserved.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\p{L}\n]*(?:\(c\)|©|[0-9]{4}|by )[^\n]*$"
    r"|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$"
)
_SPELLINGS = r"\b(?:" + "|".join(written for written, _ in EQUIVALENT_SPELLINGS) + r")\b"


def with_lines(texts: DataFrame, text: Column) -> DataFrame:
    """``texts`` with ``lines``: the canonical text, which still has its line ends.

    Words are one space apart.
    """
    no_owner = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    plain = texts.withColumn("lines", F.regexp_replace(no_owner, r"[^\p{L}\p{N}\n]+", " "))
    return plain.withColumn("lines", _one_spelling(F.col("lines")))


def _one_spelling(text: Column) -> Column:
    """Replace spelling variants; texts without any are passed through after one look."""
    replaced = reduce(
        lambda t, pair: F.regexp_replace(t, rf"\b{pair[0]}\b", pair[1]), EQUIVALENT_SPELLINGS, text
    )
    return F.when(text.rlike(_SPELLINGS), replaced).otherwise(text)


def known_digests(spark: SparkSession, known: tuple[tuple[str, str], ...] = KNOWN_LICENSES) -> DataFrame:
    """``digest`` and ``license`` of each known text."""
    texts = spark.createDataFrame(list(known), "license string, text string")
    lines = with_lines(texts, F.col("text"))
    digests = lines.select(F.sha2(_joined(F.col("lines")), 256).alias("digest"), "license")
    return stored(digests.distinct(), "license_digests")


def _joined(lines: Column) -> Column:
    return F.btrim(F.regexp_replace(lines, r"\s+", " "))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``text_digest``, ``license`` and ``notices``.

    ``text_digest`` identifies the canonical text, ``license`` is the known
    licence that the whole text is (else NULL), ``notices`` the distinct
    licences named by single lines, in alphabetical order.
    """
    lines = with_lines(docs.select("doc_id", "text"), F.coalesce("text", F.lit("")))
    # The whole text first, then each line: position 0 is the document itself.
    parts = lines.select(
        "doc_id",
        F.posexplode(F.concat(F.array(_joined(F.col("lines"))), F.split("lines", "\n"))).alias("part", "text"),
    )
    digests = parts.where((F.col("part") == 0) | (F.length("text") > 1)).select(
        "doc_id",
        (F.col("part") == 0).alias("whole"),
        F.sha2(F.btrim("text"), 256).alias("digest"),
    )
    found = digests.join(known, "digest", "left").where(F.col("whole") | F.col("license").isNotNull())
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )
