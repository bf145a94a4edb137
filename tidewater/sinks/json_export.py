"""Exporting results as NDJSON, validating them and publishing them.

Exports are written by Spark tasks in parallel, one JSON object per line.
Every column appears in every object (NULL as ``null``), decimals are written
as exact JSON numbers, dates as ``yyyy-MM-dd`` and zone-less timestamps with
microseconds, so reading an export back with the result's schema gives the
result again. Publishing goes through a staging folder: the staged export is
read back and checked first, then written as a new version beside the earlier
ones. The newest complete version is the published one, so neither a failed
check nor a write that stops half-way takes the earlier export away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sinks.files import complete_versions

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def export_ndjson(df: DataFrame, path: str) -> None:
    """Write ``df`` as NDJSON files at ``path``, replacing whatever it held."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An NDJSON export read back with ``schema``; malformed lines fail the read."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)


def json_payloads(df: DataFrame, key: str) -> DataFrame:
    """One JSON payload string per row, beside the row's ``key``.

    ``to_json`` runs in the JVM per row; decimals stay exact numbers and NULL
    fields are written as ``null``.
    """
    return df.select(
        F.col(key),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("payload"),
    )


def batch_counts(source: DataFrame, exported: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Per batch in either frame: expected and exported row counts and ``valid``."""
    s = source.groupBy(batch).agg(F.count(F.lit(1)).alias("expected_rows"))
    e = exported.groupBy(F.col(batch).alias("_b")).agg(F.count(F.lit(1)).alias("exported_rows"))
    j = s.join(e, F.col(batch).eqNullSafe(F.col("_b")), "full")
    expected = F.coalesce("expected_rows", F.lit(0)).cast("bigint")
    exported_n = F.coalesce("exported_rows", F.lit(0)).cast("bigint")
    return j.select(
        F.coalesce(F.col(batch), F.col("_b")).alias(batch),
        expected.alias("expected_rows"),
        exported_n.alias("exported_rows"),
        (expected == exported_n).alias("valid"),
    )


class ExportRejected(RuntimeError):
    """A staged export failed validation and was not published."""


@dataclass
class Published:
    path: str
    rows: int


def publish(spark: SparkSession, staged_path: str, published_path: str, schema: T.StructType) -> str:
    """Make the staged export the newest version below ``published_path``; returns its path."""
    version = max(complete_versions(spark, published_path), default=0) + 1
    export_ndjson(read_ndjson(spark, staged_path, schema), f"{published_path}/v={version}")
    return f"{published_path}/v={version}"


def read_published(spark: SparkSession, published_path: str, schema: T.StructType) -> DataFrame:
    """The newest complete export; no rows before the first one."""
    versions = complete_versions(spark, published_path)
    if not versions:
        return spark.createDataFrame([], schema)
    return read_ndjson(spark, f"{published_path}/v={versions[-1]}", schema)


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """(row count, sum of row hashes): equal for equal multisets of rows.

    One scan with partial sums per task and no shuffle; the hash sum is kept
    in a wide decimal so it never overflows.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(
            F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")), F.lit(0)
        ).alias("h"),
    ).collect()[0]
    return int(row["n"]), int(row["h"])


def export_validated(
    spark: SparkSession, result: DataFrame, staging_path: str, published_path: str
) -> Published:
    """Stage ``result`` as NDJSON, check it against ``result``, then publish it.

    The check compares the staged rows with the result by row count and an
    order-insensitive fingerprint of all values, so a lost, repeated or
    altered line blocks publishing. ``result`` is computed once into the
    staging folder and the check reads the staged copy, so the result's plan
    runs twice at most. Raises ``ExportRejected`` and leaves the earlier
    export when the check fails.
    """
    export_ndjson(result, staging_path)
    staged = read_ndjson(spark, staging_path, result.schema)
    expected = fingerprint(result)
    got = fingerprint(staged)
    if got[0] != expected[0]:
        raise ExportRejected(f"staged export has {got[0]} rows, result has {expected[0]}")
    if got[1] != expected[1]:
        raise ExportRejected("staged export differs from the result")
    return Published(publish(spark, staging_path, published_path, result.schema), expected[0])


def validate_by_batch(
    spark: SparkSession,
    source: DataFrame,
    staged_path: str,
    published_path: str | None = None,
    batch: str = "batch_id",
) -> DataFrame:
    """Per-batch counts of a staged export against its source; publish only if all valid.

    Returns the per-batch validation rows. When ``published_path`` is given
    and every batch is valid, the staged export is published there; otherwise
    nothing is published.
    """
    exported = read_ndjson(spark, staged_path, source.schema)
    checks = batch_counts(source, exported, batch)
    if published_path is not None:
        if checks.where(~F.col("valid")).limit(1).count() == 0:
            publish(spark, staged_path, published_path, source.schema)
    return checks
