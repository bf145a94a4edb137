"""Loading headered CSV extracts with declared column types.

Columns bind by position to the declared schema; ``FAILFAST`` makes a
malformed row fail the read. Spark parses lazily and skips columns a plan
does not use, so callers write every column somewhere (as ``layouts.full_refresh``
does) before trusting that a file is clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV at ``path`` read with ``schema``; malformed rows fail the job."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
