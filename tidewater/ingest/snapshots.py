"""Bringing a stored table in line with a full snapshot of its source.

Incremental extracts show new and changed rows but never deleted ones. A full
snapshot does: a key that only the stored table has was deleted. Both sides are
compared once, on the key; then only the partitions that hold a difference are
written anew, and the catalog switches to them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ingest.merge import partition_filter, replace_partitions


def snapshot_differences(stored: DataFrame, snapshot: DataFrame, key: Sequence[str], compared: Sequence[str], part: str) -> DataFrame:
    """``key``, ``change`` and the old and new value of ``part`` for every key that differs.

    ``change`` is ``inserted``, ``deleted`` or ``changed``. NULL equals NULL, in keys too.
    Both sides hold a key once.
    """

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *[F.col(k).alias(f"{name}_{k}") for k in key], F.struct(part, *compared).alias(name)
        )

    same_key = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in key]
    both = side(stored, "old").join(side(snapshot, "new"), same_key, "full")
    equal = F.lit(True)
    for c in compared:
        equal = equal & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(~equal, "changed")
    own_key = [F.when(F.col("old").isNull(), F.col(f"new_{k}")).otherwise(F.col(f"old_{k}")).alias(k) for k in key]
    return both.select(
        *own_key, change.alias("change"), F.col(f"old.{part}").alias("old_part"), F.col(f"new.{part}").alias("new_part")
    ).where("change IS NOT NULL")


def sync_with_snapshot(
    spark: SparkSession,
    table: str,
    snapshot: DataFrame,
    key: Sequence[str],
    versions_path: str,
    partition_column: str,
    partition_expr: str,
) -> DataFrame:
    """Make ``table`` equal to ``snapshot`` and return the differences: ``key`` and ``change``.

    ``partition_column`` is the table's partition column, derived by the SQL
    ``partition_expr``. The differences are stored before the table changes, and a
    second run on the same snapshot finds none. A run that stops has lost nothing and
    is finished by running it again.
    """
    version = f"{versions_path}/{uuid.uuid4().hex}"
    stored = spark.table(table)
    new = snapshot.withColumn(partition_column, F.expr(partition_expr))
    compared = [c for c in snapshot.columns if c not in key]
    found = snapshot_differences(stored, new, key, compared, partition_column)
    found.write.parquet(f"{version}/differences")
    found = spark.read.schema(found.schema).parquet(f"{version}/differences")

    old_parts = found.where("change != 'inserted'").select("old_part")
    new_parts = found.where("change != 'deleted'").select("new_part")
    affected = [r[0] for r in old_parts.union(new_parts).distinct().collect()]
    if affected:
        rows = new.where(partition_filter(partition_column, affected))
        replace_partitions(spark, table, rows, affected, partition_column, f"{version}/rows")
    return found.select(*key, "change")
