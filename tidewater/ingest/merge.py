"""Applying change feeds to tables by key, latest version winning.

The merge itself is a pure DataFrame function. Writing it back rewrites only
the storage partitions that hold a changed key before or after the change.
Their merged rows go to a new folder; once that is complete, the catalog points
the partitions to it. A partition whose every row moved elsewhere is dropped, so
no stale copy is left behind. Old files stay where they are: a merge that stops
at any point has lost nothing, and running it again finishes it. Only the list
of affected partition values reaches the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.versions import pick_winner

ORDER_COLUMNS = [
    "order_id",
    "tenant_id",
    "customer_id",
    "order_ts",
    "order_date",
    "status",
    "total_amount",
]
ORDER_KEY = ["tenant_id", "order_id"]

PRODUCT_COLUMNS = ["product_id", "tenant_id", "product_name", "category", "price", "updated_at"]
PRODUCT_KEY = ["tenant_id", "product_id"]


def order_precedence() -> list[Column]:
    """Greatest update time, which original rows lack; on a tie a change beats the
    original row, then extract time, status and, so that every run picks the same
    row, the other columns decide (NULL lowest)."""
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("_is_change").desc(),
        F.col("extracted_at").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        F.col("customer_id").desc_nulls_last(),
        F.col("order_ts").desc_nulls_last(),
        F.col("order_date").desc_nulls_last(),
    ]


def product_precedence() -> list[Column]:
    """Greatest update time; on a tie a change beats the original row, then extract
    time, price and name decide (NULL lowest)."""
    return [
        F.col("updated_at").desc_nulls_last(),
        F.col("_is_change").desc(),
        F.col("extracted_at").desc_nulls_last(),
        F.col("price").desc_nulls_last(),
        F.col("product_name").desc_nulls_last(),
    ]


def valid_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Changes whose key is complete; a NULL key part is rejected."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return changes.where(cond)


def rejected_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for k in key:
        cond = cond | F.col(k).isNull()
    return changes.where(cond)


def merge_latest(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    precedence: Sequence[Column],
) -> DataFrame:
    """One row per key in ``target`` or ``changes``: the winning version.

    Changes carry ``updated_at`` and ``extracted_at``, and so does the result.
    A target that keeps both (``extracted_at`` is NULL in original rows) can be
    merged again: replaying any batch, or applying batches in any order or
    grouping, gives the same result, because the winner depends only on the set
    of versions.
    """

    def version_time(name: str) -> Column:
        kept = F.col(name) if name in target.columns else F.lit(None)
        return kept.cast("timestamp_ntz")

    out = [*[c for c in columns if c != "updated_at"], "updated_at", "extracted_at"]
    t = target.select(
        *[F.col(c) for c in columns if c != "updated_at"],
        version_time("updated_at").alias("updated_at"),
        version_time("extracted_at").alias("extracted_at"),
        version_time("extracted_at").isNotNull().cast("int").alias("_is_change"),
    )
    c = valid_changes(changes, key).select(
        *[F.col(c) for c in columns if c != "updated_at"],
        "updated_at",
        "extracted_at",
        F.lit(1).alias("_is_change"),
    )
    return pick_winner(t.unionByName(c), key, precedence).select(*out)


def original_rows(rows: DataFrame) -> DataFrame:
    """``rows`` as a table that merges can start from: both version times exist."""
    for name in ("updated_at", "extracted_at"):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast("timestamp_ntz"))
    return rows


@dataclass
class MergeResult:
    """What one merge did: changes applied and rejected, partitions rewritten."""

    applied: int
    rejected: int
    partitions_rewritten: int
    partitions_dropped: int


def partition_filter(column: str, values: list) -> Column:
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def _partition_literal(value: object) -> str:
    return "NULL" if value is None else f"'{value}'"


def merge_into_table(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    precedence: Sequence[Column],
    versions_path: str,
    partition_column: str | None = None,
    partition_expr: str | None = None,
) -> MergeResult:
    """Merge ``changes`` into the stored ``table``, rewriting affected partitions.

    The rewritten data goes to a new folder below ``versions_path``.
    ``partition_column`` is the table's (single) partition column, derived from
    the row by the SQL ``partition_expr``. Without one, the whole table is rewritten.
    Tables should have a column ``extracted_at``, NULL in their original rows,
    which decides ties between this merge and later ones.
    """
    current = spark.table(table)
    good = valid_changes(changes, key)
    rejected, applied = rejected_changes(changes, key).count(), good.count()
    version = f"{versions_path}/{uuid.uuid4().hex}"

    if partition_column is None:
        merged = merge_latest(current, good, key, columns, precedence)
        merged.select(*current.columns).write.parquet(version)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
        return MergeResult(applied, rejected, 0, 0)

    changed_keys = good.select(*key).distinct()
    old_parts = current.join(changed_keys, list(key), "left_semi").select(partition_column)
    new_parts = good.select(F.expr(partition_expr).alias(partition_column))
    affected = [r[0] for r in old_parts.union(new_parts).distinct().collect()]
    if not affected:
        return MergeResult(applied, rejected, 0, 0)

    base = current.where(partition_filter(partition_column, affected))
    merged = merge_latest(base, good, key, columns, precedence).withColumn(
        partition_column, F.expr(partition_expr)
    )
    rewritten, dropped = replace_partitions(spark, table, merged, affected, partition_column, version)
    return MergeResult(applied, rejected, rewritten, dropped)


def replace_partitions(
    spark: SparkSession, table: str, rows: DataFrame, affected: Sequence, partition_column: str, version: str
) -> tuple[int, int]:
    """Make ``rows`` the content of the ``affected`` partitions of ``table``.

    They are written to the new folder ``version``; then the catalog points the
    partitions to it and drops those without rows. Returns how many of each there were.
    """
    columns = spark.table(table).schema
    rows.select(*columns.names).hint("rebalance", partition_column).write.partitionBy(
        partition_column
    ).parquet(version)
    folders = {
        r.value: r.folder
        for r in spark.read.schema(columns)
        .parquet(version)
        .select(
            F.col(partition_column).alias("value"),
            F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("folder"),
        )
        .distinct()
        .collect()
    }

    for value in affected:
        part = f"PARTITION ({partition_column} = {_partition_literal(value)})"
        if value in folders:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION '{folders[value]}'")
            spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{folders[value]}'")
    for value in affected:
        if value not in folders:
            part = f"PARTITION ({partition_column} = {_partition_literal(value)})"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {part}")
    spark.catalog.refreshTable(table)
    return len(folders), len(affected) - len(folders)


MERGE_ORDERS_CHECK_SQL = """
WITH t AS (SELECT DISTINCT order_id, tenant_id, customer_id, order_ts, order_date, status, total_amount,
                  NULL::TIMESTAMP AS updated_at, NULL::TIMESTAMP AS extracted_at, 0 AS c
           FROM shop_orders),
     u AS (SELECT order_id, tenant_id, customer_id, order_ts, order_date, status, total_amount,
                  updated_at, extracted_at, 1 AS c
           FROM order_updates WHERE order_id IS NOT NULL AND tenant_id IS NOT NULL)
SELECT order_id, tenant_id, customer_id, order_ts, order_date, status, total_amount, updated_at
FROM (SELECT * FROM t UNION ALL SELECT * FROM u)
QUALIFY row_number() OVER (PARTITION BY tenant_id, order_id
        ORDER BY c DESC, updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST,
                 status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
                 order_ts DESC NULLS LAST, order_date DESC NULLS LAST) = 1
"""

MERGE_PRODUCTS_CHECK_SQL = """
WITH t AS (SELECT product_id, tenant_id, product_name, category, price, updated_at,
                  NULL::TIMESTAMP AS extracted_at, 0 AS c FROM shop_products),
     u AS (SELECT product_id, tenant_id, product_name, category, price, updated_at, extracted_at, 1 AS c
           FROM product_updates WHERE product_id IS NOT NULL AND tenant_id IS NOT NULL)
SELECT product_id, tenant_id, product_name, category, price, updated_at
FROM (SELECT * FROM t UNION ALL SELECT * FROM u)
QUALIFY row_number() OVER (PARTITION BY tenant_id, product_id
        ORDER BY updated_at DESC NULLS LAST, c DESC, extracted_at DESC NULLS LAST,
                 price DESC NULLS LAST, product_name DESC NULLS LAST) = 1
"""
