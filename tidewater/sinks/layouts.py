"""Storage layouts of the model tables, and the jobs that maintain them.

Tables are Parquet tables in the session catalog. Parquet cannot partition by
a transform, so a month partition is a stored derived column (``order_month``)
and readers filter on it next to the date they filter on, which lets Spark
prune directories. Buckets use Spark's own hash, so joins and lookups on a
bucketed key avoid a shuffle and an equality filter reads one bucket.

Before a partitioned or bucketed write, rows are shuffled on the partition
values and the bucket number, so each (partition, bucket) is written by one
task as one file per write, sorted inside; ``maxRecordsPerFile`` splits a very
large one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.model import SPECS, TableSpec


def bucket_of(column: str, buckets: int) -> Column:
    """The bucket number Spark's bucketed writer assigns to ``column``."""
    return F.pmod(F.hash(F.col(column)), F.lit(buckets))


def with_derived(df: DataFrame, spec: TableSpec) -> DataFrame:
    out = df
    for name, expr in spec.derived.items():
        out = out.withColumn(name, F.expr(expr))
    return out


def clustered(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows gathered by stored layout and sorted for writing.

    Equal (partition values, bucket) rows go to one task; inside it rows are
    sorted by partition values, bucket and then the spec's sort columns, which
    also satisfies the order the file writer needs.
    """
    keys = [F.col(c) for c in spec.partition_by]
    order = list(keys)
    if spec.bucket_by:
        b = bucket_of(spec.bucket_by, spec.buckets)
        keys.append(b)
        order.append(b)
    order += [F.col(c) for c in spec.sort_by]
    shuffled = df.repartition(*keys) if keys else df
    return shuffled.sortWithinPartitions(*order)


def save_table(
    df: DataFrame,
    spec: TableSpec,
    table: str,
    location: str,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` (model columns) as ``table`` with the spec's layout."""
    data = clustered(with_derived(df, spec), spec)
    writer = (
        data.write.mode(mode)
        .format("parquet")
        .option("path", location)
    )
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    if spec.bucket_by:
        writer = writer.bucketBy(spec.buckets, spec.bucket_by).sortBy(*spec.sort_by)
    writer.saveAsTable(table)


def table_ddl(spec: TableSpec, table: str, schema: T.StructType, location: str) -> str:
    """``CREATE TABLE`` for ``schema`` plus the spec's derived columns, with its layout."""
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields]
    cols += [f"`{name}` date" for name in spec.derived if name not in schema.names]
    parts = [f"CREATE TABLE {table} ({', '.join(cols)}) USING parquet"]
    if spec.partition_by:
        parts.append(f"PARTITIONED BY ({', '.join(spec.partition_by)})")
    if spec.bucket_by:
        sort = f" SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
        parts.append(f"CLUSTERED BY ({spec.bucket_by}){sort} INTO {spec.buckets} BUCKETS")
    parts.append(f"LOCATION '{location}'")
    return " ".join(parts)


def partition_counts(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Stored row count per partition, read back from the table."""
    return spark.table(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def first_of_month(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def orders_between(spark: SparkSession, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """Stored orders with ``first <= order_date <= last``, pruned to their months.

    The date filter alone would not prune month directories, so the matching
    month range is added as a filter on the partition column.
    """
    return spark.table(table).where(
        F.col("order_month").between(F.lit(first_of_month(first)), F.lit(first_of_month(last)))
        & F.col("order_date").between(F.lit(first), F.lit(last))
    )


def write_sorted_files(df: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Write ``df`` with each output file sorted by ``sort_by``; no global sort."""
    df.sortWithinPartitions(*sort_by).write.mode("overwrite").parquet(path)


NEXT = "__next"  # after the name of a table that is being loaded
COMPLETE = "refresh__complete"  # a view that exists while new tables take their places


def full_refresh(
    spark: SparkSession, frames: dict[str, DataFrame], namespace: str, location: str
) -> dict[str, str]:
    """Replace the model tables of ``namespace`` with ``frames``; returns their names.

    Every input is parsed and written in full, with its table's layout (customers by
    signup day, products in 8 buckets, orders and order lines by month in 16 buckets,
    events by stored year, month and day in 16 buckets), as a new table beside the old
    one. When all are complete, one entry in the catalog records that, and the new
    tables take the place of the old ones. A failure before that leaves every old table
    as it was; one after it is made good by ``finish_refresh``, with which the next
    refresh begins. Files of replaced tables stay for the owner of the folder to remove.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    finish_refresh(spark, namespace)
    version = uuid.uuid4().hex
    for table, df in frames.items():
        new = f"{namespace}.{table}{NEXT}"
        spark.sql(f"DROP TABLE IF EXISTS {new}")  # left by a refresh that failed
        spark.sql(table_ddl(SPECS[table], new, df.schema, f"{location}/{version}/{table}"))
        data = clustered(with_derived(df, SPECS[table]), SPECS[table])
        data.select(*spark.table(new).columns).write.insertInto(new, overwrite=True)
    spark.sql(f"CREATE VIEW {namespace}.{COMPLETE} AS SELECT '{version}' AS version")
    finish_refresh(spark, namespace)
    return {table: f"{namespace}.{table}" for table in frames}


def finish_refresh(spark: SparkSession, namespace: str) -> None:
    """If a refresh is recorded as complete, put its tables in place of the old ones."""
    if not spark.catalog.tableExists(f"{namespace}.{COMPLETE}"):
        return
    for table in [t.name for t in spark.catalog.listTables(namespace) if t.name.endswith(NEXT)]:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table.removesuffix(NEXT)}")
        spark.sql(f"ALTER TABLE {namespace}.{table} RENAME TO {namespace}.{table.removesuffix(NEXT)}")
    spark.sql(f"DROP VIEW {namespace}.{COMPLETE}")


def compact_partitions(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str],
    selected: Column,
    rows_per_file: int,
    staging: str,
) -> DataFrame:
    """Rewrite the selected partitions of a partitioned Parquet folder into fewer files.

    A partition gets ``ceil(rows / rows_per_file)`` files; one that has no more than that
    stays as it is. Each file takes the next ``rows_per_file`` rows of its partition: the
    rows' numbers follow from the row counts of the files they lie in, so a large
    partition is written by several tasks without a hash that would fill files unevenly.
    The new files are staged first and then replace the partitions with dynamic
    partition overwrite. Returns row and file counts of the rewritten partitions before.
    """
    parts, table = list(partition_cols), spark.read.parquet(path)
    source = F.col("_metadata.file_path").alias("_source")
    files = table.where(selected).groupBy(*parts, source).agg(F.count(F.lit(1)).alias("_rows"))
    in_order = Window.partitionBy(*parts).orderBy("_source")
    earlier = F.sum("_rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    files = files.select(
        *parts,
        "_source",
        F.coalesce(earlier, F.lit(0)).alias("_before"),
        F.sum("_rows").over(whole).alias("rows"),
        F.count(F.lit(1)).over(whole).alias("files_before"),
    ).where(F.ceil(F.col("rows") / rows_per_file) < F.col("files_before"))
    files.write.mode("overwrite").parquet(f"{staging}/files")
    files = spark.read.schema(files.schema).parquet(f"{staging}/files")

    def write(numbered: DataFrame, target: str, keep: Sequence[str] = ()) -> None:
        """One file for each ``_file`` of a partition."""
        (
            numbered.repartition(*parts, "_file")
            .select(*table.columns, *keep)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", rows_per_file)
            .partitionBy(*parts)
            .parquet(target)
        )

    row = table.where(selected).select("*", source, F.col("_metadata.row_index").alias("_index"))
    number = F.floor((F.col("_before") + F.col("_index")) / rows_per_file).cast("int")
    numbered = row.join(files.select("_source", "_before"), "_source").withColumn("_file", number)
    write(numbered, f"{staging}/rows", ["_file"])
    staged = T.StructType([*table.schema.fields]).add("_file", T.IntegerType())
    write(spark.read.schema(staged).parquet(f"{staging}/rows"), path)
    return files.select(*parts, "rows", "files_before").distinct()
