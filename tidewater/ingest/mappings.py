"""Loading vendors' extracts, each in its own shape, into tables of one shape.

What a vendor calls its columns is data, not code: the mapping has a row for every
column of a tenant's table, with its name in the extract (``source_column``), its name
in our table (``target_column``) and the type it has there (``target_type``). Taking on
another vendor means adding rows. Source columns may come in any order and case;
those without a target are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import columns_ddl
from tidewater.session import ensure_namespace

MAPPING_SCHEMA = "tenant_id string, table_name string, position int, source_column string, target_column string, target_type string"


class MissingMappedColumn(ValueError):
    """An extract lacks a column that its mapping names."""


class LoadMismatch(RuntimeError):
    """What was stored differs from the extract in rows or total amount."""


@dataclass(frozen=True)
class ColumnMapping:
    source: str
    target: str
    type: str


def table_mappings(mapping: DataFrame, table: str) -> dict[str, list[ColumnMapping]]:
    """Each tenant's columns of ``table`` in their order. Settings of this size fit the driver."""
    rows = mapping.where(F.col("table_name") == table).orderBy("tenant_id", "position").collect()
    found: dict[str, list[ColumnMapping]] = {}
    for r in rows:
        found.setdefault(r.tenant_id, []).append(ColumnMapping(r.source_column, r.target_column, r.target_type))
    return found


def mapped(extract: DataFrame, columns: Iterable[ColumnMapping], tenant: str) -> DataFrame:
    """``extract`` with the names and types of our table, and the tenant's id.

    Fails if a mapped column is missing, and, when the rows are read, if a value does
    not fit its type; no value turns into NULL.
    """
    columns, present = list(columns), {c.lower() for c in extract.columns}
    missing = sorted(c.source for c in columns if c.source.lower() not in present)
    if missing:
        raise MissingMappedColumn(f"extract of {tenant} lacks {', '.join(missing)}")

    def value(c: ColumnMapping):
        source, typed = F.col(f"`{c.source}`"), F.col(f"`{c.source}`").try_cast(c.type)
        wrong = F.raise_error(F.concat(F.lit(f"{c.source} is no {c.type}: "), source.cast("string"))).cast(c.type)
        return F.when(typed.isNotNull() | source.isNull(), typed).otherwise(wrong).alias(c.target)

    return extract.select(*map(value, columns), F.lit(tenant).alias("tenant_id"))


def load_mapped(
    spark: SparkSession,
    extracts: Mapping[str, DataFrame],
    mapping: DataFrame,
    table: str,
    amount: str,
    location: str,
    namespace_prefix: str = "",
) -> DataFrame:
    """Load every tenant's extract into its own ``table`` and return the rows of all.

    Each table is replaced by its extract. Row count and total ``amount`` of what was
    stored must equal the extract's, which are counted while it is written.
    """
    mappings = table_mappings(mapping, table)
    loaded = None
    for tenant, extract in extracts.items():
        if tenant not in mappings:
            raise MissingMappedColumn(f"no mapping for table {table} of {tenant}")
        read = Observation()
        columns = {c.target: c for c in mappings[tenant]}
        total = F.sum(F.col(f"`{columns[amount].source}`").try_cast(columns[amount].type)).alias("total")
        rows = mapped(extract.observe(read, F.count(F.lit(1)).alias("rows"), total), mappings[tenant], tenant)
        namespace = f"{namespace_prefix}{tenant}"
        ensure_namespace(spark, namespace, f"{location}/{namespace}")
        name = f"`{namespace}`.`{table}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl(rows.schema)}) USING parquet LOCATION '{location}/{namespace}/{table}'"
        )
        rows.write.insertInto(name, overwrite=True)
        stored = spark.table(name)
        got = stored.agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("total")).first().asDict()
        if got != read.get:
            raise LoadMismatch(f"{name} has {got}, the extract had {read.get}")
        loaded = stored if loaded is None else loaded.unionByName(stored)
    if loaded is None:
        raise MissingMappedColumn(f"no extracts for table {table}")
    return loaded
