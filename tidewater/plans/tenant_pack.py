"""The stored reports for every tenant, each over the tenant's own tables.

All tenants have tables of the same names in namespaces of their own. One statement
text per report serves them all: plain table names mean the tables of the namespace
that the statement runs in.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.statements import REPORT_STATEMENTS, run_for_namespace, statement_path
from tidewater.sinks.tenant_tables import write_tenant_tables

# The column of each report that is added up for the overview.
REPORT_AMOUNTS = dict(zip(REPORT_STATEMENTS, ("total_amount", "amount", "order_line_total", "event_revenue")))
TENANTS_AT_ONCE = 4


def provision_tenants(tables: Mapping[str, DataFrame], namespaces: Mapping[str, str], location: str) -> None:
    """Create each tenant's tables from the shared extracts, by table name.

    Rows belong to the tenant in their ``tenant_id``; order lines have none and follow
    their order.
    """
    owners = tables["orders"].select("order_id", "tenant_id").distinct()
    for name, rows in tables.items():
        if name == "order_items":
            rows = rows.join(owners, "order_id").select(*rows.columns, "tenant_id")
        write_tenant_tables(rows, namespaces, name, location)


def tenant_reports(
    spark: SparkSession, namespaces: Mapping[str, str], params: Mapping[str, Mapping], location: str
) -> DataFrame:
    """Run and store every report for every tenant; one row each with row count and amount.

    Results are stored as tables ``report_<name>`` in the tenant's namespace. A few
    tenants run at a time, so small ones need not wait for a large one.
    """

    def run(tenant: str) -> list[tuple[str, str, str]]:
        stored = []
        for report in REPORT_STATEMENTS:
            result = run_for_namespace(spark, statement_path(report), namespaces[tenant], params[report])
            table = f"`{namespaces[tenant]}`.`report_{report}`"
            path = f"{location}/{namespaces[tenant]}/{report}"
            result.write.mode("overwrite").option("path", path).saveAsTable(table)
            stored.append((tenant, report, table))
        return stored

    with ThreadPoolExecutor(TENANTS_AT_ONCE) as pool:
        stored = [row for rows in pool.map(run, namespaces) for row in rows]
    counts = [
        spark.table(table)
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(REPORT_AMOUNTS[report]).cast("decimal(32,2)").alias("amount_total"))
        .select(
            F.lit(tenant).alias("tenant_id"),
            F.lit(namespaces[tenant]).alias("namespace"),
            F.lit(report).alias("report"),
            "row_count",
            "amount_total",
        )
        for tenant, report, table in stored
    ]
    return reduce(DataFrame.unionByName, counts)
