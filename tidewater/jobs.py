"""Runnable jobs: each takes a session and the folder holding the shop extracts.

These are the entry points a scheduler calls. Each binds a report or
operator to the raw extracts below ``root`` with the parameters the job runs
with in production, and returns a lazy DataFrame. Jobs that store tables
write below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ingest import bronze, changes, merge, sequences, tenants
from tidewater.model import EXTRACT_OF_TABLE, SPECS
from tidewater.operators import graph
from tidewater.plans import (
    activity,
    approx,
    counts,
    documents,
    models,
    quality,
    reports,
    sales,
    statements,
    tenant_pack,
)
from tidewater.session import ensure_namespace, run_folder, run_namespace
from tidewater.sinks import json_export, layouts
from tidewater.sinks.files import stored, write_parquet
from tidewater.sources import landing
from tidewater.sources.extracts import Extracts

ORDER_MONTH = "trunc(order_date, 'MM')"

REPORT_YEAR = 2026
REPORT_MONTHS = (1, 2)
ENRICHED_MONTH = 1
REPORT_TENANT = "tenant_birch"


def daily_event_summary(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return reports.daily_event_summary(x.events, REPORT_YEAR, REPORT_MONTHS)


def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return reports.enriched_events(x.events, x.customers, x.products, REPORT_YEAR, ENRICHED_MONTH)


def purchase_order_details(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return reports.purchase_order_details(
        x.events, x.orders, x.customers, x.order_lines, x.products, REPORT_YEAR, REPORT_MONTHS
    )


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return reports.customer_revenue(x.customers, x.events, x.orders, REPORT_YEAR)


def tenant_report_pack(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return reports.tenant_daily_event_summary(x.events, REPORT_YEAR, REPORT_MONTHS)


def tenant_query(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return reports.tenant_customer_revenue(
        x.customers, x.events, x.orders, REPORT_TENANT, REPORT_YEAR
    )


# Activity -------------------------------------------------------------------

RFM_AS_OF = dt.date(2026, 4, 1)


def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate the bronze event log into a silver table and read it back."""
    x = Extracts(spark, root)
    silver = activity.event_dedup(x.events)
    return stored(spark, silver, f"{run_folder(spark, 'silver_events')}/events")


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return activity.signup_cohort_retention(x.customers, x.events)


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    return activity.conversion_funnel(Extracts(spark, root).events)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.session_summary(Extracts(spark, root).events)


def sessionize_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return activity.sessionize_by_gap(Extracts(spark, root).events)


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_active_customers(Extracts(spark, root).events)


def tenant_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return activity.tenant_daily_kpis(x.orders, x.events)


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return activity.cart_abandonment(Extracts(spark, root).events)


def view_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    return activity.view_to_purchase(Extracts(spark, root).events)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return activity.customer_rfm(x.events, x.customers, RFM_AS_OF)


# Data quality ---------------------------------------------------------------


def calendar_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_consistency_check(Extracts(spark, root).events)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_report(Extracts(spark, root).events)


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return quality.order_total_reconciliation(x.orders, x.order_lines)


def purchase_match_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return quality.purchase_match_diagnostics(
        x.events, x.customers, x.orders, x.order_lines, x.products
    )


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return quality.orphan_reference_check(
        x.customers, x.products, x.orders, x.order_lines, x.events
    )


def parity_check(spark: SparkSession, root: str) -> DataFrame:
    """The order extract as stored against its deduplicated load."""
    orders = Extracts(spark, root).orders
    return quality.parity_check(orders, orders.distinct())


# Sales ----------------------------------------------------------------------


def order_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_line_totals(Extracts(spark, root).order_lines)


def monthly_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return sales.monthly_revenue_by_region(x.orders, x.customers)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return sales.category_revenue(x.order_lines, x.products)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return sales.top_products_per_category(x.order_lines, x.products)


# Ingestion ------------------------------------------------------------------

INGEST_HIGH = dt.datetime(2026, 3, 1, 0, 0, 0)
AUDIT_LOADED_AT = dt.datetime(2026, 4, 15, 0, 0, 0)
BRONZE_TENANT = "tenant_alder"
BRONZE_BATCH = "b-2026-01"
BRONZE_INGESTED_AT = dt.datetime(2026, 2, 1, 0, 0, 0)
LANDING_TENANT = "tenant_birch"
LANDING_FIRST_DAY = dt.date(2026, 1, 1)
LANDING_LAST_DAY = dt.date(2026, 1, 31)
PREVIEW_ROWS = 20


def _fresh_namespace(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    ns = run_namespace(job)
    ensure_namespace(spark, ns, f"{folder}/catalog")
    return folder, ns


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load the order extract into a month-partitioned table, then merge all changes."""
    x = Extracts(spark, root)
    folder, ns = _fresh_namespace(spark, "merge_upsert")
    table = f"{ns}.orders"
    initial = merge.original_rows(x.orders.distinct())
    (
        initial.withColumn("order_month", F.expr(ORDER_MONTH))
        .hint("rebalance", "order_month")
        .write.partitionBy("order_month")
        .option("path", f"{folder}/orders")
        .saveAsTable(table)
    )
    merge.merge_into_table(
        spark,
        table,
        x.order_updates,
        merge.ORDER_KEY,
        [*merge.ORDER_COLUMNS, "updated_at"],
        merge.order_precedence(),
        versions_path=f"{folder}/versions",
        partition_column="order_month",
        partition_expr=ORDER_MONTH,
    )
    return spark.table(table).select(*merge.ORDER_COLUMNS, "updated_at")


def product_catalog_merge(spark: SparkSession, root: str) -> DataFrame:
    """Store the product catalog, then merge all product changes into it."""
    x = Extracts(spark, root)
    folder, ns = _fresh_namespace(spark, "product_catalog_merge")
    table = f"{ns}.products"
    merge.original_rows(x.products.select(*merge.PRODUCT_COLUMNS)).write.option(
        "path", f"{folder}/products"
    ).saveAsTable(table)
    merge.merge_into_table(
        spark,
        table,
        x.product_updates,
        merge.PRODUCT_KEY,
        merge.PRODUCT_COLUMNS,
        merge.product_precedence(),
        versions_path=f"{folder}/versions",
    )
    return spark.table(table).select(*merge.PRODUCT_COLUMNS)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return changes.order_status_history(Extracts(spark, root).order_updates)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return changes.product_price_history(x.products, x.product_updates)


def incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return changes.incremental_extract(x.order_updates, x.tenant_sources, "orders", INGEST_HIGH)


def advance_watermark(
    spark: SparkSession, root: str, home: str | None = None, batch_id: str = "ingest-2026-03-01"
) -> DataFrame:
    """Merge the changes since the stored watermarks, then advance these; returns all of them.

    ``home`` keeps the tenants' tables, the audit and the watermarks. A later run with the
    same ``home`` and another ``batch_id`` goes on from there; without it a run starts anew.
    """
    x = Extracts(spark, root)
    home = home or run_folder(spark, "advance_watermark")
    _ingest_changes(spark, x, home, batch_id)
    state = tenants.watermark_state(spark, f"{home}/watermarks", x.tenant_sources)
    return state.where(F.col("table_name").isin("orders", "products")).select("tenant_id", "table_name", "watermark_ts")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit every order extract batch and append the rows to the audit table."""
    x = Extracts(spark, root)
    folder, ns = _fresh_namespace(spark, "load_audit")
    audit = changes.load_audit(x.order_updates, "order_id", AUDIT_LOADED_AT)
    table = f"{ns}.load_audit"
    bronze.create_table_like(spark, table, audit.schema, f"{folder}/load_audit")
    bronze.append_by_name(spark, table, audit)
    return spark.table(table)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store the conformed order changes, and beside them how many rows each tenant had rejected."""
    x = Extracts(spark, root)
    folder = run_folder(spark, "conform_schema")
    conformed = bronze.conform_schema(x.order_updates, bronze.ORDER_TARGET, x.tenant_sources, "orders")
    rows = stored(spark, conformed.rows, f"{folder}/orders")
    rejected = [(tenant, n) for tenant, n in conformed.rejected_per_tenant().items()]
    counts = spark.createDataFrame(rejected, "tenant_id string, rejected_rows bigint")
    write_parquet(counts.coalesce(1), f"{folder}/rejected")
    return rows


def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Stamp the order-line extract and append it to a bronze order_items table."""
    x = Extracts(spark, root)
    folder, ns = _fresh_namespace(spark, "bronze_load")
    rows = bronze.stamp_bronze(x.order_lines, BRONZE_TENANT, BRONZE_BATCH, BRONZE_INGESTED_AT)
    table = f"{ns}.order_items"
    bronze.create_table_like(spark, table, rows.schema, f"{folder}/order_items")
    bronze.append_by_name(spark, table, rows)
    return spark.table(table)


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the order change feed, one extract run after the other, to an empty table."""
    x = Extracts(spark, root)
    folder, ns = _fresh_namespace(spark, "table_append")
    table = f"{ns}.order_changes"
    bronze.create_table_like(spark, table, x.order_updates.schema, f"{folder}/order_changes")
    bronze.append_batches(spark, table, x.order_updates, f"{folder}/batches")
    return spark.table(table)


def landing_write(spark: SparkSession, root: str) -> DataFrame:
    """Land the order change feed as Parquet, one directory per tenant, day and batch."""
    x = Extracts(spark, root)
    feed = x.order_updates
    landing_root = f"{run_folder(spark, 'landing')}/landing"
    tenants = landing.landed_tenants(feed)
    landing.land_parquet(feed, landing_root, "orders", tenants, F.to_date("extracted_at"))
    return landing.landed_batches(spark, landing_root, "orders", tenants, feed.schema)


def landing_scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Land the order change feed, then read one tenant's January directories back."""
    x = Extracts(spark, root)
    feed = x.order_updates
    landing_root = f"{run_folder(spark, 'landing')}/landing"
    tenants = landing.landed_tenants(feed)
    landing.land_parquet(feed, landing_root, "orders", tenants, F.to_date("extracted_at"))
    return landing.scan_landed_parquet(
        spark, landing_root, LANDING_TENANT, "orders", feed.schema, LANDING_FIRST_DAY, LANDING_LAST_DAY
    )


SEQUENCE_INGEST_DAY = dt.date(2026, 4, 15)


def sequence_sources(x: Extracts) -> list[sequences.SequenceSource]:
    """Customers, order lines (of their order's tenant) and events, by their ids."""
    owners = x.orders.select("order_id", "tenant_id").distinct()
    return [
        sequences.SequenceSource("customers", x.customers, "customer_id"),
        sequences.SequenceSource("order_items", x.order_lines.join(owners, "order_id"), "order_item_id"),
        sequences.SequenceSource("events", x.events, "event_id", ("ingested_at", "batch_id")),
    ]


def sequence_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load customers, order lines and events in two steps by their ids; audit rows of both.

    The first load goes up to the middle of each source's ids, the second to their end.
    """
    x = Extracts(spark, root)
    folder, prefix = run_folder(spark, "sequence_ingest"), f"{run_namespace('sequence')}_"
    ids = {"customers": (x.customers, "customer_id"), "order_items": (x.order_lines, "order_item_id"), "events": (x.events, "event_id")}
    ends = {name: df.agg(F.min(key), F.max(key)).first() for name, (df, key) in ids.items()}
    middle = {name: None if low is None else (low + high) // 2 for name, (low, high) in ends.items()}
    last = {name: high for name, (_, high) in ends.items()}
    audits = [
        sequences.sequence_load(
            spark, x.tenant_sources, sequence_sources(x), highs, load_no, SEQUENCE_INGEST_DAY, folder, prefix
        )
        for load_no, highs in enumerate((middle, last), 1)
    ]
    return audits[0].unionByName(audits[1])


# Tables and statements ------------------------------------------------------


def preview_limit(spark: SparkSession, root: str) -> DataFrame:
    """Any twenty stored events, all columns, for a quick look."""
    return Extracts(spark, root).events.limit(PREVIEW_ROWS)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return counts.table_row_counts(
        {name: x.table(extract) for name, extract in EXTRACT_OF_TABLE.items()}
    )


def sql_file_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the stored daily event summary statement over the event extract."""
    statements.register_tables({"events": Extracts(spark, root).events})
    return statements.run_statement(
        spark,
        statements.statement_path("daily_event_summary"),
        {"year": REPORT_YEAR, "first_month": REPORT_MONTHS[0], "last_month": REPORT_MONTHS[-1]},
    )


def report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run the four stored report statements; each row as JSON beside its report."""
    x = Extracts(spark, root)
    tables = {name: x.table(extract) for name, extract in EXTRACT_OF_TABLE.items()}
    results = statements.run_reports(
        spark, tables, REPORT_YEAR, REPORT_MONTHS[0], REPORT_MONTHS[-1], ENRICHED_MONTH
    )
    return statements.results_as_json(results)


def tenant_query_pack(spark: SparkSession, root: str) -> DataFrame:
    """Run the four stored reports in every tenant's namespace; row counts and amounts."""
    x = Extracts(spark, root)
    folder, prefix = run_folder(spark, "tenant_query_pack"), f"{run_namespace('pack')}_"
    names = {r.tenant_id: r.namespace for r in x.tenant_sources.select("tenant_id", "namespace").distinct().collect()}
    namespaces = {tenant: f"{prefix}{name}" for tenant, name in names.items()}
    tables = {name: x.table(extract) for name, extract in EXTRACT_OF_TABLE.items()}
    tenant_pack.provision_tenants(tables, namespaces, f"{folder}/tables")
    params = statements.report_parameters(REPORT_YEAR, REPORT_MONTHS[0], REPORT_MONTHS[-1], ENRICHED_MONTH)
    overview = tenant_pack.tenant_reports(spark, namespaces, params, f"{folder}/reports")
    return overview.withColumn("namespace", F.substring("namespace", len(prefix) + 1, 1000))


# Layouts --------------------------------------------------------------------


def write_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Store customers with one partition per signup day; count rows per partition."""
    folder, ns = _fresh_namespace(spark, "write_by_day")
    table = f"{ns}.customers"
    layouts.save_table(Extracts(spark, root).customers, SPECS["customers"], table, f"{folder}/customers")
    return layouts.partition_counts(spark, table, ["signup_date"])


def write_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Store orders by order month in 16 customer buckets; rows and total per month."""
    folder, ns = _fresh_namespace(spark, "write_by_month")
    table = f"{ns}.orders"
    layouts.save_table(Extracts(spark, root).orders, SPECS["orders"], table, f"{folder}/orders")
    return (
        spark.table(table)
        .groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_amount").alias("total"))
    )


def write_bucketed(spark: SparkSession, root: str) -> DataFrame:
    """Store products in 8 buckets of product id, sorted inside each bucket."""
    x = Extracts(spark, root)
    folder, ns = _fresh_namespace(spark, "write_bucketed")
    table = f"{ns}.products"
    layouts.save_table(x.products, SPECS["products"], table, f"{folder}/products")
    return spark.table(table).select(*x.products.columns)


def write_by_columns(spark: SparkSession, root: str) -> DataFrame:
    """Store events by their stored year, month and day in 16 customer buckets."""
    folder, ns = _fresh_namespace(spark, "write_by_columns")
    table = f"{ns}.events"
    layouts.save_table(Extracts(spark, root).events, SPECS["events"], table, f"{folder}/events")
    return layouts.partition_counts(spark, table, ["event_year", "event_month", "event_day"])


def write_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Write customers with every file sorted by customer id and signup date."""
    customers = Extracts(spark, root).customers
    path = f"{run_folder(spark, 'write_sorted')}/customers"
    layouts.write_sorted_files(customers, path, ["customer_id", "signup_date"])
    return spark.read.parquet(path).select(*customers.columns)


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Write orders gathered by month and customer bucket, each file sorted."""
    orders = Extracts(spark, root).orders
    folder, ns = _fresh_namespace(spark, "write_clustered")
    table = f"{ns}.orders"
    layouts.save_table(orders, SPECS["orders"], table, f"{folder}/orders")
    return spark.table(table).select(*orders.columns)


# Exports --------------------------------------------------------------------


def export_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Export January's enriched events as NDJSON (twice: the second replaces the
    first) and read the files back with the result's schema."""
    result = enriched_events(spark, root)
    path = f"{run_folder(spark, 'export_ndjson')}/enriched_events"
    json_export.export_ndjson(result, path)
    json_export.export_ndjson(result, path)
    return json_export.read_ndjson(spark, path, result.schema)


def json_payloads(spark: SparkSession, root: str) -> DataFrame:
    return json_export.json_payloads(enriched_events(spark, root), "event_id")


VALIDATE_YEAR = 2026
VALIDATE_MONTH = 1


def validate_export(spark: SparkSession, root: str) -> DataFrame:
    """Stage January's events as NDJSON and check each batch's row count.

    The export is published only when every batch is valid.
    """
    events = Extracts(spark, root).events
    source = events.where(
        (F.col("event_year") == VALIDATE_YEAR) & (F.col("event_month") == VALIDATE_MONTH)
    )
    folder = run_folder(spark, "validate_export")
    json_export.export_ndjson(source, f"{folder}/staged")
    return json_export.validate_by_batch(
        spark, source, f"{folder}/staged", f"{folder}/published"
    )


def bronze_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Run the purchase report, export it through staging and read the published copy."""
    result = purchase_order_details(spark, root)
    folder = run_folder(spark, "bronze_json_export")
    published = json_export.export_validated(
        spark, result, f"{folder}/staging", f"{folder}/published"
    )
    return json_export.read_ndjson(spark, published.path, result.schema)


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Export one nested JSON document per order and read the export back."""
    x = Extracts(spark, root)
    result = documents.order_documents(x.orders, x.customers, x.order_lines, x.products)
    path = f"{run_folder(spark, 'order_documents')}/orders"
    json_export.export_ndjson(result, path)
    return json_export.read_ndjson(spark, path, result.schema)


# Approximate answers and sampling -------------------------------------------

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_customers(Extracts(spark, root).events)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(Extracts(spark, root).orders)


def approx_top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_viewed_products(Extracts(spark, root).events)


def stratified_event_sample(spark: SparkSession, root: str) -> DataFrame:
    events = Extracts(spark, root).events
    return approx.stratified_sample(
        events, "event_type", SAMPLE_FRACTION, SAMPLE_SEED, approx.event_types(events)
    )


# Co-purchase graph ----------------------------------------------------------


def copurchase_components(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return graph.connected_components(graph.linking_memberships(x.order_lines, x.products))


def product_copurchase_rank(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return graph.weighted_pagerank(graph.linking_memberships(x.order_lines, x.products))


# Models ---------------------------------------------------------------------

SEGMENTS = 4
PROPENSITY_CUTOFF = dt.datetime(2026, 2, 1, 0, 0, 0)
FORECAST_DAYS = 14


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts(spark, root)
    return models.customer_segments(x.events, x.customers, RFM_AS_OF, SEGMENTS)


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    return models.purchase_propensity(Extracts(spark, root).events, PROPENSITY_CUTOFF)


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.daily_revenue_forecast(Extracts(spark, root).events, FORECAST_DAYS)


# Multi-tenant ingestion -----------------------------------------------------

INGEST_BATCH = "ingest-2026-03-01"
INGEST_AT = dt.datetime(2026, 3, 1, 0, 0, 0)


def _ingest_changes(spark: SparkSession, x: Extracts, home: str, batch_id: str) -> DataFrame:
    """One batch of order and product changes; the tenants' namespaces belong to ``home``."""
    feeds = [
        tenants.order_feed(x.order_updates, x.orders),
        tenants.product_feed(x.product_updates, x.products),
    ]
    prefix = f"tw_{hashlib.sha256(home.encode()).hexdigest()[:12]}_"
    return tenants.tenant_ingest(spark, x.tenant_sources, feeds, INGEST_HIGH, batch_id, INGEST_AT, home, prefix)


def tenant_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One incremental batch of order and product changes for every enabled tenant."""
    return _ingest_changes(spark, Extracts(spark, root), run_folder(spark, "tenant_ingest"), INGEST_BATCH)
