import pytest
from helpers import assert_same_rows, assert_schema, duck_rows

from tidewater import jobs
from tidewater.ingest import bronze, changes, merge
from tidewater.plans import counts
from tidewater.session import ensure_namespace, run_folder, run_namespace
from tidewater.sources.extracts import Extracts

ORDER_CHANGE_COLS = (
    "order_id bigint, tenant_id string, customer_id bigint, order_ts timestamp_ntz, "
    "order_date date, status string, total_amount decimal(12,2), updated_at timestamp_ntz, "
    "batch_id string, extracted_at timestamp_ntz"
)

CASES = [
    (
        jobs.merge_upsert,
        merge.MERGE_ORDERS_CHECK_SQL,
        "order_id bigint, tenant_id string, customer_id bigint, order_ts timestamp_ntz, "
        "order_date date, status string, total_amount decimal(12,2), updated_at timestamp_ntz",
    ),
    (
        jobs.product_catalog_merge,
        merge.MERGE_PRODUCTS_CHECK_SQL,
        "product_id bigint, tenant_id string, product_name string, category string, "
        "price decimal(10,2), updated_at timestamp_ntz",
    ),
    (
        jobs.order_status_history,
        changes.ORDER_STATUS_HISTORY_CHECK_SQL,
        "tenant_id string, order_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "status string, total_amount decimal(12,2), is_current boolean",
    ),
    (
        jobs.product_price_history,
        changes.PRODUCT_PRICE_HISTORY_CHECK_SQL,
        "tenant_id string, product_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "price decimal(10,2), is_current boolean",
    ),
    (jobs.incremental_extract, changes.INCREMENTAL_EXTRACT_CHECK_SQL, ORDER_CHANGE_COLS),
    (
        jobs.advance_watermark,
        changes.ADVANCE_WATERMARK_CHECK_SQL,
        "tenant_id string, table_name string, watermark_ts timestamp_ntz",
    ),
    (
        jobs.load_audit,
        changes.LOAD_AUDIT_CHECK_SQL,
        "tenant_id string, batch_id string, extracted_rows bigint, loaded_rows bigint, "
        "min_key timestamp_ntz, max_key timestamp_ntz, loaded_at timestamp_ntz",
    ),
    (
        jobs.conform_schema,
        bronze.CONFORM_ORDERS_CHECK_SQL,
        "order_id bigint, customer_id bigint, order_ts timestamp_ntz, order_date date, "
        "status string, total_amount decimal(12,2), tenant_id string",
    ),
    (
        jobs.bronze_load,
        "SELECT *, 'tenant_alder' AS tenant_id, 'b-2026-01' AS batch_id, "
        "TIMESTAMP '2026-02-01 00:00:00' AS ingested_at FROM shop_order_lines",
        "order_item_id bigint, order_id bigint, product_id bigint, order_date date, qty int, "
        "unit_price decimal(10,2), tenant_id string, batch_id string, ingested_at timestamp_ntz",
    ),
    (
        jobs.landing_write,
        "SELECT tenant_id, extracted_at::DATE AS ingest_date, batch_id, COUNT(*)::BIGINT AS rows "
        "FROM order_updates GROUP BY ALL",
        "tenant_id string, ingest_date date, batch_id string, rows bigint",
    ),
    (
        jobs.landing_scan_parquet,
        "SELECT *, extracted_at::DATE AS ingest_date FROM order_updates WHERE tenant_id = 'tenant_birch' "
        "AND extracted_at::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'",
        ORDER_CHANGE_COLS + ", ingest_date date",
    ),
    (jobs.table_row_counts, counts.TABLE_ROW_COUNTS_CHECK_SQL, "table_name string, row_count bigint"),
]


@pytest.mark.parametrize("job,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, odd, job, sql, schema):
    for d in (sf01, odd):
        df = job(spark, d)
        assert_schema(df, schema)
        assert_same_rows(df, duck_rows(d, sql))


def test_table_append_keeps_all_changes(spark, sf001):
    """On the smallest sample, as every extract run is an append of its own."""
    df = jobs.table_append(spark, sf001)
    assert_schema(df, ORDER_CHANGE_COLS)
    assert_same_rows(df, duck_rows(sf001, "SELECT * FROM order_updates"))


def test_batches_are_appended_one_by_one_in_order(spark, monkeypatch):
    folder, ns = run_folder(spark, "test_append"), run_namespace("test_append")
    ensure_namespace(spark, ns, f"{folder}/db")
    # Made-up batches for the test, with a repeated row and a NULL.
    feed = spark.createDataFrame([(3, "b3"), (1, "b1"), (1, "b1"), (None, "b2")], "id bigint, batch_id string")
    bronze.create_table_like(spark, f"{ns}.t", feed.select("batch_id", "id").schema, f"{folder}/t")
    appended, append = [], bronze.append_by_name
    monkeypatch.setattr(
        bronze, "append_by_name", lambda s, t, df: (appended.append({r.batch_id for r in df.collect()}), append(s, t, df))
    )
    assert bronze.append_batches(spark, f"{ns}.t", feed, f"{folder}/batches") == 3
    assert appended == [{"b1"}, {"b2"}, {"b3"}]
    assert sorted(map(str, spark.table(f"{ns}.t").select("id", "batch_id").collect())) == sorted(map(str, feed.collect()))


def test_rejected_rows_are_counted_while_writing(spark, odd):
    x = Extracts(spark, odd)
    found = bronze.conform_schema(x.order_updates, bronze.ORDER_TARGET, x.tenant_sources, "orders")
    found.rows.write.parquet(f"{run_folder(spark, 'test_conform')}/rows")
    want = x.order_updates.where("order_id IS NULL OR customer_id IS NULL").groupBy("tenant_id").count()
    assert {t: n for t, n in found.rejected_per_tenant().items() if n} == {r[0]: r[1] for r in want.collect()}


def test_order_documents_hold_every_line_once(spark, odd):
    df = jobs.order_documents(spark, odd)
    lines = df.selectExpr("inline(lines)").select("order_item_id")
    x = Extracts(spark, odd)
    want = x.order_lines.join(x.orders, "order_id", "left_semi").select("order_item_id")
    assert lines.exceptAll(want).isEmpty() and want.exceptAll(lines).isEmpty()
    assert all([i.order_item_id for i in r.lines] == sorted(i.order_item_id for i in r.lines) for r in df.collect())
    assert df.where("size(lines) = 0").count() == df.join(x.order_lines, "order_id", "left_anti").count()
