"""Loads into tenants' tables: by sequence id, from snapshots and from vendors' extracts.

All rows that a test does not read from the sample tables are made up for it.
"""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import assert_schema

from tidewater import jobs
from tidewater.ingest import mappings, merge, snapshots
from tidewater.session import ensure_namespace, run_folder, run_namespace
from tidewater.sources.extracts import Extracts

DAY = dt.date(2026, 4, 1)
SETTINGS = "tenant_id string, table_name string, namespace string, key_kind string, watermark_seq bigint, enabled boolean"


def test_a_snapshot_inserts_changes_and_deletes(spark):
    root, ns = run_folder(spark, "test_snapshot"), run_namespace("snap")
    ensure_namespace(spark, ns, f"{root}/db")
    schema = "tenant_id string, order_id bigint, order_date date, status string"
    jan, feb = dt.date(2026, 1, 5), dt.date(2026, 2, 5)
    old = [("a", 1, jan, "x"), ("a", 2, jan, None), ("a", 3, feb, "x"), ("b", 1, None, "x"), ("a", 5, dt.date(2025, 1, 1), "x")]
    new = [("a", 1, feb, "x"), ("a", 2, jan, None), ("b", 1, None, None), ("b", 4, jan, "x"), ("a", 5, dt.date(2025, 1, 1), "x")]
    month = "trunc(order_date, 'MM')"
    spark.createDataFrame(old, schema).selectExpr("*", f"{month} AS order_month").write.partitionBy("order_month").option(
        "path", f"{root}/orders"
    ).saveAsTable(f"{ns}.orders")

    def sync(rows):
        found = snapshots.sync_with_snapshot(
            spark, f"{ns}.orders", spark.createDataFrame(rows, schema), merge.ORDER_KEY, f"{root}/v", "order_month", month
        )
        return sorted(map(tuple, found.collect()))

    def stored():
        return sorted(map(tuple, spark.table(f"{ns}.orders").select("tenant_id", "order_id", "order_date", "status").collect()), key=str)

    assert sync(new) == [("a", 1, "changed"), ("a", 3, "deleted"), ("b", 1, "changed"), ("b", 4, "inserted")]
    assert stored() == sorted(new, key=str)
    assert sync(new) == []
    assert len(sync([])) == 5 and stored() == []


def test_vendors_with_other_columns_load_alike(spark):
    day, at = dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    ours = [("id", "bigint"), ("placed", "timestamp_ntz"), ("day", "date"), ("amount", "decimal(12,2)"), ("note", "string")]
    rows = [(1, at, day, Decimal("1.50"), " x "), (1, at, day, Decimal("1.50"), " x "), (2, None, None, None, None)]
    typed = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in ours))
    shapes = {
        "a": (typed, {}),
        "b": (typed.select([typed[n].cast("string").alias(f"their {n}") for n, _ in ours]), {n: f"their {n}" for n, _ in ours}),
        "c": (typed.selectExpr("'?' AS remark", *[f"{n} AS {n.upper()}" for n, _ in reversed(ours)]), {}),
    }
    mapping = [(t, "orders", i, names.get(n, n), n, kind) for t, (_, names) in shapes.items() for i, (n, kind) in enumerate(ours)]
    mapping = spark.createDataFrame(mapping, mappings.MAPPING_SCHEMA)
    folder, prefix = run_folder(spark, "test_vendors"), f"{run_namespace('v')}_"

    def load(extracts):
        return mappings.load_mapped(spark, extracts, mapping, "orders", "amount", folder, prefix)

    loaded = load({t: df for t, (df, _) in shapes.items()})
    assert loaded.schema.simpleString() == "struct<" + ",".join(f"{n}:{t}" for n, t in ours) + ",tenant_id:string>"
    for tenant in shapes:
        mine = loaded.where(loaded.tenant_id == tenant).drop("tenant_id")
        assert mine.exceptAll(typed).isEmpty() and typed.exceptAll(mine).isEmpty()
    with pytest.raises(mappings.MissingMappedColumn, match="their day"):
        load({"b": shapes["b"][0].drop("their day")})
    with pytest.raises(Exception, match="is no bigint"):
        load({"b": shapes["b"][0].withColumn("their id", shapes["b"][0]["their note"])})


def test_each_tenants_reports_see_only_its_own_rows(spark, odd):
    """Temporary views of the same names, as other jobs leave them, must not be read either."""
    from tidewater.plans import reports

    Extracts(spark, odd).events.limit(0).createOrReplaceTempView("events")
    pack = jobs.tenant_query_pack(spark, odd)
    assert_schema(pack, "tenant_id string, namespace string, report string, row_count bigint, amount_total decimal(32,2)")
    got = {(r.tenant_id, r.report): (r.row_count, r.amount_total) for r in pack.collect()}
    assert len(got) == 16
    x = Extracts(spark, odd)
    for tenant in {t for t, _ in got}:
        own = [reports.for_tenant(df, tenant) for df in (x.events, x.orders, x.customers, x.products)]
        lines = x.order_lines.join(own[1].select("order_id").distinct(), "order_id", "left_semi")
        want = {
            "daily_event_summary": (reports.daily_event_summary(own[0], 2026, [1, 2]), "total_amount"),
            "enriched_events": (reports.enriched_events(own[0], own[2], own[3], 2026, 1), "amount"),
            "purchase_order_details": (
                reports.purchase_order_details(own[0], own[1], own[2], lines, own[3], 2026, [1, 2]), "order_line_total",
            ),
            "customer_revenue": (reports.customer_revenue(own[2], own[0], own[1], 2026), "event_revenue"),
        }
        for report, (df, amount) in want.items():
            values = [r[0] for r in df.select(amount).collect()]
            total = sum(v for v in values if v is not None) if any(v is not None for v in values) else None
            assert got[tenant, report] == (len(values), total)
