import datetime as dt
import glob
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.ingest import merge
from tidewater.model import SPECS
from tidewater.session import ensure_namespace, run_folder, run_namespace
from tidewater.sinks import json_export, layouts
from tidewater.sources.extracts import Extracts


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted(rows):
    return all(rows[i] <= rows[i + 1] for i in range(len(rows) - 1))


def test_write_sorted_files_are_sorted(spark, sf01):
    customers = Extracts(spark, sf01).customers
    path = f"{run_folder(spark, 'test_sorted')}/c"
    layouts.write_sorted_files(customers.repartition(4), path, ["customer_id", "signup_date"])
    files = glob.glob(f"{_local(path)}/*.parquet")
    assert len(files) >= 2
    for f in files:
        rows = [(r[0], r[1] or dt.date.min) for r in spark.read.parquet(f).select("customer_id", "signup_date").collect()]
        assert _sorted(rows)
    assert spark.read.parquet(path).exceptAll(customers).count() == 0


def test_by_day_prunes_partitions(spark, sf001):
    folder = run_folder(spark, "test_by_day")
    ns = run_namespace("test_by_day")
    ensure_namespace(spark, ns, f"{folder}/db")
    layouts.save_table(Extracts(spark, sf001).customers, SPECS["customers"], f"{ns}.c", f"{folder}/c")
    dirs = [os.path.basename(d) for d in glob.glob(f"{_local(folder)}/c/signup_date=*")]
    assert "signup_date=__HIVE_DEFAULT_PARTITION__" in dirs
    day = spark.table(f"{ns}.c").where(F.col("signup_date").isNotNull()).first().signup_date
    q = spark.table(f"{ns}.c").where(F.col("signup_date") == F.lit(day))
    assert "PartitionFilters: [isnotnull(signup_date" in _plan(q)
    for f in glob.glob(f"{_local(folder)}/c/signup_date=*/*.parquet"):
        ids = [r[0] for r in spark.read.parquet(f).select("customer_id").collect()]
        assert ids == sorted(ids)


def test_bucketed_lookup_reads_one_bucket(spark, sf001):
    folder = run_folder(spark, "test_buckets")
    ns = run_namespace("test_buckets")
    ensure_namespace(spark, ns, f"{folder}/db")
    products = Extracts(spark, sf001).products
    layouts.save_table(products, SPECS["products"], f"{ns}.p", f"{folder}/p")
    files = glob.glob(f"{_local(folder)}/p/*.parquet")
    assert 1 <= len(files) <= 8
    pid = products.first().product_id
    # Spark prunes bucket files either way; with its automatic bucketed-scan
    # choice off, the plan reports the pruning.
    key = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        q = spark.table(f"{ns}.p").where(F.col("product_id") == pid)
        assert "SelectedBucketsCount: 1 out of 8" in _plan(q)
        assert q.count() == 1
    finally:
        spark.conf.set(key, previous)


def test_month_layout_one_file_per_bucket_and_pruning(spark, sf001):
    folder = run_folder(spark, "test_months")
    ns = run_namespace("test_months")
    ensure_namespace(spark, ns, f"{folder}/db")
    orders = Extracts(spark, sf001).orders
    layouts.save_table(orders, SPECS["orders"], f"{ns}.o", f"{folder}/o")
    for d in glob.glob(f"{_local(folder)}/o/order_month=*"):
        buckets = [os.path.basename(f).split("_")[-1].split(".")[0] for f in glob.glob(f"{d}/*.parquet")]
        assert len(buckets) == len(set(buckets)) <= 16
        for f in glob.glob(f"{d}/*.parquet"):
            rows = [(r[0] or dt.date.min, r[1], r[2]) for r in spark.read.parquet(f).select("order_date", "customer_id", "order_id").collect()]
            assert _sorted(rows)
    q = layouts.orders_between(spark, f"{ns}.o", dt.date(2026, 1, 5), dt.date(2026, 1, 20))
    assert "PartitionFilters: [isnotnull(order_month" in _plan(q)
    assert spark.table(f"{ns}.o").select(*orders.columns).exceptAll(orders).count() == 0


def test_export_round_trip_and_replace(spark, sf01):
    result = jobs.enriched_events(spark, sf01)
    path = f"{run_folder(spark, 'test_export')}/out"
    json_export.export_ndjson(result.limit(10), path)
    json_export.export_ndjson(result, path)
    back = json_export.read_ndjson(spark, path, result.schema)
    assert back.count() == result.count()
    assert back.exceptAll(result).count() == 0 and result.exceptAll(back).count() == 0
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{_local(path)}/*.json"))
    assert '"product_name":null' in text


def test_json_payloads_parse(spark, sf01):
    result = jobs.enriched_events(spark, sf01)
    for r in jobs.json_payloads(spark, sf01).limit(200).collect():
        obj = json.loads(r.payload, parse_float=Decimal)
        assert set(obj) == set(result.columns)
        assert obj["event_id"] == r.event_id
        dt.date.fromisoformat(obj["event_date"])


def test_validation_blocks_publishing(spark, sf001):
    events = Extracts(spark, sf001).events
    folder = run_folder(spark, "test_validate")
    json_export.export_ndjson(events, f"{folder}/staged")
    good = json_export.validate_by_batch(spark, events, f"{folder}/staged", f"{folder}/published")
    assert good.where(~F.col("valid")).count() == 0
    first = json_export.read_published(spark, f"{folder}/published", events.schema).count()
    assert first == events.count()
    short = events.limit(events.count() - 1)
    json_export.export_ndjson(short, f"{folder}/staged2")
    bad = json_export.validate_by_batch(spark, events, f"{folder}/staged2", f"{folder}/published")
    assert bad.where(~F.col("valid")).count() >= 1
    assert json_export.read_published(spark, f"{folder}/published", events.schema).count() == first


def test_failed_export_keeps_earlier_one(spark, sf001, monkeypatch):
    result = jobs.purchase_order_details(spark, sf001)
    folder = run_folder(spark, "test_publish")
    json_export.export_validated(spark, result, f"{folder}/s1", f"{folder}/pub")
    before = json_export.read_published(spark, f"{folder}/pub", result.schema).count()
    assert before == result.count()
    original = json_export.read_ndjson
    monkeypatch.setattr(json_export, "read_ndjson", lambda s, p, sc: original(s, p, sc).limit(0))
    with pytest.raises(json_export.ExportRejected):
        json_export.export_validated(spark, result.union(result), f"{folder}/s2", f"{folder}/pub")
    monkeypatch.undo()
    assert json_export.read_published(spark, f"{folder}/pub", result.schema).count() == before

    json_export.export_ndjson(result, f"{folder}/s3")
    broken = F.when(F.col("status").isNotNull(), F.raise_error(F.lit("disk full")).cast("string"))
    monkeypatch.setattr(json_export, "read_ndjson", lambda s, p, sc: original(s, p, sc).withColumn("status", broken))
    with pytest.raises(Exception, match="disk full"):
        json_export.publish(spark, f"{folder}/s3", f"{folder}/pub", result.schema)
    monkeypatch.undo()
    assert json_export.read_published(spark, f"{folder}/pub", result.schema).count() == before
    json_export.publish(spark, f"{folder}/s3", f"{folder}/pub", result.schema)
    assert json_export.read_published(spark, f"{folder}/pub", result.schema).count() == before


def test_compaction_keeps_rows_and_reduces_files(spark, sf001):
    events = Extracts(spark, sf001).events
    parts = ["event_year", "event_month", "event_day"]
    path = f"{run_folder(spark, 'test_compact')}/events"
    events.repartition(6).write.partitionBy(*parts).parquet(path)
    local = _local(path)
    before = {d: len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{local}/*/*/*")}
    selected = (F.col("event_year") == 2026) & (F.col("event_month") == 1)
    layouts.compact_partitions(spark, path, parts, selected, 500_000, f"{run_folder(spark, 'test_compact_stage')}/s")
    after = {d: len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{local}/*/*/*")}
    for d, n in before.items():
        if "event_year=2026/event_month=1/" in d + "/":
            assert after[d] == 1 <= n
        else:
            assert after[d] == n
    back = spark.read.parquet(path).select(*events.columns)
    assert back.count() == events.count() and back.exceptAll(events).count() == 0


def test_compaction_fills_files_exactly(spark):
    folder = run_folder(spark, "test_compact_exact")
    rows = spark.range(1000).selectExpr("id", "IF(id < 900, 1, 2) AS part")
    rows.repartition(5).write.partitionBy("part").parquet(f"{folder}/t")
    before = glob.glob(f"{_local(folder)}/t/part=2/*.parquet")
    done = layouts.compact_partitions(spark, f"{folder}/t", ["part"], F.col("part") == 1, 450, f"{folder}/one")
    assert [tuple(r) for r in done.collect()] == [(1, 900, 5)]
    sizes = [spark.read.parquet(f).count() for f in glob.glob(f"{_local(folder)}/t/part=1/*.parquet")]
    assert sizes == [450, 450] and before == glob.glob(f"{_local(folder)}/t/part=2/*.parquet")
    assert layouts.compact_partitions(spark, f"{folder}/t", ["part"], F.col("part") == 1, 450, f"{folder}/two").isEmpty()
    assert sorted(r.id for r in spark.read.parquet(f"{folder}/t").collect()) == list(range(1000))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (0, 1, 2, 0, 1), (1, 0, 2, 2)])
def test_merge_result_does_not_depend_on_batch_order(spark, order):
    folder = run_folder(spark, "test_batches")
    ns = run_namespace("test_batches")
    ensure_namespace(spark, ns, f"{folder}/db")
    day, later = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    schema = "product_id bigint, tenant_id string, product_name string, category string, price decimal(10,2), updated_at timestamp_ntz"
    # Made-up products for the test: versions that share their update time.
    table = f"{ns}.products"
    merge.original_rows(
        spark.createDataFrame([(1, "t", "old", "c", Decimal("9.00"), day), (2, "t", "same", "c", None, day)], schema)
    ).write.option("path", f"{folder}/products").saveAsTable(table)
    batches = [
        [(1, "t", "first", "c", Decimal("8.00"), day, day)],
        [(1, "t", "second", "c", Decimal("1.00"), day, later)],
        [(3, "t", "new", "c", None, None, day)],
    ]
    for i in order:
        changes = spark.createDataFrame(batches[i], schema + ", extracted_at timestamp_ntz")
        merge.merge_into_table(
            spark, table, changes, merge.PRODUCT_KEY, merge.PRODUCT_COLUMNS, merge.product_precedence(),
            f"{folder}/versions",
        )
    assert sorted((r.product_id, r.product_name) for r in spark.table(table).collect()) == [
        (1, "second"), (2, "same"), (3, "new"),
    ]


def test_merge_moves_rows_without_stale_copies(spark):
    folder = run_folder(spark, "test_merge")
    ns = run_namespace("test_merge")
    ensure_namespace(spark, ns, f"{folder}/db")
    schema = "order_id bigint, tenant_id string, customer_id bigint, order_ts timestamp_ntz, order_date date, status string, total_amount decimal(12,2), updated_at timestamp_ntz"
    # Made-up orders for the test: one moves to another month, one leaves the
    # NULL-date partition empty, and the same order id appears under a second tenant.
    rows = [
        (1, "t1", 10, None, dt.date(2026, 1, 5), "PAID", Decimal("5.00"), None),
        (2, "t1", 11, None, dt.date(2026, 2, 5), "PAID", Decimal("7.00"), None),
        (3, "t1", 12, None, None, None, None, None),
    ]
    table = f"{ns}.orders"
    spark.createDataFrame(rows, schema).withColumn("order_month", F.trunc("order_date", "MM")).write.partitionBy(
        "order_month"
    ).option("path", f"{folder}/orders").saveAsTable(table)
    change_schema = schema + ", extracted_at timestamp_ntz"
    t = dt.datetime(2026, 3, 1)
    changes = spark.createDataFrame(
        [
            (1, "t1", 10, None, dt.date(2026, 2, 9), "SHIPPED", Decimal("5.00"), t, t),
            (1, "t1", 10, None, dt.date(2026, 2, 9), "SHIPPED", Decimal("5.00"), t, t),
            (3, "t1", 12, None, dt.date(2026, 2, 1), "PAID", Decimal("1.00"), t, t),
            (None, "t1", 13, None, dt.date(2026, 2, 1), "PAID", Decimal("1.00"), t, t),
            (2, "t2", 99, None, dt.date(2026, 1, 1), "PENDING", None, t, t),
        ],
        change_schema,
    )
    result = merge.merge_into_table(
        spark, table, changes, merge.ORDER_KEY, [*merge.ORDER_COLUMNS, "updated_at"],
        merge.order_precedence(), f"{folder}/versions", "order_month", "trunc(order_date, 'MM')",
    )
    assert result.rejected == 1
    got = sorted((r.tenant_id, r.order_id, r.status, r.order_date) for r in spark.table(table).collect())
    assert got == [
        ("t1", 1, "SHIPPED", dt.date(2026, 2, 9)),
        ("t1", 2, "PAID", dt.date(2026, 2, 5)),
        ("t1", 3, "PAID", dt.date(2026, 2, 1)),
        ("t2", 2, "PENDING", dt.date(2026, 1, 1)),
    ]
    again = merge.merge_into_table(
        spark, table, changes, merge.ORDER_KEY, [*merge.ORDER_COLUMNS, "updated_at"],
        merge.order_precedence(), f"{folder}/versions", "order_month", "trunc(order_date, 'MM')",
    )
    assert again.rejected == 1
    assert sorted((r.tenant_id, r.order_id, r.status, r.order_date) for r in spark.table(table).collect()) == got
