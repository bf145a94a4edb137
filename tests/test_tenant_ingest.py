from helpers import assert_same_rows, assert_schema, duck_rows
from pyspark.sql import functions as F

from tidewater import jobs
from tidewater.ingest import tenants
from tidewater.session import run_folder, run_namespace
from tidewater.sources.extracts import Extracts


def test_tenant_ingest_audit_and_rerun(spark, sf01):
    df = jobs.tenant_ingest(spark, sf01)
    assert_schema(
        df,
        "tenant_id string, table_name string, extracted_rows bigint, loaded_rows bigint, "
        "min_key timestamp_ntz, max_key timestamp_ntz, new_watermark timestamp_ntz",
    )
    assert_same_rows(df, duck_rows(sf01, tenants.TENANT_INGEST_CHECK_SQL))


def test_tenant_ingest_rerun_is_stable(spark, sf01):
    x = Extracts(spark, sf01)
    feeds = [
        tenants.order_feed(x.order_updates, x.orders),
        tenants.product_feed(x.product_updates, x.products),
    ]
    root = run_folder(spark, "tenant_ingest_rerun")
    prefix = f"{run_namespace('rerun')}_"
    args = (spark, x.tenant_sources, feeds, jobs.INGEST_HIGH, "b1", jobs.INGEST_AT, root, prefix)
    first = sorted(map(tuple, tenants.tenant_ingest(*args).collect()))
    marks = sorted(map(tuple, tenants.watermark_state(spark, f"{root}/watermarks", x.tenant_sources).collect()))
    again = sorted(map(tuple, tenants.tenant_ingest(*args).collect()))
    assert first == again
    assert sorted(map(tuple, tenants.watermark_state(spark, f"{root}/watermarks", x.tenant_sources).collect())) == marks


def test_nothing_enabled_gives_an_empty_audit(spark, sf001):
    x = Extracts(spark, sf001)
    feeds = [tenants.order_feed(x.order_updates, x.orders)]
    root, prefix = run_folder(spark, "tenant_ingest_none"), f"{run_namespace('none')}_"
    audit = tenants.tenant_ingest(
        spark, x.tenant_sources.withColumn("enabled", F.lit(False)), feeds, jobs.INGEST_HIGH, "b1", jobs.INGEST_AT, root, prefix
    )
    assert audit.count() == 0


def test_watermarks_advance_after_the_merge_and_outlive_the_run(spark, sf001, monkeypatch):
    home = run_folder(spark, "test_watermarks")
    first = sorted(map(tuple, jobs.advance_watermark(spark, sf001, home, "one").collect()))
    read, state = [], tenants.watermark_state
    monkeypatch.setattr(tenants, "watermark_state", lambda *args: read.append(state(*args)) or read[-1])
    assert sorted(map(tuple, jobs.advance_watermark(spark, sf001, home, "two").collect())) == first
    assert set(first) <= set(map(tuple, read[0].collect()))
