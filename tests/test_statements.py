from helpers import assert_same_rows, assert_schema, duck_rows

from tidewater import jobs
from tidewater.plans import reports, statements


def test_sql_file_query_equals_daily_summary(spark, sf01):
    df = jobs.sql_file_query(spark, sf01)
    assert df.schema == jobs.daily_event_summary(spark, sf01).schema
    assert_same_rows(df, duck_rows(sf01, reports.DAILY_EVENT_SUMMARY_CHECK_SQL))


def test_statement_file_is_read_on_every_run(spark, tmp_path):
    path = tmp_path / "q.sql"
    path.write_text("  SELECT :year AS y  \n", encoding="utf-8")
    assert statements.run_statement(spark, path, {"year": 2026}).collect()[0].y == 2026
    path.write_text("SELECT :year + 1 AS y", encoding="utf-8")
    assert statements.run_statement(spark, path, {"year": 2026}).collect()[0].y == 2027


def test_report_suite_runs_all_four(spark, sf01):
    df = jobs.report_suite(spark, sf01)
    assert_schema(df, "report string, row string")
    counts = {r.report: r["count"] for r in df.groupBy("report").count().collect()}
    assert counts["daily_event_summary"] == jobs.daily_event_summary(spark, sf01).count()
    assert counts["enriched_events"] == jobs.enriched_events(spark, sf01).count()
    assert counts["purchase_order_details"] == jobs.purchase_order_details(spark, sf01).count()
    assert counts["customer_revenue"] == jobs.customer_revenue(spark, sf01).count()


def test_preview_limit_returns_stored_rows(spark, odd):
    df = jobs.preview_limit(spark, odd)
    rows = df.collect()
    assert len(rows) == 20
    stored = spark.read.parquet(f"{odd}/shop_events.parquet")
    assert df.columns == stored.columns
    assert df.exceptAll(stored).count() == 0


def test_statement_runs_against_one_tenant_namespace(spark, tmp_path):
    from tidewater.session import ensure_namespace, run_folder, run_namespace

    folder = run_folder(spark, "test_tenant_ns")
    path = tmp_path / "count.sql"
    path.write_text("SELECT COUNT(*) AS n, SUM(amount) AS total FROM events WHERE event_year = :year")
    totals = {}
    # Made-up event rows of two tenants, for the test.
    for tenant, rows in {"a": [(2026, 1.0), (2026, 2.0)], "b": [(2026, 10.0), (2025, 5.0)]}.items():
        ns = run_namespace(f"tenant_{tenant}")
        ensure_namespace(spark, ns, f"{folder}/{ns}")
        spark.createDataFrame(rows, "event_year int, amount double").write.option(
            "path", f"{folder}/{ns}/events"
        ).saveAsTable(f"{ns}.events")
        r = statements.run_for_namespace(spark, path, ns, {"year": 2026}).collect()[0]
        totals[tenant] = (r.n, r.total)
    assert totals == {"a": (2, 3.0), "b": (1, 10.0)}
