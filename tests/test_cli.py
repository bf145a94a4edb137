from tidewater.__main__ import job_names, main


def test_every_job_is_listed():
    names = job_names()
    assert "purchase_order_details" in names and "tenant_ingest" in names
    assert len(names) >= 60


def test_cli_writes_result(spark, sf001, tmp_path):
    out = tmp_path / "summary"
    assert main(["daily_event_summary", sf001, "--out", str(out), "--no-cluster-settings"]) == 0
    assert spark.read.parquet(str(out)).count() == spark.read.parquet(str(out)).distinct().count() > 0
