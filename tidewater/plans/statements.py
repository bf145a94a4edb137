"""Stored SQL statements: report text kept in files, run with named parameters.

Statements refer to tables by plain name (``events``, ``orders``, ...), so the
same text runs against any namespace or set of registered views. The file is
read on every run, so editing it changes the next result.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATEMENT_DIR = Path(__file__).resolve().parent.parent / "sql"

REPORT_STATEMENTS = (
    "daily_event_summary",
    "enriched_events",
    "purchase_order_details",
    "customer_revenue",
)


def statement_path(name: str) -> Path:
    return STATEMENT_DIR / f"{name}.sql"


def read_statement(path: str | Path) -> str:
    """The statement text, read as UTF-8, without surrounding white space."""
    return Path(path).read_text(encoding="utf-8").strip()


def run_statement(
    spark: SparkSession, path: str | Path, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run the SQL statement stored at ``path`` with named ``params``."""
    return spark.sql(read_statement(path), args=dict(params or {}))


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Make each DataFrame visible to statements under its plain table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def report_parameters(year: int, first_month: int, last_month: int, month: int) -> dict[str, dict[str, int]]:
    """The parameters of each report statement; see ``run_reports``."""
    span = {"year": year, "first_month": first_month, "last_month": last_month}
    return {
        "daily_event_summary": span,
        "enriched_events": {"year": year, "month": month},
        "purchase_order_details": span,
        "customer_revenue": {"year": year},
    }


def run_reports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    year: int,
    first_month: int,
    last_month: int,
    month: int,
) -> dict[str, DataFrame]:
    """Run the four stored report statements over ``tables``; one result each.

    ``first_month`` to ``last_month`` is the span of the summary and of the
    purchase details, ``month`` that of the enriched events.
    """
    register_tables(tables)
    params = report_parameters(year, first_month, last_month, month)
    return {name: run_statement(spark, statement_path(name), params[name]) for name in REPORT_STATEMENTS}


def results_as_json(results: Mapping[str, DataFrame]) -> DataFrame:
    """All results in one frame: the report name and each row as a JSON object."""
    parts = [
        df.select(
            F.lit(name).alias("report"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
        for name, df in results.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_for_namespace(
    spark: SparkSession, path: str | Path, namespace: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a stored statement with the namespace's tables under their plain names.

    The statement runs in a session of its own whose current namespace is
    ``namespace``. That session has no temporary views, so a plain name can only mean
    the namespace's own table, and runs for several namespaces do not disturb each other.
    """
    own = spark.newSession()
    own.catalog.setCurrentDatabase(namespace)
    return run_statement(own, path, params)
