"""Comparing Spark results with DuckDB statements of the same result."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
from decimal import Decimal

import duckdb


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with one view per Parquet file of ``tables_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in tuple(r)) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck: list[tuple]) -> None:
    """Equal as multisets of rows (order-insensitive), values exact."""
    got = normalized(spark_df.collect())
    want = normalized(duck)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != {w}"


def assert_schema(df, spec: str) -> None:
    """``spec`` lists 'name type' pairs as Spark prints simple strings."""
    parts = re.split(r",\s*(?![^()]*\))", spec)
    want = [tuple(part.strip().split(" ", 1)) for part in parts]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == want, f"{got} != {want}"
