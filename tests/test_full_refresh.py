import pytest

from tidewater.model import CUSTOMERS, EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS
from tidewater.session import run_folder, run_namespace
from tidewater.sinks import layouts
from tidewater.sources.csv_load import read_csv_with_schema

# Made-up rows for the test, one or two per table, with NULLs and a quoted comma.
FILES = {
    "customers": "customer_id,customer_name,signup_date,region\n1,\"Doe, Ann\",2026-01-02,EU\n2,,,NA\n",
    "products": "product_id,product_name,category,price,updated_at\n10,Lamp,HOME,12.50,2026-01-01 10:00:00\n",
    "orders": "order_id,customer_id,order_ts,order_date,status,total_amount\n100,1,2026-01-03 09:30:00.250000,2026-01-03,PAID,12.50\n100,1,2026-01-03 09:30:00.250000,2026-01-03,PAID,12.50\n",
    "order_items": "order_item_id,order_id,product_id,order_date,qty,unit_price\n1000,100,10,2026-01-03,1,12.50\n",
    "events": "event_id,customer_id,product_id,order_id,session_id,event_type,event_ts,event_date,event_year,event_month,event_day,quantity,amount\n"
    "5,1,10,100,s1,PURCHASE,2026-01-03 09:31:00,2026-01-03,2026,1,3,1,12.50\n6,2,,,s2,PRODUCT_VIEW,2026-01-04 08:00:00,2026-01-04,2026,1,4,,\n",
}
SCHEMAS = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS, "order_items": ORDER_ITEMS, "events": EVENTS}


def _write(folder, overrides=None):
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    import os

    for name, text in {**FILES, **(overrides or {})}.items():
        os.makedirs(f"{local}/{name}", exist_ok=True)
        with open(f"{local}/{name}/part.csv", "w", encoding="utf-8") as fh:
            fh.write(text)


def _load(spark, folder, ns, root):
    frames = {t: read_csv_with_schema(spark, f"{folder}/{t}", SCHEMAS[t]) for t in FILES}
    return layouts.full_refresh(spark, frames, ns, f"{root}/catalog")


def test_full_refresh_loads_rerun_and_rejects_bad_files(spark):
    root = run_folder(spark, "test_full_refresh")
    ns = run_namespace("test_full_refresh")
    good = f"{root}/good"
    _write(good)
    names = _load(spark, good, ns, root)
    counts = {t: spark.table(n).count() for t, n in names.items()}
    assert counts == {"customers": 2, "products": 1, "orders": 2, "order_items": 1, "events": 2}
    assert spark.table(names["customers"]).where("customer_name = 'Doe, Ann'").count() == 1
    _load(spark, good, ns, f"{root}/again")
    assert {t: spark.table(n).count() for t, n in names.items()} == counts

    bad = f"{root}/bad"
    _write(bad, {"order_items": FILES["order_items"] + "1001,100,10,2026-01-03,x,1.00\n"})
    with pytest.raises(Exception):
        _load(spark, bad, ns, f"{root}/bad_run")
    assert {t: spark.table(n).count() for t, n in names.items()} == counts


def test_a_refresh_that_stops_loses_nothing_and_is_finished_by_the_next(spark, monkeypatch):
    root, ns = run_folder(spark, "test_refresh_stop"), run_namespace("test_refresh_stop")
    _write(f"{root}/old")
    names = _load(spark, f"{root}/old", ns, root)
    old = {t: spark.table(n).count() for t, n in names.items()}
    _write(f"{root}/new", {"customers": FILES["customers"] + "3,Bo,2026-01-02,EU\n"})

    # The last table's write fails: all old tables stay.
    with monkeypatch.context() as patch:
        clustered = layouts.clustered
        patch.setattr(layouts, "clustered", lambda df, spec: 1 / 0 if spec.name == "events" else clustered(df, spec))
        with pytest.raises(ZeroDivisionError):
            _load(spark, f"{root}/new", ns, root)
    assert {t: spark.table(n).count() for t, n in names.items()} == old

    # Stopped after everything was written, before the new tables took their places.
    with monkeypatch.context() as patch:
        finish, calls = layouts.finish_refresh, []
        patch.setattr(layouts, "finish_refresh", lambda *args: calls.append(1) or (finish(*args) if len(calls) == 1 else 1 / 0))
        with pytest.raises(ZeroDivisionError):
            _load(spark, f"{root}/new", ns, root)
    assert {t: spark.table(n).count() for t, n in names.items()} == old
    layouts.finish_refresh(spark, ns)
    assert {t: spark.table(n).count() for t, n in names.items()} == old | {"customers": old["customers"] + 1}
