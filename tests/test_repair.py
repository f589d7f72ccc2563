"""Repairing silver: one sound row stays per order, gold follows, and a second repair finds nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from medallion import schemas
from medallion.operators import quality
from medallion.plans import jobs
from medallion.sources.tables import Warehouse, new_work_dir

NOW = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _row(order, customer, amount, day, updated=1):
    placed = dt.datetime(2025, 1, day, 12, tzinfo=dt.timezone.utc)
    updated_at = dt.datetime(2025, 2, updated, tzinfo=dt.timezone.utc)
    return (order, customer, 5, 1, amount, amount, "NEW", placed, placed.date(), updated_at)


def test_repair_keeps_sound_rows_and_corrects_gold(spark):
    names = "order_id customer_id product_id quantity unit_price amount status order_ts order_date updated_at".split()
    rows = [
        _row("a", 1, 10.0, 1),
        _row("b", 1, 20.0, 2, updated=1),
        _row("b", 1, 30.0, 3, updated=2),
        _row("b", 1, -1.0, 3, updated=3),  # newer, but unsound
        _row("c", 1, 40.0, 3),
        _row("c", 1, 40.0, 3),
        _row(None, 1, 50.0, 4),
        _row("d", None, 60.0, 4),
    ]
    types = {field.name: field.dataType.simpleString() for field in schemas.SILVER.fields}
    silver = spark.createDataFrame(rows, ", ".join(f"{name} {types[name]}" for name in names))
    wh = Warehouse(spark, new_work_dir(spark, "repair"))
    wh.replace_all(schemas.SILVER_ORDERS, silver)
    wh.ensure_all()
    jobs.rebuild_gold(wh, NOW)

    removed = jobs.repair_silver(wh, NOW)
    assert sorted(row.check for row in removed.collect()) == [
        "silver amount >= 0",
        "silver no null keys",
        "silver no null keys",
        "silver order_id unique",
        "silver order_id unique",
    ]
    kept = wh.read(schemas.SILVER_ORDERS).orderBy("order_id").collect()
    assert [(row.order_id, row.amount) for row in kept] == [("a", 10.0), ("b", 30.0), ("c", 40.0)]
    gold = wh.read(schemas.GOLD_DAILY_PRODUCT_SALES).orderBy("order_date").collect()
    assert [(row.order_date.day, row.revenue) for row in gold] == [(1, 10.0), (3, 70.0)]
    assert jobs.repair_silver(wh, NOW).isEmpty()
    recorded = jobs.removed_orders(wh)
    assert recorded.drop("removed_at").exceptAll(removed).isEmpty() and recorded.count() == 5


def test_a_repair_that_stopped_records_removed_rows_once_and_ends_with_the_gate(spark, monkeypatch):
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schemas.SILVER.fields)
    silver = spark.createDataFrame([_row("a", 1, 10.0, 1), _row("a", 1, 20.0, 2), _row(None, 1, 5.0, 3)], types)
    wh = Warehouse(spark, new_work_dir(spark, "repair"))
    wh.ensure_all()
    wh.replace_all(schemas.SILVER_ORDERS, silver)
    jobs.rebuild_gold(wh, NOW)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "apply_swap", stop)
        with pytest.raises(RuntimeError):
            jobs.repair_silver(wh, NOW)
    assert jobs.removed_orders(wh).count() == 2
    with pytest.raises(quality.QualityGateFailed) as gate:
        jobs.repair_silver(wh, NOW, ds=dt.date(2025, 1, 1))
    assert set(gate.value.failed) == {quality.BRONZE_HAS_ROWS, quality.QUARANTINE_RATIO}  # there is no bronze here
    assert jobs.removed_orders(wh).count() == 2
    assert wh.read(schemas.SILVER_ORDERS).count() == 1
    assert wh.read(schemas.GOLD_DAILY_PRODUCT_SALES).select("revenue").collect() == [(20.0,)]


def test_generated_orders_replace_only_dates_without_a_path(spark):
    wh = Warehouse(spark, new_work_dir(spark, "generate"))
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    jobs.land_bronze(wh, first, jobs.generate_orders(spark, first, 3), NOW, jobs.SYNTHETIC_SOURCE)
    jobs.land_bronze(wh, second, jobs.generate_orders(spark, second, 3), NOW, "orders/")
    assert jobs.regenerate_bronze(wh, NOW, seed=1, rows_per_date=5) == [first]
    once = sorted(map(tuple, wh.read(schemas.BRONZE_ORDERS).collect()))
    assert [row[0] for row in once] == [f"20250101-{i}" for i in range(5)] + [f"20250102-{i}" for i in range(3)]
    jobs.regenerate_bronze(wh, NOW, seed=1, rows_per_date=5)
    assert sorted(map(tuple, wh.read(schemas.BRONZE_ORDERS).collect())) == once
