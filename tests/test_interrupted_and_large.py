"""Runs that stop between silver and gold, amounts of any size, orders generated in many tasks, and scans for replaced orders."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from medallion import schemas
from medallion.operators import sales
from medallion.plans import jobs
from medallion.sources.generate import generate_orders
from medallion.sources.tables import Warehouse
from medallion.streaming import silver as silver_stream
from tests.helpers import NOW, bronze, day, order, silver_row
from tests.helpers import silver as silver_rows

D1, D2, D3 = day("2025-01-01"), day("2025-01-02"), day("2025-01-03")


def land(wh, ds, rows):
    return jobs.land_bronze(wh, ds, bronze(wh.spark, rows).drop("ingest_ds", "_ingested_at", "_source"), NOW, "test")


def figures(gold):
    return sorted(tuple(row)[:7] for row in gold.collect())


def with_a_moved_order(wh):
    """Silver and gold know order A on the first date; then a load moves it to the third."""
    land(wh, D1, [order("A", order_ts="2025-01-01 10:00:00"), order("B", order_ts="2025-01-01 11:00:00")])
    built = jobs.build_silver(wh, D1, NOW)
    jobs.refresh_gold(wh, D1, NOW, also=built.touched_dates)
    land(wh, D2, [order("A", order_ts="2025-01-03 10:00:00", ingest_ds="2025-01-02")])


def test_gold_is_right_after_a_stop_between_silver_and_gold(spark, workdir):
    wh = Warehouse(spark, workdir)
    with_a_moved_order(wh)
    jobs.build_silver(wh, D2, NOW)
    # The run stopped here. The next one finds order A where it is now, and no trace of its old date.
    again = Warehouse(spark, workdir)
    built = jobs.build_silver(again, D2, NOW)
    assert D1 not in built.touched_dates
    late = day("2025-06-01")  # nothing has changed since
    assert jobs.refresh_gold(again, late, NOW, also=built.touched_dates) == [D1, D3]
    whole = sales.daily_product_sales(again.read(schemas.SILVER_ORDERS), NOW)
    assert figures(again.read(schemas.GOLD_DAILY_PRODUCT_SALES)) == figures(whole)
    assert jobs.refresh_gold(again, late, NOW) == []


def test_the_stream_pays_what_a_stopped_batch_owes(spark, workdir, monkeypatch):
    wh = Warehouse(spark, workdir)
    with_a_moved_order(wh)
    batch = wh.scan_partition(schemas.BRONZE_ORDERS, D2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "refresh_gold_dates", stop)
        with pytest.raises(RuntimeError):
            silver_stream._upsert_batch(wh, refresh_gold=True)(batch, 0)
    silver_stream._upsert_batch(wh, refresh_gold=True)(batch, 0)
    whole = sales.daily_product_sales(wh.read(schemas.SILVER_ORDERS), NOW)
    assert figures(wh.read(schemas.GOLD_DAILY_PRODUCT_SALES)) == figures(whole)


def test_prices_of_any_size_pass_through_silver_gold_and_the_gate(spark, workdir):
    wh = Warehouse(spark, workdir)
    prices = [1e12, 1e20, 1e21, 1e300]
    rows = [order(f"O{i}", product_id=i, unit_price=price, quantity=3) for i, price in enumerate(prices)]
    land(wh, D1, rows + [order("P", product_id=0, unit_price=0.1), order("Q", product_id=9, unit_price=0.1)])
    built = jobs.build_silver(wh, D1, NOW)
    jobs.refresh_gold(wh, D1, NOW, also=built.touched_dates)
    gold = {row.product_id: (row.revenue, row.avg_order_value) for row in wh.read(schemas.GOLD_DAILY_PRODUCT_SALES).collect()}
    assert gold == {0: (3e12 + 0.1, 1.50000000000005e12), 1: (3e20, 3e20), 2: (3e21, 3e21), 3: (3e300, 3e300), 9: (0.1, 0.1)}
    assert all(passed for _, _, passed in jobs.run_quality_gate(wh, D1))


def test_generated_orders_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    values = generate_orders(spark, D1, 9000, seed=4).collect()
    assert generate_orders(spark, D1, 9000, seed=4).select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(type(spark), "range", lambda self, n: type(self).createDataFrame(self, [(i,) for i in range(n)], "id long").coalesce(1))
    assert generate_orders(spark, D1, 9000, seed=4).collect() == values
    assert {row.customer_id for row in values} == set(range(500)) and {row.quantity for row in values} == {1, 2, 3, 4, 5}
    assert 1 <= min(row.unit_price for row in values) < 1.2 and 100.8 < max(row.unit_price for row in values) <= 101
    hours = {row.order_ts.astimezone(dt.timezone.utc).hour for row in values}
    assert hours == set(range(24))


def test_the_search_for_replaced_orders_filters_the_scan(spark, workdir):
    wh = Warehouse(spark, workdir)
    wh.replace_all(schemas.SILVER_ORDERS, silver_rows(spark, [silver_row(f"202501{d:02d}-{i}") for d in range(1, 31) for i in range(20)]))
    ids = spark.createDataFrame([("20250107-3",), (" 20250107-3",), ("20250109-1",), (None,)], "order_id string")
    near = jobs.near_ids(wh.read(schemas.SILVER_ORDERS), ids)
    assert near.join(ids, "order_id", "left_semi").count() == 2
    assert near.count() < 60
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_id, 202501" in plan.split("PushedFilters")[1]
    assert jobs.near_ids(wh.read(schemas.SILVER_ORDERS), ids.limit(0)).count() == 0
