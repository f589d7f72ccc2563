"""Daily product sales and the changed-date logic."""

from __future__ import annotations

from medallion.operators import sales
from tests.helpers import NOW, day, silver, silver_row


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_cancelled_orders_count_in_orders_and_average_but_not_revenue(spark):
    s = silver(spark, [silver_row("A", amount=10.0, status="PAID"), silver_row("B", amount=30.0, status="CANCELLED")])
    r = one(sales.daily_product_sales(s, NOW))
    assert (r["orders"], r["revenue"], r["avg_order_value"], r["cancelled_orders"]) == (2, 10.0, 20.0, 1)


def test_null_status_is_neither_revenue_nor_cancelled(spark):
    r = one(sales.daily_product_sales(silver(spark, [silver_row("A", status=None)]), NOW))
    assert (r["orders"], r["revenue"], r["cancelled_orders"]) == (1, 0.0, 0)


def test_status_variants_count_as_revenue(spark):
    s = silver(spark, [silver_row("A", status="cancelled"), silver_row("B", status=" CANCELLED")])
    r = one(sales.daily_product_sales(s, NOW))
    assert (r["revenue"], r["cancelled_orders"]) == (20.0, 0)


def test_average_rounds_half_up_exactly(spark):
    up = silver(spark, [silver_row("A", amount=1.0), silver_row("B", amount=1.01)])
    down = silver(spark, [silver_row("A", amount=-1.0), silver_row("B", amount=-1.01)])
    assert one(sales.daily_product_sales(up, NOW))["avg_order_value"] == 1.01
    assert one(sales.daily_product_sales(down, NOW))["avg_order_value"] == -1.01


def test_null_product_is_its_own_group(spark):
    s = silver(spark, [silver_row("A", product_id=None), silver_row("B", product_id=None), silver_row("C", product_id=1)])
    got = sorted((r["product_id"] is None, r["orders"]) for r in sales.daily_product_sales(s, NOW).collect())
    assert got == [(False, 1), (True, 2)]


def test_changed_dates_have_no_upper_bound(spark):
    s = silver(spark, [
        silver_row("A", order_date="2025-01-01", updated_at="2025-01-02 00:00:00"),
        silver_row("B", order_date="2025-01-03", updated_at="2025-01-04 00:00:00"),
        silver_row("C", order_date="2025-01-03", updated_at="2025-01-01 00:00:00"),
    ])
    def dates(d):
        return sorted(r[0] for r in sales.changed_order_dates(s, d).collect())

    assert dates(day("2024-12-01")) == [day("2025-01-01"), day("2025-01-03")]
    assert dates(day("2025-01-04")) == [day("2025-01-03")]
    assert dates(day("2025-02-01")) == []
    assert sales.changed_date_rows(s, day("2025-01-04")).count() == 2


def test_run_dates_may_be_given_as_text(spark):
    s = silver(spark, [silver_row("A", order_date="2025-01-03", updated_at="2025-01-04 00:00:00")])
    assert sales.changed_order_dates(s, "2025-01-04").count() == 1
    assert sales.changed_order_dates(s, "2025-01-05").count() == 0
