"""The data-quality checks and the gate."""

from __future__ import annotations

import pytest

from medallion.operators import quality, sales
from tests.helpers import NOW, bronze, day, order, silver, silver_row

DS = day("2025-01-01")


def by_name(df):
    return {r["check_name"]: (r["observed"], r["passed"]) for r in df.collect()}


def test_exactly_five_percent_quarantined_fails(spark):
    rows = [order(f"O{i}") for i in range(95)] + [order(f"B{i}", quantity=0) for i in range(5)]
    got = by_name(quality.check_quarantine_ratio(bronze(spark, rows), DS))
    assert got == {"quarantine < 5% of bronze": (0.05, False)}
    rows = [order(f"O{i}") for i in range(96)] + [order(f"B{i}", quantity=0) for i in range(4)]
    assert by_name(quality.check_quarantine_ratio(bronze(spark, rows), DS))["quarantine < 5% of bronze"][1]


def test_empty_date_fails_with_no_ratio(spark):
    got = by_name(quality.check_quarantine_ratio(bronze(spark, [order()]), day("2025-02-01")))
    assert got == {"quarantine < 5% of bronze": (None, False)}
    assert by_name(quality.check_partition_has_rows(bronze(spark, []), DS)) == {"bronze has rows for ds": (0.0, False)}


def test_silver_checks(spark):
    s = silver(spark, [silver_row("A"), silver_row("A"), silver_row(None), silver_row("B", customer_id=None, amount=-1.0),
                       silver_row("C", amount=0.0)])
    got = by_name(quality.silver_checks(s))
    assert got["silver order_id unique"] == (2.0, False)
    assert got["silver no null keys"] == (2.0, False)
    assert got["silver amount >= 0"] == (1.0, False)


def test_revenue_gap_of_exactly_one_fails(spark):
    s = silver(spark, [silver_row("A", amount=10.0)])
    gold = spark.createDataFrame([(day("2025-01-01"), 1, 1, 1, 11.0, 10.0, 0, NOW)], sales.daily_product_sales(s, NOW).schema)
    got = by_name(quality.gold_checks(gold, s))
    assert got["gold revenue reconciles with silver"] == (1.0, False)
    assert got["gold not empty"] == (1.0, True)
    assert by_name(quality.gold_checks(sales.daily_product_sales(s, NOW), s))["gold revenue reconciles with silver"] == (0.0, True)


def test_gate_reports_all_seven_then_names_every_failure(spark):
    b = bronze(spark, [order("A")])
    s = silver(spark, [silver_row("A"), silver_row("A")])
    report = quality.quality_report(b, s, sales.daily_product_sales(s, NOW), day("2025-03-01"))
    rows = report.collect()
    assert [r["check_name"] for r in rows] == list(quality.GATE_CHECKS)
    assert all(r["passed"] is not None for r in rows)
    with pytest.raises(quality.QualityGateFailed) as failed:
        quality.enforce(report)
    assert failed.value.failed == ["bronze has rows for ds", "silver order_id unique", "quarantine < 5% of bronze"]
