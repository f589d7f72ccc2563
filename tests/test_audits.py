"""Audit reports: versions, repeats, late data, rule failures and the approximate distinct count."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from medallion.operators import audits
from tests.helpers import bronze, day, order, silver, silver_row


def test_dedupe_audit_counts_copies_and_superseded_versions(spark):
    rows = bronze(spark, [
        order("A"), order("A"), order("A"),
        order("A", quantity=2),
        order("B", customer_id=None), order("B", customer_id=None),
        order(None, customer_id=None),
        order("C", ingest_ds="2025-01-02", quantity=0),
    ])
    got = {r["ingest_ds"]: tuple(r)[1:] for r in audits.dedupe_audit(rows).collect()}
    assert got[day("2025-01-01")] == (7, 4, 1, 2, 3)
    assert got[day("2025-01-02")] == (1, 0, 0, 0, 0)


def test_order_versions(spark):
    rows = bronze(spark, [
        order("A", status="PAID", ingest_ds="2025-01-01", ingested_at="2025-01-01 23:00:00"),
        order("A", status=None, ingest_ds="2025-01-01", ingested_at="2025-01-01 23:00:00"),
        order("A", status="PAID", ingest_ds="2025-01-03", ingested_at="2025-01-03 23:00:00", quantity=0),
        order("B", order_ts="2025-01-01 10:00:00"),
        order("B", order_ts="2025-01-02 10:00:00", ingest_ds="2025-01-02"),
        order("C", quantity=0),
        order(None),
    ])
    got = {r["order_id"]: tuple(r)[1:] for r in audits.order_versions(rows).collect()}
    assert got["A"] == (3, 2, day("2025-01-01"), day("2025-01-03"), 2, True, False)
    assert got["B"] == (2, 2, day("2025-01-01"), day("2025-01-02"), 2, False, True)
    assert got["C"] == (1, 0, day("2025-01-01"), day("2025-01-01"), 1, False, False)
    assert None not in got


def test_late_arrivals_include_negative_lags(spark):
    rows = bronze(spark, [
        order("A", order_ts="2024-12-30 10:00:00"),
        order("A", order_ts="2024-12-30 10:00:00"),
        order("B", order_ts="2025-01-02 01:00:00"),
        order("C", order_ts="2025-01-01 00:00:00", quantity=0),
    ])
    got = sorted(tuple(r) for r in audits.late_arrivals_per_ingest_date(rows).collect())
    assert got == [(day("2025-01-01"), -1, 1, 1), (day("2025-01-01"), 2, 2, 1)]


def test_quarantine_reasons_count_every_failed_rule(spark):
    rows = bronze(spark, [order("A", quantity=None, customer_id=None), order("B", unit_price=-1.0), order("C")])
    got = sorted((r["rule"], r["failed_rows"]) for r in audits.quarantine_reasons(rows).collect())
    assert got == [("customer_id missing", 1), ("quantity missing", 1), ("unit_price negative", 1)]


def test_upsert_preview_classifies_against_every_silver_copy(spark):
    updates = silver(spark, [silver_row("A", quantity=2), silver_row("B"), silver_row("C")])
    current = silver(spark, [
        silver_row("A", quantity=1), silver_row("A", quantity=1),
        silver_row("B"), silver_row("B", order_date="2024-12-31"),
        silver_row("C", updated_at="2024-01-01 00:00:00"),
    ])
    got = {r["order_id"]: tuple(r)[1:4] for r in audits.upsert_preview(updates, current).collect()}
    assert got == {"A": ("update", 2, day("2025-01-01")), "B": ("update", 2, day("2024-12-31")),
                   "C": ("unchanged", 1, day("2025-01-01"))}
    new = silver(spark, [silver_row("Z")])
    assert [tuple(r) for r in audits.upsert_preview(new, current).collect()] == [("Z", "insert", 0, None, day("2025-01-01"))]


def test_approximate_distinct_orders_are_within_five_percent(spark):
    from tests.conftest import tables_root

    for folder in ("sf0.1", "odd"):
        b = spark.read.parquet(os.path.join(tables_root(), folder, "bronze_orders.parquet"))
        exact = b.groupBy("ingest_ds").agg(F.count_distinct("order_id").alias("exact"))
        got = audits.approx_distinct_orders_per_date(b).join(exact, "ingest_ds")
        worst = got.select(
            F.max(F.abs(F.col("approx_distinct_orders") - F.col("exact")) / F.col("exact")).alias("err"),
            F.max(F.col("approx_distinct_orders") - F.col("rows")).alias("over"),
        ).first()
        assert worst["err"] <= 0.05 and worst["over"] <= 0
        assert got.where(F.col("approx_distinct_orders") != F.floor("approx_distinct_orders")).count() == 0

