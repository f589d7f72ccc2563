"""Validation, quarantine, newest-version pick, derived fields and upsert."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from medallion.operators import cleanse
from tests.helpers import NOW, bronze, day, order, silver, silver_row


def ids(df):
    return sorted(r["order_id"] for r in df.collect())


def test_null_quantity_is_quarantined_or_dropped(spark):
    rows = bronze(spark, [order("Q", quantity=None), order("P", unit_price=None), order("OK")])
    assert ids(cleanse.valid_orders(rows)) == ["OK"]
    assert ids(cleanse.quarantine_orders(rows, NOW)) == ["P", "Q"]
    assert ids(cleanse.quarantine_orders(rows, NOW, on_null="drop")) == []


def test_null_quantity_with_another_failure_is_kept_when_dropping(spark):
    rows = bronze(spark, [order("Q", quantity=None, customer_id=None)])
    assert ids(cleanse.quarantine_orders(rows, NOW, on_null="drop")) == ["Q"]


def test_price_rules(spark):
    rows = bronze(spark, [
        order("zero-price", unit_price=0.0),
        order("zero-qty", quantity=0),
        order("neg-qty", quantity=-2),
        order("nan", unit_price=math.nan),
        order("inf", unit_price=math.inf),
        order("neg-price", unit_price=-1.0),
        order("no-ts", order_ts=None),
        order(None),
    ])
    assert ids(cleanse.valid_orders(rows)) == ["zero-price"]
    q = cleanse.quarantine_orders(rows, NOW)
    assert q.count() == 7
    assert {r["reason"] for r in q.collect()} == {"failed validation"}


def test_valid_plus_quarantined_is_input(spark, sf0001):
    b = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    assert cleanse.valid_orders(b).count() + cleanse.quarantine_orders(b, NOW).count() == b.count()


def test_tie_on_load_time_has_one_winner_in_any_order(spark):
    a = order("X", quantity=2)
    b = order("X", quantity=3)
    for rows in ([a, b], [b, a]):
        got = cleanse.latest_order_version(bronze(spark, rows).repartition(3)).collect()
        assert [r["quantity"] for r in got] == [3]


def test_later_load_wins_and_invalid_versions_never_hide_valid_ones(spark):
    rows = bronze(spark, [
        order("X", quantity=1, ingest_ds="2025-01-01"),
        order("X", quantity=2, ingest_ds="2025-01-03"),
        order("X", quantity=0, ingest_ds="2025-01-05"),
        order("Y", quantity=5, ingested_at="2025-01-01 23:00:00"),
        order("Y", quantity=4, ingested_at="2025-01-01 23:30:00"),
    ])
    got = {r["order_id"]: r["quantity"] for r in cleanse.latest_order_version(rows).collect()}
    assert got == {"X": 2, "Y": 4}


def test_null_tie_breaks_rank_last(spark):
    rows = bronze(spark, [order("X", status=None), order("X", status="NEW")])
    assert [r["status"] for r in cleanse.latest_order_version(rows).collect()] == ["NEW"]


def test_amount_rounds_half_up_in_decimal(spark):
    rows = bronze(spark, [order("A", quantity=1, unit_price=1.005), order("B", quantity=3, unit_price=0.1)])
    got = {r["order_id"]: r["amount"] for r in cleanse.silver_updates(rows, NOW).collect()}
    assert got == {"A": 1.01, "B": 0.3}


def test_order_date_is_the_utc_date_whatever_the_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    rows = bronze(spark, [order("A", order_ts="2025-01-02 02:00:00"), order("B", order_ts="2025-01-01 23:59:59")])
    got = {r["order_id"]: r["order_date"] for r in cleanse.silver_updates(rows, NOW).collect()}
    assert got == {"A": day("2025-01-02"), "B": day("2025-01-01")}


def test_upsert_replaces_every_matching_row_and_inserts_new_keys(spark):
    target = silver(spark, [
        silver_row("A", quantity=1), silver_row("A", quantity=1), silver_row("B"), silver_row(None, quantity=9),
    ])
    updates = silver(spark, [silver_row("A", quantity=7, order_date="2025-01-02"), silver_row("C", quantity=3)])
    got = sorted((r["order_id"] or "", r["quantity"], str(r["order_date"])) for r in cleanse.merge_upsert(target, updates).collect())
    assert got == [
        ("", 9, "2025-01-01"),
        ("A", 7, "2025-01-02"),
        ("A", 7, "2025-01-02"),
        ("B", 1, "2025-01-01"),
        ("C", 3, "2025-01-01"),
    ]


def test_order_ids_are_compared_exactly(spark):
    rows = bronze(spark, [order("A"), order("A "), order("a")])
    assert cleanse.latest_order_version(rows).where(F.col("order_id").startswith("A")).count() == 2
