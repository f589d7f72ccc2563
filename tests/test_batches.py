"""Tax, classification, batch totals, routing and fail-fast validation."""

from __future__ import annotations

import pytest

from medallion.operators import batches


def records(spark, rows):
    return spark.createDataFrame(rows, "record_id bigint, batch_id bigint, customer string, amount bigint")


def test_taxes_round_half_up(spark):
    df = records(spark, [(1, 1, "c", 454), (2, 1, "c", 455), (3, 1, "c", None), (4, 1, "c", -5)])
    gross = {r["record_id"]: r["amount_with_tax"] for r in batches.gross_up(df).collect()}
    assert gross == {1: 499.4, 2: 500.5, 3: None, 4: -5.5}
    taxed = batches.classify_value(batches.add_tax(df))
    got = {r["record_id"]: (r["tax"], r["amount_with_tax"], r["status"]) for r in taxed.collect()}
    assert got == {1: (45.4, 499.4, "NORMAL"), 2: (45.5, 500.5, "HIGH_VALUE"), 3: (None, None, None), 4: (-0.5, -5.5, "NORMAL")}


def test_route_thresholds(spark):
    totals = spark.createDataFrame([(1, 1000.0), (2, 5000.0), (3, None), (4, 1000.01)], "batch_id bigint, total_with_tax double")
    strict = {r["batch_id"]: r["route"] for r in batches.route_batches(totals, 1000, inclusive=False).collect()}
    assert strict == {1: "load_normal", 2: "load_high_value", 3: "load_normal", 4: "load_high_value"}
    inclusive = {r["batch_id"]: (r["route"], r["needs_review"]) for r in batches.route_batches(totals, 5000).collect()}
    assert inclusive[2] == ("load_high_value", True)
    assert inclusive[3] == ("load_normal", False)


def test_batch_total_skips_nulls(spark):
    df = batches.gross_up(records(spark, [(1, 1, "c", 10), (2, 1, "c", None), (3, 2, "c", None)]))
    got = {r["batch_id"]: r["total_with_tax"] for r in batches.batch_total(df).collect()}
    assert got == {1: 11.0, 2: None}


def test_summary_route_skips_failed_batches(spark):
    df = records(spark, [(1, 1, "c", 4000), (2, 1, "c", 546), (3, 2, "c", 10), (4, 2, "c", 0), (5, 3, "c", None)])
    result = batches.validate_tax_summarise_route(df)
    passed = {r["batch_id"]: r.asDict() for r in result.passed.collect()}
    assert list(passed) == [1]
    assert passed[1]["total_with_tax"] == 5000.6 and passed[1]["route"] == "load_high_value"
    assert passed[1]["high_value_count"] == 2
    failed = {r["batch_id"]: r["bad_record_id"] for r in result.failures.collect()}
    assert failed == {2: 4, 3: 5}


def test_failed_batches_are_dropped_even_when_only_counted(spark):
    df = records(spark, [(1, 1, "c", 10), (2, 1, "c", 0), (3, 2, "c", 5)])
    result = batches.assert_positive_amounts(df)
    assert result.passed.count() == 1
    assert [r["message"] for r in result.failures.collect()] == ["record 2 needs an amount above zero"]


def test_strict_check_raises_even_when_only_counted(spark):
    df = records(spark, [(1, 1, "c", 10), (2, 1, "c", 0)])
    with pytest.raises(Exception, match="record 2 needs an amount"):
        batches.require_positive_amounts(df).count()
