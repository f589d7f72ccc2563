"""Half-up decimal money arithmetic, checked against Python's decimal module."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medallion.functions.money import amount_decimal, amount_sum, line_amount, mean, mean_half_up, total

CENT = Decimal("0.01")

prices = st.decimals(min_value=Decimal("-1000"), max_value=Decimal("100000"), places=3, allow_nan=False)
quantities = st.integers(min_value=-50, max_value=1000)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(quantities, prices), min_size=1, max_size=200))
def test_line_amount_is_half_up_on_the_written_price(spark, cases):
    df = spark.createDataFrame([(q, float(p)) for q, p in cases], "quantity int, unit_price double")
    got = [r[0] for r in df.select(line_amount("quantity", "unit_price")).collect()]
    want = [float((Decimal(q) * Decimal(repr(float(p)))).quantize(CENT, rounding=ROUND_HALF_UP)) for q, p in cases]
    assert got == want


amounts = st.decimals(min_value=Decimal("-5000"), max_value=Decimal("5000"), places=2, allow_nan=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(amounts, min_size=1, max_size=12), min_size=1, max_size=40))
def test_mean_is_exact_and_half_up(spark, groups):
    rows = [(g, float(a)) for g, values in enumerate(groups) for a in values]
    df = spark.createDataFrame(rows, "g int, amount double")
    dec = amount_decimal("amount")
    got = dict(
        df.groupBy("g").agg(mean_half_up(F.sum(dec), F.count(dec)).alias("m")).select("g", "m").collect()
    )
    for g, values in enumerate(groups):
        exact = sum(values) / Decimal(len(values))
        assert got[g] == float(exact.quantize(CENT, rounding=ROUND_HALF_UP)), (values, got[g])


def test_ties_that_double_arithmetic_gets_wrong(spark):
    df = spark.createDataFrame([(1, 1.005), (3, 0.335), (1, 2.675)], "quantity int, unit_price double")
    assert [r[0] for r in df.select(line_amount("quantity", "unit_price")).collect()] == [1.01, 1.01, 2.68]


def test_large_amounts_and_large_groups_stay_exact(spark):
    df = spark.createDataFrame([(2e12,), (1e15,), (None,)], "amount double")
    amount = amount_decimal("amount")
    total, mean = df.agg(F.sum(amount).cast("double"), mean_half_up(F.sum(amount), F.count(amount))).first()
    assert (total, mean) == (1.002e15, 5.01e14)
    nearly_half_a_cent = spark.range(1).select(mean_half_up(F.lit(Decimal("10000.000000")), F.lit(2_000_001)))
    assert nearly_half_a_cent.first()[0] == 0.0


def test_amounts_of_any_size_are_computed_from_the_written_price(spark):
    prices = [999999999999.335, 1234567890123.4567, 9.999999999999999e18, 1.2345678901234567e19, 1e20, 1.1e300, 0.0]
    df = spark.createDataFrame([(7, price) for price in prices], "quantity int, unit_price double")
    got = [r[0] for r in df.select(line_amount("quantity", "unit_price")).collect()]
    exact = [7 * Decimal(repr(price)) for price in prices]
    assert got == [float(a.quantize(CENT, rounding=ROUND_HALF_UP)) if a < 10**20 else float(a) for a in exact]


def test_an_enormous_amount_changes_only_its_own_group(spark):
    rows = [(1, 0.1)] * 10 + [(2, 1e21), (2, 5.0), (3, float("nan")), (3, 1.5), (4, None)]
    sums = spark.createDataFrame(rows, "g int, amount double").groupBy("g")
    finite = F.count_if(F.abs("amount") < float("inf"))
    found = sums.agg(total(amount_sum("amount")).alias("total"), mean(amount_sum("amount"), finite).alias("mean")).orderBy("g").collect()
    assert [tuple(row) for row in found] == [(1, 1.0, 0.1), (2, 1e21, 5e20), (3, 1.5, 1.5), (4, 0.0, None)]
