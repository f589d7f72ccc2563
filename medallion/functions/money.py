"""Exact money arithmetic.

Amounts are stored as doubles but computed in decimal, so that rounding is
half up (away from zero) on the value as written, and sums do not depend on
how Spark partitions the rows. ``1 x 1.005`` gives ``1.01``, as a person
would expect, where double arithmetic gives ``1.00``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal form of a stored double: Spark converts through the shortest
# decimal text of the double, so 1.005 becomes exactly 1.005.
PRICE_DECIMAL = "decimal(27,8)"
# Decimal form of a stored amount: up to 10^20 with 6 decimals, and sums of 10^10 of them.
AMOUNT_DECIMAL = "decimal(26,6)"
# Share of two totals by which they may differ where they hold amounts beyond the decimal form.
DOUBLE_PRECISION = 1e-12


def as_decimal(col: Column | str, decimal_type: str = PRICE_DECIMAL) -> Column:
    """The exact decimal value of a double; null for null, NaN, infinite or out-of-range input."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(decimal_type)


def amount_decimal(col: str) -> Column:
    """The decimal value of a stored amount; null for null, NaN, infinity and amounts of 10^20 or more."""
    return F.col(col).try_cast(AMOUNT_DECIMAL)


def amount_beyond(col: str) -> Column:
    """A finite amount too large for its decimal form, as it is stored; null for all others."""
    return F.when((F.abs(col) < float("inf")) & amount_decimal(col).isNull(), F.col(col))


def amount_sum(col: str, condition: Column | None = None) -> Column:
    """Aggregate: the sum of amounts as ``exact`` (decimal) and ``beyond`` (doubles too large for it).

    Each part is null where it has no amounts. So a single enormous amount costs
    precision in its own group only. Read the sum with ``total``.
    """
    exact, beyond = amount_decimal(col), amount_beyond(col)
    if condition is not None:
        exact, beyond = F.when(condition, exact), F.when(condition, beyond)
    return F.struct(F.sum(exact).alias("exact"), F.sum(beyond).alias("beyond"))


def total(sums: Column, scale: int = 2) -> Column:
    """The value of an ``amount_sum`` rounded half up, as a double; 0 without amounts."""
    exact = F.coalesce(round_half_up(sums["exact"], scale), F.lit(0.0))
    return F.when(sums["beyond"].isNull(), exact).otherwise(exact + sums["beyond"])


def mean(sums: Column, count: Column, scale: int = 2) -> Column:
    """The mean of ``count`` amounts with this ``amount_sum``, rounded half up; null without amounts."""
    return F.when(sums["beyond"].isNull(), mean_half_up(sums["exact"], count, scale)).otherwise(total(sums) / count)


def decimal_literal(value: float | str | Decimal) -> Column:
    """A decimal literal written exactly as given (``0.10`` stays ``0.10``)."""
    return F.lit(Decimal(str(value)))


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Rounds a decimal half away from zero and returns a double."""
    return F.round(col, scale).cast("double")


def line_amount(quantity: Column | str, unit_price: Column | str, scale: int = 2) -> Column:
    """``quantity * unit_price`` rounded half up, computed in decimal.

    Prices from 10^19 on are whole numbers too long for a decimal. Their leading
    digits are multiplied in decimal, and the power of ten is put back after them.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    exact = round_half_up(q.cast("decimal(10,0)") * as_decimal(p), scale)
    digits, power = (F.split_part(p.cast("string"), F.lit("E"), F.lit(part)) for part in (1, 2))
    long = F.concat((q.cast("decimal(10,0)") * digits.try_cast("decimal(20,17)")).cast("string"), F.lit("E"), power).try_cast("double")
    return F.coalesce(exact, F.when(F.abs(p) < float("inf"), long), q * p)


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact ``total / count`` rounded half up to ``scale`` decimals, as a double.

    ``total`` is a decimal sum with at most 6 decimals. Quotient and remainder
    are whole-number divisions, so no intermediate rounding can move a value
    across a half-way point, however many rows the group holds.
    """
    size = count.cast("decimal(12,0)")
    scaled = F.abs(total) * F.lit(Decimal(10**scale))
    rest = scaled % size
    units = ((scaled - rest) / size).cast("decimal(32,0)") + F.when(rest * 2 >= size, 1).otherwise(0)
    return F.when(count > 0, F.signum(total) * units.cast("double") / F.lit(10**scale))
