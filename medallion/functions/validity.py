"""The order validation rules.

A bronze row is valid when order_id, customer_id and order_ts are present,
quantity is present and positive, and unit_price is present, finite and not
negative. product_id and status are not checked. Every predicate here is
two-valued: it is never null, so a row always lands on exactly one side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

ON_NULL_QUARANTINE = "quarantine"
ON_NULL_DROP = "drop"


def fails_hard_rule() -> Column:
    """True when a rule other than a missing quantity or price fails."""
    q, p = F.col("quantity"), F.col("unit_price")
    return (
        F.col("order_id").isNull()
        | F.col("customer_id").isNull()
        | F.col("order_ts").isNull()
        | (q.isNotNull() & (q <= 0))
        | (p.isNotNull() & (F.isnan(p) | (p < 0) | (p == INFINITY)))
    )


def lacks_quantity_or_price() -> Column:
    return F.col("quantity").isNull() | F.col("unit_price").isNull()


def is_valid_order() -> Column:
    """True exactly for rows that pass every rule."""
    return ~(fails_hard_rule() | lacks_quantity_or_price())


def is_quarantined(on_null: str = ON_NULL_QUARANTINE) -> Column:
    """True for rows that go to quarantine.

    With ``on_null="drop"`` a row whose only failures are a missing quantity
    or price is neither valid nor quarantined: it is dropped, which is what a
    plain SQL filter on the rules does with its null result.
    """
    if on_null == ON_NULL_QUARANTINE:
        return ~is_valid_order()
    if on_null == ON_NULL_DROP:
        return fails_hard_rule()
    raise ValueError(f"on_null must be '{ON_NULL_QUARANTINE}' or '{ON_NULL_DROP}', not {on_null!r}")
