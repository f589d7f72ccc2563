"""Strict parsing of JSON landing lines and the landing audits."""

from __future__ import annotations

import datetime as dt
from medallion.sources.landing import parse_order_lines

UTC = dt.timezone.utc

# Made-up landing lines, some deliberately broken.
LINES = [
    (1, '{"order_id": "A", "customer_id": 7, "product_id": 3, "quantity": 2, "unit_price": 9.5, "status": "PAID", "order_ts": "2025-01-01T10:00:00Z"}'),
    (2, '{"order_id": "B", "customer_id": "7", "quantity": 2.5, "unit_price": "NaN", "order_ts": 1735725600000, "channel": "web"}'),
    (3, '{"order_id": 5, "unit_price": 3, "order_ts": "2025-01-01 10:00:00.1234567", "status": null}'),
    (4, '{"order_id": "C", "order_ts": "2025-01-01T12:00:00+02:00"}'),
    (5, '{"order_id": "D", "quantity": 1'),
    (6, '{"order_id": "E"} trailing'),
    (7, "   "),
    (8, "[1, 2]"),
    (9, '{"order_id": "F", "order_ts": "yesterday", "Order_id": "x", "nested": {"k": 1}}'),
    (10, ""),
]


def lines(spark):
    return spark.createDataFrame(
        [(i, f"dir/dt=2025-01-01/part-{i % 2}.json", dt.date(2025, 1, 1), i, text) for i, text in LINES],
        "line_id bigint, path string, dt date, line_no int, line string",
    )


def test_fields_are_read_only_with_their_declared_json_type(spark):
    got = {r["line_id"]: r for r in parse_order_lines(lines(spark), keep=("line_id",)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 8, 9]
    a = got[1]
    assert (a.order_id, a.customer_id, a.product_id, a.quantity, a.unit_price, a.status) == ("A", 7, 3, 2, 9.5, "PAID")
    b = got[2]
    assert (b.order_id, b.customer_id, b.quantity, b.unit_price, b.order_ts) == ("B", None, None, None, None)
    c = got[3]
    assert (c.order_id, c.unit_price, c.status) == (None, 3.0, None)
    for broken in (5, 6, 8):
        assert all(got[broken][f] is None for f in ("order_id", "quantity", "order_ts"))
    assert got[9].order_id == "F" and got[9].order_ts is None


def test_a_repeated_name_costs_no_field(spark):
    text = '{"order_id": "A", "quantity": 2, "order_id": "B", "unit_price": 9.5, "status": null}'
    row = parse_order_lines(spark.createDataFrame([(text,)], "line string")).first()
    assert (row.order_id, row.quantity, row.unit_price, row.status) == ("A", 2, 9.5, None)


def test_times_are_utc(spark):
    df = parse_order_lines(lines(spark), keep=("line_id",)).selectExpr("line_id", "unix_micros(order_ts) AS us")
    got = {r["line_id"]: r["us"] for r in df.collect()}

    def micros(moment):
        return int((moment - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds()) * 1_000_000 + moment.microsecond

    assert got[1] == micros(dt.datetime(2025, 1, 1, 10, tzinfo=UTC))
    assert got[3] == micros(dt.datetime(2025, 1, 1, 10, 0, 0, 123456, tzinfo=UTC))
    assert got[4] == micros(dt.datetime(2025, 1, 1, 10, tzinfo=UTC))
