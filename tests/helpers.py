"""Small made-up rows for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from medallion import schemas

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 5, 1, 12, 0, tzinfo=UTC)


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def order(
    order_id="A",
    customer_id=1,
    product_id=1,
    quantity=1,
    unit_price=10.0,
    status="PAID",
    order_ts="2025-01-01 10:00:00",
    ingest_ds="2025-01-01",
    ingested_at="2025-01-01 23:00:00",
    source="test",
):
    """One bronze row; timestamps are UTC text, dates ISO text."""
    return (
        order_id,
        customer_id,
        product_id,
        quantity,
        unit_price,
        status,
        ts(order_ts) if order_ts else None,
        day(ingest_ds) if ingest_ds else None,
        ts(ingested_at) if ingested_at else None,
        source,
    )


def bronze(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.BRONZE)


def silver_row(order_id="A", customer_id=1, product_id=1, quantity=1, unit_price=10.0, amount=10.0,
               status="PAID", order_ts="2025-01-01 10:00:00", order_date="2025-01-01",
               updated_at="2025-01-02 00:00:00"):
    return (order_id, customer_id, product_id, quantity, unit_price, amount, status, ts(order_ts),
            day(order_date), ts(updated_at))


def silver(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.SILVER)
