"""Generated orders: a reproducible default source for a load date.

Every order draws its values from one hash of the seed and its own id. So a date
gets the same orders however many tasks make them, and each date gets its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.functions.time import MICROS_PER_DAY, utc_midnight

STATUSES = ("NEW", "PAID", "SHIPPED", "CANCELLED")
DEFAULT_ROWS = 10_000
CUSTOMERS = 500
PRODUCTS = 50
MAX_QUANTITY = 5
PRICE_CENTS = (100, 10_100)  # lowest and highest price
DIGITS_PER_DRAW = 15  # hexadecimal; a SHA-512 has 128 of them


def generate_orders(spark: SparkSession, ds: dt.date, n: int = DEFAULT_ROWS, seed: int = 0) -> DataFrame:
    """``n`` valid orders placed on ``ds``, with ids ``yyyyMMdd-<i>``."""
    return generate_orders_for(spark, [ds], n, seed).drop("ingest_ds")


def generate_orders_for(spark: SparkSession, dates: Sequence[dt.date], n: int = DEFAULT_ROWS, seed: int = 0) -> DataFrame:
    """``n`` valid orders for each of ``dates``, which becomes ``ingest_ds``; the rows are spread over all tasks."""
    days = F.array(*(F.lit(day) for day in dates)).cast("array<date>")
    rows = spark.range(len(dates) * n).select(F.get(days, F.expr(f"int(id div {n})")).alias("ingest_ds"), (F.col("id") % n).alias("i"))
    rows = rows.select(F.concat_ws("-", F.date_format("ingest_ds", "yyyyMMdd"), "i").alias("order_id"), "ingest_ds")
    rows = rows.withColumn("digest", F.sha2(F.concat_ws("/", F.lit(str(seed)), "order_id"), 512))

    def draw(place: int, choices: int) -> Column:
        """A whole number from 0 to ``choices`` - 1, from the digits at ``place`` of the hash."""
        digits = F.substring("digest", 1 + place * DIGITS_PER_DRAW, DIGITS_PER_DRAW)
        return F.conv(digits, 16, 10).cast("long") % choices

    lowest, highest = PRICE_CENTS
    placed = F.unix_micros(utc_midnight(F.col("ingest_ds"))) + draw(0, MICROS_PER_DAY)
    return rows.select(
        "order_id",
        draw(1, CUSTOMERS).cast("int").alias("customer_id"),
        draw(2, PRODUCTS).cast("int").alias("product_id"),
        (1 + draw(3, MAX_QUANTITY)).cast("int").alias("quantity"),
        ((lowest + draw(4, highest - lowest + 1)) / 100).alias("unit_price"),
        F.get(F.array(*map(F.lit, STATUSES)), draw(5, len(STATUSES)).cast("int")).alias("status"),
        F.timestamp_micros(placed).alias("order_ts"),
        "ingest_ds",
    )
