"""What each load changes in silver, order by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.money import line_amount
from medallion.functions.time import utc_date
from medallion.operators.cleanse import latest_per_key, valid_orders

COMPARED = ("customer_id", "product_id", "quantity", "unit_price", "amount", "status", "order_ts", "order_date")


def silver_changes(bronze: DataFrame) -> DataFrame:
    """One row for each load date and order that the load added to silver or changed there.

    A load counts with its newest valid version of an order, which is compared with the one of the
    load before. ``change`` is ``insert`` or ``update``, and ``old_order_date`` tells where a consumer
    finds the row it has. Loads that leave all compared columns equal give no row.
    """
    versions = latest_per_key(valid_orders(bronze), ["order_id", "ingest_ds"]).select(
        "ingest_ds", "order_id", "customer_id", "product_id", "quantity", "unit_price",
        line_amount("quantity", "unit_price").alias("amount"), "status", "order_ts", utc_date("order_ts").alias("order_date"),
    )
    now = F.struct(*COMPARED)
    compared = versions.withColumn("before", F.lag(now).over(Window.partitionBy("order_id").orderBy("ingest_ds")))
    return compared.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(now)).select(
        "ingest_ds", "order_id", F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        *COMPARED, F.col("before.order_date").alias("old_order_date"),
    )
