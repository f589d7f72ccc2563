"""Customers over time, and which rows belong to given customers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.money import amount_sum, total
from medallion.operators.sales import CANCELLED


def customer_retention(silver: DataFrame) -> DataFrame:
    """How many customers buy again, and for how much, by the week of their first purchase.

    Purchases are orders that count as revenue. Weeks begin on Monday. There is one row per
    ``cohort_week`` and ``weeks_later`` in which the cohort buys. Purchases are first summed per customer
    and week, so a customer with very many orders is a few rows when weeks are compared.
    """
    purchases = silver.where(F.col("customer_id").isNotNull() & F.col("status").isNotNull() & (F.col("status") != CANCELLED))
    week = F.date_sub("order_date", F.weekday("order_date"))
    weekly = purchases.groupBy("customer_id", week.alias("week")).agg(amount_sum("amount").alias("amount"))
    first = F.min("week").over(Window.partitionBy("customer_id"))
    weekly = weekly.withColumn("cohort_week", first)
    later = (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    sums = F.struct(F.sum("amount.exact").alias("exact"), F.sum("amount.beyond").alias("beyond"))
    cohorts = weekly.groupBy("cohort_week", later).agg(F.count("*").alias("active_customers"), total(sums).alias("revenue"))
    # Everybody buys in the first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return cohorts.select("cohort_week", "weeks_later", size.alias("cohort_customers"), "active_customers", "revenue")


def orders_of(customers: Iterable[int], *tables: DataFrame) -> DataFrame:
    """The ``order_id`` of every order that one of the tables ascribes to one of the customers."""
    theirs = [t.where(F.col("customer_id").isin(sorted(customers)) & F.col("order_id").isNotNull()).select("order_id") for t in tables]
    together = theirs[0]
    for more in theirs[1:]:
        together = together.unionByName(more)
    return together.distinct()


def mark_theirs(rows: DataFrame, customers: Iterable[int], orders: DataFrame) -> DataFrame:
    """Adds ``theirs``: whether a row belongs to the customers.

    A row without a customer does if its order is among ``orders``; only such rows are joined.
    """
    named = rows.where("customer_id is not null").withColumn("theirs", F.col("customer_id").isin(sorted(customers)))
    known = orders.select("order_id", F.lit(True).alias("theirs"))
    unnamed = rows.where("customer_id is null").join(known, "order_id", "left")
    return named.unionByName(unnamed.select(*rows.columns, F.coalesce("theirs", F.lit(False)).alias("theirs")))
