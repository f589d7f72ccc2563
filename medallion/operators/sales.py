"""Daily product sales (the gold mart) and the changed-date logic that keeps it incremental."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.money import amount_beyond, amount_decimal, amount_sum, line_amount, mean, total
from medallion.functions.time import timestamp_literal, utc_date, utc_midnight
from medallion.operators.cleanse import VERSION_ORDER, latest_per_key, valid_orders

CANCELLED = "CANCELLED"


def daily_product_sales(silver: DataFrame, now: dt.datetime) -> DataFrame:
    """Per (order_date, product_id): orders, units, revenue, average order value, cancellations.

    ``revenue`` sums the amounts of orders whose status is present and not
    exactly CANCELLED; ``avg_order_value`` is the mean amount over all orders
    of the group, cancelled ones included, so it is not revenue / orders.
    Status is compared exactly. Money is summed in decimal and rounded half
    up, so the figures do not depend on partitioning. The aggregation is
    partial-then-final, so hot products are combined map-side.
    """
    status = F.col("status")
    earning = status.isNotNull() & (status != F.lit(CANCELLED))
    grouped = silver.groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        amount_sum("amount", earning).alias("_revenue"),
        amount_sum("amount").alias("_amounts"),
        F.count_if(F.abs("amount") < float("inf")).alias("_amount_count"),
        F.count_if(F.coalesce(status == F.lit(CANCELLED), F.lit(False))).alias("cancelled_orders"),
    )
    return grouped.select(
        "order_date",
        "product_id",
        "orders",
        "units",
        total(F.col("_revenue")).alias("revenue"),
        mean(F.col("_amounts"), F.col("_amount_count")).alias("avg_order_value"),
        F.col("cancelled_orders").cast("bigint").alias("cancelled_orders"),
        timestamp_literal(now).alias("computed_at"),
    )


def changed_order_dates(silver: DataFrame, ds: dt.date) -> DataFrame:
    """Distinct order dates of silver rows written at or after ``ds`` 00:00 UTC (no upper bound)."""
    return silver.where(F.col("updated_at") >= utc_midnight(ds)).select("order_date").distinct()


def with_extra_dates(changed: DataFrame, also: Iterable[dt.date] = ()) -> DataFrame:
    """Adds caller-named dates (such as dates orders moved away from) to a set of changed dates."""
    extra = list(dict.fromkeys(also))
    if not extra:
        return changed
    spark = changed.sparkSession
    named = spark.createDataFrame([(d,) for d in extra], "order_date date")
    return changed.unionByName(named).distinct()


def restrict_to_dates(df: DataFrame, dates: DataFrame, date_col: str = "order_date") -> DataFrame:
    """All rows of ``df`` on the given dates, not only the rows that changed.

    ``dates`` holds distinct calendar days, so its size is bounded by the
    calendar (a few hundred rows a year) whatever the data volume; it is
    broadcast, which also lets Spark prune partitions of a partitioned table.
    """
    return df.join(F.broadcast(dates.select(date_col)), date_col, "left_semi").select(*df.columns)


def changed_date_rows(silver: DataFrame, ds: dt.date) -> DataFrame:
    """Every silver row of an order date that changed since ``ds``."""
    return restrict_to_dates(silver, changed_order_dates(silver, ds))


def refresh_daily_product_sales(
    silver: DataFrame, ds: dt.date, now: dt.datetime, also: Iterable[dt.date] = ()
) -> DataFrame:
    """Gold rows of the changed dates, recomputed over all silver rows of those dates."""
    dates = with_extra_dates(changed_order_dates(silver, ds), also)
    return daily_product_sales(restrict_to_dates(silver, dates), now)


def gold_corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """How gold figures change between two silver states, per (order_date, product_id).

    ``before`` and ``after`` are gold tables (daily_product_sales). A group
    present on one side only counts as zero orders and revenue on the other.
    Only groups whose orders, units, revenue or cancellations changed are
    kept. One full outer join on the group key; both sides are already one
    row per key, so no key can be hot.
    """
    key = ["order_date", "product_id"]
    measures = ["orders", "units", "revenue", "cancelled_orders"]
    b = before.select(*key, *[F.col(m).alias(f"{m}_before") for m in measures])
    a = after.select(*key, *[F.col(m).alias(f"{m}_after") for m in measures])
    joined = b.join(a, [b[k].eqNullSafe(a[k]) for k in key], "full_outer").select(
        *[F.coalesce(b[k], a[k]).alias(k) for k in key],
        *[F.coalesce(F.col(f"{m}_{side}"), F.lit(0)).alias(f"{m}_{side}") for m in measures for side in ("before", "after")],
    )
    changed = None
    for m in measures:
        diff = F.col(f"{m}_before") != F.col(f"{m}_after")
        changed = diff if changed is None else changed | diff
    return joined.where(changed).select(
        *key,
        F.col("orders_before").cast("bigint").alias("orders_before"),
        F.col("orders_after").cast("bigint").alias("orders_after"),
        F.col("revenue_before").cast("double").alias("revenue_before"),
        F.col("revenue_after").cast("double").alias("revenue_after"),
        F.coalesce(
            (F.col("revenue_after").try_cast("decimal(30,2)") - F.col("revenue_before").try_cast("decimal(30,2)")).cast("double"),
            F.col("revenue_after") - F.col("revenue_before"),
        ).alias("revenue_change"),
        (F.col("cancelled_orders_after") - F.col("cancelled_orders_before")).cast("bigint").alias("cancelled_change"),
    )


def sales_as_of_load(bronze: DataFrame) -> DataFrame:
    """Orders, revenue and cancellations of every order date as they stood after each load date (``as_of``).

    An order counts from the load that brought a version until the next load
    that brought another. So each version adds to its order date at its load and
    is taken off again at the next one. Summed per load and order date, these
    changes are as many as the calendar allows, and only they are carried
    forward over the loads.
    """
    per_load = latest_per_key(valid_orders(bronze), ["order_id", "ingest_ds"], VERSION_ORDER)
    later = Window.partitionBy("order_id").orderBy("ingest_ds")
    versions = per_load.select(
        "ingest_ds",
        F.lead("ingest_ds").over(later).alias("replaced_ds"),
        utc_date("order_ts").alias("order_date"),
        F.coalesce(F.col("status") == CANCELLED, F.lit(False)).alias("cancelled"),
        F.col("status").isNotNull().alias("known"),
        line_amount("quantity", "unit_price").alias("amount"),
    )
    begins = F.struct(F.col("ingest_ds").alias("since"), F.lit(1).alias("sign"))
    ends = F.struct(F.col("replaced_ds").alias("since"), F.lit(-1).alias("sign"))
    changes = versions.select("*", F.explode(F.array(begins, ends)).alias("change")).where("change.since is not null")
    sign = F.col("change.sign")
    earning = F.col("known") & ~F.col("cancelled")
    earned = F.when(earning, F.coalesce(amount_decimal("amount"), F.lit(0))).otherwise(F.lit(0))
    beyond = F.when(earning, amount_beyond("amount"))
    daily = changes.groupBy("order_date", F.col("change.since").alias("since")).agg(
        F.sum(sign).alias("orders"),
        F.sum(F.when(sign > 0, earned).otherwise(-earned)).alias("exact"),
        F.sum(F.when(sign > 0, beyond).otherwise(-beyond)).alias("beyond"),
        F.sum(F.when(F.col("cancelled"), sign).otherwise(0)).alias("cancelled_orders"),
    )
    by_load = Window.partitionBy("order_date").orderBy("since")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = daily.select(
        "order_date",
        "since",
        F.lead("since").over(by_load).alias("until"),
        *[F.sum(name).over(so_far).alias(name) for name in ("orders", "exact", "beyond", "cancelled_orders")],
    )
    loads = bronze.select(F.col("ingest_ds").alias("as_of")).distinct()  # bounded by the calendar
    holds = (F.col("as_of") >= F.col("since")) & (F.col("until").isNull() | (F.col("as_of") < F.col("until")))
    return states.where("orders > 0").join(F.broadcast(loads), holds).select(
        "as_of", "order_date", "orders", total(F.struct("exact", "beyond")).alias("revenue"), "cancelled_orders"
    )
