"""Audit reports over bronze and silver: load volumes, quarantine rates, late data, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.functions.time import utc_date
from medallion.functions.validity import is_valid_order

BRONZE_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "status",
    "order_ts",
    "ingest_ds",
    "_ingested_at",
    "_source",
)

# Silver columns an upsert can change; a row equal in all of them is unchanged.
COMPARED_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "amount",
    "status",
    "order_ts",
    "order_date",
)


def partition_row_counts(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows per partition value, repeated and invalid rows included."""
    return df.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))


def quarantine_rate_per_ingest_date(bronze: DataFrame, limit: float = 0.05) -> DataFrame:
    """Per load date: landed rows, quarantined rows, their ratio and whether it is under ``limit``."""
    counts = bronze.groupBy("ingest_ds").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~is_valid_order()).alias("quarantined_rows"),
    )
    ratio = F.col("quarantined_rows").cast("double") / F.col("bronze_rows").cast("double")
    return counts.select(
        "ingest_ds",
        "bronze_rows",
        F.col("quarantined_rows").cast("bigint").alias("quarantined_rows"),
        ratio.alias("ratio"),
        (ratio < F.lit(limit)).alias("passed"),
    )


def quarantine_reasons(bronze: DataFrame) -> DataFrame:
    """Per load date and validation rule, how many rows fail that rule.

    A row failing several rules counts under each, so a spike in quarantined
    rows can be traced to the rule and the field behind it. Rules with no
    failing row on a date are left out.
    """
    q, p = F.col("quantity"), F.col("unit_price")
    rules = [
        ("order_id missing", F.col("order_id").isNull()),
        ("customer_id missing", F.col("customer_id").isNull()),
        ("order_ts missing", F.col("order_ts").isNull()),
        ("quantity missing", q.isNull()),
        ("quantity not positive", q.isNotNull() & (q <= 0)),
        ("unit_price missing", p.isNull()),
        ("unit_price not a finite number", p.isNotNull() & (F.isnan(p) | (p == float("inf")))),
        ("unit_price negative", p.isNotNull() & (p < 0)),
    ]
    failed = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in rules]), lambda name: name.isNotNull()
    )
    return (
        bronze.select("ingest_ds", F.explode(failed).alias("rule"))
        .groupBy("ingest_ds", "rule")
        .agg(F.count(F.lit(1)).alias("failed_rows"))
    )


def silver_rows_per_order_date(silver: DataFrame) -> DataFrame:
    """Rows and distinct order ids per silver order date; they differ where an id repeats."""
    return silver.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def late_arrivals_per_ingest_date(bronze: DataFrame) -> DataFrame:
    """Valid rows and distinct orders per (load date, days between order date and load date)."""
    valid = bronze.where(is_valid_order())
    lag = F.datediff(F.col("ingest_ds"), utc_date("order_ts")).cast("int")
    return (
        valid.select("ingest_ds", lag.alias("lag_days"), "order_id")
        .groupBy("ingest_ds", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("distinct_orders"))
    )


def dedupe_audit(bronze: DataFrame) -> DataFrame:
    """Per load date, how many valid rows a single-date newest-version pick discards.

    ``exact_repeats`` counts valid rows identical in all ten columns (nulls
    matching) to another valid row of the date, beyond the first copy.

    Equal rows are folded first, then the rows of an order, then the date, so
    no row is copied for a distinct count and no task holds a whole date.
    """
    rows = bronze.groupBy(*BRONZE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    orders = rows.withColumn("_valid", is_valid_order()).groupBy("ingest_ds", "order_id").agg(
        F.sum("_copies").alias("_landed"),
        F.sum(F.when(F.col("_valid"), F.col("_copies")).otherwise(F.lit(0))).alias("_valid_rows"),
        F.count_if("_valid").alias("_distinct_rows"),
    )
    counts = orders.groupBy("ingest_ds").agg(
        F.sum("_landed").alias("landed"),
        F.sum("_valid_rows").alias("valid"),
        F.count_if(F.col("_valid_rows") > 0).alias("kept"),
        F.sum("_distinct_rows").alias("_distinct_valid_rows"),
    )
    return counts.select(
        "ingest_ds",
        "landed",
        F.col("valid").cast("bigint").alias("valid"),
        "kept",
        (F.col("valid") - F.col("_distinct_valid_rows")).cast("bigint").alias("exact_repeats"),
        (F.col("valid") - F.col("kept")).cast("bigint").alias("dropped"),
    )


def approx_distinct_orders_per_date(bronze: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct order ids per load date.

    The sketch is merged map-side, so no task ever holds a date's ids; the
    estimate is capped at the row count.
    """
    counts = bronze.groupBy("ingest_ds").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", relative_sd).alias("_estimate"),
    )
    return counts.select(
        "ingest_ds", "rows", F.least(F.col("_estimate"), F.col("rows")).cast("double").alias("approx_distinct_orders")
    )


def order_versions(bronze: DataFrame) -> DataFrame:
    """Each order's delivery history: versions, valid versions, load span, and what changed.

    Rows are first folded per (order, load), which collapses repeats within
    a load map-side; the per-order fold then counts loads as rows. Whether
    the status (null counted as a value) or the order date changed is read
    off the minimum and maximum over the valid rows, with no distinct
    aggregation.
    """
    valid = is_valid_order()
    status_value = F.when(valid, F.struct(F.col("status")))
    order_day = F.when(valid, utc_date("order_ts"))
    per_load = (
        bronze.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "ingest_ds", "_ingested_at")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(valid).alias("_valid"),
            F.min(status_value).alias("_status_lo"),
            F.max(status_value).alias("_status_hi"),
            F.min(order_day).alias("_day_lo"),
            F.max(order_day).alias("_day_hi"),
        )
    )
    grouped = per_load.groupBy("order_id").agg(
        F.sum("_rows").alias("versions"),
        F.sum("_valid").alias("valid_versions"),
        F.min("ingest_ds").alias("first_ingest_ds"),
        F.max("ingest_ds").alias("last_ingest_ds"),
        F.count(F.lit(1)).alias("loads"),
        F.min("_status_lo").alias("_status_lo"),
        F.max("_status_hi").alias("_status_hi"),
        F.min("_day_lo").alias("_day_lo"),
        F.max("_day_hi").alias("_day_hi"),
    )
    return grouped.select(
        "order_id",
        F.col("versions").cast("bigint").alias("versions"),
        F.col("valid_versions").cast("bigint").alias("valid_versions"),
        "first_ingest_ds",
        "last_ingest_ds",
        "loads",
        F.coalesce(F.col("_status_lo") != F.col("_status_hi"), F.lit(False)).alias("status_changed"),
        F.coalesce(F.col("_day_lo") != F.col("_day_hi"), F.lit(False)).alias("date_moved"),
    )


def upsert_preview(updates: DataFrame, silver: DataFrame) -> DataFrame:
    """Classifies each update as an insert, a real update or unchanged against silver.

    Identical silver copies are first counted together (map-side, so an
    order held in many copies does not load one task), then one left join
    of the updates with those counts on order_id is folded per order in the
    join's own partitioning: the updates are computed once.
    """
    u = updates.select("order_id", *[F.col(c).alias(f"_new_{c}") for c in COMPARED_COLUMNS])
    s = (
        silver.groupBy("order_id", *COMPARED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_in_silver", F.lit(True))
    )
    same = None
    for c in COMPARED_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_new_{c}"))
        same = eq if same is None else same & eq
    matched = F.coalesce(F.col("_in_silver"), F.lit(False))
    folded = (
        u.join(s, "order_id", "left")
        .groupBy("order_id")
        .agg(
            F.coalesce(F.sum(F.when(matched, F.col("_copies"))), F.lit(0)).cast("bigint").alias("silver_rows"),
            F.count_if(matched & ~same).alias("_differing"),
            F.min("order_date").alias("old_date"),
            F.max("_new_order_date").alias("new_date"),
        )
    )
    action = (
        F.when(F.col("silver_rows") == 0, F.lit("insert"))
        .when(F.col("_differing") > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return folded.select("order_id", action.alias("action"), "silver_rows", "old_date", "new_date")


def order_date_moves(newest: DataFrame, silver: DataFrame) -> DataFrame:
    """Orders whose newest version falls on another date than a silver row of the same id.

    ``newest`` holds one derived row per order (silver shape, with order_date).
    """
    new = newest.select("order_id", F.col("order_date").alias("new_date"))
    old = silver.select("order_id", F.col("order_date").alias("old_date")).distinct()
    return old.join(new, "order_id").where(F.col("old_date") != F.col("new_date")).select(
        "order_id", "old_date", "new_date"
    )


def orders_to_redeliver(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Orders known only from rejected rows, with how many there are and which loads brought them.

    The few rejected rows are grouped first; valid and silver orders then only
    take keys away.
    """
    named = bronze.where(F.col("order_id").isNotNull())
    rejected = named.where(~is_valid_order()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.min("ingest_ds").alias("first_ingest_ds"),
        F.max("ingest_ds").alias("last_ingest_ds"),
        F.sort_array(F.collect_set("_source")).alias("sources"),
    )
    delivered = named.where(is_valid_order()).select("order_id")
    return rejected.join(delivered, "order_id", "left_anti").join(silver.select("order_id"), "order_id", "left_anti")


def rejected_without_order(bronze: DataFrame) -> DataFrame:
    """Per load date, the rows without an order id: they cannot be asked for by order."""
    return partition_row_counts(bronze.where(F.col("order_id").isNull()), "ingest_ds")


def backfill_progress(attempts: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per backfill run, the load dates finished, those pending, and where a restart resumes.

    A date is finished once any attempt at it has finished. All lists are
    bounded by the calendar.
    """
    landed = bronze.agg(F.collect_set("ingest_ds").alias("landed"))
    finished = F.collect_set(F.when(F.col("finished_at").isNotNull(), F.col("ingest_ds")))
    runs = attempts.groupBy("run_id").agg(F.sort_array(finished).alias("finished_dates"))
    pending = F.sort_array(F.array_except("landed", "finished_dates")).alias("pending_dates")
    return runs.crossJoin(F.broadcast(landed)).select("run_id", "finished_dates", pending).withColumn(
        "resume_ds", F.get("pending_dates", F.lit(0))
    )
