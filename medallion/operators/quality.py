"""Data-quality checks and the gate that blocks downstream work when any fails.

Each check is a one-row DataFrame ``(check_name, observed, passed)``;
``passed`` is never null. Checks over the same table share one scan.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion import schemas
from medallion.functions.money import DOUBLE_PRECISION, amount_sum, total
from medallion.functions.time import as_date
from medallion.functions.validity import is_valid_order
from medallion.operators.cleanse import latest_per_key
from medallion.operators.sales import CANCELLED

log = logging.getLogger("medallion")

# Check names as reported by the gate.
BRONZE_HAS_ROWS = "bronze has rows for ds"
SILVER_UNIQUE = "silver order_id unique"
SILVER_NO_NULL_KEYS = "silver no null keys"
SILVER_AMOUNT_NON_NEGATIVE = "silver amount >= 0"
QUARANTINE_RATIO = "quarantine < 5% of bronze"
GOLD_NOT_EMPTY = "gold not empty"
GOLD_RECONCILES = "gold revenue reconciles with silver"

# The seven checks of the gate, in the order they are reported.
GATE_CHECKS = (
    BRONZE_HAS_ROWS,
    SILVER_UNIQUE,
    SILVER_NO_NULL_KEYS,
    SILVER_AMOUNT_NON_NEGATIVE,
    QUARANTINE_RATIO,
    GOLD_NOT_EMPTY,
    GOLD_RECONCILES,
)

# The quarantined share must stay under 5%; gold and silver revenue must agree
# within one currency unit.
QUARANTINE_LIMIT = 0.05
RECONCILE_TOLERANCE = 1.0


class QualityGateFailed(RuntimeError):
    """Raised after reporting, naming every failed check."""

    def __init__(self, failed: list[str], results: list[tuple[str, float | None, bool]] | None = None):
        super().__init__(f"tables are not fit for use; checks not passed: {'; '.join(failed)}")
        self.failed = failed
        self.results = results or []


def _check(name: str, observed: Column, passed: Column) -> Column:
    """One check result as a struct, to be exploded with the others of the same scan."""
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.cast("double").alias("observed"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def _rows(aggregated: DataFrame, *checks: Column) -> DataFrame:
    """Explodes check structs computed from one aggregated row into one row per check.

    Every check of a table is computed from that table's single aggregate, so
    the table is scanned once however many checks read it.
    """
    return aggregated.select(F.inline(F.array(*checks)))


def _bronze_day(bronze: DataFrame, ds: dt.date) -> DataFrame:
    return bronze.where(F.col("ingest_ds") == F.lit(as_date(ds))).agg(
        F.count(F.lit(1)).alias("bronze"), F.count_if(~is_valid_order()).alias("bad")
    )


def _has_rows(n: Column, name: str = BRONZE_HAS_ROWS) -> Column:
    return _check(name, n, n > 0)


def _ratio(bronze_rows: Column, bad_rows: Column, limit: float) -> Column:
    ratio = F.when(bronze_rows > 0, bad_rows.cast("double") / bronze_rows.cast("double"))
    return _check(QUARANTINE_RATIO, ratio, (bronze_rows > 0) & (ratio < F.lit(limit)))


def check_partition_has_rows(bronze: DataFrame, ds: dt.date, name: str = BRONZE_HAS_ROWS) -> DataFrame:
    """Rows of the run date, any validity; passes when there is at least one."""
    counts = bronze.where(F.col("ingest_ds") == F.lit(as_date(ds))).agg(F.count(F.lit(1)).alias("n"))
    return _rows(counts, _has_rows(F.col("n"), name))


def _silver_totals(silver: DataFrame) -> DataFrame:
    earning = F.col("status").isNotNull() & (F.col("status") != F.lit(CANCELLED))
    return silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("ids"),
        F.count_if(F.col("order_id").isNull() | F.col("customer_id").isNull()).alias("null_keys"),
        F.count_if(F.coalesce(F.col("amount") < 0, F.lit(False))).alias("negative"),
        amount_sum("amount", earning).alias("silver_revenue"),
    )


def _silver_checks() -> list[Column]:
    rows, ids = F.col("rows"), F.col("ids")
    return [
        _check(SILVER_UNIQUE, rows - ids, rows == ids),
        _check(SILVER_NO_NULL_KEYS, F.col("null_keys"), F.col("null_keys") == 0),
        _check(SILVER_AMOUNT_NON_NEGATIVE, F.col("negative"), F.col("negative") == 0),
    ]


def silver_checks(silver: DataFrame) -> DataFrame:
    """Uniqueness of order_id, no null keys and no negative amount, in one scan of silver.

    Uniqueness is exact: rows minus distinct non-null ids, so a null id is a
    violation and ids differing only in blanks are distinct.
    """
    return _rows(_silver_totals(silver), *_silver_checks())


def check_unique(silver: DataFrame) -> DataFrame:
    return _rows(_silver_totals(silver), _silver_checks()[0])


def check_not_null(silver: DataFrame) -> DataFrame:
    return _rows(_silver_totals(silver), _silver_checks()[1])


def check_non_negative(silver: DataFrame) -> DataFrame:
    return _rows(_silver_totals(silver), _silver_checks()[2])


def check_quarantine_ratio(
    bronze: DataFrame, ds: dt.date, limit: float = QUARANTINE_LIMIT, quarantine: DataFrame | None = None
) -> DataFrame:
    """Share of the run date's bronze rows that were quarantined; an empty date fails.

    Without a quarantine table the quarantined rows are those of the date that
    fail validation, counted in the same scan as the bronze rows.
    """
    if quarantine is None:
        counts = _bronze_day(bronze, ds)
    else:
        day = F.col("ingest_ds") == F.lit(as_date(ds))
        b = bronze.where(day).agg(F.count(F.lit(1)).alias("bronze"))
        counts = b.crossJoin(quarantine.where(day).agg(F.count(F.lit(1)).alias("bad")))
    return _rows(counts, _ratio(F.col("bronze"), F.col("bad"), limit))


def _gold_totals(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        amount_sum("revenue").alias("gold_revenue"),
    )


def _gold_checks(tolerance: float) -> list[Column]:
    gold, silver = F.col("gold_revenue"), F.col("silver_revenue")
    exact = F.abs(F.coalesce(gold["exact"], F.lit(0)) - F.coalesce(silver["exact"], F.lit(0))).cast("double")
    beyond = gold["beyond"].isNotNull() | silver["beyond"].isNotNull()
    rounded = F.abs(total(gold) - total(silver))
    # Doubles of this size are further apart than the tolerance.
    rounded = F.when(rounded <= F.abs(total(silver)) * DOUBLE_PRECISION, 0.0).otherwise(rounded)
    gap = F.when(beyond, rounded).otherwise(exact)
    return [
        _check(GOLD_NOT_EMPTY, F.col("gold_rows"), F.col("gold_rows") > 0),
        _check(GOLD_RECONCILES, gap, gap < F.lit(tolerance)),
    ]


def check_not_empty(gold: DataFrame) -> DataFrame:
    """The gold table holds at least one row."""
    counts = gold.agg(F.count(F.lit(1)).alias("gold_rows"))
    return _rows(counts, _check(GOLD_NOT_EMPTY, F.col("gold_rows"), F.col("gold_rows") > 0))


def check_reconciles(gold: DataFrame, silver: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Total gold revenue is within ``tolerance`` of non-cancelled silver amounts (strictly)."""
    earning = F.col("status").isNotNull() & (F.col("status") != F.lit(CANCELLED))
    s = silver.agg(amount_sum("amount", earning).alias("silver_revenue"))
    return _rows(_gold_totals(gold).crossJoin(s), _gold_checks(tolerance)[1])


def gold_checks(gold: DataFrame, silver: DataFrame, tolerance: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Gold is not empty, and its revenue agrees with non-cancelled silver amounts.

    Both sums are exact decimals (0 when empty); a gap equal to the tolerance fails.
    """
    return _rows(_gold_totals(gold).crossJoin(_silver_totals(silver)), *_gold_checks(tolerance))


def quality_report(
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    ds: dt.date,
    quarantine: DataFrame | None = None,
    limit: float = QUARANTINE_LIMIT,
    tolerance: float = RECONCILE_TOLERANCE,
) -> DataFrame:
    """All seven gate checks as seven rows, in the gate's order.

    Each table is aggregated once into a single row (bronze for the run date,
    silver, gold, and the quarantine when given); the one-row aggregates are
    joined and exploded into the seven checks.
    """
    if quarantine is None:
        day = _bronze_day(bronze, ds)
    else:
        on_day = F.col("ingest_ds") == F.lit(as_date(ds))
        day = bronze.where(on_day).agg(F.count(F.lit(1)).alias("bronze")).crossJoin(
            quarantine.where(on_day).agg(F.count(F.lit(1)).alias("bad"))
        )
    totals = day.crossJoin(_silver_totals(silver)).crossJoin(_gold_totals(gold))
    silver_unique, silver_keys, silver_amounts = _silver_checks()
    gold_not_empty, gold_reconciles = _gold_checks(tolerance)
    return _rows(
        totals,
        _has_rows(F.col("bronze")),
        silver_unique,
        silver_keys,
        silver_amounts,
        _ratio(F.col("bronze"), F.col("bad"), limit),
        gold_not_empty,
        gold_reconciles,
    ).select(*schemas.column_names(schemas.CHECK_RESULT))


def enforce(report: DataFrame) -> list[tuple[str, float | None, bool]]:
    """Collects and logs the (seven-row) report, then raises naming every failed check.

    Every result is returned, or raised with, so that a caller can pass them on.
    """
    rows = [(r["check_name"], r["observed"], bool(r["passed"])) for r in report.collect()]
    for name, observed, ok in rows:
        log.log(logging.INFO if ok else logging.ERROR, "%s: observed %s, which is %s", name, observed, "fine" if ok else "not allowed")
    failed = [name for name, _, ok in rows if not ok]
    if failed:
        raise QualityGateFailed(failed, rows)
    return rows


# Which of several sound silver rows of one order a repair keeps: the greatest in this order.
REPAIR_ORDER = (
    "updated_at",
    "order_ts",
    "quantity",
    "unit_price",
    "status",
    "product_id",
    "customer_id",
    "amount",
    "order_date",
)


def repair_orders(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver with one sound row per order, and the removed rows with the ``check`` each failed.

    Rows without an order or customer, or with a negative amount, go first, so
    that they never hide a sound row. Only orders with several sound rows are
    then ranked; all other rows pass through.
    """
    no_key = F.col("order_id").isNull() | F.col("customer_id").isNull()
    negative = F.coalesce((F.col("amount") < 0) & ~F.isnan("amount"), F.lit(False))
    failed = F.when(no_key, F.lit(SILVER_NO_NULL_KEYS)).when(negative, F.lit(SILVER_AMOUNT_NON_NEGATIVE))
    sound = silver.where(failed.isNull())
    several = sound.groupBy("order_id").count().where("count > 1").select("order_id")
    repeated = sound.join(several, "order_id", "left_semi").select(*silver.columns)
    newest = latest_per_key(repeated, "order_id", REPAIR_ORDER)
    removed = silver.where(failed.isNotNull()).withColumn("check", failed).unionByName(
        repeated.exceptAll(newest).withColumn("check", F.lit(SILVER_UNIQUE))
    )
    return sound.join(several, "order_id", "left_anti").select(*silver.columns).unionByName(newest), removed
