"""Transaction batches: validate, tax, classify, summarise and route whole batches.

Records carry a ``batch_id``; every per-record step is a column expression
and every per-batch step one aggregation keyed on ``batch_id``, with partial
aggregation before the shuffle. Money is computed in decimal, rounded half
up, and returned as double.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.functions.money import decimal_literal, round_half_up

# Record labels and the two loads a batch can be routed to.
HIGH_VALUE = "HIGH_VALUE"
NORMAL = "NORMAL"
LOAD_HIGH_VALUE = "load_high_value"
LOAD_NORMAL = "load_normal"

# Tax defaults: a one-step gross-up factor and a two-step rate.
GROSS_UP_FACTOR = Decimal("1.1")
TAX_RATE = Decimal("0.10")
# A taxed record at or above this is HIGH_VALUE.
HIGH_VALUE_RECORD = 500
# Batch routing limits: a grossed-up batch total strictly over 1000, and a
# summarised batch total at or over 5000, go to the high-value load.
GROSS_UP_ROUTE_LIMIT = 1000
SUMMARY_ROUTE_LIMIT = 5000

_MONEY = "decimal(38,2)"


def _whole_amount(col: str = "amount") -> Column:
    return F.col(col).cast("decimal(20,0)")


def _taxed_decimal(rate: Decimal) -> tuple[Column, Column]:
    tax = F.round(_whole_amount() * decimal_literal(rate), 2)
    return tax, F.round(_whole_amount() + tax, 2)


def gross_up(records: DataFrame, factor: Decimal | float = GROSS_UP_FACTOR) -> DataFrame:
    """Adds ``amount_with_tax = amount x factor``, rounded half up to cents."""
    return records.withColumn(
        "amount_with_tax", round_half_up(_whole_amount() * decimal_literal(factor))
    )


def add_tax(records: DataFrame, rate: Decimal | float = TAX_RATE) -> DataFrame:
    """Adds ``tax = amount x rate`` and ``amount_with_tax = amount + tax``, each rounded half up."""
    tax, total = _taxed_decimal(Decimal(str(rate)))
    return records.withColumns({"tax": tax.cast("double"), "amount_with_tax": total.cast("double")})


def classify_value(taxed: DataFrame, threshold: float = HIGH_VALUE_RECORD) -> DataFrame:
    """Adds ``status``: HIGH_VALUE at or above the threshold, NORMAL below, null when unknown."""
    awt = F.col("amount_with_tax")
    status = F.when(awt >= F.lit(threshold), F.lit(HIGH_VALUE)).when(awt < F.lit(threshold), F.lit(NORMAL))
    return taxed.withColumn("status", status)


def _exact_sum(col: str) -> Column:
    return F.sum(F.col(col).cast(_MONEY))


def batch_total(taxed: DataFrame, by: str = "batch_id") -> DataFrame:
    """Sum of ``amount_with_tax`` per batch, skipping nulls; null when every value is null."""
    return taxed.groupBy(by).agg(_exact_sum("amount_with_tax").cast("double").alias("total_with_tax"))


def batch_summary(classified: DataFrame, by: str = "batch_id") -> DataFrame:
    """Per batch: record count, amount, tax and taxed totals (half up to cents), high-value count."""
    return classified.groupBy(by).agg(
        F.count(F.lit(1)).alias("record_count"),
        round_half_up(_exact_sum("amount")).alias("total_amount"),
        round_half_up(_exact_sum("tax")).alias("total_tax"),
        round_half_up(_exact_sum("amount_with_tax")).alias("total_with_tax"),
        F.count_if(F.coalesce(F.col("status") == F.lit(HIGH_VALUE), F.lit(False)))
        .cast("bigint")
        .alias("high_value_count"),
    )


def route_batches(
    summary: DataFrame,
    threshold: float = SUMMARY_ROUTE_LIMIT,
    inclusive: bool = True,
    total_col: str = "total_with_tax",
) -> DataFrame:
    """Adds ``route`` and ``needs_review``: whole batches go to the high-value or normal load.

    A batch at the threshold is high value when ``inclusive``; a null total
    routes to the normal load.
    """
    total = F.col(total_col)
    over = total >= F.lit(threshold) if inclusive else total > F.lit(threshold)
    high = F.coalesce(over, F.lit(False))
    return summary.withColumns(
        {
            "route": F.when(high, F.lit(LOAD_HIGH_VALUE)).otherwise(F.lit(LOAD_NORMAL)),
            "needs_review": high,
        }
    )


def is_bad_amount(col: str = "amount") -> Column:
    """A record is bad when its amount is missing or not positive."""
    return F.coalesce(F.col(col) <= 0, F.lit(True))


def _needs_correction(record_id: Column) -> Column:
    """What to tell whoever has to correct a record with a bad amount."""
    return F.format_string("record %s needs an amount above zero", record_id)


@dataclass(frozen=True)
class BatchValidation:
    """Records of batches that passed, and one row per failed batch naming a bad record."""

    passed: DataFrame
    failures: DataFrame


def assert_positive_amounts(records: DataFrame, id_col: str = "record_id", by: str = "batch_id") -> BatchValidation:
    """Fail-fast validation per batch.

    A batch with any bad record fails as a whole and contributes no record;
    ``failures`` names the smallest bad record id of each failed batch. The
    passing records are an anti join against the failed batches, so the check
    runs even when a caller reads no column (``count()``) of the result.
    """
    bad_id = F.min(F.when(is_bad_amount(), F.col(id_col)))
    failures = (
        records.groupBy(by)
        .agg(bad_id.alias("bad_record_id"), F.count_if(is_bad_amount()).cast("bigint").alias("bad_records"))
        .where(F.col("bad_records") > 0)
        .select(
            by,
            "bad_record_id",
            "bad_records",
            _needs_correction(F.col("bad_record_id")).alias("message"),
        )
    )
    passed = records.join(failures.select(by), by, "left_anti").select(*records.columns, F.lit(True).alias("valid"))
    return BatchValidation(passed=passed, failures=failures)


def require_positive_amounts(records: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Strict form: the job fails at the first bad record, naming it.

    The check sits in a filter rather than in an unused column, so Catalyst
    cannot prune it away when only a count is taken.
    """
    guard = F.when(is_bad_amount(), F.raise_error(_needs_correction(F.col(id_col))).cast("boolean")).otherwise(F.lit(True))
    return records.where(guard).withColumn("valid", F.lit(True))


def gross_up_total_route(records: DataFrame, threshold: float = GROSS_UP_ROUTE_LIMIT) -> DataFrame:
    """Gross up every record, total each batch, route totals strictly over ``threshold``."""
    totals = gross_up(records).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        _exact_sum("amount_with_tax").cast("double").alias("total_with_tax"),
    )
    return route_batches(totals, threshold=threshold, inclusive=False)


def validate_tax_summarise_route(records: DataFrame, threshold: float = SUMMARY_ROUTE_LIMIT) -> BatchValidation:
    """Validate, tax, classify and summarise each batch, then route it.

    One aggregation per batch both summarises and counts bad records; failed
    batches are split off afterwards, so the whole job is a single shuffle.
    ``passed`` holds one routed summary row per passing batch.
    """
    classified = classify_value(add_tax(records))
    summary = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        round_half_up(_exact_sum("amount")).alias("total_amount"),
        round_half_up(_exact_sum("tax")).alias("total_tax"),
        round_half_up(_exact_sum("amount_with_tax")).alias("total_with_tax"),
        F.count_if(F.coalesce(F.col("status") == F.lit(HIGH_VALUE), F.lit(False)))
        .cast("bigint")
        .alias("high_value_count"),
        F.count_if(is_bad_amount()).cast("bigint").alias("_bad_records"),
        F.min(F.when(is_bad_amount(), F.col("record_id"))).alias("_bad_record_id"),
    )
    passed = route_batches(summary.where(F.col("_bad_records") == 0), threshold=threshold).select(
        "batch_id",
        "record_count",
        "total_amount",
        "total_tax",
        "total_with_tax",
        "high_value_count",
        "route",
        "needs_review",
    )
    failures = summary.where(F.col("_bad_records") > 0).select(
        "batch_id",
        F.col("_bad_record_id").alias("bad_record_id"),
        F.col("_bad_records").alias("bad_records"),
        _needs_correction(F.col("_bad_record_id")).alias("message"),
    )
    return BatchValidation(passed=passed, failures=failures)
