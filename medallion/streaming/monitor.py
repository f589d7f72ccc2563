"""Continuous per-load-date quarantine rate of a bronze stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medallion.functions.validity import is_valid_order
from medallion.operators.quality import QUARANTINE_LIMIT
from medallion.streaming.sources import with_trigger

MONITOR_SCHEMA = "ingest_ds date, bronze_rows bigint, quarantined_rows bigint"


def rate_counts(bronze: DataFrame) -> DataFrame:
    """Streaming: landed and quarantined rows per load date (one small state row per date)."""
    return bronze.groupBy("ingest_ds").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~is_valid_order()).cast("bigint").alias("quarantined_rows"),
    )


def with_rate(counts: DataFrame, limit: float = QUARANTINE_LIMIT) -> DataFrame:
    ratio = F.col("quarantined_rows").cast("double") / F.col("bronze_rows").cast("double")
    return counts.select("ingest_ds", "bronze_rows", "quarantined_rows", ratio.alias("ratio"), (ratio < F.lit(limit)).alias("passed"))


def start_monitor(
    bronze: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Keeps ``out_path`` holding the current counts of every load date seen so far.

    Each micro-batch rewrites the whole (date-sized) result, so replaying a
    batch after a restart writes the same table.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (
        rate_counts(bronze)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return with_trigger(writer, available_now, interval).start()


def read_monitor(spark: SparkSession, out_path: str, limit: float = QUARANTINE_LIMIT) -> DataFrame:
    return with_rate(spark.read.schema(MONITOR_SCHEMA).parquet(out_path), limit)
