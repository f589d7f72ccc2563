"""The streaming jobs run to completion over a folder of input tables.

Each function streams one input table (read as a file stream, in place),
waits until everything present has been consumed, and returns the state of
its output table read back from storage. Warehouses and checkpoints live
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medallion import schemas
from medallion.plans.on_tables import QUARANTINE_RATE_PER_INGEST_DATE_SQL
from medallion.sources.tables import Warehouse, new_work_dir
from medallion.streaming import landing, monitor, silver
from medallion.streaming.sources import bronze_stream, landing_lines_stream


def stream_landing_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after streaming every landing line into it."""
    wh = Warehouse(spark, new_work_dir(spark, "stream-landing"))
    lines = landing_lines_stream(spark, tables_dir, pattern="landing_lines.parquet")
    landing.start_landing(lines, wh.path(schemas.BRONZE_ORDERS), f"{wh.root}/_checkpoints/landing").awaitTermination()
    return wh.read(schemas.BRONZE_ORDERS)


def stream_daily_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after streaming all of bronze, refreshing every date each micro-batch touches."""
    wh = Warehouse(spark, new_work_dir(spark, "stream-gold"))
    silver.run_to_completion(wh, tables_dir, quarantine=False, refresh_gold=True, pattern="bronze_orders.parquet")
    return wh.read(schemas.GOLD_DAILY_PRODUCT_SALES)


def stream_quarantine_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-load-date quarantine rate after streaming all of bronze."""
    root = new_work_dir(spark, "stream-monitor")
    stream = bronze_stream(spark, tables_dir, pattern="bronze_orders.parquet")
    monitor.start_monitor(stream, f"{root}/rates", f"{root}/_checkpoint").awaitTermination()
    return monitor.read_monitor(spark, f"{root}/rates")


STREAM_QUARANTINE_MONITOR_SQL = QUARANTINE_RATE_PER_INGEST_DATE_SQL
