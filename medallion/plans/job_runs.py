"""The writing jobs run end to end over a folder of input tables.

Each function takes a Spark session and the folder holding the input tables
as ``<name>.parquet``, runs one job against a fresh warehouse under the
session's checkpoint folder (input tables are read in place, never copied
or written), and returns what the job wrote, read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion import schemas
from medallion.operators import batches
from medallion.plans import audited_loads, corrections, jobs
from medallion.plans import on_tables
from medallion.plans.on_tables import CHANGES_SINCE, RUN_DATE, RUN_TIME, read_input
from medallion.sources.tables import Warehouse, new_work_dir

log = logging.getLogger("medallion")


def input_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def fresh_warehouse(spark: SparkSession, tables_dir: str, purpose: str, **inputs: str) -> Warehouse:
    """An empty warehouse; ``inputs`` maps table names to input tables read in place."""
    mapping = {
        {"bronze": "bronze.orders", "silver": "silver.orders"}[k]: input_path(tables_dir, v) for k, v in inputs.items()
    }
    return Warehouse(spark, new_work_dir(spark, purpose), inputs=mapping)


def bronze_ingest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the run date's raw JSON lines into bronze and returns the landed partition."""
    wh = fresh_warehouse(spark, tables_dir, "bronze-ingest")
    lines = read_input(spark, tables_dir, "landing_lines").where(F.col("dt") == F.lit(RUN_DATE))
    jobs.ingest_bronze_lines(wh, RUN_DATE, lines, RUN_TIME, f"landing_lines/dt={RUN_DATE.isoformat()}")
    return wh.scan_partition(schemas.BRONZE_ORDERS, RUN_DATE)


BRONZE_INGEST_JSON_SQL = f"""SELECT order_id, customer_id, product_id, quantity, unit_price, status, order_ts,
  dt AS ingest_ds, {on_tables._RUN_TIME} AS _ingested_at, 'landing_lines/dt={RUN_DATE.isoformat()}' AS _source
FROM ({on_tables.parsed_lines_sql(f"dt = DATE '{RUN_DATE.isoformat()}'")})"""


def quarantine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantines the invalid rows of every bronze load date; returns the quarantine table."""
    wh = fresh_warehouse(spark, tables_dir, "quarantine", bronze="bronze_orders")
    jobs.quarantine_all(wh, RUN_TIME)
    return wh.read(schemas.QUARANTINE_ORDERS)


QUARANTINE_ORDERS_SQL = on_tables.QUARANTINE_ORDERS_SQL


def gold_refresh_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes gold for order dates silver changed since the refresh date; returns the gold table."""
    wh = fresh_warehouse(spark, tables_dir, "gold-refresh", silver="silver_state")
    jobs.refresh_gold(wh, CHANGES_SINCE, RUN_TIME)
    return wh.read(schemas.GOLD_DAILY_PRODUCT_SALES)


GOLD_REFRESH_INCREMENTAL_SQL = on_tables._sales_sql(
    f"SELECT * FROM silver_state WHERE order_date IN ({on_tables.CHANGED_ORDER_DATES_SQL})"
)


def gold_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds gold from all of silver; returns the gold table."""
    wh = fresh_warehouse(spark, tables_dir, "gold-rebuild", silver="silver_state")
    jobs.rebuild_gold(wh, RUN_TIME)
    return wh.read(schemas.GOLD_DAILY_PRODUCT_SALES)


GOLD_FULL_REBUILD_SQL = on_tables.DAILY_PRODUCT_SALES_SQL


def restate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds silver and gold from all landed bronze, gates, and returns gold.

    The gate's results are logged; a failing check does not hide the rebuilt
    tables from the caller.
    """
    wh = fresh_warehouse(spark, tables_dir, "restate", bronze="bronze_orders")
    try:
        jobs.restate_history(wh, RUN_TIME, ds=RUN_DATE)
    except jobs.quality.QualityGateFailed as failed:
        log.warning("restated, but the quality gate failed: %s", failed.failed)
    return wh.read(schemas.GOLD_DAILY_PRODUCT_SALES)


RESTATE_HISTORY_SQL = on_tables.DAILY_PRODUCT_SALES_FROM_BRONZE_SQL


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled day from the run date's raw JSON lines; returns the step report.

    A failed quality gate is reported with every check, and maintenance is
    then skipped.
    """
    wh = fresh_warehouse(spark, tables_dir, "daily-run")
    lines = read_input(spark, tables_dir, "landing_lines").where(F.col("dt") == F.lit(RUN_DATE))
    source = f"landing_lines/dt={RUN_DATE.isoformat()}"
    metadata = tuple(read_input(spark, tables_dir, t) for t in ("table_snapshots", "data_files", "file_refs"))
    return jobs.daily_run(wh, RUN_DATE, RUN_TIME, lines=lines, source=source, raise_on_gate=False, metadata=metadata)


def route_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarises and routes every batch, loads them partitioned by route, returns the loaded rows."""
    records = read_input(spark, tables_dir, "txn_records")
    summary = batches.batch_summary(batches.classify_value(batches.add_tax(records)))
    routed = batches.route_batches(summary).select("batch_id", "record_count", "total_with_tax", "route", "needs_review")
    return jobs.deliver_batches(routed, new_work_dir(spark, "route-batches"))


ROUTE_BATCHES_SQL = on_tables.ROUTE_BATCHES_SQL


def gross_up_total_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grosses up, totals and routes every batch, loads them by route, returns the loaded rows."""
    routed = batches.gross_up_total_route(read_input(spark, tables_dir, "txn_records"))
    return jobs.deliver_batches(routed, new_work_dir(spark, "gross-up-route"))


GROSS_UP_TOTAL_ROUTE_SQL = on_tables.GROSS_UP_TOTAL_ROUTE_SQL


def validate_tax_summarise_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates, taxes, summarises and routes batches; reports failures; returns the loaded batches."""
    result = batches.validate_tax_summarise_route(read_input(spark, tables_dir, "txn_records"))
    out = new_work_dir(spark, "validate-route")
    jobs.report_failed_batches(result.failures, f"{out}/failed")
    return jobs.deliver_batches(result.passed, f"{out}/loaded")


VALIDATE_TAX_SUMMARISE_ROUTE_SQL = on_tables.VALIDATE_TAX_SUMMARISE_ROUTE_SQL


def assert_positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of passing batches marked valid; failed batches are reported with a bad record id."""
    result = batches.assert_positive_amounts(read_input(spark, tables_dir, "txn_records"))
    jobs.report_failed_batches(result.failures, new_work_dir(spark, "failed-batches"))
    return result.passed


ASSERT_POSITIVE_AMOUNTS_SQL = on_tables.ASSERT_POSITIVE_AMOUNTS_SQL


def silver_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes what each load of bronze changed in silver; returns the whole feed."""
    wh = fresh_warehouse(spark, tables_dir, "change-feed", bronze="bronze_orders")
    corrections.write_change_feed(wh)
    return wh.read(schemas.ORDER_CHANGES)


SILVER_CHANGE_FEED_SQL = f"""WITH versions AS (
  SELECT *, {on_tables.AMOUNT_SQL} AS amount, {on_tables.ORDER_DATE_SQL} AS order_date
  FROM bronze_orders WHERE {on_tables.VALID_ORDER_SQL}
  QUALIFY row_number() OVER (
    PARTITION BY ingest_ds, order_id
    ORDER BY _ingested_at DESC, order_ts DESC, quantity DESC, unit_price DESC, status DESC NULLS LAST,
             product_id DESC NULLS LAST, customer_id DESC, _source DESC) = 1),
compared AS (
  SELECT *, row(customer_id, product_id, quantity, unit_price, amount, status, order_ts, order_date) AS now,
    lag(now) OVER loads AS before, lag(order_date) OVER loads AS old_order_date, row_number() OVER loads AS load
  FROM versions WINDOW loads AS (PARTITION BY order_id ORDER BY ingest_ds))
SELECT ingest_ds, order_id, CASE WHEN load = 1 THEN 'insert' ELSE 'update' END AS change, customer_id, product_id, quantity,
  unit_price, amount, status, order_ts, order_date, old_order_date
FROM compared WHERE load = 1 OR before IS DISTINCT FROM now"""


def publish_audited_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after publishing, from nothing, every load of bronze that passes its check."""
    wh = fresh_warehouse(spark, tables_dir, "audited-loads", bronze="bronze_orders")
    audited_loads.publish_audited_loads(wh, RUN_TIME)
    return wh.read(schemas.SILVER_ORDERS)


PUBLISH_AUDITED_LOADS_SQL = on_tables.derived_newest_sql(f"""ingest_ds IN (
  SELECT ingest_ds FROM bronze_orders GROUP BY ingest_ds HAVING count(*) FILTER (NOT {on_tables.VALID_ORDER_SQL}) < 0.05 * count(*))""")
