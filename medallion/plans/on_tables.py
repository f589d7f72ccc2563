"""Each operator and report run over a folder of input tables.

Every function takes a Spark session and the folder holding the input
tables as ``<name>.parquet`` (bronze_orders, silver_state, landing_lines,
txn_records, table_snapshots, data_files, file_refs) and returns the
result as a DataFrame, with the parameters a scheduled run would pass
(below). Where the answer can also be stated in SQL, the SQL sits beside
the function, written for DuckDB over the same tables registered as views
under their names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.operators import audits, batches, cleanse, customers, landing, maintenance, quality, sales
from medallion.sources.landing import parse_order_lines

log = logging.getLogger("medallion")

# Parameters of the scheduled run these functions stand for: the load date
# a daily build processes, the date since which silver changes refresh gold,
# the date table maintenance runs for, and the job's clock.
RUN_DATE = dt.date(2025, 2, 3)
CHANGES_SINCE = dt.date(2025, 3, 25)
MAINTENANCE_DATE = dt.date(2025, 4, 10)
RUN_TIME = dt.datetime(2025, 4, 30, 0, 0, 0, tzinfo=dt.timezone.utc)

_RUN_DATE = f"DATE '{RUN_DATE.isoformat()}'"
_RUN_TIME = f"TIMESTAMPTZ '{RUN_TIME.strftime('%Y-%m-%d %H:%M:%S')}+00'"
_CHANGES_SINCE = f"TIMESTAMPTZ '{CHANGES_SINCE.isoformat()} 00:00:00+00'"


def _cutoff(days: int) -> str:
    return f"TIMESTAMPTZ '{(MAINTENANCE_DATE - dt.timedelta(days=days)).isoformat()} 00:00:00+00'"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- shared SQL

# A bronze row is valid (two-valued: never null).
VALID_ORDER_SQL = """(order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
  AND quantity IS NOT NULL AND quantity > 0 AND unit_price IS NOT NULL
  AND NOT isnan(unit_price) AND NOT isinf(unit_price) AND unit_price >= 0)"""

# The UTC calendar date of order_ts.
ORDER_DATE_SQL = "CAST(timezone('UTC', order_ts) AS DATE)"

# quantity x unit_price in decimal, rounded half up to cents.
AMOUNT_SQL = "CAST(round(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(20,8)), 2) AS DOUBLE)"

def newest_valid_version_sql(where: str = "TRUE") -> str:
    """The newest valid version of each order among bronze rows matching ``where``."""
    return f"""
SELECT order_id, customer_id, product_id, quantity, unit_price, status, order_ts, ingest_ds, _ingested_at, _source
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingest_ds DESC NULLS LAST, _ingested_at DESC NULLS LAST, order_ts DESC NULLS LAST,
             quantity DESC NULLS LAST, unit_price DESC NULLS LAST, status DESC NULLS LAST,
             product_id DESC NULLS LAST, customer_id DESC NULLS LAST, _source DESC NULLS LAST) AS rn
  FROM bronze_orders WHERE {VALID_ORDER_SQL} AND ({where})
) WHERE rn = 1"""


def derived_newest_sql(where: str = "TRUE") -> str:
    """Silver rows derived from the newest valid versions among bronze rows matching ``where``."""
    return f"""
SELECT order_id, customer_id, product_id, quantity, unit_price, {AMOUNT_SQL} AS amount, status, order_ts,
       {ORDER_DATE_SQL} AS order_date, {_RUN_TIME} AS updated_at
FROM ({newest_valid_version_sql(where)})"""


def upserted_silver_sql(where: str = "TRUE") -> str:
    """silver_state after upserting the derived newest versions of bronze rows matching ``where``:
    every silver row of an updated order is replaced, new orders are inserted."""
    cols = ["customer_id", "product_id", "quantity", "unit_price", "amount", "status", "order_ts", "order_date", "updated_at"]
    pick = ", ".join(f"CASE WHEN u.order_id IS NOT NULL THEN u.{c} ELSE s.{c} END AS {c}" for c in cols)
    return f"""
WITH u AS ({derived_newest_sql(where)})
SELECT s.order_id, {pick} FROM silver_state s LEFT JOIN u ON s.order_id = u.order_id
UNION ALL
SELECT * FROM u WHERE order_id NOT IN (SELECT order_id FROM silver_state WHERE order_id IS NOT NULL)"""


NEWEST_VALID_VERSION_SQL = newest_valid_version_sql()
DERIVED_NEWEST_SQL = derived_newest_sql()


def _sales_sql(source: str) -> str:
    """Daily product sales over a relation with silver columns, with exact money."""
    return f"""
SELECT order_date, product_id, orders, units,
  CAST(coalesce(round(revenue, 2), 0) AS DOUBLE) AS revenue,
  CASE WHEN n > 0 THEN sign(m) * ((abs(m) * 2 + n * 10000) // (n * 20000)) / 100.0 END AS avg_order_value,
  cancelled_orders, {_RUN_TIME} AS computed_at
FROM (
  SELECT order_date, product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
    sum(CAST(amount AS DECIMAL(18,6))) FILTER (WHERE status IS NOT NULL AND status <> 'CANCELLED') AS revenue,
    CAST(sum(CAST(amount AS DECIMAL(18,6))) * 1000000 AS HUGEINT) AS m,
    count(amount) AS n,
    CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled_orders
  FROM ({source}) GROUP BY order_date, product_id
)"""


# ---------------------------------------------------------------- cleansing

def valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that pass validation."""
    return cleanse.valid_orders(read_input(spark, tables_dir, "bronze_orders"))


VALID_ORDERS_SQL = f"SELECT * FROM bronze_orders WHERE {VALID_ORDER_SQL}"


def quarantine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows that fail validation, with reason and quarantine time."""
    return cleanse.quarantine_orders(read_input(spark, tables_dir, "bronze_orders"), RUN_TIME)


QUARANTINE_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, unit_price, status, order_ts, ingest_ds,
       'failed validation' AS reason, {_RUN_TIME} AS _quarantined_at
FROM bronze_orders WHERE NOT {VALID_ORDER_SQL}"""


def latest_order_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid version of every order over all deliveries."""
    return cleanse.latest_order_version(read_input(spark, tables_dir, "bronze_orders"))


LATEST_ORDER_VERSION_SQL = NEWEST_VALID_VERSION_SQL


def derive_order_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows derived from the newest valid versions."""
    return cleanse.silver_updates(read_input(spark, tables_dir, "bronze_orders"), RUN_TIME)


DERIVE_ORDER_FIELDS_SQL = DERIVED_NEWEST_SQL


def bronze_date_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load date of bronze, the input of a daily silver build."""
    return read_input(spark, tables_dir, "bronze_orders").where(F.col("ingest_ds") == F.lit(RUN_DATE))


BRONZE_DATE_SLICE_SQL = f"SELECT * FROM bronze_orders WHERE ingest_ds = {_RUN_DATE}"


# ---------------------------------------------------------------- gold

def daily_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales figures per product over silver."""
    return sales.daily_product_sales(read_input(spark, tables_dir, "silver_state"), RUN_TIME)


DAILY_PRODUCT_SALES_SQL = _sales_sql("SELECT * FROM silver_state")


def daily_product_sales_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily product sales straight from all landed bronze, corrections applied, nothing written."""
    silver = cleanse.silver_updates(read_input(spark, tables_dir, "bronze_orders"), RUN_TIME)
    return sales.daily_product_sales(silver, RUN_TIME)


DAILY_PRODUCT_SALES_FROM_BRONZE_SQL = _sales_sql(DERIVED_NEWEST_SQL)


def gold_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold figures that change when every landed bronze order is applied to silver."""
    silver = read_input(spark, tables_dir, "silver_state")
    updated = cleanse.merge_upsert(silver, cleanse.silver_updates(read_input(spark, tables_dir, "bronze_orders"), RUN_TIME))
    return sales.gold_corrections(sales.daily_product_sales(silver, RUN_TIME), sales.daily_product_sales(updated, RUN_TIME))


def _gold_corrections_sql() -> str:
    before = _sales_sql("SELECT * FROM silver_state")
    after = _sales_sql(upserted_silver_sql())
    return f"""
SELECT coalesce(b.order_date, a.order_date) AS order_date, coalesce(b.product_id, a.product_id) AS product_id,
  CAST(coalesce(b.orders, 0) AS BIGINT) AS orders_before, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders_after,
  CAST(coalesce(b.revenue, 0) AS DOUBLE) AS revenue_before, CAST(coalesce(a.revenue, 0) AS DOUBLE) AS revenue_after,
  CAST(round(CAST(coalesce(a.revenue, 0) AS DECIMAL(20,2)) - CAST(coalesce(b.revenue, 0) AS DECIMAL(20,2)), 2) AS DOUBLE)
    AS revenue_change,
  CAST(coalesce(a.cancelled_orders, 0) - coalesce(b.cancelled_orders, 0) AS BIGINT) AS cancelled_change
FROM ({before}) b FULL OUTER JOIN ({after}) a
  ON b.order_date IS NOT DISTINCT FROM a.order_date AND b.product_id IS NOT DISTINCT FROM a.product_id
WHERE coalesce(b.orders, 0) <> coalesce(a.orders, 0) OR coalesce(b.units, 0) <> coalesce(a.units, 0)
   OR coalesce(b.revenue, 0) <> coalesce(a.revenue, 0)
   OR coalesce(b.cancelled_orders, 0) <> coalesce(a.cancelled_orders, 0)"""


def changed_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates whose silver rows were written since the refresh date."""
    return sales.changed_order_dates(read_input(spark, tables_dir, "silver_state"), CHANGES_SINCE)


CHANGED_ORDER_DATES_SQL = f"SELECT DISTINCT order_date FROM silver_state WHERE updated_at >= {_CHANGES_SINCE}"


def changed_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All silver rows of the order dates that changed since the refresh date."""
    return sales.changed_date_rows(read_input(spark, tables_dir, "silver_state"), CHANGES_SINCE)


CHANGED_DATE_ROWS_SQL = f"SELECT * FROM silver_state WHERE order_date IN ({CHANGED_ORDER_DATES_SQL})"


def order_date_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose newest bronze version lies on another order date than their silver row."""
    newest = cleanse.silver_updates(read_input(spark, tables_dir, "bronze_orders"), RUN_TIME)
    return audits.order_date_moves(newest, read_input(spark, tables_dir, "silver_state"))


ORDER_DATE_MOVES_SQL = f"""
SELECT DISTINCT s.order_id, s.order_date AS old_date, n.order_date AS new_date
FROM silver_state s JOIN ({DERIVED_NEWEST_SQL}) n ON s.order_id = n.order_id
WHERE s.order_date <> n.order_date"""


def upsert_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each newest valid bronze order classified as insert, update or unchanged against silver."""
    updates = cleanse.silver_updates(read_input(spark, tables_dir, "bronze_orders"), RUN_TIME)
    return audits.upsert_preview(updates, read_input(spark, tables_dir, "silver_state"))


UPSERT_PREVIEW_SQL = f"""
WITH u AS ({DERIVED_NEWEST_SQL}),
m AS (
  SELECT s.order_id, count(*) AS silver_rows, min(s.order_date) AS old_date,
    count(*) FILTER (WHERE NOT (
      s.customer_id IS NOT DISTINCT FROM u.customer_id AND s.product_id IS NOT DISTINCT FROM u.product_id
      AND s.quantity IS NOT DISTINCT FROM u.quantity AND s.unit_price IS NOT DISTINCT FROM u.unit_price
      AND s.amount IS NOT DISTINCT FROM u.amount AND s.status IS NOT DISTINCT FROM u.status
      AND s.order_ts IS NOT DISTINCT FROM u.order_ts AND s.order_date IS NOT DISTINCT FROM u.order_date)) AS differing
  FROM silver_state s JOIN u ON s.order_id = u.order_id GROUP BY s.order_id)
SELECT u.order_id,
  CASE WHEN m.silver_rows IS NULL THEN 'insert' WHEN m.differing > 0 THEN 'update' ELSE 'unchanged' END AS action,
  CAST(coalesce(m.silver_rows, 0) AS BIGINT) AS silver_rows, m.old_date, u.order_date AS new_date
FROM u LEFT JOIN m ON u.order_id = m.order_id"""


# ---------------------------------------------------------------- audits

def bronze_rows_per_ingest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed per load date."""
    return audits.partition_row_counts(read_input(spark, tables_dir, "bronze_orders"), "ingest_ds")


BRONZE_ROWS_PER_INGEST_DATE_SQL = "SELECT ingest_ds, count(*) AS row_count FROM bronze_orders GROUP BY ingest_ds"


def quarantine_rate_per_ingest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined share of each load date against the 5% limit."""
    return audits.quarantine_rate_per_ingest_date(read_input(spark, tables_dir, "bronze_orders"))


QUARANTINE_RATE_PER_INGEST_DATE_SQL = f"""
SELECT ingest_ds, bronze_rows, quarantined_rows,
  CAST(quarantined_rows AS DOUBLE) / CAST(bronze_rows AS DOUBLE) AS ratio,
  CAST(quarantined_rows AS DOUBLE) / CAST(bronze_rows AS DOUBLE) < 0.05 AS passed
FROM (SELECT ingest_ds, count(*) AS bronze_rows,
        CAST(count(*) FILTER (WHERE NOT {VALID_ORDER_SQL}) AS BIGINT) AS quarantined_rows
      FROM bronze_orders GROUP BY ingest_ds)"""


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each validation rule, per load date."""
    return audits.quarantine_reasons(read_input(spark, tables_dir, "bronze_orders"))


QUARANTINE_REASONS_SQL = """SELECT ingest_ds, rule, count(*) AS failed_rows FROM (
  SELECT ingest_ds, unnest(list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id missing' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id missing' END,
    CASE WHEN order_ts IS NULL THEN 'order_ts missing' END,
    CASE WHEN quantity IS NULL THEN 'quantity missing' END,
    CASE WHEN quantity <= 0 THEN 'quantity not positive' END,
    CASE WHEN unit_price IS NULL THEN 'unit_price missing' END,
    CASE WHEN isnan(unit_price) OR unit_price = 'Infinity'::DOUBLE THEN 'unit_price not a finite number' END,
    CASE WHEN unit_price < 0 THEN 'unit_price negative' END], lambda x: x IS NOT NULL)) AS rule
  FROM bronze_orders)
GROUP BY ingest_ds, rule"""


def silver_rows_per_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows and distinct orders per order date."""
    return audits.silver_rows_per_order_date(read_input(spark, tables_dir, "silver_state"))


SILVER_ROWS_PER_ORDER_DATE_SQL = """
SELECT order_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders
FROM silver_state GROUP BY order_date"""


def late_arrivals_per_ingest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows per load date and lag in days behind the order date."""
    return audits.late_arrivals_per_ingest_date(read_input(spark, tables_dir, "bronze_orders"))


LATE_ARRIVALS_PER_INGEST_DATE_SQL = f"""
SELECT ingest_ds, CAST(ingest_ds - {ORDER_DATE_SQL} AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT order_id) AS distinct_orders
FROM bronze_orders WHERE {VALID_ORDER_SQL} GROUP BY 1, 2"""


def dedupe_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows a single-date newest-version pick discards, per load date."""
    return audits.dedupe_audit(read_input(spark, tables_dir, "bronze_orders"))


DEDUPE_AUDIT_SQL = f"""
WITH rows AS (SELECT *, {VALID_ORDER_SQL} AS ok FROM bronze_orders),
copies AS (SELECT ingest_ds, count(*) - 1 AS extra FROM rows WHERE ok
           GROUP BY order_id, customer_id, product_id, quantity, unit_price, status, order_ts,
                    ingest_ds, _ingested_at, _source)
SELECT r.ingest_ds, count(*) AS landed, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid,
  count(DISTINCT order_id) FILTER (WHERE ok) AS kept,
  CAST(coalesce((SELECT sum(c.extra) FROM copies c WHERE c.ingest_ds = r.ingest_ds), 0) AS BIGINT) AS exact_repeats,
  CAST(count(*) FILTER (WHERE ok) - count(DISTINCT order_id) FILTER (WHERE ok) AS BIGINT) AS dropped
FROM rows r GROUP BY r.ingest_ds"""


def approx_distinct_orders_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an estimate of distinct orders per load date."""
    return audits.approx_distinct_orders_per_date(read_input(spark, tables_dir, "bronze_orders"))


def order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's delivery history across loads."""
    return audits.order_versions(read_input(spark, tables_dir, "bronze_orders"))


ORDER_VERSIONS_SQL = f"""
WITH rows AS (SELECT *, {VALID_ORDER_SQL} AS ok FROM bronze_orders WHERE order_id IS NOT NULL)
SELECT order_id, count(*) AS versions, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS valid_versions,
  min(ingest_ds) AS first_ingest_ds, max(ingest_ds) AS last_ingest_ds,
  count(DISTINCT (ingest_ds, _ingested_at)) AS loads,
  count(DISTINCT coalesce(status, chr(0) || 'null')) FILTER (WHERE ok) > 1 AS status_changed,
  count(DISTINCT {ORDER_DATE_SQL}) FILTER (WHERE ok) > 1 AS date_moved
FROM rows GROUP BY order_id"""


# ---------------------------------------------------------------- landing

def parse_landing_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON order lines parsed into typed fields against the declared schema."""
    return parse_order_lines(read_input(spark, tables_dir, "landing_lines"), keep=("line_id",))


def parsed_lines_sql(where: str = "TRUE") -> str:
    """Typed order fields of non-blank landing lines matching ``where``; a field is
    read only when its JSON type is the declared one."""
    ts = "j->>'$.order_ts'"
    iso = r"\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?"
    zone = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"

    def integer(name: str) -> str:
        return (f"CASE WHEN json_type(j, '$.{name}') IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(j->>'$.{name}' AS INTEGER) END AS {name}")

    def text(name: str) -> str:
        return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN j->>'$.{name}' END AS {name}"

    return f"""
SELECT line_id, dt, {text('order_id')}, {integer('customer_id')}, {integer('product_id')}, {integer('quantity')},
  CASE WHEN json_type(j, '$.unit_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(j->>'$.unit_price' AS DOUBLE) END AS unit_price,
  {text('status')},
  CASE WHEN json_type(j, '$.order_ts') = 'VARCHAR' AND regexp_full_match({ts}, '{iso}')
       THEN TRY_CAST(CASE WHEN regexp_matches({ts}, '{zone}') THEN {ts} ELSE {ts} || 'Z' END AS TIMESTAMPTZ)
  END AS order_ts
FROM (SELECT *, CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{{') THEN CAST(line AS JSON) END AS j
      FROM landing_lines WHERE NOT regexp_full_match(line, '\\s*') AND ({where}))"""


PARSE_LANDING_JSON_SQL = f"""SELECT line_id, order_id, customer_id, product_id, quantity, unit_price, status, order_ts
FROM ({parsed_lines_sql()})"""


def landing_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are not one complete JSON object."""
    return landing.landing_bad_lines(read_input(spark, tables_dir, "landing_lines"))


LANDING_BAD_LINES_SQL = """SELECT line_id, path, dt, line_no,
  CASE WHEN regexp_full_match(line, '\\s*') THEN 'empty' ELSE 'malformed' END AS kind
FROM landing_lines WHERE NOT coalesce(json_valid(line) AND starts_with(ltrim(line), '{'), false)"""


def landing_extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level JSON fields beyond the declared order schema, per landing date."""
    return landing.landing_extra_fields(read_input(spark, tables_dir, "landing_lines"))


LANDING_EXTRA_FIELDS_SQL = """SELECT dt, field_name, count(*) AS lines, count(DISTINCT path) AS files
FROM (SELECT DISTINCT line_id, dt, path, unnest(json_keys(CAST(line AS JSON))) AS field_name
      FROM (SELECT * FROM landing_lines WHERE json_valid(line) AND starts_with(ltrim(line), '{')))
WHERE field_name NOT IN ('order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'status', 'order_ts')
GROUP BY dt, field_name"""


# ---------------------------------------------------------------- batches

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "txn_records")


def gross_up_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step 10% tax on each record."""
    return batches.gross_up(_records(spark, tables_dir)).select("record_id", "batch_id", "amount", "amount_with_tax")


_GROSS_UP_SQL = "CAST(round(CAST(amount AS DECIMAL(20,0)) * 1.1, 2) AS DOUBLE)"
_TAX_SQL = "round(CAST(amount AS DECIMAL(20,0)) * 0.10, 2)"
_WITH_TAX_SQL = f"round(CAST(amount AS DECIMAL(20,0)) + {_TAX_SQL}, 2)"

GROSS_UP_TAX_SQL = f"SELECT record_id, batch_id, amount, {_GROSS_UP_SQL} AS amount_with_tax FROM txn_records"


def add_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-step 10% tax on each record."""
    return batches.add_tax(_records(spark, tables_dir)).select("record_id", "batch_id", "amount", "tax", "amount_with_tax")


ADD_TAX_SQL = f"""SELECT record_id, batch_id, amount, CAST({_TAX_SQL} AS DOUBLE) AS tax,
  CAST({_WITH_TAX_SQL} AS DOUBLE) AS amount_with_tax FROM txn_records"""


def classify_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HIGH_VALUE or NORMAL label of each taxed record."""
    return batches.classify_value(batches.add_tax(_records(spark, tables_dir))).select(
        "record_id", "amount_with_tax", "status"
    )


_CLASSIFIED_SQL = f"""SELECT *, CASE WHEN amount_with_tax >= 500 THEN 'HIGH_VALUE'
  WHEN amount_with_tax < 500 THEN 'NORMAL' END AS status
FROM (SELECT record_id, batch_id, customer, amount, CAST({_TAX_SQL} AS DOUBLE) AS tax,
        CAST({_WITH_TAX_SQL} AS DOUBLE) AS amount_with_tax FROM txn_records)"""

CLASSIFY_VALUE_SQL = f"SELECT record_id, amount_with_tax, status FROM ({_CLASSIFIED_SQL})"


def batch_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grossed-up total of each batch."""
    return batches.batch_total(batches.gross_up(_records(spark, tables_dir)))


BATCH_TOTAL_SQL = f"""SELECT batch_id, CAST(sum(CAST(awt AS DECIMAL(38,2))) AS DOUBLE) AS total_with_tax
FROM (SELECT batch_id, {_GROSS_UP_SQL} AS awt FROM txn_records) GROUP BY batch_id"""


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count, amount, tax and taxed totals and high-value count per batch."""
    return batches.batch_summary(batches.classify_value(batches.add_tax(_records(spark, tables_dir))))


_SUMMARY_SQL = f"""SELECT batch_id, count(*) AS record_count,
  CAST(round(sum(CAST(amount AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_amount,
  CAST(round(sum(CAST(tax AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_tax,
  CAST(round(sum(CAST(amount_with_tax AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_with_tax,
  CAST(count(*) FILTER (WHERE status = 'HIGH_VALUE') AS BIGINT) AS high_value_count
FROM ({_CLASSIFIED_SQL}) GROUP BY batch_id"""

BATCH_SUMMARY_SQL = _SUMMARY_SQL


def route_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch routed to the high-value or normal load by its summarised total."""
    summary = batches.batch_summary(batches.classify_value(batches.add_tax(_records(spark, tables_dir))))
    return batches.route_batches(summary).select("batch_id", "record_count", "total_with_tax", "route", "needs_review")


ROUTE_BATCHES_SQL = f"""SELECT batch_id, record_count, total_with_tax,
  CASE WHEN coalesce(total_with_tax >= 5000, false) THEN 'load_high_value' ELSE 'load_normal' END AS route,
  coalesce(total_with_tax >= 5000, false) AS needs_review
FROM ({_SUMMARY_SQL})"""


def gross_up_total_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross up, total and route each batch (strictly over 1000 is high value)."""
    return batches.gross_up_total_route(_records(spark, tables_dir))


GROSS_UP_TOTAL_ROUTE_SQL = f"""SELECT batch_id, record_count, total_with_tax,
  CASE WHEN coalesce(total_with_tax > 1000, false) THEN 'load_high_value' ELSE 'load_normal' END AS route,
  coalesce(total_with_tax > 1000, false) AS needs_review
FROM (SELECT batch_id, count(*) AS record_count,
        CAST(sum(CAST(awt AS DECIMAL(38,2))) AS DOUBLE) AS total_with_tax
      FROM (SELECT batch_id, {_GROSS_UP_SQL} AS awt FROM txn_records) GROUP BY batch_id)"""


def validate_tax_summarise_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed summaries of the batches whose every amount is present and positive."""
    return batches.validate_tax_summarise_route(_records(spark, tables_dir)).passed


VALIDATE_TAX_SUMMARISE_ROUTE_SQL = f"""SELECT batch_id, record_count, total_amount, total_tax, total_with_tax,
  high_value_count,
  CASE WHEN total_with_tax >= 5000 THEN 'load_high_value' ELSE 'load_normal' END AS route,
  coalesce(total_with_tax >= 5000, false) AS needs_review
FROM ({_SUMMARY_SQL})
WHERE batch_id NOT IN (SELECT batch_id FROM txn_records WHERE amount IS NULL OR amount <= 0)"""


def assert_positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of batches with no missing or non-positive amount, marked valid."""
    return batches.assert_positive_amounts(_records(spark, tables_dir)).passed


ASSERT_POSITIVE_AMOUNTS_SQL = """SELECT *, true AS valid FROM txn_records
WHERE batch_id NOT IN (SELECT batch_id FROM txn_records WHERE amount IS NULL OR amount <= 0)"""


# ---------------------------------------------------------------- quality

def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "bronze_orders")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "silver_state")


def check_bronze_has_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze holds at least one row for the run date."""
    return quality.check_partition_has_rows(_bronze(spark, tables_dir), RUN_DATE)


CHECK_BRONZE_HAS_ROWS_SQL = f"""SELECT 'bronze has rows for ds' AS check_name, CAST(count(*) AS DOUBLE) AS observed,
  count(*) > 0 AS passed FROM bronze_orders WHERE ingest_ds = {_RUN_DATE}"""


def check_silver_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row has its own order_id."""
    return quality.check_unique(_silver(spark, tables_dir))


CHECK_SILVER_UNIQUE_SQL = """SELECT 'silver order_id unique' AS check_name,
  CAST(count(*) - count(DISTINCT order_id) AS DOUBLE) AS observed,
  count(*) - count(DISTINCT order_id) = 0 AS passed FROM silver_state"""


def check_silver_no_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No silver row lacks its order or customer key."""
    return quality.check_not_null(_silver(spark, tables_dir))


CHECK_SILVER_NO_NULL_KEYS_SQL = """SELECT 'silver no null keys' AS check_name,
  CAST(count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS DOUBLE) AS observed,
  count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) = 0 AS passed FROM silver_state"""


def check_silver_amount_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No silver order has a negative amount."""
    return quality.check_non_negative(_silver(spark, tables_dir))


CHECK_SILVER_AMOUNT_NON_NEGATIVE_SQL = """SELECT 'silver amount >= 0' AS check_name,
  CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) AS observed,
  count(*) FILTER (WHERE amount < 0) = 0 AS passed FROM silver_state"""


def check_quarantine_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewer than 5% of the run date's bronze rows were quarantined."""
    return quality.check_quarantine_ratio(_bronze(spark, tables_dir), RUN_DATE)


CHECK_QUARANTINE_RATIO_SQL = f"""SELECT 'quarantine < 5% of bronze' AS check_name,
  CASE WHEN n > 0 THEN CAST(bad AS DOUBLE) / n END AS observed,
  coalesce(n > 0 AND CAST(bad AS DOUBLE) / n < 0.05, false) AS passed
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE NOT {VALID_ORDER_SQL}) AS bad
      FROM bronze_orders WHERE ingest_ds = {_RUN_DATE})"""


def _gold_over_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_product_sales(_silver(spark, tables_dir), RUN_TIME)


def check_gold_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table computed over silver holds at least one row."""
    return quality.check_not_empty(_gold_over_silver(spark, tables_dir))


CHECK_GOLD_NOT_EMPTY_SQL = """SELECT 'gold not empty' AS check_name, CAST(count(*) AS DOUBLE) AS observed,
  count(*) > 0 AS passed FROM (SELECT DISTINCT order_date, product_id FROM silver_state)"""


def check_gold_reconciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold revenue agrees with non-cancelled silver amounts within one unit."""
    return quality.check_reconciles(_gold_over_silver(spark, tables_dir), _silver(spark, tables_dir))


CHECK_GOLD_RECONCILES_SQL = f"""SELECT 'gold revenue reconciles with silver' AS check_name,
  CAST(abs(g - s) AS DOUBLE) AS observed, abs(g - s) < 1.0 AS passed
FROM (SELECT coalesce(sum(CAST(revenue AS DECIMAL(18,6))), 0) AS g FROM ({DAILY_PRODUCT_SALES_SQL})),
     (SELECT coalesce(sum(CAST(amount AS DECIMAL(18,6))) FILTER (WHERE status IS NOT NULL AND status <> 'CANCELLED'), 0) AS s
      FROM silver_state)"""


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven checks of the gate for the run date, as a report."""
    silver = _silver(spark, tables_dir)
    return quality.quality_report(_bronze(spark, tables_dir), silver, sales.daily_product_sales(silver, RUN_TIME), RUN_DATE)


QUALITY_GATE_SQL = " UNION ALL ".join(
    f"({q})"
    for q in (
        CHECK_BRONZE_HAS_ROWS_SQL,
        CHECK_SILVER_UNIQUE_SQL,
        CHECK_SILVER_NO_NULL_KEYS_SQL,
        CHECK_SILVER_AMOUNT_NON_NEGATIVE_SQL,
        CHECK_QUARANTINE_RATIO_SQL,
        CHECK_GOLD_NOT_EMPTY_SQL,
        CHECK_GOLD_RECONCILES_SQL,
    )
)


# ---------------------------------------------------------------- maintenance

def _meta(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_input(spark, tables_dir, "table_snapshots"),
        read_input(spark, tables_dir, "data_files"),
        read_input(spark, tables_dir, "file_refs"),
    )


def compaction_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions whose small live files should be rewritten."""
    _, files, refs = _meta(spark, tables_dir)
    return maintenance.compaction_plan(files, refs)


COMPACTION_PLAN_SQL = """SELECT table_name, partition_value, count(*) AS input_files, CAST(sum(size_bytes) AS BIGINT) AS input_bytes,
  CAST(greatest(1, ceil(sum(size_bytes) / 134217728.0)) AS BIGINT) AS output_files
FROM data_files
WHERE partition_value IS NOT NULL AND size_bytes < 134217728
  AND file_path IN (SELECT file_path FROM file_refs)
GROUP BY table_name, partition_value HAVING count(*) >= 5"""


def expired_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots past retention that are not among their table's newest five."""
    snaps, _, _ = _meta(spark, tables_dir)
    return maintenance.expired_snapshots(snaps, MAINTENANCE_DATE)


EXPIRED_SNAPSHOTS_SQL = f"""SELECT snapshot_id, table_name, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS rk
  FROM table_snapshots) WHERE committed_at < {_cutoff(7)} AND rk > 5"""


def orphan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreferenced files older than the safety age."""
    _, files, refs = _meta(spark, tables_dir)
    return maintenance.orphan_files(files, refs, MAINTENANCE_DATE)


ORPHAN_FILES_SQL = f"""SELECT file_path, table_name, size_bytes, modified_at FROM data_files
WHERE NOT contains(file_path, '/metadata/') AND modified_at < {_cutoff(3)}
  AND file_path NOT IN (SELECT file_path FROM file_refs)"""


def files_freed_by_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files only expired snapshots reference."""
    snaps, _, refs = _meta(spark, tables_dir)
    return maintenance.files_freed_by_expiry(snaps, refs, MAINTENANCE_DATE)


FILES_FREED_BY_EXPIRY_SQL = f"""WITH e AS ({EXPIRED_SNAPSHOTS_SQL}),
k AS (SELECT s.snapshot_id, e.snapshot_id IS NOT NULL AS expired FROM table_snapshots s
      LEFT JOIN e ON s.snapshot_id = e.snapshot_id)
SELECT r.file_path, CAST(count(*) FILTER (WHERE k.expired) AS BIGINT) AS expired_refs,
  max(r.record_count) FILTER (WHERE k.expired) AS record_count
FROM file_refs r JOIN k ON r.snapshot_id = k.snapshot_id
GROUP BY r.file_path
HAVING count(*) FILTER (WHERE k.expired) > 0 AND count(*) FILTER (WHERE NOT k.expired) = 0"""


def missing_referenced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referenced files storage no longer lists."""
    snaps, files, refs = _meta(spark, tables_dir)
    return maintenance.missing_referenced_files(refs, files, snaps)


MISSING_REFERENCED_FILES_SQL = """SELECT r.file_path, min(s.table_name) AS table_name,
  count(DISTINCT r.snapshot_id) AS snapshots, max(s.committed_at) AS newest_commit
FROM file_refs r LEFT JOIN table_snapshots s ON r.snapshot_id = s.snapshot_id
WHERE r.file_path NOT IN (SELECT file_path FROM data_files)
GROUP BY r.file_path"""


def partition_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, small files, bytes, referenced and empty files per table partition."""
    _, files, refs = _meta(spark, tables_dir)
    return maintenance.partition_file_stats(files, refs)


PARTITION_FILE_STATS_SQL = """SELECT table_name, partition_value, count(*) AS files,
  CAST(count(*) FILTER (WHERE size_bytes < 134217728) AS BIGINT) AS small_files,
  CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
  CAST(count(*) FILTER (WHERE file_path IN (SELECT file_path FROM file_refs)) AS BIGINT) AS referenced_files,
  CAST(count(*) FILTER (WHERE size_bytes = 0) AS BIGINT) AS empty_files
FROM data_files WHERE partition_value IS NOT NULL GROUP BY table_name, partition_value"""


def table_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions to compact, snapshots to expire and orphans to remove, per table."""
    snaps, files, refs = _meta(spark, tables_dir)
    return maintenance.maintenance_report(snaps, files, refs, MAINTENANCE_DATE)


TABLE_MAINTENANCE_SQL = f"""WITH t AS (SELECT table_name FROM table_snapshots UNION SELECT table_name FROM data_files),
c AS (SELECT table_name, count(*) AS n FROM ({COMPACTION_PLAN_SQL}) GROUP BY table_name),
e AS (SELECT table_name, count(*) AS n FROM ({EXPIRED_SNAPSHOTS_SQL}) GROUP BY table_name),
o AS (SELECT table_name, count(*) AS n FROM ({ORPHAN_FILES_SQL}) GROUP BY table_name)
SELECT t.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS partitions_to_compact,
  CAST(coalesce(e.n, 0) AS BIGINT) AS snapshots_expired, CAST(coalesce(o.n, 0) AS BIGINT) AS orphan_files
FROM t LEFT JOIN c ON t.table_name = c.table_name LEFT JOIN e ON t.table_name = e.table_name
  LEFT JOIN o ON t.table_name = o.table_name"""


GOLD_CORRECTIONS_SQL = _gold_corrections_sql()


def sales_as_of_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order date's sales as they stood after every load."""
    return sales.sales_as_of_load(read_input(spark, tables_dir, "bronze_orders"))


SALES_AS_OF_LOAD_SQL = f"""WITH loads AS (SELECT DISTINCT ingest_ds AS as_of FROM bronze_orders),
known AS (
  SELECT as_of, status, {ORDER_DATE_SQL} AS order_date, CAST({AMOUNT_SQL} AS DECIMAL(30,2)) AS amount
  FROM loads JOIN bronze_orders ON ingest_ds <= as_of WHERE {VALID_ORDER_SQL}
  QUALIFY row_number() OVER (
    PARTITION BY as_of, order_id
    ORDER BY ingest_ds DESC, _ingested_at DESC, order_ts DESC, quantity DESC, unit_price DESC, status DESC NULLS LAST,
             product_id DESC NULLS LAST, customer_id DESC, _source DESC) = 1)
SELECT as_of, order_date, count(*) AS orders,
  CAST(coalesce(sum(amount) FILTER (status <> 'CANCELLED'), 0) AS DOUBLE) AS revenue,
  count(*) FILTER (status = 'CANCELLED') AS cancelled_orders
FROM known GROUP BY as_of, order_date"""


def orders_to_redeliver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that exist only as rejected rows; rejected rows without an order id are logged per load date."""
    bronze = read_input(spark, tables_dir, "bronze_orders")
    for day, rows in sorted(audits.rejected_without_order(bronze).collect()):
        log.info("load date %s: %d rejected rows name no order", day, rows)
    return audits.orders_to_redeliver(bronze, read_input(spark, tables_dir, "silver_state"))


ORDERS_TO_REDELIVER_SQL = f"""SELECT order_id, count(*) AS rejected_rows, min(ingest_ds) AS first_ingest_ds,
  max(ingest_ds) AS last_ingest_ds, list_sort(list(DISTINCT _source)) AS sources
FROM bronze_orders WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM silver_state WHERE order_id IS NOT NULL)
GROUP BY order_id HAVING NOT bool_or({VALID_ORDER_SQL})"""


def backfill_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished and pending load dates of every backfill run."""
    return audits.backfill_progress(
        read_input(spark, tables_dir, "backfill_log"), read_input(spark, tables_dir, "bronze_orders")
    )


BACKFILL_PROGRESS_SQL = """WITH finished AS (
  SELECT DISTINCT run_id, ingest_ds FROM backfill_log WHERE finished_at IS NOT NULL),
pending AS (
  SELECT run_id, ingest_ds FROM (SELECT DISTINCT run_id FROM backfill_log), (SELECT DISTINCT ingest_ds FROM bronze_orders)
  EXCEPT SELECT run_id, ingest_ds FROM finished)
SELECT run_id,
  coalesce((SELECT list(ingest_ds ORDER BY ingest_ds) FROM finished f WHERE f.run_id = r.run_id), []) AS finished_dates,
  coalesce((SELECT list(ingest_ds ORDER BY ingest_ds) FROM pending p WHERE p.run_id = r.run_id), []) AS pending_dates,
  (SELECT min(ingest_ds) FROM pending p WHERE p.run_id = r.run_id) AS resume_ds
FROM (SELECT DISTINCT run_id FROM backfill_log) r"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each week's newcomers buy again in later weeks, and what they spend."""
    return customers.customer_retention(read_input(spark, tables_dir, "silver_state"))


CUSTOMER_RETENTION_SQL = """WITH purchases AS (
  SELECT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS week, CAST(amount AS DECIMAL(18,6)) AS amount
  FROM silver_state WHERE customer_id IS NOT NULL AND status IS NOT NULL AND status <> 'CANCELLED'),
firsts AS (SELECT customer_id, min(week) AS cohort_week FROM purchases GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_customers FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_customers,
  count(DISTINCT customer_id) AS active_customers, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM purchases JOIN firsts USING (customer_id) JOIN sizes USING (cohort_week) GROUP BY ALL"""
