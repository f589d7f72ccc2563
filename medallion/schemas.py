"""Declared schemas of the four lakehouse tables and their partition columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ORDER_FIELDS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_ts", T.TimestampType()),
    ]
)

BRONZE = T.StructType(
    ORDER_FIELDS.fields
    + [
        T.StructField("ingest_ds", T.DateType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

QUARANTINE = T.StructType(
    ORDER_FIELDS.fields
    + [
        T.StructField("ingest_ds", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("_quarantined_at", T.TimestampType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("orders", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("cancelled_orders", T.LongType()),
        T.StructField("computed_at", T.TimestampType()),
    ]
)

CHANGES = T.StructType(
    [
        T.StructField("ingest_ds", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("change", T.StringType()),
        *(field for field in SILVER.fields if field.name not in ("order_id", "updated_at")),
        T.StructField("old_order_date", T.DateType()),
    ]
)

CHECK_RESULT = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A lakehouse table: its qualified name, schema and partition column."""

    name: str
    schema: T.StructType
    partition_column: str

    @property
    def namespace(self) -> str:
        return self.name.split(".", 1)[0]

    @property
    def relative_path(self) -> str:
        return self.name.replace(".", "/")


BRONZE_ORDERS = TableSpec("bronze.orders", BRONZE, "ingest_ds")
SILVER_ORDERS = TableSpec("silver.orders", SILVER, "order_date")
QUARANTINE_ORDERS = TableSpec("silver.orders_quarantine", QUARANTINE, "ingest_ds")
GOLD_DAILY_PRODUCT_SALES = TableSpec("gold.daily_product_sales", GOLD, "order_date")

# What each load changed in silver, for systems that keep a copy.
ORDER_CHANGES = TableSpec("silver.order_changes", CHANGES, "ingest_ds")

# The four tables of the lakehouse, in the order every job creates them.
LAKEHOUSE_TABLES = (BRONZE_ORDERS, SILVER_ORDERS, QUARANTINE_ORDERS, GOLD_DAILY_PRODUCT_SALES)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
