"""Validation, quarantine, newest-version selection and upsert of orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion import schemas
from medallion.functions.money import line_amount
from medallion.functions.time import timestamp_literal, utc_date
from medallion.functions.validity import ON_NULL_QUARANTINE, is_quarantined, is_valid_order

# Reason recorded on every quarantined row.
QUARANTINE_REASON = "failed validation"

# Order in which versions of one order are compared: the later load wins, then
# the later load run; remaining ties are broken on the order's own fields so
# the pick never depends on how rows were partitioned. Nulls rank lowest.
VERSION_ORDER = (
    "ingest_ds",
    "_ingested_at",
    "order_ts",
    "quantity",
    "unit_price",
    "status",
    "product_id",
    "customer_id",
    "_source",
)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The target's columns, by name and in its order, cast to its types; extra columns are dropped.

    A missing column is an error rather than a silent null column.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; present: {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def valid_orders(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass every validation rule, unchanged; repeats stay repeated."""
    return bronze.where(is_valid_order())


def quarantine_orders(
    bronze: DataFrame, now: dt.datetime, on_null: str = ON_NULL_QUARANTINE
) -> DataFrame:
    """Bronze rows that fail validation, with a reason and the quarantine time.

    Duplicates are kept: the quarantine is an audit of what arrived.
    """
    return bronze.where(is_quarantined(on_null)).select(
        *[F.col(f.name) for f in schemas.ORDER_FIELDS.fields],
        F.col("ingest_ds"),
        F.lit(QUARANTINE_REASON).alias("reason"),
        timestamp_literal(now).alias("_quarantined_at"),
    )


def latest_per_key(df: DataFrame, key: str | list[str], order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (each column descending, nulls last).

    A top-1 ``row_number`` filter. Spark plans it with a group limit on both
    sides of the shuffle, so every map task keeps one row per key before
    anything moves: a key holding a large share of all rows is collapsed
    map-side instead of landing whole in one task. Rows tied on every
    ordering column are taken as copies.
    """
    newest_first = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def latest_order_version(bronze: DataFrame) -> DataFrame:
    """The newest valid version of every order; invalid rows never take part."""
    return latest_per_key(valid_orders(bronze), "order_id")


def derive_order_fields(latest: DataFrame, now: dt.datetime) -> DataFrame:
    """Silver rows: amount in exact decimal rounded half up, UTC order date, update time."""
    return latest.select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        line_amount("quantity", "unit_price").alias("amount"),
        "status",
        "order_ts",
        utc_date("order_ts").alias("order_date"),
        timestamp_literal(now).alias("updated_at"),
    )


def silver_updates(bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """The silver rows a set of bronze rows produces: newest valid version, derived."""
    return derive_order_fields(latest_order_version(bronze), now)


def merge_upsert(target: DataFrame, updates: DataFrame, key: str = "order_id") -> DataFrame:
    """Target rows after an upsert on ``key``, as SQL MERGE with update-all and insert-all.

    Every target row whose key occurs in ``updates`` is replaced by that
    update (a key the target holds twice stays as two identical rows), keys
    new to the target are inserted, and nothing else changes. A null key
    never matches. ``updates`` must be unique by key.

    Replacements are a left join of the target with the updates: the target
    streams through, and adaptive execution can split a key the target holds
    many copies of, or broadcast the updates by their measured size. Inserts
    are an anti join with the keys that the updates and the target share.
    """
    others = [c for c in target.columns if c != key]
    incoming = updates.select(
        F.col(key), *[F.col(c).alias(f"_new_{c}") for c in others], F.lit(True).alias("_matched")
    )
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    replaced = target.join(incoming, key, "left").select(
        *[
            F.col(key) if c == key else F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            for c in target.columns
        ]
    )
    existing = target.select(key).join(updates.select(key), key, "left_semi").distinct()
    inserted = updates.join(existing, key, "left_anti").select(*target.columns)
    return replaced.unionByName(inserted)
