"""Continuous quarantine and upsert of bronze rows into silver, and the gold that follows it.

Two streaming queries share the bronze stream. One appends invalid rows to
the quarantine table with the exactly-once file sink. The other keeps, in
Spark's state store, the greatest version of every order seen so far (a
streaming ``max`` over the version struct, emitted in update mode), so a
late-arriving older version can never overwrite a newer one; each
micro-batch upserts the orders whose newest version it changed. The upsert
is idempotent, so replaying a micro-batch after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medallion import schemas
from medallion.functions.validity import is_quarantined, is_valid_order
from medallion.operators.cleanse import QUARANTINE_REASON, VERSION_ORDER, derive_order_fields
from medallion.sources.tables import Warehouse, WorkFolder
from medallion.streaming.sources import bronze_stream, with_trigger

log = logging.getLogger("medallion")


def newest_versions(bronze: DataFrame) -> DataFrame:
    """Streaming: the greatest valid version of every order so far (emit in update mode)."""
    others = [c for c in schemas.column_names(schemas.BRONZE) if c != "order_id" and c not in VERSION_ORDER]
    version = F.struct(*[F.col(c) for c in list(VERSION_ORDER) + others])
    return (
        bronze.where(is_valid_order())
        .groupBy("order_id")
        .agg(F.max(version).alias("_newest"))
        .select("order_id", *[F.col(f"_newest.{c}").alias(c) for c in list(VERSION_ORDER) + others])
    )


def quarantined_rows(bronze: DataFrame) -> DataFrame:
    return bronze.where(is_quarantined()).select(
        *schemas.column_names(schemas.ORDER_FIELDS),
        "ingest_ds",
        F.lit(QUARANTINE_REASON).alias("reason"),
        F.current_timestamp().alias("_quarantined_at"),
    )


def _upsert_batch(wh: Warehouse, refresh_gold: bool):
    from medallion.plans.jobs import refresh_gold_dates, upsert_silver

    def apply(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        with WorkFolder(wh.spark, "stream-silver") as work:
            touched = upsert_silver(wh, work.stage(derive_order_fields(batch, now)))
        if refresh_gold:
            refresh_gold_dates(wh, touched, now)
        log.warning("stream batch %d upserted; %d order date(s) touched", batch_id, len(touched))

    return apply


def start_silver(
    wh: Warehouse,
    bronze: DataFrame,
    checkpoint: str,
    quarantine: bool = True,
    refresh_gold: bool = False,
    available_now: bool = True,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Starts the quarantine and upsert queries over a bronze stream."""
    wh.ensure_all()
    queries = []
    if quarantine:
        q = (
            quarantined_rows(bronze)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .partitionBy("ingest_ds")
            .outputMode("append")
        )
        queries.append(with_trigger(q, available_now, interval).start(wh.path(schemas.QUARANTINE_ORDERS)))
    u = (
        newest_versions(bronze)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/upsert")
        .foreachBatch(_upsert_batch(wh, refresh_gold))
    )
    queries.append(with_trigger(u, available_now, interval).start())
    return queries


def run_to_completion(
    wh: Warehouse,
    bronze_path: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    quarantine: bool = True,
    refresh_gold: bool = False,
    pattern: str | None = None,
) -> None:
    """Consumes every file now in folder ``bronze_path`` and stops (restartable from ``checkpoint``)."""
    spark = wh.spark
    ckpt = checkpoint or f"{wh.root}/_checkpoints/silver"
    stream = bronze_stream(spark, bronze_path, max_files_per_trigger, pattern)
    for q in start_silver(wh, stream, ckpt, quarantine, refresh_gold):
        q.awaitTermination()
