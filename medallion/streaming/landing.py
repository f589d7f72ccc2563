"""Continuous landing of JSON order lines into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medallion import schemas
from medallion.functions.json import is_blank, order_fields
from medallion.streaming.sources import with_trigger


def landed_rows(lines: DataFrame) -> DataFrame:
    """Bronze rows of a stream of lines (``line``, ``path``, ``dt``): one per non-blank line.

    ``ingest_ds`` is the line's landing date, ``_source`` its file, and
    ``_ingested_at`` the micro-batch time, equal for every row written together.
    """
    return lines.where(~is_blank("line")).select(
        *order_fields("line"),
        F.col("dt").alias("ingest_ds"),
        F.current_timestamp().alias("_ingested_at"),
        F.col("path").alias("_source"),
    )


def start_landing(
    lines: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Appends landed rows to bronze, partitioned by load date, exactly once.

    The file sink commits each micro-batch in its log and the checkpoint
    records the source offsets, so a restart after a stop neither skips nor
    repeats a line. Readers of ``bronze_path`` see committed batches only.
    """
    writer = (
        landed_rows(lines)
        .select(*schemas.column_names(schemas.BRONZE))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingest_ds")
        .outputMode("append")
    )
    return with_trigger(writer, available_now, interval).start(bronze_path)
