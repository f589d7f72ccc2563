"""Streaming reads of landing lines and bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion import schemas

LANDING_LINES = "line_id bigint, path string, dt date, line_no int, line string"


def _limited(reader, max_files_per_trigger: int | None):
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def _parquet(reader, path: str, pattern: str | None) -> DataFrame:
    """Streams the Parquet files under ``path``, or those of its entries that match ``pattern``.

    A table may be one file or a folder of files, so the pattern is part of the path:
    a filter on names would see the names of the files inside the folder only.
    """
    if not pattern:
        return reader.parquet(path)
    return reader.option("basePath", path).parquet(f"{path.rstrip('/')}/{{{pattern}}}")  # braces: a single file is fine, too


def bronze_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Bronze rows as Parquet files arrive in folder ``path`` (only in files or folders there that match ``pattern``)."""
    reader = _limited(spark.readStream.schema(schemas.BRONZE), max_files_per_trigger)
    return _parquet(reader, path, pattern).select(*schemas.column_names(schemas.BRONZE))


def landing_lines_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Landing lines (line_id, path, dt, line_no, line) as Parquet files arrive in folder ``path``."""
    return _parquet(_limited(spark.readStream.schema(LANDING_LINES), max_files_per_trigger), path, pattern)


def landing_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw JSON-lines files as they land under ``path``/dt=<date>/: one row per line.

    Columns ``line``, ``path`` (the file) and ``dt`` (from the folder name).
    """
    reader = _limited(spark.readStream.schema("value string, dt date").option("recursiveFileLookup", "false"), max_files_per_trigger)
    return reader.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"), F.col("dt")
    )


def with_trigger(writer, available_now: bool = True, interval: str | None = None):
    """Runs to completion over what is there (``available_now``), or every ``interval`` ("1 minute")."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer
