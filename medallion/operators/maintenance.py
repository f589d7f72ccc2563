"""Table-maintenance planning over table metadata.

The inputs are plain tables: ``snapshots`` (snapshot_id, table_name,
committed_at, ...), ``data_files`` (file_path, table_name, partition_value,
size_bytes, modified_at) and ``file_refs`` (snapshot_id, file_path,
record_count). Every function returns what to compact, expire or remove;
none of them deletes anything. Cutoffs count back from the run date at
00:00 UTC and are strict.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion.functions.time import date_minus_days

# Maintenance defaults: 128 MiB target files, compaction from 5 small files,
# snapshots kept 7 days and at least the newest 5 per table, orphan files
# removed once older than 3 days; files under a metadata folder are never
# orphan candidates.
TARGET_FILE_BYTES = 134_217_728
MIN_INPUT_FILES = 5
RETAIN_DAYS = 7
RETAIN_LAST = 5
ORPHAN_DAYS = 3
METADATA_DIR_MARKER = "/metadata/"


def _referenced_paths(file_refs: DataFrame) -> DataFrame:
    return file_refs.select("file_path").distinct()


def compaction_plan(
    data_files: DataFrame,
    file_refs: DataFrame,
    min_input_files: int = MIN_INPUT_FILES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Partitions holding at least ``min_input_files`` small live data files, and the output size.

    Live: listed in a partition and referenced by some snapshot. Small: under
    the target size (empty files are small).
    """
    live_small = (
        data_files.where(F.col("partition_value").isNotNull() & (F.col("size_bytes") < F.lit(target_bytes)))
        .join(file_refs.select("file_path"), "file_path", "left_semi")
    )
    grouped = live_small.groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).alias("input_files"), F.sum("size_bytes").alias("input_bytes")
    )
    output_files = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("input_bytes") / F.lit(target_bytes)).cast("bigint"))
    return grouped.where(F.col("input_files") >= F.lit(min_input_files)).select(
        "table_name", "partition_value", "input_files", "input_bytes", output_files.alias("output_files")
    )


def _retained_rank(snapshots: DataFrame, retain_last: int) -> DataFrame:
    """The newest ``retain_last`` snapshots of each table.

    A row_number filter: Spark plans it with a per-task group limit before
    the shuffle, so only ``retain_last`` rows per table and task move, even
    when one table owns most snapshots.
    """
    newest_first = Window.partitionBy("table_name").orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc())
    return (
        snapshots.select("snapshot_id", "table_name", "committed_at")
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= retain_last)
        .select("snapshot_id")
    )


def expired_snapshots(
    snapshots: DataFrame, ds: dt.date, retain_days: int = RETAIN_DAYS, retain_last: int = RETAIN_LAST
) -> DataFrame:
    """Snapshots committed before ``ds - retain_days`` that are not among their table's newest ``retain_last``."""
    cutoff = date_minus_days(ds, retain_days)
    old = snapshots.where(F.col("committed_at") < cutoff).select("snapshot_id", "table_name", "committed_at")
    return old.join(_retained_rank(snapshots, retain_last), "snapshot_id", "left_anti")


def orphan_files(
    data_files: DataFrame, file_refs: DataFrame, ds: dt.date, older_than_days: int = ORPHAN_DAYS
) -> DataFrame:
    """Files outside metadata folders that no snapshot references, modified before the cutoff."""
    cutoff = date_minus_days(ds, older_than_days)
    candidates = data_files.where(
        ~F.col("file_path").contains(METADATA_DIR_MARKER) & (F.col("modified_at") < cutoff)
    )
    return candidates.join(file_refs.select("file_path"), "file_path", "left_anti").select(
        "file_path", "table_name", "size_bytes", "modified_at"
    )


def files_freed_by_expiry(
    snapshots: DataFrame,
    file_refs: DataFrame,
    ds: dt.date,
    retain_days: int = RETAIN_DAYS,
    retain_last: int = RETAIN_LAST,
) -> DataFrame:
    """Files referenced by at least one expired snapshot and by no retained one.

    A reference to a snapshot missing from ``snapshots`` is neither expired
    nor retained.
    """
    expired = expired_snapshots(snapshots, ds, retain_days, retain_last).select(
        "snapshot_id", F.lit(True).alias("_expired")
    )
    known = snapshots.select("snapshot_id").join(expired, "snapshot_id", "left").select(
        "snapshot_id", F.coalesce(F.col("_expired"), F.lit(False)).alias("_expired")
    )
    refs = file_refs.join(known, "snapshot_id")
    per_file = refs.groupBy("file_path").agg(
        F.count_if(F.col("_expired")).cast("bigint").alias("expired_refs"),
        F.count_if(~F.col("_expired")).alias("_retained_refs"),
        F.max(F.when(F.col("_expired"), F.col("record_count"))).alias("record_count"),
    )
    return per_file.where((F.col("expired_refs") > 0) & (F.col("_retained_refs") == 0)).select(
        "file_path", "expired_refs", "record_count"
    )


def missing_referenced_files(file_refs: DataFrame, data_files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Referenced files that storage no longer lists, with their table and newest referencing commit."""
    missing = file_refs.join(data_files.select("file_path"), "file_path", "left_anti")
    with_snapshot = missing.join(
        snapshots.select("snapshot_id", "table_name", "committed_at"), "snapshot_id", "left"
    )
    return with_snapshot.groupBy("file_path").agg(
        F.min("table_name").alias("table_name"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.max("committed_at").alias("newest_commit"),
    )


def partition_file_stats(
    data_files: DataFrame, file_refs: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Per table partition: files, small files, bytes, referenced files and empty files."""
    referenced = _referenced_paths(file_refs).select("file_path", F.lit(True).alias("_referenced"))
    files = data_files.where(F.col("partition_value").isNotNull()).join(referenced, "file_path", "left")
    return files.groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size_bytes") < F.lit(target_bytes)).cast("bigint").alias("small_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.count_if(F.coalesce(F.col("_referenced"), F.lit(False))).cast("bigint").alias("referenced_files"),
        F.count_if(F.col("size_bytes") == 0).cast("bigint").alias("empty_files"),
    )


def maintenance_report(
    snapshots: DataFrame,
    data_files: DataFrame,
    file_refs: DataFrame,
    ds: dt.date,
    retain_days: int = RETAIN_DAYS,
    retain_last: int = RETAIN_LAST,
    orphan_days: int = ORPHAN_DAYS,
    min_input_files: int = MIN_INPUT_FILES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Per table: partitions to compact, snapshots to expire and orphan files to remove.

    Tables are those named in ``snapshots`` or ``data_files``; counts are 0
    when nothing applies.
    """
    tables = snapshots.select("table_name").unionByName(data_files.select("table_name")).distinct()
    compact = compaction_plan(data_files, file_refs, min_input_files, target_bytes).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("partitions_to_compact")
    )
    expire = expired_snapshots(snapshots, ds, retain_days, retain_last).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("snapshots_expired")
    )
    orphans = orphan_files(data_files, file_refs, ds, orphan_days).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("orphan_files")
    )
    report = tables.join(compact, "table_name", "left").join(expire, "table_name", "left").join(orphans, "table_name", "left")
    return report.select(
        "table_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("partitions_to_compact", "snapshots_expired", "orphan_files")
        ],
    )
