"""Compaction plan, snapshot expiry, orphan files and related reports."""

from __future__ import annotations

from medallion.operators import maintenance
from tests.helpers import day, ts

DS = day("2025-04-10")  # expiry cutoff 2025-04-03, orphan cutoff 2025-04-07

SNAPSHOTS = "snapshot_id bigint, table_name string, committed_at timestamp"
FILES = "file_path string, table_name string, partition_value string, size_bytes bigint, modified_at timestamp"
REFS = "snapshot_id bigint, file_path string, record_count bigint"


def snaps(spark, rows):
    return spark.createDataFrame([(i, t, ts(c)) for i, t, c in rows], SNAPSHOTS)


def test_newest_five_are_kept_however_old(spark):
    five = snaps(spark, [(i, "t", f"2025-01-0{i} 00:00:00") for i in range(1, 6)])
    assert maintenance.expired_snapshots(five, DS).count() == 0
    six = snaps(spark, [(i, "t", f"2025-01-0{i} 00:00:00") for i in range(1, 7)])
    assert [r["snapshot_id"] for r in maintenance.expired_snapshots(six, DS).collect()] == [1]


def test_cutoff_is_strict(spark):
    rows = [(i, "t", "2025-04-09 00:00:00") for i in range(10, 15)]
    rows += [(1, "t", "2025-04-03 00:00:00"), (2, "t", "2025-04-02 23:59:59")]
    got = [r["snapshot_id"] for r in maintenance.expired_snapshots(snaps(spark, rows), DS).collect()]
    assert got == [2]


def test_ties_on_commit_time_rank_by_snapshot_id(spark):
    rows = [(i, "t", "2025-01-01 00:00:00") for i in range(1, 8)]
    got = sorted(r["snapshot_id"] for r in maintenance.expired_snapshots(snaps(spark, rows), DS).collect())
    assert got == [1, 2]


def test_orphans(spark):
    files = spark.createDataFrame([
        ("w/t/data/a.parquet", "t", "d=1", 10, ts("2025-04-01 00:00:00")),
        ("w/t/data/b.parquet", "t", "d=1", 10, ts("2025-04-07 00:00:00")),
        ("w/t/metadata/x.avro", "t", None, 10, ts("2025-04-01 00:00:00")),
        ("w/t/data/_SUCCESS", "t", None, 0, ts("2025-04-01 00:00:00")),
        ("w/t/data/c.parquet", "t", "d=1", 10, ts("2025-04-01 00:00:00")),
    ], FILES)
    refs = spark.createDataFrame([(1, "w/t/data/c.parquet", 5)], REFS)
    got = sorted(r["file_path"] for r in maintenance.orphan_files(files, refs, DS).collect())
    assert got == ["w/t/data/_SUCCESS", "w/t/data/a.parquet"]


def test_compaction_plan_needs_five_small_live_files(spark):
    rows = [(f"p{i}", "t", "d=1", 100, ts("2025-04-01 00:00:00")) for i in range(5)]
    rows += [(f"q{i}", "t", "d=2", 100, ts("2025-04-01 00:00:00")) for i in range(4)]
    rows += [("big", "t", "d=1", 200_000_000, ts("2025-04-01 00:00:00")), ("dead", "t", "d=2", 1, ts("2025-04-01 00:00:00"))]
    files = spark.createDataFrame(rows, FILES)
    refs = spark.createDataFrame([(1, r[0], 1) for r in rows if r[0] != "dead"], REFS)
    got = [tuple(r) for r in maintenance.compaction_plan(files, refs).collect()]
    assert got == [("t", "d=1", 5, 500, 1)]


def test_files_freed_only_when_no_retained_snapshot_refers(spark):
    s = snaps(spark, [(i, "t", f"2025-01-0{i} 00:00:00") for i in range(1, 8)])  # 1 and 2 expire
    refs = spark.createDataFrame([(1, "only-old", 10), (2, "only-old", 12), (2, "shared", 5), (7, "shared", 5), (99, "unknown", 1)], REFS)
    got = [tuple(r) for r in maintenance.files_freed_by_expiry(s, refs, DS).collect()]
    assert got == [("only-old", 2, 12)]
