"""The warehouse jobs: replays, late data, moved orders, gates, backfill restarts, compaction."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from medallion import schemas
from medallion.operators import cleanse, quality, sales
from medallion.plans import jobs
from medallion.sources.tables import Warehouse, stage
from tests.helpers import NOW, bronze, day, order, ts

D1, D2, D3 = day("2025-01-01"), day("2025-01-02"), day("2025-01-03")


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def land(wh, ds, rows, now=NOW):
    spark = wh.spark
    df = bronze(spark, rows).drop("ingest_ds", "_ingested_at", "_source")
    return jobs.land_bronze(wh, ds, df, now, "test")


def test_landing_a_date_twice_gives_the_same_table(spark, workdir):
    wh = Warehouse(spark, workdir)
    land(wh, D1, [order("A"), order("A"), order("B")])
    land(wh, D2, [order("C", ingest_ds="2025-01-02")])
    first = rows_of(wh.read(schemas.BRONZE_ORDERS), "order_id", "ingest_ds")
    land(wh, D1, [order("A"), order("A"), order("B")])
    assert rows_of(wh.read(schemas.BRONZE_ORDERS), "order_id", "ingest_ds") == first
    land(wh, D1, [])
    assert rows_of(wh.read(schemas.BRONZE_ORDERS), "order_id") == [("C",)]


def test_generated_orders_are_valid_unique_and_reproducible(spark, workdir):
    wh = Warehouse(spark, workdir)
    assert jobs.ingest_bronze(wh, D1, NOW, generated_rows=500) == 500
    b = wh.read(schemas.BRONZE_ORDERS)
    assert cleanse.valid_orders(b).select("order_id").distinct().count() == 500
    again = jobs.generate_orders(spark, D1, 500)
    assert rows_of(again, "order_id", "quantity", "unit_price") == rows_of(b, "order_id", "quantity", "unit_price")


def test_clean_replay_clears_the_quarantine_partition(spark, workdir):
    wh = Warehouse(spark, workdir)
    land(wh, D1, [order("A", quantity=0), order("B")])
    assert jobs.build_silver(wh, D1, NOW).quarantined == 1
    land(wh, D1, [order("A", quantity=1), order("B")])
    assert jobs.build_silver(wh, D1, NOW).quarantined == 0
    assert wh.read(schemas.QUARANTINE_ORDERS).count() == 0
    assert rows_of(wh.read(schemas.SILVER_ORDERS), "order_id", "quantity") == [("A", 1), ("B", 1)]


def test_replaying_an_old_date_restores_its_values(spark, workdir):
    wh = Warehouse(spark, workdir)
    land(wh, D1, [order("A", status="PAID")])
    land(wh, D2, [order("A", status="CANCELLED", ingest_ds="2025-01-02")])
    jobs.build_silver(wh, D1, NOW)
    jobs.build_silver(wh, D2, NOW)
    assert rows_of(wh.read(schemas.SILVER_ORDERS), "status") == [("CANCELLED",)]
    jobs.build_silver(wh, D1, NOW)
    assert rows_of(wh.read(schemas.SILVER_ORDERS), "status") == [("PAID",)]


def test_an_order_that_moves_date_leaves_its_old_date_in_silver_and_gold(spark, workdir):
    wh = Warehouse(spark, workdir)
    land(wh, D1, [order("A", order_ts="2025-01-01 10:00:00")])
    built = jobs.build_silver(wh, D1, ts("2025-01-02 00:00:00"))
    jobs.refresh_gold(wh, D1, ts("2025-01-02 00:00:00"), also=built.touched_dates)
    assert rows_of(wh.read(schemas.GOLD_DAILY_PRODUCT_SALES), "order_date") == [(D1,)]
    land(wh, D2, [order("A", order_ts="2025-01-02 10:00:00", ingest_ds="2025-01-02")])
    built = jobs.build_silver(wh, D2, ts("2025-01-03 00:00:00"))
    assert built.touched_dates == [D1, D2]
    jobs.refresh_gold(wh, D2, ts("2025-01-03 00:00:00"), also=built.touched_dates)
    assert rows_of(wh.read(schemas.SILVER_ORDERS), "order_date") == [(D2,)]
    assert rows_of(wh.read(schemas.GOLD_DAILY_PRODUCT_SALES), "order_date") == [(D2,)]


def test_no_silver_change_writes_no_gold(spark, workdir):
    wh = Warehouse(spark, workdir)
    land(wh, D1, [order("A")])
    jobs.build_silver(wh, D1, ts("2025-01-02 00:00:00"))
    assert jobs.refresh_gold(wh, D3, NOW) == [D1]  # gold never had this date
    files = glob.glob(os.path.join(wh.path(schemas.GOLD_DAILY_PRODUCT_SALES), "order_date=*", "*"))
    assert jobs.refresh_gold(wh, D3, NOW) == []
    assert glob.glob(os.path.join(wh.path(schemas.GOLD_DAILY_PRODUCT_SALES), "order_date=*", "*")) == files


def test_incremental_gold_equals_a_full_rebuild(spark, workdir, sf0001):
    src = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    wh = Warehouse(spark, workdir, inputs={"bronze.orders": f"{sf0001}/bronze_orders.parquet"})
    dates = sorted(r[0] for r in src.select("ingest_ds").distinct().collect())
    for d in dates[:12]:
        built = jobs.build_silver(wh, d, NOW)
        jobs.refresh_gold(wh, d, NOW, also=built.touched_dates)
    incremental = rows_of(wh.read(schemas.GOLD_DAILY_PRODUCT_SALES), "order_date", "product_id", "orders", "revenue")
    full = sales.daily_product_sales(wh.read(schemas.SILVER_ORDERS), NOW)
    assert incremental == rows_of(full, "order_date", "product_id", "orders", "revenue")


def test_backfill_resumes_after_a_stop_with_the_same_result(spark, workdir, sf0001):
    path = f"{sf0001}/bronze_orders.parquet"
    full = Warehouse(spark, os.path.join(workdir, "full"), inputs={"bronze.orders": path})
    jobs.backfill_silver(full, NOW, dates_per_pass=7)
    stopped = Warehouse(spark, os.path.join(workdir, "stopped"), inputs={"bronze.orders": path})
    first = sorted(r[0] for r in spark.read.parquet(path).select("ingest_ds").distinct().collect())[1:8]
    jobs.build_silver_for(stopped, first, NOW)
    marks = spark.createDataFrame([(d,) for d in first], "ingest_ds date").withColumn("finished_at", F.lit(None).cast("timestamp"))
    marks.write.mode("append").parquet(jobs._progress_path(stopped, "silver-backfill"))
    resumed = jobs.backfill_silver(stopped, NOW, dates_per_pass=7)
    assert resumed[0] < first[0]  # the date that landed late is built, and those after it again
    cols = schemas.column_names(schemas.SILVER)
    assert rows_of(stopped.read(schemas.SILVER_ORDERS), *cols) == rows_of(full.read(schemas.SILVER_ORDERS), *cols)
    assert stopped.read(schemas.QUARANTINE_ORDERS).count() == full.read(schemas.QUARANTINE_ORDERS).count()


def test_compaction_keeps_rows_and_rewrites_only_fragmented_partitions(spark, workdir):
    wh = Warehouse(spark, workdir)
    table = wh.path(schemas.BRONZE_ORDERS)
    for part in range(6):
        chunk = bronze(spark, [order(f"O{part}-{i}", ingest_ds="2025-01-01") for i in range(10)])
        chunk.coalesce(1).write.mode("append").partitionBy("ingest_ds").parquet(table)
    other = bronze(spark, [order(f"P{i}", ingest_ds="2025-01-02") for i in range(60)])
    other.coalesce(1).write.mode("append").partitionBy("ingest_ds").parquet(table)
    before = rows_of(wh.read(schemas.BRONZE_ORDERS), "order_id", "ingest_ds")

    def files(d):
        return glob.glob(os.path.join(wh.path(schemas.BRONZE_ORDERS), f"ingest_ds={d}", "*.parquet"))

    untouched = sorted(files(D2))
    assert len(files(D1)) == 6
    assert jobs.compact_table(wh, schemas.BRONZE_ORDERS) == [D1]
    assert len(files(D1)) == 1
    assert sorted(files(D2)) == untouched
    assert rows_of(wh.read(schemas.BRONZE_ORDERS), "order_id", "ingest_ds") == before


def test_ensure_keeps_rows_and_reads_empty_tables(spark, workdir):
    wh = Warehouse(spark, workdir)
    land(wh, D1, [order("A")])
    wh.ensure_all()
    wh.ensure_all()
    got = {r["table_name"]: (r["column_count"], r["row_count"]) for r in jobs.describe_tables(wh).collect()}
    assert got == {"bronze.orders": (10, 1), "silver.orders": (10, 0), "silver.orders_quarantine": (10, 0),
                   "gold.daily_product_sales": (8, 0)}


def test_a_build_stopped_while_swapping_partitions_resumes_to_a_clean_result(spark, workdir):
    from tests.helpers import silver as silver_rows
    from tests.helpers import silver_row

    def seeded(name):
        wh = Warehouse(spark, os.path.join(workdir, name))
        wh.replace_all(schemas.SILVER_ORDERS, silver_rows(spark, [
            silver_row("X", order_date="2025-01-01", order_ts="2025-01-01 10:00:00"),
            silver_row("X", order_date="2025-01-03", order_ts="2025-01-03 10:00:00"),
            silver_row("Y", order_date="2025-01-03", order_ts="2025-01-03 11:00:00"),
        ]))
        land(wh, D2, [order("X", order_ts="2025-01-02 09:00:00", ingest_ds="2025-01-02", quantity=5)])
        return wh

    clean = seeded("clean")
    jobs.build_silver(clean, D2, NOW)

    stopped = seeded("stopped")
    bronze_day = stopped.scan_partition(schemas.BRONZE_ORDERS, D2)
    updates = stage(cleanse.silver_updates(bronze_day, NOW))
    pending = jobs.prepare_upsert(stopped, updates)
    assert pending.touched == [D1, D2, D3]
    first = pending.rows.where(F.col("order_date") == F.lit(D1))
    stopped.overwrite_partitions(schemas.SILVER_ORDERS, first, partitions=[D1], present=[])
    jobs.build_silver(stopped, D2, NOW + dt.timedelta(hours=1))  # a real second run has a later clock

    cols = [name for name in schemas.column_names(schemas.SILVER) if name != "updated_at"]
    want = rows_of(clean.read(schemas.SILVER_ORDERS), *cols)
    assert [(r[0], r[3], r[8]) for r in want] == [("X", 5, D2), ("X", 5, D2), ("Y", 1, D3)]
    assert rows_of(stopped.read(schemas.SILVER_ORDERS), *cols) == want
    jobs.build_silver(stopped, D2, NOW)
    assert rows_of(stopped.read(schemas.SILVER_ORDERS), *cols) == want


def test_a_daily_run_that_passes_the_gate_maintains_the_tables(spark, workdir, sf0001):
    wh = Warehouse(spark, workdir)
    metadata = tuple(spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("table_snapshots", "data_files", "file_refs"))
    report = {(r["step"], r["item"]): r["value"] for r in jobs.daily_run(wh, D1, NOW, metadata=metadata).collect()}
    assert report[("bronze", "landed_rows")] == 10_000
    assert report[("silver", "quarantined_rows")] == 0
    assert all(v == 1.0 for (step, _), v in report.items() if step == "quality")
    assert ("maintenance", "silver.orders partitions compacted") in report
    assert any(item.endswith("snapshots to expire") for step, item in report if step == "maintenance")


def test_restating_twice_gives_the_same_tables(spark, workdir):
    wh = Warehouse(spark, workdir)
    land(wh, D1, [order("A"), order("B")])
    land(wh, D2, [order("A", ingest_ds="2025-01-02", quantity=5)])
    results = []
    for _ in range(2):
        jobs.restate_history(wh, NOW)
        results.append(rows_of(wh.read(schemas.SILVER_ORDERS), "order_id", "quantity"))
    assert len(results[0]) == 2 and results[0] == results[1]
    assert wh.read(schemas.GOLD_DAILY_PRODUCT_SALES).count() > 0


def test_loads_without_a_passing_batch_are_empty(spark, workdir):
    routed = spark.createDataFrame([], "batch_id long, total double, route string")
    assert jobs.deliver_batches(routed, f"{workdir}/loaded").count() == 0


def test_a_failed_gate_names_its_checks_and_stops_maintenance(spark, workdir, monkeypatch):
    compacted = []
    monkeypatch.setattr(jobs, "compact_table", lambda wh, table: compacted.append(table.name) or [])
    lines = spark.createDataFrame([('{"order_id": "A"}',)], "line string")  # made up: no quantity, price or time
    with pytest.raises(quality.QualityGateFailed) as stopped:
        jobs.daily_run(Warehouse(spark, workdir), D1, NOW, lines=lines)
    assert stopped.value.failed == [quality.QUARANTINE_RATIO, quality.GOLD_NOT_EMPTY]
    assert all(name in str(stopped.value) for name in stopped.value.failed)
    assert len(stopped.value.results) == len(quality.GATE_CHECKS) and not compacted


def test_a_table_written_by_a_stream_is_not_overwritten(spark, workdir):
    wh = Warehouse(spark, workdir)
    land(wh, D1, [order("A")])
    os.makedirs(f"{wh.path(schemas.BRONZE_ORDERS)}/_spark_metadata")
    with pytest.raises(PermissionError, match="written by a stream"):
        land(wh, D1, [order("B")])
