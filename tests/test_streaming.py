"""The streaming jobs: exactly-once restarts, out-of-order versions, results equal to batch."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from medallion import schemas
from medallion.operators import audits, cleanse, sales
from medallion.sources.tables import Warehouse
from medallion.streaming import landing, monitor, silver
from medallion.streaming.sources import bronze_stream, landing_lines_stream
from tests.helpers import NOW, bronze, order


def ordered(rows):
    return sorted((tuple((v is None, v) for v in r) for r in rows))


def split(df, folder, parts, key):
    """Writes ``df`` as ``parts`` files in ``folder`` (one append each), in order of ``key`` buckets."""
    for i in range(parts):
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.mode("append").parquet(folder)


def test_landing_resumes_without_loss_or_duplicates(spark, workdir, sf0001):
    lines = spark.read.parquet(f"{sf0001}/landing_lines.parquet")
    inbox = os.path.join(workdir, "inbox")
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    ckpt = os.path.join(workdir, "ckpt")
    lines.where("line_id % 3 = 0").coalesce(1).write.parquet(os.path.join(inbox, "a"))
    stream = landing_lines_stream(spark, inbox + "/*")
    landing.start_landing(stream, wh.path(schemas.BRONZE_ORDERS), ckpt).awaitTermination()
    lines.where("line_id % 3 <> 0").coalesce(1).write.parquet(os.path.join(inbox, "b"))
    landing.start_landing(landing_lines_stream(spark, inbox + "/*"), wh.path(schemas.BRONZE_ORDERS), ckpt).awaitTermination()
    landing.start_landing(landing_lines_stream(spark, inbox + "/*"), wh.path(schemas.BRONZE_ORDERS), ckpt).awaitTermination()
    landed = wh.read(schemas.BRONZE_ORDERS)
    non_blank = lines.where(F.trim("line") != "").count()
    assert landed.count() == non_blank
    by_file = landed.groupBy("_source").agg(F.count_distinct("_ingested_at").alias("n"))
    assert by_file.where("n > 1").count() <= lines.select("path").distinct().count()


def test_older_versions_arriving_late_never_overwrite_newer_ones(spark, workdir):
    inbox = os.path.join(workdir, "bronze")
    newer = bronze(spark, [order("A", status="CANCELLED", ingest_ds="2025-01-03"), order("B", quantity=0)])
    older = bronze(spark, [order("A", status="PAID", ingest_ds="2025-01-01"), order("C")])
    newer.coalesce(1).write.parquet(os.path.join(inbox, "1"))
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    ckpt = os.path.join(workdir, "ckpt")
    silver.run_to_completion(wh, inbox + "/*", ckpt)
    older.coalesce(1).write.parquet(os.path.join(inbox, "2"))
    silver.run_to_completion(wh, inbox + "/*", ckpt)
    silver.run_to_completion(wh, inbox + "/*", ckpt)
    got = sorted((r["order_id"], r["status"]) for r in wh.read(schemas.SILVER_ORDERS).collect())
    assert got == [("A", "CANCELLED"), ("C", "PAID")]
    assert [r["order_id"] for r in wh.read(schemas.QUARANTINE_ORDERS).collect()] == ["B"]


def test_streamed_gold_equals_batch_gold(spark, workdir, sf0001):
    src = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    inbox = os.path.join(workdir, "bronze")
    split(src.withColumn("_k", F.dayofmonth("ingest_ds")), inbox, 3, "_k")
    wh = Warehouse(spark, os.path.join(workdir, "wh"))
    silver.run_to_completion(wh, inbox, max_files_per_trigger=1, quarantine=False, refresh_gold=True)
    cols = ["order_date", "product_id", "orders", "units", "revenue", "avg_order_value", "cancelled_orders"]
    streamed = ordered(wh.read(schemas.GOLD_DAILY_PRODUCT_SALES).select(*cols).collect())
    batch = sales.daily_product_sales(cleanse.silver_updates(src, NOW), NOW).select(*cols)
    assert streamed == ordered(batch.collect())


def test_monitor_counts_every_row_once(spark, workdir, sf0001):
    src = spark.read.parquet(f"{sf0001}/bronze_orders.parquet")
    inbox = os.path.join(workdir, "bronze")
    split(src.withColumn("_k", F.dayofmonth("ingest_ds")), inbox, 3, "_k")
    out, ckpt = os.path.join(workdir, "rates"), os.path.join(workdir, "ckpt")
    monitor.start_monitor(bronze_stream(spark, inbox, max_files_per_trigger=1), out, ckpt).awaitTermination()
    got = ordered(monitor.read_monitor(spark, out).collect())
    assert got == ordered(audits.quarantine_rate_per_ingest_date(src).collect())


def test_raw_json_files_land_with_their_folder_date_and_file(spark, workdir):
    # Made-up landing files; the third line of the first file is deliberately not JSON.
    files = {"2025-01-01": ['{"order_id": "A", "quantity": 1}', "", "not json"], "2025-01-02": ['{"order_id": "B"}']}
    for d, text in files.items():
        os.makedirs(os.path.join(workdir, "in", f"dt={d}"))
        with open(os.path.join(workdir, "in", f"dt={d}", "part-0.json"), "w") as out:
            out.write("\n".join(text) + "\n")
    from medallion.streaming.sources import landing_files_stream

    stream = landing_files_stream(spark, os.path.join(workdir, "in"))
    landing.start_landing(stream, os.path.join(workdir, "bronze"), os.path.join(workdir, "ckpt")).awaitTermination()
    got = sorted(
        (r["order_id"] or "", str(r["ingest_ds"]), r["_source"].rsplit("/", 2)[-2])
        for r in spark.read.parquet(os.path.join(workdir, "bronze")).collect()
    )
    assert got == [("", "2025-01-01", "dt=2025-01-01"), ("A", "2025-01-01", "dt=2025-01-01"), ("B", "2025-01-02", "dt=2025-01-02")]


def test_a_table_among_others_is_streamed_as_a_file_or_a_folder(spark, workdir):
    rows = bronze(spark, [order("A"), order("B", quantity=0), order("C", ingest_ds="2025-01-03")])
    plain, dated, single = (os.path.join(workdir, name) for name in ("plain", "dated", "single"))
    rows.repartition(2).write.parquet(f"{plain}/orders.parquet")
    rows.write.partitionBy("ingest_ds").parquet(f"{dated}/orders.parquet")
    rows.coalesce(1).write.parquet(f"{single}/written")
    os.rename(glob.glob(f"{single}/written/*.parquet")[0], f"{single}/orders.parquet")
    for tables in (plain, dated, single):
        spark.range(1).write.parquet(f"{tables}/others.parquet")
        stream = bronze_stream(spark, tables, pattern="orders.parquet")
        monitor.start_monitor(stream, f"{tables}-rates", f"{tables}-checkpoint").awaitTermination()
        found = monitor.read_monitor(spark, f"{tables}-rates").orderBy("ingest_ds").collect()
        assert [(row.bronze_rows, row.quarantined_rows) for row in found] == [(2, 1), (1, 0)], tables
