"""Jobs that correct what is stored already: statuses, customers to forget, and the feed of changes.

Each rewrites only partitions that lose or change rows, brings gold up to date, and can be run again
after a stop.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion import schemas
from medallion.functions.statuses import spellings
from medallion.functions.time import timestamp_literal
from medallion.operators.changes import silver_changes
from medallion.operators.customers import mark_theirs, orders_of
from medallion.plans.jobs import apply_swap, finish_swap, prepare_swap, refresh_gold_dates, removed_orders, removed_orders_path
from medallion.sources.notes import Notes
from medallion.sources.tables import Warehouse, WorkFolder

log = logging.getLogger("medallion")


def standardise_statuses(wh: Warehouse, now: dt.datetime) -> int:
    """Gives every spelling of a standard status its standard form in silver and corrects gold.

    Changed rows get ``now`` as their update time. Other statuses stay as written. Returns the number of
    spellings replaced. They are few, so Spark broadcasts them by their size.
    """
    wh.ensure_all()
    finish_swap(wh)
    silver = wh.read(schemas.SILVER_ORDERS)
    with WorkFolder(wh.spark, "statuses") as work:
        found = work.stage(spellings(silver.select("status").distinct()))
        dates = sorted(row[0] for row in silver.join(found, "status", "left_semi").select("order_date").distinct().collect())
        if dates:
            rows = silver.where(F.col("order_date").isin(dates)).join(found, "status", "left")
            updated = F.when(F.col("standard").isNotNull(), timestamp_literal(now)).otherwise(F.col("updated_at"))
            rows = rows.withColumns({"status": F.coalesce("standard", "status"), "updated_at": updated})
            apply_swap(wh, prepare_swap(wh, rows.select(*silver.columns), dates))
        count = found.count()
    refresh_gold_dates(wh, [], now)
    log.info("%d spellings of statuses replaced on %d order dates", count, len(dates))
    return count


ERASURE_REPORT = "table_name string, partition_date date, erased_rows long, remaining_rows long"


def _erase(wh: Warehouse, customers: list[int], orders: DataFrame, now: dt.datetime) -> list[tuple]:
    report = []
    for table in (schemas.QUARANTINE_ORDERS, schemas.SILVER_ORDERS, schemas.BRONZE_ORDERS):
        column = table.partition_column
        marked = mark_theirs(wh.read(table), customers, orders)
        counts = marked.groupBy(column).agg(F.count_if("theirs").alias("erased"), F.count_if(~F.col("theirs")).alias("left"))
        counts = counts.where("erased > 0").collect()  # no more than the table has partitions
        dates = sorted(row[0] for row in counts)
        kept = marked.where(F.col(column).isin(dates) & ~F.col("theirs")).drop("theirs")
        if table is schemas.SILVER_ORDERS:
            apply_swap(wh, prepare_swap(wh, kept, dates))  # also where no date changes: it replaces rows stored by earlier swaps
            refresh_gold_dates(wh, [], now)
        elif dates:
            wh.overwrite_partitions(table, kept, partitions=dates, present=[row[0] for row in counts if row["left"]])
        report += [(table.name, row[0], row["erased"], row["left"]) for row in counts]
    return report


def erase_customers(wh: Warehouse, customers: Iterable[int], now: dt.datetime) -> DataFrame:
    """Erases all rows of ``customers`` from bronze, silver and quarantine, and corrects gold.

    A row without a customer goes, too, if its order is theirs elsewhere. Returns a row for each partition
    that lost rows: how many, and how many remain. Which orders are theirs is noted before the first table
    changes, so a run that stopped is completed by the next one. Records of removed rows are cleaned as well.

    On named catalog tables, replaced files stay in storage until orphan files are deleted.
    """
    wh.ensure_all()
    finish_swap(wh)
    notes, path = Notes(wh.spark, f"{wh.root}/_erasing"), f"{wh.root}/_erasing/orders"
    report = []
    if unfinished := notes.get("customers"):
        report += _erase(wh, unfinished, wh.spark.read.schema("order_id string").parquet(path), now)
    wanted = sorted(set(customers))
    orders = orders_of(wanted, wh.read(schemas.BRONZE_ORDERS), wh.read(schemas.SILVER_ORDERS))
    notes.put("customers", [])
    orders.write.mode("overwrite").parquet(path)
    notes.put("customers", wanted)
    orders = wh.spark.read.schema("order_id string").parquet(path)
    report += _erase(wh, wanted, orders, now)

    removed = removed_orders(wh)
    marked = mark_theirs(removed, wanted, orders)
    if not marked.where("theirs").isEmpty():
        with WorkFolder(wh.spark, "removed-orders") as work:
            kept = work.stage(marked.where(~F.col("theirs")).drop("theirs"))
            kept.withColumn("repair", F.lit("earlier")).write.mode("overwrite").partitionBy("repair").parquet(removed_orders_path(wh))
    notes.put("customers", [])
    log.info("%d customers erased from %d partitions", len(wanted), len(report))
    return wh.spark.createDataFrame(report, ERASURE_REPORT)


def write_change_feed(wh: Warehouse, loads: Iterable[dt.date] | None = None) -> None:
    """Writes what each load changed in silver to ``silver.order_changes``, one partition per load date.

    ``loads`` names the load dates to write, by default all. A load written again replaces its own changes.
    """
    wh.ensure(schemas.ORDER_CHANGES)
    bronze = wh.read(schemas.BRONZE_ORDERS)
    changes = silver_changes(bronze)
    if loads is None:
        loads = [row[0] for row in bronze.select("ingest_ds").distinct().collect()]
    else:
        changes = changes.where(F.col("ingest_ds").isin(sorted(loads)))
    wh.overwrite_partitions(schemas.ORDER_CHANGES, changes, partitions=loads)
