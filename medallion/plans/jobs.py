"""The daily jobs: land bronze, build silver, refresh gold, gate, maintain.

Each job is idempotent for its date: it replaces whole partitions, so a job
that stopped midway is simply run again. Lists that reach the driver (the
dates a job touched) are bounded by the calendar, never by the row count.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from medallion import schemas
from medallion.functions.time import as_date, timestamp_literal
from medallion.functions.validity import ON_NULL_QUARANTINE
from medallion.operators import maintenance, quality
from medallion.operators.cleanse import conform_to_schema, merge_upsert, quarantine_orders, silver_updates
from medallion.operators.sales import changed_order_dates, daily_product_sales
from medallion.sources.generate import DEFAULT_ROWS, generate_orders, generate_orders_for
from medallion.sources.landing import parse_order_lines, read_landing_files
from medallion.sources.notes import Notes
from medallion.sources.owed import OwedDates
from medallion.sources.tables import Warehouse, WorkFolder

log = logging.getLogger("medallion")

SYNTHETIC_SOURCE = "synthetic"


def _dates(df: DataFrame, col: str) -> list[dt.date]:
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def stamp_lineage(rows: DataFrame, ds: dt.date, now: dt.datetime, source: str) -> DataFrame:
    """Adds the load date, the load time and the source of a landing."""
    return rows.withColumns(
        {"ingest_ds": F.lit(ds), "_ingested_at": timestamp_literal(now), "_source": F.lit(source)}
    )


def land_bronze(wh: Warehouse, ds: dt.date, orders: DataFrame, now: dt.datetime, source: str) -> int:
    """Replaces the ``ds`` partition of bronze with ``orders`` and returns the landed row count."""
    ds = as_date(ds)
    wh.ensure_all()
    rows = conform_to_schema(stamp_lineage(orders, ds, now, source), schemas.BRONZE)
    # Every row carries ds, so one row tells whether the date gets any (take
    # stops at the first non-empty partition instead of a pass over the rows).
    present = [ds] if rows.take(1) else []
    wh.overwrite_partitions(schemas.BRONZE_ORDERS, rows, partitions=[ds], present=present)
    landed = wh.scan_partition(schemas.BRONZE_ORDERS, ds).count()
    log.info("load date %s holds %d bronze rows", ds, landed)
    return landed


def ingest_bronze_lines(wh: Warehouse, ds: dt.date, lines: DataFrame, now: dt.datetime, source: str) -> int:
    """Lands raw JSON lines (a ``line`` column) for one date."""
    return land_bronze(wh, ds, parse_order_lines(lines), now, source)


def ingest_bronze(
    wh: Warehouse,
    ds: dt.date,
    now: dt.datetime,
    source_path: str | None = None,
    generated_rows: int = 10_000,
    source: str | None = None,
) -> int:
    """Lands the JSON-lines files under ``source_path`` for ``ds``, or generated orders without a path.

    ``_source`` records ``source`` when given, else the landing path.
    """
    ds = as_date(ds)
    if source_path:
        lines = read_landing_files(wh.spark, source_path)
        return ingest_bronze_lines(wh, ds, lines, now, source or source_path)
    return land_bronze(wh, ds, generate_orders(wh.spark, ds, generated_rows), now, SYNTHETIC_SOURCE)


def regenerate_bronze(wh: Warehouse, now: dt.datetime, seed: int = 0, rows_per_date: int = DEFAULT_ROWS) -> list[dt.date]:
    """Replaces every bronze date that was landed without a path by generated orders; returns these dates."""
    wh.ensure_all()
    landed = wh.read(schemas.BRONZE_ORDERS)
    dates = _dates(landed.where(F.col("_source") == SYNTHETIC_SOURCE), "ingest_ds")
    orders = generate_orders_for(wh.spark, dates, rows_per_date, seed).withColumns(
        {"_ingested_at": timestamp_literal(now), "_source": F.lit(SYNTHETIC_SOURCE)}
    )
    wh.overwrite_partitions(
        schemas.BRONZE_ORDERS, conform_to_schema(orders, schemas.BRONZE), partitions=dates, present=dates
    )
    landed = wh.read(schemas.BRONZE_ORDERS).where(F.col("ingest_ds").isin(dates))
    for day, rows in sorted(landed.groupBy("ingest_ds").count().collect()):
        log.info("load date %s holds %d generated orders", day, rows)
    return dates


# Order dates that are swapped in together; a restart repeats at most one such group.
SWAPPED_TOGETHER = 366


@dataclass(frozen=True)
class PendingSwap:
    """New rows for some silver partitions, stored but not swapped in: which dates are left, and which of them keep rows."""

    rows: DataFrame
    touched: list[dt.date]
    present: list[dt.date]


def _pending_rows(wh: Warehouse) -> str:
    return f"{wh.root}/_pending/{schemas.SILVER_ORDERS.name}"


def _note_pending(wh: Warehouse, touched: list[dt.date], present: list[dt.date]) -> None:
    dates = [[day.isoformat(), day in present] for day in touched]
    Notes(wh.spark, f"{wh.root}/_pending").put(f"{schemas.SILVER_ORDERS.name}.dates", dates)


def pending_swap(wh: Warehouse) -> PendingSwap | None:
    """What an earlier run computed for silver but did not finish swapping in, if any."""
    dates = [(dt.date.fromisoformat(day), keeps) for day, keeps in Notes(wh.spark, f"{wh.root}/_pending").get(f"{schemas.SILVER_ORDERS.name}.dates")]
    if not dates:
        return None
    rows = wh.spark.read.schema(schemas.SILVER).parquet(_pending_rows(wh))
    return PendingSwap(rows, [day for day, _ in dates], [day for day, keeps in dates if keeps])


def prepare_swap(wh: Warehouse, rows: DataFrame, touched: list[dt.date]) -> PendingSwap:
    """Stores ``rows`` as what the silver partitions ``touched`` shall hold.

    The list of dates is noted last: it marks the result as complete. Each swap reuses the folder of
    the one before it, so that one must be finished.
    """
    rows.write.mode("overwrite").parquet(_pending_rows(wh))
    stored = wh.spark.read.schema(schemas.SILVER).parquet(_pending_rows(wh))
    present = _dates(stored, "order_date")
    _note_pending(wh, touched, present)
    return PendingSwap(stored, touched, present)


def apply_swap(wh: Warehouse, pending: PendingSwap) -> list[dt.date]:
    """Swaps the touched silver partitions for the stored rows; a date left without rows is cleared.

    Gold owes these dates from before the first of them changes.
    """
    OwedDates(wh, schemas.GOLD_DAILY_PRODUCT_SALES).add(pending.touched)
    for start in range(0, len(pending.touched), SWAPPED_TOGETHER):
        end = start + SWAPPED_TOGETHER
        group = pending.touched[start:end]
        present = [day for day in group if day in pending.present]
        rows = pending.rows if len(group) == len(pending.touched) else pending.rows.where(F.col("order_date").isin(group))
        wh.overwrite_partitions(schemas.SILVER_ORDERS, rows, partitions=group, present=present)
        _note_pending(wh, pending.touched[end:], pending.present)
    return pending.touched


def finish_swap(wh: Warehouse) -> list[dt.date]:
    """Completes the swap that an earlier run left half done, from its own stored result.

    Computed anew from the half-rewritten table, a moved order could be doubled or lost.
    """
    unfinished = pending_swap(wh)
    return apply_swap(wh, unfinished) if unfinished else []


# Groups of order ids whose ranges are looked up; more would cost more time than they save.
ID_RANGES = 16


def near_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Leaves out most ``rows`` whose ``order_id`` cannot be among ``ids``, before any of them is read.

    Ids of one day resemble each other. So the ids are grouped by their first characters, and the
    smallest and largest of each group become filters on the scan. Parquet skips all row groups
    outside these ranges, which are most days of a long history.
    """
    starts = [F.approx_count_distinct(F.substring("order_id", 1, length)) for length in range(1, 13)]
    groups = ids.agg(*starts).first()
    length = max((at for at, count in enumerate(groups, 1) if count <= ID_RANGES), default=0)
    ranges = ids.groupBy(F.substring("order_id", 1, length)).agg(F.min("order_id").alias("low"), F.max("order_id").alias("high"))
    within = F.lit(False)
    for low, high in ranges.select("low", "high").where("low is not null").collect():
        within |= F.col("order_id").between(low, high)
    return rows.where(within)


def upsert_silver(wh: Warehouse, updates: DataFrame) -> list[dt.date]:
    """Upserts silver rows (unique by order_id, normally staged) and returns every order date it touched.

    Touched dates are those of the updates and of the rows they replace, so an order that moved date
    leaves its old partition. Only the touched partitions are merged.
    """
    earlier = finish_swap(wh)
    return sorted({*earlier, *apply_swap(wh, prepare_upsert(wh, updates))})


def prepare_upsert(wh: Warehouse, updates: DataFrame) -> PendingSwap:
    """Stores what silver's touched partitions hold after an upsert."""
    silver, ids = wh.read(schemas.SILVER_ORDERS), updates.select("order_id")
    replaced = near_ids(silver, ids).join(ids, "order_id", "left_semi")
    touched = sorted({*_dates(updates, "order_date"), *_dates(replaced, "order_date")})
    return prepare_swap(wh, merge_upsert(silver.where(F.col("order_date").isin(touched)), updates), touched)


def write_quarantine(
    wh: Warehouse, bronze: DataFrame, ingest_dates: list[dt.date], now: dt.datetime, on_null: str = ON_NULL_QUARANTINE
) -> int:
    """Replaces the quarantine partitions of ``ingest_dates`` with the invalid rows of ``bronze``.

    A processed date without invalid rows is cleared. Returns the number of
    quarantined rows.
    """
    with WorkFolder(wh.spark, "quarantine") as work:
        bad = work.stage(quarantine_orders(bronze, now, on_null))
        per_date = bad.groupBy("ingest_ds").count().collect()
        wh.overwrite_partitions(
            schemas.QUARANTINE_ORDERS, bad, partitions=ingest_dates, present=[r[0] for r in per_date]
        )
    return sum(r[1] for r in per_date)


def quarantine_all(wh: Warehouse, now: dt.datetime, on_null: str = ON_NULL_QUARANTINE) -> int:
    """Quarantines the invalid rows of every bronze load date."""
    wh.ensure_all()
    bronze = wh.read(schemas.BRONZE_ORDERS)
    dates = _dates(bronze.select("ingest_ds"), "ingest_ds")
    return write_quarantine(wh, bronze, dates, now, on_null)


@dataclass(frozen=True)
class SilverBuild:
    """What a silver build did: quarantined rows, upserted orders and touched order dates."""

    quarantined: int
    upserted: int
    touched_dates: list[dt.date]


def build_silver_for(
    wh: Warehouse, ingest_dates: list[dt.date], now: dt.datetime, on_null: str = ON_NULL_QUARANTINE
) -> SilverBuild:
    """Quarantines invalid rows of the given load dates and upserts their newest valid versions.

    Versions are ordered by load date first, so one pass over several dates
    gives the same silver as one pass per date in ascending order.
    """
    wh.ensure_all()
    bronze = wh.read(schemas.BRONZE_ORDERS).where(F.col("ingest_ds").isin(ingest_dates))
    quarantined = write_quarantine(wh, bronze, ingest_dates, now, on_null)
    with WorkFolder(wh.spark, "silver-updates") as work:
        updates = work.stage(silver_updates(bronze, now))
        touched = upsert_silver(wh, updates)
        upserted = updates.count()
    log.info("%d orders upserted on %d order dates, %d rows quarantined", upserted, len(touched), quarantined)
    return SilverBuild(quarantined=quarantined, upserted=upserted, touched_dates=touched)


def build_silver(wh: Warehouse, ds: dt.date, now: dt.datetime, on_null: str = ON_NULL_QUARANTINE) -> SilverBuild:
    """The daily silver build for load date ``ds``."""
    ds = as_date(ds)
    return build_silver_for(wh, [ds], now, on_null)


def refresh_gold_dates(wh: Warehouse, dates: Iterable[dt.date], now: dt.datetime) -> list[dt.date]:
    """Recomputes gold for ``dates`` and for all dates that it still owes from runs that stopped; returns them.

    Each date is recomputed over all its silver rows, and a date left without silver rows has its
    gold partition cleared. Without dates, nothing is written.
    """
    owed = OwedDates(wh, schemas.GOLD_DAILY_PRODUCT_SALES)
    due = sorted({*dates, *owed.get()})
    if due:
        silver = wh.read(schemas.SILVER_ORDERS).where(F.col("order_date").isin(due))
        with WorkFolder(wh.spark, "gold") as work:
            rows = work.stage(daily_product_sales(silver, now))
            wh.overwrite_partitions(schemas.GOLD_DAILY_PRODUCT_SALES, rows, partitions=due)
        owed.settle(due)
        log.info("gold recomputed from %s to %s: %d order dates", due[0], due[-1], len(due))
    return due


def refresh_gold(wh: Warehouse, ds: dt.date, now: dt.datetime, also: Iterable[dt.date] = ()) -> list[dt.date]:
    """Recomputes gold for order dates changed since ``ds``, for ``also``, and for dates it owes; no change, no write."""
    ds = as_date(ds)
    wh.ensure_all()
    changed = changed_order_dates(wh.read(schemas.SILVER_ORDERS), ds)
    return refresh_gold_dates(wh, [*_dates(changed, "order_date"), *also], now)


def rebuild_gold(wh: Warehouse, now: dt.datetime) -> None:
    """Rewrites the whole gold table from all of silver."""
    wh.ensure_all()
    owed = OwedDates(wh, schemas.GOLD_DAILY_PRODUCT_SALES)
    dates = owed.get()
    wh.replace_all(schemas.GOLD_DAILY_PRODUCT_SALES, daily_product_sales(wh.read(schemas.SILVER_ORDERS), now))
    owed.settle(dates)


def gate_report(wh: Warehouse, ds: dt.date) -> DataFrame:
    """The seven checks over the warehouse tables for run date ``ds``."""
    return quality.quality_report(
        wh.read(schemas.BRONZE_ORDERS),
        wh.read(schemas.SILVER_ORDERS),
        wh.read(schemas.GOLD_DAILY_PRODUCT_SALES),
        ds,
        quarantine=wh.read(schemas.QUARANTINE_ORDERS),
    )


def run_quality_gate(wh: Warehouse, ds: dt.date) -> list[tuple[str, float | None, bool]]:
    """Reports all seven checks, then raises naming every failed one."""
    return quality.enforce(gate_report(wh, as_date(ds)))


PROGRESS_SCHEMA = "ingest_ds date, finished_at timestamp"


def _progress_path(wh: Warehouse, run_name: str) -> str:
    return f"{wh.root}/_progress/{run_name}"


def finished_dates(wh: Warehouse, run_name: str) -> list[dt.date]:
    """Load dates a named backfill has finished, read from its progress table."""
    wh.spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").parquet(_progress_path(wh, run_name))
    return _dates(wh.spark.read.schema(PROGRESS_SCHEMA).parquet(_progress_path(wh, run_name)), "ingest_ds")


def backfill_silver(
    wh: Warehouse, now: dt.datetime, run_name: str = "silver-backfill", dates_per_pass: int | None = None
) -> list[dt.date]:
    """Applies the silver build to every bronze load date in ascending order; restartable.

    Versions are ordered by load date first, so one pass over all dates leaves silver as one build per
    date would, and rewrites each silver partition once. ``dates_per_pass`` splits the work into
    several passes, each recorded in a progress table when it is finished. A restart first completes the
    partitions of the pass that stopped, then goes on from the first date not recorded. Where that date
    landed late, the dates after it are built again, so that newer versions still win. Returns the dates
    processed by this call.
    """
    wh.ensure_all()
    done = set(finished_dates(wh, run_name))
    landed = _dates(wh.read(schemas.BRONZE_ORDERS), "ingest_ds")
    first = next((at for at, day in enumerate(landed) if day not in done), len(landed))
    pending = landed[first:]
    step = dates_per_pass or max(1, len(pending))
    for start in range(0, len(pending), step):
        chunk = pending[start : start + step]
        build_silver_for(wh, chunk, now)
        marks = wh.spark.createDataFrame([(d,) for d in chunk], "ingest_ds date").select(
            "ingest_ds", timestamp_literal(now).alias("finished_at")
        )
        marks.write.mode("append").parquet(_progress_path(wh, run_name))
    return pending


def restate_history(
    wh: Warehouse, now: dt.datetime, ds: dt.date | None = None
) -> list[tuple[str, float | None, bool]] | None:
    """Replaces silver, quarantine and gold by what all landed bronze gives, then gates.

    One pass over bronze finds the newest valid version of every order. No
    earlier progress is used, so a stopped run is simply run again. Returns the
    gate results when ``ds`` is given (raising if a check fails).
    """
    wh.ensure_all()
    bronze = wh.read(schemas.BRONZE_ORDERS)
    wh.replace_all(schemas.QUARANTINE_ORDERS, quarantine_orders(bronze, now, ON_NULL_QUARANTINE))
    wh.replace_all(schemas.SILVER_ORDERS, silver_updates(bronze, now))
    rebuild_gold(wh, now)
    return run_quality_gate(wh, ds) if ds is not None else None


def removed_orders_path(wh: Warehouse) -> str:
    return f"{wh.root}/_removed/{schemas.SILVER_ORDERS.name}"


def removed_orders(wh: Warehouse) -> DataFrame:
    """All rows that repairs have removed from silver, with the ``check`` each failed and ``removed_at``."""
    schema = schemas.T.StructType(
        [*schemas.SILVER.fields, schemas.T.StructField("check", schemas.T.StringType()), schemas.T.StructField("removed_at", schemas.T.TimestampType())]
    )
    try:
        return wh.spark.read.schema(schema).parquet(removed_orders_path(wh)).select(*schema.names)
    except AnalysisException:  # no repair so far
        return wh.spark.createDataFrame([], schema)


def repair_silver(wh: Warehouse, now: dt.datetime, ds: dt.date | None = None) -> DataFrame:
    """Removes duplicate and unsound rows from silver, corrects gold, and returns the rows removed by this call.

    The removed rows are recorded first (see ``removed_orders``), under a name made from the rows
    themselves, so a repair that stopped and runs again records them once. Only order dates that lose
    rows are rewritten. With ``ds``, the quality gate runs afterwards and raises if a check fails.
    """
    wh.ensure_all()
    finish_swap(wh)
    with WorkFolder(wh.spark, "repair") as work:
        repaired, removed = quality.repair_orders(wh.read(schemas.SILVER_ORDERS))
        removed = work.stage(removed)
        digest = removed.select(F.xxhash64(*removed.columns).cast("decimal(20,0)").alias("row")).agg(F.sum("row"), F.count("*")).first()
        record = f"{removed_orders_path(wh)}/repair={digest[1]}_{digest[0]}"
        if dates := _dates(removed, "order_date"):
            removed.withColumn("removed_at", timestamp_literal(now)).write.mode("overwrite").parquet(record)
            apply_swap(wh, prepare_swap(wh, repaired.where(F.col("order_date").isin(dates)), dates))
    refresh_gold_dates(wh, [], now)
    log.info("silver repaired on %d order dates", len(dates))
    if ds is not None:
        run_quality_gate(wh, ds)
    recorded = removed_orders(wh)
    return wh.spark.read.schema(recorded.schema).parquet(record).drop("removed_at") if dates else recorded.drop("removed_at").limit(0)


def compact_table(
    wh: Warehouse,
    table: schemas.TableSpec,
    min_input_files: int = maintenance.MIN_INPUT_FILES,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> list[dt.date]:
    """Rewrites partitions holding at least ``min_input_files`` small files into target-sized files.

    Rows are unchanged. Each chosen partition is rewritten into
    ceil(all its bytes / target) files: rows are spread over that many buckets
    by a hash of the whole row and the chosen partitions are replaced. Other
    partitions keep their files.
    """
    spark = wh.spark
    part = table.partition_column
    plan = (
        wh.data_files(table).groupBy(part)
        .agg(F.count_if(F.col("length") < F.lit(target_bytes)).alias("input_files"), F.sum("length").alias("input_bytes"))
        .where(F.col("input_files") >= F.lit(min_input_files))
        .select(
            F.col(part).cast("date").alias(part),
            F.greatest(F.lit(1), F.ceil(F.col("input_bytes") / F.lit(target_bytes))).cast("int").alias("_files"),
        )
    )
    chosen = plan.collect()
    if not chosen:
        return []
    chosen = sorted((r[0], r[1]) for r in chosen)
    dates = [day for day, _ in chosen]
    firsts = list(accumulate((files for _, files in chosen), initial=0))
    sizes = spark.createDataFrame(
        [(day, files, first) for (day, files), first in zip(chosen, firsts)], f"{part} date, _files int, _first int"
    )
    rows = wh.read(table).where(F.col(part).isin(dates))
    # ``sizes`` has one row per chosen partition, a calendar-bounded list.
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in schemas.column_names(table.schema)]), F.col("_files")).cast("int")
    bucketed = rows.join(F.broadcast(sizes), part).withColumn("_file", F.col("_first") + bucket)
    # One task per new file, so that none reads more than a file's rows. The
    # write replaces only the chosen partitions and reads nothing it has
    # already replaced (the commit happens at job end).
    laid_out = bucketed.repartitionById(firsts[-1], F.col("_file")).drop("_files", "_first", "_file")
    wh.overwrite_partitions(table, laid_out, rebalance=False)
    return dates


def daily_run(
    wh: Warehouse,
    ds: dt.date,
    now: dt.datetime,
    source_path: str | None = None,
    lines: DataFrame | None = None,
    source: str | None = None,
    compact: bool = True,
    raise_on_gate: bool = True,
    metadata: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """One scheduled day: land, build silver, refresh gold, gate, then maintain if the gate passed.

    Maintenance compacts each table's fragmented partitions and, when table
    metadata (snapshots, data files, file references) is given, counts per
    table the snapshots to expire and orphan files to remove, in that order.
    Returns a step report (step, item, value). When a check fails, every
    check is reported and maintenance does not run; with ``raise_on_gate``
    the run then fails naming the failed checks.
    """
    ds = as_date(ds)
    if lines is not None:
        landed = ingest_bronze_lines(wh, ds, lines, now, source or "lines")
    else:
        landed = ingest_bronze(wh, ds, now, source_path)
    built = build_silver(wh, ds, now)
    refreshed = refresh_gold(wh, ds, now, also=built.touched_dates)
    report = [
        ("bronze", "landed_rows", float(landed)),
        ("silver", "quarantined_rows", float(built.quarantined)),
        ("silver", "upserted_orders", float(built.upserted)),
        ("silver", "touched_dates", float(len(built.touched_dates))),
        ("gold", "refreshed_dates", float(len(refreshed))),
    ]
    try:
        checks = run_quality_gate(wh, ds)
        report += [("quality", name, 1.0) for name, _, _ in checks]
    except quality.QualityGateFailed as failed:
        if raise_on_gate:
            raise
        report += [("quality", name, 1.0 if ok else 0.0) for name, _, ok in failed.results]
        report.append(("maintenance", "skipped: quality gate failed", 1.0))
        return wh.spark.createDataFrame(report, "step string, item string, value double")
    if compact:
        for table in schemas.LAKEHOUSE_TABLES:
            report.append(("maintenance", f"{table.name} partitions compacted", float(len(compact_table(wh, table)))))
    if metadata is not None:
        snapshots, data_files, file_refs = metadata
        planned = maintenance.maintenance_report(snapshots, data_files, file_refs, ds).collect()
        for r in sorted(planned, key=lambda r: r["table_name"]):
            report.append(("maintenance", f"{r['table_name']} partitions to compact", float(r["partitions_to_compact"])))
            report.append(("maintenance", f"{r['table_name']} snapshots to expire", float(r["snapshots_expired"])))
            report.append(("maintenance", f"{r['table_name']} orphan files", float(r["orphan_files"])))
    return wh.spark.createDataFrame(report, "step string, item string, value double")


def deliver_batches(routed: DataFrame, out_path: str) -> DataFrame:
    """Loads routed batches into ``out_path`` partitioned by route, and returns what was loaded.

    The high-value folder is the review queue: its rows carry needs_review.
    """
    routed.write.mode("overwrite").partitionBy("route").parquet(out_path)
    return routed.sparkSession.read.schema(routed.schema).parquet(out_path).select(*routed.columns)


def report_failed_batches(failures: DataFrame, out_path: str) -> int:
    """Writes one row per failed batch (with a bad record id and a message), logs where, and returns the count."""
    failures.write.mode("overwrite").parquet(out_path)
    count = failures.sparkSession.read.schema(failures.schema).parquet(out_path).count()
    if count:
        log.warning("rejected batches: %d, all listed in %s", count, out_path)
    return count


def describe_tables(wh: Warehouse) -> DataFrame:
    """One row per lakehouse table: name, partition column, column count and row count."""
    rows = [
        (t.name, t.partition_column, len(t.schema.fields), wh.read(t).count()) for t in schemas.LAKEHOUSE_TABLES
    ]
    return wh.spark.createDataFrame(rows, "table_name string, partition_column string, column_count int, row_count bigint")
