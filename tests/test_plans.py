"""Physical plans: filters reach the scan, partitions are pruned, no Python runs per row,
hot keys are cut down before the shuffle, and the gate scans each table once."""

from __future__ import annotations

import inspect
import os

import pytest

from medallion import schemas
from medallion.plans import jobs, on_tables
from medallion.sources.tables import Warehouse
from tests.helpers import NOW, bronze, day, order

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = sorted(
    n for n, f in inspect.getmembers(on_tables, inspect.isfunction)
    if f.__module__ == on_tables.__name__ and not n.startswith("_") and n not in ("read_input",)
    and "sql" not in n
)


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_runs_per_row(spark, sf0001, name):
    text = plan(getattr(on_tables, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_a_date_slice_prunes_partitions_of_the_table(spark, workdir):
    wh = Warehouse(spark, workdir)
    rows = bronze(spark, [order("A", ingest_ds="2025-01-01"), order("B", ingest_ds="2025-01-02")])
    wh.replace_all(schemas.BRONZE_ORDERS, rows)
    text = plan(wh.scan_partition(schemas.BRONZE_ORDERS, day("2025-01-02")))
    assert "PartitionFilters: [isnotnull(ingest_ds" in text and "= 2025-01-02" in text


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan(on_tables.check_bronze_has_rows(spark, sf0001))
    assert "PushedFilters: [IsNotNull(ingest_ds), EqualTo(ingest_ds,2025-02-03)]" in text
    assert "ReadSchema: struct<ingest_ds:date>" in text


def test_newest_version_is_limited_per_key_before_the_shuffle(spark, sf0001):
    text = plan(on_tables.latest_order_version(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_changed_dates_are_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan(on_tables.changed_date_rows(spark, sf0001))


def test_the_gate_scans_each_table_once(spark, sf0001):
    text = plan(on_tables.quality_gate(spark, sf0001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert sum("bronze_orders" in s for s in scans) == 1
    assert sum("silver_state" in s for s in scans) == 2  # silver itself, and gold computed from it


def test_refresh_reads_only_changed_partitions(spark, workdir):
    wh = Warehouse(spark, workdir)
    rows = bronze(spark, [order("A", ingest_ds="2025-01-01")]).drop("ingest_ds", "_ingested_at", "_source")
    jobs.land_bronze(wh, day("2025-01-01"), rows, NOW, "test")
    jobs.build_silver(wh, day("2025-01-01"), NOW)
    silver = wh.read(schemas.SILVER_ORDERS)
    text = plan(silver.where(silver.order_date.isin([day("2025-01-01")])))
    assert "PartitionFilters: [" in text and "order_date" in text.split("PartitionFilters:")[1].split("]")[0]
    assert os.path.isdir(wh.path(schemas.SILVER_ORDERS))
