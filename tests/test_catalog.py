"""The daily jobs on named catalog tables, and what readers see while partitions are switched."""

from __future__ import annotations

import pytest

from medallion import schemas
from medallion.plans import jobs
from medallion.sources.catalog import CatalogWarehouse
from medallion.sources.tables import Warehouse
from tests.helpers import NOW, bronze, day, order

D1, D2 = day("2025-01-01"), day("2025-01-02")
ROWS = [
    order("A", order_ts="2025-01-01 10:00:00"),
    order("B", order_ts="2025-01-01 11:00:00", quantity=0),
    order("A", order_ts="2025-01-02 10:00:00", ingest_ds="2025-01-02", quantity=4),
    order("C", order_ts="2025-01-02 11:00:00", ingest_ds="2025-01-02"),
]


@pytest.fixture()
def catalog(spark, workdir):
    """A warehouse of new catalog tables; the ones of earlier tests are forgotten, their files stay."""
    for table in schemas.LAKEHOUSE_TABLES:
        if spark.catalog.tableExists(table.name):
            assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"
            spark.sql(f"DROP TABLE {table.name}")
    return CatalogWarehouse(spark, workdir)


def contents(wh):
    return {t.name: sorted(map(str, wh.read(t).collect())) for t in schemas.LAKEHOUSE_TABLES}


def test_daily_loads_by_name_equal_those_in_folders(spark, catalog, workdir):
    folders = Warehouse(spark, f"{workdir}/folders")
    for wh in (catalog, folders):
        wh.ensure_all()
        wh.replace_all(schemas.BRONZE_ORDERS, bronze(spark, ROWS))
        for ds in (D1, D2):
            jobs.refresh_gold(wh, ds, NOW, also=jobs.build_silver(wh, ds, NOW).touched_dates)
    assert contents(catalog) == contents(folders)
    assert [row.order_id for row in spark.sql("SELECT order_id FROM silver.orders ORDER BY 1").collect()] == ["A", "C"]
    before = contents(catalog)
    jobs.refresh_gold(catalog, D2, NOW, also=jobs.build_silver(catalog, D2, NOW).touched_dates)
    assert contents(catalog) == before
    assert catalog.partitions(schemas.SILVER_ORDERS) == [D2]


def test_readers_see_old_or_new_rows_while_partitions_are_switched(spark, catalog):
    table = schemas.BRONZE_ORDERS
    catalog.overwrite_partitions(table, bronze(spark, [order(f"O{i}") for i in range(40)]).repartition(6), rebalance=False)
    before = sorted(map(tuple, catalog.read(table).collect()))
    began = catalog.read(table)
    began._jdf.queryExecution().executedPlan().execute().getNumPartitions()  # the reader has listed its files
    assert jobs.compact_table(catalog, table) == [D1]
    assert catalog.data_files(table).count() == 1
    assert sorted(map(tuple, began.collect())) == before
    assert sorted(map(tuple, catalog.read(table).collect())) == before
    began = catalog.read(table)
    began._jdf.queryExecution().executedPlan().execute().getNumPartitions()
    catalog.overwrite_partitions(table, bronze(spark, []), partitions=[D1])
    assert len(began.collect()) == 40 and catalog.read(table).count() == 0
