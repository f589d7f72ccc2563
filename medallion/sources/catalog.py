"""The warehouse as named tables of Spark's catalog.

Jobs and analysts find the same tables as ``bronze.orders``, ``silver.orders`` and so
on. The catalog keeps the location of every partition. A write puts its files into a new
folder and then points the partitions there. So a reader that has begun goes on with the
files it listed, a later one lists the new ones, and no partition is ever missing or
doubled. Partitions are switched one after the other.

Replaced files stay where they are for readers that still use them. Which of them
nothing refers to any more, ``operators.maintenance.orphan_files`` tells.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion import schemas
from medallion.schemas import TableSpec
from medallion.sources.tables import Warehouse


class CatalogWarehouse(Warehouse):
    """The lakehouse tables by name; ``root`` is the folder for their files and for the jobs' notes."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement)

    def _partition(self, table: TableSpec, value: dt.date) -> str:
        return f"PARTITION ({table.partition_column} = '{value.isoformat()}')"

    def ensure(self, table: TableSpec) -> None:
        """Creates the namespace and the table if they are absent; existing rows stay."""
        if table.name in self._ensured:
            return
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema.fields)
        self._sql(f"CREATE NAMESPACE IF NOT EXISTS {table.namespace}")
        self._sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} ({columns}) USING parquet "
            f"PARTITIONED BY ({table.partition_column}) LOCATION '{self.path(table)}'"
        )
        self._ensured.add(table.name)

    def read(self, table: TableSpec) -> DataFrame:
        return self.spark.table(table.name).select(*schemas.column_names(table.schema))

    def partitions(self, table: TableSpec) -> list[dt.date]:
        """All partitions that the catalog has; their number is bounded by the calendar."""
        rows = self._sql(f"SHOW PARTITIONS {table.name}").collect()
        return sorted(dt.date.fromisoformat(row[0].split("=", 1)[1]) for row in rows)

    def overwrite_partitions(
        self,
        table: TableSpec,
        rows: DataFrame,
        partitions: Iterable[dt.date] | None = None,
        present: Iterable[dt.date] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replaces the partitions present in ``rows``, and clears those of ``partitions`` that get none."""
        self.ensure(table)
        column, folder = table.partition_column, f"{self.path(table)}/load-{uuid.uuid4().hex}"
        out = rows.select(*schemas.column_names(table.schema))
        if rebalance:
            out = out.hint("rebalance", column)
        out.write.partitionBy(column).parquet(folder)
        if present is None:
            written = self.spark.read.schema(table.schema).parquet(folder).select(column).distinct()
            present = [row[0] for row in written.collect()]
        present, there = set(present), set(self.partitions(table))
        if None in present:
            raise ValueError(f"{table.name} cannot keep rows without {column}")
        new = [f"{self._partition(table, day)} LOCATION '{folder}/{column}={day}'" for day in sorted(present - there)]
        if new:
            self._sql(f"ALTER TABLE {table.name} ADD {' '.join(new)}")
        for day in sorted(present & there):
            self._sql(f"ALTER TABLE {table.name} {self._partition(table, day)} SET LOCATION '{folder}/{column}={day}'")
        for day in sorted((set(partitions or ()) - present) & there):
            self.clear_partition(table, day)

    def existing_partitions(self, table: TableSpec, values: Iterable[dt.date]) -> list[dt.date]:
        return sorted(set(values) & set(self.partitions(table)))

    def clear_partition(self, table: TableSpec, value: dt.date) -> None:
        """Takes the partition out of the table; its files stay for readers that have begun."""
        self._sql(f"ALTER TABLE {table.name} DROP IF EXISTS {self._partition(table, value)}")

    def replace_all(self, table: TableSpec, rows: DataFrame) -> None:
        self.ensure(table)
        self.overwrite_partitions(table, rows, partitions=self.partitions(table))

    def data_files(self, table: TableSpec) -> DataFrame:
        """The Parquet files of all partitions: the partition column and ``length``."""
        column = table.partition_column
        locations = [
            self._sql(f"DESCRIBE EXTENDED {table.name} {self._partition(table, day)}").where("col_name = 'Location'").first()[1]
            for day in self.partitions(table)
        ]
        if not locations:
            return self.spark.createDataFrame([], f"{column} date, length long")
        files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(locations)
        day = F.regexp_extract("path", rf"/{column}=([0-9-]+)/[^/]*$", 1).cast("date")
        return files.select(day.alias(column), "length")
