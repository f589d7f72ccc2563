"""The warehouse: partitioned Parquet tables under one root folder.

A table lives at ``<root>/<namespace>/<name>`` and is partitioned by one date
column. Writes replace whole partitions with Spark's dynamic partition
overwrite, so a re-run of a date replaces that date and nothing else.
Plain Parquet gives no atomic multi-partition commit and no snapshot
isolation: run one writer per table, and re-run a job that stopped midway
(every job here is idempotent for that reason).
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion import schemas
from medallion.schemas import TableSpec

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names (``spark.checkpoint.dir``) for staged data.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, since a folder on one machine
    is not reachable from the executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        try:
            context = spark.sparkContext
        except Exception:
            context = None
        root = context.getCheckpointDir() if context is not None else None
        if not root:
            master = context.master if context is not None else spark.conf.get("spark.master", "")
            if not master.startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder every executor can reach")
            local = tempfile.mkdtemp(prefix="medallion-checkpoints-")
            if context is not None:
                context.setCheckpointDir(local)
                root = context.getCheckpointDir()
            else:
                root = local
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's staged data."""
    return f"{checkpoint_root(spark)}/medallion/{purpose}-{uuid.uuid4().hex}"


def stage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Writes ``df`` to a fresh folder under the checkpoint root and reads it back.

    This cuts the lineage: later steps (and retries after a lost executor)
    read the staged files instead of recomputing, and a table can be
    rewritten from rows that were read from it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkFolder:
    """A new folder under the checkpoint root for staged data that one job writes and removes again.

    Used as a context manager: at its end, the folder and all it holds are gone.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.path, self.tables = spark, new_work_dir(spark, purpose), 0

    def stage(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` and reads it back, as ``stage`` does."""
        path, self.tables = f"{self.path}/{self.tables}", self.tables + 1
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *failure: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


# Where a streaming file sink lists the files of its table.
STREAM_LOG = "_spark_metadata"


class Warehouse:
    """The lakehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, inputs: dict[str, str] | None = None):
        """``inputs`` maps table names to existing Parquet data read in place of
        the table's own folder (for instance an external bronze copy); such a
        table is only read, never written or created."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = dict(inputs or {})
        self._ensured: set[str] = set()

    def path(self, table: TableSpec) -> str:
        if table.name in self.inputs:
            return self.inputs[table.name]
        return f"{self.root}/{table.relative_path}"

    def _writable(self, table: TableSpec) -> None:
        if table.name in self.inputs:
            raise PermissionError(f"{table.name} is read from {self.inputs[table.name]} and cannot be written")
        log = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/{STREAM_LOG}")
        if log.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(log):
            raise PermissionError(
                f"{self.path(table)} is written by a stream, whose log names its files; replacing them would make it unreadable"
            )

    def ensure(self, table: TableSpec) -> None:
        """Creates the table folder if absent. Existing rows are never touched.

        Appending an empty frame creates the folder and leaves any files there
        as they are, so the step can run before every job.
        """
        if table.name in self.inputs or table.name in self._ensured:
            return
        empty = self.spark.createDataFrame([], table.schema)
        empty.write.mode("append").partitionBy(table.partition_column).parquet(self.path(table))
        self._ensured.add(table.name)

    def ensure_all(self, tables: Iterable[TableSpec] = schemas.LAKEHOUSE_TABLES) -> None:
        for table in tables:
            self.ensure(table)

    def read(self, table: TableSpec) -> DataFrame:
        """The whole table with its declared schema; an empty table reads as zero rows."""
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return df.select(*schemas.column_names(table.schema))

    def scan_partition(self, table: TableSpec, value: dt.date) -> DataFrame:
        """One partition; the filter prunes the other partition folders."""
        return self.read(table).where(F.col(table.partition_column) == F.lit(value))

    def overwrite_partitions(
        self,
        table: TableSpec,
        rows: DataFrame,
        partitions: Iterable[dt.date] | None = None,
        present: Iterable[dt.date] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replaces the partitions present in ``rows``; leaves every other partition alone.

        Dates named in ``partitions`` that receive no rows are cleared, so a
        clean replay of a date removes what an earlier run left there. A
        caller that knows which dates ``rows`` holds passes them as
        ``present`` and saves a pass over the rows; the list is bounded by
        the calendar, not by the row count.

        With ``rebalance`` the rows are grouped by partition before writing
        (Spark's REBALANCE hint), so each date gets a few large files while
        adaptive execution still splits a date too big for one task.
        """
        self._writable(table)
        out = rows.select(*schemas.column_names(table.schema))
        named = sorted(set(partitions or ()))
        if named and present is None:
            present = [r[0] for r in out.select(table.partition_column).distinct().collect()]
        written = set(present or ())
        if rebalance:
            out = out.hint("rebalance", table.partition_column)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(table.partition_column)
            .parquet(self.path(table))
        )
        missing = [value for value in named if value not in written]
        for value in self.existing_partitions(table, missing):
            self.clear_partition(table, value)

    def data_files(self, table: TableSpec) -> DataFrame:
        """The Parquet files of the table: its partition column and ``length``. No file is read."""
        listing = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path(table))
        if table.partition_column not in listing.columns:  # no partition so far
            return self.spark.createDataFrame([], f"{table.partition_column} date, length long")
        return listing.select(table.partition_column, "length")

    def existing_partitions(self, table: TableSpec, values: Iterable[dt.date]) -> list[dt.date]:
        """Which of ``values`` have data files in the table.

        Only the named partition folders are listed (a glob over their
        names), and no file is read.
        """
        wanted = sorted(set(values))
        if not wanted:
            return []
        col = table.partition_column
        pattern = f"{self.path(table)}/{col}={{{','.join(d.isoformat() for d in wanted)}}}"
        try:
            listing = (
                self.spark.read.format("binaryFile")
                .option("pathGlobFilter", "*.parquet")
                .option("basePath", self.path(table))
                .load(pattern)
            )
        except AnalysisException:
            return []
        if col not in listing.columns:
            return []
        found = listing.select(col).distinct().collect()
        return sorted(r[0] if isinstance(r[0], dt.date) else dt.date.fromisoformat(str(r[0])) for r in found)

    def clear_partition(self, table: TableSpec, value: dt.date) -> None:
        """Empties one partition by overwriting its folder with no rows."""
        self._writable(table)
        body = [f for f in table.schema.fields if f.name != table.partition_column]
        empty = self.spark.createDataFrame([], schemas.T.StructType(body))
        empty.write.mode("overwrite").parquet(f"{self.path(table)}/{table.partition_column}={value.isoformat()}")

    def replace_all(self, table: TableSpec, rows: DataFrame) -> None:
        """Rewrites the whole table from ``rows``."""
        self._writable(table)
        out = rows.select(*schemas.column_names(table.schema)).hint("rebalance", table.partition_column)
        out.write.mode("overwrite").partitionBy(table.partition_column).parquet(self.path(table))
