"""Intermediate tables that one call writes and removes again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.sources.tables import new_work_dir

BROADCAST_IDS = 4_000_000  # of 8 bytes; more are shuffled


class Scratch:
    """A new folder under the checkpoint root for the large intermediate tables of one call."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder, self.tables = spark, new_work_dir(spark, purpose), 0

    def keep(self, rows: DataFrame) -> DataFrame:
        """Writes ``rows`` and reads them back, so that later steps and retries do not compute them again."""
        path, self.tables = f"{self.folder}/{self.tables}", self.tables + 1
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Deletes the folder; frames that read from it can no longer be used."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small(ids: DataFrame) -> DataFrame:
    """Marks a written table of ids for broadcast where a count proves it small; larger ones are shuffled."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
