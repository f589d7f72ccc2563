"""Small facts that jobs leave in the warehouse for the next run: dates, never rows.

A note is a short list of JSON values in a file of its own. It is written beside its
place and then renamed, so a reader finds the old list or the new one, also after a stop.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class Notes:
    """The notes under one folder, on any storage that Spark can write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm, self.folder = spark._jvm, folder
        self.conf = spark._jsc.hadoopConfiguration()

    def _path(self, name: str) -> object:
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}.json")

    def get(self, name: str) -> list:
        """The note, or an empty list if there is none."""
        path = self._path(name)
        files = path.getFileSystem(self.conf)
        if not files.exists(path):
            return []
        stream = files.open(path)
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def put(self, name: str, values: list) -> None:
        """Replaces the note."""
        path, beside = self._path(name), self._path(f"{name}.new")
        stream = path.getFileSystem(self.conf).create(beside, True)
        try:
            stream.write(json.dumps(values).encode())
        finally:
            stream.close()
        fs = self.jvm.org.apache.hadoop.fs
        overwrite = self.jvm.java.lang.reflect.Array.newInstance(fs.Options.Rename.OVERWRITE.getClass(), 1)
        overwrite[0] = fs.Options.Rename.OVERWRITE
        fs.FileContext.getFileContext(beside.toUri(), self.conf).rename(beside, path, overwrite)
