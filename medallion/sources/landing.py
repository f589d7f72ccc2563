"""Raw JSON-lines landing files and their parsing into typed order fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.functions.json import is_blank, order_fields


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON-lines files under ``path``, with the file each came from.

    Columns: ``line`` (the text) and ``path`` (the file). Files are split and
    read in parallel like any text source.
    """
    return spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path")
    )


def parse_order_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-blank line with the seven order fields, read against the declared schema.

    Columns named in ``keep`` (such as a line id) are carried in front.
    Extra JSON fields are ignored; a line that is not one complete JSON object
    gives all seven fields null, for validation to quarantine.
    """
    return lines.where(~is_blank(line_col)).select(*[F.col(c) for c in keep], *order_fields(line_col))
