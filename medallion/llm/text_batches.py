"""Feeding whole texts to vectorised Python in bounded pieces.

Spark hands Python tasks Arrow batches of many rows. A batch can hold many long
texts, so the helpers here cut it into slices of a bounded size. Memory then
depends on the longest single text, not on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, text_index: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch``, each with at most ``SLICE_BYTES`` of text or a single row."""
    start, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch.column(text_index)).to_pylist()):
        size = size or 0
        if row > start and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(
    rows: DataFrame,
    text: str,
    results: StructType,
    start: Callable[[], Callable[[list[str]], Iterable[pa.Array]]],
    keep: bool = False,
) -> DataFrame:
    """Replaces the column ``text`` by the columns ``results`` computed from it; ``keep`` keeps the text, too.

    ``start`` runs once in each task and returns the function that turns a list
    of texts (null read as empty) into one array for each result column. The
    other columns pass through unchanged; a result column of the same name as
    one of them would be ambiguous and is refused.
    """
    kept = [field for field in rows.schema.fields if field.name != text]
    clash = {field.name for field in kept} & set(results.names)
    if clash:
        raise ValueError(f"columns {sorted(clash)} exist already")
    ordered = rows.select(*(f"`{field.name}`" for field in kept), f"`{text}`")
    schema = StructType(kept + [rows.schema[text]] * keep + results.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, len(kept)):
                texts = [value or "" for value in part.column(len(kept)).to_pylist()]
                passed = part.columns if keep else part.columns[:-1]
                yield pa.RecordBatch.from_arrays([*passed, *compute(texts)], names=schema.names)

    return ordered.mapInArrow(run, schema)
