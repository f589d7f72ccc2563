"""Standard forms of order statuses."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

STANDARD = frozenset({"NEW", "PAID", "SHIPPED", "CANCELLED"})
# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
SMALL_LETTERS = {ord(letter): letter.upper() for letter in "abcdefghijklmnopqrstuvwxyz"}


def standard_status(status: str) -> str | None:
    """The standard status that ``status`` spells, if any: in other letter forms or case, or with invisible characters or space around."""
    plain = "".join(c for c in unicodedata.normalize("NFKC", status) if unicodedata.category(c) != "Cf")
    plain = plain.strip(WHITE_SPACE).translate(SMALL_LETTERS)
    return plain if plain in STANDARD else None


def spellings(statuses: DataFrame) -> DataFrame:
    """The other spellings among distinct ``status`` values, each with its ``standard`` form."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(status, standard_status(status)) for status in batch.column(0).to_pylist() if status is not None]
            other = [pair for pair in found if pair[1] and pair[0] != pair[1]]
            columns = [pa.array([pair[at] for pair in other], pa.string()) for at in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["status", "standard"])

    return statuses.select("status").mapInArrow(judge, "status string, standard string")
