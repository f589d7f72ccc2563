"""Rearranging texts so that a model learns to fill in a missing middle.

Two cuts divide a text into prefix, middle and suffix; the middle moves to the
end behind marks. Cuts fall only between units: a run of ASCII letters is one
unit, any other character is one of its own. Units are counted and found with a
wavelet matrix over three classes of characters, built once for many texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.llm.text_batches import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OTHER, INSIDE, FIRST = 0, 1, 2  # not a letter; a letter after another; the first letter of a run
RESULTS = {
    "n": T.LongType(),
    "form": T.StringType(),
    "prefix_chars": T.LongType(),
    "middle_chars": T.LongType(),
    "output": T.StringType(),
}


class BitRank:
    """A sequence of bits that tells how many of its first ``p`` bits are set."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below).astype(np.int64)


class WaveletMatrix:
    """Symbols as one sequence of bits for each binary digit, each sorted by the digits before it."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels: list[tuple[BitRank, int]] = []
        for digit in reversed(range(digits)):
            bits = (symbols >> digit) & 1
            self.levels.append((BitRank(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How many of the first ``place`` symbols equal ``symbol``."""
        start, end = np.zeros_like(place), place
        for level, (bits, zeros) in enumerate(self.levels):
            if symbol >> (len(self.levels) - 1 - level) & 1:
                start, end = zeros + bits.ones(start), zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start


class Units:
    """The units of many texts, which lie one after the other in one array of code points."""

    def __init__(self, texts: list[str]):
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.ends = np.cumsum([0, *map(len, texts)])
        folded = points | 32
        letter = (folded >= ord("a")) & (folded <= ord("z"))
        after_letter = np.concatenate([[False], letter[:-1]])[: len(letter)]
        after_letter[self.ends[:-1][self.ends[:-1] < len(letter)]] = False
        self.classes = WaveletMatrix(np.where(letter, np.where(after_letter, INSIDE, FIRST), OTHER).astype(np.uint8), 2)

    def begun(self, place: np.ndarray) -> np.ndarray:
        """How many units begin before ``place``: all characters but those inside a run of letters."""
        return self.classes.rank(OTHER, place) + self.classes.rank(FIRST, place)

    def counts(self) -> np.ndarray:
        return np.diff(self.begun(self.ends))

    def cut(self, units: np.ndarray) -> np.ndarray:
        """For each text, the characters that its first ``units`` units have, by bisection on the counts."""
        wanted = self.begun(self.ends[:-1]) + units
        low, high = self.ends[:-1].copy(), self.ends[1:].copy()  # the last place with no more units than wanted
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.begun(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low - self.ends[:-1]


def draws(seed: int, key: object) -> list[int]:
    """Four numbers below 2^32 that depend only on the seed and the key."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def rearrange(keys: list, texts: list[str], seed: int, plain_percent: int, suffix_first_percent: int) -> list[list]:
    """The result columns for these texts."""
    drawn = np.array([draws(seed, key) for key in keys], np.int64).reshape(-1, 4)
    units = Units(texts)
    counts = units.counts()
    one, other = drawn[:, 0] % (counts + 1), drawn[:, 1] % (counts + 1)
    begins, ends = units.cut(np.minimum(one, other)).tolist(), units.cut(np.maximum(one, other)).tolist()
    plain = (drawn[:, 2] % 100 >= 100 - plain_percent).tolist()
    suffix_first = (drawn[:, 3] % 100 < suffix_first_percent).tolist()
    found = []
    for text, count, begin, end, stays, turned in zip(texts, counts.tolist(), begins, ends, plain, suffix_first):
        if stays or not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            found.append((count, "plain", None, None, text))
            continue
        prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
        if turned:
            output = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            output = f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        found.append((count, "spm" if turned else "psm", begin, end - begin, output))
    return [list(column) for column in zip(*found)]


def fill_in_middle(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Replaces ``text`` by ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The cuts and the form are drawn from the seed and the row's key, so a rerun
    gives the same rows. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle), or ``plain`` for a text left as it is:
    ``plain_percent`` of all, empty ones, and those that hold a mark already. A
    null text counts as empty, a null key as an empty one. Repeated rows stay;
    other columns pass through, and one with the name of a result is refused.
    """
    kept = [field for field in documents.schema.fields if field.name != text]
    if clash := {field.name for field in kept} & set(RESULTS):
        raise ValueError(f"columns {sorted(clash)} exist already")
    place = [field.name for field in kept].index(key)
    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in RESULTS.items()])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(kept)):
                texts = [value or "" for value in part.column(len(kept)).to_pylist()]
                columns = rearrange(part.column(place).to_pylist(), texts, seed, plain_percent, suffix_first_percent)
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                results = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *results], names=schema.names)

    return documents.select(*(f"`{field.name}`" for field in kept), f"`{text}`").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of. No part holds a mark, so the marks tell the parts apart."""
    return (
        F.when(form == "psm", F.regexp_replace(output, f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$", "$2$3$1"))
        .otherwise(output)
    )
