"""Language identification with mixtures of n-gram models.

A text may hold several languages. Expectation-maximisation estimates the share
of each from how likely its character n-grams are in each language. The set of
languages is the one with the highest likelihood after a penalty for every
further language. N-gram counts come from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.llm.text_batches import map_texts, slices

BUCKETS = 4096
TEXTS_AT_ONCE = 256
STEPS = 8
PENALTY = 0.02  # for each further language, in nats for each n-gram
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def gram_counts(texts: list[str]) -> np.ndarray:
    """How often each hashed group of three characters occurs in each text; anything but letters is a border."""
    codes = np.frombuffer(("\n" + "\n\n".join([*texts, ""])).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(text.lower()) + 2 for text in texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts)), sizes)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:] * np.uint64(0x165667B19E3779F9)
    bucket = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(52)).astype(np.int64)
    at = np.flatnonzero(letter[1:-1])
    counts = np.bincount(text[at] * BUCKETS + bucket[at], minlength=len(texts) * BUCKETS)
    return counts.reshape(len(texts), BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """The probability of each n-gram bucket in each language."""

    languages: tuple[str, ...]
    chances: np.ndarray

    def mixtures(self, counts: np.ndarray) -> np.ndarray:
        """The share of each language in each text; 0 for languages outside the selected set."""
        counts = counts.astype(np.float32)
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        shares = np.full((len(counts), len(self.languages)), 1 / len(self.languages), np.float32)
        shares, _ = self._fit(counts, total, shares)
        order = np.argsort(-shares, axis=1, kind="stable")
        best, best_value = shares, np.full(len(counts), -np.inf)
        rising = np.ones(len(counts), bool)  # texts whose value still rises with each further language
        for size in range(1, len(self.languages) + 1):
            chosen = np.zeros_like(shares)
            np.put_along_axis(chosen, order[:, :size], 1, axis=1)
            start = chosen * np.maximum(shares, 1e-3)
            fitted, likelihood = self._fit(counts, total, start / start.sum(axis=1, keepdims=True), 1 if size == 1 else STEPS // 2)
            value = likelihood - PENALTY * size * total[:, 0]
            better = rising & (value > best_value)
            best = np.where(better[:, None], fitted, best)
            best_value = np.where(better, value, best_value)
            rising = better
            if not rising.any():
                break
        return best

    def _fit(self, counts: np.ndarray, total: np.ndarray, shares: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(steps):
            mixed = np.maximum(shares @ self.chances, 1e-30)
            shares = shares * ((counts / mixed) @ self.chances.T) / total
            shares = np.maximum(shares, 0) / np.maximum(shares.sum(axis=1, keepdims=True), 1e-30)
        return shares, (counts * np.log(np.maximum(shares @ self.chances, 1e-30))).sum(axis=1)


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learns from all rows with a text and a language.

    What reaches the driver is one count for each language and bucket, however many texts there are.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 1):
                languages = np.array(part.column(0).to_pylist(), object)
                texts = part.column(1).to_pylist()
                for name in set(languages):
                    chosen = ["\n".join(texts[i] for i in np.flatnonzero(languages == name))]
                    sums[name] = sums.get(name, 0) + gram_counts(chosen)[0]
        for name, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(counts[at])], ["language", "bucket", "n"])

    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    partial = known.select(F.col(language).alias("language"), F.col(text).alias("text")).mapInArrow(count, "language string, bucket long, n long")
    rows = partial.groupBy("language", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = tuple(sorted({row.language for row in rows}))
    chances = np.full((len(languages), BUCKETS), 0.5)
    for row in rows:
        chances[languages.index(row.language), row.bucket] += row.n
    return LanguageModel(languages, (chances / chances.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text", keep: bool = False
) -> DataFrame:
    """Replaces whole texts by ``lang_pred``, ``score`` and ``languages``; ``keep`` keeps the texts, too.

    ``lang_pred`` is the language with the largest share and ``score`` that share; ``languages``
    lists the selected set, largest share first. A text that is null or has no letters is
    ``und`` with score 0 and no languages, and so are all texts if the model has learned none.
    """
    results = T.StructType(
        [
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("languages", T.ArrayType(T.StringType())),
        ]
    )

    def judge(texts: list[str]) -> Iterator[tuple[str, float, list[str]]]:
        counts = gram_counts(texts)
        seen = counts.any(axis=1)
        if not model.languages:
            seen[:] = False
        mixed = model.mixtures(counts) if seen.any() else np.zeros((len(texts), 1))
        for has_letters, shares in zip(seen, mixed):
            if not has_letters:
                yield UNDETERMINED, 0.0, []
                continue
            order = np.argsort(-shares, kind="stable")
            score = min(1.0, float(shares[order[0]]))
            yield model.languages[order[0]], score, [model.languages[i] for i in order if shares[i] > 0]

    def start():
        def identify(texts: list[str]) -> list[pa.Array]:
            found = [one for at in range(0, len(texts), TEXTS_AT_ONCE) for one in judge(texts[at : at + TEXTS_AT_ONCE])]
            kinds = [pa.string(), pa.float64(), pa.list_(pa.string())]
            return [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]

        return identify

    return map_texts(documents, text, results, start, keep)
