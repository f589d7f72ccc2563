"""Token counts of a piece vocabulary by rank-synchronous merging of arrays.

A text is cut into pre-tokens that no piece of the vocabulary crosses. The
distinct new pre-tokens of a slice are held as one ragged array of symbols. In
every round each sequence merges its lowest-ranked pair, all sequences at once,
until no pair is left; the surviving symbols are the tokens. Counts of recent
pre-tokens are remembered, since words repeat.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.llm.text_batches import map_texts

SPACE_MARK = "▁"  # stands for a space inside pieces
NORMAL, USER_DEFINED, UNUSED = 1, 4, 5  # piece types of the model format
REMEMBERED_WORDS = 400_000
LONG_WORD = 100
NO_RANK = np.iinfo(np.int32).max
CODE_POINTS = 0x110000


class PieceCounter:
    """Counts the tokens of texts as the model's own library does.

    Supports merging models with byte fallback, a leading space and no text
    normalisation; any other setting would give other counts and is refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules, trainer = spec.normalizer_spec, spec.trainer_spec
        plain = rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or not plain:
            raise ValueError("only merging models with byte fallback and plain text are supported")
        if any(piece.type in (USER_DEFINED, UNUSED) for piece in spec.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        pieces = {p.piece.replace(SPACE_MARK, " "): (i, p.score) for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("pieces with a space after other characters are not supported")

        ranks = {score: rank for rank, score in enumerate(sorted({s for _, s in pieces.values()}, reverse=True))}
        self.rank = np.full(len(spec.pieces), NO_RANK, np.int32)
        self.char_id = np.full(CODE_POINTS, -1, np.int32)
        pairs, neighbours = {}, set()
        for piece, (number, score) in pieces.items():
            self.rank[number] = ranks[score]
            if len(piece) == 1:
                self.char_id[ord(piece)] = number
            for cut in range(1, len(piece)):
                neighbours.add(ord(piece[cut - 1]) * CODE_POINTS + ord(piece[cut]))
                if piece[:cut] in pieces and piece[cut:] in pieces:
                    pairs[pieces[piece[:cut]][0] << 32 | pieces[piece[cut:]][0]] = number
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_pieces = np.array([pairs[key] for key in sorted(pairs)], np.int32)
        self.neighbours = np.array(sorted(neighbours), np.int64)

        # Equal pairs of a sequence can merge in one round, unless the merged piece would at once
        # win a place in a pair of the same or a lower rank; then only the first of them merges.
        soonest = np.full(len(spec.pieces), NO_RANK, np.int32)
        made = self.rank[self.pair_pieces]
        np.minimum.at(soonest, self.pair_keys >> 32, made)
        np.minimum.at(soonest, self.pair_keys & 0xFFFFFFFF, made)
        self.together = soonest > self.rank

        alone = "" if any("\n" in piece for piece in pieces) else "\n"
        self.pre_token = re.compile(rf"{alone or '(?!)'}| *[^ {alone}]+| +")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        split = [
            self.pre_token.findall(" " + text.replace(SPACE_MARK, " ")) if text else [] for text in texts
        ]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
        if new:
            self.known.update(zip(new, self._count_words(new).tolist()))
        return [sum(map(self.known.__getitem__, words)) for words in split]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of pieces makes, and its rank."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        piece = np.where(self.pair_keys[at] == keys, self.pair_pieces[at], -1)
        return piece, np.where(piece >= 0, self.rank[piece], NO_RANK)

    def _count_words(self, words: list[str]) -> np.ndarray:
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.char_id[chars]
        # A character outside the vocabulary becomes its UTF-8 bytes.
        n_bytes = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        total = np.bincount(word, np.where(symbol < 0, n_bytes, 1), len(words)).astype(np.int64)

        # Long sequences also end between characters that are neighbours in no piece: fewer rounds.
        joined = word[:-1] == word[1:]
        long = np.fromiter(map(len, words), np.int64, len(words)) > LONG_WORD
        inside = np.flatnonzero(joined & long[word[:-1]])
        keys = chars[inside] * CODE_POINTS + chars[inside + 1]
        at = np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)
        joined[inside] = self.neighbours[at] == keys
        sequence = np.concatenate([[0], np.cumsum(~joined)])
        piece, rank = self._pairs(symbol[:-1], symbol[1:])
        # rank[i] and piece[i] belong to the pair that symbol i forms with the next one.
        rank = np.append(np.where(joined, rank, NO_RANK), NO_RANK)
        piece = np.append(piece, -1)

        while True:
            first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
            size = np.diff(np.append(first, len(sequence)))
            best = np.minimum.reduceat(rank, first)
            live = np.repeat(best < NO_RANK, size)
            if not live.any():
                return total
            best = np.repeat(best, size)[live]
            symbol, sequence, word, rank, piece = (x[live] for x in (symbol, sequence, word, rank, piece))

            hit = np.flatnonzero(rank == best)
            # Of overlapping hits, every second one merges, counted from the left.
            run_start = np.append(True, np.diff(hit) != 1)
            offset = np.arange(len(hit)) - np.maximum.accumulate(np.where(run_start, np.arange(len(hit)), 0))
            leftmost = np.append(True, sequence[hit[1:]] != sequence[hit[:-1]])
            hit = hit[leftmost | (self.together[piece[hit]] & (offset % 2 == 0))]
            total -= np.bincount(word[hit], minlength=len(total))

            symbol[hit] = piece[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            merged = np.zeros(len(symbol), bool)
            merged[hit] = True
            symbol, sequence, word, rank, piece, merged = (
                x[keep] for x in (symbol, sequence, word, rank, piece, merged)
            )
            # Only pairs on either side of a merged symbol have changed.
            changed = merged.copy()
            changed[:-1] |= merged[1:]
            changed[:-1] &= sequence[:-1] == sequence[1:]
            rank[merged] = NO_RANK
            changed[-1] = False
            at = np.flatnonzero(changed)
            piece[at], rank[at] = self._pairs(symbol[at], symbol[at + 1])


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(documents: DataFrame, model: bytes, text: str = "text", limit: int = 4096) -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) and drops the text.

    ``model`` holds the bytes of the model file. Every row gives one row, whole
    texts are counted, and a null or empty text has 0 bytes and 0 tokens. All
    other columns stay as they are. One task holds one slice of texts at a time.
    """
    def start():
        counter = _counter(model)
        return lambda texts: [pa.array(counter.count(texts), pa.int64())]

    sized = documents.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    counted = map_texts(sized, text, T.StructType([T.StructField("n_tokens", T.LongType())]), start)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
