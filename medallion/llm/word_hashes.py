"""64-bit hashes of all words of many texts, computed on arrays of bytes.

Words of different spelling can share a hash with a chance of about
n² / 2^65 among n distinct words, which is below one in a million for a
million words.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 3  # odd, so that powers can be undone
MODULUS = 1 << 64
BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that similar inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_table(matches) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    return np.array([bool(matches(value)) for value in range(256)])


def hash_words(texts: list[bytes], in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and how many words each text has.

    A word is a longest run of bytes that ``in_word`` accepts.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = in_word[data]
    inside[np.cumsum(np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts))) - 1] = False
    change = np.diff(inside.view(np.int8), prepend=np.int8(0))
    begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)

    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * powers, dtype=np.uint64)])
    undo = np.cumprod(np.full(len(data), pow(BASE, -1, MODULUS), np.uint64))
    hashes = mix((sums[end] - sums[begin]) * undo[begin] + (end - begin).astype(np.uint64))

    text_ends = np.cumsum(np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts)))
    counts = np.diff(np.searchsorted(begin, text_ends), prepend=0)
    return hashes, counts
