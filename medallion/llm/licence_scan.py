"""Finding licence notices with a suffix automaton over the words of known notices.

All notices and phrases go into one generalised suffix automaton. Reading a
text word by word gives, at each word, the longest stretch ending there that
occurs in some notice (the matching statistics). Long stretches are chained
where they follow each other both in the text and in one notice, so a notice
with words changed or left out is still found by the share of it that is covered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from medallion.llm.licence_texts import NOTICES, PHRASES, VARIANTS, VERSIONS
from medallion.llm.text_batches import map_texts
from medallion.llm.word_hashes import byte_table, hash_words

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IN_WORD = byte_table(lambda value: WORD.fullmatch(bytes([value])))
UNKNOWN = -1


def _written(words: Iterable[int]) -> str:
    return f" {' '.join(map(str, words))} "


class NoticeAutomaton:
    """A generalised suffix automaton over word numbers.

    ``ends[state]`` gives, for each sequence that the state's stretches occur
    in, one position where they end.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for number, words in enumerate(sequences):
            last = 0
            for position, word in enumerate(words):
                last = self._append(last, word)
                self.ends[last].setdefault(number, position)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for number, position in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, position)

    def _new_state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state`` by ``word``, holding no stretch longer than the way to it."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new_state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new_state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: Iterable[int]) -> list[tuple[int, int]]:
        """For each word, the length and the state of the longest known stretch that ends there."""
        found, state, length = [], 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            found.append((length, state))
        return found


class LicenceScanner:
    """Scans texts for ``phrases`` (exact) and ``notices`` (by coverage)."""

    def __init__(
        self,
        phrases: Mapping[str, str] = PHRASES,
        notices: Sequence[tuple[str, str]] = tuple(NOTICES),
        shortest: int = 3,
        gap: int = 8,
        covered: float = 0.75,
    ):
        """Stretches of ``shortest`` words or more count. Two of them chain over at most ``gap``
        words, and a notice is found when ``covered`` of its words are."""
        texts = [*phrases, *(text for _, text in notices)]
        split = [WORD.findall(text.encode().lower()) for text in texts]
        marks = [tuple(mark.encode().split()) for mark in (*VERSIONS, *VARIANTS)]
        words = sorted({word for found in [*split, *marks] for word in found})
        hashes, _ = hash_words(words, IN_WORD)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order
        number = {word: i for i, word in enumerate(words)}
        self.sizes = [len(found) for found in split]
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.n_phrases = len(phrases)
        self.shortest = min(shortest, *self.sizes[: self.n_phrases])
        self.gap, self.covered = gap, covered
        self.marks = [_written(number[word] for word in mark) for mark in marks]
        self.marked = [self._marks_in(number[word] for word in found) for found in split]
        self.automaton = NoticeAutomaton([[number[word] for word in found] for found in split])

    def _marks_in(self, words: Iterable[int]) -> tuple[set[int], set[int]]:
        """Which versions and which variants some words name."""
        text = _written(words)
        found = {i for i, mark in enumerate(self.marks) if mark in text}
        return {i for i in found if i < len(VERSIONS)}, {i for i in found if i >= len(VERSIONS)}

    def scan(self, texts: list[str]) -> list[tuple]:
        """For each text: words, phrase places, first and last of them, their labels, all labels, score."""
        hashes, counts = hash_words([text.encode("utf-8", "replace").lower() for text in texts], IN_WORD)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        words = np.where(self.hashes[at] == hashes, self.numbers[at], UNKNOWN)
        # Only runs of known words can hold a stretch; the automaton reads those that are long enough.
        text_of = np.repeat(np.arange(len(texts)), counts)
        known = words >= 0
        cut = np.flatnonzero(np.append(True, (known[1:] != known[:-1]) | (text_of[1:] != text_of[:-1]))) if len(words) else []
        ends = np.append(cut[1:], len(words)) if len(words) else []
        starts = np.cumsum(counts) - counts
        runs: dict[int, list[tuple[int, list[int]]]] = {}
        for begin, end in zip(cut, ends):
            if known[begin] and end - begin >= self.shortest:
                text = int(text_of[begin])
                runs.setdefault(text, []).append((int(begin - starts[text]), words[begin:end].tolist()))
        return [(int(counts[i]), *self._judge(runs.get(i, []), words[starts[i] : starts[i] + counts[i]])) for i in range(len(texts))]

    def _judge(self, runs: list[tuple[int, list[int]]], text: np.ndarray) -> tuple:
        places: list[tuple[int, str]] = []
        stretches: dict[int, list[tuple[int, int, int]]] = {}  # notice -> (start in text, start in notice, length)
        for offset, words in runs:
            found = self.automaton.statistics(words)
            for position, (length, state) in enumerate(found):
                ends = self.automaton.ends[state]
                grows = position + 1 < len(found) and found[position + 1][0] > length
                while state > 0:  # shorter stretches that end here, too
                    for phrase, last in self.automaton.ends[state].items():
                        size = self.sizes[phrase]
                        if phrase < self.n_phrases and last == size - 1 and self.automaton.length[state] >= size:
                            if length >= size > self.automaton.length[self.automaton.link[state]]:
                                places.append((offset + position - size + 1, self.labels[phrase]))
                    state = self.automaton.link[state]
                if length >= self.shortest and not grows:
                    for notice, last in ends.items():
                        if notice >= self.n_phrases:
                            start = offset + position - length + 1
                            stretches.setdefault(notice, []).append((start, last - length + 1, length))
        found_notices = []
        for notice, parts in stretches.items():
            versions, variants = self.marked[notice]
            for covered, begin, end in self._chains(parts, self.covered * self.sizes[notice]):
                named = self._marks_in(text[begin:end].tolist())
                if versions <= named[0] and variants == named[1]:
                    found_notices.append((-covered, -covered / self.sizes[notice], notice, begin, end))
        best: dict[str, float] = {}
        owner: dict[int, str] = {}  # each word belongs to the notice that covers most there
        for _, share, notice, begin, end in sorted(found_notices):
            label = self.labels[notice]
            if all(owner.get(place, label) == label for place in range(begin, end)):
                owner.update(dict.fromkeys(range(begin, end), label))
                best[label] = max(best.get(label, 0.0), -share)
        starts = [start for start, _ in places]
        base = {label for _, label in places}
        score = 1.0 if base else max(best.values(), default=0.0)
        return (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | best.keys())),
            score,
        )

    def _chains(self, parts: list[tuple[int, int, int]], least: float) -> list[tuple[int, int, int]]:
        """Where stretches cover ``least`` words of one notice in order, with short gaps: words covered, start and end."""
        covered: list[tuple[int, int, int, int]] = []  # end in text, end in notice, words covered, start in text
        best: dict[int, tuple[int, int, int]] = {}  # by start
        for start, inner, length in sorted(parts):
            total, begin = length, start
            for end, inner_end, words, first in reversed(covered):
                overlap = max(0, end - start, inner_end - inner)
                if start - end > self.gap + self.longest:
                    break
                if 0 <= start - end + overlap <= self.gap and 0 <= inner - inner_end + overlap <= self.gap:
                    if words + length - overlap > total:
                        total, begin = words + length - overlap, first
            covered.append((start + length, inner + length, total, begin))
            if total >= least and total > best.get(begin, (0,))[0]:
                best[begin] = (total, begin, start + length)
        return list(best.values())

    @property
    def longest(self) -> int:
        return max(self.sizes)


@lru_cache(maxsize=1)
def _default_scanner() -> LicenceScanner:
    return LicenceScanner()


RESULTS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_base", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()),
        T.StructField("base_labels", T.StringType()),
        T.StructField("labels", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def scan_licences(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replaces whole texts by what they say about their licence.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from exact
    phrases, ``labels`` also from notices covered for the most part. ``score`` is
    1 for a phrase, else the largest share of a notice that is covered, else 0.
    Null counts as an empty text: no words, no labels. Every row gives one row.
    """

    def start():
        scanner = _default_scanner()

        def scan(texts: list[str]) -> list[pa.Array]:
            columns = zip(*scanner.scan(texts))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(column, kind) for column, kind in zip(columns, kinds)]

        return scan

    return map_texts(documents, text, RESULTS, start)
