"""Byte-level BPE by dynamic programming over prefixes, and decoding.

In a valid encoding every prefix of a word has one last token, and two tokens
may stand side by side exactly when merging would not have joined bytes across
their border first. So the encoding of a word follows from one number for each
of its prefixes: the id of the last token. A token that ends at a byte is the
right one if it may follow the last token of the prefix before it. Appending
bytes keeps all numbers found so far, and after an edit only the numbers from
the edited place on are found anew.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from medallion.llm.text_batches import map_texts

# The pattern that the public rank files are used with.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The characters with Unicode's White_Space property.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
REMEMBERED_CHUNKS = 200_000
REMEMBERED_PAIRS = 1 << 20  # a power of two
NONE = -1


def letters_unknown_to_tokenizer() -> dict[str, str]:
    """The letters and the numbers of the ``regex`` module that are neither to the tokenizer library.

    Its Unicode tables are older. The library itself tells which it knows: it encodes only what its pattern matches.
    """
    import regex
    import tiktoken

    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([value]): value for value in range(256)}
    unknown = {}
    for kind in (r"\p{L}", r"\p{N}"):
        library = tiktoken.Encoding("bytes", pat_str=kind + "+", mergeable_ranks=single_bytes, special_tokens={})
        known = set(bytes(library.encode_ordinary(every)).decode())
        unknown[kind] = "".join(one for one in regex.findall(kind, every) if one not in known)
    return unknown


class ByteBpe:
    """Encoder and decoder for a rank file: one base64 token and its rank on each line."""

    def __init__(self, ranks: bytes, pattern: str = WORD_PATTERN):
        import regex

        self.find_words = regex.compile(pattern).findall
        # Words with letters that the tokenizer library doesn't know are found by a slower pattern without these.
        unknown = letters_unknown_to_tokenizer()
        self.unknown = frozenset("".join(unknown.values()))
        narrower = pattern
        for kind, letters in unknown.items():
            narrower = narrower.replace(kind, f"[{kind}--[{letters}]]" if letters else kind)
        self.find_words_there = regex.compile(narrower, regex.VERSION1).findall
        self.one_word = pattern == WORD_PATTERN  # which takes letters after at most one space as one match
        # White space and the characters up to the next white space. No match of the pattern
        # crosses from one such chunk to the next, so each distinct chunk is split only once.
        self.find_chunks = re.compile(rf"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+").findall
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if any(bytes([value]) not in ids for value in range(256)):
            raise ValueError("every single byte must be a token")
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            self.tokens[number] = token
        self.numbers = np.array(range(len(self.tokens)), object)  # one shared int for each id
        self.names = [str(number) for number in range(len(self.tokens))]
        self._build_trie(ids)
        self._build_merges(ids)
        self.known: dict[str, tuple[int, ...]] = {}

    def _build_trie(self, ids: dict[bytes, int]) -> None:
        """A byte trie of all tokens, as a sorted list of edges (node, byte) -> node."""
        nodes = {b"": 0}
        for token in ids:
            for end in range(1, len(token) + 1):
                nodes.setdefault(token[:end], len(nodes))
        edges = sorted((nodes[path[:-1]] << 8 | path[-1], node) for path, node in nodes.items() if path)
        self.edge_keys = np.array([key for key, _ in edges], np.int64)
        self.edge_nodes = np.array([node for _, node in edges], np.int64)
        self.node_token = np.full(len(nodes), NONE, np.int64)
        for token, number in ids.items():
            self.node_token[nodes[token]] = number
        self.two_byte_node = np.full(1 << 16, NONE, np.int64)
        for path, node in nodes.items():
            if len(path) == 2:
                self.two_byte_node[path[0] << 8 | path[1]] = node
        self.byte_token = np.array([ids[bytes([value])] for value in range(256)], np.int64)
        self.length = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))

    def _build_merges(self, ids: dict[bytes, int]) -> None:
        """The pair that each longer token is merged from; bytes have none."""
        self.left = np.full(len(self.tokens), NONE, np.int64)
        self.right = np.full(len(self.tokens), NONE, np.int64)
        for token, number in ids.items():
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                made = [ids.get(a + b, number) for a, b in zip(parts, parts[1:])]
                at = made.index(min(made))
                if made[at] >= number:
                    raise ValueError(f"token {number} cannot be merged from earlier tokens")
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 2:
                self.left[number], self.right[number] = ids[parts[0]], ids[parts[1]]
        longer = np.flatnonzero(self.left >= 0)
        keys = self.left[longer] << 32 | self.right[longer]
        order = np.argsort(keys)
        self.merge_keys, self.merge_ids = keys[order], longer[order]
        # When a token was made; bytes were there before all merges.
        self.made = np.where(self.left >= 0, np.arange(len(self.tokens)), NONE)
        self.pair_results = np.full(REMEMBERED_PAIRS, NONE, np.int64)  # a pair's key, then its answer as the last bit

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the tokens ``first`` and ``second`` stay apart when their bytes are merged."""
        keys = first << 31 | second
        slots = (first * 0x9E3779B1 ^ second * 0x85EBCA6B) >> 7 & REMEMBERED_PAIRS - 1
        results = self.pair_results[slots]
        new = np.flatnonzero(results >> 1 != keys)
        if len(new):
            found = keys[new] << 1 | self._stay_apart(first[new], second[new])
            results[new] = found
            self.pair_results[slots[new]] = found
        return (results & 1).astype(bool)

    def _stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Works out ``may_follow``.

        Undoes the merges of both tokens from the last one back. The two stay
        apart if at no moment the pair at the border would have merged earlier
        than the merge undone before it. Equal merges happen from left to right.
        """
        apart = np.ones(len(first), bool)
        at = np.arange(len(first))
        bound = np.full(len(first), len(self.tokens), np.int64)
        while len(at):
            keys = first << 32 | second
            found = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
            joins = (self.merge_keys[found] == keys) & (self.merge_ids[found] < bound)
            apart[at[joins]] = False
            made_first, made_second = self.made[first], self.made[second]
            more = ~joins & ((made_first >= 0) | (made_second >= 0))
            first, second, made_first, made_second, at = (
                x[more] for x in (first, second, made_first, made_second, at)
            )
            undo_first = made_first > made_second
            # A border pair equal to the second token's merge lies further left, so it merges first.
            bound = np.where(undo_first, made_first, made_second + 1)
            first = np.where(undo_first, self.right[first], first)
            second = np.where(undo_first, second, self.left[second])
        return apart

    def last_tokens(
        self, words: Sequence[bytes], known: Sequence[np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The last token of each non-empty prefix of each word, in one array; the words' starts and sizes in it.

        ``known`` may hold the first numbers of each word's result from an
        earlier call, when the word began with the same bytes then. They are
        kept as they are and only the rest is computed.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        end_of_word = np.repeat(starts + sizes, sizes)
        last = np.full(len(data), NONE, np.int64)
        done = np.zeros(len(words), np.int64)
        for number, values in enumerate(known or []):
            done[number] = len(values)
            last[starts[number] : starts[number] + len(values)] = values

        # Every token that occurs in a word, by walking the trie from all bytes at once.
        begin = np.arange(len(data))
        occurrences = [(begin, begin, self.byte_token[data])]
        begin = begin[begin + 1 < end_of_word]
        node, step = self.two_byte_node[data[begin] << 8 | data[begin + 1]], 1
        while True:
            begin, node = begin[node >= 0], node[node >= 0]
            token = self.node_token[node]
            is_token = token >= 0
            occurrences.append((begin[is_token], begin[is_token] + step, token[is_token]))
            step += 1
            inside = begin + step < end_of_word[begin]
            begin, node = begin[inside], node[inside]
            if not len(begin):
                break
            keys = node << 8 | data[begin + step]
            found = np.minimum(np.searchsorted(self.edge_keys, keys), len(self.edge_keys) - 1)
            node = np.where(self.edge_keys[found] == keys, self.edge_nodes[found], NONE)
        begin, end, token = (np.concatenate(x) for x in zip(*occurrences))

        # By the place of their end within the word, so that earlier prefixes are known.
        word_start = np.repeat(starts, sizes)
        place = end - word_start[end]
        wanted = place >= np.repeat(done, sizes)[end]
        begin, end, token, place = begin[wanted], end[wanted], token[wanted], place[wanted]
        order = np.argsort(place, kind="stable")
        begin, end, token, place = begin[order], end[order], token[order], place[order]
        whole = begin == word_start[begin]
        borders = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        for low, high in zip(borders, borders[1:]):
            right = whole[low:high].copy()
            rest = low + np.flatnonzero(~right)
            right[rest - low] = self.may_follow(last[begin[rest] - 1], token[rest])
            last[end[low:high][right]] = token[low:high][right]
        return last, starts, sizes

    def tokens_of(self, last: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[int, ...]]:
        """The encoding of each word from the last tokens of its prefixes, walking back from its end."""
        word, left, found = np.arange(len(sizes)), sizes.copy(), []
        while True:
            word, left = word[left > 0], left[left > 0]
            if not len(word):
                break
            token = last[starts[word] + left - 1]
            found.append((word, token))
            left = left - self.length[token]
        if not found:
            return [() for _ in sizes]
        words, tokens = (np.concatenate(x[::-1]) for x in zip(*found))
        tokens = tuple(self.numbers[tokens[np.argsort(words, kind="stable")]].tolist())
        ends = np.cumsum(np.bincount(words, minlength=len(sizes))).tolist()
        return [tokens[begin:end] for begin, end in zip([0, *ends], ends)]

    def encode_words(self, words: Sequence[bytes]) -> list[tuple[int, ...]]:
        """The token ids of byte strings, each taken as one match of the split pattern."""
        return self.tokens_of(*self.last_tokens(words))

    def split(self, chunk: str) -> list[str]:
        """The matches of the split pattern in a chunk, as the tokenizer library finds them."""
        if not self.unknown.isdisjoint(chunk):
            return self.find_words_there(chunk)
        if self.one_word and (chunk[1:] if chunk[0] == " " else chunk).isalpha():
            return [chunk]
        return self.find_words(chunk)

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """The token ids of each text; special strings are ordinary text."""
        split = [self.find_chunks(text) for text in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        new = list(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
        words = list(map(self.split, new))
        distinct = list(set(chain.from_iterable(words)))
        ids = dict(zip(distinct, self.encode_words([word.encode("utf-8", "replace") for word in distinct])))
        self.known.update(
            (chunk, ids[parts[0]] if len(parts) == 1 else tuple(chain.from_iterable(map(ids.__getitem__, parts))))
            for chunk, parts in zip(new, words)
        )
        return [list(chain.from_iterable(map(self.known.__getitem__, chunks))) for chunks in split]

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_bpe(ranks: bytes, pattern: str = WORD_PATTERN) -> ByteBpe:
    """The encoder for a rank file's bytes, built once in each Python process."""
    return ByteBpe(ranks, pattern)


def encode_documents(documents: DataFrame, ranks: bytes, text: str = "text", pattern: str = WORD_PATTERN) -> DataFrame:
    """Replaces whole texts by their token ids, ``ids``, and whether decoding them gives the text again, ``intact``.

    A null or empty text has no ids. Every row gives one row; other columns pass through.
    """
    results = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("intact", T.BooleanType())])

    def start():
        encoder = byte_bpe(ranks, pattern)

        def encode(texts: list[str]) -> list[pa.Array]:
            ids = encoder.encode(texts)
            intact = [encoder.decode(one) == text.encode("utf-8", "replace") for one, text in zip(ids, texts)]
            return [pa.array(ids, pa.list_(pa.int32())), pa.array(intact)]

        return encode

    return map_texts(documents, text, results, start)


def round_trip_digests(
    documents: DataFrame, ranks: bytes, text: str = "text", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Encodes whole texts, decodes the ids again, and replaces the text by digests of both.

    ``ids_sha256`` is taken over the decimal ids joined by one space and
    ``decoded_sha256`` over the decoded bytes, so a damaged or differently
    tokenised copy of a corpus shows without moving the ids. Null counts as empty.
    """
    results = T.StructType(
        [
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )

    def start():
        encoder = byte_bpe(ranks, pattern)

        def digests(texts: list[str]) -> list[pa.Array]:
            counts, of_ids, of_bytes = [], [], []
            for ids in encoder.encode(texts):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(" ".join(map(encoder.names.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]

        return digests

    return map_texts(documents, text, results, start)
