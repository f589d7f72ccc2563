"""Fill-in-middle texts and tries of conversations against plain Python. All texts and chats are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from medallion.llm import conversation_trie, fill_in_middle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def moved_middle(key: int, text: str) -> tuple:
    """What the operator should return, from the tokens themselves."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha(f"1:{key}")[at : at + 8], 16) for at in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_as_by_cutting_token_lists(spark):
    draw = random.Random(1)
    parts = ["the", "A", "zZ", " ", "\n", "é", "漢", "😀", "<", "<P", "<M>", "3", "\x00", "\r\n", "$1", "\\"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(1500)]
    texts += ["", "a", "<S>", "word " * 300_000, "x" * 200_000, "é" * 70_001]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fill_in_middle.fill_in_middle(rows)
    found = found.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        assert tuple(row)[1:6] == moved_middle(row.doc_id, text)
        assert row.restored == text


def test_odd_rows_keep_their_columns_and_give_defined_middles(spark):
    rows = spark.createDataFrame([(None, None, 1), (5, "a b", 2), (5, "a b", 2)], "doc_id long, text string, extra int")
    found = fill_in_middle.fill_in_middle(rows).orderBy("extra").collect()
    assert (found[0].n, found[0].form, found[0].output, found[0].extra) == (0, "plain", "", 1)
    assert found[1] == found[2]
    assert fill_in_middle.fill_in_middle(rows.limit(0)).count() == 0
    try:
        fill_in_middle.fill_in_middle(rows.withColumnRenamed("extra", "form"))
        raise AssertionError("a clashing column name was accepted")
    except ValueError:
        pass


def trie_by_hand(chats: dict[int, list[tuple]], shared: bool) -> set[tuple]:
    """All nodes of the trie, from every prefix of every conversation."""
    turns = {key: [turn[1:] for turn in rows] for key, rows in chats.items()}
    built = {}
    for key, own in turns.items():
        h = zlib.crc32(str(key).encode()) % 4 if shared else 0
        built[key] = tuple(turns.get(key - key % 20, [])[:h] + own[h:]) if shared else tuple(own)
    members: dict[tuple, list[int]] = {}
    for key, whole in built.items():
        for depth in range(len(whole) + 1):
            members.setdefault(whole[:depth], []).append(key)
    found = set()
    for node, keys in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(len(other) > len(leaf) and other[: len(leaf)] == leaf for other in below)]
        saved = sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below if other)
        ends = ",".join(str(key) for key in sorted(keys) if built[key] == node)
        parent = min(members[node[:-1]]) if node else None
        found.add((min(keys), len(node), parent, len(keys), len(children), len(leaves), saved, sha(ends)))
    return found


def chats(seed: int, count: int, longest: int) -> dict[int, list[tuple]]:
    draw = random.Random(seed)
    made: dict[int, list[tuple]] = {}
    for key in draw.sample(range(count * 2), count):
        copied = made[draw.choice(list(made))] if made and draw.random() < 0.6 else []
        rows = [turn[1:] for turn in copied[: draw.randint(0, longest)]]
        rows += [(draw.choice(["user", "assistant"]), draw.choice(["hi", "a b", "", "a\tb c", "é\xa0é"])) for _ in range(draw.randint(1, 4))]
        made[key] = [(turn, *row) for turn, row in enumerate(rows)]
    return made


def as_rows(spark, made: dict[int, list[tuple]]):
    rows = [(key, *turn, "other") for key, turns in made.items() for turn in turns]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")


def test_the_trie_equals_one_built_from_all_prefixes(spark):
    made = chats(2, 150, 6)
    rows = as_rows(spark, made)
    assert {tuple(row) for row in conversation_trie.conversation_trie(rows).collect()} == trie_by_hand(made, False)
    own = F.col("conv_id")
    shared = conversation_trie.conversation_trie(rows, own - own % 20, F.crc32(own.cast("string")) % 4)
    found = [tuple(row) for row in shared.collect()]
    assert set(found) == trie_by_hand(made, True) and len(found) == len(set(found))


def test_long_conversations_are_split_without_a_change(spark):
    made = chats(3, 60, 14)
    found = conversation_trie.conversation_trie(as_rows(spark, made), block=3, shard_rows=40)
    assert {tuple(row) for row in found.collect()} == trie_by_hand(made, False)


def test_odd_turns_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x y"), (1, 0, "user", "x y"), (2, -5, "", ""), (None, 1, "user", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {tuple(row)[:7] for row in conversation_trie.conversation_trie(table).collect()}
    assert found == {(1, 0, None, 2, 1, 1, 0), (1, 1, 1, 2, 1, 1, 0), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)}
    assert conversation_trie.conversation_trie(table.limit(0)).count() == 0


def test_every_key_has_a_slot_of_its_own():
    keys = np.random.default_rng(5).integers(0, 1 << 63, 50_000).astype(np.uint64)
    keys = np.unique(keys)
    table = conversation_trie.SlotTable(keys[::2])
    assert sorted(table.slots(keys[::2])) == list(range(len(keys[::2])))
    assert (table.slots(keys[1::2]) == -1).all()
    assert len(conversation_trie.SlotTable(keys[:0]).slots(keys[:3])) == 3
