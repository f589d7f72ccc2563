"""The trie of conversation prefixes: which beginnings conversations share, and how many tokens that saves.

A node stands for one distinct sequence of first turns. Spark numbers and hashes
the turns and counts the members of each node. The sums over subtrees come from
shards: each holds some conversations, gives the distinct prefixes in them slots
by a minimal perfect hash, and adds up flat arrays from the deepest slots to their
parents. A node's own value counts in one shard only, that of its smallest member,
so the shards' sums add up to the whole however the conversations are spread.

Very long conversations are handled in blocks of turns, so that none has to fit
into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.llm.scratch import Scratch
from medallion.llm.word_hashes import mix
from medallion.sources.tables import stage

BLOCK = 4096  # turns, or ids of conversations, that are handled together
SHARD_ROWS = 1 << 14
NODE = ["depth", "digest", "check"]
NO_TURNS = hashlib.sha256(b"").hexdigest()


class SlotTable:
    """A minimal perfect hash: each of n distinct keys has its own slot from 0 to n-1.

    Keys that hash to a place of their own in a level of bits stay there; the others go
    on to the next level. A slot is the number of taken places before the key's. Every
    slot remembers its key, so that a key without a slot is told from one that has it.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken_before = keys, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append((alone, taken_before + np.cumsum(alone) - alone))
            taken_before += int(alone.sum())
            left = left[~alone[places]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, number) in enumerate(self.levels):
            places = self._places(keys[left], level, len(alone))
            here = alone[places]
            slots[left[here]] = number[places[here]]
            left = left[~here]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that have none."""
        found = self._slots(keys)
        if not len(self.keys):
            return found
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1)


def subtree_sums(table: pa.Table, block: int) -> pa.Table:
    """Sums of ``leaves`` and ``saved`` over the subtrees of the nodes that the rows of one shard name.

    Subtrees end where a block of depths does; what lies below is in the values of the block's last depth.
    """
    wanted = [*NODE, "parent_digest", "parent_check", "leaves", "saved"]
    columns = {name: table[name].to_numpy().astype(np.int64) for name in wanted}

    def names(digest: np.ndarray, check: np.ndarray, salt: int) -> np.ndarray:
        return mix(digest.view(np.uint64) + np.uint64(salt)) + check.view(np.uint64)

    different, salt = False, -1
    while not different:  # until no two prefixes have the same name; the first salt nearly always does
        salt += 1
        keys, row, place = np.unique(names(columns["digest"], columns["check"], salt), return_index=True, return_inverse=True)
        different = all((columns[part][row][place] == columns[part]).all() for part in ("digest", "check"))
    nodes = SlotTable(keys)
    first = np.empty(len(keys), np.int64)  # a row of the node in each slot
    first[nodes.slots(keys)] = row
    slot = nodes.slots(keys)[place]
    leaves, saved = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    np.add.at(leaves, slot, columns["leaves"])
    np.add.at(saved, slot, columns["saved"])

    parents = nodes.slots(names(columns["parent_digest"][first], columns["parent_check"][first], salt))
    depth = columns["depth"][first]
    parents[depth % block == 0] = -1
    upwards = np.argsort(-depth, kind="stable")
    for level in np.split(upwards, np.flatnonzero(np.diff(depth[upwards])) + 1):
        inner = level[parents[level] >= 0]
        np.add.at(leaves, parents[inner], leaves[inner])
        np.add.at(saved, parents[inner], saved[inner])
    return pa.table({**{name: columns[name][first] for name in NODE}, "n_leaves": leaves, "saved_tokens": saved})


def number_turns(turns: DataFrame, block: int) -> DataFrame:
    """Adds ``place``, from 1, in the order of ``turn`` (null first), then of role and content hashes."""
    turns = turns.withColumn("block", F.coalesce(F.expr(f"turn div {block}"), F.lit(-(1 << 62))))
    order = [F.col("turn").asc_nulls_first(), "role", "content", "check"]
    rows = turns.withColumn("place", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(*order)).cast("long"))
    sizes = rows.groupBy("conv_id", "block").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("before", F.sum("rows").over(earlier)).where("before > 0").drop("rows")
    joined = rows.join(before, ["conv_id", "block"], "left")
    return joined.withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).drop("block", "before", "turn", "role")


def with_shared_openings(turns: DataFrame, opening_of: Column, length: Column) -> tuple[DataFrame, DataFrame]:
    """Replaces the first ``length`` turns of each conversation by those of conversation ``opening_of``.

    Both are expressions of ``conv_id``; ``length`` is small. Returns the turns and the
    conversations (``conv_id``, ``turns``), among them those left without turns.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("rows"))
    planned = lengths.select("conv_id", "rows", opening_of.alias("opening"), length.cast("long").alias("h"))
    planned = planned.withColumn("h", F.when(F.col("opening") == F.col("conv_id"), 0).otherwise(F.col("h")))
    sources = lengths.select(F.col("conv_id").alias("opening"), F.col("rows").alias("there"))
    planned = planned.join(sources, "opening", "left").withColumn("taken", F.least("h", F.coalesce("there", F.lit(0))))
    planned = stage(planned.drop("there"), "openings")

    own = turns.join(planned.select("conv_id", "h", "taken"), "conv_id").where("place > h")
    own = own.withColumn("place", F.col("place") - F.col("h") + F.col("taken")).drop("h", "taken")
    wanted = planned.where("taken > 0").select(F.col("conv_id").alias("to"), F.col("opening").alias("conv_id"), "taken")
    longest = planned.agg(F.max("taken")).first()[0] or 0
    taken = turns.where(F.col("place") <= longest).join(wanted, "conv_id").where("place <= taken")
    taken = taken.drop("conv_id", "taken").withColumnRenamed("to", "conv_id")
    conversations = planned.select("conv_id", (F.greatest(F.col("rows") - F.col("h"), F.lit(0)) + F.col("taken")).alias("turns"))
    return own.unionByName(taken), conversations


def prefix_digests(turns: DataFrame, conversations: DataFrame, block: int) -> DataFrame:
    """A row for each conversation and depth from 0: the digests of that prefix and of its parent, and the words of its last turn.

    A prefix's digest combines the hashes of its turns with their places, so it can be
    carried from one block of turns to the next.
    """
    hashed = turns.select(
        "conv_id", "place", F.expr(f"place div {block}").alias("block"), "words",
        F.xxhash64("place", "content", "check").alias("one"), F.xxhash64("check", "place", "content").alias("other"),
    )
    blocks = hashed.groupBy("conv_id", "block").agg(F.bit_xor("one").alias("one"), F.bit_xor("other").alias("other"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *(F.bit_xor(name).over(earlier).alias(f"{name}_before") for name in ("one", "other")))
    before = before.where("one_before is not null")
    so_far = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hashed.select("*", *(F.bit_xor(name).over(so_far).alias(f"{name}_here") for name in ("one", "other")))
    running = running.join(before, ["conv_id", "block"], "left")

    def digest(name: str) -> Column:
        return F.col(f"{name}_here").bitwiseXOR(F.coalesce(f"{name}_before", F.lit(0)))

    paths = running.select(
        "conv_id", F.col("place").alias("depth"), digest("one").alias("digest"), digest("other").alias("check"),
        digest("one").bitwiseXOR(F.col("one")).alias("parent_digest"), digest("other").bitwiseXOR(F.col("other")).alias("parent_check"), "words",
    )
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv_id", *(zero.alias(name) for name in paths.columns[1:]))
    return paths.unionByName(roots)


def members_ending(paths: DataFrame, conversations: DataFrame, block: int) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, for nodes that have any.

    Ids are joined in blocks of neighbouring numbers, and each node's blocks are hashed one
    after the other, so that any number of equal conversations can end at a node.
    """
    ends = paths.join(conversations, (paths.conv_id == conversations.conv_id) & (F.col("depth") == F.col("turns")), "left_semi")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy(*NODE, F.expr(f"conv_id div {block}").alias("block")).agg(ids.alias("ids"))

    def hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if here != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = here, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = zip(*done) if done else ([], [], [], [])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=[*NODE, "ends_sha256"])

    together = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return together.select(*NODE, "ids").mapInArrow(hash_ids, "depth long, digest long, check long, ends_sha256 string")


def prefix_nodes(paths: DataFrame, conversations: DataFrame, block: int, shard_rows: int) -> DataFrame:
    """One row for each node of the trie; see ``conversation_trie``."""
    facts = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    same = [F.max(name).alias(name) for name in ("words", "parent_digest", "parent_check")]
    nodes = stage(paths.groupBy(*NODE).agg(*facts, *same), "prefix-nodes")
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_digest").alias("digest"), F.col("parent_check").alias("check")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = stage(nodes, "prefix-nodes")

    # What each node adds to its subtrees, at the path of its smallest member.
    own = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    in_block = F.expr(f"depth div {block}").alias("block")
    last = paths.where(F.col("depth") % block == block - 1).select("conv_id", in_block, F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    totals = own.select("conv_id", in_block, "leaves", "saved").unionByName(last)
    totals = totals.groupBy("conv_id", "block").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    carried = totals.select("conv_id", "block", *(F.sum(name).over(later).alias(name) for name in ("leaves", "saved")))
    # The last depth of a block stands for all that the conversation adds in later blocks.
    carried = carried.where("leaves is not null").select("conv_id", ((F.col("block") + 1) * block - 1).alias("depth"), "leaves", "saved")
    values = own.unionByName(carried).groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    valued = paths.join(values, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    shards = -(-paths.count() // shard_rows) or 1
    shard = F.pmod(F.xxhash64("conv_id", in_block), F.lit(shards)).alias("shard")
    parts = valued.select(shard, *NODE, "parent_digest", "parent_check", "leaves", "saved").groupBy("shard")
    parts = parts.applyInArrow(lambda table: subtree_sums(table, block), "depth long, digest long, check long, n_leaves long, saved_tokens long")
    sums = parts.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    parents = nodes.select(*(F.col(name).alias(f"up_{name}") for name in NODE), F.col("conv_id").alias("parent_conv_id"))
    above = (
        (F.col("depth") - 1 == F.col("up_depth")) & (F.col("parent_digest") == F.col("up_digest")) & (F.col("parent_check") == F.col("up_check"))
    )
    linked = nodes.join(parents, above, "left").join(sums, NODE).join(members_ending(paths, conversations, block), NODE, "left")
    return linked.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_TURNS)).alias("ends_sha256"),
    )


def conversation_trie(
    conversations: DataFrame,
    opening_of: Column | None = None,
    opening_length: Column | None = None,
    block: int = BLOCK,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The nodes of the trie of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Where ``opening_of`` and ``opening_length`` are given, each conversation first takes over the
    opening of another one (see ``with_shared_openings``), as conversations started from a template do.

    A row has the smallest ``conv_id`` among the node's members, its ``depth``, the same of its
    parent, and the numbers of members, of children and of leaves below. ``saved_tokens`` are the
    words that a cache of prefixes saves in the node's subtree, and ``ends_sha256`` tells which
    conversations end here. The root has depth 0 and no parent.

    A null role or text counts as empty, a null turn comes first; turns with the same number are
    ordered by role, then by a hash of their content, and repeated turns stay. Rows without a
    ``conv_id`` belong to no conversation. Without conversations there are no nodes. Other columns don't matter.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("content"), F.xxhash64(F.lit(1), text, role).alias("check"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    scratch = Scratch(conversations.sparkSession, "conversation-trie")
    turns = scratch.keep(number_turns(scratch.keep(turns), block))
    opening_of = F.col("conv_id") if opening_of is None else opening_of
    opening_length = F.lit(0) if opening_length is None else opening_length
    turns, lengths = with_shared_openings(turns, opening_of, opening_length)
    paths = scratch.keep(prefix_digests(turns, lengths, block))
    nodes = stage(prefix_nodes(paths, lengths, block, shard_rows), "conversation-trie")
    scratch.remove()
    return nodes
