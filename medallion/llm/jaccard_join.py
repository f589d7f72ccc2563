"""Joining texts whose sets of word n-grams have a high Jaccard similarity, exactly.

The signatures follow PartEnum. Sets of similar size share a band. A band cuts
the domain of n-grams into parts, and two similar sets can differ in only so many
n-grams, hence in only so many parts. So if each set signs enough of its parts,
taken in one common order, then similar sets have a signature in common. Rare
parts come first in that order, so that widely quoted passages make no
candidates. Pairs that share a signature are compared on the sets themselves.

Each text is handled by one row of its own. Signatures travel, and short sketches
of the sets that share one. Pairs of large sets, which short sketches cannot tell
apart, are checked by sketches as long as the sets need. Texts travel only for
pairs whose sketches are close.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.llm.components import connected_components
from medallion.llm.scratch import Scratch, small
from medallion.llm.text_batches import slices
from medallion.llm.word_hashes import byte_table, hash_words, mix
from medallion.sources.tables import stage

IN_WORD = byte_table(lambda value: value not in b" \t\n\v\f\r")
BAND_RATIO = 2.0
PARTS_PER_GRAM = 0.33  # of the largest small set of a band
PART_CLASSES = 1 << 20
CLASSES_A_ROW = 1 << 10
SKETCH_WORDS = 8  # 64 bits each; larger sets have a longer sketch, too
STAR_ROUNDS = 5
FEW_SETS = 8  # sharing a signature, of which all pairs can be looked at


class GramSets:
    """Sets of word n-grams as sorted 64-bit hashes, and their signatures for ``percent`` similarity."""

    def __init__(self, n: int = 5, percent: int = 80):
        if not 50 < percent < 100:
            raise ValueError("the similarity must lie between 50 and 100 percent")
        self.n, self.percent = n, percent
        self.factors = np.random.default_rng(7).integers(1, 1 << 63, n, np.uint64) | np.uint64(1)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """The distinct n-grams of each text; a shorter text is one n-gram, and one without words has none."""
        words, counts = hash_words([text.encode("utf-8", "replace").lower() for text in texts], IN_WORD)
        grams = np.zeros(max(0, len(words) - self.n + 1), np.uint64)
        for place, factor in enumerate(self.factors):
            grams += words[place : place + len(grams)] * factor
        grams, found, start = mix(grams), [], 0
        for count in counts.tolist():
            if count >= self.n:
                found.append(np.unique(grams[start : start + count - self.n + 1]))
            elif count:
                short = (words[start : start + count] * self.factors[:count]).sum(dtype=np.uint64) + np.uint64(count)
                found.append(mix(np.array([short], np.uint64)))
            else:
                found.append(grams[:0])
            start += count
        return found

    def most_apart(self, size: int, other: int) -> int:
        """How many n-grams two similar sets of these sizes can have that the other lacks."""
        return (size + other) * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """The bands a set of this size signs for, each with how many n-grams can tell it from a similar set."""
        band = int(math.log(size) / math.log(BAND_RATIO) + 1e-9)
        yield band, self.most_apart(size, size * 100 // self.percent)
        # As the larger set of a pair whose smaller set is in the band below.
        while band > 0 and BAND_RATIO**band > size * self.percent / 100:
            band -= 1
            yield band, self.most_apart(size, size)

    def parts(self, grams: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of what the set holds of each part of the domain, and how many n-grams that is."""
        parts = max(1, round(PARTS_PER_GRAM * BAND_RATIO ** (band + 1)))
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # sorted, as the n-grams are
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        return mix(np.add.reduceat(mix(grams ^ _salt(band)), first) + part[first]), np.diff(np.append(first, len(grams)))

    def signatures(self, grams: np.ndarray, common: np.ndarray) -> np.ndarray:
        """The signatures of one set. Similar sets have at least one in common.

        ``common`` (see ``common_parts``) puts rare parts first. Any order would
        do, as long as all sets use the same.
        """
        if not len(grams):
            return grams
        return np.concatenate([self._sign(grams, band, apart, common) for band, apart in self.bands(len(grams))])

    def _sign(self, grams: np.ndarray, band: int, apart: int, common: np.ndarray) -> np.ndarray:
        tokens, held = self.parts(grams, band)
        if len(tokens) <= apart:
            # Only sets with so few filled parts can be similar without agreeing on one. They sign n-grams, too.
            return np.concatenate([tokens, np.sort(mix(grams ^ (_salt(band) + np.uint64(1))))[: apart + 1]])
        # Of parts equally rare, those with many n-grams come first, as they are shared by chance least.
        rank = common[_part_class(tokens)].astype(np.uint64) << np.uint64(3) | (7 - np.minimum(held, 7)).astype(np.uint64)
        order = rank << np.uint64(53) | tokens >> np.uint64(11)
        return tokens[np.argpartition(order, apart)[: apart + 1]]


def _salt(band: int) -> np.ndarray:
    return mix(np.array([band * 2], np.uint64))


def _part_class(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(PART_CLASSES)).astype(np.int64)


def common_parts(texts: DataFrame, grams: GramSets) -> np.ndarray:
    """How common parts are among all ``texts`` (one column), as a level from 0 to 255 for each hash class of parts.

    A passage that many texts quote fills the same parts in all of them. Signed
    late, such parts bring no unlike texts together. The table has
    ``PART_CLASSES`` entries however many texts there are.
    """

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PART_CLASSES, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                sets = grams.sets([value or "" for value in part.column(0).to_pylist()])
                for one in filter(len, sets):
                    for band, _ in grams.bands(len(one)):
                        np.add.at(counts, _part_class(grams.parts(one, band)[0]), 1)
        packed = [zlib.compress(block.astype(np.int32).tobytes(), 1) for block in counts.reshape(-1, CLASSES_A_ROW)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())], names=["block", "counts"])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PART_CLASSES // CLASSES_A_ROW, CLASSES_A_ROW), np.int64)
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts[block] += np.frombuffer(zlib.decompress(packed), np.int32)
        classes = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(classes, pa.int32()), pa.array(counts.ravel()[classes])], names=["class", "n"])

    # Packed blocks of counts take far less room in a shuffle than a row for each class.
    blocks = texts.mapInArrow(tally, "block int, counts binary").repartition("block")
    totals = blocks.mapInArrow(add_up, "class int, n long")
    levels = totals.select("class", F.least(F.lit(255), F.floor(F.log2("n") * 4)).cast("int").alias("level")).toArrow()
    common = np.zeros(PART_CLASSES, np.uint8)
    common[levels["class"].to_numpy()] = levels["level"].to_numpy()
    return common


def sketch(grams: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """A bit for each hash class, set where the class has an odd number of n-grams.

    Two sets differ in at least as many n-grams as their sketches differ in bits.
    ``words`` is a power of two.
    """
    bits = np.bincount((grams & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def long_sketch(grams: np.ndarray) -> np.ndarray:
    """A sketch with at least one bit for each n-gram; empty if the short one has as many."""
    words = 1 << max(0, math.ceil(len(grams) / 64) - 1).bit_length()
    return sketch(grams, words) if words > SKETCH_WORDS else np.zeros(0, np.int64)


def differing_bits(one: np.ndarray, other: np.ndarray) -> int:
    """In how many bits two sketches differ, the longer one folded to the length of the other."""
    while len(one) != len(other):
        one, other = sorted((one, other), key=len)
        other = np.bitwise_xor(*other.reshape(2, -1))
    return int(np.bitwise_count((one ^ other).view(np.uint64)).sum())


def _per_text(documents: DataFrame, key: str, text: str, schema: T.StructType, compute) -> DataFrame:
    """Runs ``compute(keys, texts)`` on slices of the rows; it returns the arrays of ``schema``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = [value or "" for value in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(compute(part.column(0), texts), names=schema.names)

    return documents.select(key, text).mapInArrow(run, schema)


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([mix(one).sum(dtype=np.uint64) for one in sets], np.uint64).view(np.int64)


LONG_LIST = T.ArrayType(T.LongType(), containsNull=False)


def _fields(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values).view(np.int64)))


def can_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets can be similar, by their fields ``n`` (size) and ``sketch``."""
    smaller, larger, both = F.least(a["n"], b["n"]), F.greatest(a["n"], b["n"]), a["n"] + b["n"]
    bits = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return (smaller * 100 >= larger * percent) & (bits * (100 + percent) <= both * (100 - percent))


def _ids_in(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()


def close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` that long sketches cannot tell apart; pairs with a set too small to have one stay."""
    columns, large = pairs.columns, sets.where(F.size("long_sketch") > 0)
    first = large.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("long_sketch").alias("sketch_a"))
    second = large.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("long_sketch").alias("sketch_b"))

    def close(n_a: int | None, n_b: int | None, one: pa.ListScalar, other: pa.ListScalar) -> bool:
        if n_a is None or n_b is None:
            return True
        bits = differing_bits(one.values.to_numpy(), other.values.to_numpy())
        return bits * (100 + percent) <= (n_a + n_b) * (100 - percent)

    def filtered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_a, n_b, one, other = batch.columns[-4:]
            kept = list(map(close, n_a.to_pylist(), n_b.to_pylist(), one, other))
            yield batch.select(columns).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(first, "a", "left").join(second, "b", "left")
    return both.select(*columns, "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(filtered, pairs.schema)


def similar_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame, grams: GramSets) -> DataFrame:
    """The groups ``root_a`` and ``root_b`` of those ``pairs`` whose sets ``a`` and ``b`` are similar.

    ``sets`` has the ``row`` that stands for each ``set_id``, and ``texts`` the ``text`` of each ``row``.
    Only texts of sets in ``pairs`` with close sketches are shuffled.
    """
    pairs = stage(pairs.select("a", "b", "root_a", "root_b"), "pairs")
    compared = stage(sets.select("set_id", "row", "n", "long_sketch").join(small(_ids_in(pairs)), "set_id"), "compared-sets")
    pairs = stage(close_pairs(pairs, compared, grams.percent), "close-pairs")
    needed = stage(compared.select("set_id", "row").join(small(_ids_in(pairs)), "set_id"), "compared-rows")
    held = texts.join(small(needed), "row").select("set_id", "text").dropDuplicates(["set_id"])
    first = held.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    second = held.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                ones, others = (grams.sets(part.column(i).to_pylist()) for i in (2, 3))
                common = np.array([len(np.intersect1d(*two, assume_unique=True)) for two in zip(ones, others, strict=True)])
                either = np.array([len(one) + len(other) for one, other in zip(ones, others, strict=True)]) - common
                yield part.select(["root_a", "root_b"]).filter(pa.array(common * 100 >= either * grams.percent))

    both = pairs.join(first, "a").join(second, "b").select("root_a", "root_b", "text_a", "text_b")
    return stage(both.mapInArrow(compare, "root_a long, root_b long").distinct(), "similar-pairs")


def merge_groups(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (``set_id``, ``root``) after joining the groups whose roots ``links`` connects."""
    merged = connected_components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    merged = merged.select(F.col("node").alias("root"), F.col("root").alias("to"))
    return stage(roots.join(merged, "root", "left").select("set_id", F.coalesce("to", "root").alias("root")), "groups")


def link_sets(members: DataFrame, sets: DataFrame, texts: DataFrame, grams: GramSets) -> DataFrame:
    """Groups (``set_id``, ``root``) of similar sets among those that share signatures.

    ``members`` has ``signature`` and ``set_id``; for ``sets`` and ``texts`` see
    ``similar_pairs``. A large group of near copies has a great many links, of
    which few are needed. So in each of a few rounds, every signature of more
    than ``FEW_SETS`` sets names one of them at random, and each set is compared
    with one such set of another group. Then, for signatures whose sets are
    still in several groups, all pairs of sets across them are compared: first
    one pair for each set, and then those that are still apart.
    """
    facts = sets.select("set_id", F.struct("n", "sketch").alias("facts"))
    sharing = stage(members.groupBy("signature").agg(F.count("*").alias("sharing")).where("sharing > 1"), "shared-by-several")
    described = stage(members.join(small(sharing), "signature").join(facts, "set_id"), "members")
    roots = sets.select("set_id", F.col("set_id").alias("root"))
    crowded = described.where(F.col("sharing") > FEW_SETS)
    for turn in range(0 if crowded.isEmpty() else STAR_ROUNDS):
        placed = crowded.join(small(roots), "set_id")
        named = F.struct(F.xxhash64(F.lit(turn), "set_id").alias("order"), "set_id", "root", "facts")
        hubs = placed.groupBy("signature").agg(F.min(named).alias("hub"))
        possible = (F.col("root") != F.col("hub.root")) & can_be_similar(F.col("facts"), F.col("hub.facts"), grams.percent)
        nearest = F.min(F.struct("hub.order", "hub.set_id", "hub.root")).alias("hub")
        stars = placed.join(hubs, "signature").where(possible).groupBy("set_id", "root").agg(nearest)
        pairs = stars.select(
            F.col("set_id").alias("a"), F.col("hub.set_id").alias("b"), F.col("root").alias("root_a"), F.col("hub.root").alias("root_b")
        )
        found = similar_pairs(pairs, sets, texts, grams)
        if found.isEmpty():
            break
        roots = merge_groups(roots, found)

    placed = described.join(small(roots), "set_id")
    several = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    several = stage(several.where("low < high").select("signature"), "open-signatures")
    open_members = placed.join(small(several), "signature")
    one = open_members.select("signature", F.col("set_id").alias("a"), F.col("root").alias("root_a"), F.col("facts").alias("facts_a"))
    other = open_members.select("signature", F.col("set_id").alias("b"), F.col("root").alias("root_b"), F.col("facts").alias("facts_b"))
    across = one.join(
        other,
        (one["signature"] == other["signature"])
        & (F.col("a") < F.col("b"))
        & (F.col("root_a") != F.col("root_b"))
        & can_be_similar(F.col("facts_a"), F.col("facts_b"), grams.percent),
    )
    across = stage(across.select("a", "b").distinct(), "pairs-across")
    nearest = stage(across.groupBy("a").agg(F.min("b").alias("b")), "nearest-pairs")
    for pairs in (nearest, across.join(nearest, ["a", "b"], "left_anti")):
        root_a, root_b = (roots.select(F.col("set_id").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab")
        apart = pairs.join(root_a, "a").join(root_b, "b").where("root_a <> root_b")
        roots = merge_groups(roots, similar_pairs(apart, sets, texts, grams))
    return roots


def similar_components(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by similarity: ``key``, ``n_shingles``, ``component_id`` for every row.

    Two texts link when their sets of lower-cased word n-grams have a Jaccard
    similarity of ``percent`` or more. ``component_id`` is the smallest key that
    can be reached over links, the text's own included. Equal sets are one node,
    however many texts have them. A null text or one without words links with
    nothing. Rows that repeat a key are told apart by their texts. Sets are compared by 64-bit hashes.
    """
    if clash := {key} & {"n_shingles", "component_id", "set_id", "signatures"}:
        raise ValueError(f"the key column cannot be named {sorted(clash)}")
    grams = GramSets(n, percent)
    texts = documents.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("row"), F.col(text).alias("text"))
    common = common_parts(texts.select("text"), grams)

    def sign(rows: pa.Array, texts: list[str]) -> list[pa.Array]:
        sets = grams.sets(texts)
        lists = [[of(one) for one in sets] for of in (sketch, long_sketch, lambda one: grams.signatures(one, common))]
        return [rows, pa.array(list(map(len, sets)), pa.int64()), pa.array(_set_ids(sets)), *map(_lists, lists)]

    lists = dict.fromkeys(("sketch", "long_sketch", "signatures"), LONG_LIST)
    signed_schema = _fields(row=texts.schema["row"].dataType, n=T.LongType(), set_id=T.LongType(), **lists)
    scratch = Scratch(documents.sparkSession, "similar-texts")
    signed_rows = scratch.keep(_per_text(texts, "row", "text", signed_schema, sign))
    rows = signed_rows.select(F.col("row.key").alias(key), F.col("n").alias("n_shingles"), "set_id")
    signed = signed_rows.select("set_id", F.explode("signatures").alias("signature"))

    # Many signatures have the very same texts; one of them stands for all.
    owner = F.xxhash64("set_id")
    owners = (F.sum(owner.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(owner, 32)))
    shared = signed.groupBy("signature").agg(F.count("*").alias("n"), owners[0].alias("low"), owners[1].alias("high"))
    kept = shared.where("n > 1").groupBy("n", "low", "high").agg(F.min("signature").alias("signature"))
    kept = stage(kept.select("signature"), "shared-signatures")
    members = stage(signed.join(small(kept), "signature").distinct(), "shared-by")

    # One row stands for all that have the same set.
    wanted = signed_rows.join(small(members.select("set_id").distinct()), "set_id")
    sets = wanted.groupBy("set_id").agg(F.min("row").alias("row"), *(F.first(fact).alias(fact) for fact in ("n", "sketch", "long_sketch")))
    roots = link_sets(members, scratch.keep(sets), texts, grams)
    smallest = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min(key).alias("smallest"))
    smallest = smallest.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    groups = smallest.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = smallest.join(groups, "root").select("set_id", "component_id")
    found = rows.select(key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    grouped = found.join(components, "set_id", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id")
    )
    grouped = stage(grouped, "similar-groups")
    scratch.remove()
    return grouped


def without_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keeps one text of each group of similar texts, the one with the smallest key, with all its columns.

    Rows are told apart by key and text, so rows that only repeat a key are judged each by its own text,
    and a null key counts as the smallest. Of rows that repeat both, one stays. Whole texts are not
    shuffled, but for those of such repeated rows.
    """
    if "_row" in documents.columns:
        raise ValueError("a column _row exists already")
    rows = documents.withColumn("_row", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    groups = similar_components(rows.select("_row", text), "_row", text, **options)
    gone = stage(groups.where(F.col("component_id") != F.col("_row")).select("_row").distinct(), "near-copies")
    repeated = stage(groups.groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    kept = rows.join(small(gone), "_row", "left_anti")
    if not repeated.isEmpty():
        several = kept.join(small(repeated), "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(small(repeated), "_row", "left_anti").unionByName(several)
    return kept.select(*documents.columns)
