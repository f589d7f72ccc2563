"""Linking near-duplicate vectors by cross-polytope hashing.

A fast pseudo-random rotation (sign flips and Hadamard transforms) turns a
vector, and its hash is the axis it then lies closest to, with the sign. Each
table combines two such hashes, and a vector is put into the buckets of its
closest two axes in both. With six tables, vectors at cosine 0.93 in 64
dimensions share a bucket in all of 6,000 simulated pairs. Vectors in a bucket are
compared exactly, so no link below the threshold is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.llm.components import connected_components
from medallion.sources.tables import stage

PROBES = 2
HASHES = 2
TILE_ROWS = 1024
TILE = ["label", "bucket", "low", "high"]
PAIRS_AT_ONCE = 1 << 17


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flips signs and applies the Hadamard transform, once for each row of ``signs``."""
    size = vectors.shape[1]
    for flips in signs:
        vectors, width = vectors * flips, 1
        while width < size:
            halves = vectors.reshape(len(vectors), -1, 2, width)
            vectors = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
            vectors = vectors.reshape(len(halves), size)
            width *= 2
    return vectors


def bucket_codes(vectors: np.ndarray, tables: int, seed: int = 0) -> np.ndarray:
    """The buckets of each vector, ascending: ``PROBES ** HASHES`` in each table."""
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    random, codes = np.random.default_rng(seed), []
    for table in range(tables):
        closest = []
        for _ in range(HASHES):
            turned = rotate(padded, random.choice([-1.0, 1.0], (3, size)))
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :PROBES]
            closest.append(axes * 2 + (np.take_along_axis(turned, axes, axis=1) > 0))
        for probe in product(range(PROBES), repeat=HASHES):
            code = np.full(len(vectors), table, np.int64)
            for one, place in zip(closest, probe):
                code = code * (2 * size) + one[:, place]
            codes.append(code)
    return np.sort(np.stack(codes, axis=1), axis=1)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _close_pairs(rows: pd.DataFrame, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all linked pairs within tiles, as two arrays of about ``PAIRS_AT_ONCE`` at a time."""
    units, tiles, first = _unit(rows["vector"]), rows[TILE].to_numpy(), (rows["chunk"] == rows["low"]).to_numpy()
    starts = np.flatnonzero(np.append(True, (tiles[1:] != tiles[:-1]).any(axis=1)))
    ends = np.append(starts[1:], len(rows))
    middles = starts + np.add.reduceat(first.astype(np.int64), starts)
    others = np.where(tiles[starts, 2] == tiles[starts, 3], starts, middles)  # a chunk with itself, or two chunks
    found, count = [], 0
    for start, middle, other, end in zip(starts.tolist(), middles.tolist(), others.tolist(), ends.tolist()):
        i, j = np.nonzero(units[start:middle] @ units[other:end].T >= cosine)
        i, j = i + start, j + other
        found.append(np.stack([i, j])[:, i < j])
        count += found[-1].shape[1]
        if count >= PAIRS_AT_ONCE or end == len(rows):
            if count:
                yield tuple(np.concatenate(found, axis=1))
            found, count = [], 0


def _first_shared(codes: np.ndarray, bucket: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the bucket that brought each pair together is the first of those it shares."""
    new = np.ones(len(i), bool)
    for part in np.array_split(np.arange(len(i)), len(i) // PAIRS_AT_ONCE + 1):
        for place in range(codes.shape[1]):
            earlier = part[(codes[i[part], place] < bucket[i[part]]) & new[part]]
            new[earlier] = ~(codes[j[earlier]] == codes[i[earlier], place][:, None]).any(axis=1)
    return new


def _tile_links(rows: pd.DataFrame, cosine: float) -> Iterator[pd.DataFrame]:
    """The links in whole tiles of vectors of one length.

    For each vector with links: how many it has here for the first time, and a vector that a tree of links leads to.
    """
    node, weight, bucket = (rows[name].to_numpy() for name in ("node", "weight", "bucket"))
    codes = np.stack(rows["codes"].to_numpy())
    for i, j in _close_pairs(rows, cosine):
        new = _first_shared(codes, bucket, i, j)
        nodes, places = np.unique(node[np.concatenate([i, j])], return_inverse=True)
        weights = np.concatenate([weight[j] * new, weight[i] * new])
        links = np.bincount(places, weights, len(nodes)).astype(np.int64)
        a, b = places[: len(i)], places[len(i) :]
        root = np.arange(len(nodes))
        while True:
            before = root.copy()
            lowest = np.minimum(root[a], root[b])
            np.minimum.at(root, a, lowest)
            np.minimum.at(root, b, lowest)
            root = root[root]
            if (root == before).all():
                break
        yield pd.DataFrame({"node": nodes, "links": links, "root": nodes[root]})


def _whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroups sorted rows so that no tile is cut, with vectors of one length at a time."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is None:
            whole = rest
        else:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = np.flatnonzero((rows[TILE] != rows[TILE].iloc[-1]).any(axis=1).to_numpy())
            cut = last[-1] + 1 if len(last) else 0
            whole, rest = rows.iloc[:cut], rows.iloc[cut:]
        if whole is not None and len(whole):
            yield from (group for _, group in whole.groupby(whole["vector"].map(len)))


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null, no component null or not finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93, tables: int = 6
) -> DataFrame:
    """Links vectors of equal label with a cosine of ``cosine`` or more: ``key``, ``n_links``, ``component_id``, ``kept``.

    One row for each row given. ``n_links`` counts the other rows linked
    directly. ``component_id`` is the smallest key reachable over links, and the
    row with that key is ``kept``. Rows without a label or a usable vector link
    with nothing. Equal vectors of a label are one node of the graph. Very full
    buckets are split into tiles of about ``TILE_ROWS`` rows, and all pairs of
    tiles are compared. Vectors of different length are never compared.
    """
    node = F.when(usable(vector) & F.col(label).isNotNull(), F.xxhash64(label, vector))
    known = rows.select(F.col(key).alias("_key"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"), node.alias("node"))
    nodes = known.where("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("_key").alias("smallest")
    )
    nodes = stage(nodes.withColumn("label", F.xxhash64("label", F.size("vector"))), "vector-nodes")

    def hash_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, group in batch.groupby(batch["vector"].map(len)):
                yield group.assign(codes=list(bucket_codes(_unit(group["vector"]), tables)))

    element = rows.schema[vector].dataType.elementType.simpleString()
    hashed = nodes.select("node", "label", "weight", "vector").mapInPandas(
        hash_vectors, f"node long, label long, weight long, vector array<{element}>, codes array<long>"
    )
    hashed = stage(hashed, "hashed-vectors")
    sizes = hashed.select("label", F.explode(F.array_distinct("codes")).alias("bucket")).groupBy("label", "bucket").count()
    shared = sizes.where("count > 1").select("label", "bucket", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("chunks"))
    placed = hashed.withColumn("bucket", F.explode(F.array_distinct("codes"))).join(shared, ["label", "bucket"])
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    placed = placed.withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
    in_tiles = placed.repartition(*TILE).sortWithinPartitions(*TILE, "chunk")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_tiles(batches):
            yield from _tile_links(rows, cosine)

    found = stage(in_tiles.mapInPandas(compare, "node long, links long, root long"), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = nodes.select("node", "weight", "smallest").join(links, "node", "left").join(roots, "node", "left")
    facts = facts.withColumn("root", F.coalesce("root", "node"))
    groups = facts.groupBy("root").agg(F.min("smallest").alias("component_id"))
    facts = facts.join(groups, "root").select(
        "node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "_key")
    return known.select("_key", "node").join(facts, "node", "left").select(
        F.col("_key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("_key") == component).alias("kept"),
    )
