"""Exact search for the highest inner products by columnar branch and bound.

Vectors are packed into blocks that are stored dimension by dimension. A task adds
up the products of a block of queries with a block of candidates over one group of
dimensions at a time. What the remaining dimensions can add is at most the product
of the lengths that both vectors have left there. Once few pairs can still reach
the k-th best score that their query has found so far, only those are completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 512
DIMENSIONS_AT_ONCE = 16
FEW_PAIRS = 0.01  # of a pair of blocks
OPEN_BLOCKS = 1000  # of queries, whose best matches a task keeps at a time
EXACT_FLOAT, EXACT_SHORT_FLOAT = 2.0**53, 2.0**24


def pack_blocks(vectors: DataFrame, key: str, vector: str, rows: int) -> DataFrame:
    """Packs vectors of equal length into blocks: ``size``, ``ids`` and ``data`` (dimension by dimension).

    Small whole numbers take two bytes each, others eight.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch[vector].map(len)):
                for start in range(0, len(group), rows):
                    part = group.iloc[start : start + rows]
                    columns = np.stack(part[vector].to_numpy()).astype(np.float64).T
                    if np.abs(columns).max() < 2**15 and (columns == np.rint(columns)).all():
                        columns = columns.astype(np.int16)
                    ids = part[key].to_numpy(np.int64)
                    yield pd.DataFrame({"size": [size], "ids": [ids.tobytes()], "data": [columns.tobytes()]})

    return vectors.select(key, vector).mapInPandas(pack, "size int, ids binary, data binary")


class _Block:
    """A block of vectors by dimension, with the length each has left after each group of dimensions."""

    def __init__(self, size: int, ids: bytes, data: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        stored = np.int16 if len(data) == 2 * size * len(self.ids) else np.float64
        self.columns = np.frombuffer(data, stored).reshape(size, len(self.ids)).astype(np.float64)
        squares = np.add.reduceat(self.columns**2, range(0, size, DIMENSIONS_AT_ONCE), axis=0)
        self.left = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


class BestMatches:
    """The ``k`` best candidates of each query in one block, among the blocks of candidates met so far."""

    def __init__(self, queries: _Block, k: int):
        self.ids, self.k = queries.ids, k
        self.query, self.row, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.floor = np.full(len(queries.ids), -np.inf)  # the k-th best score, once there are k

    def meet(self, queries: _Block, rows: _Block) -> None:
        """Takes in what a further block of candidates has to offer."""
        longest = queries.left[0].max() * rows.left[0].max()
        if longest >= EXACT_FLOAT:
            raise ValueError("scores of 2^53 or more are not exact")
        number = np.float32 if longest < EXACT_SHORT_FLOAT else np.float64
        asked, offered = queries.columns.T.astype(number), rows.columns.astype(number)
        scores = np.zeros((len(queries.ids), len(rows.ids)), number)
        slack = 1e-6 * (1 + longest)
        for group, start in enumerate(range(0, len(offered), DIMENSIONS_AT_ONCE), start=1):
            end = start + DIMENSIONS_AT_ONCE
            scores += asked[:, start:end] @ offered[start:end]
            if group < len(rows.left):
                least = self.floor - queries.left[group] * rows.left[group].max() - slack
                able = scores >= least.astype(number)[:, None]
                if np.count_nonzero(able) <= FEW_PAIRS * able.size:
                    query, row = np.nonzero(able)
                    rest = np.einsum("pd,dp->p", asked[query, end:], offered[end:, row])
                    return self._add(query, rows.ids[row], scores[query, row] + rest)
        scores[queries.ids[:, None] == rows.ids] = -np.inf
        floor = self.floor.astype(number)
        if len(rows.ids) > self.k and np.isinf(floor).any():
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, row = np.nonzero(scores >= floor[:, None])
        self._add(query, rows.ids[row], scores[query, row])

    def _add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        fits = (score >= self.floor[query]) & (score > -np.inf) & (self.ids[query] != row)
        query, row = np.append(self.query, query[fits]), np.append(self.row, row[fits])
        score = np.append(self.score, score[fits].astype(np.float64))
        order = np.lexsort((row, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        best = order[place < self.k]
        self.query, self.row, self.score = query[best], row[best], score[best]
        last = order[place == self.k - 1]
        self.floor[query[last]] = score[last]


def top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id``, ``rank``, ``key``, ``score``.

    Vectors hold whole numbers, so that scores are exact while they stay below
    2^53; larger ones stop the job. A row is no candidate for the query of its own
    ``key``, and vectors are compared only at equal length. Ties go to the smaller
    key. Null vectors, and those with null or non-finite components, take no part.
    A query with fewer candidates gets all of them. Repeated rows are separate candidates;
    a key that asks more than once asks with its smallest vector.
    """

    def usable(frame: DataFrame) -> DataFrame:
        whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return frame.where(F.col(key).isNotNull() & (F.size(vector) > 0) & whole)

    asking = usable(queries).groupBy(key).agg(F.min(vector).alias(vector))
    query_blocks = pack_blocks(asking, key, vector, QUERY_ROWS)
    row_blocks = pack_blocks(usable(rows), key, vector, BLOCK_ROWS)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: dict[tuple[int, bytes], BestMatches] = {}

        def found() -> Iterator[pd.DataFrame]:
            for best in met.values():
                yield pd.DataFrame({"query_id": best.ids[best.query], key: best.row, "score": best.score.astype(np.int64)})
            met.clear()

        for batch in batches:
            for pair in batch.itertuples(index=False):
                asked, offered = _Block(pair.size, pair.query_ids, pair.query_data), _Block(pair.size, pair.ids, pair.data)
                block = (pair.size, pair.query_ids)
                if block not in met and len(met) >= OPEN_BLOCKS:
                    yield from found()
                met.setdefault(block, BestMatches(asked, k)).meet(asked, offered)
        yield from found()

    # The set of queries meets all rows block by block. Rows stay in one lane each; queries visit all lanes.
    # Little data makes much work here, so the number of tasks is set and not left to the size of the data.
    lanes = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = query_blocks.select(
        "size",
        F.col("ids").alias("query_ids"),
        F.col("data").alias("query_data"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
    )
    in_lanes = row_blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    pairs = in_lanes.repartition(lanes, "size", "lane").join(asked.repartition(lanes, "size", "lane"), ["size", "lane"])
    found = pairs.mapInPandas(search, f"query_id long, {key} long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", key, "score")
