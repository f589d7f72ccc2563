"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a fixed shuffled order. A document's virtual
finish time is the number of words its source has delivered up to and including
it, divided by the source's target. Served in that order, all sources reach
their targets together, at time 1, where the budget is spent. A source whose
target exceeds its size starts over, up to a limit of repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.sources.tables import stage

WORD = r"[^\x20\x09-\x0D]+"
# Each source's order is cut into this many parts whose sums are known first, so that
# no task has to read a whole source. At 10 billion documents in one source, a part has 2.4 million.
PART_BITS = 12
BROADCAST_PARTS = 500_000  # of about 60 bytes
WORK_COLUMNS = ("_size", "_order", "_part", "_source", "_source_size", "_target", "_before", "_part_before", "_copies")


def word_count(text: str) -> Column:
    """The number of words of a whole text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: list[float], budget: float | None, most: int) -> DataFrame:
    """Adds each source's ``_target`` to ``totals`` (``_source``, ``_source_size``; one row a source).

    Sources take the ``weights`` in turn, by code point with null last. They
    share the budget (by default all words there are) by weight. Targets stop at
    ``most`` times the source's size and the excess goes to the others by weight:
    every target is the smaller of its limit and its weight times one common level.
    """
    place = (F.row_number().over(Window.orderBy(F.col("_source").isNull(), "_source")) - 1) % len(weights)
    weighted = totals.select(
        "*",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place + 1).cast("int")).alias("_weight"),
        (F.col("_source_size") * most).alias("_limit"),
        (F.lit(float(budget)) if budget is not None else F.sum("_source_size").over(Window.partitionBy())).alias("_budget"),
    )
    # From the source that reaches its limit first: the level if all before it are at their limits.
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    on = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("_budget") - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    levels = weighted.withColumn("_level", left / F.sum("_weight").over(on))
    level = F.max("_level").over(Window.partitionBy())
    return levels.select("_source", "_source_size", F.least("_limit", F.col("_weight") * level).cast("double").alias("_target"))


def queue_documents(
    documents: DataFrame,
    weights: list[float],
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    budget: float | None = None,
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Adds the columns ``mix``: what the mix takes of each document.

    ``mix`` has ``size`` (words), ``source_size``, ``target`` and ``copies``, an
    array with ``finish`` (virtual finish time) and ``taken`` (words) for each time
    the document is served. The copy that crosses the source's target is taken in
    part, so sources meet their targets exactly. Null texts have size 0 and are
    never served; documents without a source form one source. Repeated rows are
    served separately. The order depends on ``key``, the size and ``seed`` only, so reruns agree.
    """
    if clash := set(documents.columns) & {*WORK_COLUMNS, "mix"}:
        raise ValueError(f"columns {sorted(clash)} exist already")
    sized = documents.withColumn("_size", word_count(text)).withColumn("_source", F.col(source))
    sized = sized.withColumn("_order", F.xxhash64(F.lit(seed), F.col(key), "_size"))
    sized = sized.withColumn("_part", F.shiftrightunsigned("_order", 64 - PART_BITS))
    parts = stage(sized.groupBy("_source", "_part").agg(F.sum("_size").alias("_part_size")), "mix-parts")
    totals = parts.groupBy("_source").agg(F.sum("_part_size").alias("_source_size"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("_source").alias("_s"),
        F.col("_part").alias("_p"),
        F.coalesce(F.sum("_part_size").over(earlier), F.lit(0)).alias("_part_before"),
    )
    targets = source_targets(totals, weights, budget, most)
    starts = starts.join(targets, F.col("_s").eqNullSafe(F.col("_source"))).drop("_source")
    if parts.count() <= BROADCAST_PARTS:
        starts = F.broadcast(starts)  # else all texts would be shuffled once more

    within = Window.partitionBy("_source", "_part").orderBy("_order", key, "_size")
    placed = sized.join(starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
    placed = placed.withColumn(
        "_before",
        F.col("_part_before")
        + F.coalesce(F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )

    def copy(repeat: Column) -> Column:
        start = repeat * F.col("_source_size") + F.col("_before")
        room = F.floor(F.col("_target") + F.lit(0.5)) - start
        return F.struct(
            ((start + F.col("_size")) / F.col("_target")).alias("finish"),
            F.least(F.col("_size"), room).alias("taken"),
        )

    served = F.when(F.col("_target") > 0, F.transform(F.sequence(F.lit(0), F.lit(most - 1)), copy))
    copies = F.filter(F.coalesce(served, F.array()), lambda one: one["taken"] > 0)
    return placed.select(
        *documents.columns,
        F.struct(
            F.col("_size").alias("size"),
            F.col("_source_size").alias("source_size"),
            F.col("_target").alias("target"),
            copies.alias("copies"),
        ).alias("mix"),
    )


def mix_documents(documents: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: documents in the order served, repeats included, with their own columns.

    Documents stay whole: a copy that only a part was taken of is written if that was half or more.
    Any first part of the output has about the target proportions.
    """
    queued = queue_documents(documents, weights, **options)
    served = queued.withColumn("_copies", F.explode("mix.copies")).where(F.col("_copies.taken") * 2 >= F.col("mix.size"))
    return served.orderBy("_copies.finish").select(*documents.columns)
