"""Connected components of large graphs by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.sources.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``): ``node``, ``root``.

    In each round every node moves to the neighbour with the lowest random
    priority, itself included, and the graph shrinks to the places moved to.
    About half of the nodes or more vanish in a round, so a few rounds do even for
    long chains. Each round is written to the checkpoint folder; a lost executor
    costs only tasks of the current round. ``root`` is one node of the component.
    """
    links = stage(links.where("a <> b").select("a", "b").distinct(), "links")
    places = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select("node", F.col("node").alias("root"))
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        priority = F.struct(F.xxhash64(F.lit(turn), "b").alias("order"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64(F.lit(turn), "a").alias("order"), F.col("a").alias("to"))
        moves = both.groupBy("a").agg(F.min(priority).alias("low")).select("a", F.least("low", own)["to"].alias("to"))
        moves = stage(moves, "moves")
        places = places.join(moves.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        to_a, to_b = moves.withColumnRenamed("to", "new_a"), moves.select(F.col("a").alias("b"), F.col("to").alias("new_b"))
        joined = links.join(to_a, "a").join(to_b, "b").where("new_a <> new_b")
        links = stage(joined.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        turn += 1
    return stage(places, "places")
