"""Connected components of a link table, by contraction in Spark."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiten.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link to another node.

    links: numeric columns ``a`` and ``b``, in any order and number. Returns
    ``node`` and ``component`` (one node of the component, the same for all).

    In each round every node moves to the node of lowest rank within two links of
    it, which joins a star at once, however large, and most of a chain. Ranks are
    drawn anew for each round. The shrinking link table and the moves are written
    out, and nothing is collected.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    for draw in count():
        if labels is not None and links.isEmpty():
            return labels
        ranked = lambda node: F.struct(F.xxhash64(node, F.lit(draw)).alias("rank"), F.col(node).alias("node"))
        ends = links.union(links.select("b", "a"))
        least = (ends.groupBy(F.col("a").alias("b")).agg(F.min(ranked("b")).alias("next"))
                 .select("b", F.least("next", ranked("b")).alias("least")))
        moves = stored(ends.join(least, "b").groupBy(F.col("a").alias("old")).agg(F.min("least").alias("least"))
                       .select("old", F.col("least.node").alias("new")), "moves")
        if labels is None:
            labels = moves.select(F.col("old").alias("node"), F.col("new").alias("component"))
        else:
            labels = (labels.join(moves, labels["component"] == moves["old"], "left")
                      .select("node", F.coalesce("new", "component").alias("component")))
        links = (links.join(moves.select(F.col("old").alias("a"), F.col("new").alias("new_a")), "a")
                 .join(moves.select(F.col("old").alias("b"), F.col("new").alias("new_b")), "b")
                 .where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
        links = stored(links, "links")
