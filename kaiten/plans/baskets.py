"""Market-basket mining: item pairs bought together and upsell partners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kaiten.operators.ranking import top_k


def baskets(sales: DataFrame) -> DataFrame:
    """The distinct items of each sale, in text order."""
    return sales.where(F.col("product_id").isNotNull()).groupBy("transaction_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("items"))


def frequent_product_pairs(baskets: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Item pairs in at least ``min_support`` of baskets, with support, confidence and lift.

    Apriori pruning: a frequent pair needs two frequent items, so baskets are
    reduced to those before pairs are made, each within its basket. ``baskets`` is
    read several times and should be stored. There are at most (items per basket) /
    ``min_support`` frequent items, so their list is small at any size. It is fetched
    first, so that an item is looked up in one set instead of a list built anew for each basket.
    """
    n_baskets = baskets.agg(F.count("*").alias("_N"))
    counts = baskets.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("_cnt"))
    frequent = counts.crossJoin(F.broadcast(n_baskets)).where(F.col("_cnt") >= F.col("_N") * min_support)
    known = [r["product_id"] for r in frequent.select("product_id").collect()]
    kept = baskets.select(F.filter("items", lambda item: item.isin(known)).alias("items"))
    firsts = kept.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b")).groupBy(
        "product_a", "product_b").agg(F.count("*").alias("pair_baskets"))
    fa = frequent.select(F.col("product_id").alias("product_a"), F.col("_cnt").alias("_ca"), "_N")
    fb = frequent.select(F.col("product_id").alias("product_b"), F.col("_cnt").alias("_cb"))
    j = pairs.join(fa, "product_a").join(fb, "product_b").where(F.col("pair_baskets") >= F.col("_N") * min_support)
    support = F.col("pair_baskets") / F.col("_N")
    return j.select(
        "product_a", "product_b", "pair_baskets", support.alias("support"),
        (F.col("pair_baskets") / F.col("_ca")).alias("confidence_ab"),
        (F.col("pair_baskets") / F.col("_cb")).alias("confidence_ba"),
        (support / ((F.col("_ca") / F.col("_N")) * (F.col("_cb") / F.col("_N")))).alias("lift"))


def product_pair_recommendations(pairs: DataFrame, k: int = 3) -> DataFrame:
    """For each item, the k partners most often in the same sale (by confidence, then lift)."""
    def towards(item: str, partner: str, confidence: str) -> Column:
        return F.struct(F.col(item).alias("product_id"), F.col(partner).alias("partner_id"),
                        F.col(confidence).alias("confidence"), "lift")

    # Both directions come from one row, so the pairs are made once.
    directed = pairs.select(F.inline(F.array(towards("product_a", "product_b", "confidence_ab"),
                                             towards("product_b", "product_a", "confidence_ba"))))
    ranked = top_k(directed, ["product_id"], [F.desc("confidence"), F.desc("lift"), F.asc("partner_id")], k)
    return ranked.select("product_id", F.col("rank").cast("int"), "partner_id", "confidence", "lift")
