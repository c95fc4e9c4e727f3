"""Food recalls: from stock batches to the menu items that may contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiten.operators.intervals import explode_days


def quarantined_batch_trace(batches: DataFrame, movements: DataFrame, recipes: DataFrame, recipe_ingredients: DataFrame,
                            sales: DataFrame, status: str = "QUARANTINED") -> DataFrame:
    """Sales that may contain a batch which was quarantined on any of its snapshots.

    A branch used a batch from its first to its last ``usage`` movement. On those days
    it may be in every product of which some recipe lists the ingredient. Each step is
    reduced to distinct keys before the next join, so repeated snapshots, movements or
    recipes never multiply sales; the days of use are written out, which makes the
    match with sales an equi-join on branch, product and day.
    """
    suspect = batches.where((F.col("status") == status) & F.col("batch_id").isNotNull()).select("batch_id").distinct()
    used = (movements.where((F.col("transaction_type") == "usage") & F.col("store_id").isNotNull() & F.col("ingredient_id").isNotNull())
            .join(suspect, "batch_id", "left_semi").groupBy("batch_id", "store_id", "ingredient_id")
            .agg(F.min("transaction_date").alias("first_used"), F.max("transaction_date").alias("last_used")))
    contains = (recipes.select("recipe_id", "product_id").join(recipe_ingredients.select("recipe_id", "ingredient_id"), "recipe_id")
                .select("ingredient_id", "product_id").distinct())
    days = explode_days(used.join(contains, "ingredient_id"), F.col("first_used"), F.col("last_used"), "sale_day")
    # One row per sale, product and day; most days and products are not suspect.
    sold = (sales.select("store_id", "product_id", F.to_date("transaction_datetime").alias("sale_day"), "transaction_id", "quantity")
            .join(days.select("store_id", "product_id", "sale_day").distinct(), ["store_id", "product_id", "sale_day"], "left_semi")
            .groupBy("store_id", "product_id", "sale_day", "transaction_id").agg(F.sum("quantity").alias("quantity")))
    return (days.join(sold, ["store_id", "product_id", "sale_day"])
            .groupBy("batch_id", "store_id", "ingredient_id", "product_id", "first_used", "last_used")
            .agg(F.count_distinct("transaction_id").alias("transactions"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
            .select("batch_id", "store_id", "ingredient_id", "product_id", "first_used", "last_used", "transactions", "units"))
