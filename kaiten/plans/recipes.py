"""Recipe costing and theoretical ingredient use implied by sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiten.functions.columns import month_start, safe_div


def _required(bridge: DataFrame) -> DataFrame:
    # Optional garnish rows are not part of the theoretical recipe; NULL counts as required.
    return bridge.where(~F.coalesce(F.col("is_optional"), F.lit(False)))


def menu_food_cost(dim_recipes: DataFrame, bridge: DataFrame, dim_ingredients: DataFrame,
                   dim_products: DataFrame) -> DataFrame:
    """Theoretical food cost of each recipe against its product's selling price."""
    cost = dim_ingredients.select("ingredient_id", "cost_per_unit", F.lit(True).alias("_known"))
    rows = _required(bridge).select("recipe_id", "ingredient_id", "quantity_required").join(
        cost, "ingredient_id", "left")
    line = F.col("quantity_required") * F.col("cost_per_unit")
    per_recipe = rows.groupBy("recipe_id").agg(
        F.sum(line).alias("_cost"),
        F.count_if(F.col("_known").isNull() | F.col("quantity_required").isNull()
                   | F.col("cost_per_unit").isNull()).alias("_missing"))
    price = dim_products.select("product_id", "selling_price")
    j = dim_recipes.select("recipe_id", "product_id").join(per_recipe, "recipe_id", "left").join(
        price, "product_id", "left")
    food = F.coalesce(F.col("_cost"), F.lit(0.0))
    return j.select("recipe_id", "product_id", food.alias("food_cost"),
                    F.coalesce(F.col("_missing"), F.lit(0)).cast("bigint").alias("missing_ingredients"),
                    "selling_price", (safe_div(food, F.col("selling_price")) * 100).alias("food_cost_pct"))


def ingredient_rates(dim_recipes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Ingredient quantity per unit sold of each product, averaged over its recipes."""
    recipes = dim_recipes.where(F.col("product_id").isNotNull()).select("recipe_id", "product_id")
    n = recipes.groupBy("product_id").agg(F.count(F.lit(1)).alias("_r"))
    rows = _required(bridge).where(F.col("ingredient_id").isNotNull() & F.col("quantity_required").isNotNull())
    j = rows.select("recipe_id", "ingredient_id", "quantity_required").join(recipes, "recipe_id").join(n, "product_id")
    return j.groupBy("product_id", "ingredient_id").agg(
        F.sum(F.col("quantity_required") / F.col("_r")).alias("rate"))


def theoretical_ingredient_usage(sales: DataFrame, dim_recipes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Ingredient quantity each branch should have used per day given its sales and the recipes.

    Sales are first summed per branch, day and product (refunds subtract),
    then multiplied by the small product-to-ingredient rate table.
    """
    s = sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                    & F.col("quantity").isNotNull() & F.col("transaction_datetime").isNotNull())
    units = s.groupBy("store_id", F.to_date("transaction_datetime").alias("usage_date"), "product_id").agg(
        F.sum("quantity").alias("_units"))
    rates = ingredient_rates(dim_recipes, bridge)
    j = units.join(rates, "product_id")
    return j.groupBy("store_id", "usage_date", "ingredient_id").agg(
        F.sum(F.col("_units") * F.col("rate")).alias("theoretical_qty"))


def usage_variance(theoretical: DataFrame, movements: DataFrame) -> DataFrame:
    """Monthly gap between ingredients recorded as used and what sales and recipes imply."""
    keys = ["store_id", "month", "ingredient_id"]
    th = theoretical.groupBy("store_id", month_start(F.col("usage_date")).alias("month"), "ingredient_id").agg(
        F.sum("theoretical_qty").alias("_th"))
    act = (movements.where((F.col("transaction_type") == "usage") & F.col("store_id").isNotNull()
                           & F.col("ingredient_id").isNotNull() & F.col("quantity_change").isNotNull())
           .groupBy("store_id", month_start(F.col("transaction_date")).alias("month"), "ingredient_id")
           .agg(F.sum(-F.col("quantity_change")).alias("_act")))
    j = th.join(act, keys, "full")
    t, a = F.coalesce(F.col("_th"), F.lit(0.0)), F.coalesce(F.col("_act"), F.lit(0.0))
    return j.select(*keys, t.alias("theoretical_qty"), a.alias("actual_qty"), (a - t).alias("variance"),
                    (safe_div(a - t, t) * 100).alias("variance_pct"))
