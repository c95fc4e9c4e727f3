"""Supplier and purchase-price analytics over the purchasing fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kaiten.functions.columns import month_start, safe_div


def supplier_delivery_performance(purchases: DataFrame) -> DataFrame:
    """Monthly on-time rate, lateness and fill rate per supplier."""
    p = purchases.where(F.col("purchase_order_line_id").isNotNull() & F.col("supplier_id").isNotNull()
                        & F.col("order_date").isNotNull())
    st = F.col("delivery_status")
    both = F.col("quantity_received").isNotNull() & F.col("quantity_ordered").isNotNull()
    agg = p.groupBy("supplier_id", month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(st == "on_time").alias("on_time_lines"),
        F.count_if(st == "late").alias("late_lines"),
        F.count_if(st == "pending").alias("pending_lines"),
        F.avg(F.when(st == "late", F.col("days_variance"))).alias("avg_days_late"),
        F.sum(F.when(both, F.col("quantity_received"))).alias("_rec"),
        F.sum(F.when(both, F.col("quantity_ordered"))).alias("_ord"))
    rate = safe_div(F.col("on_time_lines").cast("double"), F.col("on_time_lines") + F.col("late_lines"))
    return agg.select("supplier_id", "month", "lines", "on_time_lines", "late_lines", "pending_lines",
                      rate.alias("on_time_rate"), "avg_days_late",
                      safe_div(F.col("_rec").cast("double"), F.col("_ord")).alias("fill_rate"))


def purchase_price_variance(purchases: DataFrame, dim_ingredients: DataFrame) -> DataFrame:
    """Monthly prices paid per ingredient against its list cost."""
    p = purchases.where(F.col("ingredient_id").isNotNull() & F.col("order_date").isNotNull()
                        & F.col("unit_cost").isNotNull() & F.col("quantity_ordered").isNotNull())
    agg = p.groupBy("ingredient_id", month_start(F.col("order_date")).alias("month")).agg(
        F.sum("quantity_ordered").alias("quantity"),
        F.sum(F.col("unit_cost") * F.col("quantity_ordered")).alias("_paid"))
    cost = dim_ingredients.select("ingredient_id", F.col("cost_per_unit").alias("list_cost"))
    j = agg.join(cost, "ingredient_id", "left")
    return j.select("ingredient_id", "month", "quantity", safe_div(F.col("_paid"), F.col("quantity")).alias("avg_paid"),
                    "list_cost", (F.col("_paid") - F.col("list_cost") * F.col("quantity")).alias("variance_value"))


def ingredient_sourcing_options(purchases: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """What each active supplier of an ingredient charged and how punctual it was, against the cheapest one."""
    lines = purchases.where(F.col("ingredient_id").isNotNull() & F.col("unit_cost").isNotNull() & (F.col("quantity_ordered") > 0))
    status = F.col("delivery_status")
    offers = lines.groupBy("ingredient_id", "supplier_id").agg(
        F.sum("quantity_ordered").alias("quantity"), F.sum(F.col("unit_cost") * F.col("quantity_ordered")).alias("paid"),
        F.count_if(status == "on_time").alias("_on_time"), F.count_if(status.isin("on_time", "late")).alias("_arrived"))
    offers = offers.join(dim_suppliers.select("supplier_id", "supplier_name"), "supplier_id").withColumn(
        "avg_paid", F.col("paid") / F.col("quantity"))
    lowest = F.min("avg_paid").over(Window.partitionBy("ingredient_id"))
    return offers.withColumn("lowest_avg_paid", lowest).select(
        "ingredient_id", "supplier_id", "supplier_name", "quantity", "paid", "avg_paid",
        safe_div(F.col("_on_time"), F.col("_arrived")).alias("on_time_rate"), "lowest_avg_paid",
        F.least(F.col("lowest_avg_paid") * F.col("quantity"), "paid").alias("cost_at_lowest"))
