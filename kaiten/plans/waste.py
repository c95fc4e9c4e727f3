"""Reports on the kitchens' waste log, alone and against the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kaiten.functions.columns import month_start, safe_div

#: What a logged cost stands for when handling is added.
HANDLING = 1.1


def _zero(total):
    return F.coalesce(total, F.lit(0.0))


def waste_log_vs_ledger(log: DataFrame, movements: DataFrame) -> DataFrame:
    """Waste per branch, ingredient and month as logged and as booked, side by side.

    Both sides are stacked and summed once, so a NULL id meets NULL on the other
    side, and a group that one side lacks shows zeros there.
    """
    keys = ["store_id", "ingredient_id", "month"]
    logged = log.select(
        "store_id", "ingredient_id", month_start(F.col("waste_date")).alias("month"), F.lit(1).alias("logged"),
        F.col("quantity_wasted").alias("logged_qty"), F.col("total_cost").alias("logged_cost"))
    quantity = F.col("quantity_change")
    booked = movements.where(F.col("transaction_type") == "waste").select(
        "store_id", "ingredient_id", month_start(F.col("transaction_date")).alias("month"), F.lit(1).alias("booked"),
        (-quantity).alias("ledger_qty"), (-F.col("unit_cost") * quantity).alias("ledger_cost"))
    out = logged.unionByName(booked, allowMissingColumns=True).groupBy(*keys).agg(
        F.count("logged").alias("logged_rows"), _zero(F.sum("logged_qty")).alias("logged_qty"),
        _zero(F.sum("logged_cost")).alias("logged_cost"), F.count("booked").alias("ledger_rows"),
        _zero(F.sum("ledger_qty")).alias("ledger_qty"), _zero(F.sum("ledger_cost")).alias("ledger_cost"))
    return out.select(*keys, "logged_rows", "logged_qty", "logged_cost", (F.col("logged_cost") * HANDLING).alias("estimated_cost"),
                      "ledger_rows", "ledger_qty", "ledger_cost")


def waste_cost_by_reason(log: DataFrame) -> DataFrame:
    """Monthly waste of each branch by reason, whatever the reason's case and outer spaces."""
    stated = F.lower(F.trim("waste_reason"))
    reason = F.when(stated.isNull() | stated.isin("", "null"), F.lit("unstated")).otherwise(stated)
    out = log.groupBy("store_id", month_start(F.col("waste_date")).alias("month"), reason.alias("reason")).agg(
        F.count("*").alias("entries"), _zero(F.sum("quantity_wasted")).alias("quantity"), _zero(F.sum("total_cost")).alias("cost"))
    total = F.sum("cost").over(Window.partitionBy("store_id", "month"))
    return out.withColumn("cost_share", safe_div(F.col("cost"), total))
