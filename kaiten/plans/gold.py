"""Gold layer: the chain's nine published reports.

Reports aggregate the large facts *before* joining the small dimensions, so
the only large shuffle is the fact's own partial-then-final aggregation; the
dense grids are built from size-checked broadcast dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiten.functions.columns import day_key, processed_at, safe_div
from kaiten.operators.intervals import explode_days
from kaiten.operators.joins import grid


def branch_revenue(dim_date: DataFrame, dim_stores: DataFrame, sales: DataFrame) -> DataFrame:
    """``brcs_rev_prf_view`` without its final sort (for reuse by other reports)."""
    daily = (
        sales.where(F.col("store_id").isNotNull() & F.col("transaction_datetime").isNotNull())
        .groupBy("store_id", F.to_date("transaction_datetime").alias("date"))
        .agg(F.sum("line_total").alias("_rev"))
    )
    g = grid(dim_date.select("date"), dim_stores.select("store_id", "store_name", "fixed_profit_rate"))
    j = g.join(daily, ["date", "store_id"], "left")
    return j.select(
        F.concat(day_key(F.col("date")), F.substr(F.col("store_id"), F.lit(5))).alias("rev_prf_id"),
        "date", "store_id", "store_name",
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("tot_rev"),
        F.coalesce(F.col("_rev") * F.col("fixed_profit_rate"), F.lit(0.0)).alias("tot_prf"),
    )


def brcs_rev_prf_view(dim_date: DataFrame, dim_stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Daily revenue and profit per branch on the dense date x store grid."""
    return branch_revenue(dim_date, dim_stores, sales).orderBy("date", "store_id")


def chain_revenue(branch: DataFrame) -> DataFrame:
    return branch.groupBy("date").agg(
        F.sum("tot_rev").alias("tot_rev"), F.sum("tot_prf").alias("tot_prf")
    ).select(F.concat(F.lit("RP"), day_key(F.col("date"))).alias("rev_prf_id"), "date", "tot_rev", "tot_prf")


def tot_rev_prf_view(branch: DataFrame) -> DataFrame:
    """Daily revenue and profit of the whole chain."""
    return chain_revenue(branch).orderBy("date")


def waste_metrics(dim_date: DataFrame, dim_stores: DataFrame, dim_ingredients: DataFrame,
                  movements: DataFrame, as_of: dt.datetime, waste_type: str = "waste") -> DataFrame:
    """``waste_cost_metrics_view`` without its final sort.

    Only combinations with at least one waste movement appear: ledger rows of
    type ``waste_type`` (exact) are summed per day, store and ingredient and
    then matched to the three dimensions.
    """
    qc, uc = F.col("quantity_change"), F.col("unit_cost")
    agg = (
        movements.where(F.col("transaction_type") == waste_type)
        .groupBy(F.col("transaction_date").alias("waste_date"), "store_id", "ingredient_id")
        .agg(F.sum(-uc * qc).alias("_cost"), F.sum(-qc).alias("_qty"),
             F.sum(uc * qc).alias("_num"), F.sum(qc).alias("_den"))
    )
    d = dim_date.select(F.col("date").alias("waste_date"))
    s = dim_stores.select("store_id", "store_name")
    i = dim_ingredients.select("ingredient_id", "ingredient_name", "category")
    j = agg.join(d, "waste_date").join(s, "store_id").join(i, "ingredient_id")
    return j.select(
        "waste_date", "store_id", "store_name", "ingredient_id", "ingredient_name", "category",
        F.coalesce(F.col("_cost"), F.lit(0.0)).alias("waste_cost"),
        F.coalesce(F.col("_qty"), F.lit(0.0)).alias("total_wasted"),
        F.coalesce(safe_div(F.col("_num"), F.col("_den")), F.lit(0.0)).alias("avg_cost_per_unit"),
        processed_at(as_of).alias("processed_at"),
    )


def waste_cost_metrics_view(dim_date, dim_stores, dim_ingredients, movements, as_of) -> DataFrame:
    """Waste cost, quantity and average unit cost per day, store and ingredient."""
    return waste_metrics(dim_date, dim_stores, dim_ingredients, movements, as_of).orderBy(
        "waste_date", "store_id", "category", "ingredient_id")


def _waste_rollup(metrics: DataFrame, keys: list[str]) -> DataFrame:
    return metrics.groupBy(*keys).agg(F.coalesce(F.sum("waste_cost"), F.lit(0.0)).alias("tot_cost"))


def waste_costs_daily_view(metrics: DataFrame) -> DataFrame:
    """Waste cost per day, newest first."""
    return _waste_rollup(metrics, ["waste_date"]).orderBy(F.desc("waste_date"))


def waste_costs_ingredient_daily_view(metrics: DataFrame) -> DataFrame:
    return _waste_rollup(metrics, ["ingredient_id", "ingredient_name", "waste_date"]).orderBy(
        "waste_date", "ingredient_id")


def waste_costs_category_daily_view(metrics: DataFrame) -> DataFrame:
    return _waste_rollup(metrics, ["category", "waste_date"]).orderBy("waste_date", F.col("category").asc_nulls_last())


def waste_costs_branch_daily_view(metrics: DataFrame) -> DataFrame:
    return _waste_rollup(metrics, ["store_id", "store_name", "waste_date"]).orderBy("waste_date", "store_id")


def _report_days(dim_date: DataFrame, date_from: dt.date | None, date_to: dt.date | None) -> DataFrame:
    days = dim_date.select("date")
    if date_from is not None:
        days = days.where(F.col("date") >= F.lit(date_from))
    if date_to is not None:
        days = days.where(F.col("date") <= F.lit(date_to))
    return days


def near_expiry(dim_date: DataFrame, dim_stores: DataFrame, dim_ingredients: DataFrame,
                dim_batches: DataFrame, date_from: dt.date | None = None,
                date_to: dt.date | None = None) -> DataFrame:
    """Sparse near-expiry totals: ``snapshot_date, store_id, ingredient_id, _cost, _qty, _n``.

    A batch is near expiry on the ``countdown + 1`` days ending on its expiry
    date. Instead of a range join of every grid day against every batch, each
    batch is expanded to the days of its own window (clipped to the report's
    date range) and aggregated per day, store and ingredient. Only days of the
    calendar and stores and ingredients of the dimensions are kept.
    """
    days = _report_days(dim_date, date_from, date_to)
    span = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    countdown = dim_ingredients.select("ingredient_id", "expiry_countdown_days")
    b = dim_batches.select("store_id", "ingredient_id", "expiry_date", "quantity_remaining",
                           "cost_per_unit").join(countdown, "ingredient_id")
    c = F.col("expiry_countdown_days")
    b = b.where(F.col("store_id").isNotNull() & (c >= 0))
    # Days before the report's first one are not needed, however long the countdown.
    reach = F.greatest(F.datediff("expiry_date", F.lit(span["lo"])), F.lit(0))
    lo = F.date_sub(F.col("expiry_date"), F.least(c, reach).cast("int"))
    near = explode_days(b, lo, F.col("expiry_date"), "snapshot_date", span["lo"], span["hi"])
    agg = near.groupBy("snapshot_date", "store_id", "ingredient_id").agg(
        F.sum(F.col("quantity_remaining") * F.col("cost_per_unit")).alias("_cost"),
        F.sum("quantity_remaining").alias("_qty"),
        F.count(F.lit(1)).alias("_n"),
    )
    return (agg.join(days.select(F.col("date").alias("snapshot_date")), "snapshot_date", "left_semi")
            .join(dim_stores.select("store_id"), "store_id", "left_semi"))


def expiry_metrics(dim_date: DataFrame, dim_stores: DataFrame, dim_ingredients: DataFrame,
                   dim_batches: DataFrame, as_of: dt.datetime,
                   date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """``expiry_cost_metrics_view`` without its final sort: sparse totals on the dense grid."""
    days = _report_days(dim_date, date_from, date_to)
    agg = near_expiry(dim_date, dim_stores, dim_ingredients, dim_batches, date_from, date_to)
    g = grid(days.select(F.col("date").alias("snapshot_date")),
             dim_stores.select("store_id", "store_name"),
             dim_ingredients.select("ingredient_id", "ingredient_name", "category"))
    j = g.join(agg, ["snapshot_date", "store_id", "ingredient_id"], "left")
    return j.select(
        "snapshot_date", "store_id", "store_name", "ingredient_id", "ingredient_name", "category",
        F.coalesce(F.col("_cost"), F.lit(0.0)).alias("expiring_cost"),
        F.coalesce(F.col("_qty"), F.lit(0.0)).alias("remaining_quantity"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("batch_count_near_expiry"),
        processed_at(as_of).alias("processed_at"),
    )


def expiry_cost_metrics_view(dim_date, dim_stores, dim_ingredients, dim_batches, as_of,
                             date_from=None, date_to=None) -> DataFrame:
    """Value, quantity and count of stock close to expiry on the dense grid."""
    return expiry_metrics(dim_date, dim_stores, dim_ingredients, dim_batches, as_of,
                          date_from, date_to).orderBy("snapshot_date", "store_id", F.col("category").asc_nulls_last(), "ingredient_id")


def stock_level_metrics_view(dim_batches: DataFrame, dim_stores: DataFrame, dim_ingredients: DataFrame,
                             excluded_status: str = "EXPIRED") -> DataFrame:
    """Stock on hand, value and health per store and ingredient over unexpired batches.

    Details come from the dimensions: a batch of an unknown store or
    ingredient groups under NULL ids.
    """
    b = dim_batches.where(F.col("status").isNotNull() & (F.col("status") != excluded_status)).select(
        F.col("store_id").alias("_b_store"), F.col("ingredient_id").alias("_b_ingr"),
        "batch_id", "quantity_remaining", "cost_per_unit")
    s = dim_stores.select(F.col("store_id").alias("_b_store"), F.col("store_id"), "store_name")
    i = dim_ingredients.select(
        F.col("ingredient_id").alias("_b_ingr"), "ingredient_id", "ingredient_name", "unit_of_measure",
        "category", "minimum_stock_level", "maximum_stock_level")
    j = b.join(s, "_b_store", "left").join(i, "_b_ingr", "left")
    agg = j.groupBy(
        "store_id", "store_name", "ingredient_id", "ingredient_name", "unit_of_measure", "category",
        "minimum_stock_level", "maximum_stock_level",
    ).agg(
        F.sum("quantity_remaining").alias("total_quantity_on_hand"),
        F.sum(F.col("quantity_remaining") * F.col("cost_per_unit")).alias("inventory_value"),
        F.count_distinct("batch_id").alias("batch_count"),
    )
    total = F.col("total_quantity_on_hand")
    status = (F.when(total < F.col("minimum_stock_level"), F.lit("LOW_STOCK"))
              .when(total > F.col("maximum_stock_level"), F.lit("OVER_STOCK"))
              .otherwise(F.lit("OPTIMAL")))
    return agg.select(
        "store_id", "store_name", "ingredient_id", "ingredient_name", "unit_of_measure", "category",
        "total_quantity_on_hand", "minimum_stock_level", "maximum_stock_level",
        status.alias("stock_status"), "inventory_value", "batch_count",
    )
