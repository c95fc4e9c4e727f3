"""Sales analytics over the sales fact and the branch revenue report.

Distinct-transaction counts are computed in two aggregation steps: first to
one row per (group, transaction) with the line measures, then to the group.
Both steps combine map-side, and the first is keyed by the transaction id,
so a busy branch never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiten.functions.columns import month_start, safe_div
from kaiten.operators.asof import in_force
from kaiten.operators.ranking import top_k


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("transaction_datetime").isNotNull()).withColumn(
        "sale_date", F.to_date("transaction_datetime"))


def top_products_per_store_month(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling items by revenue per branch and month."""
    s = _dated(sales).where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    agg = s.groupBy("store_id", month_start(F.col("sale_date")).alias("month"), "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    ranked = top_k(agg, ["store_id", "month"],
                   [F.desc_nulls_last("revenue"), F.desc_nulls_last("units"), F.asc("product_id")], k)
    return ranked.select("store_id", "month", F.col("rank").cast("int"), "product_id", "units", "revenue")


def product_margin_ranking(sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Menu items ranked by the gross profit their sales actually earned."""
    agg = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("line_total").alias("revenue"))
    p = dim_products.select("product_id", "product_name", "gross_profit", "profit_margin_pct")
    j = agg.join(p, "product_id")
    earned = F.coalesce(F.col("units_sold") * F.col("gross_profit"), F.lit(0.0))
    # One row per product: the ranking window sees a few hundred rows.
    w = Window.orderBy(F.desc("earned_profit"), F.asc("product_id"))
    return j.withColumn("earned_profit", earned).select(
        "product_id", "product_name", "units_sold", "revenue", "earned_profit", "profit_margin_pct",
        F.row_number().over(w).cast("int").alias("profit_rank"))


def payment_mix_by_store(sales: DataFrame) -> DataFrame:
    """Share of each branch's transactions and revenue by payment method."""
    per_txn = sales.where(F.col("store_id").isNotNull()).groupBy(
        "store_id", "payment_method", "transaction_id").agg(F.sum("line_total").alias("_rev"))
    by_method = per_txn.groupBy("store_id", "payment_method").agg(
        F.count(F.col("transaction_id")).alias("transactions"), F.sum("_rev").alias("revenue"))
    store_txns = (per_txn.where(F.col("transaction_id").isNotNull())
                  .select("store_id", "transaction_id").distinct()
                  .groupBy("store_id").agg(F.count(F.lit(1)).alias("_store_txns")))
    j = by_method.join(store_txns, "store_id", "left")
    return j.select("store_id", "payment_method", "transactions", "revenue",
                    safe_div(F.col("transactions").cast("double"), F.col("_store_txns")).alias("txn_share"))


def order_source_daily(sales: DataFrame) -> DataFrame:
    """Daily transactions, lines and revenue per ordering channel, as exported."""
    per_txn = _dated(sales).groupBy("sale_date", "order_source", "transaction_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_total").alias("_rev"))
    return per_txn.groupBy("sale_date", "order_source").agg(
        F.count(F.col("transaction_id")).alias("transactions"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_rev").alias("revenue"))


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and average ticket per branch, weekday (1 = Monday) and hour."""
    s = sales.where(F.col("store_id").isNotNull() & F.col("transaction_datetime").isNotNull())
    ts = F.col("transaction_datetime")
    per_txn = s.groupBy(
        "store_id", (F.weekday(ts) + 1).cast("int").alias("day_of_week"), F.hour(ts).cast("int").alias("hour"),
        "transaction_id").agg(F.sum("line_total").alias("_rev"))
    agg = per_txn.groupBy("store_id", "day_of_week", "hour").agg(
        F.count(F.col("transaction_id")).alias("transactions"), F.sum("_rev").alias("revenue"))
    return agg.withColumn("avg_ticket", safe_div(F.col("revenue"), F.col("transactions")))


def basket_stats_daily(sales: DataFrame) -> DataFrame:
    """Chain-wide tickets per day: count, lines, items, average lines and ticket, largest ticket."""
    per_txn = _dated(sales).groupBy("sale_date", "transaction_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_items"),
        F.sum("line_total").alias("_ticket"))
    agg = per_txn.groupBy("sale_date").agg(
        F.count(F.col("transaction_id")).alias("transactions"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_items").cast("bigint").alias("items"),
        F.sum("_ticket").alias("_revenue"),
        F.max("_ticket").alias("max_ticket"))
    return agg.select("sale_date", "transactions", "lines", "items",
                      safe_div(F.col("lines").cast("double"), F.col("transactions")).alias("avg_lines"),
                      safe_div(F.col("_revenue"), F.col("transactions")).alias("avg_ticket"),
                      "max_ticket")


def customization_rates(sales: DataFrame) -> DataFrame:
    """How often each item is ordered without rice or with extra sauce, and its usual spice level."""
    s = sales.where(F.col("product_id").isNotNull())
    rates = s.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("customization_no_rice").cast("double")).alias("no_rice_rate"),
        F.avg(F.col("customization_extra_sauce").cast("double")).alias("extra_sauce_rate"))
    spice = (s.where(F.col("customization_spice_level").isNotNull())
             .groupBy("product_id", "customization_spice_level").agg(F.count(F.lit(1)).alias("_n")))
    top = top_k(spice, ["product_id"], [F.desc("_n"), F.asc("customization_spice_level")], 1).select(
        "product_id", F.col("customization_spice_level").alias("top_spice_level"))
    return rates.join(top, "product_id", "left")


def weekday_holiday_revenue(branch: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average daily branch revenue on weekdays, weekends and public holidays."""
    d = dim_date.select("date", "is_holiday", "is_weekend")
    day_type = (F.when(F.coalesce(F.col("is_holiday"), F.lit(False)), F.lit("holiday"))
                .when(F.coalesce(F.col("is_weekend"), F.lit(False)), F.lit("weekend"))
                .otherwise(F.lit("weekday")))
    j = branch.join(d, "date").withColumn("day_type", day_type)
    agg = j.groupBy("store_id", "day_type").agg(F.count(F.lit(1)).alias("days"), F.sum("tot_rev").alias("revenue"))
    return agg.withColumn("avg_daily_revenue", F.col("revenue") / F.col("days"))


def rolling_7day_store_revenue(branch: DataFrame) -> DataFrame:
    """Seven-day rolling revenue per branch and its change against the seven days before."""
    day = F.unix_date(F.col("date"))
    w = Window.partitionBy("store_id").orderBy(day)
    cur = F.sum("tot_rev").over(w.rangeBetween(-6, 0))
    prev = F.sum("tot_rev").over(w.rangeBetween(-13, -7))
    return branch.select("store_id", "date", "tot_rev", cur.alias("rev_7d"), prev.alias("rev_prev_7d")) \
        .withColumn("wow_change", F.col("rev_7d") - F.col("rev_prev_7d"))


def revenue_yoy_same_weekday(branch: DataFrame) -> DataFrame:
    """Daily branch revenue against the same weekday 52 weeks (364 days) earlier."""
    cur = branch.select("store_id", "date", "tot_rev")
    ly = branch.select("store_id", F.date_add(F.col("date"), 364).alias("date"),
                       F.col("tot_rev").alias("tot_rev_ly"))
    j = cur.join(ly, ["store_id", "date"])
    return j.withColumn("yoy_ratio", safe_div(F.col("tot_rev"), F.col("tot_rev_ly")))


def revenue_by_weather(branch: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Average daily branch revenue per weather condition, with the share of rainy days."""
    d = dim_date.select("date", "weather_description", "precipitation_mm")
    j = branch.join(d, "date")
    rainy = F.when(F.col("precipitation_mm") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    agg = j.groupBy("store_id", "weather_description").agg(
        F.count(F.lit(1)).alias("days"), F.sum("tot_rev").alias("total_revenue"), F.avg(rainy).alias("rainy_share"))
    return agg.select("store_id", "weather_description", "days", "total_revenue",
                      (F.col("total_revenue") / F.col("days")).alias("avg_daily_revenue"), "rainy_share")


SES_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("tot_rev", T.DoubleType()), T.StructField("level", T.DoubleType()),
])


def ses_daily_revenue_smoothing(branch: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily revenue per branch: the next day's forecast.

    ``level = alpha * tot_rev + (1 - alpha) * previous level``, starting at the
    first day's revenue. The recursion runs per branch in a grouped pandas
    function; a branch's series has one row per calendar day, so its size is
    bounded by the calendar, not by the sales volume.
    """
    def smooth(pdf):
        pdf = pdf.sort_values("date", kind="stable")
        pdf["level"] = pdf["tot_rev"].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        return pdf[["store_id", "date", "tot_rev", "level"]]

    return branch.select("store_id", "date", "tot_rev").groupBy("store_id").applyInPandas(smooth, SES_SCHEMA)


def profit_margin_vs_fixed_rate(sales: DataFrame, dim_products: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Monthly profit per branch from product margins against the fixed-rate estimate."""
    s = sales.where(F.col("transaction_datetime").isNotNull())
    pre = s.groupBy("store_id", month_start(F.col("transaction_datetime")).alias("month"), "product_id").agg(
        F.sum("line_total").alias("_rev"), F.sum("quantity").alias("_qty"), F.count(F.lit(1)).alias("_n"))
    st = dim_stores.select("store_id", "fixed_profit_rate")
    pr = dim_products.select("product_id", "gross_profit", F.lit(True).alias("_known"))
    j = pre.join(st, "store_id").join(pr, "product_id", "left")
    agg = j.groupBy("store_id", "month", "fixed_profit_rate").agg(
        F.sum("_rev").alias("revenue"),
        F.sum(F.when(F.col("_known"), F.col("_qty") * F.col("gross_profit"))).alias("margin_profit"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("unmatched_lines"))
    fixed = F.col("revenue") * F.col("fixed_profit_rate")
    return agg.select("store_id", "month", "revenue", "margin_profit", "unmatched_lines",
                      fixed.alias("fixed_rate_profit"), (F.col("margin_profit") - fixed).alias("gap"))


def header_line_reconciliation(headers: DataFrame, lines: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Sales whose header total disagrees with the sum of their lines.

    Both sides are reduced to one row per transaction id before the join.
    """
    t = F.col("total_amount")
    h = headers.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(t.isNull()).alias("_nulls"),
        F.min(t).alias("_min"), F.max(t).alias("_max"))
    l = lines.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.sum("line_total").alias("lines_total"))
    j = h.join(l, "transaction_id")
    agree = (F.col("_nulls") == F.col("_n")) | ((F.col("_nulls") == 0) & (F.col("_min") == F.col("_max")))
    header_total = F.when(agree & (F.col("_nulls") == 0), F.col("_min"))
    lt = F.col("lines_total")
    status = (F.when(~agree, F.lit("ambiguous_header"))
              .when(header_total.isNull(), F.lit("null_total"))
              .when(lt.isNull() | (F.abs(lt - header_total) > tolerance), F.lit("mismatch")))
    out = j.select("transaction_id", header_total.alias("header_total"), "lines_total", status.alias("status"))
    return out.where(F.col("status").isNotNull())


def orphan_sales_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Counts and amounts of sale lines without a header and headers without lines."""
    h_ids = headers.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    l_ids = lines.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()

    def summary(df: DataFrame, kind: str, amount: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount")).select(
            F.lit(kind).alias("kind"), "rows", "amount")

    return (
        summary(lines.join(h_ids, "transaction_id", "left_anti")
                .where(F.col("transaction_id").isNotNull()), "line_without_header", "line_total")
        .unionByName(summary(lines.where(F.col("transaction_id").isNull()), "line_null_id", "line_total"))
        .unionByName(summary(headers.join(l_ids, "transaction_id", "left_anti")
                             .where(F.col("transaction_id").isNotNull()), "header_without_line", "total_amount"))
        .unionByName(summary(headers.where(F.col("transaction_id").isNull()), "header_null_id", "total_amount"))
    )


def rate_history(stores: DataFrame) -> DataFrame:
    """``store_id, created_at, rate``: profit rates by the time from which they apply; NULL where rows of one time disagree."""
    rate = F.col("fixed_profit_rate")
    agree = (F.count(rate) == F.count("*")) & (F.min(rate) == F.max(rate))
    return stores.where(F.col("store_id").isNotNull() & F.col("created_at").isNotNull()).groupBy("store_id", "created_at").agg(
        F.when(agree, F.min(rate)).alias("rate"))


def profit_at_historic_rates(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly revenue and profit per branch, each sale at the profit rate in force when it happened."""
    dated = sales.where(F.col("store_id").isNotNull() & F.col("transaction_datetime").isNotNull()).select(
        "store_id", "transaction_datetime", "line_total")
    rated = in_force(dated, rate_history(stores), "store_id", "transaction_datetime", "created_at", "rate")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return rated.groupBy("store_id", month_start(F.col("transaction_datetime")).alias("month")).agg(
        total("line_total").alias("revenue"), total(F.col("line_total") * F.col("rate")).alias("profit"),
        total(F.when(F.col("rate").isNull(), F.col("line_total"))).alias("unrated_revenue"))


#: Ledger types that cost a branch stock, and the column that sums each.
STOCK_COSTS = {"usage": "food_cost", "waste": "waste_cost", "adjustment": "adjustment_cost"}


def branch_profit_and_loss(sales: DataFrame, movements: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Monthly revenue of each branch against the stock it used up, threw away and lost."""
    kind = F.col("transaction_type")
    revenue = sales.where(F.col("transaction_datetime").isNotNull()).groupBy(
        "store_id", month_start(F.col("transaction_datetime")).alias("month")).agg(F.sum("line_total").alias("revenue"))
    costs = movements.where(kind.isin(*STOCK_COSTS) & F.col("transaction_date").isNotNull()).groupBy(
        "store_id", month_start(F.col("transaction_date")).alias("month")).agg(
        *((-F.sum(F.when(kind == k, F.col("transaction_value")))).alias(c) for k, c in STOCK_COSTS.items()))
    columns = ["revenue", *STOCK_COSTS.values()]
    both = revenue.join(costs, ["store_id", "month"], "full").join(dim_stores.select("store_id"), "store_id", "left_semi")
    both = both.select("store_id", "month", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in columns))
    gross = F.col("revenue") - F.col("food_cost") - F.col("waste_cost") - F.col("adjustment_cost")
    return both.withColumns({"gross_profit": gross, "food_cost_pct": safe_div(F.col("food_cost"), F.col("revenue")) * 100})


#: Weeks that a day is held against, and how many of them the report must have.
USUAL_WEEKS, LEAST_WEEKS = 8, 4


def revenue_anomaly_days(branch_revenue: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Days on which a branch's revenue is far from the median of the same weekday in the weeks before."""
    day = F.datediff("date", F.lit(dt.date(1970, 1, 1)))
    same_weekday = Window.partitionBy("store_id", F.pmod(day, F.lit(7))).orderBy(day).rangeBetween(-7 * USUAL_WEEKS, -7)
    before = branch_revenue.select("store_id", "date", "tot_rev", F.sort_array(F.collect_list("tot_rev").over(same_weekday)).alias("_before"))
    n = F.size("_before")
    middle = lambda i: F.get("_before", F.floor(i / 2).cast("int"))
    rated = before.where(n >= LEAST_WEEKS).withColumn("usual_rev", (middle(n - 1) + middle(n)) / 2).where("usual_rev > 0")
    rated = rated.withColumn("ratio", F.col("tot_rev") / F.col("usual_rev"))
    kind = F.when(F.col("ratio") < low, "low").when(F.col("ratio") > high, "high")
    return rated.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "store_id", "date", "tot_rev", "usual_rev", "ratio", "kind")
