"""Silver layer: deduplicated dimensions and cleaned facts.

Each builder takes bronze DataFrames and the run's ``as_of`` instant and returns
a DataFrame; none reads another silver table, so they can be built in any
order. Dimensions keep the newest row per key (``latest_per_key``); facts keep
every row that has its required keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kaiten.functions.columns import (
    audit_columns, json_bool, json_double, json_text, json_whole, safe_div,
)
from kaiten.functions.phones import phone_format
from kaiten.operators.dedupe import latest_per_key
from kaiten.schemas import OPTIONAL_EXPORT_SCHEMAS


def _with_audit(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    return df.withColumns(audit_columns(as_of))


def dim_stores(stores: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active branches, newest row per store, with a display name, phone and settings.

    The active filter runs before the dedupe, so a newer inactive row leaves
    the latest older active row in place.
    """
    live = stores.where(F.col("is_active") & F.col("store_id").isNotNull())
    s = latest_per_key(live, ["store_id"], "created_at")
    cfg = F.col("store_config")
    return _with_audit(s.select(
        "store_id", "store_name",
        F.concat(F.col("store_name"), F.lit(" "), F.col("city")).alias("unique_name"),
        "address", "suburb", "city", "state", "postcode",
        phone_format(F.col("phone")).alias("phone"),
        "manager_name", "opening_date",
        json_text(cfg, "$.profile").alias("store_profile"),
        json_whole(cfg, "$.seating_capacity").alias("seating_capacity"),
        json_double(cfg, "$.waste_rate").alias("waste_rate"),
        "fixed_profit_rate",
    ), as_of)


def normalize_phones(stores: DataFrame) -> DataFrame:
    """Every store row with its phone as loaded and in national format."""
    return stores.select("store_id", F.col("phone").alias("phone_raw"),
                         phone_format(F.col("phone")).alias("phone"))


def gross_profit(selling: Column, cost: Column) -> Column:
    return F.coalesce(selling - cost, F.lit(0.0))


def dim_products(products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Newest version of each menu item by ``updated_at``, with margin and nutrition."""
    p = latest_per_key(products.where(F.col("product_id").isNotNull()), ["product_id"], "updated_at")
    gp = gross_profit(F.col("selling_price"), F.col("cost_price"))
    det = F.col("product_details")
    return _with_audit(p.select(
        "product_id", "product_name", "category", "cost_price", "selling_price",
        gp.alias("gross_profit"),
        F.round(safe_div(gp, F.col("selling_price")) * 100, 2).alias("profit_margin_pct"),
        "prep_time_minutes",
        json_whole(det, "$.nutritional_info.calories").alias("calories"),
        json_double(det, "$.nutritional_info.carbs").alias("carbs"),
        json_double(det, "$.nutritional_info.protein").alias("protein"),
        json_whole(det, "$.spice_level").alias("spice_level"),
        json_double(det, "$.popularity_score").alias("popularity_score"),
    ), as_of)


def dim_ingredients(ingredients: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active ingredients, newest row each, with stock limits and expiry countdown."""
    live = ingredients.where(F.col("is_active") & F.col("ingredient_id").isNotNull())
    i = latest_per_key(live, ["ingredient_id"], "created_at")
    return _with_audit(i.select(
        "ingredient_id", "ingredient_name", "category", "unit_of_measure", "cost_per_unit",
        "supplier_id", "shelf_life_days", "minimum_stock_level", "maximum_stock_level",
        "is_perishable", "storage_requirements", "expiry_countdown_days",
    ), as_of)


def dim_batches(batches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The newest snapshot of every stock batch, whatever its status."""
    b = latest_per_key(batches.where(F.col("batch_id").isNotNull()), ["batch_id"], "created_at")
    return _with_audit(b.select(
        "batch_id", "store_id", "ingredient_id", "quantity_received", "quantity_remaining",
        "cost_per_unit", "received_date", "expiry_date", "status",
    ), as_of)


def dim_recipes(recipes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The newest row per recipe with its product and full instructions."""
    r = latest_per_key(recipes.where(F.col("recipe_id").isNotNull()), ["recipe_id"], "created_at")
    return _with_audit(r.select("recipe_id", "product_id", "recipe_name", "version", "instructions"), as_of)


def dim_suppliers(suppliers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active suppliers, newest row each, with normalized phone."""
    live = suppliers.where(F.col("is_active") & F.col("supplier_id").isNotNull())
    s = latest_per_key(live, ["supplier_id"], "created_at")
    return _with_audit(s.select(
        "supplier_id", "supplier_name", "supplier_type", "contact_person",
        phone_format(F.col("phone")).alias("phone"), "email", "address",
    ), as_of)


def fact_inventory_transactions(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stock movements with their signed value; repeated rows stay."""
    f = ledger.where(F.col("ledger_id").isNotNull() & F.col("transaction_date").isNotNull())
    return _with_audit(f.select(
        "ledger_id", "store_id", "ingredient_id", "batch_id", "transaction_type",
        "quantity_change", "quantity_after", "unit_cost",
        (F.col("quantity_change") * F.col("unit_cost")).alias("transaction_value"),
        "transaction_date",
    ), as_of)


HEADER_COLUMNS = ("transaction_id", "store_id", "staff_id", "transaction_datetime", "total_amount",
                  "tax_amount", "order_source", "payment_info")
LINE_COLUMNS = ("transaction_id", "product_id", "quantity", "unit_price", "line_total",
                "preparation_notes", "customization")


def project_sales(joined: DataFrame, *keep: str) -> DataFrame:
    """The sales fact's columns from joined header and line columns (plus ``keep``)."""
    line_tax = F.col("tax_amount") * safe_div(F.col("line_total"), F.col("total_amount"))
    cust, pay = F.col("customization"), F.col("payment_info")
    return joined.select(
        "transaction_id", "store_id", "staff_id", "product_id", "transaction_datetime",
        "quantity", "unit_price", "line_total",
        line_tax.alias("line_tax"),
        (F.col("line_total") + line_tax).alias("line_total_with_tax"),
        "order_source", "preparation_notes",
        json_text(cust, "$.spice_level").alias("customization_spice_level"),
        json_bool(cust, "$.no_rice").alias("customization_no_rice"),
        json_bool(cust, "$.extra_sauce").alias("customization_extra_sauce"),
        json_text(pay, "$.method").alias("payment_method"),
        json_text(pay, "$.card_type").alias("payment_card_type"),
        json_text(pay, "$.mobile_pay_provider").alias("payment_mobile_provider"),
        *keep,
    )


def sales_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Sale lines joined to their headers, without audit columns.

    An inner equi-join on a non-NULL ``transaction_id``: repeated headers or
    lines multiply, orphans on either side vanish. Tax is spread over lines
    by their share of the header total.
    """
    t = headers.where(F.col("transaction_id").isNotNull()).select(*HEADER_COLUMNS)
    l = lines.where(F.col("transaction_id").isNotNull()).select(*LINE_COLUMNS)
    return project_sales(t.join(l, "transaction_id", "inner"))


def fact_sales_transactions(headers: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per matched sale line, with allocated tax and JSON fields."""
    return _with_audit(sales_lines(headers, lines), as_of)


def fact_purchase_orders(orders: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per ordered line (or one per order without lines), with delivery status."""
    po = orders.where(F.col("purchase_order_id").isNotNull()).select(
        "purchase_order_id", "store_id", "supplier_id", "order_date", "expected_delivery_date", "status")
    pol = lines.select(
        "purchase_order_line_id", "purchase_order_id", "ingredient_id", "quantity_ordered",
        "quantity_received", "unit_cost", "line_total", "received_date")
    j = po.join(pol, "purchase_order_id", "left")
    received, expected = F.col("received_date"), F.col("expected_delivery_date")
    variance = F.datediff(F.coalesce(received, F.lit(as_of.date())), expected).cast("bigint")
    status = (F.when(received <= expected, F.lit("on_time"))
              .when(received.isNull(), F.lit("pending"))
              .otherwise(F.lit("late")))
    return _with_audit(j.select(
        "purchase_order_line_id", "purchase_order_id", "store_id", "supplier_id", "ingredient_id",
        "quantity_ordered", "quantity_received", "unit_cost", "line_total", "order_date",
        "expected_delivery_date", "received_date",
        variance.alias("days_variance"), status.alias("delivery_status"), "status",
    ), as_of)


def fact_waste_tracking(waste: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Waste events from the dedicated waste-tracking export, with reasons and reporters."""
    f = waste.where(F.col("waste_id").isNotNull() & F.col("waste_date").isNotNull())
    cols = [f_.name for f_ in OPTIONAL_EXPORT_SCHEMAS["waste_tracking"].fields]
    return _with_audit(f.select(*cols), as_of)


def bridge_recipes_ingredients(recipe_ingredients: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recipe-to-ingredient bridge; repeated rows stay."""
    b = recipe_ingredients.where(F.col("recipe_ingredient_id").isNotNull())
    return _with_audit(b.select(
        "recipe_ingredient_id", "recipe_id", "ingredient_id", "quantity_required",
        "unit_of_measure", "is_optional", "notes",
    ), as_of)


# Weather codes of the calendar's weather JSON and their labels, in code order.
WEATHER_LABELS: dict[int, str] = {
    0: "clear sky", 1: "mainly clear", 2: "partly cloudy", 3: "overcast",
    45: "fog", 48: "depositing rime fog",
    51: "light drizzle", 53: "moderate drizzle", 55: "dense drizzle",
    61: "slight rain", 63: "moderate rain", 65: "heavy rain",
    71: "slight snow", 73: "moderate snow", 75: "heavy snow",
    80: "slight rain showers", 81: "moderate rain showers", 82: "violent rain showers",
    95: "thunderstorm", 96: "thunderstorm with slight hail", 99: "thunderstorm with heavy hail",
}


def weather_description(code: Column) -> Column:
    labels = F.create_map(*[x for k, v in WEATHER_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.when(code.isNotNull(), labels[code]), F.lit("unknown"))


CALENDAR_COLUMNS = (
    "date", "date_display", "year", "quarter", "month", "month_name", "month_abbr", "day_of_week",
    "day_of_week_name", "day_of_week_abbr", "season", "is_weekend", "is_holiday", "holiday_name",
    "is_business_day", "is_today", "is_current_month", "is_current_quarter", "is_current_year",
    "days_from_today",
)


def checked_unique_date(calendar: DataFrame) -> DataFrame:
    """The calendar with its ``date`` guarded: a NULL or repeated date fails the job.

    The check is part of the plan (``raise_error`` on a per-date count), so it
    runs on the executors wherever the calendar is read.
    """
    from pyspark.sql import Window
    n = F.count(F.lit(1)).over(Window.partitionBy("date"))
    guarded = (F.when(F.col("date").isNull(), F.raise_error(F.lit("calendar has a NULL date")))
               .when(n > 1, F.raise_error(F.concat(F.lit("calendar repeats date "),
                                                   F.col("date").cast("string"))))
               .otherwise(F.col("date")))
    return calendar.withColumn("date", guarded.cast("date"))


def dim_date(calendar: DataFrame) -> DataFrame:
    """Every calendar day with its flags, temperatures, rain and a weather label."""
    c = checked_unique_date(calendar)
    w = F.col("weather")
    code = json_whole(w, "$.weather_code")
    return c.select(
        *CALENDAR_COLUMNS,
        json_double(w, "$.temp_max_c").alias("max_temp"),
        json_double(w, "$.temp_min_c").alias("min_temp"),
        json_double(w, "$.temp_mean_c").alias("mean_temp"),
        json_double(w, "$.precipitation_mm").alias("precipitation_mm"),
        weather_description(code).alias("weather_description"),
    )
