"""Declared schemas of the chain's twelve exports and the rules the load applies.

The exports land as typed tables (or as CSV files, see ``kaiten.sources.csv_landing``).
Column order matters: CSV files bind columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "stores": _schema(
        ("store_id", S), ("store_name", S), ("address", S), ("suburb", S), ("city", S), ("state", S),
        ("postcode", L), ("phone", S), ("manager_name", S), ("opening_date", DT), ("store_config", S),
        ("created_at", TS), ("is_active", B), ("fixed_profit_rate", D),
    ),
    "ingredients": _schema(
        ("ingredient_id", S), ("ingredient_name", S), ("category", S), ("unit_of_measure", S),
        ("cost_per_unit", D), ("supplier_id", S), ("shelf_life_days", L), ("minimum_stock_level", L),
        ("maximum_stock_level", L), ("is_perishable", B), ("storage_requirements", S), ("created_at", TS),
        ("is_active", B), ("expiry_countdown_days", L),
    ),
    "products": _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("cost_price", D), ("selling_price", D),
        ("prep_time_minutes", L), ("is_available", B), ("product_details", S), ("created_at", TS),
        ("updated_at", TS),
    ),
    "recipes": _schema(
        ("recipe_id", S), ("product_id", S), ("recipe_name", S), ("version", L), ("instructions", S),
        ("prep_time_minutes", L), ("serving_size", L), ("created_at", TS), ("is_active", B),
    ),
    "recipe_ingredients": _schema(
        ("recipe_ingredient_id", S), ("recipe_id", S), ("ingredient_id", S), ("quantity_required", D),
        ("unit_of_measure", S), ("is_optional", B), ("notes", S), ("created_at", TS),
    ),
    "calendar": _schema(
        ("date", DT), ("date_display", S), ("year", I), ("quarter", I), ("month", I), ("month_name", S),
        ("month_abbr", S), ("day_of_week", I), ("day_of_week_name", S), ("day_of_week_abbr", S),
        ("season", S), ("is_weekend", B), ("is_holiday", B), ("holiday_name", S), ("is_business_day", B),
        ("is_today", B), ("is_current_month", B), ("is_current_quarter", B), ("is_current_year", B),
        ("days_from_today", L), ("weather", S),
    ),
    "pos_transactions": _schema(
        ("transaction_id", S), ("store_id", S), ("staff_id", S), ("transaction_datetime", TS),
        ("total_amount", D), ("tax_amount", D), ("payment_info", S), ("order_source", S), ("created_at", TS),
    ),
    "pos_transaction_lines": _schema(
        ("transaction_id", S), ("product_id", S), ("quantity", L), ("unit_price", D), ("line_total", D),
        ("customization", S), ("preparation_notes", S), ("created_at", TS),
    ),
    "purchase_orders": _schema(
        ("purchase_order_id", S), ("store_id", S), ("supplier_id", S), ("order_date", TS),
        ("expected_delivery_date", DT), ("status", S), ("total_amount", D), ("created_by", S),
        ("created_at", TS),
    ),
    "purchase_order_lines": _schema(
        ("purchase_order_line_id", S), ("purchase_order_id", S), ("ingredient_id", S),
        ("quantity_ordered", L), ("unit_cost", D), ("line_total", D), ("quantity_received", L),
        ("received_date", DT), ("created_at", TS),
    ),
    "inventory_batches": _schema(
        ("batch_id", S), ("store_id", S), ("ingredient_id", S), ("quantity_received", L),
        ("quantity_remaining", D), ("cost_per_unit", D), ("received_date", DT), ("expiry_date", DT),
        ("supplier_batch_number", S), ("status", S), ("created_at", DT),
    ),
    "inventory_ledger": _schema(
        ("ledger_id", S), ("store_id", S), ("ingredient_id", S), ("batch_id", S), ("transaction_type", S),
        ("quantity_change", D), ("quantity_after", D), ("unit_cost", D), ("reference_id", S),
        ("transaction_date", DT), ("created_at", DT),
    ),
}

# Optional exports: the supplier master and a dedicated waste-tracking export.  The
# silver layer builds them when they are delivered and writes them empty otherwise.
OPTIONAL_EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _schema(
        ("supplier_id", S), ("supplier_name", S), ("supplier_type", S), ("contact_person", S), ("phone", S),
        ("email", S), ("address", S), ("payment_terms", S), ("delivery_days", S), ("specialties", S),
        ("is_active", B), ("created_at", TS),
    ),
    "waste_tracking": _schema(
        ("waste_id", S), ("store_id", S), ("ingredient_id", S), ("batch_id", S), ("waste_date", DT),
        ("quantity_wasted", D), ("unit_cost", D), ("total_cost", D), ("waste_reason", S), ("reported_by", S),
    ),
}

EXPORTS: tuple[str, ...] = tuple(EXPORT_SCHEMAS)

# Text columns that carry JSON documents; the load parses them into VARIANT values.
JSON_COLUMNS: dict[str, tuple[str, ...]] = {
    "stores": ("store_config",),
    "products": ("product_details",),
    "pos_transactions": ("payment_info",),
    "pos_transaction_lines": ("customization",),
    "calendar": ("weather",),
    "suppliers": ("delivery_days", "specialties"),
}

# Calendar width limits: characters for text columns, decimal digits for integers.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "calendar": {
        "date_display": 20, "month_name": 20, "month_abbr": 3, "day_of_week_name": 20,
        "day_of_week_abbr": 3, "season": 10, "holiday_name": 100,
    },
}
DIGIT_LIMITS: dict[str, dict[str, int]] = {
    "calendar": {"year": 4, "quarter": 1, "month": 2, "day_of_week": 1},
}

# Spellings of a missing value in the exports' text columns (exact, case-sensitive).
DEFAULT_NULL_TOKENS: tuple[str, ...] = ("", "null")


def schema_of(name: str) -> T.StructType:
    if name in EXPORT_SCHEMAS:
        return EXPORT_SCHEMAS[name]
    return OPTIONAL_EXPORT_SCHEMAS[name]


def text_columns(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields if isinstance(f.dataType, T.StringType)]
