"""The layers of the warehouse built lazily from a folder of landed exports.

``Warehouse(spark, source_dir)`` exposes each bronze, silver and gold dataset
as a DataFrame. Nothing runs until a result is written or collected; each
dataset is defined once per instance, so reports that share an input share
its plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from kaiten.plans import bronze as B
from kaiten.plans import gold as G
from kaiten.plans import silver as S
from kaiten.schemas import DEFAULT_NULL_TOKENS, EXPORTS, OPTIONAL_EXPORT_SCHEMAS
from kaiten.session import resolve_as_of
from kaiten.sources.catalogue import read
from kaiten.sources.exports import export_state, has_export, read_export


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
                 null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS,
                 bronze_tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.null_tokens = null_tokens
        self._as_of = as_of
        self._bronze: dict[str, DataFrame] = dict(bronze_tables or {})

    # -- bronze ---------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_export(self.spark, self.source_dir, name)

    def tagged(self, name: str) -> DataFrame:
        return B.tag_rows(self.raw(name), name, self.null_tokens)

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            if name in OPTIONAL_EXPORT_SCHEMAS and not has_export(self.spark, self.source_dir, name):
                self._bronze[name] = self.spark.createDataFrame([], OPTIONAL_EXPORT_SCHEMAS[name])
            else:
                self._bronze[name] = B.bronze_form(self.raw(name), name, self.null_tokens)
        return self._bronze[name]

    @cached_property
    def as_of(self) -> dt.datetime:
        return resolve_as_of(self.spark, self.raw("calendar"), self._as_of)

    # -- silver ---------------------------------------------------------------
    @cached_property
    def dim_stores(self) -> DataFrame:
        return S.dim_stores(self.bronze("stores"), self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return S.dim_products(self.bronze("products"), self.as_of)

    @cached_property
    def dim_ingredients(self) -> DataFrame:
        return S.dim_ingredients(self.bronze("ingredients"), self.as_of)

    @cached_property
    def dim_batches(self) -> DataFrame:
        return S.dim_batches(self.bronze("inventory_batches"), self.as_of)

    @cached_property
    def dim_recipes(self) -> DataFrame:
        return S.dim_recipes(self.bronze("recipes"), self.as_of)

    @cached_property
    def dim_suppliers(self) -> DataFrame:
        return S.dim_suppliers(self.bronze("suppliers"), self.as_of)

    @cached_property
    def dim_date(self) -> DataFrame:
        return S.dim_date(self.bronze("calendar"))

    @cached_property
    def fact_sales_transactions(self) -> DataFrame:
        return S.fact_sales_transactions(self.bronze("pos_transactions"),
                                         self.bronze("pos_transaction_lines"), self.as_of)

    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact without audit columns (for reports)."""
        return S.sales_lines(self.bronze("pos_transactions"), self.bronze("pos_transaction_lines"))

    @cached_property
    def fact_purchase_orders(self) -> DataFrame:
        return S.fact_purchase_orders(self.bronze("purchase_orders"),
                                      self.bronze("purchase_order_lines"), self.as_of)

    @cached_property
    def fact_inventory_transactions(self) -> DataFrame:
        return S.fact_inventory_transactions(self.bronze("inventory_ledger"), self.as_of)

    @cached_property
    def fact_waste_tracking(self) -> DataFrame:
        return S.fact_waste_tracking(self.bronze("waste_tracking"), self.as_of)

    @cached_property
    def bridge_recipes_ingredients(self) -> DataFrame:
        return S.bridge_recipes_ingredients(self.bronze("recipe_ingredients"), self.as_of)

    # -- gold -----------------------------------------------------------------
    @cached_property
    def branch_revenue(self) -> DataFrame:
        return G.branch_revenue(self.dim_date, self.dim_stores, self.sales)

    @cached_property
    def waste_metrics(self) -> DataFrame:
        return G.waste_metrics(self.dim_date, self.dim_stores, self.dim_ingredients,
                               self.fact_inventory_transactions, self.as_of)

    def expiry_metrics(self, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
        return G.expiry_metrics(self.dim_date, self.dim_stores, self.dim_ingredients, self.dim_batches,
                                self.as_of, date_from, date_to)

    @cached_property
    def stock_levels(self) -> DataFrame:
        return G.stock_level_metrics_view(self.dim_batches, self.dim_stores, self.dim_ingredients)

    SILVER = ("dim_stores", "dim_products", "dim_ingredients", "dim_batches", "dim_recipes",
              "dim_suppliers", "dim_date", "fact_sales_transactions", "fact_purchase_orders",
              "fact_inventory_transactions", "fact_waste_tracking", "bridge_recipes_ingredients")

    def silver(self, name: str) -> DataFrame:
        return getattr(self, name)

    GOLD = ("brcs_rev_prf_view", "tot_rev_prf_view", "waste_cost_metrics_view", "waste_costs_daily_view",
            "waste_costs_ingredient_daily_view", "waste_costs_category_daily_view",
            "waste_costs_branch_daily_view", "expiry_cost_metrics_view", "stock_level_metrics_view")

    def gold(self, name: str) -> DataFrame:
        if name == "brcs_rev_prf_view":
            return self.branch_revenue.orderBy("date", "store_id")
        if name == "tot_rev_prf_view":
            return G.tot_rev_prf_view(self.branch_revenue)
        if name == "waste_cost_metrics_view":
            return self.waste_metrics.orderBy("waste_date", "store_id", F.col("category").asc_nulls_last(), "ingredient_id")
        if name == "waste_costs_daily_view":
            return G.waste_costs_daily_view(self.waste_metrics)
        if name == "waste_costs_ingredient_daily_view":
            return G.waste_costs_ingredient_daily_view(self.waste_metrics)
        if name == "waste_costs_category_daily_view":
            return G.waste_costs_category_daily_view(self.waste_metrics)
        if name == "waste_costs_branch_daily_view":
            return G.waste_costs_branch_daily_view(self.waste_metrics)
        if name == "expiry_cost_metrics_view":
            return self.expiry_metrics().orderBy("snapshot_date", "store_id", F.col("category").asc_nulls_last(), "ingredient_id")
        if name == "stock_level_metrics_view":
            return self.stock_levels
        raise KeyError(name)


class ReportWarehouse(Warehouse):
    """A warehouse for reports: sales come from the published fact while it matches the exports.

    That saves each report the join of all sale headers and lines. If the exports have
    changed since, or nobody has published the fact, sales are built from the exports.
    """

    @cached_property
    def sales(self) -> DataFrame:
        stored = read(self.spark, "silver.fact_sales_transactions", export_state(self.spark, self.source_dir, EXPORTS))
        return super().sales if stored is None else stored.drop("processed_at", "dw_date")
