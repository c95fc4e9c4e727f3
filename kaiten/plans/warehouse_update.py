"""Bring the published warehouse up to date from newly delivered exports.

A full refresh stores every dataset once. An update writes only the rows that a
delivery adds or changes, next to the stored ones, and lets the published names read
both: a row of the update stands in for the stored rows with the same key. History
that the delivery does not touch is neither rewritten nor computed again.

Each update adds one join with its changed keys to every read, until the next full
refresh stores all datasets anew.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.operators.joins import grid
from kaiten.plans import gold as G
from kaiten.plans import silver as S
from kaiten.plans.pipeline import bronze_names, read_bronze, write_bronze
from kaiten.plans.warehouse import Warehouse
from kaiten.schemas import EXPORTS, OPTIONAL_EXPORT_SCHEMAS
from kaiten.sources.catalogue import stored_rows
from kaiten.sources.exports import has_export
from kaiten.sources.tables import read_table, write_table

#: Each dimension's export and key.
DIMENSIONS = {
    "dim_stores": ("stores", "store_id"), "dim_products": ("products", "product_id"),
    "dim_ingredients": ("ingredients", "ingredient_id"), "dim_batches": ("inventory_batches", "batch_id"),
    "dim_recipes": ("recipes", "recipe_id"), "dim_suppliers": ("suppliers", "supplier_id"),
}
#: Facts whose rows each come from one row of an export.
ROW_FACTS = {
    "fact_inventory_transactions": "inventory_ledger", "fact_waste_tracking": "waste_tracking",
    "bridge_recipes_ingredients": "recipe_ingredients",
}
WASTE_SUMS = ("waste_costs_daily_view", "waste_costs_ingredient_daily_view", "waste_costs_category_daily_view",
              "waste_costs_branch_daily_view")
#: The columns that ``dataset_totals`` sums; no dataset has two of them.
MEASURES = ("tot_rev", "tot_cost", "waste_cost", "line_total", "transaction_value")


class WarehouseUpdate:
    """One delivery on its way into the warehouse.

    ``queries`` holds the query of every published name and is changed as datasets
    are written under ``folder``. Nothing is visible to readers until it is published.
    """

    def __init__(self, spark: SparkSession, queries: dict[str, str], delivery_dir: str, folder: str, as_of: dt.datetime):
        self.spark, self.delivery_dir, self.folder, self.as_of = spark, delivery_dir, folder, as_of
        self.before, self.queries = dict(queries), dict(queries)

    def run(self) -> dict[str, str]:
        """Write the changes of all layers; returns the queries of the names that change."""
        self._bronze()
        self._calendar()
        for name, (export, key) in DIMENSIONS.items():
            self._dimension(name, export, key)
        for name, export in ROW_FACTS.items():
            self._add(f"silver.{name}", getattr(S, name)(self._new_export(export), self.as_of))
        self._sales()
        self._purchases()
        self._revenue()
        self._waste()
        self._expiry()
        stock = G.stock_level_metrics_view(*map(self._now, ("silver.dim_batches", "silver.dim_stores", "silver.dim_ingredients")))
        self.queries["gold.stock_level_metrics_view"] = stored_rows(self._write("gold.stock_level_metrics_view", stock))
        return {name: query for name, query in self.queries.items() if self.before.get(name) != query}

    # -- datasets and their parts ---------------------------------------------------
    def _before(self, name: str) -> DataFrame:
        return self.spark.sql(self.before[name])

    def _now(self, name: str) -> DataFrame:
        return self.spark.sql(self.queries[name])

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, *name.split("."))

    def _changed(self, name: str) -> DataFrame:
        """The rows that this update wrote for a dataset."""
        return read_table(self.spark, self._path(name))

    def _write(self, name: str, rows: DataFrame) -> str:
        write_table(rows, self._path(name))
        return self._path(name)

    def _add(self, name: str, rows: DataFrame) -> None:
        self.queries[name] = f"{self.before[name]} UNION ALL {stored_rows(self._write(name, rows))}"

    def _replace(self, name: str, rows: DataFrame, keys: list[str]) -> None:
        """``rows`` stand in for all stored rows with their keys."""
        path = self._write(name, rows)
        same = " AND ".join(f"stored.{k} <=> changed.{k}" for k in keys)
        self.queries[name] = (f"SELECT stored.* FROM ({self.before[name]}) AS stored LEFT ANTI JOIN parquet.`{path}` AS changed ON {same} "
                              f"UNION ALL {stored_rows(path)}")

    # -- bronze -----------------------------------------------------------------------
    def _bronze(self) -> None:
        self.delivered = [t for t in (*EXPORTS, *OPTIONAL_EXPORT_SCHEMAS) if has_export(self.spark, self.delivery_dir, t)]
        for t in self.delivered:
            write_bronze(self.spark, self.delivery_dir, self.folder, t)
        for name, query in bronze_names(self.folder, self.delivered).items():
            self.queries[name] = f"{self.before[name]} UNION ALL {query}" if name in self.before else query

    def _new_export(self, export: str) -> DataFrame:
        """The delivered rows of an export that load; none if it was not delivered."""
        if export in self.delivered:
            return read_bronze(self.spark, self.folder, export)
        if f"bronze.{export}" in self.before:
            return self._before(f"bronze.{export}").where("false")
        return self.spark.createDataFrame([], OPTIONAL_EXPORT_SCHEMAS[export])

    # -- silver -----------------------------------------------------------------------
    def _calendar(self) -> None:
        """The whole calendar again, as each date must be unique in all of it."""
        self.new_days = self._new_export("calendar").select("date")
        if "calendar" in self.delivered:
            self.queries["silver.dim_date"] = stored_rows(self._write("silver.dim_date", S.dim_date(self._now("bronze.calendar"))))

    def _dimension(self, name: str, export: str, key: str) -> None:
        """Rows that differ from the stored ones, among the keys that were delivered."""
        keys = self._new_export(export).select(key).distinct()
        versions = self._now(f"bronze.{export}") if f"bronze.{export}" in self.queries else self._new_export(export)
        rows = getattr(S, name)(versions.join(keys, key, "left_semi"), self.as_of)
        stored = self._before(f"silver.{name}")
        same = [rows[c].eqNullSafe(stored[c]) for c in rows.columns if c not in ("processed_at", "dw_date")]
        self._replace(f"silver.{name}", rows.join(stored, same, "left_anti"), [key])

    def _sales(self) -> None:
        """New headers with all lines, and stored headers with new lines."""
        headers, lines = self._new_export("pos_transactions"), self._new_export("pos_transaction_lines")
        added = S.fact_sales_transactions(headers, self._now("bronze.pos_transaction_lines"), self.as_of).unionByName(
            S.fact_sales_transactions(self._before("bronze.pos_transactions"), lines, self.as_of))
        self._add("silver.fact_sales_transactions", added)

    def _purchases(self) -> None:
        """All rows of the orders that are new or got new lines: an order without lines has a row that its first line replaces."""
        key = "purchase_order_id"
        touched = self._new_export("purchase_orders").select(key).union(self._new_export("purchase_order_lines").select(key)).distinct()
        orders, lines = (self._now(f"bronze.{t}").join(touched, key, "left_semi") for t in ("purchase_orders", "purchase_order_lines"))
        self._replace("silver.fact_purchase_orders", S.fact_purchase_orders(orders, lines, self.as_of), [key])

    # -- gold -------------------------------------------------------------------------
    def _touched(self, name: str, cells: list[DataFrame]) -> DataFrame:
        """The distinct report cells of several frames, stored, as they are used more than once."""
        return read_table(self.spark, self._write(f"touched.{name}", reduce(DataFrame.unionByName, cells).distinct()))

    def _days(self, cells: DataFrame, column: str) -> DataFrame:
        return self._now("silver.dim_date").join(cells.select(F.col(column).alias("date")).distinct(), "date", "left_semi")

    def _revenue(self) -> None:
        """Store-days with new sales, and all days of new or changed stores."""
        keys, day = ["date", "store_id"], F.to_date("transaction_datetime").alias("date")
        days, stores = self._now("silver.dim_date").select("date"), self._now("silver.dim_stores")
        cells = self._touched("revenue", [
            self._changed("silver.fact_sales_transactions").select(day, "store_id"),
            grid(days, self._changed("silver.dim_stores").select("store_id")), grid(self.new_days, stores.select("store_id"))])
        sales = self._now("silver.fact_sales_transactions").withColumn("date", day).join(cells, keys, "left_semi").drop("date")
        branch = G.branch_revenue(self._days(cells, "date"), stores, sales).join(cells, keys, "left_semi")
        self._replace("gold.brcs_rev_prf_view", branch.select(self._before("gold.brcs_rev_prf_view").columns), keys)
        touched = self._changed("gold.brcs_rev_prf_view").select("date").distinct()
        chain = G.chain_revenue(self._now("gold.brcs_rev_prf_view").join(touched, "date", "left_semi"))
        self._replace("gold.tot_rev_prf_view", chain, ["date"])

    def _waste(self) -> None:
        """Days, stores and ingredients with new waste, or with a new or changed name; then the sums of those days."""
        keys = ["transaction_date", "store_id", "ingredient_id"]
        waste = self._now("silver.fact_inventory_transactions").where("transaction_type = 'waste'")
        cells = self._touched("waste", [
            self._changed("silver.fact_inventory_transactions").where("transaction_type = 'waste'").select(keys),
            waste.join(self._changed("silver.dim_stores"), "store_id", "left_semi").select(keys),
            waste.join(self._changed("silver.dim_ingredients"), "ingredient_id", "left_semi").select(keys),
            waste.join(self.new_days, F.col("transaction_date") == F.col("date"), "left_semi").select(keys)])
        dimensions = map(self._now, ("silver.dim_date", "silver.dim_stores", "silver.dim_ingredients"))
        metrics = G.waste_metrics(*dimensions, waste.join(cells, keys, "left_semi"), self.as_of)
        self._replace("gold.waste_cost_metrics_view", metrics, ["waste_date", "store_id", "ingredient_id"])
        touched = self._changed("gold.waste_cost_metrics_view").select("waste_date").distinct()
        for name in WASTE_SUMS:
            sums = getattr(G, name)(self._now("gold.waste_cost_metrics_view").join(touched, "waste_date", "left_semi"))
            self._replace(f"gold.{name}", sums, ["waste_date"])

    def _expiry(self) -> None:
        """Days on which a new or changed batch is or was near its expiry, and all days of new or changed stores and ingredients."""
        keys = ["snapshot_date", "store_id", "ingredient_id"]
        dates, stores, ingredients, batches = (self._now(f"silver.{n}") for n in ("dim_date", "dim_stores", "dim_ingredients", "dim_batches"))
        changed = self._changed("silver.dim_batches")
        earlier = self._before("silver.dim_batches").join(changed, "batch_id", "left_semi")
        days, store_ids, ids = dates.select(F.col("date").alias("snapshot_date")), stores.select("store_id"), ingredients.select("ingredient_id")
        cells = self._touched("expiry", [
            G.near_expiry(dates, stores, ingredients, changed.unionByName(earlier)).select(keys),
            grid(days, self._changed("silver.dim_stores").select("store_id"), ids),
            grid(days, store_ids, self._changed("silver.dim_ingredients").select("ingredient_id")),
            grid(self.new_days.select(F.col("date").alias("snapshot_date")), store_ids, ids)])
        metrics = G.expiry_metrics(self._days(cells, "snapshot_date"), stores, ingredients, batches, self.as_of)
        columns = self._before("gold.expiry_cost_metrics_view").columns
        self._replace("gold.expiry_cost_metrics_view", metrics.join(cells, keys, "left_semi").select(columns), keys)


def dataset_totals(spark: SparkSession, queries: dict[str, str]) -> DataFrame:
    """``layer, dataset, row_count, total`` of every dataset of the warehouse.

    ``total`` sums the dataset's measure: 0 without values, NULL for datasets without a measure.
    """
    frames = []
    for layer, datasets in (("bronze", EXPORTS), ("silver", Warehouse.SILVER), ("gold", Warehouse.GOLD)):
        for name in datasets:
            rows = spark.sql(queries[f"{layer}.{name}"])
            measure = next((F.coalesce(F.sum(m), F.lit(0.0)) for m in MEASURES if m in rows.columns), F.lit(None).cast("double"))
            frames.append(rows.agg(F.count("*").alias("row_count"), measure.alias("total"))
                          .select(F.lit(layer).alias("layer"), F.lit(name).alias("dataset"), "row_count", "total"))
    return reduce(DataFrame.union, frames)
