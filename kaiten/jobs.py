"""Job entry points: each takes a Spark session and the folder of landed exports.

Every function here reads the exports under ``source_dir`` and returns the
DataFrame of one dataset or report. ``as_of`` fixes the audit clock; by
default it is the session's ``kaiten.as_of`` setting or the end of the
exported calendar, so reruns give identical results.

Silver datasets are stored and published under their names (``silver.dim_stores``, see
``kaiten.sources.catalogue``), and the stored rows are returned. ``warehouse_full_refresh``
publishes all layers at once; a single report is a temporary view of its session.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from kaiten.plans import baskets as _bk
from kaiten.plans import gold as _gold
from kaiten.plans import incremental as _inc
from kaiten.plans import inventory as _inv
from kaiten.plans import models as _models
from kaiten.plans import pipeline as _pipe
from kaiten.plans import purchasing as _pur
from kaiten.plans import quality as _q
from kaiten.plans import recall as _recall
from kaiten.plans import recipes as _rec
from kaiten.plans import sales as _sales
from kaiten.plans import sketches as _sk
from kaiten.plans import warehouse_update as _update
from kaiten.plans import waste as _waste
from kaiten.schemas import EXPORTS as _EXPORTS
from kaiten.schemas import OPTIONAL_EXPORT_SCHEMAS as _OPTIONAL
from kaiten.plans.warehouse import ReportWarehouse, Warehouse
from kaiten.session import job_folder, run_folder
from kaiten.sources import csv_landing as _csv
from kaiten.plans import audit as _audit
from kaiten.sources import catalogue as _cat
from kaiten.sources.exports import export_state as _export_state
from kaiten.sources.exports import landing_manifest as _manifest
from kaiten.sources.tables import read_table as _read_table
from kaiten.sources.tables import write_table as _write_table
from kaiten.streaming import jobs as _stream


def _wh(spark: SparkSession, source_dir: str, as_of: dt.datetime | None) -> Warehouse:
    return ReportWarehouse(spark, source_dir, as_of)


def _silver(spark: SparkSession, source_dir: str, as_of: dt.datetime | None, name: str) -> DataFrame:
    return _cat.replace(_wh(spark, source_dir, as_of).silver(name), f"silver.{name}", _export_state(spark, source_dir, _EXPORTS))


def _published(report: DataFrame, name: str) -> DataFrame:
    report.createOrReplaceTempView(name)
    return report


def _report(spark: SparkSession, source_dir: str, as_of: dt.datetime | None, name: str) -> DataFrame:
    return _published(_wh(spark, source_dir, as_of).gold(name), name)


# -- silver -------------------------------------------------------------------

def dim_stores(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "dim_stores")


def dim_products(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "dim_products")


def dim_ingredients(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "dim_ingredients")


def dim_batches(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "dim_batches")


def dim_recipes(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "dim_recipes")


def dim_suppliers(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Built from a ``suppliers`` export when one is delivered; empty otherwise."""
    return _silver(spark, source_dir, as_of, "dim_suppliers")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver(spark, source_dir, None, "dim_date")


def normalize_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    from kaiten.plans.silver import normalize_phones as _np
    return _np(_wh(spark, source_dir, None).bronze("stores"))


def fact_sales_transactions(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "fact_sales_transactions")


def fact_purchase_orders(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "fact_purchase_orders")


def fact_inventory_transactions(spark: SparkSession, source_dir: str,
                                as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "fact_inventory_transactions")


def fact_waste_tracking(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Built from a ``waste_tracking`` export when one is delivered; empty otherwise."""
    return _silver(spark, source_dir, as_of, "fact_waste_tracking")


def bridge_recipes_ingredients(spark: SparkSession, source_dir: str,
                               as_of: dt.datetime | None = None) -> DataFrame:
    return _silver(spark, source_dir, as_of, "bridge_recipes_ingredients")


# -- gold ---------------------------------------------------------------------

def brcs_rev_prf_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, None, "brcs_rev_prf_view")


def tot_rev_prf_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, None, "tot_rev_prf_view")


def waste_cost_metrics_view(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return _report(spark, source_dir, as_of, "waste_cost_metrics_view")


def waste_costs_daily_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, None, "waste_costs_daily_view")


def waste_costs_ingredient_daily_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, None, "waste_costs_ingredient_daily_view")


def waste_costs_category_daily_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, None, "waste_costs_category_daily_view")


def waste_costs_branch_daily_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, None, "waste_costs_branch_daily_view")


def expiry_cost_metrics_view(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
                             date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    report = _wh(spark, source_dir, as_of).expiry_metrics(date_from, date_to)
    return _published(report.orderBy("snapshot_date", "store_id", F.col("category").asc_nulls_last(), "ingredient_id"),
                      "expiry_cost_metrics_view")


def stock_level_metrics_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, None, "stock_level_metrics_view")


# -- reports on the warehouse ---------------------------------------------------

def top_products_per_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales.top_products_per_store_month(_wh(spark, source_dir, None).sales)


def product_margin_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _sales.product_margin_ranking(wh.sales, wh.dim_products)


def payment_mix_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales.payment_mix_by_store(_wh(spark, source_dir, None).sales)


def order_source_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales.order_source_daily(_wh(spark, source_dir, None).sales)


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales.hourly_sales_profile(_wh(spark, source_dir, None).sales)


def basket_stats_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales.basket_stats_daily(_wh(spark, source_dir, None).sales)


def customization_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales.customization_rates(_wh(spark, source_dir, None).sales)


def weekday_holiday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _sales.weekday_holiday_revenue(wh.branch_revenue, wh.dim_date)


def rolling_7day_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales.rolling_7day_store_revenue(_wh(spark, source_dir, None).branch_revenue)


def revenue_yoy_same_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sales.revenue_yoy_same_weekday(_wh(spark, source_dir, None).branch_revenue)


def revenue_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _sales.revenue_by_weather(wh.branch_revenue, wh.dim_date)


def ses_daily_revenue_smoothing(spark: SparkSession, source_dir: str, alpha: float = 0.3) -> DataFrame:
    return _sales.ses_daily_revenue_smoothing(_wh(spark, source_dir, None).branch_revenue, alpha)


def profit_margin_vs_fixed_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _sales.profit_margin_vs_fixed_rate(wh.sales, wh.dim_products, wh.dim_stores)


def header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _sales.header_line_reconciliation(wh.bronze("pos_transactions"), wh.bronze("pos_transaction_lines"))


def orphan_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _sales.orphan_sales_lines(wh.bronze("pos_transactions"), wh.bronze("pos_transaction_lines"))


def top_ingredients_near_expiry(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    near = _gold.near_expiry(wh.dim_date, wh.dim_stores, wh.dim_ingredients, wh.dim_batches)
    return _inv.top_ingredients_near_expiry(near, wh.dim_ingredients, k)


def expiring_value_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    near = _gold.near_expiry(wh.dim_date, wh.dim_stores, wh.dim_ingredients, wh.dim_batches)
    return _inv.expiring_value_by_week(near, wh.dim_date, wh.dim_stores)


def stock_cover_days(spark: SparkSession, source_dir: str,
                     as_of_date: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _inv.stock_cover_days(wh.stock_levels, wh.fact_inventory_transactions, as_of_date)


def reorder_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _inv.reorder_suggestions(wh.stock_levels, wh.dim_ingredients)


def batch_stock_vs_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _inv.batch_stock_vs_ledger(wh.dim_batches, wh.fact_inventory_transactions)


def ledger_running_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return _inv.ledger_running_balance_check(_wh(spark, source_dir, None).fact_inventory_transactions)


def fifo_batch_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _inv.fifo_batch_consumption(wh.dim_batches, wh.fact_inventory_transactions)


def waste_rate_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    branch_waste = wh.waste_metrics.groupBy("store_id", "store_name", "waste_date").agg(
        F.coalesce(F.sum("waste_cost"), F.lit(0.0)).alias("tot_cost"))
    return _inv.waste_rate_vs_target(wh.branch_revenue, branch_waste, wh.dim_stores)


def menu_food_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _rec.menu_food_cost(wh.dim_recipes, wh.bridge_recipes_ingredients, wh.dim_ingredients, wh.dim_products)


def theoretical_ingredient_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _rec.theoretical_ingredient_usage(wh.sales, wh.dim_recipes, wh.bridge_recipes_ingredients)


def usage_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    th = _rec.theoretical_ingredient_usage(wh.sales, wh.dim_recipes, wh.bridge_recipes_ingredients)
    return _rec.usage_variance(th, wh.fact_inventory_transactions)


def supplier_delivery_performance(spark: SparkSession, source_dir: str,
                                  as_of: dt.datetime | None = None) -> DataFrame:
    return _pur.supplier_delivery_performance(_wh(spark, source_dir, as_of).fact_purchase_orders)


def purchase_price_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _pur.purchase_price_variance(wh.fact_purchase_orders, wh.dim_ingredients)


def profit_at_historic_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _sales.profit_at_historic_rates(wh.sales, wh.bronze("stores"))


def branch_profit_and_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _sales.branch_profit_and_loss(wh.sales, wh.fact_inventory_transactions, wh.dim_stores)


def revenue_anomaly_days(spark: SparkSession, source_dir: str, low: float = 0.5, high: float = 2.0) -> DataFrame:
    return _sales.revenue_anomaly_days(_wh(spark, source_dir, None).branch_revenue, low, high)


def stock_history_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _inv.stock_history_daily(wh.fact_inventory_transactions, wh.dim_date)


def expected_expiry_loss(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _inv.expected_expiry_loss(wh.dim_batches, wh.fact_inventory_transactions, as_of)


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _inv.stock_transfer_plan(wh.stock_levels, wh.dim_stores)


def quarantined_batch_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _recall.quarantined_batch_trace(wh.bronze("inventory_batches"), wh.fact_inventory_transactions, wh.bronze("recipes"),
                                           wh.bronze("recipe_ingredients"), wh.sales)


def waste_log_vs_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _waste.waste_log_vs_ledger(wh.fact_waste_tracking, wh.fact_inventory_transactions)


def waste_cost_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return _waste.waste_cost_by_reason(_wh(spark, source_dir, None).fact_waste_tracking)


def ingredient_sourcing_options(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _pur.ingredient_sourcing_options(wh.fact_purchase_orders, wh.dim_suppliers)


# -- data quality ---------------------------------------------------------------

def null_spelling_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _q.null_spelling_profile(_wh(spark, source_dir, None).raw, _EXPORTS)


def json_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _q.json_key_profile(_wh(spark, source_dir, None).raw, _EXPORTS)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _q.duplicate_rows_report(_wh(spark, source_dir, None).raw, _EXPORTS)


def unknown_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _q.unknown_dimension_keys(wh.sales, wh.fact_inventory_transactions, wh.fact_purchase_orders,
                                     wh.dim_stores, wh.dim_products, wh.dim_ingredients, wh.dim_batches)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    return _q.late_arrival_profile(wh.bronze("pos_transactions"), wh.bronze("pos_transaction_lines"),
                                   wh.bronze("inventory_ledger"))


def load_reject_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rows that the load rejects as ``quarantine.rejected_rows`` and return them."""
    rejected = _q.load_reject_quarantine(_wh(spark, source_dir, None).tagged, _EXPORTS)
    return _cat.replace(rejected, "quarantine.rejected_rows")


# -- sketches, samples and baskets ----------------------------------------------

def approx_distinct_products_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sk.approx_distinct_products_per_store(_wh(spark, source_dir, None).sales)


def approx_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sk.approx_ticket_quantiles(_wh(spark, source_dir, None).sales)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sk.approx_top_products(_wh(spark, source_dir, None).sales)


def sample_sales_lines(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return _sk.sample_sales_lines(_wh(spark, source_dir, None).sales, fraction, seed)


def frequent_product_pairs(spark: SparkSession, source_dir: str, min_support: float = 0.002) -> DataFrame:
    baskets, folder = _bk.baskets(_wh(spark, source_dir, None).sales), run_folder(spark, "baskets")
    _write_table(baskets, folder)
    return _bk.frequent_product_pairs(_read_table(spark, folder), min_support)


def product_pair_recommendations(spark: SparkSession, source_dir: str, min_support: float = 0.002) -> DataFrame:
    return _bk.product_pair_recommendations(frequent_product_pairs(spark, source_dir, min_support))


# -- loads, refreshes and incremental maintenance ---------------------------------

def bronze_load_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exports into bronze tables, published as ``bronze.<export>``; report counts per table."""
    folder = run_folder(spark, "bronze_load_exports")
    counts = _pipe.load_bronze(spark, source_dir, folder)
    _cat.publish(spark, _pipe.bronze_names(folder, _pipe.delivered(spark, source_dir)))
    return counts


def landing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _manifest(spark, source_dir)


def csv_landing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each export as CSV files, load them back by position and report counts per table."""
    folder = run_folder(spark, "csv_landing_load")
    wh = _wh(spark, source_dir, None)
    frames = []
    for t in _EXPORTS:
        landed = _csv.csv_path(os.path.join(folder, "landing"), t)
        _csv.write_csv_export(wh.raw(t), landed)
        tagged = _csv.load_csv_export(spark, landed, t)
        _pipe.write_tagged(tagged, folder, t)
    _cat.publish(spark, _pipe.bronze_names(folder))
    return _pipe.bronze_counts(spark, folder).select("table_name", "rows_loaded", "rows_rejected")


def _publish_warehouse(spark: SparkSession, source_dir: str, folder: str) -> None:
    _cat.publish(spark, _pipe.warehouse_names(spark, source_dir, folder), _export_state(spark, source_dir, _EXPORTS))


def warehouse_full_refresh(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold and publish all of them once complete; one row per dataset."""
    folder = run_folder(spark, "warehouse")
    report = _pipe.full_refresh(spark, source_dir, folder, as_of)
    _publish_warehouse(spark, source_dir, folder)
    return report


def refresh_rerun_after_stop(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None,
                             stop_after: int = 17) -> DataFrame:
    """A refresh stopped after ``stop_after`` datasets, then rerun with the same ``as_of``."""
    as_of = as_of or _wh(spark, source_dir, None).as_of
    folder = run_folder(spark, "warehouse")
    report = _pipe.rerun_after_stop(spark, source_dir, folder, as_of, stop_after)
    _publish_warehouse(spark, source_dir, folder)
    return report


def warehouse_incremental_refresh(spark: SparkSession, delivery_dir: str, as_of: dt.datetime) -> DataFrame:
    """Bring the published warehouse up to date from a folder of newly delivered exports.

    The folder holds new rows only, of any of the exports. ``as_of`` is the one of the
    last full refresh. Returns the rows and the summed measure of every dataset. All
    names change at once when the last dataset is written, so a run that stops before
    can be started again, and a delivery that has been taken in already changes nothing.
    """
    names = _cat.published(spark)
    if "gold.tot_rev_prf_view" not in names:
        raise LookupError("no published warehouse to update; run warehouse_full_refresh first")
    origin = names["gold.tot_rev_prf_view"]["origin"]
    queries = {name: found["query"] for name, found in names.items()}
    delivery = _export_state(spark, delivery_dir, (*_EXPORTS, *_OPTIONAL))
    if delivery not in origin.split("+"):
        changed = _update.WarehouseUpdate(spark, queries, delivery_dir, run_folder(spark, "warehouse-update"), as_of).run()
        _cat.publish(spark, changed, f"{origin}+{delivery}")
        queries |= changed
    return _update.dataset_totals(spark, queries)


def published_warehouse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the published tables and reports agree, reading each by its name.

    If the published warehouse was built from other exports, or none is there, these
    exports are refreshed first.
    """
    report = _cat.published(spark).get("gold.tot_rev_prf_view")
    if report is None or report["origin"] != _export_state(spark, source_dir, _EXPORTS):
        warehouse_full_refresh(spark, source_dir)
    return _audit.published_warehouse_audit(spark)


def store_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every version of each store as ``silver.store_history`` and return it."""
    history = _inc.store_history_scd2(_wh(spark, source_dir, None).bronze("stores"))
    return _cat.replace(history, "silver.store_history")


def _state(spark: SparkSession, source_dir: str, job: str, tables: tuple[str, ...]) -> str:
    """The folder where a job keeps its progress over these exports, so that a restart resumes there."""
    return job_folder(spark, "state", f"{job}-{_export_state(spark, source_dir, tables)}")


def dim_upsert_merge(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Merge the later product changes into the stored ``silver.dim_products``."""
    wh = _wh(spark, source_dir, as_of)
    return _inc.dim_upsert_merge(spark, wh.bronze("products"), wh.as_of, _export_state(spark, source_dir, ("products",)))


def _run_ends(months: int, *frames: DataFrame) -> list[dt.date]:
    """Ends of runs of so many months that cover all ``created_at`` dates; none without dates."""
    spans = [f.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first() for f in frames]
    days = [d for span in spans for d in span if d]
    return _inc.month_ends(min(days), max(days), months) if days else []


def sales_incremental_append(spark: SparkSession, source_dir: str, months_per_run: int = 3) -> DataFrame:
    """Append the sales fact run by run of arrival days (quarterly runs by default)."""
    wh = _wh(spark, source_dir, None)
    tables = ("pos_transactions", "pos_transaction_lines")
    h, l = (wh.bronze(t) for t in tables)
    ends = _run_ends(months_per_run, *(wh.raw(t) for t in tables))
    return _inc.sales_incremental_append(spark, h, l, _state(spark, source_dir, "sales_fact", tables), ends)


def ledger_incremental_merge(spark: SparkSession, source_dir: str, months_per_run: int = 3) -> DataFrame:
    """Merge the ledger delivery by delivery into a stored movement table."""
    ledger = _wh(spark, source_dir, None).bronze("inventory_ledger")
    path = _state(spark, source_dir, "ledger", ("inventory_ledger",))
    return _inc.ledger_incremental_merge(spark, ledger, path, _run_ends(months_per_run, ledger))


def revenue_view_incremental_refresh(spark: SparkSession, source_dir: str,
                                     split: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Store the branch revenue report from sales created before ``split``, then refresh it."""
    wh = _wh(spark, source_dir, None)
    h, l = wh.bronze("pos_transactions"), wh.bronze("pos_transaction_lines")
    early = F.col("created_at") < F.lit(split)
    path = _state(spark, source_dir, "branch_revenue", ("pos_transactions", "pos_transaction_lines", "stores", "calendar"))
    args = (wh.dim_date, wh.dim_stores, h.where(early), l.where(early),
            h.where(~early | early.isNull()), l.where(~early | early.isNull()))
    _inc.refresh_branch_revenue(spark, path, *args)
    return _inc.refresh_branch_revenue(spark, path, *args)


# -- streaming --------------------------------------------------------------------

def _streams(spark: SparkSession, source_dir: str, name: str, tables: tuple[str, ...]):
    wh = _wh(spark, source_dir, None)
    root = _state(spark, source_dir, name, tables)
    ends = _run_ends(12, *(wh.raw(t) for t in tables))
    return root, [_stream.land(spark, wh.raw(t), root, t, ends) for t in tables]


def stream_store_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    root, (h, l) = _streams(spark, source_dir, "stream_store_day_revenue",
                            ("pos_transactions", "pos_transaction_lines"))
    return _stream.store_day_revenue(h, l, root)


def stream_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    root, (h, l) = _streams(spark, source_dir, "stream_late_lines", ("pos_transactions", "pos_transaction_lines"))
    return _stream.late_lines(h, l, root)


def stream_waste_alerts(spark: SparkSession, source_dir: str, threshold: float = 100.0) -> DataFrame:
    root, (m,) = _streams(spark, source_dir, "stream_waste_alerts", ("inventory_ledger",))
    return _stream.waste_alerts(m, root, threshold)


def stream_stock_on_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    root, (m,) = _streams(spark, source_dir, "stream_stock_on_hand", ("inventory_ledger",))
    return _stream.stock_on_hand(m, root)


def stream_sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    root, (h,) = _streams(spark, source_dir, "stream_sales_dedup", ("pos_transactions",))
    return _stream.sales_dedup(h, root)


# -- models -------------------------------------------------------------------------

def demand_forecast_product_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _models.demand_forecast_product_store(spark, _wh(spark, source_dir, None).sales,
                                                 run_folder(spark, "demand_model"))


def store_sales_clustering(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    return _models.store_sales_clustering(_wh(spark, source_dir, None).sales, k)


def waste_risk_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir, None)
    feats = _models.batch_features(wh.dim_batches, wh.dim_ingredients, wh.dim_stores, wh.fact_inventory_transactions)
    return _models.waste_risk_classifier(feats, run_folder(spark, "waste_risk_model"))
