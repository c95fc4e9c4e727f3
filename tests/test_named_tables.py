"""Datasets that later jobs and other sessions find again by name."""

import pytest
from pyspark.sql import functions as F

from kaiten import jobs
from kaiten.plans import audit
from kaiten.plans.warehouse import Warehouse
from kaiten.schemas import EXPORTS
from kaiten.sources import catalogue

SILVER = ("dim_stores", "dim_products", "dim_ingredients", "dim_batches", "dim_recipes", "dim_date",
          "fact_sales_transactions", "fact_purchase_orders", "fact_inventory_transactions", "bridge_recipes_ingredients")


def rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.mark.parametrize("name", SILVER)
def test_silver_tables_are_read_back_by_name(spark, sf0001, name):
    returned = getattr(jobs, name)(spark, sf0001)
    assert rows(returned) == rows(catalogue.read(spark, f"silver.{name}")) == rows(spark.newSession().table(f"silver.{name}")) != []


def test_a_second_run_replaces_the_first(spark):
    first = catalogue.replace(spark.range(3).toDF("id"), "test.replaced")
    catalogue.replace(spark.range(5, 7).toDF("id"), "test.replaced")
    assert [r.id for r in first.orderBy("id").collect()] == [0, 1, 2]
    assert sorted(r.id for r in catalogue.read(spark, "test.replaced").collect()) == [5, 6]
    assert catalogue.read(spark, "test.never") is None


def test_names_known_to_the_storage_can_be_registered(spark):
    catalogue.replace(spark.range(4).toDF("id"), "test.lost")
    spark.sql("DROP VIEW test.lost")
    assert "test.lost" in catalogue.register_names(spark.newSession())
    assert spark.table("test.lost").count() == 4


def test_reports_are_views_of_their_session(spark, sf0001):
    for name in ("tot_rev_prf_view", "stock_level_metrics_view", "waste_costs_daily_view"):
        assert rows(getattr(jobs, name)(spark, sf0001)) == rows(spark.table(name))


def test_history_and_quarantine_are_stored(spark, sf0001):
    assert rows(jobs.store_history_scd2(spark, sf0001)) == rows(catalogue.read(spark, "silver.store_history"))
    assert rows(jobs.load_reject_quarantine(spark, sf0001)) == rows(catalogue.read(spark, "quarantine.rejected_rows"))


def test_a_refresh_moves_all_names_at_once_and_passes_its_audit(spark, sf0001, monkeypatch):
    catalogue.replace(spark.range(1).toDF("date"), "gold.tot_rev_prf_view")
    names = []
    publish = catalogue.publish
    monkeypatch.setattr(catalogue, "publish", lambda spark, queries, origin="": names.append(set(queries)) or publish(spark, queries, origin))
    counts = {(r.layer, r.dataset): r.row_count for r in jobs.refresh_rerun_after_stop(spark, sf0001).collect()}
    assert len(names) == 1 and {f"{layer}.{name}" for layer, name in counts} <= names[0] >= {"bronze.suppliers", "quarantine.waste_tracking"}
    other = spark.newSession()
    assert {k: other.table(".".join(k)).count() for k in counts} == counts and len(counts) == len(EXPORTS) + len(Warehouse.SILVER) + len(Warehouse.GOLD)
    checks = jobs.published_warehouse_audit(other, sf0001).collect()
    assert len(checks) == 13 and all(c.passed and c.left_value == pytest.approx(c.right_value) for c in checks) and len(names) == 1


def test_the_audit_finds_what_is_missing_or_wrong(spark, sf0001):
    jobs.published_warehouse_audit(spark, sf0001)
    stores = catalogue.read(spark, "silver.dim_stores")
    catalogue.replace(stores.union(stores.limit(1)), "silver.dim_stores")
    catalogue.publish(spark, {"gold.waste_costs_daily_view": "SELECT 1.5D AS tot_cost"})
    found = {c.check_name: c for c in audit.published_warehouse_audit(spark).collect()}
    assert {n for n, c in found.items() if not c.passed} == {"keys_dim_stores", "revenue_grid", "expiry_grid", "total_waste_costs_daily_view"}
    hidden = {n: r for n, r in catalogue.published(spark).items() if n != "silver.dim_date"}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(audit, "published", lambda spark: hidden)
        missing = {c.check_name: c for c in audit.published_warehouse_audit(spark).where(F.col("left_value").isNull()).collect()}
    assert set(missing) == {"keys_dim_date", "revenue_grid", "expiry_grid"} and not any(c.passed for c in missing.values())
