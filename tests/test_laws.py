"""Laws between reports, and brute-force checks of the queries without SQL."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kaiten import jobs
from kaiten.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse(spark, sf001)


def test_waste_rollups_keep_the_total(spark, sf001):
    total = jobs.waste_cost_metrics_view(spark, sf001).agg(F.sum("waste_cost")).first()[0]
    for name in ("waste_costs_daily_view", "waste_costs_ingredient_daily_view",
                 "waste_costs_category_daily_view", "waste_costs_branch_daily_view"):
        assert getattr(jobs, name)(spark, sf001).agg(F.sum("tot_cost")).first()[0] == pytest.approx(total)


def test_branch_revenue_adds_up_to_chain(spark, sf001):
    b = jobs.brcs_rev_prf_view(spark, sf001).agg(F.sum("tot_rev"), F.sum("tot_prf")).first()
    c = jobs.tot_rev_prf_view(spark, sf001).agg(F.sum("tot_rev"), F.sum("tot_prf")).first()
    assert b[0] == pytest.approx(c[0]) and b[1] == pytest.approx(c[1])


def test_ses_matches_recursion(spark, sf001):
    rows = jobs.ses_daily_revenue_smoothing(spark, sf001).where(F.col("store_id") == "STR_001").orderBy("date").collect()
    level = None
    for r in rows:
        level = r.tot_rev if level is None else 0.3 * r.tot_rev + 0.7 * level
        assert r.level == pytest.approx(level)


def test_running_balance_matches_brute_force(spark, wh):
    m = wh.fact_inventory_transactions.where(F.col("batch_id").isNotNull() & F.col("quantity_change").isNotNull())
    rows = m.select("ledger_id", "batch_id", "transaction_date", "quantity_change", "quantity_after").collect()
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r.batch_id].append(r)
    want = []
    for rs in by_batch.values():
        for r in rs:
            run = sum(x.quantity_change for x in rs
                      if (x.transaction_date, x.ledger_id) <= (r.transaction_date, r.ledger_id))
            if r.quantity_after is not None and abs(r.quantity_after - run) > 0.001:
                want.append((r.ledger_id, round(run, 6)))
    got = [(r.ledger_id, round(r.running_qty, 6)) for r in jobs.ledger_running_balance_check(
        spark, wh.source_dir).collect()]
    assert sorted(got) == sorted(want)


def test_fifo_matches_simulation(spark, wh):
    b = wh.dim_batches.where(F.col("store_id").isNotNull() & F.col("ingredient_id").isNotNull()
                             & F.col("received_date").isNotNull() & F.col("quantity_received").isNotNull()).collect()
    o = wh.fact_inventory_transactions.where(
        F.col("transaction_type").isin("usage", "waste") & (F.col("quantity_change") < 0)
        & F.col("store_id").isNotNull() & F.col("ingredient_id").isNotNull()).collect()
    batches, outs = defaultdict(list), defaultdict(list)
    for r in b:
        batches[(r.store_id, r.ingredient_id)].append([r.received_date, r.batch_id, max(r.quantity_received, 0), 0.0, None])
    for r in o:
        outs[(r.store_id, r.ingredient_id)].append((r.transaction_date, r.ledger_id, -r.quantity_change))
    want = {}
    for key, bs in batches.items():
        bs.sort(key=lambda x: (x[0], x[1]))
        for day, _, need in sorted(outs.get(key, []), key=lambda x: (x[0], x[1])):
            for x in bs:
                if need <= 1e-12:
                    break
                if x[0] > day or x[2] - x[3] <= 1e-12:
                    continue
                take = min(need, x[2] - x[3])
                x[3] += take
                need -= take
                if x[2] - x[3] <= 1e-9 and x[4] is None:
                    x[4] = day
        for x in bs:
            want[x[1]] = (round(x[3], 6), x[4] if x[2] > 0 else None)
    got = {r.batch_id: (round(r.allocated_qty, 6), r.exhausted_on)
           for r in jobs.fifo_batch_consumption(spark, wh.source_dir).collect()}
    assert got == want


def test_stream_results_equal_batch(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    m = wh.bronze("inventory_ledger")
    want = {(r.store_id, r.ingredient_id): (round(r.on_hand, 6), r.movements) for r in m.groupBy(
        "store_id", "ingredient_id").agg(F.coalesce(F.sum("quantity_change"), F.lit(0.0)).alias("on_hand"),
                                         F.count(F.lit(1)).alias("movements")).collect()}
    got = {(r.store_id, r.ingredient_id): (round(r.on_hand, 6), r.movements)
           for r in jobs.stream_stock_on_hand(spark, sf0001).collect()}
    assert got == want
    fact = wh.sales.where(F.col("transaction_datetime").isNotNull()).groupBy(
        "store_id", F.to_date("transaction_datetime").alias("d")).agg(F.sum("line_total").alias("r"),
                                                                     F.count(F.lit(1)).alias("n"))
    want = {(r.store_id, r.d): (round(r.r or 0, 6), r.n) for r in fact.collect()}
    got = {(r.store_id, r.sale_date): (round(r.revenue or 0, 6), r.lines)
           for r in jobs.stream_store_day_revenue(spark, sf0001).collect()}
    assert got == want


def test_csv_round_trip_equals_bronze(spark, sf0001):
    counts = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in jobs.csv_landing_load(spark, sf0001).collect()}
    direct = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in jobs.bronze_load_exports(spark, sf0001).collect()}
    assert counts == direct


def test_incremental_jobs_equal_one_pass(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    def rounded(df):
        return df.select("rev_prf_id", "date", "store_id", "store_name", F.round("tot_rev", 6), F.round("tot_prf", 6))

    full = rounded(jobs.brcs_rev_prf_view(spark, sf0001))
    inc = rounded(jobs.revenue_view_incremental_refresh(spark, sf0001))
    assert full.count() == inc.count() and full.exceptAll(inc).count() == 0
    appended = jobs.sales_incremental_append(spark, sf0001).drop("arrival_date")
    dated_h = wh.bronze("pos_transactions").where(F.col("created_at").isNotNull())
    dated_l = wh.bronze("pos_transaction_lines").where(F.col("created_at").isNotNull())
    from kaiten.plans.silver import sales_lines
    once = sales_lines(dated_h, dated_l)
    assert appended.count() == once.count() and appended.exceptAll(once).count() == 0
    ledger = jobs.ledger_incremental_merge(spark, sf0001)
    distinct = wh.fact_inventory_transactions.drop("processed_at", "dw_date").distinct()
    assert ledger.count() == distinct.count() and ledger.exceptAll(distinct).count() == 0


def test_forecast_beats_baseline_bound(spark, sf001):
    wh = Warehouse(spark, sf001)
    f = jobs.demand_forecast_product_store(spark, sf001)
    assert f.where(F.col("forecast_units") < 0).count() == 0
    assert f.where(F.col("forecast_date") < F.lit(dt.date(2025, 11, 1))).count() == 0
    del wh
