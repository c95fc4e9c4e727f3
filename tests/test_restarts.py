"""Jobs that keep their progress: stopped, restarted and run on exports without rows."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from kaiten import jobs
from kaiten.plans import bronze as B
from kaiten.plans import incremental
from kaiten.plans.warehouse import Warehouse
from kaiten.schemas import schema_of
from kaiten.session import run_folder
from kaiten.sources import catalogue, deliveries
from kaiten.sources.csv_landing import write_csv_export
from kaiten.streaming import jobs as streams
from kaiten.streaming.arrivals import land_in_arrival_order, read_arrivals

KEPT = ("stream_store_day_revenue", "stream_late_lines", "stream_waste_alerts", "stream_stock_on_hand", "stream_sales_dedup",
        "sales_incremental_append", "ledger_incremental_merge", "revenue_view_incremental_refresh", "dim_upsert_merge")


def rows(frame):
    rounded = [F.round(f.name, 6).alias(f.name) if f.dataType.simpleString() == "double" else F.col(f.name) for f in frame.schema]
    return sorted(map(str, frame.select(*rounded).collect()))


@pytest.mark.parametrize("name", KEPT)
def test_a_second_run_changes_nothing(spark, sf0001, name):
    first = rows(getattr(jobs, name)(spark, sf0001))
    assert rows(getattr(jobs, name)(spark, sf0001)) == first != []


def test_exports_without_rows_give_empty_results(spark, sf0001, tmp_path):
    for name in ("calendar", "stores"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    for name in ("pos_transactions", "pos_transaction_lines", "inventory_ledger", "products"):
        spark.createDataFrame([], schema_of(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in KEPT:
        out = getattr(jobs, name)(spark, str(tmp_path))
        assert out.count() == 0 or name == "revenue_view_incremental_refresh" and out.agg(F.sum("tot_rev")).first()[0] == 0, name


def test_streams_go_on_where_they_stopped(spark, sf0001):
    wh, root = Warehouse(spark, sf0001), run_folder(spark, "test-streams")
    ledger = wh.raw("inventory_ledger")
    schema, folder = schema_of("inventory_ledger"), f"{root}/landing"
    for ends, undated in (([dt.date(2024, 6, 30)], False), ([dt.date(2024, 6, 30), dt.date(2025, 3, 31)], True)):
        land_in_arrival_order(ledger, folder, ends, undated)
        stock = streams.stock_on_hand(read_arrivals(spark, folder, schema), root)
        alerts = streams.waste_alerts(read_arrivals(spark, folder, schema), root, 30.0)
        came = ledger if undated else ledger.where(F.col("created_at") <= ends[0])
        moves = B.bronze_form(came, "inventory_ledger")
        want = moves.groupBy("store_id", "ingredient_id").agg(
            F.coalesce(F.sum("quantity_change"), F.lit(0.0)).alias("on_hand"), F.count("*").alias("movements"), F.max("transaction_date").alias("last_movement_date"))
        assert rows(stock) == rows(want)
        want = moves.where("transaction_type = 'waste' and transaction_date is not null").groupBy(
            "store_id", "ingredient_id", F.col("transaction_date").alias("waste_date")).agg(
            F.sum(-F.col("unit_cost") * F.col("quantity_change")).alias("waste_cost"), F.count("*").alias("waste_rows")).where("waste_cost > 30")
        assert rows(alerts) == rows(want) != []
    # The second run wrote only the groups that its rows changed.
    changed = spark.read.parquet(f"{root}/output/stock_on_hand").groupBy("_change").count().collect()
    assert len(changed) == 2 and all(r["count"] < stock.count() for r in changed)


def test_a_ledger_batch_merged_twice_rejects_its_rows_once(spark, sf0001):
    path, ledger = run_folder(spark, "test-ledger"), Warehouse(spark, sf0001).bronze("inventory_ledger")
    batch = ledger.limit(300).withColumn("ledger_id", F.when(F.col("transaction_type") != "waste", F.col("ledger_id"))).persist()
    counts = []
    for _ in range(2):
        incremental.merge_ledger_batch(spark, path, batch, "one")
        counts.append((spark.read.parquet(f"{path}/rows").count(), spark.read.parquet(f"{path}/rejected/one").count()))
    assert counts[0] == counts[1] and counts[0][1] == batch.where("ledger_id is null or transaction_date is null").count() > 0


class Stopped(Exception):
    pass


def test_a_backlog_of_sales_runs_is_joined_once_also_after_a_stop(spark, monkeypatch):
    day = lambda month: dt.datetime(2024, month, 10)
    # Made-up sales: (id, month of arrival); some lines come months after or before their header, and some rows repeat.
    heads = [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("d", 6), ("e", 4), (None, 1), ("f", None)]
    items = [("a", "p", 1), ("a", "q", 5), ("b", "p", 3), ("b", "p", 3), ("c", "r", 1), ("d", "p", 6), ("x", "p", 2), (None, "p", 1), ("f", "p", 1)]

    def bronze(table, made):
        base = dict.fromkeys(schema_of(table).fieldNames())
        return B.bronze_form(spark.createDataFrame([tuple((base | m).values()) for m in made], schema_of(table)), table)

    headers = bronze("pos_transactions", [dict(transaction_id=t, created_at=m and day(m)) for t, m in heads])
    lines = bronze("pos_transaction_lines", [dict(transaction_id=t, product_id=p, created_at=day(m)) for t, p, m in items])
    want = lambda last: sorted((t, p, day(max(m, n)).date()) for t, m in heads for i, p, n in items if t == i and t and m and max(m, n) <= last)
    ends, path = [dt.date(2024, m, 28) for m in range(1, 7)], run_folder(spark, "test-sales")
    joins, join, record = [], incremental.fact_rows_arriving, incremental.record_done

    def stopping(spark, progress, end):
        if end == ends[2]:
            raise Stopped
        record(spark, progress, end)

    append = lambda through: sorted((r.transaction_id, r.product_id, r.arrival_date) for r in incremental.sales_incremental_append(
        spark, headers, lines, path, through).collect())
    monkeypatch.setattr(incremental, "fact_rows_arriving", lambda *a: joins.append(a[2:]) or join(*a))
    monkeypatch.setattr(incremental, "record_done", stopping)
    with pytest.raises(Stopped):
        append(ends[:5])
    monkeypatch.setattr(incremental, "record_done", record)
    assert append(ends[:5]) == want(5) != [] and joins == [(None, ends[4]), (ends[1], ends[4])]
    assert append(ends) == want(6) != want(5) and joins[2:] == [(ends[4], ends[5])]
    alone = incremental.sales_incremental_append(spark, headers, lines.limit(0), run_folder(spark, "test-sales"), ends)
    assert alone.count() == 0


def test_two_files_make_one_table_also_after_a_stop(spark, tmp_path, monkeypatch):
    schema = schema_of("suppliers")
    base = dict.fromkeys(schema.fieldNames())
    # Made-up suppliers: quotes, commas and line breaks in text, a repeated row and broken JSON.
    made = [dict(base, supplier_id=f"SUP_{i}", supplier_name=n, delivery_days=j, created_at=dt.datetime(2024, 1, i)) for i, n, j in (
        (1, 'A "quoted", name', '["Monday"]'), (2, "two\nlines \\ and é", "[]"), (2, "two\nlines \\ and é", "[]"), (3, "broken", '["Mon'))]
    frame = spark.createDataFrame([tuple(r.values()) for r in made], schema)
    landing, store = str(tmp_path / "landing"), run_folder(spark, "test-bronze")
    write_csv_export(frame.where("supplier_id = 'SUP_1'"), f"{landing}/suppliers/one")
    write_csv_export(frame.where("supplier_id > 'SUP_1'").coalesce(1), f"{landing}/suppliers/two")
    loads, load = [], deliveries._load

    def stopping(spark, table, found, folder):
        loads.append(load(spark, table, found, folder))
        raise Stopped

    monkeypatch.setattr(deliveries, "_load", stopping)
    with pytest.raises(Stopped):
        deliveries.load_new_deliveries(spark, landing, store, ["suppliers"])
    assert loads and deliveries.registered(spark, store).count() == 0
    monkeypatch.undo()
    want = [("suppliers", "one", 1, 1, 1, 0), ("suppliers", "two", 1, 3, 2, 1)]
    for _ in range(2):
        assert sorted(map(tuple, deliveries.load_new_deliveries(spark, landing, store, ["suppliers"]).collect())) == want
        stored = catalogue.read(spark, "bronze.suppliers")
        assert rows(stored) == rows(B.bronze_form(frame, "suppliers")) and stored.count() == 3
    bad = catalogue.read(spark, "quarantine.suppliers").first()
    assert (bad["supplier_id"], bad["_delivery"], bad[B.REASON]) == ("SUP_3", "two", "invalid_json:delivery_days")
