"""A warehouse brought up to date from a delivery equals one that is built from all rows at once."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kaiten import jobs
from kaiten.plans.warehouse import Warehouse
from kaiten.plans.warehouse_update import WarehouseUpdate, dataset_totals
from kaiten.schemas import EXPORTS
from kaiten.sources import catalogue
from kaiten.sources.exports import export_path, read_export

AS_OF = dt.datetime(2025, 7, 16)
SPLIT, LAST_DAY = "2025-07-01", "2025-07-15"
#: Made-up changes that arrive late: new versions of a store and of an ingredient.
CHANGED = {
    "stores": {"store_name": "'Renamed'", "fixed_profit_rate": "0.5d", "created_at": "timestamp_ntz'2025-07-10'"},
    "ingredients": {"category": "'Other'", "expiry_countdown_days": "2L", "created_at": "timestamp_ntz'2025-07-10'"},
}


def published(spark):
    return {name: found["query"] for name, found in catalogue.published(spark).items()}


def contents(spark, queries):
    """Rows and a sum of row hashes of each silver and gold dataset; floats in single precision, as sums may differ in order."""
    frames = []
    for name, query in sorted(queries.items()):
        if name.split(".")[0] in ("silver", "gold") and name.split(".")[1] in (*Warehouse.SILVER, *Warehouse.GOLD):
            rows = spark.sql(query)
            values = [(F.col(f.name) + 0.0).cast("float") if f.dataType.simpleString() == "double" else F.col(f.name) for f in rows.schema]
            frames.append(rows.agg(F.lit(name), F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(20,0)"))))
    return {r[0]: (r[1], r[2]) for r in reduce(DataFrame.union, frames).collect()}


def totals(spark, queries):
    return {(r.layer, r.dataset): (r.row_count, None if r.total is None else pytest.approx(r.total))
            for r in dataset_totals(spark, queries).collect()}


@pytest.fixture(scope="module")
def exports(spark, sf0001, tmp_path_factory):
    """Folders of all rows, of those that come first, and of the later ones, over six weeks of the calendar."""
    root = tmp_path_factory.mktemp("exports")
    for t in EXPORTS:
        rows = read_export(spark, sf0001, t)
        if t == "calendar":
            rows = rows.where(F.col("date").between("2025-06-01", LAST_DAY))
            early = F.col("date") < LAST_DAY
        else:
            early = F.coalesce(F.col("created_at") < F.lit(SPLIT), F.lit(False))
        if t in CHANGED:
            newest = rows.where("is_active").orderBy(rows.columns[0]).limit(1)
            rows = rows.unionByName(newest.withColumns({c: F.expr(value) for c, value in CHANGED[t].items()}))
        for folder, part in (("all", rows), ("first", rows.where(early)), ("later", rows.where(~early))):
            part.coalesce(1).write.parquet(export_path(str(root / folder), t))
    return {folder: str(root / folder) for folder in ("all", "first", "later")}


def test_an_update_ends_where_a_full_refresh_does(spark, exports, tmp_path, monkeypatch):
    jobs.warehouse_full_refresh(spark, exports["all"], AS_OF)
    want, want_totals = contents(spark, published(spark)), totals(spark, published(spark))
    jobs.warehouse_full_refresh(spark, exports["first"], AS_OF)
    first = published(spark)

    def stop(update):
        raise InterruptedError

    monkeypatch.setattr(WarehouseUpdate, "_revenue", stop)
    with pytest.raises(InterruptedError):
        jobs.warehouse_incremental_refresh(spark, exports["later"], AS_OF)
    assert published(spark) == first
    monkeypatch.undo()

    report = jobs.warehouse_incremental_refresh(spark, exports["later"], AS_OF)
    updated = published(spark)
    got = contents(spark, updated)
    assert {n: (got[n], want[n]) for n in want if got[n] != want[n]} == {}
    assert {(r.layer, r.dataset): (r.row_count, r.total) for r in report.collect()} == want_totals
    # The stored history is still part of the updated tables, and the delivery counts once.
    assert first["silver.fact_sales_transactions"] in updated["silver.fact_sales_transactions"]
    jobs.warehouse_incremental_refresh(spark, exports["later"], AS_OF)
    assert published(spark) == updated

    # A calendar day that is stored already stops the update.
    read_export(spark, exports["later"], "calendar").write.parquet(export_path(str(tmp_path), "calendar"))
    with pytest.raises(Exception, match="calendar repeats date"):
        jobs.warehouse_incremental_refresh(spark, str(tmp_path), AS_OF)
    assert published(spark) == updated
