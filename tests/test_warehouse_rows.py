"""Load rules, grids, samples and the landing list on small rows that the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from kaiten.functions.columns import audit_columns, json_whole
from kaiten.operators.joins import grid
from kaiten.plans import bronze as B
from kaiten.plans import gold as G
from kaiten.sources.exports import landing_manifest


def test_json_must_be_one_whole_value(spark):
    schema = B.schema_of("stores")
    cases = {'{"a":1} xx': False, '{"a":1,"a":2}': True, "1,2": False, "[1, 2]": True, '{"a":1}}': False, '"t"': True, " {} ": True}
    rows = [tuple(t if c == "store_config" else None for c in schema.fieldNames()) for t in cases]
    tagged = B.tag_rows(spark.createDataFrame(rows, schema), "stores", parse_json=False).collect()
    assert {r.store_config: r[B.REASON] is None for r in tagged} == cases


def test_oversized_json_numbers_are_null(spark):
    frame = spark.createDataFrame([('{"v": 1e30}',), ('{"v": 2.5}',)], "t string").select(F.parse_json("t").alias("j"))
    assert [r.v for r in frame.select(json_whole(F.col("j"), "$.v").alias("v")).collect()] == [None, 3]


def test_clock_does_not_depend_on_the_session_zone(spark):
    as_of, zone = dt.datetime(2025, 7, 1, 8, 30), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        row = spark.range(1).select(audit_columns(as_of)["processed_at"].cast("string").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == "2025-07-01 08:30:00"


def test_grid_has_all_rows_in_several_partitions(spark):
    out = grid(spark.range(100).toDF("a"), spark.range(7).toDF("b"), spark.range(3).toDF("c"))
    assert out.distinct().count() == 2100
    assert out.select(F.spark_partition_id()).distinct().count() > 1


def test_waste_by_category_adds_up_and_puts_unknown_last(spark):
    rows = [(dt.date(2024, 1, 1), c, 1.0 + i) for i, c in enumerate((None, "fish", "rice", "fish"))]
    metrics = spark.createDataFrame(rows, "waste_date date, category string, waste_cost double")
    out = G.waste_costs_category_daily_view(metrics).collect()
    assert [(r.category, r[-1]) for r in out] == [("fish", 6.0), ("rice", 3.0), (None, 1.0)]


def test_landing_list_has_empty_files_and_no_folders(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "inner.csv").write_text("x")
    (tmp_path / "a.csv").write_text("four")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "_SUCCESS").write_text("")
    assert sorted(map(tuple, landing_manifest(spark, str(tmp_path)).collect())) == [("a.csv", 4), ("empty.csv", 0)]
