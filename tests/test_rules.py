"""Hand-built rows for the load rules, phone format, dedupe, intervals and report laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kaiten.functions.phones import phone_format
from kaiten.operators.dedupe import latest_per_key
from kaiten.operators.intervals import explode_days
from kaiten.plans import bronze as B
from kaiten.plans import silver as S
from kaiten.plans.quality import json_key_profile


def test_phone_formats(spark):
    cases = [("(02) 5550 1234", "+61 2 5550 1234"), ("61255501234", "+61 2 5550 1234"),
             ("+61 2 5550 1234", "+61 2 5550 1234"), ("0491 570 156", "+61 4 9157 0156"),
             ("02 5550 1234 x9", "+61 2 5550 1234"), ("+612", "+61 2  "), ("5550 1234", "invalid"),
             ("+1 202 555 0100", "invalid"), ("", "invalid"), (None, "invalid")]
    df = spark.createDataFrame(cases, "raw string, want string")
    got = df.select("want", phone_format(F.col("raw")).alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_latest_per_key_null_is_latest_and_ties_are_stable(spark):
    rows = [("a", dt.datetime(2024, 1, 1), "old"), ("a", None, "undated"),
            ("b", dt.datetime(2024, 1, 1), "x"), ("b", dt.datetime(2024, 1, 1), "y")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], "ts").collect()}
    again = {r.k: r.v for r in latest_per_key(df.repartition(3), ["k"], "ts").collect()}
    assert got["a"] == "undated" and got == again


def test_load_rules_reject_broken_json_and_keep_upper_null(spark):
    # Made-up store rows: one with cut-off JSON, one with the text NULL.
    schema = B.schema_of("stores")
    base = dict.fromkeys(schema.fieldNames())
    rows = [dict(base, store_id="STR_001", store_config='{"profile": "kiosk"', phone="null"),
            dict(base, store_id="STR_002", store_config="NULL"),
            dict(base, store_id="STR_003", store_config='{"profile": "mall"}', phone="")]
    df = spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)
    tagged = {r.store_id: r for r in B.tag_rows(df, "stores").collect()}
    assert tagged["STR_001"][B.REASON] == "invalid_json:store_config"
    assert tagged["STR_002"][B.REASON] == "invalid_json:store_config"
    assert tagged["STR_003"][B.REASON] is None and tagged["STR_003"].phone is None


def test_calendar_limits_reject_long_abbreviation(spark):
    schema = B.schema_of("calendar")
    row = dict.fromkeys(schema.fieldNames())
    row.update(date=dt.date(2024, 1, 1), month_abbr="Sept", year=2024)
    df = spark.createDataFrame([tuple(row[c] for c in schema.fieldNames())], schema)
    assert B.tag_rows(df, "calendar").first()[B.REASON] == "too_long:month_abbr"


def test_repeated_calendar_date_fails(spark):
    schema = B.schema_of("calendar")
    row = dict.fromkeys(schema.fieldNames())
    row.update(date=dt.date(2024, 1, 1))
    df = spark.createDataFrame([tuple(row[c] for c in schema.fieldNames())] * 2, schema)
    with pytest.raises(Exception, match="repeats date"):
        S.dim_date(B.bronze_form(df, "calendar")).collect()


def test_explode_days_matches_range_condition(spark):
    rows = [(dt.date(2024, 3, 10), 2), (dt.date(2024, 3, 10), 0), (dt.date(2024, 3, 10), -1),
            (dt.date(2024, 3, 10), None), (None, 3)]
    df = spark.createDataFrame(rows, "expiry date, c int")
    lo = F.date_sub(F.col("expiry"), F.col("c"))
    got = sorted((r.expiry, r.c, r.d) for r in explode_days(df, lo, F.col("expiry"), "d").collect())
    want = [(dt.date(2024, 3, 10), 0, dt.date(2024, 3, 10))] + [
        (dt.date(2024, 3, 10), 2, dt.date(2024, 3, d)) for d in (8, 9, 10)]
    assert got == sorted(want)


def test_purchase_delivery_status(spark):
    po = spark.createDataFrame([("P1", dt.date(2024, 3, 10)), ("P2", None), ("P3", dt.date(2024, 3, 10))],
                               "purchase_order_id string, expected_delivery_date date") \
        .selectExpr("*", "'S' AS store_id", "'X' AS supplier_id", "CAST(NULL AS timestamp_ntz) AS order_date",
                    "'open' AS status")
    pol = spark.createDataFrame(
        [("L1", "P1", dt.date(2024, 3, 10)), ("L2", "P1", dt.date(2024, 3, 12)), ("L3", "P1", None),
         ("L4", "P2", dt.date(2024, 3, 1))],
        "purchase_order_line_id string, purchase_order_id string, received_date date").selectExpr(
        "*", "'I' AS ingredient_id", "1L AS quantity_ordered", "1L AS quantity_received", "1.0 AS unit_cost",
        "1.0 AS line_total")
    out = {(r.purchase_order_id, r.purchase_order_line_id): (r.days_variance, r.delivery_status)
           for r in S.fact_purchase_orders(po, pol, dt.datetime(2024, 3, 15)).collect()}
    assert out[("P1", "L1")] == (0, "on_time") and out[("P1", "L2")] == (2, "late")
    assert out[("P1", "L3")] == (5, "pending") and out[("P2", "L4")] == (None, "late")
    assert out[("P3", None)] == (5, "pending")


def test_json_profile_counts_what_the_load_accepts(spark):
    schema = B.schema_of("stores")
    texts = ['{"a":1} xx', '{"a":1,"a":2}', '{"a":null,"b":{"c":[{"d":1}]}}', "{}", "[1]", "null", "", None, '{"a":', '{"a":"x"}', '{"a":1}']
    rows = [tuple(t if c == "store_config" else None for c in schema.fieldNames()) for t in texts]
    frame = spark.createDataFrame(rows, schema)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    got = {r.json_key: (r.rows_with_key, r.rows_parsed) for r in json_key_profile(lambda t: frame, ["stores"]).collect()}
    assert got == {"a": (4, 5), "b": (1, 5), "b.c": (1, 5)}
