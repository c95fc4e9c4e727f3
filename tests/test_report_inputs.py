"""Reports over stored sales and baskets, repeated rows, and the waste model, against brute force."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from kaiten import jobs
from kaiten.plans import baskets
from kaiten.plans.models import batch_features, waste_risk_classifier
from kaiten.plans.quality import duplicate_rows_report
from kaiten.plans.warehouse import ReportWarehouse, Warehouse
from kaiten.sources import catalogue


def plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_reports_read_the_stored_sales_of_the_same_exports(spark, sf0001, sf001):
    jobs.fact_sales_transactions(spark, sf0001)
    stored, built = ReportWarehouse(spark, sf0001).sales, Warehouse(spark, sf0001).sales
    assert "Join" in plan(built) and "Join" not in plan(stored) and stored.schema == built.schema
    assert sorted(map(str, stored.collect())) == sorted(map(str, built.collect()))
    assert "Join" in plan(ReportWarehouse(spark, sf001).sales)
    catalogue.replace(spark.range(1), "silver.fact_sales_transactions", "other exports")
    assert "Join" in plan(ReportWarehouse(spark, sf0001).sales)


def test_pairs_match_brute_force(spark):
    sales = [(str(t), f"p{t * k % 7}") for t in range(60) for k in (1, 2, 2, 5)] + [("x", None), ("y", "rare"), ("y", "p1"), ("z", "p1")]
    sets = {}
    for t, p in sales:
        if p:
            sets.setdefault(t, set()).add(p)
    single, double = Counter(p for s in sets.values() for p in s), Counter(c for s in sets.values() for c in combinations(sorted(s), 2))
    n = len(sets)
    want = {(*c, k): (k / n, k / single[c[0]], k / single[c[1]], k * n / single[c[0]] / single[c[1]])
            for c, k in double.items() if k >= 0.05 * n}
    frame = spark.createDataFrame(sales, "transaction_id string, product_id string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in baskets.frequent_product_pairs(baskets.baskets(frame), 0.05).collect()}
    assert got.keys() == want.keys() != set() and all(got[k] == pytest.approx(want[k]) for k in want)
    assert baskets.frequent_product_pairs(baskets.baskets(frame.limit(0))).count() == 0


def test_items_of_baskets_are_looked_up_in_one_set(spark):
    rows = [(str(t), f"p{i}") for t in range(30) for i in range(20)] + [("0", "rare")]
    pairs = baskets.frequent_product_pairs(baskets.baskets(spark.createDataFrame(rows, "transaction_id string, product_id string")), 0.1)
    assert "INSET" in plan(pairs) and "array_intersect" not in plan(pairs)
    assert pairs.count() == 190 and pairs.where("product_b = 'rare'").count() == 0


def test_partners_are_ranked_from_one_reading_of_the_pairs(spark):
    made = [("a", "b", 0.5, 0.9, 2.0), ("a", "c", 0.5, 0.2, 3.0), ("a", "d", 0.5, 0.1, 2.0), ("a", "e", 0.4, 0.3, 9.0), ("b", "c", 0.9, 0.2, 1.0)]
    pairs = spark.createDataFrame(made, "product_a string, product_b string, confidence_ab double, confidence_ba double, lift double")
    best = baskets.product_pair_recommendations(pairs)
    directed = [(a, b, ab, lift) for a, b, ab, _, lift in made] + [(b, a, ba, lift) for a, b, _, ba, lift in made]
    want = []
    for item in "abcde":
        ranked = sorted((-c, -lift, partner) for i, partner, c, lift in directed if i == item)[:3]
        want += [(item, rank, partner, -c, -lift) for rank, (c, lift, partner) in enumerate(ranked, 1)]
    assert sorted(map(tuple, best.collect())) == want
    assert "Union" not in plan(best)


def test_repeated_rows_and_keys_are_counted(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", None), (None, 1), (None, 1), (None, None), ("c", 3)]
    tables = {"some": spark.createDataFrame(rows, "k string, v int"), "none": spark.createDataFrame([], "k string, v int")}
    out = {r.table_name: tuple(r)[1:] for r in duplicate_rows_report(tables.get, tables).collect()}
    assert out == {"some": (8, 6, 2, 3, 3, 1), "none": (0, 0, 0, 0, 0, 0)}


def test_waste_model_ranks_later_batches_and_learns_from_earlier_waste_alone(spark, sf001, tmp_path):
    wh, split = Warehouse(spark, sf001), dt.date(2025, 7, 1)
    features = batch_features(wh.dim_batches, wh.dim_ingredients, wh.dim_stores, wh.fact_inventory_transactions).cache()
    scored = waste_risk_classifier(features, str(tmp_path / "one"), split)
    assert BinaryClassificationEvaluator(rawPredictionCol="waste_risk", labelCol="wasted").evaluate(scored) > 0.5
    # Waste booked from the split on changes no score.
    unknown = features.withColumn("first_wasted", F.when(F.col("first_wasted") < F.lit(split), F.col("first_wasted")))
    again = waste_risk_classifier(unknown, str(tmp_path / "two"), split)
    risks = lambda frame: {r.batch_id: r.waste_risk for r in frame.collect()}
    assert risks(again) == pytest.approx(risks(scored))
