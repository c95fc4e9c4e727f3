"""Reports against plain Python versions over small made-up tables with NULLs, repeated rows and unknown ids."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from kaiten.plans import purchasing, recall, sales, waste

DAY0 = dt.date(2024, 1, 1)
STORES, INGREDIENTS, PRODUCTS = ["STR_1", "STR_2", "STR_9", None], ["ING_1", "ING_2", None], ["PRD_1", "PRD_2", None]


@pytest.fixture(scope="module")
def rng():
    return random.Random(11)


def some(rng, values, n, maker):
    """n made-up rows, some of them twice."""
    rows = [maker() for _ in range(n)]
    return rows + rng.sample(rows, n // 10)


def month(day):
    return dt.date(day.year, day.month, 1)


def close(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert list(got[key]) == [v if not isinstance(v, float) else pytest.approx(v, abs=1e-6) for v in values], key


def keyed(frame, n):
    rows = [tuple(r) for r in frame.collect()]
    assert len({r[:n] for r in rows}) == len(rows)
    return {r[:n]: r[n:] for r in rows}


@pytest.fixture(scope="module")
def sold(spark, rng):
    rows = some(rng, None, 900, lambda: (
        f"T{rng.randrange(300)}", rng.choice(STORES), rng.choice(PRODUCTS),
        rng.choice((None, *[dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(2000)) for _ in range(20)])),
        rng.choice((None, 1, 2, -1)), rng.choice((None, 0.0, 4.5, 12.25))))
    return rows, spark.createDataFrame(rows, "transaction_id string, store_id string, product_id string, "
                                             "transaction_datetime timestamp_ntz, quantity long, line_total double")


@pytest.fixture(scope="module")
def moved(spark, rng):
    kinds = ("usage", "waste", "adjustment", "purchase", "Waste", None)
    rows = some(rng, None, 900, lambda: (
        rng.choice(STORES), rng.choice(INGREDIENTS), rng.choice(("B1", "B2", "B3", None)), rng.choice(kinds),
        rng.choice((None, 5.0, -1.5, -0.125, -4.0)), rng.choice((None, 2.0, 3.5)), DAY0 + dt.timedelta(days=rng.randrange(-5, 90))))
    frame = spark.createDataFrame(rows, "store_id string, ingredient_id string, batch_id string, transaction_type string, "
                                        "quantity_change double, unit_cost double, transaction_date date")
    return rows, frame.withColumn("transaction_value", F.col("quantity_change") * F.col("unit_cost"))


def test_sales_take_the_rate_of_their_time(spark, sold):
    t = dt.datetime
    stores = [("STR_1", t(2024, 1, 10, 5), 0.1), ("STR_1", t(2024, 2, 1), 0.2), ("STR_1", t(2024, 2, 1), 0.2), ("STR_1", None, 9.0),
              ("STR_2", t(2023, 1, 1), 0.3), ("STR_2", t(2024, 1, 20), 0.4), ("STR_2", t(2024, 1, 20), None), ("STR_2", t(2024, 2, 20), 0.5)]
    frame = spark.createDataFrame(stores, "store_id string, created_at timestamp_ntz, fixed_profit_rate double")
    want = defaultdict(lambda: [0.0, 0.0, 0.0])
    for _, store, _, at, _, total in sold[0]:
        if store is None or at is None:
            continue
        since = max((s[1] for s in stores if s[0] == store and s[1] and s[1] <= at), default=None)
        rates = {s[2] for s in stores if since and s[:2] == (store, since)}
        rate = rates.pop() if len(rates) == 1 else None
        group = want[store, month(at.date())]
        group[0] += total or 0
        group[1 if rate is not None else 2] += (total or 0) * (1 if rate is None else rate)
    close(keyed(sales.profit_at_historic_rates(sold[1], frame), 2), want)


def test_branch_profit_and_loss(spark, sold, moved):
    want = defaultdict(lambda: [0.0] * 4)
    known = ("STR_1", "STR_2")
    for _, store, _, at, _, total in sold[0]:
        if store in known and at:
            want[store, month(at.date())][0] += total or 0
    for store, _, _, kind, quantity, cost, day in moved[0]:
        if store in known and kind in ("usage", "waste", "adjustment"):
            want[store, month(day)][("usage", "waste", "adjustment").index(kind) + 1] -= (quantity or 0) * (cost or 0)
    full = {k: [*v, v[0] - sum(v[1:]), 100 * v[1] / v[0] if v[0] else None] for k, v in want.items()}
    dim = spark.createDataFrame([(s,) for s in known], "store_id string")
    close(keyed(sales.branch_profit_and_loss(sold[1], moved[1], dim), 2), full)


def test_days_far_from_the_usual_revenue(spark, rng):
    days = [DAY0 + dt.timedelta(days=i) for i in range(120) if i not in (20, 33, 34)]
    rev = {(s, d): rng.choice((0.0, 10.0, 11.0, 12.0, 30.0, 4.0)) for s in ("a", "b") for d in days}
    want = {}
    for (s, d), r in rev.items():
        before = [rev[s, e] for k in range(1, 9) if (s, e := d - dt.timedelta(days=7 * k)) in rev]
        if len(before) >= 4 and (usual := median(before)) > 0 and not 0.5 <= r / usual <= 2:
            want[s, d] = [r, usual, r / usual, "low" if r < usual else "high"]
    frame = spark.createDataFrame([(*k, v) for k, v in rev.items()], "store_id string, date date, tot_rev double")
    close(keyed(sales.revenue_anomaly_days(frame), 2), want)


def test_recall_finds_what_was_sold_while_a_batch_was_used(spark, sold, moved):
    batches = [("B1", "QUARANTINED"), ("B1", "ACTIVE"), ("B1", "QUARANTINED"), ("B2", "quarantined"), ("B3", "QUARANTINED"), (None, "QUARANTINED")]
    recipes = [("R1", "PRD_1"), ("R1", "PRD_1"), ("R2", "PRD_1"), ("R3", "PRD_2"), ("R4", None), (None, "PRD_2")]
    parts = [("R1", "ING_1"), ("R2", "ING_1"), ("R2", "ING_1"), ("R3", "ING_2"), ("R4", "ING_1"), (None, "ING_1")]
    # Only a few days of use, so that the window matters.
    used = [r for r in moved[0] if 20 <= (r[6] - DAY0).days <= 40]
    frame = moved[1].where(F.col("transaction_date").between(DAY0 + dt.timedelta(days=20), DAY0 + dt.timedelta(days=40)))
    want = {}
    for b in ("B1", "B3"):
        for s in STORES[:3]:
            for i in INGREDIENTS[:2]:
                days = [r[6] for r in used if r[:4] == (s, i, b, "usage")]
                for p in {q for r, q in recipes for r2, j in parts if r == r2 and r and j == i and q}:
                    own = [x for x in sold[0] if days and x[1] == s and x[2] == p and x[3] and min(days) <= x[3].date() <= max(days)]
                    if own:
                        want[b, s, i, p] = [min(days), max(days), len({x[0] for x in own}), sum(x[4] or 0 for x in own)]
    assert want
    got = recall.quarantined_batch_trace(
        spark.createDataFrame(batches, "batch_id string, status string"), frame, spark.createDataFrame(recipes, "recipe_id string, product_id string"),
        spark.createDataFrame(parts, "recipe_id string, ingredient_id string"), sold[1])
    close(keyed(got, 4), want)


@pytest.fixture(scope="module")
def logged(spark, rng):
    reasons = ("SPOILED", " spoiled ", "null", "NULL ", "", None, "over cooked")
    rows = some(rng, None, 300, lambda: (rng.choice(STORES), rng.choice(INGREDIENTS), DAY0 + dt.timedelta(days=rng.randrange(70)),
                                         rng.choice((None, 1.5, 2.0)), rng.choice((None, 0.0, 7.25)), rng.choice(reasons)))
    return rows, spark.createDataFrame(rows, "store_id string, ingredient_id string, waste_date date, quantity_wasted double, "
                                             "total_cost double, waste_reason string")


def test_waste_log_against_ledger(logged, moved):
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0, 0.0, 0.0])
    for s, i, day, quantity, cost, _ in logged[0]:
        w = want[s, i, month(day)]
        w[0], w[1], w[2], w[3] = w[0] + 1, w[1] + (quantity or 0), w[2] + (cost or 0), w[3] + 1.1 * (cost or 0)
    for s, i, _, kind, quantity, cost, day in moved[0]:
        if kind == "waste":
            w = want[s, i, month(day)]
            w[4], w[5], w[6] = w[4] + 1, w[5] - (quantity or 0), w[6] - (quantity or 0) * (cost or 0)
    close(keyed(waste.waste_log_vs_ledger(logged[1], moved[1]), 3), want)


def test_waste_by_reason(logged):
    want, totals = defaultdict(lambda: [0, 0.0, 0.0]), defaultdict(float)
    for s, _, day, quantity, cost, reason in logged[0]:
        reason = (reason or "").strip(" ").lower()
        w = want[s, month(day), "unstated" if reason in ("", "null") else reason]
        w[0], w[1], w[2] = w[0] + 1, w[1] + (quantity or 0), w[2] + (cost or 0)
        totals[s, month(day)] += cost or 0
    close(keyed(waste.waste_cost_by_reason(logged[1]), 3),
          {k: [*v, v[2] / totals[k[:2]] if totals[k[:2]] else None] for k, v in want.items()})


def test_sourcing_options(spark, rng):
    rows = some(rng, None, 300, lambda: (rng.choice(("SUP_1", "SUP_2", "SUP_3", "SUP_9", None)), rng.choice(INGREDIENTS), rng.choice((None, 0, 3, 7)),
                                         rng.choice((None, 2.1, 3.3, 0.7)), rng.choice(("on_time", "late", "pending"))))
    frame = spark.createDataFrame(rows, "supplier_id string, ingredient_id string, quantity_ordered long, unit_cost double, delivery_status string")
    names = {"SUP_1": "One", "SUP_2": None, "SUP_3": "Three"}
    want = {}
    for i in INGREDIENTS[:2]:
        for s, name in names.items():
            own = [r for r in rows if r[:2] == (s, i) and r[2] and r[3] is not None]
            quantity, paid = sum(r[2] for r in own), sum(r[2] * r[3] for r in own)
            arrived = [r[4] == "on_time" for r in own if r[4] != "pending"]
            want[i, s] = [name, quantity, paid, paid / quantity, sum(arrived) / len(arrived)]
    for (i, s), w in want.items():
        low = min(v[3] for (j, _), v in want.items() if j == i)
        w += [low, low * w[1]]
    dim = spark.createDataFrame(list(names.items()), "supplier_id string, supplier_name string")
    got = keyed(purchasing.ingredient_sourcing_options(frame, dim), 2)
    close(got, want)
    assert all(g[6] <= g[2] for g in got.values())
