"""Every dataset of the warehouse against a plain Python version of its rules."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from kaiten import jobs
from kaiten.plans.warehouse import Warehouse
from kaiten.schemas import DIGIT_LIMITS, EXPORT_SCHEMAS, JSON_COLUMNS, OPTIONAL_EXPORT_SCHEMAS, TEXT_LIMITS

AS_OF = dt.datetime(2025, 7, 1, 12)


def plain(value):
    """Floats to six places, so that sums may differ in order."""
    return round(value, 6) + 0.0 if isinstance(value, float) else value


def table(frame, *drop):
    return Counter(tuple(plain(v) for v in r) for r in frame.drop("processed_at", "dw_date", *drop).collect())


def parsed(text):
    try:
        return json.loads(text, parse_int=float)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def exports(sf0001):
    """The rows of each export that load, JSON columns parsed."""
    out = {}
    for name in (*EXPORT_SCHEMAS, *OPTIONAL_EXPORT_SCHEMAS):
        out[name] = []
        for row in pq.read_table(os.path.join(sf0001, f"{name}.parquet")).to_pylist():
            row = {k: None if v in ("", "null") and isinstance(v, str) else v for k, v in row.items()}
            long = [c for c, n in TEXT_LIMITS.get(name, {}).items() if row[c] is not None and len(row[c]) > n]
            long += [c for c, n in DIGIT_LIMITS.get(name, {}).items() if row[c] is not None and len(str(abs(row[c]))) > n]
            objects = {c: parsed(row[c]) for c in JSON_COLUMNS.get(name, ()) if row[c] is not None}
            if not long and None not in objects.values():
                out[name].append(row | objects)
    return out


@pytest.fixture(scope="module")
def wh(spark, sf0001):
    return Warehouse(spark, sf0001, AS_OF)


def get(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def whole(x):
    return None if x is None else int(Decimal(repr(x)).quantize(Decimal(1), ROUND_HALF_UP))


def real(x):
    return None if x is None else float(x)


def phone(text):
    kept = re.sub(r"[^0-9+]", "", text or "")
    for prefix, least in (("+61", 0), ("61", 10), ("0", 10)):
        if text is not None and kept.startswith(prefix) and len(kept) >= least:
            d = kept[len(prefix):]
            return f"+61 {d[:1]} {d[1:5]} {d[5:9]}"
    return "invalid"


def check_newest(got, rows, key, by, make):
    """One row per key: one of those with the latest time, where none counts as latest."""
    groups = defaultdict(list)
    for r in rows:
        if r[key] is not None:
            groups[r[key]].append(r)
    assert got.total() == len(groups) == len({r[0] for r in got}) > 0
    far = dt.datetime(9999, 1, 1) if isinstance(next(r[by] for r in rows if r[by]), dt.datetime) else dt.date(9999, 1, 1)
    for r in got:
        last = max(x[by] or far for x in groups[r[0]])
        assert r in {tuple(plain(v) for v in make(x)) for x in groups[r[0]] if (x[by] or far) == last}, r


@pytest.mark.parametrize("name", [*EXPORT_SCHEMAS, *OPTIONAL_EXPORT_SCHEMAS])
def test_bronze_tables(wh, exports, name):
    json_columns = JSON_COLUMNS.get(name, ())
    keep = [i for i, c in enumerate(wh.bronze(name).columns) if c not in json_columns]
    want = Counter(tuple(plain(list(r.values())[i]) for i in keep) for r in exports[name])
    assert table(wh.bronze(name), *json_columns) == want
    for c in json_columns:
        texts = [r[0] for r in wh.bronze(name).selectExpr(f"to_json({c})").collect()]
        canonical = lambda x: json.dumps(x, sort_keys=True)
        assert Counter(canonical(parsed(t)) for t in texts if t) == Counter(canonical(r[c]) for r in exports[name] if r[c] is not None)


def test_dimensions(wh, exports):
    live = lambda name: [r for r in exports[name] if r["is_active"]]
    columns = lambda names: lambda r: [r[c] for c in names.split()]
    check_newest(table(wh.dim_stores), live("stores"), "store_id", "created_at", lambda r: (
        r["store_id"], r["store_name"], None if None in (r["store_name"], r["city"]) else f"{r['store_name']} {r['city']}",
        *columns("address suburb city state postcode")(r), phone(r["phone"]), r["manager_name"], r["opening_date"],
        get(r["store_config"], "profile"), whole(get(r["store_config"], "seating_capacity")), real(get(r["store_config"], "waste_rate")),
        r["fixed_profit_rate"]))

    def product(r):
        profit = 0.0 if None in (r["selling_price"], r["cost_price"]) else r["selling_price"] - r["cost_price"]
        pct = Decimal(repr(profit / r["selling_price"] * 100)).quantize(Decimal("0.01"), ROUND_HALF_UP) if r["selling_price"] else None
        details = r["product_details"]
        return (*columns("product_id product_name category cost_price selling_price")(r), profit, real(pct), r["prep_time_minutes"],
                whole(get(details, "nutritional_info", "calories")), real(get(details, "nutritional_info", "carbs")),
                real(get(details, "nutritional_info", "protein")), whole(get(details, "spice_level")), real(get(details, "popularity_score")))

    check_newest(table(wh.dim_products), exports["products"], "product_id", "updated_at", product)
    check_newest(table(wh.dim_ingredients), live("ingredients"), "ingredient_id", "created_at", columns(
        "ingredient_id ingredient_name category unit_of_measure cost_per_unit supplier_id shelf_life_days minimum_stock_level "
        "maximum_stock_level is_perishable storage_requirements expiry_countdown_days"))
    check_newest(table(wh.dim_batches), exports["inventory_batches"], "batch_id", "created_at", columns(
        "batch_id store_id ingredient_id quantity_received quantity_remaining cost_per_unit received_date expiry_date status"))
    check_newest(table(wh.dim_recipes), exports["recipes"], "recipe_id", "created_at", columns("recipe_id product_id recipe_name version instructions"))
    check_newest(table(wh.dim_suppliers), live("suppliers"), "supplier_id", "created_at", lambda r: (
        *columns("supplier_id supplier_name supplier_type contact_person")(r), phone(r["phone"]), r["email"], r["address"]))


def test_calendar(wh, exports):
    labels = {0: "clear sky", 3: "overcast", 45: "fog", 53: "moderate drizzle", 61: "slight rain", 75: "heavy snow", 80: "slight rain showers",
              95: "thunderstorm", 99: "thunderstorm with heavy hail"}
    want = {r["date"]: r for r in exports["calendar"]}
    got = wh.dim_date.collect()
    assert len(got) == len(want) and len(wh.dim_date.columns) == 25
    for r in got:
        source = want[r["date"]]
        assert all(r[c] == source[c] for c in list(source)[:20])
        weather = source["weather"]
        assert [r[c] for c in ("max_temp", "min_temp", "mean_temp", "precipitation_mm")] == [
            real(get(weather, k)) for k in ("temp_max_c", "temp_min_c", "temp_mean_c", "precipitation_mm")]
        code = get(weather, "weather_code")
        assert r["weather_description"] == labels.get(code, r["weather_description"] if code is not None else "unknown")


def test_sales_fact(wh, exports):
    lines, want = defaultdict(list), Counter()
    for l in exports["pos_transaction_lines"]:
        lines[l["transaction_id"]].append(l)
    for h in exports["pos_transactions"]:
        for l in lines[h["transaction_id"]] if h["transaction_id"] else ():
            tax = h["tax_amount"] * (l["line_total"] / h["total_amount"]) if h["total_amount"] and None not in (h["tax_amount"], l["line_total"]) else None
            order, pay = l["customization"], h["payment_info"]
            want[tuple(plain(v) for v in (
                h["transaction_id"], h["store_id"], h["staff_id"], l["product_id"], h["transaction_datetime"], l["quantity"], l["unit_price"],
                l["line_total"], tax, None if tax is None else l["line_total"] + tax, h["order_source"], l["preparation_notes"],
                get(order, "spice_level"), get(order, "no_rice"), get(order, "extra_sauce"), get(pay, "method"), get(pay, "card_type"),
                get(pay, "mobile_pay_provider")))] += 1
    assert table(wh.fact_sales_transactions) == want and want.total() > 1000


def test_other_facts(wh, exports):
    def rows(name, required, columns):
        return Counter(tuple(plain(r[c]) for c in columns) for r in exports[name] if all(r[c] is not None for c in required))

    moves = Counter()
    for r in exports["inventory_ledger"]:
        if r["ledger_id"] and r["transaction_date"]:
            value = None if None in (r["quantity_change"], r["unit_cost"]) else r["quantity_change"] * r["unit_cost"]
            moves[tuple(plain(v) for v in (*list(r.values())[:8], value, r["transaction_date"]))] += 1
    assert table(wh.fact_inventory_transactions) == moves
    assert table(wh.fact_waste_tracking) == rows("waste_tracking", ("waste_id", "waste_date"), list(exports["waste_tracking"][0]))
    assert table(wh.bridge_recipes_ingredients) == rows("recipe_ingredients", ("recipe_ingredient_id",), list(exports["recipe_ingredients"][0])[:7])

    lines, want = defaultdict(list), Counter()
    for l in exports["purchase_order_lines"]:
        lines[l["purchase_order_id"]].append(l)
    for o in exports["purchase_orders"]:
        none = dict.fromkeys(exports["purchase_order_lines"][0])
        for l in (lines[o["purchase_order_id"]] or [none]) if o["purchase_order_id"] else ():
            came, due = l["received_date"], o["expected_delivery_date"]
            status = "pending" if came is None else "on_time" if due and came <= due else "late"
            want[tuple(plain(v) for v in (
                l["purchase_order_line_id"], o["purchase_order_id"], o["store_id"], o["supplier_id"], l["ingredient_id"], l["quantity_ordered"],
                l["quantity_received"], l["unit_cost"], l["line_total"], o["order_date"], due, came,
                None if due is None else ((came or AS_OF.date()) - due).days, status, o["status"]))] += 1
    assert table(wh.fact_purchase_orders) == want
    assert {tuple(r) for r in wh.dim_stores.select("processed_at", "dw_date").distinct().collect()} == {(AS_OF, AS_OF.date())}


@pytest.fixture(scope="module")
def silver(wh):
    return {n: [r.asDict() for r in wh.silver(n).collect()] for n in (
        "dim_date", "dim_stores", "dim_ingredients", "dim_batches", "fact_sales_transactions", "fact_inventory_transactions")}


def in_order(rows, *keys):
    """Whether the rows are sorted by the keys, with missing values last."""
    ranked = [tuple((r[k] is None, r[k]) for k in keys) for r in rows]
    return all(a <= b for a, b in zip(ranked, ranked[1:]))


def test_revenue_reports(spark, sf0001, silver):
    revenue = defaultdict(float)
    for r in silver["fact_sales_transactions"]:
        if r["transaction_datetime"]:
            revenue[r["transaction_datetime"].date(), r["store_id"]] += r["line_total"] or 0
    want, chain = Counter(), defaultdict(lambda: [0.0, 0.0])
    for d in silver["dim_date"]:
        for s in silver["dim_stores"]:
            day, total = d["date"], revenue.get((d["date"], s["store_id"]), 0.0)
            profit = total * (s["fixed_profit_rate"] or 0)
            want[f"{day:%Y%m%d}{s['store_id'][4:]}", day, s["store_id"], s["store_name"], plain(total), plain(profit)] += 1
            chain[day][0] += total
            chain[day][1] += profit
    branch = jobs.brcs_rev_prf_view(spark, sf0001)
    assert table(branch) == want and in_order(branch.collect(), "date", "store_id")
    total = jobs.tot_rev_prf_view(spark, sf0001)
    assert table(total) == Counter((f"RP{d:%Y%m%d}", d, *map(plain, v)) for d, v in chain.items()) and in_order(total.collect(), "date")
    assert sum(v[0] for v in chain.values()) > 1000


def test_waste_reports(spark, sf0001, silver):
    days, stores = {d["date"] for d in silver["dim_date"]}, {s["store_id"]: s["store_name"] for s in silver["dim_stores"]}
    items = {i["ingredient_id"]: (i["ingredient_name"], i["category"]) for i in silver["dim_ingredients"]}
    groups = defaultdict(list)
    for r in silver["fact_inventory_transactions"]:
        if r["transaction_type"] == "waste" and r["transaction_date"] in days and r["store_id"] in stores and r["ingredient_id"] in items:
            groups[r["transaction_date"], r["store_id"], r["ingredient_id"]].append((r["quantity_change"], r["unit_cost"]))
    want, sums = Counter(), {k: defaultdict(float) for k in ("daily", "ingredient_daily", "category_daily", "branch_daily")}
    for (day, s, i), rows in groups.items():
        both = [(q, c) for q, c in rows if q is not None and c is not None]
        cost, wasted = -sum(q * c for q, c in both), -sum(q for q, _ in rows if q is not None)
        want[day, s, stores[s], i, *items[i], plain(float(cost)), plain(float(wasted)), plain(cost / wasted if wasted else 0.0)] += 1
        for name, key in (("daily", (day,)), ("ingredient_daily", (i, items[i][0], day)), ("category_daily", (items[i][1], day)),
                          ("branch_daily", (s, stores[s], day))):
            sums[name][key] += cost
    metrics = jobs.waste_cost_metrics_view(spark, sf0001)
    assert table(metrics) == want and want and in_order(metrics.collect(), "waste_date", "store_id", "category", "ingredient_id")
    orders = {"ingredient_daily": ("waste_date", "ingredient_id"), "category_daily": ("waste_date", "category"), "branch_daily": ("waste_date", "store_id")}
    for name, total in sums.items():
        report = getattr(jobs, f"waste_costs_{name}_view")(spark, sf0001)
        assert table(report) == Counter((*k, plain(float(v))) for k, v in total.items())
        rows = report.collect()
        assert in_order(rows, *orders[name]) if name in orders else in_order(rows[::-1], "waste_date")


def test_expiry_report(spark, sf0001, silver):
    days, stores = {d["date"] for d in silver["dim_date"]}, {s["store_id"]: s["store_name"] for s in silver["dim_stores"]}
    items = {i["ingredient_id"]: i for i in silver["dim_ingredients"]}
    near = defaultdict(lambda: [0.0, 0.0, 0])
    for b in silver["dim_batches"]:
        item = items.get(b["ingredient_id"])
        if b["store_id"] in stores and item and b["expiry_date"] and item["expiry_countdown_days"] is not None:
            for k in range(item["expiry_countdown_days"] + 1):
                day = b["expiry_date"] - dt.timedelta(days=k)
                if day in days:
                    group = near[day, b["store_id"], b["ingredient_id"]]
                    group[0] += (b["quantity_remaining"] or 0) * (b["cost_per_unit"] or 0)
                    group[1] += b["quantity_remaining"] or 0
                    group[2] += 1
    report = jobs.expiry_cost_metrics_view(spark, sf0001)
    assert table(report.where("batch_count_near_expiry > 0")) == Counter(
        (d, s, stores[s], i, items[i]["ingredient_name"], items[i]["category"], *map(plain, v)) for (d, s, i), v in near.items())
    assert report.count() == len(days) * len(stores) * len(items)
    assert report.where("batch_count_near_expiry = 0 and (expiring_cost <> 0 or remaining_quantity <> 0)").count() == 0


def test_stock_report(spark, sf0001, silver):
    stores, items = {s["store_id"]: s for s in silver["dim_stores"]}, {i["ingredient_id"]: i for i in silver["dim_ingredients"]}
    groups = defaultdict(list)
    for b in silver["dim_batches"]:
        if b["status"] not in (None, "EXPIRED"):
            groups[b["store_id"] if b["store_id"] in stores else None, b["ingredient_id"] if b["ingredient_id"] in items else None].append(b)
    want = Counter()
    for (s, i), rows in groups.items():
        item = items.get(i, {})
        total = [b["quantity_remaining"] for b in rows if b["quantity_remaining"] is not None]
        value = [b["quantity_remaining"] * b["cost_per_unit"] for b in rows if None not in (b["quantity_remaining"], b["cost_per_unit"])]
        low, high, held = item.get("minimum_stock_level"), item.get("maximum_stock_level"), sum(total) if total else None
        status = "LOW_STOCK" if None not in (held, low) and held < low else "OVER_STOCK" if None not in (held, high) and held > high else "OPTIMAL"
        want[s, stores.get(s, {}).get("store_name"), i, item.get("ingredient_name"), item.get("unit_of_measure"), item.get("category"), plain(held),
             low, high, status, plain(sum(value)) if value else None, len({b["batch_id"] for b in rows})] += 1
    assert table(jobs.stock_level_metrics_view(spark, sf0001)) == want and len({k[9] for k in want}) > 1
