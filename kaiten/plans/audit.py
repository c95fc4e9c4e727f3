"""Checks on a published warehouse before dashboards use it."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.sources.catalogue import published

DIMENSIONS = ("dim_stores", "dim_products", "dim_ingredients", "dim_batches", "dim_recipes", "dim_date")
#: Reports and the column that they sum.
MEASURES = {
    "brcs_rev_prf_view": "tot_rev", "tot_rev_prf_view": "tot_rev", "waste_cost_metrics_view": "waste_cost",
    "waste_costs_daily_view": "tot_cost", "waste_costs_ingredient_daily_view": "tot_cost",
    "waste_costs_category_daily_view": "tot_cost", "waste_costs_branch_daily_view": "tot_cost",
    "expiry_cost_metrics_view": "expiring_cost",
}
TOLERANCE = 1e-6


def _figures(spark: SparkSession) -> dict[str, tuple[float, float, float]]:
    """Rows, distinct first values and summed measure of each dataset that is found under its name."""
    names, frames = published(spark), []
    for layer, datasets in (("silver", DIMENSIONS), ("gold", MEASURES)):
        for name in datasets:
            if f"{layer}.{name}" not in names:
                continue
            try:
                rows = spark.sql(names[f"{layer}.{name}"]["query"])
            except AnalysisException:
                continue  # the files behind the name are gone
            keys = F.count_distinct(rows.columns[0]) if layer == "silver" else F.lit(0)
            total = F.coalesce(F.sum(MEASURES[name]), F.lit(0.0)) if name in MEASURES else F.lit(0.0)
            frames.append(rows.agg(F.count("*").cast("double").alias("n"), keys.cast("double").alias("keys"), total.alias("total"))
                          .select(F.lit(name).alias("name"), "n", "keys", "total"))
    return {r["name"]: (r["n"], r["keys"], r["total"]) for r in reduce(DataFrame.union, frames).collect()} if frames else {}


def published_warehouse_audit(spark: SparkSession) -> DataFrame:
    """One row per check: its two values, and whether they agree.

    ``keys_*``: a dimension has as many rows as keys. ``*_grid``: a dense report has
    a row for each combination. ``chain_revenue`` and ``total_*``: a report adds up to
    the one it sums. Every dataset is found by its published name; a missing one
    gives NULL values and a failed check.
    """
    found = _figures(spark)

    def product(*names: str) -> float | None:
        return reduce(lambda a, b: a * b, (found[n][0] for n in names)) if all(n in found for n in names) else None

    def total(name: str) -> float | None:
        return found[name][2] if name in found else None

    checks = [(f"keys_{d}", *(found[d][:2] if d in found else (None, None))) for d in DIMENSIONS]
    checks += [("revenue_grid", product("brcs_rev_prf_view"), product("dim_date", "dim_stores")),
               ("expiry_grid", product("expiry_cost_metrics_view"), product("dim_date", "dim_stores", "dim_ingredients")),
               ("chain_revenue", total("tot_rev_prf_view"), total("brcs_rev_prf_view"))]
    checks += [(f"total_{r}", total(r), total("waste_cost_metrics_view")) for r in MEASURES if r.startswith("waste_costs_")]
    rows = [(name, a, b, a is not None and b is not None and abs(a - b) <= TOLERANCE * max(abs(a), abs(b))) for name, a, b in checks]
    # A check that misses one of its datasets shows neither value.
    rows = [(name, a, b, ok) if a is not None and b is not None else (name, None, None, False) for name, a, b, ok in rows]
    return spark.createDataFrame(rows, "check_name string, left_value double, right_value double, passed boolean")
