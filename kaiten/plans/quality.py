"""Data-quality profiles of the exports and of the warehouse's joins.

Each profile scans a table once: all of a table's per-column counters are
computed in one aggregation and then unpivoted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiten.functions.columns import null_tokens
from kaiten.plans.bronze import REASON, json_value, rejected_rows
from kaiten.schemas import DEFAULT_NULL_TOKENS, JSON_COLUMNS, text_columns


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_spelling_profile(raw: Callable[[str], DataFrame], tables: Iterable[str]) -> DataFrame:
    """How each text column spells missing values, before the load's null rule."""
    frames = []
    for t in tables:
        cols = text_columns(t)
        df = raw(t)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            x = F.col(c)
            aggs += [F.count_if(x.isNull()).alias(f"{c}__null"), F.count_if(x == "").alias(f"{c}__empty"),
                     F.count_if(x == "null").alias(f"{c}__word"), F.count_if(x == "NULL").alias(f"{c}__upper"),
                     F.count_if(x.rlike(r"^\s+$")).alias(f"{c}__blank")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__null`, `{c}__empty`, `{c}__word`, `{c}__upper`, `{c}__blank`" for c in cols)
        frames.append(wide.selectExpr(
            f"'{t}' AS table_name", "rows",
            f"stack({len(cols)}, {stack}) AS (column_name, null_count, empty_count, null_word_count, "
            "upper_null_count, blank_count)"))
    return _union(frames).select("table_name", "column_name", "rows", "null_count", "empty_count",
                                 "null_word_count", "upper_null_count", "blank_count")


def _key_paths(doc: str) -> list[str] | None:
    obj = json.loads(doc)
    if not isinstance(obj, dict):
        return None
    out: list[str] = []
    stack = [("", obj)]
    while stack:
        prefix, o = stack.pop()
        for k, v in o.items():
            path = f"{prefix}{k}"
            out.append(path)
            if isinstance(v, dict):
                stack.append((path + ".", v))
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def json_key_paths(docs: pd.Series) -> pd.Series:
    """Object key paths at any depth (``a.b``) of canonical JSON text; arrays are not entered."""
    return docs.map(lambda d: None if d is None else _key_paths(d))


def json_key_profile(raw: Callable[[str], DataFrame], tables: Iterable[str]) -> DataFrame:
    """Which keys occur in the JSON columns and in how many rows.

    A value counts if the load would accept it and it is an object, also one without
    keys. Values are grouped by their shape first, so keys are listed once for each of
    the few shapes.
    """
    out = []
    for t in tables:
        for c in JSON_COLUMNS.get(t, ()):
            rows = raw(t)
            shape = F.schema_of_variant("v")
            shapes = (rows.select(json_value(rows, null_tokens(c, DEFAULT_NULL_TOKENS)).alias("v")).where(shape.startswith("OBJECT"))
                      .groupBy(shape.alias("shape")).agg(F.count("*").alias("n"), F.first(F.to_json("v")).alias("example")))
            counts = shapes.select("n", F.explode(F.array_distinct(json_key_paths("example"))).alias("k")).groupBy("k").agg(F.sum("n").alias("n"))
            out.append(counts.crossJoin(shapes.agg(F.sum("n").alias("rows_parsed"))).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col("k").alias("json_key"),
                F.col("n").cast("bigint").alias("rows_with_key"), "rows_parsed"))
    return _union(out)


def duplicate_rows_report(raw: Callable[[str], DataFrame], tables: Iterable[str]) -> DataFrame:
    """Repeated whole rows and repeated or missing first-column keys per export.

    Equal rows are counted first, and those counts are summed by key, so each export is scanned once.
    """
    frames = []
    for t in tables:
        df = raw(t)
        first = F.col(df.columns[0])
        rows = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
        keys = rows.groupBy(first).agg(F.sum("n").alias("n"), F.count("*").alias("different"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        frames.append(keys.agg(
            total("n").alias("rows"), total("different").alias("distinct_rows"), total(F.col("n") - F.col("different")).alias("repeated_rows"),
            total(F.when(first.isNull(), F.col("n"))).alias("first_null"), F.count(first).alias("first_distinct"),
            F.count_if(first.isNotNull() & (F.col("n") > 1)).alias("first_repeated"),
        ).select(F.lit(t).alias("table_name"), "*"))
    return _union(frames)


def _key_check(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, fact_name: str) -> DataFrame:
    # Reduce the fact to one row per key value before matching it to the dimension.
    per_key = fact.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    known = dim.select(F.col(dim_key).alias("_k"), F.lit(True).alias("_known")).distinct()
    j = per_key.join(known, "_k", "left")
    unknown = F.col("_k").isNotNull() & F.col("_known").isNull()
    return j.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).cast("bigint").alias("unknown_rows"),
        F.count_if(unknown).cast("bigint").alias("unknown_keys"),
    ).select(F.lit(fact_name).alias("fact"), F.lit(key).alias("key_column"), "null_rows", "unknown_rows",
             "unknown_keys")


def unknown_dimension_keys(sales: DataFrame, movements: DataFrame, purchases: DataFrame,
                           dim_stores: DataFrame, dim_products: DataFrame, dim_ingredients: DataFrame,
                           dim_batches: DataFrame) -> DataFrame:
    """Fact rows that refer to stores, products, ingredients or batches missing from the dimensions."""
    return _union([
        _key_check(sales, "store_id", dim_stores, "store_id", "sales"),
        _key_check(sales, "product_id", dim_products, "product_id", "sales"),
        _key_check(movements, "store_id", dim_stores, "store_id", "ledger"),
        _key_check(movements, "ingredient_id", dim_ingredients, "ingredient_id", "ledger"),
        _key_check(movements, "batch_id", dim_batches, "batch_id", "ledger"),
        _key_check(purchases, "ingredient_id", dim_ingredients, "ingredient_id", "purchases"),
    ])


def _delay_days(later: Column, earlier: Column) -> Column:
    return F.floor(F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(86_400_000_000)).cast("bigint")


def _bucket(d: Column) -> Column:
    return (F.when(d < 0, F.lit("early")).when(d == 0, F.lit("0")).when(d == 1, F.lit("1"))
            .when(d <= 7, F.lit("2-7")).when(d <= 30, F.lit("8-30")).otherwise(F.lit(">30")))


def late_arrival_profile(headers: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """How many whole days sales and ledger rows reach the exports after they happened."""
    h = headers.select(_delay_days(F.col("created_at"), F.col("transaction_datetime")).alias("d"))
    ht = headers.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "transaction_datetime")
    lt = lines.where(F.col("transaction_id").isNotNull()).select("transaction_id", "created_at")
    ln = lt.join(ht, "transaction_id").select(
        _delay_days(F.col("created_at"), F.col("transaction_datetime")).alias("d"))
    lg = ledger.select(F.datediff(F.col("created_at"), F.col("transaction_date")).cast("bigint").alias("d"))
    frames = []
    for name, df in (("pos_transactions", h), ("pos_transaction_lines", ln), ("inventory_ledger", lg)):
        frames.append(df.where(F.col("d").isNotNull()).groupBy(_bucket(F.col("d")).alias("bucket")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("d").alias("max_delay_days")).select(
            F.lit(name).alias("table_name"), "bucket", "rows", "max_delay_days"))
    return _union(frames)


def load_counts(tagged: Callable[[str], DataFrame], tables: Iterable[str]) -> DataFrame:
    """Rows read, loaded and rejected per export under the bronze load rules."""
    return _union([
        tagged(t).agg(F.count(F.lit(1)).alias("rows_read"),
                      F.count_if(F.col(REASON).isNull()).alias("rows_loaded"),
                      F.count_if(F.col(REASON).isNotNull()).alias("rows_rejected"))
        .select(F.lit(t).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected")
        for t in tables])


def load_reject_quarantine(tagged: Callable[[str], DataFrame], tables: Iterable[str]) -> DataFrame:
    """Every row the bronze load rejects, with its export and first failing column."""
    return _union([rejected_rows(tagged(t), t) for t in tables])
