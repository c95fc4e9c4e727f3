"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _tie_breakers(df: DataFrame, exclude: set[str]) -> list[Column]:
    # Rows tied on the ordering value are told apart by their other columns, so the
    # winner does not depend on partitioning. VARIANT values are not orderable and
    # are compared through their JSON text.
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.VariantType):
            c = F.to_json(c)
        out.append(F.asc_nulls_last(c))
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the latest ``order_col``, a NULL value counting as latest.

    ``row_number() = 1`` lets Spark apply a per-partition top-1 before the
    shuffle, so a hot key never sends all of its rows through the exchange.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_first(order_col), *_tie_breakers(df, set(keys) | {order_col})
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
