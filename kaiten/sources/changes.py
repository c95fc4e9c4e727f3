"""Stored results that grow by their changes: new or changed rows are appended, and the newest row of a key counts.

A change costs as much as the rows it touches, whatever the size of the stored
result. Writing the same numbered change again leaves the result as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiten.session import run_folder
from kaiten.sources.tables import move_folder, path_exists

CHANGE = "_change"


def write_changes(rows: DataFrame, path: str, number: int) -> None:
    """Append the new state of some keys as change ``number``; a higher number is newer."""
    rows.withColumn(CHANGE, F.lit(number).cast("long")).write.mode("append").parquet(path)


def last_change(spark: SparkSession, path: str) -> int | None:
    """The newest change's number; None before the first one."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max(CHANGE)).first()[0]


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """One row per key, as last written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rest = [f.name for f in schema if f.name not in keys]
    newest = F.max_by(F.struct(*rest), CHANGE).alias("newest")
    return spark.read.parquet(path).groupBy(*keys).agg(newest).select(
        *(f.name if f.name in keys else F.col(f"newest.{f.name}") for f in schema))


def write_once(rows: DataFrame, path: str) -> None:
    """Write a folder unless it is there already. It appears whole or not at all."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        folder = run_folder(spark, "once")
        rows.write.parquet(folder)
        move_folder(spark, folder, path)


def done_through(spark: SparkSession, path: str) -> dt.date | None:
    """The last day recorded as processed."""
    return spark.read.schema("through date").parquet(path).agg(F.max("through")).first()[0] if path_exists(spark, path) else None


def record_done(spark: SparkSession, path: str, through: dt.date) -> None:
    spark.createDataFrame([(through,)], "through date").coalesce(1).write.mode("append").parquet(path)
