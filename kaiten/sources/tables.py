"""Stored tables: Parquet folders that are either complete or ignored.

Spark's file committer moves task output into place at job commit and writes
``_SUCCESS`` last, so a folder without that marker is a write that stopped
midway. ``read_table`` refuses such a folder; ``write_table`` replaces a table
in one overwrite, so a rerun never appends to an earlier run's rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder to its place, which must be free."""
    fs, p = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if fs.exists(p) or not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(source), p):
        raise FileExistsError(f"can't move {source} to {target}")


def sub_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path`` (none if it doesn't exist)."""
    fs, p = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (committed atomically per job)."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(path)
