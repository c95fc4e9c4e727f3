"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kaiten.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared storage and read it back.

    This cuts lineage: a lost executor costs a reread, not a recomputation, and
    a table used twice is computed once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds a ``<name>.parquet`` for each."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
