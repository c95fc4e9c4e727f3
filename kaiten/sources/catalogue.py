"""Names of stored tables and reports, the same for every session that uses the storage.

A name such as ``silver.dim_stores`` stands for a query over stored files. Names are
kept as rows of one small log table under the storage root, and the newest row of a
name counts. Names that are published together arrive in one file, so readers see
all of them change at once, and a run that stops before has changed none.

In the session that publishes them, the names are also views of Spark's catalogue, so
that ``spark.table("silver.dim_stores")`` and SQL find them; in other applications
``register_names`` makes them so.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kaiten.session import job_folder, run_folder
from kaiten.sources.tables import path_exists, write_table

_LOG = "name string, query string, origin string, published_at long"


def stored_rows(folder: str, where: str = "true", without: tuple[str, ...] = ()) -> str:
    """The query that reads a stored folder."""
    columns = f"* EXCEPT ({', '.join(without)})" if without else "*"
    return f"SELECT {columns} FROM parquet.`{folder}` WHERE {where}"


def _register(spark: SparkSession, name: str, query: str) -> None:
    layer, table = name.split(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{job_folder(spark, 'databases', layer)}'")
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{table}` AS {query}")


def publish(spark: SparkSession, queries: dict[str, str], origin: str = "") -> None:
    """Make each name, ``layer.table``, stand for its query from now on, all at once.

    ``origin`` says what the tables were built from. Names that stand for their query already are left alone.
    """
    known = published(spark)
    queries = {n: q for n, q in queries.items() if n not in known or (known[n]["query"], known[n]["origin"]) != (q, origin)}
    if not queries:
        return
    at = time.time_ns()
    rows = spark.createDataFrame([(n, q, origin, at) for n, q in queries.items()], _LOG)
    rows.coalesce(1).write.mode("append").parquet(job_folder(spark, "catalogue"))
    for name, query in queries.items():
        _register(spark, name, query)


def published(spark: SparkSession) -> dict[str, Row]:
    """The current ``query`` and ``origin`` of every name."""
    log = job_folder(spark, "catalogue")
    if not path_exists(spark, log):
        return {}
    newest = spark.read.schema(_LOG).parquet(log).groupBy("name").agg(
        F.max(F.struct("published_at", "query", "origin")).alias("newest"))
    return {r["name"]: r["newest"] for r in newest.collect()}


def read(spark: SparkSession, name: str, origin: str | None = None) -> DataFrame | None:
    """The rows that the name stands for now; None if nobody published it, or not from the ``origin`` asked for."""
    found = published(spark).get(name)
    return None if found is None or origin not in (None, found["origin"]) else spark.sql(found["query"])


def replace(df: DataFrame, name: str, origin: str = "") -> DataFrame:
    """Store ``df`` and let the name stand for it. Frames read before keep their rows."""
    folder = run_folder(df.sparkSession, name)
    write_table(df, folder)
    publish(df.sparkSession, {name: stored_rows(folder)}, origin)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def register_names(spark: SparkSession) -> list[str]:
    """Make all published names known to this session's SQL; returns them."""
    names = published(spark)
    for name, found in names.items():
        _register(spark, name, found["query"])
    return sorted(names)
