"""Load CSV deliveries into bronze tables as they arrive, each one exactly once.

Deliveries land as ``<landing>/<table>/<delivery>/*.csv`` and stay there. A run reads
all deliveries that no earlier run has loaded, writes the rows of each table to a new
folder, and then registers all of them with one file. Only registered folders belong
to the bronze tables. So a run that stops before has loaded nothing, and the next one
starts again with the same deliveries; a run that finds nothing new changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.plans import bronze as B
from kaiten.sources.catalogue import publish, stored_rows
from kaiten.sources.csv_landing import load_csv_export
from kaiten.sources.tables import path_exists, sub_folders, write_table

DELIVERY, ATTEMPT = "_delivery", "load_attempt"
_REGISTER = ("table_name string, delivery string, load_run int, rows_read bigint, rows_loaded bigint, "
             "rows_rejected bigint, load_attempt string")


def landed(spark: SparkSession, landing_dir: str, table: str) -> dict[str, str]:
    """The deliveries of a table and their folders; a folder may be called ``delivery=<name>``."""
    folder = os.path.join(landing_dir, table)
    return {name.removeprefix("delivery="): os.path.join(folder, name) for name in sub_folders(spark, folder)}


def registered(spark: SparkSession, store: str) -> DataFrame:
    """Every loaded delivery with its run and its counts of rows."""
    path = os.path.join(store, "register")
    return spark.read.schema(_REGISTER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _REGISTER)


def _load(spark: SparkSession, table: str, found: dict[str, str], folder: str) -> dict[str, tuple[int, int]]:
    """Write the rows of several deliveries to a folder; rows loaded and rejected of each."""
    name = F.regexp_extract(F.url_decode("_metadata.file_path"), r"/(?:delivery=)?([^/]+)/[^/]+$", 1)
    write_table(load_csv_export(spark, sorted(found.values()), table, {DELIVERY: name}), folder)
    counts = spark.read.parquet(folder).groupBy(DELIVERY).agg(
        F.count_if(F.col(B.REASON).isNull()).alias("loaded"), F.count_if(F.col(B.REASON).isNotNull()).alias("rejected"))
    return {r[DELIVERY]: (r["loaded"], r["rejected"]) for r in counts.collect()}


def load_new_deliveries(spark: SparkSession, landing_dir: str, store: str, tables: Iterable[str]) -> DataFrame:
    """Append all new deliveries to the bronze tables kept under ``store``; returns one row per loaded delivery.

    Loaded rows are published as ``bronze.<table>``, rejected ones with their
    delivery and reason as ``quarantine.<table>``. Repeated rows stay.
    """
    tables = list(tables)
    known = registered(spark, store).collect()
    done = {(r["table_name"], r["delivery"]) for r in known}
    run = max((r["load_run"] for r in known), default=0) + 1
    attempt = f"{run}-{uuid.uuid4().hex[:8]}"
    rows = []
    for table in tables:
        new = {d: f for d, f in landed(spark, landing_dir, table).items() if (table, d) not in done}
        if new:
            counts = _load(spark, table, new, os.path.join(store, "rows", table, f"{ATTEMPT}={attempt}"))
            rows += [(table, d, run, sum(counts.get(d, (0, 0))), *counts.get(d, (0, 0)), attempt) for d in new]
    if rows:
        spark.createDataFrame(rows, _REGISTER).coalesce(1).write.mode("append").parquet(os.path.join(store, "register"))
    out = registered(spark, store)
    attempts: dict[str, set[str]] = {}
    for r in out.select("table_name", ATTEMPT).distinct().collect():
        attempts.setdefault(r["table_name"], set()).add(r[ATTEMPT])
    names = {}
    for table, own in attempts.items():
        folder = os.path.join(store, "rows", table)
        among = f"{ATTEMPT} IN ({', '.join(repr(a) for a in sorted(own))})"
        names[f"bronze.{table}"] = stored_rows(folder, f"{among} AND {B.REASON} IS NULL", (B.REASON, DELIVERY, ATTEMPT))
        names[f"quarantine.{table}"] = stored_rows(folder, f"{among} AND {B.REASON} IS NOT NULL", (ATTEMPT,))
    publish(spark, names)
    return out.drop(ATTEMPT)
