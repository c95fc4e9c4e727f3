"""The full refresh: bronze, silver and gold rebuilt in order from the landed exports.

Layout under the target folder::

    bronze/<export>/     typed rows; rejected ones carry their reason and are left out by readers
    silver/<dataset>/    dimensions and facts
    gold/<report>/       the nine reports, materialized

Every run writes to a folder of its own. Names such as ``gold.tot_rev_prf_view`` move
to it all at once when the last dataset is complete, so a run that stops midway
changes nothing for readers, and a rerun with the same ``as_of`` ends in the same
state as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.plans import bronze as B
from kaiten.plans.warehouse import Warehouse
from kaiten.schemas import EXPORTS, OPTIONAL_EXPORT_SCHEMAS
from kaiten.sources.catalogue import stored_rows
from kaiten.sources.exports import has_export
from kaiten.sources.tables import read_table, write_table


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a number of datasets (for restart drills)."""


def write_tagged(tagged: DataFrame, target_dir: str, table: str) -> None:
    """Write loaded and rejected rows to ``bronze/<table>`` in one pass."""
    write_table(tagged, os.path.join(target_dir, "bronze", table))


def write_bronze(spark: SparkSession, source_dir: str, target_dir: str, table: str) -> None:
    """Load one export into ``bronze/<table>``."""
    write_tagged(B.tag_rows(Warehouse(spark, source_dir).raw(table), table), target_dir, table)


def read_bronze(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    return B.loaded_rows(read_table(spark, os.path.join(target_dir, "bronze", table)))


def read_quarantine(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    return B.rejected_rows(read_table(spark, os.path.join(target_dir, "bronze", table)), table)


def bronze_names(target_dir: str, tables: tuple[str, ...] = EXPORTS) -> dict[str, str]:
    """Names of stored bronze tables and of their rejected rows, with their queries."""
    names = {}
    for t in tables:
        folder = os.path.join(target_dir, "bronze", t)
        names[f"bronze.{t}"] = stored_rows(folder, f"{B.REASON} IS NULL", (B.REASON,))
        names[f"quarantine.{t}"] = stored_rows(folder, f"{B.REASON} IS NOT NULL")
    return names


def delivered(spark: SparkSession, source_dir: str) -> tuple[str, ...]:
    """The exports to load: the twelve that always come, and those of the optional ones that are there."""
    return (*EXPORTS, *(t for t in OPTIONAL_EXPORT_SCHEMAS if has_export(spark, source_dir, t)))


def bronze_counts(spark: SparkSession, target_dir: str, tables=EXPORTS) -> DataFrame:
    frames = []
    for t in tables:
        df = read_table(spark, os.path.join(target_dir, "bronze", t))
        frames.append(df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col(B.REASON).isNull()).alias("rows_loaded"),
            F.count_if(F.col(B.REASON).isNotNull()).alias("rows_rejected"),
        ).select(F.lit(t).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_bronze(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load all delivered exports into bronze tables and report rows read, loaded and rejected of the twelve."""
    for t in delivered(spark, source_dir):
        write_bronze(spark, source_dir, target_dir, t)
    return bronze_counts(spark, target_dir)


def full_refresh(spark: SparkSession, source_dir: str, target_dir: str, as_of: dt.datetime | None = None,
                 stop_after: int | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold in order with one ``as_of``; report every dataset's rows.

    ``warehouse_names`` gives the names to publish afterwards. ``stop_after`` ends the run with ``RefreshStopped`` after that many
    datasets, to rehearse a restart.
    """
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    done = 0

    def step() -> None:
        nonlocal done
        done += 1
        if stop_after is not None and done >= stop_after:
            raise RefreshStopped(f"stopped after {done} datasets")

    exports = delivered(spark, source_dir)
    for t in exports:
        write_bronze(spark, source_dir, target_dir, t)
        step()
    bronze = {t: read_bronze(spark, target_dir, t) for t in exports}
    wh = Warehouse(spark, source_dir, as_of, bronze_tables=bronze)
    for name in Warehouse.SILVER:
        write_table(wh.silver(name), os.path.join(target_dir, "silver", name))
        step()
    silver = {n: read_table(spark, os.path.join(target_dir, "silver", n)) for n in Warehouse.SILVER}
    stored = _StoredWarehouse(spark, source_dir, as_of, bronze, silver)
    for name in Warehouse.GOLD:
        path = os.path.join(target_dir, "gold", name)
        write_table(stored.gold(name), path)
        if name in stored.SHARED:
            # Later reports are sums of this one.
            stored.__dict__[stored.SHARED[name]] = read_table(spark, path)
        step()
    return refresh_report(spark, target_dir)


class _StoredWarehouse(Warehouse):
    """A warehouse whose silver datasets are the stored tables."""

    SHARED = {"brcs_rev_prf_view": "branch_revenue", "waste_cost_metrics_view": "waste_metrics"}

    def __init__(self, spark, source_dir, as_of, bronze, silver):
        super().__init__(spark, source_dir, as_of, bronze_tables=bronze)
        for n, df in silver.items():
            self.__dict__[n] = df
        self.__dict__["sales"] = silver["fact_sales_transactions"].drop("processed_at", "dw_date")


def warehouse_names(spark: SparkSession, source_dir: str, target_dir: str) -> dict[str, str]:
    """Names of every dataset of a completed refresh, with their queries."""
    names = bronze_names(target_dir, delivered(spark, source_dir))
    for layer, datasets in (("silver", Warehouse.SILVER), ("gold", Warehouse.GOLD)):
        names |= {f"{layer}.{n}": stored_rows(os.path.join(target_dir, layer, n)) for n in datasets}
    return names


def refresh_report(spark: SparkSession, target_dir: str) -> DataFrame:
    """``layer, dataset, row_count`` of every stored dataset of a completed refresh."""
    frames = []
    for t in EXPORTS:
        frames.append(read_bronze(spark, target_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit("bronze").alias("layer"), F.lit(t).alias("dataset"), "row_count"))
    for layer, names in (("silver", Warehouse.SILVER), ("gold", Warehouse.GOLD)):
        for n in names:
            frames.append(read_table(spark, os.path.join(target_dir, layer, n))
                          .agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(layer).alias("layer"), F.lit(n).alias("dataset"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rerun_after_stop(spark: SparkSession, source_dir: str, target_dir: str, as_of: dt.datetime,
                     stop_after: int) -> DataFrame:
    """A refresh stopped after ``stop_after`` datasets, then run again with the same ``as_of``."""
    try:
        full_refresh(spark, source_dir, target_dir, as_of, stop_after=stop_after)
    except RefreshStopped:
        pass
    return full_refresh(spark, source_dir, target_dir, as_of)
