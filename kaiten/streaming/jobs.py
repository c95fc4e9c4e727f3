"""Streaming reports: branch revenue, late lines, waste alerts, stock on hand and header dedup.

Each job reads the exports as streams in arrival order, applies the bronze
load rules row by row, keeps its state in Structured Streaming's checkpoint
under the given folder and runs with an ``availableNow`` trigger: it
processes everything that has landed and stops. Run again, it resumes from
the checkpoint without losing or double-counting rows. Each micro-batch of an
aggregate writes the groups that it changed, numbered by the batch, so a batch that
is run again after a stop changes nothing; append-only outputs go through the
exactly-once file sink.

No watermark is set: late rows are counted whenever they arrive. The state
therefore holds one entry per group (store-day, store-ingredient, ...) and,
for the header-line joins, the rows still waiting for or matched by a
partner.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.plans import bronze as B
from kaiten.schemas import schema_of
from kaiten.sources.changes import current_rows, write_changes
from kaiten.sources.tables import make_folder
from kaiten.streaming.arrivals import folders, land_in_arrival_order, read_arrivals


def _loaded(stream: DataFrame, table: str, parse_json: bool = True) -> DataFrame:
    tagged = B.tag_rows(stream, table, parse_json=parse_json)
    return tagged.where(F.col(B.REASON).isNull()).drop(B.REASON)


def _run_updates(agg: DataFrame, root: str, name: str, keys: list[str], alert: Column | None = None) -> DataFrame:
    """Run an aggregating stream to the end of what has landed; returns the current row of every group.

    With ``alert``, the changed groups that meet it are also passed on at once, to ``alerts``.
    """
    f = folders(root)
    path = os.path.join(f["output"], name)

    def write(batch: DataFrame, number: int) -> None:
        write_changes(batch, path, number)
        if alert is not None:
            write_changes(batch.where(alert), os.path.join(f["output"], "alerts"), number)

    q = (agg.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", os.path.join(f["checkpoint"], name)).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_rows(agg.sparkSession, path, keys, agg.schema)


def _run_appends(rows: DataFrame, root: str, name: str) -> str:
    """Append a stream's rows to files, each exactly once; returns their folder."""
    f = folders(root)
    out = os.path.join(f["output"], name)
    make_folder(rows.sparkSession, out)
    q = (rows.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(f["checkpoint"], name)).trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def land(spark: SparkSession, raw: DataFrame, root: str, table: str, ends: list[dt.date]) -> DataFrame:
    """Land an export in arrival order under ``root`` and return a stream over it."""
    landing = os.path.join(folders(root)["landing"], table)
    land_in_arrival_order(raw, landing, ends)
    return read_arrivals(spark, landing, schema_of(table))


def _pairs(headers: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Matched header-line pairs, appended exactly once to a file sink; returns a stream over it.

    A stream-stream inner join emits each pair when its later member arrives;
    the append-only sink then feeds the aggregating query.
    """
    h = _loaded(headers, "pos_transactions").where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "store_id", "transaction_datetime")
    l = _loaded(lines, "pos_transaction_lines").where(F.col("transaction_id").isNotNull()).select(
        F.col("transaction_id").alias("_tid"), "line_total", F.col("created_at").alias("line_created_at"))
    pairs = h.join(l, F.col("transaction_id") == F.col("_tid")).drop("_tid")
    return headers.sparkSession.readStream.schema(pairs.schema).parquet(_run_appends(pairs, root, "pairs"))


def store_day_revenue(headers: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Revenue and matched lines per branch and sale day, from streaming headers and lines."""
    p = _pairs(headers, lines, root)
    agg = p.where(F.col("transaction_datetime").isNotNull()).groupBy(
        "store_id", F.to_date("transaction_datetime").alias("sale_date")).agg(
        F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    return _run_updates(agg, root, "store_day_revenue", ["store_id", "sale_date"])


def late_lines(headers: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Per arrival day of the line: pairs, pairs arriving over 24 hours after the sale, their value."""
    p = _pairs(headers, lines, root)
    late = F.col("line_created_at") > F.col("transaction_datetime") + F.expr("INTERVAL 24 HOURS")
    agg = p.where(F.col("line_created_at").isNotNull()).groupBy(
        F.to_date("line_created_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(late).alias("late_pairs"),
        F.coalesce(F.sum(F.when(late, F.col("line_total"))), F.lit(0.0)).alias("late_amount"))
    return _run_updates(agg, root, "late_lines", ["arrival_date"])


def waste_alerts(ledger: DataFrame, root: str, threshold: float = 100.0) -> DataFrame:
    """Branch, ingredient and day groups whose waste cost exceeds ``threshold``.

    Each micro-batch passes on its groups above the threshold as alerts; the groups
    returned are those that are still above it at the end.
    """
    m = _loaded(ledger, "inventory_ledger")
    agg = m.where((F.col("transaction_type") == "waste") & F.col("transaction_date").isNotNull()).groupBy(
        "store_id", "ingredient_id", F.col("transaction_date").alias("waste_date")).agg(
        F.sum(-F.col("unit_cost") * F.col("quantity_change")).alias("waste_cost"),
        F.count(F.lit(1)).alias("waste_rows"))
    above = F.col("waste_cost") > threshold
    return _run_updates(agg, root, "waste_by_group", ["store_id", "ingredient_id", "waste_date"], above).where(above)


def stock_on_hand(ledger: DataFrame, root: str) -> DataFrame:
    """Running stock on hand per branch and ingredient from the streamed ledger."""
    m = _loaded(ledger, "inventory_ledger")
    agg = m.groupBy("store_id", "ingredient_id").agg(
        F.coalesce(F.sum("quantity_change"), F.lit(0.0)).alias("on_hand"),
        F.count(F.lit(1)).alias("movements"), F.max("transaction_date").alias("last_movement_date"))
    return _run_updates(agg, root, "stock_on_hand", ["store_id", "ingredient_id"])


def sales_dedup(headers: DataFrame, root: str) -> DataFrame:
    """Each distinct sale header passed on once, to an append-only sink.

    The payment JSON is validated like the load does but passed on as text.
    """
    rows = _loaded(headers, "pos_transactions", parse_json=False).dropDuplicates()
    return headers.sparkSession.read.schema(rows.schema).parquet(_run_appends(rows, root, "sales_dedup"))
