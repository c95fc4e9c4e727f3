"""Incremental maintenance: history tables, merges and day-by-day appends.

Stored tables live under a folder given by the caller. Appends and merges are
idempotent: replaying a batch or restarting after a stop never adds a row
twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiten.functions.phones import phone_format
from kaiten.operators.dedupe import latest_per_key
from kaiten.plans import gold as G
from kaiten.plans import silver as S
from kaiten.session import run_folder
from kaiten.sources import catalogue
from kaiten.sources.changes import current_rows, done_through, last_change, record_done, write_changes, write_once
from kaiten.sources.tables import path_exists, write_table


# -- store history ----------------------------------------------------------------

def store_history_scd2(stores: DataFrame) -> DataFrame:
    """Every store version as a validity interval ``[valid_from, valid_to)``."""
    s = stores.where(F.col("store_id").isNotNull() & F.col("created_at").isNotNull())
    s = latest_per_key(s.withColumn("_v", F.col("created_at")), ["store_id", "_v"], "created_at").drop("_v")
    w = Window.partitionBy("store_id").orderBy("created_at")
    nxt = F.lead("created_at").over(w)
    return s.select(
        "store_id", F.row_number().over(w).cast("int").alias("version_number"), "store_name", "city",
        phone_format(F.col("phone")).alias("phone"), "is_active", "fixed_profit_rate",
        F.col("created_at").alias("valid_from"), nxt.alias("valid_to"), nxt.isNull().alias("is_current"))


# -- product dimension merge --------------------------------------------------------

ORDER_COL = "_updated_at"


def _products_with_order(products: DataFrame, as_of: dt.datetime) -> DataFrame:
    winners = latest_per_key(products.where(F.col("product_id").isNotNull()), ["product_id"], "updated_at")
    dim = S.dim_products(winners, as_of)
    return dim.join(winners.select("product_id", F.col("updated_at").alias(ORDER_COL)), "product_id")


#: The merged table with its ordering column; readers use ``silver.dim_products``.
MERGED = "merge.dim_products"


def upsert_products(spark: SparkSession, changes: DataFrame, as_of: dt.datetime, origin: str = "") -> DataFrame:
    """Merge changed product rows into the stored product dimension.

    A stored row is replaced when a change row wins under the dimension's rule
    (latest ``updated_at``, NULL as latest); new products are inserted. The merged
    table takes the name ``silver.dim_products``. A table that was merged from
    exports of another ``origin`` is started anew.
    """
    merged = _products_with_order(changes, as_of)
    stored = catalogue.published(spark).get(MERGED)
    if stored is not None and stored["origin"] == origin:
        merged = latest_per_key(spark.sql(stored["query"]).unionByName(merged), ["product_id"], ORDER_COL)
    folder = run_folder(spark, "dim_products")
    write_table(merged, folder)
    catalogue.publish(spark, {"silver.dim_products": catalogue.stored_rows(folder, without=(ORDER_COL,)),
                              MERGED: catalogue.stored_rows(folder)}, origin)
    return spark.read.parquet(folder)


def dim_upsert_merge(spark: SparkSession, products: DataFrame, as_of: dt.datetime, origin: str = "",
                     split: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Build the product dimension from an initial load, then merge the later changes."""
    initial = products.where(F.col("updated_at") < F.lit(split))
    changes = products.where(~(F.col("updated_at") < F.lit(split)) | F.col("updated_at").isNull())
    upsert_products(spark, initial, as_of, origin)
    return upsert_products(spark, changes, as_of, origin).drop(ORDER_COL)


# -- day-batch sales append ---------------------------------------------------------

def _arrived(df: DataFrame, cols: tuple[str, ...], alias: str, hi: dt.date) -> DataFrame:
    d = F.to_date("created_at")
    return df.where(F.col("transaction_id").isNotNull() & F.col("created_at").isNotNull() & (d <= F.lit(hi))) \
        .select(*cols, d.alias(alias))


def fact_rows_arriving(headers: DataFrame, lines: DataFrame, lo: dt.date | None, hi: dt.date) -> DataFrame:
    """Sales-fact rows of pairs whose later member arrived in ``(lo, hi]``, with ``arrival_date``.

    Only pairs with a new member are joined: new headers with all lines that
    have arrived, and earlier headers with new lines.
    """
    h = _arrived(headers, S.HEADER_COLUMNS, "_hd", hi)
    l = _arrived(lines, S.LINE_COLUMNS, "_ld", hi)
    if lo is None:
        j = h.join(l, "transaction_id")
    else:
        new_h, old_h = h.where(F.col("_hd") > F.lit(lo)), h.where(F.col("_hd") <= F.lit(lo))
        j = new_h.join(l, "transaction_id").unionByName(
            old_h.join(l.where(F.col("_ld") > F.lit(lo)), "transaction_id"))
    return S.project_sales(j.withColumn("arrival_date", F.greatest("_hd", "_ld")), "arrival_date")


def sales_incremental_append(spark: SparkSession, headers: DataFrame, lines: DataFrame, path: str,
                             run_ends: list[dt.date]) -> DataFrame:
    """Grow the stored sales fact run by run of arrival days.

    Each run covers the arrival days after the last completed run up to its
    end date and writes the new pairs into its own partition (replaced on
    replay, so nothing is added twice); then it records the end date as done.
    A restart resumes after the last completed run. Headers and lines of all runs
    still to do are joined once and laid out by run, so that each run reads its own
    rows alone and a long backlog costs no more than its rows.
    """
    data, progress = os.path.join(path, "rows"), os.path.join(path, "progress")
    done = done_through(spark, progress)
    todo = sorted({end for end in run_ends if done is None or end > done})
    arriving = fact_rows_arriving(headers, lines, done, todo[-1] if todo else dt.date.max)
    if done is None and not todo:
        return spark.createDataFrame([], arriving.schema)
    stored = T.StructType([*arriving.schema, T.StructField("run_through", T.DateType())])
    if todo:
        waiting = run_folder(spark, "sales_arrivals")
        run = F.coalesce(*(F.when(F.col("arrival_date") <= F.lit(end), F.lit(end)) for end in todo))
        write_table(arriving.withColumn("run_through", run), waiting, ["run_through"])
    for end in todo:
        rows = spark.read.schema(stored).parquet(waiting).where(F.col("run_through") == F.lit(end))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_through").parquet(data))
        record_done(spark, progress, end)
    # Partition-wise overwrites leave no job marker; the progress table says what is complete.
    return spark.read.schema(stored).parquet(data).drop("run_through")


def month_ends(first: dt.date, last: dt.date, months: int = 3) -> list[dt.date]:
    """Run end dates every ``months`` months from ``first`` through ``last``."""
    out, y, m = [], first.year, first.month
    while True:
        m += months
        y, m = y + (m - 1) // 12, (m - 1) % 12 + 1
        end = dt.date(y, m, 1) - dt.timedelta(days=1)
        if end >= last:
            out.append(last)
            return out
        out.append(end)


# -- ledger merge -----------------------------------------------------------------

LEDGER_FACT_COLUMNS = ("ledger_id", "store_id", "ingredient_id", "batch_id", "transaction_type",
                       "quantity_change", "quantity_after", "unit_cost", "transaction_value", "transaction_date")
MONTH = "_month"


def merge_ledger_batch(spark: SparkSession, path: str, batch: DataFrame, delivery: str) -> None:
    """Merge one delivery of ledger rows: reject rows without keys, skip re-deliveries, insert the rest.

    Rows equal in every column to a stored row are dropped by a null-safe anti-join.
    The table is kept by month of the movement, and only the delivery's months are
    read. Rejected rows are kept once for each delivery, however often it is merged.
    """
    valid = F.col("ledger_id").isNotNull() & F.col("transaction_date").isNotNull()
    rows = (batch.where(valid).withColumn("transaction_value", F.col("quantity_change") * F.col("unit_cost"))
            .select(*LEDGER_FACT_COLUMNS, F.date_format("transaction_date", "yyyy-MM").alias(MONTH)).distinct())
    data = os.path.join(path, "rows")
    if path_exists(spark, data):
        months = [r[MONTH] for r in rows.select(MONTH).distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(data).where(F.col(MONTH).isin(months))
        rows = rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in rows.columns], "left_anti")
    rows.write.mode("append").partitionBy(MONTH).parquet(data)
    write_once(batch.where(~valid), os.path.join(path, "rejected", delivery))


def ledger_incremental_merge(spark: SparkSession, ledger: DataFrame, path: str,
                             run_ends: list[dt.date]) -> DataFrame:
    """Merge the ledger delivery by delivery (by ``created_at`` date, undated rows last)."""
    progress = os.path.join(path, "progress")
    done, ends, d = done_through(spark, progress), sorted(run_ends), F.col("created_at")
    for i, end in enumerate(ends):
        if done is None or end > done:
            after = d > F.lit(ends[i - 1]) if i else F.lit(True)
            merge_ledger_batch(spark, path, ledger.where((d <= F.lit(end)) & after), end.isoformat())
            record_done(spark, progress, end)
    # Undated rows arrive last; merging them again is a no-op.
    merge_ledger_batch(spark, path, ledger.where(d.isNull()), "undated")
    columns = S.fact_inventory_transactions(ledger, dt.datetime(1970, 1, 1)).select(*LEDGER_FACT_COLUMNS).schema
    # The partition column comes along with any schema.
    return spark.read.schema(columns).parquet(os.path.join(path, "rows")).select(*LEDGER_FACT_COLUMNS)


# -- branch revenue refresh -------------------------------------------------------

def refresh_branch_revenue(spark: SparkSession, path: str, dim_date: DataFrame, dim_stores: DataFrame,
                           old_headers: DataFrame, old_lines: DataFrame,
                           new_headers: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Write only the (date, store) rows of the stored branch revenue report that new sales touch.

    The first call stores the report of the old sales. Later ones find the store-days
    of new headers and of headers with new lines, and only sales of these days are
    joined again. Their rows replace the stored ones; all others stay as they are.
    """
    keys, first = ["date", "store_id"], G.branch_revenue(dim_date, dim_stores, S.sales_lines(old_headers, old_lines))
    number = last_change(spark, path)
    if number is None:
        write_changes(first, path, 0)
        return current_rows(spark, path, keys, first.schema)
    day = F.to_date("transaction_datetime").alias("date")
    late = old_headers.join(new_lines.select("transaction_id").distinct(), "transaction_id", "left_semi")
    touched = new_headers.select("store_id", day).union(late.select("store_id", day)).distinct()
    headers = old_headers.unionByName(new_headers).withColumn("date", day).join(touched, keys, "left_semi").drop("date")
    sales = S.sales_lines(headers, old_lines.unionByName(new_lines))
    fresh = G.branch_revenue(dim_date, dim_stores, sales).join(touched, keys, "left_semi")
    write_changes(fresh, path, number + 1)
    return current_rows(spark, path, keys, first.schema)
