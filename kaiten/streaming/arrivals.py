"""Replay an export as a stream: rows land in arrival (``created_at``) order.

The export is written as a sequence of Parquet deliveries into a landing folder,
oldest arrivals first and undated rows last, each one once; a file stream over that
folder then reads them, as it would a live feed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.sources.changes import write_once

#: Files that one micro-batch reads at most.
FILES_PER_BATCH = 1000


def land_in_arrival_order(df: DataFrame, folder: str, ends: list[dt.date], undated: bool = True) -> None:
    """One delivery for ``created_at`` up to each end, then one of the rest. Deliveries that have landed stay as they are."""
    day, before = F.to_date("created_at"), F.lit(False)
    for end in sorted(ends):
        upto = F.coalesce(day <= F.lit(end), F.lit(False))
        write_once(df.where(upto & ~before), os.path.join(folder, end.isoformat()))
        before = upto
    if undated:
        write_once(df.where(~before), os.path.join(folder, "undated"))


def read_arrivals(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A file stream over the deliveries of a landing folder."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(os.path.join(folder, "*"))


def folders(root: str) -> dict[str, str]:
    return {k: os.path.join(root, k) for k in ("landing", "checkpoint", "output")}
