"""Session-level settings the jobs share: the storage folder and the as-of clock."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AS_OF_CONF = "kaiten.as_of"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, streaming progress and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a private folder, the same one until the session ends.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kaiten-"))
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the storage root for one job's tables, e.g. ``warehouse/bronze``."""
    return os.path.join(storage_root(spark), "kaiten", *parts)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job that builds its own state from scratch."""
    return job_folder(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def export_as_of(calendar: DataFrame) -> dt.datetime:
    """The instant the exports describe: midnight after the calendar's last day.

    Reports stamp their audit columns and measure "today" with one as-of
    instant; defaulting to the export's own end makes reruns reproducible.
    """
    last = calendar.agg(F.max("date").alias("d")).first()["d"]
    if last is None:
        return dt.datetime.combine(dt.date.today(), dt.time())
    return dt.datetime.combine(last + dt.timedelta(days=1), dt.time())


def resolve_as_of(spark: SparkSession, calendar: DataFrame | None, as_of: dt.datetime | None) -> dt.datetime:
    """as_of if given, else the session's ``kaiten.as_of`` setting, else the export's end."""
    if as_of is not None:
        return as_of
    conf = spark.conf.get(AS_OF_CONF, None)
    if conf:
        return dt.datetime.fromisoformat(conf)
    if calendar is not None:
        return export_as_of(calendar)
    return dt.datetime.now().replace(microsecond=0)
