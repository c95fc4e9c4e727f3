"""Read the landed exports, one Parquet table per export, with their declared schemas."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.schemas import schema_of


def export_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The export ``name`` as delivered, columns in declared order and types."""
    schema = schema_of(name)
    df = spark.read.parquet(export_path(source_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def has_export(spark: SparkSession, source_dir: str, name: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(export_path(source_dir, name))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def export_state(spark: SparkSession, source_dir: str, names: Iterable[str]) -> str:
    """A digest of the exports' folder and of their files' names, sizes and times; it changes when an export does."""
    found = [source_dir.rstrip("/")]
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(export_path(source_dir, name))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listStatus(path) if fs.exists(path) else []
        found += sorted(f"{name}/{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files)
    return hashlib.sha256("\n".join(found).encode()).hexdigest()[:16]


def landing_manifest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per regular file directly in ``landing_dir``: ``file_name, size_bytes``.

    Hidden and bookkeeping files (names starting with ``.`` or ``_``) are
    skipped, as are sub-folders. Only file metadata is read.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(landing_dir)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    files = [(f.getPath().getName(), f.getLen()) for f in found if f.isFile()]
    return spark.createDataFrame([f for f in files if f[0][0] not in "._"], "file_name string, size_bytes bigint")
