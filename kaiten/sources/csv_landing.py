"""CSV landing area: exports as headered, comma-separated files bound by column position.

Files use optional double quotes (a quote inside a quoted field is doubled),
an empty field for NULL and no escape character outside quotes. The loader
reads every field as text with Spark's corrupt-record column, which marks
rows with too few or too many fields, and then converts each field to its
declared type; rows that fail either way are rejected with a reason, never
dropped silently.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kaiten.plans import bronze as B
from kaiten.schemas import schema_of

CORRUPT = "_corrupt_record"

_WRITE_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "lineSep": "\n",
}


def write_csv_export(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add an export to a folder as CSV part files with a header line each."""
    df.write.mode("append").options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv_fields(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Every field of the files as text, by position, plus the corrupt-record column."""
    fields = [T.StructField(f.name, T.StringType(), True) for f in schema_of(table).fields]
    fields.append(T.StructField(CORRUPT, T.StringType(), True))
    return (spark.read.schema(T.StructType(fields))
            .options(header="true", sep=",", quote='"', escape='"', multiLine="true", mode="PERMISSIVE",
                     columnNameOfCorruptRecord=CORRUPT, nullValue="", emptyValue="",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", enforceSchema="true",
                     encoding="UTF-8")
            .csv(path))


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType | T.IntegerType):
        # Whole-number columns accept fractions and round them half away from zero.
        return F.round(text.try_cast("decimal(38,10)"), 0).try_cast(dtype)
    return text.try_cast(dtype)


def typed_rows(fields: DataFrame, table: str, extra: Sequence[str] = ()) -> DataFrame:
    """Typed columns, ``extra`` ones, and ``_csv_reason`` for rows with a wrong field count or an unconvertible value."""
    schema = schema_of(table)
    cols, checks = [], [F.when(F.col(CORRUPT).isNotNull(), F.lit("wrong_field_count"))]
    for f in schema.fields:
        text = F.when(F.col(f.name) != "", F.col(f.name))
        value = _convert(text, f.dataType)
        if not isinstance(f.dataType, T.StringType):
            checks.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"bad_value:{f.name}")))
        # Empty and quoted-empty fields read as NULL or ''; the bronze null rule makes both NULL.
        cols.append((F.col(f.name) if isinstance(f.dataType, T.StringType) else value).alias(f.name))
    return fields.select(*cols, *extra, F.coalesce(*checks).alias("_csv_reason"))


def load_csv_export(spark: SparkSession, path: str | list[str], table: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows of landed CSV files under the bronze rules, with ``_reject_reason`` (NULL = loads).

    ``extra`` columns are computed on the fields as read, where ``_metadata`` tells their file.
    """
    extra = extra or {}
    fields = read_csv_fields(spark, path, table)
    fields = fields.select("*", *(c.alias(n) for n, c in extra.items()))
    return B.tag_rows(typed_rows(fields, table, tuple(extra)), table, prior_reason=F.col("_csv_reason"), keep=tuple(extra))


def csv_path(landing_dir: str, table: str) -> str:
    return os.path.join(landing_dir, f"{table}.csv")
