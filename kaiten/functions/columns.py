"""Scalar column helpers shared by the layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_tokens(col: Column | str, tokens: tuple[str, ...]) -> Column:
    """NULL when the text equals one of the export's null spellings (exact match)."""
    c = F.col(col) if isinstance(col, str) else col
    if not tokens:
        return c
    return F.when(~c.isin(*tokens), c)


def round_half_away(x: Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on doubles uses HALF_UP)."""
    return F.round(x, scale)


def to_whole(x: Column) -> Column:
    """A number rounded half away from zero to a whole ``bigint``."""
    return F.round(x, 0).try_cast("bigint")


def json_text(v: Column, path: str) -> Column:
    """Text at ``path`` of a VARIANT; missing keys and JSON null give NULL."""
    return F.try_variant_get(v, path, "string")


def json_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def json_bool(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "boolean")


def json_whole(v: Column, path: str) -> Column:
    """An integer read from JSON, fractions rounded half away from zero."""
    return to_whole(F.try_variant_get(v, path, "double"))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(a, F.nullif(b, F.lit(0)))


def day_key(c: Column) -> Column:
    """An eight-digit day such as ``20240301`` for report ids."""
    return F.date_format(c, "yyyyMMdd")


def month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def audit_columns(as_of: dt.datetime) -> dict[str, Column]:
    """``processed_at`` (the as-of instant) and ``dw_date`` (its date)."""
    return {
        "processed_at": processed_at(as_of),
        "dw_date": F.lit(as_of.date()),
    }


def processed_at(as_of: dt.datetime) -> Column:
    """The as-of instant as wall-clock time, whatever the session's time zone."""
    return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
