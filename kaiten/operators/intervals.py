"""Interval expansion: turn a [lo, hi] day range per row into one row per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_days(df: DataFrame, lo: Column, hi: Column, day_col: str,
                 clip_lo: object = None, clip_hi: object = None) -> DataFrame:
    """One row per day of ``[lo, hi]``, optionally clipped to ``[clip_lo, clip_hi]``.

    An equi-join on the exploded day replaces a range join: each row fans out to
    the days of its own window only. Rows with an empty or NULL window vanish;
    the check runs before and after clipping because ``sequence`` counts
    backwards and ``greatest``/``least`` skip NULLs.
    """
    out = df.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi))
    lo2, hi2 = lo, hi
    if clip_lo is not None:
        lo2 = F.greatest(lo, F.lit(clip_lo))
    if clip_hi is not None:
        hi2 = F.least(hi, F.lit(clip_hi))
    out = out.where(lo2 <= hi2)
    return out.withColumn(day_col, F.explode(F.sequence(lo2, hi2)))
