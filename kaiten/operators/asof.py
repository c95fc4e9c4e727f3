"""Values that were in force at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_force(rows: DataFrame, history: DataFrame, key: str, time: str, since: str, value: str) -> DataFrame:
    """``rows`` with the column ``value`` of the newest ``history`` row of its key that is not later than its time.

    history: at most one row for each key and ``since``; it changes seldom, so that a
    key's versions fit in one row. They are joined on the key alone and the right one
    is picked in place: no row is compared with a range of times in a join, and the
    rows are neither sorted nor multiplied. The value is NULL before the first version.
    """
    versions = history.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(since, value))).alias("_versions"))
    valid = F.filter("_versions", lambda v: v[since] <= F.col(time))
    return rows.join(versions, key, "left").withColumn(value, F.try_element_at(valid, F.lit(-1))[value]).drop("_versions")
