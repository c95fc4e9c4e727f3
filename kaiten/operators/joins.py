"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def grid(*dims: DataFrame) -> DataFrame:
    """Every combination of the rows of several dimensions (a dense report grid).

    The first dimension, usually the days, is dealt out over as many partitions as
    a shuffle has, so the grid is built by many tasks. Spark picks the join by the
    measured sizes of the others.
    """
    out = dims[0].repartition(int(dims[0].sparkSession.conf.get("spark.sql.shuffle.partitions")))
    for d in dims[1:]:
        out = out.crossJoin(d)
    return out
