"""Phone numbers in one national format: ``+61 D DDDD DDDD`` or ``invalid``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _grouped(d: Column, first: int) -> Column:
    # One area digit, then two groups of four; characters past the end give
    # shorter groups while the separating spaces stay.
    return F.concat(
        F.lit("+61 "), F.substring(d, first, 1), F.lit(" "),
        F.substring(d, first + 1, 4), F.lit(" "), F.substring(d, first + 5, 4),
    )


def phone_format(raw: Column) -> Column:
    """Normalize one phone column.

    After keeping only digits and ``+``: a ``+61`` prefix is dropped; a ``61``
    prefix is dropped when at least 10 characters remain; a leading ``0`` is
    dropped likewise.  Anything else, NULL included, is ``invalid``.
    """
    d = F.regexp_replace(raw, r"[^0-9+]", "")
    n = F.length(d)
    return (
        F.when(d.startswith("+61"), _grouped(d, 4))
        .when(d.startswith("61") & (n >= 10), _grouped(d, 3))
        .when(d.startswith("0") & (n >= 10), _grouped(d, 2))
        .otherwise(F.lit("invalid"))
    )
