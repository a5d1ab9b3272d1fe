"""Statistical expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zscore(value: str | Column, mean: str | Column, std: str | Column) -> Column:
    """``(value - mean) / std`` when the deviation is defined and above zero,
    else 0.0, so a flat or too-short baseline never flags anything."""
    s = _col(std)
    return F.when(s.isNotNull() & (s > 0), (_col(value) - _col(mean)) / s).otherwise(F.lit(0.0))
