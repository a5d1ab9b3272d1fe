"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of Spark built-ins, so it
stays inside whole-stage code generation.
"""

from orderlens.functions.dates import (
    days_in_month,
    month_start,
    utc_date,
)
from orderlens.functions.money import line_amount, ratio
from orderlens.functions.stats import zscore

__all__ = [
    "days_in_month",
    "line_amount",
    "month_start",
    "ratio",
    "utc_date",
    "zscore",
]
