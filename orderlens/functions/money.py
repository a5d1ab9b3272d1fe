"""Money and ratio expressions.

Money stays decimal end to end: sums of ``decimal(18,2)`` are cast to
``decimal(38,2)`` and only ratios and statistics become doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact subtotal of an order line, ``quantity × unit_price``.

    An ``int`` times a ``decimal(18,2)`` is a ``decimal(29,2)``, so no rounding
    happens; the result is null when either side is null.
    """
    return _col(quantity) * _col(unit_price)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0
    or null (ANSI mode would otherwise raise on division by zero)."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
