"""Filters and cleaning steps.

Operators never clean silently: each one does exactly its step, and callers
that want duplicate-safe figures apply ``dedup_keep_first`` themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import line_amount

APPROVED = "aprovado"
CANCELLED = "cancelado"


def filter_status(orders: DataFrame, status: str = APPROVED) -> DataFrame:
    """Rows whose status equals ``status`` exactly: case, spaces and Unicode
    form matter, and a null status never matches. A plain equality on a bare
    column, so Parquet can skip row groups on it."""
    return orders.where(F.col("status") == F.lit(status))


def filter_month(orders: DataFrame, year: int = 2025, month: int = 7) -> DataFrame:
    """Rows whose order date falls in one calendar month.

    Written as a half-open date range rather than ``year()``/``month()`` calls,
    so the predicate reaches the Parquet scan as two pushed-down bounds.
    """
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return orders.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(nxt)))


def dedup_keep_first(df: DataFrame, keys: Sequence[str] = ("order_id",), order_by: str = "ingest_seq") -> DataFrame:
    """Keep the first row of each key in load order (smallest ``order_by``).

    Rows sharing a null key form one group. ``dropDuplicates`` would keep an
    arbitrary row, so a ranking window is used; Spark pushes its rank-1 limit
    below the shuffle (WindowGroupLimit), so repeated keys are thinned out on
    the map side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def drop_null_amount(df: DataFrame, subset: Sequence[str] = ("total_amount",)) -> DataFrame:
    """Drop rows with a null in any of ``subset``; a total of 0.00 stays."""
    return df.dropna(subset=list(subset))


def clean_orders(orders: DataFrame) -> DataFrame:
    """The exploration's cleaning, in its order: keep the first record per order
    id, then drop kept records without a total. An order whose first record has
    no total disappears even if a later copy has one."""
    return orders.transform(dedup_keep_first).transform(drop_null_amount)


def line_subtotal(lines: DataFrame) -> DataFrame:
    """Every order line with its exact subtotal, quantity × unit price.

    Columns: ingest_seq, item_id, order_id, quantity, unit_price, subtotal.
    """
    return lines.select(
        "ingest_seq", "item_id", "order_id", "quantity", "unit_price", line_amount().alias("subtotal")
    )
