"""Ranges of order numbers that never arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY_SUM, line_amount

# Numbers are put in order block by block: 2^16 numbers make a block, 2^16 blocks a
# larger one, and so on up to all 64 bits. No task orders more than 2^16 rows at a time.
BLOCK_BITS = (16, 32, 48)


def _steps(rows: DataFrame, block) -> tuple[DataFrame, DataFrame]:
    """Find what lies below each row within its block.

    Returns the rows with a known number below them in the block, and one row per block
    for the next larger blocks: its first and last known number and the unknown ones
    in front of them.
    """
    before = Window.partitionBy("block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("block", block).withColumn("below", F.last("last", ignorenulls=True).over(before))
    leading = F.col("below").isNull()
    blocks = placed.groupBy("block").agg(
        F.min("at").alias("at"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.coalesce(F.sum(F.when(leading, F.col("n_orphans"))), F.lit(0)).alias("n_orphans"),
        F.coalesce(F.sum(F.when(leading, F.col("value"))), F.lit(0)).cast(MONEY_SUM).alias("value"),
    )
    return placed.where(~leading).select("below", "first", "n_orphans", "value"), blocks.drop("block")


def missing_order_numbers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs of order numbers between the smallest and the largest known one that no
    order record has, with the order lines that name them.

    Orders and lines are reduced to one row per number in a single shuffle. Neighbours
    are then found within blocks of numbers, and the blocks' edges within larger
    blocks, so no task orders all numbers.

    Columns: first_missing, last_missing, n_missing, date_before, date_after (earliest
    dates of the orders next to the range), n_orphan_orders, lines_value.
    """
    known = orders.where("order_id IS NOT NULL").select(
        "order_id", F.lit(True).alias("known"), "order_date", F.lit(None).cast(MONEY_SUM).alias("amount")
    )
    named = lines.where("order_id IS NOT NULL").select(
        "order_id", F.lit(False).alias("known"), F.lit(None).cast("date").alias("order_date"), line_amount().cast(MONEY_SUM).alias("amount")
    )
    numbers = known.unionByName(named).groupBy("order_id").agg(
        F.max("known").alias("known"), F.min("order_date").alias("day"), F.sum("amount").alias("amount")
    )
    order = F.when(F.col("known"), F.struct(F.col("order_id").alias("id"), "day"))
    rows = numbers.select(
        F.col("order_id").alias("at"),
        order.alias("first"),
        order.alias("last"),
        F.when(F.col("known"), 0).otherwise(1).cast("long").alias("n_orphans"),
        F.when(F.col("known"), 0).otherwise(F.coalesce("amount", F.lit(0))).cast(MONEY_SUM).alias("value"),
    )
    found = []
    for block in [*(F.shiftright("at", bits) for bits in BLOCK_BITS), F.lit(0).cast("long")]:
        steps, rows = _steps(rows, block)
        found.append(steps.where("first IS NULL OR n_orphans > 0 OR first.id > below.id + 1"))
    ranges = reduce(DataFrame.unionByName, found).groupBy("below").agg(
        F.min("first").alias("above"), F.sum("n_orphans").alias("n_orphan_orders"), F.sum("value").cast(MONEY_SUM).alias("lines_value")
    )
    return ranges.where("above IS NOT NULL").select(
        (F.col("below.id") + 1).alias("first_missing"),
        (F.col("above.id") - 1).alias("last_missing"),
        (F.col("above.id") - F.col("below.id") - 1).alias("n_missing"),
        F.col("below.day").alias("date_before"),
        F.col("above.day").alias("date_after"),
        "n_orphan_orders",
        "lines_value",
    )
