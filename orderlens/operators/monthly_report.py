"""The monthly sales report of typed extract lines, each month marked with whether its
data can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import MONEY_SUM, line_amount, ratio
from orderlens.operators import timeseries as ts
from orderlens.operators.cleaning import APPROVED, CANCELLED

LINE_CONTENT = ["item_id", "order_id", "product", "category", "quantity", "unit_price"]


def extract_order_revenue(orders: DataFrame, items: DataFrame, files: DataFrame) -> DataFrame:
    """One row per dated order with the revenue of its lines.

    Of an order's records the first counts, by load time (from ``files``), file and line
    number; equal item lines count once. A file sent again therefore changes nothing.

    Columns: order_id, order_date, status, n_lines, revenue.
    """
    loaded = files.select(F.col("file_name").alias("source_file"), "loaded_at")
    place = F.struct("loaded_at", "source_file", "line_number")
    first = orders.where("order_id IS NOT NULL").join(loaded, "source_file").groupBy("order_id").agg(
        F.min_by(F.struct("order_date", "status"), place).alias("first")
    )
    sold = items.where("order_id IS NOT NULL").select(*LINE_CONTENT).distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(line_amount()).alias("revenue")
    )
    return first.select("order_id", "first.*").where("order_date IS NOT NULL").join(sold, "order_id", "left").select(
        "order_id",
        "order_date",
        "status",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def audited_monthly_report(order_revenue: DataFrame) -> DataFrame:
    """Orders, cancellations, approved revenue and ticket per month, and a verdict:
    'normal', 'partial_load' (abnormal volume, orders on less than half of the days) or
    'real_change'.

    Columns: month, n_orders, cancellation_rate, revenue, avg_ticket, coverage_pct, z,
    verdict.
    """
    approved = F.col("status") == APPROVED
    months = order_revenue.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("status") == CANCELLED).alias("n_cancelled"),
        F.coalesce(F.sum(F.when(approved, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.count_if(approved & (F.col("n_lines") > 0)).alias("n_sold"),
        F.count_distinct("order_date").alias("active_days"),
    )
    partial = F.col("coverage_pct") < ts.PARTIAL_COVERAGE_PCT
    verdict = F.when(F.abs("z") < ts.ANOMALY_Z, "normal").when(partial, "partial_load").otherwise("real_change")
    return ts.coverage_columns(ts.with_baseline(months)).select(
        "month",
        "n_orders",
        ratio("n_cancelled", "n_orders").alias("cancellation_rate"),
        "revenue",
        ratio("revenue", "n_sold").alias("avg_ticket"),
        "coverage_pct",
        "z",
        verdict.alias("verdict"),
    )
