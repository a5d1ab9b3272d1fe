"""Sales reports as the data stood at past month ends.

Late loads and corrections change a month's revenue after it was reported. Instead of
computing every past report from all rows, each order is reduced to the months in
which something about it was loaded. What it adds to its month's revenue changes there
only, so the old amount is taken out and the new one put in; running sums of these
changes give all reports at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start, utc_date
from orderlens.functions.money import MONEY_SUM, line_amount
from orderlens.operators.cleaning import APPROVED


def _order_changes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Changes of a month's orders and revenue by the month in which they were loaded.

    Columns: reported, month, n_orders, revenue. An order has at most two rows per
    load month, however many records and lines it has.
    """
    reported = month_start(utc_date("loaded_at")).alias("reported")
    counted = (F.col("status") == APPROVED) & F.col("order_date").isNotNull()
    state = F.struct(F.when(counted, month_start("order_date")).alias("month"))
    states = orders.groupBy("order_id", reported).agg(F.max_by(state, F.struct("loaded_at", "ingest_seq")).alias("state"))
    amounts = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id", reported)
        .agg(F.sum(line_amount()).cast(MONEY_SUM).alias("amount"), F.count(F.lit(1)).alias("n_lines"))
    )
    both = states.join(amounts, ["order_id", "reported"], "full")
    so_far = Window.partitionBy("order_id").orderBy("reported")
    known = both.select(
        "order_id",
        "reported",
        F.last("state", ignorenulls=True).over(so_far)["month"].alias("month"),
        F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum("n_lines").over(so_far), F.lit(0)).alias("n_lines"),
    )
    now = F.when(F.col("month").isNotNull() & (F.col("n_lines") > 0), F.struct("month", F.lit(1).alias("n_orders"), "revenue"))
    changes = known.withColumn("now", now).withColumn("before", F.lag("now").over(so_far))
    taken_out = F.when(
        F.col("before").isNotNull(),
        F.struct(F.col("before.month").alias("month"), F.lit(-1).alias("n_orders"), (-F.col("before.revenue")).cast(MONEY_SUM).alias("revenue")),
    )
    return (
        changes.where(~F.col("now").eqNullSafe(F.col("before")))
        .select("reported", F.explode(F.array_compact(F.array("now", taken_out))).alias("change"))
        .select("reported", "change.*")
    )


def monthly_revenue_as_reported(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Approved item revenue of each month in every month-end report.

    There is a report for the last day of each calendar month with loads, from the
    first to the last load; it knows all rows loaded until then. An order counts by
    its latest known record, with all its known lines.

    Columns: report_date, month, n_orders, revenue, change (against the report
    before).
    """
    changes = (
        _order_changes(orders, lines)
        .groupBy("month", "reported")
        .agg(F.sum("n_orders").alias("n_orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )
    loaded = orders.select("loaded_at").unionByName(lines.select("loaded_at"))
    last = loaded.agg(month_start(utc_date(F.max("loaded_at"))).alias("last"))
    # From here on there is one row per month and report.
    reports = (
        changes.groupBy("month")
        .agg(F.min("reported").alias("first"))
        .crossJoin(F.broadcast(last))
        .select("month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("reported"))
    )
    so_far = Window.partitionBy("month").orderBy("reported")
    totals = reports.join(changes, ["month", "reported"], "left").select(
        "month",
        "reported",
        F.coalesce(F.sum("n_orders").over(so_far), F.lit(0)).alias("n_orders"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    # Without orders a report has no row for the month, and its revenue is 0.
    change = F.col("revenue") - F.coalesce(F.lag("revenue").over(so_far), F.lit(0))
    return totals.withColumn("change", change.cast(MONEY_SUM)).where("n_orders > 0").select(
        F.last_day("reported").alias("report_date"), "month", "n_orders", "revenue", "change"
    )
