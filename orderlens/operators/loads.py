"""Load timeliness: which records arrived late, and how complete each order
day was by the day after.

A record's load date is the UTC calendar date of its ``loaded_at``; its lag is
the number of days from order date to load date. A lag above one day means the
record missed the nightly extract of the day after its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start, utc_date
from orderlens.functions.money import ratio
from orderlens.operators import timeseries as ts

ON_TIME_DAYS = 1


def with_lag(orders: DataFrame) -> DataFrame:
    """Add load_date and lag_days (null when the order date is null)."""
    return orders.withColumn("load_date", utc_date("loaded_at")).withColumn(
        "lag_days", F.datediff("load_date", "order_date")
    )


def late_loaded_orders(orders: DataFrame, max_lag: int = ON_TIME_DAYS) -> DataFrame:
    """Records loaded more than ``max_lag`` days after their order date.

    Columns: ingest_seq, order_id, order_date, load_date, lag_days.
    """
    return (
        with_lag(orders.where(F.col("order_date").isNotNull()))
        .where(F.col("lag_days") > max_lag)
        .select("ingest_seq", "order_id", "order_date", "load_date", "lag_days")
    )


def load_completeness_by_day(orders: DataFrame, max_lag: int = ON_TIME_DAYS) -> DataFrame:
    """Per order date: records, records on time (lag ≤ ``max_lag``), late
    records and the on-time share.

    Columns: order_date, n_rows, n_on_time, n_late, on_time_share.
    """
    d = with_lag(orders.where(F.col("order_date").isNotNull()))
    agg = d.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_days") <= max_lag).alias("n_on_time"),
    )
    return agg.select(
        "order_date",
        "n_rows",
        "n_on_time",
        (F.col("n_rows") - F.col("n_on_time")).alias("n_late"),
        ratio("n_on_time", "n_rows").alias("on_time_share"),
    )


def load_freshness_by_day(orders: DataFrame) -> DataFrame:
    """Per load day: how many records came and how old their orders are.

    A load that runs but carries only old orders shows as a day with few
    records of the day before. Columns: load_date, n_rows, n_previous_day,
    oldest_order_date, newest_order_date.
    """
    return with_lag(orders).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_days") == 1).alias("n_previous_day"),
        F.min("order_date").alias("oldest_order_date"),
        F.max("order_date").alias("newest_order_date"),
    )


# A record whose order date lies more than this many days before its load
# date came in a catch-up batch, not in the nightly extract.
LATE_BATCH_DAYS = 7


def late_load_batches(orders: DataFrame, min_lag: int = LATE_BATCH_DAYS) -> DataFrame:
    """Per load date and order month: the records of that load dated more than
    ``min_lag`` days before it, and the share of the whole load they make up.

    A bulk load of old orders (a month re-sent after an extract failure, or
    orders re-dated into the month after their own) shows as one load date
    with a large late share concentrated in one order month. One grouping on
    (load date, late order month) serves both counts; the window that turns
    them into shares runs over that small aggregate, partitioned by load date.

    Columns: load_date, order_month, n_late, n_load, late_share.
    """
    d = with_lag(orders)
    late_month = F.when(F.col("lag_days") > min_lag, month_start("order_date"))
    agg = d.groupBy("load_date", late_month.alias("order_month")).agg(F.count(F.lit(1)).alias("n"))
    n_load = F.sum("n").over(Window.partitionBy("load_date"))
    return (
        agg.withColumn("n_load", n_load)
        .where(F.col("order_month").isNotNull())
        .select(
            "load_date",
            "order_month",
            F.col("n").alias("n_late"),
            "n_load",
            ratio("n", "n_load").alias("late_share"),
        )
    )


def redated_order_recovery(
    orders: DataFrame,
    min_lag: int = LATE_BATCH_DAYS,
    threshold: float = ts.ANOMALY_Z,
    partial_coverage_pct: float = ts.PARTIAL_COVERAGE_PCT,
) -> DataFrame:
    """Volume as it would look had late-batch orders arrived on time.

    A partial-load month (abnormal count, daily coverage below
    ``partial_coverage_pct``) whose following calendar month holds records
    loaded more than ``min_lag`` days after their order date suggests that its
    orders were sent late, dated into the following month. Those records are
    moved back one month, and every month's count is scored again against the
    recomputed interior baseline.

    Counts are order ids as in ``monthly_volume``. Everything after the one
    pass over the orders (one grouping per order date, then per month) runs on
    month rows.

    Columns: month, n_orders, n_moved (signed: + into the month, - out of it),
    adjusted_orders, z, adjusted_z.
    """
    late = F.col("lag_days") > min_lag
    per_day = (
        with_lag(orders.where(F.col("order_date").isNotNull()))
        .groupBy("order_date")
        .agg(
            F.count("order_id").alias("n_ids"),
            F.count(F.when(late, F.col("order_id"))).alias("n_late_ids"),
        )
    )
    monthly = per_day.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("n_ids").cast("bigint").alias("n_orders"),
        F.sum("n_late_ids").cast("bigint").alias("n_late"),
        F.count(F.lit(1)).cast("int").alias("active_days"),
    )
    scored = ts.coverage_columns(ts.with_baseline(monthly))
    w = Window.orderBy("month")
    partial = (F.abs("z") >= threshold) & (F.col("coverage_pct") < partial_coverage_pct)
    follows_partial = F.coalesce(
        (F.lag("month").over(w) == F.add_months("month", -1)) & F.lag(partial).over(w), F.lit(False)
    )
    moved_out = F.when(follows_partial, F.col("n_late")).otherwise(F.lit(0))
    s = scored.withColumn("_out", moved_out)
    moved_in = F.coalesce(
        F.when(F.lead("month").over(w) == F.add_months("month", 1), F.lead("_out").over(w)), F.lit(0)
    )
    s = s.withColumn("n_moved", (moved_in - F.col("_out")).cast("bigint"))
    s = s.withColumn("adjusted_orders", F.col("n_orders") + F.col("n_moved")).select(
        "month", "n_orders", "n_moved", "adjusted_orders", F.col("z").alias("_z0")
    )
    return ts.with_baseline(s, "adjusted_orders").select(
        "month", "n_orders", "n_moved", "adjusted_orders", F.col("_z0").alias("z"), F.col("z").alias("adjusted_z")
    )


def missing_load_days(orders: DataFrame) -> DataFrame:
    """Calendar days between the first and the last load date on which no
    record was loaded at all.

    The counterpart of ``timeseries.missing_days`` on the load side: a day
    without orders but with a load means the extract ran and carried nothing
    for that day; a day without any load means the extract did not run. The
    calendar is generated from the load-date range and anti-joined with the
    distinct load dates; both sides are calendar-sized. Column: day.
    """
    days = orders.select(utc_date("loaded_at").alias("load_date")).distinct()
    calendar = days.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(days, calendar["day"] == days["load_date"], "left_anti")


def month_end_cutoff(orders: DataFrame, grace_days: int = ON_TIME_DAYS) -> DataFrame:
    """Per order month, the records a month-end report would miss: those
    loaded after the month's last day plus ``grace_days`` (by default the
    nightly extract of the last day still counts), with their share of the
    month's records and their stored revenue.

    One grouping on order month over dated records. Columns: month, n_rows,
    n_after_cutoff, after_cutoff_share, revenue_after_cutoff.
    """
    d = with_lag(orders.where(F.col("order_date").isNotNull()))
    cutoff = F.date_add(F.last_day("order_date"), grace_days)
    after = F.col("load_date") > cutoff
    agg = d.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(after).alias("n_after_cutoff"),
        F.coalesce(F.sum(F.when(after, F.col("total_amount"))), F.lit(0)).cast("decimal(38,2)").alias(
            "revenue_after_cutoff"
        ),
    )
    return agg.select(
        "month",
        "n_rows",
        "n_after_cutoff",
        ratio("n_after_cutoff", "n_rows").alias("after_cutoff_share"),
        "revenue_after_cutoff",
    )
