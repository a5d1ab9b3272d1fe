"""Calendar and volume operators: daily and monthly series, gaps, baselines,
z-scores, coverage and the partial-load diagnosis.

Scale notes. Every operator first reduces the raw orders to one row per day
(a hash aggregate with map-side partial aggregation, so the shuffle carries at
most days × partitions rows), then to months. Windows without a partition key
run only on those day or month rows, whose count depends on the calendar span,
never on the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import days_in_month, month_start
from orderlens.functions.money import MONEY_SUM
from orderlens.functions.stats import zscore
from orderlens.session import storage_root

# Defaults of the volume checks.
ANOMALY_Z = 2.0
ATTENTION_Z = 1.5
PARTIAL_COVERAGE_PCT = 50.0


def _whole() -> Window:
    # A frame over every row of an already-aggregated calendar table.
    return Window.partitionBy()


def dated(orders: DataFrame) -> DataFrame:
    """Order records that carry an order date."""
    return orders.where(F.col("order_date").isNotNull())


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """One row per order date: records (repeats count) and distinct order ids.

    Columns: order_date, n_rows, n_orders.
    """
    return (
        dated(orders)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )


def daily_volume(orders: DataFrame) -> DataFrame:
    """One row per order date: non-null order ids and the stored-total sum."""
    return (
        dated(orders)
        .groupBy("order_date")
        .agg(
            F.count("order_id").alias("n_ids"),
            F.sum("total_amount").alias("amount"),
        )
    )


def monthly_volume(orders: DataFrame) -> DataFrame:
    """Per month with dated records: order count, stored revenue and active days.

    ``n_orders`` counts non-null order ids (repeats count), ``revenue`` sums
    non-null totals (0 if none) and ``active_days`` counts distinct order dates.
    Built day first, so one pass over the orders serves counts and coverage.

    Columns: month, n_orders, revenue, active_days.
    """
    return (
        daily_volume(orders)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.sum("n_ids").cast("bigint").alias("n_orders"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).cast("int").alias("active_days"),
        )
    )


def with_baseline(monthly: DataFrame, count_col: str = "n_orders") -> DataFrame:
    """Add the interior-month baseline and every month's z-score.

    The baseline leaves out the earliest and the latest month that have rows
    (often partial) but keeps outliers. ``mean`` and ``std`` (sample deviation)
    are computed over the remaining months; ``z`` is 0 when the deviation is
    undefined or 0. Adds: is_interior, mean, std, z.
    """
    w = _whole()
    interior = (F.col("month") > F.min("month").over(w)) & (F.col("month") < F.max("month").over(w))
    n = F.col(count_col)
    return (
        monthly.withColumn("is_interior", interior)
        .withColumn("mean", F.avg(F.when(F.col("is_interior"), n)).over(w))
        .withColumn("std", F.stddev_samp(F.when(F.col("is_interior"), n)).over(w))
        .withColumn("z", zscore(n, "mean", "std"))
    )


def volume_baseline(orders: DataFrame) -> DataFrame:
    """Mean and sample deviation of monthly order counts without the first and
    last observed month. One row: n_months, mean, std."""
    base = with_baseline(monthly_volume(orders))
    interior = base.where("is_interior")
    return interior.agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.avg("n_orders").alias("mean"),
        F.stddev_samp("n_orders").alias("std"),
    )


def monthly_zscore(orders: DataFrame) -> DataFrame:
    """Every month's z-score against the interior baseline, edges included.

    Columns: month, n_orders, z.
    """
    return with_baseline(monthly_volume(orders)).select("month", "n_orders", "z")


def volume_flag(z: str | Column, threshold: float = ANOMALY_Z, attention: float = ATTENTION_Z) -> Column:
    """'anomaly' at |z| ≥ threshold, 'attention' at |z| ≥ attention, else 'normal'."""
    az = F.abs(F.col(z) if isinstance(z, str) else z)
    return (
        F.when(az >= threshold, F.lit("anomaly"))
        .when(az >= attention, F.lit("attention"))
        .otherwise(F.lit("normal"))
    )


def monthly_volume_flags(orders: DataFrame, threshold: float = ANOMALY_Z, attention: float = ATTENTION_Z) -> DataFrame:
    """Grade every month's volume by its z-score.

    Columns: month, n_orders, revenue, z, flag.
    """
    return with_baseline(monthly_volume(orders)).select(
        "month", "n_orders", "revenue", "z", volume_flag("z", threshold, attention).alias("flag")
    )


def anomalous_months(orders: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """Months whose |z| reaches ``threshold`` (exactly the threshold counts).

    Columns: month, n_orders, z.
    """
    return monthly_zscore(orders).where(F.abs("z") >= threshold)


def coverage_columns(monthly: DataFrame) -> DataFrame:
    """Add days_in_month and coverage_pct = active_days / days_in_month × 100."""
    return monthly.withColumn("days_in_month", days_in_month("month").cast("int")).withColumn(
        "coverage_pct", F.col("active_days").cast("double") / F.col("days_in_month") * F.lit(100.0)
    )


def month_coverage(orders: DataFrame) -> DataFrame:
    """Share of each month's calendar days that have at least one order.

    Columns: month, active_days, days_in_month, coverage_pct.
    """
    return coverage_columns(monthly_volume(orders)).select("month", "active_days", "days_in_month", "coverage_pct")


def anomaly_diagnosis(
    orders: DataFrame,
    threshold: float = ANOMALY_Z,
    partial_coverage_pct: float = PARTIAL_COVERAGE_PCT,
) -> DataFrame:
    """Tell a partial data load from a real change in sales.

    Months whose order count is abnormal (|z| ≥ threshold) are judged by their
    daily coverage: below ``partial_coverage_pct`` percent of the month's days
    carry orders means data is missing ('partial_load'); otherwise the volume
    really changed ('real_change'), in the direction given by the sign of z.

    Columns: month, n_orders, z, active_days, days_in_month, coverage_pct, verdict.
    """
    months = coverage_columns(with_baseline(monthly_volume(orders)))
    return months.where(F.abs("z") >= threshold).select(
        "month",
        "n_orders",
        "z",
        "active_days",
        "days_in_month",
        "coverage_pct",
        F.when(F.col("coverage_pct") < partial_coverage_pct, F.lit("partial_load"))
        .otherwise(F.lit("real_change"))
        .alias("verdict"),
    )


def late_load_pairs(
    orders: DataFrame,
    threshold: float = ANOMALY_Z,
    surplus_z: float = ATTENTION_Z,
    partial_coverage_pct: float = PARTIAL_COVERAGE_PCT,
) -> DataFrame:
    """Pair each partial-load month with the next calendar month when that
    month's surplus (z ≥ ``surplus_z``) suggests the missing orders arrived late.

    Columns: month, next_month, deficit, surplus.
    """
    months = coverage_columns(with_baseline(monthly_volume(orders)))
    w = Window.orderBy("month")
    nxt = (
        months.withColumn("next_month", F.lead("month").over(w))
        .withColumn("next_z", F.lead("z").over(w))
        .withColumn("next_n", F.lead("n_orders").over(w))
    )
    return nxt.where(
        (F.abs("z") >= threshold)
        & (F.col("coverage_pct") < partial_coverage_pct)
        & (F.col("next_month") == F.add_months("month", 1))
        & (F.col("next_z") >= surplus_z)
    ).select(
        "month",
        "next_month",
        (F.col("mean") - F.col("n_orders")).alias("deficit"),
        (F.col("next_n") - F.col("mean")).alias("surplus"),
    )


def order_days(orders: DataFrame) -> DataFrame:
    """Distinct order dates. Column: order_date."""
    return dated(orders).select("order_date").distinct()


def missing_days(orders: DataFrame) -> DataFrame:
    """Calendar days without orders between the first and last order date.

    The calendar is generated from the date range and anti-joined with the
    distinct order days; both sides are calendar-sized. Column: day.
    """
    days = order_days(orders)
    calendar = days.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return calendar.join(days, calendar["day"] == days["order_date"], "left_anti")


def gap_intervals(orders: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days without orders, as closed intervals.

    Each pair of neighbouring order days more than one day apart encloses one
    gap. Columns: gap_start, gap_end, days.
    """
    days = order_days(orders)
    prev = days.withColumn("prev_day", F.lag("order_date").over(Window.orderBy("order_date")))
    step = F.datediff("order_date", "prev_day")
    return prev.where(step > 1).select(
        F.date_add("prev_day", 1).alias("gap_start"),
        F.date_sub("order_date", 1).alias("gap_end"),
        (step - 1).cast("int").alias("days"),
    )


def _baseline_stats(state: DataFrame) -> DataFrame:
    w = _whole()
    n = F.col("n_orders")
    return state.withColumn("mean", F.avg(F.when(F.col("in_baseline"), n)).over(w)).withColumn(
        "std", F.stddev_samp(F.when(F.col("in_baseline"), n)).over(w)
    )


def iterative_robust_baseline(
    orders: DataFrame,
    threshold: float = ANOMALY_Z,
    min_months: int = 3,
    max_rounds: int | None = None,
) -> DataFrame:
    """Monthly baseline that drops the months it flags until it is stable.

    Start from the interior months. Each round computes the mean and sample
    deviation over the set and removes every month with
    |n - mean| ≥ threshold × deviation. Stop when nothing is removed, the
    deviation is 0 or undefined, or fewer than ``min_months`` would remain (in
    which case nothing is removed). Every month is then scored against the
    final baseline.

    The monthly aggregate is checkpointed to the shared folder once, so the
    rounds never rescan the orders; each round returns one summary row.

    Columns: month, n_orders, z, in_baseline.
    """
    storage_root(orders.sparkSession)
    monthly = monthly_volume(orders).select("month", "n_orders").checkpoint(eager=True)
    w = _whole()
    state = monthly.withColumn(
        "in_baseline",
        (F.col("month") > F.min("month").over(w)) & (F.col("month") < F.max("month").over(w)),
    )
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        scored = _baseline_stats(state).withColumn(
            "drop",
            F.col("in_baseline")
            & F.col("std").isNotNull()
            & (F.col("std") > 0)
            & (F.abs(F.col("n_orders") - F.col("mean")) >= F.lit(threshold) * F.col("std")),
        )
        summary = scored.agg(
            F.count_if("drop").alias("n_drop"),
            F.count_if("in_baseline").alias("n_set"),
        ).first()
        if summary is None or summary["n_drop"] == 0 or summary["n_set"] - summary["n_drop"] < min_months:
            break
        state = scored.select(
            "month", "n_orders", (F.col("in_baseline") & ~F.col("drop")).alias("in_baseline")
        )
    final = _baseline_stats(state)
    return final.select("month", "n_orders", zscore("n_orders", "mean", "std").alias("z"), "in_baseline")


def monthly_volume_forecast(
    orders: DataFrame,
    min_history: int = 3,
    threshold: float = ANOMALY_Z,
    partial_coverage_pct: float = PARTIAL_COVERAGE_PCT,
) -> DataFrame:
    """Expected monthly order volume from a trend fitted on the months before.

    For each month with rows, an ordinary least-squares line n = a + b·t is
    fitted on all earlier months (t = months since the first month), using
    Spark's regression aggregates over an expanding window. Months with orders
    on fewer than ``partial_coverage_pct`` percent of their days are failed loads
    and teach nothing about sales, so they are judged but not learned from.
    ``expected`` is the line at the month, ``residual_std`` the standard error
    of the fit, and ``z`` = (n - expected) / the standard error of a prediction,
    which is larger the shorter the history is. A month with fewer than
    ``min_history`` usable months before it has no forecast, and after a perfect
    fit no z.
    ``judgement``: 'below_expected' if z ≤ -threshold, 'above_expected' if
    z ≥ threshold, 'as_expected' otherwise, 'no_forecast' without a forecast.

    Columns: month, n_orders, t, history_months, expected, residual_std, z, judgement.
    """
    monthly = coverage_columns(monthly_volume(orders)).select("month", "n_orders", "coverage_pct")
    first = F.min("month").over(_whole())
    series = monthly.withColumn("t", F.months_between("month", first).cast("int"))
    past = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("n_orders").cast("double")
    x = F.col("t").cast("double")
    # The regression aggregates skip pairs with a null.
    y = F.when(F.col("coverage_pct") >= partial_coverage_pct, n)
    fitted = (
        series.withColumn("history_months", F.count(y).over(past).cast("int"))
        .withColumn("mean_t", F.regr_avgx(y, x).over(past))
        .withColumn("slope", F.regr_slope(y, x).over(past))
        .withColumn("intercept", F.regr_intercept(y, x).over(past))
        .withColumn("sxx", F.regr_sxx(y, x).over(past))
        .withColumn("syy", F.regr_syy(y, x).over(past))
        .withColumn("sxy", F.regr_sxy(y, x).over(past))
    )
    enough = F.col("history_months") >= F.lit(max(min_history, 3))
    sse = F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx"))
    resid = F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("history_months") - F.lit(2)))
    out = fitted.withColumn(
        "expected", F.when(enough, F.col("intercept") + F.col("slope") * x)
    ).withColumn("residual_std", F.when(enough, resid))
    away = F.try_divide(F.pow(x - F.col("mean_t"), F.lit(2)), F.col("sxx"))
    error = F.col("residual_std") * F.sqrt(1 + 1 / F.col("history_months") + away)
    z = F.when(F.col("residual_std") > 0, (n - F.col("expected")) / error)
    out = out.withColumn("z", z)
    judgement = (
        F.when(F.col("z").isNull(), F.lit("no_forecast"))
        .when(F.col("z") <= -threshold, F.lit("below_expected"))
        .when(F.col("z") >= threshold, F.lit("above_expected"))
        .otherwise(F.lit("as_expected"))
    )
    return out.select(
        "month", "n_orders", "t", "history_months", "expected", "residual_std", "z", judgement.alias("judgement")
    )
