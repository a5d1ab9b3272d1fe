"""Volume, calendar and partial-load jobs over the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import breaks, loads
from orderlens.operators import timeseries as ts
from orderlens.sources.tables import order_headers, order_lines


def anomaly_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal months and whether each is a partial load or a real change."""
    return ts.anomaly_diagnosis(order_headers(spark, data_dir))


def anomalous_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose order-count z-score reaches 2."""
    return ts.anomalous_months(order_headers(spark, data_dir))


def monthly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's order-count z-score, edge months included."""
    return ts.monthly_zscore(order_headers(spark, data_dir))


def monthly_volume_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month graded anomaly, attention or normal."""
    return ts.monthly_volume_flags(order_headers(spark, data_dir))


def volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior-month mean and sample deviation of order counts."""
    return ts.volume_baseline(order_headers(spark, data_dir))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's days that carry orders."""
    return ts.month_coverage(order_headers(spark, data_dir))


def late_load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial-load months paired with the surplus month that follows."""
    return ts.late_load_pairs(order_headers(spark, data_dir))


def daily_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct orders per order date."""
    return ts.daily_order_counts(order_headers(spark, data_dir))


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without orders inside the observed date range."""
    return ts.missing_days(order_headers(spark, data_dir))


def gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days without orders."""
    return ts.gap_intervals(order_headers(spark, data_dir))


def iterative_robust_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline recomputed without the months it flags, until stable."""
    return ts.iterative_robust_baseline(order_headers(spark, data_dir))


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's volume against a trend fitted on the months before."""
    return ts.monthly_volume_forecast(order_headers(spark, data_dir))


def late_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date, the records dated more than a week before it, by order
    month, and their share of the load."""
    return loads.late_load_batches(order_headers(spark, data_dir))


def redated_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume and z-scores with a partial month's late-batch orders
    moved back from the following month."""
    return loads.redated_order_recovery(order_headers(spark, data_dir))


def volume_break_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category's order volume jumped to a new level."""
    return breaks.volume_break_dates(order_headers(spark, data_dir), order_lines(spark, data_dir))


def missing_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside the load-date range on which nothing was loaded."""
    return loads.missing_load_days(order_headers(spark, data_dir))


def month_end_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the records and revenue loaded after the month's reporting
    cutoff."""
    return loads.month_end_cutoff(order_headers(spark, data_dir))


# The monthly series every volume check starts from: dated records, non-null
# order ids per month, distinct order days per month.
_MONTHS_SQL = """
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         count(order_id) AS n_orders,
         count(DISTINCT order_date) AS active_days,
         coalesce(sum(total_amount), 0) AS revenue
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
), b AS (
  SELECT count(*) AS n_months, avg(n_orders) AS mean, stddev_samp(n_orders) AS std
  FROM m WHERE month > (SELECT min(month) FROM m) AND month < (SELECT max(month) FROM m)
), s AS (
  SELECT m.*, b.mean, b.std,
         CASE WHEN b.std > 0 THEN (m.n_orders - b.mean) / b.std ELSE 0.0 END AS z,
         CAST(day(last_day(m.month)) AS INTEGER) AS days_in_month,
         m.active_days / day(last_day(m.month)) * 100.0 AS coverage_pct
  FROM m CROSS JOIN b
)"""

ANOMALY_DIAGNOSIS_SQL = f"""WITH {_MONTHS_SQL}
SELECT month, CAST(n_orders AS BIGINT) AS n_orders, z, CAST(active_days AS INTEGER) AS active_days,
       days_in_month, coverage_pct,
       CASE WHEN coverage_pct < 50 THEN 'partial_load' ELSE 'real_change' END AS verdict
FROM s WHERE abs(z) >= 2"""

ANOMALOUS_MONTHS_SQL = f"""WITH {_MONTHS_SQL}
SELECT month, CAST(n_orders AS BIGINT) AS n_orders, z FROM s WHERE abs(z) >= 2"""

MONTHLY_ZSCORE_SQL = f"""WITH {_MONTHS_SQL}
SELECT month, CAST(n_orders AS BIGINT) AS n_orders, z FROM s"""

MONTHLY_VOLUME_FLAGS_SQL = f"""WITH {_MONTHS_SQL}
SELECT month, CAST(n_orders AS BIGINT) AS n_orders, CAST(revenue AS DECIMAL(38,2)) AS revenue, z,
       CASE WHEN abs(z) >= 2 THEN 'anomaly' WHEN abs(z) >= 1.5 THEN 'attention' ELSE 'normal' END AS flag
FROM s"""

VOLUME_BASELINE_SQL = f"""WITH {_MONTHS_SQL}
SELECT CAST(n_months AS INTEGER) AS n_months, mean, std FROM b"""

MONTH_COVERAGE_SQL = f"""WITH {_MONTHS_SQL}
SELECT month, CAST(active_days AS INTEGER) AS active_days, days_in_month, coverage_pct FROM s"""

LATE_LOAD_PAIRS_SQL = f"""WITH {_MONTHS_SQL}
SELECT a.month, nx.month AS next_month, a.mean - a.n_orders AS deficit, nx.n_orders - a.mean AS surplus
FROM s a JOIN s nx ON nx.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
WHERE abs(a.z) >= 2 AND a.coverage_pct < 50 AND nx.z >= 1.5"""

DAILY_ORDER_COUNTS_SQL = """
SELECT order_date, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM order_headers WHERE order_date IS NOT NULL GROUP BY order_date"""

MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT order_date FROM order_headers WHERE order_date IS NOT NULL),
cal AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d HAVING count(*) > 0
)
SELECT day FROM cal WHERE day NOT IN (SELECT order_date FROM d)"""

GAP_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT order_date FROM order_headers WHERE order_date IS NOT NULL),
p AS (SELECT order_date, lag(order_date) OVER (ORDER BY order_date) AS prev FROM d)
SELECT CAST(prev + 1 AS DATE) AS gap_start, CAST(order_date - 1 AS DATE) AS gap_end,
       CAST(order_date - prev - 1 AS INTEGER) AS days
FROM p WHERE order_date - prev > 1"""

LATE_LOAD_BATCHES_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
         CASE WHEN CAST(timezone('UTC', loaded_at) AS DATE) - order_date > 7
              THEN CAST(date_trunc('month', order_date) AS DATE) END AS order_month
  FROM order_headers
), g AS (
  SELECT load_date, order_month, count(*) AS n,
         sum(count(*)) OVER (PARTITION BY load_date) AS n_load
  FROM d GROUP BY load_date, order_month
)
SELECT load_date, order_month, n AS n_late, CAST(n_load AS BIGINT) AS n_load,
       CAST(n AS DOUBLE) / n_load AS late_share
FROM g WHERE order_month IS NOT NULL"""

REDATED_ORDER_RECOVERY_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         count(order_id) AS n_orders,
         count(CASE WHEN CAST(timezone('UTC', loaded_at) AS DATE) - order_date > 7 THEN order_id END) AS n_late,
         count(DISTINCT order_date) AS active_days
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
), b AS (
  SELECT avg(n_orders) AS mean, stddev_samp(n_orders) AS std
  FROM m WHERE month > (SELECT min(month) FROM m) AND month < (SELECT max(month) FROM m)
), s AS (
  SELECT m.*, CASE WHEN b.std > 0 THEN (m.n_orders - b.mean) / b.std ELSE 0.0 END AS z,
         m.active_days / day(last_day(m.month)) * 100.0 AS coverage_pct
  FROM m CROSS JOIN b
), moves AS (
  SELECT n.month AS from_month, p.month AS to_month, n.n_late AS n
  FROM s p JOIN s n ON n.month = p.month + INTERVAL 1 MONTH
  WHERE abs(p.z) >= 2 AND p.coverage_pct < 50
), a AS (
  SELECT s.month, s.n_orders, s.z,
         coalesce((SELECT sum(n) FROM moves WHERE to_month = s.month), 0)
           - coalesce((SELECT sum(n) FROM moves WHERE from_month = s.month), 0) AS n_moved
  FROM s
), a2 AS (SELECT *, n_orders + n_moved AS adjusted_orders FROM a
), b2 AS (
  SELECT avg(adjusted_orders) AS mean, stddev_samp(adjusted_orders) AS std
  FROM a2 WHERE month > (SELECT min(month) FROM a2) AND month < (SELECT max(month) FROM a2)
)
SELECT month, CAST(n_orders AS BIGINT) AS n_orders, CAST(n_moved AS BIGINT) AS n_moved,
       CAST(adjusted_orders AS BIGINT) AS adjusted_orders, z,
       CASE WHEN b2.std > 0 THEN (adjusted_orders - b2.mean) / b2.std ELSE 0.0 END AS adjusted_z
FROM a2 CROSS JOIN b2"""

MISSING_LOAD_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date FROM order_headers),
cal AS (
  SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d HAVING count(*) > 0
)
SELECT day FROM cal WHERE day NOT IN (SELECT load_date FROM d)"""

MONTH_END_CUTOFF_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, total_amount,
         CAST(timezone('UTC', loaded_at) AS DATE) > last_day(order_date) + 1 AS after
  FROM order_headers WHERE order_date IS NOT NULL
)
SELECT month, count(*) AS n_rows, count(*) FILTER (WHERE after) AS n_after_cutoff,
       CAST(count(*) FILTER (WHERE after) AS DOUBLE) / count(*) AS after_cutoff_share,
       CAST(coalesce(sum(total_amount) FILTER (WHERE after), 0) AS DECIMAL(38,2)) AS revenue_after_cutoff
FROM d GROUP BY month"""
