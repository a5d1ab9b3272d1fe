"""Graded audit reports, load timeliness, approximate figures and the
cleaned-orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import approx, audit, cleaning, loads
from orderlens.sources.catalog import write_table
from orderlens.sources.tables import order_headers, order_lines


def consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan lines, orders without lines and disagreeing totals, graded."""
    return audit.consistency_report(order_headers(spark, data_dir), order_lines(spark, data_dir))


def quality_audit_report(spark: SparkSession, data_dir: str, table_name: str = "quality_findings") -> DataFrame:
    """The full quality scan, stored as a findings table."""
    report = audit.quality_audit_report(order_headers(spark, data_dir), order_lines(spark, data_dir))
    return write_table(spark, report, table_name)


def late_loaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records loaded more than one day after their order date."""
    return loads.late_loaded_orders(order_headers(spark, data_dir))


def load_completeness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date, records on time and late."""
    return loads.load_completeness_by_day(order_headers(spark, data_dir))


def load_freshness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day, records loaded and how old their orders are."""
    return loads.load_freshness_by_day(order_headers(spark, data_dir))


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers, within 5%."""
    return approx.approx_customer_count(order_headers(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per month, within 5%."""
    return approx.approx_distinct_customers_by_month(order_headers(spark, data_dir))


def approx_total_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of stored totals per month."""
    return approx.approx_total_quantiles_by_month(order_headers(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least 1% of lines, with estimated counts."""
    return approx.approx_top_products(order_lines(spark, data_dir))


def cleaned_orders_table(spark: SparkSession, data_dir: str, table_name: str = "cleaned_orders") -> DataFrame:
    """First record per order id, then records with a total, stored as a table."""
    cleaned = cleaning.clean_orders(order_headers(spark, data_dir)).select(
        "order_id", "customer_id", "order_date", "total_amount", "status", "ingest_seq"
    )
    return write_table(spark, cleaned, table_name)


CONSISTENCY_REPORT_SQL = """
WITH s AS (
  SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS items
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
),
a AS (SELECT count(*) AS n FROM (
  SELECT order_id FROM order_lines WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_headers)),
b AS (SELECT count(*) AS n FROM (
  SELECT order_id FROM order_headers WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_lines)),
c AS (SELECT count(*) AS n FROM order_headers o JOIN s ON s.order_id = o.order_id
      WHERE o.total_amount IS NOT NULL AND abs(o.total_amount - s.items) > 0.05)
SELECT 'orphan_items' AS "check", CASE WHEN n > 0 THEN 'error' ELSE 'ok' END AS severity, n FROM a
UNION ALL SELECT 'orders_without_items', CASE WHEN n > 0 THEN 'warning' ELSE 'ok' END, n FROM b
UNION ALL SELECT 'total_mismatch', CASE WHEN n > 0 THEN 'warning' ELSE 'ok' END, n FROM c"""

QUALITY_AUDIT_REPORT_SQL = """
WITH onull AS (
  SELECT 'order_headers.order_id' AS subject, count(*) FILTER (WHERE order_id IS NULL) AS n FROM order_headers
  UNION ALL SELECT 'order_headers.customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
  UNION ALL SELECT 'order_headers.order_date', count(*) FILTER (WHERE order_date IS NULL) FROM order_headers
  UNION ALL SELECT 'order_headers.total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM order_headers
  UNION ALL SELECT 'order_headers.status', count(*) FILTER (WHERE status IS NULL) FROM order_headers
),
inull AS (
  SELECT 'order_lines.item_id' AS subject, count(*) FILTER (WHERE item_id IS NULL) AS n FROM order_lines
  UNION ALL SELECT 'order_lines.order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines.product', count(*) FILTER (WHERE product IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines.category', count(*) FILTER (WHERE category IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines.quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines.unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM order_lines
),
dups AS (
  SELECT 'order_headers' AS subject, count(*) - count(DISTINCT order_id)
         - CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS n FROM order_headers
  UNION ALL SELECT 'order_lines', count(*) - count(DISTINCT item_id)
         - CASE WHEN count(*) FILTER (WHERE item_id IS NULL) > 0 THEN 1 ELSE 0 END FROM order_lines
),
d AS (SELECT DISTINCT order_date FROM order_headers WHERE order_date IS NOT NULL),
gap AS (SELECT coalesce(max(order_date) - min(order_date) + 1 - count(*), 0) AS n FROM d),
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(order_id) AS n
  FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
),
b AS (
  SELECT avg(n) AS mean, stddev_samp(n) AS std FROM m
  WHERE month > (SELECT min(month) FROM m) AND month < (SELECT max(month) FROM m)
),
z AS (SELECT m.month, m.n, CASE WHEN b.std > 0 THEN (m.n - b.mean) / b.std ELSE 0.0 END AS z FROM m CROSS JOIN b),
s AS (
  SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS items
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
),
orphan AS (SELECT count(*) AS n FROM (
  SELECT order_id FROM order_lines WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_headers)),
itemless AS (SELECT count(*) AS n FROM (
  SELECT order_id FROM order_headers WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_lines)),
mismatch AS (SELECT count(*) AS n FROM order_headers o JOIN s ON s.order_id = o.order_id
             WHERE o.total_amount IS NOT NULL AND abs(o.total_amount - s.items) > 0.05)
SELECT 'nulls' AS "check", subject, 'error' AS severity, n FROM onull WHERE n > 0
UNION ALL SELECT 'nulls', 'order_headers', 'ok', 0 FROM (SELECT max(n) AS mx FROM onull) WHERE mx = 0
UNION ALL SELECT 'nulls', subject, 'error', n FROM inull WHERE n > 0
UNION ALL SELECT 'nulls', 'order_lines', 'ok', 0 FROM (SELECT max(n) AS mx FROM inull) WHERE mx = 0
UNION ALL SELECT 'duplicates', subject, CASE WHEN n > 0 THEN 'error' ELSE 'ok' END, n FROM dups
UNION ALL SELECT 'missing_days', 'order_headers', CASE WHEN n > 0 THEN 'warning' ELSE 'ok' END, n FROM gap
UNION ALL SELECT 'volume', strftime(month, '%Y-%m'), CASE WHEN abs(z) >= 2 THEN 'error' ELSE 'warning' END, n
          FROM z WHERE abs(z) >= 1.5
UNION ALL SELECT 'volume', 'order_headers', 'ok', 0 FROM (SELECT count(*) FILTER (WHERE abs(z) >= 1.5) AS k FROM z) WHERE k = 0
UNION ALL SELECT 'orphan_items', 'order_lines', CASE WHEN n > 0 THEN 'error' ELSE 'ok' END, n FROM orphan
UNION ALL SELECT 'orders_without_items', 'order_headers', CASE WHEN n > 0 THEN 'warning' ELSE 'ok' END, n FROM itemless
UNION ALL SELECT 'total_mismatch', 'order_headers', CASE WHEN n > 0 THEN 'warning' ELSE 'ok' END, n FROM mismatch"""

LATE_LOADED_ORDERS_SQL = """
SELECT ingest_seq, order_id, order_date, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS INTEGER) AS lag_days
FROM order_headers
WHERE order_date IS NOT NULL AND CAST(timezone('UTC', loaded_at) AS DATE) - order_date > 1"""

LOAD_COMPLETENESS_BY_DAY_SQL = """
WITH l AS (
  SELECT order_date, CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS lag
  FROM order_headers WHERE order_date IS NOT NULL
)
SELECT order_date, count(*) AS n_rows, count(*) FILTER (WHERE lag <= 1) AS n_on_time,
       count(*) - count(*) FILTER (WHERE lag <= 1) AS n_late,
       CAST(count(*) FILTER (WHERE lag <= 1) AS DOUBLE) / count(*) AS on_time_share
FROM l GROUP BY order_date"""

CLEANED_ORDERS_TABLE_SQL = """
SELECT order_id, customer_id, order_date, total_amount, status, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn FROM order_headers
) WHERE rn = 1 AND total_amount IS NOT NULL"""
