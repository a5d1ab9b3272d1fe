"""Load checks, profiles, cleaning steps and ordered views of the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning, profiling
from orderlens.sources.tables import order_headers, order_lines


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"order_headers": order_headers(spark, data_dir), "order_lines": order_lines(spark, data_dir)}


def filter_status(spark: SparkSession, data_dir: str, status: str = cleaning.APPROVED) -> DataFrame:
    """Order records of one status, compared exactly as written."""
    return cleaning.filter_status(order_headers(spark, data_dir), status)


def filter_month(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 7) -> DataFrame:
    """Order records of one calendar month, for drill-down."""
    return cleaning.filter_month(order_headers(spark, data_dir), year, month)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first record of each order id in load order."""
    return cleaning.dedup_keep_first(order_headers(spark, data_dir))


def drop_null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records that carry a total."""
    return cleaning.drop_null_amount(order_headers(spark, data_dir))


def line_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with quantity × unit price."""
    return cleaning.line_subtotal(order_lines(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each loaded table."""
    return profiling.row_counts(_tables(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of each orders column."""
    return profiling.schema_profile(order_headers(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every orders column, zeros included."""
    return profiling.null_counts(order_headers(spark, data_dir))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with nulls in both tables, with their share of rows."""
    return profiling.null_report(_tables(spark, data_dir))


def null_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records without a total."""
    return profiling.null_amount_count(order_headers(spark, data_dir))


def null_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null customers, dates and statuses in one row."""
    return profiling.null_key_columns(order_headers(spark, data_dir))


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per order id and per item id."""
    return profiling.duplicate_row_counts(
        {
            "order_headers": (order_headers(spark, data_dir), "order_id"),
            "order_lines": (order_lines(spark, data_dir), "item_id"),
        }
    )


def duplicate_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows beyond distinct non-null order ids."""
    return profiling.duplicate_excess(order_headers(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids occurring more than once, with how often."""
    return profiling.duplicate_keys(order_headers(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated order ids with their versions and disagreeing columns."""
    return profiling.duplicate_conflicts(order_headers(spark, data_dir))


def distinct_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct status values as written, null included."""
    return profiling.distinct_values(order_headers(spark, data_dir), "status")


def status_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status spellings with counts and normalized forms."""
    return profiling.status_value_variants(order_headers(spark, data_dir))


def category_value_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings of the lines with their accent-, case- and
    space-insensitive form and its canonical spelling."""
    return profiling.text_value_variants(order_lines(spark, data_dir), "category")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, record count, revenue and average ticket of raw orders."""
    return profiling.dataset_summary(order_headers(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five order records in load order."""
    return profiling.preview(order_headers(spark, data_dir))


def sorted_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order records sorted by date then id, numbered."""
    return profiling.sorted_orders(order_headers(spark, data_dir))


_ORDER_COLS = "order_id, customer_id, order_date, total_amount, status, loaded_at, ingest_seq"

FILTER_STATUS_SQL = f"SELECT {_ORDER_COLS} FROM order_headers WHERE status = 'aprovado'"

FILTER_MONTH_SQL = f"""SELECT {_ORDER_COLS} FROM order_headers
WHERE order_date >= DATE '2025-07-01' AND order_date < DATE '2025-08-01'"""

DEDUP_KEEP_FIRST_SQL = f"""SELECT {_ORDER_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn FROM order_headers
) WHERE rn = 1"""

DROP_NULL_AMOUNT_SQL = f"SELECT {_ORDER_COLS} FROM order_headers WHERE total_amount IS NOT NULL"

LINE_SUBTOTAL_SQL = """SELECT ingest_seq, item_id, order_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(29,2)) AS subtotal
FROM order_lines"""

ROW_COUNTS_SQL = """SELECT 'order_headers' AS table_name, count(*) AS n_rows FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines"""

SCHEMA_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS r, count(order_id) a, count(customer_id) b, count(order_date) c,
                  count(total_amount) d, count(status) e, count(loaded_at) f FROM order_headers)
SELECT 'order_id' AS column_name, 'bigint' AS dtype, a AS non_null, r AS n_rows, 6 AS n_cols FROM n
UNION ALL SELECT 'customer_id', 'bigint', b, r, 6 FROM n
UNION ALL SELECT 'order_date', 'date', c, r, 6 FROM n
UNION ALL SELECT 'total_amount', 'decimal(18,2)', d, r, 6 FROM n
UNION ALL SELECT 'status', 'string', e, r, 6 FROM n
UNION ALL SELECT 'loaded_at', 'timestamp', f, r, 6 FROM n"""

NULL_COUNTS_SQL = """
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS n_null FROM order_headers
UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM order_headers
UNION ALL SELECT 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM order_headers
UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM order_headers
UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM order_headers"""

NULL_REPORT_SQL = """
WITH o AS (SELECT count(*) AS r,
  count(*) FILTER (WHERE order_id IS NULL) a, count(*) FILTER (WHERE customer_id IS NULL) b,
  count(*) FILTER (WHERE order_date IS NULL) c, count(*) FILTER (WHERE total_amount IS NULL) d,
  count(*) FILTER (WHERE status IS NULL) e FROM order_headers),
i AS (SELECT count(*) AS r,
  count(*) FILTER (WHERE item_id IS NULL) a, count(*) FILTER (WHERE order_id IS NULL) b,
  count(*) FILTER (WHERE product IS NULL) c, count(*) FILTER (WHERE category IS NULL) d,
  count(*) FILTER (WHERE quantity IS NULL) e, count(*) FILTER (WHERE unit_price IS NULL) f FROM order_lines),
u AS (
  SELECT 'order_headers' AS table_name, 'order_id' AS column_name, a AS n_null, r FROM o
  UNION ALL SELECT 'order_headers', 'customer_id', b, r FROM o
  UNION ALL SELECT 'order_headers', 'order_date', c, r FROM o
  UNION ALL SELECT 'order_headers', 'total_amount', d, r FROM o
  UNION ALL SELECT 'order_headers', 'status', e, r FROM o
  UNION ALL SELECT 'order_lines', 'item_id', a, r FROM i
  UNION ALL SELECT 'order_lines', 'order_id', b, r FROM i
  UNION ALL SELECT 'order_lines', 'product', c, r FROM i
  UNION ALL SELECT 'order_lines', 'category', d, r FROM i
  UNION ALL SELECT 'order_lines', 'quantity', e, r FROM i
  UNION ALL SELECT 'order_lines', 'unit_price', f, r FROM i)
SELECT table_name, column_name, n_null, CAST(n_null AS DOUBLE) / r * 100.0 AS pct FROM u WHERE n_null > 0"""

NULL_AMOUNT_COUNT_SQL = "SELECT count(*) AS n_null FROM order_headers WHERE total_amount IS NULL"

DUPLICATE_ROW_COUNTS_SQL = """
SELECT 'order_headers' AS table_name,
       count(*) - count(DISTINCT order_id) - CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END
       AS n_duplicates
FROM order_headers
UNION ALL
SELECT 'order_lines',
       count(*) - count(DISTINCT item_id) - CASE WHEN count(*) FILTER (WHERE item_id IS NULL) > 0 THEN 1 ELSE 0 END
FROM order_lines"""

DUPLICATE_EXCESS_SQL = "SELECT count(*) - count(DISTINCT order_id) AS n_duplicates FROM order_headers"

DUPLICATE_KEYS_SQL = """SELECT order_id, count(*) AS times FROM order_headers
GROUP BY order_id HAVING count(*) > 1"""

DUPLICATE_CONFLICTS_SQL = """
SELECT order_id, count(*) AS n_rows,
       count(DISTINCT (customer_id, order_date, total_amount, status)) AS n_versions,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1 AS differs_customer,
       count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) > 1 AS differs_date,
       count(DISTINCT total_amount) + max(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) > 1 AS differs_total,
       count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1 AS differs_status
FROM order_headers GROUP BY order_id HAVING count(*) > 1"""

DISTINCT_STATUS_SQL = "SELECT DISTINCT status FROM order_headers"

STATUS_VALUE_VARIANTS_SQL = """
SELECT status, lower(trim(status)) AS normalized, count(*) AS n_rows, status = lower(trim(status)) AS is_exact
FROM order_headers GROUP BY status"""

CATEGORY_VALUE_VARIANTS_SQL = """
WITH c AS (
  SELECT category, strip_accents(lower(trim(category))) AS folded, count(*) AS n_rows
  FROM order_lines GROUP BY category
),
r AS (
  SELECT *, first_value(category) OVER (PARTITION BY folded ORDER BY n_rows DESC, category) AS top FROM c
)
SELECT category, folded, n_rows, CASE WHEN folded IS NOT NULL THEN top END AS canonical,
       category = CASE WHEN folded IS NOT NULL THEN top END AS is_canonical
FROM r"""

DATASET_SUMMARY_SQL = """
SELECT min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS n_orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_ticket
FROM order_headers"""

PREVIEW_SQL = f"SELECT {_ORDER_COLS} FROM order_headers ORDER BY ingest_seq LIMIT 5"

SORTED_RESULT_SQL = """
SELECT row_number() OVER (ORDER BY order_date ASC NULLS LAST, order_id, ingest_seq) AS position,
       order_id, order_date, total_amount, status, ingest_seq
FROM order_headers"""
