"""Incremental merge jobs, built load by load from the extracts: current orders and
order lines, where the first record wins, the history of all order versions and daily
summaries of active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import job_folder
from orderlens.sources.active_customers import ActiveCustomers
from orderlens.sources.extracts import source_key
from orderlens.sources.history import VersionHistory
from orderlens.sources.tables import (
    ORDER_HEADERS,
    ORDER_HEADERS_SCHEMA,
    ORDER_LINES,
    ORDER_LINES_SCHEMA,
    order_headers,
    order_lines,
    table_path,
)
from orderlens.sources.upsert import FirstWinsMerge

ORDER_CONTENT = ["customer_id", "order_date", "total_amount", "status"]
LINE_CONTENT = ["item_id", "order_id", "product", "category", "quantity", "unit_price"]


def current_orders_store(spark: SparkSession, data_dir: str) -> FirstWinsMerge:
    key = source_key(table_path(data_dir, ORDER_HEADERS))
    return FirstWinsMerge(spark, job_folder(spark, f"merge/orders/{key}"), ORDER_HEADERS_SCHEMA, ["order_id"])


def current_lines_store(spark: SparkSession, data_dir: str) -> FirstWinsMerge:
    key = source_key(table_path(data_dir, ORDER_LINES))
    return FirstWinsMerge(spark, job_folder(spark, f"merge/lines/{key}"), ORDER_LINES_SCHEMA, LINE_CONTENT, ["ingest_seq"])


def order_history_store(spark: SparkSession, data_dir: str) -> VersionHistory:
    key = source_key(table_path(data_dir, ORDER_HEADERS))
    return VersionHistory(spark, job_folder(spark, f"merge/order_versions/{key}"), ORDER_HEADERS_SCHEMA, "order_id", ORDER_CONTENT)


def order_extract_upsert(spark: SparkSession, data_dir: str, loads_per_merge: int = 31) -> DataFrame:
    """Merge pending order loads into the current orders table (one row per
    order id, first loaded record wins) and return the table."""
    store = current_orders_store(spark, data_dir)
    store.merge_pending(order_headers(spark, data_dir), loads_per_merge)
    return store.target()


def order_line_upsert(spark: SparkSession, data_dir: str, loads_per_merge: int = 31) -> DataFrame:
    """Merge pending line loads into the current lines table (one row per
    distinct line content, first loaded copy wins) and return the table."""
    store = current_lines_store(spark, data_dir)
    store.merge_pending(order_lines(spark, data_dir), loads_per_merge)
    return store.target()


def order_version_history(spark: SparkSession, data_dir: str, loads_per_merge: int = 31) -> DataFrame:
    """Merge pending order loads into the history of order versions and return it:
    what each order looked like, and from when to when."""
    store = order_history_store(spark, data_dir)
    store.merge_pending(order_headers(spark, data_dir), loads_per_merge)
    return store.history()


def customer_sketch_by_range(spark: SparkSession, data_dir: str, loads_per_merge: int = 31) -> DataFrame:
    """Add pending order loads to the daily customer summaries and estimate, from these
    alone, the distinct customers of the 7, 30 and 90 days up to every day."""
    key = source_key(table_path(data_dir, ORDER_HEADERS))
    store = ActiveCustomers(spark, job_folder(spark, f"merge/active_customers/{key}"))
    store.merge_pending(order_headers(spark, data_dir), loads_per_merge)
    return store.in_ranges()


ORDER_EXTRACT_UPSERT_SQL = """
SELECT order_id, customer_id, order_date, total_amount, status, loaded_at, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, ingest_seq) AS rn FROM order_headers
) WHERE rn = 1"""

ORDER_LINE_UPSERT_SQL = """
SELECT item_id, order_id, product, category, quantity, unit_price, loaded_at, ingest_seq FROM (
  SELECT *, row_number() OVER (
    PARTITION BY item_id, order_id, product, category, quantity, unit_price ORDER BY ingest_seq) AS rn
  FROM order_lines
) WHERE rn = 1"""

ORDER_VERSION_HISTORY_SQL = """
WITH records AS (
  SELECT *, {'c': customer_id, 'd': order_date, 't': total_amount, 's': status} AS content FROM order_headers
), marked AS (
  SELECT *, row_number() OVER w AS place,
         CASE WHEN lag(content) OVER w IS NOT DISTINCT FROM content THEN 0 ELSE 1 END AS begins
  FROM records WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at, ingest_seq)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY order_id ORDER BY place) AS version FROM marked
), versions AS (
  SELECT order_id, CAST(version AS INTEGER) AS version, any_value(content) AS content,
         min(loaded_at) AS valid_from, count(*) AS n_records
  FROM numbered GROUP BY order_id, version
)
SELECT order_id, version, content.c AS customer_id, content.d AS order_date, content.t AS total_amount,
       content.s AS status, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to, n_records
FROM versions"""
