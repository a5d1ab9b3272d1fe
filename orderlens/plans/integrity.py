"""Cross-table jobs: joins, orphans, reconciliation and corrected revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import double_entries, integrity, lost_numbers, outliers
from orderlens.sources.catalog import write_table
from orderlens.sources.tables import order_headers, order_lines


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return order_headers(spark, data_dir), order_lines(spark, data_dir)


def join_orders_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records paired with their lines on order id."""
    return integrity.join_orders_items(*_inputs(spark, data_dir))


def join_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records with their lines' subtotal sum, lines summed first."""
    return integrity.join_item_totals(*_inputs(spark, data_dir))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records whose id has no line."""
    return integrity.orders_without_items(*_inputs(spark, data_dir))


def items_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order id matches no order record."""
    return integrity.items_without_orders(*_inputs(spark, data_dir))


def orphan_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order ids named by lines but absent from the orders."""
    return integrity.orphan_order_ids(*_inputs(spark, data_dir))


def itemless_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order ids that no line names."""
    return integrity.itemless_order_ids(*_inputs(spark, data_dir))


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose total is more than 0.05 away from their lines' sum."""
    return integrity.reconcile_rows(*_inputs(spark, data_dir))


def monthly_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, records whose stored total disagrees with their lines, and
    their share of the records that can be checked."""
    return integrity.monthly_mismatch_rate(*_inputs(spark, data_dir))


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of one customer and day with equal baskets under different ids."""
    return double_entries.double_entered_orders(*_inputs(spark, data_dir))


def line_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose quantity or price is ten times off what their product usually shows."""
    return outliers.line_value_outliers(order_lines(spark, data_dir))


def missing_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of order numbers that never arrived, with the lines that name them."""
    return lost_numbers.missing_order_numbers(order_headers(spark, data_dir), order_lines(spark, data_dir))


def mismatch_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten mismatched records in load order."""
    return integrity.mismatch_sample(*_inputs(spark, data_dir))


def reconcile_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (order id, total): null totals and totals more than 1 off."""
    return integrity.reconcile_grouped(*_inputs(spark, data_dir))


def impute_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null totals filled with the joined lines' sum."""
    return integrity.impute_order_total(*_inputs(spark, data_dir))


def corrected_revenue_table(spark: SparkSession, data_dir: str, table_name: str = "corrected_order_revenue") -> DataFrame:
    """Every order's revenue recomputed from its lines, stored as a table."""
    return write_table(spark, integrity.corrected_revenue(*_inputs(spark, data_dir)), table_name)


# Lines summed per order id; 0 when no line has both quantity and price.
_ITEM_SUMS = """s AS (
  SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS items_amount
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)"""

JOIN_ORDERS_ITEMS_SQL = """
SELECT o.ingest_seq AS order_seq, i.ingest_seq AS line_seq, o.order_id, o.customer_id, o.order_date, o.status,
       o.total_amount, i.item_id, i.product, i.category, i.quantity, i.unit_price
FROM order_headers o JOIN order_lines i ON i.order_id = o.order_id"""

JOIN_ITEM_TOTALS_SQL = f"""WITH {_ITEM_SUMS}
SELECT o.ingest_seq, o.order_id, o.total_amount, CAST(s.items_amount AS DECIMAL(38,2)) AS items_amount
FROM order_headers o JOIN s ON s.order_id = o.order_id"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.ingest_seq, o.order_id FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_lines i WHERE i.order_id = o.order_id)"""

ITEMS_WITHOUT_ORDERS_SQL = """
SELECT i.ingest_seq, i.item_id, i.order_id FROM order_lines i
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = i.order_id)"""

ORPHAN_ORDER_IDS_SQL = """
SELECT order_id FROM order_lines WHERE order_id IS NOT NULL
EXCEPT SELECT order_id FROM order_headers"""

ITEMLESS_ORDER_IDS_SQL = """
SELECT order_id FROM order_headers WHERE order_id IS NOT NULL
EXCEPT SELECT order_id FROM order_lines"""

RECONCILE_ROWS_SQL = f"""WITH {_ITEM_SUMS}
SELECT o.ingest_seq, o.order_id, o.total_amount, CAST(s.items_amount AS DECIMAL(38,2)) AS items_amount,
       CAST(abs(o.total_amount - s.items_amount) AS DECIMAL(38,2)) AS abs_diff
FROM order_headers o JOIN s ON s.order_id = o.order_id
WHERE o.total_amount IS NOT NULL AND abs(o.total_amount - s.items_amount) > 0.05"""

MISMATCH_SAMPLE_SQL = RECONCILE_ROWS_SQL + "\nORDER BY o.ingest_seq LIMIT 10"

MONTHLY_MISMATCH_RATE_SQL = f"""WITH {_ITEM_SUMS}
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS n_checked,
       count(*) FILTER (WHERE abs(o.total_amount - s.items_amount) > 0.05) AS n_mismatch,
       CAST(count(*) FILTER (WHERE abs(o.total_amount - s.items_amount) > 0.05) AS DOUBLE) / count(*)
         AS mismatch_rate,
       CAST(coalesce(sum(abs(o.total_amount - s.items_amount))
                     FILTER (WHERE abs(o.total_amount - s.items_amount) > 0.05), 0) AS DECIMAL(38,2))
         AS mismatch_amount
FROM order_headers o JOIN s ON s.order_id = o.order_id
WHERE o.total_amount IS NOT NULL GROUP BY 1"""

DOUBLE_ENTERED_ORDERS_SQL = """
WITH counted AS (
  SELECT DISTINCT order_id, item_id, lower(trim(product)) AS product, quantity, unit_price
  FROM order_lines WHERE order_id IS NOT NULL
), baskets AS (
  SELECT order_id, list({'p': product, 'q': quantity, 'u': unit_price} ORDER BY product, quantity, unit_price) AS basket,
         CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS basket_value
  FROM counted GROUP BY order_id
), firsts AS (
  SELECT order_id, customer_id, order_date FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
), orders AS (
  SELECT order_id, customer_id, order_date, basket_value,
         min(order_id) OVER same AS first_order_id, count(*) OVER same AS n_orders
  FROM firsts JOIN baskets USING (order_id)
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  WINDOW same AS (PARTITION BY customer_id, order_date, basket)
)
SELECT order_id, customer_id, order_date, first_order_id, n_orders, basket_value FROM orders WHERE n_orders > 1"""

LINE_VALUE_OUTLIERS_SQL = """
WITH named AS (
  SELECT *, lower(trim(product)) AS name FROM order_lines WHERE product IS NOT NULL
), sorted AS (
  SELECT name, list(quantity ORDER BY quantity) FILTER (WHERE quantity IS NOT NULL) AS q,
         list(unit_price ORDER BY unit_price) FILTER (WHERE unit_price IS NOT NULL) AS p
  FROM named GROUP BY name
), usual AS (
  SELECT name, q[(len(q) + 1) // 2] + q[len(q) // 2 + 1] AS q2, p[(len(p) + 1) // 2] + p[len(p) // 2 + 1] AS p2 FROM sorted
), judged AS (
  SELECT ingest_seq, item_id, order_id, product, quantity, unit_price,
         CAST(q2 AS DOUBLE) / 2 AS usual_quantity, CAST(p2 AS DOUBLE) / 2 AS usual_price,
         coalesce(q2 > 0 AND (2 * quantity >= 10 * q2 OR 20 * quantity <= q2), false) AS quantity_off,
         coalesce(p2 > 0 AND (2 * unit_price >= 10 * p2 OR 20 * unit_price <= p2), false) AS price_off
  FROM named JOIN usual USING (name)
)
SELECT * FROM judged WHERE quantity_off OR price_off"""

MISSING_ORDER_NUMBERS_SQL = """
WITH known AS (
  SELECT order_id, min(order_date) AS day FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1
), steps AS (
  SELECT order_id + 1 AS first_missing, lead(order_id) OVER w - 1 AS last_missing,
         day AS date_before, lead(day) OVER w AS date_after
  FROM known WINDOW w AS (ORDER BY order_id)
), named AS (
  SELECT order_id, coalesce(sum(quantity * unit_price), 0) AS amount FROM order_lines GROUP BY 1
)
SELECT first_missing, last_missing, last_missing - first_missing + 1 AS n_missing, date_before, date_after,
       count(order_id) AS n_orphan_orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS lines_value
FROM steps LEFT JOIN named ON order_id BETWEEN first_missing AND last_missing
WHERE last_missing >= first_missing GROUP BY ALL"""
