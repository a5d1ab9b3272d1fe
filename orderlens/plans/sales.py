"""Sales metric jobs: revenue, tickets, statuses, prices, units, dashboard
figures and the price/volume and category diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import MONEY_SUM
from orderlens.operators import as_reported, baskets, cleaning, integrity, metrics, prices, spellings
from orderlens.operators import timeseries as ts
from orderlens.sources.tables import order_headers, order_lines


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return order_headers(spark, data_dir), order_lines(spark, data_dir)


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders(order_headers(spark, data_dir))


def monthly_revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved revenue of every month in every month-end report, as the data stood then."""
    return as_reported.monthly_revenue_as_reported(*_inputs(spark, data_dir))


def price_in_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the price its product last sold at before."""
    return prices.price_in_effect(*_inputs(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that are often bought in one order."""
    return baskets.bought_together(order_lines(spark, data_dir))


def product_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of product spellings that may mean one product."""
    return spellings.product_spelling_groups(order_lines(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of cleaned orders, every status."""
    return metrics.total_revenue(_cleaned(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders per status as written."""
    return metrics.status_counts(_cleaned(spark, data_dir))


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product over all raw lines."""
    return metrics.product_units(order_lines(spark, data_dir))


def revenue_by_month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revenue per month number, years merged."""
    return metrics.revenue_by_month_number(_cleaned(spark, data_dir))


def monthly_orders_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and stored-total revenue per month of raw orders."""
    return ts.monthly_volume(order_headers(spark, data_dir)).select("month", "n_orders", "revenue")


def monthly_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per month, undated records as the null month."""
    return metrics.monthly_order_count(order_headers(spark, data_dir))


def monthly_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled records per month."""
    return metrics.monthly_cancellation_rate(order_headers(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved item revenue per month."""
    return metrics.monthly_revenue(*_inputs(spark, data_dir))


def monthly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean unit price per month over all joined lines."""
    return metrics.monthly_avg_price(*_inputs(spark, data_dir))


def customer_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved item revenue per distinct approved order, per customer."""
    return metrics.customer_avg_ticket(*_inputs(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved item revenue per month and category."""
    return metrics.monthly_category_revenue(*_inputs(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest approved item revenue."""
    return metrics.top_customers(*_inputs(spark, data_dir))


def corrected_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved revenue per month summed from the corrected per-order rows."""
    c = integrity.corrected_revenue(*_inputs(spark, data_dir))
    approved = cleaning.filter_status(c, cleaning.APPROVED)
    return approved.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("real_revenue").cast(MONEY_SUM).alias("revenue")
    )


def corrected_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved units per month through the corrected rows."""
    return metrics.corrected_monthly_units(*_inputs(spark, data_dir))


def corrected_monthly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved mean unit price per month through the corrected rows."""
    return metrics.corrected_monthly_avg_price(*_inputs(spark, data_dir))


def corrected_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved revenue per month and category through the corrected rows."""
    return metrics.corrected_category_revenue(*_inputs(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, volume and average ticket per month and overall."""
    return metrics.dashboard_kpis(order_headers(spark, data_dir))


def status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of records in each status."""
    return metrics.status_rates(order_headers(spark, data_dir))


def monthly_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each status per month."""
    return metrics.monthly_status_rates(order_headers(spark, data_dir))


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in approved revenue, split into price, volume and mix."""
    return metrics.price_volume_effects(*_inputs(spark, data_dir))


def price_volume_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month: did approved revenue move by price, volume or both."""
    return metrics.price_volume_diagnosis(*_inputs(spark, data_dir))


def category_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories whose approved revenue fell from the previous month, ranked."""
    return metrics.category_decline(*_inputs(spark, data_dir))


# Cleaning as the exploration does it: first record per id, then drop no-total.
def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the approved revenue share of the largest and of the hot
    customers."""
    return metrics.customer_concentration(*_inputs(spark, data_dir))


def category_revenue_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved revenue per month and category, spellings that differ only in
    case, spaces or accents merged."""
    return metrics.category_revenue_folded(*_inputs(spark, data_dir))


def approved_revenue_status_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, approved revenue by exact and by case- and space-insensitive
    status, and the gap."""
    return metrics.approved_revenue_status_gap(*_inputs(spark, data_dir))


def duplicate_revenue_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the approved revenue that repeated order records add to the
    join-then-group figure."""
    return metrics.duplicate_revenue_inflation(*_inputs(spark, data_dir))


_CLEANED = """c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) AS rn FROM order_headers
  ) WHERE rn = 1 AND total_amount IS NOT NULL
)"""

# Distinct approved order tuples that have a line (the corrected view's rows).
_CORRECTED = """v AS (
  SELECT DISTINCT p.order_id, p.customer_id, p.order_date, p.status
  FROM order_headers p JOIN order_lines i ON i.order_id = p.order_id
  WHERE p.status = 'aprovado'
)"""

TOTAL_REVENUE_SQL = f"WITH {_CLEANED} SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM c"

STATUS_COUNTS_SQL = f"""WITH {_CLEANED}
SELECT status, count(*) AS n_orders FROM c WHERE status IS NOT NULL GROUP BY status"""

PRODUCT_UNITS_SQL = """SELECT product, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM order_lines WHERE product IS NOT NULL GROUP BY product"""

REVENUE_BY_MONTH_NUMBER_SQL = f"""WITH {_CLEANED}
SELECT CAST(month(order_date) AS INTEGER) AS month_number, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM c WHERE order_date IS NOT NULL GROUP BY 1"""

MONTHLY_ORDERS_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(order_id) AS n_orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1"""

MONTHLY_ORDER_COUNT_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders
FROM order_headers GROUP BY 1"""

DASHBOARD_KPIS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, false AS is_total,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS n_orders,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_ticket
FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, true, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)), count(*),
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0)
FROM order_headers"""

STATUS_RATES_SQL = """
SELECT status, count(*) AS n_orders, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_headers) AS rate
FROM order_headers GROUP BY status"""

PRICE_VOLUME_DIAGNOSIS_SQL = f"""WITH {_CORRECTED},
m AS (
  SELECT CAST(date_trunc('month', v.order_date) AS DATE) AS month,
         sum(i.quantity) AS units, avg(i.unit_price) AS avg_price
  FROM v JOIN order_lines i ON i.order_id = v.order_id
  WHERE v.order_date IS NOT NULL GROUP BY 1
),
c AS (
  SELECT m.month,
         m.avg_price / pm.avg_price - 1 AS price_change,
         CAST(m.units AS DOUBLE) / pm.units - 1 AS units_change
  FROM m LEFT JOIN m pm ON pm.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
)
SELECT month, price_change, units_change,
       CASE WHEN round(price_change, 12) < -0.05 AND round(units_change, 12) < -0.05 THEN 'red_alert'
            WHEN round(price_change, 12) < -0.05 THEN 'commercial'
            WHEN round(units_change, 12) < -0.05 THEN 'demand'
            ELSE 'none' END AS diagnosis
FROM c"""

CATEGORY_DECLINE_SQL = f"""WITH {_CORRECTED},
r AS (
  SELECT CAST(date_trunc('month', v.order_date) AS DATE) AS month, i.category,
         coalesce(sum(i.quantity * i.unit_price), 0) AS revenue
  FROM v JOIN order_lines i ON i.order_id = v.order_id
  WHERE v.order_date IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT ms.month, cs.category, coalesce(r.revenue, 0) AS revenue
  FROM (SELECT DISTINCT month FROM r) ms CROSS JOIN (SELECT DISTINCT category FROM r WHERE category IS NOT NULL) cs
  LEFT JOIN r ON r.month = ms.month AND r.category = cs.category
),
d AS (
  SELECT g.month, g.category,
         CAST(g.revenue - coalesce(pg.revenue, 0) AS DECIMAL(38,2)) AS delta
  FROM g LEFT JOIN g pg ON pg.category = g.category AND pg.month = CAST(g.month - INTERVAL 1 MONTH AS DATE)
  WHERE g.month > (SELECT min(month) FROM r)
)
SELECT month, category, delta, CAST(rank() OVER (PARTITION BY month ORDER BY delta) AS INTEGER) AS decline_rank
FROM d WHERE delta < 0"""

CUSTOMER_CONCENTRATION_SQL = f"""WITH {_CORRECTED},
r AS (
  SELECT CAST(date_trunc('month', v.order_date) AS DATE) AS month, v.customer_id,
         CAST(coalesce(sum(i.quantity * i.unit_price), 0) AS DECIMAL(38,2)) AS revenue
  FROM v JOIN order_lines i ON i.order_id = v.order_id
  WHERE v.order_date IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(customer_id) AS n_customers
  FROM r GROUP BY month
), k AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, customer_id) AS rk
  FROM r WHERE customer_id IS NOT NULL
), t AS (
  SELECT month, max(CASE WHEN rk = 1 THEN customer_id END) AS top_customer_id,
         max(CASE WHEN rk = 1 THEN revenue END) AS top_revenue, sum(revenue) AS top_k_revenue
  FROM k WHERE rk <= 10 GROUP BY month
), h AS (
  SELECT r.month, count(*) AS n_hot, sum(r.revenue) AS hot_revenue
  FROM r JOIN m ON r.month = m.month
  WHERE r.customer_id IS NOT NULL AND m.revenue > 0 AND r.revenue >= m.revenue * 0.05
  GROUP BY r.month
)
SELECT m.month, m.revenue, m.n_customers, t.top_customer_id,
       CAST(t.top_revenue AS DOUBLE) / nullif(CAST(m.revenue AS DOUBLE), 0) AS top_share,
       CAST(t.top_k_revenue AS DOUBLE) / nullif(CAST(m.revenue AS DOUBLE), 0) AS top_k_share,
       coalesce(h.n_hot, 0) AS n_hot,
       CAST(coalesce(h.hot_revenue, 0) AS DOUBLE) / nullif(CAST(m.revenue AS DOUBLE), 0) AS hot_share
FROM m LEFT JOIN t ON t.month = m.month LEFT JOIN h ON h.month = m.month"""

CATEGORY_REVENUE_FOLDED_SQL = """
WITH j AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, i.category,
         sum(i.quantity * i.unit_price) AS revenue
  FROM order_headers p JOIN order_lines i ON i.order_id = p.order_id
  WHERE p.status = 'aprovado' GROUP BY 1, 2
), f AS (
  SELECT month, strip_accents(lower(trim(category))) AS folded, CAST(count(*) AS INTEGER) AS n_spellings,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM j GROUP BY 1, 2
), c AS (
  SELECT category, strip_accents(lower(trim(category))) AS folded, count(*) AS n
  FROM order_lines GROUP BY category
), canon AS (
  SELECT folded, category FROM (
    SELECT *, row_number() OVER (PARTITION BY folded ORDER BY n DESC, category) AS rk FROM c
  ) WHERE rk = 1 AND folded IS NOT NULL
)
SELECT f.month, canon.category, f.folded, f.n_spellings, f.revenue
FROM f LEFT JOIN canon ON canon.folded = f.folded"""

APPROVED_REVENUE_STATUS_GAP_SQL = """
WITH t AS (
  SELECT order_id, sum(quantity * unit_price) AS amount FROM order_lines GROUP BY order_id
), j AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, p.status = 'aprovado' AS exact, t.amount
  FROM order_headers p JOIN t ON t.order_id = p.order_id
  WHERE lower(trim(p.status)) = 'aprovado'
), r AS (
  SELECT month, count(*) FILTER (WHERE exact) AS n_exact, count(*) AS n_folded,
         CAST(sum(CASE WHEN exact THEN amount END) AS DECIMAL(38,2)) AS revenue_exact,
         CAST(sum(amount) AS DECIMAL(38,2)) AS revenue_folded
  FROM j GROUP BY month
)
SELECT month, n_exact, n_folded, revenue_exact, revenue_folded,
       CAST(coalesce(revenue_folded, 0) - coalesce(revenue_exact, 0) AS DECIMAL(38,2)) AS gap
FROM r"""

DUPLICATE_REVENUE_INFLATION_SQL = f"""WITH {_CORRECTED},
a AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, sum(i.quantity * i.unit_price) AS r
  FROM order_headers p JOIN order_lines i ON i.order_id = p.order_id
  WHERE p.status = 'aprovado' AND p.order_date IS NOT NULL GROUP BY 1
), b AS (
  SELECT CAST(date_trunc('month', v.order_date) AS DATE) AS month, sum(i.quantity * i.unit_price) AS r
  FROM v JOIN order_lines i ON i.order_id = v.order_id
  WHERE v.order_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(a.month, b.month) AS month, CAST(a.r AS DECIMAL(38,2)) AS revenue_joined,
       CAST(b.r AS DECIMAL(38,2)) AS revenue_distinct,
       CAST(coalesce(a.r, 0) - coalesce(b.r, 0) AS DECIMAL(38,2)) AS inflation,
       CAST(coalesce(a.r, 0) - coalesce(b.r, 0) AS DOUBLE) / nullif(CAST(a.r AS DOUBLE), 0) AS inflation_share
FROM a FULL JOIN b ON a.month = b.month"""

MONTHLY_REVENUE_AS_REPORTED_SQL = """
WITH headers AS (
  SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS loaded FROM order_headers
), items AS (
  SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS loaded FROM order_lines
), span AS (
  SELECT min(loaded) AS first, max(loaded) AS last FROM (SELECT loaded FROM headers UNION ALL SELECT loaded FROM items)
), reports AS (
  SELECT last_day(CAST(m AS DATE)) AS report_date
  FROM span, generate_series(CAST(date_trunc('month', first) AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)
), latest AS (
  SELECT report_date, order_id, status, order_date FROM reports JOIN headers ON loaded <= report_date
  QUALIFY row_number() OVER (PARTITION BY report_date, order_id ORDER BY loaded_at DESC, ingest_seq DESC) = 1
), amounts AS (
  SELECT report_date, order_id, coalesce(sum(quantity * unit_price), 0) AS amount
  FROM reports JOIN items ON loaded <= report_date GROUP BY ALL
), figures AS (
  SELECT report_date, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders,
         CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
  FROM latest JOIN amounts USING (report_date, order_id)
  WHERE status = 'aprovado' AND order_date IS NOT NULL GROUP BY ALL
)
SELECT f.report_date, f.month, f.n_orders, f.revenue, CAST(f.revenue - coalesce(p.revenue, 0) AS DECIMAL(38,2)) AS change
FROM figures f LEFT JOIN figures p
  ON p.month = f.month AND p.report_date = last_day(CAST(date_trunc('month', f.report_date) - INTERVAL 1 DAY AS DATE))"""

PRICE_IN_EFFECT_SQL = """
WITH dates AS (
  SELECT order_id, min(order_date) AS sale_date FROM order_headers GROUP BY order_id
), named AS (
  SELECT l.*, d.sale_date, CASE WHEN d.sale_date IS NOT NULL THEN lower(trim(product)) END AS name
  FROM order_lines l LEFT JOIN dates d USING (order_id)
), found AS (
  SELECT *, last_value(CASE WHEN unit_price > 0 THEN {'p': unit_price, 'd': sale_date} END IGNORE NULLS) OVER (
    PARTITION BY name ORDER BY sale_date, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM named
)
SELECT ingest_seq, sale_date, unit_price,
       CASE WHEN name IS NOT NULL THEN previous.p END AS previous_price,
       CASE WHEN name IS NOT NULL THEN previous.d END AS previous_date,
       coalesce(unit_price, CASE WHEN name IS NOT NULL THEN previous.p END) AS price_used
FROM found"""
