"""Cross-table checks: joins, orphans, reconciliation and corrected revenue.

Scale notes.

- Lines are summed per order id *before* they meet the orders
  (``order_line_totals``): the shuffle carries partial sums, and the join emits
  one row per order record instead of one per (record, line) pair. Every
  pair-based sum used here is linear, so summing the per-order totals once per
  order record gives exactly the join-then-group result, repeated records
  included.
- Anti joins that must keep null keys split those rows out first and union
  them back, so the null key never becomes one hot shuffle partition.
- No side is ever forced to broadcast; Catalyst and AQE choose the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start
from orderlens.functions.money import MONEY_SUM, line_amount, ratio

RECONCILE_TOLERANCE = 0.05
GROUPED_TOLERANCE = 1.0

ORDER_TUPLE = ["order_id", "customer_id", "order_date", "status"]


def keyed(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows with a non-null key: the only rows an equality join can match."""
    return df.where(F.col(key).isNotNull())


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per non-null order id: its lines summed.

    - items_amount: sum of quantity × unit_price over lines where both are
      set; null if no line has both.
    - n_lines: lines of the order.
    - units: sum of non-null quantity (null if none).
    - price_sum, price_n: sum and count of non-null unit prices, for
      unweighted mean prices over (record, line) pairs.
    """
    return (
        keyed(lines)
        .groupBy("order_id")
        .agg(
            F.sum(line_amount()).alias("items_amount"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.sum("unit_price").alias("price_sum"),
            F.count("unit_price").alias("price_n"),
        )
    )


def order_category_totals(lines: DataFrame) -> DataFrame:
    """Per (order id, category as written): line revenue, null if none valid."""
    return keyed(lines).groupBy("order_id", "category").agg(F.sum(line_amount()).alias("items_amount"))


def line_order_ids(lines: DataFrame) -> DataFrame:
    """Distinct non-null order ids that have at least one line."""
    return keyed(lines).select("order_id").distinct()


def join_orders_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (order record, line) pair with equal non-null order id; repeated
    orders fan out their lines.

    Columns: order_seq, line_seq, order_id, customer_id, order_date, status,
    total_amount, item_id, product, category, quantity, unit_price.
    """
    o = keyed(orders).select(
        F.col("ingest_seq").alias("order_seq"), "order_id", "customer_id", "order_date", "status", "total_amount"
    )
    i = keyed(lines).select(
        F.col("ingest_seq").alias("line_seq"), "order_id", "item_id", "product", "category", "quantity", "unit_price"
    )
    return o.join(i, "order_id").select(
        "order_seq", "line_seq", "order_id", "customer_id", "order_date", "status", "total_amount",
        "item_id", "product", "category", "quantity", "unit_price",
    )


def join_item_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order record that has lines, with its lines' subtotal sum (0 when
    no line has both quantity and price). Lines are summed before the join.

    Columns: ingest_seq, order_id, total_amount, items_amount.
    """
    totals = order_line_totals(lines).select(
        "order_id", F.coalesce("items_amount", F.lit(0)).cast(MONEY_SUM).alias("items_amount")
    )
    return keyed(orders).select("ingest_seq", "order_id", "total_amount").join(totals, "order_id").select(
        "ingest_seq", "order_id", "total_amount", "items_amount"
    )


def _anti_keep_nulls(left: DataFrame, right_keys: DataFrame, key: str = "order_id") -> DataFrame:
    null_rows = left.where(F.col(key).isNull())
    matched_free = keyed(left, key).join(right_keys, key, "left_anti").select(*left.columns)
    return matched_free.unionByName(null_rows)


def orders_without_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order records whose order id has no line; a null id never matches, so
    such records are listed. Columns: ingest_seq, order_id."""
    return _anti_keep_nulls(orders.select("ingest_seq", "order_id"), line_order_ids(lines))


def items_without_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines whose order id matches no order record, null ids included.

    Columns: ingest_seq, item_id, order_id.
    """
    order_ids = keyed(orders).select("order_id").distinct()
    return _anti_keep_nulls(lines.select("ingest_seq", "item_id", "order_id"), order_ids)


def orphan_order_ids(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct non-null order ids named by lines but absent from the orders."""
    return line_order_ids(lines).join(keyed(orders).select("order_id"), "order_id", "left_anti")


def itemless_order_ids(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct non-null order ids of the orders that no line names."""
    return keyed(orders).select("order_id").distinct().join(line_order_ids(lines), "order_id", "left_anti")


def reconcile_rows(orders: DataFrame, lines: DataFrame, tol: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Order records whose stored total differs from their lines' sum by more
    than ``tol``, compared exactly as decimals; null totals are not flagged.

    Columns: ingest_seq, order_id, total_amount, items_amount, abs_diff.
    """
    joined = join_item_totals(orders, lines).where(F.col("total_amount").isNotNull())
    diff = F.abs(F.col("total_amount") - F.col("items_amount")).cast(MONEY_SUM)
    tolerance = F.lit(tol).cast("decimal(18,2)")
    return joined.withColumn("abs_diff", diff).where(F.col("abs_diff") > tolerance)


def monthly_mismatch_rate(orders: DataFrame, lines: DataFrame, tol: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Per order month, how many records the row-level reconciliation can
    judge (a stored total and at least one line), how many of them disagree
    with their lines by more than ``tol``, their share and the summed absolute
    difference, so a drift that starts in one month stands out. Undated
    records form the null month.

    Lines are summed per order id before the join, as in ``reconcile_rows``,
    so the join emits one row per order record.
    Columns: month, n_checked, n_mismatch, mismatch_rate, mismatch_amount.
    """
    totals = order_line_totals(lines).select(
        "order_id", F.coalesce("items_amount", F.lit(0)).cast(MONEY_SUM).alias("items_amount")
    )
    checked = keyed(orders).where(F.col("total_amount").isNotNull()).select("order_id", "order_date", "total_amount")
    j = checked.join(totals, "order_id")
    diff = F.abs(F.col("total_amount") - F.col("items_amount")).cast(MONEY_SUM)
    bad = diff > F.lit(tol).cast("decimal(18,2)")
    return j.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(bad).alias("n_mismatch"),
        ratio(F.count_if(bad), F.count(F.lit(1))).alias("mismatch_rate"),
        F.coalesce(F.sum(F.when(bad, diff)), F.lit(0)).cast(MONEY_SUM).alias("mismatch_amount"),
    )


def mismatch_sample(orders: DataFrame, lines: DataFrame, n: int = 10, tol: float = RECONCILE_TOLERANCE) -> DataFrame:
    """The first ``n`` mismatched records in load order (not the largest)."""
    return reconcile_rows(orders, lines, tol).orderBy("ingest_seq").limit(n)


def _grouped_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    # Per (order_id, stored total) group of records with lines: the pair sum,
    # doubled by identical record copies.
    totals = order_line_totals(lines).select("order_id", "items_amount")
    joined = keyed(orders).select("order_id", "total_amount").join(totals, "order_id")
    return joined.groupBy("order_id", "total_amount").agg(F.sum("items_amount").cast(MONEY_SUM).alias("items_amount"))


def reconcile_grouped(orders: DataFrame, lines: DataFrame, tol: float = GROUPED_TOLERANCE) -> DataFrame:
    """Per (order id, stored total): null totals and totals more than ``tol``
    away from the joined lines' sum, with the signed difference.

    Columns: order_id, total_amount, items_amount, diff.
    """
    g = _grouped_items(orders, lines)
    diff = (F.col("total_amount") - F.col("items_amount")).cast(MONEY_SUM)
    tolerance = F.lit(tol).cast("decimal(18,2)")
    return g.withColumn("diff", diff).where(F.col("total_amount").isNull() | (F.abs(F.col("diff")) > tolerance))


def impute_order_total(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Fill a null stored total with its joined lines' sum, per (order id,
    stored total). Columns: order_id, total_amount, corrected_amount."""
    g = _grouped_items(orders, lines)
    return g.select(
        "order_id",
        "total_amount",
        F.coalesce(F.col("total_amount").cast(MONEY_SUM), F.col("items_amount")).cast(MONEY_SUM).alias("corrected_amount"),
    )


def corrected_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's revenue recomputed from its lines, ignoring the stored total.

    Groups the (record, line) pairs by (order_id, customer_id, order_date,
    status): identical records double their group's revenue, and copies that
    differ in one of the four columns form separate groups. Records without
    lines drop out.

    Columns: order_id, customer_id, order_date, status, real_revenue.
    """
    totals = order_line_totals(lines).select("order_id", "items_amount")
    joined = keyed(orders).select(*ORDER_TUPLE).join(totals, "order_id")
    return joined.groupBy(*ORDER_TUPLE).agg(F.sum("items_amount").cast(MONEY_SUM).alias("real_revenue"))
