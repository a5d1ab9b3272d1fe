"""Approximate aggregates with stated error bounds, for very large tables.

- Distinct customers: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation, so a 5% bound is five standard errors.
- Quantiles: Spark's mergeable quantile summary (``percentile_approx``) at an
  accuracy of 10,000, a rank error of 0.01% of the group.
- Frequent products: Misra-Gries summaries. Every task keeps at most a
  bounded number of counters per batch and emits them; the counters of all
  tasks are summed per product by an ordinary aggregation. Each summary
  underestimates a count by at most (its rows) / (k + 1), so the sum
  underestimates by at most N / (k + 1), whatever the partitioning.

All three are partial aggregations: work is spread over every task and the
shuffle carries sketches, never raw rows of one hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)

# Frequent-product bounds: report products on at least SUPPORT of the lines,
# never products under SUPPORT / 2, with counts within SUPPORT / 2 of exact.
SUPPORT = 0.01
MG_COUNTERS = 399


def approx_customer_count(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null customers. Column: n_customers."""
    return orders.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("n_customers"))


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per month. Columns: month, n_customers."""
    return (
        orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("n_customers"))
    )


def approx_total_quantiles_by_month(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored totals per month;
    each reported value is a total of that month. Columns: month, n, p50, p90, p99."""
    q = F.percentile_approx("total_amount", list(QUANTILES), accuracy)
    agg = (
        orders.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return agg.select(
        "month",
        "n",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def _misra_gries(k: int):
    """Per-task Misra-Gries summary of a string column, emitted as rows
    (value, count)."""

    def reduce(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        cut = counts.nlargest(k + 1).iloc[-1]
        kept = counts - cut
        return kept[kept > 0]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            values = batch["value"].dropna()
            if values.empty:
                continue
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > 4 * k:
                counters = reduce(counters)
        counters = reduce(counters)
        yield pd.DataFrame({"value": counters.index.astype(object), "n": counters.values.astype("int64")})

    return summarize


def frequent_values(df: DataFrame, column: str, support: float = SUPPORT, counters: int = MG_COUNTERS) -> DataFrame:
    """Values on at least ``support`` of all rows, with estimated counts, in one
    pass over ``df``.

    With ``counters`` = k, each estimate is at most N / (k + 1) below the exact
    count. A value is reported when its estimate reaches support - support / 4,
    which keeps every value at ``support`` (k ≥ 4 / support - 1) and drops
    every value under support / 2. Columns: <column>, est_lines.
    """
    summaries = df.select(F.col(column).cast("string").alias("value")).mapInPandas(
        _misra_gries(counters), "value string, n long"
    )
    merged = summaries.groupBy("value").agg(F.sum("n").alias("est"))
    # N as a scalar subquery over the input's row count, which reads no column
    # data; taking it from the summaries would run the summary pass twice.
    n_rows = df.select(F.count(F.lit(1))).scalar()
    threshold = n_rows * F.lit(support * 0.75)
    return merged.where(F.col("est") >= threshold).select(
        F.col("value").alias(column), F.col("est").cast("bigint").alias("est_lines")
    )


def approx_top_products(lines: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Products on at least ``support`` of order lines, with estimated line
    counts, compared exactly as written. Columns: product, est_lines."""
    return frequent_values(lines, "product", support)
