"""Graded data-quality reports: the cross-table consistency report and the
full quality scan.

Every check is one small aggregate; the report is their union, so an action
returns only findings to the driver. A finding never stops the run.

Severities: nulls, duplicate ids, anomalous months and orphan lines are errors;
missing days, attention months, orders without lines and totals that disagree
with their lines are warnings (freight or a discount may explain a total). A
check that finds nothing yields one 'ok' row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators import timeseries as ts
from orderlens.operators.integrity import RECONCILE_TOLERANCE, keyed

ORDER_CHECK_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status"]
LINE_CHECK_COLUMNS = ["item_id", "order_id", "product", "category", "quantity", "unit_price"]


def _grade(n: Column, bad: str) -> Column:
    return F.when(n > 0, F.lit(bad)).otherwise(F.lit("ok"))


def consistency_counts(orders: DataFrame, lines: DataFrame, tol: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Orphan ids, itemless ids and mismatched records from one full outer join.

    Orders are reduced to one row per (order_id, stored total) with a record
    count, lines to one row per order_id with their subtotal sum; a single full
    outer join on order_id then answers all three checks with conditional
    counts. One row: n_orphan_ids, n_itemless_ids, n_mismatch.
    """
    o = keyed(orders).groupBy("order_id", "total_amount").agg(F.count(F.lit(1)).alias("n_records"))
    o = o.withColumn("_in_orders", F.lit(True))
    i = keyed(lines).groupBy("order_id").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).alias("items_amount")
    )
    i = i.withColumn("_in_lines", F.lit(True))
    j = o.join(i, "order_id", "full_outer")
    in_o = F.coalesce("_in_orders", F.lit(False))
    in_i = F.coalesce("_in_lines", F.lit(False))
    mismatch = in_o & in_i & F.col("total_amount").isNotNull() & (
        F.abs(F.col("total_amount") - F.col("items_amount")) > F.lit(tol).cast("decimal(18,2)")
    )
    return j.agg(
        F.count_distinct(F.when(in_i & ~in_o, F.col("order_id"))).alias("n_orphan_ids"),
        F.count_distinct(F.when(in_o & ~in_i, F.col("order_id"))).alias("n_itemless_ids"),
        F.coalesce(F.sum(F.when(mismatch, F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_mismatch"),
    )


def consistency_report(orders: DataFrame, lines: DataFrame, tol: float = RECONCILE_TOLERANCE) -> DataFrame:
    """Three graded rows: orphan_items (error), orders_without_items (warning)
    and total_mismatch (warning). Columns: check, severity, n."""
    c = consistency_counts(orders, lines, tol)
    rows = F.explode(
        F.array(
            F.struct(F.lit("orphan_items").alias("check"), _grade(F.col("n_orphan_ids"), "error").alias("severity"), F.col("n_orphan_ids").alias("n")),
            F.struct(F.lit("orders_without_items").alias("check"), _grade(F.col("n_itemless_ids"), "warning").alias("severity"), F.col("n_itemless_ids").alias("n")),
            F.struct(F.lit("total_mismatch").alias("check"), _grade(F.col("n_mismatch"), "warning").alias("severity"), F.col("n_mismatch").alias("n")),
        )
    )
    return c.select(rows.alias("r")).select("r.check", "r.severity", F.col("r.n").cast("bigint").alias("n"))


def _finding(check: str, subject: Column, severity: Column, n: Column) -> list[Column]:
    return [F.lit(check).alias("check"), subject.alias("subject"), severity.alias("severity"), n.cast("bigint").alias("n")]


def _from_one_row(figures: DataFrame, *findings: Column) -> DataFrame:
    """Findings as rows, from columns of a single row; null ones are left out."""
    return figures.select(F.explode(F.array_compact(F.array(*findings))).alias("finding")).select("finding.*")


def _table_nulls_and_duplicates(df: DataFrame, table: str, columns: Sequence[str], key: str) -> DataFrame:
    # One aggregate per table gives both the null findings and the duplicate
    # finding.
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count_distinct(key) + F.coalesce(F.max(F.when(F.col(key).isNull(), 1)), F.lit(0))).alias("_keys"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    nulls = [F.when(F.col(c) > 0, F.struct(*_finding("nulls", F.lit(f"{table}.{c}"), F.lit("error"), F.col(c)))) for c in columns]
    none = F.when(F.greatest(*columns) == 0, F.struct(*_finding("nulls", F.lit(table), F.lit("ok"), F.lit(0))))
    dup_n = F.col("_rows") - F.col("_keys")
    return _from_one_row(wide, *nulls, none, F.struct(*_finding("duplicates", F.lit(table), _grade(dup_n, "error"), dup_n)))


def quality_audit_report(
    orders: DataFrame,
    lines: DataFrame,
    tol: float = RECONCILE_TOLERANCE,
    orders_name: str = "order_headers",
    lines_name: str = "order_lines",
) -> DataFrame:
    """The full quality scan of raw orders and lines, one graded row per finding.

    Checks: nulls (per column, 'table.column'), duplicates (per table),
    missing_days, volume (per month with |z| ≥ 1.5, subject 'YYYY-MM'),
    orphan_items, orders_without_items and total_mismatch. The two names stand
    for the tables in the subjects.
    Columns: check, subject, severity, n.
    """
    parts = [
        _table_nulls_and_duplicates(orders, orders_name, ORDER_CHECK_COLUMNS, "order_id"),
        _table_nulls_and_duplicates(lines, lines_name, LINE_CHECK_COLUMNS, "item_id"),
    ]
    days = ts.order_days(orders)
    span = days.agg(
        F.coalesce(F.datediff(F.max("order_date"), F.min("order_date")) + 1 - F.count(F.lit(1)), F.lit(0)).alias("n")
    )
    parts.append(span.select(*_finding("missing_days", F.lit(orders_name), _grade(F.col("n"), "warning"), F.col("n"))))

    months = ts.with_baseline(ts.monthly_volume(orders))
    az = F.abs("z")
    flagged = months.where(az >= ts.ATTENTION_Z).select(
        *_finding(
            "volume",
            F.date_format("month", "yyyy-MM"),
            F.when(az >= ts.ANOMALY_Z, F.lit("error")).otherwise(F.lit("warning")),
            F.col("n_orders"),
        )
    )
    quiet = months.agg(F.count_if(az >= ts.ATTENTION_Z).alias("k")).where(F.col("k") == 0).select(
        *_finding("volume", F.lit(orders_name), F.lit("ok"), F.lit(0))
    )
    parts += [flagged, quiet]

    across = [
        ("orphan_items", lines_name, "error", "n_orphan_ids"),
        ("orders_without_items", orders_name, "warning", "n_itemless_ids"),
        ("total_mismatch", orders_name, "warning", "n_mismatch"),
    ]
    findings = [F.struct(*_finding(check, F.lit(name), _grade(F.col(n), bad), F.col(n))) for check, name, bad, n in across]
    parts.append(_from_one_row(consistency_counts(orders, lines, tol), *findings))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_quality_audit(orders: DataFrame, items: DataFrame, manifest: DataFrame) -> DataFrame:
    """The full quality scan of typed extract lines, and how many lines of each
    kind could not be typed ('quarantined').

    ``manifest`` has one row per extract file with its kind and quarantined
    lines. Columns: check, subject, severity, n.
    """
    lost = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n_quarantined"))), F.lit(0)).alias(k) for k in ("orders", "items")]
    counts = manifest.agg(*lost).unpivot([], ["orders", "items"], "subject", "n")
    quarantined = counts.select(*_finding("quarantined", F.col("subject"), _grade(F.col("n"), "error"), F.col("n")))
    return quality_audit_report(orders, items, orders_name="orders", lines_name="items").unionByName(quarantined)
