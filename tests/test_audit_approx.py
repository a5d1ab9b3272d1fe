"""Audit reports, load timeliness and stored tables against SQL; approximate
figures against exact counts within their stated bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.plans import audit
from orderlens.sources.tables import order_headers, order_lines
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (audit.consistency_report, audit.CONSISTENCY_REPORT_SQL),
    (audit.quality_audit_report, audit.QUALITY_AUDIT_REPORT_SQL),
    (audit.late_loaded_orders, audit.LATE_LOADED_ORDERS_SQL),
    (audit.load_completeness_by_day, audit.LOAD_COMPLETENESS_BY_DAY_SQL),
    (audit.cleaned_orders_table, audit.CLEANED_ORDERS_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_stored_tables_are_in_the_catalog(spark, small_dir):
    audit.cleaned_orders_table(spark, small_dir, table_name="cleaned_orders_check")
    assert spark.catalog.tableExists("cleaned_orders_check")
    again = audit.cleaned_orders_table(spark, small_dir, table_name="cleaned_orders_check")
    assert again.count() == spark.table("cleaned_orders_check").count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_customer_count_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    est = audit.approx_customer_count(spark, data_dir).first()["n_customers"]
    exact = order_headers(spark, data_dir).select(F.count_distinct("customer_id")).first()[0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_monthly_customers_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    est = {r["month"]: r["n_customers"] for r in audit.approx_distinct_customers_by_month(spark, data_dir).collect()}
    _, rows = duck_rows(
        """SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id)
           FROM order_headers WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    exact = dict(rows)
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = audit.approx_total_quantiles_by_month(spark, data_dir).collect()
    o = order_headers(spark, data_dir).where("order_date IS NOT NULL AND total_amount IS NOT NULL")
    by_month = {}
    for r in o.select(F.trunc("order_date", "month").alias("m"), "total_amount").collect():
        by_month.setdefault(r["m"], []).append(r["total_amount"])
    assert {r["month"] for r in got} == set(by_month)
    for r in got:
        values = by_month[r["month"]]
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_top_products_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = order_lines(spark, data_dir)
    n = lines.count()
    exact = {r["product"]: r["c"] for r in lines.where("product IS NOT NULL").groupBy("product").agg(F.count("*").alias("c")).collect()}
    got = {r["product"]: r["est_lines"] for r in audit.approx_top_products(spark, data_dir).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.005 * n


def test_top_products_bounds_hold_with_many_tasks(spark, odd_dir):
    from orderlens.operators.approx import approx_top_products

    lines = order_lines(spark, odd_dir).repartition(40)
    n = lines.count()
    exact = {r["product"]: r["c"] for r in lines.where("product IS NOT NULL").groupBy("product").agg(F.count("*").alias("c")).collect()}
    got = {r["product"]: r["est_lines"] for r in approx_top_products(lines).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(e - exact[p]) <= 0.005 * n for p, e in got.items())
