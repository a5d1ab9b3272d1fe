"""Revenue, ticket, price and reconciliation figures on a few made-up orders
with expected values: a repeated order, a null price, a null total and a null
date. Also the rules for loads and thresholds that such rows decide."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from orderlens.operators import integrity, metrics
from orderlens.sources.extracts import ExtractStore, parse_extract
from orderlens.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_LINES_SCHEMA
from orderlens.sources.upsert import FirstWinsMerge

LOAD = dt.datetime(2025, 3, 1, 4)
JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, 10, dt.date(2025, 1, 5), D("30.00"), "aprovado", LOAD, 1),
        (1, 10, dt.date(2025, 1, 5), D("30.00"), "aprovado", LOAD, 2),
        (2, 20, dt.date(2025, 2, 3), None, "aprovado", LOAD, 3),
        (3, 10, None, D("5.00"), "aprovado", LOAD, 4),
        (4, 30, dt.date(2025, 1, 9), D("100.00"), "cancelado", LOAD, 5),
    ]
    return spark.createDataFrame(rows, ORDER_HEADERS_SCHEMA)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (1, 1, "a", "casa", 2, D("10.00"), LOAD, 1),
        (2, 1, "b", "moda", 1, D("10.00"), LOAD, 2),
        (3, 2, "a", "casa", 1, None, LOAD, 3),
        (4, 2, "b", "casa", 3, D("4.00"), LOAD, 4),
        (5, 3, "a", "moda", 1, D("5.00"), LOAD, 5),
        (6, 4, "c", "casa", 1, D("90.00"), LOAD, 6),
    ]
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def figures(df, *columns):
    value = lambda v: float(v) if isinstance(v, D) else v
    return {tuple(map(value, r)) for r in df.select(*columns).collect()}


# Joined before grouping, the repeated order 1 counts its lines twice; through
# the corrected orders it counts them once.
CASES = [
    (metrics.monthly_revenue, ["month", "revenue"], {(JAN, 60.0), (FEB, 12.0), (None, 5.0)}),
    (metrics.monthly_avg_price, ["month", "avg_price"], {(JAN, 26.0), (FEB, 4.0), (None, 5.0)}),
    (metrics.customer_avg_ticket, ["customer_id", "avg_ticket"], {(10, 32.5), (20, 12.0)}),
    (
        metrics.monthly_category_revenue,
        ["month", "category", "revenue"],
        {(JAN, "casa", 40.0), (JAN, "moda", 20.0), (FEB, "casa", 12.0), (None, "moda", 5.0)},
    ),
    (metrics.top_customers, ["rank", "customer_id", "revenue"], {(1, 10, 65.0), (2, 20, 12.0)}),
    (metrics.corrected_monthly_revenue, ["month", "revenue"], {(JAN, 60.0), (FEB, 12.0), (None, 5.0)}),
    (metrics.corrected_monthly_units, ["month", "units"], {(JAN, 3), (FEB, 4), (None, 1)}),
    (metrics.corrected_monthly_avg_price, ["month", "avg_price"], {(JAN, 10.0), (FEB, 4.0), (None, 5.0)}),
    (
        metrics.corrected_category_revenue,
        ["month", "category", "revenue"],
        {(JAN, "casa", 20.0), (JAN, "moda", 10.0), (FEB, "casa", 12.0), (None, "moda", 5.0)},
    ),
    (
        integrity.reconcile_grouped,
        ["order_id", "total_amount", "items_amount", "diff"],
        {(1, 30.0, 60.0, -30.0), (2, None, 12.0, None), (4, 100.0, 90.0, 10.0)},
    ),
    (
        integrity.impute_order_total,
        ["order_id", "total_amount", "corrected_amount"],
        {(1, 30.0, 30.0), (2, None, 12.0), (3, 5.0, 5.0), (4, 100.0, 100.0)},
    ),
    (
        integrity.corrected_revenue,
        ["order_id", "order_date", "real_revenue"],
        {(1, dt.date(2025, 1, 5), 60.0), (2, dt.date(2025, 2, 3), 12.0), (3, None, 5.0), (4, dt.date(2025, 1, 9), 90.0)},
    ),
]


@pytest.mark.parametrize("figure,columns,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_figures(orders, lines, figure, columns, expected):
    assert figures(figure(orders, lines), *columns) == expected


@pytest.mark.parametrize("units,diagnosis", [(95, "none"), (94, "demand")])
def test_a_fall_of_exactly_the_tolerance_is_no_fall(spark, units, diagnosis):
    orders = [(i, 1, month, D("1.00"), "aprovado", LOAD, i) for i, month in ((1, JAN), (2, FEB))]
    lines = [(i, i, "a", "casa", n, D("1.00"), LOAD, i) for i, n in ((1, 100), (2, units))]
    got = metrics.price_volume_diagnosis(
        spark.createDataFrame(orders, ORDER_HEADERS_SCHEMA), spark.createDataFrame(lines, ORDER_LINES_SCHEMA)
    )
    assert figures(got, "month", "diagnosis") == {(JAN, "none"), (FEB, diagnosis)}


def test_a_second_load_of_a_merged_day_is_merged(spark):
    store = FirstWinsMerge(spark, tempfile.mkdtemp(prefix="merge-"), ORDER_HEADERS_SCHEMA, ["order_id"])
    row = lambda i, hour: (i, 1, JAN, D("1.00"), "aprovado", dt.datetime(2025, 3, 1, hour), i)
    store.merge_pending(spark.createDataFrame([row(1, 2)], ORDER_HEADERS_SCHEMA))
    store.merge_pending(spark.createDataFrame([row(1, 2), row(2, 14)], ORDER_HEADERS_SCHEMA))
    assert figures(store.target(), "order_id") == {(1,), (2,)}


HEADER = "pedido_id,cliente_id,data_pedido,valor_total,status"


def _files(spark, *lines):
    rows = [("loja/pedidos_2025-01-01_0001.csv", LOAD, i, line) for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, loaded_at timestamp, line_number long, line string")


def test_a_manifest_without_its_commit_is_ignored(spark):
    files = _files(spark, "1,5,2025-01-01,10.00,aprovado")
    stopped = ExtractStore(spark, tempfile.mkdtemp(prefix="extracts-"))
    stopped.load(files)
    # A stop after the manifest was written, but before the commit: the same
    # entries in a store of their own, which has no commit.
    resumed = ExtractStore(spark, tempfile.mkdtemp(prefix="extracts-"))
    for name in ("manifest", "orders_rows"):
        spark.read.parquet(f"{stopped.state_dir}/{name}").write.parquet(f"{resumed.state_dir}/{name}")
    assert resumed.rows("orders").count() == 0
    assert resumed.load(files) == 1
    assert resumed.rows("orders").count() == 1


def test_an_id_with_a_carriage_return_is_quarantined(spark):
    got = parse_extract(_files(spark, '"2\r",5,2025-01-01,10.00,aprovado', "3,5,2025-01-01,10.00,aprovado\r"), "orders")
    assert {r["line_number"]: r["reason"] is None for r in got.collect()} == {2: False, 3: True}
