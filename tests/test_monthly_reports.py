"""Status shares, price and volume effects, load freshness, the audit of extract
files and the forecast after a failed load, on made-up rows with expected values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from orderlens.operators import audit, loads, metrics, profiling
from orderlens.operators import timeseries as ts
from orderlens.sources.extracts import ExtractStore
from orderlens.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_LINES_SCHEMA

LOAD = dt.datetime(2025, 3, 1, 4)
JAN, FEB, MAR, MAY = (dt.date(2025, m, 1) for m in (1, 2, 3, 5))


def orders_of(spark, rows):
    full = [(i, 1, day, D("1.00"), status, LOAD, n) for n, (i, day, status) in enumerate(rows)]
    return spark.createDataFrame(full, ORDER_HEADERS_SCHEMA)


def test_monthly_status_rates(spark):
    orders = orders_of(spark, [(1, JAN, "a"), (1, JAN, "a"), (2, JAN, "A"), (3, JAN, None), (4, None, "a")])
    got = {tuple(r) for r in metrics.monthly_status_rates(orders).collect()}
    assert got == {(JAN, "a", 2, 0.5), (JAN, "A", 1, 0.25), (JAN, None, 1, 0.25), (None, "a", 1, 1.0)}
    assert metrics.monthly_status_rates(orders.limit(0)).count() == 0


def test_price_volume_effects(spark):
    ok = "aprovado"
    orders = orders_of(spark, [(1, JAN, ok), (1, JAN, ok), (2, FEB, ok), (3, MAR, ok), (4, MAY, ok), (5, FEB, "x"), (6, None, ok)])
    lines = [
        (1, "a", 10, "2.00"), (1, "b", 10, "4.00"),  # 20 units, 60.00
        (2, "a", 10, "3.00"), (2, "b", 20, "4.00"), (2, None, 1, None), (2, "a", None, "9.00"),  # 30 units, 110.00
        (3, None, 30, "1.00"),  # nothing sold in both months
        (4, "a", 1, "1.00"), (5, "a", 5, "5.00"), (6, "a", 5, "5.00"),
    ]
    rows = [(n, i, p, "c", q, u and D(u), LOAD, n) for n, (i, p, q, u) in enumerate(lines)]
    got = {r[0]: tuple(r[1:]) for r in metrics.price_volume_effects(orders, spark.createDataFrame(rows, ORDER_LINES_SCHEMA)).collect()}
    assert set(got) == {JAN, FEB, MAR, MAY}
    assert got[JAN] == (D("60.00"), None, None, None, None)
    assert got[FEB] == (D("110.00"), D("50.00"), pytest.approx(10), pytest.approx(30), pytest.approx(10))
    assert got[MAR] == (D("30.00"), D("-80.00"), 0.0, pytest.approx(0), pytest.approx(-80))
    assert got[MAY] == (D("1.00"), None, None, None, None)


def test_load_freshness_by_day(spark):
    rows = orders_of(spark, [(1, dt.date(2025, 2, 28), "a"), (1, dt.date(2025, 2, 28), "a"), (2, JAN, "a"), (3, None, "a")])
    assert [tuple(r) for r in loads.load_freshness_by_day(rows).collect()] == [(MAR, 4, 2, JAN, dt.date(2025, 2, 28))]
    undated = loads.load_freshness_by_day(rows.where("order_id = 3"))
    assert [tuple(r) for r in undated.collect()] == [(MAR, 1, 0, None, None)]


def test_extract_audit(spark, tmp_path):
    """Made-up extract lines; the second orders file lists its columns in another order."""
    text = {
        "pedidos_1.csv": ["pedido_id,cliente_id,data_pedido,valor_total,status", "1,5,2025-01-01,10.00,aprovado", "x,5,2025-01-01,1.00,aprovado"],
        "pedidos_2.csv": ["status,valor_total,data_pedido,cliente_id,pedido_id", "aprovado,7.00,2025-01-03,,2"],
        "itens_pedido_1.csv": ["item_id,pedido_id,produto,categoria,quantidade,preco_unitario", "1,1,a,c,2,4.00", "2,9,a,c,1,4.00"],
    }
    rows = [(name, LOAD, n, line) for name, lines in text.items() for n, line in enumerate(lines, 1)]
    store = ExtractStore(spark, str(tmp_path / "state"))
    store.load(spark.createDataFrame(rows, "file_name string, loaded_at timestamp, line_number long, line string"))
    report = audit.extract_quality_audit(store.rows("orders"), store.rows("items"), store.manifest())
    got = {(r["check"], r["subject"]): (r["severity"], r["n"]) for r in report.collect()}
    assert got == {
        ("nulls", "orders.customer_id"): ("error", 1), ("nulls", "items"): ("ok", 0),
        ("duplicates", "orders"): ("ok", 0), ("duplicates", "items"): ("ok", 0),
        ("missing_days", "orders"): ("warning", 1), ("volume", "orders"): ("ok", 0),
        ("orphan_items", "items"): ("error", 1), ("orders_without_items", "orders"): ("warning", 1),
        ("total_mismatch", "orders"): ("warning", 1),
        ("quarantined", "orders"): ("error", 1), ("quarantined", "items"): ("ok", 0),
    }


def test_forecast_does_not_learn_from_failed_loads(spark):
    # Seven months of 100, 102, 99, ... orders a day; in June and July only one day was loaded.
    daily = [100, 102, 99, 101, 100, 100, 100]
    days = []
    for month, n in enumerate(daily, 1):
        for day in range(1, 2 if month >= 6 else 29):
            days.append((dt.date(2025, month, day), n))
    rows = spark.createDataFrame(days, "order_date date, n int").selectExpr(
        "explode(sequence(1, n)) AS order_id", "order_date", "CAST(1 AS decimal(18,2)) AS total_amount"
    )
    got = {r["month"].month: r for r in ts.monthly_volume_forecast(rows).collect()}
    assert got[3]["judgement"] == "no_forecast"
    assert (got[6]["judgement"], got[7]["judgement"]) == ("below_expected", "below_expected")
    assert got[7]["history_months"] == 5 and got[7]["expected"] == pytest.approx(got[6]["expected"], rel=0.02)


def test_category_falls_to_nothing_in_a_month_of_unnamed_lines(spark):
    # Made-up sales: all of February's lines lack a category, and March has no sales.
    orders = orders_of(spark, [(1, JAN, "aprovado"), (2, FEB, "aprovado"), (4, dt.date(2025, 4, 1), "aprovado"), (5, MAY, "aprovado")])
    lines = [(1, "a", "10.00"), (1, "b", "4.00"), (2, None, "1.00"), (4, "a", "3.00"), (5, "a", "2.00"), (5, "b", "1.00")]
    rows = [(n, i, "p", c, 1, D(u), LOAD, n) for n, (i, c, u) in enumerate(lines)]
    got = metrics.category_decline(orders, spark.createDataFrame(rows, ORDER_LINES_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [
        (FEB, "a", D("-10.00"), 1), (FEB, "b", D("-4.00"), 2), (MAY, "a", D("-1.00"), 1),
    ]


def test_cancellation_rate_and_null_keys(spark):
    rows = [(1, JAN, "cancelado"), (1, JAN, "cancelado"), (2, JAN, " cancelado"), (3, JAN, None), (4, FEB, "x"), (5, None, "cancelado")]
    orders = orders_of(spark, rows)
    assert {tuple(r) for r in metrics.monthly_cancellation_rate(orders).collect()} == {(JAN, 0.5), (FEB, 0.0), (None, 1.0)}
    no_customer = orders.unionByName(orders.where("order_id = 4").selectExpr("* EXCEPT (customer_id)", "CAST(NULL AS BIGINT) AS customer_id"))
    assert [tuple(r) for r in profiling.null_key_columns(no_customer).collect()] == [(1, 1, 1)]
