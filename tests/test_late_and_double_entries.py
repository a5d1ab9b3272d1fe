"""Past month-end reports, orders entered twice and values far off the usual, on
made-up rows with expected results and on the tables against plain SQL."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
from decimal import Decimal as D

import pytest

from orderlens.operators.as_reported import monthly_revenue_as_reported
from orderlens.operators.double_entries import double_entered_orders
from orderlens.operators.outliers import exact_medians, line_value_outliers
from orderlens.plans import integrity, sales
from orderlens.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_LINES_SCHEMA
from tests.compare import assert_same_rows

JOBS = [
    (sales.monthly_revenue_as_reported, sales.MONTHLY_REVENUE_AS_REPORTED_SQL),
    (integrity.line_value_outliers, integrity.LINE_VALUE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_double_entries_match_sql(spark, data_root):
    # The smaller tables hold none.
    data_dir = os.path.join(data_root, "sf0.1")
    assert assert_same_rows(integrity.double_entered_orders(spark, data_dir), integrity.DOUBLE_ENTERED_ORDERS_SQL, data_dir) > 0


def test_reports_change_with_late_loads_and_corrections(spark):
    jan, feb = dt.date(2025, 1, 10), dt.date(2025, 2, 3)

    def at(month, day, hour=1):
        return dt.datetime(2025, month, day, hour)

    orders = [
        (1, 7, jan, None, "aprovado", at(1, 11), 1),
        (2, 7, jan, None, "aprovado", at(1, 31, 23), 2),
        (2, 7, jan, None, "cancelado", at(3, 1), 3),  # drops out in March
        (3, 7, jan, None, "aprovado", at(3, 2), 9),  # late
        (3, 7, feb, None, "aprovado", at(4, 2), 4),  # moved to February in April
        (4, 7, jan, None, "aprovado", at(1, 12), 5),  # never has a line
        (5, 7, None, None, "aprovado", at(1, 12), 6),
    ]
    lines = [
        (1, 1, 2, "5.00", at(1, 11)), (1, 1, 2, "5.00", at(2, 11)),  # repeated in February
        (2, 2, 1, "3.00", at(1, 31)), (3, 3, 1, "7.00", at(1, 20)), (5, 5, 1, "1.00", at(1, 20)),
        (6, 1, None, "1.00", at(1, 20)), (7, None, 1, "1.00", at(1, 20)),
    ]
    rows = [(item, order, "p", "c", q, D(price), loaded, n) for n, (item, order, q, price, loaded) in enumerate(lines)]
    got = monthly_revenue_as_reported(
        spark.createDataFrame(orders, ORDER_HEADERS_SCHEMA), spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    )
    months = {1: dt.date(2025, 1, 1), 2: dt.date(2025, 2, 1)}
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2025, 1, 31), months[1], 2, D("13.00"), D("13.00")),
        (dt.date(2025, 2, 28), months[1], 2, D("23.00"), D("10.00")),
        (dt.date(2025, 3, 31), months[1], 2, D("27.00"), D("4.00")),
        (dt.date(2025, 4, 30), months[1], 1, D("20.00"), D("-7.00")),
        (dt.date(2025, 4, 30), months[2], 1, D("7.00"), D("7.00")),
    ]


def test_equal_baskets_under_different_ids(spark):
    day, load = dt.date(2025, 3, 4), dt.datetime(2025, 3, 5)
    baskets = {
        1: [(1, "Pen", 2, "1.50"), (2, "Cup", 1, None)],
        2: [(9, " cup", 1, None), (8, "PEN ", 2, "1.50"), (8, "pen", 2, "1.50")],  # a repeated line
        3: [(1, "Pen", 2, "1.50"), (2, "Pen", 2, "1.50"), (3, "Cup", 1, None)],  # two pens
        4: [(1, "Pen", 2, "1.50"), (2, "Cup", 1, None)],  # another day
        5: [(1, "Pen", 2, "1.50"), (2, "Cup", 1, None)],  # another customer
        6: [(1, None, None, None)],
        7: [(5, None, None, None)],
        8: [(1, "Pen", 2, "1.50"), (2, "Cup", 1, None)],  # no customer
    }
    orders = [(i, {5: 2, 8: None}.get(i, 1), dt.date(2025, 3, 9) if i == 4 else day, None, "x", load, i) for i in [*baskets, 10]]
    orders.append((1, 1, dt.date(2025, 3, 9), None, "x", load, 99))  # only the first record counts
    lines = [(item, i, p, "c", q, u and D(u), load, item) for i, basket in baskets.items() for item, p, q, u in basket]
    got = double_entered_orders(spark.createDataFrame(orders, ORDER_HEADERS_SCHEMA), spark.createDataFrame(lines, ORDER_LINES_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, day, 1, 2, D("3.00")), (2, 1, day, 1, 2, D("3.00")), (6, 1, day, 6, 2, D("0.00")), (7, 1, day, 6, 2, D("0.00")),
    ]


def test_medians_of_any_values(spark):
    rng = random.Random(2)
    groups = {g: [round(rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-2, 7), 2) for _ in range(n)] for g, n in enumerate([1, 2, 3, 50, 501, 2000])}
    groups[6], groups[7] = [0.0, 0.0, -0.01, 0.01], [9.99, 10.0, 10.0, 99.99, 100.0, 1000.0]
    rows = [(g, D(str(v))) for g, values in groups.items() for v in values] + [(8, None), (0, None)]
    got = exact_medians(spark.createDataFrame(rows, "g int, value decimal(18,2)"), ["g"]).collect()
    assert {r["g"]: r["twice_median"] for r in got} == {g: 2 * statistics.median(D(str(v)) for v in values) for g, values in groups.items()}


def test_lines_far_off_the_usual(spark):
    load = dt.datetime(2025, 3, 5)
    values = [("Pen", 2, "1.00"), (" pen", 2, "10.00"), ("PEN", 20, "0.10"), ("pen", 2, "0.11"), ("pen", 0, "9.99"), ("pen", None, None)]
    values += [("free", 1, "0.00"), ("free", 10, "5.00"), ("free", 1, "0.00"), (None, 1, "1.00"), (None, 100, "1.00")]
    lines = spark.createDataFrame([(n, 1, p, "c", q, u and D(u), load, n) for n, (p, q, u) in enumerate(values)], ORDER_LINES_SCHEMA)
    got = sorted((r.ingest_seq, r.usual_quantity, r.usual_price, r.quantity_off, r.price_off) for r in line_value_outliers(lines).collect())
    assert got == [(1, 2.0, 1.0, False, True), (2, 2.0, 1.0, True, True), (4, 2.0, 1.0, True, False), (7, 1.0, 0.0, True, False)]
    assert line_value_outliers(lines.limit(0)).count() == 0
