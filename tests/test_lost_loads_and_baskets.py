"""Missing order numbers, product sets, customers in date ranges, the report of raw
extracts and alerts for missing days, on made-up rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest

from orderlens.operators.baskets import bought_together
from orderlens.operators.lost_numbers import missing_order_numbers
from orderlens.operators.monthly_report import audited_monthly_report, extract_order_revenue
from orderlens.plans import extracts, integrity, merges
from orderlens.sources.active_customers import ActiveCustomers
from orderlens.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_LINES_SCHEMA, order_headers
from tests.compare import assert_same_rows

LOAD = dt.datetime(2025, 3, 5)


def _orders(spark, rows):
    """Made-up order records from (order_id, customer_id, order_date, loaded_at)."""
    return spark.createDataFrame([(i, c, day, None, "aprovado", at, n) for n, (i, c, day, at) in enumerate(rows)], ORDER_HEADERS_SCHEMA)


def _lines(spark, rows):
    """Made-up order lines from (order_id, product, quantity, unit_price)."""
    return spark.createDataFrame([(n, i, p, "c", q, u and D(u), LOAD, n) for n, (i, p, q, u) in enumerate(rows)], ORDER_LINES_SCHEMA)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_missing_numbers_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(integrity.missing_order_numbers(spark, data_dir), integrity.MISSING_ORDER_NUMBERS_SQL, data_dir) > 0


def test_missing_numbers_across_blocks(spark):
    block, large = 1 << 20, 1 << 40
    a, b = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    known = [(-3, a), (-1, b), (block - 1, b), (block - 1, a), (block, None), (3 * block, a), (5 * large, b)]
    orders = _orders(spark, [(i, 1, day, LOAD) for i, day in known] + [(None, 1, a, LOAD)])
    named = [-9, -2, -1, 5, 5, 2 * block, 2 * block + 1, 3 * block + 1, large, 3 * large + 7, 6 * large, None]
    lines = _lines(spark, [(i, "p", 2, "1.50") for i in named] + [(5, "p", None, "1.00")])
    got = sorted(map(tuple, missing_order_numbers(orders, lines).collect()))
    assert got == [
        (-2, -2, 1, a, b, 1, D("3.00")),
        (0, block - 2, block - 1, b, a, 1, D("6.00")),
        (block + 1, 3 * block - 1, 2 * block - 1, None, a, 2, D("6.00")),
        (3 * block + 1, 5 * large - 1, 5 * large - 3 * block - 1, a, b, 3, D("9.00")),
    ]
    assert missing_order_numbers(orders.limit(0), lines).count() == 0


def test_product_sets_match_counting_all(spark):
    rng = random.Random(4)
    orders = {i: {p for p in "abcdefg" if rng.random() < 0.35} for i in range(120)}
    orders[500] = {f"only here {n}" for n in range(3000)} | {"a", "b"}
    rows = [(i, p.upper() + " " if rng.random() < 0.3 else p, 1, None) for i, ps in orders.items() for p in ps for _ in range(rng.choice([1, 1, 2]))]
    lines = _lines(spark, rows + [(None, "a", 1, None), (7, None, 1, None)])
    baskets = [ps & set("abcdefg") for ps in orders.values() if ps]
    counts = Counter(s for ps in baskets for n in range(1, 8) for s in itertools.combinations(sorted(ps), n))
    total = len(baskets)
    for share, limit in (("0.001", 5), ("0.1", -(-total // 10))):
        want = {s: n for s, n in counts.items() if len(s) > 1 and n >= limit}
        got = {tuple(r.products): r for r in bought_together(lines, min_share=share).collect()}
        assert {s: r.n_orders for s, r in got.items()} == want and want
        for s, r in got.items():
            chance = 1.0
            for p in s:
                chance *= counts[(p,)] / total
            assert r.lift == pytest.approx(r.n_orders / total / chance)
    assert bought_together(lines.limit(0)).count() == 0
    assert bought_together(lines.where("order_id < 3")).count() == 0


def _check_ranges(result, orders):
    days = {}
    for day, customer in orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL").select("order_date", "customer_id").collect():
        days.setdefault(day, set()).add(customer)
    got = {(r.range_end, r.n_days): r.n_customers for r in result.collect()}
    calendar = [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    assert set(got) == {(day, n) for day in calendar for n in (7, 30, 90)}
    for (day, n), estimate in got.items():
        exact = len(set().union(*(days.get(day - dt.timedelta(k), set()) for k in range(n))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_customers_in_ranges(spark, small_dir):
    _check_ranges(merges.customer_sketch_by_range(spark, small_dir), order_headers(spark, small_dir))


def test_new_loads_only_add_summaries(spark):
    day = dt.date(2025, 1, 1)
    first = [(1, c, day + dt.timedelta(c % 3), dt.datetime(2025, 1, 5)) for c in range(50)]
    later = [(1, c, day + dt.timedelta(c % 120), dt.datetime(2025, 6, 5)) for c in range(40, 400)]
    store = ActiveCustomers(spark, tempfile.mkdtemp(prefix="customers-"))
    assert store.in_ranges().count() == 0
    store.merge_pending(_orders(spark, first))
    # Earlier orders are not needed again; merging a load twice changes nothing.
    store.merge_pending(_orders(spark, later))
    store.merge_pending(_orders(spark, later))
    _check_ranges(store.in_ranges(), _orders(spark, first + later + [(1, None, dt.date(2026, 1, 1), LOAD)]))


def test_report_of_raw_extracts(spark, small_dir):
    report = extracts.audited_monthly_report(spark, small_dir)
    again = extracts.audited_monthly_report(spark, small_dir)
    assert sorted(report.collect()) == sorted(again.collect()) and report.count() > 0
    assert spark.table("extract_order_revenue").agg({"revenue": "sum"}).first()[0] > 0


def test_report_counts_each_order_and_line_once(spark):
    jan, feb = dt.date(2025, 1, 3), dt.date(2025, 2, 3)
    files = spark.createDataFrame([("b", dt.datetime(2025, 1, 4)), ("a", dt.datetime(2025, 1, 5))], "file_name string, loaded_at timestamp")
    records = [
        (1, jan, "aprovado", "b", 2), (1, feb, "cancelado", "a", 2),  # sent again, changed
        (2, jan, "aprovado", "b", 3), (3, jan, "cancelado", "b", 4), (4, None, "aprovado", "b", 5), (4, jan, "aprovado", "a", 5),
        (None, jan, "aprovado", "b", 6), (5, feb, "Aprovado", "a", 7),
    ]
    orders = spark.createDataFrame(records, "order_id long, order_date date, status string, source_file string, line_number long")
    line = "item_id long, order_id long, product string, category string, quantity int, unit_price decimal(18,2)"
    items = spark.createDataFrame(
        [(1, 1, "p", None, 2, D("1.50")), (1, 1, "p", None, 2, D("1.50")), (2, 1, "p", "c", None, D("9.00")), (3, 3, "p", "c", 1, D("5.00")), (4, 5, "p", "c", 1, D("7.00"))],
        line,
    )
    got = sorted(map(tuple, audited_monthly_report(extract_order_revenue(orders, items, files)).collect()))
    assert got == [
        (dt.date(2025, 1, 1), 3, pytest.approx(1 / 3), D("3.00"), 3.0, pytest.approx(100 / 31), 0.0, "normal"),
        (dt.date(2025, 2, 1), 1, 0.0, D("0.00"), None, pytest.approx(100 / 28), 0.0, "normal"),
    ]
