"""Late-load batches, re-dated order recovery, customer concentration, folded
category revenue, the approved-revenue status gap, the monthly mismatch rate,
the duplicate revenue inflation, missing load days and the month-end cutoff:
against their SQL statements, plus hand-built rows for the boundaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import integrity as integrity_ops
from orderlens.operators import loads, metrics
from orderlens.plans import integrity, sales, volume
from orderlens.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_LINES_SCHEMA, order_headers, order_lines
from tests.compare import assert_same_rows

CASES = [
    (volume.late_load_batches, volume.LATE_LOAD_BATCHES_SQL),
    (volume.redated_order_recovery, volume.REDATED_ORDER_RECOVERY_SQL),
    (sales.customer_concentration, sales.CUSTOMER_CONCENTRATION_SQL),
    (sales.category_revenue_folded, sales.CATEGORY_REVENUE_FOLDED_SQL),
    (sales.approved_revenue_status_gap, sales.APPROVED_REVENUE_STATUS_GAP_SQL),
    (integrity.monthly_mismatch_rate, integrity.MONTHLY_MISMATCH_RATE_SQL),
    (sales.duplicate_revenue_inflation, sales.DUPLICATE_REVENUE_INFLATION_SQL),
    (volume.missing_load_days, volume.MISSING_LOAD_DAYS_SQL),
    (volume.month_end_cutoff, volume.MONTH_END_CUTOFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_concentration_ranks_across_buckets(spark, odd_dir):
    # Few buckets and a small top group make every bucket hold more customers
    # than it keeps, so the second ranking stage decides the result.
    orders, lines = order_headers(spark, odd_dir), order_lines(spark, odd_dir)
    got = metrics.customer_concentration(orders, lines, k=3, buckets=2)
    assert_same_rows(got, sales.CUSTOMER_CONCENTRATION_SQL.replace("rk <= 10", "rk <= 3"), odd_dir)


def _order(seq, order_id, order_date, loaded_at):
    return (order_id, 1, order_date, Decimal("10.00"), "aprovado", loaded_at, seq)


def test_late_batch_boundary(spark):
    load = dt.datetime(2025, 3, 10, 23, 30)
    rows = [
        _order(1, 1, dt.date(2025, 3, 3), load),  # exactly 7 days: not late
        _order(2, 2, dt.date(2025, 3, 2), load),  # 8 days: late, March
        _order(3, 3, dt.date(2025, 2, 20), load),  # late, February
        _order(4, 3, dt.date(2025, 2, 20), load),  # a repeated record counts again
        _order(5, 4, None, load),  # undated: counted in the load, never late
        _order(6, 5, dt.date(2025, 3, 9), dt.datetime(2025, 3, 11, 0, 5)),
    ]
    orders = spark.createDataFrame(rows, ORDER_HEADERS_SCHEMA)
    got = {(r["load_date"], r["order_month"]): r for r in loads.late_load_batches(orders).collect()}
    assert set(got) == {(dt.date(2025, 3, 10), dt.date(2025, 3, 1)), (dt.date(2025, 3, 10), dt.date(2025, 2, 1))}
    feb = got[(dt.date(2025, 3, 10), dt.date(2025, 2, 1))]
    assert (feb["n_late"], feb["n_load"]) == (2, 5)
    assert feb["late_share"] == pytest.approx(0.4)


def test_recovery_moves_late_records_back(spark):
    # Twelve ordinary months, one nearly empty month, and its orders loaded in
    # a bulk batch weeks later with dates in the following month.
    rows, seq = [], 0
    for m in range(1, 13):
        first = dt.date(2024, m, 1)
        n = 2 if m == 7 else 30
        for d in range(n):
            day = first + dt.timedelta(days=d % 28) if m != 7 else first
            seq += 1
            rows.append(_order(seq, seq, day, dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2))))
    for i in range(28):
        seq += 1
        day = dt.date(2024, 8, 1 + i % 3)
        rows.append(_order(seq, seq, day, dt.datetime(2024, 9, 3, 4)))
    orders = spark.createDataFrame(rows, ORDER_HEADERS_SCHEMA)
    got = {r["month"].month: r for r in loads.redated_order_recovery(orders).collect()}
    assert got[7]["n_moved"] == 28 and got[8]["n_moved"] == -28
    assert got[7]["adjusted_orders"] == 30 and got[8]["adjusted_orders"] == 30
    assert all(got[m]["n_moved"] == 0 for m in got if m not in (7, 8))
    assert got[7]["z"] < -2 and abs(got[7]["adjusted_z"]) < 1e-9


def test_status_gap_folds_case_and_spaces_only(spark):
    day = dt.date(2025, 5, 4)
    load = dt.datetime(2025, 5, 5, 1)
    statuses = ["aprovado", " Aprovado ", "APROVADO", "aprovada", None, "aprovado"]
    orders = spark.createDataFrame(
        [(i + 1, 7, day, Decimal("1.00"), st, load, i + 1) for i, st in enumerate(statuses)], ORDER_HEADERS_SCHEMA
    )
    # Order 6 has no line, so it never joins; every other order has one line of 2 × 5.00.
    line_rows = [(100 + i, i, "p", "c", 2, Decimal("5.00"), load, 100 + i) for i in range(1, 6)]
    lines = spark.createDataFrame(line_rows, ORDER_LINES_SCHEMA)
    row = metrics.approved_revenue_status_gap(orders, lines).collect()[0]
    assert (row["n_exact"], row["n_folded"]) == (1, 3)
    assert (row["revenue_exact"], row["revenue_folded"], row["gap"]) == (Decimal("10.00"), Decimal("30.00"), Decimal("20.00"))


def test_mismatch_rate_boundaries(spark):
    day = dt.date(2025, 6, 2)
    load = dt.datetime(2025, 6, 3, 1)
    totals = [Decimal("10.05"), Decimal("10.06"), None, Decimal("9.00"), Decimal("10.00")]
    orders = spark.createDataFrame(
        [(i + 1, 7, day, t, "aprovado", load, i + 1) for i, t in enumerate(totals)], ORDER_HEADERS_SCHEMA
    )
    # Orders 1-3 have lines summing to 10.00; order 4 has none; order 5 has a
    # line without a price, so its lines sum to 0.
    line_rows = [(100 + i, i, "p", "c", 2, Decimal("5.00"), load, 100 + i) for i in (1, 2, 3)]
    line_rows.append((105, 5, "p", "c", 1, None, load, 105))
    lines = spark.createDataFrame(line_rows, ORDER_LINES_SCHEMA)
    row = integrity_ops.monthly_mismatch_rate(orders, lines).collect()[0]
    assert (row["n_checked"], row["n_mismatch"]) == (3, 2)
    assert row["mismatch_amount"] == Decimal("10.06")
    assert row["mismatch_rate"] == pytest.approx(2 / 3)


def test_inflation_counts_identical_copies_once(spark):
    day = dt.date(2025, 3, 9)
    load = dt.datetime(2025, 3, 10, 1)
    rows = [
        (1, 7, day, Decimal("10.00"), "aprovado", load, 1),
        (1, 7, day, Decimal("10.00"), "aprovado", load, 2),  # identical copy of order 1
        (2, 7, day, Decimal("4.00"), "aprovado", load, 3),
        (2, 8, day, Decimal("4.00"), "aprovado", load, 4),  # copy of order 2 with another customer
    ]
    orders = spark.createDataFrame(rows, ORDER_HEADERS_SCHEMA)
    line_rows = [(11, 1, "p", "c", 2, Decimal("5.00"), load, 11), (12, 2, "p", "c", 1, Decimal("4.00"), load, 12)]
    lines = spark.createDataFrame(line_rows, ORDER_LINES_SCHEMA)
    row = metrics.duplicate_revenue_inflation(orders, lines).collect()[0]
    assert (row["revenue_joined"], row["revenue_distinct"]) == (Decimal("28.00"), Decimal("18.00"))
    assert row["inflation"] == Decimal("10.00")
    assert row["inflation_share"] == pytest.approx(10 / 28)


def test_missing_load_days_use_utc_load_dates(spark):
    day = dt.date(2025, 4, 1)
    loads_at = [
        dt.datetime(2025, 4, 1, 23, 59),
        dt.datetime(2025, 4, 2, 0, 1),
        dt.datetime(2025, 4, 5, 12, 0),
        dt.datetime(2025, 4, 5, 13, 0),  # a second record on the same load day
    ]
    orders = spark.createDataFrame(
        [(i + 1, 7, day, Decimal("1.00"), "aprovado", t, i + 1) for i, t in enumerate(loads_at)], ORDER_HEADERS_SCHEMA
    )
    got = sorted(r["day"] for r in loads.missing_load_days(orders).collect())
    assert got == [dt.date(2025, 4, 3), dt.date(2025, 4, 4)]


def test_month_end_cutoff_boundary(spark):
    rows = [
        (1, 7, dt.date(2025, 2, 28), Decimal("3.00"), "aprovado", dt.datetime(2025, 3, 1, 23, 0), 1),  # on time
        (2, 7, dt.date(2025, 2, 28), Decimal("4.00"), "aprovado", dt.datetime(2025, 3, 2, 0, 30), 2),  # after
        (3, 7, dt.date(2025, 2, 3), None, "aprovado", dt.datetime(2025, 3, 9, 1, 0), 3),  # after, no total
        (4, 7, dt.date(2025, 2, 3), Decimal("5.00"), "aprovado", dt.datetime(2025, 2, 4, 1, 0), 4),
        (5, 7, None, Decimal("6.00"), "aprovado", dt.datetime(2025, 5, 4, 1, 0), 5),  # undated: left out
    ]
    orders = spark.createDataFrame(rows, ORDER_HEADERS_SCHEMA)
    got = loads.month_end_cutoff(orders).collect()
    assert len(got) == 1
    row = got[0]
    assert (row["month"], row["n_rows"], row["n_after_cutoff"]) == (dt.date(2025, 2, 1), 4, 2)
    assert row["revenue_after_cutoff"] == Decimal("4.00")
    assert row["after_cutoff_share"] == pytest.approx(0.5)
