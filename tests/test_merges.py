"""Incremental first-wins merges: final tables against SQL, and the resume,
replay and commit rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import merges
from orderlens.sources.tables import ORDER_HEADERS_SCHEMA, order_headers
from orderlens.sources.history import VersionHistory
from orderlens.sources.merged_loads import load_day, possibly_among
from orderlens.sources.upsert import FirstWinsMerge
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_orders_upsert_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(merges.order_extract_upsert(spark, data_dir), merges.ORDER_EXTRACT_UPSERT_SQL, data_dir)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_lines_upsert_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(merges.order_line_upsert(spark, data_dir), merges.ORDER_LINE_UPSERT_SQL, data_dir)


def _store(spark):
    return FirstWinsMerge(spark, tempfile.mkdtemp(prefix="merge-"), ORDER_HEADERS_SCHEMA, ["order_id"])


def test_resume_and_replay(spark, small_dir):
    orders = order_headers(spark, small_dir)
    days = sorted(r[0] for r in orders.select(load_day().alias("d")).distinct().collect())
    cut = days[len(days) // 2]
    store = _store(spark)
    # A stop after the first half of the loads, then a resume over everything.
    store.merge_pending(orders.where(load_day() <= F.lit(cut)), loads_per_merge=10)
    assert store.last_load() == cut
    half = store.target().count()
    store.merge_pending(orders, loads_per_merge=10)
    final = sorted(tuple(r) for r in store.target().collect())
    assert len(final) > half
    # Replaying one load, or everything, changes nothing.
    store.merge(orders.where(load_day() == F.lit(days[3])))
    store.merge_pending(orders)
    assert sorted(tuple(r) for r in store.target().collect()) == final
    one_step = _store(spark)
    one_step.merge_pending(orders, loads_per_merge=1000)
    assert sorted(tuple(r) for r in one_step.target().collect()) == final


def test_first_record_wins_even_when_a_later_copy_is_better(spark):
    # Made-up records: the first copy of order 1 has no total, the later one has.
    t0 = dt.datetime(2025, 1, 2, 3)
    rows = [
        (1, 10, dt.date(2025, 1, 1), None, "aprovado", t0, 1),
        (2, 11, dt.date(2025, 1, 1), Decimal("5.00"), "aprovado", t0, 2),
        (1, 10, dt.date(2025, 1, 1), Decimal("7.00"), "Aprovado", t0 + dt.timedelta(days=3), 3),
        (2, 11, dt.date(2025, 1, 1), Decimal("5.00"), "aprovado", t0 + dt.timedelta(days=3), 4),
        (3, None, None, None, None, t0 + dt.timedelta(days=3), 5),
    ]
    df = spark.createDataFrame(rows, ORDER_HEADERS_SCHEMA)
    store = _store(spark)
    store.merge_pending(df, loads_per_merge=1)
    got = {r["order_id"]: r for r in store.target().collect()}
    assert got[1]["ingest_seq"] == 1 and got[1]["total_amount"] is None
    assert got[2]["ingest_seq"] == 2 and got[3]["ingest_seq"] == 5
    assert store.commits().count() == 2


def test_uncommitted_rows_stay_invisible(spark, small_dir):
    store = _store(spark)
    store.merge_pending(order_headers(spark, small_dir))
    n = store.target().count()
    stray = store.target().limit(2).withColumn("batch_id", F.lit("stopped-before-commit"))
    stray.write.mode("append").parquet(store._path("target"))
    assert store.target().count() == n


@pytest.mark.parametrize("loads_per_merge", [1, 2, 31])
def test_the_earlier_load_wins_whatever_its_numbers(spark, loads_per_merge):
    # Made-up records: the later load has the smaller numbers.
    t0 = dt.datetime(2025, 1, 2, 3)
    rows = [
        (1, 10, None, None, "first", t0, 9),
        (1, 10, None, None, "second", t0 + dt.timedelta(days=1), 1),
        (1, 10, None, None, "third", t0 + dt.timedelta(days=2), 2),
    ]
    store = _store(spark)
    store.merge_pending(spark.createDataFrame(rows, ORDER_HEADERS_SCHEMA), loads_per_merge)
    assert [r["status"] for r in store.target().collect()] == ["first"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_version_history_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(merges.order_version_history(spark, data_dir), merges.ORDER_VERSION_HISTORY_SQL, data_dir)


def _history(spark):
    return VersionHistory(spark, tempfile.mkdtemp(prefix="history-"), ORDER_HEADERS_SCHEMA, "order_id", merges.ORDER_CONTENT)


def _versions(store):
    """Order, version, status, first and last day and records of every version."""
    rows = store.history().collect()
    return sorted((r.order_id, r.version, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_records) for r in rows)


def test_versions_open_and_close(spark):
    # Made-up loads on successive days; numbers don't follow the loads.
    def record(order_id, status, day, seq, total=None):
        return order_id, None, None, total, status, dt.datetime(2025, 1, day, 12), seq

    rows = [
        record(1, "new", 1, 9), record(1, "new", 1, 10), record(2, None, 1, 11), record(1, "new", 2, 8),
        record(1, "paid", 3, 7), record(1, "paid", 3, 7), record(2, None, 4, 3), record(1, "new", 5, 2),
        record(2, None, 5, 1, Decimal("0.00")), record(3, "x", 5, 4), record(3, "y", 5, 5),
    ]
    expected = [
        (1, 1, "new", 1, 3, 3), (1, 2, "paid", 3, 5, 2), (1, 3, "new", 5, None, 1),
        (2, 1, None, 1, 5, 2), (2, 2, None, 5, None, 1), (3, 1, "x", 5, 5, 1), (3, 2, "y", 5, None, 1),
    ]
    loads = spark.createDataFrame(rows, ORDER_HEADERS_SCHEMA)
    for loads_per_merge in (1, 2, 10):
        store = _history(spark)
        # A stop after two days, then everything again.
        store.merge_pending(loads.where("day(loaded_at) < 3"), loads_per_merge)
        assert store.last_load() == dt.date(2025, 1, 2)
        assert [v for v in _versions(store) if v[0] == 1] == [(1, 1, "new", 1, None, 3)]
        store.merge_pending(loads, loads_per_merge)
        assert _versions(store) == expected
    # Replaying one load, or all of them, changes nothing.
    store.merge(loads.where("day(loaded_at) = 3"))
    store.merge(loads)
    store.merge_pending(loads)
    assert _versions(store) == expected


def test_a_merge_leaves_out_most_rows_it_cannot_touch(spark):
    stored = spark.range(100_000).select(F.when(F.col("id") > 0, F.col("id")).alias("order_id"), F.lit("x").alias("status"))
    load = stored.where("order_id IS NULL OR order_id % 20000 = 7")
    kept = [r.order_id for r in possibly_among(stored, load, ["order_id", "status"]).collect()]
    assert {None, 7, 20007, 40007, 60007, 80007} <= set(kept) and len(kept) < 100
