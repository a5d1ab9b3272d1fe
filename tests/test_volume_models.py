"""The iterative robust baseline and the volume forecast against brute-force
Python versions over the monthly counts."""

from __future__ import annotations

import math
import statistics

import pytest

from orderlens.operators import timeseries as ts
from orderlens.plans import volume
from orderlens.sources.tables import order_headers


def _monthly(spark, data_dir):
    rows = ts.monthly_volume(order_headers(spark, data_dir)).select("month", "n_orders").collect()
    return sorted((r["month"], r["n_orders"]) for r in rows)


def _robust(months, threshold=2.0, min_months=3):
    counts = dict(months)
    keys = [m for m, _ in months]
    current = set(keys[1:-1])
    while True:
        vals = [counts[m] for m in current]
        mean = statistics.fmean(vals) if vals else None
        std = statistics.stdev(vals) if len(vals) >= 2 else None
        if not std:
            break
        drop = {m for m in current if abs(counts[m] - mean) >= threshold * std}
        if not drop or len(current) - len(drop) < min_months:
            break
        current -= drop
    vals = [counts[m] for m in current]
    mean = statistics.fmean(vals) if vals else None
    std = statistics.stdev(vals) if len(vals) >= 2 else None
    return {m: ((counts[m] - mean) / std if std else 0.0, m in current) for m in keys}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_iterative_baseline_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expect = _robust(_monthly(spark, data_dir))
    got = {r["month"]: (r["z"], r["in_baseline"]) for r in volume.iterative_robust_volume_baseline(spark, data_dir).collect()}
    assert set(got) == set(expect)
    for m, (z, inside) in expect.items():
        assert got[m][1] == inside
        assert math.isclose(got[m][0], z, rel_tol=1e-9, abs_tol=1e-9)
    # The partial July is pushed out of the baseline.
    assert not [v for m, v in got.items() if m.month == 7 and m.year == 2025][0][1]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_forecast_matches_least_squares(spark, request, which):
    data_dir = request.getfixturevalue(which)
    months = _monthly(spark, data_dir)
    covered = {r["month"] for r in volume.month_coverage(spark, data_dir).collect() if r["coverage_pct"] >= 50}
    first = months[0][0]
    series = [((m.year - first.year) * 12 + m.month - first.month, n) for m, n in months]
    got = {r["t"]: r for r in volume.monthly_volume_forecast(spark, data_dir).collect()}
    for i, (t, n) in enumerate(series):
        past = [p for p, (m, _) in zip(series[:i], months) if m in covered]
        row = got[t]
        assert row["history_months"] == len(past)
        if len(past) < 3:
            assert row["expected"] is None and row["judgement"] == "no_forecast"
            continue
        xs, ys = [p[0] for p in past], [p[1] for p in past]
        mx, my = statistics.fmean(xs), statistics.fmean(ys)
        sxx = sum((x - mx) ** 2 for x in xs)
        sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        b = sxy / sxx
        a = my - b * mx
        sse = sum((y - a - b * x) ** 2 for x, y in zip(xs, ys))
        assert math.isclose(row["expected"], a + b * t, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(row["residual_std"], math.sqrt(sse / (len(past) - 2)), rel_tol=1e-6, abs_tol=1e-6)
