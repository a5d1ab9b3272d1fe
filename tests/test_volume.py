"""Volume, calendar and partial-load jobs against their SQL statements."""

from __future__ import annotations

import pytest

from orderlens.plans import volume
from tests.compare import assert_same_rows

CASES = [
    (volume.anomaly_diagnosis, volume.ANOMALY_DIAGNOSIS_SQL),
    (volume.anomalous_months, volume.ANOMALOUS_MONTHS_SQL),
    (volume.monthly_zscore, volume.MONTHLY_ZSCORE_SQL),
    (volume.monthly_volume_flags, volume.MONTHLY_VOLUME_FLAGS_SQL),
    (volume.volume_baseline, volume.VOLUME_BASELINE_SQL),
    (volume.month_coverage, volume.MONTH_COVERAGE_SQL),
    (volume.late_load_pairs, volume.LATE_LOAD_PAIRS_SQL),
    (volume.daily_order_counts, volume.DAILY_ORDER_COUNTS_SQL),
    (volume.missing_days, volume.MISSING_DAYS_SQL),
    (volume.gap_intervals, volume.GAP_INTERVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_july_is_a_partial_load(spark, small_dir):
    rows = {r["month"].isoformat(): r for r in volume.anomaly_diagnosis(spark, small_dir).collect()}
    assert rows["2025-07-01"]["verdict"] == "partial_load"


def test_gap_days_sum_to_missing_days(spark, odd_dir):
    gaps = volume.gap_intervals(spark, odd_dir).agg({"days": "sum"}).first()[0] or 0
    assert gaps == volume.missing_days(spark, odd_dir).count()
