"""Profile, integrity and sales jobs against their SQL statements, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from orderlens.plans import integrity, profile, sales
from tests.compare import assert_same_rows


def _cases(module, names):
    return [(getattr(module, n), getattr(module, n.upper() + "_SQL")) for n in names]


CASES = (
    _cases(
        profile,
        [
            "filter_status", "filter_month", "dedup_keep_first", "drop_null_amount", "line_subtotal",
            "row_counts", "schema_profile", "null_counts", "null_report", "null_amount_count",
            "duplicate_row_counts", "duplicate_excess", "duplicate_keys",
            "duplicate_conflicts", "distinct_status", "status_value_variants", "category_value_variants", "dataset_summary",
            "preview", "sorted_result",
        ],
    )
    + _cases(
        integrity,
        [
            "join_orders_items", "join_item_totals", "orders_without_items", "items_without_orders",
            "orphan_order_ids", "itemless_order_ids", "reconcile_rows", "mismatch_sample",
        ],
    )
    + _cases(
        sales,
        [
            "total_revenue", "status_counts", "product_units", "revenue_by_month_number",
            "monthly_orders_revenue", "monthly_order_count",
            "dashboard_kpis",
            "status_rates", "price_volume_diagnosis", "category_decline",
        ],
    )
)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__module__.split(".")[-1] + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
