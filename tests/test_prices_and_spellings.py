"""Volume breaks, prices in effect and product spellings against plain searches."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import unicodedata
from collections import Counter
from decimal import Decimal as D

import numpy as np
import pytest

from orderlens.operators.breaks import best_cuts, volume_break_dates
from orderlens.operators.spellings import product_spelling_groups
from orderlens.plans import sales
from orderlens.sources.tables import ORDER_HEADERS_SCHEMA, ORDER_LINES_SCHEMA, order_lines
from tests.compare import assert_same_rows

LOAD = dt.datetime(2025, 3, 5)


def test_cuts_equal_trying_all():
    rng = random.Random(8)
    for _ in range(60):
        series = np.array([rng.choice([0, 0, 5, 6]) for _ in range(rng.randrange(1, 9))], float)
        penalty = rng.choice([0.0, 1.0, 10.0])
        choices = []
        for k in range(len(series)):
            for cuts in itertools.combinations(range(1, len(series)), k):
                edges = [0, *cuts, len(series)]
                spread = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges[:-1], edges[1:]))
                choices.append((round(spread + penalty * k, 6), k, list(cuts)))
        assert best_cuts(series, penalty) == min(choices)[2]


def test_breaks_by_category(spark):
    # Made-up orders: ten a day, none in the middle of March; repeated records and lines.
    start, orders, lines = dt.date(2025, 3, 1), [], []
    for day in range(60):
        for k in range(1 if 20 <= day < 35 else 10):
            order_id = 100 * day + k
            orders += [(order_id, 1, start + dt.timedelta(day), None, "x", LOAD, order_id)] * (1 + k % 2)
            for category in (" Eletrônicos", "eletrônicos", "ELETRONICOS")[: 1 + k % 3]:
                lines.append((1, order_id, "p", category, 1, D("1.00"), LOAD, order_id))
            if day == 59 and k == 0:
                lines.append((1, order_id, "p", None, 1, D("1.00"), LOAD, 1))
    got = volume_break_dates(spark.createDataFrame(orders, ORDER_HEADERS_SCHEMA), spark.createDataFrame(lines, ORDER_LINES_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [
        ("eletronicos", dt.date(2025, 3, 21), 10.0, 1.0), ("eletronicos", dt.date(2025, 4, 5), 1.0, 10.0),
    ]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_price_in_effect_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(sales.price_in_effect(spark, data_dir), sales.PRICE_IN_EFFECT_SQL, data_dir)


def near(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def groups_of(products):
    counts = Counter(p for p in products if p is not None)
    forms = {p: unicodedata.normalize("NFC", p).lower().strip(" ") for p in counts}
    rest, rows = set(counts), set()
    while rest:
        group, queue = set(), [rest.pop()]
        while queue:
            p = queue.pop()
            group.add(p)
            linked = {q for q in rest if near(forms[p], forms[q])}
            rest -= linked
            queue += linked
        if len(group) > 1:
            main = min(group, key=lambda p: (-counts[p], p))
            rows |= {(p, counts[p], main, len(group)) for p in group}
    return rows


def test_spellings_equal_comparing_all(spark, odd_dir):
    rng = random.Random(6)
    products = ["".join(rng.choices("abAé ", k=rng.randrange(9))) for _ in range(250)] + [None, "", "a", "ab" * 700, "ab" * 699 + "b", "ée", "ée"]
    lines = spark.createDataFrame([(1, 1, p, "c", 1, None, LOAD, n) for n, p in enumerate(products)], ORDER_LINES_SCHEMA)
    assert {tuple(r) for r in product_spelling_groups(lines).collect()} == groups_of(products)
    table = order_lines(spark, odd_dir)
    assert {tuple(r) for r in product_spelling_groups(table).collect()} == groups_of(r[0] for r in table.select("product").collect())
    assert product_spelling_groups(lines.limit(0)).count() == 0
