"""Raw extract parsing, profiling and loading, against a brute-force parser
written with Python's csv module, plus the exactly-once loading rules."""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans import extracts as jobs
from orderlens.sources import extracts
from orderlens.sources.tables import order_files
from tests.compare import assert_same_rows

BOM = "\ufeff"
HEADERS = {
    "orders": ["pedido_id", "cliente_id", "data_pedido", "valor_total", "status"],
    "items": ["item_id", "pedido_id", "produto", "categoria", "quantidade", "preco_unitario"],
}
KINDS = {
    "pedido_id": "id", "cliente_id": "id", "item_id": "id", "data_pedido": "date", "valor_total": "money",
    "preco_unitario": "money", "quantidade": "int", "status": "text", "produto": "text", "categoria": "text",
}


def _kind_of(name: str) -> str:
    base = name.rsplit("/", 1)[-1]
    return "orders" if base.startswith("pedidos_") else "items" if base.startswith("itens_pedido_") else "other"


def _strip_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def _typed(value, kind):
    """Returns (ok, typed value)."""
    if value is None:
        return True, None
    if kind == "text":
        return True, value
    if kind in ("id", "int"):
        m = re.fullmatch(r"(-?\d+)(\.0+)?", value)
        if not m:
            return False, None
        n = int(m.group(1))
        limit = 2**63 if kind == "id" else 2**31
        return (-limit <= n < limit), n
    if kind == "money":
        if not re.fullmatch(r"-?\d+(\.\d{1,2})?", value) or len(value.lstrip("-").split(".")[0]) > 16:
            return False, None
        return True, Decimal(value)
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})( (\d{2}:\d{2}:\d{2}))?", value)
    if not m:
        return False, None
    try:
        day = dt.date.fromisoformat(m.group(1))
        if m.group(3):
            dt.datetime.strptime(m.group(3), "%H:%M:%S")
    except ValueError:
        return False, None
    return True, day


def brute_force(rows, kind):
    """(valid rows keyed by (file, line) in target order, quarantined keys)."""
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    valid, bad = {}, set()
    for name, lines in files.items():
        if _kind_of(name) != kind:
            continue
        head = [x for x in lines if x["line_number"] == 1]
        names = None
        if head:
            h = _strip_cr(head[0]["line"])
            names = (h[1:] if h.startswith(BOM) else h).split(",")
        for r in lines:
            if r["line_number"] <= 1:
                continue
            text = _strip_cr(r["line"])
            if text == "":
                continue
            key = (name, r["line_number"])
            fields = next(csv.reader([text]))
            if names is None or not set(HEADERS[kind]) <= set(names) or len(fields) != len(names):
                bad.add(key)
                continue
            out, ok = [], True
            for h in HEADERS[kind]:
                v = fields[names.index(h)]
                v = None if v in ("", "NA") else v
                good, t = _typed(v, KINDS[h])
                ok &= good
                out.append(t)
            if ok:
                valid[key] = tuple(out)
            else:
                bad.add(key)
    return valid, bad


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("kind", ["orders", "items"])
def test_parse_matches_brute_force(spark, request, which, kind):
    data_dir = request.getfixturevalue(which)
    files = order_files(spark, data_dir)
    expect_valid, expect_bad = brute_force(files.collect(), kind)
    parsed = extracts.parse_extract(files, kind)
    cols = [f.target for f in extracts.FIELDS[kind]]
    got_valid = {
        (r["source_file"], r["line_number"]): tuple(r[c] for c in cols)
        for r in parsed.where("reason IS NULL").collect()
    }
    got_bad = {(r["source_file"], r["line_number"]) for r in parsed.where("reason IS NOT NULL").collect()}
    assert got_bad == expect_bad
    assert got_valid == expect_valid
    assert len(got_valid) > 0


def test_parse_odd_lines(spark):
    # Made-up extract lines covering quoting, null tokens, ids written with a
    # zero fraction, dates with a time, malformed values and reordered columns.
    rows = [
        ("s/pedidos_1.csv", 1, BOM + "data_pedido,pedido_id,status,cliente_id,valor_total\r"),
        ("s/pedidos_1.csv", 2, "2025-01-02,5900000007.0,aprovado,NA,10.50\r"),
        ("s/pedidos_1.csv", 3, "2025-01-02 10:11:12,8,\"a \"\"quoted\"\", status\",9,"),
        ("s/pedidos_1.csv", 4, "2025-02-30,9,aprovado,1,1.00"),
        ("s/pedidos_1.csv", 5, "14/03/2025,10,aprovado,1,1.00"),
        ("s/pedidos_1.csv", 6, "2025-01-03,11,aprovado,1,1.001"),
        ("s/pedidos_1.csv", 7, "2025-01-03,12,aprovado,1"),
        ("s/pedidos_1.csv", 8, "\r"),
        ("s/pedidos_1.csv", 9, "sem data,13,aprovado,1,2.00"),
        ("s/pedidos_2.csv", 1, "pedido_id,cliente_id,data_pedido,valor_total,status"),
        ("s/itens_pedido_1.csv", 1, "item_id,pedido_id,produto,categoria,quantidade,preco_unitario"),
        ("s/itens_pedido_1.csv", 2, '1,7,"Caneta esferográfica azul, ponta 0,7 mm",papelaria ,12.0,3.48'),
        ("s/itens_pedido_1.csv", 3, "2,7,x,casa,1.5,3.48"),
    ]
    df = spark.createDataFrame(
        [(f, dt.datetime(2025, 1, 3), n, line) for f, n, line in rows],
        "file_name string, loaded_at timestamp, line_number long, line string",
    )
    orders = {r["line_number"]: r for r in extracts.parse_extract(df, "orders").collect()}
    assert orders[2]["reason"] is None and orders[2]["order_id"] == 5900000007 and orders[2]["customer_id"] is None
    assert orders[2]["total_amount"] == Decimal("10.50")
    assert orders[3]["reason"] is None and orders[3]["status"] == 'a "quoted", status'
    assert orders[3]["order_date"] == dt.date(2025, 1, 2) and orders[3]["total_amount"] is None
    assert orders[4]["reason"] == "invalid_order_date"
    assert orders[5]["reason"] == "invalid_order_date"
    assert orders[6]["reason"] == "invalid_total_amount"
    assert orders[7]["reason"] == "field_count"
    assert 8 not in orders
    assert orders[9]["reason"] == "invalid_order_date"
    items = {r["line_number"]: r for r in extracts.parse_extract(df, "items").collect()}
    assert items[2]["product"] == "Caneta esferográfica azul, ponta 0,7 mm"
    assert items[2]["category"] == "papelaria " and items[2]["quantity"] == 12
    assert items[3]["reason"] == "invalid_quantity"
    profile = {r["file_name"]: r for r in extracts.raw_file_profile(df).collect()}
    assert profile["s/pedidos_1.csv"]["has_bom"] and not profile["s/pedidos_1.csv"]["standard_order"]
    assert profile["s/pedidos_1.csv"]["n_blank"] == 1
    assert profile["s/pedidos_2.csv"]["n_data"] == 0 and profile["s/pedidos_2.csv"]["standard_order"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_raw_file_profile_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.raw_file_profile(spark, data_dir), jobs.RAW_FILE_PROFILE_SQL, data_dir)


def test_reconcile_against_brute_force(spark, small_dir):
    rows = order_files(spark, small_dir).collect()
    orders, _ = brute_force(rows, "orders")
    items, _ = brute_force(rows, "items")
    sums, counts = {}, {}
    for item_id, order_id, product, category, qty, price in items.values():
        if order_id is None:
            continue
        counts[order_id] = counts.get(order_id, 0) + 1
        if qty is not None and price is not None:
            sums[order_id] = sums.get(order_id, Decimal(0)) + qty * price
    expect = {}
    for key, (order_id, _c, _d, total, _s) in orders.items():
        if order_id is None:
            continue
        amount = sums.get(order_id, Decimal(0))
        if total is None:
            verdict = "no_total"
        elif order_id not in counts:
            verdict = "no_items"
        elif abs(total - amount) > Decimal("0.05"):
            verdict = "mismatch"
        else:
            verdict = "match"
        expect[key] = (order_id, amount, counts.get(order_id, 0), verdict)
    got = {
        (r["source_file"], r["line_number"]): (r["order_id"], r["items_amount"], r["n_lines"], r["verdict"])
        for r in jobs.raw_extract_reconcile(spark, small_dir).collect()
    }
    assert got == expect


def test_loading_is_exactly_once(spark, small_dir):
    files = order_files(spark, small_dir)
    store = extracts.ExtractStore(spark, tempfile.mkdtemp(prefix="extract-store-"))
    assert store.rows("orders").count() == 0
    first = store.load(files)
    assert first == files.select("file_name").distinct().count()
    rows = sorted(tuple(r) for r in store.rows("orders").collect())
    assert store.load(files) == 0
    assert sorted(tuple(r) for r in store.rows("orders").collect()) == rows

    manifest = {r["file_name"]: r for r in store.manifest().collect()}
    valid, bad = brute_force(files.collect(), "orders")
    for name, m in manifest.items():
        if m["kind"] == "orders":
            assert m["n_valid"] == sum(1 for k in valid if k[0] == name)
            assert m["n_quarantined"] == sum(1 for k in bad if k[0] == name)
            assert m["n_valid"] + m["n_quarantined"] == m["n_data"]
        assert m["header_only"] == (m["n_data"] == 0)

    # Rows of a batch that never reached the manifest stay invisible.
    stray = store.rows("orders").limit(3).withColumn("batch_id", F.lit("never-committed"))
    stray.write.mode("append").parquet(store._path("orders_rows"))
    assert store.rows("orders").count() == len(rows)


def test_new_files_load_on_a_later_run(spark, small_dir):
    files = order_files(spark, small_dir)
    names = sorted(r[0] for r in files.select("file_name").distinct().collect())
    early = files.where(F.col("file_name").isin(names[: len(names) // 2]))
    store = extracts.ExtractStore(spark, tempfile.mkdtemp(prefix="extract-store-"))
    store.load(early)
    part = store.rows("items").count()
    store.load(files)
    whole = extracts.valid_rows(extracts.parse_extract(files, "items"), "items").count()
    assert part <= whole == store.rows("items").count()
    assert store.manifest().count() == len(names)
