"""Corpus operators on small made-up tables with nulls, empty texts, ties,
repeated rows and clashing column names."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import exact_dedup, lm_scores, near_duplicates, sharding, url_filter
from orderlens.llm.words import blocks

PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, PROSE), (2, PROSE.upper()), (3, PROSE + " nineteen"), (4, None), (5, ""), (6, "alone"), (7, "ALONE"),
        (7, "ALONE"), (8, " "), (9, "quite another text with words of its own"),
    ]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")


def test_exact_groups(docs):
    got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_groups(docs).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (4, 5, 2, False), (5, 5, 2, True), (6, 7, 3, False), (7, 7, 3, True)} <= got


def test_texts_that_share_a_digest_are_told_apart(docs):
    same = exact_dedup.exact_groups(docs, digest=lambda text: F.lit("0"))
    right = exact_dedup.exact_groups(docs)
    rows = lambda df: Counter(tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept").collect())
    assert rows(same) == rows(right)


def test_near_duplicate_groups(docs, spark):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {1: (14, 1), 2: (14, 1), 3: (15, 1), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (1, 6), 8: (0, 8), 9: (4, 9)}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_small_groups_together(spark):
    rows = [(i, i // 3 if i < 60 else (999 if i < 130 else None)) for i in range(205)]
    docs = spark.createDataFrame(rows, "doc_id long, link long")
    got = sharding.balanced_shards(docs, docs, 4).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        if r["link"] is not None and r["link"] != 999:
            shards[r["link"]].add(r["shard"])
    assert sorted(len(s) for s in slots.values()) == [51, 51, 51, 52]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) == 1 for s in shards.values()) >= 15  # of 20 groups of three


@pytest.mark.parametrize("block_rows", [200_000, 50])
def test_groups_stay_together_where_all_documents_are_linked(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    links = [i // 3 for i in range(2400)] + [-1] * 300 + [-2] * 900
    docs = spark.createDataFrame(list(enumerate(links)), "doc_id long, link long")
    got = sharding.balanced_shards(docs, docs, 6).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shards[r["link"]].add(r["shard"])
    assert all(sorted(slots[i]) == list(range(600)) for i in range(6))
    assert len(shards[-1]) == 1  # half a shard
    assert len(shards[-2]) <= 3  # one and a half
    assert sum(len(s) > 1 for link, s in shards.items() if link >= 0) <= 6  # of 800 groups of three


def test_documents_move_towards_those_they_share_any_link_with(spark):
    # Made-up columns with the names of the results; a pair table is a link for each pair.
    docs = spark.createDataFrame([(i, "x", i, 5) for i in range(400)] + [(None, "y", 0, 0), (7, "again", 7, 5)], "doc_id int, link string, row int, slot int")
    pairs = [(i, i + 1) for i in range(0, 120) if i % 4 != 3] + [(200, 201)]
    links = [(d, f"pair {a}") for a, b in pairs for d in (a, b)] + [(None, "pair 0"), (9999, "pair 0"), (300, "alone"), (301, None)]
    rows = sharding.balanced_shards(docs, spark.createDataFrame(links, "doc_id int, link string"), 5)
    assert rows.columns == ["doc_id", "link", "row", "shard", "slot"]
    got = rows.collect()
    shard = {r["doc_id"]: r["shard"] for r in got if r["link"] == "x"}
    assert sorted(r["slot"] for r in got if r["shard"] == 0) == list(range(81))
    assert sum(shard[a] != shard[b] for a, b in pairs) <= 35  # of 91; 73 by chance
    assert sharding.balanced_shards(docs.limit(0), docs.limit(0), 5).count() == 0


def test_cut_pairs_never_rise(spark):
    # A made-up graph in which documents pull each other in several directions.
    rng = random.Random(4)
    rows = [(i, rng.randrange(60), rng.randrange(6), k == 0) for i in range(300) for k in range(3)]
    members = spark.createDataFrame(rows, "row long, link long, shard int, first boolean").selectExpr("*", "15L AS size")
    placed, cuts = sharding.propagate(members, [50] * 6)
    assert len(cuts) > 1 and cuts == sorted(cuts, reverse=True)
    assert placed.groupBy("row").count().count() == 300


def test_url_rules_and_model(spark):
    rules = [url_filter.UrlRule("org", "/", "allow"), url_filter.UrlRule("bad.org", "/x", "block")]
    urls = [f"http://good{i}.org/news/{i}" for i in range(20)] + [f"http://a.bad.org/x/pills{i}" for i in range(20)]
    urls += ["http://good.net/news/7", "http://a.bad.net/x/pills7", "HTTP://A.BAD.ORG?q=1", None, "no scheme"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    rows = {r["page_id"]: r for r in got.collect()}
    assert len(rows) == len(urls)
    assert {rows[i]["rule"] for i in range(20)} == {"org/"} and {rows[i]["rule"] for i in range(20, 40)} == {"bad.org/x"}
    assert (rows[40]["verdict"], rows[41]["verdict"]) == ("allow", "block")
    assert (rows[42]["host"], rows[42]["path"], rows[42]["rule"]) == ("a.bad.org", "", None)
    assert (rows[43]["host"], rows[44]["path"]) == ("", "")


def test_scores_count_every_context_however_rare(spark, monkeypatch):
    # Made-up texts: letters dealt at random, some of them held out.
    random = np.random.default_rng(11)
    texts = ["".join(random.choice(list("abcdé "), random.integers(0, 60))) for _ in range(60)] + [None, "", "zq" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    (known,) = blocks(pa.array([t for i, t in enumerate(texts) if i % 3]), lower=True)
    grams = lm_scores.byte_grams(known)
    levels = [np.unique(grams & lm_scores.mask(n), return_counts=True) for n in range(1, lm_scores.ORDER + 2)]
    model = lm_scores.PpmModel([(keys, counts.astype(float)) for keys, counts in levels])
    expected = []
    for text in texts:
        (block,) = blocks(pa.array([text], pa.string()), lower=True)
        expected.append(model.log_probabilities(lm_scores.byte_grams(block)).sum() / np.log(10))
    # As on a large corpus, single n-grams lie far below the share that is sent to all tasks.
    for least in ("MIN_GRAM_SHARE", "MIN_CONTEXT_SHARE"):
        monkeypatch.setattr(lm_scores, least, 2.0**-7, raising=False)
    monkeypatch.setattr(lm_scores, "PART_GRAMS", 200, raising=False)
    got = {r["doc_id"]: r["score"] for r in lm_scores.score_documents(docs, F.col("doc_id") % 3 == 0).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected)
    untrained = lm_scores.score_documents(docs.where("doc_id = 1"), F.lit(True)).first()
    assert untrained["score"] == pytest.approx(-(len(texts[1].encode()) + 1) * np.log10(256))


def test_url_scores_count_every_context_however_rare(spark, monkeypatch):
    rules = [url_filter.UrlRule("org", "/", "allow"), url_filter.UrlRule("com", "/", "block")]
    urls = [f"http://site{i}.{end}/{word}/{i}" for i in range(30) for end, word in (("org", "news"), ("com", "pills"), ("net", "newpills"))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    scores = []
    # On a large table most windows lie below the share that is sent to all tasks.
    for least in (0.0, 2.0**-6, 1.0):
        monkeypatch.setattr(url_filter, "MIN_SHARE", least)
        scores.append({r["page_id"]: r["score"] for r in url_filter.judge_urls(pages, rules).collect()})
    assert len(scores[0]) == len(urls)
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])
