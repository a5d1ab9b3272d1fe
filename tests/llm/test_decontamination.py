"""Benchmark passages in documents, against a word-by-word search."""

from __future__ import annotations

import random
import re

import pytest

from orderlens.llm.decontamination import find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, n=10):
    windows = []
    for item, text in items:
        words = WORD.findall(_lower(text))
        for i in range(max(1, len(words) - n + 1) if words else 0):
            windows.append((words[i : i + n], "" if item is None else str(item)))
    found = {}
    for doc, text in docs:
        words, hit, ids = WORD.findall(_lower(text)), set(), set()
        for window, item in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    ids.add(item)
        found[doc] = (len(words), len(hit), sorted(ids))
    return found


@pytest.fixture(scope="module")
def tables(spark):
    # Made up: few different words, so windows of all kinds recur.
    rng = random.Random(5)
    vocabulary = ["a", "Über", "été", "b7", "ÀB", "the", "x"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([4, 9, 10, 11, 14])))) for i in range(30)]
    items += [(3, "the the the the the the"), (None, "x x x x x-x?x"), (40, None), (41, ""), (42, " -- "), items[0]]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(60)]
    for i in range(60, 90):
        text = rng.choice(items[:30])[1]
        docs.append((i, "new, " + text.upper().replace(" ", ";\n ") + " and " + rng.choice(items[:30])[1]))
    docs += [(90, None), (91, ""), (92, "the " * 3000 + items[2][1]), (93, "\U0001f600 ..."), (94, items[5][1])]
    return docs, items


def _frames(spark, tables):
    return (
        spark.createDataFrame(tables[0], "doc_id int, text string").repartition(3),
        spark.createDataFrame(tables[1], "item_id int, text string"),
    )


@pytest.mark.parametrize("sent_bytes", [1 << 20, 400])
def test_equal_to_a_search_word_by_word(spark, tables, sent_bytes):
    docs, items = _frames(spark, tables)
    found = find_passages(docs, items, sent_bytes=sent_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == expected(*tables)


def test_removes_passages_or_documents(spark):
    # Made-up rows with columns that have the names of the results.
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame(
        [(1, f"Before, {passage.title()}! After.", 5), (2, "clean text", 6), (None, None, 7), (1, passage, 8), (1, passage, 8)],
        "doc_id int, text string, n_hit int",
    )
    items = spark.createDataFrame([(9, passage, 1)], "item_id int, text string, passages int")
    cut = remove_passages(docs, items)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect()), key=str) == sorted(
        [(1, "Before, ! After.", 5), (2, "clean text", 6), (None, None, 7), (1, "", 8), (1, "", 8)], key=str
    )
    assert sorted(r.n_hit for r in remove_passages(docs, items, whole_documents=True).collect()) == [6, 7]


def test_empty_tables(spark, tables):
    docs, items = _frames(spark, tables)
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items.limit(0)).where("n_hit > 0 OR size(items) > 0").count() == 0
