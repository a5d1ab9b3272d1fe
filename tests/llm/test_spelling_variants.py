"""Words one edit apart, their usual spellings and roots, against a comparison of
all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from orderlens.llm import spelling_variants as sv


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts, shortest=7, fewest=2, times=10):
    counts = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", lowered))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    forms, near = {}, {}
    for word, n in counts.items():
        around = [w for w in counts if one_edit(word, w)]
        near[word] = len(around)
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return rows


@pytest.fixture(scope="module")
def texts():
    # Made-up words of few letters, with misspellings of misspellings.
    rng = random.Random(11)
    words = ["".join(rng.choices("abÀé", k=rng.choice([6, 7, 7, 8]))) for _ in range(150)]
    chain = ["wordwordw"] * 3000 + ["wordword"] * 250 + ["wordwore"] * 20 + ["ordwore"] * 2
    long = "é" * 5000 + "b" * 3000
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(60)] + ["-".join(chain), None, "", "short WORDS only"]
    return texts + [f"{long} {long}x {long}", f"{long}x, {long[1:]}1{long[1:]}", "Großartig großartig GROSSARTIG ÄRGERLICH ärgerlich Ärgerlich"]


def test_equal_to_comparing_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    got = [tuple(r) for r in sv.spelling_variants(docs).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(texts)


@pytest.mark.parametrize("symbols", [1, 2, 30])
def test_any_number_of_symbols_finds_all_pairs(spark, texts, symbols):
    words = sv.count_words(spark.createDataFrame([(t,) for t in texts[:60]], "text string"))
    found = [(r.word, r.near) for r in sv.near_words(words, symbols).collect()]
    different = {r.word for r in words.collect()}
    assert sorted(found) == sorted((a, b) for a in different for b in different if one_edit(a, b))


def test_texts_are_cut_between_words(monkeypatch):
    text = ("aÀé bcd  éé" * 40 + "é" * 50 + " x \u0142a")
    whole = [w for part in sv.words_of(text) for w in part]
    monkeypatch.setattr(sv, "STRETCH", 3)
    assert [w for part in sv.words_of(text) for w in part] == whole


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
