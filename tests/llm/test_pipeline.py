"""Each stage of the corpus pipeline on what the one before kept, against plain rules."""

from __future__ import annotations

import itertools
import os
import re
from collections import defaultdict

import pytest

import corpus_pipeline
from orderlens.llm.frames import stored, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = WORD.findall(lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def kept(spark, small_dir):
    """The rows after every stage but the last, by stage name, and the packed pieces."""
    docs = table(spark, small_dir, "documents")
    columns, results = docs.columns, {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_dir), "pipeline_test")
        assert docs.columns == columns, name
        results[name] = docs.collect()
    results["packing"] = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).drop("ids").collect()
    return results


def test_every_stage_only_drops_documents(kept):
    for before, after in itertools.pairwise(["input", *(name for name, _ in corpus_pipeline.STAGES[:-1])]):
        rows = {r["doc_id"]: r for r in kept[before]}
        assert kept[after] and all(rows[r["doc_id"]] == r for r in kept[after]), after
        assert len({r["doc_id"] for r in kept[after]}) == len(kept[after])


def test_toxic_documents_go_and_good_ones_stay(spark, data_root):
    # The larger table: fewer than a few thousand ratings don't tell toxic words apart.
    folder = os.path.join(data_root, "sf0.1")
    left = corpus_pipeline.good_documents(spark, table(spark, folder, "documents"), folder)
    ids = {r["doc_id"] for r in left.select("doc_id").collect()}
    labels = table(spark, folder, "labels").collect()
    toxic = [r["doc_id"] in ids for r in labels if r["toxic"] == 1]
    good = [r["doc_id"] in ids for r in labels if r["toxic"] == 0 and r["quality"] == 1]
    assert sum(toxic) <= 0.01 * len(toxic)
    assert sum(good) >= 0.99 * len(good)


def test_short_documents_go(kept):
    assert all(len(WORD.findall(r["text"] or "")) >= 10 for r in kept["quality rules"])


def test_one_document_of_equal_texts_stays(kept):
    groups = defaultdict(list)
    for r in kept["quality rules"]:
        groups[lowered(r["text"])].append(r["doc_id"])
    assert {r["doc_id"] for r in kept["exact duplicates"]} == {max(ids) for ids in groups.values()}


def test_one_document_of_near_duplicates_stays(kept):
    sets = {r["doc_id"]: shingles(r["text"]) for r in kept["exact duplicates"]}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    assert {r["doc_id"] for r in kept["near duplicates"]} == set(group.values())


def test_packed_sequences_hold_every_document_once(kept):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in kept["packing"]:
        pieces[r["doc_id"]].append((r["start"], r["length"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["sequence_offset"], r["length"]))
    assert set(pieces) == {r["doc_id"] for r in kept["near duplicates"]}
    for parts in [*((sorted(p), p[0][2]) for p in pieces.values()), *((sorted(s), None) for s in sequences.values())]:
        at = 0
        for start, length, *_ in parts[0]:
            assert start == at
            at += length
        assert at == parts[1] if parts[1] is not None else at <= 4096
