"""The filters before the near-duplicate search keep every document that has a similar one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderlens.llm import near_duplicates as nd


def test_holders_with_a_partner_match_all_pairs():
    rng = np.random.default_rng(5)
    for _ in range(200):
        n = int(rng.integers(0, 12))
        shingle, size = rng.integers(0, 3, n), rng.integers(1, 30, n)
        rest = np.array([rng.integers(-(-3 * s // 4), s + 1) for s in size], np.int64)
        expected = [
            any(
                i != j and shingle[i] == shingle[j] and 175 * min(rest[i], rest[j]) >= 75 * (size[i] + size[j])
                for j in range(n)
            )
            for i in range(n)
        ]
        assert nd._with_partner(shingle, size, rest).tolist() == expected


def test_sketches_never_rule_out_a_similar_set():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 700, dtype=np.uint64) * np.uint64(2)
    sets = [np.sort(base[:n]) for n in (1, 2, 15, 16, 20, 120, 130, 500, 520, 650)]
    sets += [np.sort(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)) for n in (300, 310)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    drawn = [np.frombuffer(x, np.uint8) for x in nd.sketches(np.concatenate(sets), first).to_pylist()]
    stays = nd.could_link(np.diff(first), drawn)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = len(np.intersect1d(a, b))
            if i != j and 100 * common >= 75 * (len(a) + len(b) - common):
                assert stays[i] and stays[j]
    assert not stays[-2:].any()  # alike in size only


def test_cells_are_cut_only_between_cells():
    cells = [1, 1, 2, 3, 3, 3, 3, 4, 5, 5]
    for size in range(1, 11):
        batches = [pa.RecordBatch.from_pydict({"cell": cells[i : i + size]}) for i in range(0, 10, size)]
        parts = [t["cell"].to_pylist() for t in nd._whole_cells(iter(batches))]
        assert sum(parts, []) == cells
        assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:]) if a and b)


def test_groups_are_the_same_with_cells_in_parts(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[: 60 - i % 9] + [f"x{i}"])) for i in range(30)] + [(99, "none of these words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = lambda **k: sorted(tuple(r) for r in nd.near_duplicate_groups(docs, **k).collect())
    whole = groups()
    assert whole == groups(cell_documents=3)
    assert {r[2] for r in whole} == {0, 99}


def test_no_task_holds_a_whole_cell_of_unlike_documents(spark, monkeypatch):
    # Short pages of one shared line and two words of their own; the last five repeat others but for one word.
    line = " ".join(f"w{i}" for i in range(12))
    rows = [(i, f"{line} a{i} b{i}") for i in range(80)] + [(100 + i, f"{line} a{i} b{i} c{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    largest, links = [], nd._cell_links

    def watched(members):
        largest.append(max((r["count"] for r in members.groupBy("cell", "part").count().collect()), default=0))
        return links(members)

    monkeypatch.setattr(nd, "_cell_links", watched)
    got = {r["doc_id"]: r["component_id"] for r in nd.near_duplicate_groups(docs, cell_documents=10).collect()}
    assert got == {i: i for i in range(80)} | {100 + i: i for i in range(5)}
    assert len(largest) == 3 and max(largest) <= 45


def test_texts_that_only_share_a_passage_are_not_sent_to_their_cell(spark, monkeypatch):
    # Made-up texts: the same 40 words, then 400 of their own; the last one repeats another but for one word.
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(i, " ".join([passage, *(f"t{i}x{j}" for j in range(400))])) for i in range(40)]
    rows.append((99, rows[7][1] + " more"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sent, links = [], nd._cell_links

    def watched(members):
        sent.append(members.count())
        return links(members)

    monkeypatch.setattr(nd, "_cell_links", watched)
    got = {r["doc_id"]: r["component_id"] for r in nd.near_duplicate_groups(docs, cell_documents=10).collect()}
    assert got == {i: i for i in range(40)} | {99: 7}
    assert sent == [2]
