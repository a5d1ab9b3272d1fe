"""Corpus jobs over a folder of made-up documents against plain versions, and over an
empty one."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
import tokenizers

from orderlens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words int, kept string, digest string"


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words in random order, repeats, copies and odd ones."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("Ka", "lo", "mí", "ß", "x") for b in ("", "ta", "ri", "漢")]
    rows = [" ".join(rng.choices(words, k=rng.choice([3, 12, 40, 200]))) for _ in range(80)]
    rows += [None, "", " \n", "x", rows[0].upper(), rows[1], "a b c d e f g\n" * 9, "long " * 30_000, "q" * 50_000, "<b> #1 | 5% & $\x85"]
    return dict(enumerate(rows))


def _folder(spark, docs, n_labels):
    """Write the tables that the jobs over documents read."""
    folder = tempfile.mkdtemp(prefix="documents-")
    # The further columns have names that results use.
    spark.createDataFrame([(i, t, 1, "x", None) for i, t in docs.items()], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 7 == 0)) for i in range(n_labels)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, texts):
    return _folder(spark, texts, 60)


def _by_id(result):
    rows = result.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_rules(spark, folder, texts):
    got = _by_id(jobs.document_quality_rules(spark, folder))
    grams = {i: [d[k : k + 4] for k in range(len(d) - 3)] for i, d in ((i, (t or "").encode()) for i, t in texts.items())}
    trusted = [i for i in range(60) if i % 3 > 0 and i % 7]

    def counts(ids):
        # The n-grams fall into 2^16 buckets by a multiplicative hash.
        return Counter(bucket(g) for i in ids for g in grams[i])

    def bucket(gram):
        return (int.from_bytes(gram, "big") * 0x9E3779B1 & 0xFFFFFFFF) >> 16

    target, raw = counts(trusted), counts(texts)
    sizes = [sum(c.values()) + 65536 for c in (target, raw)]
    ratio = {b: math.log((target[b] + 1) / sizes[0]) - math.log((raw[b] + 1) / sizes[1]) for b in raw}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        score = sum(ratio[bucket(g)] for g in grams[i]) / max(len(grams[i]), 1)
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (len(lines) - len(set(lines)), repeated, failed)
        assert r["score"] == pytest.approx(score, abs=1e-9) and r["kept"] == (not failed and score >= -0.75)


def test_unigram_scores(spark, folder, texts):
    got = _by_id(jobs.document_lm_scores(spark, folder))
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: [*WORD.findall(lowered(t)), None] for i, t in texts.items()}
    seen = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    total, below = sum(seen.values()), sum(seen.values()) + len(seen) + 1
    for i, ws in tokens.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(ws), sum(w in seen for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / below) for w in ws))
        assert r["score"] < 0


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[lowered(text)].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = _by_id(jobs.exact_duplicates(spark, folder))
    assert {i: tuple(r[c] for c in ("keep_id", "group_size", "kept", "text_sha256")) for i, r in got.items()} == want


def test_packed_documents(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            own = b"".join(t.to_bytes(4, "little") for t in ids[at : at + r["length"]])
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(own))
            at += r["length"]
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 4096


def test_empty_tables(spark):
    empty = _folder(spark, {}, 0)
    for job in (
        jobs.document_quality_rules, jobs.document_pieces, jobs.document_lm_scores, jobs.packed_documents, jobs.judged_urls,
        jobs.document_shards, jobs.near_duplicates_of_documents, jobs.document_token_counts, jobs.exact_duplicates, jobs.benchmark_overlaps,
    ):
        assert job(spark, empty).count() == 0, job.__name__
