"""The text operators' inner parts against plain versions of themselves, on
made-up texts with odd cases: null, empty, white space only, repeats, very long."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm import lm_scores, near_duplicates, packing, quality_classifier, quality_rules, sentence_pieces, token_counts
from orderlens.llm.words import blocks

TEXTS = [
    None, "", " ", "\n\n", "a", "a b c d", "x\nx\n\n y\ny", "a b c d e a b c d e", "é ü | <b>", "w " * 50,
    "a b c d e f\n" * 3, " lead", "q\x0bz\x0cz", "tail\n", "two  spaces   three", "I'LL we'll 12345 $$$",
    "漢字かな 😀", "<|endoftext|> a<|endoftext|>", "ab" * 400, "a\x85b  c", "end ", "-----=====",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_rule_figures_match_a_plain_count():
    columns = quality_rules.rule_columns(pa.array(TEXTS), np.zeros(quality_rules.BUCKETS), 0.0)
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(*(words[k:] for k in range(5))))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert tuple(c[i].as_py() for c in columns[:5]) == expected, text


def test_token_counts_match_the_library():
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        counter = token_counts.MergeCounter(f.read())
    library = Tokenizer.from_file(path)
    for text in TEXTS:
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids), text


def test_pieces_match_the_library_and_decode_to_the_text():
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    with open(path, "rb") as f:
        codec = sentence_pieces.PieceCodec(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t or "" for t in TEXTS]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text), text
        assert codec.decode(ids) == text


def test_piece_ids_equal_the_library_on_odd_and_long_texts():
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    with open(path, "rb") as f:
        codec = sentence_pieces.PieceCodec(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    # Made-up texts of parts that are merged in different ways.
    rng = random.Random(3)
    parts = ["a", "the", "\u2581", " ", "  ", "=", "é", "かな", "漢", "\n", "😀", "ing", "12", "\u0301"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    texts += ["".join(rng.choice(parts) * rng.choice([1, 2, 300, 700]) for _ in range(8)) for _ in range(40)]
    texts += ["x" + "=" * 5000, "".join(rng.choices("etaoinshrdlu", k=5000)), "ab" * 3000]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<i4").tolist() == library.encode(text), text[:100]


def test_forgotten_words_are_encoded_again(monkeypatch):
    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        codec = sentence_pieces.PieceCodec(f.read())
    texts = [f"word{i} and word{i % 7}" for i in range(200)]
    expected = codec.encode(texts)
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_BYTES", 2000)
    assert [codec.encode([t])[0] for t in texts] == expected
    assert len(codec.known) + len(codec.older) < 30


def test_packed_pieces_restore_every_document():
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read(), 2)
    texts = [t or "" for t in TEXTS] * 3
    packer, windows = packing.Packer(32, 3), []
    for i, ids in enumerate(encoder.encode([t.encode() for t in texts])):
        windows += packer.place(i, 0, ids, len(ids) // 4)
    assert all(16 <= sum(len(p[2]) // 4 for p in w) <= 32 for w in windows)
    pieces = defaultdict(list)
    for window in windows + packer.rest():
        for doc, start, ids, _ in window:
            pieces[doc].append((start, np.frombuffer(ids, "<u4").tolist()))
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        joined = []
        for start, ids in sorted(pieces[i]):
            assert start == len(joined)
            joined += ids
        assert joined == [*library.encode(text, add_special_tokens=False).ids, 2]


def test_words_in_other_case_or_beside_marks_are_encoded_once():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read(), 2)
    words = [f"{a}{b}" for a in ("stra", "élé", "ma") for b in ("ße", "phant", "rin")]
    texts = [f"{w} {w.title()}, ({w})! {w}... {w}'s" for w in words]
    encoder.encode([t.encode() for t in texts])
    assert set(encoder.known) == {*words, ",", "(", ")!", "...", "'s"}


@pytest.mark.parametrize("lower_cases", [True, False])
def test_word_ids_match_the_library(lower_cases):
    from tokenizers import Tokenizer

    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    if not lower_cases:
        spec["normalizer"]["normalizers"].pop()
    definition = json.dumps(spec)
    # Made-up texts of characters that are normalised, split or found in special ways.
    signs = [*map(chr, range(1, 0x250)), *"'sStTrReEvVlLdDmM " * 15, *"“’…\u0301\u0308Σσς漢😀ﬁ\u2003\u3000"]
    signs += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>", "'s", "'LL", "e\u0301"]
    rng = random.Random(5)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(signs, k=rng.randrange(80))) for _ in range(3000)]
    library = Tokenizer.from_str(definition)
    for text, ids in zip(texts, packing.WordEncoder(definition, 2).encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], text


def test_byte_model_matches_a_direct_recursion():
    texts = ["abracadabra", "abc abd", "", "zz", "banana bandana", "é"]
    (block,) = blocks(pa.array(texts), lower=True)
    grams = lm_scores.byte_grams(block)
    assert len(grams) == sum(len(t.encode()) + 1 for t in texts)
    levels = []
    for n in range(1, lm_scores.ORDER + 2):
        keys, counts = np.unique(grams & lm_scores.mask(n), return_counts=True)
        levels.append((keys, counts.astype(float)))
    model = lm_scores.PpmModel(levels)
    seen: dict = defaultdict(Counter)
    for gram in map(int, grams):
        for n in range(lm_scores.ORDER + 1):
            seen[n, (gram >> 8) & ((1 << 8 * n) - 1)][gram & 255] += 1

    def probability(context: int, symbol: int) -> float:
        excluded: set[int] = set()
        paid = 1.0
        for n in range(lm_scores.ORDER, -1, -1):
            left = {s: c for s, c in seen.get((n, context & ((1 << 8 * n) - 1)), {}).items() if s not in excluded}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if symbol in left:
                return paid * left[symbol] / total
            paid *= len(left) / total
            excluded |= set(left)
        return paid / (256 - len(excluded))

    for gram in (grams[0], grams[5], grams[-1], np.uint64(0x7A7A7A7A7A00)):
        context = int(gram) >> 8
        got = np.exp(model.log_probabilities(np.array([context << 8 | s for s in range(256)], np.uint64)))
        assert got.sum() == pytest.approx(1)
        assert got == pytest.approx([probability(context, s) for s in range(256)])


def test_cell_groups_match_all_pairs():
    random = np.random.default_rng(5)
    for _ in range(40):
        base = [random.integers(0, 400, 60) for _ in range(3)]
        sets = []
        for _ in range(14):
            copy = base[random.integers(3)].copy()
            changed = random.integers(0, 60, random.integers(0, 16))
            copy[changed] = random.integers(0, 400, len(changed))
            sets.append(np.unique(copy).astype(np.uint64))
        group = list(range(len(sets)))
        for a in range(len(sets)):
            for b in range(a):
                common = len(np.intersect1d(sets[a], sets[b]))
                if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                    low, high = sorted((group[a], group[b]))
                    group = [low if g == high else g for g in group]
        assert near_duplicates.cell_groups(sets) == group


def test_ordinal_model_ranks_grades_it_has_not_seen():
    # Made-up texts: one marker word for poor, another for the worst grade.
    random = np.random.default_rng(3)
    plain = [f"word{i}" for i in range(300)]
    texts, grades = [], []
    for i in range(600):
        grade = int(random.choice([0, 1, 2], p=[0.15, 0.25, 0.6]))
        words = list(random.choice(plain, 40)) + {0: ["vile"], 1: ["junk"], 2: []}[grade]
        texts.append(" ".join(random.permutation(words)))
        grades.append(grade)
    (block,) = blocks(pa.array(texts[:400]))
    model = quality_classifier.fit_ordinal(*quality_classifier._present(*quality_classifier.word_features(block)), np.array(grades[:400]))
    (rest,) = blocks(pa.array(texts[400:]))
    tails = model.tails(quality_classifier.block_scores(rest, model))
    assert ((tails[:, -1] >= 0.5) == (np.array(grades[400:]) == 2)).mean() > 0.97
    assert (np.diff(model.thresholds) >= 0).all()
