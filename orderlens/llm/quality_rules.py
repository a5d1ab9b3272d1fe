"""Rule-based and statistical document filter.

Base rules reject very short texts and texts made of repeated passages. The
rest is judged by how much more likely its text is under a trusted target
corpus than under the raw corpus: both are multinomials over hashed byte
n-grams, and a document stays if its log-likelihood ratio, divided by the
number of its n-grams, reaches a threshold. The verdict depends on the text and
the corpus counts alone, so repeated runs agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.frames import with_batch_columns
from orderlens.llm.words import SPACE, Block, blocks, mix, shingles, span_hashes

NGRAM = 4
BUCKETS = 1 << 16
#: Pseudo-count added to every bucket of both multinomials.
SMOOTHING = 1.0
#: Mean log ratio in nats per n-gram from which a document stays.
THRESHOLD = -0.75
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def ngram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each byte, and the mask of n-grams that lie
    within one document."""
    data = block.data
    if len(data) < NGRAM:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    n = len(data) - NGRAM + 1
    packed = np.zeros(n, np.uint32)
    for k in range(NGRAM):
        packed = (packed << np.uint32(8)) | data[k : k + n]
    packed = (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - (BUCKETS.bit_length() - 1))
    whole = np.ones(n, bool)
    for k in range(1, NGRAM):
        cut = block.bounds[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    return packed.astype(np.int64), whole


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of every hashed n-gram over all texts.

    Each task sends one row per bucket at most, so what reaches the driver has
    a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                buckets, whole = ngram_buckets(block)
                total += np.bincount(buckets[whole], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = (
        texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability by bucket; all zero without a target."""
    if not target.sum():
        return np.zeros(BUCKETS)
    share = lambda c: (c + SMOOTHING) / (c.sum() + SMOOTHING * BUCKETS)
    return np.log(share(target) / share(raw))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[np.minimum(bounds[1:], len(values))] - total[np.minimum(bounds[:-1], len(values))]


def repeated_lines(block: Block) -> np.ndarray:
    """Per document, lines holding a word that equal an earlier line."""
    data = block.data
    starts = np.union1d(block.bounds[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = ends - (data[ends - 1] == 10)
    worded = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(block.bounds, starts, "right") - 1
    keys = span_hashes(data, starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, firsts = np.unique(keys, return_index=True)
    n = len(block.bounds) - 1
    return np.bincount(owner, minlength=n) - np.bincount(owner[firsts], minlength=n)


def repeated_words(block: Block) -> np.ndarray:
    """Per document, words inside five-word windows that occur twice or more in it."""
    n = len(block.bounds) - 1
    windows, first = shingles(block, WINDOW)
    counts = block.n_words
    owner = np.repeat(np.arange(n), np.diff(first))
    windows = windows ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    starts = at - first[owner[at]] + block.first[owner[at]]
    change = np.zeros(len(block.starts) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return _sums((np.cumsum(change[:-1]) > 0).astype(np.int64), block.first) if len(at) else np.zeros_like(counts)


def rule_columns(column: pa.Array, ratios: np.ndarray, threshold: float) -> list[pa.Array]:
    parts = []
    for block in blocks(column):
        data, bounds = block.data, block.bounds
        buckets, whole = ngram_buckets(block)
        n_words = block.n_words
        repeated = repeated_words(block)
        n_ngrams = np.maximum(np.diff(bounds) - NGRAM + 1, 0)
        score = _sums(np.where(whole, ratios[buckets], 0.0), bounds) / np.maximum(n_ngrams, 1)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        parts.append(
            (
                n_words,
                _sums(~SPACE[data] & ((data & 0xC0) != 0x80), bounds),
                _sums(SYMBOLS[data], bounds),
                repeated_lines(block),
                repeated,
                failed,
                score,
                ~failed & (score >= threshold),
            )
        )
    if not parts:
        return [pa.array([], t) for t in (*[pa.int64()] * 5, pa.bool_(), pa.float64(), pa.bool_())]
    return [pa.array(np.concatenate(x)) for x in zip(*parts)]


def judge_quality(
    docs: DataFrame, trusted: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = THRESHOLD
) -> DataFrame:
    """Add rule figures, the ratio score and ``kept`` to every document.

    ``trusted`` lists the ids of the target documents. A null text counts as
    empty and, like any text of fewer than ten words, fails the base rules.
    Without trusted documents every ratio is zero and only the base rules
    decide. Repeated rows are judged alike; other columns pass through, except
    those named like a new one.
    """
    # The target grows with the corpus, so it is joined by shuffling at any size.
    target = docs.select(id_col, text_col).join(trusted.select(id_col).distinct().hint("merge"), id_col, "left_semi")
    ratios = log_ratios(bucket_counts(target.select(text_col)), bucket_counts(docs.select(text_col)))
    return with_batch_columns(
        docs,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, score double, kept boolean",
        lambda batch: rule_columns(batch.column(batch.schema.names.index(text_col)), ratios, threshold),
    )
