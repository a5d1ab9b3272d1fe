"""Language-model scores of documents by prediction by partial matching.

The model is a trie of byte contexts up to ORDER bytes long, counted over the
whole training part of a corpus. A byte is predicted from the longest known
context; if it never followed that context, an escape is paid and the next
shorter context predicts it, with all bytes excluded that the longer one has
already ruled out. Beside this score stands a base score: the text's words
under a smoothed unigram model of the same training documents.

Every counted context takes part, however rare. The contexts are split by their
latest bytes, so that each task works out the probabilities of the n-grams of its
own part. N-grams and words that hold a fixed share of the text are then sent to
all tasks, which bounds their number; the figures of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderlens.llm.frames import stored
from orderlens.llm.words import LOWER, Block, blocks

ORDER = 5
#: Length of the contexts by which the trie is split. Shorter ones are needed in
#: every part; there are 256**SPLIT n-grams of that length at most.
SPLIT = 3
#: Different n-grams in one part of the trie, about.
PART_GRAMS = 500_000
#: N-grams with a smaller share of all bytes are joined, not sent to all tasks.
MIN_GRAM_SHARE = 2.0**-22
#: Words with a smaller share of the training words are joined, not sent to all tasks.
MIN_WORD_SHARE = 2.0**-20
#: Never occurs in UTF-8; stands before the start and after the end of a text.
EDGE = 0xFF
#: Stands for the end of a text among the words.
END_WORD = np.uint64(0)
#: Different n-grams or words a task holds before it sends them on.
HELD = 2_000_000


def mask(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def byte_grams(block: Block) -> np.ndarray:
    """For each byte of each text, and its end, that byte and the ORDER bytes
    before it, the latest in the lowest byte. A text of n bytes has n + 1."""
    n = len(block.bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(block.bounds))
    padded = np.full(len(block.data) + ORDER * n + 1, EDGE, np.uint64)
    padded[np.arange(len(block.data)) + ORDER * (owner + 1)] = LOWER[block.data]
    grams = padded[ORDER:].copy()
    for k in range(1, ORDER + 1):
        grams |= padded[ORDER - k : -k] << np.uint64(8 * k)
    # Between two texts stand ORDER edge bytes; only the first is an end.
    skipped = np.zeros(len(grams), bool)
    gaps = block.bounds[1:-1] + ORDER * np.arange(n - 1)
    skipped[(gaps[:, None] + np.arange(1, ORDER)).ravel()] = True
    return grams[~skipped]


def _positions(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each value in sorted ``keys``, -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class _Contexts:
    """Contexts of one length, with their logarithmic escape costs."""

    keys: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    escape: np.ndarray
    path: np.ndarray
    excluded: np.ndarray


class PpmModel:
    """Byte probabilities with all escapes and exclusions worked out beforehand.

    ``levels[n]`` holds the sorted (n + 1)-grams and their counts. If a context
    has D different successors in T occurrences, an escape weighs D of T + D.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.grams = [keys for keys, _ in levels]
        self.counts = [np.log(counts) for _, counts in levels]
        self.contexts: list[_Contexts] = []
        self.values = []
        for n, (keys, counts) in enumerate(levels):
            own, first, symbols = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
            totals = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
            escape, path, excluded = np.log(symbols / (totals + symbols)), np.zeros(len(own)), np.zeros(len(own))
            if n:
                shorter = self.contexts[n - 1]
                at = _positions(shorter.keys, own & mask(n - 1))
                gone = np.add.reduceat(levels[n - 1][1][_positions(self.grams[n - 1], keys & mask(n))], first) if len(first) else totals
                new = shorter.symbols[at] - symbols
                left = shorter.totals[at] - gone + new
                excluded = np.log(np.maximum(left, 1))
                path = np.where(new > 0, np.log(np.maximum(new, 1)) - excluded, 0.0) + shorter.path[at]
            self.contexts.append(_Contexts(own, totals, symbols, escape, path, excluded))
            self.values.append(self.counts[n] - np.log(totals + symbols)[_positions(own, keys >> np.uint64(8))])

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of each gram's last byte after the others."""
        out, rest = np.zeros(len(grams)), np.arange(len(grams))
        # cost: escapes paid so far; longer: the context last escaped from, -1 before the first.
        cost, longer = np.zeros(len(rest)), np.full(len(rest), -1)
        for n in range(len(self.grams) - 1, -1, -1):
            wanted, contexts = grams[rest], self.contexts[n]
            context = _positions(contexts.keys, (wanted >> np.uint64(8)) & mask(n))
            gram = _positions(self.grams[n], wanted & mask(n + 1))
            found, escaped = gram >= 0, longer >= 0
            plain, after = found & ~escaped, found & escaped
            out[rest[plain]] = self.values[n][gram[plain]]
            if after.any():
                above = self.contexts[n + 1]
                c = longer[after]
                out[rest[after]] = cost[after] - above.path[c] + self.counts[n][gram[after]] - above.excluded[c]
            fresh = ~found & ~escaped & (context >= 0)
            cost[fresh] = contexts.escape[context[fresh]] + contexts.path[context[fresh]]
            longer = np.where(context >= 0, context, longer)
            rest, cost, longer = rest[~found], cost[~found], longer[~found]
        seen = int(self.contexts[0].symbols.sum())
        out[rest] = cost - np.log(max(256 - seen, 1))
        return out


class GramTable:
    """Log probabilities of some n-grams, found by a slot table in most cases."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.bits = max(8, len(keys).bit_length() + 2)
        self.slots = np.zeros(1 << self.bits, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each gram, 0 where it is missing, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(grams)), np.zeros(len(grams), bool)
        at = self.slots[self._slot(grams)]
        rest = np.flatnonzero(self.keys[at] != grams)
        at[rest] = _positions(self.keys, grams[rest])
        return np.where(at >= 0, self.values[at], 0.0), at >= 0


def _counted(batches: Iterator[pa.RecordBatch], keys_of, name: str) -> Iterator[pa.RecordBatch]:
    """Count keys over all blocks, holding a bounded number at a time."""
    held, sizes, total = [], [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate(held), return_inverse=True)
        return keys, np.bincount(at, weights=np.concatenate(sizes), minlength=len(keys)).astype(np.int64)

    def batch(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=[name, "n"])

    for texts in batches:
        for block in blocks(texts.column(0), lower=True):
            keys, n = np.unique(keys_of(block), return_counts=True)
            held.append(keys)
            sizes.append(n)
            total += len(keys)
            if total > HELD:
                keys, n = merged()
                held, sizes, total = [keys], [n], len(keys)
                if total > HELD // 2:
                    yield batch(keys, n)
                    held, sizes, total = [], [], 0
    if held:
        yield batch(*merged())


def _level(keys: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams and their counts, from those of longer grams."""
    shorter, at = np.unique(keys & mask(n), return_inverse=True)
    return shorter, np.bincount(at, weights=counts, minlength=len(shorter))


def gram_probabilities(docs: DataFrame) -> DataFrame:
    """Log probability of every n-gram of the texts under the training part.

    ``docs`` has ``held_out`` and ``text``. Returns ``gram``, ``n`` (how often
    it occurs in all texts) and ``value``. No context is left out: a part of
    the trie holds all n-grams whose contexts end in the same SPLIT bytes, and
    the n-grams up to that length are known to every part.
    """
    count = lambda texts: texts.select("text").mapInArrow(lambda it: _counted(it, byte_grams, "gram"), "gram long, n long")
    rows = count(docs.where("NOT held_out")).withColumn("trained", F.col("n"))
    rows = rows.unionByName(count(docs.where("held_out")).withColumn("trained", F.lit(0).cast("long")))
    grams = stored(rows.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")), "lm_grams")

    short = grams.where("trained > 0").groupBy(F.col("gram").bitwiseAND(F.lit(int(mask(SPLIT)))).alias("gram"))
    found = short.agg(F.sum("trained").alias("n")).toArrow()
    keys, counts = found["gram"].to_numpy().astype(np.int64).view(np.uint64), found["n"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast([_level(keys, counts, n) for n in range(1, SPLIT + 1)])

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches, schema) if (batches := list(batches)) else None
        if part is None or not len(part):
            return
        keys, trained = part["gram"].to_numpy().view(np.uint64), part["trained"].to_numpy()
        known = trained > 0
        longer = [_level(keys[known], trained[known], n) for n in range(SPLIT + 1, ORDER + 2)]
        values = PpmModel([*shared.value, *longer]).log_probabilities(keys)
        yield from part.select(["gram", "n"]).append_column("value", pa.array(values)).to_batches(1 << 16)

    schema = pa.schema([("gram", pa.int64()), ("n", pa.int64()), ("trained", pa.int64())])
    context = F.shiftrightunsigned("gram", 8).bitwiseAND(F.lit(int(mask(SPLIT))))
    parts = 1 + grams.count() // PART_GRAMS
    return stored(grams.repartition(parts, context).mapInArrow(price, "gram long, n long, value double"), "lm_values")


def words_and_end(block: Block) -> np.ndarray:
    return np.concatenate([block.hashes(), np.full(len(block.bounds) - 1, END_WORD)])


def score_documents(docs: DataFrame, held_out: Column, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Scores of every document under models of those that are not held out.

    Returns one row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``, both as log10 probability of the text with
    A-Z in lower case. A null text counts as empty. Without any training text
    all bytes are equally likely. Repeated rows each get their own row.
    """
    docs = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text")
    )
    grams = gram_probabilities(docs.select("held_out", "text"))
    common = F.col("n") >= (grams.agg(F.sum("n")).first()[0] or 0) * MIN_GRAM_SHARE
    found = grams.where(common).toArrow()
    priced = docs.sparkSession.sparkContext.broadcast(
        GramTable(found["gram"].to_numpy().astype(np.int64).view(np.uint64), found["value"].to_numpy().astype(float))
    )

    training = docs.where("NOT held_out").select("text")
    rows = training.mapInArrow(lambda it: _counted(it, words_and_end, "word"), "word long, n long")
    words = stored(rows.groupBy("word").agg(F.sum("n").alias("n")), "lm_words")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("different")).first()
    frequent = F.col("n") >= size["tokens"] * MIN_WORD_SHARE
    found = words.where(frequent).toArrow()
    keys = found["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    known = docs.sparkSession.sparkContext.broadcast((keys[order], np.log10(found["n"].to_numpy()[order] + 1.0)))

    def lists(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(n + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values[order].view(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = known.value
        for batch in batches:
            for block in blocks(batch.column(2), lower=True):
                n = len(block.bounds) - 1
                grams = byte_grams(block)
                values, there = priced.value.find(grams)
                sums = np.concatenate([[0.0], np.cumsum(values)])
                ends = block.bounds + np.arange(n + 1)
                missing = np.flatnonzero(~there)
                words, owner = words_and_end(block), np.concatenate([block.owners(), np.arange(n)])
                at = _positions(keys, words)
                seen, rare = at >= 0, at < 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[block.rows.start : block.rows.stop],
                        batch.column(1)[block.rows.start : block.rows.stop],
                        pa.array(block.n_words + 1),
                        pa.array(np.bincount(owner[seen], minlength=n)),
                        pa.array(np.bincount(owner[seen], weights=logs[at[seen]], minlength=n).astype(float)),
                        pa.array(np.diff(sums[ends])),
                        lists(words[rare], owner[rare], n),
                        lists(grams[missing], np.searchsorted(ends, missing, "right") - 1, n),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base_sum", "gram_sum", "rare", "rare_grams"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(
        score,
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_sum double, gram_sum double, "
        "rare array<long>, rare_grams array<long>",
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "lm_scores")
    # Words never seen in training add nothing to either sum, so they may drop out.
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words.where(~frequent), "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    )
    rest_grams = (
        scored.select("row", F.explode("rare_grams").alias("gram"))
        .join(grams.where(~common), "gram")
        .groupBy("row")
        .agg(F.sum("value").alias("rare_gram_sum"))
    )
    base = F.col("base_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return scored.drop("rare", "rare_grams").join(rest, "row", "left").join(rest_grams, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * float(np.log10(size["tokens"] + size["different"] + 1))).alias("base_score"),
        ((F.col("gram_sum") + F.coalesce("rare_gram_sum", F.lit(0.0))) / float(np.log(10))).alias("score"),
    )
