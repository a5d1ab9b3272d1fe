"""Ordinal quality classifier for graded documents.

A cumulative-link model: P(grade > k) is the logistic function of a document's
score minus the k-th threshold. All grades share one weight per hashed text
feature and differ only in their ordered thresholds, so a few ratings per
grade suffice. Features say whether a word, a word beginning, a word ending or
a run of one repeated word occurs. Only features whose documents are graded
clearly apart from the rest get a weight, which keeps long documents from
collecting noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.frames import with_batch_columns
from orderlens.llm.words import Block, blocks, span_hashes

#: At most so many rated documents are used to fit the model.
SAMPLE = 6_000
HEAD, TAIL = 5, 3
#: So many equal words in a row count as a run.
RUN = 6
#: Features that fewer sampled documents hold are left out.
MIN_DOCUMENTS = 4
#: Standard errors by which a feature's documents must be graded apart.
MIN_SCORE = 5.0
PENALTY = 1e-3
STEPS = 500
#: A document stays if its probability of the highest grade reaches this.
MIN_TAIL = 0.5


@dataclass
class OrdinalModel:
    """Sorted feature hashes with their weights, and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature hash) pairs: each word, its first and its last bytes,
    and one fixed feature where a word stands RUN times in a row."""
    starts, ends, owner = block.starts, block.ends, block.owners()
    words = block.hashes()
    heads = span_hashes(block.data, starts, np.minimum(starts + HEAD, ends)) ^ np.uint64(0x5851F42D4C957F2D)
    tails = span_hashes(block.data, np.maximum(ends - TAIL, starts), ends) ^ np.uint64(0x14057B7EF767814F)
    # RUN equal neighbours in one document, found as RUN - 1 equalities in a row.
    equal = np.concatenate([[0], np.cumsum((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))])
    rows = owner[RUN - 1 :][equal[RUN - 1 :] - equal[: 1 - RUN] == RUN - 1]
    return np.concatenate([owner, owner, owner, rows]), np.concatenate([words, heads, tails, np.ones(len(rows), np.uint64)])


def _present(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs in document order."""
    order = np.lexsort((feature, owner))
    owner, feature = owner[order], feature[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])
    return owner[new], feature[new]


def fit_ordinal(
    rows: np.ndarray, features: np.ndarray, grades: np.ndarray, penalty: float = PENALTY, steps: int = STEPS
) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps with an L1 penalty.

    ``rows`` and ``features`` are the distinct (document, feature) pairs,
    ``grades`` the grade 0, 1, ... of each document.
    """
    n, k = len(grades), max(int(grades.max(initial=0)), 1)
    above = (grades[:, None] > np.arange(k)).astype(float)
    share = np.clip((above.sum(0) + 0.5) / (n + 1), 1e-3, 1 - 1e-3)
    theta = np.log((1 - share) / share)
    rest = (above - share).sum(1)
    names, column, count = np.unique(features, return_inverse=True, return_counts=True)
    apart = np.abs(np.bincount(column, weights=rest[rows], minlength=len(names)))
    live = (count >= MIN_DOCUMENTS) & (apart >= MIN_SCORE * np.sqrt(count * max(rest.var(), 1e-9)))
    held = live[column]
    rows, column = rows[held], (np.cumsum(live) - 1)[column[held]]
    names = names[live]
    d = len(names)
    w = np.zeros(d)
    size = np.sqrt(np.bincount(column, minlength=d) / max(n, 1)) + 0.05
    scale = 1 / size
    # The largest squared row norm bounds the curvature; typical rows are far below it.
    step = 4.0 / (np.mean(np.bincount(rows, weights=scale[column] ** 2, minlength=n)) + 1)
    w0, theta0, t0, last = w, theta, 1.0, np.inf
    v, tv = w, theta
    for _ in range(steps):
        score = np.bincount(rows, weights=(v * scale)[column], minlength=n)
        z = np.clip(tv[None, :] - score[:, None], -50, 50)
        loss = np.mean(np.logaddexp(0, np.where(above > 0, z, -z)).sum(1)) + penalty * np.abs(v).sum()
        if loss > last * 1.5 + 1e-9:
            step, v, tv, t0, last = step / 2, w0, theta0, 1.0, np.inf
            continue
        last = loss
        error = 1 / (1 + np.exp(z)) - above
        slope = np.bincount(column, weights=error.sum(1)[rows], minlength=d) * scale / n
        w1 = v - step * slope
        w1 = np.sign(w1) * np.maximum(np.abs(w1) - step * penalty, 0)
        theta1 = np.maximum.accumulate(tv + step * error.mean(0))
        t1 = (1 + np.sqrt(1 + 4 * t0 * t0)) / 2
        v, tv = w1 + (t0 - 1) / t1 * (w1 - w0), theta1 + (t0 - 1) / t1 * (theta1 - theta0)
        w0, theta0, t0 = w1, theta1, t1
    live = w0 != 0
    return OrdinalModel(names[live], (w0 * scale)[live], np.maximum.accumulate(theta0))


def block_scores(block: Block, model: OrdinalModel) -> np.ndarray:
    n = len(block.bounds) - 1
    if not len(model.features) or not len(block.starts):
        return np.zeros(n)
    owner, feature = word_features(block)
    at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
    hit = model.features[at] == feature
    pairs = np.unique(owner[hit] * len(model.features) + at[hit])
    return np.bincount(pairs // len(model.features), weights=model.weights[pairs % len(model.features)], minlength=n)


def fit_on_ratings(
    docs: DataFrame, ratings: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample: int = SAMPLE
) -> OrdinalModel:
    """Fit on at most ``sample`` rated documents, picked by a hash of their id.

    A document rated more than once counts with its lowest grade. With fewer
    than two different grades there is nothing to tell apart, and the model
    gives every document the highest grade.
    """
    rated = (
        ratings.where(F.col(id_col).isNotNull() & F.col("grade").isNotNull())
        .groupBy(F.col(id_col).alias("rated_id"))
        .agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("rated_id"), "rated_id")
        .limit(sample)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rows, features = _present(*word_features(block))
                cuts = np.searchsorted(rows, np.arange(len(block.bounds)))
                held = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(features.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows.start : block.rows.stop], held], names=["grade", "features"])

    # The sample has a fixed size, so it may be sent to every task.
    texts = (
        docs.select(F.col(id_col).alias("rated_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(rated), "rated_id")
        .groupBy("rated_id", "grade")
        .agg(F.min("text").alias("text"))
        .select("grade", "text")
    )
    found = texts.mapInArrow(extract, "grade int, features array<long>").toArrow().combine_chunks()
    grades = found["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.array([-50.0]))
    lists = found["features"].combine_chunks()
    rows = np.repeat(np.arange(len(grades)), lists.value_lengths().to_numpy())
    return fit_ordinal(rows, lists.flatten().to_numpy().view(np.uint64), grades)


def classify_quality(
    docs: DataFrame, model: OrdinalModel, text_col: str = "text", min_tail: float = MIN_TAIL
) -> DataFrame:
    """Add the expected grade, the probability of the highest grade and ``kept``.

    A null text counts as empty; a text without a known feature gets the score
    zero. Other columns pass through, except those named like a new one.
    """

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [block_scores(b, model) for b in blocks(batch.column(batch.schema.names.index(text_col)))]
        tails = model.tails(np.concatenate([np.zeros(0), *parts]))
        return [pa.array(tails.sum(1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= min_tail)]

    return with_batch_columns(docs, "expected_grade double, top_grade_probability double, kept boolean", score)
