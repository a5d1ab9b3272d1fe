"""Grouping the spelling variants of a corpus vocabulary.

Letters are hashed to a few symbols. Every word's reduced form is altered in all
ways that one edit allows, and the altered forms are joined with the reduced
vocabulary: two words one edit apart always meet there. Whether they really are
that near is then decided on the words as written.

Only hashes of reduced forms are sent, a number in proportion to the word's length,
so very long words cost no more per letter than short ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.frames import stored
from orderlens.llm.words import mix

#: Latin-1 bytes: letters in lower case (A-Z only), a blank for all other characters.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Bytes of a text split at a time, and different words that a task keeps counting.
STRETCH = 1 << 20
KEPT_WORDS = 200_000
#: Altered forms held at a time, apart from those of a single longer word.
HELD_FORMS = 1 << 19
#: Bits of the sketch that tells which reduced forms can occur at all.
SKETCH_BITS = 27
#: Bits in one row of Spark's bitmap aggregate.
ROW_BITS = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in Latin-1, A-Z as a-z, some at a time."""
    data = text.encode("latin-1", "replace").translate(LETTERS)
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + STRETCH)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def count_words(docs: DataFrame, shortest: int = 7, text_col: str = "text") -> DataFrame:
    """How often each word of at least ``shortest`` letters occurs in all texts.

    Words are runs of ASCII letters and of the characters U+00C0 to U+00FF; only A-Z
    are lower-cased. Null and empty texts have none. Columns: ``word`` and ``n``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def result() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in words_of(text.as_py() or ""):
                    counts.update([w for w in words if len(w) >= shortest])
                    if len(counts) > KEPT_WORDS:
                        yield result()
                        counts.clear()
        yield result()

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(words: list[str], length: int, symbols: int) -> np.ndarray:
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
    return (mix(codes.astype(np.uint64)) % np.uint64(symbols)).astype(np.int64)


def _hashes_around(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Polynomial hashes of all beginnings and all ends of equally long words, and the powers."""
    n, length = letters.shape
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(length + 1, _BASE)]))
    begins, ends = np.zeros((n, length + 1), np.uint64), np.zeros((n, length + 1), np.uint64)
    for i in range(length):
        begins[:, i + 1] = begins[:, i] * _BASE + letters[:, i]
    ends[:, :length] = np.cumsum((letters * powers[length - 1 :: -1][:length])[:, ::-1], 1, dtype=np.uint64)[:, ::-1]
    return begins, ends, powers


def reduced_hashes(words: list[str], length: int, symbols: int) -> np.ndarray:
    """A hash of the reduced form of each of some equally long words."""
    values = mix(np.arange(1, symbols + 1, dtype=np.uint64))
    return mix(_hashes_around(values[_symbols(words, length, symbols)])[0][:, -1])


def altered_hashes(words: list[str], length: int, symbols: int) -> np.ndarray:
    """For each of some equally long words, the hashes of its reduced form and of all
    forms one edit from it; repeated ones stay."""
    values = mix(np.arange(1, symbols + 1, dtype=np.uint64))
    letters = values[_symbols(words, length, symbols)]
    begins, ends, powers = _hashes_around(letters)
    whole = begins[:, -1:]
    falling = powers[length - 1 :: -1][:length]
    deleted = begins[:, :length] * falling + ends[:, 1:]
    # Symbol by symbol: put it in place of each letter, and into each gap.
    replaced = [whole + (v - letters) * falling for v in values]
    gaps = powers[length :: -1][: length + 1]
    inserted = [begins * (gaps * _BASE) + v * gaps + ends for v in values]
    return mix(np.concatenate([whole, deleted, *replaced, *inserted], 1))


def _equally_long(words: list[str], symbols: int) -> Iterator[tuple[int, np.ndarray]]:
    """Lengths, and the places of some words of that length, few enough to alter at once."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, HELD_FORMS // (2 * (length + 1) * (symbols + 1)))
        for at in range(0, len(places), step):
            yield length, places[at : at + step]


def _sketch(keys: DataFrame) -> np.ndarray:
    """One bit for every value of the last ``SKETCH_BITS`` bits of ``key``, set where it
    occurs. Its size is fixed, however many keys there are."""
    place = F.col("key").bitwiseAND(F.lit((1 << SKETCH_BITS) - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    sketch = np.zeros((1 << SKETCH_BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = (row["row"] - 1) * ROW_BITS // 8
        sketch[at : at + ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return sketch


def _may_occur(keys: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    place = keys & np.uint64((1 << SKETCH_BITS) - 1)
    return (sketch[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def near_words(words: DataFrame, symbols: int | None = None) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character.

    ``words`` has one row per different ``word`` with its count ``n``. Each pair
    comes in both directions: ``word``, ``n``, ``near`` and ``near_n``. The number of
    symbols changes only how many pairs are looked at; by default it grows slowly
    with the vocabulary, so that few words share a reduced form.
    """
    if symbols is None:
        symbols = max(4, math.ceil(words.count() ** 0.2))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            keys = np.zeros(len(texts), np.uint64)
            for length, places in _equally_long(texts, symbols):
                keys[places] = reduced_hashes([texts[i] for i in places], length, symbols)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], names=["word", "n", "key"])

    reduced = words.select("word", "n").mapInArrow(reduce, "word string, n long, key long")
    vocabulary = stored(reduced.withColumn("id", F.xxhash64("word")), "reduced_words")
    # Most altered forms are no word's reduced form; they needn't be sent to the join.
    sketch = words.sparkSession.sparkContext.broadcast(_sketch(vocabulary.select("key")))

    def alter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("word").to_pylist(), batch.column("id").to_numpy()
            for length, places in _equally_long(texts, symbols):
                keys = altered_hashes([texts[i] for i in places], length, symbols)
                row, at = np.nonzero(_may_occur(keys, sketch.value))
                found = keys[row, at]
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(ids[places[row[new]]]), pa.array(found[new].view(np.int64))], names=["id", "key"])

    altered = vocabulary.select("word", "id").mapInArrow(alter, "id long, key long")
    others = vocabulary.select("key", F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = altered.join(others, "key").where("id != near_id").select("id", "near", "near_n")
    pairs = met.join(vocabulary.select("id", "word", "n"), "id").select("word", "n", "near", "near_n")
    return pairs.where(F.levenshtein("word", "near", 1) == 1)


def spelling_forms(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual spelling of every word.

    ``words`` has one row per different ``word`` with its count ``n``. ``n_near``
    counts the words one edit away. The most frequent of them, the first by code
    points among equals, is the word's ``form`` if it occurs at least ``times``
    times as often; ``form_n`` is its count. ``root`` is where following the forms
    ends, the word itself if it has none. An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = stored(words.select("word", "n"), "spelling_words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    joined = words.join(best, "word", "left")
    is_form = -F.col("best.n") >= times * F.col("n")
    forms = stored(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "spelling_forms",
    )
    # Counts grow along the forms by ``times`` at least, which bounds the way to the
    # root. Every step doubles the part of it that is known.
    longest = math.log(max(1, forms.agg(F.max("n")).first()[0] or 1), times)
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, times: int = 10, text_col: str = "text") -> DataFrame:
    """Every word of at least ``shortest`` letters that occurs ``fewest`` times or
    more in the texts, with its usual spelling.

    Columns as in ``spelling_forms``; those of ``docs`` other than the text play no
    part. Repeated documents count each, null and empty ones have no words, texts
    and words of any length are taken whole, and an empty table gives an empty result.
    """
    return spelling_forms(count_words(docs, shortest, text_col).where(F.col("n") >= fewest), times)
