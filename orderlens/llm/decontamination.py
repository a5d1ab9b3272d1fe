"""Finding and removing benchmark passages in documents.

Every benchmark item is split into windows of ten words. Their hashes are sent to
every task, which looks up the windows of its documents among them and compares
each hit word for word. A benchmark too large to be sent at once is taken in parts,
with one pass over the documents for each.

Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count
as a-z.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.frames import stored, with_batch_columns
from orderlens.llm.words import Block, blocks, window_hashes

WINDOW = 10
#: Bytes of benchmark text that are sent to the tasks at once.
SENT_BYTES = 4 << 20
#: Bits of a hash that the first, coarse look-up tells apart.
SIEVE_BITS = 20

BETWEEN = np.ones(256, bool)
BETWEEN[48:58] = BETWEEN[97:123] = BETWEEN[128:] = False

FOUND = "n_words long, n_hit long, items array<string>, passages array<struct<start: long, end: long>>"


@dataclass
class Windows:
    """Windows of equal length by hash, each with its first word and its item."""

    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    sieve: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The given hashes that occur here, by position, and where they stand."""
        at = np.flatnonzero(self.sieve[hashes & np.uint64(len(self.sieve) - 1)])
        left = np.searchsorted(self.hashes, hashes[at], "left")
        right = np.searchsorted(self.hashes, hashes[at], "right")
        return at[left < right], left[left < right], right[left < right]


def _windows(block: Block, length: int) -> dict[int, Windows]:
    """The windows of a block of items by their length; an item with fewer words
    than ``length`` is one window."""
    words, counts = block.hashes(), block.n_words
    found = {}
    for n in np.unique(np.minimum(counts[counts > 0], length)).tolist():
        held = np.where(np.minimum(counts, length) == n, counts - n + 1, 0)
        item = np.repeat(np.arange(len(counts)), held)
        first = np.arange(len(item)) - (np.cumsum(held) - held)[item] + block.first[:-1][item]
        hashes = window_hashes(words, n)[first]
        order = np.argsort(hashes, kind="stable")
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[hashes & np.uint64(len(sieve) - 1)] = True
        found[n] = Windows(hashes[order], first[order], item[order], sieve)
    return found


def _text(block: Block, first: int, n: int) -> list[bytes]:
    return [block.data[a:b].tobytes() for a, b in zip(block.starts[first : first + n], block.ends[first : first + n])]


class Benchmark:
    """Some benchmark items, ready to be looked up in documents."""

    def __init__(self, rows: list[tuple[str, str]], length: int):
        self.ids = [r[0] for r in rows]
        texts = pa.array([r[1] for r in rows], pa.string())
        self.block = next(blocks(texts, lower=True, size=1 << 40, between=BETWEEN))
        self.windows = _windows(self.block, length)

    def mark(self, docs: Block, edges: np.ndarray, items: list[set[str]]) -> None:
        """Add the items that occur in each document to ``items``, and to ``edges`` +1
        where an occurrence begins and -1 after its last word."""
        words, owner = docs.hashes(), docs.owners()
        for n, windows in self.windows.items():
            for at, left, right in zip(*(x.tolist() for x in windows.find(window_hashes(words, n)))):
                if owner[at] != owner[at + n - 1]:
                    continue
                text = _text(docs, at, n)
                same = {self.ids[windows.item[j]] for j in range(left, right) if _text(self.block, windows.first[j], n) == text}
                if same:
                    items[owner[at]] |= same
                    edges[at] += 1
                    edges[at + n] -= 1


_built: dict[str, Benchmark] = {}


def _benchmark(key: str, sent: Broadcast, length: int) -> Benchmark:
    """The worker's own copy of what was sent, kept between tasks."""
    if key not in _built:
        _built.clear()
        _built[key] = Benchmark(sent.value, length)
    return _built[key]


def _passages(docs: Block, hit: np.ndarray) -> list[list[dict[str, int]]]:
    """Byte ranges of the neighbouring hit words in each document."""
    owner = docs.owners()
    new_text = owner[1:] != owner[:-1]
    begins, ends = hit.copy(), hit.copy()
    begins[1:] &= ~hit[:-1] | new_text
    ends[:-1] &= ~hit[1:] | new_text
    found: list[list[dict[str, int]]] = [[] for _ in docs.n_words]
    for a, b in zip(np.flatnonzero(begins).tolist(), np.flatnonzero(ends).tolist()):
        base = docs.bounds[owner[a]]
        found[owner[a]].append({"start": docs.starts[a] - base, "end": docs.ends[b] - base})
    return found


def _with_part(docs: DataFrame, rows: list[tuple[str, str]], length: int, text_col: str, again: bool) -> DataFrame:
    """Look for some items; ``again`` adds to what earlier parts have found."""
    sent, key = docs.sparkSession.sparkContext.broadcast(rows), uuid.uuid4().hex

    def look(batch: pa.RecordBatch) -> list[pa.Array]:
        benchmark = _benchmark(key, sent, length)
        n_words, n_hit, all_items, all_passages = [], [], [], []
        for block in blocks(batch.column(text_col), lower=True, between=BETWEEN):
            edges = np.zeros(len(block.starts) + 1, np.int64)
            items: list[set[str]] = [set() for _ in block.n_words]
            if again:
                for i, known in enumerate(batch.column("items")[block.rows].to_pylist()):
                    items[i].update(known)
                for i, known in enumerate(batch.column("passages")[block.rows].to_pylist()):
                    for p in known:
                        edges[np.searchsorted(block.starts, block.bounds[i] + p["start"])] += 1
                        edges[np.searchsorted(block.ends, block.bounds[i] + p["end"]) + 1] -= 1
            benchmark.mark(block, edges, items)
            hit = np.cumsum(edges[:-1]) > 0
            hits_before = np.concatenate([[0], np.cumsum(hit)])
            n_words.append(block.n_words)
            n_hit.append(np.diff(hits_before[block.first]))
            all_items += [sorted(i) for i in items]
            all_passages += _passages(block, hit)
        counts = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (n_words, n_hit)]
        place = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return [*counts, pa.array(all_items, pa.list_(pa.string())), pa.array(all_passages, pa.list_(place))]

    return with_batch_columns(docs, FOUND, look)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, length: int = WINDOW, text_col: str = "text", id_col: str = "item_id", sent_bytes: int = SENT_BYTES
) -> DataFrame:
    """Add what each document shares with the items of ``benchmark``.

    ``n_words`` counts the document's words and ``n_hit`` those inside an occurring
    window. ``items`` lists the ids of the items with such windows, as sorted
    strings, and ``passages`` the byte ranges from the first to the last of
    neighbouring hit words.

    An item of fewer than ``length`` words is looked for as a whole. Null and empty
    texts have no words, in documents and items; a null item id counts as an empty
    string. Rows with the same item id count as one item. Without documents or
    items the result is empty or free of hits. Texts are searched whole, whatever
    their length. Other columns pass through, except those with the new names.
    """
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // sent_bytes
    for part in range(parts):
        # Each part is bounded, so the driver never holds a large benchmark.
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).distinct().collect()
        docs = _with_part(docs, [("", ""), *map(tuple, rows)], length, text_col, again=part > 0)
        if parts > 1:
            docs = stored(docs, "benchmark_passages")
    return docs


def remove_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, text_col: str = "text", **options) -> DataFrame:
    """Cut benchmark passages out of the texts, or drop every document that has one.

    Where something was cut, what stood before and after it stays as it was. The
    columns are those of ``docs``; a clean document is unchanged. Options are those
    of ``find_passages``.
    """
    held = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    found = find_passages(held, benchmark.withColumnRenamed(text_col, "text"), **options)
    if whole_documents:
        return found.where("n_hit = 0").select("row.*")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for text, passages in zip(batch.column("text").to_pylist(), batch.column("passages").to_pylist()):
            if passages:
                data, at, kept = text.encode(), 0, []
                for p in passages:
                    kept.append(data[at : p["start"]])
                    at = p["end"]
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
        return [pa.array(texts, pa.string())]

    cleaned = with_batch_columns(found.drop("items"), "text string", cut)
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
