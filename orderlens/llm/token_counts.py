"""Token counts of documents under a byte-level BPE vocabulary.

Counting needs no identifiers: a piece of text starts as one symbol per byte
and every merge removes one, so its token count is its length in bytes minus
the merges. Merges follow the vocabulary's ranks: a heap holds the adjacent
pairs by rank and position, a linked list the symbols still standing.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from orderlens.llm.frames import with_batch_columns

#: How byte-level BPE vocabularies split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Each worker remembers the counts of so many different words, and of as many pieces.
REMEMBERED = 1_000_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file:
    itself for visible Latin-1 characters, the next free one from 256 otherwise."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeCounter:
    """Counts the tokens of texts; built once per worker from a vocabulary file's JSON."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ids: dict[str, int] = _byte_symbols()
        self.ranks: dict[int, int] = {}
        self.wholes: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.wholes.append(ids.setdefault(left + right, len(ids)))
            self.ranks.setdefault(self.pair(ids[left], ids[right]), rank)
        self.special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.any_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        self.edge = regex.compile(r"^\s|\s$")
        self.known: dict[str, int] = {}
        self.words: dict[str, int] = {}

    @staticmethod
    def pair(left: int, right: int) -> int:
        return left << 20 | right

    def piece(self, piece: str) -> int:
        """Tokens of one piece: bytes minus merges."""
        symbols = list(piece.encode())
        n = count = len(symbols)
        if n == 1:
            return 1
        ranks, wholes = self.ranks, self.wholes
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        symbols.append(-1)  # no pair holds the end
        # A heap entry is rank * n + position of the pair's left symbol.
        heap = [ranks[p] * n + i for i, p in enumerate(map(self.pair, symbols, symbols[1:])) if p in ranks]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            left, j = symbols[i], after[i]
            if left < 0 or ranks.get(left << 20 | symbols[j]) != rank:
                continue  # one of the two has been merged since
            count -= 1
            symbols[i] = whole = wholes[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                rank = ranks.get(whole << 20 | symbols[k])
                if rank is not None:
                    heappush(heap, rank * n + i)
            h = before[i]
            if h >= 0:
                rank = ranks.get(symbols[h] << 20 | whole)
                if rank is not None:
                    heappush(heap, rank * n + h)
        return count

    def spaced(self, text: str) -> int:
        """Tokens of a stretch of text, piece by piece."""
        known, total = self.known, 0
        for piece in self.pieces.findall(text):
            n = known.get(piece)
            if n is None:
                n = self.piece(piece)
                if len(piece) < 100:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = n
            total += n
        return total

    def word(self, word: str) -> int | None:
        """Tokens of a word and the space before it; None if white space at its
        edge joins that space, so that the word can't be counted on its own."""
        if not word or self.edge.search(word) or word[0].isspace() or word[-1].isspace():
            return None
        n = self.spaced(" " + word)
        if len(word) < 100:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = n
        return n

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings. No piece reaches across a
        single space between two words, so words are looked up one by one."""
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace() or self.edge.search(first[-1]):
            return self.spaced(text)
        counts = list(map(self.words.get, rest))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    counts[i] = n = self.word(rest[i])
                    if n is None:
                        return self.spaced(text)
        return self.spaced(first) + sum(counts)

    def count(self, text: str | None) -> int:
        """Tokens of a text; each special string inside it is one token."""
        if not text:
            return 0
        if not any(s in text for s in self.special):
            return self.plain(text)
        parts = self.any_special.split(text)
        return sum(map(self.plain, parts)) + len(parts) - 1


_counters: dict[int, MergeCounter] = {}


def counter_for(definition: str) -> MergeCounter:
    """The worker's counter for a vocabulary, kept between tasks."""
    key = hash(definition)
    if key not in _counters:
        _counters.clear()
        _counters[key] = MergeCounter(definition)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every document.

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON, read once and
    sent to the tasks. A null text counts as empty and has no tokens. Other
    columns pass through, except those named like a new one.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        counter = counter_for(definition.value)
        texts = batch.column(batch.schema.names.index(text_col))
        n = np.fromiter((counter.count(x.as_py()) for x in texts), np.int64, len(texts))
        sizes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
        return [sizes, pa.array(n), pa.array(n > limit)]

    return with_batch_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", count)
