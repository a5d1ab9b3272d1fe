"""Packing of tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows. A document goes whole into
the open window it fills best. When none has room, the fullest is completed
with the document's first tokens and emitted. What is open at the end of the
partitions is merged, many partitions at a time, so only a few sequences need
padding however many partitions there are.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from orderlens.llm.frames import stored

WINDOW = 4096
OPEN_WINDOWS = 16
#: A window with at most so much room is emitted as it is instead of cutting a document.
MAX_ROOM = 16
#: Leftovers of so many partitions are merged by one task.
MERGED_PARTITIONS = 64
#: Each worker remembers the identifiers of so many different pieces of words.
REMEMBERED = 1_000_000
ID_BYTES = 4
#: ASCII white space, as part of a character class.
SPACES = r" \t-\r"
#: Visible characters up to U+017F. They need no normalisation but lower case, which
#: is one character for each except U+0130.
LATIN = [chr(c) for c in (*range(33, 127), *range(161, 384)) if c != 0x130]
#: The lower-case letters and the numbers among them, as parts of a character class.
LETTERS, NUMBERS = "a-zªµºß-öø-ÿĀ-ſ", "0-9²³¹¼-¾"
#: How vocabularies of this kind split words, and the same for lower-cased Latin words;
#: letters come first there, being the most frequent.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECES = re.compile(rf"[{LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d|[{NUMBERS}]|[^\s{LETTERS}{NUMBERS}]+")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers.

    For vocabularies that drop white space, where each word between spaces is
    encoded on its own. If the vocabulary lower-cases words and splits them by
    ``SPLIT``, Latin words are split here and their pieces encoded; all other words
    are left whole to the library. Different pieces are encoded once and then looked
    up, so a word in capitals or before a comma is not encoded again.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.array([end_id], "<u4").tobytes()
        self.known: dict[str, bytes] = {}
        spec, vocabulary = json.loads(definition), self.tokenizer.get_vocab()
        suffix, plain = _piece_suffix(spec), ""
        if suffix and all(c + suffix in vocabulary for c in pre_tokenizers.ByteLevel.alphabet()):
            # Special tokens are found before anything is split.
            special = {t["content"][0] for t in spec.get("added_tokens", [])}
            plain = re.escape("".join(c for c in LATIN if c not in special))
            # The last token of a piece, and no other, has the suffix.
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.bare = Tokenizer(self.tokenizer.model)
            self.bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
        self.other = re.compile(rf"[^{plain}{SPACES}]")
        self.whole = re.compile(rf"(?<![^{SPACES}])([^{SPACES}]*[^{plain}{SPACES}][^{SPACES}]*)")

    def split(self, text: str) -> list[str]:
        """The parts of a text that are encoded one by one."""
        if not self.other.search(text):
            return PIECES.findall(text.lower())
        parts = []
        for i, part in enumerate(self.whole.split(text)):
            if i % 2:
                parts.append(part)
            else:
                parts += PIECES.findall(part.lower())
        return parts

    def _learn(self, parts: set[str]) -> None:
        whole = list(filter(self.other.search, parts))
        found = self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        self.known.update(zip(whole, (np.array(e.ids, "<u4").tobytes() for e in found)))
        pieces = list(parts.difference(whole))
        if pieces:
            (found,) = self.bare.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = (ID_BYTES * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            ids = ids.tobytes()
            self.known.update(zip(pieces, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=True))

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        split = [self.split(t.decode()) for t in texts]
        missing = set(chain.from_iterable(split)).difference(self.known)
        if missing:
            if len(self.known) + len(missing) > REMEMBERED:
                self.known.clear()
                missing = set(chain.from_iterable(split))
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, parts)) + self.end for parts in split]


def _piece_suffix(spec: dict) -> str | None:
    """What the last token of a piece ends with, if the vocabulary lower-cases words
    and splits them by ``SPLIT``."""
    match spec:
        case {
            "normalizer": {"normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}}, {"type": "Lowercase"}]},
            "pre_tokenizer": {
                "pretokenizers": [
                    {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
                ]
            },
            "model": {"type": "BPE", "end_of_word_suffix": suffix},
        } if pattern == SPLIT:
            return suffix
    return None


_encoders: dict[tuple[int, int], WordEncoder] = {}


def encoder_for(definition: str, end_id: int) -> WordEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    key = (hash(definition), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition, end_id)
    return _encoders[key]


#: A piece: document id, first token, ids, tokens of the document.
Piece = tuple[object, int, bytes, int]


class Packer:
    """Open windows of one task; ``place`` returns the windows it completes."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.limit = window, open_windows
        self.open: list[tuple[int, list[Piece]]] = []  # room and pieces

    def place(self, doc_id: object, start: int, ids: bytes, total: int) -> list[list[Piece]]:
        done = []
        while ids:
            n = len(ids) // ID_BYTES
            if n >= self.window:
                take, at = self.window, None
            else:
                fits = [(room, i) for i, (room, _) in enumerate(self.open) if room >= n]
                if fits:
                    at = min(fits)[1]
                elif len(self.open) < self.limit:
                    self.open.append((self.window, []))
                    at = len(self.open) - 1
                else:
                    room, at = min((room, i) for i, (room, _) in enumerate(self.open))
                    if room <= MAX_ROOM:
                        done.append(self.open.pop(at)[1])
                        continue
                take = min(n, self.open[at][0])
            piece = (doc_id, start, ids[: take * ID_BYTES], total)
            start, ids = start + take, ids[take * ID_BYTES :]
            if at is None:
                done.append([piece])
                continue
            room, pieces = self.open[at]
            pieces.append(piece)
            if room == take:
                done.append(self.open.pop(at)[1])
            else:
                self.open[at] = (room - take, pieces)
        return done

    def rest(self) -> list[list[Piece]]:
        return [pieces for _, pieces in self.open]


class _Rows:
    """Pieces on their way out as Arrow batches."""

    def __init__(self, schema: pa.Schema, first_sequence: int):
        self.schema, self.sequence = schema, first_sequence
        self.columns: list[list] = [[] for _ in schema]

    def add(self, windows: list[list[Piece]], complete: bool) -> None:
        for pieces in windows:
            offset = 0
            for doc_id, start, ids, total in pieces:
                n = len(ids) // ID_BYTES
                for column, value in zip(self.columns, (doc_id, start, n, total, self.sequence, offset, ids, complete)):
                    column.append(value)
                offset += n
            self.sequence += 1

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(self.columns[0]) >= least:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(self.columns, self.schema)], schema=self.schema)
            self.columns = [[] for _ in self.schema]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = WINDOW,
    open_windows: int = OPEN_WINDOWS,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """One row per piece of a document in a sequence, with the piece's token ids.

    ``ids`` holds little-endian unsigned 32-bit integers. ``start`` counts the
    document's tokens before the piece, ``sequence_offset`` those before it in its
    sequence; ``doc_tokens`` includes the end token. A null or empty text is
    its end token alone. Repeated rows are packed one by one. An empty table
    gives no sequence.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType
    schema = T.StructType().add(id_col, id_type).add("start", "long").add("length", "long").add("doc_tokens", "long")
    schema = schema.add("sequence_id", "long").add("sequence_offset", "long").add("ids", "binary").add("complete", "boolean")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, rows = encoder_for(definition.value, end_id), Packer(window, open_windows), None
        for batch in batches:
            rows = rows or _Rows(_arrow(schema, batch.schema.field(0).type), TaskContext.get().partitionId() << 32)
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [x or b"" for x in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    rows.add(packer.place(doc_id, 0, ids, len(ids) // ID_BYTES), True)
                yield from rows.batches(1000)
        if rows:
            rows.add(packer.rest(), False)
            yield from rows.batches()

    def merge(group: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("sequence_id", "ascending"), ("sequence_offset", "ascending")])
        packer = Packer(window, 1)
        rows = _Rows(_arrow(schema, pieces.schema.field(0).type), (group[0].as_py() + (1 << 30)) << 32)
        for piece in zip(*(pieces[c].to_pylist() for c in (id_col, "start", "ids", "doc_tokens"))):
            rows.add(packer.place(*piece), True)
        rows.add(packer.rest(), True)
        return pa.Table.from_batches(rows.batches(), rows.schema)

    placed = stored(
        docs.select(id_col, F.col(text_col).cast("binary").alias("text")).mapInArrow(pack, schema), "packed_pieces"
    )
    task = F.shiftright("sequence_id", 32)
    merged = (
        placed.where(~F.col("complete"))
        .groupBy(F.floor(task / MERGED_PARTITIONS).alias("merged_tasks"))
        .applyInArrow(merge, schema)
    )
    return placed.where("complete").unionByName(merged).drop("complete")


def _arrow(schema: T.StructType, id_type: pa.DataType) -> pa.Schema:
    kinds = {"long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(f.name, id_type if i == 0 else kinds[f.dataType.simpleString()]) for i, f in enumerate(schema)])
