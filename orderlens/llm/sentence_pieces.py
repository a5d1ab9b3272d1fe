"""SentencePiece encoding and decoding of whole documents.

Different words are encoded once per worker and then looked up. Words of equal
length advance together through a Viterbi search over their characters: hashes
of all substrings are probed in the sorted piece keys, and for every position
the best piece that can end there is stored with its backpointer.

In a BPE vocabulary the best segmentation is the one its merges lead to. A
piece may therefore follow another only if merging would have left the border
between them standing, which ``Vocabulary.stands`` decides from how both pieces
were merged. Exactly one segmentation passes, the library's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from orderlens.llm.frames import with_batch_columns

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1 << 40)
#: Most substrings are no piece, which the first bits of their hashes tell.
SIEVE_SHIFT = np.uint64(64 - 19)
#: Characters in one matrix of equally long words.
MATRIX = 200_000
#: Longer words are searched in stretches of this length that overlap.
STRETCH, OVERLAP = 512, 128
#: Bytes that each worker may use to remember the pieces of words.
REMEMBERED_BYTES = 256 << 20
#: What a remembered word takes besides its characters and ids.
ENTRY_BYTES = 220


def _code_points(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length).astype(np.uint64) + np.uint64(1)


class Vocabulary:
    """Pieces of a BPE model by substring hash, with rank and last merge.

    A piece's rank is its place in merge order; single characters have rank -1
    since they are there from the start.
    """

    def __init__(self, model: bytes):
        spp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = n = spp.vocab_size()
        names = [spp.id_to_piece(i) for i in range(n)]
        self.byte_ids = np.array([spp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        own = [i for i in range(n) if not (spp.is_byte(i) or spp.is_control(i) or spp.is_unknown(i) or spp.is_unused(i))]
        if any(SPACE in names[i].lstrip(SPACE) for i in own):
            raise ValueError("pieces that hold a space after a letter are not supported")
        self.outputs = [b""] * n
        for i in own:
            self.outputs[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.outputs[i] = bytes([b])
        self.longest = max(len(names[i]) for i in own)
        self.powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(2 * self.longest + 1, BASE)]))
        self.lengths = np.ones(n, np.int64)
        self.hashes = np.zeros(n, np.uint64)
        by_length: dict[int, list[int]] = {}
        for i in own:
            by_length.setdefault(len(names[i]), []).append(i)
        for length, ids in by_length.items():
            codes = _code_points([names[i] for i in ids], length)
            self.hashes[ids] = (codes * self.powers[length - 1 :: -1][:length] if length > 1 else codes).sum(1, dtype=np.uint64)
            self.lengths[ids] = length
        order = np.array(own)[np.argsort(self.hashes[own])]
        self.keys, self.ids = self.hashes[order], order
        self.sieve = np.zeros(1 << (64 - int(SIEVE_SHIFT)), bool)
        self.sieve[self.keys >> SIEVE_SHIFT] = True
        merged = sorted((i for i in own if len(names[i]) > 1), key=lambda i: (-spp.get_score(i), i))
        self.rank = np.full(n, -1, np.int64)
        self.rank[merged] = np.arange(len(merged))
        self.left, self.right = np.arange(n), np.arange(n)
        self._find_merges(names, merged)

    def _find_merges(self, names: list[str], merged: list[int]) -> None:
        """The two pieces that each piece is merged from: as its parts came
        before it, they are the split whose border stands until the end."""
        ids = {names[i]: i for i in self.ids}
        for i in merged:
            parts = [ids.get(c, -1) for c in names[i]]
            while len(parts) > 2:
                found = [(self.rank[w], k, w) for k in range(len(parts) - 1) if (w := ids.get(names[parts[k]] + names[parts[k + 1]], -1)) >= 0 and w != i]
                if not found:
                    break
                _, k, whole = min(found)
                parts[k : k + 2] = [whole]
            if len(parts) == 2:
                self.left[i], self.right[i] = parts
            else:
                self.rank[i] = NEVER  # merging never arrives at this piece

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids by hash, -1 where there is none."""
        ids = np.full(hashes.shape, -1)
        maybe = np.nonzero(self.sieve[hashes >> SIEVE_SHIFT])
        hashes = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        ids[maybe] = np.where(self.keys[at] == hashes, self.ids[at], -1)
        return ids

    def stands(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the border between two neighbouring pieces survives merging.

        Goes back in time: undoes the later of the two merges beside the border
        and asks each time whether the pair then next to each other would have
        been merged before either was merged otherwise.
        """
        result = np.ones(len(left), bool)
        at = np.arange(len(left))
        left_until, right_until = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(at):
            joined = self.find(self.hashes[left] * self.powers[self.lengths[right]] + self.hashes[right])
            rank = np.where(joined >= 0, self.rank[joined], NEVER)
            # Of equal merges the leftmost goes first.
            broken = (rank < left_until) & (rank <= right_until) & (rank < NEVER)
            result[at[broken]] = False
            undo_left = self.rank[left] > self.rank[right]
            going = ~broken & (undo_left | (self.rank[right] >= 0))
            left_until = np.where(undo_left, self.rank[left], left_until)[going]
            right_until = np.where(undo_left, right_until, self.rank[right])[going]
            left, right = np.where(undo_left, self.right[left], left)[going], np.where(undo_left, right, self.left[right])[going]
            at = at[going]
        return result

    def _search(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of equally long words with the place where each ends, and where each
        word's pieces begin. A character without a piece is piece -1."""
        codes = _code_points(words, length)
        n, reach = len(words), min(self.longest, length)
        sums = np.zeros((n, length + 1), np.uint64)
        for j in range(length):
            sums[:, j + 1] = sums[:, j] * BASE + codes[:, j]
        # found[w, j, k]: the piece of k + 1 characters that ends before j.
        found = np.full((n, length + 1, reach), -1, np.int64)
        for k in range(1, reach + 1):
            found[:, k:, k - 1] = self.find(sums[:, k:] - sums[:, : length + 1 - k] * self.powers[k])
        found[(found >= 0) & (self.rank[found] == NEVER)] = -1
        # A character without a piece stands alone, as its bytes; size marks it.
        last = np.full((n, length + 1), -1, np.int64)
        back = np.ones((n, length + 1), np.int64)
        for j in range(1, length + 1):
            options = found[:, j, : min(j, reach)]
            word, k = np.nonzero(options >= 0)
            piece, before = options[word, k], last[word, j - k - 1]
            fits = np.ones(len(word), bool)
            inner = np.flatnonzero(before >= 0)
            fits[inner] = self.stands(before[inner], piece[inner])
            best = np.zeros(n, np.int64)
            np.maximum.at(best, word[fits], k[fits] + 1)
            known = best > 0
            back[known, j] = best[known]
            last[known, j] = options[known, best[known] - 1]
        # Follow the backpointers of all words at once.
        starts = np.full(n, length)
        steps = []
        while (live := starts > 0).any():
            at = np.flatnonzero(live)
            steps.append((at, last[at, starts[at]], starts[at]))
            starts[at] -= back[at, starts[at]]
        word, piece, end = (np.concatenate(x)[::-1] for x in zip(*steps))
        order = np.argsort(word, kind="stable")
        word, piece, end = word[order], piece[order].astype("<i4"), end[order]
        return piece, end, np.searchsorted(word, np.arange(n + 1))

    def _search_long(self, word: str) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of a long word and where they end, searched in overlapping stretches.

        Whether a border stands depends on the two pieces beside it alone. So where
        two stretches share a piece, the pieces of one up to it and those of the
        other after it make up the only segmentation of both.
        """
        length, overlap = STRETCH, OVERLAP
        while length < len(word):
            if found := self._search_stretches(word, length, overlap):
                return found
            length, overlap = 4 * length, 4 * overlap
        pieces, ends, _ = self._search([word], len(word))
        return pieces, ends

    def _search_stretches(self, word: str, length: int, overlap: int) -> tuple[np.ndarray, np.ndarray] | None:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        start, rows = 0, MATRIX // length
        while not parts or parts[-1][1][-1] < len(word):
            group = [i for k in range(rows) if (i := start + k * (length - overlap)) + length <= len(word)] or [start]
            pieces, ends, cuts = self._search([word[i : i + length] for i in group], min(length, len(word) - start))
            for i, a, b in zip(group, cuts[:-1], cuts[1:]):
                new = pieces[a:b], ends[a:b] + i
                if parts:
                    # A piece is told by its end and the end of the one before.
                    before = parts[-1][1]
                    _, left, right = np.intersect1d(before, new[1], return_indices=True)
                    shared = np.flatnonzero((np.diff(left) == 1) & (np.diff(right) == 1)) + 1
                    if not len(shared):
                        # Repeated characters are merged in steps from the first one on:
                        # begin again at a border, with few stretches.
                        start, rows = int(before[max(0, np.searchsorted(before, i, "right") - 1)]), 1
                        if start >= i:
                            return None
                        break
                    parts[-1] = tuple(x[: left[shared[0]] + 1] for x in parts[-1])
                    new = tuple(x[right[shared[0]] + 1 :] for x in new)
                    if not len(new[0]):
                        return None
                parts.append(new)
            else:
                start, rows = group[-1] + length - overlap, min(2 * rows, MATRIX // length)
        pieces, ends = (np.concatenate(x) for x in zip(*parts))
        return pieces, ends

    def segment(self, words: list[str], length: int) -> list[bytes]:
        """Piece ids of equally long words, as little-endian 32-bit integers."""
        if length > STRETCH:
            found = [self._search_long(w) for w in words]
            return [self._with_bytes(w, *f) if f[0].min() < 0 else f[0].tobytes() for w, f in zip(words, found)]
        pieces, ends, cuts = self._search(words, length)
        ids = pieces.tobytes()
        out = [ids[a:b] for a, b in zip((4 * cuts[:-1]).tolist(), (4 * cuts[1:]).tolist())]
        for i in np.unique(np.searchsorted(cuts, np.flatnonzero(pieces < 0), "right") - 1).tolist():
            part = slice(cuts[i], cuts[i + 1])
            out[i] = self._with_bytes(words[i], pieces[part], ends[part])
        return out

    def _with_bytes(self, word: str, pieces: np.ndarray, ends: np.ndarray) -> bytes:
        """Piece ids, with the pieces of its bytes for each character without a piece."""
        ids: list[int] = []
        for piece, end in zip(pieces.tolist(), ends.tolist()):
            ids += [piece] if piece >= 0 else self.byte_ids[list(word[end - 1].encode())].tolist()
        return np.array(ids, "<i4").tobytes()


class PieceCodec:
    """Encodes and decodes texts; built once per worker."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0

    @staticmethod
    def words(text: str) -> list[str]:
        """The text's words, each standing for itself with one space before it;
        further spaces belong to the word they precede. The character that stands
        for a space in the pieces is read as one."""
        words, spaces = [], ""
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return parts
        for part in parts[:-1]:
            if part:
                words.append(spaces + part)
                spaces = ""
            else:
                spaces += SPACE
        return [*words, spaces + parts[-1]]

    def _learn(self, words: set[str]) -> None:
        """Find the pieces of all ``words`` not yet known. Once half of the memory is
        full, only words that come again are taken over from it."""
        missing = words.difference(self.known)
        if self.known_bytes > REMEMBERED_BYTES // 2:
            self.older, self.known, self.known_bytes, missing = self.known, {}, 0, words
        found = {w: self.older[w] for w in missing if w in self.older}
        by_length: dict[int, list[str]] = {}
        for word in missing.difference(found):
            by_length.setdefault(len(word) + 1, []).append(word)
        for length, group in by_length.items():
            step = max(1, MATRIX // length)
            for at in range(0, len(group), step):
                part = group[at : at + step]
                found.update(zip(part, self.vocabulary.segment([SPACE + w for w in part], length)))
        self.known.update(found)
        self.known_bytes += sum(ENTRY_BYTES + 4 * len(w) + len(ids) for w, ids in found.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.words(t) if t else [] for t in texts]
        self._learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        pieces = map(self.vocabulary.outputs.__getitem__, np.frombuffer(ids, "<i4").tolist())
        return b"".join(pieces).decode("utf-8", "replace")[1:]


_codecs: dict[int, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """The worker's codec for a model, kept between tasks."""
    key = hash(model)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def _slices(column: pa.Array, size: int = 500) -> Iterator[list]:
    for at in range(0, len(column), size):
        yield column.slice(at, size).to_pylist()


def _broadcast(docs: DataFrame, model_file: str) -> Broadcast:
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", decoded_col: str | None = None) -> DataFrame:
    """Add ``piece_ids``, little-endian 32-bit integers in one binary value.

    With ``decoded_col``, a column of that name gets the text these ids stand for.

    A null or empty text has no pieces. Characters without a piece become the
    pieces of their bytes. The character U+2581 is encoded as a space, which is what
    decoding gives for it. Long texts and long words are encoded whole, repeated
    rows each, and an empty table gives an empty result. Other columns pass through,
    except those with the new names.
    """
    model = _broadcast(docs, model_file)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = codec_for(model.value)
        ids, texts = [], []
        for part in _slices(batch.column(text_col)):
            coded = codec.encode(part)
            ids.append(pa.array(coded, pa.binary()))
            if decoded_col:
                texts.append(pa.array(map(codec.decode, coded), pa.string()))
        return [pa.concat_arrays(ids or [pa.array([], pa.binary())])] + (
            [pa.concat_arrays(texts or [pa.array([], pa.string())])] if decoded_col else []
        )

    return with_batch_columns(docs, "piece_ids binary" + (f", {decoded_col} string" if decoded_col else ""), encode)


def decode_pieces(docs: DataFrame, model_file: str, text_col: str = "decoded") -> DataFrame:
    """Add the text that ``piece_ids`` stand for; null or no pieces give an empty text."""
    model = _broadcast(docs, model_file)

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = codec_for(model.value)
        return [pa.array([codec.decode(ids or b"") for part in _slices(batch.column("piece_ids")) for ids in part], pa.string())]

    return with_batch_columns(docs, f"{text_col} string", decode)
