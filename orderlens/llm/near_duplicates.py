"""Groups of near duplicates by the Jaccard similarity of their word shingles.

Exact, without comparing all pairs:

1. Documents with the same set of shingles share one digest and go on as one.
2. Any two similar sets meet in the least quarter of their shingles, under any
   order common to all documents. Frequent shingles come last in that order, so
   a passage that many unrelated texts quote does not bring them together.
3. A cell collects the documents of all shingles that have the same least
   holder; every similar pair meets in one.
4. A small histogram of its shingle hashes bounds what a document can have in
   common with another. It splits a cell into groups outside of which none of
   their documents has a similar one. Only such groups have their texts sent,
   and a group that several cells found is searched once.
5. In each group, inverted lists count what a document shares with every other.
6. The links found are joined to connected groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from orderlens.llm.frames import stored
from orderlens.llm.words import Block, blocks, mix, shingles

WORDS = 5
#: Two documents are linked from this percentage of common shingles on.
PERCENT = 75
#: A shingle in more than this share of a task's documents counts as frequent.
FREQUENT = 1 / 1000
#: Shingles whose counts a task holds at a time.
HELD = 1_000_000
#: Postings that a task collects before it sends them on.
SENT = 300_000
#: Postings that one task groups at a time.
RANGE_POSTINGS = 250_000
#: A larger cell is searched in parts of about this many documents,
CELL_DOCUMENTS = 4_000
#: and this many shingles.
CELL_SHINGLES = 2_000_000


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes by document, ascending, and their n + 1 offsets."""
    values, first = shingles(block, WORDS)
    n = len(first) - 1
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(first))
    order = np.argsort(values)
    order = order[np.argsort(owner[order], kind="stable")]
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(n + 1))


def set_digests(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit digest per shingle set; zero for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return np.where(np.diff(first) > 0, mix(sums[first[1:]] - sums[first[:-1]]) | np.uint64(1), np.uint64(0))


def sketches(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A histogram of each set's hashes, two to four for each bucket.

    Buckets follow the leading bits, so adjacent ones add up to those of a set
    half the size. Two sets have no more in common than the sum of the smaller
    counts of each bucket. Hashes spread evenly, so that a byte holds a count.
    """
    sizes = np.diff(first)
    bits = np.maximum(np.log2(np.maximum(sizes, 1)).astype(np.int64) - 1, 3)
    cuts = np.concatenate([[0], np.cumsum(1 << bits)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    bucket = (values >> (64 - bits[owner]).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(cuts[owner] + bucket, minlength=cuts[-1]).astype(np.uint8)
    buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(counts)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _fingerprints(docs: DataFrame, id_type: str) -> DataFrame:
    """Rows of two kinds: each document's digest, set size and sketch, and the
    shingles that are frequent in a task with their count there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "digest", "n", "sketch"]
        held, counts, total, documents = [], [], 0, 0
        ids = pa.null()

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, at = np.unique(np.concatenate(held), return_inverse=True)
            return keys, np.bincount(at, weights=np.concatenate(counts), minlength=len(keys)).astype(np.int64)

        for batch in batches:
            ids = batch.column(0).type
            for block in blocks(batch.column(1), lower=True):
                values, first = shingle_sets(block)
                digests = set_digests(values, first)
                rows = batch.column(0)[block.rows.start : block.rows.stop]
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(digests.view(np.int64)), pa.array(np.diff(first)), sketches(values, first)], names=names
                )
                keys, n = np.unique(values, return_counts=True)
                held.append(keys)
                counts.append(n)
                total, documents = total + len(keys), documents + len(rows)
                if total > HELD:
                    keys, n = merged()
                    # Lossy counting: what is rare so far starts again from zero.
                    often = n > max(1, documents * FREQUENT / 4)
                    held, counts, total = [keys[often]], [n[often]], int(often.sum())
        if held:
            keys, n = merged()
            often = n > max(1, documents * FREQUENT / 2)
            # The count is negative to tell these rows from documents.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.nulls(int(often.sum()), ids),
                    pa.array(keys[often].view(np.int64)),
                    pa.array(-n[often]),
                    pa.nulls(int(often.sum()), pa.binary()),
                ],
                names=names,
            )

    return docs.mapInArrow(run, f"doc_id {id_type}, digest long, n long, sketch binary")


def _prefixes(values: np.ndarray, first: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many shingles of its set follow each one, itself included, in the
    common order; zero outside the prefix in which every similar set has one
    of its own."""
    n, sizes = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    late = np.zeros(len(values), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
        late = np.where(frequent[at] == values, counts[at], 0)
    length = sizes - -(-PERCENT * sizes // 100) + 1
    place = np.arange(len(values)) - first[owner]
    moved = np.unique(owner[late > 0])
    for d in moved:  # only documents with frequent shingles leave the hash order
        part = slice(first[d], first[d + 1])
        place[first[d] + np.lexsort((values[part], late[part]))] = np.arange(sizes[d])
    return np.where(place < length[owner], sizes[owner] - place, 0)


#: A posting: shingle (its range and 32 bits tell it apart well enough for
#: candidates), digest of the set, its size, and what follows the shingle.
POSTING = np.dtype([("shingle", "<u4"), ("digest", "<u8"), ("size", "<u4"), ("rest", "<u4")])


def _postings(docs: DataFrame, frequent: DataFrame, ranges: int) -> DataFrame:
    """The shingles of all prefixes, packed by range.

    Frequent shingles come one per row with their own name, since no single
    task could hold all their documents.
    """
    found = frequent.toArrow()
    keys, counts = found["shingle"].to_numpy().astype(np.int64).view(np.uint64), found["n"].to_numpy()
    order = np.argsort(keys)
    known = docs.sparkSession.sparkContext.broadcast((keys[order], counts[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = known.value
        done: set[int] = set()
        held: list[tuple[np.ndarray, ...]] = []

        def packed() -> pa.RecordBatch:
            values, digests, sizes, rest = (np.concatenate(x) for x in zip(*held))
            held.clear()
            spot = ((values >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            often = np.zeros(len(values), bool)
            if len(keys):
                often = keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values
            order = np.flatnonzero(~often)[np.argsort(spot[~often], kind="stable")]
            rows = np.empty(len(order), POSTING)
            for name, column in (("shingle", values), ("digest", digests), ("size", sizes), ("rest", rest)):
                rows[name] = column[order].astype(POSTING[name])
            names, starts = np.unique(spot[order], return_index=True)
            cuts, n = np.append(starts, len(order)), int(often.sum())
            nothing = [None] * len(names)
            return pa.RecordBatch.from_arrays(
                [
                    # Frequent shingles are only passed on, so any range will do.
                    pa.array(np.concatenate([names, np.arange(n) % ranges])),
                    pa.array([rows[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] + [None] * n, pa.binary()),
                    pa.array(nothing + values[often].view(np.int64).tolist(), pa.int64()),
                    pa.array(nothing + digests[often].view(np.int64).tolist(), pa.int64()),
                ],
                names=["spot", "postings", "shingle", "digest"],
            )

        for batch in batches:
            for block in blocks(batch.column(0), lower=True):
                values, first = shingle_sets(block)
                digests, sizes = set_digests(values, first), np.diff(first)
                fresh = np.array([d not in done and not done.add(d) for d in digests.tolist()], bool)
                rest = _prefixes(values, first, keys, counts) * np.repeat(fresh, sizes)
                mask = rest > 0
                held.append((values[mask], np.repeat(digests, sizes)[mask], np.repeat(sizes, sizes)[mask], rest[mask]))
                if sum(len(x[0]) for x in held) > SENT:
                    yield packed()
        if held:
            yield packed()

    return docs.select("text").mapInArrow(run, "spot long, postings binary, shingle long, digest long")


def _with_partner(shingle: np.ndarray, size: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Which holders of a shingle could be similar to another one of its holders.

    With this shingle as their first in common, two sets share at most the
    smaller ``rest``. That suffices for both if each one's ``reach`` covers the
    other's size, so it is enough to know, among the holders no larger than a
    set's reach, the farthest reach of another one.
    """
    reach = ((100 + PERCENT) * rest - PERCENT * size) // PERCENT
    order = np.lexsort((size, shingle))
    shingle, size, reach = shingle[order], size[order], reach[order]
    group = np.cumsum(np.concatenate([[0], shingle[1:] != shingle[:-1]])) if len(shingle) else np.zeros(0, np.int64)
    span = int(max(size.max(initial=0), reach.max(initial=0))) + 2
    # Each group has its own span of numbers, so running maxima start afresh.
    far = group * span + np.maximum(reach, 0) + 1
    best = np.maximum.accumulate(far)
    second = np.maximum.accumulate(np.minimum(far, np.concatenate([[0], best[:-1]])))
    last = np.searchsorted(group * span + size, group * span + np.maximum(reach, 0), "right") - 1
    other = np.where((size <= reach) & (best[last] == far), second[last], best[last])
    stays = np.zeros(len(order), bool)
    stays[order] = (last >= 0) & (other >= group * span + size + 1)
    return stays


def _range_cells(key: tuple, rows: pa.Table) -> pa.Table:
    """Within one range: each shingle's holders, and the least of them as their cell.

    A holder stays only if some other one could be similar to it with this
    shingle as their first in common. Frequent shingles pass through.
    """
    postings = np.frombuffer(b"".join(x for x in rows["postings"].to_pylist() if x), POSTING)
    postings = postings[np.lexsort((postings["digest"], postings["shingle"]))]
    shingle, digest = postings["shingle"], postings["digest"]
    # Several tasks may have sent the same set.
    new = np.ones(len(postings), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (digest[1:] != digest[:-1])
    postings, shingle, digest = postings[new], shingle[new], digest[new]
    stays = _with_partner(shingle, postings["size"].astype(np.int64), postings["rest"].astype(np.int64))
    shingle, digest = shingle[stays], digest[stays]
    starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]])) if len(shingle) else np.zeros(0, int)
    least = np.repeat(digest[starts], np.diff(np.append(starts, len(shingle))))
    pairs = np.unique(np.stack([digest, least], 1), axis=0).view(np.int64)
    often = rows.filter(pc.is_valid(rows["shingle"]))
    return pa.table(
        {
            "digest": np.concatenate([pairs[:, 0], often["digest"].to_numpy()]).astype(np.int64),
            "cell": pa.array(pairs[:, 1].tolist() + [None] * len(often), pa.int64()),
            "shingle": pa.array([None] * len(pairs) + often["shingle"].to_pylist(), pa.int64()),
        }
    )


def _possible_partners(sizes: np.ndarray, sketch: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """A search for the documents of a cell that could be similar to a given one by their sketches.

    Similar sets have sketches of the same length, or one of twice the other's.
    """
    lengths = np.array([len(x) for x in sketch])
    tables = {}
    for length in np.unique(lengths).tolist():
        same, twice = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        halved = [sketch[i].reshape(-1, 2).sum(1, dtype=np.int16) for i in twice]
        tables[length] = np.concatenate([same, twice]), np.array([*(sketch[i] for i in same), *halved], np.int16), len(same)

    def partners(i: int) -> np.ndarray:
        own, found = sketch[i], []
        others, counts, _ = tables[len(own)]
        found.append((others, np.minimum(counts, own).sum(1)))
        if len(own) // 2 in tables:
            others, counts, n = tables[len(own) // 2]
            found.append((others[:n], np.minimum(counts[:n], own.reshape(-1, 2).sum(1, dtype=np.int16)).sum(1)))
        return np.concatenate(
            [others[(100 * common >= PERCENT * (sizes[i] + sizes[others] - common)) & (others != i)] for others, common in found]
        )

    return partners


def could_link(sizes: np.ndarray, sketch: list[np.ndarray]) -> np.ndarray:
    """Which documents of a cell could be similar to another one by their sketches."""
    partners = _possible_partners(sizes, sketch)
    stays = np.zeros(len(sizes), bool)
    for i in range(len(sizes)):
        if not stays[i]:
            similar = partners(i)
            if len(similar):
                stays[similar] = stays[i] = True
    return stays


def possible_groups(sizes: np.ndarray, sketch: list[np.ndarray]) -> np.ndarray:
    """The group of each document of a cell; by their sketches, similar ones are in the same."""
    partners = _possible_partners(sizes, sketch)
    group, seen = np.full(len(sizes), -1), np.zeros(len(sizes), bool)
    for start in range(len(sizes)):
        waiting = [] if seen[start] else [start]
        seen[start] = True
        while waiting:
            i = waiting.pop()
            group[i] = start
            similar = partners(i)
            fresh = similar[~seen[similar]]
            seen[fresh] = True
            waiting += fresh.tolist()
    return group


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches sorted by ``cell``, cut only between cells."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch["cell"].to_numpy()
        start = int(np.searchsorted(cells, cells[-1]))
        if start or (held and held[-1]["cell"][-1].as_py() != cells[-1]):
            yield pa.Table.from_batches([*held, batch[:start]])
            held = []
        held.append(batch[start:])
    if held:
        yield pa.Table.from_batches(held)


def _by_cell(part: pa.Table) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
    """The rows, set sizes and sketches of each cell."""
    cells, sizes = part["cell"].to_numpy(), part["n"].to_numpy()
    sketch = [np.frombuffer(x, np.uint8) for x in part["sketch"].to_pylist()]
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    for a, b in zip(starts, [*starts[1:], len(cells)]):
        yield slice(a, b), sizes[a:b], sketch[a:b]


def _likely_members(rows: DataFrame) -> DataFrame:
    """The groups of documents that could be similar, as (cell, digest) pairs with
    cells of their own: the same group has the same one wherever it was found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_cells(batches):
            digests = part["digest"].to_numpy()
            for rows, sizes, sketch in _by_cell(part):
                _, group, n = np.unique(possible_groups(sizes, sketch), return_inverse=True, return_counts=True)
                names = np.zeros(len(n), np.uint64)
                np.add.at(names, group, mix(digests[rows].view(np.uint64)))
                stays = n[group] > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[group][stays].view(np.int64)), pa.array(digests[rows][stays])], names=["cell", "digest"]
                )

    rows = rows.select("cell", "digest", "n", "sketch").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInArrow(run, "cell long, digest long").distinct()


def _without_strangers(rows: DataFrame, cell_documents: int) -> DataFrame:
    """The (cell, digest) pairs of large cells whose documents could be similar to another one there.

    A task compares the sketches of two parts of a cell, each of about ``cell_documents``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_cells(batches):
            stays = np.concatenate([could_link(sizes, sketch) for _, sizes, sketch in _by_cell(part)])
            kept = part.select(["whole", "digest"]).rename_columns(["cell", "digest"])
            yield from kept.filter(pa.array(stays)).to_batches()

    parts = F.ceil(F.col("members") / cell_documents)
    rows = rows.select("*", parts.alias("parts"), F.pmod(F.xxhash64("digest"), parts).alias("part"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pair = F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.select(pair.alias("cell"), F.col("cell").alias("whole"), "digest", "n", "sketch")
    found = rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "cell long, digest long")
    return found.distinct()


class CellIndex:
    """Inverted lists of the documents of one cell."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values = values[order]
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        lengths = np.diff(np.append(starts, len(values)))
        self.postings = owner[order]
        self.starts, self.lengths = starts, lengths
        number = np.empty(len(values), np.int32)
        number[order] = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)
        #: Per document, its lists that hold others too.
        shared = lengths[number] > 1
        cuts = np.concatenate([[0], np.cumsum(shared)])[np.concatenate([[0], np.cumsum(self.sizes)])]
        self.lists, self.cuts = number[shared], cuts

    def search(self, document: int) -> np.ndarray:
        """All documents similar to the given one."""
        size = self.sizes[document]
        lists = self.lists[self.cuts[document] : self.cuts[document + 1]]
        if 100 * len(lists) < PERCENT * size:
            return np.zeros(0, np.int64)
        lengths = self.lengths[lists]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(self.starts[lists] - ends + lengths, lengths)
        common = np.bincount(self.postings[at], minlength=len(self.sizes))
        similar = 100 * common >= PERCENT * (size + self.sizes - common)
        similar[document] = False
        return np.flatnonzero(similar)


def cell_groups(sets: list[np.ndarray], asked: list[int] | None = None) -> list[int]:
    """The least member of each document's group of linked documents.

    A link between two groups is found from either side, so the largest group
    never has to search: one search settles a cell of copies. ``asked`` limits
    the searches to these documents.
    """
    group, members = np.arange(len(sets)), np.ones(len(sets), np.int64)
    index = CellIndex(sets)
    waiting = list(range(len(sets))) if asked is None else asked
    largest = 0
    while waiting:
        passed = []
        for document in waiting:
            if asked is None and group[document] == largest and members[largest] > 1:
                passed.append(document)
                continue
            met = np.unique(group[np.append(index.search(document), document)])
            if len(met) > 1:
                # A group is named after its least member.
                group[np.isin(group, met)] = met[0]
                members[met[0]] = members[met].sum()
                members[met[1:]] = 0
                if members[met[0]] > members[largest]:
                    largest = met[0]
        # Another group may have become the largest since these were passed over.
        waiting = [d for d in passed if group[d] != largest]
    return group.tolist()


def _cell_links(rows: DataFrame) -> DataFrame:
    """Links within cells: (digest, least digest of its group there).

    ``rows`` are sorted by ``cell`` and ``part`` in each partition. If a part
    has rows marked ``asks``, only those search.
    """

    def links(keys: list, digests: list, asks: list, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        start = 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[start]:
                asked = [i for i in range(end - start) if asks[start + i]] or None
                if end - start > 1:
                    for i, root in enumerate(cell_groups(sets[start:end], asked)):
                        if digests[start + i] != digests[start + root]:
                            yield digests[start + i], digests[start + root]
                start = end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, digests, asks, sets = [], [], [], []

        def out(n: int) -> pa.RecordBatch:
            found = list(links(keys[:n], digests[:n], asks[:n], sets[:n]))
            for x in (keys, digests, asks, sets):
                del x[:n]
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            for block in blocks(batch.column(4), lower=True):
                values, first = shingle_sets(block)
                sets += [values[a:b] for a, b in zip(first[:-1], first[1:])]
            keys += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            digests += batch.column(2).to_pylist()
            asks += batch.column(3).to_pylist()
            # The last part may go on in the next batch.
            whole = next((i + 1 for i in range(len(keys) - 2, -1, -1) if keys[i] != keys[-1]), 0)
            if whole:
                yield out(whole)
        if keys:
            yield out(len(keys))

    rows = rows.select("cell", "part", "digest", "asks", "text").repartition("cell", "part").sortWithinPartitions("cell", "part", "digest")
    return rows.mapInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node: the least node of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, on to the least neighbour it knows.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a != b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")


def near_duplicate_groups(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", cell_documents: int = CELL_DOCUMENTS
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Shingles are five words with A-Z in lower case; a shorter text is one
    shingle. Documents whose sets have a Jaccard similarity of 0.75 or more are
    linked, and ``component_id`` is the smallest id reachable by links. A text
    without words, or null, has no shingles and stays alone. Repeated rows
    belong together; a null id is never a component's id unless it is alone.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(_fingerprints(docs, docs.schema["doc_id"].dataType.simpleString()), "shingle_sets")
    sets = rows.where("n >= 0")
    size = sets.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("shingles"), F.count(F.lit(1)).alias("documents")).first()
    frequent = (
        rows.where("n < 0").groupBy(F.col("digest").alias("shingle")).agg((-F.sum("n")).alias("n"))
        .where(F.col("n") > max(2.0, size["documents"] * FREQUENT))
    )
    ranges = 1 + size["shingles"] // 4 // RANGE_POSTINGS
    met = stored(
        _postings(docs, frequent, ranges).groupBy("spot").applyInArrow(_range_cells, "digest long, cell long, shingle long"),
        "shingle_holders",
    )
    often = met.where("shingle IS NOT NULL").select("shingle", "digest")
    holders = often.groupBy("shingle").agg(F.min("digest").alias("cell"))
    rare = met.where("shingle IS NULL").select("digest", "cell")
    cells = stored(rare.unionByName(often.join(holders, "shingle").select("digest", "cell")).distinct(), "shingle_cells")

    # One document stands for all with the same set.
    first = sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    drawn = sets.where("n > 0").groupBy("digest").agg(F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch"))

    def sketched(cells: DataFrame) -> DataFrame:
        return cells.select("digest", "cell", "members").join(drawn.hint("merge"), "digest")

    members = F.count(F.lit(1)).alias("members")
    large = F.col("members") > cell_documents
    met = cells.join(cells.groupBy("cell").agg(members).where("members > 1"), "cell")
    groups = _likely_members(sketched(met.where(~large)))
    if not met.where(large).isEmpty():
        related = stored(_without_strangers(sketched(met.where(large)), cell_documents), "shingle_cells")
        met = related.join(related.groupBy("cell").agg(members), "cell")
        groups = groups.unionByName(_likely_members(sketched(met.where(~large)))).distinct()
        groups = groups.unionByName(met.where(large).select("cell", "digest"))
    groups = stored(groups, "shingle_groups")
    sizes = groups.join(drawn.select("digest", "n").hint("merge"), "digest").groupBy("cell").agg(members, F.sum("n").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("members") / cell_documents, F.col("shingles") / CELL_SHINGLES))
    placed = groups.join(sizes, "cell").select("digest", "cell", parts.alias("parts"), F.pmod(F.xxhash64("digest"), parts).alias("part"))

    wanted = placed.groupBy("digest").agg(F.collect_list(F.struct("cell", "part", "parts")).alias("places")).join(first, "digest")
    texts = docs.join(wanted.hint("merge"), "doc_id").select("digest", "text", F.explode("places").alias("place"))
    members = texts.select("digest", "text", "place.*")
    links = stored(_cell_links(members.withColumn("asks", F.lit(False))), "shingle_links")
    if not placed.where("parts > 1").isEmpty():
        links = _across_parts(members.where("parts > 1"), links)
    roots = connected(links)
    named = sets.join(roots, F.col("digest") == F.col("node"), "left").withColumn(
        "root", F.when(F.col("n") > 0, F.coalesce("root", "digest"))
    )
    smallest = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _across_parts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Links between the parts of large cells.

    First one document of each cell is searched in all its parts, which joins
    the copies of one text. Then all documents outside their cell's largest
    group are searched in all parts; no link between two groups lacks such an
    end. The searching documents of a cell are split into blocks, so that a task
    compares one block with one part, both of about the same size.
    """
    names = members.select("cell", "digest", "parts")
    room = names.groupBy("cell").agg((F.count(F.lit(1)) / F.max("parts")).alias("room"))

    def searched(asking: DataFrame) -> DataFrame:
        blocks = F.ceil(F.count(F.lit(1)) / F.max("room"))
        sizes = asking.join(room, "cell").groupBy("cell").agg(blocks.alias("blocks"))
        block = F.pmod(F.xxhash64("digest"), F.col("blocks"))
        asking = asking.join(sizes, "cell").select("cell", "digest", block.alias("own"))
        met = members.join(sizes, "cell").join(asking, ["cell", "digest"], "left")
        asked = met.where("own IS NOT NULL").withColumn("block", F.col("own"))
        asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        # Documents of other blocks are found in their own parts.
        rest = met.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        rest = rest.where("own IS NULL OR own != block")
        pair = (F.col("block") * F.col("parts") + F.col("part")).alias("part")
        asked, rest = (
            rows.select("cell", pair, "digest", F.lit(asks).alias("asks"), "text") for rows, asks in ((asked, True), (rest, False))
        )
        return _cell_links(asked.unionByName(rest))

    centres = names.groupBy("cell").agg(F.min("digest").alias("digest"))
    links = stored(links.unionByName(searched(centres)), "shingle_links")
    grouped = names.join(connected(links), F.col("digest") == F.col("node"), "left").withColumn("root", F.coalesce("root", "digest"))
    counts = grouped.groupBy("cell", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("cell").agg(F.max(F.struct("n", "root")).alias("top")).select("cell", F.col("top.root").alias("root"))
    outside = stored(grouped.join(largest, ["cell", "root"], "left_anti").select("cell", "digest"), "shingle_outside")
    if outside.isEmpty():
        return links
    return stored(links.unionByName(searched(outside)), "shingle_links")
