"""Balanced sharding by label propagation.

Every document begins in a shard drawn by chance. In each round, the members of a
link ask for the shard that holds most of the others, and as many move as the shard's
quota and the places being vacated allow, those with the most to gain first. Full
shards are passed over, so a link too large for one shard gathers in few. Quotas have
some slack until the end, when sizes are evened out: documents without links go first,
then small links as a whole. The counts of any two shards then differ by one at most.
Built-in functions only; the driver sees counts by shard, never documents.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlens.llm.frames import stored

#: Requests for a shard are granted in lots: by gain, in steps of 8 times less, then by chance.
STEPS, PARTS = 8, 64
LOTS = STEPS * PARTS
#: How far a shard may go beyond its quota before sizes are evened out.
SLACK = 0.5
#: Rows that one task numbers at a time.
BLOCK_ROWS = 200_000


def _pick(values: list[int], index: Column) -> Column:
    """The value at a shard number, from a list with one entry per shard."""
    return F.element_at(F.array(*(F.lit(int(v)).cast("long") for v in values)), index + 1)


def _loads(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(i, 0) for i in range(shards)]


def grant_lots(requests: dict[tuple[int, int, int], int], room: list[int]) -> list[int]:
    """How many lots of requests each shard accepts.

    ``requests`` counts documents by present shard, wanted shard and lot. Places left
    by accepted documents count as room. Begins with all lots and takes away what
    doesn't fit, until nothing more has to be taken away.
    """
    shards = range(len(room))
    accepted = [LOTS for _ in shards]
    coming: list[dict[int, int]] = [defaultdict(int) for _ in shards]
    for (_, to, lot), n in requests.items():
        coming[to][lot] += n
    while True:
        leaving = [0 for _ in shards]
        for (at, to, lot), n in requests.items():
            leaving[at] += n if lot < accepted[to] else 0
        before = list(accepted)
        for to in shards:
            space = room[to] + leaving[to]
            taken = 0
            for lot in range(accepted[to]):
                taken += coming[to][lot]
                if taken > space:
                    accepted[to] = lot
                    break
        if accepted == before:
            return accepted


def _with_wishes(members: DataFrame, closed: list[int], seed: int) -> DataFrame:
    """Add the shard each member wants to move to, or null, and its lot.

    A link's goal is its fullest shard that isn't closed. A member goes there if it
    has more others of the link than its own shard, or as many where its own is closed;
    with several links, the one with the largest gain decides.
    """
    counts = members.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    open_n = F.when(~F.col("shard").isin(closed), F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard"))
    links = counts.groupBy("link").agg(
        F.max(open_n).alias("goal"), F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("held")
    )
    gain = F.col("goal.n") - F.element_at("held", F.col("shard")) + 1
    least = F.when(F.col("shard").isin(closed), 0).otherwise(1)
    wish = F.when((gain >= least) & (F.col("goal.shard") != F.col("shard")), F.struct(gain.alias("gain"), F.col("goal.shard").alias("shard")))
    wished = members.join(links, "link").select("row", "link", "first", "size", "shard", wish.alias("wish"))
    best = F.max("wish").over(Window.partitionBy("row"))
    step = STEPS - 1 - F.least(F.floor(F.log2(best["gain"] + 1) / 3), F.lit(STEPS - 1))
    return wished.withColumns({"wish": best["shard"], "lot": step * PARTS + F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(PARTS))})


def _pairs(members: DataFrame, *by: str) -> int:
    """Pairs of documents with a link in common, within each group of ``by``."""
    counts = members.groupBy("link", *by).agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("n"))
    return int(counts.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0) // 2


def propagate(members: DataFrame, quotas: list[int], least_moved: float = 0.001) -> tuple[DataFrame, list[int]]:
    """Move linked documents towards each other.

    ``members`` has one row for every link of a document: ``row``, ``link`` with its
    ``size``, ``shard`` and ``first``, true for one of them. Returns them with their last shard, and how
    many linked pairs were cut before each round and after the last; the number never
    rises. Ends when rounds move ``least_moved`` of the documents or fewer.
    """
    linked, pairs = members.where("first").count(), _pairs(members)
    cuts = [pairs - _pairs(members, "shard")]
    closed: set[int] = set()
    moved_since_opening = 0
    while cuts[-1] > 0:
        asked = stored(_with_wishes(members, sorted(closed), len(cuts)), "shard_wishes")
        found = asked.where("first").groupBy("shard", "wish", "lot").agg(F.count(F.lit(1)).alias("n")).collect()
        room = [int(q * (1 + SLACK)) for q in quotas]
        for r in found:
            room[r["shard"]] -= r["n"]
        requests = {(r["shard"], r["wish"], r["lot"]): r["n"] for r in found if r["wish"] is not None}
        accepted = grant_lots(requests, room)
        entered = [0 for _ in quotas]
        for (at, to, lot), n in requests.items():
            if lot < accepted[to]:
                entered[to] += n
                room[to] -= n
                room[at] += n
        moved = sum(entered)
        if moved:
            goes = F.col("wish").isNotNull() & (F.col("lot") < _pick(accepted, F.coalesce("wish", F.lit(0))))
            following = asked.select("row", "link", "first", "size", F.when(goes, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
            cut = pairs - _pairs(following, "shard")
            if cut >= cuts[-1]:
                break
            members, moved_since_opening = following, moved_since_opening + moved
            cuts.append(cut)
        full = {to for to, lots in enumerate(accepted) if lots < LOTS and (not entered[to] or room[to] <= quotas[to] // 50)}
        if moved <= least_moved * linked and not full:
            if moved_since_opening <= least_moved * linked or not closed:
                break
            # Places may have become free in the shards that were passed over.
            closed, moved_since_opening = set(), 0
        closed |= full
    return members, cuts


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents, keeping linked ones together.

    ``links`` has the columns ``doc_id`` and ``link``; documents with a ``link`` in
    common are neighbours, and a document may have several. A null id or link, and a
    link with a single document, join nothing. Slots count from 0 without gaps in
    each shard, and the sizes of any two shards differ by one document at most. A
    group too large for one shard is spread over several. Repeated rows get a slot
    each, an empty table gives an empty result, and all columns of ``docs`` pass
    through, except those with the new names.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = stored(docs.select(F.struct(*kept).alias("doc"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row")), "shard_rows")
    total = rows.count()
    quotas = [total // shards + (i < total % shards) for i in range(shards)]
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")
    pairs = links.where("link IS NOT NULL").select(F.col("doc_id").alias("id"), "link").distinct()
    shared = pairs.join(rows.select("id", "row"), "id")
    groups = shared.groupBy("link").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    first = F.row_number().over(Window.partitionBy("row").orderBy("link")) == 1
    members = stored(shared.join(groups, "link").select("row", "link", "size", start, first.alias("first")), "shard_members")
    members, _ = propagate(members, quotas)
    linked = members.where("first").select("row", "link", "size", F.col("shard").alias("chosen"))

    # Number each shard's documents in blocks of bounded size. Those that may best move
    # on come last: small links, side by side, then documents without any.
    blocks = 1 + total // BLOCK_ROWS
    small = F.col("size") < min(BLOCK_ROWS, max(3, quotas[-1] // 64))
    kind = F.when(F.col("size").isNull(), 2).when(small, 1).otherwise(0)
    block = kind * blocks + F.pmod(F.when(small, F.xxhash64("link")).otherwise(F.xxhash64("row")), F.lit(blocks))
    placed = rows.join(linked, "row", "left")
    placed = stored(placed.select("row", "doc", "link", F.coalesce("chosen", start).alias("shard"), block.alias("block")), "shard_start")
    sizes = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("skipped"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("link", "row")) - 1
    ranked = placed.withColumn("place", place).join(offsets, ["shard", "block"]).withColumn("rank", F.col("place") + F.col("skipped"))

    # What exceeds a quota goes, in order, to the free places of the other shards, the
    # emptiest first.
    loads = _loads(placed, shards)
    surplus, free = [0], [0]
    for load, quota in zip(loads, quotas):
        surplus.append(surplus[-1] + max(0, load - quota))
    taking = sorted(range(shards), key=lambda i: loads[i] - quotas[i])
    for i in taking:
        free.append(free[-1] + max(0, quotas[i] - loads[i]))
    moved = F.col("rank") - _pick(quotas, F.col("shard")) + _pick(surplus[:-1], F.col("shard"))
    turn = sum((F.when(F.col("moved") >= edge, 1).otherwise(0) for edge in free[1:-1]), F.lit(0))
    stays = F.col("rank") < _pick(quotas, F.col("shard"))
    goal = _pick(taking, F.col("turn")).cast("int")
    slot = _pick([loads[i] for i in taking], F.col("turn")) + F.col("moved") - _pick(free[:-1], F.col("turn"))
    return ranked.withColumn("moved", moved).withColumn("turn", turn).select(
        "doc.*", F.when(stays, F.col("shard")).otherwise(goal).alias("shard"), F.when(stays, F.col("rank")).otherwise(slot).alias("slot")
    )
