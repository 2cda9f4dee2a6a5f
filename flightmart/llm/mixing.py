"""Mixing sources to target weights: Pfair windows per block of a source, served earliest deadline first.

Every source's documents form blocks of about equal text. With target shares
``a`` (whole numbers, A in total) the ideal mix gives a source ``a`` blocks in
every A slots. Block k of a source may be served from the moment the ideal mix
starts it until the moment it has finished it; serving the open block with the
earliest deadline in every slot then keeps each source within one block of its
target at all times.

After each whole turn of A slots the ideal mix has served whole blocks only, so
turns are independent: a turn's order is worked out once and holds for every
turn with the same sources left. A source changes the turn at most twice (its
last, partly filled turn and its absence), so the whole timetable has at most
(2 * sources + 1) * A rows however many documents there are. A is the smallest
number of slots with which rounding to whole shares moves no source by more than
half a block over the whole mix, as far as the timetable's largest size allows.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from math import ceil, floor

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.shared import Workspace, ordered_scan
from flightmart.sources.feeds import read_table

BLOCK_CHARS = 65_536
TIMETABLE_ROWS = 500_000
TEMPERATURE = 0.5


def turn_order(blocks: Mapping[str, int], shares: Mapping[str, int]) -> list[tuple[str, int]]:
    """The order of one turn in which each source serves ``blocks`` (at most its share): (source, its k-th block)."""
    total = sum(blocks.values())
    leaving = Counter()
    for source, n in blocks.items():
        leaving[Fraction(n, shares[source])] += shares[source]
    ends = [Fraction(0), *sorted(leaving)]
    at, speeds, speed = [Fraction(0)], [], sum(shares[s] for s in blocks)
    for low, high in zip(ends, ends[1:]):  # the slots pass more slowly each time a source ends
        speeds.append(speed)
        at.append(at[-1] + speed * (high - low))
        speed -= leaving[high]

    windows = []
    for source, n in blocks.items():
        segment = 0
        edges = []
        for k in range(n + 1):
            moment = Fraction(k, shares[source])
            while ends[segment + 1] < moment:
                segment += 1
            edges.append(at[segment] + speeds[segment] * (moment - ends[segment]))
        windows += [(floor(edges[k]), ceil(edges[k + 1]), source, k) for k in range(n)]
    windows.sort(key=lambda w: w[0])
    order, open_blocks, i = [], [], 0
    for now in range(total):
        while i < len(windows) and windows[i][0] <= now:
            release, deadline, source, k = windows[i]
            heapq.heappush(open_blocks, (deadline, source, k))
            i += 1
        _, source, k = heapq.heappop(open_blocks)
        order.append((source, k))
    return order


def timetable(n_blocks: Mapping[str, int], shares: Mapping[str, int]) -> list[tuple[int, int, int, int, str, int, int]]:
    """Rows (first turn, turns, first slot, slots a turn, source, k, place): where a source's k-th block of a turn goes."""
    changes = {0}
    for s, n in n_blocks.items():
        changes |= {n // shares[s], -(-n // shares[s])}
    rows, slot = [], 0
    bounds = sorted(changes)
    for first, after in zip(bounds, bounds[1:]):
        blocks = {s: min(shares[s], n - first * shares[s]) for s, n in n_blocks.items() if n > first * shares[s]}
        order = turn_order(blocks, shares)
        rows += [(first, after - first, slot, len(order), s, k, place) for place, (s, k) in enumerate(order)]
        slot += (after - first) * len(order)
    return rows


def whole_shares(weights: Mapping[str, float], n_slots: int, max_rows: int = TIMETABLE_ROWS) -> dict[str, int]:
    """Target weights as whole shares, at least one for every source, in the smallest total that is true enough.

    That is the first total with which no source drifts from its weight by more
    than half a block over ``n_slots`` blocks. Where a timetable of ``max_rows``
    rows has no room for it, the truest total that fits is taken. More sources
    than fit there are an error: larger blocks make fewer slots.
    """
    if not weights:
        return {}
    target = np.array(list(weights.values()), dtype=float)
    target = target / target.sum() if target.sum() > 0 else np.full(len(target), 1 / len(target))
    most = max(n_slots, len(target)) if n_slots <= max_rows else max_rows // (2 * len(target) + 1)
    if most < len(target):
        raise ValueError(f"{len(target)} sources in {n_slots} blocks need a timetable of over {max_rows} rows; use larger blocks")
    best, least = None, np.inf
    step = max(1, 1_000_000 // len(target))
    for first in range(len(target), most + 1, step):
        totals = np.arange(first, min(first + step, most + 1))
        shares = np.maximum(1, np.rint(totals[:, None] * target))
        drift = np.abs(shares / shares.sum(axis=1, keepdims=True) - target).max(axis=1) * n_slots
        good = np.flatnonzero(drift <= 0.5)
        at = good[0] if len(good) else drift.argmin()
        if drift[at] < least:
            best, least = shares[at], drift[at]
        if len(good):
            break
    return {source: int(share) for source, share in zip(weights, best)}


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", block_chars: int = BLOCK_CHARS,
                temperature: float = TEMPERATURE, carry: list[str] | None = None) -> DataFrame:
    """Place every document in a mix that follows the sources' target weights from start to end.

    Returns id, ``source``, ``n_chars``, ``block`` (within the source), ``slot``
    (the block's turn in the mix), ``place`` (order within the slot) and the
    columns named in ``carry``. Sorted
    by slot and place, the text served so far from each source stays within one
    block of its target, as long as the source lasts; then the others share its
    part in proportion. No document is dropped or repeated.

    ``weights`` maps sources to target weights; sources it leaves out get the
    smallest weight given. Without it a source's weight is its size to the power
    ``temperature``, so that small sources are heard more often. Within a source
    the order is random but fixed by id. A document belongs to the block in
    which it starts; one longer than a block leaves the slots it covers empty.
    A null source is the source ''; a null text has length 0 and still gets a
    place. Repeated rows each get one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "mixing")
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("n_chars"),
        F.xxhash64(F.lit("mix"), id_col).alias("shuffled"),
        F.struct(F.lit(0), *(carry or [])).alias("carried"))
    scanned = work.save(ordered_scan(work, sized, ["source"], ["shuffled", "doc_id"], {"start": "n_chars"})
                        .withColumn("block", F.floor(F.col("start") / block_chars)), "blocks")
    sizes = {r["source"]: r for r in scanned.groupBy("source").agg(
        F.max("block").alias("last"), F.sum("n_chars").alias("chars")).collect()}
    if weights is None:
        targets = {s: max(1, r["chars"]) ** temperature for s, r in sizes.items()}
    else:
        targets = {s: weights.get(s, min(weights.values())) for s in sizes}
    n_blocks = {s: r["last"] + 1 for s, r in sizes.items()}
    whole = whole_shares(targets, sum(n_blocks.values()))
    plan = spark.createDataFrame(
        timetable(n_blocks, whole),
        "first_turn long, turns long, first_slot long, width long, source string, k long, position long")
    share = spark.createDataFrame(list(whole.items()), "source string, share long")
    # the timetable has at most TIMETABLE_ROWS rows, and the shares one for each source
    turns = (scanned.join(F.broadcast(share), "source")
             .withColumn("turn", F.floor(F.col("block") / F.col("share"))).withColumn("k", F.col("block") % F.col("share")))
    placed = turns.join(F.broadcast(plan), ["source", "k"]).where(
        (F.col("turn") >= F.col("first_turn")) & (F.col("turn") < F.col("first_turn") + F.col("turns")))
    return placed.select(
        F.col("doc_id").alias(id_col), "source", "n_chars", "block",
        (F.col("first_slot") + (F.col("turn") - F.col("first_turn")) * F.col("width") + F.col("position")).alias("slot"),
        F.col("rank").alias("place"), *[F.col("carried")[c].alias(c) for c in carry or []])


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """An order of all documents in which small sources are heard more often than their size alone would give."""
    return mix_sources(read_table(spark, tables, "documents"))
