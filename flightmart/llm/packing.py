"""Packing documents into training sequences as a cutting-stock problem, solved by column generation.

Documents longer than a sequence are cut into full sequences and a rest. The
rests are counted by length class, which leaves a table of fixed size. A linear
program over patterns (which classes fill one sequence) is solved by adding one
pattern at a time: the program's prices for the classes go into a knapsack,
whose best filling is the next pattern. The rounded patterns are then handed to
the documents by their rank within their class, in one join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.encoders import load_encoder, starts_words_at_spaces, vocabulary_path
from flightmart.llm.shared import Workspace, ordered_scan
from flightmart.llm.token_counts import split_safely
from flightmart.sources.feeds import read_table

SEQUENCE_TOKENS, GRAIN, END_OF_TEXT = 1024, 4, 0


def best_filling(prices: np.ndarray, capacity: int, demand: np.ndarray) -> tuple[np.ndarray, float]:
    """Knapsack by dynamic programming: class i takes i + 1 units and is worth ``prices[i]``; returns counts and value."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    wanted = np.flatnonzero((demand > 0) & (prices > 1e-12))
    sizes, worth = wanted + 1, prices[wanted]
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = sizes <= room
        if fits.any():
            gains = value[room - sizes[fits]] + worth[fits]
            best = int(gains.argmax())
            if gains[best] > value[room] + 1e-12:
                value[room], choice[room] = gains[best], wanted[fits][best]
    counts, room = np.zeros(len(prices), dtype=np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= int(choice[room]) + 1
    return counts, float(value[capacity])


def cutting_patterns(demand: np.ndarray, capacity: int, gap: float = 1e-3, max_steps: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, covering ``demand[i]`` pieces of i + 1 units with few bins of ``capacity``.

    Revised simplex with generated columns, started from bins of equal pieces;
    it ends at the optimum, or within ``gap`` of the bound that the total length
    sets. Patterns are used rounded down; the few pieces left over (less than
    one pattern a class) go first-fit, longest first.
    """
    classes = np.flatnonzero(demand)
    if not len(classes):
        return []
    need = demand[classes].astype(float)
    fill = np.maximum(1, capacity // (classes + 1))
    columns = np.diag(fill).astype(float)
    inverse = np.diag(1.0 / fill)
    amount = inverse @ need
    bound = float((need * (classes + 1)).sum()) / capacity
    for _ in range(max_steps):
        prices = np.zeros(len(demand))
        prices[classes] = inverse.sum(axis=0)
        pattern, value = best_filling(prices, capacity, demand)
        if value <= 1 + 1e-9 or amount.sum() <= bound * (1 + gap):
            break
        entering = pattern[classes].astype(float)
        direction = inverse @ entering
        rising = np.flatnonzero(direction > 1e-9)
        ratios = amount[rising] / direction[rising]
        leaving = int(rising[ratios.argmin()])
        step = amount[leaving] / direction[leaving]
        amount -= step * direction
        amount[leaving] = step
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
        columns[:, leaving] = entering
        np.maximum(amount, 0, out=amount)
    left = demand.astype(np.int64).copy()
    used = []
    for j in np.argsort(-amount):
        pattern = np.zeros(len(demand), dtype=np.int64)
        pattern[classes] = columns[:, j].round().astype(np.int64)
        held = pattern > 0
        times = int(min(np.floor(amount[j] + 1e-6), (left[held] // pattern[held]).min()))
        if times > 0:
            used.append((pattern, times))
            left -= times * pattern
    bins: list[tuple[int, np.ndarray]] = []
    for i in np.flatnonzero(left)[::-1]:
        for _ in range(int(left[i])):
            at = next((b for b, (room, _) in enumerate(bins) if room > i), None)
            if at is None:
                bins.append((capacity, np.zeros(len(demand), dtype=np.int64)))
                at = len(bins) - 1
            room, pattern = bins[at]
            pattern[i] += 1
            bins[at] = (room - int(i) - 1, pattern)
    return used + [(pattern, 1) for _, pattern in bins]


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                 size: int = SEQUENCE_TOKENS, end_token: int = END_OF_TEXT, order: list[Column] | None = None) -> DataFrame:
    """Encode documents, each ended by ``end_token``, and cut them into pieces of ``size`` tokens and a rest.

    Returns doc_id, ``start``, ``length``, ``ids_crc32`` (of the piece's ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens`` and ``position``, a
    struct of the document's ``order`` columns.
    """
    path = vocabulary or vocabulary_path()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, cuttable = load_encoder(path), starts_words_at_spaces(path)
        for batch in batches:
            rows, numbers = [], []
            for i, text in enumerate(batch.column(1)):
                parts = split_safely(text.as_py()) if cuttable else (text.as_py(),)
                ids = np.concatenate([*(encode(part) for part in parts), [end_token]]).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append(i)
                    numbers.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = np.array(numbers, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c) for c in columns), batch.column(2).take(pa.array(rows, pa.int64()))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "position"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                         F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order or [F.lit(0)])]).alias("position"))
    id_type, position_type = (source.schema[c].dataType.simpleString() for c in ("doc_id", "position"))
    return source.mapInArrow(pieces, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, position {position_type}")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
                   size: int = SEQUENCE_TOKENS, grain: int = GRAIN, order: list[Column] | None = None) -> DataFrame:
    """Place every token of every document in a sequence of at most ``size`` tokens, with little padding.

    Returns per piece: id, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. Documents are cut only into full sequences; their rests
    stay whole. Rests are planned in units of ``grain`` tokens, which keeps the
    linear program at ``size / grain`` rows and costs less than one unit of
    padding a piece. The plan's size depends on these two numbers only.

    With ``order``, columns that sort the documents, pieces of equal length are
    used in that order and sequences are numbered by their earliest document.

    A null text is empty and still has its end token. Repeated rows are packed
    as often as they occur. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "packing")
    pieces = work.save(token_pieces(docs, id_col, text_col, vocabulary, size, order=order).withColumn(
        "class", F.ceil(F.col("length") / grain).cast("int")), "pieces")
    capacity = size // grain
    demand = np.zeros(capacity, dtype=np.int64)
    for row in pieces.groupBy("class").count().collect():
        demand[row["class"] - 1] = row["count"]

    plan, first, given = [], 0, np.zeros(capacity, dtype=np.int64)
    for pattern, times in cutting_patterns(demand, capacity):
        for i in np.flatnonzero(pattern):
            count = int(pattern[i])
            plan.append((int(i) + 1, int(given[i]), int(given[i]) + count * times, count, first))
            given[i] += count * times
        first += times
    slots = spark.createDataFrame(plan, "class int, from_rank long, to_rank long, each long, first_sequence long")

    ranked = ordered_scan(work, pieces, ["class"], ["position", "doc_id", "start"])
    placed = ranked.join(F.broadcast(slots), "class").where(
        (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))).withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each")))
    if order:
        placed = work.save(placed, "placed")
        earliest = placed.groupBy("sequence_id").agg(F.min(F.struct("position", "start")).alias("earliest"))
        numbers = ordered_scan(work, earliest, [], ["earliest", "sequence_id"]).select("sequence_id", F.col("rank").alias("number"))
        placed = placed.join(numbers, "sequence_id").withColumn("sequence_id", F.col("number"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.select(F.col("doc_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_all_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A plan of training sequences of 1,024 tokens that holds every document."""
    return pack_documents(read_table(spark, tables, "documents"))
