"""Nearest neighbours by vantage-point trees, one a shard of the vectors.

A tree splits its vectors by their distance from a vantage point into a near
and a far half. By the triangle inequality a half whose distances are all too
different from the query's cannot hold a nearer vector and is skipped. A factor
above 1 on that difference skips more and may miss some; 1 is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.sources.feeds import read_table

SMALL_SHARD, QUERY_ROWS, LEAF = 4096, 512, 256
SHARD_NUMBERS, BLOCK_NUMBERS, PAIR_NUMBERS = 1 << 23, 1 << 22, 1 << 22  # vectors held at once, by how many numbers they have
NO_ID = np.iinfo(np.int64).max


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances row by row; either side may be a single row."""
    return np.sqrt(((points - others) ** 2).sum(axis=1))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors that is a tree, and each vantage point's distance bounds.

    A slice of more than 256 vectors starts with its vantage point; the nearer
    half of the others follows, then the farther half. Halves are cut by rank,
    so equal vectors do no harm. The bounds are: nearest and farthest of the
    near half, nearest and farthest of the far half.
    """
    order, bounds = np.arange(len(vectors)), np.zeros((len(vectors), 4))
    slices = [(0, len(vectors))]
    while slices:
        begin, end = slices.pop()
        if end - begin <= LEAF:
            continue
        rest = order[begin + 1:end]
        away = _distances(vectors[order[begin]][None], vectors[rest])
        ranked = np.argsort(away, kind="stable")
        order[begin + 1:end], away = rest[ranked], away[ranked]
        half = len(rest) // 2
        bounds[begin] = away[0], away[half - 1], away[half], away[-1]
        slices += [(begin + 1, begin + 1 + half), (begin + 1 + half, end)]
    return order, bounds


class Search:
    """The k nearest vectors of a tree for many queries at once.

    Each query first looks through the leaf it would lie in, which tells it
    early how near its neighbours are. Then all go through the tree together.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int, factor: float):
        self.ids, self.vectors, self.bounds, self.k, self.factor = ids, vectors, bounds, k, factor
        squares = (vectors ** 2).sum(axis=1)
        # a product with (query, 1) is half of how much nearer than the query's own length the vector is, squared
        self.rough = np.column_stack([vectors, -squares / 2]).astype(np.float32)
        self.longest = squares.max(initial=0)

    def run(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances (queries, k), nearest first, ties to smaller ids; missing ones are at infinity."""
        self.query_ids, self.queries, self.query_squares = query_ids, queries, (queries ** 2).sum(axis=1)
        self.rough_queries = np.column_stack([queries, np.ones(len(queries))]).astype(np.float32)
        self.best = np.full((len(queries), self.k), np.inf)
        self.found = np.full((len(queries), self.k), NO_ID)
        self.home = np.full(len(queries), -1)
        everyone = np.arange(len(queries))
        self._go_home(0, len(self.ids), everyone)
        self._visit(0, len(self.ids), everyone)
        return self.found, self.best

    def _offer(self, active: np.ndarray, begin: int, end: int) -> None:
        """Take in the vectors of a slice that are near enough; products in single precision tell which may be, to within rounding."""
        squares = self.query_squares[active]
        single = np.finfo(np.float32)
        rounding = (self.queries.shape[1] + 8) * (single.eps * (squares + self.longest) + single.tiny)
        least = (squares - self.best[active, -1] ** 2) / 2 - rounding
        # not ">=", so that products too large for a number are looked at, too
        row, column = np.divmod(np.flatnonzero(~(self.rough_queries[active] @ self.rough[begin:end].T < least.astype(np.float32)[:, None])), end - begin)
        other = self.ids[begin + column] != self.query_ids[active[row]]
        query, point = active[row[other]], begin + column[other]
        step = max(1, PAIR_NUMBERS // self.queries.shape[1])
        away = [_distances(self.queries[query[i:i + step]], self.vectors[point[i:i + step]]) for i in range(0, len(query), step)]
        self._take(query, point, np.concatenate([np.zeros(0), *away]))

    def _take(self, query: np.ndarray, point: np.ndarray, away: np.ndarray) -> None:
        rows, at = np.unique(query, return_inverse=True)
        owner = np.concatenate([np.repeat(np.arange(len(rows)), self.k), at])
        both, names = np.concatenate([self.best[rows].ravel(), away]), np.concatenate([self.found[rows].ravel(), self.ids[point]])
        ranked = np.lexsort((names, both, owner))
        counts = np.bincount(owner, minlength=len(rows))
        first = ranked[(np.cumsum(counts) - counts)[:, None] + np.arange(self.k)]
        self.best[rows], self.found[rows] = both[first], names[first]

    def _gaps(self, begin: int, end: int, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Distances from the vantage point, by how much they miss those of the near and the far half, and where that starts."""
        away = _distances(self.queries[active], self.vectors[begin][None])
        near_low, near_high, far_low, far_high = self.bounds[begin]
        near = np.maximum(np.maximum(near_low - away, away - near_high), 0)
        far = np.maximum(np.maximum(far_low - away, away - far_high), 0)
        return away, near, far, begin + 1 + (end - begin - 1) // 2

    def _go_home(self, begin: int, end: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if end - begin <= LEAF:
            self.home[active] = begin
            self._offer(active, begin, end)
            return
        _, near, far, middle = self._gaps(begin, end, active)
        self._go_home(begin + 1, middle, active[near <= far])
        self._go_home(middle, end, active[near > far])

    def _visit(self, begin: int, end: int, active: np.ndarray) -> None:
        if end - begin <= LEAF:
            active = active[self.home[active] != begin]
            if len(active):
                self._offer(active, begin, end)
            return
        if not len(active):
            return
        away, near, far, middle = self._gaps(begin, end, active)
        nearer = (away <= self.best[active, -1]) & (self.query_ids[active] != self.ids[begin])
        self._take(active[nearer], np.full(nearer.sum(), begin), away[nearer])
        for gap, low, high in ((near, begin + 1, middle), (far, middle, end)):
            self._visit(low, high, active[gap * self.factor <= self.best[active, -1] + 1e-12 * away])


def usable(vector: Column) -> Column:
    """The vector has numbers only, all of them finite, and not just zeros."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: query_id, ``rank`` (from 1), id, ``score``.

    Every vector is indexed, in shards of at most about eight million numbers. A
    shard's tree is built where its queries arrive, in blocks of half that size,
    so neither side is ever held whole and no tree has to move. Distances are
    those of the original vectors in double precision; ties go to the smaller
    id. A query never finds its own id.

    Vectors that are null, zero or hold null or non-finite numbers take no part,
    and vectors are compared only with vectors of their own length. Repeated
    rows are found as often as they occur. Without vectors or queries the result
    is empty.
    """
    def clean(df: DataFrame) -> DataFrame:
        # single precision moves as it is: half the size, and exact as double later
        kind = "array<float>" if dict(df.dtypes)[vector_col] == "array<float>" else "array<double>"
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector")).where(
            usable(F.col("vector"))).withColumn("size", F.size("vector"))

    points, asked = clean(vectors), clean(queries)
    n_points, numbers = points.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # as few shards as keep every core busy: each one gets a copy of the queries
    shards = max(1, -(-numbers // SHARD_NUMBERS), min(-(-n_points // SMALL_SHARD), 4 * vectors.sparkSession.sparkContext.defaultParallelism))
    blocks = max(1, -(-(asked.agg(F.sum("size")).first()[0] or 0) // BLOCK_NUMBERS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = rows.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64)
        return rows.column("id").fill_null(NO_ID).to_numpy(), flat.reshape(rows.num_rows, -1)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if shard.num_rows and block.num_rows:
            (ids, tree), (query_ids, wanted) = matrix(shard), matrix(block)
            order, bounds = build_tree(tree)
            index = Search(ids[order], tree[order], bounds, k, factor)
            for begin in range(0, len(wanted), QUERY_ROWS):
                some = query_ids[begin:begin + QUERY_ROWS]
                found, away = index.run(some, wanted[begin:begin + QUERY_ROWS])
                hit = np.isfinite(away)
                parts.append((np.repeat(some, hit.sum(axis=1)), found[hit], away[hit]))
        query, found, away = (np.concatenate(part) for part in zip(*parts))
        return pa.table({"query_id": pa.array(query, mask=query == NO_ID), id_col: pa.array(found, mask=found == NO_ID), "score": away})

    key = ["size", "shard", "block"]
    found = points.withColumn("shard", dealt(shards)).select("*", every(blocks).alias("block")).groupBy(*key).cogroup(
        asked.withColumn("block", dealt(blocks)).select("*", every(shards).alias("shard")).groupBy(*key)).applyInArrow(
        search, f"query_id long, {id_col} long, score double")
    best = Window.partitionBy("query_id").orderBy("score", id_col)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
