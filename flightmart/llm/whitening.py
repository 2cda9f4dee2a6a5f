"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

Every partition keeps the eigenvalues and eigenvectors of its scatter matrix and
updates them with each vector: a rank-one change, whose new eigenvalues solve a
secular equation. Summaries of partitions are joined by such updates, too. What
rounding is left in the joint eigenvectors is removed in a last pass over all
vectors, a Rayleigh-Ritz step: their covariance is measured in the coordinates
of those eigenvectors, and that small, nearly diagonal matrix is solved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.shared import Workspace
from flightmart.sources.feeds import read_table

GRID = 256  # steps per unit that embeddings are rounded down to
JOINED = 16  # summaries joined in one task
TINY = np.finfo(float).eps
SUMMARY = "n long, sums array<long>, values array<double>, vectors binary"


def secular_roots(d: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots x of 1 + sum(squares / (d - x)) = 0, as the nearest pole and the distance from it.

    ``d`` ascends without repeats; one root lies above each pole. Steps come from
    a rational fit with the two poles around the root; one that leaves the known
    bracket is replaced by halving it.
    """
    n = len(d)
    upper = np.append(d[1:], d[-1] + squares.sum())
    gap = upper - d
    at_middle = 1 + (squares / (d - (d + gap / 2)[:, None])).sum(axis=1)
    from_upper = (at_middle < 0) & (np.arange(n) < n - 1)
    origin = np.where(from_upper, upper, d)
    low = np.where(from_upper, -gap / 2, np.where(at_middle < 0, gap / 2, 0))
    high = np.where(from_upper, 0, np.where(at_middle < 0, gap, gap / 2))
    poles, below = d - origin[:, None], np.tri(n)
    near, far = d - origin, upper - origin
    x = (low + high) / 2
    for _ in range(60):
        inverse = 1 / (poles - x[:, None])
        value = 1 + inverse @ squares
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        if (np.abs(value) <= 8 * TINY * n * (1 + np.abs(inverse) @ squares)).all():
            break
        inverse *= inverse
        slope, slope_below = inverse @ squares, (inverse * below) @ squares
        left, right = near - x, far - x
        a = (left + right) * value - left * right * slope
        b = left * right * value
        c = value - left * slope_below - right * (slope - slope_below)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            moved = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        x = np.where((moved >= low) & (moved <= high), moved, (low + high) / 2)
    return origin, x


def add_rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of a matrix after adding ``change`` times its transpose.

    Eigenvectors that the change does not touch stay as they are. Of several with
    one eigenvalue, a reflection first turns all but one out of its way.
    """
    z = vectors.T @ change
    scale = max(values[-1], z @ z)
    if not scale > 0:
        return values, vectors
    vectors = vectors.copy()
    starts = np.flatnonzero(np.append(True, np.diff(values) > 8 * TINY * scale))
    for begin, end in zip(starts, np.append(starts[1:], len(values))):
        if end - begin > 1 and (length := np.linalg.norm(z[begin:end])) > 0:
            mirror = z[begin:end].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, begin:end] -= 2 * np.outer(vectors[:, begin:end] @ mirror, mirror)
            z[begin:end] = 0
            z[end - 1] = vectors[:, end - 1] @ change
    active = np.flatnonzero(z * z > (8 * TINY) ** 2 * scale)
    if not len(active):
        return values, vectors
    d = values[active]
    origin, x = secular_roots(d, z[active] ** 2)
    apart = (d - origin[:, None]) - x[:, None]  # pole minus root: a row for each root
    # the change for which these roots are exact; it keeps the new eigenvectors orthogonal
    between = d - d[:, None]
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(-apart / np.where(np.eye(len(d), dtype=bool), 1, -between), axis=0)))
    turned = np.copysign(exact, z[active]) / apart
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values = values.copy()
    values[active] = origin + x
    vectors[:, active] = vectors[:, active] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, sums and eigen-decomposed scatter matrix (about the mean) of the integer vectors seen so far."""

    def __init__(self, size: int):
        self.n, self.sums = 0, np.zeros(size, dtype=np.int64)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        if self.n:
            away = x - self.sums / self.n
            self.values, self.vectors = add_rank_one(self.values, self.vectors, away * np.sqrt(self.n / (self.n + 1)))
        self.n, self.sums = self.n + 1, self.sums + x

    def join(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        """Take in another summary: one update for each of its eigenvectors, and one for the distance of the means."""
        if self.n:
            changes = [*(np.sqrt(np.maximum(values, 0)) * vectors).T, (sums / n - self.sums / self.n) * np.sqrt(n * self.n / (n + self.n))]
            for change in changes:
                self.values, self.vectors = add_rank_one(self.values, self.vectors, change)
        else:
            self.values, self.vectors = values, vectors
        self.n, self.sums = self.n + n, self.sums + sums

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"n": [self.n], "sums": [self.sums], "values": [self.values], "vectors": [self.vectors.tobytes()]})


@dataclass
class Whitening:
    """Centre (``sums`` / ``n``), unit components (rows), their variances and the variance of all dimensions together."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)


def _summed_products(points: DataFrame, project, size: int) -> np.ndarray:
    """Sum over all points of the products of their projected coordinates (and 1), pair by pair: a small square matrix."""
    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for frame in frames:
            if len(frame):
                y = np.column_stack([project(np.stack(frame["x"])), np.ones(len(frame))])
                total += y.T @ y
        yield pd.DataFrame({"at": np.arange(total.size), "total": total.ravel()})

    sums = np.zeros((size + 1) ** 2)
    for at, total in points.select("x").mapInPandas(products, "at int, total double").groupBy("at").agg(F.sum("total")).collect():
        sums[at] = total
    return sums.reshape(size + 1, size + 1)


def learn_whitening(work: Workspace, points: DataFrame, size: int, components: int) -> Whitening | None:
    """Fit to the integer vectors ``x`` of ``points``, each of them once; None without any. Directions without variance are left out."""
    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Spectrum(size)
        for frame in frames:
            for x in frame["x"]:
                seen.add(x)
        if seen.n:
            yield seen.frame()

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        seen = Spectrum(size)
        for row in frame.itertuples():
            seen.join(row.n, np.asarray(row.sums), np.asarray(row.values), np.frombuffer(row.vectors).reshape(size, size))
        return seen.frame()

    spectra = work.save(points.select("x").mapInPandas(summarise, SUMMARY), "spectra")
    while (left := spectra.count()) > 1:
        group = F.pmod(F.xxhash64("sums", "n"), F.lit(-(-left // JOINED))).alias("group")
        spectra = work.save(spectra.groupBy(group).applyInPandas(join, SUMMARY), "spectra")
    joint = spectra.first()
    if joint is None:
        return None
    n, sums = joint["n"], np.array(joint["sums"])
    basis = np.linalg.qr(np.frombuffer(joint["vectors"]).reshape(size, size)[:, ::-1])[0]
    measured = _summed_products(points, lambda x: (x - sums / n) @ basis, size)[:size, :size] / n
    variances, turn = np.linalg.eigh(measured)
    strongest = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * variances.sum()]
    return Whitening(n, sums, (basis @ turn[:, strongest]).T, variances[strongest], float(variances.sum()))


def identity_error(points: DataFrame, whitening: Whitening) -> float:
    """The largest difference between the whitened points' covariance matrix and the identity."""
    k = len(whitening.variances)
    sums = _summed_products(points, whitening.apply, k)
    mean = sums[k, :k] / whitening.n
    return float(np.abs(sums[:k, :k] / whitening.n - np.outer(mean, mean) - np.eye(k)).max(initial=0))


def on_grid(vector: Column) -> Column:
    """Entries rounded down to whole steps of 1/256: integers, whose sums are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long"))


def squared_deviation(x: Column, n: int, sums: np.ndarray) -> Column:
    """Sum over all entries of (n * x - sum)^2, exactly; null where that exceeds a long."""
    away = F.zip_with(x, F.array(*[F.lit(int(s)) for s in sums]), lambda a, s: (a * F.lit(n) - s).cast("decimal(19,0)"))
    total = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda acc, a: (acc + a * a).cast("decimal(38,0)"))
    return total.try_cast("long")


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector, a row for each of the strongest ``components`` directions.

    Columns: id, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors learned from), ``deviation`` (squared distance from the mean in
    steps of 1/256, times n squared; null beyond the range of a long),
    ``whitened``, ``explained`` (the direction's share of all variance) and
    ``identity_error`` (how far the whitened vectors are from being uncorrelated
    with variance one).

    Vectors are put on a grid of 1/256 first; equal ones are learned from once,
    and each row gets its own result. Vectors that are null, empty or hold null
    or non-finite entries are left out, as are those of another length than most.
    Directions in which nothing varies give no rows, nor does an empty table.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    vector = F.col("vector")
    whole = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(F.size(vector) > 0).where(
        ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    points = work.save(whole.select("id", on_grid(vector).alias("x")), "points")
    usual = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 1
    points = points.where(F.size("x") == size)
    distinct = work.save(points.select("x").distinct(), "distinct")
    fitted = learn_whitening(work, distinct, size, components)
    columns = f"id {points.schema['id'].dataType.simpleString()}, x array<long>, component int, whitened double, explained double"
    if fitted is None:
        fitted = Whitening(1, np.zeros(size, dtype=np.int64), np.zeros((0, size)), np.zeros(0), 1.0)
    shares = fitted.variances / fitted.total

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(shares)
        for frame in frames:
            if len(frame) and k:
                rows = frame.loc[frame.index.repeat(k)].reset_index(drop=True)
                yield rows.assign(component=np.tile(np.arange(1, k + 1), len(frame)), whitened=fitted.apply(np.stack(frame["x"])).ravel(),
                                  explained=np.tile(shares, len(frame)))

    error = identity_error(distinct, fitted)
    return points.mapInPandas(project, columns).select(
        F.col("id").alias(id_col), "component", F.lit(fitted.n).cast("long").alias("n"), squared_deviation(F.col("x"), fitted.n, fitted.sums).alias("deviation"),
        "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings in their four strongest uncorrelated directions."""
    return whiten(read_table(spark, tables, "embeddings", ["vec_id", "embedding"]))
