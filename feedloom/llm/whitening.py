"""Whitening of vectors: uncorrelated components of unit variance, found by shifted Cholesky QR.

Forming the covariance and taking its eigenvectors would square the condition number. Instead the centred
rows are made orthogonal in passes: Spark adds up their Gram matrix, the Cholesky factor of that matrix (at first with a
small shift of its diagonal, so that it exists) is solved against every row, and the next pass starts from those rows. The
product of the factors is the R of a QR decomposition of the centred table. It is as small as the covariance, and its
singular values and vectors are those of the table. Between passes only such square matrices move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans._io import persist
from feedloom.tables import table

MOST_PASSES = 5
EPS = np.finfo("f8").eps
WHITE = "struct<deviation:decimal(38,0),whitened:array<double>>"


class Whitening(NamedTuple):
    """What whitening learns from ``n`` vectors: their sums, and the components by falling variance.

    ``axes`` has a unit vector per column. ``explained`` is each component's share of the whole variance, and
    ``identity_error`` the largest difference between the covariance of the whitened vectors and the identity.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Rows less the whole numbers nearest to the means, and what ``n`` of them still sum to."""
        near = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        return x - np.array(near, "i8"), [s - self.n * m for s, m in zip(self.sums, near)]

    def apply(self, x: np.ndarray) -> np.ndarray:
        rest, sums = self.centred(x)
        return (rest - np.array([s / self.n for s in sums])) @ (self.axes / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums of (n x - sum)^2 over the dimensions of each row."""
        rest, sums = self.centred(x)
        most = int(abs(rest).max(initial=1))
        rest = rest.astype("i8" if len(sums) * most * max(most, self.n) < 2**62 else "O")
        squares, crossed = (rest**2).sum(1).tolist(), (rest @ np.array(sums, rest.dtype)).tolist()
        own = sum(s * s for s in sums)
        return [self.n**2 * a - 2 * self.n * b + own for a, b in zip(squares, crossed)]


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of ``vectors(components)`` of the matrix that ``of`` makes of a block.

    Every task adds up its blocks first, so only one matrix a task is shuffled and one reaches the driver.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [of(matrix(batch.column(0), width)) for batch in batches if batch.num_rows] or None
        if sums:
            for k, row in enumerate(np.atleast_2d(reduce(np.add, sums))):
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([row])], ["i", "row"])

    parts = vectors.select("components").mapInArrow(add, f"i int, row array<{kind}>")
    cells = parts.select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x"))
    found = sorted(map(tuple, cells.collect()))
    rows = 1 + max((i for i, _, _ in found), default=-1)
    return np.array([x for _, _, x in found]).reshape(rows, -1)


def shifted_cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular R with R'R = ``gram``, whose diagonal is shifted if asked, or if it has no such R."""
    least = max(len(gram) * EPS * np.trace(gram), np.finfo("f8").tiny)
    shift = least if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def triangular_factor(gram_of: Callable[[Callable], np.ndarray]) -> np.ndarray:
    """R of the QR decomposition of a table of which only Gram matrices of its transformed rows are seen."""
    factors: list[np.ndarray] = []

    def solved(rows: np.ndarray) -> np.ndarray:
        return reduce(lambda q, r: np.linalg.solve(r.T, q.T).T, factors, rows)

    for _ in range(MOST_PASSES):
        gram = gram_of(solved)
        factors.append(shifted_cholesky(gram, shifted=not factors))
        spread = np.linalg.eigvalsh(gram)
        # From nearly orthogonal rows one factor more is exact. Directions without any variance stay at 0.
        if np.all((abs(spread - 1) < 0.5) | (spread < EPS)):
            break
    return reduce(lambda r, factor: factor @ r, factors)


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """Learn up to ``most`` components from the different rows of ``vectors(components)``; None without any.

    ``components`` are whole numbers. Repeated vectors count once. If vectors differ in length, those of the commonest
    length count. Components without variance are left out, so that equal vectors give none.
    """
    different = persist(vectors.sparkSession, vectors.select("components").where("size(components) > 0").distinct(), "different_vectors")
    lengths = different.groupBy(F.size("components").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    if not (commonest := lengths.first()):
        return None
    width, n = commonest
    different = different.where(F.size("components") == width)
    sums = summed(different, width, lambda x: x.sum(0), "bigint")[0].tolist()
    plain = Whitening(n, sums, np.eye(width), np.ones(width), np.ones(width), 0.0)
    gram_of = lambda change: summed(different, width, lambda x: (q := change(plain.apply(x))).T @ q, "double") / n

    # Q is scaled by the root of n, so that its Gram matrix over n is the identity.
    _, singular, turned = np.linalg.svd(triangular_factor(gram_of))
    variances = singular**2
    # Less than this is rounding: whole numbers that differ at all have a variance of 1/n or so.
    found = variances > max(width * EPS * variances.sum(), EPS / n)
    kept = np.flatnonzero(found)[:most]
    model = Whitening(n, sums, turned[kept].T, variances[kept], variances[kept] / variances.sum(), 0.0)
    if not len(kept):
        return model
    covariance = summed(different, width, lambda x: (w := model.apply(x)).T @ w, "double") / n
    return model._replace(identity_error=float(abs(covariance - np.eye(len(kept))).max()))


def whitener(model: Whitening) -> Callable[[Column | str], Column]:
    """A function of a column of vectors, all of the length that ``model`` was fitted on.

    It gives ``deviation``, the exact sum of (n x - sum)^2 over the dimensions, and the ``whitened`` components.
    """
    width = len(model.sums)

    @F.arrow_udf(WHITE)
    def whiten(lists: pa.Array) -> pa.Array:
        x = matrix(lists, width)
        white, k = model.apply(x), len(model.variances)
        ends = pa.array(np.arange(len(x) + 1) * k, pa.int32())
        exact = pa.array(map(Decimal, model.deviations(x)), pa.decimal128(38, 0))
        return pa.StructArray.from_arrays([exact, pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["deviation", "whitened"])

    return whiten


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of each row of ``vectors(vec_id, components)``.

    There is a row per component, numbered from 1. Vectors that are null, empty or of another length than the
    commonest give no rows; repeated rows and null ids do. A deviation beyond a long is null.
    """
    model = fit(vectors, most)
    if model is None:
        model = Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0), 0.0)
    fitting = vectors.where((F.size("components") == len(model.sums)) & (F.size("components") > 0))
    white = fitting.select("vec_id", whitener(model)("components").alias("white"))
    shares = F.lit(model.explained.tolist()) if len(model.explained) else F.array().cast("array<double>")
    return white.select("vec_id", F.col("white.deviation").try_cast("long").alias("deviation"), F.posexplode("white.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, on entries in steps of 1/64 above a common floor."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    steps = F.when(sound, F.transform(x, lambda v: F.floor(v.cast("double") * 64) + 1_000_000))
    return whiten(table(spark, folder, "embeddings").select("vec_id", steps.alias("components")))
