"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation on Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved, use

BLOCK_ROWS = 4096


class Whitening(NamedTuple):
    """What whitens vectors: ``vector - mean`` times ``axes`` over the root of ``variances``."""

    n: int  # distinct vectors it was fitted on
    sums: list  # of each dimension over them; whole numbers stay exact
    axes: np.ndarray  # a unit column for each component, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # each component's share of the whole variance
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def sound(vector: Column) -> Column:
    """Whether a vector is not null or empty and all its entries are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _centred(values: np.ndarray, sums: list, n: int) -> np.ndarray:
    """Rows minus the mean, in two steps so that large whole numbers lose nothing."""
    near = [round(s / n) for s in sums]
    return (values - np.array(near, float)) - np.array([(s - n * r) / n for s, r in zip(sums, near, strict=True)])


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], dimensions: int) -> np.ndarray:
    """The sum of ``part`` over all blocks of centred rows; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(np.frombuffer(b.as_buffer(), float).reshape(-1, dimensions)) for batch in batches for b in batch.column(0))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "x": total})

    rows = blocks.mapInArrow(run, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()
    return np.array([x for _, x in sorted(rows)])


def _bidiagonalise(product: Callable[[np.ndarray], tuple[float, np.ndarray]], d: int, wanted: int, tolerance: float):
    """Right singular vectors and values of the centred rows X, by falling value.

    Step k multiplies X by the right vector v and the result u by the transpose of X. Long left vectors are
    never stored: each is X times a short vector, its row of ``short``, and is made orthogonal to all earlier
    ones through these. ``product(w)`` gives the squared length of Xw and the transpose of X times Xw.
    """
    rng = np.random.default_rng(0)
    right, short, images, alphas, betas = np.zeros((0, d)), np.zeros((0, d)), np.zeros((0, d)), [], [0.0]
    v, restarted = rng.standard_normal(d), False
    while True:
        for _ in range(2):
            v = v - right.T @ (right @ v)
        v /= np.linalg.norm(v)
        w = v - betas[-1] * short[-1] if len(short) else v
        square, image = product(w)
        overlap = short @ image
        square, image, w = square - overlap @ overlap, image - images.T @ overlap, w - short.T @ overlap
        alpha = np.sqrt(max(square, 0))
        if alpha <= 1e-12 * max(alphas, default=0):
            alpha = 0.0
        scale = 1 / alpha if alpha else 0.0
        right, short, images, alphas = np.vstack((right, v)), np.vstack((short, w * scale)), np.vstack((images, image * scale)), [*alphas, alpha]
        v = images[-1] - alpha * v
        for _ in range(2):
            v = v - right.T @ (right @ v)
        beta = np.linalg.norm(v)
        left, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas[1:], 1))
        if len(alphas) == d or len(alphas) >= wanted and not restarted and beta * np.abs(left[-1, :wanted]).max() <= tolerance * values[0] and beta > tolerance * values[0]:
            return turned @ right, values
        if beta <= tolerance * values[0]:  # these directions are complete; others can still be as long
            v, beta, restarted = rng.standard_normal(d), 0.0, True
        betas.append(beta)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 16, tolerance: float = 1e-14) -> Whitening | None:
    """Finds the ``components`` directions of largest variance among the distinct vectors.

    Vectors that are not :func:`sound` are left out, as are those of another length than most. Directions
    without variance can't be whitened, so there may be fewer components; without any vector the result is
    None. Each step of the method is one pass over the rows, of which only sums come back; there are at most
    as many as dimensions, fewer where the components stand out.
    """
    use(vectors.sparkSession)
    own = saved(vectors.where(sound(F.col(vector_col))).select(F.col(vector_col).alias("v")).distinct(), "distinct-vectors")
    size = own.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if size is None:
        return None
    d, n = size
    own = own.where(F.size("v") == d)
    sums = [s for _, s in sorted(own.select(F.posexplode("v")).groupBy("pos").agg(F.sum("col")).collect())]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            centred = _centred(rows, sums, n)
            yield pa.RecordBatch.from_pydict({"rows": [centred[i:i + BLOCK_ROWS].tobytes() for i in range(0, len(centred), BLOCK_ROWS)]})

    blocks = saved(own.mapInArrow(packed, "rows binary"), "vector-blocks")

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            u = x @ w
            return np.append(u @ x, u @ u)

        total = _summed(blocks, part, d)
        return total[-1], total[:-1]

    whole = _summed(blocks, lambda x: np.array([(x * x).sum()]), d)[0]
    if not whole:
        return Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), np.zeros(0), 0.0)
    axes, values = _bidiagonalise(product, d, min(components, d), tolerance)
    kept = [i for i, s in enumerate(values[:components]) if s > 1e-10 * values[0]]
    axes, variances = axes[kept].T, values[kept] ** 2 / n
    scaled = axes / np.sqrt(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        y = x @ scaled
        return np.concatenate((y.sum(0), (y.T @ y).ravel()))

    total = _summed(blocks, moments, d) / n
    mean, square = total[:len(kept)], total[len(kept):].reshape(len(kept), -1)
    error = np.abs(square - np.outer(mean, mean) - np.eye(len(kept))).max()
    return Whitening(n, sums, axes, variances, variances * n / whole, float(error))


def whitened(spark: SparkSession, vector: Column, model: Whitening) -> Column:
    """A vector's whitened components as ``array<double>``; null where it is not sound or of another length."""
    use(spark)
    d, scaled = len(model.sums), model.axes / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        fine = [v for v in rows if v is not None]
        found = iter(_centred(np.stack(fine), model.sums, model.n) @ scaled if fine else ())
        return pd.Series([None if v is None else next(found) for v in rows], dtype=object)

    return project(F.when(sound(vector) & (F.size(vector) == d), vector))
