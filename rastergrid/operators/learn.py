"""Unsupervised analyses of cell vectors: k-means, principal components and a neighbour graph.

The heavy loops run inside tasks over Arrow batches with NumPy; only small statistics reach the
driver (k x 64 centroids per year, a 64 x 64 covariance), and they go back to the executors as
broadcast constants. No group, year or table is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rastergrid.constants import N_BANDS
from rastergrid.session import saved, ship_package


def _matrix(series: pd.Series) -> np.ndarray:
    """Stack a column of 64-element vectors into a float64 matrix, NULL elements as 0."""
    if len(series) == 0:
        return np.zeros((0, N_BANDS))
    m = np.concatenate(series.to_numpy()).astype("float64", copy=False)
    return np.nan_to_num(m.reshape(len(series), -1), nan=0.0)


def _units(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30)


# ------------------------------------------------------------------------------------------
# k-means (Lloyd's algorithm, to an exact fixed point)

_PARTS_SCHEMA = "year int, cluster int, n long, sums array<double>, far_d double, far_v array<double>"
_STEP_SCHEMA = "year int, centroids array<array<double>>, slack double, steps int, fixed boolean"


def _squares(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ c.T + (c * c).sum(1)[None, :]


def _assign(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d2 = _squares(x, c)
    idx = d2.argmin(1)
    return idx, np.sqrt(np.maximum(d2[np.arange(len(x)), idx], 0.0))


def _gaps(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """How much farther each point's second nearest centroid is than its nearest."""
    if len(c) < 2:
        return np.full(len(x), np.inf)
    two = np.sqrt(np.maximum(np.partition(_squares(x, c), 1, axis=1)[:, :2], 0.0))
    return two[:, 1] - two[:, 0]


def _element_sums(column: str):
    """Sums a column of 64-element arrays by element, as an array."""
    return F.array(*[F.sum(F.get(column, i)) for i in range(N_BANDS)]).alias(column)


def _parts(centroids: dict, slack: dict):
    """mapInPandas body: points whose gap is below the year's slack, as cluster -1, and for all others
    sums, counts and the farthest point per (year, cluster)."""

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for year, g in pdf.groupby("year"):
                year, x = int(year), _matrix(g["vector"])
                idx, dist = _assign(x, centroids[year])
                near = _gaps(x, centroids[year]) < slack[year] if np.isfinite(slack[year]) else np.ones(len(x), bool)
                if near.any():
                    yield pd.DataFrame({"year": year, "cluster": -1, "n": 1, "sums": list(x[near]), "far_d": 0.0, "far_v": None})
                for k in np.unique(idx[~near]):
                    sel = (idx == k) & ~near
                    j = int(np.argmax(np.where(sel, dist, -1.0)))
                    n, s, fd, fv = acc.get((year, int(k)), (0, np.zeros(N_BANDS), -1.0, None))
                    if dist[j] > fd:
                        fd, fv = float(dist[j]), x[j]
                    acc[year, int(k)] = (n + int(sel.sum()), s + x[sel].sum(0), fd, fv)
        rows = [(y, k, n, s, fd, fv) for (y, k), (n, s, fd, fv) in acc.items()]
        yield pd.DataFrame(rows, columns=["year", "cluster", "n", "sums", "far_d", "far_v"])

    return run


def _steps(centroids: dict, slack: dict, sizes: dict, most: int, tol: float, undecided: int):
    """applyInPandas body: Lloyd steps for one year, from its undecided points and the sums of all others.

    The others keep their clusters meanwhile. Every step lowers the sum of squares of all points, the first one
    in every pass is a step of all points, and none of the others would change its cluster before some
    centroid has moved by half the slack: steps that end within that end at a fixed point of the whole year.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        year = int(pdf["year"].iloc[0])
        begun = c = centroids[year]
        x = _matrix(pdf.loc[pdf["cluster"] < 0, "sums"])
        rest = pdf[pdf["cluster"] >= 0]
        settled, sums, far = np.zeros(len(c)), np.zeros(c.shape), {}
        for r in rest.itertuples():
            settled[r.cluster] += r.n
            sums[r.cluster] += r.sums
            far[r.cluster] = max(far.get(r.cluster, (-1.0, ())), (r.far_d, tuple(r.far_v)))
        fixed, steps = False, 0
        while steps < most and not fixed:
            idx, dist = _assign(x, c)
            member = (idx[None, :] == np.arange(len(c))[:, None]).astype("float64")
            n = settled + member.sum(1)
            new = np.where(n[:, None] > 0, (sums + member @ x) / np.maximum(n, 1)[:, None], c)
            steps += 1
            fixed = np.abs(new - c).max() <= tol * max(1.0, np.abs(c).max())
            empty = np.flatnonzero(n == 0)
            if len(empty):
                farthest = dict(far)
                for j in np.unique(idx):
                    i = int(np.argmax(np.where(idx == j, dist, -1.0)))
                    farthest[j] = max(farthest.get(j, (-1.0, ())), (float(dist[i]), tuple(x[i])))
                seeds = [v for d, v in sorted(farthest.values(), reverse=True) if d > 0][:len(empty)]
                if seeds:
                    new[empty[:len(seeds)]] = seeds
                    c, fixed = new, False
                    break
            c = new
        fixed = fixed and np.linalg.norm(c - begun, axis=1).max() < 0.499 * slack[year]
        share, width = undecided / sizes[year], slack[year]
        if share < 1:
            width = float(np.quantile(_gaps(x, c), share)) if np.isinf(width) else width * min(1.0, undecided / max(len(x), 1))
        return pd.DataFrame({"year": [year], "centroids": [c.tolist()], "slack": [width], "steps": [steps], "fixed": [bool(fixed)]})

    return run


def _sample(vectors: DataFrame, by: F.Column, shares: dict[int, float]) -> DataFrame:
    """About the given share of each year's rows: those with the smallest ``hash``, which is added."""
    top = {y: int(min(share, 1.0) * ((1 << 64) - 1)) - (1 << 63) for y, share in shares.items()}
    bounds = [F.lit(x) for y, most in top.items() for x in (y, min(most, (1 << 63) - 1))]
    if not bounds:
        return vectors.withColumn("hash", by)
    return vectors.withColumn("hash", by).where(F.col("hash") <= F.create_map(*bounds)[F.col("year").cast("int")])


def _initial_centroids(vectors: DataFrame, k: int, candidates: int = 64) -> dict:
    """k distinct vectors per year, chosen by a hash of the cell reference (deterministic).

    The ``candidates * k`` cells of each year with the smallest hashes are candidates, cut out by a
    bound on the hash; the first ``k`` distinct vectors among them are the seeds. Only a year with
    fewer distinct vectors among its candidates falls back to de-duplicating all of its vectors.
    """
    limit = candidates * k
    sizes = {int(r.year): r["count"] for r in vectors.groupBy("year").count().collect()}
    picked = _sample(vectors, F.xxhash64("bng_ref"), {y: 2 * limit / n for y, n in sizes.items()}).select("year", "hash", "bng_ref", "vector").collect()
    out: dict = {}
    counts: dict = {}
    for r in sorted(picked, key=lambda r: (r.year, r.hash, r.bng_ref)):
        counts[int(r.year)] = counts.get(int(r.year), 0) + 1
        v = np.nan_to_num(np.asarray(r.vector, dtype="float64"), nan=0.0)
        seen = out.setdefault(int(r.year), [])
        if len(seen) < k and not any(np.array_equal(v, s) for s in seen):
            seen.append(v)
    short = [y for y, seen in out.items() if len(seen) < k and counts[y] < sizes[y]]
    if short:
        rest = vectors.where(F.col("year").isin(short)).select("year", "bng_ref", "vector") \
            .withColumn("_h", F.xxhash64("vector")).dropDuplicates(["year", "_h"])
        w2 = Window.partitionBy("year").orderBy(F.xxhash64("bng_ref"), "bng_ref")
        for r in rest.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).select("year", "vector").collect():
            seen = out[int(r.year)]
            v = np.nan_to_num(np.asarray(r.vector, dtype="float64"), nan=0.0)
            if len(seen) < k and not any(np.array_equal(v, s) for s in seen):
                seen.append(v)
    return {y: np.array(v) for y, v in out.items()}


def kmeans(vectors: DataFrame, k: int = 16, max_iter: int = 10_000, tol: float = 1e-13, undecided: int = 1 << 15) -> DataFrame:
    """Clusters each year's vectors into ``k`` groups (NULL elements as 0), by Lloyd's algorithm to a fixed point.

    In a pass over all vectors, tasks add up those that are clearly nearest to one centroid and pass on the
    others, about ``undecided`` a year. One task for each year then moves these between clusters until
    that changes nothing, so that a pass serves many steps. Large years start from the fixed point of a sample.
    An empty cluster is re-seeded with a point farthest from its centroid. A year is done when no centroid
    moves by more than ``tol`` relative to the centroids' scale; without that after ``max_iter`` steps it raises.
    """
    from rastergrid.session import checkpoint_dir

    checkpoint_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    data = vectors.select("bng_ref", F.col("year").cast("int").alias("year"), "vector").checkpoint(eager=True)
    spark: SparkSession = data.sparkSession
    cents = _initial_centroids(data, k)
    sizes = {int(r.year): r["count"] for r in data.groupBy("year").count().collect()}
    slack, left = dict.fromkeys(cents, np.inf), dict.fromkeys(cents, max_iter)

    def advance(points: DataFrame, most: int) -> list:
        found = points.select("year", "vector").mapInPandas(_parts(cents, slack), _PARTS_SCHEMA).groupBy("year").applyInPandas(
            _steps(cents, slack, sizes, most, tol, undecided), _STEP_SCHEMA).collect()
        for r in found:
            cents[r.year], slack[r.year] = np.array(r.centroids), r.slack
        return found

    large = {y: undecided / n for y, n in sizes.items() if n > undecided}
    if large:
        advance(_sample(data.where(F.col("year").isin(list(large))), F.xxhash64("bng_ref"), large), max_iter)
    while left:
        for r in advance(data.where(F.col("year").isin(list(left))), min(left.values())):
            left[r.year] -= r.steps
            if r.fixed:
                del left[r.year]
            elif left[r.year] <= 0:
                raise RuntimeError(f"k-means still moves after {max_iter} steps")
    final = spark.sparkContext.broadcast(cents)

    def label(batches):
        for pdf in batches:
            out = []
            for year, g in pdf.groupby("year"):
                idx, dist = _assign(_matrix(g["vector"]), final.value[int(year)])
                out.append(pd.DataFrame({"bng_ref": g["bng_ref"].values, "year": g["year"].values,
                                         "cluster": idx.astype("int32"), "distance": dist}))
            if out:
                yield pd.concat(out)

    schema = "bng_ref string, year int, cluster int, distance double"
    res = data.mapInPandas(label, schema)
    return res.select("bng_ref", F.col("year").cast("smallint").alias("year"), "cluster", "distance")


# ------------------------------------------------------------------------------------------
# Principal components


def _moments(mean: np.ndarray):
    def run(batches):
        n, s = 0, np.zeros((N_BANDS, N_BANDS))
        for pdf in batches:
            x = _matrix(pdf["vector"]) - mean
            n += len(x)
            s += x.T @ x
        yield pd.DataFrame({"i": range(N_BANDS), "n": n, "m": list(s)})

    return run


def pca(vectors: DataFrame, components: int = 3) -> DataFrame:
    """Projects full vectors (all 64 elements) of all years onto their top principal components.

    Two passes: the mean vector (native aggregation), then per-task centred cross-products
    ``X^T X`` (64 x 64), which Spark sums row by row. Eigenvectors of the population covariance are signed
    so their largest-magnitude element is positive; scores are native dot products.
    """
    ship_package(vectors.sparkSession)
    full = vectors.where(F.col("valid_bands") == N_BANDS).select("bng_ref", "year", "vector")
    mean_row = full.agg(*[F.avg(F.get("vector", i)) for i in range(N_BANDS)]).first()
    mean = np.array([float(v) if v is not None else 0.0 for v in mean_row])
    parts = full.select("vector").mapInPandas(_moments(mean), "i int, n long, m array<double>").groupBy("i").agg(
        F.sum("n").alias("n"), _element_sums("m")).orderBy("i").collect()
    cov = np.array([r.m for r in parts]).reshape(-1, N_BANDS) / max(parts[0].n if parts else 0, 1)
    if not len(cov):
        cov = np.zeros((N_BANDS, N_BANDS))
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:components]
    comps = vecs[:, order].T
    for i in range(len(comps)):
        j = int(np.argmax(np.abs(comps[i])))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    centred = F.transform("vector", lambda v, i: v - F.element_at(F.array(*[F.lit(float(m)) for m in mean]), i + 1))
    out = full.withColumn("_c", centred)
    for ci in range(len(comps)):
        lit = F.array(*[F.lit(float(v)) for v in comps[ci]])
        out = out.withColumn(f"pc{ci + 1}", F.aggregate(F.zip_with("_c", lit, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x))
    return out.select("bng_ref", "year", *[f"pc{i + 1}" for i in range(len(comps))])


# ------------------------------------------------------------------------------------------
# Approximate nearest-neighbour graph


def _closest(x: np.ndarray, others: np.ndarray, k: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of ``others`` with the largest products with each row of ``x``, in no order, and which of them are real.

    ``own`` is the place in ``others`` that each row leaves out. The largest ``k`` lie in the ``k`` columns with
    the largest maxima once the products are folded into 16 layers, so only these are searched.
    """
    width = -(-len(others) // 16)
    padded = np.zeros((16 * width, others.shape[1]), others.dtype)
    padded[:len(others)] = others
    products = x @ padded.T
    products[:, len(others):] = -np.inf
    if own is not None:
        products[np.arange(len(x)), own] = -np.inf
    tops = products.reshape(len(x), 16, width).max(1)
    columns = np.argpartition(tops, max(width - k, 0), axis=1)[:, max(width - k, 0):]
    columns = (columns[:, None, :] + width * np.arange(16)[:, None]).reshape(len(x), -1)
    found = np.take_along_axis(products, columns, 1)
    best = np.argpartition(found, max(found.shape[1] - k, 0), axis=1)[:, max(found.shape[1] - k, 0):]
    return np.take_along_axis(columns, best, 1), np.isfinite(np.take_along_axis(found, best, 1))


def _vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, N_BANDS)


def ann_graph(vectors: DataFrame, k: int = 10, copies: int = 5, window: int = 4096, cell_size: int = 256, seed: int = 7) -> DataFrame:
    """For every full vector, ``k`` highly similar cells of the same year (cosine).

    Each year's vectors are dealt to about ``2 * sqrt(n)`` centres, which are vectors drawn from the year, or
    fewer where a centre would be the nearest of less than ``cell_size`` vectors. A vector goes to its ``copies``
    nearest centres, so that two similar vectors meet at one of them even where they lie on either side of a
    border. All vectors at a centre are compared with each other; where there are more than ``window``, they are
    sorted along a random direction and each is compared with ``window`` or more on either side, so that a centre
    of very many equal vectors takes time in proportion to their number. A year of up to ``window`` vectors
    has one centre, which makes its neighbours exact. Only a vector's best ``k`` at each centre leave the task.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    full = saved(vectors.where(F.col("valid_bands") == N_BANDS).select("bng_ref", F.col("year").cast("int").alias("year"), "vector"), "full-vectors")
    sizes = {int(r.year): int(r["count"]) for r in full.groupBy("year").count().collect()}
    wanted = {y: int(min(2 * np.sqrt(n), n / cell_size)) for y, n in sizes.items() if n > window}
    drawn: dict = {}
    if wanted:
        some = _sample(full, F.xxhash64("bng_ref", F.lit(seed)), {y: 2 * m / sizes[y] for y, m in wanted.items()})
        for r in some.orderBy("year", "hash").toLocalIterator():
            rows = drawn.setdefault(int(r.year), [])
            if len(rows) < wanted[int(r.year)]:
                rows.append(np.asarray(r.vector, dtype="float32"))
    centres = spark.sparkContext.broadcast({y: np.unique(_units(np.array(rows)), axis=0) for y, rows in drawn.items()})
    direction = np.random.default_rng(seed).standard_normal(N_BANDS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years = batch["year"].to_numpy()
            for year in np.unique(years).tolist():
                part = batch.take(pa.array(np.flatnonzero((years == year) & _vectors_of(batch).any(1))))
                x = _vectors_of(part)
                at = np.zeros((len(x), 1), "int64")
                if year in centres.value:
                    at = _closest(_units(x).astype("float32"), centres.value[year], min(copies, len(centres.value[year])))[0]
                for centre in at.T:
                    yield pa.RecordBatch.from_arrays([pa.array((year << 32) + centre), pa.array(x @ direction), part["bng_ref"], part["vector"]],
                                                     names=["centre", "along", "bng_ref", "vector"])

    dealt = full.mapInArrow(deal, "centre long, along double, bng_ref string, vector array<double>")
    met = dealt.repartition("centre").sortWithinPartitions("centre", "along", "bng_ref").mapInArrow(
        _near_at_centres(window, k), "bng_ref string, year int, near array<struct<far double, neighbour string>>")
    near = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near")))), 1, k)
    graph = met.groupBy("bng_ref", "year").agg(near.alias("near")).select("bng_ref", "year", F.posexplode("near").alias("place", "n"))
    return graph.select("bng_ref", F.col("year").cast("smallint").alias("year"), (F.col("place") + 1).alias("rank"),
                        F.col("n.neighbour").alias("neighbour"), (-F.col("n.far")).alias("similarity"))


def _near_at_centres(window: int, k: int, block: int = 1024):
    """mapInArrow body over rows sorted by centre: each row's best ``k`` among those near it at the same centre,
    with their negated similarity."""

    def best(refs: pa.Array, x: np.ndarray, year: int, lo: int, hi: int) -> pa.RecordBatch:
        single = x.astype("float32")
        at, real = _closest(single[lo:hi], single, k, np.arange(lo, hi))
        far = -(x[lo:hi, None] * x[np.where(real, at, 0)]).sum(-1)
        pairs = pa.StructArray.from_arrays([pa.array(far[real]), refs.take(pa.array(at[real]))], names=["far", "neighbour"])
        ends = np.concatenate(([0], np.cumsum(real.sum(1)))).astype("int32")
        return pa.RecordBatch.from_arrays([refs.slice(lo, hi - lo), pa.array(np.full(hi - lo, year, "int32")), pa.ListArray.from_arrays(ends, pairs)],
                                          names=["bng_ref", "year", "near"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        refs, centres, x, done = pa.array([], pa.string()), np.zeros(0, "int64"), np.zeros((0, N_BANDS)), 0
        for batch in chain(batches, [None]):
            if batch is not None:
                refs = pa.concat_arrays([refs, batch["bng_ref"]])
                centres, x = np.concatenate((centres, batch["centre"].to_numpy())), np.concatenate((x, _units(_vectors_of(batch))))
            cuts = [0, *(np.flatnonzero(np.diff(centres)) + 1).tolist(), len(centres)]
            for a, b in pairwise(cuts):
                # The last centre's rows wait for those that follow them.
                while done < b and (batch is None or b < len(centres) or done + block + window <= b):
                    lo, hi = done, min(done + block, b)
                    first, last = max(a, lo - window), min(b, hi + window)
                    yield best(refs.slice(first, last - first), x[first:last], int(centres[a]) >> 32, lo - first, hi - first)
                    done = hi
            old = max(done - window, 0)
            refs, centres, x, done = refs.slice(old), centres[old:], x[old:], done - old

    return run


def classify(rows: DataFrame, features: str = "vector", label: str = "label", out: str = "predicted") -> DataFrame:
    """Adds the class, a whole number from 0, that a classifier gives each row after learning from the labelled ones.

    Rows with a null ``label`` teach nothing. Null features and null elements count as 0. The classifier is a multinomial
    logistic regression fitted by Spark over all labelled rows; without any, ``out`` is null.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    filled = F.transform(F.coalesce(features, F.array_repeat(F.lit(None).cast("double"), N_BANDS)), lambda x: F.coalesce(x, F.lit(0.0)))
    table = saved(rows.withColumn("_features", filled), "classified-rows")
    taught = table.where(F.col(label).isNotNull()).select(array_to_vector("_features").alias("_x"), F.col(label).cast("double").alias("_y"))
    if taught.isEmpty():
        return table.drop("_features").withColumn(out, F.lit(None).cast("int"))
    model = LogisticRegression(featuresCol="_x", labelCol="_y", predictionCol=out, family="multinomial", regParam=1e-4, maxIter=100).fit(taught)
    scored = model.transform(table.withColumn("_x", array_to_vector("_features")))
    return scored.select(*rows.columns, F.col(out).cast("int").alias(out))
