"""Approximate nearest neighbours by inner product, from vantage-point trees over shards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved, use


class ProductIndex:
    """Vectors in order of length, a tree for each range of lengths, searched for the largest inner products.

    Lengths in a tree differ by at most ``STEP``. One more component gives all its vectors the length of the longest,
    which turns the largest product into the smallest distance without making all distances alike. Trees are
    searched from the longest vectors down, and each only for queries whose products there could still matter.
    """

    STEP = 1.25

    def __init__(self, vectors: np.ndarray):
        self.vectors, lengths = vectors, np.linalg.norm(vectors, axis=1)
        steps = np.floor(np.log(lengths / lengths.max()) / -np.log(self.STEP)).astype(int)
        self.trees = []
        for step in np.unique(steps):
            rows = np.flatnonzero(steps == step)
            longest = lengths[rows].max()
            extra = np.sqrt(np.maximum(longest ** 2 - lengths[rows] ** 2, 0))
            self.trees.append((rows, longest, VantageTree(np.column_stack((vectors[rows], extra)))))

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and products of each query's ``k`` largest products, -1 and minus infinity where there are fewer."""
        lengths = np.linalg.norm(queries, axis=1)
        best, products = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
        for rows, longest, tree in self.trees:
            asked = np.flatnonzero(lengths * longest * (1 + 1e-9) >= products.min(1))
            # A query's length doesn't change the order of its products, but at the vectors' length distances are small.
            scaled = queries[asked] * (longest / lengths[asked])[:, None]
            near = tree.search(np.column_stack((scaled, np.zeros(len(asked)))), k, factor)[0]
            for i in range(0, len(asked), 256):
                part, found = asked[i:i + 256], near[i:i + 256]
                own = np.einsum("qkd,qd->qk", self.vectors[rows[found]], queries[part])
                both = np.concatenate((products[part], np.where(found < 0, -np.inf, own)), axis=1)
                named = np.concatenate((best[part], np.where(found < 0, -1, rows[found])), axis=1)
                top = np.argsort(-both, axis=1, kind="stable")[:, :k]
                products[part], best[part] = np.take_along_axis(both, top, 1), np.take_along_axis(named, top, 1)
        return best, products


class VantageTree:
    """A vantage-point tree over points, searched for many queries at a time.

    Each inner node splits its points by their distance from one of them at the median. Leaves hold
    up to ``leaf`` points, which are compared directly.
    """

    def __init__(self, points: np.ndarray, leaf: int = 64):
        self.points, self.leaf = points, leaf
        self.root = self._build(np.arange(len(points)), np.random.default_rng(0))

    def _build(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= self.leaf:
            return rows
        vantage = self.points[rng.choice(rows)]
        far = np.linalg.norm(self.points[rows] - vantage, axis=1)
        order = np.argsort(far, kind="stable")
        half = len(rows) // 2
        edge = (far[order[half - 1]] + far[order[half]]) / 2
        return vantage, edge, self._build(rows[order[:half]], rng), self._build(rows[order[half:]], rng)

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of each query's ``k`` nearest points, -1 and infinity where there are fewer.

        By the triangle inequality the far side of a node holds nothing nearer than the query's
        distance from the edge. It is skipped where that exceeds ``factor`` times the distance of the
        k-th point found so far: with factor 1 the search is exact, below it skips more.
        """
        self.near = np.full((len(queries), k), -1)
        self.far = np.full((len(queries), k), np.inf)
        self.queries, self.k, self.factor = queries, k, factor
        self._visit(self.root, np.arange(len(queries)))
        return self.near, self.far

    def _visit(self, node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if isinstance(node, np.ndarray):
            gap = self.queries[asked, None, :] - self.points[None, node, :] if len(asked) * len(node) < 4096 else None
            if gap is not None:
                distances = np.sqrt((gap ** 2).sum(2))
            else:
                q, p = self.queries[asked], self.points[node]
                distances = np.sqrt(np.maximum((q ** 2).sum(1)[:, None] + (p ** 2).sum(1) - 2 * q @ p.T, 0))
            rows = np.concatenate((self.near[asked], np.broadcast_to(node, distances.shape)), axis=1)
            distances = np.concatenate((self.far[asked], distances), axis=1)
            best = np.argpartition(distances, self.k - 1, axis=1)[:, :self.k]
            self.near[asked] = np.take_along_axis(rows, best, 1)
            self.far[asked] = np.take_along_axis(distances, best, 1)
            return
        vantage, edge, inner, outer = node
        away = np.linalg.norm(self.queries[asked] - vantage, axis=1) - edge
        inside = away < 0
        self._visit(inner, asked[inside])
        self._visit(outer, asked[~inside])
        worth = np.abs(away) <= self.factor * self.far[asked].max(1) + 1e-9
        self._visit(outer, asked[inside & worth])
        self._visit(inner, asked[~inside & worth])


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", factor: float = 0.6, shard_rows: int = 8192,
                       query_rows: int = 4096) -> DataFrame:
    """For each query the ``k`` vectors of largest inner product among all but its own id.

    Returns ``query_id, rank, vec_id, score``: ranks start at 1, ties go to the smaller id, and the
    score is the inner product of the vectors as given, in double precision. A query with fewer
    candidates gets all of them. ``queries`` has the columns of ``vectors``.

    Products become distances as :class:`ProductIndex` says. Candidates are dealt by a hash over shards of about
    ``shard_rows``, queries over blocks of about ``query_rows``; each pair of shard and block is one
    bounded task with its own tree, and its best ``k`` are merged by rank. Equal vectors are entered
    once with their ``k + 1`` smallest ids, which are all that can rank.

    ``factor`` trades exactness for speed, see :meth:`VantageTree.search`; 1 is exact. Vectors that
    are null or zero, of another length than most, or have null or non-finite components take no
    part, nor do null ids.
    """
    use(vectors.sparkSession)
    own, asked = _sound(vectors, id_col, vector_col), saved(_sound(queries, id_col, vector_col), "queries")
    same = Window.partitionBy("v").orderBy("id")
    points = saved(own.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).groupBy("v").agg(
        F.sort_array(F.collect_list("id")).alias("ids")), "points")
    dimensions, rows = points.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("rows")).orderBy(
        F.desc("rows"), "size").first() or (0, 0)
    shards, blocks = rows // shard_rows + 1, asked.count() // query_rows + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.where(F.size("v") == dimensions).select(
        "ids", "v", (F.abs(F.xxhash64("v")) % shards).cast("int").alias("shard"), every(blocks).alias("block"))
    right = asked.where(F.size("v") == dimensions).select(
        "id", "v", (F.abs(F.xxhash64("id")) % blocks).cast("int").alias("block"), every(shards).alias("shard"))

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        if not len(points) or not len(queries):
            return empty.astype({"query_id": "int64", "vec_id": "int64"})
        p, q = np.stack(points["v"]).astype(float), np.stack(queries["v"]).astype(float)
        near = ProductIndex(p).search(q, min(k + 1, len(p)), factor)[0]
        found = [(queries["id"].iat[i], other, s) for i in range(len(q)) for j, s in
                 zip(near[i][near[i] >= 0], p[near[i][near[i] >= 0]] @ q[i], strict=True)
                 for other in points["ids"].iat[j] if other != queries["id"].iat[i]]
        return pd.DataFrame(found, columns=empty.columns).sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _sound(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors as doubles, without rows that can't take part; a repeated row counts once."""
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col(id_col).isNotNull() & fine).select(F.col(id_col).cast("long").alias("id"), v.alias("v")).distinct()
