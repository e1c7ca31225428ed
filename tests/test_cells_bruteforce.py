"""Cell-table jobs checked against straightforward NumPy/pandas computations on sf0.01."""

import numpy as np
import pandas as pd
import pytest

from rastergrid.constants import BAND_COLUMNS
from rastergrid.operators import cells, learn
from rastergrid.plans import queries as Q


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def vectors_pd(root):
    ce = pd.read_parquet(f"{root}/cell_embeddings.parquet")
    ce["geometry"] = ce["geometry"].map(bytes)
    d = ce.drop_duplicates()
    b = d[BAND_COLUMNS].to_numpy(dtype="float64")
    deq = np.where(b == -128, np.nan, np.sign(b) * (b / 127.5) ** 2)
    frame = pd.DataFrame(deq, columns=BAND_COLUMNS)
    frame["bng_ref"] = d["bng_ref"].to_numpy()
    frame["year"] = d["year"].to_numpy()
    g = frame.groupby(["bng_ref", "year"])
    means = g[BAND_COLUMNS].mean()
    out = {k: v for k, v in zip(means.index, means.to_numpy())}
    variants = g.size().to_dict()
    return out, variants


def cos(u, v):
    m = ~np.isnan(u) & ~np.isnan(v)
    if not m.any():
        return None
    a, b = u[m], v[m]
    na, nb = np.sqrt((a * a).sum()), np.sqrt((b * b).sum())
    if na == 0 or nb == 0:
        return None
    return float((a * b).sum() / (na * nb))


def sw(ref):
    alpha = "ABCDEFGHJKLMNOPQRSTUVWXYZ"
    p1, p2 = alpha.index(ref[0]), alpha.index(ref[1])
    x = 5 * (p1 % 5 - 2) + p2 % 5
    y = 5 * (p1 // 5) + p2 // 5
    return x * 100000 + int(ref[2:6]) * 10, (19 - y) * 100000 + int(ref[6:10]) * 10


def test_vectors_are_spread_over_all_tasks(spark, root):
    """However small its shuffled size, the table isn't gathered in a few tasks; reruns are averaged and nodata skipped."""
    stored = spark.read.parquet(f"{root}/cell_embeddings.parquet")
    one = stored.limit(1).drop("A00", "A01")
    codes = [(10, -128), (10, -128), (-20, 5), (127, -128)]  # made-up reruns of one cell, two of them equal
    reruns = one.crossJoin(spark.createDataFrame(codes, "A00 byte, A01 byte"))
    (r,) = cells.cell_vectors(reruns).collect()
    assert r.variants == 3 and r.valid_bands == 64 - sum(one.first()[c] == -128 for c in BAND_COLUMNS[2:])
    assert r.vector[:2] == pytest.approx([(10**2 - 20**2 + 127**2) / 127.5**2 / 3, 5**2 / 127.5**2])
    assert cells.cell_vectors(stored).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_cell_vectors(spark, root, vectors_pd):
    want, variants = vectors_pd
    got = Q.cell_vectors(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.bng_ref, r.year)]
        g = np.array([np.nan if v is None else v for v in r.vector])
        assert np.allclose(g, w, equal_nan=True, rtol=0, atol=1e-12)
        assert r.variants == variants[(r.bng_ref, r.year)]
        assert r.valid_bands == int((~np.isnan(w)).sum())
        assert abs(r.norm - np.sqrt(np.nansum(w * w))) < 1e-9


def test_similarity_topk(spark, root, vectors_pd):
    want, _ = vectors_pd
    got = Q.cell_similarity_topk(spark, root).collect()
    q = "TQ30008000"
    for year in {y for (r, y) in want if r == q}:
        sims = [(-s, ref) for (ref, y), v in want.items() if y == year and ref != q
                for s in [cos(v, want[(q, year)])] if s is not None]
        best = sorted(sims)[:10]
        mine = sorted((r.rank, r.bng_ref, r.similarity) for r in got if r.year == year)
        assert [m[1] for m in mine] == [b[1] for b in best]
        assert all(abs(m[2] + b[0]) < 1e-9 for m, b in zip(mine, best))


def test_outliers_topk(spark, root, vectors_pd):
    want, _ = vectors_pd
    got = Q.cell_outliers_topk(spark, root).collect()
    years = {y for (_, y) in want}
    for year in years:
        full = {r: v for (r, y), v in want.items() if y == year and not np.isnan(v).any()}
        mean = np.mean(np.array(list(full.values())), axis=0)
        d = sorted((-float(np.linalg.norm(v - mean)), r) for r, v in full.items())[:20]
        mine = sorted((r.rank, r.bng_ref, r.distance) for r in got if r.year == year)
        assert [m[1] for m in mine] == [x[1] for x in d]


def test_neighbour_similarity(spark, root, vectors_pd):
    want, _ = vectors_pd
    pos = {(sw(r), y): v for (r, y), v in want.items()}
    got = Q.cell_neighbour_similarity(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        (e, n), v = sw(r.bng_ref), want[(r.bng_ref, r.year)]
        nbs = [pos.get(((e + dx, n + dy), r.year)) for dx, dy in ((10, 0), (-10, 0), (0, 10), (0, -10))]
        nbs = [x for x in nbs if x is not None]
        sims = [s for s in (cos(v, x) for x in nbs) if s is not None]
        assert r.neighbours == len(nbs)
        if sims:
            assert abs(r.similarity - np.mean(sims)) < 1e-9
        else:
            assert r.similarity is None


def test_year_change_and_hotspots(spark, root, vectors_pd):
    want, _ = vectors_pd
    got = {(r.bng_ref, r.year_from): r for r in Q.cell_year_change(spark, root).collect()}
    by_ref = {}
    for (ref, y) in want:
        by_ref.setdefault(ref, []).append(y)
    n = 0
    for ref, ys in by_ref.items():
        ys = sorted(ys)
        for a, b in zip(ys, ys[1:]):
            r = got[(ref, a)]
            n += 1
            s = cos(want[(ref, a)], want[(ref, b)])
            assert r.year_to == b
            assert (r.similarity is None and s is None) or abs(r.similarity - s) < 1e-9
            assert r.changed == (None if s is None else s < 0.5)
    assert n == len(got)


def test_kmeans_fixed_point(spark, root, vectors_pd):
    want, _ = vectors_pd
    got = Q.cell_kmeans(spark, root).collect()
    assert len(got) == len(want)
    for year in {y for (_, y) in want}:
        rows = [r for r in got if r.year == year]
        x = np.nan_to_num(np.array([want[(r.bng_ref, year)] for r in rows]))
        lab = np.array([r.cluster for r in rows])
        distinct = len({tuple(v) for v in x})
        if distinct >= 16:
            assert len(set(lab)) == 16
        cents = {k: x[lab == k].mean(0) for k in set(lab)}
        for i, r in enumerate(rows):
            d = {k: np.linalg.norm(x[i] - c) for k, c in cents.items()}
            assert abs(d[r.cluster] - r.distance) < 1e-9
            assert d[r.cluster] <= min(d.values()) * (1 + 1e-9) + 1e-12


def test_kmeans_of_large_years_takes_few_passes(spark, monkeypatch):
    """Years larger than one task's share end at a fixed point of all their vectors, many steps to a pass."""
    rng = np.random.default_rng(5)
    points = {(f"c{i:05d}", y): rng.normal(size=64) * np.linspace(2, 0.1, 64) for i in range(4000) for y in (2020, 2021)}
    vectors = spark.createDataFrame([(*key, v.tolist()) for key, v in points.items()], "bng_ref string, year int, vector array<double>")
    passes = []
    parts = learn._parts
    monkeypatch.setattr(learn, "_parts", lambda *a: passes.append(1) or parts(*a))
    got = learn.kmeans(vectors, 8, undecided=1000).collect()
    assert len(got) == len(points) and len(passes) <= 20
    for year in (2020, 2021):
        rows = [r for r in got if r.year == year]
        x, label = np.array([points[r.bng_ref, year] for r in rows]), np.array([r.cluster for r in rows])
        cents = np.array([x[label == j].mean(0) for j in range(8)])
        dist = np.linalg.norm(x[:, None] - cents[None], axis=2)
        assert np.all(dist[np.arange(len(x)), label] <= dist.min(1) * (1 + 1e-9))


def test_pca(spark, root, vectors_pd):
    want, _ = vectors_pd
    got = Q.cell_pca(spark, root).collect()
    full = {k: v for k, v in want.items() if not np.isnan(v).any()}
    assert len(got) == len(full)
    x = np.array([full[(r.bng_ref, r.year)] for r in got])
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(xc.T @ xc / len(x))
    comps = vecs[:, np.argsort(vals)[::-1][:3]].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    scores = xc @ comps.T
    mine = np.array([[r.pc1, r.pc2, r.pc3] for r in got])
    assert np.allclose(mine, scores, atol=1e-8)


def test_similarity_approx_recall(spark, root, vectors_pd):
    want, _ = vectors_pd
    got = Q.cell_similarity_approx(spark, root).collect()
    full = {k: v for k, v in want.items() if not np.isnan(v).any()}
    by_year = {}
    for (ref, y), v in full.items():
        by_year.setdefault(y, []).append((ref, v))
    exact = {}
    for y, items in by_year.items():
        refs = [r for r, _ in items]
        x = np.array([v for _, v in items])
        xn = x / np.linalg.norm(x, axis=1)[:, None]
        s = xn @ xn.T
        np.fill_diagonal(s, -np.inf)
        for i, ref in enumerate(refs):
            kth = np.sort(s[i])[::-1][min(9, len(refs) - 2)]
            exact[(ref, y)] = (set(np.array(refs)[s[i] >= kth - 1e-12]), {refs[j]: s[i, j] for j in range(len(refs))})
    hits = total = 0
    per_cell = {}
    for r in got:
        assert r.bng_ref != r.neighbour
        ok, sims = exact[(r.bng_ref, r.year)]
        assert abs(sims[r.neighbour] - r.similarity) < 1e-9
        hits += r.neighbour in ok
        total += 1
        per_cell[(r.bng_ref, r.year)] = per_cell.get((r.bng_ref, r.year), 0) + 1
    assert set(per_cell) == set(exact)
    for (ref, y), c in per_cell.items():
        assert c == min(10, len(by_year[y]) - 1)
    assert hits / total >= 0.9


def test_similar_cells_are_found_in_a_large_year(spark):
    """Made-up vectors in 1,500 loose groups, too many for one centre, and 400 equal ones."""
    rng = np.random.default_rng(8)
    x = np.repeat(rng.standard_normal((1500, 64)), 8, axis=0) + 0.8 * rng.standard_normal((12_000, 64))
    x[:400] = x[0]
    rows = [(f"c{i:05d}", 2024, v, 64) for i, v in enumerate(x.tolist())]
    got = learn.ann_graph(spark.createDataFrame(rows, "bng_ref string, year smallint, vector array<double>, valid_bands int")).toPandas()
    unit = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype("float32")
    similar = unit @ unit.T
    np.fill_diagonal(similar, -1)
    least = np.partition(similar, -10, axis=1)[:, -10]
    a, b = (got[c].str[1:].astype(int).to_numpy() for c in ("bng_ref", "neighbour"))
    assert len(got) == 120_000 and set(got["rank"]) == set(range(1, 11)) and len(set(zip(a, b, strict=True))) == len(got)
    assert np.mean(similar[a, b] >= least[a] - 1e-6) >= 0.9


def test_band_quantiles_and_stats(spark, root, vectors_pd):
    want, _ = vectors_pd
    q = Q.cell_band_quantiles_approx(spark, root).collect()
    st = {(r.year, r.band): r for r in Q.cell_band_stats(spark, root).collect()}
    for r in q:
        vals = np.sort([v[r.band] for (ref, y), v in want.items() if y == r.year and not np.isnan(v[r.band])])
        n = len(vals)
        assert r.n == n
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = min(max(int(np.ceil(p * n - 0.01 * n)), 1), n)
            hi = min(max(int(np.floor(p * n + 0.01 * n)), 1), n)
            assert vals[lo - 1] - 1e-12 <= got <= vals[hi - 1] + 1e-12
        s = st[(r.year, r.band)]
        assert s.n == n and abs(s.mean - vals.mean()) < 1e-12 and abs(s.stddev - vals.std()) < 1e-9
        assert s.min == vals[0] and s.max == vals[-1]


def test_distinct_approx(spark, root):
    exact = {r.year: r for r in Q.cell_counts(spark, root).collect()}
    for r in Q.cell_distinct_approx(spark, root).collect():
        e = exact[r.year]
        assert r.rows == e.rows
        assert abs(r.approx_cells - e.cells) <= 0.05 * e.cells
