"""Spatial and catalog jobs checked against plain-Python computations."""

import numpy as np
import pandas as pd
import pytest

from rastergrid.functions import crs, geometry
from rastergrid.operators import spatial
from rastergrid.plans import queries as Q

from .brute_geometry import meets_box


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def sw(ref):
    alpha = "ABCDEFGHJKLMNOPQRSTUVWXYZ"
    p1, p2 = alpha.index(ref[0]), alpha.index(ref[1])
    x = 5 * (p1 % 5 - 2) + p2 % 5
    y = 5 * (p1 // 5) + p2 // 5
    return x * 100000 + int(ref[2:6]) * 10, (19 - y) * 100000 + int(ref[6:10]) * 10


def areas(root):
    aoi = pd.read_parquet(f"{root}/aoi_polygons.parquet")
    out = {}
    for r in aoi.itertuples():
        if r.srid != 27700:
            continue
        try:
            out[r.aoi_id] = geometry.parse_wkt(r.wkt)[1]
        except geometry.GeometryError:
            pass
    return out


def test_geo_import_statuses(spark, root):
    aoi = pd.read_parquet(f"{root}/aoi_polygons.parquet").set_index("aoi_id")
    got = Q.geo_import(spark, root).collect()
    assert len(got) == len(aoi)
    for r in got:
        src = aoi.loc[r.aoi_id]
        if pd.isna(src.srid):
            assert r.status == "missing_crs"
            continue
        try:
            kind, parts = geometry.parse_wkt(src.wkt)
        except geometry.GeometryError:
            assert r.status == "invalid_wkt"
            continue
        xs = [v for p in parts for ring in p for v in ring[0::2]]
        ys = [v for p in parts for ring in p for v in ring[1::2]]
        if src.srid == 4326 and (min(xs) < -180 or max(xs) > 180 or min(ys) < -90 or max(ys) > 90):
            assert r.status == "out_of_range"
        else:
            assert r.status == "ok"
            assert r.wkb_hex == geometry.to_wkb(kind, parts).hex().upper()


def test_cell_aoi_join(spark, root):
    cells = pd.read_parquet(f"{root}/cell_embeddings.parquet", columns=["bng_ref", "year"])
    want = []
    for aid, parts in areas(root).items():
        for r in cells.itertuples():
            e, n = sw(r.bng_ref)
            if meets_box(parts, e, n, e + 10, n + 10):
                want.append((aid, r.bng_ref, int(r.year)))
    got = [(r.aoi_id, r.bng_ref, int(r.year)) for r in Q.cell_aoi_join(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_cell_spatial_filter(spark, root):
    cells = pd.read_parquet(f"{root}/cell_embeddings.parquet", columns=["bng_ref", "year"])
    parts = geometry.parse_wkt(Q.SPATIAL_FILTER_WKT)[1]
    want = sorted((r.bng_ref, int(r.year)) for r in cells.itertuples()
                  if meets_box(parts, *sw(r.bng_ref), sw(r.bng_ref)[0] + 10, sw(r.bng_ref)[1] + 10))
    got = sorted((r.bng_ref, int(r.year)) for r in Q.cell_spatial_filter(spark, root).collect())
    assert got == want


def test_spatial_filter_hole_and_touch(spark):
    # Made-up cells for the test.
    df = spark.createDataFrame(
        [("TQ30008000", 2024), ("TQ30108010", 2024), ("TQ30208020", 2024), ("TQ30508050", 2024), ("TQ31008100", 2024)],
        "bng_ref string, year smallint",
    )
    from rastergrid.operators.spatial import spatial_filter

    # A 1 km square with a hole; (530500, 180500) lies inside the hole, (531000, 181000) on the far corner.
    wkt = ("POLYGON ((530010 180010, 531000 180010, 531000 181000, 530010 181000, 530010 180010), "
           "(530400 180400, 530700 180400, 530700 180700, 530400 180700, 530400 180400))")
    got = sorted(r.bng_ref for r in spatial_filter(df, wkt).collect())
    assert got == ["TQ30008000", "TQ30108010", "TQ30208020", "TQ31008100"]


def test_geometry_reproject(spark, root):
    got = Q.geometry_reproject(spark, root).collect()
    want = {}
    for aid, parts in areas(root).items():
        for pi, p in enumerate(parts, 1):
            for ri, ring in enumerate(p, 1):
                xs, ys = crs.transform_points(ring[0::2], ring[1::2], 27700, 32630)
                for vi, (x, y) in enumerate(zip(xs, ys), 1):
                    want[(aid, pi, ri, vi)] = (x, y)
    assert len(got) == len(want)
    for r in got:
        x, y = want[(r.aoi_id, r.part, r.ring, r.vertex)]
        assert abs(r.x - x) < 1e-6 and abs(r.y - y) < 1e-6


def latest(stac):
    mx = stac.groupby("id")["updated"].transform("max")
    return stac[stac["updated"] == mx].drop_duplicates("id")


def srid_of(row):
    if row.proj_epsg is not None and not pd.isna(row.proj_epsg) and row.proj_epsg != 0:
        return int(row.proj_epsg)
    props = dict(row.properties) if row.properties is not None else {}
    try:
        return int(props.get("proj:epsg"))
    except (TypeError, ValueError):
        return None


def test_catalog_scan_and_index_scan(spark, root):
    stac = pd.read_parquet(f"{root}/stac_items.parquet")
    env = crs.box_envelope(Q.LONDON_BOUNDS, 27700, 4326)
    want = set()
    for r in latest(stac).itertuples():
        if r.datetime.year in Q.LONDON_YEARS and meets_box(geometry.parse_wkb(r.geometry), *env):
            want.add(r.id)
    got = {r.tile_id for r in Q.catalog_scan(spark, root).collect()}
    assert got == want
    idx = pd.read_parquet(f"{root}/tile_index.parquet")
    want_i = set()
    for r in idx.itertuples():
        if r.path and r.year in Q.LONDON_YEARS and meets_box(geometry.parse_wkb(r.geometry), *env):
            want_i.add((r.path, r.year))
    got_i = {(r.path, r.year) for r in Q.catalog_index_scan(spark, root).collect()}
    assert got_i == want_i


def test_catalog_normalise(spark, root):
    stac = pd.read_parquet(f"{root}/stac_items.parquet")
    versions = stac.groupby("id")["updated"].nunique().to_dict()
    want = {}
    for r in latest(stac).itertuples():
        path = r.assets["data"]["href"] or None
        s = srid_of(r)
        if path and s:
            want[r.id] = (path, s, r.datetime.year, versions[r.id], tuple(r.proj_transform), tuple(r.proj_shape))
    got = Q.catalog_normalise(spark, root).collect()
    assert {r.tile_id for r in got} == set(want)
    for r in got:
        path, s, y, v, t, shape = want[r.tile_id]
        assert (r.path, r.srid, r.year, r.versions) == (path, s, y, v)
        assert (r.a, r.b, r.c, r.d, r.e, r.f) == t and (r.height, r.width) == shape


def test_catalog_reconcile(spark, root):
    stac = latest(pd.read_parquet(f"{root}/stac_items.parquet"))
    idx = pd.read_parquet(f"{root}/tile_index.parquet")
    s = {}
    for r in stac.itertuples():
        s.setdefault((r.assets["data"]["href"], r.datetime.year), []).append(srid_of(r))
    i = {}
    for r in idx.itertuples():
        code = None
        if r.crs is not None and str(r.crs).upper().startswith("EPSG:"):
            code = int(str(r.crs)[5:])
        i.setdefault((r.path, int(r.year)), []).append(code)
    got = {(r.path, r.year): r for r in Q.catalog_reconcile(spark, root).collect()}
    assert set(got) == set(s) | set(i)
    for k, r in got.items():
        status = "both" if k in s and k in i else ("stac_only" if k in s else "index_only")
        assert r.status == status
        se = max([c for c in s.get(k, []) if c is not None], default=None)
        ie = max([c for c in i.get(k, []) if c is not None], default=None)
        assert (r.stac_epsg, r.index_epsg) == (se, ie)
        assert r.crs_match == (se is not None and se == ie)


def test_zonal_stats_and_year_similarity(spark, root):
    vectors = {(r.bng_ref, r.year): r.vector for r in Q.cell_vectors(spark, root).collect()}
    matched = {}
    for r in Q.cell_aoi_join(spark, root).collect():
        matched.setdefault((r.aoi_id, r.year), set()).add(r.bng_ref)
    means = {}
    got = {(r.aoi_id, r.year): r for r in Q.cell_aoi_zonal_stats(spark, root).collect()}
    assert set(got) == set(matched)
    for key, refs in matched.items():
        v = np.array([vectors[ref, key[1]] for ref in refs], float)
        valid = ~np.isnan(v)
        assert got[key].cells == len(refs)
        assert got[key].valid_fraction == pytest.approx(valid.mean())
        means[key] = np.where(valid.any(0), np.where(valid, v, 0).sum(0) / np.maximum(valid.sum(0), 1), np.nan)
        assert np.allclose(np.array(got[key].mean, float), means[key], equal_nan=True)
    similar = {(r.aoi_id, r.year_from): (r.year_to, r.similarity) for r in Q.aoi_year_similarity(spark, root).collect()}
    for area in {a for a, _ in means}:
        years = sorted(y for a, y in means if a == area)
        for y, after in zip(years, years[1:]):
            a, b = means[area, y], means[area, after]
            both = ~np.isnan(a) & ~np.isnan(b)
            cosine = a[both] @ b[both] / np.sqrt((a[both] @ a[both]) * (b[both] @ b[both]))
            assert similar.pop((area, y)) == (after, pytest.approx(cosine))
    assert not similar


def test_area_buckets_carry_only_near_edges(spark):
    ring = [(0.0, 0.0), (9500.0, 0.0), (9500.0, 9500.0), (0.0, 9500.0), (0.0, 0.0)]
    hole = [(4200.0, 4200.0), (4400.0, 4200.0), (4400.0, 4400.0), (4200.0, 4200.0)]
    parts = [[[v for p in r for v in p] for r in (ring, hole)]]
    areas = spark.createDataFrame([(1, parts)], "aoi_id long, parts array<array<array<double>>>")
    got = {(r.bx, r.by): r for r in spatial._area_buckets(areas).collect()}
    assert got[2, 2].interior and got[2, 2].edges is None
    assert not got[4, 4].interior and len(got[4, 4].edges[0]) == 4
    assert sum(r.interior for r in got.values()) == 8 * 8 - 1


def test_geometry_check(spark, root):
    stored = {}
    for r in pd.read_parquet(f"{root}/cell_embeddings.parquet", columns=["bng_ref", "geometry"]).itertuples():
        stored.setdefault(r.bng_ref, []).append(r.geometry)
    got = {r.bng_ref: r for r in Q.cell_geometry_check(spark, root).collect()}
    assert set(got) == set(stored)
    for ref, geometries in stored.items():
        if ref is None or len(ref) != 10:
            continue
        x, y = sw(ref)
        ring = [float(v) for p in ((x, y), (x + 10, y), (x + 10, y + 10), (x, y + 10), (x, y)) for v in p]
        want = geometry.to_wkb(3, [[ring]])
        assert got[ref].expected == want.hex().upper()
        assert got[ref].consistent == all(g is not None and bytes(g) == want for g in geometries)
