"""Pixel and warp jobs checked against NumPy/pandas computations."""

import numpy as np
import pandas as pd
import pytest

from rastergrid.functions import crs
from rastergrid.plans import queries as Q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def tiles(spark, root):
    return {r.path: r for r in Q.catalog_normalise(spark, root).collect()}


def distinct_pixels(root):
    px = pd.read_parquet(f"{root}/tile_pixels.parquet")
    px = px[px["bands"].notna()].copy()
    px["key"] = px["bands"].map(lambda b: tuple(int(v) for v in b))
    return px.drop_duplicates(["path", "col", "row", "key"])


def test_warp_nearest_complete_and_exact(spark, root):
    t = tiles(spark, root)
    px = distinct_pixels(root)
    got = {(r.path, r.easting, r.northing): (r.col, r.row) for r in Q.warp_nearest(spark, root).collect()}
    want = {}
    near_edge = set()
    for path, g in px.groupby("path"):
        tile = t.get(path)
        if tile is None or not (32601 <= tile.srid <= 32660 or 32701 <= tile.srid <= 32760):
            continue
        present = np.unique(g["col"].to_numpy().astype("int64") * 100000 + g["row"].to_numpy())
        cx = tile.c + tile.a * (g["col"] + 0.5) + tile.b * (g["row"] + 0.5)
        cy = tile.f + tile.d * (g["col"] + 0.5) + tile.e * (g["row"] + 0.5)
        be, bn = crs.transform_points(cx, cy, tile.srid, 27700)
        # Candidate cells: those within 20 m of some pixel centre.
        ci = np.unique(np.concatenate([
            (np.floor(be / 10).astype("int64") + dx) * 1000000 + np.floor(bn / 10).astype("int64") + dy
            for dx in (-2, -1, 0, 1, 2) for dy in (-2, -1, 0, 1, 2)
        ]))
        ee, nn = (ci // 1000000) * 10, (ci % 1000000) * 10
        ux, uy = crs.transform_points(ee + 5.0, nn + 5.0, 27700, tile.srid)
        det = tile.a * tile.e - tile.b * tile.d
        u = (tile.e * (ux - tile.c) - tile.b * (uy - tile.f)) / det
        v = (tile.a * (uy - tile.f) - tile.d * (ux - tile.c)) / det
        fu, fv = np.floor(u).astype("int64"), np.floor(v).astype("int64")
        hit = np.isin(fu * 100000 + fv, present) & (ee >= 0) & (ee < 700000) & (nn >= 0) & (nn < 1300000)
        edge = np.minimum(np.abs(u - np.round(u)), np.abs(v - np.round(v))) < 1e-6
        for e, n, a, b, ed in zip(ee[hit], nn[hit], fu[hit], fv[hit], edge[hit]):
            want[(path, int(e), int(n))] = (int(a), int(b))
            if ed:
                near_edge.add((path, int(e), int(n)))
    diff = set(got.items()) ^ set(want.items())
    assert {k for k, _ in diff} <= near_edge
    assert len(want) > 0 or len(got) == 0


def test_warp_kernels_shapes(spark, root):
    near = {(r.path, r.easting, r.northing): r.bands for r in Q.warp_nearest(spark, root).collect()}
    for job in (Q.warp_bilinear, Q.warp_cubic):
        rows = job(spark, root).collect()
        assert {(r.path, r.easting, r.northing) for r in rows} == set(near)
        for r in rows:
            nb = near[(r.path, r.easting, r.northing)]
            assert len(r.bands) == 64
            if all(v == -128 for v in nb):
                assert all(v == -128 for v in r.bands)
            assert all(-128 <= v <= 127 for v in r.bands)


def keys_weight(d):
    """Cubic convolution with a = -0.5."""
    d = abs(d)
    return 1.5 * d**3 - 2.5 * d**2 + 1 if d <= 1 else -0.5 * d**3 + 2.5 * d**2 - 4 * d + 2


@pytest.mark.parametrize("cubic", [False, True])
def test_warp_kernel_values(spark, root, cubic):
    """Values of some hundred cells, edges and partial nodata included, one tap at a time."""
    t, places = tiles(spark, root), {}
    for r in distinct_pixels(root).itertuples():
        key = (r.path, r.col, r.row)
        places[key] = min(places.get(key, r.key), r.key)
    rows = sorted((Q.warp_cubic if cubic else Q.warp_bilinear)(spark, root).collect())
    edges = 0
    for r in rows[::max(1, len(rows) // 400)]:
        tile = t[r.path]
        x, y = (float(v[0]) for v in crs.transform_points(np.array([r.easting + 5.0]), np.array([r.northing + 5.0]), 27700, tile.srid))
        det = tile.a * tile.e - tile.b * tile.d
        u = (tile.e * (x - tile.c) - tile.b * (y - tile.f)) / det - 0.5
        v = (tile.a * (y - tile.f) - tile.d * (x - tile.c)) / det - 0.5
        own = places[r.path, int(np.floor(u + 0.5)), int(np.floor(v + 0.5))]
        i, j = int(np.floor(u)), int(np.floor(v))
        near = {(dx, dy): places.get((r.path, i + dx, j + dy), ()) for dx in range(-1, 3) for dy in range(-1, 3)}
        edges += not all(near.values())
        for band in range(64):
            taps = {k: b[band] for k, b in near.items() if len(b) > band and b[band] != -128}
            inner = {k: (1 - abs(u - i - k[0])) * (1 - abs(v - j - k[1])) for k in taps if k[0] in (0, 1) and k[1] in (0, 1)}
            if all(c == -128 for c in own):
                want = -128
            elif cubic and len(taps) == 16:
                want = sum(c * keys_weight(u - i - dx) * keys_weight(v - j - dy) for (dx, dy), c in taps.items())
            elif sum(inner.values()) > 0:
                want = sum(w * taps[k] for k, w in inner.items()) / sum(inner.values())
            else:
                want = -128
            want = want if want == -128 else min(127, max(-127, want))
            assert abs(r.bands[band] - want) <= 0.5 + 1e-4, (r.path, r.easting, r.northing, band)
    assert edges > 0 or not rows


def test_native_mosaic(spark, root):
    t = tiles(spark, root)
    px = distinct_pixels(root)
    places = {}
    for r in px.itertuples():
        tile = t.get(r.path)
        if tile is None:
            continue
        x = tile.c + tile.a * (r.col + 0.5) + tile.b * (r.row + 0.5)
        y = tile.f + tile.d * (r.col + 0.5) + tile.e * (r.row + 0.5)
        places.setdefault((tile.srid, tile.year, x, y), []).append((r.path, r.key))
    want = {}
    for k, lst in places.items():
        valid = sorted((p, b) for p, b in lst if any(v != -128 for v in b))
        if valid:
            want[k] = (valid[0][0], len({p for p, _ in lst}), valid[0][1])
    got = {(r.srid, r.year, r.x, r.y): (r.path, r.tiles, tuple(r.bands)) for r in Q.native_mosaic_first_valid(spark, root).collect()}
    assert got == want


def test_pixel_window_and_scan(spark, root):
    t = tiles(spark, root)
    minx, miny, maxx, maxy = Q.WINDOW_BOX
    want = {}
    for tile in t.values():
        if tile.srid != Q.WINDOW_SRID:
            continue
        cols = [(x - tile.c) / tile.a for x in (minx, maxx)]
        rows = [(y - tile.f) / tile.e for y in (miny, maxy)]
        co, ro = max(0, int(min(cols))), max(0, int(min(rows)))
        ce, re_ = min(tile.width, int(np.ceil(max(cols)))), min(tile.height, int(np.ceil(max(rows))))
        if ce - co > 0 and re_ - ro > 0:
            want[tile.tile_id] = (co, ro, ce - co, re_ - ro, tile.path)
    got = {r.tile_id: (r.col_off, r.row_off, r.width_px, r.height_px) for r in Q.pixel_window(spark, root).collect()}
    assert got == {k: v[:4] for k, v in want.items()}
    px = pd.read_parquet(f"{root}/tile_pixels.parquet")
    px["key"] = px["bands"].map(lambda b: None if b is None else tuple(int(v) for v in b))
    px = px.drop_duplicates(["path", "col", "row", "key"])
    exp = 0
    for co, ro, w, h, path in want.values():
        g = px[(px.path == path) & (px.col >= co) & (px.col < co + w) & (px.row >= ro) & (px.row < ro + h)]
        exp += len(g)
    assert Q.raster_window_scan(spark, root).count() == exp


def test_raster_scan_boxes(spark, root):
    t = tiles(spark, root)
    for r in Q.raster_scan(spark, root).limit(500).collect():
        tile = t[r.path]
        xs = [tile.c + tile.a * i + tile.b * j for i, j in ((r.col, r.row), (r.col + 1, r.row + 1))]
        ys = [tile.f + tile.d * i + tile.e * j for i, j in ((r.col, r.row), (r.col + 1, r.row + 1))]
        assert (r.xmin, r.xmax, r.ymin, r.ymax) == (min(xs), max(xs), min(ys), max(ys))
        assert (r.year, r.srid) == (tile.year, tile.srid)


def test_pixel_quarantine(spark, root):
    t = tiles(spark, root)
    px = pd.read_parquet(f"{root}/tile_pixels.parquet")
    want = set()
    for (path, col, row), g in px.groupby(["path", "col", "row"]):
        vals = [tuple(int(v) for v in b) for b in g["bands"] if b is not None]
        n = len(g)
        if len(vals) < n:
            want.add((path, col, row, "null_bands", n))
        if any(len(v) != 64 for v in vals):
            want.add((path, col, row, "wrong_length", n))
        if len(set(vals)) > 1:
            want.add((path, col, row, "conflict", n))
        if path not in t:
            want.add((path, col, row, "unknown_tile", n))
    got = {(r.path, r.col, r.row, r.reason, r.rows) for r in Q.pixel_quarantine(spark, root).collect()}
    assert got == want


def test_mosaic_cells_output_shape(spark, root):
    df = Q.mosaic_cells(spark, root)
    rows = df.limit(50).collect()
    assert df.columns[:2] == ["bng_ref", "year"] and df.columns[-3:] == ["easting", "northing", "geometry"]
    for r in rows:
        assert len(r.geometry) == 93
        assert any(r[f"A{i:02d}"] != -128 for i in range(64))


def test_conflicting_copies_give_one_cell(spark, data_root):
    from pyspark.sql import functions as F

    from rastergrid.operators import catalog, warp

    root = f"{data_root}/sf0.01"
    stac = spark.read.parquet(f"{root}/stac_items.parquet")
    real = spark.read.parquet(f"{root}/tile_pixels.parquet").where(F.col("bands").isNotNull()).limit(20)
    # A made-up conflicting copy of every position: the same place with every band shifted by one.
    shifted = real.withColumn("bands", F.transform("bands", lambda v: F.when(v < 100, v + 1).otherwise(v).cast("tinyint")))
    pixels = real.unionByName(shifted)
    out = warp.warp_nearest(pixels, catalog.tiles(stac))
    keys = out.groupBy("path", "easting", "northing").count()
    assert keys.where("count > 1").count() == 0
    assert out.count() == warp.warp_nearest(real, catalog.tiles(stac)).count()
