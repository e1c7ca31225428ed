"""Request-level projection, grid and geometry jobs against NumPy and plain Python."""

import json
import struct

import numpy as np
import pandas as pd
import pytest

from rastergrid.functions import crs, geometry
from rastergrid.plans import queries as Q

from .brute_geometry import meets_box


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def valid(spark, root):
    return {r.request_id: r for r in Q.ingest_request_validation(spark, root).collect() if r.valid}


def test_point_and_bbox_reproject(spark, root):
    v = valid(spark, root)
    pts = {r.request_id: (r.x, r.y) for r in Q.point_reproject(spark, root).collect()}
    boxes = {r.request_id: r for r in Q.bbox_reproject(spark, root).collect()}
    assert set(pts) == set(v) == set(boxes)
    for rid, r in v.items():
        xs, ys = crs.transform_points([r.minx, r.maxx, r.maxx, r.minx], [r.miny, r.miny, r.maxy, r.maxy], 27700, 32630)
        assert abs(pts[rid][0] - xs[0]) < 1e-6 and abs(pts[rid][1] - ys[0]) < 1e-6
        b = boxes[rid]
        assert np.allclose([b.xmin, b.ymin, b.xmax, b.ymax], [xs.min(), ys.min(), xs.max(), ys.max()], atol=1e-6)


def test_bbox_geometry(spark, root):
    v = valid(spark, root)
    for r in Q.bbox_geometry(spark, root).collect():
        q = v[r.request_id]
        ring = [[q.minx, q.miny], [q.maxx, q.miny], [q.maxx, q.maxy], [q.minx, q.maxy], [q.minx, q.miny]]
        assert json.loads(r.geojson) == {"type": "Polygon", "coordinates": [ring]}
        want = struct.pack("<BIII", 1, 3, 1, 5) + b"".join(struct.pack("<2d", *p) for p in ring)
        assert r.wkb_hex == want.hex().upper() and r.srid == 27700


def test_source_envelope(spark, root):
    got = Q.source_envelope(spark, root).collect()
    grid = {r.chunk_ref: r for r in Q.ingest_chunk_grid(spark, root).collect()}
    assert len(got) == 3 * len(grid)
    for r in got:
        s = grid[r.chunk_ref]
        env = crs.box_envelope((s.minx, s.miny, s.maxx, s.maxy), 27700, r.srid, padding=500)
        assert np.allclose([r.xmin, r.ymin, r.xmax, r.ymax], env, atol=1e-6)


def prefix(e, n):
    if not (0 <= e < 700000 and 0 <= n < 1300000):
        return None
    a = "ABCDEFGHJKLMNOPQRSTUVWXYZ"
    x, y = e // 100000, 19 - n // 100000
    return a[y - y % 5 + (x + 10) // 5] + a[(5 * y) % 25 + x % 5]


def test_grid_prefix_and_ref(spark, root):
    checked = {r.request_id: r for r in Q.ingest_request_validation(spark, root).collect() if r.minx is not None}
    pre = {r.request_id: r for r in Q.grid_prefix(spark, root).collect()}
    refs = {r.request_id: r for r in Q.grid_ref(spark, root).collect()}
    assert set(pre) == set(checked) == set(refs)
    for rid, c in checked.items():
        assert pre[rid].sw_prefix == prefix(c.minx, c.miny) and pre[rid].ne_prefix == prefix(c.maxx, c.maxy)
        for (e, n), got in (((c.minx, c.miny), refs[rid].sw_ref), ((c.maxx, c.maxy), refs[rid].ne_ref)):
            p = prefix(e, n)
            want = None if p is None else f"{p}{(e % 100000) // 10:04d}{(n % 100000) // 10:04d}"
            assert got == want


def test_grid_ref_bounds(spark, root):
    for r in Q.grid_ref_bounds(spark, root).collect():
        if r.minx is None:
            continue
        assert r.maxx - r.minx == r.size and r.maxy - r.miny == r.size
        assert prefix(r.minx, r.miny) == r.ref[:2]


def test_tile_lookup_bruteforce(spark, root):
    stac = pd.read_parquet(f"{root}/stac_items.parquet")
    mx = stac.groupby("id")["updated"].transform("max")
    latest = stac[stac["updated"] == mx].drop_duplicates("id")
    items = Q.ingest_work_items(spark, root).collect()
    envs = {}
    want = set()
    for it in items:
        key = (it.minx, it.miny, it.maxx, it.maxy)
        if key not in envs:
            envs[key] = crs.box_envelope(key, 27700, 4326)
        env = envs[key]
        for t in latest.itertuples():
            if t.datetime.year != it.year:
                continue
            b = t.bbox
            if b["xmax"] < env[0] or b["xmin"] > env[2] or b["ymax"] < env[1] or b["ymin"] > env[3]:
                continue
            if meets_box(geometry.parse_wkb(t.geometry), *env):
                want.add((it.request_id, it.chunk_ref, it.year, t.id))
    got = Q.ingest_tile_lookup(spark, root).collect()
    assert {(r.request_id, r.chunk_ref, r.year, r.tile_id) for r in got} == want
    by = {}
    for r in got:
        by.setdefault((r.request_id, r.chunk_ref, r.year), []).append((r.path, r.tile_id, r.tile_rank))
    for lst in by.values():
        assert [x[2] for x in sorted(lst)] == list(range(1, len(lst) + 1))


def test_years_that_do_not_fit_are_no_years(spark):
    from rastergrid.operators.requests import validate_requests

    # Made-up requests; the second one's last year is too large for any table.
    rows = [(i, "0,0,1000,1000", years, 1000, None, "t", None) for i, years in enumerate(("2024,2023", "2024,99999999999"))]
    asked = spark.createDataFrame(rows, "request_id long, bounds string, years string, chunk_size int, resampling string, table_name string, output_path string")
    assert [(r.valid, r.reason, r.years) for r in validate_requests(asked).orderBy("request_id").collect()] == [
        (True, None, [2023, 2024]), (False, "years_unparsable", None)]
