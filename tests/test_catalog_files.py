"""Catalogs built from files, catalog filters by footprint, and finished work that newer tiles make stale."""


import numpy as np
from pyspark.sql import functions as F

from rastergrid.functions import crs, geometry
from rastergrid.operators import catalog, runlog
from rastergrid.plans import queries as Q
from rastergrid.session import saved
from rastergrid.sources.catalog import as_stac, build_catalog

HEADER = ("path string, year int, srid int, height int, width int, a double, b double, c double, d double, e double, f double, error string")


def test_catalog_matches_the_files_own_boxes(spark, sf01):
    files = {r.path: r for r in spark.read.parquet(f"{sf01}/raster_files.parquet").drop("content").collect()}
    got = Q.catalog_build(spark, sf01).collect()
    assert {r.path for r in got} == {r.path for r in Q.geotiff_scan(spark, sf01).select("path").distinct().collect()}
    for r in got:
        f = files[r.path]
        xs, ys = crs.transform_points([f.xmin, f.xmax, f.xmax, f.xmin], [f.ymin, f.ymin, f.ymax, f.ymax], f.srid, 4326)
        np.testing.assert_allclose([r.xmin, r.ymin, r.xmax, r.ymax], [xs.min(), ys.min(), xs.max(), ys.max()], atol=1e-9)
        ring = np.array(geometry.parse_wkb(r.footprint)[0][0]).reshape(-1, 2)
        assert len(ring) == 5 and (ring[0] == ring[-1]).all()
        assert {tuple(p) for p in ring.round(7)} == {tuple(p) for p in np.column_stack((xs, ys)).round(7)}
        assert (r.srid, r.year, r.width * 10, r.height * 10) == (f.srid, f.year, f.xmax - f.xmin, f.ymax - f.ymin)


def test_row_direction_does_not_move_a_tile_and_lookups_find_it(spark):
    # A made-up tile over BNG (539000, 180500), stored north-up and bottom-up, and a broken one.
    rows = [("down.tif", 2024, 32630, 30, 40, 10.0, 0.0, 708040.0, 0.0, -10.0, 5710650.0, None),
            ("up.tif", 2024, 32630, 30, 40, 10.0, 0.0, 708040.0, 0.0, 10.0, 5710350.0, None),
            ("bad.tif", 2024, *(None,) * 9, "no content")]
    built = build_catalog(spark.createDataFrame(rows, HEADER)).cache()
    down, up = built.orderBy("path").collect()
    assert (down.xmin, down.ymin, down.xmax, down.ymax) == (up.xmin, up.ymin, up.xmax, up.ymax)
    work = spark.createDataFrame([(1, "TQ3880", 2024, 538000, 180000, 539000, 181000), (1, "TQ0000", 2024, 500000, 100000, 501000, 101000)],
                                 "request_id long, chunk_ref string, year int, minx int, miny int, maxx int, maxy int")
    got = catalog.tile_lookup(work, as_stac(built)).collect()
    assert [(r.chunk_ref, r.path, r.crs) for r in sorted(got)] == [("TQ3880", p, "EPSG:32630") for p in ("down.tif", "up.tif")]


def test_stale_items_by_hand(spark, sf01):
    # Tiles of the raster files, which lie where ingests ran, published at made-up times, some of them twice.
    built = as_stac(Q.catalog_build(spark, sf01))
    at = lambda day: built.withColumn("updated", F.lit(day).cast("timestamp"))
    stac = saved(at("2010-01-01").union(at("2040-01-01").where(F.xxhash64("id") % 2 == 0)), "published")
    stale = runlog.stale_items(Q.ingest_work_items(spark, sf01), spark.read.parquet(f"{sf01}/ingest_log.parquet"), stac).collect()
    log = {r.run_id: r for r in spark.read.parquet(f"{sf01}/ingest_log.parquet").collect()}
    updated, tiles, ended = {}, {}, {}
    for r in stac.select("id", "updated").collect():
        updated[r.id] = max(updated.get(r.id, r.updated), r.updated)
    for r in catalog.tile_lookup(Q.ingest_work_items(spark, sf01), stac).collect():
        tiles.setdefault((r.request_id, r.chunk_ref, r.year), set()).add(r.tile_id)
    for r in log.values():
        key = r.request_id, r.chunk_ref, r.year
        if r.status in ("succeeded", "no_tiles", "no_data"):
            ended[key] = max(ended.get(key, r.started_at), r.started_at)
    work = {(r.request_id, r.chunk_ref, r.year) for r in Q.ingest_work_items(spark, sf01).collect()}
    want = {}
    for key in work & ended.keys():
        newest = max((updated[t] for t in tiles.get(key, ())), default=None)
        want[key] = ended[key], len(tiles.get(key, ())), newest, newest is not None and newest > ended[key]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in stale} == want and len(stale) == len(want)
    assert {r.stale for r in stale} == {True, False}


def test_footprints_and_not_their_boxes_decide(spark, sf01):
    box = catalog.GB_FILTER_BOX
    every = spark.read.parquet(f"{sf01}/stac_items.parquet")
    got = {(r.id, r.updated) for r in Q.catalog_footprint_filter(spark, sf01).collect()}
    near = {(r.id, r.updated) for r in Q.catalog_bbox_filter(spark, sf01).collect()}

    def clipped(points, axis, limit, keep_above):
        """The part of a polygon on one side of a line (Sutherland and Hodgman)."""
        out = []
        for p, q in zip(points, points[1:] + points[:1], strict=True):
            inside, after = ((v[axis] >= limit) == keep_above or v[axis] == limit for v in (p, q))
            if inside:
                out.append(p)
            if inside != after:
                t = (limit - p[axis]) / (q[axis] - p[axis])
                out.append(tuple(a + t * (b - a) for a, b in zip(p, q, strict=True)))
        return out

    want = set()
    for r in every.collect():
        ring = [tuple(p) for p in np.array(geometry.parse_wkb(r.geometry)[0][0]).reshape(-1, 2).tolist()][:-1]
        for axis, limit, above in ((0, box[0], True), (0, box[2], False), (1, box[1], True), (1, box[3], False)):
            ring = clipped(ring, axis, limit, above) if ring else ring
        if ring:
            want.add((r.id, r.updated))
    assert got == want and got <= near
