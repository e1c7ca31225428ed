"""Raster files held as rows, ingest reruns over them, change regions and tile agreement."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from rastergrid.constants import BAND_COLUMNS
from rastergrid.functions import crs
from rastergrid.operators import catalog, cells, pixels
from rastergrid.plans import queries as Q
from rastergrid.plans.rerun import rerun
from rastergrid.sources import geotiff
from rastergrid.streaming import runlog_status

from .tiff_writer import write_geotiff


def made_up_file(affine, height=30, width=40, seed=1, **opts):
    # Made-up band codes for the test, with a corner of nodata pixels.
    data = np.random.default_rng(seed).integers(-127, 128, size=(64, height, width)).astype("int8")
    data[:, :6, :7] = -128
    path = os.path.join(tempfile.mkdtemp(prefix="rg-file-"), "t.tif")
    write_geotiff(path, data, affine=affine, **opts)
    with open(path, "rb") as f:
        return data, f.read()


def test_scan_reads_whole_files_and_sets_broken_ones_aside(spark, sf01):
    files = {r.path: r for r in spark.read.parquet(f"{sf01}/raster_files.parquet").collect()}
    got = Q.geotiff_scan(spark, sf01).groupBy("path", "srid").agg(
        F.count("*").alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        F.min(F.size("bands")).alias("least"), F.countDistinct("col", "row").alias("places")).collect()
    broken = {"r00000003.tiff", "r00000005.tiff", "r00000007.tiff", "r00000013.tiff"}  # no content, an error page, cut off
    assert {r.path for r in got} == {p for p in files if os.path.basename(p) not in broken}
    for r in got:
        f = files[r.path]
        assert (r.srid, r.x0 - 5, r.x1 + 5, r.y0 - 5, r.y1 + 5) == (f.srid, f.xmin, f.xmax, f.ymin, f.ymax)
        assert r.n == r.places == (f.xmax - f.xmin) * (f.ymax - f.ymin) / 100 and r.least == 64


BOX = (708040.0, 5710350.0, 708440.0, 5710650.0)
ASKED = ("request_id long, bounds string, years string, chunk_size int, resampling string, submitted_at string, "
         "table_name string, output_path string")
FILES = "path string, year int, srid int, xmin double, ymin double, xmax double, ymax double"


def warped(data, affine, squares):
    """Each 10 m cell of the squares with the pixel under its centre, looked up one square at a time."""
    a, _, c, _, e, f = affine
    found = {}
    for minx, miny, size in squares:
        east, north = (x.ravel() for x in np.meshgrid(np.arange(minx, minx + size, 10), np.arange(miny, miny + size, 10)))
        x, y = crs.transform_points(east + 5.0, north + 5.0, 27700, 32630)
        col, row = np.floor((x - c) / a).astype(int), np.floor((y - f) / e).astype(int)
        inside = (col >= 0) & (col < data.shape[2]) & (row >= 0) & (row < data.shape[1])
        for i in np.flatnonzero(inside):
            bands = data[:, row[i], col[i]].tolist()
            if bands != [-128] * 64:
                found[int(east[i]), int(north[i])] = bands
    return found


def stored_cells(rows):
    got = {(r.easting, r.northing): [r[b] for b in BAND_COLUMNS] for r in rows}
    assert len(got) == len(rows)
    return got


def test_rerun_writes_every_cell_once_and_logs_attempts(spark, sf01):
    # Made-up requests and files near BNG (539000, 180500): one good file, one cut off, one square without files.
    affine = (10.0, 0.0, 708040.0, 0.0, 10.0, 5710350.0)
    data, content = made_up_file(affine, compression=8, predictor=2)
    files = spark.createDataFrame(
        [("a.tif", 2024, 32630, *BOX, bytearray(content)), ("b.tif", 2024, 32630, *BOX, bytearray(content[:len(content) // 2])),
         ("c.tif", 2023, 32630, *BOX, None)], FILES + ", content binary")
    base = tempfile.mkdtemp(prefix="rg-rerun-")
    asked = spark.createDataFrame([(1, "530000,180000,540000,190000", "2022,2023,2024", 10000, None, None, None, f"{base}/cells")], ASKED)
    log = spark.read.parquet(f"{sf01}/ingest_log.parquet").limit(0)
    got = {r.year: r for r in rerun(asked, log, files, f"{base}/log").collect()}
    assert {y: (r.status, r.files, r.failed_files, r.attempt) for y, r in got.items()} == {
        2022: ("no_tiles", 0, 0, 1), 2023: ("failed", 1, 1, 1), 2024: ("succeeded", 2, 1, 1)}
    logged = spark.read.schema(log.schema).parquet(f"{base}/log")
    assert "c.tif" in logged.where("year = 2023").first().error
    stored = spark.read.parquet(f"{base}/cells")
    assert stored_cells(stored.collect()) == warped(data, affine, [(530000, 180000, 10000)])
    assert stored.count() == got[2024].rows_written
    again = rerun(asked, logged, files, f"{base}/log2").collect()
    assert [(r.year, r.attempt, r.status) for r in again] == [(2023, 2, "failed")]
    rerun(asked, log, files, f"{base}/log3").collect()  # as after a run that stopped before it could log
    assert spark.read.parquet(f"{base}/cells").count() == got[2024].rows_written


def test_each_request_gets_its_own_squares_from_paths(spark, sf01):
    # A made-up file larger than the squares asked for, opened by its path; one request names a table.
    affine = (10.0, 0.0, 706000.0, 0.0, -10.0, 5713000.0)
    data, content = made_up_file(affine, height=500, width=600, compression=50000, planar=2, block=(64, 64))
    base = tempfile.mkdtemp(prefix="rg-paths-")
    with open(f"{base}/big.tif", "wb") as f:
        f.write(content)
    files = spark.createDataFrame([(f"{base}/big.tif", 2024, 32630, 706000.0, 5708000.0, 712000.0, 5713000.0),
                                   (f"{base}/gone.tif", 2024, 32630, *BOX)], FILES)
    asked = spark.createDataFrame([(1, "539000,180000,540000,181000", "2024", 1000, None, None, "asked_cells", None),
                                   (2, "538000,180000,540000,181000", "2024", 1000, None, None, None, f"{base}/cells")], ASKED)
    log = spark.read.parquet(f"{sf01}/ingest_log.parquet").limit(0)
    for attempt in (1, 2):  # the second one replaces what the first one wrote
        got = rerun(asked, log, files, f"{base}/log{attempt}").collect()
        assert sorted((r.request_id, r.status, r.files, r.failed_files) for r in got) == [(i, "succeeded", 2, 1) for i in (1, 2, 2)]
        one, two = spark.table("asked_cells"), spark.read.parquet(f"{base}/cells")
        assert stored_cells(one.collect()) == warped(data, affine, [(539000, 180000, 1000)])
        assert stored_cells(two.collect()) == warped(data, affine, [(538000, 180000, 1000), (539000, 180000, 1000)])
        assert {r.chunk_ref for r in two.select("chunk_ref").distinct().collect()} == {"TQ3880", "TQ3980"}
    spark.sql("DROP TABLE asked_cells")


def test_only_the_blocks_of_a_window_are_fetched(spark):
    affine = (10.0, 0.0, 0.0, 0.0, 10.0, 0.0)
    data, content = made_up_file(affine, height=300, width=400, block=(32, 32))
    path = os.path.join(tempfile.mkdtemp(prefix="rg-window-"), "t.tif")
    with open(path, "wb") as f:
        f.write(content)
    # Made-up windows: one inside a block, one over four; the rest of the file is nobody's.
    boxes = [[330.0, 330.0, 400.0, 400.0], [1200.0, 600.0, 1300.0, 700.0]]
    files = spark.createDataFrame([(path, 2024, boxes)], "path string, year int, boxes array<array<double>>")
    blocks = geotiff.decode_files(files).collect()
    assert {(b.col, b.row) for b in blocks} == {(32, 32), (96, 32), (128, 32), (96, 64), (128, 64)} and len(blocks) == 5
    for b in blocks:
        want = data[:, b.row:b.row + 32, b.col:b.col + 32]
        np.testing.assert_array_equal(np.frombuffer(b.codes, np.int8).reshape(32, b.width, 64), np.moveaxis(want, 0, 2))


def test_change_regions_match_a_flood_fill(spark):
    rng = np.random.default_rng(5)
    at = sorted({(int(e), int(n)) for e, n in rng.integers(0, 25, size=(330, 2))})
    # Made-up changes across the edge of a 100 km square, in two pairs of years.
    rows = [(f"{'TQ' if e < 12 else 'TR'}{(9988 + e) % 10000:04d}{5000 + n:04d}", 2018 + n % 2 * 0, 2019, 0.25, True) for e, n in at]
    rows += [(r[0], 2019, 2020, 0.5, i % 3 > 0) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "bng_ref string, year_from smallint, year_to smallint, similarity double, changed boolean")
    want = set()
    for year, wanted in ((2018, lambda i: True), (2019, lambda i: i % 3 > 0)):
        left = {p: rows[i][0] for i, p in enumerate(at) if wanted(i)}
        while left:
            todo, refs = [next(iter(left))], []
            while todo:
                p = todo.pop()
                if p in left:
                    refs.append(left.pop(p))
                    todo += [(p[0] + 1, p[1]), (p[0] - 1, p[1]), (p[0], p[1] + 1), (p[0], p[1] - 1)]
            want.add((year, min(refs), len(refs)))
    got = cells.change_regions(df).collect()
    assert {(r.year_from, r.region, r.cells) for r in got} == want and len(got) == len(want)


def test_overlap_agreement_by_hand(spark):
    # Made-up pixels of two tiles, the second shifted by one column.
    a, b = [5] * 64, [6] * 63 + [-128]
    clean = spark.createDataFrame([("a", 1, 0, a), ("a", 2, 0, a), ("b", 0, 0, b), ("b", 1, 0, [-128] * 64)],
                                  "path string, col int, row int, bands array<tinyint>")
    tiles = spark.createDataFrame([("a", 32630, 2024, 10., 0., 0., 0., 10., 0.), ("b", 32630, 2024, 10., 0., 10., 0., 10., 0.)],
                                  "path string, srid int, year int, a double, b double, c double, d double, e double, f double")
    assert [tuple(r) for r in pixels.overlap_agreement(clean, tiles).collect()] == [(32630, 2024, "a", "b", 1, 1, 1.0)]


def test_a_replayed_or_broken_off_merge_changes_nothing(spark, sf01):
    stac = spark.read.parquet(f"{sf01}/stac_items.parquet")
    target = tempfile.mkdtemp(prefix="rg-upsert-") + "/t"
    os.makedirs(f"{target}/_temporary/0")  # what a merge that broke off leaves
    catalog.upsert_batch(spark, target, stac)
    files = sorted(os.listdir(target))
    want = sorted(map(str, catalog.read_current(spark, target).collect()))
    catalog.upsert_batch(spark, target, stac.limit(50))
    assert sorted(os.listdir(target)) == files
    assert sorted(map(str, catalog.read_current(spark, target).collect())) == want


def test_stream_results_skip_unfinished_attempts(spark):
    out = tempfile.mkdtemp(prefix="rg-status-")
    spark.range(3).write.parquet(f"{out}/batch_id=1/attempt=b")
    for broken in ("batch_id=1/attempt=a", "batch_id=2/attempt=a"):  # made-up remains of crashed writes
        os.makedirs(f"{out}/{broken}/_temporary")
    assert runlog_status.read_status(spark, out).count() == 3
