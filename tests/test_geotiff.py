"""GeoTIFF files written by a test helper, read back through the Spark source."""

import os
import tempfile

import numpy as np
import pytest

from rastergrid.sources import geotiff

from .tiff_writer import write_geotiff


def made_up_raster(bands=64, height=37, width=45, seed=3):
    # Made-up band codes for the test, with some nodata pixels.
    rng = np.random.default_rng(seed)
    data = rng.integers(-127, 128, size=(bands, height, width)).astype("int8")
    data[:, 5:9, 10:20] = -128
    return data


@pytest.mark.parametrize(
    "opts",
    [
        dict(compression=1),
        dict(compression=8, predictor=2),
        dict(compression=50000, planar=2),
        dict(compression=8, big=True),
        dict(compression=8, tiled=False, block=(45, 7)),
        dict(compression=8, tiled=False, block=(45, 7), padded=False),
        dict(compression=1, tiled=False, block=(45, 16), padded=False, planar=2, predictor=2),
        dict(compression=50000, tiled=False, block=(45, 2**32 - 1), padded=False),
    ],
)
def test_round_trip(spark, opts):
    folder = tempfile.mkdtemp(prefix="rg-tiff-")
    data = made_up_raster()
    path = os.path.join(folder, "t.tif")
    write_geotiff(path, data, affine=(10.0, 0.0, 708040.0, 0.0, 10.0, 5710350.0), **opts)
    paths = spark.createDataFrame([(path,)], "path string")
    rows = geotiff.tiff_pixels(spark, paths).collect()
    assert len(rows) == data.shape[1] * data.shape[2]
    for r in rows:
        assert list(r.bands) == data[:, r.row, r.col].tolist()
    cat = geotiff.tiff_catalog(spark, paths).first()
    assert (cat.srid, cat.a, cat.c, cat.e, cat.f, cat.width, cat.height) == (32630, 10.0, 708040.0, 10.0, 5710350.0, 45, 37)


def test_window_reads_only_its_blocks(spark):
    folder = tempfile.mkdtemp(prefix="rg-tiff-")
    data = made_up_raster()
    path = os.path.join(folder, "w.tif")
    write_geotiff(path, data, compression=8)
    paths = spark.createDataFrame([(path,)], "path string")
    window = (20, 3, 10, 12)
    blocks = geotiff.tiff_blocks(spark, paths, window).collect()
    assert len(blocks) < len(geotiff.tiff_blocks(spark, paths).collect())
    rows = geotiff.tiff_pixels(spark, paths, window).collect()
    assert sorted((r.col, r.row) for r in rows) == [(c, r) for c in range(20, 30) for r in range(3, 15)]


def test_truncated_file_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="rg-tiff-")
    path = os.path.join(folder, "bad.tif")
    with open(path, "wb") as fh:
        fh.write(b"II*\0")  # made-up truncated file for the test
    with pytest.raises(Exception):
        geotiff.read_header(path)


def test_files_warp_like_the_pixel_table(spark):
    from pyspark.sql import functions as F

    from rastergrid.operators import warp

    folder = tempfile.mkdtemp(prefix="rg-tiff-")
    data = made_up_raster(height=20, width=30)
    # Two made-up bottom-up tiles, one per UTM zone, both over the same ground near BNG (539000, 180500).
    specs = [("t0.tif", 32630, (10.0, 0.0, 708040.0, 0.0, 10.0, 5710350.0)),
             ("t1.tif", 32631, (10.0, 0.0, 291660.0, 0.0, 10.0, 5710340.0))]
    for name, epsg, affine in specs:
        write_geotiff(os.path.join(folder, name), data, compression=8, predictor=2, affine=affine, epsg=epsg)
    paths = spark.createDataFrame([(os.path.join(folder, n),) for n, _, _ in specs], "path string")
    tiles = geotiff.tiff_catalog(spark, paths).withColumn("year", F.lit(2024))
    from_files = warp.warp_nearest(geotiff.tiff_pixels(spark, paths), tiles)
    rows = [(os.path.join(folder, n), int(c), int(r), data[:, r, c].tolist())
            for n, _, _ in specs for r in range(20) for c in range(30)]
    table = spark.createDataFrame(rows, "path string, col int, row int, bands array<tinyint>")
    from_table = warp.warp_nearest(table, tiles)
    a = sorted(tuple(x) for x in from_files.select("path", "easting", "northing", "col", "row").collect())
    b = sorted(tuple(x) for x in from_table.select("path", "easting", "northing", "col", "row").collect())
    assert a == b and len(a) > 500
    mosaic = warp.mosaic_first_valid(from_files.select("path", "year", "easting", "northing", "bands"))
    assert mosaic.count() == mosaic.select("easting", "northing").distinct().count()
