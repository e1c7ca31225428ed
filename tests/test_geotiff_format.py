"""The GeoTIFF format of ``spark.read``: files and blocks that a filter leaves out are never read."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rastergrid.sources import geotiff_format

from .tiff_writer import write_geotiff


@pytest.fixture()
def folder(spark, tmp_path, monkeypatch):
    """Made-up files of three years: one good, one with spoilt blocks in its upper half, one that is no raster."""
    geotiff_format.register(spark)
    data = np.random.default_rng(1).integers(-128, 128, size=(64, 64, 48)).astype("int8")
    for year in (2022, 2023, 2024):
        os.makedirs(tmp_path / str(year))
        write_geotiff(str(tmp_path / f"{year}/t.tif"), data, affine=(10.0, 0.0, 1000.0, 0.0, 10.0, 2000.0), compression=8, block=(16, 16))
    with open(tmp_path / "2023/t.tif", "r+b") as f:
        f.seek(os.path.getsize(tmp_path / "2023/t.tif") // 2)
        f.write(b"spoilt" * 5000)
    (tmp_path / "2024/t.tif").write_text("<html>an error page</html>")
    (tmp_path / "2022/notes.txt").write_text("no raster")
    return data, str(tmp_path)


def test_pixels_of_a_year(spark, folder):
    data, path = folder
    got = spark.read.format("geotiff").load(path).where("year = 2022").collect()
    assert {(r.col, r.row, r.srid, r.x, r.y, r.year) for r in got} == {
        (c, r, 32630, 1005.0 + 10 * c, 2005.0 + 10 * r, 2022) for c in range(48) for r in range(64)}
    assert all(r.bands == data[:, r.row, r.col].tolist() for r in got)


def test_a_box_reads_only_its_blocks(spark, folder):
    data, path = folder
    table = spark.read.format("geotiff").load(path).where(F.col("year").isin(2023))
    box = (F.col("x") > 1100) & (F.col("x") <= 1165) & (F.col("y") >= 2000) & (F.col("y") < 2150)
    got = table.where(box).collect()
    assert {(r.col, r.row) for r in got} == {(c, r) for c in range(10, 17) for r in range(15)}
    assert all(r.bands == data[:, r.row, r.col].tolist() for r in got)
    with pytest.raises(Exception):
        table.collect()  # the other blocks are spoilt


def test_broken_files_fail_or_are_skipped(spark, folder):
    _, path = folder
    with pytest.raises(Exception, match="not a TIFF file"):
        spark.read.format("geotiff").load(path).where("year = 2024").collect()
    lenient = spark.read.format("geotiff").option("ignoreCorruptFiles", "true").load(path)
    assert lenient.where("year >= 2024").count() == 0 and lenient.where("year < 2023").count() == 48 * 64
