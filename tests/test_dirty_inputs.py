"""Inputs that once gave wrong results: null paths, oversized numbers, malformed text, planar files."""

import os
import tempfile

import numpy as np
import pytest

from rastergrid.functions.geometry import GeometryError, parse_wkt
from rastergrid.operators.catalog import asset_paths
from rastergrid.operators.learn import kmeans, pca
from rastergrid.operators.requests import validate_requests
from rastergrid.sources import geotiff

from .tiff_writer import write_geotiff


def test_null_path_has_no_object_key(spark):
    stac = spark.createDataFrame([("a", None), ("b", ("s3://bucket",)), ("c", ("s3://bucket/x/y",))],
                                 "id string, assets struct<data: string>").selectExpr(
        "id", "struct(struct(assets.data as href) as data) as assets")
    index = spark.createDataFrame([("",), ("plain",)], "path string")
    got = [(r.path, r.object_key, r.bucket, r.error) for r in asset_paths(stac, index).collect()]
    assert sorted(got, key=str) == sorted([
        (None, None, None, "no_path"), ("s3://bucket", "", "bucket", None), ("s3://bucket/x/y", "x/y", "bucket", None),
        (None, None, None, "no_path"), ("plain", "plain", None, None)], key=str)


def test_numbers_of_any_length_break_a_rule(spark):
    bounds = ["99999999999999999999,0,10,10", "0,0,99999999999999999999,10", "-99999999999999999999,0,10,10", "0,0,10000,10000"]
    rows = spark.createDataFrame([(i, b, "2020", None, None, "t", None) for i, b in enumerate(bounds)],
                                 "request_id long, bounds string, years string, chunk_size int, resampling string, table_name string, output_path string")
    got = [(r.valid, r.reason) for r in validate_requests(rows).orderBy("request_id").collect()]
    assert got == [(False, "bounds_order"), (False, "bounds_off_grid"), (False, "bounds_off_grid"), (True, None)]


def test_run_together_numbers_are_refused():
    with pytest.raises(GeometryError):
        parse_wkt("POLYGON((0.5.5, 1 0, 1 1, 0.5.5))")
    assert parse_wkt("polygon((0 0,1 0,1 1,0 0))")[0] == 3


def test_planar_blocks_survive_small_batches(spark):
    data = np.random.default_rng(1).integers(-127, 128, size=(64, 48, 48)).astype("int8")
    path = os.path.join(tempfile.mkdtemp(prefix="rg-tiff-"), "p.tif")
    write_geotiff(path, data, compression=50000, planar=2)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "10")
    try:
        rows = geotiff.tiff_pixels(spark, spark.createDataFrame([(path,)], "path string")).collect()
    finally:
        spark.conf.set(key, before)
    assert len(rows) == 48 * 48 and all(list(r.bands) == data[:, r.row, r.col].tolist() for r in rows)


def test_kmeans_and_pca_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(2)
    rows = [(f"c{i:04d}", 2020, rng.normal(size=64).tolist(), 64) for i in range(300)]
    vectors = spark.createDataFrame(rows, "bng_ref string, year int, vector array<double>, valid_bands int")
    few, many = ({r.bng_ref: r.cluster for r in kmeans(vectors.repartition(n), 4).collect()} for n in (2, 40))
    assert few == many and len(few) == 300
    few, many = ({r.bng_ref: r.pc1 for r in pca(vectors.repartition(n)).collect()} for n in (2, 40))
    assert all(few[k] == pytest.approx(many[k]) for k in few)
    with pytest.raises(RuntimeError):
        kmeans(vectors, 4, max_iter=1)
