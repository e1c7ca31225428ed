"""Layouts and exports of the cell table, vectors under records, and the classifier."""

import glob
import json
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rastergrid.constants import BAND_COLUMNS
from rastergrid.functions import crs, geometry, grid
from rastergrid.operators import cells, learn
from rastergrid.plans import queries as Q
from rastergrid.sources import geoparquet, geotiff
from rastergrid.sources.raster_export import export_rasters
from rastergrid.sources.sinks import cluster_rewrite, table_append


def row_groups(path, meets):
    """Row groups of a table, and those whose value ranges meet a condition."""
    every, met = 0, 0
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        for i in range(meta.num_row_groups):
            group = meta.row_group(i)
            stats = {c.path_in_schema: c.statistics for c in map(group.column, range(group.num_columns))}
            every, met = every + 1, met + bool(meets(stats))
    return every, met


@pytest.fixture(scope="module")
def ground(spark):
    """A made-up table of 100 by 100 km, a cell every 500 m."""
    at = spark.range(200 * 200).select((F.col("id") % 200 * 500 + 500_000).cast("int").alias("easting"),
                                       (F.floor(F.col("id") / 200) * 500 + 100_000).cast("int").alias("northing"))
    return at.withColumn("bng_ref", grid.grid_ref("easting", "northing")).withColumn("year", F.lit(2024)).cache()


def test_space_order_alternates_bits(spark):
    rows = [(0, 0), (10, 0), (0, 10), (699_990, 1_299_990), (530_000, 180_000), (-10, 0), (0, 1_300_000)]
    got = spark.createDataFrame(rows, "e int, n int").select(grid.space_order("e", "n")).collect()
    bits = lambda v, shift: sum((v // 10 >> i & 1) << 2 * i + shift for i in range(20))
    assert [r[0] for r in got] == [bits(e, 0) + bits(n, 1) for e, n in rows[:5]] + [None, None]


def test_a_box_of_ground_lies_in_few_row_groups(spark, ground):
    base = tempfile.mkdtemp(prefix="rg-cluster-")
    cluster_rewrite(ground, f"{base}/by_ref", files=200)
    cluster_rewrite(ground, f"{base}/by_place", by=("year", grid.space_order("easting", "northing")), files=200)

    def box(s):  # a 10 km square
        e, n = s["easting"], s["northing"]
        return e.max >= 510_000 and e.min < 520_000 and n.max >= 190_000 and n.min < 200_000

    (files, before), (_, after) = row_groups(f"{base}/by_ref", box), row_groups(f"{base}/by_place", box)
    assert files == 200 and 2 * after < before


def test_lookup_of_absent_cells_reads_no_row_group(spark, ground):
    path = tempfile.mkdtemp(prefix="rg-bloom-") + "/t"
    cluster_rewrite(ground, path, files=8, bloom=("bng_ref",))
    table = spark.read.parquet(path)

    def scanned(refs):
        found = cells.cell_lookup(table, refs=refs)
        rows, plan = found.collect(), found._jdf.queryExecution().executedPlan()
        return len(rows), sum(leaf.metrics().apply("numOutputRows").value() for leaf in
                              (plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size())))

    assert scanned(["TQ00105010"]) == (0, 0)  # within the table's ranges, but no cell is there
    found, read = scanned(["TQ00505050"])
    assert found == 1 and 0 < read <= 40_000 / 4


def test_vectors_of_a_bucketed_table_need_no_shuffle(spark, sf01):
    stored = spark.read.parquet(f"{sf01}/cell_embeddings.parquet")
    half = F.xxhash64("bng_ref", "year") % 2 == 0
    for part in (stored.where(half), stored.where(~half)):
        table_append(part, "bucketed_cells", bucket_by="bng_ref", buckets=8)
    got = cells.cell_vectors(spark.table("bucketed_cells"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    want = {tuple(r) for r in cells.cell_vectors(stored).select("bng_ref", "year", "variants").collect()}
    assert {tuple(r) for r in got.select("bng_ref", "year", "variants").collect()} == want
    spark.sql("DROP TABLE bucketed_cells")


def test_vectors_attached_to_records(spark, sf01):
    stored = spark.read.parquet(f"{sf01}/cell_embeddings.parquet")
    vectors = {}
    for r in cells.cell_vectors(stored).collect():
        vectors.setdefault(r.bng_ref, {})[r.year] = r.vector
    refs = sorted(vectors)[::40]
    corner = spark.createDataFrame([(r,) for r in refs], "r string").select(grid.ref_bounds("r")).collect()
    # Made-up records: two on each cell, one where nothing is stored, one off the grid, one without a place.
    points = [(i, b[0].minx + i % 10, b[0].miny + 9) for i, b in enumerate(corner + corner)] + [(900, 5, 5), (901, -5, 5), (902, None, 5)]
    got = cells.attach_vectors(spark.createDataFrame(points, "id int, easting int, northing int"), stored).collect()
    want = {(i, year): v for i in range(2 * len(refs)) for year, v in vectors[refs[i % len(refs)]].items()}
    assert {(r.id, r.year): r.vector for r in got} == want | {(i, None): None for i in (900, 901, 902)}
    assert len(got) == len(want) + 3


def test_exported_rasters_hold_every_valid_cell_once(spark, sf01):
    stored = spark.read.parquet(f"{sf01}/cell_embeddings.parquet")
    folder = tempfile.mkdtemp(prefix="rg-rasters-")
    files = pd.DataFrame([r.asDict() for r in export_rasters(stored, folder).collect()])
    rows = stored.select("bng_ref", "year", *BAND_COLUMNS).collect()
    valid = {}
    for r in rows:
        if any(c != -128 for c in r[2:]):
            valid.setdefault((r[0], r[1]), []).append(list(r[2:]))
    names = [f"{folder}/{y}/{c}.tif" for c, y in zip(files.chunk_ref, files.year, strict=True)]
    assert [open(n, "rb").read() for n in names] == list(files.content)
    source = spark.createDataFrame([(n, int(y)) for n, y in zip(names, files.year, strict=True)], "path string, year int")
    blocks = geotiff.decode_files(source)
    place = blocks.select("srid", "affine").distinct().collect()
    assert {p.srid for p in place} == {27700} and all(p.affine[0] == 10 and p.affine[4] == -10 for p in place)
    pixels = geotiff.block_pixels(blocks).where(F.exists("bands", lambda b: b != -128))
    got = pixels.select(grid.grid_ref("x", "y").alias("ref"), "year", "bands").collect()
    assert len(got) == len(valid) == files.cells.sum()
    assert all(r.bands in valid[r.ref, r.year] for r in got)


def test_geoparquet_names_its_crs_and_can_be_searched_by_box(spark, sf01):
    out = Q.geo_export(spark, sf01)
    folder = os.path.dirname(out.inputFiles()[0].removeprefix("file://"))
    name = sorted(glob.glob(f"{folder}/*.parquet"))[0]
    geo = json.loads(pq.read_schema(name).metadata[b"geo"])
    column = geo["columns"][geo["primary_column"]]
    assert geo["version"] == "1.1.0" and column["encoding"] == "WKB"
    assert column["covering"]["bbox"] == {c: ["bbox", c] for c in ("xmin", "ymin", "xmax", "ymax")}
    assert (column["crs"]["type"], column["crs"]["name"], column["crs"]["id"]) == ("GeographicCRS", "WGS 84", {"authority": "EPSG", "code": 4326})
    for r in out.select("geometry", "bbox").limit(300).collect():
        points = np.array(geometry.parse_wkb(r.geometry)[0][0]).reshape(-1, 2)
        assert tuple(r.bbox) == (*points.min(0), *points.max(0))
    assert "PushedFilters: [IsNotNull(bbox.xmin), LessThan(bbox.xmin" in out.where("bbox.xmin < 0")._jdf.queryExecution().toString()


@pytest.mark.parametrize("srid, zone, origin", [(27700, "British National Grid", -2.0), (32630, "UTM zone 30N", -3.0), (32755, "UTM zone 55S", 147.0)])
def test_projected_systems_are_complete(srid, zone, origin):
    got = geoparquet.projjson(srid)
    assert {"type", "name", "base_crs", "conversion", "coordinate_system", "id"} <= got.keys() and got["name"].endswith(zone)
    values = {p["name"]: p["value"] for p in got["conversion"]["parameters"]}
    # The projection's own origin lies at its false easting and northing.
    lat = values["Latitude of natural origin"]
    assert values["Longitude of natural origin"] == origin
    if srid != 27700:
        x, y = crs.transform_points([origin], [lat], 4326, srid)
        np.testing.assert_allclose([x[0], y[0]], [values["False easting"], values["False northing"]], atol=1e-3)
    with pytest.raises(ValueError):
        geoparquet.projjson(3857)


def test_classifier_learns_from_labelled_rows_only(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1200, 64))
    want = x[:, :3].argmax(1)
    rows = [(i, None if i == 7 else [None if j == i % 64 and i > 1100 else float(v) for j, v in enumerate(r)], int(y) if i < 900 else None)
            for i, (r, y) in enumerate(zip(x, want, strict=True))]
    table = spark.createDataFrame(rows, "id int, vector array<double>, label int")
    got = {r.id: r.predicted for r in learn.classify(table).collect()}
    assert len(got) == 1200 and np.mean([got[i] == want[i] for i in range(900, 1100)]) > 0.9
    assert {r.predicted for r in learn.classify(table.where("label IS NULL")).collect()} == {None}
