import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from rastergrid.functions import bands, crs, geometry, grid


def test_grid_prefix_examples(spark):
    df = spark.createDataFrame(
        [(430000, 110000, "SU"), (530000, 180000, "TQ"), (250000, 650000, "NS"), (700000, 0, None), (-1, 5, None)],
        "e long, n long, want string",
    )
    got = df.select(grid.grid_prefix("e", "n").alias("p"), "want").collect()
    assert [r.p for r in got] == [r.want for r in got]


def test_all_91_prefixes_distinct_and_round_trip(spark):
    pts = [(x * 100000, y * 100000) for x in range(7) for y in range(13)]
    df = spark.createDataFrame(pts, "e long, n long").select(
        "e", "n", grid.grid_prefix("e", "n").alias("p")
    ).select("e", "n", "p", grid.ref_bounds("p").alias("b"))
    rows = df.collect()
    assert len({r.p for r in rows}) == 91
    for r in rows:
        assert (r.b.minx, r.b.miny, r.b.size) == (r.e, r.n, 100000)


def test_grid_ref_and_bounds(spark):
    df = spark.createDataFrame([(530000, 180000), (410000, 140020), (299995, 150005)], "e long, n long")
    refs = [r[0] for r in df.select(grid.grid_ref("e", "n")).collect()]
    assert refs == ["TQ30008000", "SU10004002", "SS99995000"]
    cases = spark.createDataFrame(
        [("TQ38",), ("TQ38NE",), ("TQ30008000",), ("tq38",), ("TQ3",), ("IQ38",), ("TQ",), ("TQ3080SW",)], "ref string"
    )
    got = {r.ref: (r.b.minx, r.b.miny, r.b.maxx, r.b.maxy, r.b.size) for r in cases.select("ref", grid.ref_bounds("ref").alias("b")).collect()}
    assert got["TQ38"] == (530000, 180000, 540000, 190000, 10000)
    assert got["TQ38NE"] == (535000, 185000, 540000, 190000, 5000)
    assert got["TQ30008000"] == (530000, 180000, 530010, 180010, 10)
    assert got["TQ"] == (500000, 100000, 600000, 200000, 100000)
    assert got["TQ3080SW"] == (530000, 180000, 530500, 180500, 500)
    for bad in ("tq38", "TQ3", "IQ38"):
        assert got[bad] == (None,) * 5


def test_chunk_refs(spark):
    df = spark.createDataFrame([(535000, 185000)], "e long, n long")
    r = df.select(
        grid.chunk_ref("e", "n", 10000).alias("a"),
        grid.chunk_ref("e", "n", 1000).alias("b"),
        grid.chunk_ref("e", "n", 5000).alias("c"),
        grid.chunk_ref("e", "n", 50000).alias("d"),
        grid.chunk_ref("e", "n", 100000).alias("e"),
    ).first()
    assert tuple(r) == ("TQ38", "TQ3585", "TQ38NE", "TQNW", "TQ")


def test_projection_fixture_values(spark):
    pts = [(530000, 180000), (540000, 180000), (540000, 190000), (530000, 190000), (539000, 180500)]
    want_utm30 = [(699292.68, 5709783.21), (709294.34, 5709919.97), (709157.49, 5719921.72), (699155.83, 5719784.78), (708287.33, 5710406.38)]
    want_ll = [(-0.128354, 51.503991), (0.015633, 51.501604), (0.019609, 51.591463), (-0.124662, 51.593857), (0.001432, 51.506344)]
    df = spark.createDataFrame(pts, "e long, n long")
    out = crs.with_transformed(df, "e", "n", 27700, 32630, "x", "y")
    out = crs.with_transformed(out, "e", "n", 27700, 4326, "lon", "lat").collect()
    for r, (wx, wy), (wlon, wlat) in zip(out, want_utm30, want_ll):
        assert abs(r.x - wx) < 0.006 and abs(r.y - wy) < 0.006
        assert abs(r.lon - wlon) < 1e-6 and abs(r.lat - wlat) < 1e-6


def test_projection_column_matches_numpy_and_round_trips(spark):
    rng = np.random.default_rng(1)
    e = rng.uniform(100000, 650000, 50)
    n = rng.uniform(10000, 1200000, 50)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(e, n)], "e double, n double")
    out = crs.with_transformed(df, "e", "n", 27700, 32630, "x", "y")
    back = crs.with_transformed(out, "x", "y", 32630, 27700, "e2", "n2").collect()
    nx, ny = crs.transform_points(e, n, 27700, 32630)
    for i, r in enumerate(back):
        assert abs(r.x - nx[i]) < 1e-6 and abs(r.y - ny[i]) < 1e-6
        assert abs(r.e2 - r.e) < 0.01 and abs(r.n2 - r.n) < 0.01


def test_ordnance_survey_worked_example():
    lat = 52 + 39 / 60 + 27.2531 / 3600
    lon = 1 + 43 / 60 + 4.5177 / 3600
    e, n = crs.BNG_TM.forward(crs.ArrayStages(), np.array(lon), np.array(lat), crs.BNG_LON0, crs.BNG_FE, crs.BNG_FN)
    assert abs(e - 651409.903) < 0.001 and abs(n - 313177.270) < 0.001


def test_dequantise_values(spark):
    df = spark.createDataFrame([(0,), (127,), (-127,), (63,), (-128,)], "A00 tinyint")
    got = [r[0] for r in bands.dequantise(df).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - (127 / 127.5) ** 2) < 1e-15 and abs(got[2] + (127 / 127.5) ** 2) < 1e-15
    assert abs(got[3] - 0.24415224913) < 1e-10
    assert got[4] is None
    nan = bands.dequantise(df, dtype="float", nodata="nan").collect()[4][0]
    assert math.isnan(nan)


def test_cosine_similarity_null_bands(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, None], [2.0, 4.0, 5.0]), ([None, 1.0], [1.0, None]), ([0.0, 0.0], [1.0, 1.0])],
        "u array<double>, v array<double>",
    )
    got = [r[0] for r in df.select(bands.cosine_similarity("u", "v")).collect()]
    assert abs(got[0] - 1.0) < 1e-12 and got[1] is None and got[2] is None


def test_wkt_parse_and_wkb():
    kind, parts = geometry.parse_wkt("polygon((0 0,1 0,1 1,0 0))")
    assert kind == 3 and parts == [[[0.0, 0.0, 1.0, 0.0, 1.0, 1.0, 0.0, 0.0]]]
    kind, parts = geometry.parse_wkt("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 6, 5 5)))")
    assert kind == 6 and len(parts) == 2
    assert geometry.parse_wkb(geometry.to_wkb(kind, parts)) == parts
    for bad in ("POLYGON ((0 0, 1 0, 1 1))", "POLYGON ((0 0, 1 0, 1 1, 0 1))", "POINT (1 2)", "POLYGON ((0 0, 1 0, 1 1, 0 0)"):
        with pytest.raises(geometry.GeometryError):
            geometry.parse_wkt(bad)


def test_geometry_meets_box(spark):
    square_with_hole = geometry.parse_wkt("POLYGON ((0 0, 100 0, 100 100, 0 100, 0 0), (20 20, 80 20, 80 80, 20 80, 20 20))")[1]
    tri = geometry.parse_wkt("POLYGON ((0 0, 10 0, 0 10, 0 0))")[1]
    boxes = [
        (square_with_hole, (30, 30, 40, 40), False),   # inside the hole
        (square_with_hole, (10, 10, 15, 15), True),    # inside the ring area
        (square_with_hole, (80, 30, 90, 40), True),    # touches the hole's edge
        (square_with_hole, (100, 100, 110, 110), True),  # corner touch
        (square_with_hole, (100.5, 0, 110, 10), False),
        (square_with_hole, (-50, -50, 200, 200), True),  # contains the polygon
        (tri, (6, 6, 10, 10), False),                  # beyond the hypotenuse
        (tri, (5, 5, 10, 10), True),                   # touches the hypotenuse at a corner
    ]
    df = spark.createDataFrame(
        [(p, float(b[0]), float(b[1]), float(b[2]), float(b[3]), w) for p, b, w in boxes],
        "parts array<array<array<double>>>, a double, b double, c double, d double, want boolean",
    )
    got = df.select(geometry.geometry_meets_box("parts", F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]
