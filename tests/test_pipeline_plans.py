"""The request pipeline end to end, and plan properties: pushed filters and shuffle counts."""

import re

import pytest
from pyspark.sql import functions as F

from rastergrid.plans import pipeline
from rastergrid.plans import queries as Q


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_request_pipeline_matches_mosaic(spark, root):
    stac = spark.read.parquet(f"{root}/stac_items.parquet")
    pixels = spark.read.parquet(f"{root}/tile_pixels.parquet")
    bounds = (516000, 150000, 531000, 151000)
    got = pipeline.ingest_cells(spark, stac, pixels, bounds, [2024])
    assert got.columns == pipeline.OUTPUT_COLUMNS
    rows = {(r.bng_ref, r.year): r for r in got.collect()}
    # Whole 10 km squares meeting the box, year 2024, from the all-pixel mosaic.
    ref = Q.mosaic_cells(spark, root).where(
        (F.col("year") == 2024) & (F.col("easting") >= 510000) & (F.col("easting") < 540000)
        & (F.col("northing") >= 150000) & (F.col("northing") < 160000)
    )
    want = {(r.bng_ref, r.year): r for r in ref.collect()}
    assert len(want) > 0
    assert set(rows) == set(want)
    for k, r in rows.items():
        assert tuple(r) == tuple(want[k])


def test_request_checks(spark):
    with pytest.raises(ValueError):
        pipeline.check_request((0, 0, 10, 10), [], 10000, "nearest")
    with pytest.raises(ValueError):
        pipeline.check_request((10, 0, 0, 10), [2024], 10000, "nearest")
    with pytest.raises(ValueError):
        pipeline.check_request((0, 0, 10, 10), [2024], 2500, "nearest")
    for bounds in ((-10, 0, 10, 10), (0, 0, 700_010, 10), (0, 0, 10), (0, 0, 10.5, 10)):
        with pytest.raises(ValueError):
            pipeline.check_request(bounds, [2024], 10000, "nearest")
    with pytest.raises(ValueError):
        pipeline.check_request((0, 0, 10, 10), [2024], 10000, "lanczos")
    assert pipeline.check_request((0, 0, 10, 10), [2024, 2023, 2024], 10000, "cubic") == [2023, 2024]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(Q.catalog_year_filter(spark, root))
    assert "PushedFilters: [IsNotNull(datetime), Or(" in plan or "GreaterThanOrEqual(datetime" in plan
    plan = _plan(Q.catalog_bbox_filter(spark, root))
    assert "GreaterThanOrEqual(bbox.xmax" in plan
    plan = _plan(Q.cell_spatial_filter(spark, root))
    assert "StringStartsWith(bng_ref,TQ)" in plan


def test_cell_chain_shuffles_once(spark, root):
    plan = _plan(Q.cell_year_change(spark, root))
    assert plan.count("Exchange") == 1
    plan = _plan(Q.cell_similarity_topk(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [
    "cell_year_change",
    "cell_change_hotspots",
    "aoi_year_similarity",
    "cell_aoi_zonal_stats",
    "cell_band_quantiles_approx",
    "cell_neighbour_similarity",
    "cell_vectors",
    "cell_coarsen_100m",
])
def test_vectors_are_built_in_a_fixed_number_of_tasks(spark, root, job):
    assert re.search(r"hashpartitioning\(bng_ref#\d+, \d+\), REPARTITION_BY_NUM", _plan(getattr(Q, job)(spark, root)))


def test_columns_pruned(spark, root):
    plan = _plan(Q.cell_counts(spark, root))
    assert "ReadSchema: struct<bng_ref:string,year:smallint>" in plan
