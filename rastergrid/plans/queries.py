"""The library's jobs as functions of ``(spark, root)``, where ``root`` holds the tables.

Each returns a lazy DataFrame; nothing runs until the caller acts on it (a few jobs that must
write tables, such as the catalog upsert and the stream monitor, do their writes first and return
the table they produced).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastergrid.operators import boxes, catalog, cells, pixels, requests, runlog, spatial, warp
from rastergrid.sources import catalog as catalog_src
from rastergrid.sources.tables import read_table

# Default parameters of the jobs.
LONDON_BOUNDS = (520830, 170402, 542137, 187507)
LONDON_YEARS = (2024, 2025)
YEAR_FILTER_YEARS = (2019, 2024)
WINDOW_BOX = (686000, 5680000, 696000, 5690000)
WINDOW_SRID = 32630
QUERY_CELL = "TQ30008000"
SPATIAL_FILTER_WKT = "POLYGON ((532322 176872, 532322 181313, 526975 181313, 526975 176872, 532322 176872))"
UTM30N = 32630


def _t(spark, root, name):
    from rastergrid.session import ship_package

    ship_package(spark)
    return read_table(spark, root, name)


def _valid(spark, root):
    return requests.valid_requests(_t(spark, root, "ingest_requests"))


def _vectors(spark, root):
    return cells.cell_vectors(_t(spark, root, "cell_embeddings"))


def _tiles(spark, root):
    return catalog.tiles(_t(spark, root, "stac_items"))


# -- requests ---------------------------------------------------------------------------------

def grid_prefix(spark: SparkSession, root: str) -> DataFrame:
    return requests.corner_prefixes(_t(spark, root, "ingest_requests"))


def grid_ref(spark: SparkSession, root: str) -> DataFrame:
    return requests.corner_refs(_t(spark, root, "ingest_requests"))


def grid_ref_bounds(spark: SparkSession, root: str) -> DataFrame:
    from rastergrid.functions import grid

    refs = _t(spark, root, "ingest_log").select(F.col("chunk_ref").alias("ref")).unionByName(
        _t(spark, root, "cell_embeddings").select(F.col("bng_ref").alias("ref"))
    ).distinct()
    return refs.withColumn("_b", grid.ref_bounds("ref")).select("ref", "_b.*")


def ingest_request_validation(spark: SparkSession, root: str) -> DataFrame:
    return requests.validate_requests(_t(spark, root, "ingest_requests"))


def ingest_chunk_grid(spark: SparkSession, root: str) -> DataFrame:
    return requests.chunk_grid(_valid(spark, root)).select(
        "request_id", "chunk_ref", "minx", "miny", "maxx", "maxy", "pixels", "a", "b", "c", "d", "e", "f"
    )


def ingest_work_items(spark: SparkSession, root: str) -> DataFrame:
    return requests.work_items(_valid(spark, root)).select(
        "request_id", "chunk_ref", F.col("year").cast("int").alias("year"), "minx", "miny", "maxx", "maxy"
    )


def ingest_estimate(spark: SparkSession, root: str) -> DataFrame:
    return requests.estimate(_valid(spark, root))


def ingest_duplicate_work(spark: SparkSession, root: str) -> DataFrame:
    return requests.duplicate_work(_valid(spark, root))


def bbox_geometry(spark: SparkSession, root: str) -> DataFrame:
    return boxes.bbox_geometry(_valid(spark, root)).select("request_id", "geojson", "wkb_hex", "srid")


def point_reproject(spark: SparkSession, root: str) -> DataFrame:
    return boxes.point_reproject(_valid(spark, root), "minx", "miny", 27700, UTM30N).select("request_id", "x", "y")


def bbox_reproject(spark: SparkSession, root: str) -> DataFrame:
    return boxes.bbox_reproject(_valid(spark, root), UTM30N).select("request_id", "xmin", "ymin", "xmax", "ymax")


def source_envelope(spark: SparkSession, root: str) -> DataFrame:
    squares = requests.chunk_grid(_valid(spark, root)).select("chunk_ref", "minx", "miny", "maxx", "maxy").dropDuplicates(["chunk_ref"])
    return boxes.source_envelope(squares)


# -- catalog ----------------------------------------------------------------------------------

def catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    return catalog_src.catalog_scan(_t(spark, root, "stac_items"), LONDON_BOUNDS, LONDON_YEARS)


def catalog_index_scan(spark: SparkSession, root: str) -> DataFrame:
    return catalog_src.index_scan(_t(spark, root, "tile_index"), LONDON_BOUNDS, LONDON_YEARS)


def catalog_bbox_filter(spark: SparkSession, root: str) -> DataFrame:
    return catalog.bbox_filter(_t(spark, root, "stac_items")).select(
        "id", "updated", F.col("bbox.xmin").alias("xmin"), F.col("bbox.ymin").alias("ymin"),
        F.col("bbox.xmax").alias("xmax"), F.col("bbox.ymax").alias("ymax"),
    )


def catalog_year_filter(spark: SparkSession, root: str) -> DataFrame:
    from rastergrid.functions.time import utc_year

    return catalog.year_filter(_t(spark, root, "stac_items"), YEAR_FILTER_YEARS).select(
        "id", "updated", "datetime", utc_year("datetime").cast("int").alias("year")
    )


def catalog_footprint_filter(spark: SparkSession, root: str) -> DataFrame:
    return catalog.footprint_filter(_t(spark, root, "stac_items")).select("id", "updated")


def catalog_asset_path(spark: SparkSession, root: str) -> DataFrame:
    return catalog.asset_paths(_t(spark, root, "stac_items"), _t(spark, root, "tile_index"))


def catalog_crs(spark: SparkSession, root: str) -> DataFrame:
    return catalog.crs_codes(_t(spark, root, "stac_items"), _t(spark, root, "tile_index"))


def catalog_normalise(spark: SparkSession, root: str) -> DataFrame:
    return _tiles(spark, root)


def catalog_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return catalog.reconcile(_t(spark, root, "stac_items"), _t(spark, root, "tile_index"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    return catalog.coverage(_t(spark, root, "stac_items"))


def catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """A catalog of the raster files in storage; it and the unreadable files are written to the shared folder."""
    from rastergrid.session import saved
    from rastergrid.sources import geotiff

    headers = saved(geotiff.file_headers(_t(spark, root, "raster_files")), "raster-file-headers")
    built = saved(catalog_src.build_catalog(headers), "built-catalog")
    saved(catalog_src.as_stac(built), "built-catalog-items")
    return built


def ingest_tile_lookup(spark: SparkSession, root: str) -> DataFrame:
    work = requests.work_items(_valid(spark, root)).select("request_id", "chunk_ref", F.col("year").cast("int").alias("year"),
                                                          "minx", "miny", "maxx", "maxy")
    return catalog.tile_lookup(work, _t(spark, root, "stac_items"))


# -- run log ----------------------------------------------------------------------------------

def _work(spark, root):
    return requests.work_items(_valid(spark, root)).select("request_id", "chunk_ref", F.col("year").cast("int").alias("year"))


def ingest_resume(spark: SparkSession, root: str) -> DataFrame:
    return runlog.resume(_work(spark, root), _t(spark, root, "ingest_log"))


def ingest_failures(spark: SparkSession, root: str) -> DataFrame:
    return runlog.failures(_t(spark, root, "ingest_log"))


def ingest_stale_items(spark: SparkSession, root: str) -> DataFrame:
    """Finished work items, and whether a tile was published after they ran."""
    work = requests.work_items(_valid(spark, root)).select(
        "request_id", "chunk_ref", F.col("year").cast("int").alias("year"), "minx", "miny", "maxx", "maxy")
    return runlog.stale_items(work, _t(spark, root, "ingest_log"), _t(spark, root, "stac_items"))


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return runlog.run_summary(_valid(spark, root), _work(spark, root), _t(spark, root, "ingest_log"))


def ingest_table_audit(spark: SparkSession, root: str) -> DataFrame:
    return runlog.table_audit(_t(spark, root, "ingest_log"), _t(spark, root, "cell_embeddings"))


def ingest_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Runs outstanding work items over the raster files; each destination and the log get a new folder."""
    import re

    from rastergrid.plans.rerun import rerun
    from rastergrid.session import scratch_path

    base = scratch_path(spark, "ingest-rerun")
    return rerun(_t(spark, root, "ingest_requests"), _t(spark, root, "ingest_log"), _t(spark, root, "raster_files"),
                 f"{base}/log", lambda name: f"{base}/cells/{re.sub(r'[^A-Za-z0-9.]+', '-', name)}")


# -- cells ------------------------------------------------------------------------------------

def cell_vectors(spark: SparkSession, root: str) -> DataFrame:
    return _vectors(spark, root)


def cell_counts(spark: SparkSession, root: str) -> DataFrame:
    return cells.counts(_t(spark, root, "cell_embeddings"))


def cell_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    return cells.distinct_approx(_t(spark, root, "cell_embeddings"))


def cell_prefix_counts(spark: SparkSession, root: str) -> DataFrame:
    return cells.prefix_counts(_t(spark, root, "cell_embeddings"))


def cell_chunk_coverage(spark: SparkSession, root: str) -> DataFrame:
    return cells.chunk_coverage(_t(spark, root, "cell_embeddings"))


def cell_band_stats(spark: SparkSession, root: str) -> DataFrame:
    return cells.band_stats(_vectors(spark, root))


def cell_band_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return cells.band_quantiles_approx(_vectors(spark, root))


def cell_coarsen_100m(spark: SparkSession, root: str) -> DataFrame:
    return cells.coarsen_100m(_vectors(spark, root))


def cell_neighbour_similarity(spark: SparkSession, root: str) -> DataFrame:
    return cells.neighbour_similarity(_vectors(spark, root))


def cell_year_change(spark: SparkSession, root: str) -> DataFrame:
    return cells.year_change(_vectors(spark, root))


def cell_change_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return cells.change_hotspots(cells.year_change(_vectors(spark, root)))


def cell_change_regions(spark: SparkSession, root: str) -> DataFrame:
    """Connected regions of cells that changed between two years."""
    return cells.change_regions(cells.year_change(_vectors(spark, root)))


def cell_similarity_topk(spark: SparkSession, root: str, query_ref: str = QUERY_CELL, k: int = 10) -> DataFrame:
    ce = _t(spark, root, "cell_embeddings")
    query = cells.cell_vectors(ce.where(F.col("bng_ref") == query_ref)).select("year", "vector")
    return cells.similarity_topk(cells.cell_vectors(ce), query, k=k, query_ref=query_ref)


def cell_outliers_topk(spark: SparkSession, root: str) -> DataFrame:
    return cells.outliers_topk(_vectors(spark, root))


def cell_geometry_check(spark: SparkSession, root: str) -> DataFrame:
    return cells.geometry_check(_t(spark, root, "cell_embeddings"))


# -- areas and spatial ------------------------------------------------------------------------

def geo_import(spark: SparkSession, root: str) -> DataFrame:
    return spatial.import_areas(_t(spark, root, "aoi_polygons")).drop("parts")


def geometry_reproject(spark: SparkSession, root: str) -> DataFrame:
    return spatial.geometry_reproject(spatial.bng_areas(_t(spark, root, "aoi_polygons")), UTM30N)


def cell_spatial_filter(spark: SparkSession, root: str, wkt: str = SPATIAL_FILTER_WKT) -> DataFrame:
    return spatial.spatial_filter(_t(spark, root, "cell_embeddings"), wkt)


def cell_aoi_join(spark: SparkSession, root: str) -> DataFrame:
    return spatial.cell_aoi_join(_t(spark, root, "cell_embeddings"), _t(spark, root, "aoi_polygons"))


def cell_aoi_zonal_stats(spark: SparkSession, root: str) -> DataFrame:
    return spatial.zonal_stats(_vectors(spark, root), _t(spark, root, "aoi_polygons"))


def aoi_year_similarity(spark: SparkSession, root: str) -> DataFrame:
    return spatial.area_year_similarity(spatial.zonal_stats(_vectors(spark, root), _t(spark, root, "aoi_polygons")))


# -- pixels and warps -------------------------------------------------------------------------

def _pixels(spark, root):
    return _t(spark, root, "tile_pixels")


def raster_scan(spark: SparkSession, root: str) -> DataFrame:
    return pixels.raster_scan(_pixels(spark, root), _tiles(spark, root))


def pixel_window(spark: SparkSession, root: str) -> DataFrame:
    return pixels.pixel_windows(_tiles(spark, root), WINDOW_BOX, WINDOW_SRID).drop("path")


def raster_window_scan(spark: SparkSession, root: str) -> DataFrame:
    windows = pixels.pixel_windows(_tiles(spark, root), WINDOW_BOX, WINDOW_SRID)
    return pixels.window_scan(_pixels(spark, root), windows)


def pixel_native_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return pixels.native_coordinates(_pixels(spark, root), _tiles(spark, root))


def nodata_filter(spark: SparkSession, root: str) -> DataFrame:
    return pixels.nodata_filter(_pixels(spark, root)).select("path", "col", "row", "bands")


def pixel_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return pixels.quarantine(_pixels(spark, root), _tiles(spark, root))


def pixel_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return pixels.dedupe(_pixels(spark, root))


def tile_pixel_profile(spark: SparkSession, root: str) -> DataFrame:
    return pixels.profile(_pixels(spark, root))


def native_mosaic_first_valid(spark: SparkSession, root: str) -> DataFrame:
    return pixels.native_mosaic_first_valid(_pixels(spark, root), _tiles(spark, root))


def warp_nearest(spark: SparkSession, root: str) -> DataFrame:
    return warp.warp_nearest(_pixels(spark, root), _tiles(spark, root))


def warp_bilinear(spark: SparkSession, root: str) -> DataFrame:
    return warp.warp_bilinear(_pixels(spark, root), _tiles(spark, root))


def warp_cubic(spark: SparkSession, root: str) -> DataFrame:
    return warp.warp_cubic(_pixels(spark, root), _tiles(spark, root))


def warp_nearest_mosaic(spark: SparkSession, root: str) -> DataFrame:
    """The first valid tile's vector of every 10 m cell and year."""
    clean = pixels.dedupe(_pixels(spark, root)).drop("copies")
    warped = warp.warp_nearest(clean, _tiles(spark, root))
    return warp.mosaic_first_valid(warped.select("path", "year", "easting", "northing", "bands"))


def tile_overlap_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well overlapping tiles agree."""
    return pixels.overlap_agreement(pixels.dedupe(_pixels(spark, root)), _tiles(spark, root))


def geotiff_scan(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of the readable raster files; the others are in the decoded table of the shared folder, with the reason."""
    from rastergrid.session import saved
    from rastergrid.sources import geotiff

    return geotiff.block_pixels(saved(geotiff.decode_files(_t(spark, root, "raster_files")), "decoded-blocks"))


# -- pipeline ---------------------------------------------------------------------------------

def ingest_cells(spark: SparkSession, root: str, bounds=LONDON_BOUNDS, years=LONDON_YEARS) -> DataFrame:
    from rastergrid.plans.pipeline import ingest_cells as run

    return run(spark, _t(spark, root, "stac_items"), _pixels(spark, root), bounds, years)


def mosaic_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded tile pixel warped to the grid, mosaicked by first valid tile, as cells."""
    from rastergrid.plans.pipeline import to_output

    warped = warp.warp_nearest(_pixels(spark, root), _tiles(spark, root))
    return to_output(warp.mosaic_first_valid(warped.select("path", "year", "easting", "northing", "bands")))


# -- learning ---------------------------------------------------------------------------------

def cell_kmeans(spark: SparkSession, root: str) -> DataFrame:
    from rastergrid.operators import learn

    return learn.kmeans(_vectors(spark, root), k=16)


def cell_pca(spark: SparkSession, root: str) -> DataFrame:
    from rastergrid.operators import learn

    return learn.pca(_vectors(spark, root))


def cell_similarity_approx(spark: SparkSession, root: str) -> DataFrame:
    from rastergrid.operators import learn

    return learn.ann_graph(_vectors(spark, root), k=10)


# -- streams and exports ----------------------------------------------------------------------

def ingest_log_stream_status(spark: SparkSession, root: str) -> DataFrame:
    """The hourly monitor run as a stream over the run log, then read back from its table."""
    from rastergrid.session import scratch_path
    from rastergrid.sources.tables import table_path
    from rastergrid.streaming.runlog_status import run_status_stream

    src = table_path(root, "ingest_log")
    schema = spark.read.parquet(src).schema
    base = scratch_path(spark, "ingest_log_stream_status")
    return run_status_stream(spark, src, schema, f"{base}/result", f"{base}/checkpoint")


def geo_export(spark: SparkSession, root: str, srid: int = 4326) -> DataFrame:
    """The cell table exported as GeoParquet with squares in WGS84 degrees, neighbours together, then read back."""
    from rastergrid.functions.grid import space_order
    from rastergrid.session import scratch_path
    from rastergrid.sources.geoparquet import export_and_read

    placed = cells.with_cell_corner(_t(spark, root, "cell_embeddings")).withColumn("_at", space_order("e", "n"))
    near = placed.repartitionByRange("_at").sortWithinPartitions("_at").drop("e", "n", "_at")
    return export_and_read(spark, near, scratch_path(spark, "geo_export"), srid)


def cell_raster_export(spark: SparkSession, root: str) -> DataFrame:
    """The cell table written as GeoTIFF files to the shared folder, one for each 10 km square and year."""
    from rastergrid.session import saved, scratch_path
    from rastergrid.sources.raster_export import export_rasters

    return saved(export_rasters(_t(spark, root, "cell_embeddings"), scratch_path(spark, "cell-rasters")), "exported-rasters")


def cell_table_cluster(spark: SparkSession, root: str) -> DataFrame:
    """The cell table laid out anew, so that a box of ground or a list of cells is found in few places; read back."""
    from rastergrid.functions.grid import space_order
    from rastergrid.session import scratch_path
    from rastergrid.sources.sinks import cluster_rewrite

    path = scratch_path(spark, "clustered-cells")
    placed = cells.with_cell_corner(_t(spark, root, "cell_embeddings")).withColumnsRenamed({"e": "easting", "n": "northing"})
    cluster_rewrite(placed, path, by=("year", space_order("easting", "northing")), bloom=("bng_ref",))
    return spark.read.schema(placed.schema).parquet(path)


def cell_table_append(spark: SparkSession, root: str) -> DataFrame:
    """Cells appended to a table stored in buckets of cells, and their vectors, which that table gives without a shuffle."""
    import uuid

    from rastergrid.sources.sinks import table_append

    name = f"cells_{uuid.uuid4().hex[:12]}"
    table_append(_t(spark, root, "cell_embeddings"), name, bucket_by="bng_ref", buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cells.cell_vectors(spark.table(name))
