"""End-to-end ingest: a BNG box and years -> one row per valid 10 m cell and year.

The plan is one lazy DataFrame: grid squares x years (work items) are joined to the catalog
tiles whose footprint meets each square, the decoded pixels of those tiles are warped onto the
grid, cells are kept inside the squares that asked for them, overlapping tiles are mosaicked by
first valid tile in path order, nodata cells are dropped, and grid references, band columns and
cell polygons are added. Only then is the result written, by appending to a table or a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastergrid.constants import BAND_COLUMNS, CHUNK_SIZES, RESAMPLING_METHODS
from rastergrid.functions import bands as B
from rastergrid.functions import grid, wkb
from rastergrid.operators import catalog, requests, warp

WARPS = {"nearest": warp.warp_nearest, "bilinear": warp.warp_bilinear, "cubic": warp.warp_cubic}
OUTPUT_COLUMNS = ["bng_ref", "year", *BAND_COLUMNS, "easting", "northing", "geometry"]


def check_request(bounds, years, chunk_size: int, resampling: str) -> list[int]:
    """Validates a request and returns its distinct years, ascending; raises ``ValueError``.

    The rules are those of the request table (:func:`rastergrid.operators.requests.validate_requests`).
    The table also takes sizes without a grid reference, which have no squares, and reads unknown
    resampling methods as nearest; both are refused here.
    """
    typed = ",".join(f"{v:.0f}" if v == int(v) else str(v) for v in bounds), ",".join(map(str, years or []))
    row = SparkSession.active().createDataFrame(
        [(0, *typed, chunk_size, resampling, None, None)],
        "request_id long, bounds string, years string, chunk_size int, resampling string, table_name string, output_path string")
    checked = requests.validate_requests(row).first()
    if not checked["valid"]:
        raise ValueError(f"invalid request: {checked['reason']}")
    if chunk_size not in CHUNK_SIZES:
        raise ValueError(f"chunk_size must be one of {CHUNK_SIZES}")
    if resampling not in RESAMPLING_METHODS:
        raise ValueError(f"unknown resampling {resampling!r}")
    return checked["years"]


def request_frame(spark: SparkSession, bounds, years, chunk_size: int) -> DataFrame:
    """A one-row valid-request frame for the given settings."""
    minx, miny, maxx, maxy = (int(v) for v in bounds)
    return spark.createDataFrame(
        [(0, minx, miny, maxx, maxy, list(years), int(chunk_size))],
        "request_id long, minx int, miny int, maxx int, maxy int, years array<int>, chunk_size int",
    )


def ingest_cells(spark: SparkSession, stac: DataFrame, pixels: DataFrame, bounds, years,
                 chunk_size: int = 10000, resampling: str = "nearest") -> DataFrame:
    """Cell table for a request, in the documented shape ``bng_ref, year, A00..A63, easting,
    northing, geometry``. Squares are whole: cells fill every square meeting the box.
    """
    ys = check_request(bounds, years, chunk_size, resampling)
    work = requests.work_items(request_frame(spark, bounds, ys, chunk_size)).select(
        "request_id", "chunk_ref", F.col("year").cast("int").alias("year"), "minx", "miny", "maxx", "maxy"
    )
    found = catalog.tile_lookup(work, stac)
    wanted = found.join(work.select("chunk_ref", "year", "minx", "miny"), ["chunk_ref", "year"]).select(
        "path", "year", F.col("minx").alias("_cx"), F.col("miny").alias("_cy")
    )
    tiles = catalog.tiles(stac)
    tiles = tiles.join(found.select("path").distinct(), "path", "left_semi")
    px = pixels.join(found.select("path").distinct(), "path", "left_semi")
    warped = WARPS[resampling](px, tiles)
    s = int(chunk_size)
    placed = warped.withColumns({
        "_cx": (F.floor(F.col("easting") / s) * s).cast("int"),
        "_cy": (F.floor(F.col("northing") / s) * s).cast("int"),
    }).join(wanted, ["path", "year", "_cx", "_cy"], "left_semi")
    mosaic = warp.mosaic_first_valid(placed.select("path", "year", "easting", "northing", "bands"))
    return to_output(mosaic)


def to_output(cells: DataFrame, keep=()) -> DataFrame:
    """Mosaicked ``easting, northing, year, bands`` cells -> the output table shape, after columns ``keep``."""
    out = cells.where(B.has_data("bands")).select(
        *keep,
        grid.grid_ref("easting", "northing").alias("bng_ref"),
        F.col("year").cast("smallint").alias("year"),
        *B.widen_bands("bands"),
        "easting", "northing",
    )
    return wkb.with_cell_polygon(out, "easting", "northing", "geometry").select(*keep, *OUTPUT_COLUMNS)


def write_cells(df: DataFrame, table_name: str | None = None, output_path: str | None = None,
                fmt: str = "parquet") -> None:
    """Appends cells to a catalog table (created when absent) or, without a name, to a folder."""
    from rastergrid.sources.sinks import path_append, table_append

    if table_name:
        table_append(df, table_name, fmt)
    elif output_path:
        path_append(df, output_path, fmt)
    else:
        raise ValueError("a table name or an output path is required")
