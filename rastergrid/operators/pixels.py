"""Decoded tile pixels: cleaning, profiling, georeferencing, windows and native mosaics.

``tile_pixels`` holds ``(path, col, row, bands)`` rows of windows read from tiles. Positions
can repeat (read twice, sometimes once failed as NULL bands), and one busy tile may hold a large
share of all rows. Aggregations therefore key on the position ``(path, col, row)``, never on the
path alone, and per-tile summaries aggregate partially inside tasks before their shuffle. Spark
broadcasts the tile catalog while its bytes stay under the session's threshold; beyond that, adaptive
execution splits the busy tile's pixels over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastergrid.constants import N_BANDS, NODATA
from rastergrid.functions import bands as B

POSITION = ("path", "col", "row")


def nodata_filter(pixels: DataFrame) -> DataFrame:
    """Drops pixels whose bands are NULL or nodata in every band; partial nodata is kept."""
    return pixels.where(B.has_data("bands"))


def _tile_side(tiles: DataFrame, cols) -> DataFrame:
    return tiles.select(*cols)


def distinct_pixels(pixels: DataFrame) -> DataFrame:
    """Distinct ``(path, col, row, bands)`` rows."""
    return pixels.select("path", "col", "row", "bands").dropDuplicates()


def with_tiles(pixels: DataFrame, tiles: DataFrame, cols=("path", "srid", "year", "a", "b", "c", "d", "e", "f")) -> DataFrame:
    """Inner join of pixels to the clean tiles on path."""
    return pixels.join(_tile_side(tiles, cols), "path")


def affine_x(i, j) -> Column:
    return F.col("c") + F.col("a") * i + F.col("b") * j


def affine_y(i, j) -> Column:
    return F.col("f") + F.col("d") * i + F.col("e") * j


def raster_scan(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Distinct pixels of known tiles with year, srid and the pixel's box in native coordinates.

    The box is the extreme of the images of corners ``(col, row)`` and ``(col+1, row+1)``, so
    bottom-up and north-up tiles give the same box for the same ground.
    """
    p = with_tiles(distinct_pixels(pixels), tiles)
    x0, y0 = affine_x(F.col("col"), F.col("row")), affine_y(F.col("col"), F.col("row"))
    x1, y1 = affine_x(F.col("col") + 1, F.col("row") + 1), affine_y(F.col("col") + 1, F.col("row") + 1)
    return p.select(
        "path", "col", "row", "year", "srid",
        F.least(x0, x1).alias("xmin"), F.least(y0, y1).alias("ymin"),
        F.greatest(x0, x1).alias("xmax"), F.greatest(y0, y1).alias("ymax"), "bands",
    )


def native_coordinates(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Centre of every distinct pixel position of a known tile, in the tile's CRS."""
    pos = pixels.select(*POSITION).dropDuplicates()
    p = with_tiles(pos, tiles, ("path", "srid", "a", "b", "c", "d", "e", "f"))
    i, j = F.col("col") + 0.5, F.col("row") + 0.5
    return p.select("path", "col", "row", "srid", affine_x(i, j).alias("x"), affine_y(i, j).alias("y"))


def pixel_windows(tiles: DataFrame, box, srid: int) -> DataFrame:
    """Pixel window of each tile in ``srid`` covering a native box; no row when they miss.

    The affine is inverted at the box's four corners; ``col_off = max(0, trunc(min col))``,
    ``col_end = min(width, ceil(max col))``, likewise rows.
    """
    minx, miny, maxx, maxy = (float(v) for v in box)
    t = tiles.where(F.col("srid") == int(srid))
    det = F.col("a") * F.col("e") - F.col("b") * F.col("d")

    def inv(x, y):
        dx, dy = F.lit(x) - F.col("c"), F.lit(y) - F.col("f")
        return (F.col("e") * dx - F.col("b") * dy) / det, (F.col("a") * dy - F.col("d") * dx) / det

    corners = [inv(x, y) for x, y in ((minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy))]
    cols = [c for c, _ in corners]
    rows = [r for _, r in corners]
    col_off = F.greatest(F.lit(0), F.least(*cols).cast("long"))
    row_off = F.greatest(F.lit(0), F.least(*rows).cast("long"))
    col_end = F.least(F.col("width").cast("long"), F.ceil(F.greatest(*cols)))
    row_end = F.least(F.col("height").cast("long"), F.ceil(F.greatest(*rows)))
    w = t.select(
        "tile_id", "path",
        col_off.cast("int").alias("col_off"), row_off.cast("int").alias("row_off"),
        (col_end - col_off).cast("int").alias("width_px"), (row_end - row_off).cast("int").alias("height_px"),
    )
    return w.where((F.col("width_px") > 0) & (F.col("height_px") > 0))


def window_scan(pixels: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct pixels that fall inside their tile's window; tiles without a window give none."""
    w = windows.select("path", "col_off", "row_off", "width_px", "height_px")
    p = pixels.join(w, "path")
    inside = (
        (F.col("col") >= F.col("col_off")) & (F.col("col") < F.col("col_off") + F.col("width_px"))
        & (F.col("row") >= F.col("row_off")) & (F.col("row") < F.col("row_off") + F.col("height_px"))
    )
    return distinct_pixels(p.where(inside).select("path", "col", "row", "bands"))


def _position_summary(pixels: DataFrame) -> DataFrame:
    """Per position: rows, null rows, distinct non-null values (by min/max) and length check."""
    return pixels.groupBy(*POSITION).agg(
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.count("bands").cast("int").alias("valued"),
        F.min("bands").alias("_lo"),
        F.max("bands").alias("_hi"),
        F.bool_or(F.col("bands").isNotNull() & (F.size("bands") != N_BANDS)).alias("_bad_len"),
    )


def quarantine(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Positions that cannot be used as they are, one row per position and reason.

    Reasons: ``null_bands`` (a row failed to decode), ``wrong_length`` (not 64 values),
    ``conflict`` (two different non-null values) and ``unknown_tile`` (path not in the catalog).
    Conflicts are found with ``min`` and ``max`` of the arrays, which aggregate in constant
    memory however often a position repeats.
    """
    s = _position_summary(pixels)
    known = tiles.select(F.col("path").alias("_known")).distinct()
    s = s.join(known, s["path"] == known["_known"], "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("valued") < F.col("rows"), F.lit("null_bands")),
        F.when(F.col("_bad_len"), F.lit("wrong_length")),
        F.when(F.col("_lo") != F.col("_hi"), F.lit("conflict")),
        F.when(F.col("_known").isNull(), F.lit("unknown_tile")),
    ))
    return s.select(*POSITION, F.explode(reasons).alias("reason"), "rows")


def write_quarantine(pixels: DataFrame, tiles: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes quarantined positions to a side table."""
    quarantine(pixels, tiles).write.mode(mode).parquet(path)


def dedupe(pixels: DataFrame) -> DataFrame:
    """One clean row per position whose non-null values agree and hold 64 bands.

    ``copies`` counts the position's input rows, failed decodes included. Conflicting positions
    are left out.
    """
    s = _position_summary(pixels)
    ok = (F.col("valued") > 0) & (F.col("_lo") == F.col("_hi")) & (F.size("_lo") == N_BANDS)
    return s.where(ok).select(*POSITION, F.col("_lo").alias("bands"), F.col("rows").alias("copies"))


def profile(pixels: DataFrame) -> DataFrame:
    """Per tile: rows, repeats, positions, failed decodes, nodata shares and window extent.

    One shuffle on the position feeds both the per-row and the per-position aggregation; the
    per-tile totals are then partially aggregated in each task before their small shuffle.
    """
    p = pixels.select("path", "col", "row", "bands").repartition(*POSITION)
    per_row = p.groupBy("path", "col", "row", "bands").agg(F.count(F.lit(1)).alias("copies"))
    all_nd = F.when(F.col("bands").isNotNull(), B.is_all_nodata("bands"))
    partial = F.when(
        F.col("bands").isNotNull(),
        F.exists("bands", lambda v: v == NODATA) & F.exists("bands", lambda v: v != NODATA),
    )
    per_pos = per_row.groupBy(*POSITION).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count("bands").alias("valued"),
        F.coalesce(F.bool_or(all_nd), F.lit(False)).alias("all_nd"),
        F.coalesce(F.bool_or(partial), F.lit(False)).alias("partial_nd"),
    )
    return per_pos.groupBy("path").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeats"),
        F.count(F.lit(1)).alias("pixels"),
        F.count(F.when(F.col("valued") == 0, 1)).alias("null_bands"),
        F.count(F.when(F.col("all_nd"), 1)).alias("all_nodata"),
        F.count(F.when(F.col("partial_nd"), 1)).alias("partial_nodata"),
        F.min("col").alias("col_min"), F.max("col").alias("col_max"),
        F.min("row").alias("row_min"), F.max("row").alias("row_max"),
    )


def native_mosaic_first_valid(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Mosaic of same-CRS, same-year tiles on their shared native pixel grid.

    A place is ``(srid, year, x, y)`` with the pixel centre. Its ``bands`` are the whole vector of
    the first tile by path whose pixel there is not nodata in every band; bands of different tiles
    are never mixed. ``tiles`` counts the tiles with any pixel at the place.
    """
    d = distinct_pixels(pixels).where(F.col("bands").isNotNull())
    p = with_tiles(d, tiles)
    i, j = F.col("col") + 0.5, F.col("row") + 0.5
    placed = p.select(
        "srid", "year", affine_x(i, j).alias("x"), affine_y(i, j).alias("y"), "path", "bands",
        B.has_data("bands").alias("_valid"),
    )
    first = F.min(F.when(F.col("_valid"), F.struct("path", "bands")))
    agg = placed.groupBy("srid", "year", "x", "y").agg(
        first.alias("_first"), F.count_distinct("path").cast("int").alias("tiles")
    )
    return agg.where(F.col("_first").isNotNull()).select(
        "srid", "year", "x", "y", F.col("_first.path").alias("path"), "tiles", F.col("_first.bands").alias("bands")
    )


def overlap_agreement(clean: DataFrame, tiles: DataFrame) -> DataFrame:
    """How well each pair of same-CRS, same-year tiles agrees at the places where both have data.

    ``clean`` has one vector per tile position (:func:`dedupe`). ``places`` counts the shared places;
    ``max_diff`` and ``within_one`` compare the codes of each band that both tiles hold there, and are
    null where there is none. Places are joined on their coordinates, so only true overlaps meet.
    """
    i, j = F.col("col") + 0.5, F.col("row") + 0.5
    placed = with_tiles(clean.where(B.has_data("bands")), tiles).select(
        "srid", "year", affine_x(i, j).alias("x"), affine_y(i, j).alias("y"), "path", "bands")
    first, second = (placed.withColumnsRenamed({"path": f"path_{s}", "bands": f"bands_{s}"}) for s in "ab")
    apart = F.zip_with("bands_a", "bands_b", lambda a, b: F.when((a != NODATA) & (b != NODATA), F.abs(a.cast("int") - b)))
    met = first.join(second, ["srid", "year", "x", "y"]).where("path_a < path_b").select(
        "srid", "year", "path_a", "path_b", F.array_compact(apart).alias("apart"))
    sums = met.groupBy("srid", "year", "path_a", "path_b").agg(
        F.count("*").alias("places"), F.max(F.array_max("apart")).alias("max_diff"),
        F.sum(F.size(F.filter("apart", lambda d: d <= 1))).alias("near"), F.sum(F.size("apart")).alias("codes"))
    return sums.select("srid", "year", "path_a", "path_b", "places", "max_diff",
                       F.when(F.col("codes") > 0, F.col("near") / F.col("codes")).alias("within_one"))
