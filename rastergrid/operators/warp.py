"""Resampling tile pixels onto the 10 m British National Grid.

Each tile is warped on its own, before any mosaic. The nearest-neighbour warp needs no join: a
pixel's centre is taken to BNG, and the at most 2 x 2 cells whose centres can fall inside that
pixel (those within 7.2 m per axis, more than the 10 m pixel's half-diagonal after the small scale
and rotation differences between UTM and BNG) are tested by taking their centres forward into the
tile's CRS. A cell is emitted by the pixel its centre lands in, so every cell appears once per
tile and the work is a per-row projection, with no shuffle beyond the de-duplication of pixels.

The kernel warps (bilinear 2 x 2, cubic 4 x 4, on the raw int8 codes as the source rasters
store them) bring those cells together with blocks of 64 x 64 pixels and their borders, and
interpolate each block as an array.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, StructType

from rastergrid.constants import GRID_MAX_E, GRID_MAX_N, N_BANDS, NODATA
from rastergrid.functions import bands as B
from rastergrid.functions import crs
from rastergrid.operators.pixels import affine_x, affine_y, with_tiles
from rastergrid.session import ship_package

# Cell-centre search radius around a pixel centre mapped to BNG, in metres per axis.
SEARCH_RADIUS = 7.2
# Keys' cubic convolution parameter.
CUBIC_A = -0.5
# Pixels along each side of the blocks that the kernel warps interpolate.
BLOCK = 64


def _is_utm(srid) -> F.Column:
    return F.col(srid).between(32601, 32660) | F.col(srid).between(32701, 32760)


def _inverse_affine(x, y):
    det = F.col("a") * F.col("e") - F.col("b") * F.col("d")
    dx, dy = x - F.col("c"), y - F.col("f")
    return (F.col("e") * dx - F.col("b") * dy) / det, (F.col("a") * dy - F.col("d") * dx) / det


def _one_per_position(pixels: DataFrame) -> DataFrame:
    """One non-null vector per tile position; conflicting copies resolve to the smallest."""
    return pixels.where(F.col("bands").isNotNull()).groupBy("path", "col", "row").agg(F.min("bands").alias("bands"))


def nearest_cells(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Cells of each tile with the pixel under the cell centre, and its fractional position.

    Columns: ``path, year, srid, easting, northing, col, row, u, v, bands`` where ``(u, v)`` is
    the cell centre's fractional (col, row) position in the tile.
    """
    d = _one_per_position(pixels)
    p = with_tiles(d, tiles).where(_is_utm("srid"))
    p = p.withColumns({"_px": affine_x(F.col("col") + 0.5, F.col("row") + 0.5),
                       "_py": affine_y(F.col("col") + 0.5, F.col("row") + 0.5)})
    p = crs.with_transformed(p, "_px", "_py", "srid", 27700, "_be", "_bn")
    def lo(v):
        return F.ceil((F.col(v) - 5 - SEARCH_RADIUS) / 10).cast("int")

    def hi(v):
        return F.floor((F.col(v) - 5 + SEARCH_RADIUS) / 10).cast("int")

    cand = p.select(
        "path", "year", "srid", "a", "b", "c", "d", "e", "f", "col", "row", "bands",
        F.explode(F.sequence(lo("_be"), hi("_be"))).alias("_i"), lo("_bn").alias("_j0"), hi("_bn").alias("_j1"),
    ).select("*", F.explode(F.sequence("_j0", "_j1")).alias("_j")).drop("_j0", "_j1")
    cand = cand.withColumns({"easting": F.col("_i") * 10, "northing": F.col("_j") * 10}).where(
        (F.col("easting") >= 0) & (F.col("easting") < GRID_MAX_E) & (F.col("northing") >= 0) & (F.col("northing") < GRID_MAX_N)
    )
    cand = cand.withColumns({"_ce": F.col("easting") + 5.0, "_cn": F.col("northing") + 5.0})
    cand = crs.with_transformed(cand, "_ce", "_cn", 27700, "srid", "_ux", "_uy")
    u, v = _inverse_affine(F.col("_ux"), F.col("_uy"))
    cand = cand.withColumns({"u": u, "v": v})
    hit = (F.floor("u") == F.col("col")) & (F.floor("v") == F.col("row"))
    return cand.where(hit).select(
        "path", "year", "srid", F.col("easting").cast("int").alias("easting"), F.col("northing").cast("int").alias("northing"),
        "col", "row", "u", "v", "bands",
    )


def warp_nearest(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """Each cell takes the whole vector of the source pixel under its centre, nodata included."""
    return nearest_cells(pixels, tiles).select("path", "year", "easting", "northing", "col", "row", "bands")


def _keys(s: np.ndarray) -> np.ndarray:
    """Weights of Keys' cubic convolution at distances below 2."""
    a, s = CUBIC_A, np.abs(s)
    near = (a + 2) * s**3 - (a + 3) * s**2 + 1
    return np.where(s <= 1, near, a * s**3 - 5 * a * s**2 + 8 * a * s - 4 * a)


def _codes(values: np.ndarray) -> np.ndarray:
    """Band codes of interpolated values: rounded half up, and never the nodata code."""
    return np.clip(np.floor(values + 0.5), -127, 127)


def interpolate(codes: np.ndarray, x: np.ndarray, y: np.ndarray, cubic: bool) -> np.ndarray:
    """Codes at fractional positions of a block ``[row, col, band]``, whose pixels lie at whole numbers.

    Bilinear weights are shared out among the taps that have data. The cubic kernel holds where all of
    its 16 taps have data, the bilinear one elsewhere.
    """
    col, row = np.floor(x).astype(int), np.floor(y).astype(int)
    fx, fy = x - col, y - row

    def summed(offsets, weight) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total, weights, taps = (np.zeros((len(x), codes.shape[2])) for _ in range(3))
        for dy in offsets:
            for dx in offsets:
                w, tap = (weight(fx - dx) * weight(fy - dy))[:, None], codes[row + dy, col + dx]
                valid = tap != NODATA
                total += np.where(valid, w * tap, 0)
                weights += w * valid
                taps += valid
        return total, weights, taps

    total, weights, _ = summed(range(2), lambda d: 1 - np.abs(d))
    out = np.where(weights > 0, _codes(total / np.where(weights > 0, weights, 1)), NODATA)
    if cubic:
        total, _, taps = summed(range(-1, 3), _keys)
        out = np.where(taps == 16, _codes(total), out)
    return out.astype(np.int8)


def _kernel_warp(pixels: DataFrame, tiles: DataFrame, cubic: bool) -> DataFrame:
    ship_package(pixels.sparkSession)
    before, after = (1, 2) if cubic else (0, 1)

    def block(position):
        return F.floor(position / BLOCK).cast("int")

    cells = nearest_cells(pixels, tiles).select(
        "path", "year", "easting", "northing", "u", "v", B.is_all_nodata("bands").alias("nodata"),
        block(F.floor(F.col("u") - 0.5)).alias("bx"), block(F.floor(F.col("v") - 0.5)).alias("by"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(N_BANDS - 1)), lambda i: F.coalesce(F.get("bands", i), F.lit(NODATA).cast("tinyint")))
    # A pixel goes to every block whose cells can reach it: its own, and next to an edge the one beyond.
    source = _one_per_position(pixels).select(
        F.col("path").alias("tile"), "col", "row", padded.alias("bands"),
        F.explode(F.sequence(block(F.col("col") - after), block(F.col("col") + before))).alias("bx")).select(
        "*", F.explode(F.sequence(block(F.col("row") - after), block(F.col("row") + before))).alias("by"))

    def warp(key: tuple, cells: pd.DataFrame, source: pd.DataFrame) -> pd.DataFrame:
        left, top = key[1] * BLOCK - before, key[2] * BLOCK - before
        side = BLOCK + before + after
        codes = np.full((side, side, N_BANDS), NODATA, np.int8)
        if len(cells):
            codes[source["row"] - top, source["col"] - left] = np.stack(source["bands"])
        out = interpolate(codes, cells["u"].to_numpy() - 0.5 - left, cells["v"].to_numpy() - 0.5 - top, cubic)
        out[cells["nodata"].to_numpy(bool)] = NODATA
        return cells[["path", "year", "easting", "northing"]].assign(bands=pd.Series(list(out), cells.index, dtype=object))

    shape = StructType([cells.schema[c] for c in ("path", "year", "easting", "northing")]).add("bands", ArrayType(ByteType()))
    return cells.groupBy("path", "bx", "by").cogroup(source.groupBy("tile", "bx", "by")).applyInPandas(warp, shape)


def warp_bilinear(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """2 x 2 bilinear warp on the raw codes; weights renormalised over valid taps per band.

    A cell whose nearest pixel is nodata in every band stays nodata; results are rounded half up
    and clamped to [-127, 127] so they never become the nodata code.
    """
    return _kernel_warp(pixels, tiles, cubic=False)


def warp_cubic(pixels: DataFrame, tiles: DataFrame) -> DataFrame:
    """4 x 4 cubic convolution (Keys, a = -0.5) on the raw codes.

    A band falls back to bilinear when any of its 16 taps is missing or nodata.
    """
    return _kernel_warp(pixels, tiles, cubic=True)


def mosaic_first_valid(warped: DataFrame) -> DataFrame:
    """Per cell and year, the whole vector of the first tile by path that has data there.

    Bands of different tiles are never mixed; cells where every tile is nodata give no row.
    """
    valid = warped.where(B.has_data("bands"))
    first = F.min(F.struct("path", "bands"))
    return valid.groupBy("easting", "northing", "year").agg(first.alias("_f")).select(
        "easting", "northing", "year", F.col("_f.path").alias("path"), F.col("_f.bands").alias("bands")
    )
