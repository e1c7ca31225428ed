"""British National Grid references as Spark expressions.

A 100 km square has two letters. With ``x = e div 100000`` and ``y = 19 - n div 100000`` the
zero-based letter positions in the alphabet without ``I`` are ``y - y mod 5 + (x + 10) div 5`` and
``(5y) mod 25 + x mod 5``. Finer squares add equal numbers of easting and northing digits, and an
optional quadrant (SW, SE, NW, NE) halves the square.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rastergrid.constants import GRID_MAX_E, GRID_MAX_N

# Letters of the grid: A to Z without I.
GRID_ALPHABET = "ABCDEFGHJKLMNOPQRSTUVWXYZ"

# A grid reference: two letters, 0 to 5 digit pairs, an optional quadrant.
REF_PATTERN = r"^([A-HJ-Z]{2})([0-9]*)(SW|SE|NW|NE)?$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else (x if isinstance(x, Column) else F.lit(x))


def on_grid(e, n) -> Column:
    """True where ``(e, n)`` lies inside the grid's extent ``[0, 700000) x [0, 1300000)``."""
    e, n = _c(e), _c(n)
    return (e >= 0) & (e < GRID_MAX_E) & (n >= 0) & (n < GRID_MAX_N)


def grid_prefix(e, n) -> Column:
    """Two letters of the 100 km square holding the point; NULL outside the grid."""
    e, n = _c(e), _c(n)
    x = F.floor(e / 100000).cast("int")
    y = F.lit(19) - F.floor(n / 100000).cast("int")
    first = y - F.pmod(y, F.lit(5)) + F.floor((x + 10) / 5).cast("int")
    second = F.pmod(5 * y, F.lit(25)) + F.pmod(x, F.lit(5))
    letters = F.concat(
        F.substr(F.lit(GRID_ALPHABET), first + 1, F.lit(1)),
        F.substr(F.lit(GRID_ALPHABET), second + 1, F.lit(1)),
    )
    return F.when(on_grid(e, n), letters)


def _digits(v: Column, resolution: int, width: int) -> Column:
    return F.lpad(F.floor(F.pmod(v, F.lit(100000)) / resolution).cast("string"), width, "0")


def grid_ref(e, n, resolution: int = 10) -> Column:
    """Grid reference of the square of side ``resolution`` metres holding the point.

    ``resolution`` is a power of ten from 1 to 100000 metres; 10 gives the 10 m cell reference,
    e.g. ``(530000, 180000) -> TQ30008000``. NULL outside the grid.
    """
    e, n = _c(e), _c(n)
    width = {1: 5, 10: 4, 100: 3, 1000: 2, 10000: 1, 100000: 0}[resolution]
    if width == 0:
        return grid_prefix(e, n)
    return F.concat(grid_prefix(e, n), _digits(e, resolution, width), _digits(n, resolution, width))


def chunk_ref(e, n, size: int) -> Column:
    """Reference of the grid square of side ``size`` whose south-west corner is ``(e, n)``.

    1, 10 and 100 km squares use digits; 5 and 50 km squares add the quadrant of the 10 or 100 km
    square. Other sizes have no reference and give NULL.
    """
    e, n = _c(e), _c(n)
    if size in (1000, 10000, 100000):
        return grid_ref(e, n, size)
    if size in (5000, 50000):
        parent = size * 2
        east = F.pmod(e, F.lit(parent)) >= size
        north = F.pmod(n, F.lit(parent)) >= size
        quadrant = F.concat(F.when(north, F.lit("N")).otherwise(F.lit("S")), F.when(east, F.lit("E")).otherwise(F.lit("W")))
        return F.concat(grid_ref(e, n, parent), quadrant)
    return F.lit(None).cast("string")


def ref_bounds(ref) -> Column:
    """Struct ``<minx, miny, maxx, maxy, size: int>`` of the square a grid reference names.

    Accepts two letters, 2k digits for k = 0..5 (first half easting, second northing, resolution
    100000 / 10^k metres), and an optional quadrant. Anything else, a letter pair outside the grid
    or a quadrant finer than a whole metre gives NULL fields.
    """
    ref = _c(ref)
    letters = F.regexp_extract(ref, REF_PATTERN, 1)
    digits = F.regexp_extract(ref, REF_PATTERN, 2)
    quadrant = F.regexp_extract(ref, REF_PATTERN, 3)
    p1 = F.instr(F.lit(GRID_ALPHABET), F.substr(letters, F.lit(1), F.lit(1))) - 1
    p2 = F.instr(F.lit(GRID_ALPHABET), F.substr(letters, F.lit(2), F.lit(1))) - 1
    # Invert the letter formulas: p = 5 * row + column within the 5 x 5 letter block.
    x = 5 * (F.pmod(p1, F.lit(5)) - 2) + F.pmod(p2, F.lit(5))
    y = 5 * F.floor(p1 / 5) + F.floor(p2 / 5)
    hundreds_n = F.lit(19) - y
    k = F.length(digits) / 2
    resolution = F.pow(F.lit(10.0), 5 - k)
    de = F.when(k > 0, F.substr(digits, F.lit(1), (F.length(digits) / 2).cast("int")).cast("bigint")).otherwise(F.lit(0))
    dn = F.when(k > 0, F.substr(digits, (F.length(digits) / 2 + 1).cast("int"), (F.length(digits) / 2).cast("int")).cast("bigint")).otherwise(F.lit(0))
    has_q = quadrant != ""
    size = F.when(has_q, resolution / 2).otherwise(resolution)
    qe = F.when(quadrant.isin("SE", "NE"), size).otherwise(F.lit(0.0))
    qn = F.when(quadrant.isin("NW", "NE"), size).otherwise(F.lit(0.0))
    minx = x * 100000 + de * resolution + qe
    miny = hundreds_n * 100000 + dn * resolution + qn
    valid = (
        ref.rlike(REF_PATTERN)
        & (F.length(digits) % 2 == 0)
        & (F.length(digits) <= 10)
        & (p1 >= 0) & (p2 >= 0)
        & (x >= 0) & (x < GRID_MAX_E // 100000)
        & (hundreds_n >= 0) & (hundreds_n < GRID_MAX_N // 100000)
        & F.pmod(p1, F.lit(5)).isin(2, 3)
        & (size >= 1) & (size == F.floor(size))
    )
    return F.struct(
        F.when(valid, minx.cast("int")).alias("minx"),
        F.when(valid, miny.cast("int")).alias("miny"),
        F.when(valid, (minx + size).cast("int")).alias("maxx"),
        F.when(valid, (miny + size).cast("int")).alias("maxy"),
        F.when(valid, size.cast("int")).alias("size"),
    )


def cell_easting(ref) -> Column:
    """South-west easting of a 10 m cell reference (``bng_ref``); NULL for other texts."""
    return ref_bounds(ref)["minx"]


def cell_northing(ref) -> Column:
    """South-west northing of a 10 m cell reference (``bng_ref``); NULL for other texts."""
    return ref_bounds(ref)["miny"]


def ten_km_ref(ref) -> Column:
    """10 km square of a 10 m cell reference: letters, first easting digit, first northing digit."""
    ref = _c(ref)
    return F.concat(F.substr(ref, F.lit(1), F.lit(3)), F.substr(ref, F.lit(7), F.lit(1)))


def hundred_m_ref(ref) -> Column:
    """100 m square of a 10 m cell reference: letters, three easting and three northing digits."""
    ref = _c(ref)
    return F.concat(F.substr(ref, F.lit(1), F.lit(5)), F.substr(ref, F.lit(7), F.lit(3)))


def space_order(e, n) -> Column:
    """Place of a 10 m cell along a Z-shaped curve through the grid, from the cell's south-west corner.

    The bits of its column and row alternate (Morton order), so cells that follow each other are near each other
    both in easting and in northing. NULL outside the grid.
    """
    col, row = (F.floor(_c(v) / 10).cast("bigint") for v in (e, n))
    spread = lambda v, shift: sum((F.shiftleft(v.bitwiseAND(F.lit(1 << i)), i + shift) for i in range(1, 17)), F.shiftleft(v.bitwiseAND(F.lit(1)), shift))
    return F.when(on_grid(e, n), spread(col, 0) + spread(row, 1))
