"""Ingest requests: validation, grid squares, work items and sizing.

A request names a BNG box, years, a square size, a resampling method and a destination, typed as
text on a command line. Everything here is column arithmetic on the request table; squares are
generated with ``sequence`` and ``explode`` so a request covering Great Britain fans out inside
the executors, never on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastergrid.constants import CHUNK_SIZES, DEFAULT_CHUNK_SIZE, GRID_MAX_E, GRID_MAX_N, RESAMPLING_METHODS
from rastergrid.functions import grid

_INT_PIECE = r"^-?[0-9]+$"


def _pieces(text: Column) -> Column:
    """Trim spaces, drop leading and trailing commas, split on commas, trim each piece."""
    cleaned = F.regexp_replace(F.trim(text), r"^,+|,+$", "")
    return F.transform(F.split(cleaned, ","), lambda p: F.trim(p))


def validate_requests(requests: DataFrame, keep=()) -> DataFrame:
    """Parses and validates each request; one row per request with its settings or first error.

    Columns: ``request_id, valid, reason, minx, miny, maxx, maxy, years, chunk_size, resampling,
    destination``. ``reason`` is the first broken rule in the order bounds (unparsable, count,
    order, off grid), years (missing, unparsable), chunk size; NULL for valid requests. Columns in
    ``keep`` are carried along.
    """
    b = _pieces(F.col("bounds"))
    bounds_ok = F.forall(b, lambda p: p.rlike(_INT_PIECE))
    # As doubles, numbers of any length can be compared with the grid's limits.
    nums = F.transform(b, lambda p: p.try_cast("double"))
    four = bounds_ok & (F.size(b) == 4)
    minx, miny, maxx, maxy = (F.get(nums, i) for i in range(4))
    years_text = F.regexp_replace(F.trim(F.coalesce(F.col("years"), F.lit(""))), r"^,+|,+$", "")
    y = _pieces(F.col("years"))
    years_missing = years_text == ""
    years_ok = F.forall(y, lambda p: p.rlike(_INT_PIECE))
    years = F.array_sort(F.array_distinct(F.transform(y, lambda p: p.try_cast("int"))))
    size = F.coalesce(F.col("chunk_size"), F.lit(DEFAULT_CHUNK_SIZE))
    size_ok = (size > 0) & (F.pmod(size, F.lit(1000)) == 0)
    off_grid = (
        (F.least(minx, maxx) < 0) | (F.greatest(minx, maxx) > GRID_MAX_E)
        | (F.least(miny, maxy) < 0) | (F.greatest(miny, maxy) > GRID_MAX_N)
    )
    years_parsed = ~years_missing & years_ok & ~F.exists(y, lambda p: p.try_cast("int").isNull())
    reason = (
        F.when(~bounds_ok, "bounds_unparsable")
        .when(F.size(b) != 4, "bounds_count")
        .when((minx >= maxx) | (miny >= maxy), "bounds_order")
        .when(off_grid, "bounds_off_grid")
        .when(years_missing, "years_missing")
        .when(~years_parsed, "years_unparsable")
        .when(~size_ok, "chunk_size")
    )
    resampling = F.when(F.col("resampling").isin(*RESAMPLING_METHODS), F.col("resampling")).otherwise(F.lit("nearest"))
    return requests.select(
        "request_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        *[F.when(four, v.try_cast("int")).alias(n) for v, n in ((minx, "minx"), (miny, "miny"), (maxx, "maxx"), (maxy, "maxy"))],
        F.when(years_parsed, years).alias("years"),
        size.cast("int").alias("chunk_size"),
        resampling.alias("resampling"),
        F.coalesce(F.col("table_name"), F.col("output_path")).alias("destination"),
        *keep,
    )


def valid_requests(requests: DataFrame, keep=("submitted_at",)) -> DataFrame:
    """Validated settings of the valid requests only, with extra request columns kept."""
    extra = [c for c in keep if c in requests.columns]
    return validate_requests(requests, extra).where("valid").drop("valid", "reason")


def request_corners(requests: DataFrame) -> DataFrame:
    """Requests whose bounds parse to four integers, with those numbers, whatever their order."""
    return validate_requests(requests).where(F.col("minx").isNotNull()).select(
        "request_id", "minx", "miny", "maxx", "maxy"
    )


def chunk_grid(valid: DataFrame) -> DataFrame:
    """One row per request and grid square of its size that meets the box.

    Squares start at ``floor(minx / s) * s`` and continue while below ``maxx`` (likewise y); an
    upper edge on a multiple of ``s`` adds none, and squares are whole, not clipped. Only sizes
    with a grid reference (1, 5, 10, 50 and 100 km) give squares. Adds ``chunk_ref, minx..maxy,
    pixels`` and the north-up affine ``a..f`` of the square's 10 m cells.
    """
    s = F.col("chunk_size")
    x0 = F.floor(F.col("minx") / s) * s
    y0 = F.floor(F.col("miny") / s) * s
    sized = valid.where(s.isin(*CHUNK_SIZES))
    squares = sized.select(
        *[c for c in valid.columns if c not in ("minx", "miny", "maxx", "maxy")],
        F.explode(F.sequence(x0, F.col("maxx") - 1, s.cast("bigint"))).alias("cx"),
        F.col("miny").alias("_miny"), F.col("maxy").alias("_maxy"), y0.alias("_y0"),
    ).select(
        "*", F.explode(F.sequence(F.col("_y0"), F.col("_maxy") - 1, s.cast("bigint"))).alias("cy")
    )
    ref = F.coalesce(*[F.when(s == size, grid.chunk_ref(F.col("cx"), F.col("cy"), size)) for size in CHUNK_SIZES])
    return squares.select(
        *[c for c in valid.columns if c not in ("minx", "miny", "maxx", "maxy")],
        ref.alias("chunk_ref"),
        F.col("cx").cast("int").alias("minx"),
        F.col("cy").cast("int").alias("miny"),
        (F.col("cx") + s).cast("int").alias("maxx"),
        (F.col("cy") + s).cast("int").alias("maxy"),
        (s / 10).cast("int").alias("pixels"),
        F.lit(10.0).alias("a"), F.lit(0.0).alias("b"), F.col("cx").cast("double").alias("c"),
        F.lit(0.0).alias("d"), F.lit(-10.0).alias("e"), (F.col("cy") + s).cast("double").alias("f"),
    )


def work_items(valid: DataFrame) -> DataFrame:
    """One work item per valid request, grid square and distinct requested year."""
    chunks = chunk_grid(valid)
    return chunks.select("*", F.explode("years").alias("year")).drop("years")


def estimate(valid: DataFrame) -> DataFrame:
    """Size of each valid request without enumerating its squares.

    ``chunks`` counts squares arithmetically (0 for sizes without grid references), ``row_ceiling``
    is work items times cells per square, as a 64-bit integer.
    """
    s = F.col("chunk_size").cast("bigint")
    nx = F.ceil((F.col("maxx") - F.floor(F.col("minx") / s) * s) / s)
    ny = F.ceil((F.col("maxy") - F.floor(F.col("miny") / s) * s) / s)
    chunks = F.when(s.isin(*CHUNK_SIZES), nx * ny).otherwise(F.lit(0)).cast("bigint")
    years = F.size("years")
    side = (s / 10).cast("bigint")
    return valid.select(
        "request_id",
        chunks.alias("chunks"),
        years.cast("int").alias("years"),
        (chunks * years).cast("bigint").alias("work_items"),
        (chunks * years * side * side).cast("bigint").alias("row_ceiling"),
    )


def corner_prefixes(requests: DataFrame) -> DataFrame:
    """100 km squares of each request's south-west and north-east corners."""
    c = request_corners(requests)
    return c.select(
        "request_id",
        grid.grid_prefix("minx", "miny").alias("sw_prefix"),
        grid.grid_prefix("maxx", "maxy").alias("ne_prefix"),
    )


def corner_refs(requests: DataFrame) -> DataFrame:
    """10 m cell references of each request's south-west and north-east corners."""
    c = request_corners(requests)
    return c.select(
        "request_id",
        grid.grid_ref("minx", "miny").alias("sw_ref"),
        grid.grid_ref("maxx", "maxy").alias("ne_ref"),
    )


def duplicate_work(valid: DataFrame) -> DataFrame:
    """Work items that two or more valid requests would append to the same destination.

    ``first_request`` is the earliest submitted request, ties to the smaller id.
    """
    items = work_items(valid.where(F.col("destination").isNotNull()))
    return (
        items.groupBy("destination", "chunk_ref", "year")
        .agg(
            F.count_distinct("request_id").cast("int").alias("requests"),
            F.min(F.struct("submitted_at", "request_id"))["request_id"].alias("first_request"),
        )
        .where(F.col("requests") >= 2)
    )
