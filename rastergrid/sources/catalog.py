"""The tile catalog in its two forms, and searches of it for a BNG box and years.

* STAC form (``stac_items``): ``id``, ``datetime``, ``updated``, nested ``bbox``, WKB footprint in
  degrees, ``assets.data.href``, ``proj_epsg`` or ``properties['proj:epsg']``, affine and shape.
  Republished items repeat an ``id`` with a later ``updated``; a tile is the item at its latest
  ``updated``.
* Flat form (``tile_index``): ``path``, ``year``, ``crs`` text, UTM and degree bounds, footprint.

Searches push the year range and the box overlap into the Parquet scan, then test the exact
footprint only on the survivors. The latest-version rule is applied after the pushed filters by
an anti-join against the ``(id, updated)`` columns alone, which is equivalent to filtering the
latest versions but lets the scan skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastergrid.constants import BNG_SRID, WGS84_SRID
from rastergrid.functions import crs, geometry
from rastergrid.functions.time import in_years, utc_year
from rastergrid.functions.wkb import polygon_ring_hex
from rastergrid.session import ship_package


def stac_path() -> Column:
    """Tile object path of a STAC item: ``assets.data.href`` when not empty."""
    return F.nullif(F.col("assets.data.href"), F.lit(""))


def stac_srid() -> Column:
    """EPSG code of a STAC item: ``proj_epsg`` unless NULL or 0, else ``properties['proj:epsg']``."""
    prop = F.element_at(F.col("properties"), F.lit("proj:epsg")).try_cast("int")
    return F.coalesce(F.nullif(F.col("proj_epsg"), F.lit(0)).cast("int"), prop)


def index_srid() -> Column:
    """EPSG code of a flat-index row: digits after ``EPSG:`` in ``crs``, prefix in any case."""
    digits = F.regexp_extract(F.col("crs"), r"(?i)^EPSG:([0-9]+)$", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def bbox_overlaps(box, xmin="bbox.xmin", ymin="bbox.ymin", xmax="bbox.xmax", ymax="bbox.ymax") -> Column:
    """Closed overlap of a row's box with a literal ``(minx, miny, maxx, maxy)``; pushable."""
    qminx, qminy, qmaxx, qmaxy = (float(v) for v in box)
    return (
        (F.col(xmax) >= qminx) & (F.col(xmin) <= qmaxx) & (F.col(ymax) >= qminy) & (F.col(ymin) <= qmaxy)
    )


def latest_only(candidates: DataFrame, versions: DataFrame, key: str = "id", ts: str = "updated") -> DataFrame:
    """Keeps candidate rows that are their key's latest version, one row per key.

    ``versions`` holds every version's ``(key, ts)``. A candidate survives when no version of its
    key is later; identical copies then collapse to one row.
    """
    later = versions.select(F.col(key).alias("_k"), F.col(ts).alias("_t"))
    kept = candidates.join(
        later, (candidates[key] == later["_k"]) & (later["_t"] > candidates[ts]), "left_anti"
    )
    return kept.dropDuplicates([key])


def latest_items(stac: DataFrame) -> DataFrame:
    """One row per STAC id: its latest version (identical copies count once)."""
    return latest_only(stac, stac)


def bng_box_envelope(bounds) -> tuple[float, float, float, float]:
    """WGS84 envelope of a literal BNG box: extremes of its four transformed corners."""
    return crs.box_envelope(bounds, BNG_SRID, WGS84_SRID)


def catalog_scan(stac: DataFrame, bounds, years=None) -> DataFrame:
    """Tiles of the latest catalog whose footprint meets a BNG box's WGS84 envelope, for years.

    Returns ``tile_id, path, crs, year``; an empty or missing year list means all years.
    """
    ship_package(stac.sparkSession)
    env = bng_box_envelope(bounds)
    cond = bbox_overlaps(env)
    yc = in_years("datetime", years)
    if yc is not None:
        cond = cond & yc
    candidates = stac.select("id", "updated", "datetime", "bbox", "geometry", "assets", "proj_epsg", "properties").where(cond)
    exact = candidates.where(geometry.geometry_meets_box(geometry.read_wkb("geometry"), *env))
    tiles = latest_only(exact, stac.select("id", "updated"))
    srid = stac_srid()
    return tiles.select(
        F.col("id").alias("tile_id"),
        F.col("assets.data.href").alias("path"),
        F.when(srid.isNotNull(), F.concat(F.lit("EPSG:"), srid.cast("string"))).alias("crs"),
        utc_year("datetime").cast("int").alias("year"),
    )


def index_scan(index: DataFrame, bounds, years=None) -> DataFrame:
    """Tiles of the flat index for a BNG box and years: ``path, year, crs, utm_zone``.

    A tile is a distinct non-empty ``(path, year)``; its CRS is the code of any non-null ``crs``
    among its rows.
    """
    ship_package(index.sparkSession)
    env = bng_box_envelope(bounds)
    cond = bbox_overlaps(env, "wgs84_west", "wgs84_south", "wgs84_east", "wgs84_north") & (F.col("path") != "")
    ys = sorted({int(y) for y in (years or [])})
    if ys:
        cond = cond & F.col("year").isin(*ys)
    rows = index.select("path", "year", "crs", "utm_zone", "geometry").where(cond)
    rows = rows.where(geometry.geometry_meets_box(geometry.read_wkb("geometry"), *env))
    out = rows.groupBy("path", "year").agg(
        F.max(index_srid()).alias("_srid"), F.min("utm_zone").alias("utm_zone")
    )
    return out.select(
        "path", "year",
        F.when(F.col("_srid").isNotNull(), F.concat(F.lit("EPSG:"), F.col("_srid").cast("string"))).alias("crs"),
        "utm_zone",
    )


# ------------------------------------------------------------------------------------------
# A catalog built from the files themselves


def build_catalog(headers: DataFrame) -> DataFrame:
    """One row per readable file of :func:`rastergrid.sources.geotiff.file_headers`, with its footprint in degrees.

    The footprint is the closed polygon through the image's corners, and ``xmin..ymax`` its bounds, so neither depends on
    whether the rows run north or south.
    """
    corners = F.array(*(F.struct(F.lit(i).alias("i"), u.alias("u"), v.alias("v")) for i, (u, v) in enumerate(
        ((F.lit(0), F.lit(0)), (F.col("width"), F.lit(0)), (F.col("width"), F.col("height")), (F.lit(0), F.col("height"))))))
    placed = headers.where("error IS NULL").select("path", "srid", *"abcdef", F.explode(corners).alias("p")).select(
        "path", "srid", "p.i", F.expr("a * p.u + b * p.v + c").alias("x"), F.expr("d * p.u + e * p.v + f").alias("y"))
    degrees = crs.with_transformed(placed, "x", "y", "srid", WGS84_SRID, "lon", "lat")
    outlines = degrees.groupBy("path").agg(
        F.min("lon").alias("xmin"), F.min("lat").alias("ymin"), F.max("lon").alias("xmax"), F.max("lat").alias("ymax"),
        F.sort_array(F.collect_list(F.struct("i", "lon", "lat"))).alias("ring"))
    ring = [F.get("ring", i) for i in (0, 1, 2, 3, 0)]
    footprint = F.unhex(polygon_ring_hex([p["lon"] for p in ring], [p["lat"] for p in ring]))
    return headers.drop("error").join(outlines.select("path", "xmin", "ymin", "xmax", "ymax", footprint.alias("footprint")), "path").select(
        "path", "year", "srid", "height", "width", *"abcdef", "xmin", "ymin", "xmax", "ymax", "footprint")


def as_stac(built: DataFrame) -> DataFrame:
    """A built catalog in the STAC form, so that searches and tile lookups read it like any other."""
    return built.select(
        F.col("path").alias("id"), F.lit("annual-embeddings").alias("collection"),
        F.make_timestamp("year", F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")).alias("datetime"),
        F.current_timestamp().alias("updated"), F.struct("xmin", "ymin", "xmax", "ymax").alias("bbox"), F.col("footprint").alias("geometry"),
        F.struct(F.struct(F.col("path").alias("href"), F.lit("image/tiff").alias("type")).alias("data")).alias("assets"),
        F.col("srid").cast("bigint").alias("proj_epsg"), F.array(*"abcdef").alias("proj_transform"), F.array("height", "width").alias("proj_shape"),
        F.lit(None).cast("map<string,string>").alias("properties"))
