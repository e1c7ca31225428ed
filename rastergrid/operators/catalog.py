"""Catalog operators: filters, path and CRS resolution, normalisation, upserts and tile lookup."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rastergrid.functions import geometry
from rastergrid.functions.time import in_years, utc_year
from rastergrid.session import saved, ship_package
from rastergrid.sources.catalog import bbox_overlaps, index_srid, latest_items, latest_only, stac_path, stac_srid

# Degree boxes around Great Britain used as defaults by the catalog filters.
GB_FILTER_BOX = (-8.0, 49.8, 2.0, 60.9)
GB_COVERAGE_BOX = (-9.0, 49.0, 3.0, 61.0)


def bbox_filter(stac: DataFrame, box=GB_FILTER_BOX) -> DataFrame:
    """Rows whose ``bbox`` overlaps a degree box, edges included (pushed into the scan)."""
    return stac.where(bbox_overlaps(box))


def year_filter(stac: DataFrame, years=None, ts: str = "datetime") -> DataFrame:
    """Rows whose timestamp falls in any listed UTC calendar year; none listed keeps all rows."""
    cond = in_years(ts, years)
    return stac if cond is None else stac.where(cond)


def footprint_filter(stac: DataFrame, box=GB_FILTER_BOX) -> DataFrame:
    """Rows whose footprint polygon shares a point with a degree box.

    The box overlap runs first as a pushed filter; the exact polygon test only sees survivors.
    """
    ship_package(stac.sparkSession)
    coarse = stac.where(bbox_overlaps(box))
    return coarse.where(geometry.geometry_meets_box(geometry.read_wkb("geometry"), *box))


def asset_paths(stac: DataFrame, index: DataFrame) -> DataFrame:
    """Tile object path of every row of both catalog forms, with bucket and object key.

    ``error`` is ``no_path`` where no non-empty path exists. ``object_key`` is the key of an
    ``s3://bucket/key`` path, the empty text for ``s3://bucket``, and any other path unchanged.
    """
    rows = stac.select(
        F.lit("stac").alias("source"), F.col("id").alias("tile"), stac_path().alias("path")
    ).unionByName(
        index.select(F.lit("index").alias("source"), F.lit(None).cast("string").alias("tile"),
                     F.nullif(F.col("path"), F.lit("")).alias("path"))
    )
    p = F.col("path")
    rest = F.substr(p, F.lit(6), F.length(p))
    slash = F.instr(rest, "/")
    key = F.when(~p.startswith("s3://"), p).when(slash > 0, F.substr(rest, slash + 1, F.length(rest))).when(p.isNotNull(), F.lit(""))
    bucket = F.when(p.startswith("s3://"), F.when(slash > 0, F.substr(rest, F.lit(1), slash - 1)).otherwise(rest))
    return rows.select(
        "source", "tile", "path", key.alias("object_key"), bucket.alias("bucket"),
        F.when(p.isNull(), F.lit("no_path")).alias("error"),
    )


def crs_codes(stac: DataFrame, index: DataFrame) -> DataFrame:
    """CRS of every row of both catalog forms; ``error`` is ``no_crs`` where none is found.

    STAC rows give ``EPSG:<code>``; flat-index rows pass their ``crs`` text through unchanged.
    """
    srid = stac_srid()
    rows = stac.select(
        F.lit("stac").alias("source"), F.col("id").alias("tile"),
        F.when(srid.isNotNull(), F.concat(F.lit("EPSG:"), srid.cast("string"))).alias("crs"),
    ).unionByName(index.select(F.lit("index").alias("source"), F.col("path").alias("tile"), "crs"))
    return rows.withColumn("error", F.when(F.col("crs").isNull(), F.lit("no_crs")))


def normalise(stac: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One clean row per tile, and the tiles set aside for lacking a path or CRS.

    Clean columns: ``tile_id, path, srid, year, xmin..ymax, footprint, a..f, height, width,
    versions``. The quarantine has the same columns plus ``reason`` (``no_path``, ``no_crs`` or
    ``no_path_no_crs``).
    """
    versions = stac.groupBy("id").agg(F.count_distinct("updated").cast("int").alias("versions"))
    tiles = latest_items(stac).join(versions, "id")
    t = F.col("proj_transform")
    shaped = tiles.select(
        F.col("id").alias("tile_id"),
        stac_path().alias("path"),
        stac_srid().alias("srid"),
        utc_year("datetime").cast("int").alias("year"),
        F.col("bbox.xmin").alias("xmin"), F.col("bbox.ymin").alias("ymin"),
        F.col("bbox.xmax").alias("xmax"), F.col("bbox.ymax").alias("ymax"),
        F.col("geometry").alias("footprint"),
        *[F.get(t, i).alias(n) for i, n in enumerate("abcdef")],
        F.get("proj_shape", 0).alias("height"), F.get("proj_shape", 1).alias("width"),
        "versions",
    )
    reason = (
        F.when(F.col("path").isNull() & F.col("srid").isNull(), "no_path_no_crs")
        .when(F.col("path").isNull(), "no_path")
        .when(F.col("srid").isNull(), "no_crs")
    )
    flagged = shaped.withColumn("reason", reason)
    clean = flagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = flagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def write_normalised(stac: DataFrame, clean_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Writes the clean catalog and its quarantine as Parquet tables."""
    clean, quarantine = normalise(stac)
    clean.write.mode(mode).parquet(clean_path)
    quarantine.write.mode(mode).parquet(quarantine_path)


def tiles(stac: DataFrame) -> DataFrame:
    """The clean tiles of :func:`normalise`."""
    return normalise(stac)[0]


# ------------------------------------------------------------------------------------------
# Current-catalog table kept by upserts

UPSERT_COLUMNS = ("id", "updated", "datetime", "path", "proj_epsg")


def upsert_rows(items: DataFrame) -> DataFrame:
    """Catalog items in the shape of the current-catalog table."""
    return items.select("id", "updated", "datetime", F.col("assets.data.href").alias("path"), "proj_epsg")


def upsert_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merges a batch of catalog items into the current-catalog table at ``table_path``.

    New ids are inserted; a stored id is replaced only by a strictly later ``updated``. Only rows that
    change the table are appended, so a replayed batch appends none, and no stored file is touched. A
    merge that stops halfway leaves either nothing or some of the batch's rows; running it again adds
    the others.
    """
    newest = _newest(upsert_rows(batch))
    stored = _stored(spark, table_path).groupBy("id").agg(F.max("updated").alias("stored"))
    changed = newest.join(stored, "id", "left").where("stored IS NULL OR updated > stored").select(*UPSERT_COLUMNS)
    changed = saved(changed, "catalog-changes")
    if not changed.isEmpty():
        changed.write.mode("append").parquet(table_path)


def _stored(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "id string, updated timestamp, datetime timestamp, path string, proj_epsg bigint"
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max(F.struct(*UPSERT_COLUMNS[1:])).alias("row")).select("id", "row.*")


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current catalog: the newest row of every id that merges have appended."""
    return _newest(_stored(spark, table_path))


# ------------------------------------------------------------------------------------------
# Comparisons and summaries


def reconcile(stac: DataFrame, index: DataFrame) -> DataFrame:
    """Tiles listed in only one catalog form, or whose CRS codes disagree, by ``(path, year)``."""
    s = latest_items(stac).select(
        F.col("assets.data.href").alias("path"), utc_year("datetime").cast("bigint").alias("year"),
        stac_srid().alias("srid"),
    ).groupBy("path", "year").agg(F.max("srid").alias("stac_epsg"), F.lit(True).alias("_s"))
    i = index.select("path", F.col("year").cast("bigint").alias("year"), index_srid().alias("srid")) \
        .groupBy("path", "year").agg(F.max("srid").alias("index_epsg"), F.lit(True).alias("_i"))
    j = s.join(i, ["path", "year"], "full_outer")
    status = F.when(F.col("_s") & F.col("_i"), "both").when(F.col("_s").isNotNull(), "stac_only").otherwise("index_only")
    return j.select(
        "path", "year", status.alias("status"),
        F.col("stac_epsg").cast("int").alias("stac_epsg"), F.col("index_epsg").cast("int").alias("index_epsg"),
        F.coalesce(F.col("stac_epsg") == F.col("index_epsg"), F.lit(False)).alias("crs_match"),
    )


def coverage(stac: DataFrame, box=GB_COVERAGE_BOX) -> DataFrame:
    """Tiles per UTC year and EPSG code, and how many of them have a bbox meeting ``box``."""
    t = latest_items(stac).select(
        utc_year("datetime").cast("int").alias("year"), stac_srid().alias("srid"),
        bbox_overlaps(box).alias("_gb"),
    )
    agg = t.groupBy("year", "srid").agg(
        F.count(F.lit(1)).alias("tiles"), F.count(F.when(F.col("_gb"), 1)).alias("gb_tiles")
    )
    hemi = F.when(F.col("srid").between(32601, 32660), "N").when(F.col("srid").between(32701, 32760), "S")
    return agg.select(
        "year", "srid", F.pmod(F.col("srid"), F.lit(100)).cast("int").alias("zone"), hemi.alias("hemisphere"),
        "tiles", "gb_tiles",
    )


# ------------------------------------------------------------------------------------------
# Work item -> tile lookup (spatial join)

BUCKET_DEG = 1.0


def _buckets(minx, miny, maxx, maxy):
    """Array of (bx, by) degree buckets covering a box."""
    bx = F.sequence(F.floor(minx / BUCKET_DEG).cast("int"), F.floor(maxx / BUCKET_DEG).cast("int"))
    by = F.sequence(F.floor(miny / BUCKET_DEG).cast("int"), F.floor(maxy / BUCKET_DEG).cast("int"))
    return F.flatten(F.transform(bx, lambda x: F.transform(by, lambda y: F.struct(x.alias("bx"), y.alias("by")))))


def tile_lookup(work: DataFrame, stac: DataFrame) -> DataFrame:
    """Joins work items to the latest tiles of their year whose footprint meets the square.

    ``work`` has ``request_id, chunk_ref, year, minx..maxy`` (BNG). The square's WGS84 envelope
    is the extreme of its four transformed corners. Both sides are cut into 1 degree buckets and
    joined on ``(year, bucket)``; a pair is kept only in the bucket holding the south-west corner
    of the two boxes' overlap, so no pair repeats and no ``distinct`` is needed. The exact
    footprint test then runs on those pairs, and tiles are ranked by path within a work item.
    """
    from rastergrid.operators.boxes import bbox_reproject

    ship_package(work.sparkSession)
    env = bbox_reproject(work, 4326, out=("lon0", "lat0", "lon1", "lat1"))
    wb = env.select("*", F.explode(_buckets(F.col("lon0"), F.col("lat0"), F.col("lon1"), F.col("lat1"))).alias("b")) \
        .select("*", F.col("b.bx").alias("bx"), F.col("b.by").alias("by")).drop("b")
    srid = stac_srid()
    cat = latest_items(stac).select(
        F.col("id").alias("tile_id"), F.col("assets.data.href").alias("path"),
        F.when(srid.isNotNull(), F.concat(F.lit("EPSG:"), srid.cast("string"))).alias("crs"),
        utc_year("datetime").cast("int").alias("tile_year"),
        F.col("bbox.xmin").alias("txmin"), F.col("bbox.ymin").alias("tymin"),
        F.col("bbox.xmax").alias("txmax"), F.col("bbox.ymax").alias("tymax"), "geometry",
    )
    cb = cat.select("*", F.explode(_buckets(F.col("txmin"), F.col("tymin"), F.col("txmax"), F.col("tymax"))).alias("b")) \
        .select("*", F.col("b.bx").alias("tbx"), F.col("b.by").alias("tby")).drop("b")
    pairs = wb.join(
        cb,
        (wb["year"] == cb["tile_year"]) & (wb["bx"] == cb["tbx"]) & (wb["by"] == cb["tby"]),
    )
    ox = F.greatest(F.col("lon0"), F.col("txmin"))
    oy = F.greatest(F.col("lat0"), F.col("tymin"))
    owner = (F.floor(ox / BUCKET_DEG) == F.col("bx")) & (F.floor(oy / BUCKET_DEG) == F.col("by"))
    boxes_meet = (
        (F.col("txmax") >= F.col("lon0")) & (F.col("txmin") <= F.col("lon1"))
        & (F.col("tymax") >= F.col("lat0")) & (F.col("tymin") <= F.col("lat1"))
    )
    hits = pairs.where(boxes_meet & owner)
    hits = hits.where(
        geometry.geometry_meets_box(geometry.read_wkb("geometry"), F.col("lon0"), F.col("lat0"), F.col("lon1"), F.col("lat1"))
    )
    w = Window.partitionBy("request_id", "chunk_ref", "year").orderBy("path", "tile_id")
    return hits.select(
        "request_id", "chunk_ref", "year", "tile_id", "path", "crs",
        F.row_number().over(w).cast("int").alias("tile_rank"),
    )
