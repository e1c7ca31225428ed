"""Areas of interest and spatial selections of the cell table.

Areas arrive as WKT with an EPSG code. :func:`import_areas` reads them (an Arrow UDF over a small
table), rejects rows without a CRS and keeps the CRS with each geometry. Cells are matched to
areas by an equi-join on 1 km buckets: each area lists the buckets its envelope (grown by one
cell) meets, and each cell falls in exactly one bucket. Buckets lying wholly inside an area accept
their cells without the exact test; the others run it in the JVM over the edges near the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rastergrid.constants import BNG_SRID, CELL_SIZE, N_BANDS, WGS84_SRID
from rastergrid.functions import bands as B
from rastergrid.functions import crs, geometry, grid
from rastergrid.session import ship_package

BUCKET_M = 1000


def import_areas(aoi: DataFrame) -> DataFrame:
    """Areas as CRS-tagged geometries with a status: ``ok``, ``missing_crs``, ``invalid_wkt``
    or ``out_of_range`` (degree coordinates outside the globe).

    Columns: ``aoi_id, name, srid, status, wkb_hex, parts``; ``wkb_hex`` and ``parts`` only for
    ``ok`` rows.
    """
    ship_package(aoi.sparkSession)
    parsed = aoi.withColumn("_g", geometry.read_wkt("wkt"))
    env = geometry.parts_envelope("_g.parts")
    out_of_range = (
        (F.col("srid") == WGS84_SRID)
        & ((env["minx"] < -180) | (env["maxx"] > 180) | (env["miny"] < -90) | (env["maxy"] > 90))
    )
    status = (
        F.when(F.col("srid").isNull(), "missing_crs")
        .when(F.col("_g.kind").isNull(), "invalid_wkt")
        .when(out_of_range, "out_of_range")
        .otherwise("ok")
    )
    s = parsed.withColumn("status", status)
    ok = F.col("status") == "ok"
    return s.select(
        "aoi_id", "name", "srid", "status",
        F.when(ok, F.hex("_g.wkb")).alias("wkb_hex"),
        F.when(ok, F.col("_g.parts")).alias("parts"),
    )


def bng_areas(aoi: DataFrame) -> DataFrame:
    """Importable areas in British National Grid: ``aoi_id, parts``."""
    return import_areas(aoi).where((F.col("status") == "ok") & (F.col("srid") == BNG_SRID)).select("aoi_id", "parts")


def _area_buckets(areas: DataFrame) -> DataFrame:
    """The buckets each area meets: ``aoi_id, bx, by, interior, edges``.

    Buckets inside an area carry no geometry. The others carry, for each part, the edges that decide on
    their cells: those that pass the bucket's rows and don't lie wholly to its left, since the exact
    test counts the edges to the right of a point.
    """
    env = geometry.parts_envelope("parts")
    a = areas.select("aoi_id", geometry.part_edges("parts").alias("edges"), env.alias("_env"))

    def steps(low: str, high: str):
        return F.explode(F.sequence(F.floor((F.col(f"_env.{low}") - CELL_SIZE) / BUCKET_M).cast("int"),
                                    F.floor(F.col(f"_env.{high}") / BUCKET_M).cast("int")))

    def keep(test):
        return F.transform("edges", lambda part: F.filter(part, test))

    x0, y0 = (F.col("bx") * BUCKET_M).cast("double"), (F.col("by") * BUCKET_M).cast("double")
    rows = a.select("aoi_id", "_env", "edges", steps("miny", "maxy").alias("by")).withColumn(
        "edges", keep(lambda e: (F.greatest(e[1], e[3]) >= y0) & (F.least(e[1], e[3]) <= y0 + BUCKET_M)))
    b = rows.select("aoi_id", "by", "edges", steps("minx", "maxx").alias("bx")).withColumn(
        "edges", keep(lambda e: F.greatest(e[0], e[2]) >= x0))
    box = (x0, y0, x0 + BUCKET_M, y0 + BUCKET_M)
    b = b.where(geometry.geometry_meets_box("edges", *box)).withColumn("interior", geometry.geometry_contains_box("edges", *box))
    return b.select("aoi_id", "bx", "by", "interior", F.when(~F.col("interior"), F.col("edges")).alias("edges"))


def match_cells(cells: DataFrame, areas: DataFrame, keep=("bng_ref", "year")) -> DataFrame:
    """Pairs of area and cell row where the cell's 10 m square meets the area.

    ``cells`` needs ``bng_ref``; other columns in ``keep`` are carried along. Boundaries count;
    squares strictly inside a hole do not match.
    """
    buckets = _area_buckets(areas)
    b = grid.ref_bounds("bng_ref")
    c = cells.select(*keep).withColumn("_b", b).where(F.col("_b.size") == CELL_SIZE).select(
        *keep, F.col("_b.minx").alias("_e"), F.col("_b.miny").alias("_n")
    ).withColumns({"bx": F.floor(F.col("_e") / BUCKET_M).cast("int"), "by": F.floor(F.col("_n") / BUCKET_M).cast("int")})
    j = c.join(buckets, ["bx", "by"])
    e, n = F.col("_e").cast("double"), F.col("_n").cast("double")
    meets = F.col("interior") | geometry.geometry_meets_box("edges", e, n, e + CELL_SIZE, n + CELL_SIZE)
    return j.where(meets).select("aoi_id", *keep)


def cell_aoi_join(cells: DataFrame, aoi: DataFrame) -> DataFrame:
    """Every stored cell row matched to each BNG area its square meets: ``aoi_id, bng_ref, year``."""
    return match_cells(cells, bng_areas(aoi))


def spatial_filter(cells: DataFrame, wkt: str) -> DataFrame:
    """Cell rows whose 10 m square meets a literal polygon in EPSG:27700 (touching counts).

    The polygon's 100 km squares become ``startswith`` filters that Parquet can use to skip row
    groups; the corner range and the exact test follow.
    """
    kind, parts = geometry.parse_wkt(wkt)
    xs = [v for part in parts for ring in part for v in ring[0::2]]
    ys = [v for part in parts for ring in part for v in ring[1::2]]
    minx, miny, maxx, maxy = min(xs), min(ys), max(xs), max(ys)
    prefixes = set()
    for hx in range(max(0, int((minx - CELL_SIZE) // 100000)), min(6, int(maxx // 100000)) + 1):
        for hy in range(max(0, int((miny - CELL_SIZE) // 100000)), min(12, int(maxy // 100000)) + 1):
            y = 19 - hy
            a = grid.GRID_ALPHABET
            prefixes.add(a[y - y % 5 + (hx + 10) // 5] + a[(5 * y) % 25 + hx % 5])
    pushed = None
    for p in sorted(prefixes):
        c = F.col("bng_ref").startswith(p)
        pushed = c if pushed is None else (pushed | c)
    c = cells.select("bng_ref", "year")
    if pushed is not None:
        c = c.where(pushed)
    b = grid.ref_bounds("bng_ref")
    c = c.withColumn("_b", b).where(
        (F.col("_b.size") == CELL_SIZE)
        & (F.col("_b.minx") >= minx - CELL_SIZE) & (F.col("_b.minx") <= maxx)
        & (F.col("_b.miny") >= miny - CELL_SIZE) & (F.col("_b.miny") <= maxy)
    )
    e, n = F.col("_b.minx").cast("double"), F.col("_b.miny").cast("double")
    lit = geometry.parts_literal(parts)
    return c.where(geometry.geometry_meets_box(lit, e, n, e + CELL_SIZE, n + CELL_SIZE)).select("bng_ref", "year")


def zonal_stats(vectors: DataFrame, aoi: DataFrame) -> DataFrame:
    """Per area and year: cells covered, mean dequantised vector and share of valid bands."""
    m = match_cells(vectors, bng_areas(aoi), keep=("bng_ref", "year", "vector", "valid_bands"))
    return m.groupBy("aoi_id", "year").agg(
        F.count(F.lit(1)).alias("cells"),
        B.mean_vector("vector"),
        (F.sum("valid_bands") / (F.count(F.lit(1)) * N_BANDS)).alias("valid_fraction"),
    )


def area_year_similarity(zonal: DataFrame) -> DataFrame:
    """Cosine similarity of each area's mean vector between each year and its next year."""
    w = Window.partitionBy("aoi_id").orderBy("year")
    z = zonal.select("aoi_id", F.col("year").alias("year_from"), F.lead("year").over(w).alias("year_to"),
                     "mean", F.lead("mean").over(w).alias("_next"))
    return z.where(F.col("year_to").isNotNull()).select(
        "aoi_id", "year_from", "year_to", B.cosine_similarity("mean", "_next").alias("similarity")
    )


def vertices(areas: DataFrame) -> DataFrame:
    """One row per vertex: ``aoi_id, part, ring, vertex`` (1-based, closing point included), x, y."""
    p = areas.select("aoi_id", F.posexplode("parts").alias("_pi", "_rings"))
    r = p.select("aoi_id", "_pi", F.posexplode("_rings").alias("_ri", "_ring"))
    v = r.select("aoi_id", "_pi", "_ri", "_ring",
                 F.explode(F.sequence(F.lit(0), (F.size("_ring") / 2 - 1).cast("int"))).alias("_vi"))
    return v.select(
        "aoi_id", (F.col("_pi") + 1).cast("int").alias("part"), (F.col("_ri") + 1).cast("int").alias("ring"),
        (F.col("_vi") + 1).cast("int").alias("vertex"),
        F.get("_ring", F.col("_vi") * 2).alias("x"), F.get("_ring", F.col("_vi") * 2 + 1).alias("y"),
    )


def geometry_reproject(areas: DataFrame, to_srid: int, from_srid: int = BNG_SRID) -> DataFrame:
    """Every vertex of the areas taken to another CRS, keeping parts, rings and vertex order."""
    v = vertices(areas)
    return crs.with_transformed(v, "x", "y", from_srid, to_srid, "_x", "_y").select(
        "aoi_id", "part", "ring", "vertex", F.col("_x").alias("x"), F.col("_y").alias("y")
    )
