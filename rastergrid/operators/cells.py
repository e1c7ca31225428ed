"""The stored cell table: vectors, counts, band statistics, coarsening and similarity.

``cell_embeddings`` has one row per 10 m cell and year with 64 int8 band columns, but reruns
appended exact copies and, sometimes, rows with different codes for the same cell and year.
:func:`cell_vectors` resolves them into one dequantised vector per cell-year, and every analysis
below starts from it.

Partitioning: :func:`cell_vectors` hash-partitions the table once on ``bng_ref``. That single
shuffle satisfies the de-duplication, the per-cell-year aggregation and any later window over a
cell's years, so those steps add no exchange of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rastergrid.constants import BAND_COLUMNS, N_BANDS
from rastergrid.functions import bands, grid
from rastergrid.operators.components import components
from rastergrid.session import saved

CHANGE_THRESHOLD = 0.5


def cell_vectors(cells: DataFrame) -> DataFrame:
    """One dequantised vector per distinct ``(bng_ref, year)``.

    Rows are made distinct over all columns first; element ``i`` of ``vector`` is the mean of
    band ``i`` over those rows, nodata skipped. ``variants`` counts the distinct rows,
    ``valid_bands`` the non-null elements and ``norm`` their Euclidean norm.

    Rows travel as packed band codes, a byte a band, and become doubles only after their cell-year is
    complete. They always go to ``spark.sql.shuffle.partitions`` tasks: partitions merged by their
    shuffled size, which compression makes small, would grow with the table and hold too many vectors.
    """
    others = [c for c in cells.columns if c not in {*BAND_COLUMNS, "bng_ref", "year"}]
    rows = cells.select("bng_ref", "year", F.struct(bands.band_array().alias("codes"), *others).alias("row"))
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.repartition(tasks, "bng_ref").groupBy("bng_ref", "year").agg(F.collect_set("row").alias("rows"))
    codes = F.sort_array("rows.codes")
    vec = found.select(
        "bng_ref", "year",
        F.when(F.size("rows") == 1, bands.dequantise_array(codes[0])).otherwise(bands.mean_of_codes(codes)).alias("vector"),
        F.size("rows").alias("variants"),
    )
    return vec.select(
        "bng_ref", "year", "vector", "variants",
        bands.valid_count("vector").cast("int").alias("valid_bands"),
        bands.vector_norm("vector").alias("norm"),
    )


def full_vectors(vectors: DataFrame) -> DataFrame:
    """Cell-years whose vector has all 64 elements."""
    return vectors.where(F.col("valid_bands") == N_BANDS)


def with_cell_corner(df: DataFrame, ref: str = "bng_ref") -> DataFrame:
    """Adds the integer south-west corner ``e, n`` of each cell reference."""
    b = grid.ref_bounds(ref)
    return df.withColumn("_b", b).withColumns({"e": F.col("_b.minx"), "n": F.col("_b.miny")}).drop("_b")


def counts(cells: DataFrame) -> DataFrame:
    """Rows and distinct cells per year, plus a total row with NULL year, years ascending."""
    return (
        cells.rollup("year")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("bng_ref").alias("cells"))
        .orderBy(F.col("year").asc_nulls_last())
    )


def distinct_approx(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cells per year and overall, with exact row counts."""
    return cells.rollup("year").agg(
        F.approx_count_distinct("bng_ref", rsd).alias("approx_cells"), F.count(F.lit(1)).alias("rows")
    )


def prefix_counts(cells: DataFrame) -> DataFrame:
    """Rows, distinct cells and share of the year's rows per 100 km square and year."""
    per = cells.groupBy(F.substr("bng_ref", F.lit(1), F.lit(2)).alias("prefix"), "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("bng_ref").alias("cells")
    )
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("year")))


def chunk_coverage(cells: DataFrame) -> DataFrame:
    """Cells per 10 km square and year, coverage of the square's million cells and cell extent."""
    d = with_cell_corner(cells.select("bng_ref", "year"))
    return d.groupBy(grid.ten_km_ref("bng_ref").alias("chunk_ref"), "year").agg(
        F.count_distinct("bng_ref").alias("cells"),
        F.min("e").alias("emin"), F.max("e").alias("emax"), F.min("n").alias("nmin"), F.max("n").alias("nmax"),
    ).select("chunk_ref", "year", "cells", (F.col("cells") / 1000000.0).alias("coverage"), "emin", "emax", "nmin", "nmax")


def _band_values(vectors: DataFrame) -> DataFrame:
    return vectors.select("year", F.posexplode("vector").alias("band", "value")).where(F.col("value").isNotNull())


def band_stats(vectors: DataFrame) -> DataFrame:
    """Per year and band: count, mean, population standard deviation, min and max.

    The vectors are exploded to ``(year, band, value)`` inside each task and partially
    aggregated before the shuffle, so only years x 64 partial rows per task are exchanged.
    """
    years = vectors.select("year").distinct()
    all_bands = years.select("year", F.explode(F.sequence(F.lit(0), F.lit(N_BANDS - 1))).alias("band"))
    stats = _band_values(vectors).groupBy("year", "band").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    return all_bands.join(stats, ["year", "band"], "left").select(
        "year", F.col("band").cast("int").alias("band"), F.coalesce("n", F.lit(0)).alias("n"), "mean", "stddev", "min", "max"
    )


def band_quantiles_approx(vectors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per year and band (rank error ~ n / accuracy)."""
    q = _band_values(vectors).groupBy("year", "band").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("year", F.col("band").cast("int").alias("band"), "n",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def coarsen_100m(vectors: DataFrame) -> DataFrame:
    """Mean vector of the 10 m cells of each 100 m square and year."""
    return vectors.groupBy(grid.hundred_m_ref("bng_ref").alias("ref100"), "year").agg(
        F.count(F.lit(1)).cast("int").alias("cells"), bands.mean_vector("vector")
    )


def neighbour_similarity(vectors: DataFrame) -> DataFrame:
    """Mean cosine similarity of each cell-year to its edge neighbours of the same year.

    Neighbours come from two windows: along each grid row ``(year, northing)`` ordered by
    easting, and along each column ``(year, easting)`` ordered by northing. A window partition
    is one row or column of the grid, at most 70,000 or 130,000 cells, so no partition grows
    with the table and no self-join is needed.
    """
    v = with_cell_corner(vectors.select("bng_ref", "year", "vector"))
    row_w = Window.partitionBy("year", "n").orderBy("e")
    # Each edge's similarity is computed once, at its east (or north) cell; the west (or south)
    # cell reads it with ``lead`` over the same ordering, which adds no shuffle or sort.
    v = v.withColumns({
        "_w_ok": F.coalesce(F.lag("e").over(row_w) == F.col("e") - 10, F.lit(False)),
        "_w": F.when(F.lag("e").over(row_w) == F.col("e") - 10, bands.cosine_similarity(F.lag("vector").over(row_w), "vector")),
    })
    v = v.withColumns({
        "_e_ok": F.coalesce(F.lead("_w_ok").over(row_w) & (F.lead("e").over(row_w) == F.col("e") + 10), F.lit(False)),
        "_e": F.when(F.lead("e").over(row_w) == F.col("e") + 10, F.lead("_w").over(row_w)),
    })
    col_w = Window.partitionBy("year", "e").orderBy("n")
    v = v.withColumns({
        "_s_ok": F.coalesce(F.lag("n").over(col_w) == F.col("n") - 10, F.lit(False)),
        "_s": F.when(F.lag("n").over(col_w) == F.col("n") - 10, bands.cosine_similarity(F.lag("vector").over(col_w), "vector")),
    })
    v = v.withColumns({
        "_n_ok": F.coalesce(F.lead("_s_ok").over(col_w) & (F.lead("n").over(col_w) == F.col("n") + 10), F.lit(False)),
        "_n": F.when(F.lead("n").over(col_w) == F.col("n") + 10, F.lead("_s").over(col_w)),
    })
    sims = F.array("_w", "_e", "_s", "_n")
    present = F.filter(sims, lambda x: x.isNotNull())
    n_nb = sum(F.col(c).cast("int") for c in ("_w_ok", "_e_ok", "_s_ok", "_n_ok"))
    return v.select(
        "bng_ref", "year", n_nb.cast("int").alias("neighbours"),
        F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present)).alias("similarity"),
    )


def year_change(vectors: DataFrame) -> DataFrame:
    """Cosine similarity of each cell's vector with its next later year's; ``changed`` below 0.5.

    The window is per cell (at most one row per year), so partitions stay tiny; it reuses the
    ``bng_ref`` partitioning of :func:`cell_vectors`.
    """
    w = Window.partitionBy("bng_ref").orderBy("year")
    nxt = vectors.select(
        "bng_ref", F.col("year").alias("year_from"), F.lead("year").over(w).alias("year_to"), "vector",
        F.lead("vector").over(w).alias("_next"),
    ).where(F.col("year_to").isNotNull())
    sim = bands.cosine_similarity("vector", "_next")
    return nxt.select("bng_ref", "year_from", "year_to", sim.alias("similarity")).withColumn(
        "changed", F.col("similarity") < CHANGE_THRESHOLD
    )


def change_regions(changes: DataFrame) -> DataFrame:
    """Regions of changed cells of the same two years that touch along an edge, of any size and shape.

    Cells next to each other in a grid row first become runs (a window over one row of the grid, at
    most 70,000 cells), so the graph holds one node per run and one link per pair of touching runs.
    """
    years = ["year_from", "year_to"]
    changed = with_cell_corner(changes.where("changed").select("bng_ref", *years, "similarity"))
    row = Window.partitionBy(*years, "n").orderBy("e")
    begins = F.when(F.coalesce(F.lag("e").over(row) != F.col("e") - 10, F.lit(True)), F.col("e"))
    starts = changed.withColumn("start", begins).withColumn("start", F.last("start", ignorenulls=True).over(row))
    # Two years, row and first column of a run, in 12, 12, 17 and 17 bits.
    run = F.lit(0).cast("long")
    for value, bits in ((F.col("year_from"), 12), (F.col("year_to"), 12), (F.col("n") / 10, 17), (F.col("start") / 10, 17)):
        run = F.shiftleft(run, bits).bitwiseOR(value.cast("long"))
    runs = saved(starts.withColumn("run", run), "changed-runs")
    north = runs.select(*years, "e", (F.col("n") - 10).alias("n"), F.col("run").alias("other"))
    found = components(runs.join(north, [*years, "e", "n"]).select("run", "other"), "run", "other")
    region = F.coalesce("component", "run")
    return runs.join(found.withColumnRenamed("node", "run"), "run", "left").groupBy(region.alias("region_run"), *years).agg(
        F.min("bng_ref").alias("region"), F.count("*").alias("cells"), (100 * F.count("*")).alias("area_m2"),
        F.min("e").alias("minx"), F.min("n").alias("miny"), (F.max("e") + 10).alias("maxx"), (F.max("n") + 10).alias("maxy"),
        F.avg("similarity").alias("mean_similarity")).select(
        "region", *years, "cells", "area_m2", "minx", "miny", "maxx", "maxy", "mean_similarity")


def change_hotspots(changes: DataFrame, top: int = 20, min_pairs: int = 100) -> DataFrame:
    """The 10 km squares and years with the largest share of cells changed since the year before.

    Only consecutive-year pairs with a similarity count; squares need ``min_pairs`` pairs. Ties go
    to more pairs, then ``chunk_ref``, then ``year_to``. The global top-k runs as a bounded
    per-task top-k followed by a merge (``TakeOrderedAndProject``).
    """
    pairs = changes.where((F.col("year_to") == F.col("year_from") + 1) & F.col("similarity").isNotNull())
    per = pairs.groupBy(grid.ten_km_ref("bng_ref").alias("chunk_ref"), "year_to").agg(
        F.count(F.lit(1)).alias("pairs"), F.count(F.when(F.col("changed"), 1)).alias("changed")
    ).where(F.col("pairs") >= min_pairs).withColumn("share", F.col("changed") / F.col("pairs"))
    order = [F.col("share").desc(), F.col("pairs").desc(), F.col("chunk_ref").asc(), F.col("year_to").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "chunk_ref", "year_to", "pairs", "changed", "share",
    )


def similarity_topk(vectors: DataFrame, query_vectors: DataFrame, k: int = 10, query_ref: str | None = None) -> DataFrame:
    """The ``k`` cells of each year most similar to the query cell's vector of that year.

    ``query_vectors`` has at most one row per year, so it is broadcast. The per-year top-k is a
    ``row_number`` filter, which Spark plans as a per-task group limit before the shuffle, so a
    year's cells are never gathered in one task.
    """
    q = F.broadcast(query_vectors.select("year", F.col("vector").alias("_q")))
    scored = vectors.join(q, "year").select("year", "bng_ref", bands.cosine_similarity("vector", "_q").alias("similarity"))
    scored = scored.where(F.col("similarity").isNotNull())
    if query_ref is not None:
        scored = scored.where(F.col("bng_ref") != query_ref)
    w = Window.partitionBy("year").orderBy(F.col("similarity").desc(), F.col("bng_ref").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "year", "rank", "bng_ref", "similarity"
    )


def outliers_topk(vectors: DataFrame, k: int = 20) -> DataFrame:
    """Per year, the ``k`` full vectors farthest from the year's mean vector.

    The per-year means (one row per year) are broadcast; the top-k is a group-limited window.
    """
    full = full_vectors(vectors)
    means = full.groupBy("year").agg(bands.mean_vector("vector", "_mean"))
    scored = full.join(F.broadcast(means), "year").select(
        "year", "bng_ref", bands.euclidean_distance("vector", "_mean").alias("distance")
    )
    w = Window.partitionBy("year").orderBy(F.col("distance").desc(), F.col("bng_ref").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "year", "rank", "bng_ref", "distance"
    )


def cell_lookup(cells: DataFrame, years=None, refs=None) -> DataFrame:
    """Rows for given years and cell references; both are pushed into the Parquet scan."""
    out = cells
    if years:
        out = out.where(F.col("year").isin(*[int(y) for y in years]))
    if refs:
        out = out.where(F.col("bng_ref").isin(*list(refs)))
    return out


def attach_vectors(records: DataFrame, cells: DataFrame, easting: str = "easting", northing: str = "northing") -> DataFrame:
    """Each record with ``bng_ref, year, vector`` of the cell under it: a row for every year that is stored.

    A record whose cell is not stored, or that lies outside the grid, keeps one row with null year and vector. Only
    cells that some record needs are reduced to vectors.
    """
    placed = records.withColumn("bng_ref", grid.grid_ref(easting, northing))
    needed = cells.join(placed.select("bng_ref").distinct(), "bng_ref", "left_semi")
    return placed.join(cell_vectors(needed).select("bng_ref", "year", "vector"), "bng_ref", "left")


def geometry_check(cells: DataFrame) -> DataFrame:
    """Rebuilds each cell's 93-byte square from its reference and compares the stored bytes.

    ``expected`` is the upper-case hex of the rebuilt polygon (NULL for refs that are not 10 m
    cell refs); ``consistent`` is true when every stored geometry of the ref equals it byte for
    byte. The per-row comparison aggregates with a boolean buffer; the hex text is built once
    per reference after the aggregation.
    """
    from rastergrid.functions import wkb

    b = grid.ref_bounds("bng_ref")
    d = cells.select("bng_ref", "geometry").withColumn("_b", b).select(
        "bng_ref", "geometry",
        F.when(F.col("_b.size") == 10, F.col("_b.minx")).alias("_e"),
        F.when(F.col("_b.size") == 10, F.col("_b.miny")).alias("_n"),
    )
    d = wkb.with_cell_polygon(d, "_e", "_n", "_expected")
    per_ref = d.groupBy("bng_ref").agg(
        F.bool_and(F.coalesce(F.col("geometry") == F.col("_expected"), F.lit(False))).alias("consistent"),
        F.first("_e").alias("_e"), F.first("_n").alias("_n"),
    )
    per_ref = wkb.with_cell_polygon(per_ref, "_e", "_n", "expected", as_hex=True)
    return per_ref.select("bng_ref", "expected", "consistent")
