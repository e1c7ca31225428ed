"""Completes ingests: outstanding work items over raster files -> cells where each request wants them, and attempts.

Every item's cells are one partition of its request's table or folder, and a run replaces whole partitions. The
attempts are appended to the run log last, so what a stopped run has written is outstanding still and written
again in its place: no cell comes twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastergrid.constants import CHUNK_SIZES
from rastergrid.operators import boxes, requests, runlog
from rastergrid.plans.pipeline import WARPS, to_output
from rastergrid.session import saved
from rastergrid.sources import geotiff
from rastergrid.sources.sinks import path_append, replace_partitions

BUCKET = 50_000.0  # metres; squares and files meet in buckets of this size
ITEM = list(runlog.ITEM)


def item_files(items: DataFrame, files: DataFrame) -> DataFrame:
    """The files of each item's year that overlap its square's source envelope, with that ``box``."""
    squares = items.select("chunk_ref", "minx", "miny", "maxx", "maxy").dropDuplicates(["chunk_ref"])
    asked = items.join(boxes.source_envelope(squares), "chunk_ref").select(
        *ITEM, "srid", F.array("xmin", "ymin", "xmax", "ymax").alias("box"))
    held = files.select("path", "year", "srid", F.array("xmin", "ymin", "xmax", "ymax").alias("extent"))

    def bucketed(df: DataFrame, box: str) -> DataFrame:
        across, up = (F.sequence(*(F.floor(F.col(box)[i] / BUCKET) for i in ends)) for ends in ((0, 2), (1, 3)))
        return df.withColumn("bx", F.explode(across)).withColumn("by", F.explode(up))

    left, bottom = (F.greatest(F.col("box")[i], F.col("extent")[i]) for i in (0, 1))
    right, top = (F.least(F.col("box")[i], F.col("extent")[i]) for i in (2, 3))
    # Of the buckets that both lie in, the one with the overlap's south-west corner gives the pair.
    owner = (F.floor(left / BUCKET) == F.col("bx")) & (F.floor(bottom / BUCKET) == F.col("by"))
    return bucketed(asked, "box").join(bucketed(held, "extent"), ["year", "srid", "bx", "by"]).where(
        owner & (left < right) & (bottom < top)).select(*ITEM, "path", "box")


def item_cells(items: DataFrame, found: DataFrame, blocks: DataFrame) -> DataFrame:
    """``run_id`` and the cells of each item, resampled as its request asks, from decoded blocks."""
    wanted = items.join(found, ITEM).select(
        "run_id", "resampling", "path", F.col("chunk_size").alias("size"), F.col("minx").alias("cx"), F.col("miny").alias("cy"))
    sizes = F.explode(F.array(*(F.lit(s) for s in CHUNK_SIZES)))
    corner = lambda c: (F.floor(F.col(c) / F.col("size")) * F.col("size")).cast("int")

    def placed(method: str) -> DataFrame:
        own = wanted.where(F.col("resampling") == method)
        read = blocks.join(own, "path", "left_semi")
        warped = WARPS[method](geotiff.block_pixels(read), geotiff.block_catalog(read))
        cells = warped.select("path", "year", "easting", "northing", "bands", sizes.alias("size"))
        return cells.withColumns({"cx": corner("easting"), "cy": corner("northing")}).join(
            own.drop("resampling"), ["path", "size", "cx", "cy"])

    methods = [r[0] for r in items.select("resampling").distinct().collect()] or ["nearest"]
    first = reduce(DataFrame.unionByName, map(placed, methods)).where(F.exists("bands", lambda b: b != -128)).groupBy(
        "run_id", "year", "easting", "northing").agg(F.min(F.struct("path", "bands")).alias("first"))
    return to_output(first.select("run_id", "year", "easting", "northing", "first.bands"), keep=["run_id"])


def rerun(asked: DataFrame, log: DataFrame, files: DataFrame, log_path: str, place: Callable[[str], str] = str) -> DataFrame:
    """Runs the outstanding work items of the valid requests in ``asked`` and returns their attempts.

    Cells go to the table or folder that the request names, or to what ``place`` makes of that name, in partitions
    ``request_id, chunk_ref, year``. ``files`` lists raster files (``path, year, srid, xmin..ymax``). With a column
    ``content`` it holds their bytes; without it they are opened by path, and of each only the blocks that a square
    needs are fetched. A file that can't be read is skipped and named in the attempt's error; the other files' cells
    are still written. Items that are done are not touched. An attempt is ``succeeded`` if it wrote cells, else
    ``failed`` if a file failed, else ``no_tiles`` without files and ``no_data`` with them.
    """
    batch, started = uuid.uuid4().hex, datetime.now(timezone.utc)
    work = requests.work_items(requests.valid_requests(asked)).withColumn("year", F.col("year").cast("int"))
    run_id = F.xxhash64(F.lit(batch), *ITEM)
    items = saved(runlog.resume(work, log).join(work, ITEM).select(
        *ITEM, "attempts", "chunk_size", "resampling", "destination", "minx", "miny", "maxx", "maxy", run_id.alias("run_id")), "outstanding")
    found = saved(item_files(items, files), "item-files")
    reach = found.groupBy("path").agg(F.collect_set("box").alias("boxes"))
    blocks = saved(geotiff.decode_files(files.select("path", "year", *{"content"} & set(files.columns)).join(reach, "path")), "decoded-blocks")
    cells = saved(item_cells(items, found, blocks).drop("year").join(items.select("run_id", *ITEM, "destination"), "run_id"), "item-cells")

    # Each destination is a table of its own, so each is a write of its own.
    for (name,) in cells.select("destination").distinct().collect():
        replace_partitions(cells.where(F.col("destination") == name).drop("destination", "run_id"), place(name), ITEM)

    written = cells.groupBy("run_id").agg(F.count("*").alias("rows_written"))
    read = found.join(geotiff.decode_errors(blocks), "path", "left").groupBy(*ITEM).agg(
        F.count("*").cast("int").alias("files"), F.count("error").cast("int").alias("failed_files"),
        F.min(F.when(F.col("error").isNotNull(), F.concat_ws(": ", "path", "error"))).alias("error"))
    status = F.when(F.col("rows_written") > 0, "succeeded").when(F.col("failed_files") > 0, "failed").when(
        F.col("files") == 0, "no_tiles").otherwise("no_data")
    attempts = saved(items.join(read, ITEM, "left").join(written, "run_id", "left").fillna(
        0, ["files", "failed_files", "rows_written"]).withColumn("status", status), "attempts")
    times = {"started_at": F.lit(started), "finished_at": F.current_timestamp(), "logged_at": F.current_timestamp()}
    path_append(attempts.withColumns(times).select(*(F.col(f.name).cast(f.dataType) for f in log.schema)), log_path)
    return attempts.select(*ITEM, (F.col("attempts") + 1).alias("attempt"), "status", "files", "failed_files", "rows_written")
