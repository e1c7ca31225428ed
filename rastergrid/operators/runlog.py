"""The ingest run log: one row per attempt at a work item (request, grid square, year).

Rows can be delivered twice (same ``run_id``) and arrive late, so every query first reduces the
log to distinct attempts; nothing depends on arrival order. A work item is done once any attempt
ended ``succeeded``, ``no_tiles`` or ``no_data``; its latest attempt is the one started last, ties
to the larger ``run_id``. Windows over a work item's attempts are tiny (a handful of retries), so
they partition cleanly at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rastergrid.constants import DONE_STATUSES
from rastergrid.operators.catalog import tile_lookup

ITEM = ("request_id", "chunk_ref", "year")


def attempts(log: DataFrame) -> DataFrame:
    """Distinct attempts: a run id delivered twice counts once."""
    return log.dropDuplicates(["run_id"])


def _latest(col: str):
    """Aggregate: ``col`` of the latest attempt (latest ``started_at``, ties to larger run_id)."""
    return F.max_by(F.col(col), F.struct("started_at", "run_id"))


def item_state(log: DataFrame) -> DataFrame:
    """Per work item with attempts: attempts, done flag, latest status and rows of the latest success."""
    a = attempts(log)
    ok = F.col("status") == "succeeded"
    return a.groupBy(*ITEM).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.bool_or(F.col("status").isin(*DONE_STATUSES)).alias("done"),
        _latest("status").alias("last_status"),
        F.max_by(F.when(ok, F.col("rows_written")), F.when(ok, F.struct("started_at", "run_id"))).alias("success_rows"),
    )


def resume(work: DataFrame, log: DataFrame) -> DataFrame:
    """Work items of valid requests still to run, with their attempt count and latest status."""
    st = item_state(log)
    w = work.select(*ITEM).join(st, list(ITEM), "left")
    return w.where(~F.coalesce(F.col("done"), F.lit(False))).select(
        *ITEM, F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"), "last_status"
    )


def stale_items(work: DataFrame, log: DataFrame, stac: DataFrame) -> DataFrame:
    """Every work item that is done, and whether a tile of its square was published after it last ran.

    ``work`` has the items with their squares ``minx..maxy``. ``tiles`` counts those that a tile lookup finds now, each
    at its latest version, and ``newest_tile`` is the latest publication among them. An item that had no tiles is
    stale once it has one.
    """
    ended = attempts(log).where(F.col("status").isin(*DONE_STATUSES)).groupBy(*ITEM).agg(F.max("started_at").alias("ingested"))
    done = work.join(ended, list(ITEM))
    published = stac.groupBy(F.col("id").alias("tile_id")).agg(F.max("updated").alias("updated"))
    found = tile_lookup(done.select(*ITEM, "minx", "miny", "maxx", "maxy"), stac).join(published, "tile_id").groupBy(*ITEM).agg(
        F.count("*").cast("int").alias("tiles"), F.max("updated").alias("newest_tile"))
    return done.join(found, list(ITEM), "left").select(
        *ITEM, "ingested", F.coalesce("tiles", F.lit(0)).alias("tiles"), "newest_tile",
        F.coalesce(F.col("newest_tile") > F.col("ingested"), F.lit(False)).alias("stale"))


def failures(log: DataFrame) -> DataFrame:
    """Every failed attempt, and whether a later attempt of its work item retried or recovered it."""
    a = attempts(log)
    w = Window.partitionBy(*ITEM).orderBy("started_at", "run_id").rowsBetween(1, Window.unboundedFollowing)
    later = a.withColumns(
        {
            "retried": F.count(F.lit(1)).over(w) > 0,
            "recovered": F.coalesce(F.max(F.col("status").isin(*DONE_STATUSES).cast("int")).over(w) == 1, F.lit(False)),
        }
    )
    return later.where(F.col("status") == "failed").select(
        "run_id", "request_id", "chunk_ref", "year", "error", "started_at", "retried", "recovered"
    )


def run_summary(valid: DataFrame, work: DataFrame, log: DataFrame) -> DataFrame:
    """Progress of each valid request: items done, failed, running, untried, attempts and rows."""
    st = item_state(log)
    items = work.select(*ITEM).join(st, list(ITEM), "left")
    per_item = items.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("items"),
        F.count(F.when(F.col("done"), 1)).cast("int").alias("done"),
        F.count(F.when(~F.col("done") & (F.col("last_status") == "failed"), 1)).cast("int").alias("failed"),
        F.count(F.when(~F.col("done") & (F.col("last_status") == "running"), 1)).cast("int").alias("running"),
        F.count(F.when(F.col("attempts").isNull(), 1)).cast("int").alias("untried"),
        F.sum(F.when(F.col("done"), F.coalesce("success_rows", F.lit(0)))).alias("rows_written"),
    )
    per_request = attempts(log).groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.min("started_at").alias("first_started"),
        F.max("finished_at").alias("last_finished"),
    )
    out = valid.select("request_id").join(per_item, "request_id", "left").join(per_request, "request_id", "left")
    return out.select(
        "request_id",
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("items", "done", "failed", "running", "untried", "attempts")],
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
        "first_started", "last_finished",
    )


def table_audit(log: DataFrame, cells: DataFrame) -> DataFrame:
    """10 km squares and years whose latest successful row count differs from the cells stored.

    Cells are counted per square and year with a partial aggregation in each task, then joined
    to the (small) set of logged square-years.
    """
    from rastergrid.functions import grid

    ok = attempts(log).where((F.col("status") == "succeeded") & F.col("chunk_ref").rlike(r"^[A-HJ-Z]{2}[0-9]{2}$"))
    claimed = ok.groupBy("chunk_ref", "year").agg(_latest("rows_written").alias("claimed"))
    stored = cells.select(grid.ten_km_ref("bng_ref").alias("chunk_ref"), F.col("year").cast("int").alias("year"), "bng_ref") \
        .groupBy("chunk_ref", "year").agg(F.count_distinct("bng_ref").alias("stored"))
    j = claimed.join(stored, ["chunk_ref", "year"], "left").select(
        "chunk_ref", F.col("year").cast("int").alias("year"), F.col("claimed").cast("bigint").alias("claimed"),
        F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
    )
    return j.where(~F.col("claimed").eqNullSafe(F.col("stored")))
