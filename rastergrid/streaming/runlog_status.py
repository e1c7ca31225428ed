"""Hourly ingest monitoring from the run log read as a stream.

Each attempt row gets an event time (``finished_at``, else ``started_at``). A row logged more
than six hours after its event time is late: it is counted as late and otherwise dropped. Run ids
delivered twice count once. The result has one row per UTC hour window and status.

The stream keeps its progress and state in a checkpoint folder, so a restarted query resumes from
the last committed micro-batch: de-duplication state (per run id, bounded by a watermark on the
arrival time ``logged_at``) and the window counts are restored. The sink adds each batch's complete result under
its batch id, so a replayed batch only adds an identical copy; readers take the latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LATE_AFTER = "6 hours"
WINDOW = "1 hour"


def classify(log: DataFrame) -> DataFrame:
    """Adds ``event_time`` and the ``late`` flag to attempt rows."""
    ev = log.withColumn("event_time", F.coalesce("finished_at", "started_at"))
    return ev.withColumn("late", F.col("logged_at") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}"))


def hourly_status(kept_once: DataFrame) -> DataFrame:
    """Window counts over de-duplicated, classified attempts."""
    return kept_once.groupBy(F.window("event_time", WINDOW).alias("w"), "status").agg(
        F.count(F.when(~F.col("late"), 1)).alias("attempts"),
        F.sum(F.when(~F.col("late"), F.coalesce("rows_written", F.lit(0)))).alias("rows_written"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )


def _shape(agg: DataFrame) -> DataFrame:
    return agg.select(
        F.col("w.start").alias("window_start"), "status", "attempts",
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"), "late",
    )


def batch_status(log: DataFrame) -> DataFrame:
    """The same result computed over a static log, for backfills and checks."""
    return _shape(hourly_status(classify(log).dropDuplicates(["run_id"])))


def start_status_stream(spark: SparkSession, source: str, schema, output_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Starts the monitoring stream over Parquet files arriving in ``source``.

    ``source`` is a folder of files, or a single file (read through a filter on its folder).
    Returns the ``StreamingQuery``. With ``available_now`` it processes what is there and stops.
    """
    import os

    reader = spark.readStream.schema(schema)
    local = source[5:] if source.startswith("file:") else source
    if "://" not in source and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        source = os.path.dirname(local)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    events = classify(reader.parquet(source))
    once = events.withWatermark("logged_at", LATE_AFTER).dropDuplicatesWithinWatermark(["run_id"])
    result = _shape(hourly_status(once))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch holds the complete result; it is added under its batch id and a fresh
        # attempt id, so a replayed batch adds an identical copy instead of replacing files.
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_status_stream(spark: SparkSession, source: str, schema, output_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the stream over everything available, then returns the result table."""
    q = start_status_stream(spark, source, schema, output_path, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_status(spark, output_path)


def read_status(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest complete result written by the stream: its highest batch with a finished attempt."""
    from pyarrow import fs as pafs

    from rastergrid.sources.geoparquet import as_uri

    filesystem, base = pafs.FileSystem.from_uri(as_uri(output_path))

    def folders(path: str, prefix: str) -> list[str]:
        return [f.base_name for f in filesystem.get_file_info(pafs.FileSelector(path))
                if f.type == pafs.FileType.Directory and f.base_name.startswith(prefix)]

    for batch in sorted(folders(base, "batch_id="), key=lambda name: int(name.split("=")[1]), reverse=True):
        for attempt in folders(f"{base}/{batch}", "attempt="):
            # Spark adds this file once all others are in place.
            if filesystem.get_file_info(f"{base}/{batch}/{attempt}/_SUCCESS").type == pafs.FileType.File:
                return spark.read.parquet(f"{output_path.rstrip('/')}/{batch}/{attempt}")
    raise FileNotFoundError(f"no finished result at {output_path}")
