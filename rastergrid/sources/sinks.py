"""Sinks: appends to tables and folders, replaced partitions, and a clustered rewrite for file skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per output file when rewriting clustered tables.
MAX_RECORDS_PER_FILE = 1_000_000


def table_append(df: DataFrame, name: str, fmt: str = "parquet", analyze: bool = False,
                 bucket_by: str | None = None, buckets: int = 200) -> None:
    """Appends to a catalog table, creating it when absent; optionally refreshes its statistics.

    With ``bucket_by`` the table is stored in ``buckets`` hash buckets of that column, in which case groupings and
    joins by it need no shuffle. Rows are dealt to the buckets first, so that each append adds one file to each.
    """
    if bucket_by:
        df.repartition(buckets, bucket_by).write.format(fmt).mode("append").bucketBy(buckets, bucket_by).sortBy(bucket_by).saveAsTable(name)
    else:
        df.write.format(fmt).mode("append").saveAsTable(name)
    if analyze:
        df.sparkSession.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")


def path_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Appends to a folder of files."""
    df.write.format(fmt).mode("append").save(path)


def replace_partitions(df: DataFrame, destination: str, by: list[str], fmt: str = "parquet") -> None:
    """Replaces the partitions that ``df`` has rows for and leaves all others as they are.

    ``destination`` is a folder if it holds a slash, otherwise a catalog table; either is created, partitioned by
    the columns ``by``, when absent. Writing the same partitions again has the effect of writing them once.
    """
    ordered = df.select(*(c for c in df.columns if c not in by), *by)
    dynamic = ordered.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if "/" in destination:
        dynamic.partitionBy(*by).save(destination)
    elif df.sparkSession.catalog.tableExists(destination):
        dynamic.insertInto(destination)
    else:
        ordered.write.format(fmt).partitionBy(*by).saveAsTable(destination)


def cluster_rewrite(df: DataFrame, dest: str, by=("year", "bng_ref"), files: int | None = None,
                    fmt: str = "parquet", bloom: tuple[str, ...] = ()) -> None:
    """Rewrites a table into files with disjoint key ranges, sorted inside, at a new location.

    Range partitioning on ``by`` gives each file a narrow min/max range per column, so equality
    and range filters on those keys skip most files and row groups. ``files`` defaults to the
    session's shuffle partition count. ``by`` may hold expressions, such as
    :func:`rastergrid.functions.grid.space_order`, which keeps ranges of easting and northing narrow at once.
    Columns in ``bloom`` get Bloom filters, by which a lookup of values skips row groups that lack them.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartitionByRange(n, *by).sortWithinPartitions(*by).write.format(fmt)
    for column in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    (
        writer
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .mode("errorifexists")
        .save(dest)
    )
