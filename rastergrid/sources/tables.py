"""Readers for the project's tables, each a Parquet file or folder under one root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "stac_items",
    "tile_index",
    "tile_pixels",
    "cell_embeddings",
    "ingest_requests",
    "ingest_log",
    "aoi_polygons",
    "raster_files",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
