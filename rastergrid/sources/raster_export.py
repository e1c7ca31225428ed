"""The cell table written back as GeoTIFF files, one for each 10 km square and year."""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastergrid.constants import BAND_COLUMNS, BNG_SRID
from rastergrid.functions import grid
from rastergrid.session import ship_package
from rastergrid.sources.geoparquet import as_uri

SIDE = 1000  # pixels of 10 m along a square's side
STRIP = 50  # pixel rows that are compressed together
BANDS = len(BAND_COLUMNS)
NODATA = -128


def strip_bytes(cols: np.ndarray, rows: np.ndarray, codes: np.ndarray) -> bytes:
    """One compressed strip with the codes of its cells; pixels without a cell hold no data."""
    strip = np.full((STRIP, SIDE, BANDS), NODATA, np.int8)
    strip[rows, cols] = codes
    return zlib.compress(strip.tobytes(), 6)


def tiff_bytes(strips: dict[int, bytes], left: int, top: int) -> bytes:
    """A north-up GeoTIFF of one square from its strips by number; missing ones hold no data."""
    empty = strip_bytes(*(np.zeros(0, int),) * 2, np.zeros((0, BANDS), np.int8))
    data = [strips.get(i, empty) for i in range(SIDE // STRIP)]
    offsets = np.cumsum([8] + [len(d) for d in data]).tolist()
    # Tag number, field type (2 text, 3 short, 4 long, 12 double) and values, by number.
    fields = [
        (256, 4, [SIDE]), (257, 4, [SIDE]), (258, 3, [8] * BANDS), (259, 3, [8]), (262, 3, [1]), (273, 4, offsets[:-1]),
        (277, 3, [BANDS]), (278, 4, [STRIP]), (279, 4, [len(d) for d in data]), (284, 3, [1]), (338, 3, [0] * (BANDS - 1)),
        (339, 3, [2] * BANDS), (33550, 12, [10.0, 10.0, 0.0]), (33922, 12, [0.0, 0.0, 0.0, float(left), float(top), 0.0]),
        (34735, 3, [1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, BNG_SRID]), (42113, 2, list(f"{NODATA}\0".encode())),
    ]
    at = offsets[-1] + offsets[-1] % 2
    values_at, entries, values = at + 2 + 12 * len(fields) + 4, b"", b""
    for tag, kind, numbers in fields:
        packed = struct.pack(f"<{len(numbers)}{ {2: 'B', 3: 'H', 4: 'I', 12: 'd'}[kind]}", *numbers)
        inline = packed.ljust(4, b"\0") if len(packed) <= 4 else struct.pack("<I", values_at + len(values))
        entries += struct.pack("<HHI", tag, kind, len(numbers)) + inline
        values += b"" if len(packed) <= 4 else packed + b"\0" * (len(packed) % 2)
    body = b"".join(data).ljust(at - 8, b"\0")
    return struct.pack("<2sHI", b"II", 42, at) + body + struct.pack("<H", len(fields)) + entries + b"\0" * 4 + values


def export_rasters(cells: DataFrame, path: str) -> DataFrame:
    """Writes a file ``path/<year>/<square>.tif`` for every 10 km square and year with a valid cell.

    Returns ``chunk_ref, year, cells, content`` of the files; save the result before using it twice, as each use
    writes the files again. A pixel holds the 64 codes of its cell unchanged, or no data in all bands. Where a cell and
    year has several valid rows, one is taken whole. Strips are filled and compressed apart, so a task holds 50,000
    cells at most, and a file is put together from its compressed strips.
    """
    ship_package(cells.sparkSession)
    codes = F.array(*BAND_COLUMNS)
    once = cells.select("bng_ref", "year", codes.alias("codes")).where(F.exists("codes", lambda c: c != NODATA)).groupBy(
        "bng_ref", "year").agg(F.max("codes").alias("codes"))
    corner = grid.ref_bounds("bng_ref")
    placed = once.withColumn("b", corner).select(
        grid.ten_km_ref("bng_ref").alias("chunk_ref"), "year", "codes", (F.expr("b.minx % 10000 div 10")).cast("int").alias("col"),
        (SIDE - 1 - F.expr("b.miny % 10000 div 10")).cast("int").alias("row")).withColumn("strip", F.expr(f"row div {STRIP}").cast("int"))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        strip = strip_bytes(group["col"].to_numpy(), group["row"].to_numpy() % STRIP, np.stack(group["codes"]))
        return group[["chunk_ref", "year", "strip"]].head(1).assign(cells=len(group), data=strip)

    strips = placed.groupBy("chunk_ref", "year", "strip").applyInPandas(fill, "chunk_ref string, year smallint, strip int, cells int, data binary")
    square = grid.ref_bounds("chunk_ref")
    files = strips.groupBy("chunk_ref", "year").agg(
        F.sum("cells").cast("int").alias("cells"), F.collect_list(F.struct("strip", "data")).alias("strips")).withColumn("b", square).select(
        "chunk_ref", "year", "cells", "strips", F.col("b.minx").alias("left"), F.col("b.maxy").alias("top"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(as_uri(path))
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                content = tiff_bytes({s["strip"]: s["data"] for s in row["strips"]}, row["left"], row["top"])
                folder = f"{base}/{row['year']}"
                store.create_dir(folder, recursive=True)
                draft = f"{folder}/_{uuid.uuid4().hex}"
                with store.open_output_stream(draft) as f:
                    f.write(content)
                store.move(draft, f"{folder}/{row['chunk_ref']}.tif")
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:3], pa.array([content], pa.binary())],
                                                 names=["chunk_ref", "year", "cells", "content"])

    return files.mapInArrow(write, "chunk_ref string, year smallint, cells int, content binary")
