"""GeoTIFF tiles as a Spark source: a header pass, one row per block, and Arrow decoding.

Supported: classic TIFF and BigTIFF, either byte order, tiled or stripped layout, chunky or planar
samples, 8-bit samples (read as the signed int8 band codes), no compression, Deflate or Zstandard, the horizontal
predictor, and georeferencing by pixel scale with a tiepoint or by a transformation matrix (the
EPSG code comes from the GeoKey directory). Anything else is refused with an error.

The scan is two Spark steps. A header pass reads each file's directory with ranged reads and
lists its blocks (offset, length, position), optionally only those meeting a pixel window; the
block rows are then spread over tasks, and each task fetches and decodes its blocks and emits
one row per pixel. No file is read whole, and a large file spreads over many tasks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# TIFF tag numbers used by the reader.
TAGS = {
    "ImageWidth": 256, "ImageLength": 257, "BitsPerSample": 258, "Compression": 259,
    "StripOffsets": 273, "SamplesPerPixel": 277, "RowsPerStrip": 278, "StripByteCounts": 279,
    "PlanarConfiguration": 284, "Predictor": 317, "TileWidth": 322, "TileLength": 323,
    "TileOffsets": 324, "TileByteCounts": 325, "SampleFormat": 339,
    "ModelPixelScale": 33550, "ModelTiepoint": 33922, "ModelTransformation": 34264, "GeoKeyDirectory": 34735,
}
# Field types: code -> (struct format, size in bytes).
FIELD_TYPES = {1: ("B", 1), 2: ("c", 1), 3: ("H", 2), 4: ("I", 4), 6: ("b", 1), 7: ("B", 1), 8: ("h", 2),
               9: ("i", 4), 11: ("f", 4), 12: ("d", 8), 16: ("Q", 8), 17: ("q", 8)}
# Compression codes: none, Deflate (two codes), Zstandard.
COMPRESSION = {1: "none", 8: "deflate", 32946: "deflate", 50000: "zstd"}


class TiffError(ValueError):
    """Raised for files the reader does not support."""


def _open(path: str):
    from pyarrow import fs as pafs

    from rastergrid.sources.geoparquet import as_uri

    filesystem, p = pafs.FileSystem.from_uri(as_uri(path))
    return filesystem.open_input_file(p)


def read_header(path: str) -> dict:
    """Parses the first image directory of the (Big)TIFF at ``path`` with ranged reads."""
    with _open(path) as f:
        return parse_header(f, path)


def parse_header(f: pa.NativeFile, path: str) -> dict:
    """Parses the first image directory of an open (Big)TIFF; further images are overviews."""
    head = f.read_at(16, 0)
    order = {b"II": "<", b"MM": ">"}.get(head[:2])
    if order is None:
        raise TiffError("not a TIFF file")
    magic = struct.unpack(order + "H", head[2:4])[0]
    if magic == 42:
        big, ifd = False, struct.unpack(order + "I", head[4:8])[0]
    elif magic == 43:
        big, ifd = True, struct.unpack(order + "Q", head[8:16])[0]
    else:
        raise TiffError("not a TIFF file")
    count_fmt, entry_size = ("Q", 20) if big else ("H", 12)
    n = struct.unpack(order + count_fmt, f.read_at(8 if big else 2, ifd))[0]
    raw = f.read_at(n * entry_size, ifd + (8 if big else 2))
    wanted = {v: k for k, v in TAGS.items()}
    tags = {}
    for i in range(n):
        e = raw[i * entry_size:(i + 1) * entry_size]
        if big:
            tag, typ, cnt = struct.unpack(order + "HHQ", e[:12])
            inline, value = 8, e[12:20]
        else:
            tag, typ, cnt = struct.unpack(order + "HHI", e[:8])
            inline, value = 4, e[8:12]
        if tag not in wanted or typ not in FIELD_TYPES:
            continue
        fmt, size = FIELD_TYPES[typ]
        nbytes = size * cnt
        if nbytes <= inline:
            data = value[:nbytes]
        else:
            off = struct.unpack(order + ("Q" if big else "I"), value[: 8 if big else 4])[0]
            data = f.read_at(nbytes, off)
        tags[wanted[tag]] = list(struct.unpack(order + fmt * cnt, data))
    return _describe(path, order, tags)


def _describe(path: str, order: str, t: dict) -> dict:
    def one(name, default=None):
        return t[name][0] if name in t else default

    width, height = one("ImageWidth"), one("ImageLength")
    spp = one("SamplesPerPixel", 1)
    bits = set(t.get("BitsPerSample", [8]))
    if bits != {8}:
        raise TiffError("only 8-bit samples are supported")
    comp = COMPRESSION.get(one("Compression", 1))
    if comp is None:
        raise TiffError("unsupported compression")
    planar = one("PlanarConfiguration", 1)
    if "TileWidth" in t:
        bw, bh = one("TileWidth"), one("TileLength")
        offsets, counts = t["TileOffsets"], t["TileByteCounts"]
    else:
        bw, bh = width, min(one("RowsPerStrip", height), height)
        offsets, counts = t["StripOffsets"], t["StripByteCounts"]
    if "ModelTransformation" in t:
        m = t["ModelTransformation"]
        affine = (m[0], m[1], m[3], m[4], m[5], m[7])
    elif "ModelPixelScale" in t and "ModelTiepoint" in t:
        sx, sy = t["ModelPixelScale"][:2]
        i, j, _, x, y, _ = t["ModelTiepoint"][:6]
        affine = (sx, 0.0, x - i * sx, 0.0, -sy, y + j * sy)
    else:
        raise TiffError("no georeferencing")
    keys = t.get("GeoKeyDirectory", [])
    geo = {keys[k]: keys[k + 3] for k in range(4, len(keys) - 3, 4) if keys[k + 1] == 0}
    srid = geo.get(3072, geo.get(2048))
    if geo.get(1025) == 2:  # the coordinates are those of pixel centres, not corners
        a, b, c, d, e, f = affine
        affine = (a, b, c - (a + b) / 2, d, e, f - (d + e) / 2)
    return {
        "path": path, "order": order, "width": width, "height": height, "bands": spp, "planar": planar,
        "block_w": bw, "block_h": bh, "offsets": list(offsets), "counts": list(counts), "compression": comp,
        "predictor": one("Predictor", 1), "signed": one("SampleFormat", 1) == 2, "affine": affine, "srid": srid,
    }


def _blocks(h: dict, window=None) -> list[tuple]:
    """(index, band plane, block column, block row) of the blocks meeting a pixel window."""
    across = -(-h["width"] // h["block_w"])
    down = -(-h["height"] // h["block_h"])
    planes = h["bands"] if h["planar"] == 2 else 1
    out = []
    for p in range(planes):
        for r in range(down):
            for c in range(across):
                if window is not None:
                    co, ro, w, hh = window
                    x0, y0 = c * h["block_w"], r * h["block_h"]
                    if x0 >= co + w or x0 + h["block_w"] <= co or y0 >= ro + hh or y0 + h["block_h"] <= ro:
                        continue
                out.append((p * across * down + r * across + c, p, c, r))
    return out


def decode_block(h: dict, raw: bytes, row: int) -> np.ndarray:
    """Decodes the block that begins at ``row`` to ``(rows, cols, samples)`` int8 (planar blocks have one sample).

    Rows below the image are left out: a last strip needn't hold any, and those of a tile are padding.
    """
    if h["compression"] == "deflate":
        raw = zlib.decompress(raw)
    elif h["compression"] == "zstd":
        import zstandard

        raw = zstandard.ZstdDecompressor().decompress(raw, max_output_size=h["block_w"] * h["block_h"] * h["bands"])
    spp = 1 if h["planar"] == 2 else h["bands"]
    rows = min(h["block_h"], h["height"] - row)
    a = np.frombuffer(raw, dtype="uint8")[: h["block_w"] * rows * spp].reshape(rows, h["block_w"], spp)
    if h["predictor"] == 2:
        a = np.cumsum(a, axis=1, dtype="uint8")
    elif h["predictor"] != 1:
        raise TiffError("unsupported predictor")
    return a.view("int8")


BLOCK_SCHEMA = "path string, block long, plane int, bcol int, brow int, offset long, length long"
PIXEL_SCHEMA = "path string, col int, row int, bands array<tinyint>"


def tiff_blocks(spark: SparkSession, paths: DataFrame, window=None) -> DataFrame:
    """Header pass: one row per block of each file in ``paths`` (column ``path``)."""
    from rastergrid.session import ship_package

    ship_package(spark)

    def run(batches):
        for pdf in batches:
            rows = []
            for p in pdf["path"]:
                h = read_header(p)
                for idx, plane, c, r in _blocks(h, window):
                    rows.append((p, idx, plane, c, r, h["offsets"][idx], h["counts"][idx]))
            yield pd.DataFrame(rows, columns=["path", "block", "plane", "bcol", "brow", "offset", "length"])

    return paths.select("path").mapInPandas(run, BLOCK_SCHEMA)


def tiff_pixels(spark: SparkSession, paths: DataFrame, window=None) -> DataFrame:
    """Pixels ``(path, col, row, bands)`` of the files, or of a pixel window of each.

    Blocks are spread over tasks by a hash of ``(path, block)``. A planar file's block has a part
    for each band; they are listed in one row, so that they are decoded together.
    """
    part = F.struct("plane", "offset", "length")
    blocks = tiff_blocks(spark, paths, window).groupBy("path", "bcol", "brow").agg(
        F.sort_array(F.collect_list(part)).alias("parts"))

    def run(batches):
        headers = {}
        for pdf in batches:
            out = []
            for path, bcol, brow, parts in pdf.itertuples(index=False):
                h = headers.get(path) or headers.setdefault(path, read_header(path))
                f = _open(path)
                planes = [decode_block(h, f.read_at(x["length"], x["offset"]), brow * h["block_h"]) for x in parts]
                f.close()
                a = np.concatenate(planes, axis=2) if len(planes) > 1 else planes[0]
                rows_, cols_ = np.mgrid[0:a.shape[0], 0:h["block_w"]]
                col = cols_ + bcol * h["block_w"]
                row = rows_ + brow * h["block_h"]
                keep = col < h["width"]
                if window is not None:
                    co, ro, w, hh = window
                    keep &= (col >= co) & (col < co + w) & (row >= ro) & (row < ro + hh)
                out.append(pd.DataFrame({"path": path, "col": col[keep].astype("int32"), "row": row[keep].astype("int32"),
                                         "bands": list(a[keep])}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return blocks.mapInPandas(run, PIXEL_SCHEMA)


def tiff_catalog(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """Georeferencing of each file: ``path, srid, a..f, width, height`` (affine x = a*col + b*row + c)."""
    from rastergrid.session import ship_package

    ship_package(spark)

    def run(batches):
        for pdf in batches:
            rows = []
            for p in pdf["path"]:
                h = read_header(p)
                a, b, c, d, e, f = h["affine"]
                rows.append((p, h["srid"], a, b, c, d, e, f, h["width"], h["height"]))
            yield pd.DataFrame(rows, columns=["path", "srid", "a", "b", "c", "d", "e", "f", "width", "height"])

    schema = "path string, srid int, a double, b double, c double, d double, e double, f double, width int, height int"
    return paths.select("path").mapInPandas(run, schema)


# ------------------------------------------------------------------------------------------
# Files decoded once, from rows or from their paths

SCAN_SCHEMA = "path string, year int, srid int, col int, row int, x double, y double, bands array<tinyint>"
DECODED = "path string, year int, srid int, affine array<double>, col int, row int, width int, codes binary, error string"
BLOCKS_AT_ONCE = 32  # blocks of one file that one row of the reading plan names
BANDS = 64


def _band_header(f: pa.NativeFile) -> dict:
    """The header of an open file with all bands and all pixel data; anything else is an error."""
    h = parse_header(f, "")
    if h["bands"] != BANDS:
        raise TiffError(f"not {BANDS} bands")
    planes = h["bands"] if h["planar"] == 2 else 1
    h["across"], h["places"] = -(-h["width"] // h["block_w"]), -(-h["width"] // h["block_w"]) * -(-h["height"] // h["block_h"])
    ends = [o + n for o, n in zip(h["offsets"], h["counts"], strict=True) if n]
    if len(ends) < planes * h["places"] or max(ends) > f.size():
        raise TiffError("pixel data is missing")
    return h


def _meets(h: dict, block: int, boxes) -> bool:
    """Whether a block meets one of ``boxes`` (xmin, ymin, xmax, ymax in the file's CRS); null boxes are everywhere."""
    if boxes is None:
        return True
    a, b, c, d, e, f = h["affine"]
    col, row = block % h["across"] * h["block_w"], block // h["across"] * h["block_h"]
    corners = [(u, v) for u in (col, col + h["block_w"]) for v in (row, row + h["block_h"])]
    xs, ys = [a * u + b * v + c for u, v in corners], [d * u + e * v + f for u, v in corners]
    return any(min(xs) <= box[2] and max(xs) >= box[0] and min(ys) <= box[3] and max(ys) >= box[1] for box in boxes)


def read_block(f: pa.NativeFile, h: dict, block: int) -> tuple[int, int, np.ndarray]:
    """First column, first row and codes ``(rows, cols, bands)`` of one block, without padding."""
    col, row = block % h["across"] * h["block_w"], block // h["across"] * h["block_h"]
    parts = [decode_block(h, f.read_at(h["counts"][i], h["offsets"][i]), row) for i in range(block, len(h["offsets"]), h["places"])]
    codes = np.concatenate(parts, axis=2) if len(parts) > 1 else parts[0]
    return col, row, codes[:, :h["width"] - col]


def decode_files(files: DataFrame) -> DataFrame:
    """Decodes the blocks of files, each once: a row for each block, or with the ``error`` that kept it from being read.

    ``files`` has ``path`` and ``year``. With a column ``content`` that holds the files' bytes; without it they are
    opened by path, and only their headers and the blocks asked for are fetched. A column ``boxes`` (arrays xmin,
    ymin, xmax, ymax in the file's CRS) asks for the blocks that meet one of them; otherwise all are read. Blocks of
    files opened by path are spread over tasks. A file with an error may have rows of good blocks too: see
    :func:`block_pixels`. Save the result before using it twice.
    """
    from rastergrid.session import ship_package

    spark = files.sparkSession
    ship_package(spark)
    held = "content" in files.columns
    boxes = F.col("boxes") if "boxes" in files.columns else F.lit(None).cast("array<array<double>>").alias("boxes")

    def source(path: str, content: pa.Scalar | None) -> pa.NativeFile:
        if held and not (content and content.is_valid and content.as_buffer().size):
            raise TiffError("no content")
        return pa.BufferReader(content.as_buffer()) if held else _open(path)

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                blocks, error = [], None
                try:
                    with _open(row["path"]) as f:
                        h = _band_header(f)
                    blocks = [i for i in range(h["places"]) if _meets(h, i, row["boxes"])]
                except Exception as problem:  # whatever a broken file causes is that file's error
                    error = _told(problem)
                some = [blocks[i:i + BLOCKS_AT_ONCE] for i in range(0, len(blocks), BLOCKS_AT_ONCE)] or [[]] * bool(error)
                yield pa.RecordBatch.from_pylist([{"path": row["path"], "year": row["year"], "blocks": b, "error": error} for b in some], schema=plan)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i] for n in batch.schema.names}
                path, year = row["path"].as_py(), row["year"].as_py()
                problem = row["error"].as_py() if "error" in row else None
                if not problem:
                    try:
                        with source(path, row.get("content")) as f:
                            h = _band_header(f)
                            wanted = row["blocks"].as_py() if "blocks" in row else [
                                b for b in range(h["places"]) if _meets(h, b, row["boxes"].as_py())]
                            for col, at, codes in (read_block(f, h, b) for b in wanted):
                                yield pa.RecordBatch.from_pylist([{
                                    "path": path, "year": year, "srid": h["srid"], "affine": list(h["affine"]), "col": col, "row": at,
                                    "width": codes.shape[1], "codes": codes.tobytes(), "error": None}], schema=shape)
                    except Exception as broken:
                        problem = _told(broken)
                if problem:
                    yield pa.RecordBatch.from_pylist([{"path": path, "year": year, "error": problem}], schema=shape)

    plan = pa.schema([("path", pa.string()), ("year", pa.int32()), ("blocks", pa.list_(pa.int32())), ("error", pa.string())])
    shape = pa.schema([("path", pa.string()), ("year", pa.int32()), ("srid", pa.int32()), ("affine", pa.list_(pa.float64())), ("col", pa.int32()),
                       ("row", pa.int32()), ("width", pa.int32()), ("codes", pa.binary()), ("error", pa.string())])
    if held:
        return files.select("path", "year", "content", boxes).mapInArrow(decoded, DECODED)
    # The plan's rows are small but their blocks are not, so it is dealt over a fixed number of tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "year", boxes).mapInArrow(planned, "path string, year int, blocks array<int>, error string").repartition(
        tasks, "path", "blocks").mapInArrow(decoded, DECODED)


def _told(problem: Exception) -> str:
    return str(problem) or type(problem).__name__


def file_headers(files: DataFrame) -> DataFrame:
    """``path, year, srid, height, width, a..f, error`` of each file, from its header alone.

    ``files`` is as in :func:`decode_files`. The affine gives the outer corners of pixels. A file that is no readable
    raster, or doesn't hold all its pixel data, has an ``error`` and nothing else.
    """
    from rastergrid.session import ship_package

    ship_package(files.sparkSession)
    held = "content" in files.columns
    names = ["srid", "height", "width", *"abcdef", "error"]

    def header(source: str | bytes | None) -> tuple:
        try:
            if not source:
                raise TiffError("no content")
            with pa.BufferReader(source) if held else _open(source) as f:
                h = _band_header(f)
            return h["srid"], h["height"], h["width"], *h["affine"], None
        except Exception as problem:  # whatever a broken file causes is that file's error
            return *(None,) * 9, _told(problem)

    @F.pandas_udf("srid int, height int, width int, a double, b double, c double, d double, e double, f double, error string")
    def headers(sources: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([header(s) for s in sources], columns=names)

    return files.select("path", "year", headers("content" if held else "path").alias("h")).select("path", "year", "h.*")


def decode_errors(blocks: DataFrame) -> DataFrame:
    """``path, error`` of each file of :func:`decode_files` that could not be read whole."""
    return blocks.where("error IS NOT NULL").groupBy("path").agg(F.min("error").alias("error"))


def block_catalog(blocks: DataFrame) -> DataFrame:
    """Georeferencing ``path, year, srid, a..f`` of the files that decoded blocks come from."""
    return blocks.where("error IS NULL").select("path", "year", "srid", "affine").distinct().select(
        "path", "year", "srid", *(F.get("affine", i).alias(c) for i, c in enumerate("abcdef")))


def _pixel_batch(path: str, year: int | None, srid: int, affine, col0: int, row0: int, width: int, codes: np.ndarray) -> pa.RecordBatch:
    """The pixels of one decoded block, with their centres."""
    a, b, c, d, e, f = affine
    n = codes.size // BANDS
    row, col = np.divmod(np.arange(n), width)
    row, col = row + row0, col + col0
    u, v = col + 0.5, row + 0.5
    ends = pa.array(np.arange(0, BANDS * n + 1, BANDS, dtype=np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array([path] * n, pa.string()), pa.array([year] * n, pa.int32()), pa.array([srid] * n, pa.int32()),
        pa.array(col.astype(np.int32)), pa.array(row.astype(np.int32)), pa.array(a * u + b * v + c), pa.array(d * u + e * v + f),
        pa.ListArray.from_arrays(ends, pa.array(codes.ravel())),
    ], names=["path", "year", "srid", "col", "row", "x", "y", "bands"])


def block_pixels(blocks: DataFrame) -> DataFrame:
    """Every pixel of decoded blocks, with its centre ``x, y``, but none of files with an error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *place, codes in zip(*batch.columns, strict=True):
                yield _pixel_batch(*(p.as_py() for p in place), np.frombuffer(codes.as_buffer(), np.int8))

    whole = blocks.where("error IS NULL").join(decode_errors(blocks), "path", "left_anti")
    return whole.select("path", "year", "srid", "affine", "col", "row", "width", "codes").mapInArrow(run, SCAN_SCHEMA)
