"""GeoParquet export and import of geometry tables, with the CRS kept alongside the geometry.

Export runs inside the executors: each partition reprojects its WKB geometries with the NumPy
form of the projection formulas and writes one Parquet file whose footer carries GeoParquet
``geo`` metadata (encoding, geometry types, CRS). Files are written under a temporary name and
renamed to a name fixed by the partition number, so a retried task replaces its own file and
never adds a second one. Nothing is collected to the driver except one manifest row per file.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastergrid.functions import crs, geometry

GEO_VERSION = "1.1.0"
BOX = pa.struct([(c, pa.float64()) for c in ("xmin", "ymin", "xmax", "ymax")])
ONE_RING = bytes.fromhex("010300000001000000")  # how a little-endian polygon of one ring starts
RING_AT = 13  # bytes before the first vertex of such a polygon


def as_uri(path: str) -> str:
    """A path as a URI PyArrow understands (``file:/x`` becomes ``file:///x``)."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[5:]
    if "://" not in path:
        return "file://" + path
    return path


def projjson(srid: int) -> dict:
    """The coordinate reference system of an EPSG code that this library supports, as PROJJSON."""
    def axes(subtype: str, unit: str, *named: tuple[str, str, str]) -> dict:
        return {"subtype": subtype, "axis": [
            {"name": name, "abbreviation": short, "direction": way, "unit": unit} for name, short, way in named]}

    def geographic(name: str, datum: str, ellipsoid: str, shape: tuple[float, float], code: int) -> dict:
        major, minor = shape
        return {"type": "GeographicCRS", "name": name,
                "datum": {"type": "GeodeticReferenceFrame", "name": datum, "ellipsoid": {
                    "name": ellipsoid, "semi_major_axis": major, "inverse_flattening": round(major / (major - minor), 9)}},
                "coordinate_system": axes("ellipsoidal", "degree", ("Geodetic latitude", "Lat", "north"), ("Geodetic longitude", "Lon", "east")),
                "id": {"authority": "EPSG", "code": code}}

    wgs84 = geographic("WGS 84", "World Geodetic System 1984", "WGS 84", crs.WGS84, 4326)
    if srid == 4326:
        return wgs84
    if srid == 27700:
        name, base = "OSGB36 / British National Grid", geographic("OSGB36", "Ordnance Survey of Great Britain 1936", "Airy 1830", crs.AIRY_1830, 4277)
        values = crs.BNG_LAT0, crs.BNG_LON0, crs.BNG_K0, crs.BNG_FE, crs.BNG_FN
    elif crs.is_utm(srid):
        zone, south = srid % 100, srid > 32700
        name, base = f"WGS 84 / UTM zone {zone}{'S' if south else 'N'}", wgs84
        values = 0.0, 6.0 * zone - 183, crs.UTM_K0, crs.UTM_FE, crs.UTM_FN_SOUTH if south else 0.0
    else:
        raise ValueError(f"no definition of EPSG:{srid}")
    # Parameters of the Transverse Mercator method: name, unit and EPSG code.
    parameters = [("Latitude of natural origin", "degree", 8801), ("Longitude of natural origin", "degree", 8802),
                  ("Scale factor at natural origin", "unity", 8805), ("False easting", "metre", 8806), ("False northing", "metre", 8807)]
    return {"$schema": "https://proj.org/schemas/v0.7/projjson.schema.json", "type": "ProjectedCRS", "name": name, "base_crs": base,
            "conversion": {"name": name.split(" / ")[1], "method": {"name": "Transverse Mercator", "id": {"authority": "EPSG", "code": 9807}},
                           "parameters": [{"name": n, "value": v, "unit": u, "id": {"authority": "EPSG", "code": c}}
                                          for (n, u, c), v in zip(parameters, values, strict=True)]},
            "coordinate_system": axes("Cartesian", "metre", ("Easting", "E", "east"), ("Northing", "N", "north")),
            "id": {"authority": "EPSG", "code": int(srid)}}


def geo_metadata(column: str, srid: int, types=("Polygon",), box: str | None = None) -> dict:
    """The GeoParquet ``geo`` footer entry for one WKB column in EPSG ``srid``, with its bounding-box column if it has one."""
    own = {"encoding": "WKB", "geometry_types": list(types), "crs": projjson(int(srid))}
    if box:
        own["covering"] = {"bbox": {f.name: [box, f.name] for f in BOX}}
    return {"version": GEO_VERSION, "primary_column": column, "columns": {column: own}}


def wkb_boxes(blobs: list[bytes | None]) -> pa.StructArray:
    """``xmin, ymin, xmax, ymax`` of WKB polygons and multipolygons; null where there is none."""
    ends = np.full((len(blobs), 4), np.nan)
    for i, b in enumerate(blobs):
        if b is None:
            continue
        if b[:9] == ONE_RING and len(b) == RING_AT + 16 * int.from_bytes(b[9:RING_AT], "little"):
            points = np.frombuffer(b, "<f8", offset=RING_AT).reshape(-1, 2)
        else:
            points = np.concatenate([np.array(r).reshape(-1, 2) for part in geometry.parse_wkb(b) for r in part] or [np.full((1, 2), np.nan)])
        ends[i] = *points.min(0), *points.max(0)
    return pa.StructArray.from_arrays([pa.array(c) for c in ends.T], fields=list(BOX), mask=pa.array(np.isnan(ends[:, 0])))


def reproject_wkb(blobs, from_srid: int, to_srid: int):
    """Transforms every vertex of WKB polygons or multipolygons (NumPy, per Arrow batch).

    Polygons of one ring and equal length, such as grid cells, are transformed together.
    """
    out: list[bytes | None] = [None] * len(blobs)
    alike: dict[tuple[int, bytes], list[int]] = {}
    for i, b in enumerate(blobs):
        if b is not None:
            alike.setdefault((len(b), b[:RING_AT]), []).append(i)
    for (length, head), rows in alike.items():
        if head[:9] == ONE_RING and length == RING_AT + 16 * int.from_bytes(head[9:], "little"):
            raw = np.frombuffer(b"".join(blobs[i] for i in rows), np.uint8).reshape(-1, length).copy()
            xy = raw[:, RING_AT:].copy().view("<f8")
            xs, ys = crs.transform_points(xy[:, 0::2].ravel(), xy[:, 1::2].ravel(), from_srid, to_srid)
            xy[:, 0::2], xy[:, 1::2] = xs.reshape(len(rows), -1), ys.reshape(len(rows), -1)
            raw[:, RING_AT:] = xy.view(np.uint8)
            for i, row in zip(rows, raw, strict=True):
                out[i] = row.tobytes()
        else:
            for i in rows:
                out[i] = _reprojected(blobs[i], from_srid, to_srid)
    return out


def _reprojected(blob: bytes, from_srid: int, to_srid: int) -> bytes:
    def ring(flat: list[float]) -> list[float]:
        points = np.array(flat).reshape(-1, 2)
        return np.column_stack(crs.transform_points(points[:, 0], points[:, 1], from_srid, to_srid)).ravel().tolist()

    parts = [[ring(r) for r in part] for part in geometry.parse_wkb(blob)]
    return geometry.to_wkb(3 if len(parts) == 1 else 6, parts)


def geo_export(df: DataFrame, path: str, srid: int, geometry_col: str = "geometry", source_srid: int = 27700) -> DataFrame:
    """Writes ``df`` as GeoParquet files under ``path`` with geometry transformed to ``srid``.

    The geometry column is moved to the end and named ``geometry``, followed by its bounding box ``bbox``, by whose
    ranges readers skip row groups; that works best on rows that lie together. ``path`` must be new or empty.
    Returns the manifest ``file, rows`` (one row per written file); writing happens when the
    manifest is computed.
    """
    from rastergrid.session import ship_package

    filesystem, base = pafs.FileSystem.from_uri(as_uri(path))
    if filesystem.get_file_info(base).type != pafs.FileType.NotFound:
        if filesystem.get_file_info(pafs.FileSelector(base)):
            raise FileExistsError(f"{path} already holds files; export to a new folder")
    ship_package(df.sparkSession)
    cols = [c for c in df.columns if c not in (geometry_col, "bbox")]
    data = df.select(*cols, F.col(geometry_col).alias("geometry"))
    meta = json.dumps(geo_metadata("geometry", srid, ("Polygon", "MultiPolygon"), "bbox")).encode()

    def write(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        filesystem, base = pafs.FileSystem.from_uri(as_uri(path))
        filesystem.create_dir(base, recursive=True)
        tmp = f"{base}/_tmp-{pid:05d}-{uuid.uuid4().hex}.parquet"
        final = f"{base}/part-{pid:05d}.parquet"
        writer = None
        rows = 0
        try:
            for batch in batches:
                geom = batch.column("geometry").to_pylist()
                arrays = [batch.column(i) for i in range(batch.num_columns - 1)]
                shapes = reproject_wkb(geom, source_srid, srid)
                table = pa.Table.from_arrays([*arrays, pa.array(shapes, pa.binary()), wkb_boxes(shapes)], names=[*batch.schema.names, "bbox"])
                if writer is None:
                    schema = table.schema.with_metadata({b"geo": meta})
                    writer = pq.ParquetWriter(tmp, schema, filesystem=filesystem)
                writer.write_table(table.replace_schema_metadata({b"geo": meta}))
                rows += table.num_rows
        finally:
            if writer is not None:
                writer.close()
        if writer is not None:
            filesystem.move(tmp, final)
            yield pa.RecordBatch.from_pydict({"file": [final], "rows": [rows]})

    return data.mapInArrow(write, "file string, rows long")


def read_geo_metadata(path: str) -> dict:
    """The ``geo`` footer entry of one GeoParquet file."""
    filesystem, inner = pafs.FileSystem.from_uri(as_uri(path))
    md = pq.read_schema(inner, filesystem=filesystem).metadata or {}
    return json.loads(md[b"geo"]) if b"geo" in md else {}


def _recorded_srid(path: str, geometry_col: str) -> int | None:
    """The EPSG code in the first footer under ``path`` that has one for the column."""
    filesystem, base = pafs.FileSystem.from_uri(as_uri(path))
    files = [base]
    if filesystem.get_file_info(base).type == pafs.FileType.Directory:
        files = sorted(f.path for f in filesystem.get_file_info(pafs.FileSelector(base)) if f.path.endswith(".parquet"))
    for f in files:
        md = pq.read_schema(f, filesystem=filesystem).metadata or {}
        columns = json.loads(md.get(b"geo", b"{}")).get("columns", {})
        code = columns.get(geometry_col, {}).get("crs", {}).get("id", {}).get("code")
        if code is not None:
            return int(code)
    return None


def geo_import(spark: SparkSession, path: str, geometry_col: str = "geometry", srid: int | None = None) -> DataFrame:
    """Reads a WKB table, tagging the geometry column with its CRS in the field metadata.

    The CRS comes from ``srid`` or from the GeoParquet footer of the files; a table with neither
    is refused rather than assumed to be in any CRS.
    """
    df = spark.read.parquet(path)
    if srid is None:
        srid = _recorded_srid(path, geometry_col)
    if srid is None:
        raise ValueError(f"no CRS given or recorded for column {geometry_col!r}")
    return df.withMetadata(geometry_col, {"srid": int(srid), "encoding": "WKB"})


def export_and_read(spark: SparkSession, df: DataFrame, path: str, srid: int, geometry_col: str = "geometry") -> DataFrame:
    """Exports, then reads the written files back as a CRS-tagged table."""
    geo_export(df, path, srid, geometry_col).collect()
    return geo_import(spark, path, "geometry")
