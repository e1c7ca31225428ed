"""Boxes and points of requests in other forms: GeoJSON, WKB and other coordinate systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastergrid.constants import BNG_SRID
from rastergrid.functions import crs, wkb


def _num(c) -> F.Column:
    return F.col(c).cast("string")


def bbox_geometry(boxes: DataFrame, srid: int = BNG_SRID) -> DataFrame:
    """Adds the box ``minx..maxy`` as a GeoJSON Polygon and as upper-case hex WKB with its srid.

    The ring is closed and runs SW, SE, NE, NW, SW.
    """
    ring = [("minx", "miny"), ("maxx", "miny"), ("maxx", "maxy"), ("minx", "maxy"), ("minx", "miny")]
    coords = F.concat_ws(", ", *[F.concat(F.lit("["), _num(x), F.lit(", "), _num(y), F.lit("]")) for x, y in ring])
    geojson = F.concat(F.lit('{"type": "Polygon", "coordinates": [['), coords, F.lit("]]}"))
    return boxes.withColumns(
        {
            "geojson": geojson,
            "wkb_hex": wkb.box_polygon_hex("minx", "miny", "maxx", "maxy"),
            "srid": F.lit(srid).cast("int"),
        }
    )


def point_reproject(points: DataFrame, x: str, y: str, from_srid, to_srid, out=("x", "y")) -> DataFrame:
    """Adds the point ``(x, y)`` transformed between supported CRSs, in x, y (lon, lat) order."""
    return crs.with_transformed(points, x, y, from_srid, to_srid, out[0], out[1])


def bbox_reproject(boxes: DataFrame, to_srid, from_srid=BNG_SRID, padding: float = 0.0,
                   cols=("minx", "miny", "maxx", "maxy"), out=("xmin", "ymin", "xmax", "ymax")) -> DataFrame:
    """Adds the envelope of the four transformed corners of a box, grown by ``padding``.

    ``to_srid`` may be a column name holding one UTM code per row.
    """
    minx, miny, maxx, maxy = cols
    corners = [(minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy)]
    df = boxes
    for i, (cx, cy) in enumerate(corners):
        df = crs.with_transformed(df, cx, cy, from_srid, to_srid, f"__cx{i}", f"__cy{i}")
    xs = [F.col(f"__cx{i}") for i in range(4)]
    ys = [F.col(f"__cy{i}") for i in range(4)]
    return df.withColumns(
        {
            out[0]: F.least(*xs) - padding,
            out[1]: F.least(*ys) - padding,
            out[2]: F.greatest(*xs) + padding,
            out[3]: F.greatest(*ys) + padding,
        }
    ).drop(*[f"__cx{i}" for i in range(4)], *[f"__cy{i}" for i in range(4)])


def source_envelope(squares: DataFrame, srids=(32629, 32630, 32631), padding: float = 500.0) -> DataFrame:
    """Envelope of each grid square in each listed UTM zone, grown by ``padding`` metres.

    Used to choose the window of a source tile to read: a tile in zone z needs the square's
    corners in zone z's coordinates.
    """
    zones = F.array(*[F.lit(int(s)) for s in srids])
    per_zone = squares.select("chunk_ref", "minx", "miny", "maxx", "maxy", F.explode(zones).alias("srid"))
    return bbox_reproject(per_zone, "srid", padding=padding).select(
        "chunk_ref", "srid", "xmin", "ymin", "xmax", "ymax"
    )
