"""Polygons as nested arrays, read from WKT or WKB, and exact polygon-box tests in Spark SQL.

A geometry is ``array<array<array<double>>>``: parts (polygons), each a list of rings (outer
first, then holes), each ring a flat ``[x0, y0, x1, y1, ...]`` list with the closing point. The
intersection test runs as higher-order functions inside the JVM; only reading the text and binary
forms is Python, as Arrow-batched UDFs.
"""

from __future__ import annotations

import re
import struct

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructField, StructType

PARTS_TYPE = ArrayType(ArrayType(ArrayType(DoubleType())))
_PARTS_ARROW = pa.list_(pa.list_(pa.list_(pa.float64())))

# ----------------------------------------------------------------------------------------------
# Reading WKT and WKB (pure Python helpers, used per row inside Arrow UDFs)

_TOKEN = re.compile(r"\s*(?:([A-Za-z]+)|(\()|(\))|(,)|([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)(?=[\s,()]|$))")


class GeometryError(ValueError):
    """Raised for text or bytes that are not a readable polygon or multipolygon."""


def _tokens(text: str):
    pos, out = 0, []
    text = text.strip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise GeometryError(f"unreadable text at {pos}")
        kind = m.lastindex
        out.append((kind, m.group(kind)))
        pos = m.end()
    return out


def parse_wkt(text: str):
    """Reads POLYGON or MULTIPOLYGON WKT into ``(kind, parts)``; kind is 3 or 6.

    Keywords may be in any case and spacing is free. Every ring must be closed and hold at least
    four points.
    """
    toks = _tokens(text)
    i = 0

    def expect(kind):
        nonlocal i
        if i >= len(toks) or toks[i][0] != kind:
            raise GeometryError("unexpected token")
        i += 1
        return toks[i - 1][1]

    def ring():
        nonlocal i
        expect(2)
        pts = []
        while True:
            x = float(expect(5))
            y = float(expect(5))
            pts.append((x, y))
            if toks[i][0] == 4:
                i += 1
                continue
            expect(3)
            break
        if len(pts) < 4 or pts[0] != pts[-1]:
            raise GeometryError("ring not closed")
        return [c for p in pts for c in p]

    def polygon():
        nonlocal i
        expect(2)
        rings = [ring()]
        while toks[i][0] == 4:
            i += 1
            rings.append(ring())
        expect(3)
        return rings

    try:
        word = expect(1).upper()
        if word == "POLYGON":
            kind, parts = 3, [polygon()]
        elif word == "MULTIPOLYGON":
            expect(2)
            parts = [polygon()]
            while toks[i][0] == 4:
                i += 1
                parts.append(polygon())
            expect(3)
            kind = 6
        else:
            raise GeometryError("not a polygon")
    except IndexError as exc:
        raise GeometryError("truncated text") from exc
    if i != len(toks):
        raise GeometryError("trailing text")
    return kind, parts


def _polygon_wkb(rings) -> bytes:
    out = [struct.pack("<BII", 1, 3, len(rings))]
    for r in rings:
        out.append(struct.pack("<I", len(r) // 2))
        out.append(struct.pack(f"<{len(r)}d", *r))
    return b"".join(out)


def to_wkb(kind: int, parts) -> bytes:
    """Little-endian WKB: type 3 for one polygon, type 6 of type-3 parts for a multipolygon."""
    if kind == 3:
        return _polygon_wkb(parts[0])
    return struct.pack("<BII", 1, 6, len(parts)) + b"".join(_polygon_wkb(p) for p in parts)


def parse_wkb(data: bytes):
    """Reads a WKB polygon or multipolygon into ``parts``, either byte order."""
    pos = 0

    def header():
        nonlocal pos
        order = data[pos]
        fmt = "<" if order == 1 else ">"
        kind = struct.unpack_from(fmt + "I", data, pos + 1)[0]
        pos += 5
        return fmt, kind

    def polygon(fmt):
        nonlocal pos
        nrings = struct.unpack_from(fmt + "I", data, pos)[0]
        pos += 4
        rings = []
        for _ in range(nrings):
            npts = struct.unpack_from(fmt + "I", data, pos)[0]
            pos += 4
            rings.append(list(struct.unpack_from(f"{fmt}{2 * npts}d", data, pos)))
            pos += 16 * npts
        return rings

    fmt, kind = header()
    if kind == 3:
        return [polygon(fmt)]
    if kind == 6:
        nparts = struct.unpack_from(fmt + "I", data, pos)[0]
        pos += 4
        parts = []
        for _ in range(nparts):
            pfmt, pkind = header()
            if pkind != 3:
                raise GeometryError("multipolygon part is not a polygon")
            parts.append(polygon(pfmt))
        return parts
    raise GeometryError(f"unsupported WKB type {kind}")


WKT_RESULT_TYPE = StructType(
    [
        StructField("kind", StringType()),
        StructField("parts", PARTS_TYPE),
        StructField("wkb", BinaryType()),
    ]
)


@F.arrow_udf(WKT_RESULT_TYPE)
def read_wkt(texts: pa.Array) -> pa.Array:
    """Arrow UDF: WKT -> struct<kind, parts, wkb>; NULL fields when the text is unreadable."""
    kinds, parts, wkbs = [], [], []
    for t in texts.to_pylist():
        try:
            if t is None:
                raise GeometryError("null text")
            kind, p = parse_wkt(t)
            kinds.append("POLYGON" if kind == 3 else "MULTIPOLYGON")
            parts.append(p)
            wkbs.append(to_wkb(kind, p))
        except GeometryError:
            kinds.append(None)
            parts.append(None)
            wkbs.append(None)
    return pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(parts, _PARTS_ARROW), pa.array(wkbs, pa.binary())],
        names=["kind", "parts", "wkb"],
    )


@F.arrow_udf(PARTS_TYPE)
def read_wkb(blobs: pa.Array) -> pa.Array:
    """Arrow UDF: WKB polygon or multipolygon -> parts; NULL when unreadable."""
    out = []
    for b in blobs.to_pylist():
        try:
            out.append(parse_wkb(b) if b is not None else None)
        except (GeometryError, struct.error, IndexError):
            out.append(None)
    return pa.array(out, _PARTS_ARROW)


# ----------------------------------------------------------------------------------------------
# Exact polygon-box intersection as Spark higher-order functions


def _edge_indexes(ring: Column) -> Column:
    n_edges = F.size(ring) / 2 - 1
    return F.when(n_edges >= 1, F.sequence(F.lit(0), (n_edges - 1).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def _pt(ring: Column, i: Column, k: int) -> Column:
    return F.get(ring, i * 2 + k)


def _segment_meets_box(ax, ay, bx, by, minx, miny, maxx, maxy) -> Column:
    """Closed segment vs closed box, by separating axes: x, y and the segment's normal."""
    overlap = (
        (F.least(ax, bx) <= maxx) & (F.greatest(ax, bx) >= minx)
        & (F.least(ay, by) <= maxy) & (F.greatest(ay, by) >= miny)
    )
    dx, dy = bx - ax, by - ay
    ds = [dx * (cy - ay) - dy * (cx - ax) for cx, cy in ((minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy))]
    return overlap & (F.least(*ds) <= 0) & (F.greatest(*ds) >= 0)


def _ring_meets_box(ring, minx, miny, maxx, maxy) -> Column:
    return F.exists(
        _edge_indexes(ring),
        lambda i: _segment_meets_box(
            _pt(ring, i, 0), _pt(ring, i, 1), _pt(ring, i, 2), _pt(ring, i, 3), minx, miny, maxx, maxy
        ),
    )


def _ring_crossings(ring, px, py) -> Column:
    """Number of ring edges crossed by the ray from (px, py) towards +x (even-odd rule)."""
    def crosses(i):
        ax, ay, bx, by = _pt(ring, i, 0), _pt(ring, i, 1), _pt(ring, i, 2), _pt(ring, i, 3)
        return ((ay > py) != (by > py)) & (px < (bx - ax) * (py - ay) / (by - ay) + ax)

    return F.size(F.filter(_edge_indexes(ring), crosses))


def point_in_part(rings: Column, px, py) -> Column:
    """Even-odd test of a point against one polygon (outer ring and holes)."""
    crossings = F.aggregate(rings, F.lit(0), lambda acc, r: acc + _ring_crossings(r, px, py))
    return F.pmod(crossings, F.lit(2)) == 1


def geometry_meets_box(parts, minx, miny, maxx, maxy) -> Column:
    """True where the polygon or multipolygon shares at least one point with the closed box.

    Boundaries count, so touching by an edge or corner is a hit; a box strictly inside a hole is
    not. A box meets a part when an edge of the part meets the box, or, failing that, when the
    box lies wholly inside the part, which one corner decides.
    """
    parts = F.col(parts) if isinstance(parts, str) else parts
    minx, miny, maxx, maxy = (v if isinstance(v, Column) else F.lit(float(v)) for v in (minx, miny, maxx, maxy))
    return F.exists(
        parts,
        lambda rings: F.exists(rings, lambda r: _ring_meets_box(r, minx, miny, maxx, maxy))
        | point_in_part(rings, minx, miny),
    )


def parts_envelope(parts) -> Column:
    """Struct ``<minx, miny, maxx, maxy>`` of all vertices of a geometry."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    flat = F.flatten(F.flatten(parts))
    idx = F.sequence(F.lit(0), (F.size(flat) / 2 - 1).cast("int"))
    xs = F.transform(idx, lambda i: F.get(flat, i * 2))
    ys = F.transform(idx, lambda i: F.get(flat, i * 2 + 1))
    return F.struct(
        F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"),
    )


def part_edges(parts) -> Column:
    """For each part its edges, holes included, each as a ring ``[ax, ay, bx, by]`` of its own.

    The tests against boxes give the same answers on this form as on whole rings.
    """
    parts = F.col(parts) if isinstance(parts, str) else parts
    return F.transform(parts, lambda rings: F.flatten(F.transform(
        rings, lambda r: F.transform(_edge_indexes(r), lambda i: F.slice(r, i * 2 + 1, 4)))))


def geometry_contains_box(parts, minx, miny, maxx, maxy) -> Column:
    """True where one part of the geometry contains the closed box, boundary not touched."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    minx, miny, maxx, maxy = (v if isinstance(v, Column) else F.lit(float(v)) for v in (minx, miny, maxx, maxy))
    return F.exists(
        parts,
        lambda rings: ~F.exists(rings, lambda r: _ring_meets_box(r, minx, miny, maxx, maxy))
        & point_in_part(rings, minx, miny),
    )


def parts_literal(parts) -> Column:
    """A geometry given as nested Python lists, as a literal Column."""
    return F.array(*[F.array(*[F.array(*[F.lit(float(v)) for v in ring]) for ring in part]) for part in parts])
