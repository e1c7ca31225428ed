"""Coordinate transformations between British National Grid, WGS84 degrees and WGS84 UTM.

The formulas are written once against a small math namespace and evaluated either as Spark
Column expressions (inside executors, under whole-stage code generation) or as NumPy arrays (for
literal parameters such as a query box, and for tests). They never iterate:

* Transverse Mercator uses the third-order Krueger series in the third flattening ``n``, forward
  and inverse, with the conformal-latitude series for the inverse.
* OSGB36 <-> WGS84 uses geocentric coordinates, the seven-parameter Helmert shift
  (position-vector convention) and Bowring's formula back to latitude.

Supported systems: EPSG:27700, EPSG:4326 and WGS84 UTM zones EPSG:32601-32660 (north) and
EPSG:32701-32760 (south). The UTM zone may be a column, so each row can have its own CRS.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ellipsoids: semi-major axis a and semi-minor axis b, in metres.
AIRY_1830 = (6377563.396, 6356256.909)
WGS84 = (6378137.0, 6378137.0 * (1 - 1 / 298.257223563))

# OSGB36 -> WGS84 Helmert shift: translations (m), rotations (arc-seconds), scale (ppm).
HELMERT_T = (446.448, -125.157, 542.060)
HELMERT_R = (0.1502, 0.2470, 0.8421)
HELMERT_S = -20.4894

# National Grid projection: scale on the central meridian, true origin, false origin.
BNG_K0 = 0.9996012717
BNG_LAT0 = 49.0
BNG_LON0 = -2.0
BNG_FE = 400000.0
BNG_FN = -100000.0

# UTM: scale on the central meridian, false easting, false northing in the south.
UTM_K0 = 0.9996
UTM_FE = 500000.0
UTM_FN_SOUTH = 10000000.0

RAD = math.pi / 180.0


class NumpyMath:
    """Math namespace over NumPy arrays and Python floats."""

    sin = staticmethod(np.sin)
    cos = staticmethod(np.cos)
    sqrt = staticmethod(np.sqrt)
    sinh = staticmethod(np.sinh)
    cosh = staticmethod(np.cosh)
    atanh = staticmethod(np.arctanh)
    asin = staticmethod(np.arcsin)
    atan2 = staticmethod(np.arctan2)

    @staticmethod
    def where(cond, a, b):
        return np.where(cond, a, b)


class ColumnMath:
    """Math namespace over Spark Columns."""

    sin = staticmethod(F.sin)
    cos = staticmethod(F.cos)
    sqrt = staticmethod(F.sqrt)
    sinh = staticmethod(F.sinh)
    cosh = staticmethod(F.cosh)
    atanh = staticmethod(F.atanh)
    asin = staticmethod(F.asin)
    atan2 = staticmethod(F.atan2)

    @staticmethod
    def where(cond, a, b):
        return F.when(cond, a).otherwise(b)


_tmp_ids = itertools.count()


class ColumnStages:
    """Evaluates formula stages as successive ``withColumns`` on a DataFrame.

    Each stage's values become temporary columns, so later stages refer to them by name. Catalyst
    keeps a stage separate when its values are used more than once, which keeps plans small and
    lets code generation compute each trigonometric term once per row.
    """

    math = ColumnMath

    def __init__(self, df: DataFrame):
        self.df = df
        self.temps: list[str] = []

    def __call__(self, **exprs) -> SimpleNamespace:
        names = {k: f"__rg{next(_tmp_ids)}_{k}" for k in exprs}
        self.df = self.df.withColumns({names[k]: v for k, v in exprs.items()})
        self.temps.extend(names.values())
        return SimpleNamespace(**{k: F.col(n) for k, n in names.items()})

    def finish(self, **outputs) -> DataFrame:
        """Adds the output columns and drops the temporaries.

        The outputs pass through a one-row ``inline`` generator. Catalyst does not push filters
        below a generator's output, so a later filter or join on the results (including the
        ``isnotnull`` filters it infers for join keys) stays above the chain instead of having
        every stage's aliases inlined into it, which would grow the plan exponentially with the
        chain's depth.
        """
        keep = [c for c in self.df.columns if c not in self.temps and c not in outputs]
        packed = F.array(F.struct(*[v.alias(k) for k, v in outputs.items()]))
        return self.df.select(*keep, F.inline(packed))


class ArrayStages:
    """Evaluates formula stages directly on NumPy arrays."""

    math = NumpyMath

    def __call__(self, **exprs) -> SimpleNamespace:
        return SimpleNamespace(**exprs)


@dataclass(frozen=True)
class TransverseMercator:
    """Transverse Mercator on an ellipsoid, by the third-order Krueger series."""

    a: float
    b: float
    k0: float
    lat0: float

    @property
    def n(self) -> float:
        return (self.a - self.b) / (self.a + self.b)

    @property
    def e(self) -> float:
        return math.sqrt(1 - (self.b / self.a) ** 2)

    @property
    def rect(self) -> float:
        n = self.n
        return self.a / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    @property
    def alpha(self):
        n = self.n
        return (n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16, 13 * n**2 / 48 - 3 * n**3 / 5, 61 * n**3 / 240)

    @property
    def beta(self):
        n = self.n
        return (n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96, n**2 / 48 + n**3 / 15, 17 * n**3 / 480)

    @property
    def delta(self):
        n = self.n
        return (2 * n - 2 * n**2 / 3 - 2 * n**3, 7 * n**2 / 3 - 8 * n**3 / 5, 56 * n**3 / 15)

    @property
    def xi0(self) -> float:
        """Rectified latitude of the true origin, in the series' units."""
        s = math.sin(self.lat0 * RAD)
        t = math.sinh(math.atanh(s) - self.e * math.atanh(self.e * s))
        xp = math.atan(t)
        return xp + sum(al * math.sin(2 * (j + 1) * xp) for j, al in enumerate(self.alpha))

    def forward(self, st, lon, lat, lon0, fe, fn):
        """Degrees -> projected metres. ``lon0``, ``fe`` and ``fn`` may be columns."""
        m = st.math
        e = self.e
        v = st(lam=(lon - lon0) * RAD, s=m.sin(lat * RAD))
        v = st(lam=v.lam, t=m.sinh(m.atanh(v.s) - e * m.atanh(e * v.s)))
        v = st(xp=m.atan2(v.t, m.cos(v.lam)), ep=m.atanh(m.sin(v.lam) / m.sqrt(1 + v.t * v.t)))
        xi, eta = v.xp, v.ep
        for j, al in enumerate(self.alpha, start=1):
            xi = xi + al * m.sin(2 * j * v.xp) * m.cosh(2 * j * v.ep)
            eta = eta + al * m.cos(2 * j * v.xp) * m.sinh(2 * j * v.ep)
        ka = self.k0 * self.rect
        return fe + ka * eta, fn + ka * (xi - self.xi0)

    def inverse(self, st, x, y, lon0, fe, fn):
        """Projected metres -> degrees (lon, lat)."""
        m = st.math
        ka = self.k0 * self.rect
        v = st(xi=(y - fn) / ka + self.xi0, eta=(x - fe) / ka)
        xp, ep = v.xi, v.eta
        for j, be in enumerate(self.beta, start=1):
            xp = xp - be * m.sin(2 * j * v.xi) * m.cosh(2 * j * v.eta)
            ep = ep - be * m.cos(2 * j * v.xi) * m.sinh(2 * j * v.eta)
        v = st(xp=xp, ep=ep)
        v = st(chi=m.asin(m.sin(v.xp) / m.cosh(v.ep)), lam=m.atan2(m.sinh(v.ep), m.cos(v.xp)))
        phi = v.chi
        for j, de in enumerate(self.delta, start=1):
            phi = phi + de * m.sin(2 * j * v.chi)
        return lon0 + v.lam / RAD, phi / RAD


BNG_TM = TransverseMercator(AIRY_1830[0], AIRY_1830[1], BNG_K0, BNG_LAT0)
UTM_TM = TransverseMercator(WGS84[0], WGS84[1], UTM_K0, 0.0)


def _to_geocentric(st, lon, lat, ellipsoid):
    m = st.math
    a, b = ellipsoid
    e2 = 1 - (b / a) ** 2
    v = st(sp=m.sin(lat * RAD), cp=m.cos(lat * RAD), sl=m.sin(lon * RAD), cl=m.cos(lon * RAD))
    v = st(nu=a / m.sqrt(1 - e2 * v.sp * v.sp), sp=v.sp, cp=v.cp, sl=v.sl, cl=v.cl)
    return st(x=v.nu * v.cp * v.cl, y=v.nu * v.cp * v.sl, z=(1 - e2) * v.nu * v.sp)


def _helmert(st, p, sign: float):
    tx, ty, tz = (sign * t for t in HELMERT_T)
    rx, ry, rz = (sign * r / 3600.0 * RAD for r in HELMERT_R)
    s1 = 1 + sign * HELMERT_S * 1e-6
    return st(
        x=tx + s1 * p.x - rz * p.y + ry * p.z,
        y=ty + rz * p.x + s1 * p.y - rx * p.z,
        z=tz - ry * p.x + rx * p.y + s1 * p.z,
    )


def _to_geodetic(st, p, ellipsoid):
    """Bowring's non-iterative geocentric -> geodetic latitude and longitude, in degrees."""
    m = st.math
    a, b = ellipsoid
    e2 = 1 - (b / a) ** 2
    ep2 = (a * a - b * b) / (b * b)
    v = st(pp=m.sqrt(p.x * p.x + p.y * p.y), x=p.x, y=p.y, z=p.z)
    v = st(th=m.atan2(v.z * a, v.pp * b), pp=v.pp, x=v.x, y=v.y, z=v.z)
    v = st(st=m.sin(v.th), ct=m.cos(v.th), pp=v.pp, x=v.x, y=v.y, z=v.z)
    lat = m.atan2(v.z + ep2 * b * v.st * v.st * v.st, v.pp - e2 * a * v.ct * v.ct * v.ct) / RAD
    lon = m.atan2(v.y, v.x) / RAD
    return lon, lat


def bng_to_wgs84(st, e, n):
    """EPSG:27700 metres -> WGS84 (lon, lat) degrees."""
    lon, lat = BNG_TM.inverse(st, e, n, BNG_LON0, BNG_FE, BNG_FN)
    v = st(lon=lon, lat=lat)
    p = _to_geocentric(st, v.lon, v.lat, AIRY_1830)
    return _to_geodetic(st, _helmert(st, p, 1.0), WGS84)


def wgs84_to_bng(st, lon, lat):
    """WGS84 (lon, lat) degrees -> EPSG:27700 metres."""
    p = _to_geocentric(st, lon, lat, WGS84)
    lon, lat = _to_geodetic(st, _helmert(st, p, -1.0), AIRY_1830)
    v = st(lon=lon, lat=lat)
    return BNG_TM.forward(st, v.lon, v.lat, BNG_LON0, BNG_FE, BNG_FN)


def _utm_params(srid):
    """Central meridian and false northing of a UTM srid (number or column)."""
    if isinstance(srid, Column):
        zone = F.pmod(srid, F.lit(100))
        lon0 = zone * 6 - 183.0
        fn = F.when(srid >= 32701, F.lit(UTM_FN_SOUTH)).otherwise(F.lit(0.0))
        return lon0, fn
    srid = int(srid)
    if not (32601 <= srid <= 32660 or 32701 <= srid <= 32760):
        raise ValueError(f"unsupported CRS EPSG:{srid}")
    return (srid % 100) * 6 - 183.0, (UTM_FN_SOUTH if srid >= 32701 else 0.0)


def wgs84_to_utm(st, lon, lat, srid):
    lon0, fn = _utm_params(srid)
    return UTM_TM.forward(st, lon, lat, lon0, UTM_FE, fn)


def utm_to_wgs84(st, x, y, srid):
    lon0, fn = _utm_params(srid)
    return UTM_TM.inverse(st, x, y, lon0, UTM_FE, fn)


def is_utm(srid) -> bool:
    return isinstance(srid, Column) or (32601 <= int(srid) <= 32660 or 32701 <= int(srid) <= 32760)


def transform(st, x, y, from_srid, to_srid):
    """Transforms coordinates between two supported CRSs; always (x, y) = (lon, lat) order.

    ``from_srid`` and ``to_srid`` are EPSG codes; a UTM code may also be a Column naming one UTM
    zone per row.
    """
    def code(s):
        if isinstance(s, Column):
            return "utm"
        s = int(s)
        if s == 27700:
            return "bng"
        if s == 4326:
            return "wgs84"
        if is_utm(s):
            return "utm"
        raise ValueError(f"unsupported CRS EPSG:{s}")

    src, dst = code(from_srid), code(to_srid)
    if src == dst and not isinstance(from_srid, Column) and not isinstance(to_srid, Column) and int(from_srid) == int(to_srid):
        return x, y
    if src == "bng":
        lon, lat = bng_to_wgs84(st, x, y)
    elif src == "utm":
        lon, lat = utm_to_wgs84(st, x, y, from_srid)
    else:
        lon, lat = x, y
    if dst == "wgs84":
        return lon, lat
    v = st(lon=lon, lat=lat)
    if dst == "bng":
        return wgs84_to_bng(st, v.lon, v.lat)
    return wgs84_to_utm(st, v.lon, v.lat, to_srid)


def with_transformed(df: DataFrame, x: str, y: str, from_srid, to_srid, out_x: str, out_y: str) -> DataFrame:
    """Adds ``out_x``, ``out_y``: columns ``x``, ``y`` taken from one CRS to another.

    ``from_srid``/``to_srid`` are EPSG codes or, for UTM, a column name or Column holding a code
    per row.
    """
    def as_srid(s):
        return F.col(s) if isinstance(s, str) else s

    st = ColumnStages(df)
    v = st(x=F.col(x).cast("double"), y=F.col(y).cast("double"))
    rx, ry = transform(st, v.x, v.y, as_srid(from_srid), as_srid(to_srid))
    return st.finish(**{out_x: rx, out_y: ry})


def transform_points(xs, ys, from_srid: int, to_srid: int):
    """NumPy version of :func:`transform`, for literal parameters and tests."""
    xs = np.asarray(xs, dtype="float64")
    ys = np.asarray(ys, dtype="float64")
    return transform(ArrayStages(), xs, ys, from_srid, to_srid)


def box_envelope(box, from_srid: int, to_srid: int, padding: float = 0.0):
    """Envelope of a box's four transformed corners, grown by ``padding`` (NumPy, literal boxes)."""
    minx, miny, maxx, maxy = box
    xs, ys = transform_points([minx, maxx, maxx, minx], [miny, miny, maxy, maxy], from_srid, to_srid)
    return (float(xs.min()) - padding, float(ys.min()) - padding, float(xs.max()) + padding, float(ys.max()) + padding)
