"""Embedding bands: dequantisation, vector assembly and vector similarity as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastergrid.constants import BAND_COLUMNS, N_BANDS, NODATA


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dequantise_value(v, nodata: str = "null") -> Column:
    """``(v / 127.5)^2 * sign(v)`` of an int8 band code; ``-128`` gives NULL (or NaN)."""
    v = _c(v).cast("double")
    value = (v / 127.5) * (F.abs(v) / 127.5)
    missing = F.lit(float("nan")) if nodata == "nan" else F.lit(None).cast("double")
    return F.when(v == NODATA, missing).otherwise(value)


def dequantise(df: DataFrame, dtype: str = "double", nodata: str = "null") -> DataFrame:
    """Dequantises every band column ``A00..A63`` present; other columns pass through.

    ``dtype`` is ``double`` or ``float``; ``nodata`` is ``null`` or ``nan``. Absent bands are
    skipped, so partial band tables work too.
    """
    present = [c for c in BAND_COLUMNS if c in df.columns]
    return df.withColumns({c: dequantise_value(c, nodata).cast(dtype) for c in present})


def dequantise_array(bands) -> Column:
    """Element-wise dequantisation of an ``array<tinyint>`` band vector (NULL for nodata)."""
    return F.transform(_c(bands), lambda v: dequantise_value(v))


def mean_of_codes(rows) -> Column:
    """Element-wise mean of the dequantised vectors in an array of band arrays, skipping nodata."""
    def mean(i: Column) -> Column:
        values = F.filter(F.transform(_c(rows), lambda codes: dequantise_value(F.get(codes, i))), lambda v: v.isNotNull())
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / F.size(values))

    return F.transform(F.sequence(F.lit(0), F.lit(N_BANDS - 1)), mean)


def band_array(columns=BAND_COLUMNS) -> Column:
    """The band columns as one ``array<tinyint>``."""
    return F.array(*[F.col(c) for c in columns])


def widen_bands(bands, columns=BAND_COLUMNS) -> list[Column]:
    """Band columns ``A00..A63`` from an array, for the final wide output."""
    b = _c(bands)
    return [F.get(b, i).alias(c) for i, c in enumerate(columns)]


def is_all_nodata(bands) -> Column:
    """True where every element of a band array is the nodata code."""
    return F.forall(_c(bands), lambda v: v == NODATA)


def has_data(bands) -> Column:
    """True where a band array is not NULL and holds at least one value other than nodata."""
    b = _c(bands)
    return b.isNotNull() & F.exists(b, lambda v: v != NODATA)


def _pair_sums(u, v) -> Column:
    """Struct of dot product, both squared norms and count over elements non-null in both."""
    pairs = F.zip_with(_c(u), _c(v), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    valid = F.filter(pairs, lambda p: p["a"].isNotNull() & p["b"].isNotNull())
    zero = F.struct(
        F.lit(0.0).alias("dot"), F.lit(0.0).alias("uu"), F.lit(0.0).alias("vv"), F.lit(0).alias("n")
    )
    return F.aggregate(
        valid,
        zero,
        lambda acc, p: F.struct(
            (acc["dot"] + p["a"] * p["b"]).alias("dot"),
            (acc["uu"] + p["a"] * p["a"]).alias("uu"),
            (acc["vv"] + p["b"] * p["b"]).alias("vv"),
            (acc["n"] + 1).alias("n"),
        ),
    )


def cosine_similarity(u, v) -> Column:
    """Cosine of two double vectors over the elements non-null in both.

    NULL when no element qualifies or either norm over those elements is zero.
    """
    s = _pair_sums(u, v)
    return F.when(
        (s["n"] > 0) & (s["uu"] > 0) & (s["vv"] > 0),
        s["dot"] / (F.sqrt(s["uu"]) * F.sqrt(s["vv"])),
    )


def euclidean_distance(u, v) -> Column:
    """Euclidean distance of two double vectors over the elements non-null in both."""
    diffs = F.zip_with(_c(u), _c(v), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + F.coalesce(d, F.lit(0.0))))


def vector_norm(u) -> Column:
    """Euclidean norm over the non-null elements; NULL when all are null."""
    u = _c(u)
    total = F.aggregate(u, F.lit(0.0), lambda acc, x: acc + F.coalesce(x * x, F.lit(0.0)))
    return F.when(F.exists(u, lambda x: x.isNotNull()), F.sqrt(total))


def valid_count(u) -> Column:
    """Number of non-null elements."""
    return F.size(F.filter(_c(u), lambda x: x.isNotNull()))


def elementwise_mean(vector_col: str, n: int = N_BANDS) -> list[Column]:
    """Aggregates: the mean of each element over a group, skipping nulls."""
    return [F.avg(F.get(F.col(vector_col), i)) for i in range(n)]


def mean_vector(vector_col: str, alias: str = "mean", n: int = N_BANDS) -> Column:
    """Aggregate expression: element-wise mean vector of a group."""
    return F.array(*elementwise_mean(vector_col, n)).alias(alias)
