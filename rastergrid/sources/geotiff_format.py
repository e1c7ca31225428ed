"""``spark.read.format("geotiff")``: folders of GeoTIFF files as a table of pixels, with filters pushed into the reader."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual)

from rastergrid.session import ship_package
from rastergrid.sources.geoparquet import as_uri
from rastergrid.sources.geotiff import SCAN_SCHEMA, TiffError, _band_header, _meets, _pixel_batch, read_block

SPLIT_BYTES = 32 << 20  # of a file that one task reads
COMPARISONS = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge, LessThan: operator.lt, LessThanOrEqual: operator.le,
               In: lambda year, years: year in years}


@dataclass
class Share(InputPartition):
    """Every ``of``-th wanted block of a file, from the ``index``-th on."""

    path: str
    year: int | None
    index: int
    of: int


class GeoTiffReader(DataSourceReader):
    """Lists the files of the years asked for, and reads the blocks that meet the ``x`` and ``y`` asked for."""

    def __init__(self, options: dict[str, str]):
        if "path" not in options:
            raise ValueError("name a folder or file to load")
        self.root, self.year_pattern = options["path"], options.get("yearPattern", r"/((?:19|20)\d\d)/")
        self.skip_broken = options.get("ignoreCorruptFiles", "false").lower() == "true"
        self.years: list[tuple[type, object]] = []
        self.box = [float("-inf"), float("-inf"), float("inf"), float("inf")]

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Notes what bounds the years and the box. Blocks are kept whole, so Spark still applies every filter."""
        for f in filters:
            if type(f) in COMPARISONS and f.attribute == ("year",):
                self.years.append((type(f), f.value))
            if type(f) in COMPARISONS and type(f) is not In and f.attribute in (("x",), ("y",)):
                side = "xy".index(f.attribute[0])
                if not isinstance(f, (LessThan, LessThanOrEqual)):
                    self.box[side] = max(self.box[side], f.value)
                if not isinstance(f, (GreaterThan, GreaterThanOrEqual)):
                    self.box[side + 2] = min(self.box[side + 2], f.value)
            yield f

    def partitions(self) -> list[Share]:
        store, base = pafs.FileSystem.from_uri(as_uri(self.root))
        found = store.get_file_info(base)
        files = store.get_file_info(pafs.FileSelector(base, recursive=True)) if found.type == pafs.FileType.Directory else [found]
        shares = []
        for f in files:
            if f.type != pafs.FileType.File or not f.path.lower().endswith((".tif", ".tiff")):
                continue
            named = re.findall(self.year_pattern, f.path)
            year = int(named[-1]) if named else None
            if all(year is not None and COMPARISONS[kind](year, value) for kind, value in self.years):
                of = -(-f.size // SPLIT_BYTES) or 1
                shares += [Share(f.path, year, i, of) for i in range(of)]
        return shares

    def read(self, share: Share) -> Iterator[pa.RecordBatch]:
        store = pafs.FileSystem.from_uri(as_uri(self.root))[0]
        with store.open_input_file(share.path) as f:
            try:
                h = _band_header(f)
            except Exception as problem:
                if self.skip_broken:
                    return
                raise TiffError(f"{share.path}: {problem}") from problem
            wanted = [b for b in range(h["places"]) if _meets(h, b, [self.box])]
            for block in wanted[share.index::share.of]:
                col, row, codes = read_block(f, h, block)
                yield _pixel_batch(share.path, share.year, h["srid"], h["affine"], col, row, codes.shape[1], codes)


class GeoTiffSource(DataSource):
    """Pixels of all files under a folder: ``path, year, srid, col, row, x, y, bands``.

    The year is the one in the path, found by the option ``yearPattern``, null where it has none. A year filter decides
    which files are opened; comparisons of ``x`` and ``y``, in the files' own coordinates, which of their blocks are fetched.
    Large files are shared out over tasks. A file whose header can't be read fails the query unless
    ``ignoreCorruptFiles`` is true.
    """

    @classmethod
    def name(cls) -> str:
        return "geotiff"

    def schema(self) -> str:
        return SCAN_SCHEMA

    def reader(self, schema) -> GeoTiffReader:
        return GeoTiffReader(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format ``geotiff`` known to a session, and lets Spark push filters into it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(GeoTiffSource)
