"""Helpers that the text operators share: working tables, components, and hashes of ids."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rastergrid.operators.components import components
from rastergrid.session import saved, ship_package

__all__ = ["by_hash", "components", "saved", "use"]


def by_hash(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def use(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers of the session's executors."""
    ship_package(spark)
