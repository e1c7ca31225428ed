"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastergrid.llm.storage import components, saved, use

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of one text's word shingles.

    A-Z are lower-cased and words split at ASCII white space. Bit i is set when more than half of
    the shingles' XXH64 values (seed 42) have it set. A text of fewer words than a shingle counts
    as one shingle; an empty or null text gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2, segments: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``id_col, fingerprint`` (16 hex digits) and ``component_id``, the smallest id of the
    document's group, itself included; one row for each input row, other columns are left out.
    Null and empty texts have fingerprint zero and are linked like any other, repeated rows keep
    their repeats, and a null id takes its group's smallest id, if there is one.

    Each distinct fingerprint is entered once, however many documents share it. Its bits are cut
    into segments; two fingerprints within the distance agree in some segment up to a small radius,
    so the search enumerates that radius around each segment's value, looks the values up among the
    segments of all fingerprints, and verifies the full distance of what it meets.
    """
    use(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = saved(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("print")), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("id").alias("first_id"))
    groups = components(_close_pairs(classes.select("print"), max_bits, segments), "print", "other")
    named = classes.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = saved(named.join(least, "component").select("print", "component_id"), "fingerprint-groups")
    return prints.join(found, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def _close_pairs(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Pairs ``print, other`` of distinct fingerprints that differ in 1 to ``max_bits`` bits."""
    width = -(-BITS // segments)
    whole, rest = divmod(max_bits, segments)
    entries, lookups = [], []
    for k in range(segments):
        size = min(width, BITS - k * width)
        value = F.shiftrightunsigned("print", k * width).bitwiseAND(F.lit((1 << size) - 1 if size < 64 else -1))
        radius = whole if k <= rest else whole - 1
        if radius < 0:
            continue
        entries.append(F.struct(F.lit(k).alias("segment"), value.alias("value")))
        lookups += [F.struct(F.lit(k).alias("segment"), value.bitwiseXOR(F.lit(m)).alias("value"))
                    for m in _ball(size, radius)]
    table = prints.select("print", F.explode(F.array(*entries)).alias("key")).select("print", "key.*")
    asked = prints.select(F.col("print").alias("other"), F.explode(F.array(*lookups)).alias("key")).select("other", "key.*")
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    return asked.join(table, ["segment", "value"]).where(apart.between(1, max_bits)).select("print", "other")


def _ball(size: int, radius: int) -> list[int]:
    """All masks of up to ``radius`` set bits among ``size`` bits."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | (1 << i) for m in masks for i in range(size)}
    return sorted(m - (1 << 64) if m >= 1 << 63 else m for m in masks)
