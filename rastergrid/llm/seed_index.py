"""Seeds that documents share, found in packed blocks instead of one row each.

Texts are kept as 16-bit word codes in slices of about a million words. A slice sends every seed it
holds, once for a few of its documents, to the seed's range of hashes; the range sends back those that
several documents hold. Both ways a block of seeds is one row of a few bytes a seed, and no seed, however
common, brings more than ``PARTNERS`` entries from a slice into its range. Seeds of more documents are marked as
common; ``common_seeds`` links their holders.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
SLICE = 1 << 20  # words after which a slice ends
RANGE = 1 << 21  # words for each range of hashes
PARTNERS = 8  # a seed of up to so many documents links them all
WORDS_KEPT = 1 << 16  # words whose code a Python worker remembers; most of a text are among them
TEXTS_AT_ONCE = 256  # that are Python strings at a time
SLICES = pa.schema([("slice", pa.int64()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                    ("digests", pa.list_(pa.binary())), ("codes", pa.binary())])
BLOCKS = "range long, slice long, keys binary, places binary"
FOUND = "slice long, keys binary, others binary, places binary, common binary"


class _Codes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word) & 0xFFFF
        return code


_codes = _Codes()


def word_codes(text: str | None) -> np.ndarray:
    """A 16-bit hash of each run of letters and digits in a text, in lower case."""
    words = WORDS.findall((text or "").lower())
    return np.fromiter(map(_codes.__getitem__, words), np.uint16, len(words))


def packed(values: np.ndarray) -> bytes:
    """Numbers, compressed by byte planes, since the upper ones are mostly zeros."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return planes.T.copy().view(kind).ravel()


def word_slices(docs: DataFrame) -> DataFrame:
    """Rows of ``doc, body`` as slices: ``slice, docs, sizes, digests, codes``, in one pass over the texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, words = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            ids, codes = zip(*rows, strict=True)
            return pa.RecordBatch.from_pylist([{
                "slice": number, "docs": ids, "sizes": [len(c) for c in codes],
                "digests": [xxhash.xxh3_128_digest(c.tobytes()) for c in codes], "codes": packed(np.concatenate(codes))}], SLICES)

        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(i, TEXTS_AT_ONCE).columns), strict=True):
                    rows.append((doc, word_codes(text)))
                    words += len(rows[-1][1])
                    if words >= SLICE or len(rows) >= SLICE >> 4:
                        yield row()
                        number, rows, words = number + 1, [], 0
        if rows:
            yield row()

    return docs.select("doc", "body").mapInArrow(cut, "slice long, docs array<long>, sizes array<int>, digests array<binary>, codes binary")


def slice_seeds(codes: np.ndarray, sizes: np.ndarray, k: int, reach: int, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a slice and keys of all runs of ``k`` words that lie in one document, in order of keys.

    Where a seed returns within ``reach`` words, as in a line said over and over, its key takes in
    how often it has come, so that the repeats of two texts match in order.
    """
    if len(codes) < k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    n = len(codes) - k + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(k):
        mixed = (mixed ^ (codes[i:n + i] + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    at = np.flatnonzero(owner[:n] == owner[k - 1:])
    order = np.argsort(mixed[at], kind="stable")
    at, found = at[order], mixed[at[order]]
    again = np.concatenate(([False], (np.diff(found) == 0) & (np.diff(at) <= reach) & (np.diff(owner[at]) == 0)))[:len(at)]
    if again.any():
        place = np.arange(len(at))
        found = found + (place - np.maximum.accumulate(np.where(again, 0, place))).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    keys = found >> np.uint64(64 - key_bits)
    order = np.argsort(keys, kind="stable")
    return at[order], keys[order]


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks each row that differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def runs(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Where each run of equal rows starts and ends."""
    cuts = [*np.flatnonzero(_run_starts(*columns)).tolist(), len(columns[0])]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _rank(new: np.ndarray, step: np.ndarray) -> np.ndarray:
    """How many ``step`` rows came before each row since the last ``new`` one."""
    count = np.cumsum(step)
    return count - np.maximum.accumulate(np.where(new, count, 0))


def blocks(number: int, at: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """A slice's seeds by range: each with its first place in up to ``PARTNERS`` documents, and one more to tell there are more."""
    starts = np.concatenate(([0], np.cumsum(sizes)))
    doc = np.searchsorted(starts, at, "right") - 1
    order = np.lexsort((at, keys))
    at, keys, doc = at[order], keys[order], doc[order]
    new, step = _run_starts(keys), _run_starts(keys, doc)
    kept = step & (_rank(new, step) <= PARTNERS)
    keys, places = keys[kept], (doc[kept].astype(np.uint64) << np.uint64(32)) + (at - starts[doc])[kept].astype(np.uint64)
    ranges = keys >> np.uint64(40)
    rows = [(int(ranges[a]), number, packed(np.diff(keys[a:b], prepend=ranges[a] << np.uint64(40))), packed(places[a:b]))
            for a, b in runs(ranges)]
    return pd.DataFrame(rows, columns=["range", "slice", "keys", "places"])


def _met(group: pd.DataFrame) -> pd.DataFrame:
    """For each slice, its seeds of this range that several documents hold, with the first of those documents."""
    base = np.uint64(int(group["range"].iloc[0]) << 40)
    keys = [np.cumsum(unpacked(b)) + base for b in group["keys"]]
    slices = np.repeat(group["slice"].to_numpy(), [len(x) for x in keys])
    keys, places = np.concatenate(keys), np.concatenate([unpacked(b) for b in group["places"]])
    order = np.lexsort((places, slices, keys))
    keys, slices, places = keys[order], slices[order], places[order]
    first = np.flatnonzero(_run_starts(keys))
    holders = np.diff(np.append(first, len(keys)))
    first, holders = np.repeat(first, holders), np.repeat(holders, holders)
    told = np.flatnonzero(_run_starts(keys, slices))
    last = np.append(told[1:], len(keys)) - 1
    shared = holders[told] > 1
    told, last = told[shared], last[shared]
    common = holders[told] > PARTNERS
    rows = []
    for p in range(PARTNERS):
        other = first[told] + p
        use = (other < last) & ~common if p else np.ones(len(told), bool)
        rows.append((slices[told[use]], keys[told[use]], slices[other[use]], places[other[use]], common[use]))
    to, keys, others, places, common = map(np.concatenate, zip(*rows, strict=True))
    order = np.lexsort((keys, to))
    to, keys, others, places, common = (x[order] for x in (to, keys, others, places, common))
    return pd.DataFrame([(int(to[a]), packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(others[a:b]), packed(places[a:b]),
                          np.packbits(common[a:b]).tobytes()) for a, b in runs(to)],
                        columns=["slice", "keys", "others", "places", "common"])


def shared_seeds(rows: DataFrame) -> DataFrame:
    """The seeds in blocks that several documents hold, as ``slice, found``: a row for each slice with any."""
    found = rows.groupBy("range").applyInPandas(_met, FOUND)
    return found.groupBy("slice").agg(F.collect_list(F.struct("keys", "others", "places", "common")).alias("found"))


def matches(found: list | None, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """A slice's own places of shared seeds, with ``other slice, other place, common`` of each holder it links to."""
    parts = [(np.cumsum(unpacked(f["keys"])), unpacked(f["others"]), unpacked(f["places"])) for f in (found if found is not None else [])]
    if not parts:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    common = np.concatenate([np.unpackbits(np.frombuffer(f["common"], np.uint8))[:len(p[0])] for f, p in zip(found, parts, strict=True)])
    wanted, others, places = map(np.concatenate, zip(*parts, strict=True))
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    count = high - low
    row = np.repeat(np.arange(len(wanted)), count)
    own = at[np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + low[row]]
    return own, others[row].astype(np.int64), places[row].astype(np.int64), common[row].astype(bool)
