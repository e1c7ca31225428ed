"""Periodic runs of words, found by testing the intervals of an enhanced suffix array for tandem repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rastergrid.llm.storage import use

WORDS_AT_ONCE = 1 << 18  # texts share one suffix array up to this size; a longer text has its own
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


class SuffixArray:
    """Suffixes of a sequence in order, where the last entry of each text occurs nowhere else.

    ``ranks[k][i]`` is the same for two places exactly when the 2**k entries from them on are, and follows
    their order. Such windows never reach over the end of a text, as that entry is in no other window.
    """

    def __init__(self, entries: np.ndarray):
        self.order = np.argsort(entries, kind="stable")
        sorted_entries = entries[self.order]
        first = np.append(True, sorted_entries[1:] != sorted_entries[:-1])
        slots = np.arange(len(entries))
        self.ranks = []
        while True:
            ranks = self.ranks[-1].copy() if self.ranks else np.empty(len(entries), np.int32)
            ranks[self.order[slots]] = np.maximum.accumulate(np.where(first, slots, 0))
            self.ranks.append(ranks)
            slots = slots[~(first & np.append(first[1:], True))]  # those that are still equal to another
            if not len(slots):
                break
            places = self.order[slots]
            keys = ranks[places].astype(np.int64) * len(entries) + ranks[places + (1 << len(self.ranks) - 1)]
            by_key = np.argsort(keys, kind="stable")
            self.order[slots], keys = places[by_key], keys[by_key]
            first = np.append(True, keys[1:] != keys[:-1])
        same = np.append(False, np.diff(self.ranks[0][self.order]) == 0)
        self.common = np.zeros(len(entries), np.int32)  # entries that a suffix shares with the one before
        self.common[same] = self.ahead(self.order[np.flatnonzero(same) - 1], self.order[same])

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many entries from ``a`` on equal those from ``b`` on."""
        start = a
        for k in reversed(range(len(self.ranks))):
            step = (self.ranks[k][a] == self.ranks[k][b]).astype(a.dtype) << k
            a, b = a + step, b + step
        return a - start

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many entries before ``a`` equal those before ``b``, where ``a`` is the smaller."""
        start = a
        for k in reversed(range(len(self.ranks))):
            before = np.maximum(a - (1 << k), 0)
            step = ((a >= 1 << k) & (self.ranks[k][before] == self.ranks[k][b - (a - before)])).astype(a.dtype) << k
            a, b = a - step, b - step
        return start - a

    def children(self) -> tuple[np.ndarray, ...]:
        """Each interval's children: first slot and the one after the last, the interval's own, and its depth.

        An interval holds all suffixes that share their first entries, as many as its depth; its children
        are the parts that share one more. They lie between the interval's places of least common length.
        """
        at = np.flatnonzero(self.common)
        if not len(at):
            return (at,) * 5
        depth = self.common[at]
        least = [self.common]  # least[k][i]: the smallest value of the 2**k from i on
        widest = np.diff(np.flatnonzero(np.append(self.common, 0) == 0)).max()
        while 1 << len(least) <= widest:
            half = 1 << len(least) - 1
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))

        def back(floor: np.ndarray) -> np.ndarray:
            end = at.copy()
            for k in reversed(range(len(least))):
                before = np.maximum(end - (1 << k), 0)
                end -= ((end >= 1 << k) & (least[k][before] >= floor)).astype(end.dtype) << k
            return end - 1

        stop = at + 1
        for k in reversed(range(len(least))):
            inside = np.minimum(stop, len(least[k]) - 1)
            stop += ((stop == inside) & (least[k][inside] >= depth)).astype(stop.dtype) << k
        start, child = back(depth), back(depth + 1)
        # Each place closes the child before it; an interval's last place also opens its last child.
        keys = start * (len(self.order) + 1) + stop
        by_key = np.argsort(keys, kind="stable")
        final = by_key[np.append(keys[by_key][1:] != keys[by_key][:-1], True)]
        return (np.append(child, at[final]), np.append(at, stop[final]), np.append(start, start[final]),
                np.append(stop, stop[final]), np.append(depth, depth[final]))


def find_runs(entries: np.ndarray, least_length: int, least_exponent: int) -> np.ndarray:
    """Rows ``start, length, period`` of all periodic runs, by start, then period.

    Where the suffixes i and i + d both lie in an interval of depth d, d entries occur twice in a row. If the
    next entry breaks the period, that square ends its run. A pair in two children is met from the smaller
    one, so of each interval only children of at most half its size are looked through. Squares are then
    moved back as far as the period holds; those of a multiple of the period give the same run.
    """
    suffixes = SuffixArray(entries)
    first, after, start, stop, depth = suffixes.children()
    small = (after - first) * 2 <= stop - start
    first, after, start, stop, depth = (x[small] for x in (first, after, start, stop, depth))
    size = after - first
    of = np.repeat(np.arange(len(size)), size)
    slot = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + first[of]
    place, d, start, stop = suffixes.order[slot], depth[of], start[of], stop[of]
    slots = suffixes.ranks[-1]
    squares = []
    for other, left in ((place + d, place), (place - d, place - d)):
        met = (other >= 0) & (slots[np.maximum(other, 0)] >= start) & (slots[np.maximum(other, 0)] < stop)
        i, period = left[met], d[met]
        ends = entries[i + period] != entries[i + 2 * period]
        squares.append(np.column_stack((i[ends], period[ends])))
    i, period = np.concatenate(squares).astype(np.int64).T
    begin = i - suffixes.behind(i, i + period)
    length = i + 2 * period - begin
    order = np.lexsort((period, length, begin))
    runs = np.column_stack((begin, length, period))[order]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    runs = runs[runs[:, 1] >= np.maximum(least_length, least_exponent * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about :data:`WORDS_AT_ONCE` words together."""
    first, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > WORDS_AT_ONCE:
            yield first, i
            first, held = i, 0
        held += n
    if held:
        yield first, len(sizes)


def text_runs(texts: pa.Array, least_length: int, least_exponent: int) -> pa.StructArray:
    """``runs, collapsed`` of each text, see :func:`periodic_runs`."""
    plain = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(plain)
    words = split.flatten()
    words = words.filter(pc.not_equal(words, ""))
    sizes = np.where(pc.equal(plain, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy())
    starts = np.concatenate(([0], np.cumsum(sizes)))
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    found = [np.zeros((0, 3), np.int64)]
    for first, last in _groups(sizes):
        # One more entry closes each text, and words of different texts are never the same.
        text = np.repeat(np.arange(last - first), sizes[first:last] + 1)
        entries = np.full(len(text), -1)
        closing = np.cumsum(sizes[first:last] + 1) - 1
        inside = np.ones(len(text), bool)
        inside[closing] = False
        entries[inside] = ids[starts[first]:starts[last]]
        runs = find_runs(text * (len(words) + 1) + entries + 1, least_length, least_exponent)
        runs[:, 0] += starts[first] - text[runs[:, 0]]
        found.append(runs)
    runs = np.concatenate(found)
    home = np.searchsorted(starts, runs[:, 0], side="right") - 1

    # Count over each word the runs that it repeats: those it lies in after their first period.
    over = np.zeros(len(words) + 1, np.int64)
    np.add.at(over, runs[:, 0] + runs[:, 2], 1)
    np.add.at(over, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(over)[:-1] == 0
    ends = np.concatenate(([0], np.cumsum(kept)))[starts].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(ends, words.filter(pa.array(kept))), " ")
    columns = [pa.array(c) for c in (runs[:, 0] - starts[home], runs[:, 1], runs[:, 2])]
    bounds = np.searchsorted(home, np.arange(len(sizes) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, fields=list(RUN))),
        pc.if_else(pc.is_null(texts), None, collapsed)], ["runs", "collapsed"])


def periodic_runs(spark: SparkSession, text: Column, least_length: int = 6, least_exponent: int = 4) -> Column:
    """Stretches of a text in which the same words return at a fixed distance, and the text without the returns.

    ``runs`` lists ``start, length, period`` in words, by start, then period. A run is as long as its smallest
    period holds, and has ``least_length`` words and ``least_exponent`` periods or more. ``collapsed`` keeps of
    each run its first period, and joins the words left by single spaces. Words are what ASCII white space
    separates. Null and empty texts have no runs, and stay null and empty. Texts are searched whole: memory in a
    task grows with the longest one.
    """
    use(spark)

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return text_runs(texts, least_length, least_exponent)

    return found(text)
