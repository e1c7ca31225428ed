"""Links between all documents that hold common seeds, found by comparing tiles of documents.

Each task holds the seeds of two tiles and looks at one document at a time. Of all pairs that hold a common
seed it keeps those whose shared seeds lie far enough apart to make a passage. The comparisons grow with the
square of a seed's holders.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastergrid.llm.seed_index import SLICE, packed, runs, unpacked

TILE = 32 * SLICE  # words of a tile
SEEDS = "slice long, keys binary, places binary"
LINKS = "slice long, own binary, others binary, places binary"


def near_common(starts: np.ndarray, seeds: np.ndarray, common: np.ndarray, length: int, k: int) -> np.ndarray:
    """Marks the seeds that lie in one run of ``length`` words with a common seed of their document."""
    doc_start, doc_end = (x[np.searchsorted(starts, seeds, "right") - 1] for x in (starts[:-1], starts[1:]))
    common = np.unique(common)
    low, high = np.maximum(seeds - length + k, doc_start), np.minimum(seeds + length - k + 1, doc_end)
    return np.searchsorted(common, high) > np.searchsorted(common, low)


def outside_runs(seeds: np.ndarray, known: np.ndarray, length: int, k: int) -> np.ndarray:
    """Marks the seeds that lie in none of the runs of ``length`` words which start at ``known``."""
    known = np.unique(known)
    return np.searchsorted(known, seeds + 1) == np.searchsorted(known, seeds - length + k)


def _side(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Keys, slices, places and running document numbers of a tile's seeds, by document and position."""
    places = [unpacked(p) for p in rows["places"]]
    slices = np.repeat(rows["slice"].to_numpy(), [len(p) for p in places])
    keys, places = np.concatenate([unpacked(x) for x in rows["keys"]]), np.concatenate(places)
    doc = places >> np.uint64(32)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (slices[1:] != slices[:-1])
    return keys, slices, places, np.cumsum(new) - 1


def tile_links(group: pd.DataFrame, span: int, reach: int) -> pd.DataFrame:
    """All seeds that two documents of a pair of tiles share, if two of them start ``span`` words apart or more.

    A place is ``document * 2**32 + position * 2``, plus 1 for a seed outside the long runs that earlier documents
    hold too. Each document needs such a seed among those shared: where all lie in known runs, the first holder of
    the runs stands for the document. From one seed to the next there may be ``reach`` words, and as many more or fewer on the other side.
    """
    group = group.sort_values("slice")
    keys, slices, places, docs = _side(group[group["tile"] == group["high"]])
    other_keys, other_slices, other_places, other_docs = _side(group[group["tile"] == group["low"]])
    same = group["low"].iloc[0] == group["high"].iloc[0]
    order = np.argsort(other_keys, kind="stable")
    other_keys, holders = other_keys[order], other_docs[order]
    low, high = np.searchsorted(other_keys, keys, "left"), np.searchsorted(other_keys, keys, "right")
    at, other_at = ((x & np.uint64(0xFFFFFFFF)).astype(np.int64) for x in (places, other_places[order]))
    new, other_new = (x & 1 == 1 for x in (at, other_at))
    at, other_at = at >> 1, other_at >> 1
    met = np.zeros(other_docs[-1] + 1, np.uint8)
    first, last = (np.zeros(other_docs[-1] + 1, np.int64) for _ in range(2))
    mine, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in runs(docs):
        if not new[a:b].any():
            continue
        many = high[a:b] - low[a:b]
        seed = np.repeat(np.arange(a, b), many)
        link = np.arange(len(seed)) + np.repeat(low[a:b] - np.cumsum(many) + many, many)
        holder = holders[link]
        if same:
            earlier = holder < docs[a]
            seed, link, holder = seed[earlier], link[earlier], holder[earlier]
        met[holder] = 0
        met[holder[new[seed]]] = 1
        likely = met[holder] == 1
        seed, link, holder = seed[likely], link[likely], holder[likely]
        met[holder[other_new[link]]] = 2
        likely = met[holder] == 2
        seed, link, holder = seed[likely], link[likely], holder[likely]
        last[holder] = np.arange(len(seed))
        first[holder[::-1]] = np.arange(len(seed))[::-1]
        far = at[seed[last[holder]]] - at[seed[first[holder]]] >= span
        seed, link, holder = seed[far], link[far], holder[far]
        if len(seed):
            shift = other_at[link] - at[seed]
            in_order = np.lexsort((shift, holder))
            seed, link, holder, shift = (x[in_order] for x in (seed, link, holder, shift))
            part = np.cumsum(np.append(True, (holder[1:] != holder[:-1]) | (np.diff(shift) > reach)))
            in_order = np.lexsort((seed, part))
            seed, link, part = seed[in_order], link[in_order], part[in_order]
            cuts = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (np.diff(at[seed]) > reach)))
            ends = np.append(cuts[1:], len(seed))
            fits = np.repeat(at[seed[ends - 1]] - at[seed[cuts]] >= span, ends - cuts)
            mine.append(seed[fits])
            others.append(order[link[fits]])
    mine, others = np.concatenate(mine), np.concatenate(others)
    places, other_places = ((x >> np.uint64(32) << np.uint64(32)) + ((x & np.uint64(0xFFFFFFFF)) >> np.uint64(1)) for x in (places, other_places))
    return pd.DataFrame([(int(slices[mine[a]]), packed(places[mine[a:b]]), packed(other_slices[others[a:b]].astype(np.uint64)),
                          packed(other_places[others[a:b]])) for a, b in (runs(slices[mine]) if len(mine) else [])],
                        columns=["slice", "own", "others", "places"])


def common_links(seeds: DataFrame, words: int, span: int, reach: int) -> DataFrame:
    """Links of all documents in ``slice, keys, places``, as ``slice, links``: a row for each slice with any."""
    tiles = max(-(-words // TILE), min(-(-words // SLICE), 4), 1)
    cuts = seeds.approxQuantile("slice", [i / tiles for i in range(1, tiles)], 0.001) if tiles > 1 else []
    tile = sum((F.when(F.col("slice") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    dealt = seeds.withColumn("tile", tile).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(len(cuts))))).select(
        "slice", "keys", "places", "tile", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high"))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        if not {group["low"].iloc[0], group["high"].iloc[0]} <= set(group["tile"]):
            return pd.DataFrame(columns=["slice", "own", "others", "places"])
        return tile_links(group, span, reach)

    return dealt.groupBy("low", "high").applyInPandas(linked, LINKS).groupBy("slice").agg(
        F.collect_list(F.struct("own", "others", "places")).alias("links"))
