"""Passages that documents share, edits included, by collinear chaining of k-mer seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastergrid.llm.common_seeds import SEEDS, common_links, near_common, outside_runs
from rastergrid.llm.seed_index import BLOCKS, RANGE, blocks, matches, packed, runs, shared_seeds, slice_seeds, unpacked, word_slices
from rastergrid.llm.storage import saved, use

GAP_COST = 0.05  # of each word skipped on either side between two seeds


def thinned(matches: np.ndarray, k: int, min_words: int) -> list[tuple[int, int]]:
    """Matched positions, unpacked; of seeds that follow each other on both sides, every k-th and the last.

    A match is ``at * 2**32 + other_at * 2``, plus 1 for a whole passage, which counts as its first
    and last seed and those between them.
    """
    at, other, whole = matches >> 32, (matches & 0xFFFFFFFF) >> 1, (matches & 1).astype(bool)
    if whole.any():
        steps = np.append(np.arange(0, min_words - k, k), max(min_words - k, 0))
        at, other = (np.concatenate((x[~whole], (x[whole][:, None] + steps).ravel())) for x in (at, other))
    pairs = np.unique((other - at + (1 << 30) << 32) + at)
    at, other = pairs & 0xFFFFFFFF, (pairs >> 32) - (1 << 30) + (pairs & 0xFFFFFFFF)
    first = np.concatenate(([True], np.diff(pairs) != 1))
    place = np.arange(len(pairs))
    kept = ((place - np.maximum.accumulate(np.where(first, place, 0))) % k == 0) | np.append(first[1:], True)
    return list(zip(at[kept].tolist(), other[kept].tolist(), strict=True))


def chain(matches: list[tuple[int, int]], k: int) -> list[tuple[int, int, int, int]]:
    """Splits matched seeds into collinear chains ``start, end, other_start, other_end`` (ends exclusive).

    A chain rises on both sides. It scores ``k`` for each seed less ``GAP_COST`` for each word skipped
    on either side, which a seed subtracts by its own position; the best earlier chain to extend is
    thus the prefix maximum of a Fenwick tree over positions on the other side.
    """
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))
    ranks = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    best, before = [], []
    for i, (x, y) in enumerate(matches):
        top, rank = (float("-inf"), -1), ranks[y] - 1
        while rank:
            top = max(top, tree[rank])
            rank &= rank - 1
        gained = top[0] - GAP_COST * (x + y)
        best.append(k + max(gained, 0.0))
        before.append(top[1] if gained > 0 else -1)
        entry, rank = (best[i] + GAP_COST * (x + y), i), ranks[y]
        while rank < len(tree):
            tree[rank] = max(tree[rank], entry)
            rank += rank & -rank
    used, chains = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=lambda j: -best[j]):
        first = last = i
        if used[i]:
            continue
        while True:
            used[first] = True
            if before[first] < 0 or used[before[first]]:
                break
            first = before[first]
        (x, y), (u, v) = matches[first], matches[last]
        chains.append((x, u + k, y, v + k))
    return chains


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a bit for each word of ``a`` at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words agree from the first on; a changed word counts if the three after it agree."""
    n, most = 0, min(len(a), len(b))
    while n < most:
        if a[n] == b[n]:
            n += 1
        elif n + 4 <= most and np.array_equal(a[n + 1:n + 4], b[n + 1:n + 4]):
            n += 4
        else:
            break
    return n


def align(a: np.ndarray, b: np.ndarray, inner: tuple[int, int, int, int]) -> tuple[int, int, int, int, float]:
    """Extends a chain over ``a`` and ``b`` at both ends, and gives the share of words in common."""
    start, end, other_start, other_end = inner
    back, on = _agreeing(a[:start][::-1], b[:other_start][::-1]), _agreeing(a[end:], b[other_end:])
    start, end, other_start, other_end = start - back, end + on, other_start - back, other_end + on
    x, y = a[start:end], b[other_start:other_end]
    same = len(x) if np.array_equal(x, y) else common_words(x.tolist(), y.tolist())
    return start, end, other_start, other_end, same / max(len(x), len(y), 1)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                    similarity: float = 0.8, k: int = 5) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with another one.

    Returns ``id_col, start, end, other_id, other_start, other_end, similarity``: positions count the
    text's words (runs of letters and digits), ends are exclusive, and the similarity is the share of
    words the two passages have in common in the same order. Every row comes in both directions.

    Seeds are all runs of ``k`` words. A seed links all documents that hold it if they are at most 8. Of more
    holders, all pairs are compared, and linked if two seeds they share lie far enough apart for a passage. Where a common seed lies in a run of ``min_words`` words that are all shared, the
    whole run is a seed too, so every exact passage is found however common its parts are. Links of
    two documents are chained, and chains aligned word by word. Of documents with the same words only
    the first is searched, and each other one shares its whole text with that one. An exact passage in more than 8
    documents links each to the first, which stands for them; edited ones link each pair of different texts.

    Rows with a null id or text share nothing, of rows with equal ids one text counts, always the same, and
    repetition within one document doesn't count. Words are compared by 16-bit hashes.
    """
    use(docs.sparkSession)
    slices = saved(word_slices(docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("body"))), "words")
    each = slices.select("slice", F.posexplode(F.arrays_zip("docs", "digests", "sizes")).alias("place", "d")).select(
        F.col("d.docs").alias("doc"), F.struct(F.col("d.digests").alias("digest"), "slice", "place", F.col("d.sizes").alias("size")).alias("t"))
    once = saved(each.groupBy("doc").agg(F.min("t").alias("t")).select("doc", "t.*"), "texts")
    firsts = saved(once.groupBy("digest").agg(F.min(F.struct("doc", "slice", "place")).alias("f")).select("digest", "f.*"), "first-texts")
    copies = once.where(F.col("size") >= min_words).join(firsts.select("digest", F.col("doc").alias("other")), "digest").where("doc != other")
    words = slices.select("slice", "docs", "sizes", "codes").join(
        firsts.groupBy("slice").agg(F.collect_list("place").alias("kept")), "slice")
    total = once.agg(F.sum("size")).first()[0] or 0
    key_bits = min(40 + max(total // RANGE, 1).bit_length(), 62)

    def own_seeds(row, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, codes = np.asarray(row.sizes), unpacked(row.codes, np.uint16)
        at, keys = slice_seeds(codes, sizes, length, min_words, key_bits)
        kept = np.zeros(len(sizes), bool)
        kept[np.asarray(row.kept)] = True
        kept = np.repeat(kept, sizes)[at]
        return sizes, at[kept], keys[kept]

    def short_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes, at, keys = own_seeds(row, k)
                yield blocks(row.slice, at, keys, sizes)

    def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes, at, keys = own_seeds(row, k)
                own, _, _, common = matches(row.found, at, keys)
                met, often = (np.zeros(sizes.sum() + 1, np.int64) for _ in range(2))
                met[own + 1], often[own[common] + 1] = 1, 1
                met, often = np.cumsum(met), np.cumsum(often)
                _, at, keys = own_seeds(row, min_words)
                last = at + min_words - k + 1
                full = (met[last] - met[at] == min_words - k + 1) & (often[last] > often[at])
                yield blocks(row.slice, at[full], keys[full], sizes)

    linked = saved(words.join(shared_seeds(words.mapInPandas(short_blocks, BLOCKS)), "slice"), "shared-seeds")
    whole = saved(shared_seeds(linked.mapInPandas(whole_blocks, BLOCKS)).withColumnRenamed("found", "runs"), "shared-runs")
    margin = 3 * k  # words at either end of a passage that may hold no seed
    found_in = linked.join(whole, "slice", "left")

    def common_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes, at, keys = own_seeds(row, k)
                starts = np.concatenate(([0], np.cumsum(sizes)))
                own, _, _, common = matches(row.found, at, keys)
                run, other, place, _ = matches(row.runs, *own_seeds(row, min_words)[1:])
                known = run[(other != row.slice) | (place >> 32 < np.searchsorted(starts, run, "right") - 1)]
                key_at = np.zeros(starts[-1], np.uint64)
                key_at[at] = keys
                seeds = np.unique(own)
                seeds = seeds[near_common(starts, seeds, own[common], min_words, k)]
                if len(seeds):
                    doc = np.searchsorted(starts, seeds, "right") - 1
                    places = (doc << 32) + (seeds - starts[doc] << 1) + outside_runs(seeds, known, min_words, k)
                    yield pd.DataFrame([(row.slice, packed(key_at[seeds]), packed(places.astype(np.uint64)))],
                                       columns=["slice", "keys", "places"])

    spread = max(min_words - 2 * margin - k, 1)
    links = common_links(saved(found_in.drop("docs").mapInPandas(common_seeds, SEEDS), "common-seeds"), total, spread, int(k / GAP_COST))

    def chain_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                sizes, codes = np.asarray(row.sizes), unpacked(row.codes, np.uint16)
                starts = np.concatenate(([0], np.cumsum(sizes)))
                found = [matches(f, *own_seeds(row, n)[1:])[:3] for f, n in ((row.found, k), (row.runs, min_words))]
                for f in row.links if row.links is not None else []:
                    mine = unpacked(f["own"]).astype(np.int64)
                    found.append((starts[mine >> 32] + (mine & 0xFFFFFFFF), *(unpacked(f[x]).astype(np.int64) for x in ("others", "places"))))
                is_whole = np.repeat([0, 1] + [0] * (len(found) - 2), [len(f[0]) for f in found])
                own, other, place = map(np.concatenate, zip(*found, strict=True))
                doc = np.searchsorted(starts, own, "right") - 1
                later = (other != row.slice) | (place >> 32 < doc)
                own, other, place, doc, is_whole = (x[later] for x in (own, other, place, doc, is_whole))
                order = np.lexsort((own, place >> 32, other, doc))
                own, other, place, doc, is_whole = (x[order] for x in (own, other, place, doc, is_whole))
                at = own - starts[doc]
                packed_matches = (at << 32) + ((place & 0xFFFFFFFF) << 1) + is_whole
                whole_in = np.concatenate(([0], np.cumsum(is_whole)))
                rows = []
                for a, b in runs(doc, other, place >> 32):
                    if at[b - 1] - at[a] + k + 2 * margin < min_words and whole_in[a] == whole_in[b]:
                        continue
                    text = codes[starts[doc[a]]:starts[doc[a] + 1]]
                    for start, end, other_start, other_end in chain(thinned(packed_matches[a:b], k, min_words), k):
                        if end - start + 2 * margin >= min_words:
                            low = max(start - margin, 0)
                            rows.append((row.docs[doc[a]], other[a], place[a] >> 32, start, end, other_start, other_end, low,
                                         text[low:end + margin].tobytes()))
                yield pd.DataFrame(rows, columns=["doc", "slice", "place", "start", "end", "other_start", "other_end", "low", "codes"])

    chained = saved(found_in.join(links, "slice", "left").mapInPandas(
        chain_rows, "doc long, slice long, place int, start int, end int, other_start int, other_end int, low int, codes binary"), "chains")
    found = _aligned(slices, chained, margin, min_words, similarity)
    size = F.col("size")
    found = found.union(copies.select("doc", F.lit(0), size, "other", F.lit(0), size, F.lit(1.0)))
    found = saved(found, "passages")
    return found.union(found.select("other", "other_start", "other_end", "doc", "start", "end", "similarity")).select(
        F.col("doc").alias(id_col), "start", "end", F.col("other").alias("other_id"), "other_start", "other_end", "similarity")


def _aligned(slices: DataFrame, chained: DataFrame, margin: int, min_words: int, similarity: float) -> DataFrame:
    """Aligns every chain over its words and ``margin`` more on each side.

    A chain carries its own side's words and fetches the other's from that document's text.
    """
    def text_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, ends = unpacked(row.codes, np.uint16), np.cumsum(row.sizes)
                yield pd.DataFrame([(row.slice, p, row.docs[p], codes[ends[p] - row.sizes[p]:ends[p]].tobytes()) for p in row.wanted],
                                   columns=["slice", "place", "other", "other_codes"])

    wanted = chained.groupBy("slice").agg(F.collect_set("place").alias("wanted"))
    texts = slices.select("slice", "docs", "sizes", "codes").join(wanted, "slice").mapInPandas(
        text_rows, "slice long, place int, other long, other_codes binary")
    other_low = F.greatest(F.col("other_start") - margin, F.lit(0))
    pairs = chained.join(texts, ["slice", "place"]).withColumn("other_low", other_low).withColumn(
        "other_codes", F.expr(f"substring(other_codes, 2 * other_low + 1, 2 * (other_end + {margin} - other_low))"))

    @F.pandas_udf("start int, end int, other_start int, other_end int, similarity double")
    def aligned(starts: pd.Series, ends: pd.Series, other_starts: pd.Series, other_ends: pd.Series,
                lows: pd.Series, other_lows: pd.Series, codes: pd.Series, other_codes: pd.Series) -> pd.DataFrame:
        rows = []
        for start, end, other_start, other_end, a, b, x, y in zip(
                starts, ends, other_starts, other_ends, lows, other_lows, codes, other_codes, strict=True):
            got = align(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16), (start - a, end - a, other_start - b, other_end - b))
            rows.append((got[0] + a, got[1] + a, got[2] + b, got[3] + b, got[4]))
        return pd.DataFrame(rows, columns=["start", "end", "other_start", "other_end", "similarity"])

    found = pairs.select("doc", "other", aligned("start", "end", "other_start", "other_end", "low", "other_low", "codes", "other_codes").alias(
        "p")).select("doc", "p.start", "p.end", "other", "p.other_start", "p.other_end", "p.similarity")
    return found.where((F.col("end") - F.col("start") >= min_words) & (F.col("similarity") >= similarity)).distinct()
