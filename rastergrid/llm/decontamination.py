"""Benchmark items hidden in documents, found by MinHash sketches and exact shingle containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved


def shingle_hashes(text: Column, words: int) -> Column:
    """Hashes of a text's word shingles in order: runs of letters and digits, in lower case.

    A text of fewer words gives an empty array; a null text gives null.
    """
    split = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    hashed = F.transform(split, lambda w: F.xxhash64(w))
    # The outer transform names the array of word hashes, so that it is computed once for each text.
    return F.transform(F.array(hashed), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (words - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, words)))))[0]


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", words: int = 5,
                 containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``containment`` of the shingles.

    Returns ``id_col, item_id_col, shared, shingles, containment``: distinct shingles of the item,
    how many the document holds, and their quotient; one row for each pair.

    Items are partitioned by their number of distinct shingles. Each size has its own MinHash
    sketch: the item's smallest hashes, one more than it may lack at the threshold. A document
    that holds enough of an item therefore holds part of its sketch, however long the document is,
    and the search finds every such pair. Documents of the pairs found are then read again to count
    all shared shingles.

    Items with equal ids count as one text. Rows with a null id or text, and items shorter than a
    shingle, match nothing; documents that repeat an id are taken together.
    """
    hashes = F.explode(shingle_hashes(F.col(item_text_col), words)).alias("shingle")
    wanted = items.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).alias("item"), hashes).distinct()
    sets = wanted.groupBy("item").agg(F.sort_array(F.collect_set("shingle")).alias("all"))
    lacking = F.floor(F.size("all") * F.lit(1 - containment) + F.lit(1e-9)).cast("int")
    sketched = saved(sets.select("item", F.size("all").alias("size"), F.slice("all", 1, lacking + 1).alias("sketch"), "all"), "items")
    sketches = saved(sketched.select("item", F.explode("sketch").alias("shingle")), "sketches")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))

    parts = texts.select("doc", F.explode(shingle_hashes(F.col("body"), words)).alias("shingle"))
    candidates = saved(parts.join(sketches, "shingle").select("doc", "item").distinct(), "candidates")

    again = texts.join(candidates.select("doc").distinct(), "doc", "left_semi").select(
        "doc", F.explode(shingle_hashes(F.col("body"), words)).alias("shingle"))
    contents = sketched.select("item", F.explode("all").alias("shingle"))
    shared = again.join(contents, "shingle").distinct().groupBy("doc", "item").agg(F.count("*").alias("shared"))
    share = F.col("shared") / F.col("size")
    return shared.join(candidates, ["doc", "item"], "left_semi").join(sketched.select("item", "size"), "item").where(
        share >= containment - 1e-9).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "shared", F.col("size").alias("shingles"),
        share.alias("containment"))
