"""Connected components over link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastergrid.session import saved


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected link table, as ``node, component`` (smallest node).

    Alternates the large-star and small-star steps: each points a node's neighbours to the smallest
    node seen, which halves the depth of the graph, so the number of passes grows with its
    logarithm. Every step is a partially aggregated minimum and a join. Only a count and a checksum
    reach the caller to detect the fixed point. Links with a null end and loops are ignored; nodes
    without links to others do not appear.
    """
    a, b = F.col(left), F.col(right)
    edges = saved(
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = saved(small.union(least).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select("v").distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("v", "v"))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
