"""Mixing sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved

UNIT_BITS = 52


def even_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """Target weights ``source, weight`` in proportion to a power of each source's number of documents.

    A power below 1 evens out the sources: the largest give way to the small ones.
    """
    return docs.groupBy(F.col(source_col).alias("source")).count().select("source", F.pow("count", F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", total: int | None = None, seed: int = 17, copy_col: str = "copy") -> DataFrame:
    """Repeats documents so that each source's expected share equals its weight, in random order.

    ``weights`` holds ``source, weight``. A source's repetition rate is its share of ``total``
    documents (by default as many as there are) over the documents it has. Each document's number of
    copies inverts the Poisson distribution with that mean at a number hashed from the seed, its id
    and its text, so that a rerun, or a task that runs again, draws the same. The result has the
    columns of ``docs`` and ``copy_col``, counted from 1, which replaces a column of that name; its
    rows are spread over all partitions by a hash and sorted by it.

    Null is a source like any other. Sources without a positive weight are left out. Repeated rows
    draw the same number.
    """
    rates = _rates(docs, weights, source_col, docs.count() if total is None else total)
    copies = saved(_cumulative(rates), "rates")
    keys = [F.col("row")[id_col], F.col("row")[text_col]]
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - UNIT_BITS).cast("double") / float(1 << UNIT_BITS)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != copy_col)).alias("row"))
    drawn = rows.join(copies, F.col("row")[source_col].eqNullSafe(F.col("rated_source"))).select(
        "row", F.transform(F.array(uniform), lambda u: F.size(F.filter("cumulative", lambda p: p <= u)))[0].alias("n"))
    repeated = drawn.where("n > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"))
    placed = repeated.withColumn("place", F.xxhash64(F.lit(seed + 1), *keys, F.col("k")))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*", F.col("k").alias(copy_col))


def _rates(docs: DataFrame, weights: DataFrame, source_col: str, total: int) -> DataFrame:
    """The mean number of copies of each source's documents."""
    target = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    counts = docs.groupBy(F.col(source_col).alias("rated_source")).count()
    present = target.join(counts, F.col("source").eqNullSafe(F.col("rated_source")))
    whole = present.agg(F.sum("weight")).first()[0] or 1.0
    return present.select("rated_source", (F.col("weight") / whole * total / F.col("count")).alias("mean"))


def _cumulative(rates: DataFrame) -> DataFrame:
    """For each source the Poisson distribution's cumulative probabilities of 0, 1, 2... copies.

    They go far enough for the rest to be below the resolution of the draws. Terms are built as
    logarithms, since those of large means are too small for doubles.
    """
    last = F.ceil(F.col("mean") + 12 * F.sqrt("mean") + 20)
    by_count = Window.partitionBy("rated_source", "mean").orderBy("k")
    terms = rates.select("rated_source", "mean", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("k"))
    logs = terms.withColumn("log", F.sum(F.when(F.col("k") == 0, -F.col("mean")).otherwise(F.log(F.col("mean") / F.col("k")))).over(by_count))
    sums = logs.withColumn("sum", F.sum(F.exp("log")).over(by_count))
    return sums.groupBy("rated_source").agg(F.sort_array(F.collect_list("sum")).alias("cumulative"))
