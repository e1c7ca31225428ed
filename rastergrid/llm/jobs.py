"""The operators applied to a folder of tables, each a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rastergrid.llm.decontamination import leaked_items
from rastergrid.llm.language import identify_languages, learn_languages
from rastergrid.llm.mixing import even_weights, mix_sources
from rastergrid.llm.neighbours import nearest_by_product
from rastergrid.llm.passages import shared_passages
from rastergrid.llm.quality import learn_quality, quality
from rastergrid.llm.secrets import BASE_KINDS, find_secrets
from rastergrid.llm.simhash import near_duplicates
from rastergrid.llm.storage import by_hash
from rastergrid.llm.tokens import token_files
from rastergrid.llm.toxicity import learn_toxicity, toxicity
from rastergrid.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that two documents share, small edits included."""
    return shared_passages(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document holds, where they are, and a digest of the pattern matches."""
    found = find_secrets(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = by_hash(F.col("doc_id"), 4) == 2
    return identify_languages(docs, learn_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product with every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _scored(docs: DataFrame, held_out: Column, score: Column, least: float) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of two thirds of the documents."""
    docs, held_out = read_table(spark, folder, "documents"), by_hash(F.col("doc_id"), 3) == 1
    model = learn_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return _scored(docs, held_out, toxicity(F.col("text"), model, docs), 0.7)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learned from the labels of four fifths of the documents."""
    docs, held_out = read_table(spark, folder, "documents"), by_hash(F.col("doc_id"), 5) == 0
    model = learn_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return _scored(docs, held_out, quality(F.col("text"), model, docs), 0.3)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """As many documents as there are, with the shares of large sources reduced, in random order."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, even_weights(docs))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids begin in the corpus, their number and checksum, read from token files."""
    return token_files(read_table(spark, folder, "documents"), end_id=2).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
