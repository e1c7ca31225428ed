"""A training corpus from raw documents: five stages, each working on what the one before kept.

Every stage takes the session, the documents (with columns ``doc_id``, ``text`` and ``source``, and any
others) and the folder of the tables ``labels`` and ``benchmark``. Null and empty texts pass all stages
like clean documents, empty tables give empty tables, and all columns are kept as they are. Stages decide about
an id and its text together, so rows that share an id, or have none, are judged by their own texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastergrid.llm.decontamination import leaked_items
from rastergrid.llm.mixing import even_weights, mix_sources
from rastergrid.llm.secrets import redact
from rastergrid.llm.simhash import near_duplicates
from rastergrid.llm.storage import saved
from rastergrid.llm.toxicity import learn_toxicity, toxicity
from rastergrid.sources.tables import read_table

KEY = "_document_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents with a toxicity of 0.7 or more, as learned from the labels."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(docs["text"], model, docs) < 0.7)


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key of their id and text; ids come first in its order, and no id last."""
    return docs.withColumn(KEY, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, that of the smallest id."""
    keyed = _keyed(docs)
    kept = near_duplicates(keyed, id_col=KEY).where(F.col(KEY) == F.col("component_id")).select(KEY).distinct()
    return keyed.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that contain a benchmark item."""
    keyed = _keyed(docs)
    leaks = leaked_items(keyed, read_table(spark, sf_dir, "benchmark"), id_col=KEY)
    return keyed.join(leaks.select(KEY).distinct(), KEY, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets within the texts; ``n_chars``, where there is one, follows the new text."""
    masked = docs.withColumn("text", redact(spark, docs["text"]))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and shuffles the documents so that large sources give way to small ones."""
    return mix_sources(docs, even_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
