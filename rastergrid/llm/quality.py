"""Quality of texts by a vote of their nearest labelled neighbours in a latent-semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved, use

TERMS = 1024
#: Class of each byte of UTF-8: 1 lower-case and other letters, 2 capitals, 3 digits, 4 space, 5 line
#: end; every other ASCII sign is a class of its own.
_CLASS = np.arange(256, dtype=np.uint8) + np.uint8(6)
_CLASS[97:123] = _CLASS[128:] = 1
_CLASS[65:91], _CLASS[48:58], _CLASS[32], _CLASS[10] = 2, 3, 4, 5


def _term(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """The number below ``TERMS`` of each triple of small codes."""
    mixed = first * np.uint32(2654435761) + second * np.uint32(2246822519) + third * np.uint32(3266489917)
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(TERMS)


def style(text: str | None) -> np.ndarray:
    """Unit vector of a text's style terms, whatever its language; all zero for an empty text.

    Terms are the runs of equal byte classes, three at a time, with their lengths up to 3, and how
    many words ago each word came last, which tells repetition from prose.
    """
    text = text or ""
    kinds = _CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    if not len(kinds):
        return np.zeros(TERMS, np.float32)
    starts = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1))
    lengths = np.minimum(np.diff(starts, append=len(kinds)), 3).astype(np.uint32)
    runs = np.concatenate((np.zeros(2, np.uint32), kinds[starts] * np.uint32(4) + lengths))
    counts = np.bincount(_term(runs[:-2], runs[1:-1], runs[2:]), minlength=TERMS)
    words = text.split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    order = np.argsort(hashes, kind="stable")
    gaps = np.diff(order)[np.diff(hashes[order]) == 0]
    if len(gaps):
        ago = np.log2(gaps).astype(np.uint32)
        counts += np.bincount(_term(np.full_like(ago, 9999), ago, ago), minlength=TERMS)
    return np.sqrt(counts / counts.sum(), dtype=np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Labelled texts as unit vectors in a latent-semantic space, and the projection into it."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15
    sharpness: float = 8.0

    def scores(self, texts) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by a power of the cosine."""
        if not len(self.labels):
            return np.zeros(len(texts))
        parts = []
        for at in range(0, len(texts), 256):
            block = np.array([style(t) for t in texts[at:at + 256]])
            cosines = _unit(block @ self.projection) @ self.vectors.T
            k = min(self.neighbours, len(self.labels))
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(cosines, near, 1), 1e-3).astype(float) ** self.sharpness
            votes = (weights * self.labels[near]).sum(1) / weights.sum(1)
            parts.append(np.where(block.any(1), votes, self.labels.mean()))
        return np.clip(np.concatenate(parts), 0, 1) if parts else np.zeros(0)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_docs: int = 6_000, dimensions: int = 64) -> QualityModel:
    """Places labelled texts in a latent-semantic space.

    At most about ``max_docs`` labelled texts, chosen by a hash of their id, become vectors of style
    terms on the executors. The driver weighs the terms by their rarity and keeps the
    ``dimensions`` strongest axes of the term-by-text matrix. Rows without a text or label teach
    nothing; without any, every score is 0.
    """
    use(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id IS NOT NULL AND label IS NOT NULL").distinct()
    rows = max(known.count(), 1)
    chosen = F.xxhash64("id", F.lit("quality")).bitwiseAND(F.lit((1 << 30) - 1)) < int((1 << 30) * min(1.0, max_docs / rows))

    @F.pandas_udf("binary")
    def styles(texts: pd.Series) -> pd.Series:
        return pd.Series([style(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    sample = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").join(
        known.where(chosen), "id").select("id", "label", styles("text").alias("style")), "styles")
    found = [(r["label"], r["style"]) for r in sample.orderBy("id").toLocalIterator()]
    matrix = np.array([np.frombuffer(x, np.float16) for _, x in found], np.float32).reshape(-1, TERMS)
    rarity = np.log((1 + len(matrix)) / (1 + (matrix > 0).sum(0))) + 0.1
    matrix = _unit(matrix * rarity)
    axes = np.linalg.eigh(matrix.T @ matrix)[1][:, -dimensions:]
    projection = (rarity[:, None] * axes).astype(np.float32)
    return QualityModel(projection, _unit(matrix @ axes).astype(np.float32), np.array([y for y, _ in found], float))


def quality(text: Column, model: QualityModel, docs: DataFrame) -> Column:
    """The quality score, 0 to 1, of a text column of ``docs``.

    The labelled vectors are broadcast and every text is compared with all of them, in blocks. Null
    and empty texts get the labelled texts' mean.
    """
    use(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.tolist()), dtype="float64")

    return score(text)
