"""Language of texts: log frequencies of known words, character n-grams for unseen ones."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved, use

WORDS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
MAX_EVIDENCE = 3  # of one word against a language, as a natural logarithm


@dataclass
class LanguageModel:
    """Per-language log frequencies: the row of each known word or n-gram in a table with a column per language."""

    languages: list[str]
    words: dict[str, int]
    word_logs: np.ndarray
    grams: dict[str, int]
    gram_logs: np.ndarray
    max_gram: int
    seen: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def word_score(self, word: str) -> np.ndarray:
        """How far the word's log frequency in each language lies below its best one.

        An unseen word's frequency is the mean over its letters of the longest known n-gram that
        starts there. The distance is bounded, so that a passage in a second language, with letters
        that the first one lacks, doesn't outweigh a longer text.
        """
        known = self.words.get(word)
        if known is not None:
            score = self.word_logs[known]
        else:
            padded, found = f" {word} ", []
            for i in range(len(padded) - 1):
                for end in range(min(i + self.max_gram, len(padded)), i, -1):
                    gram = self.grams.get(padded[i:end])
                    if gram is not None:
                        found.append(gram)
                        break
            score = self.gram_logs[found].sum(0) / (len(padded) - 1)
        return np.maximum(score - score.max(), -MAX_EVIDENCE)

    def _row(self, word: str) -> int:
        """The row of ``scores`` that holds the word's score, filled when the word is new."""
        row = self.seen.get(word)
        if row is None:
            row = self.seen[word] = len(self.seen)
            if row >= len(self.scores):
                larger = np.zeros((max(2 * row, 1024), len(self.languages)))
                larger[:row] = self.scores[:row] if row else 0
                self.scores = larger
            self.scores[row] = self.word_score(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the probability; ``und`` and 0 if there is none."""
        counts = Counter(WORDS.findall((text or "").lower()))
        if not self.languages or not any(c.isalpha() for word in counts for c in word):
            return UNKNOWN, 0.0
        if len(self.seen) >= 200_000:  # only between texts, whose words' rows must stay
            self.seen.clear()
        rows = np.fromiter(map(self._row, counts), np.int64, len(counts))
        scores = np.fromiter(counts.values(), float, len(counts)) @ self.scores[rows]
        share = np.exp(scores - scores.max())
        best = int(share.argmax())
        return self.languages[best], float(1 / share.sum())


def _log_shares(counts: dict[str, Counter], languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """The row of each key, and the smoothed log frequencies in each language."""
    keys = sorted(set().union(*counts.values()))
    table = np.array([[counts[x][k] for x in languages] for k in keys], float).reshape(len(keys), len(languages))
    totals = table.sum(0)
    table += 0.5 * totals / totals.max(initial=1)  # so that what is unseen is as unlikely in a language with little text
    return {k: i for i, k in enumerate(keys)}, np.log(table / table.sum(0))


def _split_budget(sizes: dict[str, int], budget: int) -> dict[str, int]:
    """Shares ``budget`` words out evenly; what languages with fewer words leave goes to the others."""
    shares = {}
    for i, lang in enumerate(sorted(sizes, key=lambda x: (sizes[x], x))):
        shares[lang] = min(sizes[lang], max(budget // (len(sizes) - i), 1))
        budget -= shares[lang]
    return shares


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_docs: int = 20_000,
                    max_words: int = 40_000, max_gram: int = 5) -> LanguageModel:
    """Fits the model to rows with a language, on a hashed sample of about ``max_docs`` of them.

    The sample's words are counted by Spark. The model keeps the most frequent words of each
    language, about ``max_words`` in all, which bounds what reaches the driver, and builds the n-grams
    of 1 to ``max_gram`` characters from them. Of equally frequent words a hash picks those that fit.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL")
    rows = labelled.select("lang").count()
    share = F.xxhash64("text", F.lit("language")).bitwiseAND(F.lit((1 << 30) - 1)) < int((1 << 30) * min(1.0, max_docs / max(rows, 1)))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0)))
    counts = saved(labelled.where(share).select("lang", words.alias("word")).groupBy("lang", "word").count(), "words")
    levels = counts.groupBy("lang", "count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).collect()
    sizes = Counter()
    for row in levels:
        sizes[row["lang"]] += row["n"]
    left, cuts = _split_budget(sizes, max_words), []
    for row in levels:
        lang, n = row["lang"], row["n"]
        if left[lang] > 0:
            cuts.append((lang, row["count"], (1 << 30) * min(left[lang], n) // n))
            left[lang] -= n
    kept = F.broadcast(docs.sparkSession.createDataFrame(cuts, "lang string, count long, part long"))
    chosen = F.xxhash64("word").bitwiseAND(F.lit((1 << 30) - 1)) < F.col("part")
    words_by, grams_by = defaultdict(Counter), defaultdict(Counter)
    for lang, word, n in counts.join(kept, ["lang", "count"]).where(chosen).select("lang", "word", "count").toLocalIterator():
        words_by[lang][word] = n
        padded = f" {word} "
        for size in range(1, max_gram + 1):
            for i in range(len(padded) - size + 1):
                grams_by[lang][padded[i:i + size]] += n
    languages = sorted(words_by)
    return LanguageModel(languages, *_log_shares(words_by, languages), *_log_shares(grams_by, languages), max_gram)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``id_col, lang_pred, score`` for each row of ``docs``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text is null or has no
    letter, or where nothing was learned. Ties go to the language that sorts first.
    """
    use(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.col(id_col).alias(id_col), predicted(F.col(text_col)).alias("p")).select(id_col, "p.*")
