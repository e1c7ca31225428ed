"""Periodic runs against a search of every period, on texts made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rastergrid.llm import periods
from rastergrid.llm.periods import periodic_runs, text_runs


def all_runs(words, least_length, least_exponent):
    """Every maximal stretch for every period, kept under its smallest one."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items() if n >= max(least_length, least_exponent * q))


def without_returns(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("least_length, least_exponent, words_at_once", [(6, 4, 1 << 18), (2, 2, 1 << 18), (2, 2, 50)])
def test_runs_are_all_that_a_full_search_finds(monkeypatch, least_length, least_exponent, words_at_once):
    monkeypatch.setattr(periods, "WORDS_AT_ONCE", words_at_once)
    rng = random.Random(1)
    texts = [None, "", " \t\n"]
    for _ in range(600):
        words = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.choice([1, 2, 5, 20, 60]))
        if rng.random() < 0.5:
            words = words[:3] + (words[:rng.randint(1, 9)] * 40)[:rng.randint(1, 60)] + words[:4]
        texts.append(rng.choice(["", " "]) + "\n ".join(words))
    for text, got in zip(texts, text_runs(pa.array(texts), least_length, least_exponent).to_pylist(), strict=True):
        words = (text or "").split()
        want = all_runs(words, least_length, least_exponent)
        assert [tuple(r.values()) for r in got["runs"]] == want
        assert got["collapsed"] == (None if text is None else without_returns(words, want))


def test_runs_of_a_table(spark):
    # A very long periodic text, a repeated row, a null id, other white space than ASCII, and clashing columns.
    long = "x y z " * 30_000
    rows = [(1, "a b a b a b a b c"), (1, "a b a b a b a b c"), (2, long), (None, "no no no no no no"), (3, "u\u00a0v " * 6), (4, None)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, runs string, start int")
    got = docs.select("doc_id", periodic_runs(spark, F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (1, [(0, 8, 2)], "a b c"), (1, [(0, 8, 2)], "a b c"), (2, [(0, 90_000, 3)], "x y z"), (None, [(0, 6, 1)], "no"),
        (3, [(0, 6, 1)], "u\u00a0v"), (4, [], None)]
    assert docs.limit(0).select(periodic_runs(spark, F.col("text"))).count() == 0
