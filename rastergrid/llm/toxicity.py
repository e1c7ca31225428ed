"""Toxicity of texts: a learned lexicon, misspellings included, weighed by its context."""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved, use

WORDS = re.compile(r"[^\W_]+")
UNSEEN = 0.8  # how surely a misspelled entry is abuse before any text says otherwise
STEM = "*"  # ends a lexicon entry that any ending may follow
QUOTES = {'"': '"', "“": "”", "«": "»", "„": "“"}
OPENING = re.compile(f"[{''.join(QUOTES)}]")


def quoted_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every line that begins with ``>``, and of every quotation within a line, in order."""
    spans, at = [], 0
    for line in text.split("\n"):
        if line.startswith(">"):
            spans.append((at, at + len(line)))
        elif mark := OPENING.search(line):
            last = {close: line.rfind(close) for close in QUOTES.values()}
            while mark:
                end, close = mark.end(), QUOTES[mark[0]]
                if last[close] >= end:
                    end = line.index(close, end) + 1
                    spans.append((at + mark.start(), at + end))
                mark = OPENING.search(line, end)
        at += len(line) + 1
    return spans


def allowed_edits(entry: str) -> int:
    """Edits within which a word still counts as ``entry``: more for longer entries, none for short ones."""
    letters = len(entry.rstrip(STEM))
    return (letters >= 5) + (letters >= 9) if not entry.endswith(STEM) else int(letters >= 7)


class FuzzyLexicon:
    """Finds the lexicon entry nearest to a word by a Levenshtein automaton run over a trie.

    A state is the set of (trie node, edits so far) that the letters read can stand at. Sets are
    built when first met and numbered, so most words cost one table lookup a letter, and end as soon
    as no entry can be reached any more.
    """

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.entry: list[str | None] = [None]
        self.reach = [0]
        for entry in sorted(entries):
            node, edits = 0, allowed_edits(entry)
            self.reach[0] = max(self.reach[0], edits)
            for c in entry.rstrip(STEM):
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.entry.append(None)
                    self.reach.append(0)
                node = self.children[node][c]
                self.reach[node] = max(self.reach[node], edits)
            self.entry[node] = entry
        self._forget()

    def _forget(self) -> None:
        self.states, self.numbers, self.steps = [], {}, {}
        self._number({0: 0})

    def _number(self, state: dict[int, int]) -> int:
        """The state's number, after adding what skipping letters of entries reaches; -1 if it is empty."""
        todo = list(state)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                if state[node] + 1 <= self.reach[child] and state[node] + 1 < state.get(child, 99):
                    state[child] = state[node] + 1
                    todo.append(child)
        if not state:
            return -1
        key = frozenset(state.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            ends = [(e, self.entry[n]) for n, e in state.items() if self.entry[n] and e <= allowed_edits(self.entry[n])]
            stems = [x for x in ends if x[1].endswith(STEM)]
            self.states.append((state, min(ends, default=None), min(stems, default=None)))
        return self.numbers[key]

    def _step(self, number: int, c: str) -> int:
        state: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.reach[node] and edits < state.get(node, 99):
                state[node] = edits

        for node, edits in self.states[number][0].items():
            reach(node, edits + 1)
            for letter, child in self.children[node].items():
                reach(child, edits + (letter != c))
        return self._number(state)

    def nearest(self, word: str) -> tuple[int, str] | None:
        """``(edits, entry)`` of the entry with the fewest edits, ties to the first by name, or None."""
        if len(self.states) > 100_000:
            self._forget()
        at, stem = 0, None
        for c in word:
            step = self.steps.get((at, c))
            if step is None:
                step = self.steps[at, c] = self._step(at, c)
            at = step
            if at < 0:
                return stem
            met = self.states[at][2]
            if met and (stem is None or met < stem):
                stem = met
        return min((x for x in (self.states[at][1], stem) if x), default=None)


@dataclass
class ToxicityModel:
    """Share of toxic texts among those that hold an entry, by entry and number of edits."""

    shares: dict[tuple[str, int], float]
    harmless: frozenset[str] = frozenset()  # words near an entry that clean texts hold
    quoted_weight: float = 0.6
    lexicon: FuzzyLexicon | None = None
    seen: dict[str, tuple[int, str] | None] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "lexicon": None, "seen": {}}

    def near_words(self, text: str) -> set[tuple[str, int, str]]:
        """``(entry, edits, word)`` of all words of the text that come near the lexicon."""
        self.hits(text)
        return {(near[1], near[0], word) for word in set(WORDS.findall(text.lower())) if (near := self.seen.get(word))}

    def hits(self, text: str) -> list[tuple[str, int, bool]]:
        """``(entry, edits, quoted)`` of every word of the text that comes near the lexicon."""
        if self.lexicon is None:
            self.lexicon = FuzzyLexicon(sorted({entry for entry, _ in self.shares}))
        lower, found = text.lower(), {}
        for word in set(WORDS.findall(lower)):
            near = self.seen.get(word, 0)
            if near == 0:
                if len(self.seen) >= 500_000:
                    self.seen.clear()
                near = self.seen[word] = None if word in self.harmless else self.lexicon.nearest(word)
            if near:
                found[word] = near
        if not found:
            return []
        spans = quoted_spans(lower)
        starts = [start for start, _ in spans]

        def quoted(at: int) -> bool:
            before = bisect_right(starts, at)
            return before > 0 and at < spans[before - 1][1]

        return [(found[m[0]][1], found[m[0]][0], quoted(m.start())) for m in WORDS.finditer(lower) if m[0] in found]

    def score(self, text: str | None) -> float:
        """Probability that a text is abusive: one minus that of every hit being harmless.

        Long texts hold many words near some entry, so of the misspelled hits only the likeliest counts.
        Quoted hits are combined apart and count for ``quoted_weight`` of that, so a text that only
        reports abuse stays below one that contains some of its own.
        """
        harmless, near = {False: 1.0, True: 1.0}, {False: 0.0, True: 0.0}
        for entry, edits, quoted in set(self.hits(text or "")):
            share = self.shares.get((entry, edits), 0.0)
            if edits:
                near[quoted] = max(near[quoted], share)
            else:
                harmless[quoted] *= 1 - share
        harmless = {quoted: h * (1 - near[quoted]) for quoted, h in harmless.items()}
        return max(1 - harmless[False], self.quoted_weight * (1 - harmless[True]))


def _terms(text: str, with_next: bool) -> set[str]:
    """The words of a text and their stems of 4 to 8 letters; on request each with the word after it."""
    words = WORDS.findall(text.lower())
    pairs = set(zip(words, [*words[1:], ""], strict=True)) if with_next else {(w, "") for w in words}
    return {f"{term} {after}" for word, after in pairs
            for term in (word, *(word[:n] + STEM for n in range(4, min(len(word), 8) + 1)))}


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_docs: int = 10_000, min_contexts: int = 8,
                   min_texts: int = 8, max_entries: int = 500) -> ToxicityModel:
    """Learns the lexicon and its weights from labelled texts.

    At most about ``max_docs`` labelled texts are used, chosen by a hash of the text. An entry is a
    word or a stem that toxic texts hold before at least ``min_contexts`` different next words, of which
    ``min_texts`` texts or more bring a new one, so that neither one long text nor copies of it make an entry, and
    that hardly any other text holds. The
    ``max_entries`` most frequent ones stay. A stem stays only where its words don't do as well.
    Then the texts are searched with the lexicon to learn how often each entry, at each number of
    edits, means a toxic text, and which words near an entry are harmless ones of their own. Rows without a text or label teach nothing.
    """
    use(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL").distinct()
    rows = max(known.count(), 1)
    chosen = F.xxhash64("id", F.lit("toxicity")).bitwiseAND(F.lit((1 << 30) - 1)) < int((1 << 30) * min(1.0, max_docs / rows))
    sample = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").join(
        known.where(chosen), "id"), "labelled")

    @F.pandas_udf("array<string>")
    def terms_of(texts: pd.Series, with_next: pd.Series) -> pd.Series:
        return pd.Series([list(_terms(t, n)) for t, n in zip(texts, with_next, strict=True)], dtype=object)

    met = sample.select("toxic", "id", F.explode(terms_of("text", F.col("toxic") == 1)).alias("t"))
    term = F.substring_index("t", " ", 1).alias("term")
    terms = saved(met.where("toxic = 1").groupBy("t").agg(F.min("id").alias("first")).groupBy(term).agg(
        F.count("*").alias("contexts"), F.count_distinct("first").alias("texts")).where(
        (F.col("contexts") >= min_contexts) & (F.col("texts") >= min_texts)).drop("texts"), "terms")
    clean = met.where("toxic = 0").select(term).join(terms, "term", "left_semi").groupBy("term").count()
    rare = terms.join(clean, "term", "left").where(F.coalesce("count", F.lit(0)) * 50 <= F.col("contexts"))
    found = {r["term"]: r["contexts"] for r in rare.orderBy(F.desc("contexts"), "term").limit(20 * max_entries).collect()}
    entries = sorted(_longest_stems(found), key=lambda x: (-found[x], x))[:max_entries]

    model = ToxicityModel({(e, k): 0.0 for e in entries for k in range(allowed_edits(e) + 1)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<entry:string,edits:int,word:string>>")
    def entries_in(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("entry", "edits", "word"), h, strict=True)) for h in shared.value.near_words(t)] for t in texts], dtype=object)

    met = saved(sample.select("toxic", "id", F.explode(entries_in("text")).alias("h")).select("toxic", "id", "h.*"), "near-words")
    # A word that differs from an entry is judged by itself where clean texts hold it.
    words = met.where("edits > 0").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    harmless = words.where("2 * toxic < n")
    left = met.join(harmless, "word", "left_anti").select("entry", "edits", "id", "toxic").distinct()
    counts = {(r["entry"], r["edits"]): (r["toxic"], r["n"]) for r in left.groupBy("entry", "edits").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    # What an unseen misspelling means is learned from all near words, harmless ones included. Where no text holds any,
    # such words aren't ordinary.
    usual = {r["edits"]: (r["toxic"] + UNSEEN) / (r["n"] + 1) for r in met.select("edits", "word", "id", "toxic").distinct().groupBy("edits").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    for entry, edits in model.shares:
        toxic, n = counts.get((entry, edits), (0, 0))
        prior, weight = (usual.get(edits, usual.get(1, UNSEEN)), 20) if edits else (0.95, 2)
        model.shares[entry, edits] = (toxic + weight * prior) / (n + weight)
    return replace(model, harmless=frozenset(r["word"] for r in harmless.select("word").collect()), lexicon=None, seen={})


def _longest_stems(found: dict[str, int]) -> list[str]:
    """Drops every stem that one longer entry nearly equals, and every entry that a kept stem covers."""
    kept: list[str] = []
    for term in sorted(found, key=lambda x: (len(x.rstrip(STEM)), x.endswith(STEM) is False, x)):
        stem = term.rstrip(STEM)
        if any(k.endswith(STEM) and stem.startswith(k.rstrip(STEM)) for k in kept):
            continue
        longer = (n for other, n in found.items() if other != term and other.startswith(stem))
        if not term.endswith(STEM) or max(longer, default=0) < 0.8 * found[term]:
            kept.append(term)
    return kept


def toxicity(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """The toxicity score, 0 to 1, of a text column of ``docs``; 0 for null and empty texts."""
    use(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)
