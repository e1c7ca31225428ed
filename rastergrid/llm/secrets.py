"""Secrets in texts: known credential patterns, and random strings told by their token efficiency."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import pyarrow.fs as pafs
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rastergrid.llm.storage import use

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
SIGNS = re.compile(r"[^A-Za-z]+")
#: Share of the allowed characters per token for strings without a digit: bare letters, and letters
#: with signs between them, which are mostly paths and names.
LETTERS_RATIO, SIGNS_RATIO = 0.9, 0.7
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
#: What is known not to be a secret: decimal numbers, UUIDs, and hex digests of MD5, SHA-1 and SHA-2.
KNOWN = re.compile(
    r"[0-9_+/-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}")


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def find_spans(text: str | None, encoding: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple]:
    """All ``(kind, start, end)`` spans of one text, by start, then kind; ends are exclusive."""
    if not text:
        return []
    lower, spans = text.lower(), []
    if any(name in lower for name in ("passw", "secret", "token", "apikey", "api_key")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if max(map(len, text.split()), default=0) < 20:  # too short for what follows
        return [(BASE_KINDS[k], s, e) for s, k, e in spans]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    taken = list(spans)
    for m in CANDIDATE.finditer(text):
        if _random(m[0], encoding, max_chars_per_token) and not any(s < m.end() and m.start() < e for s, _, e in taken):
            spans.append((m.start(), 3, m.end()))
    kinds = (*BASE_KINDS, "random")
    return [(kinds[k], s, e) for s, k, e in sorted(spans)]


def _random(word: str, encoding: tiktoken.Encoding, max_chars_per_token: float) -> bool:
    digits, letters = any(c.isdigit() for c in word), any(c.isalpha() for c in word)
    if not letters or KNOWN.fullmatch(word):
        return False
    if not digits:
        bare = SIGNS.sub("", word)
        max_chars_per_token *= LETTERS_RATIO if bare == word.rstrip("=") else SIGNS_RATIO
        word = bare
    return len(word) <= max_chars_per_token * len(encoding.encode_ordinary(word))


def read_vocabulary(path: str | None = None) -> bytes:
    """A tiktoken rank file's bytes; by default the multilingual one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    store, inner = (pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path))
    with store.open_input_stream(inner) as f:
        return f.read()


def secret_spans(spark: SparkSession, text: Column, vocabulary: str | None = None,
                 max_chars_per_token: float = 2.2) -> Column:
    """The secrets of a text column, as an array of ``kind, start, end`` in characters.

    Kinds ``assign`` (a value assigned to a credential's name), ``access`` (cloud access keys) and
    ``hex`` (24 or more hex digits) are patterns. Kind ``random`` is a string of 20 or more
    key-like characters, letters among them, that a tokenizer compresses badly: words and names take
    several characters per token, random strings under ``max_chars_per_token``, or less than
    that without a digit. Decimal numbers,
    UUIDs and digests are not random, nor is what meets a pattern's span. Null and empty texts
    give an empty array.
    """
    use(spark)
    ranks = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in
                           find_spans(t, encoding, max_chars_per_token)] for t in texts], dtype=object)

    return spans(text)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """One row ``id_col, spans`` for each row of ``docs``; see :func:`secret_spans` for the settings.

    Repeated rows and null ids keep their rows; other columns are left out.
    """
    return docs.select(F.col(id_col).alias(id_col),
                       secret_spans(docs.sparkSession, F.col(text_col), **settings).alias("spans"))


def redact(spark: SparkSession, text: Column, mark: str = "[secret]", vocabulary: str | None = None,
           max_chars_per_token: float = 2.2) -> Column:
    """The text with every secret of :func:`secret_spans` replaced by ``mark``; a null text stays null."""
    use(spark)
    ranks = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([_masked(t, find_spans(t, encoding, max_chars_per_token), mark) for t in texts], dtype=object)

    return masked(text)


def _masked(text: str | None, spans: list[tuple], mark: str) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
