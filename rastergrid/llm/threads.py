"""Conversations rebuilt from messages that quote each other, written out without the quotes."""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved, use

MARKS = re.compile(r"[>\s]*")
SPANS = 1024  # parts of the time line, so that one often quoted passage is not one task's work


def _levels(text: str) -> list[tuple[int, str]]:
    """Each line's level, the number of ``>`` it starts with, and what follows them."""
    levels = []
    for line in text.split("\n"):
        mark = MARKS.match(line)[0] if line.lstrip().startswith(">") else ""
        levels.append((mark.count(">"), line[len(mark):]))
    return levels


def _passages(lines: list[str]) -> dict[int, int]:
    """Hash and length of a run of lines and of each line, in lower case with single spaces."""
    plain = (" ".join(passage.lower().split()) for passage in ("\n".join(lines), *lines))
    return {xxhash.xxh3_64_intdigest(p) - (1 << 63): len(p) for p in plain if p}


def parse(text: str | None) -> list[tuple[int, int, int]]:
    """``(level, hash, characters)`` of all passages of a message.

    Passages are each run of lines of one level and each of those lines, written so that wrapped and re-indented
    quotes still match. The message's own lines have level 0 and count as one run.
    """
    levels = _levels(text or "")
    runs = [(0, [line for level, line in levels if not level])]
    runs += [(level, [line for _, line in run]) for level, run in groupby(levels, key=lambda x: x[0]) if level]
    found = {(level, h): n for level, lines in runs for h, n in _passages(lines).items()}
    return [(level, h, n) for (level, h), n in found.items()]


def without_quotes(text: str | None, quoted: Collection[int]) -> str | None:
    """The message without the blocks of marked lines that hold a passage of ``quoted``.

    Other marked lines are the author's own, such as prompts of a shell or a quotation from elsewhere.
    """
    if text is None or not len(quoted):
        return text
    kept, known = [], set(quoted)
    for marked, block in groupby(zip(text.split("\n"), _levels(text), strict=True), key=lambda x: x[1][0] > 0):
        lines = list(block)
        runs = [[line for _, (_, line) in run] for _, run in groupby(lines, key=lambda x: x[1][0])]
        if not marked or known.isdisjoint(h for run in runs for h in _passages(run)):
            kept += [line for line, _ in lines]
    return "\n".join(kept).strip("\n")


def rebuild_conversations(messages: DataFrame, id_col: str = "message_id", time_col: str = "sent",
                          text_col: str = "text", role_col: str = "role") -> DataFrame:
    """Links each message to the one it answers and numbers the turns of every conversation.

    Returns ``conversation_id, turn, message_id, parent_id, role, text``: the conversation is named
    by its first message, turns count from 0 along the replies, and the text has no quotes of earlier
    messages; marked lines that nobody wrote before stay.
    Replies to the same message share a turn.

    A quoted passage is looked up by its hash among the own passages of earlier messages, the latest
    one winning. The parent is the message that holds the most quoted characters at the lowest
    quote level that is found at all, ties going to the later message. ``time_col`` must cast to a
    long; equal times are ordered by id. Messages without a known original start a conversation.
    Rows with a null id or time are left out; of rows with equal ids the first text is kept; a null
    text quotes nothing and stays null.
    """
    use(messages.sparkSession)

    @F.pandas_udf("array<struct<level:int,hash:long,chars:int>>")
    def parsed(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("level", "hash", "chars"), p, strict=True)) for p in parse(t)] for t in texts], dtype=object)

    @F.pandas_udf("string")
    def unquoted(texts: pd.Series, quoted: pd.Series) -> pd.Series:
        return pd.Series([without_quotes(t, () if q is None else q) for t, q in zip(texts, quoted, strict=True)], dtype=object)

    once = messages.select(F.col(id_col).cast("long").alias("id"), F.col(time_col).cast("long").alias("time"),
                           F.col(role_col).cast("string").alias("role"), F.col(text_col).alias("body")).where(
        "id IS NOT NULL AND time IS NOT NULL").groupBy("id").agg(F.min(F.struct("time", "role", "body")).alias("m")).select("id", "m.*")
    read = saved(once.withColumn("passages", parsed("body")), "messages")
    quotes = saved(_quotes(read.select("id", "time", F.explode("passages").alias("p")).select("id", "time", "p.*")), "quotes")
    votes = quotes.groupBy("id", "level", "from").agg(F.sum("chars").alias("chars"))
    parents = saved(votes.groupBy("id").agg(F.max_by("from.id", F.struct(-F.col("level"), "chars", "from")).alias("parent")), "parents")
    texts = read.join(quotes.groupBy("id").agg(F.collect_set("hash").alias("quoted")), "id", "left").select(
        "id", "role", unquoted("body", "quoted").alias("text"))

    # Pointer doubling: each pass replaces a message's ancestor by that one's ancestor.
    reached = parents.select("id", F.col("parent").alias("top"), F.lit(1).alias("steps"))
    while True:
        reached = saved(reached, "ancestors")
        above = reached.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"))
        if reached.join(above, "top", "left_semi").isEmpty():
            break
        reached = reached.join(above, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    return texts.join(parents, "id", "left").join(reached, "id", "left").select(
        F.coalesce("top", "id").alias("conversation_id"), F.coalesce("steps", F.lit(0)).alias("turn"),
        F.col("id").alias("message_id"), F.col("parent").alias("parent_id"), "role", "text")


def _quotes(passages: DataFrame) -> DataFrame:
    """``id, level, hash, chars, from`` of every quoted passage that an earlier message wrote.

    The latest earlier writer of each passage comes from a running maximum within each part of the
    time line, and from the parts before it for passages that their own part has not met yet. The parts
    hold about as many messages each.
    """
    cuts = sorted(set(passages.where("level = 0").approxQuantile("time", [i / SPANS for i in range(1, SPANS)], 0.2 / SPANS)))
    parts = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="at", outputCol="span") if cuts else None
    timed = passages.withColumn("at", F.col("time").cast("double"))
    events = (parts.transform(timed) if parts else timed.withColumn("span", F.lit(0.0))).drop("at").withColumn(
        "writer", F.when(F.col("level") == 0, F.struct("time", "id")))
    within = Window.partitionBy("hash", "span").orderBy("time", "id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    spans = events.groupBy("hash", "span").agg(F.max("writer").alias("last"))
    before = spans.select("hash", "span", F.max("last").over(
        Window.partitionBy("hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    quoted = events.withColumn("met", F.max("writer").over(within)).where("level > 0").join(before, ["hash", "span"])
    return quoted.select("id", "level", "hash", "chars", F.coalesce("met", "carried").alias("from")).where("from IS NOT NULL AND from.id != id")
