"""Conversations in reply order, from messages that quote each other.

Quoted lines start with ``>``, once for each level. What each message says
itself is hashed as a whole, by lines and by short runs of words, and so is
every quoted passage; a passage whose hashes an earlier message of the
conversation holds is a reply to it, be it quoted whole, cut, wrapped anew or
answered line by line. The quotes are then removed, and each message gets its
thread and its depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.sources.workspace import materialize, new_work_dir

_LEVEL = re.compile(r"(?:>[ \t]?)+")
_PARSED = "own string, own_hashes array<long>, quotes array<struct<level: int, passage: long, part: int, share: double, hash: long>>"
# Runs of this many words are hashed; of this many neighbouring runs the least hash is kept.
RUN_WORDS = 4
RUN_WINDOW = 3
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def passage_hash(words: list[str]) -> int:
    """64-bit hash of a passage's lowered words; compared within one conversation only."""
    return int.from_bytes(xxhash.xxh3_64_digest(" ".join(words)), "big", signed=True)


def run_hashes(words: list[str]) -> list[int]:
    """Hashes of some runs of words, chosen by the words alone.

    A passage of at least ``RUN_WORDS + RUN_WINDOW - 1`` words has some, and
    every text that holds the passage has them too.
    """
    count = len(words) - RUN_WORDS + 1
    if count < RUN_WINDOW:
        return []
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
    runs = hashes[:count]
    for place in range(1, RUN_WORDS):
        runs = runs * _MULTIPLIER + hashes[place : place + count]
    least = np.lib.stride_tricks.sliding_window_view(runs, RUN_WINDOW).min(axis=1)
    return np.unique(least).view(np.int64).tolist()


def passage_parts(text: str) -> list[dict[int, float]]:
    """The hashes of a passage as a whole, of its lines and of its runs of words, each with its share."""
    lines = [words for line in text.lower().split("\n") if (words := line.split())]
    words = [word for line in lines for word in line]
    if not words:
        return []
    by_line = defaultdict(float)
    for line in lines:
        by_line[passage_hash(line)] += sum(map(len, line)) / sum(map(len, words))
    runs = run_hashes(words)
    return [{passage_hash(words): 1.0}, by_line, dict.fromkeys(runs, 1 / max(1, len(runs)))]


def parse_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """What a message says itself, and its quoted passages with their levels.

    A passage is a run of lines of one level. Lines that introduce a quote
    stay with the message.
    """
    own, passages, lines = [], [], []
    for line in (text or "").split("\n"):
        mark = _LEVEL.match(line)
        lines.append((mark[0].count(">"), line[mark.end() :]) if mark else (0, line))
    for level, run in groupby(lines, key=lambda entry: entry[0]):
        passage = "\n".join(line for _, line in run)
        if not level:
            own.append(passage)
        elif passage.strip():
            passages.append((level, passage))
    return "\n".join(own).strip(), passages


def _parsed(text: Column) -> Column:
    @F.pandas_udf(_PARSED)
    def parse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own, passages = parse_quotes(text)
            quotes = [
                {"level": level, "passage": next(iter(parts[0])), "part": part, "share": share, "hash": value}
                for level, parts in ((level, passage_parts(passage)) for level, passage in passages)
                for part, hashes in enumerate(parts)
                for value, share in hashes.items()
            ]
            rows.append((own, list(set().union(*passage_parts(own))), quotes))
        return pd.DataFrame(rows, columns=["own", "own_hashes", "quotes"], dtype="object")

    return parse(text)


def link_quotes(messages: DataFrame) -> DataFrame:
    """``messages`` (``conv_id, turn, role, text``) as reply-ordered threads without quotes.

    ``conv_id, thread, depth, turn, reply_to, role, content``: ``reply_to`` is
    the turn of the message answered, ``thread`` the turn of the message that
    opened the thread, ``depth`` the number of replies in between. Sorted by
    ``conv_id, thread, depth, turn``, every message follows the one it answers.

    A message answers the original of its least nested quote that has one.
    A quote has one when earlier messages of the conversation say it as a
    whole, or more than half of its lines or runs of words. Each of these
    belongs to the first message that says it, and the latest of those is the
    original: no message before it says all that is quoted. Part of a line is
    found from six words on. Without such a quote a message opens a thread. A
    null conversation or turn links to nothing; messages that share a turn
    share its thread, and repeated rows stay.
    """
    folder = new_work_dir(messages.sparkSession, "quotes")
    parsed = materialize(
        messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", _parsed(F.col("text")).alias("p")).select(
            "conv_id", "turn", "role", "p.*"
        ),
        f"{folder}/messages",
    )
    # One original per hash, however often a conversation repeats it.
    originals = materialize(
        parsed.where("turn is not null")
        .select("conv_id", "turn", F.explode("own_hashes").alias("hash"))
        .groupBy("conv_id", "hash")
        .agg(F.min("turn").alias("original")),
        f"{folder}/originals",
    )
    quoted = parsed.where("turn is not null").select("conv_id", "turn", F.inline("quotes"))
    answered = (
        quoted.join(originals, ["conv_id", "hash"])
        .where("original < turn")
        .distinct()  # repeated rows add nothing to a quote's share
        .groupBy("conv_id", "turn", "level", "passage", "part")
        .agg(F.sum("share").alias("share"), F.max("original").alias("original"))
        .where("share > 0.5")
        .groupBy("conv_id", "turn")
        .agg(F.min(F.struct("level", F.negative("original").alias("latest"))).alias("best"))
        .select("conv_id", "turn", F.negative("best.latest").alias("reply_to"))
    )
    answered = materialize(answered, f"{folder}/answered")
    threads = _thread_places(answered, folder)
    return (
        parsed.join(threads, ["conv_id", "turn"], "left")
        .select(
            "conv_id",
            F.coalesce("thread", "turn").alias("thread"),
            F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
            "turn",
            "reply_to",
            "role",
            F.col("own").alias("content"),
        )
    )


def _thread_places(answered: DataFrame, folder: str) -> DataFrame:
    """``conv_id, turn, reply_to, thread, depth`` of every reply.

    Each pass doubles how far a message sees up its thread, so the number of
    passes grows with the logarithm of the deepest one. Messages that see the
    opening of their thread take no part in further passes.
    """
    moving = answered.withColumns({"thread": F.col("reply_to"), "depth": F.lit(1)})
    settled, step = moving.limit(0), 0
    while True:
        above = settled.unionByName(moving).select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more")
        )
        seen = materialize(
            moving.join(above, ["conv_id", "thread"], "left").select(
                "conv_id", "turn", "reply_to",
                F.coalesce("higher", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("higher").isNotNull().alias("moved"),
            ),
            f"{folder}/places-{step}",
        )
        settled = settled.unionByName(seen.where("not moved").drop("moved"))
        moving, step = seen.where("moved").drop("moved"), step + 1
        if moving.isEmpty():
            return settled
