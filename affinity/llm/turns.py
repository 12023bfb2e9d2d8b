"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A well-formed conversation is an optional system message followed by pairs of
a user's and an assistant's message. The cheapest edits that make it so are
found by weighted interval parsing. The repair grammar is in Chomsky normal
form: its symbols are pairs of places in the pattern, ``[p,r] -> [p,q] [q,r]``,
and a message yields ``[p,q]`` by being kept, given another role or deleted.
The cell of a span holds, per symbol, the least (cost, audit); messages that
may be inserted on either side belong to the cell. Since a symbol exists for
every pair of places, every split of a span gives the same cell, so cells are
joined in spans of 1, 2, 4, ... messages with one split each.

Messages of a conversation are ordered by turn, nulls first; within a turn by
role and text, so that the result does not depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from affinity.sources.workspace import materialize, new_work_dir

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5
_BLANKS = " \t\n\r\x0b\x0c"
_ROLES = {"u": "user", "a": "assistant"}
# Places in the pattern: 0 the start, s, u, a after a message of that role.
_PLACES = "0sua"
_NEXT = {"0s": "s", "0u": "u", "su": "u", "au": "u", "ua": "a"}
_ENDS = "0a"
_LEGAL = {"su", "ua", "au"}

Cell = dict[str, tuple[int, str]]  # "pq" -> least (cost, audit)


def _least(options: Iterable[tuple[str, int, str]]) -> Cell:
    cell: Cell = {}
    for symbol, cost, audit in options:
        if symbol not in cell or (cost, audit) < cell[symbol]:
            cell[symbol] = (cost, audit)
    return cell


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    return _least(
        (ab[0] + bc[1], cost + more, audit + rest)
        for ab, (cost, audit) in left.items()
        for bc, (more, rest) in right.items()
        if ab[1] == bc[0]
    )


def _insertions() -> Cell:
    """What inserted messages alone can do: the closure of single insertions."""
    stay = {p + p: (0, "") for p in _PLACES}
    one = _least([(p + q, INSERT_COST, "I") for (p, role), q in _NEXT.items() if role in _ROLES])
    cell = stay
    for _ in _PLACES:
        cell = _least((k, *v) for part in (stay, join_cells(cell, one)) for k, v in part.items())
    return cell


_INSERTED = _insertions()


@lru_cache(maxsize=None)
def message_cell(initial: str, fault: str) -> Cell:
    """The cell of one message: its role's initial and its fault (``b``, ``d``, ``t`` or none)."""
    options = [(p + p, DELETE_COST, "D") for p in _PLACES]
    if fault not in ("b", "d"):
        extra = TRUNCATED_COST if fault == "t" else 0
        for (p, role), q in _NEXT.items():
            if role == initial:
                options.append((p + q, KEEP_COST + extra, "K"))
            if role in _ROLES:
                options.append((p + q, REROLE_COST + extra, "R"))
    return join_cells(join_cells(_INSERTED, _least(options)), _INSERTED)


@lru_cache(maxsize=100_000)
def _cheapest_of(codes: tuple[str, ...]) -> tuple[int, str]:
    return cheapest_edits(codes)


def cheapest_edits(codes: Iterable[str]) -> tuple[int, str]:
    """``(cost, audit)`` of the cheapest repair of messages coded as role initial and fault."""
    cells = [message_cell(code[0], code[1:]) for code in codes]
    while len(cells) > 1:
        joined = [join_cells(cells[i], cells[i + 1]) for i in range(0, len(cells) - 1, 2)]
        cells = joined + cells[2 * len(joined) :]
    return min(found for symbol, found in cells[0].items() if symbol[0] == "0" and symbol[1] in _ENDS)


def _message_order() -> list[Column]:
    """What orders the messages of a conversation: turn, then role and text by their hash."""
    return [F.col("turn"), F.col("role"), F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), F.col("text")).alias("h2")]


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``(is new, row)`` for the rows of sorted batches; the first column is the conversation."""
    before = object()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield row[0] != before, row
            before = row[0]


class _Conversation:
    """Counts of one conversation. Keeps some bytes per message, never its text."""

    def __init__(self, conv_id):
        self.conv_id, self.codes, self.seen = conv_id, [], set()
        self.first = self.last = None
        self.turns = self.illegal = 0

    def add(self, turn, role: str, key: tuple, blank: bool, truncated: bool) -> None:
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        initial = role[:1] or " "
        if self.codes:
            self.illegal += self.codes[-1][0] + initial not in _LEGAL
        fault = "b" if blank else "d" if (role, key) in self.seen else "t" if truncated else ""
        self.seen.add((role, key))
        self.codes.append(initial + fault)

    def result(self) -> tuple:
        short = len(self.codes) <= 64
        cost, audit = _cheapest_of(tuple(self.codes)) if short else cheapest_edits(self.codes)
        faults = [sum(code[1:] == fault for code in self.codes) for fault in "bdt"]
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *faults, self.illegal, cost, audit)


_PLAN_COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _emit(rows: Iterable[tuple], schema: pa.Schema, size: int = 5_000, chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded length and text."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row[-1])
        if len(held) >= size or weight >= chars:
            yield _record_batch(held, schema)
            held, weight = [], 0
    if held:
        yield _record_batch(held, schema)


def _texts(messages: DataFrame) -> DataFrame:
    """The columns that count, null roles and texts as one blank."""
    blank = F.lit(" ")
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), blank).alias(c) for c in ("role", "text")))


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return to_arrow_type(df.schema[column].dataType)


def plan_repairs(messages: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` per conversation.

    ``gaps`` counts turns missing between the first and last one; a message
    counts for its first fault: blank, repeated (same role and text as one
    before), or truncated (not ending in ``.``, ``!`` or ``?``). ``illegal``
    counts neighbours whose roles may not follow each other. ``audit`` has one
    initial per edit in order: Keep, Rerole, Delete, Insert; of equally cheap
    repairs the one first in ASCII order.

    Null turns come first; null roles and texts count as one blank; a null
    ``conv_id`` is a conversation of its own. An empty table gives an empty
    result. A task reads a conversation in order and keeps a few dozen bytes
    for each message, never its text.
    """
    kept = F.rtrim("text", F.lit(_BLANKS))
    rows = _texts(messages).select(
        "conv_id", *_message_order(), (kept == "").alias("blank"), (~F.right(kept, F.lit(1)).isin(".", "!", "?")).alias("truncated")
    )
    id_type = _arrow_type(messages, "conv_id")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", id_type), *((n, pa.int64()) for n in numbers), ("audit", pa.string())])

    def results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for new, (conv_id, turn, role, h1, h2, blank, truncated) in _by_conversation(batches):
            if new:
                if current:
                    yield current.result()
                current = _Conversation(conv_id)
            current.add(turn, role, (h1, h2), blank, truncated)
        if current:
            yield current.result()

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "h1", "h2")
    conv_id = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}"
    return ordered.mapInArrow(lambda batches: _emit(results(batches), schema), f"{conv_id}, {_PLAN_COLUMNS}")


def _with_plans(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """Messages in order, each conversation's audit (in ``text``, with ``is_message`` false) before them."""
    rows = _texts(messages).select("conv_id", F.lit(True).alias("is_message"), *_message_order(), "text")
    audits = plans.select(
        "conv_id", F.lit(False), F.lit(None).cast("long"), F.lit(""), F.lit(0).cast("long"), F.lit(0).cast("long"), "audit"
    )
    both = rows.unionAll(audits)
    return (
        both.repartition("conv_id")
        .sortWithinPartitions("conv_id", "is_message", "turn", "role", "h1", "h2")
        .select("conv_id", "is_message", "role", "text")
    )


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id, number, role, text`` of the repaired messages; number 0 opens each conversation."""
    audit, at, place, number = "", 0, "0", 0

    def next_role() -> str:
        return "a" if place == "u" else "u"

    for new, (conv_id, is_message, role, text) in _by_conversation(batches):
        if new:
            audit, at, place, number = "", 0, "0", 0
            yield conv_id, 0, "", ""
        if not is_message:
            audit = text
        else:
            edit, at = audit[at], at + 1
            if edit != "D":
                place = role[:1] if edit == "K" else next_role()
                number += 1
                yield conv_id, number, role if edit == "K" else _ROLES[place], text
        while audit[at : at + 1] == "I":
            place, at, number = next_role(), at + 1, number + 1
            yield conv_id, number, _ROLES[place], ""


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, number, role, text``: the conversations after the edits of ``plan_repairs(messages)``.

    ``number`` counts a conversation's messages from 1. Conversations whose
    messages all go have no rows.
    """
    schema = pa.schema([("conv_id", _arrow_type(messages, "conv_id")), ("number", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    conv_id = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}"
    return _with_plans(messages, plans).mapInArrow(
        lambda batches: _emit((row for row in _repaired(batches) if row[1]), schema), f"{conv_id}, number long, role string, text string"
    )


def repaired_digests(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: SHA-256 of each repaired conversation.

    It is taken of the lines ``role:text``, joined by newlines, as the messages
    stream by, so a conversation of any length needs no memory of its own.
    """
    schema = pa.schema([("conv_id", _arrow_type(messages, "conv_id")), ("repaired_sha256", pa.string())])

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        open_id, digest = None, None
        for conv_id, number, role, text in _repaired(batches):
            if number == 0:
                if digest:
                    yield open_id, digest.hexdigest()
                open_id, digest = conv_id, hashlib.sha256()
            else:
                digest.update((("\n" if number > 1 else "") + f"{role}:{text}").encode("utf-8", "replace"))
        if digest:
            yield open_id, digest.hexdigest()

    conv_id = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}"
    return _with_plans(messages, plans).mapInArrow(
        lambda batches: _emit(digests(batches), schema), f"{conv_id}, repaired_sha256 string"
    )


def repair_report(messages: DataFrame) -> DataFrame:
    """``plan_repairs`` beside the digest of each repaired conversation."""
    plans = materialize(plan_repairs(messages), f"{new_work_dir(messages.sparkSession, 'turns')}/plans")
    digests = repaired_digests(messages, plans).withColumnRenamed("conv_id", "digest_of")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of"))).drop("digest_of")
