"""Token counts of whole texts, in Arrow batches that return lengths only.

A text is cut where no token can reach across: at a single space between two
other characters, provided the model's vocabulary has no piece with a space
after another character. The parts between such cuts repeat a lot, so each
worker encodes a part once and remembers its length; the parts still unknown
go to the tokenizer in batches of about equal bytes, however long single
texts are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
BATCH_BYTES = 1 << 20
REMEMBERED_PARTS = 400_000
# The character that sentencepiece writes for a space.
_SPACE_MARK = "▁"
_SAFE_CUT = re.compile(f"(?<=[^ {_SPACE_MARK}]) (?=[^ {_SPACE_MARK}])")


class PieceCounter:
    """Counts the tokens of texts with one sentencepiece model."""

    def __init__(self, model_path: str, batch_bytes: int = BATCH_BYTES, remembered: int = REMEMBERED_PARTS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.batch_bytes, self.remembered = batch_bytes, remembered
        self.known: dict[str, int] = {}
        self.cuts_are_safe = self._cuts_are_safe()

    def _cuts_are_safe(self) -> bool:
        """Whether a part after a single space encodes alone as it does in its text."""
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        crossing = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        alone = self.model.encode("ab") + self.model.encode("é.") + self.model.encode("c")
        return not crossing and self.model.encode("ab é. c") == alone

    def parts(self, text: str) -> list[str]:
        """``text`` cut at its safe boundaries, without the cut spaces."""
        if not self.cuts_are_safe:
            return [text]
        parts = text.split(" ")
        return _SAFE_CUT.split(text) if "" in parts or _SPACE_MARK in text else parts

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.known) > self.remembered:
            self.known.clear()
        cut = [self.parts(text) for text in texts]
        batch, size = [], 0
        for part in set().union(*cut).difference(self.known):
            batch.append(part)
            size += len(part)
            if size >= self.batch_bytes:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)
        length = self.known.__getitem__
        return [sum(map(length, parts)) for parts in cut]

    def _encode(self, parts: list[str]) -> None:
        self.known.update(zip(parts, map(len, self.model.encode(parts, num_threads=1))))


def token_count(text: Column, model_path: str | None = None) -> Column:
    """Tokens of each text, without added special tokens; a null text has none.

    ``model_path`` must lead to the model on every executor; by default the
    model lies in the folder that ``TOKENIZER_DIR`` names there.
    """

    @F.arrow_udf(LongType())
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        for batch in batches:
            counts: list[int] = []
            for group in _groups_by_bytes(batch, 8 * counter.batch_bytes):
                counts += counter.count(group)
            yield pa.array(counts, pa.int64())

    return of_batches(text)


def _groups_by_bytes(texts: pa.Array, limit: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``limit`` characters (one text at least)."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as an empty one: no bytes and no tokens.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, model_path).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
