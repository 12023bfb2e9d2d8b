"""What the text operators share: word patterns, row identity, bounded groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters outside ASCII white space. ``bytes.split()``
# without arguments splits UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def word_total(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_keys(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Two non-null longs that identify a document: its id and its text.

    Ids may repeat or be null, so the text's hash is part of the identity.
    Rows equal in both are copies of one row and behave alike.
    """
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("id_key"),
        F.xxhash64(F.col(doc_id).isNull(), F.col(text)).alias("text_key"),
    ]


def with_document_keys(docs: DataFrame, columns: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """``columns`` of ``docs`` beside ``id_key`` and ``text_key``."""
    return docs.select(*columns, *document_keys())


def packed_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one struct ``row`` beside its document keys.

    Joins on the packed form cannot clash with the names of extra columns;
    ``select("row.*")`` restores the row.
    """
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *document_keys())
