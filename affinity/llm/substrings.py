"""Repeated passages, found by content-defined chunks.

A gear hash rolls over the bytes of a text; where it falls below a threshold
at the start of a word, a chunk ends; in text written without spaces it may end
at any character. The hash depends only on the last 16
bytes, so a passage is cut alike wherever it stands, and an insertion shifts
no later boundary.

Each chunk opens a stretch, the chunks from it on until they have the words of
a passage, and closes another one, counted back from it. Stretches are deduplicated by the digests of their chunks, and their
first holder keeps them. Those that stand in an earlier place are repeated, and
overlapping ones form one passage. So every part of a passage was held
before within a stretch as long as a passage must be; common phrases, and
texts pieced together from shorter bits, are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from affinity.llm.text import document_keys, packed_rows
from affinity.sources.workspace import materialize, new_work_dir

# A chunk has at least this many words, and ends at each later word with this chance.
CHUNK_WORDS = 4
CUT_CHANCE = 0.25
PASSAGE_WORDS = 20
# Words of more bytes, such as sentences written without spaces, are cut between
# characters, at each with this chance, and count as one word for every so many bytes.
LONG_WORD_BYTES = 30
INNER_CUT_CHANCE = 1 / 16
WORD_BYTES = 6
# Random gear values, one per byte; the seed must not change between runs that share digests.
_GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_ROWS_AT_ONCE = 256


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash after each byte: ``h = (h << 1) + gear[byte]``.

    Summed by doubling: after four steps each value covers the last 16 bytes,
    all that 16 bits can remember.
    """
    hashes = _GEAR[data]
    for reach in (1, 2, 4, 8):
        hashes[reach:] += hashes[:-reach] << np.uint16(reach)
    return hashes


def chunk_text(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offsets ``starts`` and ``ends`` of a text's chunks, and their word counts.

    Chunks start and end at words, or at characters of long ones; white space
    between them belongs to none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    space = _SPACE[data]
    firsts = np.flatnonzero(~space & np.r_[True, space[:-1]]) if len(data) else np.empty(0, np.int64)
    if not len(firsts):
        return (np.empty(0, np.int64),) * 3
    lasts = np.flatnonzero(~space & np.r_[space[1:], True]) + 1
    counts, chances = np.ones(len(firsts)), np.full(len(firsts), CUT_CHANCE)
    is_long = lasts - firsts > LONG_WORD_BYTES
    if is_long.any():
        # Each character of a long word is a unit of its own.
        edges = np.zeros(len(data) + 1, np.int8)
        edges[firsts[is_long]], edges[lasts[is_long]] = 1, -1
        inside = np.cumsum(edges[:-1]) > 0
        inner = np.setdiff1d(np.flatnonzero(inside & (data & 0xC0 != 0x80)), firsts)
        firsts, lasts = np.union1d(firsts, inner), np.union1d(lasts, inner)
        counts = np.where(inside[firsts], (lasts - firsts) / WORD_BYTES, 1)
        chances = np.where(np.isin(firsts, inner), INNER_CUT_CHANCE, CUT_CHANCE)
    # The hash of the bytes before a word decides whether a chunk starts there.
    cuts = np.flatnonzero(gear_hashes(data)[lasts[:-1] - 1] < chances[1:] * (1 << 16)) + 1
    chosen, last = [0], 0
    for cut in cuts.tolist():
        if cut - last >= CHUNK_WORDS:
            chosen.append(cut)
            last = cut
    begins = np.array(chosen)
    stops = np.r_[begins[1:], len(firsts)]
    words = np.maximum(1, np.rint(np.add.reduceat(counts, begins))).astype(np.int64)
    return firsts[begins], lasts[stops - 1], words


def _stretches(text: str | None, passage_words: int) -> tuple[np.ndarray, list[bytes]]:
    """``start, size, before, words`` of each stretch of a text, and the stretches' digests.

    ``start`` and ``size`` are in bytes; ``before`` counts the words of the text up to its start.
    """
    starts, ends, words = chunk_text(text)
    data = (text or "").encode("utf-8", "replace")
    chunks = b"".join(xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist()))
    after = np.cumsum(words)
    before = after - words
    opened = np.stack([np.arange(len(after)), np.searchsorted(after, before + passage_words)])
    closed = np.stack([np.searchsorted(before, after - passage_words, "right") - 1, np.arange(len(after))])
    both = np.concatenate([opened[:, opened[1] < len(after)], closed[:, after >= passage_words]], axis=1)
    first, last = np.unique(both, axis=1)
    digests = [xxhash.xxh3_128_digest(chunks[16 * a : 16 * b + 16]) for a, b in zip(first.tolist(), last.tolist())]
    return np.stack([starts[first], ends[last] - starts[first], before[first], after[last] - before[first]]).astype(np.int32), digests


def stretch_rows(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per stretch: ``doc_id, text_key, start, size, before, words, digest_a, digest_b``.

    There are many times more stretches than documents, and all are shuffled, so
    a row holds nothing that follows from the rest.
    """

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for offset in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(offset, _ROWS_AT_ONCE)
                rows, places, digests = [], [], []
                for row, text in enumerate(batch.column("text")):
                    place, found = _stretches(text.as_py(), passage_words)
                    digests += found
                    rows.append(np.full(len(found), row))
                    places.append(place)
                which = pa.array(np.concatenate(rows))
                pairs = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                names = ["doc_id", "text_key"]
                columns = [batch.column(name).take(which) for name in names]
                columns += [pa.array(values) for values in (*np.concatenate(places, axis=1), pairs[:, 0], pairs[:, 1])]
                yield pa.RecordBatch.from_arrays(
                    columns, names=[*names, "start", "size", "before", "words", "digest_a", "digest_b"]
                )

    _, text_key = document_keys()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key, "text").mapInArrow(
        stretches,
        "doc_id long, text_key long, start int, size int, before int, words int, digest_a long, digest_b long",
    )


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per repeated passage of ``docs``, in the documents that repeat it.

    ``doc_id``; ``first_doc_id``, the document that holds its first
    ``passage_words`` words first; ``start`` and ``size`` in bytes of the UTF-8
    text; ``words``; ``id_key, text_key`` identify the document
    (``text.document_keys``). Of a stretch's holders the one with the smallest
    id, then text key, then place is first. Rows equal in id and text are one
    document here. Null and empty texts hold nothing.
    """
    folder = new_work_dir(docs.sparkSession, "substrings")
    stretches = materialize(stretch_rows(docs, passage_words), f"{folder}/stretches")
    digest = ["digest_a", "digest_b"]
    # Most stretches occur once; only the others carry their places further. Half a digest
    # tells nearly all of them apart, and one let through by chance is its own first place.
    often = stretches.groupBy("digest_a").agg(F.count(F.lit(1)).alias("places")).where("places > 1").drop("places")
    repeated = materialize(stretches.join(often, "digest_a"), f"{folder}/repeated").withColumn(
        "id_key", F.coalesce("doc_id", F.lit(0))
    )
    place = F.struct("id_key", "text_key", "start", "doc_id")
    # Written, so that adaptive execution can split a frequent stretch's rows in the join.
    firsts = materialize(repeated.groupBy(*digest).agg(F.min(place).alias("first")), f"{folder}/firsts")
    later = repeated.join(firsts, digest).where(
        "(id_key, text_key, start) <> (first.id_key, first.text_key, first.start)"
    ).select(
        "doc_id", "id_key", "text_key", "start", (F.col("start") + F.col("size")).alias("end"),
        "before", (F.col("before") + F.col("words")).alias("after"), F.col("first.doc_id").alias("first_doc_id"),
    )
    document = Window.partitionBy("id_key", "text_key").orderBy("start", "end")
    reached = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") < reached, 0).otherwise(1)
    return (
        later.withColumn("opens", opens)
        .withColumn("passage", F.sum("opens").over(document.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id_key", "text_key", "passage")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("first_doc_id", "start").alias("first_doc_id"),
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("size"),
            (F.max("after") - F.min("before")).cast("long").alias("words"),
        )
        .select("doc_id", "first_doc_id", "start", "size", "words", "id_key", "text_key")
    )


@F.pandas_udf(StringType())
def _without(texts: pd.Series, passages: pd.Series) -> pd.Series:
    """Each text without its passages, sorted ``(start, size)`` pairs in bytes; null stays null."""
    out = []
    for text, cuts in zip(texts, passages):
        if text is None:
            out.append(None)
            continue
        data, kept, at = text.encode("utf-8", "replace"), [], 0
        for cut in cuts:
            kept.append(data[at : cut["start"]].rstrip(b" "))
            at = cut["start"] + cut["size"]
        out.append(b"".join([*kept, data[at:]]).decode("utf-8", "replace").strip())
    return pd.Series(out, dtype="object")


def drop_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` without the passages that another document, or an earlier place, holds first.

    Documents that lose all their words go; all others stay, in their own
    columns, with ``n_chars`` (where there is one) counted anew.
    """
    passages = repeated_passages(docs, passage_words).groupBy("id_key", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "size"))).alias("passages")
    )
    packed = packed_rows(docs).join(passages, ["id_key", "text_key"], "left")
    # Only texts that lose something are sent to Python.
    is_cut = F.col("passages").isNotNull()
    packed = packed.withColumn("left_text", _without(F.when(is_cut, F.col("row.text")), F.col("passages")))
    new = {"text": F.col("left_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("left_text").cast(docs.schema["n_chars"].dataType)
    columns = [
        F.when(is_cut, new[name]).otherwise(F.col(f"row.`{name}`")).alias(name) if name in new else F.col(f"row.`{name}`")
        for name in docs.columns
    ]
    return packed.where(~is_cut | (F.col("left_text") != "")).select(*columns)
