"""How far each source's words diverge from the other sources of its language.

Terms are runs of ASCII letters and non-ASCII characters, A-Z lowered. A
language keeps the terms that occur in at least ``min_docs`` of its documents.
Every group of a language and source, and every language as a whole, gives
each kept term a smoothed share of a billion::

    p = 1 + floor(10^9 * (count + 1) / (N + V))

with N the group's occurrences of kept terms and V the number of kept terms.
The divergence of one term is ``floor((p - q)^2 / q)``; all of it is integer
arithmetic, exact up to 9 * 10^13 occurrences.

Terms travel as 64-bit digests. Their texts stay in the table written by the
first pass, from which the smallest and largest text of each digest are taken;
where these differ, the digest has a collision and its terms are told apart by
their texts. Other terms get their text back only if they are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.sources.workspace import materialize, new_work_dir

MIN_DOCS = 3
TOP_TERMS = 200
_DIGEST_BITS = 64
# Distinct terms of a task counted in memory before they are handed on.
_ENTRIES_AT_ONCE = 500_000
# Bytes outside terms become blanks and A-Z are lowered, so a plain split finds the terms.
_TO_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def text_terms(text: str | None) -> list[bytes]:
    """The terms of one text as UTF-8 bytes, repeats included."""
    return (text or "").encode("utf-8", "replace").translate(_TO_TERMS).split()


def _count_terms(digest_bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def columns(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (held, counts) in groups.items():
            terms = list(counts)
            if not terms:
                continue
            digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, terms)), np.uint64) >> np.uint64(_DIGEST_BITS - digest_bits)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, len(terms)),
                    pa.repeat(source, len(terms)),
                    pa.array(digests.view(np.int64)),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([held[term] for term in terms], pa.int64()),
                    pa.array(counts.values(), pa.int64()),
                ],
                names=["lang", "source", "digest", "term", "docs", "count"],
            )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text_terms(text)
                held, counts = groups[lang, source]
                held.update(set(terms))
                counts.update(terms)
            if sum(len(held) for held, _ in groups.values()) > _ENTRIES_AT_ONCE:
                yield from columns(groups)
                groups.clear()
        yield from columns(groups)

    return run


def _share(count: str, total: str) -> str:
    """SQL of ``1 + floor(10^9 * (count + 1) / total)`` in two steps that stay within longs."""
    part = f"(({count} + 1) * 100000L)"
    return f"(1L + ({part} div {total}) * 10000L + (({part} % {total}) * 10000L) div {total})"


def _gap(p: str, q: str) -> str:
    """SQL of ``floor((p - q)^2 / q)``."""
    return f"((({p}) - ({q})) * (({p}) - ({q})) div ({q}))"


def _told_apart(pieces: DataFrame, spellings: DataFrame) -> DataFrame:
    """``pieces`` with ``apart``: the term itself where its digest has a collision, else null."""
    collisions = spellings.where("term <> last_term").select("digest", F.lit(True).alias("collides"))
    if collisions.isEmpty():
        return pieces.withColumn("apart", F.lit(None).cast("string"))
    return pieces.join(collisions, "digest", "left").withColumn("apart", F.when(F.col("collides"), F.col("term")))


def source_divergence(
    docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, digest_bits: int = _DIGEST_BITS
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    * Part ``pair``: ``item`` is each other source of the language, ``value``
      the sum of the divergences of all kept terms from it.
    * Part ``term``: ``item`` is a kept term that the source uses more than its
      language does, ``value`` its divergence from the language; ranks up to
      ``top_terms``.

    Ranks count from 1 by value, largest first, then by item in UTF-8 order.
    Null text, lang and source count as empty. A source without terms still
    has pairs; a language without kept terms has pairs of value 0 and no
    terms; an empty table gives an empty result. Repeated rows each count as
    a document. Other columns are not read.
    """
    folder = new_work_dir(docs.sparkSession, "divergence")
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    pieces = materialize(
        named.mapInArrow(
            _count_terms(digest_bits), "lang string, source string, digest long, term string, docs long, count long"
        ),
        f"{folder}/pieces",
    )
    spellings = materialize(
        pieces.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last_term")), f"{folder}/spellings"
    )
    counted = (
        _told_apart(pieces, spellings)
        .groupBy("lang", "source", "digest", "apart")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    )
    # One row per kept term of a language, with its count in each source that has it.
    terms = materialize(
        counted.groupBy("lang", "digest", "apart")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("uses"))
        .where(F.col("docs") >= min_docs)
        .drop("docs"),
        f"{folder}/terms",
    )
    groups = materialize(_group_sizes(named.select("lang", "source").distinct(), terms), f"{folder}/groups")
    return _pairs(terms, groups).unionByName(_terms(terms, groups, spellings, top_terms))


def _group_sizes(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, total, lang_total, unused``: N + V of group and language, and the group's p of a term it lacks.

    ``terms`` is the number of kept terms, V; where it is 0 the others are null.
    """
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_total"))
    used = terms.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("count").alias("used"))
    sized = groups.join(languages, "lang", "left").join(used, ["lang", "source"], "left").select(
        "lang",
        "source",
        F.coalesce("terms", F.lit(0)).alias("terms"),
        (F.coalesce("used", F.lit(0)) + F.col("terms")).alias("total"),
        (F.col("lang_total") + F.col("terms")).alias("lang_total"),
    )
    return sized.withColumn("unused", F.expr(_share("0L", "total")))


def _ranked(rows: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Part ``pair``.

    The sum starts as if no source had any term. Terms that one source has are
    corrected by how often each count occurs, terms that both have one by one.
    """
    one = groups.select("lang", F.col("source").alias("a"), "terms", F.col("total").alias("total_a"), F.col("unused").alias("p0"))
    other = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"), F.col("unused").alias("q0"))
    neither = _gap("p0", "q0")
    start = (
        one.join(other, "lang").where("a <> b").select("lang", "a", "b", F.expr(f"if(terms = 0, 0L, terms * {neither})").alias("value"))
    )
    uses = terms.select("lang", F.inline("uses")).groupBy("lang", "source", "count").agg(F.count(F.lit(1)).alias("times"))
    only_a = (
        uses.withColumnRenamed("source", "a")
        .join(one, ["lang", "a"])
        .withColumn("p", F.expr(_share("count", "total_a")))
        .join(other, "lang")
        .where("a <> b")
        .select("lang", "a", "b", F.expr(f"times * ({_gap('p', 'q0')} - {neither})").alias("value"))
    )
    only_b = (
        uses.withColumnRenamed("source", "b")
        .join(other, ["lang", "b"])
        .withColumn("q", F.expr(_share("count", "total_b")))
        .join(one, "lang")
        .where("a <> b")
        .select("lang", "a", "b", F.expr(f"times * ({_gap('p0', 'q')} - {neither})").alias("value"))
    )
    both = (
        terms.select("lang", "uses", F.explode("uses").alias("u"))
        .select("lang", "uses", F.col("u.source").alias("a"), F.col("u.count").alias("count_a"))
        .join(one, ["lang", "a"])
        .withColumn("p", F.expr(_share("count_a", "total_a")))
        .select("lang", "a", "p", "p0", F.explode("uses").alias("u"))
        .select("lang", "a", "p", "p0", F.col("u.source").alias("b"), F.col("u.count").alias("count_b"))
        .where("a <> b")
        .join(other, ["lang", "b"])
        .withColumn("q", F.expr(_share("count_b", "total_b")))
        .select(
            "lang", "a", "b", F.expr(f"{_gap('p', 'q')} - {_gap('p', 'q0')} - {_gap('p0', 'q')} + {neither}").alias("value")
        )
    )
    summed = start.unionByName(only_a).unionByName(only_b).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    rows = summed.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")
    return rows.withColumn("rank", _ranked(rows))


def _terms(terms: DataFrame, groups: DataFrame, spellings: DataFrame, top_terms: int) -> DataFrame:
    """Part ``term``: cut by value first, ties included, so that few terms need their text."""
    by_value = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    leading = (
        terms.select("lang", "digest", "apart", F.col("total").alias("lang_count"), F.inline("uses"))
        .join(groups.drop("terms", "unused"), ["lang", "source"])
        .select(
            "lang", "source", "digest", "apart",
            F.expr(_share("count", "total")).alias("p"), F.expr(_share("lang_count", "lang_total")).alias("q"),
        )
        .where("p > q")
        .withColumn("value", F.expr(_gap("p", "q")))
        .withColumn("place", by_value)
        .where(F.col("place") <= top_terms)
    )
    rows = leading.join(spellings.select("digest", "term"), "digest").select(
        "lang", "source", F.lit("term").alias("part"), F.coalesce("apart", "term").alias("item"), "value"
    )
    return rows.withColumn("rank", _ranked(rows)).where(F.col("rank") <= top_terms)
