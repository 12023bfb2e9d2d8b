"""Near-duplicate groups by shared shingles, found with bottom-k sketches.

Documents are linked when the sets of their word shingles overlap in at least
``percent`` hundredths of their union. One hash function orders all shingles;
a document's sketch keeps the ``SKETCH_SIZE`` smallest hashes of its set.

1. Documents with equal sets collapse into one class. All later work is on
   classes, so the number of copies does not matter.
2. Inverted lists of the retained hashes give each pair of classes its number
   of shared ones. Pairs that could not reach the limit in the sketch of their
   union are left out, the others are checked on their full sets.
3. Lists longer than ``LIST_LIMIT`` are not paired out. Each compares its
   classes with one central class only, which links most of a large group.
   What a large group has besides is found by an exact search: with shingles
   ordered from rare to frequent, linked sets share one of their first few, and
   its place bounds their overlap. Only classes that are not yet connected and
   whose bound reaches the limit are compared, first with the closest one.

A linked pair of which step 2 sees nothing would have to differ in every one
of at least 25 retained hashes that occur in short lists; at 85 % overlap the
odds of that are below 10^-10. Step 3 is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.components import connected_components
from affinity.llm.text import document_keys
from affinity.sources.workspace import materialize, new_work_dir

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH_SIZE = 64
LIST_LIMIT = 40
# Long lists that a class compares itself in: those of its smallest hashes.
CENTRAL_LISTS = 8
# Classes with at least this share of their retained hashes in long lists are searched exactly.
COMMON_SHARE = 0.5
# How far below the limit the estimate from a union's sketch may lie: over six standard deviations.
ESTIMATE_SLACK = 0.3
_BYTES_AT_ONCE = 1 << 22
_BAND = 1.02


def _word_slices(text: str) -> Iterator[list[bytes]]:
    """The words of a text, A-Z lowered, in slices of bounded size."""
    data = text.encode("utf-8", "replace").lower()
    if len(data) <= _BYTES_AT_ONCE:
        yield data.split()
        return
    at = 0
    while at < len(data):
        end = at + _BYTES_AT_ONCE
        # A slice ends between words: what follows its last blank goes to the next one.
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        yield data[at:end].split()
        at = end


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, as signed longs.

    A text with fewer words than a shingle is one shingle; without words the set is empty.
    """
    parts, tail, whole = [], [], True
    digest = xxhash.xxh64_intdigest
    for words in _word_slices(text or ""):
        words = tail + words
        if len(words) >= shingle_words:
            whole = False
            joined = b" ".join(words)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum(lengths + 1) - 1
            starts = (ends - lengths).tolist()
            hashes = [digest(joined[a:b]) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
            parts.append(np.unique(np.array(hashes, np.uint64).view(np.int64)))
            words = words[len(words) - shingle_words + 1 :]
        tail = words
    if whole:
        parts = [np.array([digest(b" ".join(tail))] if tail else [], np.uint64).view(np.int64)]
    return parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def _sketches(shingle_words: int, size: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch.pop("text")]
            keys = np.array([_digest_pair(s) for s in sets], np.int64).reshape(-1, 2)
            yield batch.assign(size=[len(s) for s in sets], set_a=keys[:, 0], set_b=keys[:, 1], sketch=[s[:size] for s in sets])

    return run


def _digest_pair(values: np.ndarray) -> tuple[int, int]:
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(values.tobytes()), np.int64).tolist())


def _full_sets(texts: DataFrame, keys: DataFrame, shingle_words: int) -> DataFrame:
    """``node, size, shingles``: the whole set of each class in ``keys``, from one of its documents."""

    @F.pandas_udf("array<long>")
    def shingles(batch: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, shingle_words) for t in batch])

    # Repeated rows have equal keys.
    one_each = texts.select("id_key", "text_key", "text").join(keys, ["id_key", "text_key"]).dropDuplicates(["node"])
    return one_each.select("node", "size", shingles("text").alias("shingles"))


def _linked(percent: int, sketch_size: int) -> Column:
    """Whether the sorted sets ``set_a`` and ``set_b`` overlap enough: estimated on their union's sketch, then exact."""

    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([sets_linked(a, b, percent, sketch_size) for a, b in zip(left, right)], dtype="bool")

    return check("set_a", "set_b")


def sets_linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT, sketch_size: int = SKETCH_SIZE) -> bool:
    """Whether 100 times the intersection of two sorted sets is at least ``percent`` times their union."""
    union = np.union1d(a[:sketch_size], b[:sketch_size])[:sketch_size]
    both = np.isin(union, a[:sketch_size], assume_unique=True) & np.isin(union, b[:sketch_size], assume_unique=True)
    if both.sum() < (percent / 100 - ESTIMATE_SLACK) * len(union):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common) and common > 0


def _sizes_fit(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _short_list_pairs(short_lists: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """Pairs ``a, b`` that may reach the limit by the retained hashes they share in short lists."""
    member = F.struct("node", "size", "common")
    lists = (
        short_lists.groupBy("value").agg(F.sort_array(F.collect_list(member)).alias("list"))
    )
    pairs = (
        lists.select("list", F.posexplode("list").alias("i", "x"))
        .select("x", F.explode(F.slice("list", F.col("i") + 2, F.lit(LIST_LIMIT))).alias("y"))
        .where(_sizes_fit("x.size", "y.size", percent))
        .select(
            F.col("x.node").alias("a"),
            F.col("y.node").alias("b"),
            F.least("x.common", "y.common").alias("common"),
            F.least("x.size", "y.size", F.lit(sketch_size)).alias("retained"),
        )
    )
    # Hashes in long lists count as shared, so the estimate errs towards a check.
    enough = (F.lit(percent / 100 - ESTIMATE_SLACK)) * F.col("retained")
    overlaps = pairs.groupBy("a", "b", "common", "retained").agg(F.count(F.lit(1)).alias("overlap"))
    return overlaps.where(F.col("overlap") + F.col("common") >= enough).select("a", "b")


def _central_pairs(long_lists: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """Each crowded class beside the central one of its long lists: that with the most frequent hashes."""
    few = long_lists.where(F.col("place") < CENTRAL_LISTS).select("node", "value").join(crowded, "node")
    centre = F.max(F.struct("weight", "node", "size")).alias("centre")
    centres = few.groupBy("value").agg(centre).select("value", "centre.node", "centre.size").toDF("value", "b", "size_b")
    pairs = few.join(centres, "value").where(F.col("node") != F.col("b")).where(_sizes_fit("size", "size_b", percent))
    return pairs.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def _checked(pairs: DataFrame, sets: DataFrame, percent: int, sketch_size: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").where(_linked(percent, sketch_size)).select("a", "b")


def exact_candidates(sets: DataFrame, percent: int, closest_only: bool = False) -> DataFrame:
    """Pairs ``a, b`` of unconnected classes among which are all that overlap enough.

    With ``closest_only``, each class is paired with one class of a list only:
    that of its largest connected part with the fewest rare shingles.

    ``sets`` has ``node, root, size, shingles``; classes of equal ``root`` are
    connected already. With every set ordered from rare to frequent shingles,
    the first shingle two sets share bounds their overlap by what follows it
    in either (``reach``). A list is searched only from classes outside its
    largest connected part, and only at sizes that their bound allows.
    """
    entries = sets.select("node", "root", "size", F.explode("shingles").alias("value"))
    held = entries.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = entries.join(held, "value")
    by_node = Window.partitionBy("node")
    single = F.col("size") - F.count(F.lit(1)).over(by_node)
    place = single + F.row_number().over(by_node.orderBy("members", "value")) - 1
    first = shared.withColumn("reach", F.col("size") - place).where(F.col("reach") * 100 >= F.col("size") * percent)
    parts = sets.groupBy("root").agg(F.count(F.lit(1)).alias("part"))
    first = first.join(parts, "root").select("value", "node", "root", "size", "reach", "part")

    lists = first.groupBy("value").agg(
        F.min("root").alias("least_root"), F.max("root").alias("last_root"), F.max(F.struct("part", "root")).alias("main")
    )
    open_lists = lists.where("least_root < last_root").select("value", F.col("main.root").alias("main"))
    rows = first.join(open_lists, "value")

    def band(size: Column) -> Column:
        return F.floor(F.log(size) / F.log(F.lit(_BAND))).cast("int")

    least_size = F.ceil(F.col("size") * percent / 100)
    most_size = F.floor(F.col("reach") * (100 + percent) / percent) - F.col("size")
    asking = (
        rows.where("root <> main AND reach > 0")
        .withColumn("least_size", least_size)
        .withColumn("most_size", most_size)
        .where("most_size >= least_size")
        .select(
            "value", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("size").alias("size_a"), F.col("reach").alias("reach_a"),
            F.explode(F.sequence(band(F.col("least_size")), band(F.col("most_size")))).alias("band"),
        )
    )
    found = rows.select("value", band(F.col("size")).alias("band"), "reach", F.col("node").alias("b"), "root", "size", "main")
    if closest_only:
        closest = F.max(F.struct("reach", "b", "root", "size")).alias("closest")
        found = found.where("root = main").groupBy("value", "band").agg(closest).select("value", "band", "closest.*")
    needed = (F.col("size_a") + F.col("size")) * percent
    pairs = asking.join(found, ["value", "band"]).where(
        (F.col("root_a") != F.col("root")) & (F.least("reach_a", "reach") * (100 + percent) >= needed)
    )
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _with_roots(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with ``root``, the smallest node that links lead to."""
    roots = connected_components(links)
    return classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def overlapping_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the group and ``kept``
    whether it is the row's own. Texts that are null or have no words have an
    empty set and a group of their own. Repeated rows share a group, and all
    rows with the smallest id are kept. Rows with a null ``doc_id`` take part;
    their ``component_id`` is null only if the whole group has no id. Columns
    other than ``doc_id`` and ``text`` are not read.
    """
    folder = new_work_dir(docs.sparkSession, "overlaps")
    texts = docs.select("doc_id", *document_keys(), "text")
    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    sketched = materialize(
        texts.mapInPandas(
            _sketches(shingle_words, sketch_size),
            f"{doc_id}, id_key long, text_key long, size long, set_a long, set_b long, sketch array<long>",
        ),
        f"{folder}/sketches",
    )
    classes = materialize(
        sketched.where("size > 0")
        .groupBy("set_a", "set_b")
        .agg(
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("id_key", "text_key")).alias("key"),
            F.max("size").alias("size"),
            F.first("sketch").alias("sketch"),
        )
        .select(F.monotonically_increasing_id().alias("node"), "set_a", "set_b", "least_id", "key.*", "size", "sketch"),
        f"{folder}/classes",
    )
    links = _links(texts, classes, folder, shingle_words, percent, sketch_size)
    rooted = materialize(
        _with_roots(classes.select("node", "set_a", "set_b", "least_id"), links).drop("node"), f"{folder}/rooted"
    )
    groups = materialize(
        rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select(
            "set_a", "set_b", "component_id", F.lit(True).alias("grouped")
        ),
        f"{folder}/groups",
    )
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        sketched.drop("sketch")
        .join(groups, ["set_a", "set_b"], "left")
        .select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _links(texts: DataFrame, classes: DataFrame, folder: str, shingle_words: int, percent: int, sketch_size: int) -> DataFrame:
    """Links ``a, b`` between classes that connect all groups."""
    retained = classes.select("node", "size", F.posexplode("sketch").alias("place", "value"))
    held = materialize(
        retained.groupBy("value").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), f"{folder}/lists"
    )
    shared = materialize(retained.join(held, "value"), f"{folder}/shared")
    long_lists = shared.where(F.col("members") > LIST_LIMIT)
    common = long_lists.groupBy("node").agg(
        F.count(F.lit(1)).alias("common"), F.max("size").alias("size"), F.sum("members").alias("weight")
    )
    short_lists = shared.where(F.col("members") <= LIST_LIMIT).join(common.select("node", "common"), "node", "left").fillna(0, ["common"])
    crowded = materialize(
        common.where(F.col("common") >= F.least("size", F.lit(sketch_size)) * COMMON_SHARE).drop("common"), f"{folder}/crowded"
    )
    central = _central_pairs(long_lists, crowded, percent)
    pairs = materialize(
        _short_list_pairs(short_lists, percent, sketch_size).unionByName(central).distinct(), f"{folder}/pairs"
    )
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(crowded.select("node")).distinct()
    keys = classes.select("node", "size", "id_key", "text_key").join(wanted, "node", "left_semi")
    sets = materialize(_full_sets(texts, keys, shingle_words), f"{folder}/sets")
    links = materialize(_checked(pairs, sets, percent, sketch_size), f"{folder}/links")
    if crowded.isEmpty():
        return links
    # Most classes that miss the central one are close to another: one such link spares them the search through all.
    for step in ("closest", "all"):
        rooted = materialize(_with_roots(crowded.select("node"), links), f"{folder}/roots-{step}")
        more = exact_candidates(sets.join(rooted, "node"), percent, closest_only=step == "closest")
        more = materialize(more, f"{folder}/pairs-{step}")
        links = links.unionByName(materialize(_checked(more, sets, percent, sketch_size), f"{folder}/links-{step}"))
    return links
