"""SimHash near-duplicate groups, found with BK-trees over fingerprint shards.

A document's fingerprint has 64 bits; bit *i* is set when more than half of
the hashes of its word shingles have it set. Documents whose fingerprints
differ in at most ``max_distance`` bits are linked, and linked documents form
a group.

Search: the 64 bits are cut into blocks. Two fingerprints within the distance
agree in all but ``max_distance`` blocks at least, so each fingerprint is
sent to one shard for every choice of blocks that may agree. Each shard keeps
its fingerprints in a BK-tree, whose children are keyed by their Hamming
distance to the parent, and follows only edges within the radius. No pair
within the distance is missed, whatever the size of the data; more blocks
only make the shards smaller.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from affinity.llm.components import connected_components
from affinity.llm.text import document_keys, packed_rows
from affinity.sources.workspace import materialize, new_work_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_BITS = 64
# Shingle hashes expanded to single bits at a time, so long texts stay small.
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer.

    A-Z are lowered. A text with fewer words than a shingle is one shingle; a
    text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())]
    values = np.array(hashes, dtype=">u8")
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, len(values), _HASHES_AT_ONCE):
        part = values[at : at + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` of a column, in Arrow batches."""

    @F.pandas_udf(LongType())
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def block_count(fingerprints: int, max_distance: int = MAX_DISTANCE) -> int:
    """Blocks to cut fingerprints into, so that a shard expects few of them.

    Each further block lengthens the part that must agree and adds shards per
    fingerprint. Any count finds every link.
    """
    blocks = max_distance + 2
    while blocks < max_distance + 4 and fingerprints > 8 << (_BITS * (blocks - max_distance) // blocks):
        blocks += 1
    return blocks


def shard_keys(value: Column, blocks: int, max_distance: int = MAX_DISTANCE) -> Column:
    """The shards of a fingerprint, an array with one long per choice of blocks."""
    edges = [_BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_distance)):
        key = F.lit(number).cast("long")
        for b in chosen:
            width = edges[b + 1] - edges[b]
            part = F.shiftrightunsigned(value, edges[b]).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            key = F.shiftleft(key, width).bitwiseOR(part)
        keys.append(key)
    assert comb(blocks, max_distance) == len(keys)
    return F.array(*keys)


class BKTree:
    """Fingerprints in a tree whose edges are Hamming distances.

    ``take_near`` removes what it finds. Counts of the fingerprints still
    below each node let a search skip emptied branches, so walking through a
    dense group costs about one visit for each member, not for each pair.
    """

    def __init__(self, values: Iterable[int]):
        self.values: list[int] = []
        self.parents: list[int] = []
        self.children: list[dict[int, int]] = []
        self.left: list[int] = []
        self.present: list[bool] = []
        for value in values:
            self._add(value)

    def _add(self, value: int) -> None:
        node, parent, distance = 0, -1, 0
        while node < len(self.values):
            self.left[node] += 1
            distance = (self.values[node] ^ value).bit_count()
            parent, node = node, self.children[node].get(distance, len(self.values))
        if parent >= 0:
            self.children[parent][distance] = len(self.values)
        self.values.append(value)
        self.parents.append(parent)
        self.children.append({})
        self.left.append(1)
        self.present.append(True)

    def _remove(self, node: int) -> None:
        self.present[node] = False
        while node >= 0:
            self.left[node] -= 1
            node = self.parents[node]

    def take_near(self, value: int, radius: int) -> list[int]:
        """Remove and return the fingerprints within ``radius`` of ``value``."""
        found, open_nodes = [], [0] if self.values and self.left[0] else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius and self.present[node]:
                found.append(node)
            children = self.children[node]
            for edge in range(max(1, distance - radius), distance + radius + 1):
                child = children.get(edge)
                if child is not None and self.left[child]:
                    open_nodes.append(child)
        for node in found:
            self._remove(node)
        return [self.values[node] for node in found]


def shard_links(values: list[int], max_distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """A spanning set of links of one shard's distinct unsigned fingerprints."""
    if len(values) == 2:
        a, b = values
        return [(a, b)] if (a ^ b).bit_count() <= max_distance else []
    tree, links = BKTree(values), []
    for start in values:
        if not tree.left[0]:
            break
        # ``start`` may be gone already, taken by an earlier group.
        reached = [v for v in tree.take_near(start, 0)]
        while reached:
            value = reached.pop()
            near = tree.take_near(value, max_distance)
            links += [(v, value) for v in near]
            reached += near
    return links


def _links_of_shards(max_distance: int):
    """For ``mapInPandas`` over ``shard, value`` sorted by shard."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard_left, value_left = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            last = batch is None
            shard = shard_left if last else np.concatenate([shard_left, batch["shard"].to_numpy(np.int64)])
            value = (
                value_left if last else np.concatenate([value_left, batch["value"].to_numpy(np.int64).view(np.uint64)])
            )
            if not len(shard):
                continue
            starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
            ends = np.r_[starts[1:], len(shard)]
            whole = len(starts) if last else len(starts) - 1
            links = []
            for i in np.flatnonzero(ends[:whole] - starts[:whole] > 1):
                links += shard_links(value[starts[i] : ends[i]].tolist(), max_distance)
            cut = len(shard) if last else starts[-1]
            shard_left, value_left = shard[cut:], value[cut:]
            if links:
                pairs = np.array(links, np.uint64).view(np.int64)
                yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _with_end(batches: Iterator) -> Iterator:
    """The batches, then ``None`` to say that the last shard is whole."""
    yield from batches
    yield None


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int | None = None) -> DataFrame:
    """Links ``a, b`` that connect every group of the distinct longs in ``fingerprint``."""
    blocks = blocks or block_count(distinct.count(), max_distance)
    shards = distinct.select(
        F.explode(shard_keys(F.col("fingerprint"), blocks, max_distance)).alias("shard"),
        F.col("fingerprint").alias("value"),
    )
    sorted_shards = shards.repartition("shard").sortWithinPartitions("shard")
    return sorted_shards.mapInPandas(_links_of_shards(max_distance), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, blocks: int | None = None
) -> DataFrame:
    """``doc_id, fingerprint, component_id, root, id_key, text_key`` for every row of ``docs``.

    ``fingerprint`` is a long and ``root`` the smallest fingerprint of the
    group. ``component_id`` is the smallest ``doc_id`` reachable through
    links, null only if all ids of the group are null. Texts without words
    share fingerprint zero and are linked like others. The last two columns
    identify the document (see ``text.document_keys``).
    """
    folder = new_work_dir(docs.sparkSession, "near-duplicates")
    marked = materialize(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"), *document_keys()),
        f"{folder}/fingerprints",
    )
    # Copies collapse map-side here; no later step depends on their number.
    distinct = materialize(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), f"{folder}/distinct"
    )
    links = fingerprint_links(distinct, max_distance, blocks)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = materialize(rooted, f"{folder}/rooted")
    least = materialize(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), f"{folder}/groups")
    groups = materialize(rooted.join(least, "root").select("fingerprint", "root", "component_id"), f"{folder}/components")
    return marked.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "root", "id_key", "text_key"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Where that id repeats, the copy with the smallest text key stays; of rows
    equal in both, one stays. Options are those of ``near_duplicates``.
    """
    order = F.struct(F.col("doc_id").isNull(), "id_key", "text_key").alias("order")
    groups = near_duplicates(docs, **options).select("root", order)
    stays = groups.groupBy("root").agg(F.min("order").alias("first")).select("first.id_key", "first.text_key")
    kept = packed_rows(docs).join(stays, ["id_key", "text_key"], "left_semi")
    copy = F.row_number().over(Window.partitionBy("id_key", "text_key").orderBy("id_key", "text_key"))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")
