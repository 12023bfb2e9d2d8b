"""Benchmark passages in a corpus, by SimHash windows and a Hamming index.

Windows of an item's own size are laid over a text where it shares one of the
item's rarer shingles; a window that overlaps an item as asked always does. Each
window's fingerprint is looked up among the fingerprints of items whose length
can still reach that overlap. They are indexed in blocks of bits: cut into one
more block than bits may differ, two fingerprints within the radius agree in
some block, so none is missed. The items found are verified by the exact
overlap of their weighted shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
OVERLAP = 0.8
# Differing bits that a window may have. Shingle sets that overlap by 0.8 differ
# in about 9 of 64 bits, seldom in more than twice as many.
RADIUS = 20
# Items are handled in blocks of about this many bytes, each a closure small enough for every task.
BLOCK_BYTES = 16 << 20
_BITS = 64


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> list[str]:
    """Runs of ``size`` words; all words at once if there are fewer."""
    return [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def bit_rows(parts: list[str]) -> np.ndarray:
    """The hash bits of each shingle, one row each."""
    hashes = np.array([xxhash.xxh64_intdigest(p) for p in parts], dtype=">u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)


def majority(bits: np.ndarray) -> int:
    """The fingerprint of rows of bits."""
    return int(np.packbits(2 * bits.sum(axis=0) > len(bits)).view(">u8")[0])


class HammingIndex:
    """Finds all fingerprints within a radius by blocks of bits that must agree."""

    def __init__(self, prints: list[int], radius: int = RADIUS):
        self.prints, self.radius = np.array(prints, np.uint64), radius
        edges = [_BITS * i // (radius + 1) for i in range(radius + 2)]
        self.blocks = [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
        self.tables: list[dict[int, list[int]]] = [defaultdict(list) for _ in self.blocks]
        for number, value in enumerate(prints):
            for (shift, mask), table in zip(self.blocks, self.tables):
                table[value >> shift & mask].append(number)

    def near(self, value: int) -> list[int]:
        """Numbers of the fingerprints within the radius of ``value``."""
        found: set[int] = set()
        for (shift, mask), table in zip(self.blocks, self.tables):
            found.update(table.get(value >> shift & mask, ()))
        numbers = np.array(sorted(found), np.int64)
        return numbers[np.bitwise_count(self.prints[numbers] ^ np.uint64(value)) <= self.radius].tolist()


def weighted_overlap(a: Counter, b: Counter) -> float:
    """Shared weight over total weight of two shingle counts."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class PassageFinder:
    """Finds the passages of a set of items in texts."""

    def __init__(self, items: list[tuple[int, str]], overlap: float = OVERLAP, radius: int = RADIUS):
        self.overlap = overlap
        self.words = [text.lower().split() for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        self.counts = [Counter(shingles(words)) for words in self.words]
        self.places: dict[str, set[tuple[int, int]]] = defaultdict(set)
        self.anchors: set[str] = set()
        for words in self.words:
            self._place(words)
        # Items shorter than a shingle are looked up by all their words.
        self.sizes = sorted({min(SHINGLE_WORDS, len(words)) for words in self.words if words})
        # One index per number of shingles, beside the items it holds.
        lengths = defaultdict(list)
        for number, words in enumerate(self.words):
            lengths[len(shingles(words))].append(number)
        self.indexes = {
            length: (numbers, HammingIndex([majority(bit_rows(shingles(self.words[n]))) for n in numbers], radius))
            for length, numbers in lengths.items()
            if length
        }

    def _place(self, words: list[str]) -> None:
        """Remember those shingles of an item that lead to it.

        A window that overlaps as asked lacks at most ``1 - overlap`` of the
        item's shingles, so twice that many and one more always lead there,
        even past an edit. Those with the longest words are the rarest, and a
        text without any of these words needs no look-up.
        """
        longest = [(max(map(len, shingle.split())), at, shingle) for at, shingle in enumerate(shingles(words))]
        longest.sort(key=lambda entry: (-entry[0], entry[1]))
        for _, at, shingle in longest[: int(2 * (1 - self.overlap) * len(longest)) + 1]:
            self.places[shingle].add((at, len(words)))
            self.anchors.add(max(shingle.split(), key=len))

    def near(self, own: list[str]) -> Iterator[int]:
        """Numbers of the items near a window of shingles and long enough, but not too long, to overlap it as asked."""
        value = majority(bit_rows(own))
        for length, (numbers, index) in self.indexes.items():
            if min(length, len(own)) >= self.overlap * max(length, len(own)):
                yield from (numbers[n] for n in index.near(value))

    def find(self, text: str) -> dict[int, tuple[float, int, int]]:
        """``item_id: (overlap, first word, words)`` of the best window for each item found."""
        words = text.lower().split()
        anchors = self.anchors.intersection(words)
        if not anchors:
            return {}
        windows = set()
        places = [at for at, word in enumerate(words) if word in anchors]
        for size in self.sizes:
            for at in {start for place in places for start in range(max(0, place - size + 1), place + 1)}:
                for place, length in self.places.get(" ".join(words[at : at + size]), ()):
                    # A text may cut an item off at either end.
                    windows.add((max(0, at - place), min(len(words), at - place + length)))
        best: dict[int, tuple[float, int, int]] = {}
        for start, end in sorted(windows):
            own = shingles(words[start:end])
            counts = Counter(own)
            for number in self.near(own):
                overlap = weighted_overlap(counts, self.counts[number])
                item = self.ids[number]
                if overlap >= self.overlap and overlap > best.get(item, (0,))[0]:
                    best[item] = (overlap, start, end - start)
        return best


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """All items with words, in lists of bounded size."""
    items = items.select("item_id", "text").where(F.col("text").rlike(r"\S"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [(row.item_id, row.text) for row in rows]


def benchmark_passages(docs: DataFrame, items: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """``doc_id, item_id, overlap, first_word, words`` for each item found in a document.

    The best window per document and item. Null and empty texts and items
    match nothing; repeated rows of ``docs`` repeat their findings. Items are
    the smaller side; however many there are, all are tried, in blocks.
    """
    schema = "doc_id long, item_id long, overlap double, first_word long, words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(items):

        def find(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            finder = PassageFinder(block, overlap)
            for batch in batches:
                rows = [
                    (doc_id, item, *best)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for item, best in finder.find(text).items()
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "overlap", "first_word", "words"])

        texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        found = found.unionAll(texts.mapInPandas(find, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, overlap: float = OVERLAP) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    for block in _item_blocks(items):
        docs = docs.where(_is_clean(block, overlap)("text"))
    return docs


def _is_clean(items: list[tuple[int, str]], overlap: float):
    """A function of a text column: whether a text holds none of ``items``."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = PassageFinder(items, overlap)
        for texts in batches:
            yield pd.Series([not (text and finder.find(text)) for text in texts], dtype="bool")

    return clean
