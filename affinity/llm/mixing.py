"""Mixing sources to target weights by balanced sampling with the cube method.

Every document first enters as often as its source's target allows in whole
copies. The fraction left is its inclusion probability for one more copy. The
cube method settles these fractions: it moves the probabilities of a few
documents at a time along directions that leave the expected words and
documents of the source unchanged, until each is 0 or 1. Which way it moves is
drawn so that every document keeps its probability; the draws are hashes of
the rows, so reruns agree. Blocks of documents
do this on their own and in parallel; the few documents left open by each
block meet again in fewer blocks, until one small landing problem per source
remains.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.llm.text import document_keys, packed_rows, word_total
from affinity.sources.workspace import materialize, new_work_dir

# Most copies of a document, and so the most a source can give in its own sizes.
MOST_COPIES = 3
SOURCE_WEIGHTS = (1, 2, 3)
BLOCK_DOCUMENTS = 4096
_OPEN = 1e-9


def source_targets(sizes: list[int], weights: list[float], most: int = MOST_COPIES) -> list[float]:
    """Words to take of each source: all words shared by weight, none above ``most`` times its size.

    What a capped source cannot give is shared among the others by weight.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        share = left / sum(weights[i] for i in free)
        full = {i for i in free if share * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def flight(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and their sum of sizes stay; up to two stay open.

    Three open documents always leave one direction that changes neither sum.
    ``draws`` are even numbers from 0 to 1, one per document. Of the two ways
    along a direction the shorter one is the likelier, so that each chance
    stays what it is on average.
    """
    chances = chances.copy()
    active: list[int] = []
    for new in np.flatnonzero((chances > _OPEN) & (chances < 1 - _OPEN)).tolist():
        active.append(new)
        if len(active) < 3:
            continue
        a, b, c = (float(sizes[i]) for i in active)
        move = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        # The longest steps that keep all three within 0 and 1; either settles at least one.
        ahead = min((1 - chances[i]) / m if m > 0 else chances[i] / -m for i, m in zip(active, move) if m)
        back = min(chances[i] / m if m > 0 else (1 - chances[i]) / -m for i, m in zip(active, move) if m)
        step = ahead if draws[new] * (ahead + back) < back else -back
        for i, m in zip(active, move):
            chances[i] = min(1.0, max(0.0, chances[i] + step * m))
        active = [i for i in active if _OPEN < chances[i] < 1 - _OPEN]
    return chances


def draws_of(hashes: np.ndarray, step: int) -> np.ndarray:
    """An even number from 0 to 1 for each 64-bit hash, another one in each ``step``."""
    mixed = hashes.astype(np.int64).view(np.uint64) + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) / float(1 << 53)


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Settle the documents still open so that the words come closest to their expectation."""
    chances = chances.copy()
    open_ = np.flatnonzero((chances > _OPEN) & (chances < 1 - _OPEN))
    wanted = float(chances[open_] @ sizes[open_])
    choices = product((0.0, 1.0), repeat=len(open_))
    chances[open_] = min(choices, key=lambda choice: (abs(float(np.dot(choice, sizes[open_])) - wanted), choice))
    return np.rint(chances)


def _settle(step: int, last: bool):
    """One flight over a block's rows; the last one lands too."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: those left open are small, and cost the least precision.
        block = block.sort_values(
            ["size", "order", "id_key", "text_key"], ascending=[False, True, True, True], ignore_index=True
        )
        sizes = block["size"].to_numpy(float)
        chances = flight(block["chance"].to_numpy(float), sizes, draws_of(block["order"].to_numpy(), step))
        return block.assign(chance=land(chances, sizes) if last else chances)

    return run


def _plan(spark: SparkSession, sized: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, source_size, target`` for every source, in code-point order with null last.

    Sources have given weights, so their number is that of a configuration.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    totals.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = [row.source_size for row in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    return spark.createDataFrame(
        [(row.source, row.source_size, target) for row, target in zip(totals, targets)],
        "source string, source_size long, target double",
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, block_documents: int = BLOCK_DOCUMENTS, seed: int = 0
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    ``doc_id, size, source_size, target, taken, copies, source, id_key, text_key``:
    sizes are words, ``taken`` is ``copies`` times ``size``. Sources take
    ``weights`` in turn. The choice depends only on the rows and ``seed``, so reruns agree.
    A text without words has size 0; its copies change no total.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mixing")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_total(F.col("text")).alias("size"), *document_keys())
    sized = materialize(sized, f"{folder}/sizes")
    plan = F.broadcast(_plan(spark, sized, weights))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(plan, sized["source"].eqNullSafe(plan["source"]))
        .drop(plan["source"])
        .withColumn("whole", F.floor(share).cast("long"))
        .withColumn("chance", share - F.col("whole"))
        .withColumn("order", F.xxhash64("id_key", "text_key", F.lit(seed)))
    )
    shape = rows.schema
    settled, rows_left = None, sized.count()
    step, blocks = 0, rows_left
    while True:
        # Of a source's rows in a block at most two stay open, so half as many
        # blocks always do, however many sources there are.
        blocks = 1 if rows_left <= block_documents else min(-(-2 * rows_left // block_documents), -(-blocks // 2))
        last = blocks == 1
        block = F.pmod(F.xxhash64("order", F.lit(step)), F.lit(blocks))
        moved = rows.groupBy("source", block).applyInPandas(_settle(step, last), shape)
        moved = materialize(moved, f"{folder}/settled-{step}")
        is_open = F.col("chance").between(_OPEN, 1 - _OPEN)
        done = moved.where(~is_open)
        settled = done if settled is None else settled.unionAll(done)
        if last:
            break
        rows = moved.where(is_open)
        rows_left, step = rows.count(), step + 1
    copies = F.col("whole") + F.round("chance").cast("long")
    return settled.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source", "id_key", "text_key"
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """The documents that the mix takes, with their number of ``copies``.

    Documents that the mix leaves out are not in the result. A column of
    ``docs`` named ``copies`` gives way to the mix's own.
    """
    # Equal rows have equal keys; the first of them gets the largest number of copies, and so on.
    keys = ["id_key", "text_key", "source_key"]
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("copies")))

    def source_key(source: Column) -> Column:
        return F.xxhash64(source.isNull(), source.cast("string")).alias("source_key")

    taken = mix_sources(docs, weights).select("id_key", "text_key", source_key(F.col("source")), "copies").withColumn("nth", nth)
    packed = packed_rows(docs).withColumn("source_key", source_key(F.col("row.source"))).withColumn("copies", F.lit(0))
    names = [c for c in docs.columns if c.lower() != "copies"]
    return (
        packed.withColumn("nth", nth)
        .drop("copies")
        .join(taken.where("copies > 0"), [*keys, "nth"])
        .select(*(F.col(f"row.`{c}`").alias(c) for c in names), "copies")
    )
