"""Pair occurrences within baskets, their summed weights and scores.

Pairs are generated by array position, so a repeated app in a basket pairs
with itself. Generation is a codegen'd ``posexplode`` + ``explode(slice)``
over baskets of at most ``MAX_PAIRING_EVENTS`` entries (at most 1,176 pairs
per user), and its output is partially summed by pair in the same stage, so
only one row per (map task, pair) is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions import normalised_log_score, pair_contribution


def basket_pairs(baskets: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``baskets`` with the entries ``x`` and ``y`` of each two positions i < j of ``basket``."""
    first = baskets.select(*columns, "basket", F.posexplode("basket").alias("i", "x"))
    later = F.slice("basket", F.col("i") + 2, F.size("basket") - F.col("i") - 1)
    return first.select(*columns, "x", F.explode(later).alias("y"))


def pair_occurrences(baskets: DataFrame, self_pairs: bool = True) -> DataFrame:
    """``user_id, m, item_a, item_b, t_a, t_b``: one row per two positions i < j.

    Baskets are sorted by item, so ``item_a <= item_b`` in binary order. With
    ``self_pairs=False``, occurrences of an app with itself are dropped (the
    basket size ``m`` is unchanged).
    """
    pairs = basket_pairs(baskets, "user_id", "m").select(
        "user_id",
        "m",
        F.col("x.item_id").alias("item_a"),
        F.col("y.item_id").alias("item_b"),
        F.col("x.usage_time").alias("t_a"),
        F.col("y.usage_time").alias("t_b"),
    )
    if not self_pairs:
        pairs = pairs.where(F.col("item_a") != F.col("item_b"))
    return pairs


def pair_contributions(baskets: DataFrame, self_pairs: bool = True) -> DataFrame:
    """``user_id, item_a, item_b, weight`` for every pair occurrence."""
    return pair_occurrences(baskets, self_pairs).select(
        "user_id", "item_a", "item_b", pair_contribution("m", "t_a", "t_b").alias("weight")
    )


def pair_volume(baskets: DataFrame) -> DataFrame:
    """One row ``pair_occurrences``: the sum of ``m(m-1)/2`` over baskets.

    Computed as an aggregate, so task retries cannot count twice.
    """
    occurrences = F.col("m").cast("bigint") * (F.col("m") - 1) / 2
    return baskets.agg(F.coalesce(F.sum(occurrences.cast("bigint")), F.lit(0).cast("bigint")).alias("pair_occurrences"))


def pair_weights(contributions: DataFrame) -> DataFrame:
    """``item_a, item_b, weight``: contributions summed per unordered pair."""
    return contributions.groupBy("item_a", "item_b").agg(F.sum("weight").alias("weight"))


def pair_scores(weights: DataFrame, popularity: DataFrame) -> DataFrame:
    """``item_a, item_b, weight, pop_a, pop_b, score`` per unordered pair.

    Popularity has one row per item (the catalogue), so the join strategy is
    left to Spark's size checks: broadcast when the catalogue is small,
    a shuffle join otherwise.
    """
    pop_a = popularity.select(F.col("item_id").alias("item_a"), F.col("popularity").alias("pop_a"))
    pop_b = popularity.select(F.col("item_id").alias("item_b"), F.col("popularity").alias("pop_b"))
    return (
        weights.join(pop_a, "item_a")
        .join(pop_b, "item_b")
        .select(
            "item_a",
            "item_b",
            "weight",
            "pop_a",
            "pop_b",
            normalised_log_score("weight", "pop_a", "pop_b").alias("score"),
        )
    )


def symmetric_scores(scores: DataFrame) -> DataFrame:
    """``item_id, neighbor_id, score``: each pair in both directions.

    A self pair gives two identical rows; both are kept. The input is read
    once and mirrored by a generator, not by a union of two scans.
    """
    both = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), F.col("score")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("neighbor_id"), F.col("score")),
    )
    return scores.select(F.inline(both))
