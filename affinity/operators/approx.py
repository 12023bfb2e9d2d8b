"""Approximate neighbour ranking by importance-sampled pair occurrences.

Following the DIMSUM scheme (Zadeh and Carlsson, 2013, "Dimension
Independent Matrix Square using MapReduce"), each pair occurrence (a, b) is
kept with probability ``p = min(1, gamma / sqrt(N(a) N(b)))`` and its weight
divided by ``p``, so every summed weight S(a, b) stays an unbiased estimate.
Pairs of popular apps make most occurrences and get the smallest ``p``, so
the pair shuffle (the largest one of the scoring) shrinks most where the data
is densest, including around a hot app. Scores whose true value
S / sqrt(N(a) N(b)) is large are estimated with small relative error; the
rare pairs (small N) are kept whole.

Every usage row is still read and every basket built; only pair emissions
are sampled. The coin of each occurrence is a hash of its user, positions
and a seed, so reruns and retried tasks draw the same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions import normalised_log_score, pair_contribution

_UNIT = float(2**53)


def baskets_with_popularity(eligible: DataFrame, popularity: DataFrame) -> DataFrame:
    """``user_id, basket, m`` with each entry's popularity carried along.

    Entries are ``(item_id, usage_time, popularity)`` sorted by item, then
    time. The popularity lookup is a join on the app; Spark broadcasts the
    catalogue when it is small and otherwise splits a hot app's partition
    under adaptive execution, since the next step re-shuffles by user.
    """
    entries = eligible.join(popularity, "item_id")
    entry = F.struct("item_id", "usage_time", "popularity")
    return (
        entries.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("basket"))
        .withColumn("m", F.size("basket"))
    )


def sampled_pair_scores(baskets: DataFrame, gamma: float, seed: int = 17, self_pairs: bool = True) -> DataFrame:
    """``item_a, item_b, weight, pop_a, pop_b, score`` from sampled occurrences."""
    first = baskets.select("user_id", "m", "basket", F.posexplode("basket").alias("i", "x"))
    later = F.slice("basket", F.col("i") + 2, F.col("m") - F.col("i") - 1)
    pairs = first.select("user_id", "m", "i", "x", F.posexplode(later).alias("k", "y"))
    if not self_pairs:
        pairs = pairs.where(F.col("x.item_id") != F.col("y.item_id"))
    keep = F.least(
        F.lit(1.0),
        F.lit(float(gamma)) / F.sqrt(F.col("x.popularity").cast("double") * F.col("y.popularity").cast("double")),
    )
    coin = F.xxhash64("user_id", "i", "k", F.lit(seed)).bitwiseAND(F.lit(2**53 - 1)).cast("double") / F.lit(_UNIT)
    sampled = pairs.where(coin < keep).select(
        F.col("x.item_id").alias("item_a"),
        F.col("y.item_id").alias("item_b"),
        F.col("x.popularity").alias("pop_a"),
        F.col("y.popularity").alias("pop_b"),
        (pair_contribution("m", "x.usage_time", "y.usage_time") / keep).alias("w"),
    )
    weights = sampled.groupBy("item_a", "item_b", "pop_a", "pop_b").agg(F.sum("w").alias("weight"))
    return weights.select(
        "item_a", "item_b", "weight", "pop_a", "pop_b", normalised_log_score("weight", "pop_a", "pop_b").alias("score")
    )
