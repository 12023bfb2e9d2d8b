"""What neighbours suggest to users, how well that holds, and how it drifts.

All functions take ranked neighbours (``item_id, neighbor_id, score, rn``)
and ``user_id, item_id`` tables of distinct installs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions import rank_key
from affinity.operators.numbering import number_items
from affinity.params import AUDIENCE_TIERS, SCORE_DIGITS
from affinity.sources.workspace import new_work_dir

SUGGESTED_ITEMS = 20

# Suggestions that one task makes and sums, at most about so many.
SUGGESTIONS_PER_TASK = 4_000_000


def suggestions(owned: DataFrame, neighbors: DataFrame, numbers: DataFrame, later: DataFrame | None = None) -> DataFrame:
    """``user_id, number, strength, best_rn, is_new``: neighbours of a user's apps that the user lacks.

    ``strength`` sums ``10^score`` over the user's apps that lead there, and
    ``best_rn`` is the best rank among them. ``numbers`` has ``item_id,
    number`` of every ranked item. With ``later``, installs that ``owned``
    lacks, these are marked ``is_new``; those that nothing suggests have no rank.

    A user's apps bring their neighbours as lists of numbers to the place where
    the user's rows lie. The many suggestions are made, summed and compared
    with what the user has there, and never move. Pass written tables: they are
    counted first, so that a task's share does not grow with the input.
    """
    known = owned.where(F.col("user_id").isNotNull())
    near = neighbors.join(numbers.withColumnRenamed("item_id", "neighbor_id"), "neighbor_id")

    def in_rank_order(column: Column) -> Column:
        return F.transform(F.sort_array(F.collect_list(F.struct("rn", column.alias("value")))), lambda e: e["value"])

    lists = near.groupBy("item_id").agg(
        in_rank_order(F.col("number")).alias("near"),
        in_rank_order(F.pow(F.lit(10.0), F.col("score"))).alias("strengths"),
    )

    def installed(installs: DataFrame, is_new: bool) -> DataFrame:
        return installs.join(numbers, "item_id").select(
            "user_id", F.array("number").alias("near"), F.lit(None).cast("array<double>").alias("strengths"), F.lit(is_new).alias("is_new")
        )

    rows = known.join(lists, "item_id").select("user_id", "near", "strengths", F.lit(None).cast("boolean").alias("is_new"))
    rows = rows.unionByName(installed(known, False))
    if later is not None:
        rows = rows.unionByName(installed(later, True))
    longest = neighbors.agg(F.max("rn")).first()[0] or 1
    least = int(owned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, known.count() * longest // SUGGESTIONS_PER_TASK)
    suggested = F.col("is_new").isNull()
    return (
        rows.repartition(parts, "user_id")
        .select("user_id", "strengths", "is_new", F.posexplode("near").alias("at", "number"))
        .groupBy("user_id", "number")
        .agg(
            F.sum(F.get("strengths", F.col("at"))).alias("strength"),
            F.min(F.when(suggested, F.col("at") + 1)).alias("best_rn"),
            F.coalesce(F.bool_or("is_new"), F.lit(False)).alias("is_new"),
            F.coalesce(F.bool_or(~F.col("is_new")), F.lit(False)).alias("is_owned"),
        )
        .where("NOT is_owned")
        .drop("is_owned")
    )


def _numbers(neighbors: DataFrame, purpose: str) -> DataFrame:
    ranked = neighbors.select(F.explode(F.array("item_id", "neighbor_id")).alias("item_id"))
    return number_items(ranked, new_work_dir(neighbors.sparkSession, purpose))


def recommend(owned: DataFrame, neighbors: DataFrame, top_k: int = SUGGESTED_ITEMS) -> DataFrame:
    """``user_id, item_id, score, rn``: each user's ``top_k`` strongest suggestions."""
    numbers = _numbers(neighbors, "recommend")
    order = Window.partitionBy("user_id").orderBy(F.desc(rank_key("score", SCORE_DIGITS)), F.asc("number"))
    scored = suggestions(owned, neighbors, numbers).select("user_id", "number", F.log10("strength").alias("score"))
    best = scored.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= top_k)
    return best.join(numbers, "number").select("user_id", "item_id", "score", "rn")


def backtest(
    owned: DataFrame, later: DataFrame, neighbors: DataFrame, tiers: Sequence[int] = AUDIENCE_TIERS
) -> DataFrame:
    """``tier, suggested, new_installs, hits, precision, recall``: one row per tier.

    ``later`` holds the installs after ``owned``. Of these, apps that the
    neighbours rank, new to a user who owned some app before, count as new
    installs. All tiers come from one pass over the suggestions.
    """
    known = owned.where(F.col("user_id").isNotNull())
    ranked = neighbors.where("rn = 1").select("item_id")
    new = later.join(known.select("user_id").distinct(), "user_id", "left_semi").join(ranked, "item_id", "left_semi")
    near = neighbors.where(F.col("rn") <= max(tiers))
    # A new install that nothing suggested has no rank and is in no tier.
    both = suggestions(known, near, _numbers(neighbors, "backtest"), new)
    rows = [
        F.struct(
            F.lit(int(k)).alias("tier"),
            F.count_if(F.col("best_rn") <= k).alias("suggested"),
            F.count_if("is_new").alias("new_installs"),
            F.count_if((F.col("best_rn") <= k) & F.col("is_new")).alias("hits"),
        )
        for k in sorted(tiers)
    ]
    return (
        both.agg(F.array(*rows).alias("rows"))
        .select(F.inline("rows"))
        .withColumn("precision", F.try_divide("hits", "suggested"))
        .withColumn("recall", F.try_divide("hits", "new_installs"))
    )


def neighbor_stability(before: DataFrame, after: DataFrame, top_k: int = SUGGESTED_ITEMS) -> DataFrame:
    """``item_id, neighbors_before, kept, share``: how many of an item's closest neighbours stay.

    A self pair holds two ranks but is one neighbour.
    """
    keys = ["item_id", "neighbor_id"]
    old, new = (ranking.where(F.col("rn") <= top_k).select(*keys).distinct() for ranking in (before, after))
    return (
        old.join(new.withColumn("stays", F.lit(True)), keys, "left")
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("neighbors_before"), F.count("stays").alias("kept"))
        .withColumn("share", F.col("kept") / F.col("neighbors_before"))
    )
