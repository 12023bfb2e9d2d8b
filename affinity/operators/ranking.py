"""Ranking of neighbour edges: per-item windows, top-K and nested lists.

Ties are broken deterministically: by the score rounded to ``SCORE_DIGITS``
decimals (descending), then by neighbour id in binary order (ascending), so
the rank does not depend on the order floating-point sums were taken in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions import rank_key
from affinity.params import SCORE_DIGITS

NEIGHBOR_COLUMNS = ("item_id", "neighbor_id", "score", "rn")


def rank_neighbors(edges: DataFrame, digits: int | None = SCORE_DIGITS, top_k: int | None = None) -> DataFrame:
    """``item_id, neighbor_id, score, rn``: edges numbered per item from 1.

    With ``top_k``, only ranks ``1..top_k`` are kept; the filter sits right on
    the window so Spark plans a ``WindowGroupLimit`` that trims each item's
    edges before the shuffle.
    """
    order = Window.partitionBy("item_id").orderBy(F.desc(rank_key("score", digits)), F.asc("neighbor_id"))
    ranked = edges.withColumn("rn", F.row_number().over(order))
    if top_k is not None:
        ranked = ranked.where(F.col("rn") <= top_k)
    return ranked.select(*NEIGHBOR_COLUMNS)


def top_neighbors(neighbors: DataFrame, k: int) -> DataFrame:
    """Rows of a ranked neighbour table with ``rn <= k``."""
    return neighbors.where(F.col("rn") <= k)


def neighbor_lists(edges: DataFrame, digits: int | None = SCORE_DIGITS) -> DataFrame:
    """``item_id, neighbors``: each item's edges as one list in rank order.

    Entry k (from 1) is the edge of rank k. One item's list holds at most one
    entry per co-used app (two for its self pair), so its size is bounded by
    the catalogue, not by the number of usage rows.
    """
    entry = F.struct(
        (-rank_key("score", digits)).alias("key"),
        F.col("neighbor_id"),
        F.col("score"),
    )
    return edges.groupBy("item_id").agg(
        F.transform(
            F.sort_array(F.collect_list(entry)),
            lambda e: F.struct(e["neighbor_id"].alias("neighbor_id"), e["score"].alias("score")),
        ).alias("neighbors")
    )


def explode_neighbor_lists(lists: DataFrame) -> DataFrame:
    """Ranked rows from :func:`neighbor_lists`: ``rn`` is the list position from 1."""
    return lists.select("item_id", F.posexplode("neighbors").alias("pos", "e")).select(
        "item_id",
        F.col("e.neighbor_id").alias("neighbor_id"),
        F.col("e.score").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rn"),
    )
