"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.params import HOT_KEY_SHARE


def hot_keys(rows: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Non-null keys holding more than ``share`` of all rows of ``rows``.

    At most ``1 / share`` keys can pass, so the result is safe to broadcast.
    Counts are partially aggregated per map task; the total is a scalar
    subquery.
    """
    total = rows.agg(F.count(F.lit(1)).alias("rows")).scalar()
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows").cast("double") > total.cast("double") * F.lit(share)).select(key)


def semi_join_balanced(rows: DataFrame, members: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is in ``members`` (a left semi join).

    Rows of hot keys never enter the shuffle: the members among the hot keys
    (at most ``1 / share`` of them) are broadcast and matched map-side. The
    remaining rows take an ordinary shuffled semi join, in which no key holds
    more than ``share`` of the rows. A null key never matches.
    """
    hot = F.broadcast(hot_keys(rows, key, share))
    hot_members = F.broadcast(members.select(key).join(hot, key, "left_semi"))
    from_hot = rows.join(hot_members, key, "left_semi")
    rest = rows.join(hot, key, "left_anti").join(members.select(key), key, "left_semi")
    return from_hot.unionByName(rest)
