"""Audiences: users who installed a top-K neighbour of an advertised app.

An audience is pooled over all offers and tiers are cumulative: a user is in
audience K when some merged install of theirs is ranked 1..K among the
neighbours of some offer. Users who already have the advertised app stay in.

All tiers come from one pass: each targeted app keeps its best rank over all
offers, each user their best rank over their installs, and the tier is that
rank rounded up to a tier bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.params import AUDIENCE_TIERS, BROADCAST_ROW_LIMIT


def offered_apps(offers: DataFrame) -> DataFrame:
    """``item_id``: each advertised app once."""
    return offers.select(F.col("pkg").alias("item_id")).distinct()


def offers_are_small(offers: DataFrame, broadcast_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether the distinct offered apps fit the broadcast limit.

    The count runs on the small offers table only.
    """
    return offers.select("pkg").distinct().count() <= broadcast_limit


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def occurrences_touching(occurrences: DataFrame, apps: DataFrame, small: bool = True) -> DataFrame:
    """Pair occurrences with at least one end in ``apps`` (``item_id``).

    Applied before pairs are summed, this keeps only what the rankings of
    those apps need, so the pair shuffle carries only their pairs. With
    ``small``, ``apps`` is broadcast and both tests are map-side lookups.
    """
    left = _maybe_broadcast(apps.select(F.col("item_id").alias("item_a"), F.lit(True).alias("_a")), small)
    right = _maybe_broadcast(apps.select(F.col("item_id").alias("item_b"), F.lit(True).alias("_b")), small)
    flagged = occurrences.join(left, "item_a", "left").join(right, "item_b", "left")
    return flagged.where(F.col("_a").isNotNull() | F.col("_b").isNotNull()).drop("_a", "_b")


def edges_of(edges: DataFrame, apps: DataFrame, small: bool = True) -> DataFrame:
    """Edges whose ``item_id`` is in ``apps``, broadcast-matched when ``small``."""
    return edges.join(_maybe_broadcast(apps, small), "item_id", "left_semi")


def offer_neighbors(offers: DataFrame, neighbors: DataFrame) -> DataFrame:
    """``pkg, neighbor_id, score, rn``: ranked neighbours of every offer row."""
    return offers.join(neighbors, offers["pkg"] == neighbors["item_id"]).select("pkg", "neighbor_id", "score", "rn")


def target_items(offers: DataFrame, neighbors: DataFrame, max_rank: int) -> DataFrame:
    """``neighbor_id, best_rn``: apps ranked 1..max_rank for some offer.

    At most ``max_rank`` rows per distinct offered app.
    """
    return (
        neighbors.where(F.col("rn") <= max_rank)
        .join(offered_apps(offers), "item_id", "left_semi")
        .groupBy("neighbor_id")
        .agg(F.min("rn").alias("best_rn"))
    )


def _tier_of(rank: Column, bounds: Sequence[int]) -> Column:
    tier = None
    for k in sorted(bounds):
        tier = F.when(rank <= k, F.lit(int(k))) if tier is None else tier.when(rank <= k, F.lit(int(k)))
    return tier


def member_ranks(
    installed: DataFrame,
    offers: DataFrame,
    neighbors: DataFrame,
    bounds: Sequence[int] = AUDIENCE_TIERS,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """``user_id, best_rn``: one row per merged install of a targeted app.

    The targeted apps number at most ``max(bounds)`` per distinct offered
    app. That bound is checked on the (small) offers table; within the limit
    the targets are broadcast, so installs are never shuffled by app (one
    app may hold a large share of them). Beyond it, Spark's own join choice
    (with skew-splitting under adaptive execution) applies.
    """
    max_rank = max(bounds)
    targets = target_items(offers, neighbors, max_rank)
    offered_count = offers.select("pkg").distinct().count()
    if offered_count * max_rank <= broadcast_limit:
        targets = F.broadcast(targets)
    return installed.join(targets, installed["item_id"] == targets["neighbor_id"]).select("user_id", "best_rn")


def audience_tiers(members: DataFrame, bounds: Sequence[int] = AUDIENCE_TIERS) -> DataFrame:
    """``user_id, tier``: each targeted user with the tightest tier holding them.

    The minimum is partially aggregated per map task, so a user with many
    installs costs one shuffled row per task. A null user is one row.
    """
    best = members.groupBy("user_id").agg(F.min("best_rn").alias("best_rn"))
    return best.select("user_id", _tier_of(F.col("best_rn"), bounds).cast("int").alias("tier"))


def audience(tiers: DataFrame, k: int) -> DataFrame:
    """``user_id``: the members of audience ``k``."""
    return tiers.where(F.col("tier") <= k).select("user_id")


def audience_sizes(tiers: DataFrame, bounds: Sequence[int] = AUDIENCE_TIERS) -> DataFrame:
    """``tier, users``: non-null members per tier, in one aggregate."""
    sizes = [
        F.struct(F.lit(int(k)).alias("tier"), F.count(F.when(F.col("tier") <= k, F.col("user_id"))).alias("users"))
        for k in sorted(bounds)
    ]
    return tiers.agg(F.array(*sizes).alias("sizes")).select(F.inline("sizes"))


def approx_audience_sizes(
    members: DataFrame, bounds: Sequence[int] = AUDIENCE_TIERS, relative_sd: float = 0.01
) -> DataFrame:
    """``tier, users_estimate``: HyperLogLog estimates of the tier sizes.

    Works on the member rows directly: no shuffle by user is needed, only
    fixed-size sketches are merged. Null users are not counted.
    """
    sizes = [
        F.struct(
            F.lit(int(k)).alias("tier"),
            F.approx_count_distinct(F.when(F.col("best_rn") <= k, F.col("user_id")), relative_sd)
            .cast("double")
            .alias("users_estimate"),
        )
        for k in sorted(bounds)
    ]
    return members.agg(F.array(*sizes).alias("sizes")).select(F.inline("sizes"))


def audience_reach(
    offers: DataFrame, tiers: DataFrame, installs: DataFrame, bounds: Sequence[int] = AUDIENCE_TIERS
) -> DataFrame:
    """``offer_id, pkg, tier, members, installers, ad_installers`` per offer row and tier.

    ``installs`` has ``user_id, item_id, channel`` of the report window. It is
    merged per user and app before it meets the audience, so re-installs and
    repeated deliveries count once. Offers that nobody installed have zeros.
    """
    merged = (
        installs.where(F.col("user_id").isNotNull())
        .join(offered_apps(offers), "item_id", "left_semi")
        .groupBy("user_id", "item_id")
        .agg(F.coalesce(F.max(F.col("channel") == "ad"), F.lit(False)).alias("by_ad"))
    )
    all_bounds = F.array(*[F.lit(int(k)) for k in sorted(bounds)])
    counts = (
        merged.join(tiers, "user_id")
        .select("item_id", "by_ad", F.explode(F.filter(all_bounds, lambda k: k >= F.col("tier"))).alias("tier"))
        .groupBy(F.col("item_id").alias("pkg"), "tier")
        .agg(F.count(F.lit(1)).alias("installers"), F.count_if("by_ad").alias("ad_installers"))
    )
    return (
        offers.select("offer_id", "pkg", F.explode(all_bounds).alias("tier"))
        .join(audience_sizes(tiers, bounds), "tier")
        .join(counts, ["pkg", "tier"], "left")
        .select(
            "offer_id",
            "pkg",
            "tier",
            F.col("users").alias("members"),
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("installers", "ad_installers")),
        )
    )
