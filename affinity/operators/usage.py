"""Preparation of the usage log: game rows, activity, eligibility, popularity.

Pairs and popularity are taken over two different populations:

* pairs come from users with ``MIN..MAX`` game rows (``n`` counted before any
  null filter), using only their rows with both an item and a time;
* popularity counts every game row except those of non-null users with more
  than ``POPULARITY_MAX_EVENTS`` rows; rows with a null user or time count.

Skew: one user (a placeholder device, say) or the null user may hold a large
share of all rows. Activity is counted with map-side partial aggregation, so
it never moves a user's rows to one task. Rows with a null user never take
part in the shuffle by user. Users above a data-derived bound (more than
``HOT_USER_SHARE`` of all game rows, and more rows than either threshold) are
dropped map-side through a broadcast list that holds at most
``1 / HOT_USER_SHARE`` users, so no reducer of the shuffle by user receives
more than that share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.functions import has_prefix
from affinity.params import (
    GAME_CATEGORY_PREFIX,
    HOT_USER_SHARE,
    MAX_PAIRING_EVENTS,
    MIN_PAIRING_EVENTS,
    POPULARITY_MAX_EVENTS,
)


def _user():
    return F.col("user_id")


def game_rows(usage: DataFrame, prefix: str = GAME_CATEGORY_PREFIX, pattern: str | None = None) -> DataFrame:
    """Usage rows whose category starts with ``prefix`` (exact, untrimmed).

    A regular expression ``pattern`` may be given instead; unlike the prefix
    test it cannot be pushed into the Parquet scan.
    """
    cond = F.col("category").rlike(pattern) if pattern is not None else has_prefix("category", prefix)
    return usage.where(cond)


def user_activity(game: DataFrame) -> DataFrame:
    """``user_id, n``: game rows per user, nulls and repeats counted.

    All null users form one row. The count is partially aggregated in each
    map task, so a very active user costs one shuffled row per task.
    """
    return game.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def eligible_users(
    activity: DataFrame, min_events: int = MIN_PAIRING_EVENTS, max_events: int = MAX_PAIRING_EVENTS
) -> DataFrame:
    """Non-null users with ``min_events <= n <= max_events``: only they form pairs."""
    return activity.where(_user().isNotNull() & F.col("n").between(min_events, max_events))


def heavy_users(activity: DataFrame, max_events: int = POPULARITY_MAX_EVENTS) -> DataFrame:
    """Non-null users with ``n > max_events``, whose rows popularity leaves out."""
    return activity.where(_user().isNotNull() & (F.col("n") > max_events))


def known_activity(game: DataFrame) -> DataFrame:
    """:func:`user_activity` of the non-null users only.

    Every join with activity uses this one form, so the plans are identical
    and Spark computes and shuffles the aggregate once.
    """
    return user_activity(game).where(_user().isNotNull())


def hot_users(game: DataFrame, floor: int, share: float = HOT_USER_SHARE) -> DataFrame:
    """Users with more than ``max(floor, share * all game rows)`` game rows.

    At most ``1 / share`` users can pass that bound, whatever the data size,
    so the result is safe to broadcast. The total is a scalar subquery (a
    count of the game rows), not a driver-side collect.
    """
    total = game.agg(F.count(F.lit(1)).alias("rows")).scalar()
    bound = F.greatest(F.lit(float(floor)), total.cast("double") * F.lit(share))
    return known_activity(game).where(F.col("n") > bound).select("user_id")


def _rated_floor(max_events: int, popularity_max_events: int) -> int:
    return max(max_events, popularity_max_events)


def rated_rows(game: DataFrame, floor: int, share: float = HOT_USER_SHARE) -> DataFrame:
    """Game rows of non-null users, each with its user's ``n``.

    Users above :func:`hot_users` with ``floor`` are left out before the
    shuffle; ``floor`` must be at least both thresholds, so those users are
    neither eligible nor counted in popularity. The count is a window over the
    shuffle by user, whose buffer spills, so a long log of one user is no risk.
    """
    known = game.where(_user().isNotNull())
    cool = known.join(F.broadcast(hot_users(game, floor, share)), "user_id", "left_anti")
    return cool.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))


def eligible_usage(
    game: DataFrame,
    min_events: int = MIN_PAIRING_EVENTS,
    max_events: int = MAX_PAIRING_EVENTS,
    popularity_max_events: int = POPULARITY_MAX_EVENTS,
    hot_share: float = HOT_USER_SHARE,
) -> DataFrame:
    """``user_id, item_id, usage_time``: pairable game rows of eligible users.

    Eligibility uses ``n`` before the null filter, so an eligible user may end
    with 0 or 1 rows here. Repeated rows stay repeated.
    """
    rated = rated_rows(game, _rated_floor(max_events, popularity_max_events), hot_share)
    return rated.where(
        F.col("n").between(min_events, max_events) & F.col("item_id").isNotNull() & F.col("usage_time").isNotNull()
    ).select("user_id", "item_id", "usage_time")


def user_entries(
    game: DataFrame,
    max_events: int = MAX_PAIRING_EVENTS,
    popularity_max_events: int = POPULARITY_MAX_EVENTS,
    hot_share: float = HOT_USER_SHARE,
) -> DataFrame:
    """``user_id, entries``: all game rows of each non-null user who pairs or counts.

    An entry is ``(item_id, usage_time)``, nulls and repeats included, so the
    number of entries is the user's ``n``. Users above both thresholds are left
    out before arrays are built. Baskets and popularity both derive from this
    one shuffle of the log by user.
    """
    most = _rated_floor(max_events, popularity_max_events)
    rated = rated_rows(game, most, hot_share).where(F.col("n") <= most)
    return rated.groupBy("user_id").agg(F.collect_list(F.struct("item_id", "usage_time")).alias("entries"))


def item_popularity(entries: DataFrame, game: DataFrame, popularity_max_events: int = POPULARITY_MAX_EVENTS) -> DataFrame:
    """``item_id, popularity``: game rows per item, without heavy users' rows.

    Rows with a null user always count (they never match a heavy user); rows
    with a null time count; null items form one row.
    """
    counted = entries.where(F.size("entries") <= popularity_max_events)
    kept = counted.select(F.explode("entries").alias("entry")).select("entry.item_id")
    anonymous = game.where(_user().isNull()).select("item_id")
    return kept.unionByName(anonymous).groupBy("item_id").agg(F.count(F.lit(1)).alias("popularity"))


def counted_popularity(game: DataFrame, popularity_max_events: int = POPULARITY_MAX_EVENTS) -> DataFrame:
    """:func:`item_popularity` straight from the game rows, where no baskets are needed.

    Heavy users are a small part of all users, so Spark can mostly broadcast
    them; the rows then stay where they are and only counts are shuffled.
    """
    heavy = heavy_users(user_activity(game), popularity_max_events).select("user_id")
    return game.join(heavy, "user_id", "left_anti").groupBy("item_id").agg(F.count(F.lit(1)).alias("popularity"))


def user_baskets(entries: DataFrame, min_events: int = MIN_PAIRING_EVENTS, max_events: int = MAX_PAIRING_EVENTS) -> DataFrame:
    """``user_id, basket, m``: each eligible user's whole entries sorted by item, then time.

    Entries without an item or a time are left out, and so are users without
    any other; each basket holds at most ``max_events`` entries.
    """
    whole = F.filter("entries", lambda e: e["item_id"].isNotNull() & e["usage_time"].isNotNull())
    return (
        entries.where(F.size("entries").between(min_events, max_events))
        .select("user_id", F.sort_array(whole).alias("basket"))
        .withColumn("m", F.size("basket"))
        .where("m > 0")
    )


def split_unreadable_times(
    runs: DataFrame,
    user: str = "aid",
    item: str = "pkgname",
    time: str = "uptime",
    category: str = "gp",
) -> tuple[DataFrame, DataFrame]:
    """Split raw usage rows into bound usage and rows whose time is unreadable.

    A time is unreadable when it is present but is not a 64-bit integer: an
    optional sign and digits, nothing else (``'12.0'``, ``' 12'``, ``''`` and
    values out of range are unreadable; ``'+7'`` and ``'007'`` are 7). Null times are not
    unreadable; they simply make no pairs. Returns ``(usage, rejected)``:
    ``usage`` in the vocabulary of :func:`affinity.sources.bind_usage`, and
    ``rejected`` with the original columns.
    """
    fields = {f.name: f.dataType for f in runs.schema.fields}
    if time not in fields:
        raise ValueError(f"usage input has no time column {time!r}")
    dtype = fields[time]
    raw = F.col(time)
    if isinstance(dtype, T.StringType):
        parsed = raw.try_cast("bigint")
        # The cast alone would accept blanks around the digits.
        unreadable = raw.isNotNull() & (parsed.isNull() | ~raw.rlike(r"\A[+-]?[0-9]+\z"))
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        parsed = raw.cast("bigint")
        unreadable = F.lit(False)
    else:
        parsed = F.lit(None).cast("bigint")
        unreadable = raw.isNotNull()
    usage = runs.where(~unreadable).select(
        F.col(user).alias("user_id"),
        F.col(item).alias("item_id"),
        parsed.alias("usage_time"),
        F.col(category).alias("category"),
    )
    return usage, runs.where(unreadable)
