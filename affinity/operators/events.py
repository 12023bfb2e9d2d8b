"""Time windows over event logs, event de-duplication and merged installs.

Windows are half-open, ``[as_of - days, as_of)``, on the event's own
timestamp; the filing day plays no part, so late-filed rows count by their
time. Bounds are literals, so the Parquet scan can skip row groups by them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.params import AD_LOOKBACK_DAYS, INSTALL_LOOKBACK_DAYS


def _instant(value: str | datetime) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(value)


def _ntz(value: datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(ts: Column | str, as_of: str | datetime, days: int) -> Column:
    """``as_of - days <= ts < as_of``."""
    end = _instant(as_of)
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= _ntz(end - timedelta(days=days))) & (col < _ntz(end))


def lookback_events(events: DataFrame, as_of: str | datetime, days: int = AD_LOOKBACK_DAYS) -> DataFrame:
    """One row per distinct ``(event_type, event_id)`` with its time in the window.

    Repeated deliveries of an id are identical rows, so whole rows are compared
    and a hash aggregate with map-side combining does it: even an id delivered
    millions of times shuffles one row per map task, and nothing is sorted.
    """
    return events.where(in_window("event_ts", as_of, days)).distinct()


# Event types and the count columns of the per-app event tables.
COUNT_COLUMNS = {"show": "shows", "click": "clicks", "conversion": "conversions"}


def _typed_counts() -> list:
    return [F.count_if(F.col("event_type") == t).alias(c) for t, c in COUNT_COLUMNS.items()]


def item_event_counts(events: DataFrame) -> DataFrame:
    """``item_id, shows, clicks, conversions``: distinct events per app, all users.

    ``events`` must already be de-duplicated. One aggregate serves every event
    type, so both rates of an app come from a single pass.
    """
    return events.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(*_typed_counts())


def user_item_counts(events: DataFrame, null_user: bool = False) -> DataFrame:
    """``user_id, item_id, shows, clicks, conversions`` for non-null users and apps.

    With ``null_user``, events without a user are counted too, as those of one null user.

    Pre-aggregating per user and app before any join with an audience means
    a user with millions of events (a placeholder device) reaches that join
    as one row per app it saw, not as millions of rows.
    """
    return (
        events.where(F.col("item_id").isNotNull() & (F.lit(null_user) | F.col("user_id").isNotNull()))
        .groupBy("user_id", "item_id")
        .agg(*_typed_counts())
    )


def merged_installs(installs: DataFrame, as_of: str | datetime, days: int = INSTALL_LOOKBACK_DAYS) -> DataFrame:
    """``user_id, item_id``: who installed what in the window, one row per pair.

    Re-installs and repeated deliveries merge; a null user is its own row;
    installs with no app are dropped.
    """
    return (
        installs.where(in_window("install_ts", as_of, days) & F.col("item_id").isNotNull())
        .select("user_id", "item_id")
        .distinct()
    )


def install_history(installs: DataFrame, as_of: str | datetime, days: int = INSTALL_LOOKBACK_DAYS) -> DataFrame:
    """``user_id, item_id, last_install_ts``: the latest install in the window."""
    return (
        installs.where(in_window("install_ts", as_of, days) & F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.max("install_ts").alias("last_install_ts"))
    )


def merge_installs(
    state: DataFrame, arrivals: DataFrame, as_of: str | datetime, days: int = INSTALL_LOOKBACK_DAYS
) -> DataFrame:
    """Upsert newly arrived installs into a merged install table.

    ``state`` has ``user_id, item_id, last_install_ts``; ``arrivals`` has
    ``user_id, item_id, install_ts`` (any filing day, so late rows merge by
    their install time). Each (user, app) keeps its latest install before
    ``as_of``; pairs whose latest install is older than ``days`` expire.
    Applying the same arrivals twice changes nothing.
    """
    end = _instant(as_of)
    fresh = (
        arrivals.where(F.col("item_id").isNotNull() & (F.col("install_ts") < _ntz(end)))
        .select("user_id", "item_id", F.col("install_ts").alias("last_install_ts"))
    )
    return (
        state.select("user_id", "item_id", "last_install_ts")
        .unionByName(fresh)
        .groupBy("user_id", "item_id")
        .agg(F.max("last_install_ts").alias("last_install_ts"))
        .where(F.col("last_install_ts") >= _ntz(end - timedelta(days=days)))
    )
