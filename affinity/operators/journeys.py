"""What happens between an ad and an install: delays, and credit for every slot on the way."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.audience import offered_apps


def _known(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct events of known users on offered apps."""
    return events.where("user_id IS NOT NULL").join(offered_apps(offers), "item_id", "left_semi").distinct()


def install_delay(clicks: DataFrame, conversions: DataFrame, offers: DataFrame, end: str) -> DataFrame:
    """``pkg, hours, at_risk, installs, installed_share``: how long after a first click users install.

    Each user of an app is followed from the first click to the first
    conversion from then on, or to ``end`` if there is none. ``at_risk`` users
    were followed for at least so many whole hours. ``installed_share`` is the
    product-limit estimate of those who install within that time; users who
    have not installed yet count as long as they were followed. Both logs have
    ``user_id, item_id, event_ts``; rows at or after ``end`` don't count.
    """
    until = F.lit(end).cast("timestamp_ntz")
    keys = ["user_id", "item_id"]
    clicked = _known(clicks.where(F.col("event_ts") < until).select(*keys, "event_ts"), offers)
    first = clicked.groupBy(*keys).agg(F.min("event_ts").alias("clicked"))
    installs = _known(conversions.where(F.col("event_ts") < until).select(*keys, "event_ts"), offers)
    installed = (
        installs.join(first, keys)
        .where("event_ts >= clicked")
        .groupBy(*keys)
        .agg(F.min("event_ts").alias("installed"))
    )
    hours = F.expr("cast(cast(coalesce(installed, until) - clicked as interval hour) as int)")
    followed = first.join(installed, keys, "left").withColumn("until", until).withColumn("hours", hours)
    counts = followed.groupBy("item_id", "hours").agg(F.count(F.lit(1)).alias("users"), F.count("installed").alias("installs"))
    later = Window.partitionBy("item_id").orderBy(F.desc("hours"))
    earlier = Window.partitionBy("item_id").orderBy("hours")
    at_risk = counts.withColumn("at_risk", F.sum("users").over(later)).where("installs > 0")
    left = F.product(1 - F.col("installs") / F.col("at_risk")).over(earlier)
    return at_risk.select(F.col("item_id").alias("pkg"), "hours", "at_risk", "installs", (1 - left).alias("installed_share"))


def slot_steps(shows: DataFrame, conversions: DataFrame, offers: DataFrame) -> DataFrame:
    """``item_id, slot, starts, following, converts, ends, times``: how often each step between slots was taken.

    A user's shows and conversions of an app stand in time order, shows first
    at equal times, then smaller ids. A conversion ends a path, and so does the
    last show. A step leads from ``slot`` to the slot ``following``, or to a
    conversion (``converts``) or the end (``ends``); ``starts`` says whether a
    path opens with it. Neighbours are looked up within hours, and across hours
    from one row per hour, so a device with a third of all shows is no single
    task's work.
    """
    keys = ["user_id", "item_id"]
    show = _known(shows.select(*keys, "event_ts", "event_id", "slot"), offers).withColumn("kind", F.lit(0))
    end = _known(conversions.select(*keys, "event_ts", "event_id"), offers).withColumn("kind", F.lit(1))
    events = (
        show.unionByName(end.withColumn("slot", F.lit(None).cast("string")))
        .withColumn("event", F.struct("event_ts", "kind", "event_id", "slot"))
        .withColumn("hour", F.date_trunc("hour", "event_ts"))
        .select(*keys, "hour", "event")
    )
    by_hour = Window.partitionBy(*keys).orderBy("hour")
    hours = (
        events.groupBy(*keys, "hour")
        .agg(F.min("event").alias("first"), F.max("event").alias("last"))
        .select(*keys, "hour", F.lead("first").over(by_hour).alias("after"), F.lag("last").over(by_hour).alias("before"))
    )
    within = Window.partitionBy(*keys, "hour").orderBy("event")
    steps = (
        events.withColumn("next", F.lead("event").over(within))
        .withColumn("previous", F.lag("event").over(within))
        .where("event.kind = 0")
        .join(hours, [*keys, "hour"])
        .withColumn("next", F.coalesce("next", "after"))
        .withColumn("previous", F.coalesce("previous", "before"))
    )
    return steps.groupBy(
        "item_id",
        F.col("event.slot").alias("slot"),
        F.coalesce(F.col("previous.kind") == 1, F.lit(True)).alias("starts"),
        F.col("next.slot").alias("following"),
        F.coalesce(F.col("next.kind") == 1, F.lit(False)).alias("converts"),
        F.col("next").isNull().alias("ends"),
    ).agg(F.count(F.lit(1)).alias("times"))


def _conversion_chance(starts: np.ndarray, moves: np.ndarray, converts: np.ndarray, without: int | None = None) -> float:
    """Chance that a walk converts; reaching the slot ``without`` means it doesn't."""
    moves, converts = moves.copy(), converts.copy()
    if without is not None:
        moves[without], converts[without] = 0.0, 0.0
    return float(starts @ np.linalg.solve(np.eye(len(moves)) - moves, converts))


def slot_credit(shows: DataFrame, conversions: DataFrame, offers: DataFrame) -> DataFrame:
    """``pkg, slot, removal_effect, credit``: conversions shared among the slots that led to them.

    Steps are drawn by their observed shares (``slot_steps``). A slot's removal
    effect is the share of conversions lost if every path that reaches it
    ended there; credits are in proportion and add up to the converted paths.
    A null slot is a slot; apps without a converted path have no rows. The
    number of slots is that of places for ads, so one app's steps are few.
    """

    def credits(steps: pd.DataFrame) -> pd.DataFrame:
        # Null slots get a name of their own: a tuple sorts and compares like any other.
        names = [(s is not None, s or "") for s in steps["slot"]]
        following = [(s is not None, s or "") for s in steps["following"]]
        slots = sorted(set(names))
        at = {slot: i for i, slot in enumerate(slots)}
        starts, converts, moves = np.zeros(len(slots)), np.zeros(len(slots)), np.zeros((len(slots), len(slots)))
        left = np.zeros(len(slots))
        rows = zip(names, steps["starts"], following, steps["converts"], steps["ends"], steps["times"])
        for slot, opens, after, converted, ended, times in rows:
            i = at[slot]
            left[i] += times
            starts[i] += times * opens
            if converted:
                converts[i] += times
            elif not ended:
                moves[i, at[after]] += times
        paths = converts.sum()
        if not paths:
            return pd.DataFrame(columns=["pkg", "slot", "removal_effect", "credit"])
        chain = (starts / starts.sum(), moves / left[:, None], converts / left)
        whole = _conversion_chance(*chain)
        effects = np.array([1 - _conversion_chance(*chain, i) / whole for i in range(len(slots))])
        return pd.DataFrame(
            {
                "pkg": steps["item_id"].iloc[0],
                "slot": pd.Series([name if known else None for known, name in slots], dtype="object"),
                "removal_effect": effects,
                "credit": paths * effects / effects.sum(),
            }
        )

    schema = "pkg string, slot string, removal_effect double, credit double"
    return slot_steps(shows, conversions, offers).groupBy("item_id").applyInPandas(credits, schema)
