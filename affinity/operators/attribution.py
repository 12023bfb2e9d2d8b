"""Last-click attribution: the click that led to each conversion.

A conversion belongs to the latest click of the same user on the same app
within the lookback before it. Clicks and conversions are ordered together
instead of joined pair by pair, so a user with many clicks on one app costs a
sort, not a product. That order is taken within hours: what came before an
hour is known from one row per earlier hour, so even a placeholder device
that clicks all day on one app spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK_DAYS = 3
_KEYS = ("user_id", "item_id", "hour")


def last_clicks(clicks: DataFrame, conversions: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """``conversion_id, user_id, item_id, conversion_ts, click_id, click_ts``.

    Both inputs have ``event_id, user_id, item_id, event_ts``; repeated
    deliveries are identical rows and count once. Of clicks at the same time
    the largest id wins, and a click at the time of the conversion counts.
    Conversions without such a click, or with a null user or app, keep null
    click columns.
    """
    columns = ("event_id", "user_id", "item_id", "event_ts")
    known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    converted = conversions.select(*columns).distinct()
    click = F.struct(F.col("event_ts").alias("click_ts"), F.col("event_id").alias("click_id"))
    no_click = F.lit(None).cast("struct<click_ts:timestamp_ntz,click_id:bigint>")
    events = (
        clicks.where(known)
        .select("user_id", "item_id", "event_ts", F.lit(None).cast("bigint").alias("conversion_id"), click.alias("click"))
        .unionByName(
            converted.where(known).select(
                "user_id", "item_id", "event_ts", F.col("event_id").alias("conversion_id"), no_click.alias("click")
            )
        )
        .withColumn("hour", F.date_trunc("hour", "event_ts"))
    )
    # Structs compare by time first, so the largest click is the latest one.
    # The window's default frame takes in events of the same time.
    within = F.max("click").over(Window.partitionBy(*_KEYS).orderBy("event_ts"))
    hours = Window.partitionBy("user_id", "item_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        events.groupBy(*_KEYS)
        .agg(F.max("click").alias("latest"))
        .select(*_KEYS, F.max("latest").over(hours).alias("earlier"))
        .where(F.col("earlier").isNotNull())
    )
    found = (
        events.withColumn("within", within)
        .where(F.col("conversion_id").isNotNull())
        .join(before, list(_KEYS), "left")
        .withColumn("last", F.coalesce("within", "earlier"))
    )
    recent = F.col("last.click_ts") >= F.col("event_ts") - F.make_dt_interval(F.lit(days))
    matched = found.select(
        "conversion_id",
        "user_id",
        "item_id",
        F.col("event_ts").alias("conversion_ts"),
        F.when(recent, F.col("last.click_id")).alias("click_id"),
        F.when(recent, F.col("last.click_ts")).alias("click_ts"),
    )
    unknown = converted.where(~known).select(
        F.col("event_id").alias("conversion_id"),
        "user_id",
        "item_id",
        F.col("event_ts").alias("conversion_ts"),
        F.lit(None).cast("bigint").alias("click_id"),
        F.lit(None).cast("timestamp_ntz").alias("click_ts"),
    )
    return matched.unionByName(unknown)
