"""Last-click attribution kept current while clicks and conversions arrive.

Either log may run ahead of the other, and a click counts however late it is
filed, so what has arrived is stored by event day. A micro-batch then does two
things: its new conversions look for clicks among the days before them, and
its new clicks look for earlier conversions in the days after them. Both read
only those days. The batch publishes what it found; a conversion's click is
the latest one that any batch found for it. Since the latest of several clicks
depends neither on their order nor on repeats, any order of arrival, any split
into batches and any repeated delivery end at the same result, and a batch
that is run again after a stop replaces its own rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinity.operators.attribution import LOOKBACK_DAYS, last_clicks
from affinity.sources import bind_events, new_work_dir, stream_table
from affinity.sources.versions import publish_version
from affinity.streaming.publish import committed_versions

_ARRIVED = (
    "event_id bigint, user_id string, item_id string, event_ts timestamp_ntz, version bigint, event_type string, day date"
)
_CONVERSION = ("conversion_id", "user_id", "item_id", "conversion_ts")


def _found_clicks(spark: SparkSession, arrivals: str, batch_id: int, days: int) -> DataFrame:
    """What one stored batch adds: its conversions, and earlier ones that its clicks can have led to."""
    stored = spark.read.schema(_ARRIVED).parquet(arrivals).where(F.col("version") <= batch_id)
    clicks, conversions = (stored.where(F.col("event_type") == kind) for kind in ("click", "conversion"))
    new = F.col("version") == batch_id
    touched = stored.where(new & F.col("day").isNotNull()).select("event_type", "day").distinct().collect()
    before = {row.day - timedelta(days=n) for row in touched if row.event_type == "conversion" for n in range(days + 1)}
    after = {row.day + timedelta(days=n) for row in touched if row.event_type == "click" for n in range(days + 1)}
    arrived = last_clicks(clicks.where(F.col("day").isin(before)), conversions.where(new), days)
    corrected = last_clicks(clicks.where(new), conversions.where(~new & F.col("day").isin(after)), days)
    return arrived.unionByName(corrected.where(F.col("click_id").isNotNull()))


def start_attribution(
    clicks: DataFrame,
    conversions: DataFrame,
    root: str,
    days: int = LOOKBACK_DAYS,
    once: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that attributes conversions below the folder ``root``.

    Both inputs are streams of ``event_type, event_id, user_id, item_id,
    event_ts``. ``root`` keeps the arrived events, the published rows and the
    stream's checkpoint; starting again with the same folder resumes. With
    ``once`` the stream handles what has arrived and stops.
    """
    arrivals = f"{root}/arrivals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        stored = batch.distinct().withColumn("day", F.to_date("event_ts"))
        stored.write.mode("overwrite").partitionBy("event_type", "day").parquet(f"{arrivals}/version={batch_id}")
        publish_version(_found_clicks(batch.sparkSession, arrivals, batch_id, days), f"{root}/published", batch_id)

    writer = clicks.unionByName(conversions).writeStream.foreachBatch(publish)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every conversion so far with its last click, as ``last_clicks`` returns them."""
    click = F.when(F.col("click_id").isNotNull(), F.struct("click_ts", "click_id"))
    latest = committed_versions(spark, f"{root}/published").groupBy(*_CONVERSION).agg(F.max(click).alias("click"))
    return latest.select(*_CONVERSION, "click.click_id", "click.click_ts")


def streaming_conversion_attribution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every ad-driven install with its last click, after streaming both logs."""
    root = new_work_dir(spark, "stream-attribution")
    clicks, conversions = (
        bind_events(stream_table(spark, folder, table), kind)
        for table, kind in (("ad_clicks", "click"), ("ad_conversions", "conversion"))
    )
    start_attribution(clicks, conversions, root).awaitTermination()
    return current_attribution(spark, root)
