"""Activity, popularity and neighbours kept current as usage rows arrive.

The usage log is read as a file stream of game rows. A restarted stream
resumes from its checkpoint without counting a row twice:

* activity: game rows per user, a streaming aggregate in the state store;
* popularity: game rows per (user, app), likewise, from which each batch
  derives the users above the popularity threshold, so a user crossing it
  removes their earlier rows from the counts as well;
* neighbours: every batch's game rows as (user, app, time) with a copy count,
  stored as files under the batch's number, so a batch that runs again
  replaces its own rows. Each batch re-ranks all stored rows with the batch
  plan, so a user crossing an eligibility bound changes their earlier
  contributions.

Activity is published as a changelog (update mode: a trigger writes only the
users whose count changed). Popularity and neighbours need all rows to apply
the thresholds, so each micro-batch republishes them as a new version: exact,
at the price of recomputing them on every trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinity.operators import usage as U
from affinity.params import GAME_CATEGORY_PREFIX, POPULARITY_MAX_EVENTS
from affinity.plans.neighbors import ScoringParams, compact_neighbors
from affinity.sources import bind_usage, new_work_dir, stream_table
from affinity.sources.versions import latest_version, publish_version
from affinity.streaming.publish import committed_versions, current_changelog, run_once, start_changelog


def game_stream(
    spark: SparkSession, folder: str, prefix: str = GAME_CATEGORY_PREFIX, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Game rows of the usage log as a stream, in the usage vocabulary."""
    return U.game_rows(bind_usage(stream_table(spark, folder, "app_runs", max_files_per_trigger)), prefix)


def activity_state(game: DataFrame) -> DataFrame:
    """Streaming ``user_id, n``."""
    return U.user_activity(game)


def popularity_state(game: DataFrame) -> DataFrame:
    """Streaming ``user_id, item_id, rows``: game rows per user and app."""
    return game.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("rows"))


def popularity_from_cells(cells: DataFrame, max_events: int = POPULARITY_MAX_EVENTS) -> DataFrame:
    """``item_id, popularity`` from per-(user, app) row counts.

    A non-null user whose rows total more than ``max_events`` is left out
    entirely; null users always count.
    """
    totals = cells.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum("rows").alias("n"))
    light = totals.where(F.col("n") <= max_events).select("user_id")
    kept = cells.join(light, "user_id", "left_semi").unionByName(cells.where(F.col("user_id").isNull()))
    return kept.groupBy("item_id").agg(F.sum("rows").cast("bigint").alias("popularity"))


def rows_state(game: DataFrame) -> DataFrame:
    """``user_id, item_id, usage_time, copies``: the multiset of game rows, of a stream or of one batch."""
    return game.groupBy("user_id", "item_id", "usage_time").agg(F.count(F.lit(1)).alias("copies"))


def neighbors_from_rows(
    rows: DataFrame, params: ScoringParams = ScoringParams(), top_k: int | None = None
) -> DataFrame:
    """Ranked neighbours from the game-row multiset, by the batch plan."""
    usage = rows.select(
        "user_id",
        "item_id",
        "usage_time",
        F.lit(params.category_prefix).alias("category"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
    return compact_neighbors(usage, top_k, params)


def _run(spark: SparkSession, state: DataFrame, build, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    return run_once(spark, state, build, f"{work}/published", f"{work}/checkpoint")


def streaming_user_activity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user activity after streaming every usage row.

    Published as a changelog: each trigger writes only the users whose count
    changed, and the current table takes each user's newest count.
    """
    work = new_work_dir(spark, "stream-activity")
    stream = activity_state(game_stream(spark, folder))
    start_changelog(stream, f"{work}/published", f"{work}/checkpoint").awaitTermination()
    return current_changelog(spark, f"{work}/published", ["user_id"])


def streaming_item_popularity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Game app popularity after streaming every usage row."""
    return _run(spark, popularity_state(game_stream(spark, folder)), popularity_from_cells, "stream-popularity")


def start_neighbors(
    game: DataFrame, root: str, once: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the stream that keeps ranked neighbours of all ``game`` rows so far below the folder ``root``.

    ``root`` keeps the arrived rows, the published neighbours and the stream's
    checkpoint; starting again with the same folder resumes. With ``once`` the
    stream handles what has arrived and stops.
    """
    spark, arrivals = game.sparkSession, f"{root}/arrivals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(rows_state(batch), arrivals, batch_id)
        # Read by the caller's session: a stream's own one plans without adapting to the sizes it meets.
        publish_version(neighbors_from_rows(committed_versions(spark, arrivals)), f"{root}/published", batch_id)

    writer = game.writeStream.foreachBatch(publish).option("checkpointLocation", f"{root}/checkpoint")
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def streaming_item_neighbors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked neighbours after streaming every usage row."""
    root = new_work_dir(spark, "stream-neighbors")
    start_neighbors(game_stream(spark, folder), root).awaitTermination()
    return latest_version(spark, f"{root}/published")
