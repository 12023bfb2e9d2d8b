"""Publishing streamed results as versioned folders, and running streams.

Every micro-batch writes its whole current result as the version of its batch
id (``affinity.sources.versions``). A retried batch has the same id and
rewrites the same version with the same rows, so publishing is exactly-once
on top of the stream's checkpoint. Readers take the newest committed version,
also when it has no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinity.sources.versions import latest_commit, latest_version, publish_version, versions_path


def start_publishing(
    result: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    published: str,
    checkpoint: str,
    once: bool = True,
    output_mode: str = "complete",
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream whose every micro-batch publishes ``build(batch)``.

    ``result`` is a streaming aggregate; in complete mode each batch holds
    its whole current state. With ``once`` the stream processes what has
    arrived and stops; otherwise it keeps running on ``processing_time``.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(build(batch), published, batch_id)

    writer = result.writeStream.outputMode(output_mode).foreachBatch(publish).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_once(
    spark: SparkSession,
    result: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    published: str,
    checkpoint: str,
) -> DataFrame:
    """Process everything that has arrived, then return the published result."""
    query = start_publishing(result, build, published, checkpoint, once=True)
    query.awaitTermination()
    return latest_version(spark, published)


def start_changelog(
    result: DataFrame,
    published: str,
    checkpoint: str,
    once: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that publishes only the rows each micro-batch changed.

    ``result`` is a streaming aggregate run in update mode: a trigger writes
    just the keys whose values changed, as one version, so its cost follows
    the new input rather than the whole state. :func:`current_changelog`
    reads the latest value of every key.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch, published, batch_id)

    writer = result.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all committed versions, with their ``version``."""
    newest = latest_commit(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no version is committed below {root}")
    return spark.read.parquet(versions_path(root)).where(F.col("version") <= newest.version)


def current_changelog(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Each key's row from the newest committed version that holds it."""
    versions = committed_versions(spark, root)
    values = [c for c in versions.columns if c not in (*keys, "version")]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("version")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
