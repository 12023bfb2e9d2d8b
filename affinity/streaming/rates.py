"""Offer rates kept current as ad events arrive.

Events are read as file streams, kept to the report window by their own
timestamp (late-filed rows count like the others) and de-duplicated by event
id in the stream's state store, so a repeated delivery counts once however
far apart its copies arrive. The per-app counts are a streaming aggregate;
each micro-batch joins them to the offers and publishes the rates. Progress
and state live in the checkpoint, so a restarted stream resumes without
counting an event twice or losing one.

State: the de-duplication keeps one entry per distinct event id inside the
report window. Without a watermark that state is bounded by the window's
events, not by the whole log, since rows outside the window are dropped
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import events as E
from affinity.operators import rates as RT
from affinity.params import AD_LOOKBACK_DAYS, REPORT_DATE
from affinity.plans.campaign import CampaignPlan
from affinity.sources import EVENT_TABLES, bind_events, bind_offers, materialize, new_work_dir, read_table, stream_table
from affinity.streaming.publish import run_once, start_publishing


def event_stream(
    spark: SparkSession,
    folder: str,
    types: Sequence[str],
    as_of: str = REPORT_DATE,
    days: int = AD_LOOKBACK_DAYS,
    audience: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct in-window events of ``types`` as one stream.

    With ``audience`` (a static ``user_id`` table), only its members' events
    are kept; a null user never matches. For rates within an audience prefer
    :func:`audience_rate_builder` over per-user counts, which meets the
    audience after pre-aggregation.
    """
    streams = [
        bind_events(stream_table(spark, folder, EVENT_TABLES[t][0], max_files_per_trigger), t) for t in types
    ]
    events = streams[0]
    for s in streams[1:]:
        events = events.unionByName(s)
    events = events.where(E.in_window("event_ts", as_of, days))
    if audience is not None:
        events = events.join(audience.where(F.col("user_id").isNotNull()), "user_id")
    return events.dropDuplicates(["event_type", "event_id"])


def rate_counts(events: DataFrame) -> DataFrame:
    """Streaming ``item_id, shows, clicks, conversions`` counts."""
    return E.item_event_counts(events)


def offer_rate_builder(offers: DataFrame, metric: str):
    """Turn one batch of current counts into ``pkg, <metric>`` rows."""

    def build(counts: DataFrame) -> DataFrame:
        rates = counts.select("item_id", RT.metric_rate(metric).alias(metric)).where(F.col(metric).isNotNull())
        return RT.offer_rates(offers, rates)

    return build


def offer_rate_stream(
    spark: SparkSession,
    folder: str,
    metric: str,
    published: str,
    checkpoint: str,
    audience: DataFrame | None = None,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream publishing one metric's offer rates."""
    offers = bind_offers(read_table(spark, folder, "ad_offers"))
    events = event_stream(
        spark, folder, RT.METRICS[metric], audience=audience, max_files_per_trigger=max_files_per_trigger
    )
    return start_publishing(rate_counts(events), offer_rate_builder(offers, metric), published, checkpoint, once=once)


def audience_rate_builder(offers: DataFrame, audience: DataFrame, metric: str):
    """Turn one batch of per-(user, app) counts into audience ``pkg, <metric>`` rows.

    The stream keeps counts per user and app, so the join with the audience
    meets a very active user as one row per app, not as all their events.
    """
    members = audience.where(F.col("user_id").isNotNull()).select("user_id")
    columns = list(E.COUNT_COLUMNS.values())

    def build(cells: DataFrame) -> DataFrame:
        counts = cells.join(members, "user_id", "left_semi").groupBy("item_id").agg(
            *[F.sum(c).alias(c) for c in columns]
        )
        return offer_rate_builder(offers, metric)(counts)

    return build


def _run(spark: SparkSession, folder: str, metric: str, purpose: str, audience: DataFrame | None = None) -> DataFrame:
    work = new_work_dir(spark, purpose)
    offers = bind_offers(read_table(spark, folder, "ad_offers"))
    events = event_stream(spark, folder, RT.METRICS[metric])
    if audience is None:
        state, build = rate_counts(events), offer_rate_builder(offers, metric)
    else:
        state, build = E.user_item_counts(events), audience_rate_builder(offers, audience, metric)
    return run_once(spark, state, build, f"{work}/published", f"{work}/checkpoint")


def streaming_offer_ctr_query(spark: SparkSession, folder: str) -> DataFrame:
    """Offer click-through rates after streaming every impression and click."""
    return _run(spark, folder, "ctr", "stream-offer-ctr")


def streaming_offer_cvr_query(spark: SparkSession, folder: str) -> DataFrame:
    """Offer conversion rates after streaming every click and conversion."""
    return _run(spark, folder, "cvr", "stream-offer-cvr")


def stored_audience(spark: SparkSession, folder: str, k: int = 200) -> DataFrame:
    """Audience ``k`` computed in batch and written before a stream starts."""
    members = CampaignPlan(spark, folder).audience(k).where(F.col("user_id").isNotNull())
    return materialize(members, f"{new_work_dir(spark, 'audience')}/audience_{k}")


def streaming_audience_ctr_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top-200 audience click-through rates after streaming every event."""
    return _run(spark, folder, "ctr", "stream-audience-ctr", audience=stored_audience(spark, folder))
