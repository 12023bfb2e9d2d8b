"""Streams over arriving files: final results equal the batch queries, and a
restart resumes from the checkpoint without counting anything twice."""

from __future__ import annotations

import os
import tempfile

from affinity.plans import campaign as C
from affinity.plans import neighbors as N
from affinity.sources import read_table
from affinity.streaming import rates as SR
from affinity.streaming import usage as SU
from affinity.streaming.publish import current_changelog, latest_version, start_changelog, start_publishing
from tests.support import assert_same_rows

PARTS = 3


def parts(spark, source: str, name: str):
    """Table ``name`` cut into PARTS disjoint pieces that together hold every row."""
    return read_table(spark, source, name).randomSplit([1.0] * PARTS, seed=7)


def split_table(spark, source: str, name: str, target: str, first: int | None = None) -> None:
    """Copy table ``name`` into ``target`` as arriving files, one per piece.

    With ``first``, only the first pieces are written now.
    """
    for chunk in parts(spark, source, name)[: PARTS if first is None else first]:
        chunk.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def copy_static(spark, source: str, name: str, target: str) -> None:
    read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")


def test_offer_ctr_resumes_without_double_counting(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    copy_static(spark, sf001, "ad_offers", folder)
    for table in ("ad_shows", "ad_clicks"):
        split_table(spark, sf001, table, folder, first=1)
    first = SR.offer_rate_stream(spark, folder, "ctr", f"{work}/published", f"{work}/checkpoint", max_files_per_trigger=1)
    first.awaitTermination()
    assert sum(p["numInputRows"] for p in first.recentProgress) > 0
    # The remaining pieces arrive, and the first piece arrives once more as a
    # repeated delivery of the same events.
    for table in ("ad_shows", "ad_clicks"):
        for chunk in parts(spark, sf001, table):
            chunk.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    second = SR.offer_rate_stream(spark, folder, "ctr", f"{work}/published", f"{work}/checkpoint", max_files_per_trigger=1)
    second.awaitTermination()
    final = latest_version(spark, f"{work}/published").toPandas()
    assert_same_rows(final, C.offer_ctr_query(spark, sf001).toPandas())


def test_usage_streams_end_at_the_batch_results(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    split_table(spark, sf0001, "app_runs", folder)
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    activity = SU.activity_state(SU.game_stream(spark, folder, max_files_per_trigger=1))
    query = start_changelog(activity, f"{work}/published", f"{work}/checkpoint")
    query.awaitTermination()
    assert len(query.recentProgress) >= 2
    current = current_changelog(spark, f"{work}/published", ["user_id"])
    assert_same_rows(current.toPandas(), N.user_activity_query(spark, sf0001).toPandas())
    cases = [
        (SU.popularity_state, SU.popularity_from_cells, N.item_popularity_query),
        (SU.rows_state, SU.neighbors_from_rows, N.item_neighbors_query),
    ]
    for state, build, batch in cases:
        work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
        stream = state(SU.game_stream(spark, folder, max_files_per_trigger=1))
        start_publishing(stream, build, f"{work}/published", f"{work}/checkpoint").awaitTermination()
        assert_same_rows(latest_version(spark, f"{work}/published").toPandas(), batch(spark, sf0001).toPandas())


def test_neighbors_resume_and_replace_a_batch_that_runs_again(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-work-", dir="/tmp")
    split_table(spark, sf0001, "app_runs", folder, first=1)
    SU.start_neighbors(SU.game_stream(spark, folder), work).awaitTermination()
    for chunk in parts(spark, sf0001, "app_runs")[1:]:
        chunk.coalesce(1).write.mode("append").parquet(f"{folder}/app_runs.parquet")
    expected = N.item_neighbors_query(spark, sf0001).toPandas()
    for _ in range(2):
        query = SU.start_neighbors(SU.game_stream(spark, folder), work)
        query.awaitTermination()
        # The rows lie in files, not in the memory of a state store.
        assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)
        assert_same_rows(latest_version(spark, f"{work}/published").toPandas(), expected)
        # As after a stop just before the second batch was marked as done.
        for record in ("1", ".1.crc"):
            os.remove(f"{work}/checkpoint/commits/{record}")


def test_popularity_drops_a_user_who_crosses_the_threshold(spark):
    cells = spark.createDataFrame(
        [("u1", "A", 30), ("u1", "B", 21), ("u2", "A", 5), (None, "B", 60)],
        "user_id string, item_id string, rows bigint",
    )
    got = {r["item_id"]: r["popularity"] for r in SU.popularity_from_cells(cells).collect()}
    assert got == {"A": 5, "B": 60}


def test_audience_stream_matches_batch(spark, sf001):
    assert_same_rows(
        SR.streaming_audience_ctr_query(spark, sf001).toPandas(), C.audience_ctr_query(spark, sf001).toPandas()
    )
