"""Streamed attribution ends at the batch result, whatever the order of arrival."""

from __future__ import annotations

import tempfile

import pytest
from affinity.plans.measurement_sql import CONVERSION_ATTRIBUTION_SQL
from affinity.sources import bind_events, read_table, stream_table
from affinity.streaming.attribution import current_attribution, start_attribution, streaming_conversion_attribution_query
from tests.support import assert_same_rows, duckdb_frame, spark_rows


def arrive(spark, source: str, folder: str, table: str, pieces: list[int]) -> None:
    """Write some of the three pieces of a table as newly arrived files."""
    chunks = read_table(spark, source, table).randomSplit([1.0] * 3, seed=5)
    for i in pieces:
        chunks[i].coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def run(spark, folder: str, root: str) -> None:
    streams = [
        bind_events(stream_table(spark, folder, table, max_files_per_trigger=1), kind)
        for table, kind in (("ad_clicks", "click"), ("ad_conversions", "conversion"))
    ]
    start_attribution(*streams, root).awaitTermination()


def test_later_click_corrects_a_published_conversion(spark):
    # Events made up for the test.
    schema = "{0}_id bigint, aid string, pkg string, {0}_ts timestamp_ntz"
    folder, root = (tempfile.mkdtemp(prefix="stream-", dir="/tmp") for _ in range(2))

    def add(kind: str, rows: list[tuple]) -> None:
        texts = spark.createDataFrame(rows, schema.format(kind).replace("timestamp_ntz", "string"))
        stamped = texts.withColumn(f"{kind}_ts", texts[f"{kind}_ts"].cast("timestamp_ntz"))
        stamped.coalesce(1).write.mode("append").parquet(f"{folder}/ad_{kind}s.parquet")

    def clicks() -> dict:
        run(spark, folder, root)
        return {r.conversion_id: r.click_id for r in current_attribution(spark, root).collect()}

    add("conversion", [(1, "u", "a", "2026-11-05 12:00:00"), (2, None, "a", "2026-11-05 12:00:00"), (3, "u", "a", None)])
    add("click", [(7, "u", "a", "2026-11-01 12:00:00")])
    assert clicks() == {1: None, 2: None, 3: None}
    add("click", [(8, "u", "a", "2026-11-05 12:00:00"), (9, None, "a", "2026-11-05 11:00:00")])
    assert clicks() == {1: 8, 2: None, 3: None}
    add("click", [(5, "u", "a", "2026-11-02 12:00:00"), (6, "u", "a", "2026-11-05 12:00:01")])
    assert clicks() == {1: 8, 2: None, 3: None}


def test_matches_reference_sql_on_dirty_tables(spark, odd):
    found = spark_rows(streaming_conversion_attribution_query(spark, odd))
    assert_same_rows(found, duckdb_frame(odd, CONVERSION_ATTRIBUTION_SQL))
