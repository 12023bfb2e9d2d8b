"""Queries with no reference SQL, checked by exact round trips or stated accuracy."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from affinity.operators.usage import split_unreadable_times
from affinity.plans import campaign as C
from affinity.plans import neighbors as N
from affinity.sources import read_table
from tests.support import assert_same_rows


def test_baskets_explode_back_to_the_eligible_rows(spark, sf001):
    baskets = N.user_baskets_query(spark, sf001)
    rows = baskets.select("user_id", "m", F.posexplode("basket").alias("pos", "e"))
    exploded = rows.select("user_id", F.col("e.item_id").alias("item_id"), F.col("e.usage_time").alias("usage_time"))
    got = Counter(map(tuple, exploded.collect()))
    want = Counter(map(tuple, N.eligible_usage_query(spark, sf001).collect()))
    assert got == want
    for r in baskets.collect():
        keys = [(e["item_id"].encode(), e["usage_time"]) for e in r["basket"]]
        assert keys == sorted(keys) and r["m"] == len(keys)


def test_neighbor_lists_explode_to_the_ranking(spark, sf001):
    lists = N.neighbor_lists_query(spark, sf001)
    exploded = lists.select("item_id", F.posexplode("neighbors").alias("pos", "e")).select(
        "item_id", F.col("e.neighbor_id").alias("neighbor_id"), F.col("e.score").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rn"),
    )
    assert_same_rows(exploded.toPandas(), N.item_neighbors_query(spark, sf001).toPandas())


def test_tier_size_estimates_are_within_five_percent(spark, sf001):
    exact = {r["tier"]: r["users"] for r in C.audience_sizes_query(spark, sf001).collect()}
    estimate = {r["tier"]: r["users_estimate"] for r in C.approx_audience_sizes_query(spark, sf001).collect()}
    assert set(exact) == set(estimate) == {20, 40, 100, 200}
    for tier, users in exact.items():
        if users == 0:
            assert estimate[tier] == 0
        else:
            assert abs(estimate[tier] - users) / users <= 0.05


def test_readable_and_stored_rows_are_the_input(spark, odd, tmp_path):
    runs = read_table(spark, odd, "app_runs_text")
    N.score_readable_usage(runs, str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    usage, _ = split_unreadable_times(runs)
    assert rejected.columns == runs.columns and rejected.count() > 0
    assert rejected.exceptAll(runs).isEmpty()
    assert rejected.count() + usage.count() == runs.count()
