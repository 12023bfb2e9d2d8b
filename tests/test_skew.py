"""Hot keys: split off through bounded broadcasts, with results unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from affinity.operators import skew as SK
from affinity.operators import usage as U
from affinity.plans.neighbors import NeighborPlan, ScoringParams

SCHEMA = "user_id string, item_id string, usage_time bigint, category string"


def test_balanced_semi_join_equals_the_plain_one(spark):
    # A made-up log where one key holds a third of the rows, plus nulls.
    rows = [("hot", i) for i in range(300)] + [(f"u{i % 97}", i) for i in range(600)] + [(None, i) for i in range(20)]
    events = spark.createDataFrame(rows, "user_id string, v int")
    members = spark.createDataFrame([("hot",), ("u1",), ("u5",), (None,), ("absent",)], "user_id string")
    got = SK.semi_join_balanced(events, members, "user_id", share=0.01)
    plain = events.join(members, "user_id", "left_semi")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
    hot = {r["user_id"] for r in SK.hot_keys(events, "user_id", share=0.01).collect()}
    assert "hot" in hot and None not in hot and len(hot) <= 100


def test_hot_users_are_bounded_and_change_no_result(spark):
    rows = [("device", f"g{i % 7}", i, "game_x") for i in range(400)]
    rows += [(f"u{u}", f"g{(u + k) % 7}", k, "game_x") for u in range(60) for k in range(3)]
    rows += [(None, "g1", 0, "game_x")] * 5
    usage = spark.createDataFrame(rows, SCHEMA)
    game = U.game_rows(usage)
    hot = [r["user_id"] for r in U.hot_users(game, 50, share=0.01).collect()]
    assert hot == ["device"]
    split = NeighborPlan(usage, ScoringParams(hot_share=0.01)).neighbors()
    unsplit = NeighborPlan(usage, ScoringParams(hot_share=1.0)).neighbors()
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, unsplit.collect()))
    pop = {r["item_id"]: r["popularity"] for r in NeighborPlan(usage).popularity.collect()}
    assert pop == dict(_expected_popularity(rows))


def _expected_popularity(rows):
    from collections import Counter

    n = Counter(r[0] for r in rows)
    return Counter(r[1] for r in rows if r[0] is None or n[r[0]] <= 50)


def test_audience_events_keep_every_event_of_a_hot_member(spark, sf001):
    from affinity.plans import campaign as C

    plan = C.CampaignPlan(spark, sf001)
    members = plan.audience(200).where(F.col("user_id").isNotNull())
    plain = plan.events().join(members, "user_id", "left_semi")
    assert C.audience_events_query(spark, sf001).count() == plain.count()
