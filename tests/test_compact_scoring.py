"""The scoring over numbered games: the same rows, with few bytes per pair."""

from __future__ import annotations

from affinity.plans.neighbors import NeighborPlan, compact_neighbors, numbered_plan
from affinity.sources import read_usage

USAGE = "user_id string, item_id string, usage_time long, category string"


def ranked(df):
    return sorted((r.item_id, r.rn, r.neighbor_id, round(r.score, 9)) for r in df.collect())


def test_numbered_games_give_the_same_ranking(spark, odd):
    # Usage made up for the test: ties between names that differ in case, missing values, and users at each bound.
    rows = [(f"u{i}", app, 5, "game_x") for i in range(3) for app in ("b", "B", "é", "a", "a")]
    rows += [("u0", None, 5, "game_x"), ("u1", "a", None, "game_x"), (None, "B", 1, "game_x"), ("u2", "tool", 1, "tools")]
    rows += [(user, "aB"[i % 2], i, "game_x") for user, n in (("pairs", 49), ("counts", 50), ("neither", 51)) for i in range(n)]
    for usage in (spark.createDataFrame(rows, USAGE), read_usage(spark, odd)):
        for top_k in (None, 2):
            expected = ranked(NeighborPlan(usage).neighbors(top_k))
            assert ranked(compact_neighbors(usage, top_k)) == expected and expected


def test_pairs_hold_numbers_instead_of_names(spark, odd):
    plan, _ = numbered_plan(read_usage(spark, odd))
    assert dict(plan.weights.dtypes) == {"item_a": "int", "item_b": "int", "weight": "double"}
