"""Hand-built usage logs with known scores and ranks.

Expected values follow from the definitions: weight 1/log10(1+m) per pair
occurrence times 1/(1+|time gap|), score log10(S / sqrt(N(a) N(b))).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from affinity.plans.neighbors import NeighborPlan, ScoringParams

SCHEMA = "user_id string, item_id string, usage_time bigint, category string"


def usage(spark, rows):
    full = [(*r, "game_x") if len(r) == 3 else r for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def ranked(plan, **kw):
    rows = plan.neighbors(**kw).select("item_id", "neighbor_id", F.round("score", 6).alias("score"), "rn").collect()
    return sorted(tuple(r) for r in rows)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_core_weights_category_and_single_row_user(spark):
    rows = [("u1", "A", 10), ("u1", "B", 10), ("u1", "C", 12), ("u2", "A", 5), ("u2", "B", 6),
            ("u2", "T", 5, "tool_x"), ("u3", "C", 7)]
    plan = NeighborPlan(usage(spark, rows))
    assert as_dict(plan.popularity, "item_id", "popularity") == {"A": 2, "B": 2, "C": 2}
    assert plan.volume.first()["pair_occurrences"] == 4
    weights = {(r["item_a"], r["item_b"]): round(r["weight"], 6) for r in plan.weights.collect()}
    assert weights == {("A", "B"): 2.708916, ("A", "C"): 0.553655, ("B", "C"): 0.553655}
    assert ranked(plan) == sorted([
        ("A", "B", 0.131765, 1), ("A", "C", -0.557791, 2), ("B", "A", 0.131765, 1),
        ("B", "C", -0.557791, 2), ("C", "A", -0.557791, 1), ("C", "B", -0.557791, 2),
    ])


def test_nulls_count_toward_activity_and_popularity_not_pairs(spark):
    rows = [("u1", "A", 1), ("u1", "B", 1), ("u1", "C", None), ("u1", None, 1), ("u2", "A", 1),
            ("u2", "B", None), (None, "A", 1), (None, "B", 1)]
    plan = NeighborPlan(usage(spark, rows))
    assert as_dict(plan.popularity, "item_id", "popularity") == {"A": 3, "B": 3, "C": 1, None: 1}
    assert plan.volume.first()["pair_occurrences"] == 1
    assert round(plan.weights.first()["weight"], 6) == 2.095903
    assert ranked(plan) == [("A", "B", -0.15575, 1), ("B", "A", -0.15575, 1)]


def test_repeated_item_makes_a_self_pair_with_two_ranks(spark):
    plan = NeighborPlan(usage(spark, [("u1", "A", 1), ("u1", "A", 3), ("u1", "B", 1)]))
    assert plan.volume.first()["pair_occurrences"] == 3
    assert ranked(plan) == sorted([
        ("A", "B", 0.194784, 1), ("A", "A", -0.557791, 2), ("A", "A", -0.557791, 3), ("B", "A", 0.194784, 1),
    ])


def test_self_pairs_can_be_left_out(spark):
    plan = NeighborPlan(usage(spark, [("u1", "A", 1), ("u1", "A", 3), ("u1", "B", 1)]), ScoringParams(self_pairs=False))
    rows = ranked(plan)
    assert [r[:2] for r in rows] == [("A", "B"), ("B", "A")]
    assert all(r[3] == 1 for r in rows)


def test_ties_break_by_neighbor_id(spark):
    plan = NeighborPlan(usage(spark, [("u1", "A", 0), ("u1", "B", 0), ("u1", "C", 0)]))
    assert ranked(plan) == sorted([
        ("A", "B", 0.22036, 1), ("A", "C", 0.22036, 2), ("B", "A", 0.22036, 1),
        ("B", "C", 0.22036, 2), ("C", "A", 0.22036, 1), ("C", "B", 0.22036, 2),
    ])


def test_activity_thresholds(spark):
    rows = []
    for u, n in (("a", 1), ("b", 2), ("c", 49), ("d", 50), ("e", 51)):
        rows += [(u, f"i{k:02d}", 0) for k in range(n)]
    plan = NeighborPlan(usage(spark, rows))
    pop = as_dict(plan.popularity, "item_id", "popularity")
    assert pop["i00"] == 4 and pop["i01"] == 3 and pop["i02"] == 2 and pop["i48"] == 2 and pop["i49"] == 1
    assert "i50" not in pop
    assert plan.volume.first()["pair_occurrences"] == 1 + 49 * 48 // 2
    out = ranked(plan)
    assert len(out) == 2352
    assert not any("i49" in (r[0], r[1]) for r in out)
    assert ("i00", "i01", -0.110728, 1) in out
    assert ("i00", "i02", -0.681731, 2) in out
    assert ("i02", "i03", -0.531216, 1) in out


def test_null_users_always_count_and_nulls_decide_thresholds(spark):
    rows = [("u1", "A", 0), ("u1", "B", 0)] + [(None, "A", 0)] * 51 + [("u2", "A", 0), ("u2", "B", 0)]
    rows += [("u2", "C", None)] * 48
    plan = NeighborPlan(usage(spark, rows))
    assert as_dict(plan.popularity, "item_id", "popularity") == {"A": 53, "B": 2, "C": 48}
    assert plan.volume.first()["pair_occurrences"] == 1
    assert ranked(plan) == [("A", "B", -0.691282, 1), ("B", "A", -0.691282, 1)]


def test_empty_input_gives_empty_output_with_schema(spark):
    plan = NeighborPlan(spark.createDataFrame([], SCHEMA))
    out = plan.neighbors()
    assert out.count() == 0
    assert out.schema.simpleString() == "struct<item_id:string,neighbor_id:string,score:double,rn:int>"
    assert plan.volume.first()["pair_occurrences"] == 0


@pytest.mark.parametrize("category,kept", [("game_", True), ("game_x", True), ("gamesx", False), ("Game_x", False),
                                           ("xgame_x", False), (" game_x", False), ("", False), (None, False)])
def test_category_prefix_is_exact(spark, category, kept):
    plan = NeighborPlan(usage(spark, [("u1", "A", 0, category)]))
    assert (plan.game.count() == 1) is kept


def test_ids_with_control_bytes_come_through(spark):
    # Made-up ids containing the bytes 0x01-0x03 and non-ASCII text.
    odd_a, odd_b = "pkg\x01one\x02", "pkg\x03twoé"
    plan = NeighborPlan(usage(spark, [("u1", odd_a, 0), ("u1", odd_b, 0)]))
    assert {(r[0], r[1]) for r in ranked(plan)} == {(odd_a, odd_b), (odd_b, odd_a)}


def test_top_k_keeps_ranks_of_the_full_ranking(spark):
    rows = [("u1", x, 0) for x in "ABCDE"] + [("u2", x, 1) for x in "ABC"]
    plan = NeighborPlan(usage(spark, rows))
    full = ranked(plan)
    assert ranked(plan, top_k=2) == [r for r in full if r[3] <= 2]


def test_neighbor_lists_explode_to_the_ranking(spark):
    from affinity.operators.ranking import explode_neighbor_lists

    rows = [("u1", "A", 1), ("u1", "A", 3), ("u1", "B", 1), ("u2", "B", 0), ("u2", "C", 5)]
    plan = NeighborPlan(usage(spark, rows))
    exploded = explode_neighbor_lists(plan.neighbor_lists())
    got = sorted(tuple(r) for r in exploded.select("item_id", "neighbor_id", F.round("score", 6), "rn").collect())
    assert got == ranked(plan)


def test_category_pattern_gives_the_same_ranking_as_the_prefix(spark):
    rows = [("u1", "A", 0), ("u1", "B", 2, "game_y"), ("u1", "C", 1, "games_x"), ("u2", "A", 3), ("u2", "C", 3)]
    by_prefix = ranked(NeighborPlan(usage(spark, rows)))
    by_pattern = ranked(NeighborPlan(usage(spark, rows), ScoringParams(category_pattern="^game_")))
    assert by_prefix == by_pattern
