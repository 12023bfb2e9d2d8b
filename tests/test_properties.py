"""Random small usage logs against a plain-Python model of the scoring."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from affinity.plans.neighbors import NeighborPlan

SCHEMA = "user_id string, item_id string, usage_time bigint, category string"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "u3", "u4", None]),
        st.sampled_from(["A", "B", "C", "D", "é", None]),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=8)),
        st.sampled_from(["game_x", "game_y", "tool_x", "Game_x", None]),
    ),
    min_size=0,
    max_size=40,
)


def model(rows, lo=2, hi=49, cap=50, self_pairs=True, digits=6):
    """The scoring, written directly from its definition."""
    game = [r for r in rows if r[3] is not None and r[3].startswith("game_")]
    n = Counter(r[0] for r in game)
    pop = Counter(r[1] for r in game if r[0] is None or n[r[0]] <= cap)
    baskets = defaultdict(list)
    for u, i, t, _ in game:
        if u is not None and lo <= n[u] <= hi and i is not None and t is not None:
            baskets[u].append((i, t))
    weights = defaultdict(float)
    for entries in baskets.values():
        m = len(entries)
        for x in range(m):
            for y in range(x + 1, m):
                (a, ta), (b, tb) = entries[x], entries[y]
                if not self_pairs and a == b:
                    continue
                key = (min(a, b), max(a, b))
                weights[key] += (1 / math.log10(1 + m)) * (1 / (1 + abs(ta - tb)))
    edges = []
    for (a, b), w in weights.items():
        s = math.log10(w / math.sqrt(pop[a] * pop[b]))
        edges += [(a, b, s), (b, a, s)]
    by_item = defaultdict(list)
    for a, b, s in edges:
        by_item[a].append((b, s))
    out = []
    for a, lst in by_item.items():
        lst.sort(key=lambda e: (-round(e[1], digits), e[0].encode()))
        out += [(a, b, round(s, 6), k + 1) for k, (b, s) in enumerate(lst)]
    return sorted(out)


def spark_ranked(spark, rows, **params):
    from affinity.plans.neighbors import ScoringParams

    plan = NeighborPlan(spark.createDataFrame(rows, SCHEMA), ScoringParams(**params))
    got = plan.neighbors().select("item_id", "neighbor_id", F.round("score", 6).alias("s"), "rn").collect()
    return sorted(tuple(r) for r in got), plan


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_ranking_matches_the_model(spark, rows):
    got, plan = spark_ranked(spark, rows)
    assert got == model(rows)
    volume = plan.volume.first()["pair_occurrences"]
    assert volume == plan.contributions.count()


@SETTINGS
@given(rows=rows_strategy)
def test_self_pairs_left_out_matches_the_model(spark, rows):
    got, _ = spark_ranked(spark, rows, self_pairs=False)
    assert got == model(rows, self_pairs=False)


@SETTINGS
@given(rows=rows_strategy, shift=st.integers(min_value=-1000, max_value=1000))
def test_time_shift_and_row_order_change_nothing(spark, rows, shift):
    base, _ = spark_ranked(spark, rows)
    moved = [(u, i, None if t is None else t + shift, c) for u, i, t, c in reversed(rows)]
    again, _ = spark_ranked(spark, moved)
    assert base == again


@SETTINGS
@given(rows=rows_strategy)
def test_scores_are_symmetric_and_ranks_are_dense(spark, rows):
    got, _ = spark_ranked(spark, rows)
    edges = Counter((a, b, s) for a, b, s, _ in got)
    assert edges == Counter((b, a, s) for a, b, s, _ in got)
    ranks = defaultdict(list)
    for a, _, _, rn in got:
        ranks[a].append(rn)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())
