"""Suggestions from neighbours: made where a user's rows lie, and equal to a direct calculation."""

from __future__ import annotations

import random
from math import log10

import pytest

from affinity.operators.numbering import number_items
from affinity.operators.suggestions import backtest, recommend, suggestions

NEIGHBORS = "item_id string, neighbor_id string, score double, rn int"
INSTALLS = "user_id string, item_id string"


@pytest.fixture(scope="module")
def tables(spark):
    # Games and installs made up for the test; "other" is no game, and one install has no user.
    pick = random.Random(5)
    games = [f"{c}{i}" for i in range(4) for c in "aBé"]
    near = {g: pick.sample(games, 6) for g in games}
    ranked = [(g, n, -i / 4, i + 1) for g in games for i, n in enumerate(near[g])]
    users = {f"u{i}": pick.sample([*games, "other"], 8) for i in range(30)}
    owned = [(u, a) for u, apps in users.items() for a in apps[:3]] + [(None, "a0"), ("idle", "other")]
    later = [(u, a) for u, apps in users.items() for a in apps[2:]] + [("stranger", "a1"), ("idle", "a2")]
    return spark.createDataFrame(owned, INSTALLS), spark.createDataFrame(later, INSTALLS), spark.createDataFrame(ranked, NEIGHBORS)


def expected_ranks(owned, neighbors):
    have = {}
    for user, item in owned.where("user_id IS NOT NULL").collect():
        have.setdefault(user, set()).add(item)
    found = {}
    for r in neighbors.collect():
        for user, apps in have.items():
            if r.item_id in apps and r.neighbor_id not in apps:
                found.setdefault((user, r.neighbor_id), []).append((r.rn, 10**r.score))
    return have, found


def test_suggestions_do_not_move_between_tasks(spark, tables, tmp_path):
    owned, later, neighbors = tables
    numbers = number_items(neighbors.select("item_id"), str(tmp_path))
    assert [r.item_id for r in numbers.orderBy("number").collect()] == sorted({r.item_id for r in neighbors.collect()}, key=str.encode)
    plan = suggestions(owned, neighbors, numbers, later)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("posexplode") < plan.index("Exchange")


def test_recommendations_and_backtest_equal_a_direct_calculation(tables):
    owned, later, neighbors = tables
    have, found = expected_ranks(owned, neighbors)
    scores = {key: log10(sum(s for _, s in ways)) for key, ways in found.items()}
    rows = recommend(owned, neighbors, 4).collect()
    expected = set()
    for user in have:
        mine = sorted((-round(s, 6), item.encode(), item) for (u, item), s in scores.items() if u == user)
        expected |= {(user, item, rn) for rn, (_, _, item) in enumerate(mine[:4], 1)}
    assert {(r.user_id, r.item_id, r.rn) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.score == pytest.approx(scores[r.user_id, r.item_id]) for r in rows)

    games = {r.item_id for r in neighbors.collect()}
    new = {(u, a) for u, a in later.collect() if u in have and a in games and a not in have[u]}
    for r in backtest(owned, later, neighbors, (2, 6)).collect():
        suggested = {key for key, ways in found.items() if min(ways)[0] <= r.tier}
        assert (r.suggested, r.new_installs, r.hits) == (len(suggested), len(new), len(suggested & new))
        assert r.precision == pytest.approx(len(suggested & new) / len(suggested)) and r.recall == pytest.approx(len(suggested & new) / len(new))
