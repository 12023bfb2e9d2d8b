"""Groups of games: planted groups come back whole, whatever the order of rows."""

from __future__ import annotations

from itertools import combinations
from math import log10

from affinity.operators.groups import game_groups

SCHEMA = "item_id string, neighbor_id string, score double"


def test_planted_groups_are_found_in_any_order(spark):
    # Games made up for the test: strong links inside a group, weak ones between all.
    planted = [[f"{name}{i}" for i in range(size)] for name, size in (("a", 4), ("B", 6), ("é", 3))]
    home = {game: min(games) for games in planted for game in games}
    links = [(a, b, log10(0.1 if home[a] == home[b] else 0.002)) for a, b in combinations(home, 2)]
    rows = links + [(b, a, score) for a, b, score in links] + [("a0", "a0", 0.0), ("alone", "alone", 0.0)]
    expected = {(game, home[game], sum(h == home[game] for h in home.values())) for game in home}
    for ordered in (rows, rows[::-1]):
        assert {tuple(r) for r in game_groups(spark.createDataFrame(ordered, SCHEMA)).collect()} == expected


def test_no_links_no_groups(spark):
    assert game_groups(spark.createDataFrame([("a", "a", 0.0)], SCHEMA)).collect() == []
