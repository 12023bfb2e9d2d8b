"""Walks over links between games end as soon as their long run is known."""

from __future__ import annotations

from itertools import permutations
from math import log10

import numpy as np
import pytest

from affinity.operators import walks


def test_a_walk_ends_early_and_never_exceeds_its_exact_share(spark, monkeypatch):
    games = [f"g{i:02}" for i in range(12)]  # games made up for the test
    weights = np.array([[0.0 if i == j else 1 / (1 + (i + j) % 5) for j in range(12)] for i in range(12)])
    links = [(games[i], games[j], log10(weights[i, j])) for i, j in permutations(range(12), 2)]
    steps, write = [], walks.materialize
    monkeypatch.setattr(walks, "materialize", lambda df, path: steps.append(path) or write(df, path))
    starts = spark.createDataFrame([("g03",), ("g03",), ("unknown",)], "item_id string")
    found = walks.indirect_neighbors(spark.createDataFrame(links, "item_id string, neighbor_id string, score double"), starts).collect()
    moves = weights / weights.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(12) - 0.5 * moves.T, 0.5 * np.eye(12)[3])
    assert len(found) == 11 and {r.pkg for r in found} == {"g03"}
    for r in found:
        share = exact[games.index(r.item_id)]
        assert r.nearness == pytest.approx(share, rel=1e-3) and r.nearness <= share * (1 + 1e-9)
    assert sum("/step-" in path for path in steps) <= 9
