"""Lift intervals and slot credit against direct calculations on made-up events."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from affinity.operators.journeys import slot_credit
from affinity.plans.campaign import campaign_lift_query

CELLS = "user_id string, item_id string, shows long, clicks long, conversions long"


def lift_of(times, member, upper, lower):
    whole = (times @ upper, times @ lower)
    inside = ((times * member) @ upper, (times * member) @ lower)
    valid = (whole[0] > 0) & (whole[1] > 0) & (inside[1] > 0)
    return (inside[0][valid] / inside[1][valid]) / (whole[0][valid] / whole[1][valid])


EVENT = "user_id string, item_id string, event_ts timestamp_ntz, event_id long"


def paths_of(shows, conversions):
    """``{app: [(slots, converted)]}`` from sorted events."""
    events = defaultdict(list)
    for user, app, at, event_id, slot in set(shows):
        events[user, app].append((at, 0, event_id, slot))
    for user, app, at, event_id in set(conversions):
        events[user, app].append((at, 1, event_id, None))
    paths = defaultdict(list)
    for (user, app), found in events.items():
        slots = []
        for _, kind, _, slot in sorted(found, key=lambda e: e[:3]):
            if not kind:
                slots.append(slot)
            elif slots:
                paths[app].append((slots, True))
                slots = []
        if slots:
            paths[app].append((slots, False))
    return paths


def chance(paths, removed=()):
    """Chance of a conversion by repeated steps."""
    steps = defaultdict(list)
    for slots, converted in paths:
        for a, b in zip(["start", *slots], [*slots, "won" if converted else "lost"]):
            steps[a].append(b)
    value = defaultdict(float, won=1.0)
    for _ in range(3000):
        value.update({a: 0.0 if a in removed else sum(value[b] for b in after) / len(after) for a, after in steps.items()})
    return value["start"]


def test_credit_equals_repeated_steps(spark):
    pick, start = random.Random(9), datetime(2026, 11, 25)
    user = lambda: pick.choice(["device", "device", *(f"u{i}" for i in range(40))])
    when = lambda: start + timedelta(minutes=pick.randrange(4000) // 5 * 5)
    shows = [(user(), pick.choice("pq"), when(), n, pick.choice(["top", "side", "feed", None])) for n in range(900)]
    shows += [(user(), "lost", when(), 5000 + n, "top") for n in range(20)] + shows[:50]
    conversions = [(user(), pick.choice("pq"), when(), n) for n in range(80)]
    offers = spark.createDataFrame([("p",), ("q",), ("p",), ("lost",), ("none",)], "pkg string")
    found = slot_credit(
        spark.createDataFrame(shows, EVENT + ", slot string"), spark.createDataFrame(conversions + conversions[:9], EVENT), offers
    ).collect()
    assert len(found) == 8
    for app, paths in paths_of(shows, conversions).items():
        whole, converted = chance(paths), sum(won for _, won in paths)
        rows = {r.slot: r for r in found if r.pkg == app}
        assert bool(rows) == (app != "lost")
        effects = {slot: 1 - chance(paths, [slot]) / whole for slot in rows}
        for slot, row in rows.items():
            assert row.removal_effect == pytest.approx(effects[slot], abs=1e-9)
            assert row.credit == pytest.approx(converted * effects[slot] / sum(effects.values()))
