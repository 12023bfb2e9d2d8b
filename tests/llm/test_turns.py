"""Repair of conversations against a search through all edits. The messages are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from affinity.llm.turns import cheapest_edits, plan_repairs, repair_report, repaired_messages

SCHEMA = "conv_id long, turn int, role string, text string, cost long, audit int"


def best_of_all(codes):
    """Least (cost, edits) over every way to keep, rerole, delete and insert."""
    edits = {"K": 0, "R": 1, "D": 2}
    found = []
    for kinds in itertools.product(edits, repeat=len(codes)):
        if any(code[1:] in ("b", "d") and kind != "D" for code, kind in zip(codes, kinds)):
            continue
        cost = sum(edits[k] + 5 * (code[1:] == "t" and k != "D") for code, k in zip(codes, kinds))
        for inserts in itertools.product(range(3), repeat=len(codes) + 1):
            if cost + 5 * sum(inserts) > 2 * len(codes):
                continue
            audit, roles = "I" * inserts[0], "?" * inserts[0]
            for code, kind, more in zip(codes, kinds, inserts[1:]):
                audit += kind + "I" * more
                roles += {"K": code[0], "R": "?", "D": ""}[kind] + "?" * more
            free = roles.count("?")
            if any(
                re.fullmatch("(s?(ua)+)?", re.sub(r"\?", lambda _: next(chosen), roles))
                for chosen in map(iter, itertools.product("ua", repeat=free))
            ):
                found.append((cost + 5 * sum(inserts), audit))
    return min(found)


def test_cheapest_edits_equal_a_search_through_all():
    pick = random.Random(3)
    for _ in range(150):
        codes = [pick.choice("suua ") + pick.choice(["", "", "", "t", "b", "d"]) for _ in range(pick.randint(1, 5))]
        assert cheapest_edits(codes) == best_of_all(codes), codes


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 2, "user", "Two."), (2, 5, "assistant", "Three"),
    (3, None, "user", "Late?"), (3, 4, "assistant", ""), (3, 4, None, None),
    (None, 1, "assistant", "Alone. \n"), (None, 1, "assistant", "Alone. \n"),
    (5, 1, "user", " "),
]


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame([(*row, 7, 7) for row in ROWS], SCHEMA).repartition(3)


def test_faults_and_repairs(messages):
    found = {row[0]: tuple(row)[1:8] for row in repair_report(messages).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 5, "KDRD"),
        3: (0, 2, 0, 0, 2, 6, "DDD"),
        None: (0, 0, 1, 0, 1, 4, "DD"),
        5: (0, 1, 0, 0, 0, 2, "D"),
    }


def test_repaired_messages_match_their_digests(messages):
    plans = plan_repairs(messages)
    rows = sorted((r for r in repaired_messages(messages, plans).collect() if r.conv_id is not None), key=lambda r: (r.conv_id, r.number))
    texts = {}
    for r in rows:
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello."]
    for row in repair_report(messages).collect():
        text = "\n".join(texts.get(row.conv_id, []))
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_long_conversation_and_an_empty_table(spark, messages):
    long = spark.range(6000).selectExpr(
        "1L conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role", "concat('Text ', id, '.') text"
    )
    row = repair_report(long).first()
    assert row.illegal == 2000 and len(row.audit) >= 6000 and row.cost <= 6000
    assert repair_report(messages.where("false")).count() == 0
