"""Near-duplicate groups by shared shingles against a comparison of all pairs. The texts are made up."""

from __future__ import annotations

import random

import pytest

from affinity.llm import minhash
from affinity.llm.minhash import overlapping_documents, shingle_set

SCHEMA = "doc_id long, text string, size int, node long, component_id string, kept int"


def edited(words, pick, edits):
    words = list(words)
    for _ in range(edits):
        at = pick.randrange(len(words))
        words[at : at + pick.choice([1, 1, 1, 2])] = [f"e{pick.randrange(10**6)}"] * pick.choice([1, 1, 1, 0, 2])
    return words


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(11)
    new = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    line = new(30)
    texts = [new(pick.randint(1, 300)) for _ in range(40)] + [line + new(pick.randint(5, 60)) for _ in range(60)]
    for length in (40, 150, 400):
        base = new(length)
        texts += [edited(base, pick, pick.randint(0, length // 12)) for _ in range(90)]
        chain = base
        for _ in range(25):
            chain = edited(chain, pick, length // 60 + 1)
            texts.append(chain)
    rows = [(n, " ".join(t) if n % 5 else "\n".join(t).upper()) for n, t in enumerate(texts, 1)]
    same = (900, "the same row\ttwice")
    odd = [(901, None), (902, ""), (903, " \n"), (904, "one"), (905, "ONE "), (906, "one two"), (None, rows[150][1]), (907, "É é " * 40), (908, "a b c " * 90_000), same, same]
    return rows + odd


def direct(rows, shingle_words, percent):
    sets = [frozenset(shingle_set(t, shingle_words).tolist()) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((d, len(s), least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


@pytest.mark.parametrize("list_limit, shingle_words, percent", [(40, 3, 85), (3, 3, 85), (3, 5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, rows, monkeypatch, list_limit, shingle_words, percent):
    monkeypatch.setattr(minhash, "LIST_LIMIT", list_limit)
    docs = spark.createDataFrame([(*row, 1, 2, "c", 3) for row in rows], SCHEMA).repartition(5)
    found = overlapping_documents(docs, shingle_words, percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == direct(rows, shingle_words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_shingles_of_a_text_do_not_depend_on_its_slices(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(5000)) + "\n" * 50 + "end"
    whole = shingle_set(text, 3)
    monkeypatch.setattr(minhash, "_BYTES_AT_ONCE", 40)
    assert shingle_set(text, 3).tolist() == whole.tolist()
    assert len(shingle_set("A b", 3)) == 1 and len(shingle_set(None)) == 0


def test_no_documents_no_groups(spark):
    assert overlapping_documents(spark.createDataFrame([], SCHEMA)).count() == 0
