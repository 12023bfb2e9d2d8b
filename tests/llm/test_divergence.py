"""Divergence of sources against a direct count over made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from affinity.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, `count` int, digest string, value int"


def direct(rows, min_docs=3, top=200):
    docs = [(lang or "", source or "", Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text)))) for _, text, lang, source in rows]
    result = []
    for lang in {d[0] for d in docs}:
        held, counts = Counter(), defaultdict(Counter)
        for _, source, terms in (d for d in docs if d[0] == lang):
            held.update(terms.keys())
            counts[source].update(terms)
        kept = [t for t, n in held.items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole, own = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in own.items() if o != s]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                result += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(items[:most], 1)]
    return sorted(result)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    terms = ["Aa", "b", "É", "é", "日本", "x1y", "d-e", "ß", "\u0085", "zz"] + [f"w{c}" for c in "abcdefghijklmnop"]
    made = [
        (n, " ".join(pick.choices(terms, k=pick.randint(0, 40))), pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "", None, "ü"]))
        for n in range(120)
    ]
    return made + [(500, None, "fr", "x"), (501, "only once", "fr", "y"), (502, "long " * 50_000, "en", "a"), (502, "long " * 50_000, "en", "a")]


@pytest.mark.parametrize("options", [{}, {"top_terms": 3}, {"digest_bits": 3}])
def test_divergence_equals_a_direct_count(spark, rows, options):
    docs = spark.createDataFrame([(*row, 1, "d", 2) for row in rows], SCHEMA).repartition(4)
    found = sorted(tuple(row) for row in source_divergence(docs, **options).collect())
    assert found == direct(rows, top=options.get("top_terms", 200))


def test_no_documents_no_divergence(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
