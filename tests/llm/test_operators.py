"""The text operators against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from affinity.llm.decontaminate import PassageFinder, benchmark_passages, drop_contaminated, shingles, weighted_overlap
from affinity.llm.mixing import draws_of, flight, mix_sources, mixed_documents, source_targets
from affinity.llm.quality import isotonic, score_quality
from affinity.llm.quotes import link_quotes
from affinity.llm.rules import apply_quality_rules
from affinity.llm.simhash import BKTree, drop_near_duplicates, fingerprint_links, near_duplicates, text_fingerprint
from affinity.llm.substrings import drop_repeated_passages, repeated_passages, stretch_rows
from affinity.llm.tokens import PieceCounter, count_tokens
from affinity.llm.toxicity import Lexicon, TermMatcher, context_score, drop_toxic, fit_toxicity, learn_lexicon, score_toxicity
from affinity.llm.warc import read_archive, resolve_revisits, write_archive

# Extra columns are named like columns that the operators use themselves.
DOCS = "doc_id long, text string, source string, n_chars long, `row` string, size long, copies int, root long"
SPACE = " \t\n\r\x0b\x0c"


def words(n: int, seed: int) -> str:
    """Made-up words; each seed has its own."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(n))


LONG = words(30_000, 1)
TEXTS = [
    (1, words(80, 2)), (2, words(80, 2)), (3, words(80, 2) + " end"), (4, None), (5, ""), (6, " \n\t "), (7, LONG),
    (8, words(3, 3)), (None, words(60, 4)), (9, "ÀÉ " + words(60, 5)), (9, "ÀÉ " + words(60, 5)), (9, words(70, 6)),
    (10, "the the the the the the\nthe the the the the the\n" * 9), (11, words(40, 7) + " " + words(70, 8)),
    (12, words(50, 9) + "\n" + words(70, 8) + " " + words(40, 10)), (13, "x\x00y <s> ▁a  b | # $"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "b", None)[n % 3], 1, "r", 5, 7, 0) for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def labels(spark, rows=()):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_every_operator_takes_an_empty_table(spark, nothing):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    for result in (
        near_duplicates(nothing), drop_near_duplicates(nothing), repeated_passages(nothing),
        drop_repeated_passages(nothing), mix_sources(nothing), mixed_documents(nothing), apply_quality_rules(nothing),
        count_tokens(nothing), score_quality(nothing, labels(spark)), benchmark_passages(nothing, items),
        score_toxicity(nothing, fit_toxicity(nothing, labels(spark))), drop_contaminated(nothing, items),
    ):
        assert result.count() == 0


def test_filters_keep_the_columns_of_the_documents(spark, docs):
    items = spark.createDataFrame([(1, words(30, 99))], "item_id long, text string")
    for kept in (
        drop_near_duplicates(docs), drop_repeated_passages(docs), drop_contaminated(docs, items),
        drop_toxic(docs, Lexicon(("badword",))),
    ):
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()


def naive_fingerprint(text: str | None) -> int:
    """The definition, one bit at a time."""
    tokens = [w for w in "".join(" " if c in SPACE else c for c in text or "").split(" ") if w]
    tokens = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in tokens]
    parts = [" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_brute_force(docs):
    rows = [(i, naive_fingerprint(t)) for i, t in TEXTS]
    assert all(text_fingerprint(t) % (1 << 64) == f for (_, t), (_, f) in zip(TEXTS, rows))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= 4:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, f, least[g]) for (i, f), g in zip(rows, group))
    found = near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected
    kept = drop_near_duplicates(docs).count()
    assert kept == len(set(group))


@pytest.mark.parametrize("blocks", [5, 6, 8])
def test_no_link_is_lost_in_dense_and_sparse_fingerprints(spark, blocks):
    pick = random.Random(blocks)
    centre = pick.getrandbits(64)
    dense = {centre ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 6))) for _ in range(250)}
    values = sorted(dense | {pick.getrandbits(64) for _ in range(250)} | {0, 1})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = fingerprint_links(rows, 4, blocks).collect()

    def groups(pairs):
        group = {v: v for v in values}

        def top(v):
            while group[v] != v:
                v = group[v]
            return v

        for a, b in pairs:
            group[top(a)] = top(b)
        parts = {}
        for v in values:
            parts.setdefault(top(v), set()).add(v)
        return {frozenset(p) for p in parts.values()}

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert groups((r.a % (1 << 64), r.b % (1 << 64)) for r in links) == groups(near)


def test_bk_tree_returns_each_near_value_once():
    pick = random.Random(3)
    values = sorted({pick.getrandbits(12) for _ in range(400)})
    tree, left = BKTree(values), set(values)
    for value in pick.sample(range(4096), 60):
        near = {v for v in left if (v ^ value).bit_count() <= 2}
        assert set(tree.take_near(value, 2)) == near
        left -= near


def test_repeated_passages_are_cut_from_later_documents(docs):
    found = {(r.doc_id, r.first_doc_id) for r in repeated_passages(docs).collect()}
    assert {(2, 1), (3, 1), (12, 11)} <= found
    assert not {i for i, _ in found} & {1, 4, 5, 7, 8, 11, 13}
    cut = {r.doc_id: r for r in drop_repeated_passages(docs).where("doc_id in (1, 2, 7, 12)").collect()}
    assert 2 not in cut and cut[1].text == words(80, 2) and cut[7].text == LONG
    assert words(50, 9) in cut[12].text and words(40, 10) in cut[12].text
    assert words(70, 8) not in cut[12].text and cut[12].n_chars == len(cut[12].text)


def test_passages_stand_whole_in_an_earlier_place(spark):
    pick = random.Random(8)
    texts = [words(pick.randint(30, 200), n).split() for n in range(60)]
    pieces = [texts[n][:15] + texts[n + 1][5:20] for n in range(0, 20, 2)]  # two bits, each shorter than a passage
    copied = [words(40, 900 + n).split() + texts[n][3:] + words(40, 950 + n).split() for n in range(40, 60)]
    rows = [(n, " ".join(t)) for n, t in enumerate(texts + pieces + copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = {n: f" {t} " for n, t in rows}
    found = repeated_passages(docs).collect()
    for r in found:
        passage = held[r.doc_id][1 + r.start : 1 + r.start + r.size]
        assert r.first_doc_id < r.doc_id and f" {passage} " in held[r.first_doc_id] and len(passage.split()) == r.words >= 20
    long = {n for n in range(40, 60) if len(texts[n]) > 53}
    assert {r.first_doc_id for r in found} >= long and not {r.doc_id for r in found} & set(range(60, 70))


def test_passages_without_spaces_are_found(spark):
    # Made-up text of random characters.
    pick = random.Random(3)
    shared, before, after = ("".join(chr(pick.randrange(0x4E00, 0x9FFF)) for _ in range(n)) for n in (300, 90, 90))
    docs = spark.createDataFrame([(1, shared), (2, shared), (3, before + shared + after)], "doc_id long, text string")
    assert {(r.doc_id, r.first_doc_id) for r in repeated_passages(docs).collect()} == {(2, 1), (3, 1)}
    left = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert set(left) == {1, 3} and left[1] == shared
    assert left[3].startswith(before) and left[3].endswith(after) and len(left[3]) < 330


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archive_round_trip(spark, tmp_path, compression):
    # The second payload imitates the start of a record.
    payloads = [
        (3, "é" * 9), (1, "é" * 9), (2, "a\r\n\r\nWARC/1.1\r\nWARC-Warcinfo-ID: <x>\r\n\r\n"), (4, None), (5, ""),
        (6, "é" * 9), (7, LONG), (7, LONG), (None, "é" * 9),
    ]
    pages = spark.createDataFrame([(i, "http://a/\nb", p) for i, p in payloads], "page_id long, url string, payload string")
    write_archive(pages, f"{tmp_path}/all", compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # records straddle splits
    try:
        records = read_archive(spark, f"{tmp_path}/all")
        stored = {r.payload_digest: bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()}
        found = Counter(tuple(r) for r in resolve_revisits(records).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected, first = Counter(), {}
    for page_id, payload in sorted(payloads, key=lambda p: (p[0] is None, p[0] or 0)):
        data = (payload or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = "revisit" if digest in first else "response"
        expected[(page_id, len(data), digest, kind, first.get(digest))] += 1
        first.setdefault(digest, page_id)
        assert stored[digest] == (payload or "")
    assert found == expected


def test_quality_rules_match_a_plain_count(docs):
    found = Counter(tuple(r)[:7] for r in apply_quality_rules(docs).collect())
    expected = Counter()
    for doc_id, text in TEXTS:
        tokens = (text or "").encode().split()
        lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
        windows = Counter(zip(tokens, tokens[1:], tokens[2:]))
        covered = {i + k for i, w in enumerate(zip(tokens, tokens[1:], tokens[2:])) if windows[w] > 1 for k in range(3)}
        failed = len(tokens) < 50 or 100 * len(covered) > 50 * len(tokens)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        chars = sum(len(w.decode()) for w in tokens)
        expected[(doc_id, len(tokens), chars, symbols, len(lines) - len(set(lines)), len(covered), failed)] += 1
    assert found == expected


def test_token_counts_are_those_of_whole_texts(docs):
    import os

    counter = PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), batch_bytes=100)
    assert counter.cuts_are_safe
    expected = Counter((i, len((t or "").encode()), len(counter.model.encode(t or ""))) for i, t in TEXTS)
    rows = count_tokens(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)


def test_benchmark_passages_are_found_whole_and_edited(spark):
    item = words(60, 20).split()
    edited = [*item[:30], "other", *item[31:]]
    rows = [
        (1, words(40, 21) + " " + " ".join(item).upper() + " " + words(9, 22)), (2, " ".join(edited)), (3, words(90, 23)),
        (4, None), (5, ""), (6, " ".join(item[:25])), (7, "x " + words(3, 24) + " y"),
    ]
    items = [(1, " ".join(item)), (2, words(3, 24)), (3, ""), (4, None), (5, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()}
    assert found == {(1, 1), (1, 5), (2, 1), (2, 5), (7, 2)}
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_passage_search_equals_a_comparison_of_all_windows():
    pick = random.Random(6)
    items = [(n, words(pick.randint(5, 60), 700 + n)) for n in range(60)]
    finder = PassageFinder(items)
    counts = {n: Counter(shingles(text.split())) for n, text in items}
    for _, text in items * 4:
        own = text.split()
        for _ in range(pick.randint(0, 3)):
            own[pick.randrange(len(own))] = "edited"
        own = own[pick.randint(0, 2) :]
        text = words(30, 1).split() + own + words(20, 2).split()
        expected = set()
        for n, item in items:
            size = len(item.split())  # windows have the size of their item
            windows = (Counter(shingles(text[at : at + size])) for at in range(len(text) - size + 1))
            if any(weighted_overlap(window, counts[n]) >= 0.8 for window in windows):
                expected.add(n)
        assert set(finder.find(" ".join(text))) == expected


def test_source_targets_reshare_what_a_source_cannot_give():
    assert source_targets([10, 100, 100], [1, 2, 3]) == [30.0, 72.0, 108.0]
    assert source_targets([0, 0], [1, 2]) == [0.0, 0.0] and source_targets([], []) == []


def test_mix_meets_its_targets_and_repeats(spark):
    pick = random.Random(4)
    rows = [(i, words(pick.randint(0, 60), i), "abc"[i % 7 % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, block_documents=200).drop("source", "id_key", "text_key")
    first = mix.collect()
    assert sorted(first) == sorted(mix_sources(docs.repartition(5), block_documents=200).drop("source", "id_key", "text_key").collect())
    assert len(first) == 3000 and all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in first)
    taken = Counter()
    for r in first:
        taken[r.target] += r.taken
    assert len(taken) == 3 and all(abs(n - target) <= 60 for target, n in taken.items())


def test_documents_are_taken_at_their_chances():
    sizes = np.random.default_rng(1).integers(1, 2000, 300).astype(float)
    sizes[0] = 50_000
    hashes = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 300)
    chances = np.linspace(0.1, 0.9, 300)
    taken = sum(flight(chances, sizes, draws_of(hashes, step)) for step in range(4000)) / 4000
    assert np.abs(taken - chances).max() < 0.04 and abs(taken @ sizes - chances @ sizes) < 1


def test_repeated_rows_take_the_words_of_the_mix(spark):
    rows = [(i % 700, words(5 + i % 700 % 50, i % 700), "ab"[i % 700 % 2], i) for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    wanted = mix_sources(docs).agg(F.sum("taken")).first()[0]
    mixed = mixed_documents(docs)
    assert mixed.agg(F.sum(F.size(F.split("text", " ")) * F.col("copies"))).first()[0] == wanted
    assert mixed.count() == mixed.select("n").distinct().count()


def one_edit(a: str, b: str) -> bool:
    """Whether two words are at most one insertion, deletion or substitution apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :] or a[at + 1 :] == b[at:]


def test_automaton_accepts_exactly_one_edit():
    terms = ("abcab", "bbbbbb", "cab")
    matcher = TermMatcher(Lexicon(terms, ("ccc",), frozenset({"abcbb"})))
    pick = random.Random(5)
    for word in {"".join(pick.choices("abc", k=pick.randint(0, 7))) for _ in range(3000)} | {*terms, ""}:
        if word in terms or word.startswith("ccc"):
            expected = 1.0
        else:
            expected = 0.5 if word != "abcbb" and any(len(t) >= 5 and one_edit(word, t) for t in terms) else 0.0
        assert matcher.match(word) == expected, word


def test_one_term_of_little_evidence_is_no_verdict(spark):
    lexicon = Lexicon(("badword", "oddword"), ("vile",), slight=frozenset({"oddword", "vile*"}))
    texts = ["so badword here", "so oddword here", "so vilest here", "so oddword and vilest here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    predicted = {r.doc_id: r.predicted for r in score_toxicity(docs, lexicon).collect()}
    assert predicted == {0: 1, 1: 0, 2: 0, 3: 1}


def test_forms_of_a_stem_may_be_misspelled(spark):
    # Harmless stand-ins for abusive terms; one form occurs a single time.
    forms = ["badword", "badwort", "badworm", "badwork", "badwors"] * 12 + ["badworxyz"]
    rows = [(f"{words(5, n)} {form} {words(5, n + 100)}", 1) for n, form in enumerate(forms)]
    rows += [(words(10, n), 0) for n in range(200, 400)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert lexicon.stems == ("badwor",)
    matcher = TermMatcher(lexicon)
    assert all(matcher.match(word) for word in ("bdword", "badwwrd", "baadworm", "bdworxyz"))
    assert matcher.match("badworthy") == 1 and not matcher.match("bdwrd")


def test_one_misspelling_of_a_sure_long_term_is_a_verdict(spark):
    # Harmless stand-ins for abusive terms.
    lexicon = Lexicon(("badword", "oddword", "vilest"), slight=frozenset({"oddword"}))
    texts = ["so badwerd here", "so oddwerd here", "so vilast here", 'he said "badwerd" here']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    predicted = {r.doc_id: r.predicted for r in score_toxicity(docs, lexicon).collect()}
    assert predicted == {0: 1, 1: 0, 2: 0, 3: 0}


def test_quotation_counts_less_than_abuse(spark):
    # Harmless stand-ins for abusive terms.
    rows = [(1, "you badword and badword"), (2, 'he said "badword" once'), (3, "a badwerd and a bedword"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(docs, Lexicon(("badword",))).collect()}
    assert score[1] > score[3] >= 0.5 > score[2] > score[4] == score[5] == 0


def test_abuse_beside_quotation_marks_is_abuse():
    # Made-up sentences with a harmless stand-in for an abusive term.
    abuse = [
        'you badword he has "no idea" at all of what is said here', '"five" six seven badword eight "nine"',
        "the man said hello you badword go away", "it's the badword's 'badword o'clock'", 'a 5" screen you badword',
    ]
    quotation = ['he called her a "badword" then', 'he wrote: "you are a badword, sir" and left', "« un badword »", '" badword "']
    hits = {word: 1.0 for text in abuse + quotation for word in text.split() if "badword" in word}
    assert all(context_score(text.split(), hits) >= 0.5 for text in abuse)
    assert all(context_score(text.split(), hits) < 0.5 for text in quotation)


def test_learned_scores_hold_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, marks = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    for label, scored in (
        ("quality", score_quality(docs, marks)), ("toxic", score_toxicity(docs, fit_toxicity(docs, marks)))
    ):
        rows = scored.where("held_out").join(marks, "doc_id").where(f"{label} is not null")
        right = rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95, label


def test_isotonic_pools_violators():
    assert isotonic([0.1, 0.5, 0.3, 0.9], [1, 1, 3, 1]).tolist() == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_quotes_order_conversations(spark):
    # Made-up messages.
    rows = [
        (1, 0, "user", "Hello there\nfriend"), (1, 1, "assistant", "> hello  there\n> friend\nYes?"),
        (1, 2, "user", ">> Hello there\n>> friend\n> Yes?\nFine"), (1, 3, "user", "New topic"),
        (1, 4, "assistant", "> never said\nWhat"), (1, None, "user", "> New topic\nlost"), (2, 1, "user", "> Yes?\nother"),
        (None, 1, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.turn): (r.thread, r.depth, r.reply_to, r.content) for r in link_quotes(messages).collect()}
    assert found[1, 1] == (0, 1, 0, "Yes?") and found[1, 2] == (0, 2, 1, "Fine")
    assert found[1, 0] == (0, 0, None, "Hello there\nfriend") and found[1, 3][:3] == (3, 0, None)
    assert found[1, 4] == (4, 0, None, "What") and found[2, 1] == (1, 0, None, "other")
    assert found[1, None] == (None, 0, None, "lost") and found[None, 1] == (1, 0, None, "")


def test_parts_of_a_message_are_quotes_of_it(spark):
    # Made-up messages. The first turns share a line with the quoted one.
    long = "we could meet at the old harbour on friday or else at noon on the hill"
    said = ["Hi all", "Hi all\nred\nblue\ngreen", f"{long}\nbring tea", "> Hi all\nbefore\n> what else\nafter it"]
    quoting = {
        "> red\nyes\n> blue\nno": 1, "> red\n\n> green\nok": 1, "> Hi all\n> red\n> blue\nok": 1,
        "> at the old harbour\n> on friday or\nfine": 2, "> before\n>> what else\n> after it\nok": 3,
        "> Hi all\n> this was said in quite another place\nhm": None,
    }
    rows = [(1, n, "user", text) for n, text in enumerate([*said, *quoting])]
    messages = spark.createDataFrame(rows + rows[-1:], "conv_id long, turn int, role string, text string")
    found = {r.turn: r.reply_to for r in link_quotes(messages).collect()}
    assert [found[len(said) + n] for n in range(len(quoting))] == list(quoting.values())


def test_long_threads_find_their_opening(spark):
    # Made-up messages, each quoting the one before.
    rows = [(1, n, "user", (f"> message {n - 1}\n" if n % 40 else "") + f"message {n}") for n in range(100)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.turn: (r.thread, r.depth) for r in link_quotes(messages).collect()}
    assert found == {n: (n - n % 40, n % 40) for n in range(100)}


def test_shuffled_stretches_hold_nothing_that_follows_from_the_rest(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(None, passage), (0, passage), (7, f"before it {passage}")], "doc_id long, text string")
    assert stretch_rows(docs).columns == ["doc_id", "text_key", "start", "size", "before", "words", "digest_a", "digest_b"]
    found = {row.doc_id: row for row in repeated_passages(docs).collect()}
    # A document without an id and one with id 0 stay two documents; one of them holds the passage first.
    assert len(found) == 2 and 7 in found
    assert all(row.words >= 40 and row.id_key == (row.doc_id or 0) for row in found.values())
