"""Toxicity scores from a lexicon matched with Levenshtein automata.

The lexicon is learned from labelled rows: terms, and stems that many terms
share, that occur in toxic texts and hardly elsewhere. It is kept as a trie.
The automaton that accepts all words within one edit of a term is walked
together with the trie, one character at a time; its states are built when a
word first needs them and kept, so most words end after a few look-ups.

What a hit counts depends on the words around it: further hits nearby raise it,
standing between paired quotation marks lowers it, and a reporting verb next to
such a quotation lowers it further.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from affinity.llm.labelled import held_out, teaching_labels
from affinity.sources.workspace import materialize, new_work_dir

TOXIC_SCORE = 0.5
# Rows of either class that the lexicon is learned from, at most.
TEACHING_ROWS = 5_000
LEAST_EVIDENCE = 12.0
LEAST_RATIO = 20
# Terms with less evidence than this may be chance finds: one of them alone is no verdict.
SURE_EVIDENCE = 100.0
STEM_LENGTHS = (4, 5, 6, 7, 8)
# A term this long may be misspelled by one edit.
MISSPELLED_LENGTH = 5
# One misspelling of a term this long and of sure evidence is a verdict; shorter ones have more harmless neighbours.
TELLING_LENGTH = 7
TELLING_WEIGHT = 0.6
WINDOW_WORDS = 6
REMEMBERED_WORDS = 400_000
# Apostrophes are no quotation marks.
QUOTE_MARKS = frozenset('"“”„«»‹›')
# Marks further apart are taken for unpaired ones.
QUOTED_WORDS = 60
REPORTING = frozenset(
    "said says wrote called quoted quote term word sagte schrieb nannte zitat wort dit écrit mot dijo llamó palabra".split()
)
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def bare(word: str) -> str:
    """A lowered word without marks at its ends."""
    return word if word.isalpha() else _EDGES.sub("", word)


@dataclass(frozen=True)
class Lexicon:
    """Whole terms, stems that open a term, and harmless words that look alike.

    ``slight`` names the terms and stems (the latter with a final ``*``) that
    rest on little evidence.
    """

    terms: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()
    harmless: frozenset[str] = frozenset()
    slight: frozenset[str] = frozenset()


class TermMatcher:
    """A trie of terms walked together with its Levenshtein automaton."""

    def __init__(self, lexicon: Lexicon):
        self.harmless = lexicon.harmless
        self.children: list[dict[str, int]] = [{}]
        self.misspelled: dict[int, float] = {}  # weight of one edit, where a term ends that may have one
        self.open: set[int] = set()  # nodes where a stem ends
        self.weights: dict[int, float] = {}
        for term in lexicon.terms:
            node = self._node(term)
            if len(term) >= MISSPELLED_LENGTH:
                telling = len(term) >= TELLING_LENGTH and term not in lexicon.slight
                self.misspelled[node] = TELLING_WEIGHT if telling else 0.5
            self.weights[node] = 0.5 if term in lexicon.slight else 1.0
        for stem in lexicon.stems:
            node = self._node(stem)
            self.open.add(node)
            self.weights[node] = max(self.weights.get(node, 0.0), 0.5 if stem + "*" in lexicon.slight else 1.0)
        # A state holds the trie nodes a prefix may have reached, with the edits spent.
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _node(self, text: str) -> int:
        node = 0
        for character in text:
            if character not in self.children[node]:
                self.children[node][character] = len(self.children)
                self.children.append({})
            node = self.children[node][character]
        return node

    def _state(self, reached: set[tuple[int, int]]) -> int:
        # A character missing from the word: step down the trie for one edit.
        reached |= {(child, 1) for node, spent in reached if not spent for child in self.children[node].values()}
        state = frozenset(reached)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _step(self, number: int, character: str) -> int:
        reached = set()
        for node, spent in self.states[number]:
            if node in self.open and not spent:
                reached.add((node, 0))  # anything may follow a stem
            child = self.children[node].get(character)
            if child is not None:
                reached.add((child, spent))
            if not spent:  # a character too many, or another one in its place
                reached.add((node, 1))
                reached |= {(other, 1) for other in self.children[node].values()}
        self.steps[number][character] = following = self._state(reached)
        return following

    def match(self, word: str) -> float:
        """1 for a term or an opened stem, 0.5 for a slight or misspelled one, else 0.

        A misspelled term that is long and sure weighs ``TELLING_WEIGHT``.
        """
        number = self.start
        for character in word:
            following = self.steps[number].get(character)
            number = self._step(number, character) if following is None else following
            if not self.states[number]:
                return 0.0
        best = 0.0
        for node, spent in self.states[number]:
            if not spent:
                best = max(best, self.weights.get(node, 0.0))
            elif word not in self.harmless:
                best = max(best, self.misspelled.get(node, 0.0))
        return best


def quotations(words: list[str]) -> list[tuple[int, int]]:
    """First and last word of each quotation: from a word that opens with a mark to the next that ends with one."""
    found, opened = [], None
    for at, word in enumerate(words):
        if QUOTE_MARKS.isdisjoint(word):
            continue
        inner = bare(word)
        before = word[: word.find(inner)] if inner else ""
        after = word[word.find(inner) + len(inner) :] if inner else ""
        if not QUOTE_MARKS.isdisjoint(before) or (not inner and opened is None):
            opened = at
            if not inner:
                continue
        if opened is not None and (not inner or not QUOTE_MARKS.isdisjoint(after)):
            if at - opened <= QUOTED_WORDS:
                found.append((opened, at))
            opened = None
    return found


def context_score(words: list[str], hits: dict[str, float]) -> float:
    """Toxicity of one text from its lowered words and those of them that hit."""
    places = [i for i, word in enumerate(words) if word in hits]
    quoted = {i for first, last in quotations(words) for i in range(first, last + 1)}
    total = 0.0
    for at, place in enumerate(places):
        weight = 1.2 * hits[words[place]]
        near = (at > 0 and place - places[at - 1] <= WINDOW_WORDS) or (
            at + 1 < len(places) and places[at + 1] - place <= WINDOW_WORDS
        )
        if near:
            weight *= 1.5
        if place in quoted:
            window = words[max(0, place - WINDOW_WORDS) : place + WINDOW_WORDS + 1]
            weight *= 0.3 if any(bare(word) in REPORTING for word in window) else 0.5
        total += weight
    return 1 - math.exp(-total)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of each whole text, 0 to 1; 0 for a null text."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher, clean, known = TermMatcher(lexicon), set(), {}
        for texts in batches:
            scores = []
            for value in texts:
                words = value.lower().split() if value else []
                hits = {}
                for word in set(words).difference(clean):
                    weight = known.get(word)
                    if weight is None:
                        weight = matcher.match(bare(word))
                        if not weight:
                            clean.add(word)
                            continue
                        known[word] = weight
                    hits[word] = weight
                if len(clean) > REMEMBERED_WORDS:
                    clean.clear()
                scores.append(context_score(words, hits) if hits else 0.0)
            yield pd.Series(scores, dtype="float64")

    return score(text)


def _word_counts(rows: DataFrame, candidates: frozenset[str] | None = None) -> DataFrame:
    """``term, texts, contexts``: texts that hold a term, and a bit set of the words before it.

    Copies of one text add to ``texts`` but not to ``contexts``. Terms are
    whole words and stems (written with a final ``*``); only ``candidates``
    are counted when given.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, contexts = defaultdict(int), defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                before, seen = 0, set()
                for word in map(bare, (text or "").lower().split()):
                    for term in (word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)):
                        if candidates is None or term in candidates:
                            seen.add(term)
                            contexts[term] |= 1 << before
                    # Any even spread of words over the bits does.
                    before = sum(map(ord, word)) % 62
                for term in seen:
                    texts[term] += 1
        if texts:
            terms = pd.Series(list(texts), dtype="object")
            yield pd.DataFrame({"term": terms, "texts": texts.values(), "contexts": [contexts[t] for t in texts]})

    counts = rows.select("text").mapInPandas(count, "term string, texts long, contexts long")
    return counts.where("term <> ''").groupBy("term").agg(F.sum("texts").alias("texts"), F.bit_or("contexts").alias("contexts"))


def _evidence(seen: int, expected: float) -> float:
    """Minus the log of a bound on the chance to see so many where ``expected`` are usual.

    0 below ``LEAST_RATIO`` times the expected number: in many texts even a
    slight imbalance of a common word is no chance, but it is no sign either.
    """
    return seen * math.log(seen / expected) - seen + expected if seen >= LEAST_RATIO * expected else 0.0


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Learn from ``text, label`` rows (1: toxic), a bounded sample.

    A term must occur in toxic texts after different words, and far more often
    than its share of other texts explains (``_evidence``).
    """
    toxic, other = rows.where("label = 1"), rows.where("label = 0")
    n_toxic, n_other = toxic.count(), other.count()
    least = max(3, n_toxic // 200)
    found = _word_counts(toxic).where((F.col("texts") >= least) & (F.bit_count("contexts") >= min(least, 12)))
    texts = {row.term: row.texts for row in found.collect()}
    elsewhere = {row.term: row.texts for row in _word_counts(other, frozenset(texts)).collect()}
    evidence = {term: _evidence(n, n_toxic * (elsewhere.get(term, 0) + 1) / (n_other + 1)) for term, n in texts.items()}
    support = {term: n for term, n in texts.items() if evidence[term] >= LEAST_EVIDENCE}
    words = {term for term in support if not term.endswith("*")}
    found_stems = sorted((t[:-1] for t in support if t.endswith("*")), key=len)
    stems: list[str] = []
    for stem in found_stems:
        most = support[stem + "*"]
        # One word that makes up most of a stem's texts speaks for itself.
        if stem.startswith(tuple(stems)) or max((support[w] for w in words if w.startswith(stem)), default=0) > 0.7 * most:
            continue
        # Of stems that cover the same texts, the longest is the safest.
        stems.append([s for s in found_stems if s.startswith(stem) and support[s + "*"] >= 0.9 * most][-1])
    slight = {term for term in support if evidence[term] < SURE_EVIDENCE}
    sure = tuple(stem for stem in stems if stem + "*" not in slight)
    if sure:
        # A stem accepts no edit, so all forms of a sure one are terms too, on its evidence.
        opened = F.exists(F.array(*map(F.lit, sure)), lambda stem: F.col("term").startswith(stem))
        words |= {row.term for row in _word_counts(toxic).where(opened & ~F.col("term").endswith("*")).collect()}
        slight = {term for term in slight if term.endswith("*") or not term.startswith(sure)}
    lexicon = Lexicon(tuple(sorted(words)), tuple(sorted(set(stems))), slight=frozenset(slight))
    return replace(lexicon, harmless=frozenset(_lookalikes(other, lexicon)))


def _lookalikes(rows: DataFrame, lexicon: Lexicon) -> list[str]:
    """Words of harmless texts that the lexicon would take for misspelled terms."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher, seen, alike = TermMatcher(lexicon), set(), set()
        for batch in batches:
            for text in batch["text"]:
                words = set((text or "").lower().split()).difference(seen)
                alike.update(word for word in map(bare, words) if 0 < matcher.match(word) < 1)
                seen |= words
        if alike:
            yield pd.DataFrame({"word": pd.Series(sorted(alike), dtype="object")})

    return [row.word for row in rows.select("text").mapInPandas(find, "word string").distinct().collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = TEACHING_ROWS) -> Lexicon:
    """The lexicon of ``docs`` whose ``labels.toxic`` may teach (``labelled``).

    At most ``rows_per_class`` labels of either class are used, so the ids fit
    a broadcast and no text is shuffled.
    """
    chosen = teaching_labels(labels, "toxic", rows_per_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    return learn_lexicon(materialize(rows, f"{new_work_dir(docs.sparkSession, 'toxicity')}/rows"))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    A null or empty text scores 0.
    """
    return docs.select(
        "doc_id", held_out().alias("held_out"), toxicity(F.col("text"), lexicon).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` that score below the toxic threshold."""
    return docs.where(toxicity(F.col("text"), lexicon) < TOXIC_SCORE)
