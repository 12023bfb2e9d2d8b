"""Quality rules on whole texts: one table of thresholds, one Spark projection.

Every measure and every rule is a built-in expression, so the whole verdict
runs beside the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.text import SPACES, WORD

MIN_WORDS = 50
MAX_REPEATED_WORD_PERCENT = 50
SYMBOLS = "#*$%&|<>"
# Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "the and of to in is that it for was with as on are this be at by an or from "
    "der die das und in den von zu mit ist nicht des auf für im ein eine dem sich als "
    "le la les de des et un une du en que est pour dans qui au il ce sur pas avec "
    "el los las del y que en un una por con no su para es al lo como se"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure and the range it must lie in; an open end is ``None``."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("mean_word_chars", least=2.5, most=12.0),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_ratio", least=0.06),
    Rule("doubled_marks_per_word", most=0.1),
    Rule("duplicate_line_ratio", most=0.6),
    Rule("repeated_word_ratio", most=0.4),
)


# Counts taken from a text's words, its lines that hold a word, and the text itself.
def _counts(words: Column, lines: Column, text: Column) -> dict[str, Column]:
    stop_words = F.filter(words, lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(stop_words),
        "n_doubled_marks": F.regexp_count(text, F.lit(r"[!?]{2}")),
    }


def _window_hashes(words: Column) -> Column:
    """The hash of every 3-word window, by the position of its first word."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _sorted_windows(hashes: Column) -> Column:
    """Hash and position of the windows; sorted, equal ones are neighbours.

    Empty for the many texts in which no window repeats.
    """
    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(placed)).otherwise(
        F.array().cast("array<struct<hash: bigint, at: int>>")
    )


def _repeated_words(windows: Column) -> Column:
    """Number of words inside a window that has an equal neighbour."""
    repeated = F.filter(
        windows,
        lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]),
    )
    covered = F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
    return F.size(F.array_distinct(F.flatten(covered)))


def _ratios() -> dict[str, Column]:
    """The measures that rules name, from the counts; 0 where nothing is counted."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_ratio": share("n_stop_words", "n_words"),
        "doubled_marks_per_word": share("n_doubled_marks", "n_words"),
        "duplicate_line_ratio": share("n_dup_lines", "n_lines"),
        "repeated_word_ratio": share("n_repeat_words", "n_words"),
    }


def broken_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a row of measures breaks, compiled from the table."""
    checks = []
    for rule in rules:
        value = _ratios()[rule.measure]
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        checks.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*checks))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and ``broken`` rules for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated 3-word windows. ``kept``: passes that and every rule. A null or
    empty text has no words and is not kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        *(c.cast("long").alias(name) for name, c in _counts(F.col("words"), F.col("lines"), F.col("text")).items()),
        _window_hashes(F.col("words")).alias("hashes"),
    )
    counted = counted.withColumn("windows", _sorted_windows(F.col("hashes"))).withColumn(
        "n_repeat_words", _repeated_words(F.col("windows")).cast("long")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_WORD_PERCENT * F.col("n_words")
    )
    return (
        counted.withColumn("base_failed", base_failed)
        .withColumn("broken", broken_rules(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "broken",
        )
    )
