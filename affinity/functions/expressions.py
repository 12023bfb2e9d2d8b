"""Column expressions of the scoring and the reports.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def activity_damping(basket_size: Column | str) -> Column:
    """``1 / log10(1 + m)``: the share of a user with ``m`` basket entries."""
    return F.lit(1.0) / F.log10(F.lit(1) + _col(basket_size))


def time_decay(t1: Column | str, t2: Column | str) -> Column:
    """``1 / (1 + |t1 - t2|)``, in the unit of the usage times.

    The difference is taken in 64-bit integers, so an overflowing gap raises
    under ANSI mode instead of wrapping.
    """
    return F.lit(1.0) / (F.lit(1) + F.abs(_col(t1) - _col(t2)))


def pair_contribution(basket_size: Column | str, t1: Column | str, t2: Column | str) -> Column:
    """Weight one pair occurrence adds to its app pair."""
    return activity_damping(basket_size) * time_decay(t1, t2)


def normalised_log_score(weight: Column | str, pop_a: Column | str, pop_b: Column | str) -> Column:
    """``log10(S / sqrt(N(a) * N(b)))``, the product taken in doubles."""
    return F.log10(_col(weight) / F.sqrt(_col(pop_a).cast("double") * _col(pop_b).cast("double")))


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point ratio of two event counts."""
    return _col(numerator).cast("double") / _col(denominator).cast("double")


def rank_key(score: Column | str, digits: int | None) -> Column:
    """Score as ranked: rounded to ``digits`` decimals, or raw when None."""
    s = _col(score)
    return s if digits is None else F.round(s, digits)


def has_prefix(text: Column | str, prefix: str) -> Column:
    """Exact, case-sensitive prefix test that Parquet scans can push down."""
    return _col(text).startswith(prefix)
