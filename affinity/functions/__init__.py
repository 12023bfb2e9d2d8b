"""Column expressions: weights, scores, rates and predicates."""

from affinity.functions.expressions import (
    activity_damping,
    has_prefix,
    normalised_log_score,
    pair_contribution,
    rank_key,
    rate,
    time_decay,
)

__all__ = [
    "activity_damping",
    "has_prefix",
    "normalised_log_score",
    "pair_contribution",
    "rank_key",
    "rate",
    "time_decay",
]
