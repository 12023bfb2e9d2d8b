"""Click-through and conversion rates per advertised app and population.

Counts are taken before any join (joining raw events would multiply them),
as one row per (population, app) with a column per event type, so every rate
of a population comes from one aggregate. An offer whose numerator or
denominator count is missing has no rate row: it is absent, not 0. Rates
divide event counts with no attribution of a click to an impression, so they
can exceed 1. Each offer row gets its own report row, so an app offered twice
is reported twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions import rate
from affinity.operators.events import COUNT_COLUMNS

# Rate metrics: name -> (numerator event type, denominator event type).
METRICS = {"ctr": ("click", "show"), "cvr": ("conversion", "click")}


def metric_rate(metric: str) -> Column:
    """The rate of ``metric`` from count columns; null unless both are >= 1."""
    num, den = (F.col(COUNT_COLUMNS[t]) for t in METRICS[metric])
    return F.when((num > 0) & (den > 0), rate(num, den))


def with_rates(counts: DataFrame, metrics: Sequence[str] = tuple(METRICS)) -> DataFrame:
    """Add one nullable rate column per metric to a table of count columns."""
    return counts.select("*", *[metric_rate(m).alias(m) for m in metrics])


def long_rates(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, item_id, metric, rate``: one row per present rate."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), metric_rate(m).alias("rate")) for m in METRICS])
    return (
        counts.select(*keys, "item_id", F.inline(pairs))
        .where(F.col("rate").isNotNull())
    )


def offer_rates(offers: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach per-app rates to offer rows: ``pkg, *other rate columns``.

    The offers table is a small dimension table; Spark broadcasts it by its
    size when it is small and falls back to a shuffle join when it is not.
    """
    other = [c for c in rates.columns if c != "item_id"]
    return offers.join(rates, offers["pkg"] == rates["item_id"]).select("pkg", *other)


def population_counts(cells: DataFrame, tiers: DataFrame, bounds: Sequence[int], everyone: bool = False) -> DataFrame:
    """``population, item_id, shows, clicks, conversions`` per audience tier.

    ``cells`` are per-user counts (:func:`affinity.operators.events.user_item_counts`)
    and ``tiers`` has one row ``user_id, tier`` per targeted user. A user of
    tier t belongs to every population K >= t, so each cell is emitted once
    per qualifying tier and summed: one pass serves every tier. With
    ``everyone``, the same pass also counts all cells as population ``'all'``.
    """
    held = F.filter(F.array(*[F.lit(int(k)) for k in bounds]), lambda k: k >= F.col("tier")).cast("array<string>")
    populations = F.concat(F.array(F.lit("all")), held) if everyone else held
    counts = list(COUNT_COLUMNS.values())
    return (
        cells.join(tiers.where(F.col("user_id").isNotNull()), "user_id", "left" if everyone else "inner")
        .select(F.explode(populations).alias("population"), "item_id", *counts)
        .groupBy("population", "item_id")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
