"""The item-neighbour scoring as one lazy plan, and its queries over a folder.

:class:`NeighborPlan` builds each stage of the scoring from a usage
DataFrame. Stages are lazy DataFrames; stages used by several later stages
(activity, the rows rated with their user's activity) are the same logical
plans, so Spark reuses their shuffles instead of recomputing them.

The query functions take ``(spark, folder)`` where ``folder`` holds the
tables as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import approx as AP
from affinity.operators import pairs as P
from affinity.operators import ranking as R
from affinity.operators import usage as U
from affinity.operators.numbering import number_items
from affinity.params import (
    BROADCAST_ROW_LIMIT,
    GAME_CATEGORY_PREFIX,
    HOT_USER_SHARE,
    MAX_PAIRING_EVENTS,
    MIN_PAIRING_EVENTS,
    POPULARITY_MAX_EVENTS,
    SCORE_DIGITS,
)
from affinity.sources import materialize, new_work_dir, read_table, read_usage, usage_schema_check, write_folder

# Sampling strength of the approximate ranking: pairs with
# sqrt(N(a) N(b)) <= APPROX_GAMMA are kept whole.
APPROX_GAMMA = 200.0


@dataclass(frozen=True)
class ScoringParams:
    """Parameters of the scoring; the defaults define the standard result."""

    category_prefix: str = GAME_CATEGORY_PREFIX
    category_pattern: str | None = None
    min_events: int = MIN_PAIRING_EVENTS
    max_events: int = MAX_PAIRING_EVENTS
    popularity_max_events: int = POPULARITY_MAX_EVENTS
    self_pairs: bool = True
    score_digits: int | None = SCORE_DIGITS
    hot_share: float = HOT_USER_SHARE


class NeighborPlan:
    """All stages of the neighbour scoring over one usage DataFrame.

    ``usage`` has columns ``user_id, item_id, usage_time, category``
    (see :func:`affinity.sources.bind_usage`).
    """

    def __init__(
        self,
        usage: DataFrame | None,
        params: ScoringParams = ScoringParams(),
        *,
        user_entries: DataFrame | None = None,
        popularity: DataFrame | None = None,
    ):
        self.usage = usage
        self.params = params
        # Stages given here (e.g. read back from written tables) replace the
        # ones that would be computed from ``usage``.
        if user_entries is not None:
            self.__dict__["user_entries"] = user_entries
        if popularity is not None:
            self.__dict__["popularity"] = popularity

    @cached_property
    def game(self) -> DataFrame:
        p = self.params
        return U.game_rows(self.usage, p.category_prefix, p.category_pattern)

    @cached_property
    def activity(self) -> DataFrame:
        return U.user_activity(self.game)

    @cached_property
    def eligible_users(self) -> DataFrame:
        return U.eligible_users(self.activity, self.params.min_events, self.params.max_events)

    @cached_property
    def heavy_users(self) -> DataFrame:
        return U.heavy_users(self.activity, self.params.popularity_max_events)

    @cached_property
    def eligible_usage(self) -> DataFrame:
        p = self.params
        return U.eligible_usage(self.game, p.min_events, p.max_events, p.popularity_max_events, p.hot_share)

    @cached_property
    def user_entries(self) -> DataFrame:
        p = self.params
        return U.user_entries(self.game, p.max_events, p.popularity_max_events, p.hot_share)

    @cached_property
    def popularity(self) -> DataFrame:
        return U.item_popularity(self.user_entries, self.game, self.params.popularity_max_events)

    @cached_property
    def baskets(self) -> DataFrame:
        return U.user_baskets(self.user_entries, self.params.min_events, self.params.max_events)

    @cached_property
    def contributions(self) -> DataFrame:
        return P.pair_contributions(self.baskets, self.params.self_pairs)

    @cached_property
    def volume(self) -> DataFrame:
        return P.pair_volume(self.baskets)

    @cached_property
    def weights(self) -> DataFrame:
        return P.pair_weights(self.contributions)

    @cached_property
    def scores(self) -> DataFrame:
        return P.pair_scores(self.weights, self.popularity)

    @cached_property
    def edges(self) -> DataFrame:
        return P.symmetric_scores(self.scores)

    def neighbors(self, top_k: int | None = None) -> DataFrame:
        """Ranked neighbours, all of them unless ``top_k`` is given."""
        return R.rank_neighbors(self.edges, self.params.score_digits, top_k)

    def neighbor_lists(self) -> DataFrame:
        """Each item's ranked neighbours as one nested row."""
        return R.neighbor_lists(self.edges, self.params.score_digits)

    def approx_neighbors(self, top_k: int | None = 20, gamma: float = APPROX_GAMMA, seed: int = 17) -> DataFrame:
        """Ranked neighbours from importance-sampled pair occurrences."""
        baskets = AP.baskets_with_popularity(self.eligible_usage, self.popularity)
        scores = AP.sampled_pair_scores(baskets, gamma, seed, self.params.self_pairs)
        return R.rank_neighbors(P.symmetric_scores(scores), self.params.score_digits, top_k)


def item_neighbors(usage: DataFrame, top_k: int | None = None, **params) -> DataFrame:
    """``item_id, neighbor_id, score, rn`` from a usage DataFrame."""
    return NeighborPlan(usage, ScoringParams(**params)).neighbors(top_k)


def numbered_plan(usage: DataFrame, params: ScoringParams = ScoringParams()) -> tuple[NeighborPlan, DataFrame]:
    """The scoring with a number in place of each item's name, and the ``item_id, number`` of all games.

    Pairs outnumber the usage rows many times, and so each takes a few bytes
    instead of two names. Numbers sort as names do, so ranks stay the same.
    Numbers and popularity are written first. They have one row per game, and
    up to ``BROADCAST_ROW_LIMIT`` games they are looked up where the rows lie.
    """
    work = new_work_dir(usage.sparkSession, "numbered-games")
    game = U.game_rows(usage, params.category_prefix, params.category_pattern)
    numbers = number_items(game.select("item_id"), work)
    small = numbers.count() <= BROADCAST_ROW_LIMIT
    if small:
        numbers = F.broadcast(numbers)
    counts = U.counted_popularity(game, params.popularity_max_events).join(numbers, "item_id")
    popularity = materialize(counts.select(F.col("number").alias("item_id"), "popularity"), f"{work}/popularity")
    numbered = game.join(numbers, "item_id", "left").select("user_id", F.col("number").alias("item_id"), "usage_time", "category")
    return NeighborPlan(numbered, params, popularity=F.broadcast(popularity) if small else popularity), numbers


def with_names(neighbors: DataFrame, numbers: DataFrame) -> DataFrame:
    """Ranked neighbours of :func:`numbered_plan` under the games' names."""
    named = neighbors
    for column in ("item_id", "neighbor_id"):
        names = numbers.select(F.col("number").alias(column), F.col("item_id").alias("name"))
        named = named.join(names, column).drop(column).withColumnRenamed("name", column)
    return named.select(*R.NEIGHBOR_COLUMNS)


def compact_neighbors(usage: DataFrame, top_k: int | None = None, params: ScoringParams = ScoringParams()) -> DataFrame:
    """The rows of :func:`item_neighbors`, for jobs over large logs: few bytes move per pair, at the price of two short jobs."""
    plan, numbers = numbered_plan(usage, params)
    return with_names(plan.neighbors(top_k), numbers)


def _plan(spark: SparkSession, folder: str, **params) -> NeighborPlan:
    return NeighborPlan(read_usage(spark, folder), ScoringParams(**params))


# Queries over a folder of tables.


def game_usage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Game rows of the usage log, renamed to the scoring vocabulary."""
    return _plan(spark, folder).game


def user_activity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Game rows per user, the activity that decides eligibility."""
    return _plan(spark, folder).activity


def eligible_users_query(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose activity allows pairing."""
    return _plan(spark, folder).eligible_users


def heavy_users_query(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose rows popularity leaves out."""
    return _plan(spark, folder).heavy_users


def eligible_usage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pairable game rows of eligible users."""
    return _plan(spark, folder).eligible_usage


def item_popularity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity of each game app."""
    return U.counted_popularity(_plan(spark, folder).game)


def user_baskets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible user's sorted basket of (app, time) entries."""
    return _plan(spark, folder).baskets


def pair_contributions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every pair occurrence within baskets."""
    return _plan(spark, folder).contributions


def pair_volume_query(spark: SparkSession, folder: str) -> DataFrame:
    """Total pair occurrences before summing."""
    return _plan(spark, folder).volume


def pair_weights_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summed co-use weight of each unordered app pair."""
    return _plan(spark, folder).weights


def pair_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity-normalised log score of each unordered pair."""
    return _plan(spark, folder).scores


def symmetric_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Scored pairs in both directions, unranked."""
    return _plan(spark, folder).edges


def item_neighbors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every game app's co-used apps, scored and ranked, all of them."""
    return _plan(spark, folder).neighbors()


def item_neighbors_top20_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 closest games to each game."""
    return _plan(spark, folder).neighbors(top_k=20)


def item_neighbors_top40_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 40 closest games to each game."""
    return _plan(spark, folder).neighbors(top_k=40)


def item_neighbors_top100_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 closest games to each game."""
    return _plan(spark, folder).neighbors(top_k=100)


def item_neighbors_top200_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 closest games to each game."""
    return _plan(spark, folder).neighbors(top_k=200)


def neighbor_lists_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's ranked neighbour list as one nested row."""
    return _plan(spark, folder).neighbor_lists()


def item_neighbors_no_self_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked neighbours without an app's pairing with itself."""
    return _plan(spark, folder, self_pairs=False).neighbors()


def approx_item_neighbors_top20_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 20 closest games to each game, from sampled pair occurrences."""
    return _plan(spark, folder).approx_neighbors(top_k=20)


def usage_schema_check_query(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the usage table has the columns and types the scoring needs."""
    return usage_schema_check(spark, read_table(spark, folder, "app_runs"))


def score_readable_usage(runs: DataFrame, rejects_path: str) -> DataFrame:
    """Neighbours from the usage rows whose time reads as an integer.

    The other rows are stored at ``rejects_path`` with all their columns.
    """
    usage, rejected = U.split_unreadable_times(runs)
    write_folder(rejected, rejects_path)
    return NeighborPlan(usage).neighbors()


def usage_time_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours from the older clients' usage log, whose times are text; unreadable rows are stored apart."""
    runs = read_table(spark, folder, "app_runs_text")
    return score_readable_usage(runs, f"{new_work_dir(spark, 'time-quarantine')}/rejected")
