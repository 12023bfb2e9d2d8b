"""The campaign reports as lazy plans, and their queries over a folder.

:class:`CampaignPlan` binds the ad logs, the install log and the offers of
one folder, takes the neighbour ranking (computed from the usage log unless
given, e.g. read from a published table) and builds audiences and rates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import audience as A
from affinity.operators import events as E
from affinity.functions import pair_contribution
from affinity.operators import pairs as P
from affinity.operators import ranking as R
from affinity.operators import rates as RT
from affinity.operators import skew as SK
from affinity.params import AD_LOOKBACK_DAYS, AUDIENCE_TIERS, INSTALL_LOOKBACK_DAYS, REPORT_DATE
from affinity.plans.neighbors import NeighborPlan, ScoringParams
from affinity.sources import bind_installs, bind_offers, read_events, read_table, read_usage

EVENT_TYPES = ("show", "click", "conversion")


class CampaignPlan:
    """Audiences and rates of one campaign report date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: str = REPORT_DATE,
        ad_days: int = AD_LOOKBACK_DAYS,
        install_days: int = INSTALL_LOOKBACK_DAYS,
        tiers: Sequence[int] = AUDIENCE_TIERS,
        neighbors: DataFrame | None = None,
        scoring: ScoringParams = ScoringParams(),
        *,
        installed: DataFrame | None = None,
        audience_tiers: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.ad_days = ad_days
        self.install_days = install_days
        self.tiers = tuple(sorted(tiers))
        self._neighbors = neighbors
        self.scoring = scoring
        # Stages given here (e.g. read back from stored tables) replace the
        # ones that would be computed from the folder's logs.
        if installed is not None:
            self.__dict__["installed"] = installed
        if audience_tiers is not None:
            self.__dict__["audience_tiers"] = audience_tiers

    @cached_property
    def offers(self) -> DataFrame:
        return bind_offers(read_table(self.spark, self.folder, "ad_offers"))

    @cached_property
    def ranking(self) -> NeighborPlan:
        return NeighborPlan(read_usage(self.spark, self.folder), self.scoring)

    @cached_property
    def neighbors(self) -> DataFrame:
        """Offered apps' neighbours ranked up to the widest tier.

        Only the offered apps' edges are ranked (ranks are per app, so they
        equal those of the full ranking).
        """
        if self._neighbors is not None:
            return self._neighbors
        return self.offer_ranking(top_k=max(self.tiers))

    def offer_ranking(self, top_k: int | None = None) -> DataFrame:
        """Ranked neighbours of the offered apps.

        Only pair occurrences touching an offered app are summed, and only
        the offered apps' edges are ranked; both cuts keep the offered apps'
        weights, scores and ranks exactly as in the full ranking.
        """
        ranking = self.ranking
        offered, small = A.offered_apps(self.offers), A.offers_are_small(self.offers)
        occurrences = A.occurrences_touching(
            P.pair_occurrences(ranking.baskets, self.scoring.self_pairs), offered, small
        )
        contributions = occurrences.select(
            "user_id", "item_a", "item_b", pair_contribution("m", "t_a", "t_b").alias("weight")
        )
        scores = P.pair_scores(P.pair_weights(contributions), ranking.popularity)
        edges = A.edges_of(P.symmetric_scores(scores), offered, small)
        return R.rank_neighbors(edges, self.scoring.score_digits, top_k)

    def events(self, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
        """Distinct ad events of ``types`` in the report window."""
        logs = [read_events(self.spark, self.folder, t) for t in types]
        union = logs[0]
        for log in logs[1:]:
            union = union.unionByName(log)
        return E.lookback_events(union, self.as_of, self.ad_days)

    @cached_property
    def installed(self) -> DataFrame:
        installs = bind_installs(read_table(self.spark, self.folder, "app_installs"))
        return E.merged_installs(installs, self.as_of, self.install_days)

    @cached_property
    def members(self) -> DataFrame:
        return A.member_ranks(self.installed, self.offers, self.neighbors, self.tiers)

    @cached_property
    def audience_tiers(self) -> DataFrame:
        return A.audience_tiers(self.members, self.tiers)

    def audience(self, k: int) -> DataFrame:
        return A.audience(self.audience_tiers, k)

    def all_counts(self, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
        """``item_id`` and count columns over all traffic."""
        return E.item_event_counts(self.events(types))

    def population_counts(self, populations: Sequence[str], types: Sequence[str] = EVENT_TYPES) -> DataFrame:
        """Count columns per population (``'all'`` or a tier bound) and app, from one pass over the events."""
        everyone = "all" in populations
        tiers = [int(p) for p in populations if p != "all"]
        if not tiers:
            return self.all_counts(types).select(F.lit("all").alias("population"), "*")
        cells = E.user_item_counts(self.events(types), null_user=everyone)
        return RT.population_counts(cells, self.audience_tiers, tiers, everyone)

    def item_rates(self, metric: str, population: str | int = "all") -> DataFrame:
        """``item_id, rate`` of one metric within one population."""
        counts = self.population_counts([str(population)], RT.METRICS[metric])
        rates = counts.select("item_id", RT.metric_rate(metric).alias("rate"))
        return rates.where(F.col("rate").isNotNull())

    def offer_rates(self, metric: str, population: str | int = "all") -> DataFrame:
        """``pkg, <metric>`` per offer row with both counts present."""
        rates = self.item_rates(metric, population).withColumnRenamed("rate", metric)
        return RT.offer_rates(self.offers, rates)

    def report(self, populations: Sequence[str] | None = None) -> DataFrame:
        """``population, pkg, metric, rate`` for all traffic and every tier."""
        wanted = [str(p) for p in populations] if populations is not None else ["all", *map(str, self.tiers)]
        rates = RT.long_rates(self.population_counts(wanted), keys=["population"])
        return RT.offer_rates(self.offers, rates).select("population", "pkg", "metric", "rate")

    def lift(self) -> DataFrame:
        """All-traffic and top-tier rates side by side per offer row."""
        top = str(max(self.tiers))
        wide = RT.with_rates(self.population_counts(["all", top]))

        def pick(population: str, metric: str):
            return F.max(F.when(F.col("population") == population, F.col(metric)))

        per_item = wide.groupBy("item_id").agg(
            pick("all", "ctr").alias("ctr_all"),
            pick(top, "ctr").alias("ctr_audience"),
            pick("all", "cvr").alias("cvr_all"),
            pick(top, "cvr").alias("cvr_audience"),
        )
        return RT.offer_rates(self.offers, per_item.where(F.col("ctr_all").isNotNull())).select(
            "pkg",
            "ctr_all",
            "ctr_audience",
            (F.col("ctr_audience") / F.col("ctr_all")).alias("ctr_lift"),
            "cvr_all",
            "cvr_audience",
            (F.col("cvr_audience") / F.col("cvr_all")).alias("cvr_lift"),
        )


# Queries over a folder of tables.


def lookback_ad_events_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ad impressions, clicks and conversions of the report window."""
    return CampaignPlan(spark, folder).events()


def merged_installs_query(spark: SparkSession, folder: str) -> DataFrame:
    """Who installed what in the 30 days before the report date."""
    return CampaignPlan(spark, folder).installed


def _counts(spark: SparkSession, folder: str, event_type: str) -> DataFrame:
    name = E.COUNT_COLUMNS[event_type]
    return CampaignPlan(spark, folder).all_counts([event_type]).select("item_id", name).where(F.col(name) > 0)


def impression_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ad impressions per app in the report window."""
    return _counts(spark, folder, "show").withColumnRenamed("shows", "impressions")


def click_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ad clicks per app in the report window."""
    return _counts(spark, folder, "click")


def conversion_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-driven installs per app in the report window."""
    return _counts(spark, folder, "conversion")


def offer_ctr_query(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate of each offer over all traffic."""
    return CampaignPlan(spark, folder).offer_rates("ctr")


def offer_cvr_query(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate of each offer over all traffic."""
    return CampaignPlan(spark, folder).offer_rates("cvr")


def offer_neighbors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked neighbours (all ranks) of every offer row."""
    plan = CampaignPlan(spark, folder)
    return A.offer_neighbors(plan.offers, plan.offer_ranking())


def audience_20_query(spark: SparkSession, folder: str) -> DataFrame:
    """Users who installed a top-20 neighbour of an offer."""
    return CampaignPlan(spark, folder).audience(20)


def audience_40_query(spark: SparkSession, folder: str) -> DataFrame:
    """Users who installed a top-40 neighbour of an offer."""
    return CampaignPlan(spark, folder).audience(40)


def audience_100_query(spark: SparkSession, folder: str) -> DataFrame:
    """Users who installed a top-100 neighbour of an offer."""
    return CampaignPlan(spark, folder).audience(100)


def audience_200_query(spark: SparkSession, folder: str) -> DataFrame:
    """Users who installed a top-200 neighbour of an offer: the measured audience."""
    return CampaignPlan(spark, folder).audience(200)


def audience_tiers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every targeted user with the tightest tier that holds them."""
    return CampaignPlan(spark, folder).audience_tiers


def audience_sizes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Members per audience tier."""
    plan = CampaignPlan(spark, folder)
    return A.audience_sizes(plan.audience_tiers, plan.tiers)


def approx_audience_sizes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimates of the members per audience tier."""
    plan = CampaignPlan(spark, folder)
    return A.approx_audience_sizes(plan.members, plan.tiers)


def audience_events_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report-window ad events of the top-200 audience's members."""
    plan = CampaignPlan(spark, folder)
    members = plan.audience(200).where(F.col("user_id").isNotNull())
    return SK.semi_join_balanced(plan.events(), members, "user_id").select(
        "event_type", "event_id", "user_id", "item_id", "event_ts"
    )


def audience_ctr_query(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate of each offer within the top-200 audience."""
    return CampaignPlan(spark, folder).offer_rates("ctr", 200)


def audience_cvr_query(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate of each offer within the top-200 audience."""
    return CampaignPlan(spark, folder).offer_rates("cvr", 200)


def tier_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """CTR and CVR per offer for all traffic and every audience tier."""
    return CampaignPlan(spark, folder).report()


def campaign_lift_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top-200 audience rates beside all-traffic rates per offer."""
    return CampaignPlan(spark, folder).lift()
