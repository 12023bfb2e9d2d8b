"""The sampled ranking: exact when nothing is sampled away, close otherwise."""

from __future__ import annotations

from pyspark.sql import functions as F

from affinity.operators import approx as AP
from affinity.plans.neighbors import NeighborPlan
from affinity.sources import read_usage


def pairs(df):
    return {(r["item_id"], r["neighbor_id"]) for r in df.select("item_id", "neighbor_id").collect()}


def test_without_sampling_it_is_the_exact_ranking(spark, sf0001):
    plan = NeighborPlan(read_usage(spark, sf0001))
    exact = plan.neighbors(20).select("item_id", "neighbor_id", F.round("score", 6).alias("s"), "rn")
    approx = plan.approx_neighbors(20, gamma=1e12).select("item_id", "neighbor_id", F.round("score", 6).alias("s"), "rn")
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, approx.collect()))


def test_sampled_ranking_recalls_most_of_the_top_20(spark, sf001):
    plan = NeighborPlan(read_usage(spark, sf001))
    exact = pairs(plan.neighbors(20))
    got = pairs(plan.approx_neighbors(20))
    assert len(got & exact) / len(exact) >= 0.9


def test_sampling_is_deterministic_and_keeps_fewer_occurrences(spark, sf001):
    plan = NeighborPlan(read_usage(spark, sf001))
    baskets = AP.baskets_with_popularity(plan.eligible_usage, plan.popularity)
    first = AP.sampled_pair_scores(baskets, gamma=50.0).orderBy("item_a", "item_b").collect()
    second = AP.sampled_pair_scores(baskets, gamma=50.0).orderBy("item_a", "item_b").collect()
    assert first == second
    assert len(first) <= plan.weights.count()
