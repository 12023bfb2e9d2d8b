"""Physical-plan checks: pushed filters, pruned scans, no Python, no cartesian."""

from __future__ import annotations

import pytest

from affinity.plans import campaign as C
from affinity.plans import neighbors as N


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture
def neighbors_plan(spark, sf0001, capsys):
    return plan_text(N.item_neighbors_top20_query(spark, sf0001), capsys)


def test_category_prefix_reaches_the_scan(neighbors_plan):
    assert "StringStartsWith(gp,game_)" in neighbors_plan


def test_scans_read_only_the_used_columns(neighbors_plan):
    for line in neighbors_plan.splitlines():
        if line.startswith("ReadSchema:"):
            assert "report_ts" not in line and "dt:" not in line


def test_no_python_evaluation_and_no_cartesian_product(spark, sf0001, capsys):
    for query in (N.item_neighbors_query, N.neighbor_lists_query, C.tier_report_query, C.campaign_lift_query):
        text = plan_text(query(spark, sf0001), capsys)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, (query.__name__, node)


def test_top_k_is_trimmed_before_the_shuffle(neighbors_plan):
    assert neighbors_plan.count("WindowGroupLimit") >= 2


def test_hot_users_are_split_off_through_a_broadcast(neighbors_plan):
    assert "LeftAnti" in neighbors_plan
    assert "BroadcastExchange" in neighbors_plan


def test_usage_log_is_shuffled_by_user_once(spark, sf0001, capsys):
    # Without adaptive execution the plan shows reuse before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        N.item_neighbors_query(spark, sf0001).explain()
        lines = capsys.readouterr().out.splitlines()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    shuffles = [line for line in lines if "+- Exchange hashpartitioning(user_id" in line]
    # One shuffle of the rows, and one of the partial counts that find hot users.
    assert len(shuffles) == 2, shuffles


@pytest.mark.parametrize("query", [C.tier_report_query, C.campaign_lift_query])
def test_rates_of_all_populations_read_each_event_log_once(spark, sf0001, capsys, query):
    text = plan_text(query(spark, sf0001), capsys)
    for log in ("ad_shows", "ad_clicks", "ad_conversions"):
        assert sum("Location:" in line and log in line for line in text.splitlines()) == 1, log


def test_event_window_reaches_the_scan(spark, sf0001, capsys):
    text = plan_text(C.offer_ctr_query(spark, sf0001), capsys)
    assert "GreaterThanOrEqual(show_ts" in text and "LessThan(show_ts" in text


def test_offer_ranking_filters_pairs_map_side_without_auto_broadcast(spark, sf0001, capsys):
    from affinity.plans.campaign import CampaignPlan

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(CampaignPlan(spark, sf0001).offer_ranking(200), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    joins = [line for line in text.splitlines() if "BroadcastHashJoin" in line]
    assert any("LeftOuter" in line for line in joins)
    assert any("LeftSemi" in line for line in joins)
    assert any("LeftAnti" in line for line in joins)
