"""A small campaign with known audiences and rates.

Offers X, Y, Z; X's neighbours sit at ranks 20, 21, 40, 41, 100, 101, 200,
201 and Y's at rank 1. Q is not an offer. Rates: all traffic, then per tier.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from affinity.operators import audience as A
from affinity.plans.campaign import CampaignPlan

WHEN = datetime(2026, 11, 29, 12, 0, 0)
DAY = date(2026, 11, 29)

NEIGHBORS = [("X", "n20", 20), ("X", "n21", 21), ("X", "n40", 40), ("X", "n41", 41), ("X", "n100", 100),
             ("X", "n101", 101), ("X", "n200", 200), ("X", "n201", 201), ("Y", "m1", 1), ("Q", "q1", 1)]
INSTALLED = [("u1", "n20"), ("u1", "n200"), ("u1", "X"), ("u2", "n21"), ("u3", "n40"), ("u4", "n41"),
             ("u5", "n100"), ("u6", "n101"), ("u7", "n200"), ("u8", "n201"), ("u9", "m1"), ("u10", "q1")]
SHOWS = [("u1", "X"), ("u1", "X"), ("u9", "X"), ("u7", "X"), ("u8", "X"), ("u1", "Y"), ("u8", "Y"), ("u1", "Z"),
         ("u1", "Q")]
CLICKS = [("u1", "X"), ("u7", "X"), ("u8", "X"), ("u1", "Y"), ("u1", "Y"), ("u2", "Y"), ("u1", "Q")]
CONVERSIONS = [("u1", "X"), ("u8", "X"), ("u8", "Y"), ("u1", "Z")]

EXPECTED = {
    # population: (ctr X, ctr Y, cvr X, cvr Y); None = absent
    "all": (0.6, 1.5, 0.666667, 0.333333),
    "20": (0.333333, 2.0, 1.0, None),
    "40": (0.333333, 3.0, 1.0, None),
    "100": (0.333333, 3.0, 1.0, None),
    "200": (0.5, 3.0, 0.5, None),
}
MEMBERS = {20: {"u1", "u9"}, 40: {"u1", "u2", "u3", "u9"}, 100: {"u1", "u2", "u3", "u4", "u5", "u9"},
           200: {"u1", "u2", "u3", "u4", "u5", "u6", "u7", "u9"}}


def _events(spark, rows, id_col, ts_col, extra=()):
    data = [(i + 1, u, p, *extra, WHEN, DAY) for i, (u, p) in enumerate(rows)]
    extra_cols = "".join(f", {c} string" for c in ("slot",)[: len(extra)])
    return spark.createDataFrame(data, f"{id_col} bigint, aid string, pkg string{extra_cols}, {ts_col} timestamp_ntz, dt date")


def write_tables(spark, folder, offers=("X", "Y", "Z")):
    spark.createDataFrame(
        [(i, p, "cmp", DAY, None) for i, p in enumerate(offers)],
        "offer_id bigint, pkg string, campaign string, start_date date, end_date date",
    ).write.parquet(f"{folder}/ad_offers.parquet")
    spark.createDataFrame(
        [(i, u, p, WHEN, "store", DAY) for i, (u, p) in enumerate(INSTALLED)],
        "install_id bigint, aid string, pkg string, install_ts timestamp_ntz, channel string, dt date",
    ).write.parquet(f"{folder}/app_installs.parquet")
    _events(spark, SHOWS, "show_id", "show_ts", ("top",)).write.parquet(f"{folder}/ad_shows.parquet")
    _events(spark, CLICKS, "click_id", "click_ts").write.parquet(f"{folder}/ad_clicks.parquet")
    _events(spark, CONVERSIONS, "conversion_id", "conversion_ts").write.parquet(f"{folder}/ad_conversions.parquet")


@pytest.fixture(scope="module")
def campaign(spark):
    folder = tempfile.mkdtemp(prefix="campaign-", dir="/tmp")
    write_tables(spark, folder)
    neighbors = spark.createDataFrame(NEIGHBORS, "item_id string, neighbor_id string, rn int").withColumn(
        "score", F.lit(0.0)
    )
    return CampaignPlan(spark, folder, neighbors=neighbors)


def test_audiences_are_pooled_cumulative_tiers(campaign):
    for k, members in MEMBERS.items():
        assert {r["user_id"] for r in campaign.audience(k).collect()} == members
    tiers = {r["user_id"]: r["tier"] for r in campaign.audience_tiers.collect()}
    assert tiers == {"u1": 20, "u9": 20, "u2": 40, "u3": 40, "u4": 100, "u5": 100, "u6": 200, "u7": 200}


def test_audience_sizes_and_estimates(campaign):
    sizes = {r["tier"]: r["users"] for r in A.audience_sizes(campaign.audience_tiers).collect()}
    assert sizes == {k: len(v) for k, v in MEMBERS.items()}
    estimates = {r["tier"]: r["users_estimate"] for r in A.approx_audience_sizes(campaign.members).collect()}
    assert estimates == {k: float(len(v)) for k, v in MEMBERS.items()}


def test_rates_per_population(campaign):
    got = {}
    for r in campaign.report().collect():
        got[(r["population"], r["pkg"], r["metric"])] = round(r["rate"], 6)
    expected = {}
    for pop, (cx, cy, vx, vy) in EXPECTED.items():
        for pkg, metric, value in (("X", "ctr", cx), ("Y", "ctr", cy), ("X", "cvr", vx), ("Y", "cvr", vy)):
            if value is not None:
                expected[(pop, pkg, metric)] = value
    assert got == expected


def test_offer_and_audience_rates_agree_with_the_report(campaign):
    assert {r["pkg"]: round(r["ctr"], 6) for r in campaign.offer_rates("ctr").collect()} == {"X": 0.6, "Y": 1.5}
    assert {r["pkg"]: round(r["cvr"], 6) for r in campaign.offer_rates("cvr", 200).collect()} == {"X": 0.5}


def test_lift_has_one_row_per_offer_with_all_traffic_ctr(campaign):
    rows = {r["pkg"]: r for r in campaign.lift().collect()}
    assert set(rows) == {"X", "Y"}
    assert round(rows["X"]["ctr_lift"], 6) == round(0.5 / 0.6, 6)
    assert rows["Y"]["cvr_audience"] is None and rows["Y"]["cvr_lift"] is None


def test_repeated_offer_repeats_report_rows_not_audiences(spark):
    folder = tempfile.mkdtemp(prefix="campaign-", dir="/tmp")
    write_tables(spark, folder, offers=("X", "X", "Y", "Z"))
    neighbors = spark.createDataFrame(NEIGHBORS, "item_id string, neighbor_id string, rn int")
    plan = CampaignPlan(spark, folder, neighbors=neighbors)
    assert {r["user_id"] for r in plan.audience(200).collect()} == MEMBERS[200]
    assert plan.audience(200).count() == len(MEMBERS[200])
    xs = [r for r in plan.offer_rates("ctr").collect() if r["pkg"] == "X"]
    assert len(xs) == 2
    assert plan.lift().where(F.col("pkg") == "X").count() == 2


def test_an_audience_of_everyone_gives_the_all_traffic_rates(spark, campaign):
    users = {u for u, _ in SHOWS + CLICKS + CONVERSIONS}
    everyone = spark.createDataFrame([(u, 20) for u in users], "user_id string, tier int")
    plan = CampaignPlan(spark, campaign.folder, neighbors=campaign.neighbors, audience_tiers=everyone)
    rows = {(r["population"], r["pkg"], r["metric"]): r["rate"] for r in plan.report(["all", "200"]).collect()}
    for (population, pkg, metric), value in rows.items():
        if population == "all":
            assert rows[("200", pkg, metric)] == value
    assert len(rows) == 2 * sum(1 for key in rows if key[0] == "all")
