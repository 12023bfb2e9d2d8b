"""Daily job: summaries of each advertised app's audience, from which any overlap can be told.

    spark-submit --py-files affinity.zip affinity/jobs/audience_sketches.py <installs-path> <neighbors-path> <offers-path> <state-root> <day>

A summary is a theta sketch of the users who installed a neighbour of the app
on one day: some hundred kilobytes at most, however many users there are.
Sketches can be united over days and intersected between apps, so later
questions read no installs. Installs filed on a day are added as one version
(``affinity.sources.versions``); late ones count on the day they happened.
Adding rows twice changes nothing, as a sketch holds each user once.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators.audience import offered_apps
from affinity.params import AUDIENCE_TIERS, BROADCAST_ROW_LIMIT
from affinity.sources import bind_installs, bind_offers
from affinity.sources.versions import latest_commit, publish_version, versions_path

USAGE = "usage: audience_sketches <installs-path> <neighbors-path> <offers-path> <state-root> <day>"
# 2^15 retained hashes: a standard error of about 0.6 % of the union.
SKETCH_BITS = 15
OVERLAP_DAYS = (7, 30)


def audience_summaries(installs: DataFrame, neighbors: DataFrame, offers: DataFrame, max_rank: int = max(AUDIENCE_TIERS)) -> DataFrame:
    """``pkg, day, users``: a sketch of the known users who installed a neighbour of each offered app, per day.

    ``installs`` has ``user_id, item_id, install_ts``. Sketches combine within
    each task, so a day's installs of a hot app are never in one place.
    """
    apps = offered_apps(offers)
    targets = neighbors.where(F.col("rn") <= max_rank).join(apps, "item_id", "left_semi")
    targets = targets.select(F.col("item_id").alias("pkg"), F.col("neighbor_id").alias("item_id")).distinct()
    if apps.count() * max_rank <= BROADCAST_ROW_LIMIT:
        targets = F.broadcast(targets)
    return (
        installs.where("user_id IS NOT NULL")
        .join(targets, "item_id")
        .groupBy("pkg", F.to_date("install_ts").alias("day"))
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    )


def add_installs(spark: SparkSession, installs: DataFrame, neighbors: DataFrame, offers: DataFrame, root: str, through: date) -> None:
    """Add newly arrived installs to the summaries below ``root``; earlier ones are not read again."""
    newest = latest_commit(spark, root)
    publish_version(audience_summaries(installs, neighbors, offers), root, newest.version + 1 if newest else 0, through)


def stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """``pkg, day, users`` of all committed versions; a day may have several rows."""
    newest = latest_commit(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no summaries below {root}")
    return spark.read.parquet(versions_path(root)).where(F.col("version") <= newest.version).drop("version")


def audience_overlap(summaries: DataFrame, offers: DataFrame, as_of: str, days: Sequence[int] = OVERLAP_DAYS) -> DataFrame:
    """``pkg_a, pkg_b, days, users_a, users_b, users_both, users_either`` for every two offered apps.

    Estimated from the summaries of the last so many days before ``as_of``;
    0 for an audience without users.
    """
    end = datetime.fromisoformat(as_of).date()
    back = F.datediff(F.lit(end), "day")
    spans = F.filter(F.array(*map(F.lit, days)), lambda n: n >= back)
    united = (
        summaries.where((back >= 1) & (F.col("day") >= F.lit(end - timedelta(days=max(days)))))
        .select("pkg", F.explode(spans).alias("days"), "users")
        .groupBy("pkg", "days")
        .agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))
    )
    apps = offered_apps(offers).withColumnRenamed("item_id", "pkg").withColumn("days", F.explode(F.array(*map(F.lit, days))))
    audiences = apps.join(united, ["pkg", "days"], "left")
    one = audiences.select("days", F.col("pkg").alias("pkg_a"), F.col("users").alias("a"))
    other = audiences.select("days", F.col("pkg").alias("pkg_b"), F.col("users").alias("b"))

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")

    either = F.coalesce(F.theta_union("a", "b", SKETCH_BITS), F.col("a"), F.col("b"))
    return one.join(other, "days").where("pkg_a < pkg_b").select(
        "pkg_a",
        "pkg_b",
        "days",
        size(F.col("a")).alias("users_a"),
        size(F.col("b")).alias("users_b"),
        size(F.theta_intersection("a", "b")).alias("users_both"),
        size(either).alias("users_either"),
    )


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 5:
        print(USAGE)
        return 2
    spark = SparkSession.builder.appName("audience-sketches").getOrCreate()
    day = date.fromisoformat(args[4])
    installs, neighbors, offers = (spark.read.parquet(path) for path in args[:3])
    arrived = installs.where(F.col("dt") == F.lit(day))
    add_installs(spark, bind_installs(arrived), neighbors, bind_offers(offers), args[3], day)
    return 0


if __name__ == "__main__":
    sys.exit(main())
