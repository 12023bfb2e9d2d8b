"""Groups of games that the same people play, from the weighted links between games.

Good groups have high modularity: more link weight inside than their games'
total weights would give by chance. Every game starts alone and moves, sweep by
sweep, to the group of its neighbours that raises modularity most. A sweep is
one pass of joins and aggregates over all links; only a hashed half of the
games may move in it, so that two neighbours rarely swap places. When moves no
longer help, each group becomes one node and the groups are merged the same
way. At last single games may move once more between the groups found.

Weights are whole numbers, so sums don't depend on the order of rows and reruns
find the same groups. Every sweep is written to the shared scratch folder.

Sweeps know games by number, and links lie together by game. So what a task
knows of a game's links to each group is summed before it moves, and up to
``BROADCAST_ROW_LIMIT`` games are looked up where the links lie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.numbering import number_items
from affinity.params import BROADCAST_ROW_LIMIT
from affinity.sources.workspace import materialize, new_work_dir

WEIGHT_UNIT = 1e-9
MOVING_PARTS = 2
# Sweeps go on while they raise modularity by this share of it.
LEAST_GAIN = Decimal("0.003")


def _sweep(nodes: DataFrame, links: DataFrame, total: int, number: int, small: bool) -> DataFrame:
    """``nodes`` with the link weight ``inside`` their group and the group to be in ``next``."""
    known = F.broadcast(nodes) if small else nodes
    sizes = nodes.groupBy("group").agg(F.sum("weight").alias("size"))
    shared = (
        links.join(known.select(F.col("node").alias("neighbor"), F.col("group").alias("other")), "neighbor")
        .groupBy("node", "other")
        .agg(F.sum("link").alias("shared"))
    )
    own = F.col("other") == F.col("group")
    gain = F.col("shared") - F.col("weight") * (F.col("size") / total)
    choices = (
        shared.join(sizes.withColumnRenamed("group", "other"), "other")
        .join(known.select("node", "group", "weight"), "node")
        .groupBy("node")
        .agg(F.max(F.when(~own, F.struct(gain.alias("gain"), "other"))).alias("best"), F.max(F.when(own, F.col("shared"))).alias("inside"))
    )
    inside = F.coalesce("inside", F.lit(0))
    stay = inside - F.col("weight") * ((F.col("size") - F.col("weight")) / total)
    may_move = F.pmod(F.xxhash64("name", F.lit(number)), F.lit(MOVING_PARTS)) == 0
    return (
        nodes.join(sizes, "group")
        .join(choices, "node", "left")
        .select(
            "node", "name", "weight", "loop", "group", inside.alias("inside"),
            F.when(may_move & (F.col("best.gain") > stay), F.col("best.other")).otherwise(F.col("group")).alias("next"),
        )
    )


def _modularity(swept: DataFrame, total: int) -> Decimal | None:
    """Modularity of the groups that a sweep started from, summed exactly."""
    groups = swept.groupBy("group").agg(F.sum(F.col("inside") + F.col("loop")).alias("within"), F.sum("weight").alias("size"))
    share = F.col("within") / total - F.pow(F.col("size") / total, F.lit(2.0))
    return groups.agg(F.sum(share.cast("decimal(28,18)"))).first()[0]


def _settle(nodes: DataFrame, links: DataFrame, total: int, folder: str) -> tuple[DataFrame, Decimal | None]:
    """Move nodes until a full turn of sweeps no longer helps; the best groups seen and their modularity."""
    best, best_value, idle, number = None, None, 0, 0
    small = nodes.count() <= BROADCAST_ROW_LIMIT
    while idle < MOVING_PARTS:
        swept = materialize(_sweep(nodes, links, total, number, small), f"{folder}/sweep-{number}")
        value = _modularity(swept, total)
        if value is None:  # no nodes
            return swept, None
        idle = 0 if best is None or value > best_value + LEAST_GAIN * abs(best_value) else idle + 1
        if best is None or value > best_value:
            best, best_value = swept, value
        nodes = swept.select("node", "name", "weight", "loop", F.col("next").alias("group"))
        number += 1
    return best, best_value


def game_groups(neighbors: DataFrame) -> DataFrame:
    """``item_id, group_id, games``: the group of every game with a link to another.

    ``neighbors`` has ``item_id, neighbor_id, score`` and holds every link in
    both directions; a link weighs ``10^score``. ``group_id`` is the smallest
    id in the group, ``games`` their number. Links of a game with itself don't
    count, and without links the result is empty.
    """
    folder = new_work_dir(neighbors.sparkSession, "game-groups")
    weight = F.greatest(F.round(F.pow(F.lit(10.0), "score") / WEIGHT_UNIT).cast("bigint"), F.lit(1))
    others = neighbors.where("item_id <> neighbor_id")
    numbers = number_items(others.select("item_id"), folder)
    names = numbers.toDF("name", "node")
    game_links = materialize(
        others.join(numbers.toDF("item_id", "node"), "item_id")
        .join(numbers.toDF("neighbor_id", "neighbor"), "neighbor_id")
        .select("node", "neighbor", weight.alias("link"))
        .repartition("node"),
        f"{folder}/links",
    )
    games = materialize(
        game_links.groupBy("node").agg(F.sum("link").alias("weight")).withColumn("loop", F.lit(0).cast("bigint")).join(names, "node"),
        f"{folder}/games",
    )
    total = games.agg(F.sum("weight")).first()[0] or 1
    level, links = 0, game_links
    found, value = _settle(games.withColumn("group", F.col("node")), links, total, f"{folder}/level-0")
    members = found.select(F.col("node").alias("item_id"), "group")
    while value is not None:
        level += 1
        of = found.select("node", "group")
        links = materialize(
            links.join(of, "node")
            .join(of.toDF("neighbor", "other"), "neighbor")
            .where("group <> other")
            .groupBy(F.col("group").alias("node"), F.col("other").alias("neighbor"))
            .agg(F.sum("link").alias("link")),
            f"{folder}/links-{level}",
        )
        merged = found.groupBy(F.col("group").alias("node")).agg(
            F.sum("weight").alias("weight"), F.sum(F.col("inside") + F.col("loop")).alias("loop")
        )
        merged = merged.join(names, "node")
        found, merged_value = _settle(merged.withColumn("group", F.col("node")), links, total, f"{folder}/level-{level}")
        if merged_value <= value:
            break
        value = merged_value
        renamed = found.select(F.col("node").alias("group"), F.col("group").alias("wider"))
        members = materialize(members.join(renamed, "group").select("item_id", F.col("wider").alias("group")), f"{folder}/members-{level}")
    if value is not None:
        start = games.join(members.withColumnRenamed("item_id", "node"), "node")
        members = _settle(start, game_links, total, f"{folder}/last")[0].select(F.col("node").alias("item_id"), "group")
    named = members.groupBy("group").agg(F.min("item_id").alias("group_id"), F.count(F.lit(1)).alias("games"))
    numbered = members.join(named, "group").select(F.col("item_id").alias("node"), F.col("group_id").alias("group"), "games")
    return (
        numbered.join(numbers.toDF("item_id", "node"), "node")
        .join(numbers.toDF("group_id", "group"), "group")
        .select("item_id", "group_id", "games")
    )
