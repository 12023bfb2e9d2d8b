"""Neighbours of neighbours: random walks with return over the links between games."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.numbering import number_items
from affinity.sources.workspace import materialize, new_work_dir

RETURN_CHANCE = 0.5
TOLERANCE = 5e-4

# A task moves along about so many links, for so many chances of being somewhere.
LINKS_PER_TASK = 1_000_000
CHANCES_PER_TASK = 16_000_000
# Products of links and chances that are held at once.
PRODUCTS_AT_ONCE = 4_000_000

STEP = "app int, game int, arriving double"


def _move(links: pa.Table, walks: pa.Table) -> pa.Table:
    """Chances of arriving at the games that ``links`` lead to, from the chances of being at any game before."""
    if not links.num_rows or not walks.num_rows:
        return pa.table({"app": pa.array([], pa.int32()), "game": pa.array([], pa.int32()), "arriving": pa.array([], pa.float64())})
    source, target, share = (links[c].to_numpy() for c in ("source", "target", "share"))
    app, game, arriving = (walks[c].to_numpy() for c in ("app", "game", "arriving"))
    apps, column = np.unique(app, return_inverse=True)
    here = np.zeros((max(source.max(), game.max()) + 1, len(apps)))
    here[game, column] = arriving
    order = np.lexsort((source, target))
    source, target, share = source[order], target[order], share[order]
    targets, place = np.unique(target, return_inverse=True)
    there = np.zeros((len(targets), len(apps)))
    size = max(1, PRODUCTS_AT_ONCE // len(apps))
    for at in range(0, len(source), size):
        part = slice(at, at + size)
        first = np.flatnonzero(np.r_[True, np.diff(place[part]) > 0])
        there[place[part][first]] += np.add.reduceat(here[source[part]] * share[part, None], first, axis=0)
    row, column = np.nonzero(there)
    return pa.table({"app": apps[column], "game": targets[row], "arriving": there[row, column]})


def indirect_neighbors(
    neighbors: DataFrame, starts: DataFrame, return_chance: float = RETURN_CHANCE, tolerance: float = TOLERANCE
) -> DataFrame:
    """``pkg, item_id, nearness, direct, rn``: all games that a walk from each app in ``starts`` can reach.

    A step returns to the app with ``return_chance``; otherwise it follows a
    link of the current game, in proportion to its weight ``10^score``.
    ``nearness`` is the share of steps that end at a game in the long run, at
    most ``tolerance`` below its exact value. ``neighbors`` holds every link in
    both directions; links of a game with itself don't count. ``starts`` has
    ``item_id``; apps without links have no rows.

    Walks are followed step by step, all apps at once: each task multiplies the
    links to some games with the chances of being at the games before. Links
    weigh the same both ways, so the chances of a walk without returns come
    close to the games' shares of all link weight. The lowest and highest ratio
    between the two bound those of all later steps, which are added at the
    lowest. The walk ends once no new game was reached and the two bounds agree.
    """
    folder = new_work_dir(neighbors.sparkSession, "walks")
    names = number_items(neighbors.where("item_id <> neighbor_id").select("item_id"), folder)
    links = materialize(
        neighbors.where("item_id <> neighbor_id")
        .join(names.toDF("item_id", "source"), "item_id")
        .join(names.toDF("neighbor_id", "target"), "neighbor_id")
        .select("source", "target", F.pow(F.lit(10.0), "score").alias("weight")),
        f"{folder}/links",
    )
    totals = materialize(links.groupBy(F.col("source").alias("game")).agg(F.sum("weight").alias("total")), f"{folder}/totals")
    share = (1 - return_chance) * F.col("weight") / F.col("total")
    parts = links.count() // LINKS_PER_TASK + neighbors.sparkSession.sparkContext.defaultParallelism
    moves = materialize(
        links.join(totals.withColumnRenamed("game", "source"), "source")
        .select("source", "target", share.alias("share"), F.pmod(F.hash("target"), F.lit(parts)).alias("part")),
        f"{folder}/moves",
    )
    own = materialize(starts.distinct().join(names, "item_id").select(F.col("number").alias("app")), f"{folder}/apps")
    # Apps are dealt to lanes, so that the chances a task holds stay bounded.
    lanes = own.count() * names.count() // CHANCES_PER_TASK + 1
    lane_of = F.pmod(F.hash("app"), F.lit(lanes)).alias("lane")
    dealt_moves = moves.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).groupBy("lane", "part")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")

    chance = F.lit(float(return_chance))
    walk = materialize(own.select("app", F.col("app").alias("game"), chance.alias("arriving"), chance.alias("nearness")), f"{folder}/step-0")
    reached, step = walk.count(), 0
    ratio = F.col("arriving") / F.col("total")
    later = (1 - return_chance) / return_chance
    while reached:
        step += 1
        here = walk.where("arriving > 0").select("app", "game", "arriving", lane_of, every_part).groupBy("lane", "part")
        moved = dealt_moves.cogroup(here).applyInArrow(_move, STEP)
        both = walk.withColumn("arriving", F.lit(0.0)).unionByName(moved.withColumn("nearness", F.col("arriving")))
        walk = materialize(
            both.groupBy("app", "game").agg(F.sum("arriving").alias("arriving"), F.sum("nearness").alias("nearness")), f"{folder}/step-{step}"
        )
        sized = walk.join(totals, "game")
        bounds = materialize(sized.groupBy("app").agg(F.min(ratio).alias("low"), F.max(ratio).alias("high")), f"{folder}/bounds-{step}")
        unknown = later * F.col("total") * (F.col("high") - F.col("low"))
        least = F.col("nearness") + later * F.col("total") * F.col("low")
        now, error = sized.join(bounds, "app").agg(F.count(F.lit(1)), F.max(unknown / least)).first()
        if now == reached and error <= tolerance:
            walk = sized.join(bounds, "app").select("app", "game", least.alias("nearness"))
            break
        reached = now
    direct = links.select(F.col("source").alias("app"), F.col("target").alias("game"), F.lit(True).alias("direct")).join(own, "app", "left_semi")
    rank = F.row_number().over(Window.partitionBy("app").orderBy(F.desc("nearness"), "game"))
    return (
        walk.where("app <> game")
        .join(direct, ["app", "game"], "left")
        .select("app", "game", "nearness", F.coalesce("direct", F.lit(False)).alias("direct"))
        .withColumn("rn", rank)
        .join(names.toDF("pkg", "app"), "app")
        .join(names.toDF("item_id", "game"), "game")
        .select("pkg", "item_id", "nearness", "direct", "rn")
    )
