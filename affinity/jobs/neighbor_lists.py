"""Batch job: the same neighbours, ranked through per-app lists.

    spark-submit --py-files affinity.zip affinity/jobs/neighbor_lists.py <input-path> <output-path>

The input is read once: its game rows (three columns) are written to the
checkpoint folder and both the pairs and the popularity read that table.
Each app's edges are collected into one list, sorted by rounded score then
neighbour id, and numbered from 1. The written rows equal those of
``affinity.jobs.item_neighbors`` on the same input. Both folders have the
session's default format (``spark.sql.sources.default``).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from affinity.jobs.item_neighbors import prepared_plan
from affinity.operators import ranking as R
from affinity.plans.neighbors import NeighborPlan, ScoringParams
from affinity.sources import bind_usage, materialize, new_work_dir, write_folder

USAGE = "usage: neighbor_lists <input-path> <output-path>"


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fmt: str = "parquet",
    out_fmt: str = "parquet",
    params: ScoringParams = ScoringParams(),
) -> tuple[DataFrame, int]:
    """Score ``input_path`` through neighbour lists and write ranked rows."""
    usage = bind_usage(spark.read.format(fmt).load(input_path))
    work = new_work_dir(spark, "neighbor-lists")
    game = NeighborPlan(usage, params).game.select("user_id", "item_id", "usage_time", "category")
    game = materialize(game, f"{work}/game_rows")
    plan = prepared_plan(spark, game, params, "neighbor-lists")
    ranked = R.explode_neighbor_lists(plan.neighbor_lists())
    write_folder(ranked, output_path, out_fmt)
    volume = plan.volume.first()["pair_occurrences"]
    print(f"pair occurrences: {volume}")
    return spark.read.format(out_fmt).load(output_path), volume


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print(USAGE)
        return 2
    spark = SparkSession.builder.appName("neighbor-lists").getOrCreate()
    fmt = spark.conf.get("spark.sql.sources.default")
    run(spark, args[0], args[1], fmt, fmt)
    return 0


if __name__ == "__main__":
    sys.exit(main())
