"""Batch job: usage files in, a folder of all ranked neighbours out.

    spark-submit --py-files affinity.zip affinity/jobs/item_neighbors.py <input-path> <output-path>

The input is read with its stored schema; only ``aid, pkgname, uptime, gp``
are used. The schema is validated before any work. Users' entries and popularity
are written to the session's checkpoint folder before pairing, so a lost
executor later in the job costs a re-read of those tables rather than a rerun
of the shuffles by user. The output folder is replaced as a whole when the
job commits, so a rerun after a stop leaves the same folder as one clean run.
Both folders have the session's default format (``spark.sql.sources.default``).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from affinity.plans.neighbors import NeighborPlan, ScoringParams
from affinity.sources import bind_usage, materialize, new_work_dir, write_folder

USAGE = "usage: item_neighbors <input-path> <output-path>"


def prepared_plan(spark: SparkSession, usage: DataFrame, params: ScoringParams, purpose: str) -> NeighborPlan:
    """A plan whose users' entries and popularity are written tables (a lineage cut)."""
    work = new_work_dir(spark, purpose)
    entries = materialize(NeighborPlan(usage, params).user_entries, f"{work}/user_entries")
    popularity = materialize(NeighborPlan(usage, params, user_entries=entries).popularity, f"{work}/popularity")
    return NeighborPlan(None, params, user_entries=entries, popularity=popularity)


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fmt: str = "parquet",
    out_fmt: str = "parquet",
    params: ScoringParams = ScoringParams(),
) -> tuple[DataFrame, int]:
    """Score ``input_path`` and write all ranked rows to ``output_path``.

    Returns the written rows (read back) and the total pair occurrences.
    """
    usage = bind_usage(spark.read.format(fmt).load(input_path))
    plan = prepared_plan(spark, usage, params, "item-neighbors")
    write_folder(plan.neighbors(), output_path, out_fmt)
    volume = plan.volume.first()["pair_occurrences"]
    print(f"pair occurrences: {volume}")
    return spark.read.format(out_fmt).load(output_path), volume


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print(USAGE)
        return 2
    spark = SparkSession.builder.appName("item-neighbors").getOrCreate()
    fmt = spark.conf.get("spark.sql.sources.default")
    run(spark, args[0], args[1], fmt, fmt)
    return 0


if __name__ == "__main__":
    sys.exit(main())
