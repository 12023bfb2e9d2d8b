"""Batch job: recommend to each user the games closest to their installed apps.

    spark-submit --py-files affinity.zip affinity/jobs/recommendations.py <tables-folder> <output-path> [report-date]

The output folder is replaced as a whole when the job commits.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from affinity.operators.events import merged_installs
from affinity.operators.suggestions import SUGGESTED_ITEMS, recommend
from affinity.params import REPORT_DATE
from affinity.plans.neighbors import compact_neighbors
from affinity.sources import bind_installs, materialize, new_work_dir, read_table, read_usage, write_folder

USAGE = "usage: recommendations <tables-folder> <output-path> [report-date]"


def run(spark: SparkSession, folder: str, output_path: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Write ``user_id, item_id, score, rn`` to ``output_path`` and read it back."""
    work = new_work_dir(spark, "recommendations")
    installs = bind_installs(read_table(spark, folder, "app_installs"))
    owned = materialize(merged_installs(installs, as_of), f"{work}/owned")
    ranking = compact_neighbors(read_usage(spark, folder), top_k=SUGGESTED_ITEMS)
    write_folder(recommend(owned, materialize(ranking, f"{work}/neighbors")), output_path)
    return spark.read.parquet(output_path)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3):
        print(USAGE)
        return 2
    spark = SparkSession.builder.appName("recommendations").getOrCreate()
    run(spark, *args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
