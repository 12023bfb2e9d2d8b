"""Batch job: the campaign report of several dates, kept as one history.

    spark-submit --py-files affinity.zip affinity/jobs/report_history.py <tables-folder> <output-path> <date>...
        [--usage PATH] [--usage-format orc] [--neighbors-format orc] [--neighbors-table NAME]

Below the output path, ``history`` holds every date's report as a partition
``report_date=<date>``, and ``neighbors/<date>`` the ranking behind it. A
rerun of a date replaces that date only. With a table name, the ranking of
the latest date is published under it.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.plans.campaign import CampaignPlan
from affinity.plans.neighbors import compact_neighbors
from affinity.sources import bind_usage, is_published_at, publish_folder, table_path, usage_before, write_folder


def run(
    spark: SparkSession,
    folder: str,
    output_path: str,
    dates: Iterable[str],
    usage_path: str | None = None,
    usage_format: str = "parquet",
    neighbors_format: str = "parquet",
    neighbors_table: str | None = None,
) -> DataFrame:
    """Report each of ``dates`` (``YYYY-MM-DD``) and return the whole history.

    ``report_date, population, pkg, metric, rate``, earlier runs included.
    Each date sees only what came before it, so dates can run in any order.
    """
    output, dates = output_path.rstrip("/"), sorted(set(dates))
    published = f"{output}/latest_neighbors"
    if neighbors_table is not None:
        is_published_at(spark, published, neighbors_table)
    runs = spark.read.format(usage_format).load(usage_path or table_path(folder, "app_runs"))
    for date in dates:
        ranking = f"{output}/neighbors/{date}"
        write_folder(compact_neighbors(bind_usage(usage_before(runs, date))), ranking, neighbors_format)
        neighbors = spark.read.format(neighbors_format).load(ranking)
        report = CampaignPlan(spark, folder, as_of=date, neighbors=neighbors).report()
        write_folder(report, f"{output}/history/report_date={date}")
    history = spark.read.parquet(f"{output}/history").withColumn("report_date", F.col("report_date").cast("date"))
    if neighbors_table is not None and history.where(F.col("report_date") > F.lit(dates[-1]).cast("date")).isEmpty():
        latest = spark.read.format(neighbors_format).load(f"{output}/neighbors/{dates[-1]}")
        write_folder(latest, published, neighbors_format)
        publish_folder(spark, published, neighbors_table, neighbors_format)
    return history.select("report_date", "population", "pkg", "metric", "rate")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="report_history")
    parser.add_argument("folder")
    parser.add_argument("output_path")
    parser.add_argument("dates", nargs="+")
    parser.add_argument("--usage", dest="usage_path")
    parser.add_argument("--usage-format", default="parquet")
    parser.add_argument("--neighbors-format", default="parquet")
    parser.add_argument("--neighbors-table")
    options = vars(parser.parse_args(argv))
    run(SparkSession.builder.appName("report-history").getOrCreate(), **options)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
