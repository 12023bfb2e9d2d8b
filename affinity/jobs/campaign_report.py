"""Batch jobs of the offline campaign report.

    spark-submit --py-files affinity.zip affinity/jobs/campaign_report.py <tables-folder> <neighbors-output> [report-date [neighbors-table]]

The chain is: score and write the neighbour folder, publish it as a catalog
table, merge 30 days of installs, store the four audience tables (reading
neighbours by the published name), then report CTR and CVR over all traffic
and over the widest audience. The whole report is written to
``<neighbors-output>_report``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.jobs import item_neighbors
from affinity.operators import events as E
from affinity.params import AUDIENCE_TIERS, INSTALL_LOOKBACK_DAYS, REPORT_DATE
from affinity.plans.campaign import CampaignPlan
from affinity.sources import (
    bind_installs,
    is_published_at,
    materialize,
    new_work_dir,
    publish_folder,
    read_table,
    require_free_names,
    store_new_tables,
    table_path,
    unique_name,
    write_folder,
)

USAGE = "usage: campaign_report <tables-folder> <neighbors-output> [report-date [neighbors-table]]"


def publish_neighbors(spark: SparkSession, folder: str, output_path: str, table: str) -> DataFrame:
    """Run the neighbour job on the folder's usage log and publish its output.

    A rerun refreshes the table. A table of that name with other contents
    stops the job before any work.
    """
    is_published_at(spark, output_path, table)
    item_neighbors.run(spark, table_path(folder, "app_runs"), output_path)
    return publish_folder(spark, output_path, table)


def _audience_names(prefix: str, tiers: Sequence[int]) -> dict[int, str]:
    return {k: f"{prefix}_{k}" for k in sorted(tiers)}


def store_audiences(
    spark: SparkSession,
    folder: str,
    neighbors_table: str,
    prefix: str = "audience",
    tiers: Sequence[int] = AUDIENCE_TIERS,
    as_of: str = REPORT_DATE,
    location: str | None = None,
    installed: DataFrame | None = None,
) -> dict[int, str]:
    """Store one table ``<prefix>_<K>`` of ``user_id`` per tier K.

    Neighbours are read from the published table ``neighbors_table``. If any
    of the tier tables exists, the job stops before writing anything.
    Returns the table name of each tier.
    """
    names = _audience_names(prefix, tiers)
    require_free_names(spark, names.values())
    plan = CampaignPlan(
        spark, folder, as_of=as_of, tiers=tiers, neighbors=spark.table(neighbors_table), installed=installed
    )
    tiers_df = materialize(plan.audience_tiers, f"{new_work_dir(spark, 'audience-tiers')}/tiers")
    store_new_tables(
        spark,
        {name: tiers_df.where(F.col("tier") <= k).select("user_id") for k, name in names.items()},
        location=location,
    )
    return names


def stored_audiences(spark: SparkSession, names: dict[int, str]) -> DataFrame:
    """``tier, user_id`` rows of the stored tier tables, one per tier holding a user."""
    parts = [spark.table(name).select(F.lit(int(k)).alias("tier"), "user_id") for k, name in sorted(names.items())]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run(
    spark: SparkSession,
    folder: str,
    neighbors_output: str,
    as_of: str = REPORT_DATE,
    neighbors_table: str | None = None,
    audience_prefix: str | None = None,
    tables_location: str | None = None,
) -> DataFrame:
    """The whole report: ``population, pkg, metric, rate`` for all and top tier."""
    neighbors_table = neighbors_table or unique_name("item_neighbors")
    audience_prefix = audience_prefix or unique_name("audience")
    require_free_names(spark, _audience_names(audience_prefix, AUDIENCE_TIERS).values())
    publish_neighbors(spark, folder, neighbors_output, neighbors_table)
    installs = bind_installs(read_table(spark, folder, "app_installs"))
    work = new_work_dir(spark, "campaign-report")
    installed = materialize(E.merged_installs(installs, as_of, INSTALL_LOOKBACK_DAYS), f"{work}/installed")
    names = store_audiences(
        spark, folder, neighbors_table, audience_prefix, as_of=as_of, location=tables_location, installed=installed
    )
    top = max(names)
    measured = spark.table(names[top]).select("user_id", F.lit(top).alias("tier"))
    plan = CampaignPlan(
        spark, folder, as_of=as_of, neighbors=spark.table(neighbors_table), audience_tiers=measured
    )
    return plan.report(["all", str(top)])


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3, 4):
        print(USAGE)
        return 2
    spark = SparkSession.builder.appName("campaign-report").getOrCreate()
    output = f"{args[1].rstrip('/')}_report"
    write_folder(run(spark, args[0], args[1], *args[2:]), output)
    print(f"report written to {output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
