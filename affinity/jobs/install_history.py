"""Daily job: keep the merged install table current.

    spark-submit --py-files affinity.zip affinity/jobs/install_history.py <installs-path> <state-root> <day> [report-date]

The state is kept as versions (``affinity.sources.versions``), each the whole
merged table (``user_id, item_id, last_install_ts``) through some day.
Applying a day upserts the install rows filed under it into the newest
version by (user, app), and expires pairs with no install in the lookback
window. Days may arrive late or twice: the window never moves back, and rows
applied before change nothing.
"""

from __future__ import annotations

import sys
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import events as E
from affinity.params import INSTALL_LOOKBACK_DAYS
from affinity.sources import bind_installs
from affinity.sources.versions import latest_commit, latest_version, publish_version

USAGE = "usage: install_history <installs-path> <state-root> <day> [report-date]"
STATE_SCHEMA = "user_id string, item_id string, last_install_ts timestamp_ntz"


def apply_installs(
    spark: SparkSession,
    arrivals: DataFrame,
    root: str,
    through: date,
    as_of: str | datetime | None = None,
    days: int = INSTALL_LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert raw install rows into the newest version, as a new one.

    The window ends at ``as_of``, by default the midnight after the latest
    day that was ever applied (``through`` or an earlier call's).
    """
    newest = latest_commit(spark, root)
    state = spark.createDataFrame([], STATE_SCHEMA) if newest is None else latest_version(spark, root)
    last = max(through, newest.through) if newest else through
    end = as_of or datetime.combine(last + timedelta(days=1), datetime.min.time())
    publish_version(
        E.merge_installs(state, bind_installs(arrivals), end, days), root, newest.version + 1 if newest else 0, last
    )
    return latest_version(spark, root)


def apply_day(
    spark: SparkSession,
    installs: DataFrame,
    root: str,
    day: date,
    as_of: str | datetime | None = None,
    days: int = INSTALL_LOOKBACK_DAYS,
) -> DataFrame:
    """Apply the rows of the raw install log that are filed (``dt``) under ``day``."""
    return apply_installs(spark, installs.where(F.col("dt") == F.lit(day)), root, day, as_of, days)


def build(
    spark: SparkSession, installs: DataFrame, root: str, as_of: str, daily: int = 3, days: int = INSTALL_LOOKBACK_DAYS
) -> DataFrame:
    """The merged table as of a report date: older rows in one merge, the last ``daily`` days one by one."""
    end = date.fromisoformat(as_of[:10])
    recent = [end - timedelta(days=n) for n in range(daily, 0, -1)]
    older = installs.where(F.col("dt").isNull() | ~F.col("dt").isin(recent))
    apply_installs(spark, older, root, recent[0] - timedelta(days=1), as_of, days)
    for day in recent:
        apply_day(spark, installs, root, day, as_of, days)
    return latest_version(spark, root)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (3, 4):
        print(USAGE)
        return 2
    spark = SparkSession.builder.appName("install-history").getOrCreate()
    installs = spark.read.parquet(args[0])
    day = date.fromisoformat(args[2])
    apply_day(spark, installs, args[1], day, *(args[3:]))
    return 0


if __name__ == "__main__":
    sys.exit(main())
