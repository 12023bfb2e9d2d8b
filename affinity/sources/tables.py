"""Binding of stored tables to the column vocabulary of the operators.

A table named ``t`` in a folder lives at ``<folder>/t.parquet``: a single
Parquet file or a directory of them. Each binder selects and renames only the
columns the operators use, so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.sources.schema import require_usage_schema

# Column names of the stored logs.
RUN_COLUMNS = {"user_id": "aid", "item_id": "pkgname", "usage_time": "uptime", "category": "gp"}
EVENT_TABLES = {
    # event_type: (table, id column, timestamp column)
    "show": ("ad_shows", "show_id", "show_ts"),
    "click": ("ad_clicks", "click_id", "click_ts"),
    "conversion": ("ad_conversions", "conversion_id", "conversion_ts"),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a stored table with its own schema."""
    return spark.read.parquet(table_path(folder, name))


def bind_usage(
    runs: DataFrame,
    user: str = RUN_COLUMNS["user_id"],
    item: str = RUN_COLUMNS["item_id"],
    time: str = RUN_COLUMNS["usage_time"],
    category: str = RUN_COLUMNS["category"],
) -> DataFrame:
    """Usage rows as ``user_id, item_id, usage_time, category``.

    The schema is checked first: a missing column or a time column that is
    neither integral nor text raises before any work. Integral times are
    widened to bigint; text times are cast, so a malformed value raises when
    its row is read (use ``affinity.operators.usage.split_unreadable_times``
    to set such rows aside instead).
    """
    require_usage_schema(runs, user=user, item=item, time=time, category=category)
    return runs.select(
        F.col(user).alias("user_id"),
        F.col(item).alias("item_id"),
        F.col(time).cast("bigint").alias("usage_time"),
        F.col(category).alias("category"),
    )


def usage_before(runs: DataFrame, date: str) -> DataFrame:
    """Raw usage rows filed before ``date``."""
    return runs.where(F.col("dt") < F.lit(date).cast("date"))


def read_usage(spark: SparkSession, folder: str, table: str = "app_runs", before: str | None = None) -> DataFrame:
    """The app-usage log of ``folder`` bound to the usage vocabulary, or its rows filed ``before`` a date."""
    runs = read_table(spark, folder, table)
    return bind_usage(runs if before is None else usage_before(runs, before))


def bind_installs(installs: DataFrame) -> DataFrame:
    """Install log as ``user_id, item_id, install_ts``."""
    return installs.select(
        F.col("aid").alias("user_id"),
        F.col("pkg").alias("item_id"),
        F.col("install_ts"),
    )


def bind_events(events: DataFrame, event_type: str) -> DataFrame:
    """One ad-event log as ``event_type, event_id, user_id, item_id, event_ts``."""
    _, id_col, ts_col = EVENT_TABLES[event_type]
    return events.select(
        F.lit(event_type).alias("event_type"),
        F.col(id_col).alias("event_id"),
        F.col("aid").alias("user_id"),
        F.col("pkg").alias("item_id"),
        F.col(ts_col).alias("event_ts"),
    )


def read_events(spark: SparkSession, folder: str, event_type: str) -> DataFrame:
    """The stored log of one event type, bound to the event vocabulary."""
    table, _, _ = EVENT_TABLES[event_type]
    return bind_events(read_table(spark, folder, table), event_type)


def bind_offers(offers: DataFrame) -> DataFrame:
    """Advertised apps, one row per offer row (a repeated app repeats)."""
    return offers.select(F.col("pkg"))
