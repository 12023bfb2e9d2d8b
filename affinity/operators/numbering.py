"""Numbers in place of item names, for steps that move many rows per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.sources.workspace import materialize

# Bits of ``monotonically_increasing_id`` that count rows within a partition.
ROW_BITS = 33


def number_items(items: DataFrame, folder: str) -> DataFrame:
    """``item_id, number``: each non-null item once, numbered from 0 in binary order.

    Numbers sort as the names do, so they can break ties in their place. The
    items are sorted in parallel and written below ``folder``.
    """
    ordered = materialize(
        items.where("item_id IS NOT NULL").select("item_id").distinct().orderBy("item_id")
        .select("item_id", F.monotonically_increasing_id().alias("at")),
        f"{folder}/ordered-items",
    ).select("item_id", F.shiftright("at", ROW_BITS).alias("part"), F.col("at").bitwiseAND((1 << ROW_BITS) - 1).alias("row"))
    # One row per partition of the sort.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    numbered = ordered.join(F.broadcast(starts), "part").select("item_id", (F.col("start") + F.col("row")).cast("int").alias("number"))
    return materialize(numbered, f"{folder}/item-numbers")
