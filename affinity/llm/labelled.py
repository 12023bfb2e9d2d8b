"""Which labelled rows may teach a model, and which are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PARTS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is held out: crc32 of its id as text divides by 5.

    A null id is held out, so that it never teaches.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_PARTS == 0, F.lit(True))


def teaching_labels(labels: DataFrame, label: str, rows_per_class: int | None = None) -> DataFrame:
    """``doc_id, label`` of the rows that may teach, one per id.

    Ids that are held out, unlabelled or labelled both ways are left out.
    With ``rows_per_class``, at most that many rows of either class, chosen
    by a hash of the id.
    """
    one = (
        labels.where(~held_out())
        .where(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("most"))
        .where("label = most")
        .select("doc_id", "label")
    )
    if rows_per_class is None:
        return one
    order = F.xxhash64("doc_id")
    return one.where("label = 0").orderBy(order, "doc_id").limit(rows_per_class).unionAll(
        one.where("label = 1").orderBy(order, "doc_id").limit(rows_per_class)
    )
