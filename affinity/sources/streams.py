"""Stored tables read as streams of arriving files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from affinity.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream with its stored schema.

    A table kept as a directory streams its files as they arrive. A table kept
    as a single file is streamed from its folder through a file-name filter,
    since a file stream source watches folders.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
