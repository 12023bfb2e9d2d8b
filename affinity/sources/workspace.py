"""Shared scratch space for lineage cuts, stream checkpoints and tables.

Everything goes below the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster), in a new subfolder per use, so reruns and
concurrent runs never collide. Nothing here deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared scratch folder.

    ``spark.checkpoint.dir`` when the session names one; otherwise a folder
    below the catalog's warehouse, which every executor can also reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_affinity_scratch"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/affinity/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and scan it back.

    Used to cut a long lineage: a lost executor then costs a re-read of the
    written files instead of a recomputation of every shuffle before them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
