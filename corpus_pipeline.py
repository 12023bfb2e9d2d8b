"""From raw documents to a training mix, in stages that each keep a Parquet table.

    from corpus_pipeline import run
    mix = run(spark, "/data/tables")

Every stage takes (session, documents, folder of tables) and returns the
documents it keeps, in the columns of ``documents``; the last one adds how
many copies of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinity.llm.decontaminate import drop_contaminated
from affinity.llm.mixing import mixed_documents
from affinity.llm.simhash import drop_near_duplicates
from affinity.llm.substrings import drop_repeated_passages
from affinity.llm.toxicity import drop_toxic, fit_toxicity
from affinity.sources.tables import read_table
from affinity.sources.workspace import materialize, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxic score, by a lexicon learned from the labelled ones."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds already."""
    return drop_repeated_passages(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of a mix that meets the sources' target weights, with their copies."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's table stays in the scratch folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
