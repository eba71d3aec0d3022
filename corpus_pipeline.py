"""The corpus pipeline: from raw documents to padded training batches.

Each stage takes the documents that the one before kept and returns documents with the same columns;
the last returns the batch plan.  ``run`` writes every stage as Parquet in the shared work folder and
reads it again for the next, so a lost executor never sets the pipeline back by more than a stage.

Null, empty and blank texts leave in the first stage.  Documents may have null or shared ids; of equal rows
one stays.  Other columns pass through.  An empty table gives an empty batch plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import packing, privacy, quality_rules, shingle_join, test_overlap
from kerbside.llm.text import read_table
from kerbside.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return shingle_join.keep_first(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return test_overlap.without_overlaps(docs, read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Redact personal data and the terms that disclose it."""
    return privacy.redact(docs)


def batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its length bucket, batch and place."""
    return packing.batches(packing.token_counts(docs))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the document table."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
