"""From raw documents to shuffled training shards.

The stages run in order, each on everything the one before it kept:

* quality: documents that the classifier rejects go;
* near_duplicates: one document of each group of similar texts stays;
* decontamination: documents that quote a benchmark item go;
* mixing: documents are left out or repeated until the sources have their weights;
* sharding: the documents are shuffled into shards of equal length.

Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkloom.llm import decontaminate, mixing, near_duplicates, quality, sharding
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents the quality classifier accepts; it learns from the labels in ``base``."""
    return quality.good_documents(docs, quality.train(docs, read_table(spark, base, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without any item of the benchmark in ``base``."""
    return decontaminate.without_contaminated(docs, read_table(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return sharding.sharded(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``.

    Each stage's result is written as Parquet under the session's checkpoint
    folder and read back, so a lost executor repeats part of one stage only.
    The last stage is left to the caller to write.
    """
    folder = f"{checkpoint_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, base)
