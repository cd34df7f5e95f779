"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run``
writes to the shared folder and reads back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeweave.llm.common import stored, table
from changeweave.llm.contamination import decontaminate
from changeweave.llm.mixing import mixed
from changeweave.llm.quality import good_documents
from changeweave.llm.sharding import sharded
from changeweave.llm.simhash import one_per_group


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return decontaminate(docs, table(spark, data_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages have their wanted shares."""
    return mixed(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it."""
    return sharded(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("contamination", drop_contaminated),
    ("mixing", mix_languages),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
