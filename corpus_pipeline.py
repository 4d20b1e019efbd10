"""Prepares a corpus for training: each stage takes documents and hands on those it keeps.

A stage is a function of (spark, docs, data_dir) that returns a DataFrame with the columns
of ``docs``; the last one adds the shard and the slot in it. ``run`` writes what each stage
returns as Parquet in the shared work folder and reads it again for the next, so a lost
executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscope.llm import decontaminate, language, mixing, sharding, similarity
from linkscope.sources.tables import table_path
from linkscope.workspace import scratch_path

SHARDS = 40


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language.drop_unidentified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return similarity.keep_one_of_each_class(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents so that large sources, languages and topics don't dominate."""
    return mixing.mix(docs).select(*docs.columns)


def pack_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives every document a shard and a slot in it."""
    return sharding.assign_shards(docs, shards=SHARDS)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents table under ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
