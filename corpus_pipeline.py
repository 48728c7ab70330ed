"""From raw documents to training shards, in five stages.

Each stage is a function of (spark, docs, folder): it gets what the stage before
it kept, and ``folder`` holds the labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm import decontaminate, mixing, quality, queries, sharding, simhash
from cohortlab.llm.tables import free_name, read_table, stored


def reject_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score 0.3 or more for quality."""
    return quality.keep_good(docs, queries.quality_model(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, and those of scarce sources up to four times, to come as near to
    the weights as that allows; ``epoch`` tells the passes apart."""
    levels = [queries.domain(), "lang", "source"]
    return mixing.mix(docs, levels, queries.words(), queries.MIX_WEIGHTS, share=None, epoch=free_name(docs, "epoch"))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("quality", reject_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
