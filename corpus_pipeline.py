"""The corpus pipeline: from raw documents to balanced training shards.

Each stage takes what the one before has kept and returns it with its own
decisions applied. ``run`` applies them in order, with a written table between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floorpace.llm.decontaminate import without_leaks
from floorpace.llm.mixing import in_mixed_order
from floorpace.llm.near_dedup import one_of_each_class
from floorpace.llm.sharding import with_slots
from floorpace.llm.toxicity import without_toxic
from floorpace.shared import stored


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are predicted to be toxic."""
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents into an even mixture of their sources."""
    return in_mixed_order(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there, in the order of the mixture; the shards are of nearly equal size."""
    return with_slots(docs)


STAGES = [("toxicity", toxicity), ("near_dedup", near_dedup), ("decontamination", decontamination),
          ("mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
