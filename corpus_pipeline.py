"""Prepares a training corpus: rejects toxic texts, near copies and benchmark leaks, mixes the sources
to their target weights and deals the result into shards.

Every stage takes the documents that the stage before it kept and returns a DataFrame with the same
columns; the last returns the shard and slot of each document instead. ``run`` stores each stage's
result and reads it back, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoloom.llm import decontaminate, mixing, sharding, simhash, toxicity
from geoloom.session import ship_package, write_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out texts that are likelier toxic than not, by a model of the labelled documents."""
    ship_package(spark)
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return toxicity.reject_toxic(docs, toxicity.train(known, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.first_of_each_group(docs, shingle=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more stands in benchmark items."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its target share of the words."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in one of 40 even shards, equal texts together."""
    return sharding.assign_shards(docs, shards=40)


STAGES = [("toxicity", reject_toxic), ("near_duplicates", drop_near_copies), ("decontamination", drop_benchmark_leaks),
          ("mixing", mix_sources), ("sharding", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table; returns the shard and slot of every document kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), spark, f"corpus_{name}")
    return docs
