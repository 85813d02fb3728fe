"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``; the last adds each document's place in a shard.
Stages are written as Parquet and read again, so that a stage starts from files
and not from all the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerline.llm.decontamination import decontaminate
from layerline.llm.mixing import mix_documents
from layerline.llm.sharding import SHARDS, even_tree, shard_documents
from layerline.llm.similarity_join import drop_similar
from layerline.llm.toxicity import drop_toxic
from layerline.sources.landing import read_table
from layerline.sources.staging import staged


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are mostly not toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with benchmark passages cut out."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of words."""
    return mix_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it."""
    return shard_documents(docs, even_tree(SHARDS))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
