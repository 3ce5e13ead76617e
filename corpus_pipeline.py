"""From raw documents to token shards: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` has the columns of the
``documents`` table, and returns what it keeps with the same columns; the last returns the
place and checksum of each document's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.llm.decontaminate import drop_contaminated
from agora.llm.jaccard_join import keep_one_of_each_group
from agora.llm.rule_ensemble import drop_low_quality, train_quality_model
from agora.llm.source_mix import repeat_by_mix
from agora.llm.token_shards import shard_digests
from agora.runtime import materialize
from agora.sources import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what a classifier trained on the table ``labels`` takes for junk."""
    return drop_low_quality(docs, train_quality_model(docs, read_table(spark, data_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks, up to twice."""
    return repeat_by_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents into indexed binary shards."""
    return shard_digests(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
