"""Prepare the ``documents`` table for training a language model, stage by stage.

Each stage takes the documents that the one before kept, and its result is written
before the next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import bpe, mixing, near_dedup, suffix_dedup, toxicity
from tidepool.session import run_folder, shuffles_freed
from tidepool.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, toxicity.toxicity_model(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier place already has."""
    return suffix_dedup.remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_to_weights(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encode_texts(docs, bpe.default_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded texts."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        with shuffles_freed(spark):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
