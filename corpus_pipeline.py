"""A corpus pipeline: documents in, a shuffled training mix out. Every stage is one of the
text operators, and its result is stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotframe.llm.decontamination import drop_contaminated
from slotframe.llm.language import drop_unknown_languages
from slotframe.llm.mixing import mixed_documents
from slotframe.llm.sharding import shuffle_into_shards
from slotframe.llm.simhash import drop_near_duplicates
from slotframe.session import read_table, stored

SHARDS = 8


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters or in no known language."""
    return drop_unknown_languages(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents until its share of the words is met."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffles the mix into shards of equal size; adds ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
