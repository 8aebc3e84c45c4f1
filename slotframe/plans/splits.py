"""Jobs that number the raw jets in concatenation order and split the train archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions.record import shard_order, split_is
from slotframe.operators import epochs as ep
from slotframe.operators import holdout as ho
from slotframe.operators import splits as sp
from slotframe.operators.blocks import BLOCK_KEY
from slotframe.operators.record import RECORD_KEY
from slotframe.plans.common import record_table
from slotframe.plans.raw import decode_label
from slotframe.session import read_table, scratch_path, stored

log = logging.getLogger(__name__)


def _distinct_keys(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "jet_blocks").select(*BLOCK_KEY).dropDuplicates()


def global_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless number of every jet within its archive: file name, then row."""
    return sp.ordinal(_distinct_keys(spark, tables_dir)).select(*BLOCK_KEY, "ordinal")


def seeded_split(spark: SparkSession, tables_dir: str, archive: str = "train", seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """Repeatable exact-size holdout drawn from the train archive's jets."""
    keys = _distinct_keys(spark, tables_dir).where(F.col("archive") == archive).select("source_file", "source_row")
    return sp.seeded_split(keys, seed=seed, fraction=fraction)


def grouped_split(spark: SparkSession, tables_dir: str, archive: str = "train") -> DataFrame:
    """A fifth of the archive's jets held out by whole source files with all classes balanced.
    The jets per split and class are logged, and stored under the shared folder."""
    jets = decode_label(spark, tables_dir).where(F.col("archive") == archive).select("source_file", "source_row", "label")
    split = ho.grouped_split(stored(jets, "labelled-jets"), "source_file", "label")
    report = stored(split.groupBy("split", "label").agg(F.count(F.lit(1)).alias("jets")), "grouped-split-report")
    for row in report.orderBy("split", "label").collect():  # a row a split and class
        log.info("%s, class %d: %d jets", row["split"], row["label"], row["jets"])
    return split


def epoch_order(spark: SparkSession, tables_dir: str, seed: int = 42, epochs=(0, 1, 2)) -> DataFrame:
    """The train records in a new random order for each epoch."""
    rows = numbered_records(record_table(spark, tables_dir).where(split_is("train")))
    return ep.epoch_orders(rows, rows.count(), seed, epochs).select(F.col("epoch").cast("int"), "position", *RECORD_KEY)


def numbered_records(record: DataFrame) -> DataFrame:
    """The distinct record keys with ``ordinal``, their number in record order."""
    keys = record.select(*RECORD_KEY).distinct().select(*RECORD_KEY, F.lit(0).alias("_all"), F.coalesce(shard_order(), F.lit(-1)).alias("_shard"))
    return stored(sp.ordinal(keys, group=("_all",), file_order=("_shard", "shard_file"), row="shard_row").select("ordinal", *RECORD_KEY), "numbered-records")


def legacy_split(spark: SparkSession, tables_dir: str, archive: str = "train", seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """The legacy train/validation membership and row order of earlier record releases: a seeded
    sequential permutation of the archive's ordinals, applied by an equi-join."""
    keys = _distinct_keys(spark, tables_dir).where(F.col("archive") == archive)
    numbered = sp.ordinal(keys).select("source_file", "source_row", "ordinal")
    n = keys.count()
    index = sp.legacy_permutation_index(spark, n, seed=seed, fraction=fraction)
    return sp.take_by_index(numbered, index).select("source_file", "source_row", "ordinal", "split", "position")


def freeze_index(index: DataFrame, path: str) -> DataFrame:
    """Store a split index ``ordinal, split, position`` and read it back: a frozen index
    is a table, and reading it cuts the lineage it was computed from."""
    index.write.mode("overwrite").parquet(path)
    return index.sparkSession.read.parquet(path)


def take_by_index(spark: SparkSession, tables_dir: str, archive: str = "train", every: int = 5) -> DataFrame:
    """Apply a frozen index (every fifth ordinal held out) to the train archive's jets,
    carrying blocks and scalars unchanged."""
    jets = read_table(spark, tables_dir, "jet_blocks").where(F.col("archive") == archive)
    distinct = jets.dropDuplicates(list(BLOCK_KEY))
    numbered = sp.ordinal(jets.select(*BLOCK_KEY).distinct())
    frozen = freeze_index(
        sp.index_by_ordinal(numbered.select("ordinal"), every=every), scratch_path(spark, "split-index")
    )
    placed = sp.take_by_index(numbered, frozen)
    return placed.join(distinct, list(BLOCK_KEY)).select(
        "split", "position", "source_file", "source_row", "block", "scalars"
    )


# -- DuckDB statements of the results (tests) ----------------------------------------

GLOBAL_ORDINAL_SQL = """SELECT archive, source_file, source_row,
       (row_number() OVER (PARTITION BY archive ORDER BY source_file, source_row) - 1)::BIGINT AS ordinal
FROM (SELECT DISTINCT archive, source_file, source_row FROM jet_blocks)"""

TAKE_BY_INDEX_SQL = """WITH jets AS (SELECT DISTINCT ON (archive, source_file, source_row) * FROM jet_blocks WHERE archive = 'train'),
numbered AS (SELECT *, row_number() OVER (ORDER BY source_file, source_row) - 1 AS ordinal FROM jets)
SELECT CASE WHEN ordinal % 5 = 0 THEN 'validation' ELSE 'train' END AS split,
       (CASE WHEN ordinal % 5 = 0 THEN ordinal // 5 ELSE ordinal - ordinal // 5 - 1 END)::BIGINT AS position,
       source_file, source_row, block, scalars
FROM numbered"""
