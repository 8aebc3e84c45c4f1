"""Shared steps of the record jobs: loading, validity, distinct records, top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotframe.functions import checks as C
from slotframe.functions.record import split_is, split_of
from slotframe.operators.record import RECORD_KEY, top_k_elements
from slotframe.session import read_table
from slotframe.spec import JETS, SlotSpec


def record_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_jets")


def tagged(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_of("shard_file"))


def valid_rows(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Rows passing every record check (copies are filtered alike, so this may run
    before deduplication and shrink the shuffle)."""
    return df.where(C.valid_record(spec.features, spec.width, "label", spec.n_classes))


def distinct_valid(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Valid records, one per key, tagged with their split."""
    return tagged(valid_rows(df, spec).dropDuplicates(list(RECORD_KEY)))


def top_k_valid(df: DataFrame, spec: SlotSpec = JETS, k: int | None = None, distinct: bool = True) -> DataFrame:
    """Valid records truncated to their leading k elements and padded. With
    ``distinct`` the truncated rows are deduplicated on the key (after truncation, so
    the shuffle moves at most k elements per list)."""
    out = top_k_elements(tagged(valid_rows(df, spec)), spec, k, keep=("shard_file", "shard_row", "split", "label"))
    return out.dropDuplicates(list(RECORD_KEY)) if distinct else out


def train_rows(df: DataFrame, train: str = "train") -> DataFrame:
    """Rows of one split, selected by a filter the Parquet scan can push down."""
    return df.where(split_is(train))
