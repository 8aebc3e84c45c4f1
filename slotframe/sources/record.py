"""Reader of the published record: every shard file under a folder, concatenated with
duplicates kept, each row tagged with its shard file name and zero-based row in it.
Both tags come from the Parquet scan's file metadata, so no ordering step is needed
to know where a row is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_shards(spark: SparkSession, root: str, glob: str = "*-of-*.parquet") -> DataFrame:
    """All shard files below ``root`` (any depth) as one table: ``shard_file``,
    ``shard_row``, then the stored columns. Copies stored twice stay twice."""
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .parquet(root)
    )
    stored = [c for c in df.columns]
    return df.select(
        F.col("_metadata.file_name").alias("shard_file"),
        F.col("_metadata.row_index").cast("int").alias("shard_row"),
        *stored,
    )
