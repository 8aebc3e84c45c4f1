"""Catalogue of block files as they land in the raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.session import read_table, scratch_path, table_glob
from slotframe.sources.files import block_files, rank_files
from slotframe.streaming.record import record_stream, run_append

# Files are never too old to count: a late file may carry a modification time far
# older than the newest file seen.
NEVER_TOO_OLD = "36500d"

# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def folder_listing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Files arriving anywhere under ``root``, without their bytes. The file source is
    told that no file is too old, so files landing late with old modification times are
    still picked up."""
    base = root.rstrip("/")
    df = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NEVER_TOO_OLD)
        .load(base)
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?/raw/", "raw/")
    return df.select(
        rel.alias("path"),
        F.regexp_extract(rel, r"^raw/([^/]+)/", 1).alias("archive"),
        "length",
        F.col("modificationTime").alias("modification_time"),
    )


def catalog_stream(listing: DataFrame) -> DataFrame:
    """Distinct block files of an arriving listing. No watermark is used, so an old
    modification time never drops a file; each path is kept once across batches."""
    files = block_files(listing.select("path", "length", "modification_time"))
    return files.dropDuplicates(["path"])


def ranked_catalog(catalog: DataFrame) -> DataFrame:
    return rank_files(catalog).select("archive", "path", "length", "modification_time", "rank")


def stream_source_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final catalogue over the raw folder's listing read as a stream, ranked by name
    within each archive."""
    source = table_glob(tables_dir, "archive_files")
    schema = read_table(spark, tables_dir, "archive_files").schema
    listing = record_stream(spark, source, schema)
    base = scratch_path(spark, "stream-source-catalog")
    run_append(catalog_stream(listing), f"{base}/out", f"{base}/checkpoint")
    return ranked_catalog(spark.read.parquet(f"{base}/out"))


# -- DuckDB statement of the result (tests) ------------------------------------------

STREAM_SOURCE_CATALOG_SQL = """WITH files AS (
  SELECT DISTINCT ON (path) split_part(path, '/', 2) AS archive, path, length, modification_time,
         split_part(path, '/', 3) AS name
  FROM archive_files
  WHERE len(string_split(path, '/')) = 3 AND split_part(path, '/', 1) = 'raw'
    AND regexp_full_match(split_part(path, '/', 3), 'jetImage_.*_150p_.*\\.h5'))
SELECT archive, path, length, modification_time,
       row_number() OVER (PARTITION BY archive ORDER BY name, path)::INT AS rank
FROM files"""
