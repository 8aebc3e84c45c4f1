"""Jobs over the delivery folder's listing: block-file catalogue, checksums, archive
members and the fetch plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotframe.session import read_table, scratch_path, stored
from slotframe.sources import files as fl


def _listing(spark, tables_dir):
    return read_table(spark, tables_dir, "archive_files")


def source_catalog(spark: SparkSession, tables_dir: str, archives=("train", "val")) -> DataFrame:
    """Each archive's block files in concatenation order; an archive without any is an
    error."""
    listing = _listing(spark, tables_dir).select("path", "length", "modification_time")
    out = None
    for a in archives:
        cat = fl.source_catalog(listing, a)
        out = cat if out is None else out.unionByName(cat)
    return out


def checksum_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest paths marked ok, corrupt or missing."""
    return fl.checksum_audit(_listing(spark, tables_dir), read_table(spark, tables_dir, "file_manifest"))


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every delivery archive, with the safety verdict. Those that needn't be refused
    are extracted, each archive's into a folder of its own under an ``extracted-...`` folder
    of the shared one."""
    members = fl.archive_members(_listing(spark, tables_dir), strict=True).drop("readable")
    stored(fl.extract_members(_listing(spark, tables_dir), scratch_path(spark, "extracted")), "extracted-members")
    return members


def fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery archive: already unpacked, unpack as is, or fetch again."""
    return fl.fetch_plan(_listing(spark, tables_dir), read_table(spark, tables_dir, "file_manifest"))


# -- DuckDB statements of the results (tests) ----------------------------------------

SOURCE_CATALOG_SQL = """WITH files AS (
  SELECT split_part(path, '/', 2) AS archive, path, split_part(path, '/', 3) AS file_name, length
  FROM archive_files
  WHERE len(string_split(path, '/')) = 3 AND split_part(path, '/', 1) = 'raw'
    AND split_part(path, '/', 2) IN ('train', 'val')
    AND regexp_full_match(split_part(path, '/', 3), 'jetImage_.*_150p_.*\\.h5'))
SELECT archive, path, file_name, length,
       row_number() OVER (PARTITION BY archive ORDER BY file_name, path)::INT AS rank
FROM files"""

CHECKSUM_AUDIT_SQL = """SELECT m.path, lower(trim(m.md5)) AS expected_md5, md5(a.content) AS actual_md5,
       CASE WHEN a.path IS NULL THEN 'missing' WHEN md5(a.content) = lower(trim(m.md5)) THEN 'ok' ELSE 'corrupt' END
         AS status
FROM file_manifest m LEFT JOIN archive_files a USING (path)"""
