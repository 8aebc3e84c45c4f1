"""Session helpers: reading the input tables and finding the shared folder where jobs
write their results, checkpoints and stream state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly the table file ``<name>.parquet`` (the streaming file
    source takes folders or globs, not single files)."""
    return f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint dir).
    When it is unset and Spark runs in local mode, a fresh temporary folder is set, as a
    test session would; on a cluster an unset folder is an error, since a machine-local
    folder is invisible to the executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    found = tempfile.mkdtemp(prefix="slotframe-")
    sc.setCheckpointDir(found)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared folder for one run of one job."""
    base = checkpoint_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back. This cuts the lineage,
    computes the rows once for several uses, and gives later joins plain scans."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Plain local path for a ``file:`` URI (used by Python-side file access)."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def ensure_local_dir(path: str) -> str:
    p = local_path(path)
    os.makedirs(p, exist_ok=True)
    return p
