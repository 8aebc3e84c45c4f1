"""Model inputs that follow a changing record: only shards that changed are prepared again.

A store keeps the leading constituents of every valid record unscaled, with their ranges
for each shard. Those of the train shards together give the scales, so a shard can go
without leaving a trace in them, and new scales need no other look at the record.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions.labels import one_hot
from slotframe.functions.record import split_is
from slotframe.operators import scaling as sc
from slotframe.operators.record import RECORD_KEY
from slotframe.plans.common import top_k_valid
from slotframe.sources import fs
from slotframe.spec import JETS, SlotSpec

log = logging.getLogger(__name__)


def row_versions(record: DataFrame) -> DataFrame:
    """``shard_file`` and ``version``, equal for shards that hold the same distinct rows in
    any order. For shards kept as files, ``file_versions`` needs no look inside."""
    rows = record.select("shard_file", F.xxhash64(*record.columns).alias("a"), F.xxhash64(F.lit("b"), *record.columns).alias("b")).distinct()
    return rows.groupBy("shard_file").agg(F.concat_ws(":", F.count("*"), F.hex(F.bit_xor("a")), F.hex(F.bit_xor("b"))).alias("version"))


def file_versions(spark: SparkSession, root: str) -> DataFrame:
    """The same for the shard files under ``root``, by their sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    return files.select(F.regexp_extract("path", "[^/]+$", 0).alias("shard_file"), F.concat_ws(":", "length", "modificationTime").alias("version"))


def _current(store: str) -> str | None:
    found = fs.read_text(f"{store}/_current")
    return found and f"{store}/{found}"


def update_store(record: DataFrame, versions: DataFrame, store: str, spec: SlotSpec = JETS, k: int = 32) -> dict[str, int]:
    """Brings the ``store`` up to date with ``record``, whose shards have the given ``versions``
    (``shard_file, version``), and returns how many shards were reused, prepared and removed.

    Every update that changes anything is a build of its own, with the constituents, the
    ranges and versions of the shards, the scales, and a ``report`` of what became of each
    shard. It counts once ``_current`` names it; the build before it is emptied after that.
    So a failed update changes nothing. The names of the shards are gathered, not their rows.
    """
    spark, store = record.sparkSession, store.rstrip("/")
    before = _current(store)
    known = spark.read.parquet(f"{before}/shards") if before else spark.createDataFrame([], "shard_file string, version string")
    old = known.select("shard_file", F.col("version").alias("old"))
    status = F.when(F.col("version").isNull(), "removed").when(F.col("version") == F.col("old"), "reused").otherwise("prepared")
    report = versions.join(old, "shard_file", "full").select("shard_file", "version", status.alias("status")).toPandas()
    of = {s: report.shard_file[report.status == s].tolist() for s in ("reused", "prepared", "removed")}
    counts = {s: len(names) for s, names in of.items()}
    log.info("shards: %(reused)d reused, %(prepared)d prepared, %(removed)d removed", counts)
    if before and not of["prepared"] and not of["removed"]:
        return counts

    build = f"{store}/build-{uuid.uuid4().hex}"
    fresh = top_k_valid(record.where(F.col("shard_file").isin(of["prepared"])), spec, k)
    columns = ["split", *RECORD_KEY, "label", *spec.features]
    rows = fresh.select(*columns)
    if of["reused"]:
        rows = rows.unionByName(spark.read.parquet(f"{before}/constituents").where(F.col("shard_file").isin(of["reused"])).select(*columns))
    rows.write.parquet(f"{build}/constituents")

    ends = [x for f in spec.features for x in (F.min(F.array_min(f).cast("double")).alias(f"{f}__min"), F.max(F.array_max(f).cast("double")).alias(f"{f}__max"))]
    prepared = spark.read.parquet(f"{build}/constituents").where(F.col("shard_file").isin(of["prepared"])).groupBy("shard_file").agg(*ends)
    listed = spark.createDataFrame(report[report.status != "removed"][["shard_file", "version"]], "shard_file string, version string")
    ranges = prepared if not of["reused"] else prepared.unionByName(known.where(F.col("shard_file").isin(of["reused"])).drop("version"))
    listed.join(ranges, "shard_file", "left").write.parquet(f"{build}/shards")

    train = spark.read.parquet(f"{build}/shards").where(split_is("train") & F.col(f"{spec.features[0]}__min").isNotNull())
    over_all = train.agg(F.count("*").alias("shards"), *(getattr(F, end)(f"{f}__{end}").alias(f"{f}__{end}") for f in spec.features for end in ("min", "max"))).first()
    if not over_all["shards"]:
        raise ValueError("cannot fit scales: the training split has no valid record")
    sc.scales_frame(spark, sc.scales_of(over_all, spec)).coalesce(1).write.parquet(f"{build}/scales")
    spark.createDataFrame(report[["shard_file", "status"]], "shard_file string, status string").coalesce(1).write.parquet(f"{build}/report")
    fs.write_text(f"{store}/_current", build.rsplit("/", 1)[1])
    if before:  # Spark's overwrite leaves an empty table in its place
        spark.createDataFrame([], "value string").write.mode("overwrite").text(before)
    return counts


def read_store(spark: SparkSession, store: str, spec: SlotSpec = JETS, eps: float = sc.DEFAULT_EPS) -> DataFrame:
    """``split, shard_file, shard_row, x, y`` as ``prepare_features`` gives them, and
    ``reused``, whether the last update kept the row's shard from the one before."""
    build = _current(store.rstrip("/"))
    if build is None:
        raise FileNotFoundError(f"no features have been stored under {store}")
    scales = [tuple(r) for r in spark.read.parquet(f"{build}/scales").orderBy("feature_idx").collect()]  # a row a feature
    kept = ("split", *RECORD_KEY, "label")
    x = sc.scaled_block(spark.read.parquet(f"{build}/constituents"), scales, spec, eps, keep=kept)
    reused = spark.read.parquet(f"{build}/report").select("shard_file", (F.col("status") == "reused").alias("reused"))
    return x.join(reused, "shard_file").select("split", *RECORD_KEY, "x", one_hot("label", spec.n_classes).alias("y"), "reused")
