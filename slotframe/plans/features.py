"""Model inputs: each valid record's leading k elements, scaled with statistics fitted
on the train split alone, with a one-hot label; stored per split and rebuilt only when
the spec or the input files change. Also the ordered tensor batches a trainer reads.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions import checks as C
from slotframe.functions.labels import one_hot
from slotframe.functions.record import shard_order
from slotframe.operators import scaling as sc
from slotframe.operators.record import RECORD_KEY, top_k_elements
from slotframe.operators.record import invalid_records as invalid_records_of
from slotframe.operators.splits import ordinal
from slotframe.plans.common import record_table, tagged, top_k_valid, train_rows, valid_rows
from slotframe.session import checkpoint_dir, scratch_path, stored
from slotframe.sources import fs
from slotframe.sources.tensors import npy, read_tensor_files, write_tensor_files
from slotframe.spec import JETS, SlotSpec

SPLITS = ("train", "validation", "test")

# Version of the stored layout, part of the fingerprint so that a folder written in an
# older layout is rebuilt rather than misread.
LAYOUT = 2


def input_fingerprint(spark: SparkSession, df: DataFrame, spec: SlotSpec, k: int, eps: float, carry=()) -> str:
    """Hash of everything the prepared features depend on: features and their kinds,
    columns carried along, k, width, class count, eps, and every input file's path, size and modification
    time (listed by Spark without reading the files' content)."""
    files = sorted(df.inputFiles())
    listing = (
        spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime").collect()
        if files
        else []
    )
    desc = {
        "features": list(spec.features),
        "kinds": [spec.kinds.get(f) for f in spec.features],
        "sort_key": spec.sort_key,
        "k": spec.effective_k(k),
        "width": spec.width,
        "n_classes": spec.n_classes,
        "eps": repr(eps),
        "layout": LAYOUT,
        "carry": list(carry),
        "files": sorted((r["path"], r["length"], str(r["modificationTime"])) for r in listing),
    }
    return hashlib.sha256(json.dumps(desc, sort_keys=True).encode()).hexdigest()


def build_features(df: DataFrame, scales, spec: SlotSpec = JETS, k: int | None = 32, eps: float = sc.DEFAULT_EPS) -> DataFrame:
    """``split, shard_file, shard_row, x, y`` for every valid distinct record."""
    topk = top_k_valid(df, spec, k)
    x = sc.scaled_block(topk, scales, spec, eps, keep=("split", "shard_file", "shard_row", "label"))
    return x.select("split", "shard_file", "shard_row", "x", one_hot("label", spec.n_classes).alias("y"))


def checked_features(
    df: DataFrame, scales, spec: SlotSpec = JETS, k: int | None = 32, eps: float = sc.DEFAULT_EPS, carry=()
) -> DataFrame:
    """``split, shard_file, shard_row, x, y, failed_check`` for every distinct record,
    from one scan: a valid record carries its features and a null ``failed_check``; an
    invalid one the first check it fails and null features. Columns named in ``carry``
    come along unchanged.

    The compact validity predicate runs on every row; the check-by-check verdict only on
    the rows failing it. Invalid rows enter truncation and scaling with null lists, so
    no expression sees their malformed values."""
    lists = spec.features
    valid = C.valid_record(lists, spec.width, "label", spec.n_classes)
    verdict = F.when(valid, F.lit(None).cast("string")).otherwise(
        C.failed_check(lists, spec.width, "label", spec.n_classes)
    )
    checked = tagged(df).select(*RECORD_KEY, *carry, "split", "label", *lists, verdict.alias("failed_check"))
    ok = F.col("failed_check").isNull()
    guarded = checked.select(
        *RECORD_KEY, *carry, "split", "label", "failed_check", *[F.when(ok, F.col(f)).alias(f) for f in lists]
    )
    keep = (*RECORD_KEY, *carry, "split", "label", "failed_check")
    topk = top_k_elements(guarded, spec, k, keep=keep).dropDuplicates(list(RECORD_KEY))
    x = sc.scaled_block(topk, scales, spec, eps, keep=keep)
    return x.select(
        "split",
        "shard_file",
        "shard_row",
        *carry,
        F.when(ok, F.col("x")).alias("x"),
        F.when(ok, one_hot("label", spec.n_classes)).alias("y"),
        "failed_check",
    )


def prepare(
    spark: SparkSession,
    df: DataFrame,
    out_dir: str,
    spec: SlotSpec = JETS,
    k: int | None = 32,
    eps: float = sc.DEFAULT_EPS,
    force: bool = False,
    carry=(),
) -> dict:
    """Build (or reuse) the prepared features under ``out_dir``. Every build has a folder of
    its own, so a failed one leaves the last complete build as it was:

    ``scales/``    the fitted scales (feature_idx, feature, kind, scale) in feature order
    ``features/``  every distinct record, partitioned by split: the features of valid
                   records and, for the records left out, the first check each failed
                   (``read_features`` and ``read_invalid`` select either)
    ``_current``   beside the builds, written last: the fingerprint of the inputs and the
                   folder to read; a rerun with the same fingerprint is skipped.

    Besides the fit, which reads the train split, the whole record is scanned once.

    A missing or empty train split is an error."""
    out_dir = out_dir.rstrip("/")
    fp = input_fingerprint(spark, df, spec, k, eps, carry)
    if not force and (fs.read_text(f"{out_dir}/_current") or "").startswith(f"{fp} "):
        return {"rebuilt": False, "fingerprint": fp}
    build = f"build-{uuid.uuid4().hex}"
    scales = sc.fit_scales(train_rows(valid_rows(df, spec)), spec, k)
    sc.scales_frame(spark, scales).coalesce(1).write.parquet(f"{out_dir}/{build}/scales")
    checked_features(df, scales, spec, k, eps, carry).write.partitionBy("split").parquet(f"{out_dir}/{build}/features")
    fs.write_text(f"{out_dir}/_current", f"{fp} {build}")
    return {"rebuilt": True, "fingerprint": fp}


def current_build(out_dir: str) -> str:
    """The folder of the last complete build under ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    current = fs.read_text(f"{out_dir}/_current")
    if current is None:
        raise FileNotFoundError(f"no features have been prepared under {out_dir}")
    return f"{out_dir}/{current.split()[1]}"


def _stored(spark: SparkSession, out_dir: str, split: str | None) -> DataFrame:
    df = spark.read.parquet(f"{current_build(out_dir)}/features")
    return df if split is None else df.where(F.col("split") == split)


def read_features(spark: SparkSession, out_dir: str, split: str | None = None, carry=()) -> DataFrame:
    """The stored features of valid records, with the columns they were told to carry."""
    df = _stored(spark, out_dir, split).where(F.col("failed_check").isNull())
    return df.select("split", "shard_file", "shard_row", *carry, "x", "y")


def read_invalid(spark: SparkSession, out_dir: str, split: str | None = None) -> DataFrame:
    """The stored records left out, with the first check each failed."""
    df = _stored(spark, out_dir, split).where(F.col("failed_check").isNotNull())
    return df.select("shard_file", "shard_row", "split", "failed_check")


def store_name(k: int) -> str:
    """The name of the store that keeps ``k`` elements a record; 0 keeps all."""
    return f"nconst_{k}" if k else "full"


def features_dir(spark: SparkSession, tables_dir: str, k: int = 32) -> str:
    """A store of its own for each table folder and number of elements."""
    tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/prepared-features-{tag}/{store_name(k)}"


def prepare_features(spark: SparkSession, tables_dir: str, k: int = 32, spec: SlotSpec = JETS) -> DataFrame:
    """Prepared model inputs for every split, built once and reused until the inputs
    or the spec change."""
    out = features_dir(spark, tables_dir, k)
    prepare(spark, record_table(spark, tables_dir), out, spec, k)
    return read_features(spark, out)


def feature_stores(spark: SparkSession, tables_dir: str, sizes=(32, 8, 0)) -> DataFrame:
    """Prepared model inputs for several numbers of elements, one store each, so that
    studies of different size share one record."""
    for k in sizes:
        prepare_features(spark, tables_dir, k)
    stores = [
        read_features(spark, features_dir(spark, tables_dir, k)).select(F.lit(store_name(k)).alias("store"), "*")
        for k in sizes
    ]
    return reduce(DataFrame.unionByName, stores)


def positioned(features: DataFrame) -> DataFrame:
    """``features`` with ``position``: each split's rows numbered from 0 in record order
    (shard number, then row)."""
    keyed = features.withColumn("_shard_index", F.coalesce(shard_order(), F.lit(-1)))
    return ordinal(keyed, group=("split",), file_order=("_shard_index", "shard_file"), row="shard_row", out="position").drop("_shard_index")


def tensor_batches_frame(features: DataFrame, batch_size: int = 10_000) -> DataFrame:
    """Ordered batches of one split's features: ``position`` is the record order
    (shard number, then row), batch b holds positions [b*size, (b+1)*size). A batch is
    bounded by ``batch_size`` rows, so each group is small whatever the split's size."""
    grouped = positioned(features).groupBy("split", F.floor(F.col("position") / batch_size).cast("int").alias("batch")).agg(
        F.array_sort(F.collect_list(F.struct("position", "x", "y"))).alias("_rows"),
        F.min("position").alias("first_position"),
        F.count(F.lit(1)).cast("int").alias("rows"),
    )
    return grouped.select(
        "split",
        "batch",
        "first_position",
        "rows",
        F.transform("_rows", lambda r: r["x"]).alias("x"),
        F.transform("_rows", lambda r: r["y"]).alias("y"),
    )


def tensor_batches(spark: SparkSession, tables_dir: str, split: str = "train", batch_size: int = 10_000, k: int = 32) -> DataFrame:
    """One split of the prepared features as ordered float32 batches. They are also stored
    as ``.npy`` bytes (``split, batch, x_npy, y_npy``) in a ``npy-batches-...`` folder under
    the shared folder, for trainers to load."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {', '.join(SPLITS)}")
    features = prepare_features(spark, tables_dir, k).where(F.col("split") == split)
    batches = stored(tensor_batches_frame(features, batch_size), "tensor-batches")
    batches_as_npy(batches).write.parquet(scratch_path(spark, "npy-batches"))
    return batches


def tensor_shards_dir(spark: SparkSession, tables_dir: str, k: int = 32) -> str:
    return f"{features_dir(spark, tables_dir, k)}-files"


def write_tensor_shards(spark: SparkSession, tables_dir: str, k: int = 32, rows_per_file: int = 10_000) -> DataFrame:
    """Writes the model inputs of all splits as ``.npy`` files in record order, for trainers
    that read files and know no tables, and reads them back."""
    root = tensor_shards_dir(spark, tables_dir, k)
    write_tensor_files(positioned(prepare_features(spark, tables_dir, k)), root, rows_per_file)
    return read_tensor_files(spark, root)


def batches_as_npy(batches: DataFrame) -> DataFrame:
    """Each batch's x (n, k, F) and y (n, C) as ``.npy`` float32 bytes, encoded in the
    Python workers one bounded batch at a time."""

    def encode(parts):
        for part in parts:
            x, y = ([npy(row.values) for row in part[c]] for c in ("x", "y"))
            yield pa.RecordBatch.from_arrays(
                [part["split"], part["batch"], pa.array(x, pa.binary()), pa.array(y, pa.binary())],
                names=["split", "batch", "x_npy", "y_npy"],
            )

    return batches.select("split", "batch", "x", "y").mapInArrow(
        encode, "split string, batch int, x_npy binary, y_npy binary"
    )


def invalid_records(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Records the prepared features leave out, with the first check each fails."""
    return invalid_records_of(record_table(spark, tables_dir), spec)


# -- DuckDB statement of the result (tests) ------------------------------------------

def _first_failed_sql() -> str:
    feats = JETS.features
    null_list = " OR ".join(f"{f} IS NULL" for f in feats)
    null_el = " OR ".join(f"len(list_filter({f}, lambda v: v IS NULL)) > 0" for f in feats)
    nan_el = " OR ".join(f"len(list_filter({f}, lambda v: isnan(v))) > 0" for f in feats)
    lens = ", ".join(f"len({f})" for f in feats)
    return (
        f"CASE WHEN {null_list} THEN 'null_list' WHEN {null_el} THEN 'null_element' "
        f"WHEN {nan_el} THEN 'nan_element' WHEN greatest({lens}) <> least({lens}) THEN 'unequal_lengths' "
        f"WHEN greatest({lens}) > 150 THEN 'too_long' "
        f"WHEN label IS NULL OR label NOT BETWEEN 0 AND 4 THEN 'bad_label' END"
    )


INVALID_RECORDS_SQL = f"""WITH records AS (
  SELECT DISTINCT ON (shard_file, shard_row) *, split_part(shard_file, '-', 1) AS split FROM record_jets),
checked AS (SELECT shard_file, shard_row, split, {_first_failed_sql()} AS failed_check FROM records)
SELECT * FROM checked WHERE failed_check IS NOT NULL"""
