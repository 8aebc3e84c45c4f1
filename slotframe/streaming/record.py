"""Streams over arriving record shards: running split/class counts and scaling with a
frozen scale set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions import checks as C
from slotframe.functions.record import split_of
from slotframe.operators import scaling as sc
from slotframe.operators.record import RECORD_KEY, top_k_elements
from slotframe.plans.scaling import saved_scale_set
from slotframe.session import read_table, scratch_path, table_glob
from slotframe.spec import JETS, SlotSpec


def record_stream(spark: SparkSession, source: str, schema, batch_bytes: int = 1 << 30) -> DataFrame:
    """Record shards, or another table's Parquet files, under ``source`` (a folder or a glob) as
    they arrive, in batches of about ``batch_bytes``: each batch opens the whole state, so many
    small files share one. Files with old modification times count too: by default Spark skips
    those a week older than the newest it has seen."""
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "100000d"}
    return spark.readStream.schema(schema).options(**options).parquet(source)


def split_counts_stream(stream: DataFrame) -> DataFrame:
    """Running rows per split and stored label; a record key counts once even when
    its copies arrive in different batches (the keys seen are kept as state)."""
    rows = stream.select(*RECORD_KEY, F.col("label").cast("tinyint").alias("label")).dropDuplicates(list(RECORD_KEY))
    return rows.groupBy(split_of("shard_file").alias("split"), "label").agg(F.count(F.lit(1)).alias("n"))


def run_complete(agg: DataFrame, out: str, checkpoint: str) -> None:
    """Run a streaming aggregate until the source is drained, writing the complete
    result of every batch over ``out`` (idempotent: replaying a batch rewrites the
    same result)."""

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_append(rows: DataFrame, out: str, checkpoint: str, partition_by=None) -> None:
    """Run an append-only stream until the source is drained, into a Parquet file sink
    (exactly once through the sink's commit log)."""
    w = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    q = w.trigger(availableNow=True).start(out)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running split/class counts over the record read as a stream."""
    source = table_glob(tables_dir, "record_jets")
    schema = read_table(spark, tables_dir, "record_jets").schema
    base = scratch_path(spark, "stream-split-counts")
    run_complete(split_counts_stream(record_stream(spark, source, schema)), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("split", "label", "n")


def scaled_stream(stream: DataFrame, scales, spec: SlotSpec = JETS, k: int = 32, eps: float = sc.DEFAULT_EPS) -> DataFrame:
    """Valid arriving records, each key once, truncated and scaled with a frozen set."""
    sc.check_scales(scales, spec, eps)
    valid = stream.where(C.valid_record(spec.features, spec.width, "label", spec.n_classes))
    distinct = valid.select(*RECORD_KEY, *spec.features).dropDuplicates(list(RECORD_KEY))
    topk = top_k_elements(
        distinct.withColumn("split", split_of("shard_file")), spec, k, keep=("split", "shard_file", "shard_row")
    )
    return sc.scaled_block(topk, scales, spec, eps)


def stream_apply_scales(
    spark: SparkSession, tables_dir: str, fit_id: str = "nconst_32", k: int = 32, eps: float = sc.DEFAULT_EPS, spec: SlotSpec = JETS
) -> DataFrame:
    """Records scaled as they arrive with a saved scale set; an unusable set fails
    before the first batch."""
    scales = saved_scale_set(read_table(spark, tables_dir, "saved_scales"), fit_id, spec)
    source = table_glob(tables_dir, "record_jets")
    schema = read_table(spark, tables_dir, "record_jets").schema
    base = scratch_path(spark, "stream-apply-scales")
    run_append(scaled_stream(record_stream(spark, source, schema), scales, spec, k, eps), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("split", "shard_file", "shard_row", "x")
