"""Streams: restart from the last committed batch, repeats across batches, late files."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotframe.plans.scaling import saved_scale_set
from slotframe.streaming import catalog, record
from tests.conftest import tables_dir


@pytest.fixture()
def record_rows(spark):
    return spark.read.parquet(os.path.join(tables_dir("sf0.01"), "record_jets.parquet")).dropDuplicates(["shard_file", "shard_row"])


def test_split_counts_resume_and_count_repeats_once(spark, tmp_path, record_rows):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    schema = record_rows.schema
    rows = record_rows.orderBy("shard_file", "shard_row").collect()
    half = len(rows) // 2
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in rows[:half]], schema=_arrow(schema)), f"{src}/a.parquet")
    record.run_complete(record.split_counts_stream(record.record_stream(spark, src, schema)), out, ckpt)
    first = sum(r["n"] for r in spark.read.parquet(out).collect())
    assert first == half
    # The second file repeats ten rows of the first and brings the rest.
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in rows[half - 10:]], schema=_arrow(schema)), f"{src}/b.parquet")
    record.run_complete(record.split_counts_stream(record.record_stream(spark, src, schema)), out, ckpt)
    final = {(r["split"], r["label"]): r["n"] for r in spark.read.parquet(out).collect()}
    expected = {(r["split"], r["label"]): r["count"] for r in record_rows.withColumn("split", F.substring_index("shard_file", "-", 1)).groupBy("split", "label").count().collect()}
    assert final == expected


def test_small_files_share_a_batch(spark, tmp_path, record_rows):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    record_rows.repartition(6).write.parquet(src)
    record.run_complete(record.split_counts_stream(record.record_stream(spark, src, record_rows.schema)), out, ckpt)
    assert sum(r["n"] for r in spark.read.parquet(out).collect()) == record_rows.count()
    assert [f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()] == ["0"]


def test_scaled_stream_writes_each_row_once_across_restarts(spark, tmp_path, record_rows):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    schema = record_rows.schema
    rows = record_rows.orderBy("shard_file", "shard_row").collect()
    saved = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "saved_scales.parquet"))
    scales = saved_scale_set(saved, "nconst_32")
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in rows[:80]], schema=_arrow(schema)), f"{src}/a.parquet")
    record.run_append(record.scaled_stream(record.record_stream(spark, src, schema), scales), out, ckpt)
    pq.write_table(pa.Table.from_pylist([r.asDict() for r in rows[70:]], schema=_arrow(schema)), f"{src}/b.parquet")
    record.run_append(record.scaled_stream(record.record_stream(spark, src, schema), scales), out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == got.dropDuplicates(["shard_file", "shard_row"]).count()
    from slotframe.plans.common import valid_rows

    assert got.count() == valid_rows(record_rows).count()


def test_small_files_are_scaled_in_one_batch(spark, tmp_path, record_rows):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    record_rows.repartition(4).write.parquet(src)
    scales = saved_scale_set(spark.read.parquet(os.path.join(tables_dir("sf0.01"), "saved_scales.parquet")), "nconst_32")
    record.run_append(record.scaled_stream(record.record_stream(spark, src, record_rows.schema), scales), out, ckpt)
    # A last batch without files may follow; it writes nothing.
    assert len([f for f in os.listdir(f"{out}/_spark_metadata") if f.isdigit()]) == 1


def test_small_listings_are_catalogued_in_one_batch(spark, tmp_path, monkeypatch):
    rows = [(f"raw/train/jetImage_{i}_150p_0_1.h5", "train", 1, dt.datetime(2026, 6, 1), b"a") for i in range(8)]
    schema = "path string, archive string, length bigint, modification_time timestamp, content binary"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{tmp_path}/archive_files.parquet")
    monkeypatch.setattr(catalog, "scratch_path", lambda *_: f"{tmp_path}/run")
    found = catalog.stream_source_catalog(spark, str(tmp_path)).collect()
    assert sorted((r["path"], r["rank"]) for r in found) == [(path, i + 1) for i, (path, *_) in enumerate(rows)]
    # A last batch without files may follow; it writes nothing.
    assert len([f for f in os.listdir(f"{tmp_path}/run/out/_spark_metadata") if f.isdigit()]) == 1


def test_unusable_scale_set_fails_before_the_stream_starts(spark):
    saved = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "saved_scales.parquet"))
    with pytest.raises(ValueError):
        saved_scale_set(saved, "full")


def test_catalog_keeps_late_files_with_old_times(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    os.makedirs(src)
    schema = "path string, archive string, length bigint, modification_time timestamp, content binary"
    new = [("raw/train/jetImage_1_150p_0_1.h5", "train", 1, dt.datetime(2026, 6, 1), b"a"),
           ("raw/train/notes.txt", "train", 1, dt.datetime(2026, 6, 1), b"n")]
    late = [("raw/train/jetImage_0_150p_0_1.h5", "train", 1, dt.datetime(2025, 1, 1), b"b"),
            ("raw/train/jetImage_1_150p_0_1.h5", "train", 1, dt.datetime(2026, 6, 1), b"a")]
    for name, rows in (("a.parquet", new), ("b.parquet", late)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{src}/{name}")
        listing = spark.readStream.schema(schema).parquet(f"{src}/*.parquet")
        record.run_append(catalog.catalog_stream(listing), out, ckpt)
    final = catalog.ranked_catalog(spark.read.parquet(out)).orderBy("rank").collect()
    assert [(r["path"], r["rank"]) for r in final] == [
        ("raw/train/jetImage_0_150p_0_1.h5", 1), ("raw/train/jetImage_1_150p_0_1.h5", 2)
    ]


def _arrow(schema):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def test_folder_stream_picks_up_late_files_with_old_modification_times(spark, tmp_path):
    raw = tmp_path / "delivery" / "raw" / "train"
    raw.mkdir(parents=True)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    (raw / "jetImage_1_150p_0_1.h5").write_bytes(b"new")
    (raw / "notes.txt").write_bytes(b"n")
    record.run_append(catalog.catalog_stream(catalog.folder_listing_stream(spark, str(tmp_path / "delivery"))), out, ckpt)
    late = raw / "jetImage_0_150p_0_1.h5"
    late.write_bytes(b"old")
    old = dt.datetime(2020, 1, 1).timestamp()
    os.utime(late, (old, old))
    record.run_append(catalog.catalog_stream(catalog.folder_listing_stream(spark, str(tmp_path / "delivery"))), out, ckpt)
    final = catalog.ranked_catalog(spark.read.parquet(out)).orderBy("rank").collect()
    assert [(r["path"], r["rank"]) for r in final] == [
        ("raw/train/jetImage_0_150p_0_1.h5", 1), ("raw/train/jetImage_1_150p_0_1.h5", 2)
    ]
