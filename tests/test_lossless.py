"""Writes, stores and deliveries that must not lose rows, whatever the session's settings
or the state of the files. All inputs are made up for the tests."""

import io
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from slotframe.functions.record import shard_order
from slotframe.operators.stats import split_sizes_to_plan
from slotframe.plans import features, publish
from slotframe.plans.common import tagged
from slotframe.sources import files
from slotframe.streaming.record import record_stream


@pytest.fixture
def record(spark, sf001):
    return spark.read.parquet(f"{sf001}/record_jets.parquet").dropDuplicates(["shard_file", "shard_row"])


def test_session_settings_lose_no_rows(spark, record, tmp_path):
    settings = {"spark.sql.files.maxRecordsPerFile": "5", "spark.sql.sources.partitionOverwriteMode": "dynamic"}
    root = str(tmp_path / "_ck" / "record")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        wanted = dict(record.groupBy(F.substring_index("shard_file", "-", 1)).count().collect())
        written = publish.write_shards(tagged(record), root)
        assert {r.split: r.rows for r in written.groupBy("split").agg(F.sum("rows").alias("rows")).collect()} == wanted
        publish.write_shards(tagged(record), root, splits=["validation"], target_bytes=100_000)
        rest = publish.rewrite_split(spark, record, root, "validation").where("split = 'validation'").collect()
        assert [(r.shard_file, r.rows) for r in rest] == [("validation-00000-of-00001.parquet", wanted["validation"])]
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_two_files_for_one_shard_are_an_error():
    with pytest.raises(RuntimeError, match="more than one file"):
        publish.move_apart([("a", "x"), ("b", "x")])


def test_shards_beyond_five_digits_keep_their_order(spark):
    names = spark.createDataFrame([("train-100000-of-200000.parquet",), ("train-99999-of-200000.parquet",), ("other",)], "shard_file string")
    assert [r[0] for r in names.select(shard_order()).collect()] == [100000, 99999, None]


def test_a_failed_build_and_other_sizes_leave_a_store_readable(spark, record, tmp_path, monkeypatch):
    path = str(tmp_path / "r")
    record.limit(200).write.parquet(path)
    df, out = spark.read.parquet(path), str(tmp_path / "store")
    features.prepare(spark, df, out, k=4)
    before = features.read_features(spark, out).count()
    with monkeypatch.context() as m:
        m.setattr(features, "checked_features", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            features.prepare(spark, df, out, k=2)
    assert features.read_features(spark, out).count() == before
    assert not features.prepare(spark, df, out, k=4)["rebuilt"]
    assert len({features.features_dir(spark, "t", k) for k in (4, 2, 0)}) == 3


def test_a_shard_with_an_old_time_is_streamed(spark, record, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    for name, part, time in (("a", "train", None), ("b", "validation", 10**9)):
        record.where(F.col("shard_file").startswith(part)).coalesce(1).write.parquet(str(tmp_path / name))
        (file,) = (tmp_path / name).glob("*.parquet")
        target = source / f"{name}.parquet"
        target.write_bytes(file.read_bytes())
        if time:
            os.utime(target, (time, time))
        query = (
            record_stream(spark, str(source), record.schema).select("shard_row").writeStream.format("parquet")
            .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out"))
        )
        query.awaitTermination()
    wanted = record.where("shard_file LIKE 'train%' OR shard_file LIKE 'validation%'").count()
    assert spark.read.parquet(str(tmp_path / "out")).count() == wanted


def test_rows_in_a_shard_are_divided_exactly(spark):
    rows = spark.range(1).select(F.lit("train").alias("split"), F.lit(3_000_000_611).alias("b"))
    rows = rows.unionAll(spark.range(4_923_769).select(F.lit("train"), F.lit(0)))
    assert split_sizes_to_plan(rows, 524_288_000).first()["per_shard"] == 4_923_770 * 524_288_000 // 3_000_000_611


def test_white_space_and_empty_or_broken_archives(spark):
    empty = io.BytesIO()
    tarfile.open(fileobj=empty, mode="w:gz").close()
    broken = bytearray(empty.getvalue())
    broken[12:16] = b"\xff\xff\xff\xff"
    listing = spark.createDataFrame(
        [("downloads/e.tar.gz", bytearray(empty.getvalue())), ("downloads/b.tar.gz", broken)], "path string, content binary"
    )
    manifest = listing.select("path", F.concat(F.lit("\t"), F.upper(F.md5("content")), F.lit("\r\n")).alias("md5"))
    assert {r.status for r in files.checksum_audit(listing, manifest).collect()} == {"ok"}
    plan = {r.path: (r.verified, r.status) for r in files.fetch_plan(listing, manifest).collect()}
    assert plan == {"downloads/e.tar.gz": (True, "unpacked"), "downloads/b.tar.gz": (True, "unpack")}
