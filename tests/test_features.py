"""Prepared model inputs: per-split storage, reuse, rebuild, and tensor batches."""

import io
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotframe.operators.record import invalid_records as invalid_records_of
from slotframe.plans import features, scaling
from tests.conftest import tables_dir
from tests.frames import assert_same_rows


@pytest.fixture()
def record_copy(tmp_path):
    d = tmp_path / "tables"
    d.mkdir()
    shutil.copy(os.path.join(tables_dir("sf0.01"), "record_jets.parquet"), d / "record_jets.parquet")
    return str(d)


def test_prepare_stores_scales_invalid_rows_and_features_then_reuses(spark, record_copy, tmp_path):
    out = str(tmp_path / "prepared")
    df = spark.read.parquet(os.path.join(record_copy, "record_jets.parquet"))
    assert features.prepare(spark, df, out)["rebuilt"]
    assert not features.prepare(spark, df, out)["rebuilt"]
    assert features.prepare(spark, df, out, k=16)["rebuilt"]
    assert features.prepare(spark, df, out, k=32)["rebuilt"]
    scales = spark.read.parquet(f"{features.current_build(out)}/scales").orderBy("feature_idx").collect()
    assert [tuple(r) for r in scales] == [tuple(r) for r in scaling.fit_scales(spark, record_copy).collect()]
    stored = features.read_features(spark, out)
    assert set(r["split"] for r in stored.select("split").distinct().collect()) == {"train", "validation", "test"}
    row = stored.first()
    assert len(row["x"]) == 32 and len(row["x"][0]) == 16 and sum(row["y"]) == 1.0
    assert features.read_invalid(spark, out).count() == 0


def test_one_stored_pass_equals_the_separate_operators(spark, tmp_path):
    """On tables holding nulls, NaN, unequal lengths and copies, the single stored pass
    gives exactly the invalid-record listing and the features built from valid rows."""
    out = str(tmp_path / "prepared")
    df = spark.read.parquet(os.path.join(tables_dir("odd"), "record_jets.parquet"))
    features.prepare(spark, df, out)
    scales = [tuple(r) for r in spark.read.parquet(f"{features.current_build(out)}/scales").orderBy("feature_idx").collect()]
    invalid = features.read_invalid(spark, out).toPandas()
    assert len(invalid) > 0
    assert_same_rows(invalid, invalid_records_of(df).toPandas(), ["shard_file", "shard_row"])
    stored = features.read_features(spark, out).toPandas()
    built = features.build_features(df, scales).toPandas()
    assert_same_rows(stored, built, ["shard_file", "shard_row"])


def test_changed_input_files_trigger_a_rebuild(spark, record_copy, tmp_path):
    out = str(tmp_path / "prepared")
    path = os.path.join(record_copy, "record_jets.parquet")
    assert features.prepare(spark, spark.read.parquet(path), out)["rebuilt"]
    os.utime(path, (1, 1))
    assert features.prepare(spark, spark.read.parquet(path), out)["rebuilt"]


def test_missing_train_split_is_an_error(spark, record_copy, tmp_path):
    df = spark.read.parquet(os.path.join(record_copy, "record_jets.parquet")).where(~F.col("shard_file").startswith("train"))
    with pytest.raises(ValueError, match="training split"):
        features.prepare(spark, df, str(tmp_path / "p"))


def test_batches_are_ordered_bounded_and_encode_as_npy(spark, record_copy, tmp_path):
    out = str(tmp_path / "prepared")
    df = spark.read.parquet(os.path.join(record_copy, "record_jets.parquet"))
    features.prepare(spark, df, out)
    train = features.read_features(spark, out, "train")
    n = train.count()
    batches = features.tensor_batches_frame(train, batch_size=16).orderBy("batch").collect()
    assert [b["first_position"] for b in batches] == list(range(0, n, 16))
    assert all(b["rows"] == 16 for b in batches[:-1]) and sum(b["rows"] for b in batches) == n
    encoded = features.batches_as_npy(features.tensor_batches_frame(train, batch_size=16)).orderBy("batch").first()
    x = np.load(io.BytesIO(encoded["x_npy"]))
    y = np.load(io.BytesIO(encoded["y_npy"]))
    assert x.shape == (16, 32, 16) and x.dtype == np.float32 and y.shape == (16, 5)
    assert np.array_equal(x, np.array(batches[0]["x"], dtype=np.float32))


def test_unknown_split_is_an_error(spark):
    with pytest.raises(ValueError, match="unknown split"):
        features.tensor_batches(spark, tables_dir("sf0.01"), split="val")
