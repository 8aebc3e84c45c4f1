"""Model inputs as array files: complete, without doubles, and replaced as a whole."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotframe.plans import features
from slotframe.session import checkpoint_dir
from slotframe.sources import fs
from slotframe.sources.tensors import TensorWriter, read_tensor_files, tensor_files, write_tensor_files

SCHEMA = "split string, position long, x array<array<float>>, y array<float>"


def rows(split, n, shift=0.0):
    return [(split, i, [[i + shift, 1.0], [0.5, 0.0]], [float(i % 2), 0.0, 1.0]) for i in range(n)]


def held(spark, root):
    return {(r.split, r.file, r.row): (r.x, r.y) for r in read_tensor_files(spark, root).collect()}


def test_files_hold_every_row_once_and_in_order(spark, tmp_path):
    root = str(tmp_path / "store")
    given = rows("train", 25) + rows("test", 10)
    write_tensor_files(spark.createDataFrame(given, SCHEMA).repartition(5), root, rows_per_file=10)
    assert held(spark, root) == {(s, p // 10, p % 10): (x, y) for s, p, x, y in given}
    files = tensor_files(root)
    assert [f[:2] for f in files] == [("test", 0), ("train", 0), ("train", 1), ("train", 2)]
    x, y = np.load(files[-1][2]), np.load(files[-1][3])
    assert (x.dtype, x.shape, y.dtype, y.shape) == (np.float32, (5, 2, 2), np.float32, (5, 3))


def test_a_new_run_replaces_all_files_and_a_failed_one_none(spark, tmp_path):
    root = str(tmp_path / "store")
    write_tensor_files(spark.createDataFrame(rows("train", 25), SCHEMA), root, rows_per_file=10)
    first = held(spark, root)
    broken = spark.createDataFrame(rows("train", 30, 1.0), SCHEMA).withColumn("y", F.when(F.col("position") < 29, F.col("y")).otherwise(F.raise_error("made to fail")))
    with pytest.raises(Exception, match="made to fail"):
        write_tensor_files(broken, root, rows_per_file=10)
    assert held(spark, root) == first
    for _ in range(2):
        write_tensor_files(spark.createDataFrame(rows("train", 7, 2.0), SCHEMA), root, rows_per_file=10)
        assert held(spark, root) == {("train", 0, p): (x, y) for _, p, x, y in rows("train", 7, 2.0)}
        assert len(list((tmp_path / "store").rglob("*.npy"))) == 2


def test_a_task_that_ran_twice_leaves_one_file(tmp_path):
    writer = TensorWriter(str(tmp_path))
    names = ("split", "file", "x", "y")
    batch = pa.RecordBatch.from_arrays([pa.array(["train"] * 3), pa.array([0, 0, 1]), pa.array([[[1.0]]] * 3), pa.array([[1.0]] * 3)], names)
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch])), None])
    assert sorted(p.name for p in tmp_path.rglob("*") if p.is_file()) == ["x-00000.npy", "x-00001.npy", "y-00000.npy", "y-00001.npy"]


def test_the_record_is_written_as_prepared(spark, sf001):
    got = features.write_tensor_shards(spark, sf001, rows_per_file=40).select("split", (F.col("file") * 40 + F.col("row")).alias("position"), "x", "y")
    expected = features.positioned(features.prepare_features(spark, sf001)).select("split", "position", "x", "y")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_batches_are_stored_as_arrays(spark, sf001):
    stores = lambda: {path.rsplit("/", 1)[0] for path, _ in fs.list_files(checkpoint_dir(spark)) if "/npy-batches-" in path and path.endswith(".parquet")}
    before = stores()
    batches = {r.batch: r for r in features.tensor_batches(spark, sf001, batch_size=50).collect()}
    (new,) = stores() - before
    for r in spark.read.parquet(new).collect():
        x, y = (np.load(pa.BufferReader(b)) for b in (r.x_npy, r.y_npy))
        assert x.tolist() == batches[r.batch].x and y.tolist() == batches[r.batch].y
        assert x.shape == (batches[r.batch].rows, 32, 16)
