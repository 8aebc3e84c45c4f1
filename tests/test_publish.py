"""Writing, rewriting and reading back the published shards."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotframe.functions.record import split_of
from slotframe.plans import publish
from tests.conftest import tables_dir


def test_rewrite_replaces_only_its_split_and_refuses_empty_input(spark, tmp_path):
    root = str(tmp_path / "out")
    record = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "record_jets.parquet"))
    publish.write_as_published(record, root)
    # A stale shard from an earlier, larger write of the split.
    stale = os.path.join(root, "validation", "validation-00007-of-00009.parquet")
    pq.write_table(pq.read_table(glob.glob(os.path.join(root, "validation", "*.parquet"))[0]), stale)
    before = {os.path.basename(p): os.path.getmtime(p) for p in glob.glob(os.path.join(root, "t*", "*.parquet"))}
    listing = publish.rewrite_split(spark, record, root, "validation").collect()
    names = {r["shard_file"] for r in listing}
    assert "validation-00007-of-00009.parquet" not in names
    after = {os.path.basename(p): os.path.getmtime(p) for p in glob.glob(os.path.join(root, "t*", "*.parquet"))}
    assert before == after
    kept = set(glob.glob(os.path.join(root, "validation", "*.parquet")))
    with pytest.raises(ValueError, match="empty"):
        publish.rewrite_split(spark, record.where(F.lit(False)), root, "validation")
    assert set(glob.glob(os.path.join(root, "validation", "*.parquet"))) == kept


def test_split_scan_orders_rows_and_rejects_unknown_splits(spark):
    out = publish.split_scan(spark, tables_dir("sf0.01"), "train").collect()
    positions = sorted(r["position"] for r in out)
    assert positions == list(range(len(out)))
    ordered = sorted(out, key=lambda r: r["position"])
    keys = [(int(r["shard_file"].split("-")[1]), r["shard_row"]) for r in ordered]
    assert keys == sorted(keys)
    for bad in ("nosuchsplit", "val"):
        with pytest.raises(ValueError):
            publish.split_scan(spark, tables_dir("sf0.01"), bad)


def test_rows_stored_twice_are_written_and_read_twice(spark, tmp_path):
    from slotframe.sources.record import read_shards

    root = str(tmp_path / "out")
    record = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "record_jets.parquet"))
    assert record.count() > record.select("shard_file", "shard_row").distinct().count()
    publish.write_as_published(record, root)
    values = [c for c in record.columns if c != "shard_row"]
    back = read_shards(spark, root)
    assert back.select(values).exceptAll(record.select(values)).isEmpty() and back.count() == record.count()
