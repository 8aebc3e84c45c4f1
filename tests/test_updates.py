"""Features that follow a changing record equal those prepared from nothing."""

import pytest

from slotframe.plans.updates import file_versions, read_store


def stored_rows(spark, store):
    return {(r.shard_file, r.shard_row): (r.split, r.x, r.y) for r in read_store(spark, store).collect()}


def test_files_have_versions_without_being_read(spark, tmp_path):
    for name in ("train-0.parquet", "test-0.parquet"):
        (tmp_path / name).write_bytes(b"not a table")
    first = {r.shard_file: r.version for r in file_versions(spark, str(tmp_path)).collect()}
    (tmp_path / "test-0.parquet").write_bytes(b"another table")
    second = {r.shard_file: r.version for r in file_versions(spark, str(tmp_path)).collect()}
    assert first.keys() == {"train-0.parquet", "test-0.parquet"}
    assert first["train-0.parquet"] == second["train-0.parquet"] and first["test-0.parquet"] != second["test-0.parquet"]
