"""File-system helpers: listed paths keep the caller's form; batched renames."""

import os

import pytest

from slotframe.sources import fs


@pytest.mark.parametrize(
    "path,resolved,prefix",
    [
        ("hdfs://nn:8020/data/out", "/data/out", "hdfs://nn:8020"),
        ("hdfs://nn:8020/data/out/", "/data/out", "hdfs://nn:8020"),
        ("s3://bucket/data/out", "bucket/data/out", "s3://"),
        ("gs://bucket/x", "bucket/x", "gs://"),
        ("/local/dir", "/local/dir", ""),
        ("file:///local/dir", "/local/dir", ""),
    ],
)
def test_uri_prefix_restores_what_resolving_stripped(path, resolved, prefix):
    assert fs.uri_prefix(path, resolved) == prefix
    assert (prefix + resolved).rstrip("/") == path.rstrip("/") or path.startswith("file://")


def test_list_files_keeps_local_paths(tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.parquet").write_bytes(b"12")
    assert fs.list_files(str(tmp_path)) == [(str(tmp_path / "a" / "x.parquet"), 2)]


def test_move_all_renames_every_file_into_new_folders(tmp_path):
    pairs = []
    for i in range(100):
        d = tmp_path / f"part={i}"
        d.mkdir()
        (d / "data.parquet").write_bytes(bytes([i]))
        pairs.append((str(d / "data.parquet"), str(tmp_path / "out" / f"s-{i:05d}.parquet")))
    fs.move_all(pairs)
    fs.remove_own_dirs(os.path.dirname(s) for s, _ in pairs)
    assert sorted(os.listdir(tmp_path)) == ["out"]
    assert [(tmp_path / "out" / f"s-{i:05d}.parquet").read_bytes() for i in range(100)] == [bytes([i]) for i in range(100)]
    fs.move_all([])
