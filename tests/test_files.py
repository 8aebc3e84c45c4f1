"""Listing, checksums and archives of the delivery folder."""

import datetime as dt
import hashlib
import io
import os
import posixpath
import tarfile

import pytest

from slotframe.plans import files as jobs
from slotframe.session import checkpoint_dir
from slotframe.sources import files as fl
from slotframe.sources import fs

LISTING = "path string, archive string, length bigint, modification_time timestamp, content binary"
T0 = dt.datetime(2025, 1, 1)


def entry(path, content=b"x"):
    archive = path.split("/")[1] if path.startswith("raw/") else "train"
    return (path, archive, len(content), T0, bytearray(content))


def tar_bytes(members):
    """A gzip tar built for the test; ``members`` are (TarInfo, bytes or None)."""
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for info, data in members:
            if data is not None:
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
            else:
                tar.addfile(info)
    return buf.getvalue()


def member(name, kind=tarfile.REGTYPE, link=""):
    info = tarfile.TarInfo(name)
    info.type = kind
    info.linkname = link
    return info


def test_catalog_matches_block_names_only_and_ranks_in_code_point_order(spark):
    rows = [entry(p) for p in [
        "raw/train/jetImage_2_150p_0_5.h5", "raw/train/jetImage_10_150p_0_5.h5", "raw/train/._jetImage_3_150p_0_1.h5",
        "raw/train/jetImage_4_150p_0_1.h5.part", "raw/train/_tmp_jetImage_5_150p_0_1.h5", "raw/val/jetImage_6_150p_0_1.H5",
        "raw/train/sub/jetImage_7_150p_0_1.h5", "raw/train/notes.txt",
    ]] + [entry("raw/train/jetImage_1_150p_0_0.h5", b"")]
    listing = spark.createDataFrame(rows, LISTING)
    out = fl.source_catalog(listing, "train").orderBy("rank").collect()
    assert [r["file_name"] for r in out] == [
        "jetImage_10_150p_0_5.h5", "jetImage_1_150p_0_0.h5", "jetImage_2_150p_0_5.h5",
    ]
    with pytest.raises(FileNotFoundError, match="val"):
        fl.source_catalog(listing, "val")


def test_checksums_mark_ok_corrupt_and_missing(spark):
    good, bad = b"payload", b"payloae"
    listing = spark.createDataFrame([entry("raw/train/a.h5", good), entry("raw/train/b.h5", bad), entry("raw/train/e.h5", b"")], LISTING)
    manifest = spark.createDataFrame(
        [("raw/train/a.h5", " " + hashlib.md5(good).hexdigest().upper()), ("raw/train/b.h5", hashlib.md5(good).hexdigest()),
         ("raw/train/c.h5", hashlib.md5(good).hexdigest()), ("raw/train/e.h5", "0" * 32)],
        "path string, md5 string",
    )
    status = {r["path"]: r["status"] for r in fl.checksum_audit(listing, manifest).collect()}
    assert status == {"raw/train/a.h5": "ok", "raw/train/b.h5": "corrupt", "raw/train/c.h5": "missing", "raw/train/e.h5": "corrupt"}


def unsafe_archive():
    # Made-up archive for the test, holding members a safe extraction must refuse.
    return tar_bytes([
        (member("jetImage_0_150p_0_1.h5"), b"block"),
        (member("../escape.h5"), b"x"),
        (member("/abs/jetImage_1_150p_0_1.h5"), b"y"),
        (member("link_out", tarfile.SYMTYPE, "../../etc"), None),
        (member("link_abs", tarfile.SYMTYPE, "/etc/passwd"), None),
        (member("link_ok", tarfile.SYMTYPE, "jetImage_0_150p_0_1.h5"), None),
        (member("pipe", tarfile.FIFOTYPE), None),
        (member("folder", tarfile.DIRTYPE), None),
    ])


def test_members_are_listed_in_order_with_refusals(spark):
    listing = spark.createDataFrame([entry("downloads/d_train.tar.gz", unsafe_archive())], LISTING)
    out = fl.archive_members(listing).orderBy("member_index").collect()
    assert [(r["name"], r["type"], r["refused"]) for r in out] == [
        ("jetImage_0_150p_0_1.h5", "file", False),
        ("../escape.h5", "file", True),
        ("/abs/jetImage_1_150p_0_1.h5", "file", False),
        ("link_out", "symlink", True),
        ("link_abs", "symlink", True),
        ("link_ok", "symlink", False),
        ("pipe", "fifo", True),
        ("folder", "dir", False),
    ]
    assert out[0]["link_target"] is None and out[5]["link_target"] == "jetImage_0_150p_0_1.h5"


def test_unreadable_archive_fails_naming_it(spark):
    listing = spark.createDataFrame([entry("downloads/broken.tar.gz", b"not a tar")], LISTING)
    with pytest.raises(Exception, match="broken.tar.gz"):
        fl.archive_members(listing).collect()


def test_extraction_writes_only_safe_members(spark, tmp_path):
    listing = spark.createDataFrame([entry("downloads/d_train.tar.gz", unsafe_archive())], LISTING)
    written = {r["name"] for r in fl.extract_members(listing, f"file://{tmp_path}").collect()}
    assert written == {"jetImage_0_150p_0_1.h5", "/abs/jetImage_1_150p_0_1.h5", "link_ok"}
    assert (tmp_path / "d_train" / "link_ok").read_bytes() == b"block"
    assert os.path.exists(tmp_path / "d_train" / "jetImage_0_150p_0_1.h5")
    assert not os.path.exists(tmp_path / "escape.h5")


def test_fetch_plan(spark):
    arch = tar_bytes([(member("train/jetImage_0_150p_0_1.h5"), b"block"), (member("../x.h5"), b"x")])
    other = tar_bytes([(member("train/jetImage_9_150p_0_1.h5"), b"z")])
    listing = spark.createDataFrame(
        [entry("downloads/a.tar.gz", arch), entry("raw/train/jetImage_0_150p_0_1.h5", b"block"),
         entry("downloads/b.tar.gz", other),
         entry("downloads/c.tar.gz", b"garbage")],
        LISTING,
    )
    manifest = spark.createDataFrame(
        [("downloads/b.tar.gz", hashlib.md5(other).hexdigest()),
         ("downloads/c.tar.gz", hashlib.md5(b"garbage").hexdigest()),
         ("downloads/d.tar.gz", "0" * 32)],
        "path string, md5 string",
    )
    plan = {r["path"]: (r["listed"], r["verified"], r["status"]) for r in fl.fetch_plan(listing, manifest).collect()}
    assert plan["downloads/a.tar.gz"] == (True, False, "unpacked")
    assert plan["downloads/c.tar.gz"] == (True, True, "unpack")
    assert plan["downloads/d.tar.gz"] == (False, False, "fetch")
    assert plan["downloads/b.tar.gz"] == (True, True, "unpack")


def test_large_files_are_hashed_and_expanded_by_path(spark, tmp_path):
    root = tmp_path / "delivery"
    (root / "downloads").mkdir(parents=True)
    arch = unsafe_archive()
    (root / "downloads" / "d_train.tar.gz").write_bytes(arch)
    listing = spark.createDataFrame([("downloads/d_train.tar.gz",)], "path string")
    manifest = spark.createDataFrame([("downloads/d_train.tar.gz", hashlib.md5(arch).hexdigest())], "path string, md5 string")
    assert [r["status"] for r in fl.checksum_audit(listing, manifest, root=str(root)).collect()] == ["ok"]
    members = fl.archive_members(listing, root=str(root)).orderBy("member_index").collect()
    assert [r["refused"] for r in members] == [False, True, False, True, True, False, True, False]


def test_block_files_are_read_in_row_ranges(spark, tmp_path):
    import numpy as np

    from slotframe.sources.blocks import scan_blocks, scan_names, write_npz_block

    rng = np.random.default_rng(0)
    block = rng.normal(size=(10, 150, 16))
    scalars = rng.normal(size=(10, 59))
    names = [f"f{i}" for i in range(17)]
    jets = [f"j{i}" for i in range(59)]
    path = str(tmp_path / "jetImage_0_150p_0_10.npz")
    write_npz_block(path, block, scalars, names, jets)
    files = spark.createDataFrame([(path, "train")], "path string, archive string")
    out = sorted(scan_blocks(files, rows_per_task=3, rows_per_batch=2).collect(), key=lambda r: r["source_row"])
    assert [r["source_row"] for r in out] == list(range(10))
    assert np.array_equal(np.array([r["block"] for r in out]), block)
    assert np.array_equal(np.array([r["scalars"] for r in out]), scalars)
    (n,) = scan_names(files).collect()
    assert n["source_file"] == "jetImage_0_150p_0_10" and n["particle_names"] == names and n["jet_names"] == jets


def test_the_archive_job_extracts_what_it_need_not_refuse(spark, sf001):
    before = {path for path, _ in fs.list_files(checkpoint_dir(spark))}
    members = jobs.archive_members(spark, sf001).collect()
    written = {path: size for path, size in fs.list_files(checkpoint_dir(spark)) if path not in before and "/extracted-" in path and "/extracted-members-" not in path}
    safe = {(posixpath.basename(r.archive_path)[:-7], posixpath.normpath(r.name.lstrip("/"))): r.size for r in members if not r.refused and r.type == "file"}
    found = {tuple(path.split("/extracted-")[1].split("/", 2)[1:]): size for path, size in written.items()}
    assert safe and safe.items() <= found.items()
