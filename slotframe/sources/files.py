"""Delivered files: the raw folder's listing (one row per file, with its bytes or its
path), checksum verification against a manifest, and tar.gz archive expansion.

A listing is what ``spark.read.format("binaryFile")`` returns, renamed to
``path, length, modification_time, content`` with ``path`` relative to the delivery
root; the catalogue jobs read only the path and size, so Spark never loads content.
"""

from __future__ import annotations

import io
import posixpath
import tarfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotframe.session import stored
from slotframe.sources import fs

# Block files of one archive: jetImage_<anything>_150p_<anything>.h5, case-sensitive.
BLOCK_NAME_PATTERN = r"^jetImage_.*_150p_.*\.h5$"



def block_files(listing: DataFrame, archive: str | None = None) -> DataFrame:
    """Block files of the listing: ``raw/<archive>/<name>`` with no deeper folder and a
    name matching the block pattern (so ``._`` copies, ``.part`` downloads,
    ``_``-prefixed temporaries and upper-case ``.H5`` are left out; empty files stay)."""
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    cond = (F.size(parts) == 3) & (F.get(parts, 0) == "raw") & name.rlike(BLOCK_NAME_PATTERN)
    if archive is not None:
        cond = cond & (F.get(parts, 1) == archive)
    return listing.where(cond).select(
        F.get(parts, 1).alias("archive"), "path", name.alias("file_name"), "length", "modification_time"
    )


def rank_files(files: DataFrame) -> DataFrame:
    """``rank``: the files of each archive numbered from 1 by name in code-point order,
    the order every downstream step concatenates them. One row per file, so the window
    runs over the listing, never over data rows."""
    w = Window.partitionBy("archive").orderBy("file_name", "path")
    return files.withColumn("rank", F.row_number().over(w).cast("int"))


def source_catalog(listing: DataFrame, archive: str) -> DataFrame:
    """One archive's block files in concatenation order; none found is an error."""
    files = rank_files(block_files(listing, archive))
    if files.limit(1).count() == 0:
        raise FileNotFoundError(f"no block files found for archive {archive!r}")
    return files.select("archive", "path", "file_name", "length", "rank")


def md5_by_path(listing: DataFrame, root: str, chunk: int = 1 << 20) -> DataFrame:
    """``path, actual_md5`` hashing each file at ``root/path`` in the Python workers in
    1 MiB chunks: for files larger than a single binary value may be. Files spread over
    tasks; each file is read by one task."""

    def digest(it):
        import hashlib

        from slotframe.sources.fs import open_input

        for pdf in it:
            out = []
            for p in pdf["path"]:
                h = hashlib.md5()
                with open_input(f"{root.rstrip('/')}/{p}") as f:
                    while True:
                        b = f.read(chunk)
                        if not b:
                            break
                        h.update(b)
                out.append(h.hexdigest())
            yield pd.DataFrame({"path": pdf["path"], "actual_md5": out})

    return listing.select("path").repartition(F.col("path")).mapInPandas(digest, "path string, actual_md5 string")


def stated_md5(md5="md5"):
    """A manifest's checksum in lower case, without white space around it."""
    return F.lower(F.regexp_replace(md5, r"^\s+|\s+$", ""))


def checksum_audit(listing: DataFrame, manifest: DataFrame, root: str | None = None) -> DataFrame:
    """Every manifest path marked ``ok``, ``corrupt`` or ``missing``. The MD5 is
    computed by Spark on the executors holding the bytes (or, with ``root``, streamed
    from the files by path); non-ok rows are the files still to fetch."""
    expected = manifest.select("path", stated_md5().alias("expected_md5"))
    if root is not None:
        actual = md5_by_path(listing, root)
    else:
        actual = listing.select("path", F.md5("content").alias("actual_md5"))
    joined = expected.join(actual, "path", "left")
    return joined.select(
        "path",
        "expected_md5",
        "actual_md5",
        F.when(F.col("actual_md5").isNull(), F.lit("missing"))
        .when(F.col("actual_md5") == F.col("expected_md5"), F.lit("ok"))
        .otherwise(F.lit("corrupt"))
        .alias("status"),
    )


# -- archives -----------------------------------------------------------------------

MEMBER_SCHEMA = (
    "archive_path string, member_index int, name string, type string, size bigint, "
    "link_target string, refused boolean, readable boolean"
)

_DEST = "/dest"


def _inside(path: str) -> bool:
    return path == _DEST or path.startswith(_DEST + "/")


def member_type(m: tarfile.TarInfo) -> str:
    if m.isreg():
        return "file"
    if m.isdir():
        return "dir"
    if m.issym():
        return "symlink"
    if m.islnk():
        return "hardlink"
    if m.isfifo():
        return "fifo"
    return "other"


def member_refused(m: tarfile.TarInfo) -> bool:
    """Data-only extraction rules: the name (leading '/' removed) must stay inside the
    destination; a link's target must be relative and, resolved from the member's
    folder, stay inside too; FIFOs and devices are refused."""
    name = m.name.lstrip("/")
    target = posixpath.normpath(posixpath.join(_DEST, name))
    if not _inside(target):
        return True
    if m.issym() or m.islnk():
        link = m.linkname
        if link.startswith("/"):
            return True
        resolved = posixpath.normpath(posixpath.join(posixpath.dirname(target), link))
        if not _inside(resolved):
            return True
    if m.isfifo() or m.ischr() or m.isblk() or m.isdev():
        return True
    return False


def _open_tar(path: str, content: bytes | None, root: str | None):
    """A tar reader over the archive's bytes, or a streaming reader over the file at
    ``root/path`` (for archives too large to hold as one value)."""
    if content is None and root is not None:
        from slotframe.sources.fs import open_input

        return tarfile.open(fileobj=open_input(f"{root.rstrip('/')}/{path}"), mode="r|gz")
    return tarfile.open(fileobj=io.BytesIO(content or b""), mode="r:gz")


def _members(path: str, content: bytes | None, strict: bool, root: str | None = None):
    rows = []
    try:
        with _open_tar(path, content, root) as tar:
            for i, m in enumerate(tar):
                rows.append(
                    (
                        path,
                        i,
                        m.name,
                        member_type(m),
                        int(m.size),
                        m.linkname if (m.issym() or m.islnk()) else None,
                        member_refused(m),
                        True,
                    )
                )
    except (tarfile.TarError, OSError, EOFError, zlib.error) as e:
        if strict:
            raise RuntimeError(f"cannot read archive {path}: {e}") from e
        return [(path, None, None, None, None, None, None, False)]
    # An archive without members is readable all the same.
    return rows or ([] if strict else [(path, None, None, None, None, None, None, True)])


def archive_members(listing: DataFrame, strict: bool = True, root: str | None = None) -> DataFrame:
    """One row per member of every ``.tar.gz`` row, in stored order, with its type,
    size, link target and whether safe extraction refuses it. Each archive is read by
    one task (gzip streams do not split); archives spread over tasks. With ``strict``
    an unreadable archive fails the job naming it; otherwise it yields one row with
    ``readable`` false, and an archive without members one row without a name. Without a ``content`` column, archives are streamed from
    ``root/path`` instead, so their size is not bounded by one value."""
    tars = listing.where(F.col("path").endswith(".tar.gz"))
    if "content" in tars.columns:
        archives = tars.select("path", "content")  # the bytes stay where they are
    else:
        archives = tars.select("path", F.lit(None).cast("binary").alias("content")).repartition("path")

    def expand(it):
        cols = ["archive_path", "member_index", "name", "type", "size", "link_target", "refused", "readable"]
        for pdf in it:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                out.extend(_members(path, content, strict, root))
            yield pd.DataFrame(out, columns=cols).astype({"member_index": "Int32", "size": "Int64"})

    return archives.mapInPandas(expand, MEMBER_SCHEMA)


def extract_members(listing: DataFrame, dest_root: str) -> DataFrame:
    """Extract the files of every archive under ``<dest_root>/<archive stem>/``, on any file
    system, without members that must be refused. A link is written as a copy of the file it
    names. Returns one row per written member with its path."""
    archives = listing.where(F.col("path").endswith(".tar.gz")).select("path", "content")
    root = dest_root.rstrip("/")

    def extract(it):
        for pdf in it:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                dest = f"{root}/{posixpath.basename(path)[: -len('.tar.gz')]}"
                with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                    for member in tar.getmembers():
                        if member_refused(member) or member.isdir():
                            continue
                        written = f"{dest}/{posixpath.normpath(member.name.lstrip('/'))}"
                        try:
                            data = tar.extractfile(member)
                        except KeyError:
                            data = None
                        if data is None:  # a link to a folder, or to a file that the archive lacks
                            continue
                        fs.write_stream(written, data)
                        out.append((path, member.name, written))
            yield pd.DataFrame(out, columns=["archive_path", "name", "written_path"])

    return archives.mapInPandas(extract, "archive_path string, name string, written_path string")


def fetch_plan(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """For each delivery archive: ``unpacked`` when every safe ``.h5`` member already
    sits in the listing under ``raw/``, else ``unpack`` when its checksum verifies,
    else ``fetch``. Unreadable archives are never ``unpacked``."""
    tar_listed = listing.where(F.col("path").endswith(".tar.gz"))
    tar_manifest = manifest.where(F.col("path").endswith(".tar.gz"))
    paths = tar_listed.select("path").unionByName(tar_manifest.select("path")).distinct()
    md5 = tar_listed.select("path", F.md5("content").alias("_actual"))
    expected = tar_manifest.select("path", stated_md5().alias("_expected")).dropDuplicates(["path"])
    members = stored(archive_members(tar_listed, strict=False), "archive-members")  # used twice, read once
    safe_h5 = members.where(
        F.col("readable")
        & (F.col("type") == "file")
        & F.col("name").endswith(".h5")
    ).select(
        "archive_path",
        F.regexp_replace("name", "^/+", "").alias("_name"),
    ).where(~F.array_contains(F.split("_name", "/"), ".."))
    present = listing.select(F.col("path").alias("_listed_path"))
    missing = (
        safe_h5.join(
            present, F.concat(F.lit("raw/"), F.col("_name")) == F.col("_listed_path"), "left_anti"
        )
        .groupBy("archive_path")
        .agg(F.count(F.lit(1)).alias("_missing"))
    )
    readable = members.groupBy("archive_path").agg(F.min(F.col("readable").cast("int")).alias("_readable"))
    j = (
        paths.join(tar_listed.select("path", F.lit(True).alias("listed")), "path", "left")
        .join(md5, "path", "left")
        .join(expected, "path", "left")
        .join(missing.withColumnRenamed("archive_path", "path"), "path", "left")
        .join(readable.withColumnRenamed("archive_path", "path"), "path", "left")
    )
    listed = F.coalesce(F.col("listed"), F.lit(False))
    verified = listed & F.coalesce(F.col("_actual") == F.col("_expected"), F.lit(False))
    unpacked = listed & (F.coalesce(F.col("_readable"), F.lit(0)) == 1) & (F.coalesce(F.col("_missing"), F.lit(0)) == 0)
    return j.select(
        "path",
        listed.alias("listed"),
        verified.alias("verified"),
        F.when(unpacked, F.lit("unpacked")).when(verified, F.lit("unpack")).otherwise(F.lit("fetch")).alias("status"),
    )
