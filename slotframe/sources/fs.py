"""Small file-system helpers for the files a job writes itself (renaming the part files
of a finished write, removing the folders the write left empty). Paths may be local or
any URI pyarrow understands (hdfs://, s3://, gs://)."""

from __future__ import annotations

import posixpath
import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyarrow import fs as pafs

# Renames and deletes on a remote store are latency-bound metadata calls; this many run
# at once when a write leaves many files to name.
METADATA_THREADS = 32


def _resolve(path: str):
    if "://" in path and not path.startswith("file://"):
        return pafs.FileSystem.from_uri(path)
    local = path[len("file:"):] if path.startswith("file:") else path
    while local.startswith("//"):
        local = local[1:]
    return pafs.LocalFileSystem(), local


def uri_prefix(path: str, resolved: str) -> str:
    """The scheme and authority that resolving ``path`` stripped (``hdfs://nn:8020``,
    ``s3://``), so that listed paths can be handed back in the caller's form; empty for
    local paths."""
    if "://" not in path or path.startswith("file://"):
        return ""
    whole, tail = path.rstrip("/"), resolved.rstrip("/")
    if tail and whole.endswith(tail):
        return whole[: len(whole) - len(tail)]
    parts = urlsplit(path)
    return f"{parts.scheme}://{parts.netloc}" if resolved.startswith("/") else f"{parts.scheme}://"


def list_files(path: str, recursive: bool = True) -> list[tuple[str, int]]:
    """``(path, size)`` of the regular files under ``path``, each path in the same form
    (URI or local) as ``path``."""
    filesystem, p = _resolve(path)
    prefix = uri_prefix(path, p)
    infos = filesystem.get_file_info(pafs.FileSelector(p, recursive=recursive, allow_not_found=True))
    return [(prefix + i.path, i.size) for i in infos if i.type == pafs.FileType.File]


def move(src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, creating the target folder when needed."""
    filesystem, s = _resolve(src)
    _, d = _resolve(dst)
    parent = d.rsplit("/", 1)[0]
    if parent and parent != d:
        filesystem.create_dir(parent, recursive=True)
    filesystem.move(s, d)


def move_all(pairs) -> None:
    """Rename many ``(src, dst)`` files of one file system: each target folder is
    created once, then the renames run on a thread pool."""
    pairs = list(pairs)
    if not pairs:
        return
    filesystem, _ = _resolve(pairs[0][0])
    resolved = [(_resolve(s)[1], _resolve(d)[1]) for s, d in pairs]
    for parent in sorted({d.rsplit("/", 1)[0] for _, d in resolved if "/" in d}):
        filesystem.create_dir(parent, recursive=True)
    with ThreadPoolExecutor(METADATA_THREADS) as pool:
        list(pool.map(lambda sd: filesystem.move(*sd), resolved))


def remove_own_dirs(paths) -> None:
    """Remove many folders this run created, on a thread pool."""
    paths = sorted(set(paths))
    with ThreadPoolExecutor(METADATA_THREADS) as pool:
        list(pool.map(remove_own_dir, paths))


def remove_own_dir(path: str) -> None:
    """Remove a folder this run created (a staging or partition folder of its own)."""
    filesystem, p = _resolve(path)
    filesystem.delete_dir(p)


def exists(path: str) -> bool:
    filesystem, p = _resolve(path)
    return filesystem.get_file_info(p).type != pafs.FileType.NotFound


def write_text(path: str, text: str) -> None:
    """Writes a small file in one step: readers see the old text or the new one."""
    filesystem, p = _resolve(path)
    new = f"{p}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(new) as out:
        out.write(text.encode())
    filesystem.move(new, p)


def read_text(path: str) -> str | None:
    filesystem, p = _resolve(path)
    if filesystem.get_file_info(p).type == pafs.FileType.NotFound:
        return None
    with filesystem.open_input_stream(p, compression=None) as f:
        return f.read().decode()


def open_input(path: str):
    """A readable binary stream over ``path``."""
    filesystem, p = _resolve(path)
    return filesystem.open_input_stream(p, compression=None)


def open_random_access(path: str):
    """A seekable binary file over ``path`` (for formats that read out of order)."""
    filesystem, p = _resolve(path)
    return filesystem.open_input_file(p)


def open_output(path: str):
    filesystem, p = _resolve(path)
    return filesystem.open_output_stream(p, compression=None)


def write_stream(path: str, data) -> None:
    """Copy a readable binary stream to ``path``, creating its folder when needed."""
    filesystem, p = _resolve(path)
    filesystem.create_dir(posixpath.dirname(p), recursive=True)
    with filesystem.open_output_stream(p, compression=None) as out:
        shutil.copyfileobj(data, out)
