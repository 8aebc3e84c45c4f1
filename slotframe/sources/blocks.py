"""Parallel reader for block files: per jet a padded constituent block (slots x
features, float64), a scalar vector and the file's two name vectors. Images stored in
the same files are never opened.

Files are read by path in the Python workers. A first small job reads only each
file's array shapes; files are then cut into row ranges of bounded size, so one large
file spreads over many tasks, and each task decodes its ranges into Arrow batches.

Formats: HDF5 (``.h5``, needs h5py on the workers) and NumPy ``.npz`` archives with
the same dataset names.
"""

from __future__ import annotations

import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Dataset names inside a block file.
BLOCK_DATASET = "jetConstituentList"
SCALAR_DATASET = "jets"
PARTICLE_NAMES = "particleFeatureNames"
JET_NAMES = "jetFeatureNames"

JET_SCHEMA = "archive string, source_file string, source_row int, block array<array<double>>, scalars array<double>"
NAMES_SCHEMA = "source_file string, particle_names array<string>, jet_names array<string>"


class BlockFile:
    """Read access to the datasets of one block file, local or on any file system
    pyarrow can open (the file is read through a seekable file object)."""

    def __init__(self, path: str):
        from slotframe.sources.fs import open_random_access

        self.path = path
        self._f = open_random_access(path)
        if path.lower().endswith(".npz"):
            self._kind = "npz"
            self._zip = zipfile.ZipFile(self._f)
        else:
            self._kind = "h5"
            try:
                import h5py
            except ImportError as e:
                self._f.close()
                raise ImportError(f"reading {path} needs h5py on the workers") from e
            self._h5 = h5py.File(self._f, "r")

    def _npy(self, name: str):
        return self._zip.open(name + ".npy")

    def shape(self, name: str) -> tuple:
        if self._kind == "h5":
            return tuple(self._h5[name].shape)
        with self._npy(name) as f:
            major, _ = np.lib.format.read_magic(f)
            read_header = (
                np.lib.format.read_array_header_1_0 if major == 1 else np.lib.format.read_array_header_2_0
            )
            shape, _, _ = read_header(f)
            return tuple(shape)

    def rows(self, name: str, start: int, stop: int) -> np.ndarray:
        """Rows [start, stop) of a dataset. For ``.npz`` members only those rows'
        bytes are read: the member's header gives shape and dtype, then the reader
        seeks to the first wanted row."""
        if self._kind == "h5":
            return np.asarray(self._h5[name][start:stop], dtype=np.float64)
        with self._npy(name) as f:
            major, _ = np.lib.format.read_magic(f)
            read_header = (
                np.lib.format.read_array_header_1_0 if major == 1 else np.lib.format.read_array_header_2_0
            )
            shape, fortran, dtype = read_header(f)
            if fortran or dtype.hasobject:
                return np.asarray(np.lib.format.read_array(self._npy(name), allow_pickle=False)[start:stop], np.float64)
            row = int(np.prod(shape[1:], dtype=np.int64)) * dtype.itemsize
            f.seek(f.tell() + start * row)
            data = f.read((stop - start) * row)
            arr = np.frombuffer(data, dtype=dtype).reshape((stop - start, *shape[1:]))
            return np.asarray(arr, dtype=np.float64)

    def names(self, name: str) -> list[str]:
        if self._kind == "h5":
            raw = self._h5[name][()]
        else:
            with self._npy(name) as f:
                raw = np.lib.format.read_array(f, allow_pickle=False)
        return [v.decode() if isinstance(v, bytes) else str(v) for v in raw]

    def close(self):
        if self._kind == "h5":
            self._h5.close()
        else:
            self._zip.close()
        self._f.close()


def _stem(path: str) -> str:
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[0]


def file_sizes(files: DataFrame) -> DataFrame:
    """``path, archive, n_jets`` from each file's dataset shape (no data read)."""

    def sizes(it):
        import pandas as pd

        for pdf in it:
            n = []
            for p in pdf["path"]:
                f = BlockFile(p)
                n.append(int(f.shape(SCALAR_DATASET)[0]))
                f.close()
            yield pd.DataFrame({"path": pdf["path"], "archive": pdf["archive"], "n_jets": n})

    return files.select("path", "archive").mapInPandas(sizes, "path string, archive string, n_jets long")


def _jet_batch(archive: str, stem: str, start: int, block: np.ndarray, scalars: np.ndarray) -> pa.RecordBatch:
    n, slots, feats = block.shape
    inner = pa.ListArray.from_arrays(
        pa.array(np.arange(0, n * slots * feats + 1, feats, dtype=np.int32)), pa.array(block.reshape(-1))
    )
    outer = pa.ListArray.from_arrays(pa.array(np.arange(0, n * slots + 1, slots, dtype=np.int32)), inner)
    width = scalars.shape[1]
    sc = pa.ListArray.from_arrays(
        pa.array(np.arange(0, n * width + 1, width, dtype=np.int32)), pa.array(scalars.reshape(-1))
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.array([archive] * n, pa.string()),
            pa.array([stem] * n, pa.string()),
            pa.array(np.arange(start, start + n, dtype=np.int32)),
            outer,
            sc,
        ],
        names=["archive", "source_file", "source_row", "block", "scalars"],
    )


def scan_blocks(files: DataFrame, rows_per_task: int = 4096, rows_per_batch: int = 256) -> DataFrame:
    """Jets of every file in ``files`` (``path, archive``): one row per jet with its
    padded block, scalar vector and provenance (file stem, zero-based row)."""
    sized = file_sizes(files)
    ranges = sized.where(F.col("n_jets") > 0).select(
        "path",
        "archive",
        "n_jets",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_jets") - 1, F.lit(rows_per_task).cast("long"))).alias("start"),
    )
    ranges = ranges.repartition(F.col("path"), F.col("start"))

    def decode(batches):
        for b in batches:
            for path, archive, n, start in zip(
                b.column("path").to_pylist(),
                b.column("archive").to_pylist(),
                b.column("n_jets").to_pylist(),
                b.column("start").to_pylist(),
            ):
                stop = min(n, start + rows_per_task)
                f = BlockFile(path)
                try:
                    for s in range(start, stop, rows_per_batch):
                        e = min(stop, s + rows_per_batch)
                        yield _jet_batch(archive, _stem(path), s, f.rows(BLOCK_DATASET, s, e), f.rows(SCALAR_DATASET, s, e))
                finally:
                    f.close()

    return ranges.mapInArrow(decode, JET_SCHEMA)


def scan_names(files: DataFrame) -> DataFrame:
    """The two name vectors of every file (one row per file)."""

    def read(it):
        import pandas as pd

        for pdf in it:
            rows = []
            for p in pdf["path"]:
                f = BlockFile(p)
                rows.append((_stem(p), f.names(PARTICLE_NAMES), f.names(JET_NAMES)))
                f.close()
            yield pd.DataFrame(rows, columns=["source_file", "particle_names", "jet_names"])

    return files.select("path").mapInPandas(read, NAMES_SCHEMA)


def write_npz_block(path: str, block: np.ndarray, scalars: np.ndarray, particle_names, jet_names) -> None:
    """Write one block file in the ``.npz`` form of the four datasets."""
    from slotframe.sources.fs import open_output

    with open_output(path) as out:
        np.savez(
            out,
            **{
                BLOCK_DATASET: np.asarray(block, dtype=np.float64),
                SCALAR_DATASET: np.asarray(scalars, dtype=np.float64),
                PARTICLE_NAMES: np.array([n.encode() for n in particle_names]),
                JET_NAMES: np.array([n.encode() for n in jet_names]),
            },
        )
