"""Model inputs as ``.npy`` files: a Spark data source that writes them, and their reader.

Tasks write under names of their own. Only when all have finished does the commit give the
files of the tasks that count their final names, so a task that ran twice or was given up
leaves nothing behind.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from slotframe.sources import fs

ARRAYS = ("x", "y")
FORMAT = "tensor_files"


def npy(lists: pa.ListArray) -> bytes:
    """Nested lists of equal lengths as one float32 ``.npy`` array, reshaped from their buffer."""
    sizes = [len(lists)]
    while pa.types.is_list(lists.type):
        lists = lists.flatten()
        sizes.append(len(lists))
    shape = [sizes[0], *(n // max(1, outer) for outer, n in zip(sizes, sizes[1:]))]
    buf = io.BytesIO()
    np.save(buf, lists.to_numpy(zero_copy_only=False).astype(np.float32).reshape(shape), allow_pickle=False)
    return buf.getvalue()


def _whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Table]]:
    """Rows sorted by ``split`` and ``file`` -> the rows of one file at a time."""
    of, parts = None, []
    for batch in batches:
        names = list(zip(batch["split"].to_pylist(), batch["file"].to_pylist()))
        starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(names)]):
            if names[start] != of and parts:
                yield *of, pa.Table.from_batches(parts)
                parts = []
            of = names[start]
            parts.append(batch.slice(start, end - start))
    if parts:
        yield *of, pa.Table.from_batches(parts)


@dataclass
class Written(WriterCommitMessage):
    """The files of one finished task: where they are, and where they belong."""

    moves: list[tuple[str, str]]


class TensorWriter(DataSourceArrowWriter):
    """Writes rows ``split, file, x, y`` as ``<path>/<split>/<x or y>-<file>.npy``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.staging = f"{self.path}/_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        attempt, moves = uuid.uuid4().hex, []
        for split, number, rows in _whole_files(iterator):
            for array in ARRAYS:
                name = f"{split}/{array}-{number:05d}.npy"
                moves.append((f"{self.staging}/{attempt}/{name}", f"{self.path}/{name}"))
                fs.write_stream(moves[-1][0], io.BytesIO(npy(rows[array].combine_chunks())))
        return Written(moves)

    def commit(self, messages: list[Written | None]) -> None:
        moves = [move for message in messages if message for move in message.moves]
        if moves:
            fs.move_all(moves)
            fs.remove_own_dir(self.staging)

    def abort(self, messages: list[Written | None]) -> None:
        if fs.exists(self.staging):
            fs.remove_own_dir(self.staging)


class TensorFiles(DataSource):
    """``df.write.format("tensor_files").save(path)`` for rows sorted by split and file, each
    file's rows in one partition."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> TensorWriter:
        return TensorWriter(self.options["path"])


def _empty(spark: SparkSession, path: str) -> None:
    """Lets Spark's overwrite replace what an earlier run left in one of the two folders."""
    spark.createDataFrame([], "value string").write.mode("overwrite").text(path)


def write_tensor_files(rows: DataFrame, root: str, rows_per_file: int = 10_000) -> None:
    """Writes ``rows`` (``split, position, x, y``; positions from 0 in each split) under
    ``root``, replacing what an earlier run wrote there.

    The files of a run go into one of two folders, ``a`` and ``b``, whichever isn't in use.
    ``_current`` names the folder to read; it is switched in one step when all files are
    there, and the other folder is emptied after that. So a reader sees all files of a run
    or none, and a run that fails changes nothing for it. File i of a split holds its
    positions from i * rows_per_file on.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    spark.dataSource.register(TensorFiles)
    before = fs.read_text(f"{root}/_current")
    new = "b" if before == "a" else "a"
    _empty(spark, f"{root}/{new}")
    numbered = rows.withColumn("file", F.floor(F.col("position") / rows_per_file).cast("int"))
    dealt = numbered.repartition("split", "file").sortWithinPartitions("split", "file", "position")
    dealt.select("split", "file", "x", "y").write.format(FORMAT).mode("append").save(f"{root}/{new}")
    fs.write_text(f"{root}/_current", new)
    if before:
        _empty(spark, f"{root}/{before}")


def tensor_files(root: str) -> list[tuple[str, int, str, str]]:
    """``(split, file, x path, y path)`` of the files in use under ``root``."""
    root = root.rstrip("/")
    current = fs.read_text(f"{root}/_current")
    if current is None:
        raise FileNotFoundError(f"no tensor files have been written under {root}")
    paths = {tuple(p.rsplit("/", 2)[1:]): p for p, _ in fs.list_files(f"{root}/{current}") if p.endswith(".npy")}
    return [(split, int(name[2:-4]), x, paths[split, "y" + name[1:]]) for (split, name), x in sorted(paths.items()) if name.startswith("x-")]


def read_tensor_files(spark: SparkSession, root: str) -> DataFrame:
    """``split, file, row, x, y`` from the files in use under ``root``, one task a file."""
    schema = "split string, file int, row int, x array<array<float>>, y array<float>"
    files = tensor_files(root)
    if not files:
        return spark.createDataFrame([], schema)

    def load(path: str) -> np.ndarray:
        with fs.open_input(path) as file:
            return np.load(io.BytesIO(file.read()), allow_pickle=False)

    def loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split, number, x_path, y_path in zip(*(column.to_pylist() for column in batch.columns)):
                x, y = load(x_path), load(y_path)
                n, k, features = x.shape
                slots = pa.ListArray.from_arrays(np.arange(0, n * k + 1, dtype=np.int32) * features, pa.array(x.reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([split] * n), pa.array(np.full(n, number, np.int32)), pa.array(np.arange(n, dtype=np.int32)),
                     pa.ListArray.from_arrays(np.arange(0, n + 1, dtype=np.int32) * k, slots),
                     pa.ListArray.from_arrays(np.arange(0, n + 1, dtype=np.int32) * y.shape[1], pa.array(y.reshape(-1)))],
                    names=["split", "file", "row", "x", "y"],
                )

    listing = spark.createDataFrame(files, "split string, file int, x_path string, y_path string").repartition(len(files), "x_path")
    return listing.mapInArrow(loaded, schema)
