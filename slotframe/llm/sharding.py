"""A uniform shuffle of a stored table into shards of exact size, drawing beforehand how
many rows every part of the input sends to every part of the output."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotframe.session import read_table, stored

# Rows in one part of the input, whose order a task permutes, and of the output, which a
# task sorts.
SOURCE_ROWS = 1 << 20
TARGET_ROWS = 1 << 15
_NUMPY_LIMIT = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls from an urn are good. numpy draws below 10**9; beyond,
    the distribution is laid out around its mode and inverted."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    spread = int(12 * np.sqrt(draws * (good / (good + bad)) * (bad / (good + bad)))) + 50
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    p = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[np.searchsorted(p, rng.random() * p[-1])])


def draw_rows(rng: np.random.Generator, room: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` rows go to each target when ``room[t]`` places are free in
    target ``t`` and every place is as likely (multivariate hypergeometric)."""
    total = int(room.sum())
    if total < _NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(room, draws, method="marginals")
    if len(room) == 1:
        return np.array([draws])
    half = len(room) // 2
    left = hypergeometric(rng, int(room[:half].sum()), int(room[half:].sum()), draws)
    return np.concatenate([draw_rows(rng, room[:half], left), draw_rows(rng, room[half:], draws - left)])


def matrix_row(i: int, upto: np.ndarray, target_sizes: np.ndarray, seed: int) -> np.ndarray:
    """Row ``i`` of the communication matrix: how many rows source ``i`` sends to each
    target. ``upto`` holds the sizes of the sources summed up, from 0. Rows of the matrix
    sum to the source sizes and columns to the target sizes.

    The matrix is never held: the sources are halved again and again, and each half's
    share of every target is drawn with a seed of its own, so every task finds the same
    numbers on the way to its own source.
    """
    low, high, room = 0, len(upto) - 1, target_sizes
    while high - low > 1:
        mid = (low + high) // 2
        left = draw_rows(np.random.default_rng([seed, low, high]), room, int(upto[mid] - upto[low]))
        low, high, room = (low, mid, left) if i < mid else (mid, high, room - left)
    return room


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` packed in one column beside the file and place they are stored at."""
    return rows.select("row", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))


def _sources(placed: DataFrame) -> tuple[list[tuple[int, int]], np.ndarray, bool]:
    """The parts of the input, their sizes, and whether they have all places of their
    files (not so when rows were filtered). There is one entry for each file or million
    rows, fewer than the files that Spark's driver lists to read the table."""
    block = F.floor(F.col("place") / SOURCE_ROWS).alias("block")
    found = placed.groupBy("file", block).agg(F.count("*").alias("n"), F.max("place").alias("last")).toArrow().sort_by(
        [("file", "ascending"), ("block", "ascending")]
    )
    n = found["n"].to_numpy().astype(np.int64)
    whole = bool(np.all(found["last"].to_numpy() + 1 == found["block"].to_numpy() * SOURCE_ROWS + n))
    return list(zip(found["file"].to_pylist(), found["block"].to_pylist())), n, whole


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``, sizes at most one apart) and ``slot``
    (0, 1, ... in each shard), every order of the rows being as likely.

    Three steps: it is drawn how many rows each part of the input sends to each part of
    the output; every part of the input deals its rows out in random order; after the
    exchange every part of the output is put in random order. Parts have a bounded number
    of rows, so shards may be of any size.

    Rows are known by the file and place they are stored at, so a lost task deals them the
    same way again, and equal rows are dealt apart. A table that isn't read straight from
    Parquet files is first written to the shared folder. Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    packed = rows.select(F.struct(*rows.columns).alias("row"))
    try:
        placed = _placed(packed)
        sources, sizes, whole = _sources(placed)
    except AnalysisException:
        whole = False
    if not whole:
        placed = _placed(stored(packed, "rows-to-shuffle"))
        sources, sizes, _ = _sources(placed)

    total = int(sizes.sum())
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    targets = [(s, at, min(TARGET_ROWS, n - at)) for s, n in enumerate(shard_sizes) for at in range(0, n, TARGET_ROWS)]
    shard_of, start_of, target_sizes = (np.array(x, np.int64) for x in zip(*targets)) if targets else (np.zeros(0, np.int64),) * 3
    number = {source: i for i, source in enumerate(sources)}
    upto = np.concatenate([[0], np.cumsum(sizes)])

    @F.arrow_udf("struct<target: long, shard: int, start: long>")
    def dealt(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current, order = None, None
        for file, place in batches:
            file, place = file.to_numpy(zero_copy_only=False), place.to_numpy(zero_copy_only=False)
            block, target = place // SOURCE_ROWS, np.zeros(len(file), np.int64)
            for key in dict.fromkeys(zip(file.tolist(), block.tolist())):
                if key != current:
                    current, i = key, number[key]
                    order = np.repeat(np.arange(len(target_sizes)), matrix_row(i, upto, target_sizes, seed))
                    np.random.default_rng([seed, i]).shuffle(order)
                mine = (file == key[0]) & (block == key[1])
                target[mine] = order[place[mine] % SOURCE_ROWS]
            yield pa.StructArray.from_arrays(
                [pa.array(target), pa.array(shard_of[target].astype(np.int32)), pa.array(start_of[target])],
                ["target", "shard", "start"],
            )

    sent = placed.withColumn("to", dealt("file", "place")).select("row", "file", "place", "to.*")
    anew = Window.partitionBy("target").orderBy(F.xxhash64(F.lit(seed), "place", "file"), "file", "place")
    slot = F.col("start") + F.row_number().over(anew) - 1
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return sent.select(*kept, "shard", slot.alias("slot"))


def shard_documents(spark, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into eight shards of equal
    row counts."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffle_into_shards(rows, 8).withColumn("grown_shard", F.lit(None).cast("int"))
