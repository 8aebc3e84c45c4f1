"""Row numbering and train/validation splits that do not depend on partitioning.

Ordinals follow concatenation order (file name in code-point order, then row within
the file). They are computed without a global sort and without one task holding a
whole file: rows are cut into bounded buckets, buckets are counted, a running sum over
the small bucket table gives each bucket's offset, and a row number within the bucket
finishes the job.

The seeded split ranks jets by a seeded 64-bit hash of their key. The hash's top bits
pick the bucket, so buckets stay balanced however skewed the files are, and the same
offset trick turns hash order into an exact gapless rank.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotframe.operators.joins import join_bounded

ROWS_PER_BUCKET = 1 << 16


def ranked(df: DataFrame, group, order, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: a gapless 0-based rank within ``group`` by the columns ``order``.
    ``bucket`` must be monotone in ``order`` within a group (a coarser version of it)
    and bound the rows per bucket; keys must be distinct."""
    group, order = list(group), list(order)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long").alias("_offset")
    )
    placed = join_bounded(keyed, offsets, [*group, "_bucket"])
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return placed.withColumn(out, F.col("_offset") + F.row_number().over(within) - 1).drop("_bucket", "_offset")


def ordinal(
    df: DataFrame,
    group=("archive",),
    file_order=("source_file",),
    row="source_row",
    out: str = "ordinal",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: a gapless 0-based number within each ``group``, ordered by
    ``file_order`` then ``row``. Buckets are (file, row range), so a file holding a
    third of all rows still spreads over many tasks."""
    file_order = list(file_order)
    bucket = F.struct(
        *[F.col(c).alias(f"_f{i}") for i, c in enumerate(file_order)],
        F.floor(F.col(row) / F.lit(rows_per_bucket)).cast("long").alias("_r"),
    )
    return ranked(df, group, [*file_order, row], bucket, out)


def holdout_size(n: int, fraction: float) -> int:
    """Exactly ceil(fraction * n), the fraction taken as the decimal written."""
    return math.ceil(Fraction(str(fraction)) * n)


def seeded_split(
    keys: DataFrame,
    key=("source_file", "source_row"),
    seed: int = 42,
    fraction: float = 0.2,
    holdout: str = "validation",
    rest: str = "train",
    rows_per_bucket: int = 100_000,
) -> DataFrame:
    """Assign exactly ``ceil(fraction * n)`` of the distinct ``keys`` rows to
    ``holdout`` and the rest to ``rest``. Membership and ``position`` depend only on the
    seed and each row's key: rows are ranked by ``xxhash64(seed, key)`` (the key breaks
    hash ties) and the first ranks are held out. Not stratified."""
    key = list(key)
    n = keys.count()
    n_hold = holdout_size(n, fraction)
    bits = min(24, math.ceil(math.log2(n / rows_per_bucket))) if n > rows_per_bucket else 0
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    hashed = keys.select(*key, h.alias("_h"), F.lit(0).alias("_g"))
    # Top bits of the signed hash: an arithmetic shift keeps hash order.
    bucket = F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long")
    r = ranked(hashed, ["_g"], ["_h", *key], bucket, "_rank")
    in_hold = F.col("_rank") < F.lit(n_hold)
    return r.select(
        *key,
        F.when(in_hold, F.lit(holdout)).otherwise(F.lit(rest)).alias("split"),
        F.when(in_hold, F.col("_rank")).otherwise(F.col("_rank") - F.lit(n_hold)).cast("long").alias("position"),
    )


def legacy_permutation_index(spark, n: int, seed: int = 42, fraction: float = 0.2, holdout="validation", rest="train") -> DataFrame:
    """Index ``(ordinal, split, position)`` reproducing a seeded sequential shuffle:
    ``p = RandomState(seed).permutation(n)``; the first ``ceil(fraction * n)`` entries
    of ``p`` (the count computed in binary floating point, as that shuffle did) are held
    out in that order and the rest form the remaining split in order.

    A sequential shuffle cannot be cut into independent pieces, so one task draws the
    permutation (4 or 8 bytes per row of the archive) and streams it out in chunks; the
    rows themselves never leave their executors.
    """
    import numpy as np
    import pandas as pd

    n_hold = math.ceil(fraction * n)
    chunk = 1 << 17

    def emit(batches):
        for _ in batches:
            p = np.random.RandomState(seed).permutation(n)
            for start in range(0, n, chunk):
                idx = np.arange(start, min(n, start + chunk), dtype=np.int64)
                ords = p[start : start + chunk].astype(np.int64)
                hold = idx < n_hold
                yield pd.DataFrame(
                    {
                        "ordinal": ords,
                        "split": np.where(hold, holdout, rest),
                        "position": np.where(hold, idx, idx - n_hold),
                    }
                )

    seedrow = spark.range(1).repartition(1)
    return seedrow.mapInPandas(emit, "ordinal long, split string, position long")


def index_by_ordinal(df: DataFrame, every: int = 5, holdout="validation", rest="train") -> DataFrame:
    """A fixed arithmetic index over ordinals: every ``every``-th ordinal (0, 5, 10, ...)
    is held out at position ordinal div every, the others keep their order."""
    o = F.col("ordinal")
    hold = (o % every) == 0
    return df.select(
        "ordinal",
        F.when(hold, F.lit(holdout)).otherwise(F.lit(rest)).alias("split"),
        F.when(hold, F.floor(o / every)).otherwise(o - F.floor(o / every) - 1).cast("long").alias("position"),
    )


def take_by_index(rows: DataFrame, index: DataFrame, on: str = "ordinal") -> DataFrame:
    """Select the rows named by ``index`` (``on, split, position``) and tag them with
    the index's split and position. An equi-join: both sides shuffle on ``on``."""
    return rows.join(index, on, "inner")
