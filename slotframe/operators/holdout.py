"""A holdout of whole groups in which several totals are balanced at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_holdout(counts: np.ndarray, parts: int) -> np.ndarray:
    """Which rows of ``counts`` (a row a group, a column a class) to hold out so that each
    column's held-out sum comes near one ``parts``-th of its total.

    What counts is the sum over the columns of ``|parts * held - total|``. The largest groups
    are placed first; then groups change sides, one or two at a time, while that lowers it.
    So no change of one or two groups can improve the result. Equal input gives equal output.
    """
    counts = counts.astype(np.int64)
    off, held = -counts.sum(axis=0), np.zeros(len(counts), bool)
    for i in np.argsort(-counts.sum(axis=1), kind="stable"):
        if np.abs(off + parts * counts[i]).sum() < np.abs(off).sum():
            off, held[i] = off + parts * counts[i], True
    while True:
        moves = np.where(held[:, None], -parts, parts) * counts
        better = _better_change(moves, off)
        if better is None:
            return held
        held[better] ^= True
        off = off + moves[better].sum(axis=0)


def _better_change(moves: np.ndarray, off: np.ndarray) -> list[int] | None:
    """One or two rows of ``moves`` that bring ``off`` nearer to 0, if there are any. For a
    first row, only partners whose sum nearly cancels the rest can do that; they stand
    together in the order of sums, so not all pairs are tried."""
    now = np.abs(off).sum()
    alone = np.abs(off + moves).sum(axis=1)
    if len(moves) and alone.min() < now:
        return [int(alone.argmin())]
    sums = moves.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    first, last = (np.searchsorted(sums[order], -off.sum() - sums + side, "left" if side > 0 else "right") for side in (-now, now))
    for i, (low, high) in enumerate(zip(first, last)):
        partners = order[low:high]
        partners = partners[partners > i]
        if len(partners):
            both = np.abs(off + moves[i] + moves[partners]).sum(axis=1)
            if both.min() < now:
                return [i, int(partners[both.argmin()])]
    return None


def grouped_split(rows: DataFrame, group: str, label: str, parts: int = 5, holdout: str = "validation", rest: str = "train") -> DataFrame:
    """``rows`` (distinct) with ``split``: about one ``parts``-th of every class is held out,
    by whole groups. What is gathered is one row of class counts for each group, such as
    a source file; the rows themselves are counted where they are."""
    counts = rows.groupBy(group, label).agg(F.count("*").alias("n")).toPandas()
    table = counts.pivot_table(index=group, columns=label, values="n", fill_value=0, sort=True) if len(counts) else counts
    held = table.index[balanced_holdout(table.to_numpy(), parts)] if len(counts) else []
    names = rows.sparkSession.createDataFrame([(name,) for name in held], f"{group} {rows.schema[group].dataType.simpleString()}")
    return rows.join(names.withColumn("_held", F.lit(True)), group, "left").withColumn(
        "split", F.when(F.col("_held"), F.lit(holdout)).otherwise(F.lit(rest))
    ).drop("_held")
