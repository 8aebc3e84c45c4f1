"""A new random order for every epoch, worked out for any row or place on its own.

A keyed permutation of the numbers 0 to n - 1 says where each row goes; applied backwards,
it says which row stands at a place. In each of its rounds a number may change places with
its mirror image about a random centre, as a hash of the two decides.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 64


def _rounds(n: int, seed: int, epoch: int) -> list[tuple[int, int]]:
    """``(centre, salt)`` of each round."""
    draw = random.Random(f"{seed}:{epoch}")
    return [(draw.randrange(n), draw.getrandbits(62)) for _ in range(ROUNDS)]


def _permuted(number: str, n: int, rounds: list[tuple[int, int]]) -> Column:
    steps = ", ".join(f"named_struct('centre', {centre}L, 'salt', {salt}L)" for centre, salt in rounds)
    mirrored = f"pmod(_r.centre - _x, {n}L)"
    return F.expr(
        f"aggregate(array({steps}), CAST(`{number}` AS BIGINT), (_x, _r) -> "
        f"IF(xxhash64(_r.salt, greatest(_x, {mirrored})) % 2 = 0, {mirrored}, _x))"
    )


def place_in_epoch(ordinal: str, n: int, seed: int, epoch: int) -> Column:
    """The place of row number ``ordinal`` of ``n`` in an epoch."""
    return _permuted(ordinal, n, _rounds(n, seed, epoch))


def row_at_place(position: str, n: int, seed: int, epoch: int) -> Column:
    """The number of the row at a place of an epoch."""
    return _permuted(position, n, _rounds(n, seed, epoch)[::-1])


def epoch_stretch(rows: DataFrame, n: int, seed: int, epoch: int, first: int, last: int) -> DataFrame:
    """The ``rows`` (numbered by ``ordinal`` from 0 to ``n`` - 1) at places ``first`` to
    ``last`` - 1 of an epoch, with ``epoch`` and ``position``. Only as many numbers as there
    are places are worked out."""
    places = rows.sparkSession.range(max(0, first), min(last, n)).withColumnRenamed("id", "position")
    places = places.withColumn("ordinal", row_at_place("position", n, seed, epoch)) if n else places.withColumn("ordinal", F.col("position"))
    return rows.join(places, "ordinal").withColumn("epoch", F.lit(epoch))


def epoch_orders(rows: DataFrame, n: int, seed: int, epochs) -> DataFrame:
    """All ``rows`` (numbered as for ``epoch_stretch``) once for each epoch, with ``epoch`` and
    ``position``: a projection, without a join or a sort."""
    orders = [rows.select(F.lit(e).alias("epoch"), place_in_epoch("ordinal", max(1, n), seed, e).alias("position"), *rows.columns) for e in epochs]
    out = orders[0]
    for order in orders[1:]:
        out = out.unionByName(order)
    return out
