"""Records whose observables agree in all but a few, such as copies that were rescaled."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotframe.functions.sql import q
from slotframe.session import stored

# Observables that one table's buckets rest on, and the width of a bucket on the logarithmic
# scale: values 1 % apart fall into different ones in a tenth of all cases.
SAMPLED, WIDTH = 6, 0.1


def tables_for(observables: int, agreeing: int, tolerance: float, recall: float, sampled: int = SAMPLED) -> int:
    """How many tables bring a pair into one bucket with probability ``recall``, if just
    ``agreeing`` observables agree, each by just the ``tolerance``."""
    apart = math.log1p(tolerance) / WIDTH
    together = math.comb(agreeing, sampled) / math.comb(observables, sampled) * (1 - apart) ** sampled
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _buckets(values: str, observables: int, tables: int, seed: int) -> Column:
    """A bucket for each table, from the array ``values``. Values of either sign have buckets
    of equal ratio; zero, NaN and the infinities have one each."""
    draw = random.Random(seed)
    places = lambda: ", ".join(f"named_struct('i', {i}, 'shift', {draw.random()!r}D)" for i in draw.sample(range(observables), SAMPLED))
    dealt = ", ".join(f"named_struct('id', {t}, 'places', array({places()}))" for t in range(tables))
    kind = "CASE WHEN _v = 0 THEN 0 WHEN isnan(_v) THEN 1 WHEN abs(_v) = double('inf') THEN 3 + int(signum(_v)) WHEN _v > 0 THEN 5 ELSE 6 END"
    scaled = f"transform({q(values)}, _v -> named_struct('kind', {kind}, 'size', IF({kind} > 4, ln(abs(_v)) / {WIDTH}D, 0D)))"
    cell = "named_struct('kind', get(_s, _p.i).kind, 'cell', CAST(floor(get(_s, _p.i).size + _p.shift) AS BIGINT))"
    # A list of one, so that the logarithms are taken once for all tables.
    return F.expr(f"flatten(transform(array({scaled}), _s -> transform(array({dealt}), _t -> xxhash64(_t.id, transform(_t.places, _p -> {cell})))))")


def agreeing_observables(left: str, right: str, tolerance: float) -> Column:
    """How many places of two lists of numbers agree: equal, both NaN, or both finite and
    apart by at most ``tolerance`` times the larger absolute value."""
    near = f"abs(_a - _b) <= {tolerance!r}D * greatest(abs(_a), abs(_b)) AND abs(_a) < double('inf') AND abs(_b) < double('inf')"
    return F.expr(f"size(filter(zip_with({q(left)}, {q(right)}, (_a, _b) -> _a = _b OR ({near})), _s -> _s))")


def similar_records(left: DataFrame, right: DataFrame, key: Sequence[str], names: Sequence[str], least: int, tolerance: float = 0.01, recall: float = 0.99, seed: int = 1) -> DataFrame:
    """Pairs of a ``left`` and a ``right`` record (distinct ``key``) of which at least ``least``
    of the observables ``names`` agree (see ``agreeing_observables``): both keys, with
    ``left_`` and ``right_`` before their names, and ``agreeing``. Nulls never agree.

    Each of several tables deals the records into buckets by a few observables on a
    logarithmic scale. Those of one bucket are compared in full, so no other pair is
    reported; at least a share ``recall`` of the pairs is expected to meet.
    """
    tables = tables_for(len(names), least, tolerance, recall)

    def side(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(*(F.col(k).alias(name + k) for k in key), F.array(*(F.col(n).cast("double") for n in names)).alias(f"{name}values"))
        return stored(rows.withColumn("buckets", _buckets(f"{name}values", len(names), tables, seed)), "bucketed-records")

    one, other = side(left, "left_"), side(right, "right_")
    keys = [[name + k for k in key] for name in ("left_", "right_")]
    dealt = [df.select(*of, F.explode("buckets").alias("bucket")) for df, of in zip((one, other), keys)]
    met = dealt[0].join(dealt[1], "bucket").select(*keys[0], *keys[1]).distinct()
    compared = met.join(one.drop("buckets"), keys[0]).join(other.drop("buckets"), keys[1])
    return compared.select(*keys[0], *keys[1], agreeing_observables("left_values", "right_values", tolerance).alias("agreeing")).where(F.col("agreeing") >= least)
