"""Digests of column values, so that wide rows can be compared without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DataType

from slotframe.functions.sql import expr, q


def _shape_sql(value: str, kind: DataType, depth: int = 0) -> list[str]:
    """SQL operands that tell apart what a hash of the values alone would not: nulls,
    which it skips, and where one list ends and the next begins."""
    if not isinstance(kind, ArrayType):
        return [f"isnull({value})"]
    item = f"_e{depth}"
    inner = _shape_sql(item, kind.elementType, depth + 1)
    return [f"coalesce(size({value}), -1)", *(f"transform({value}, {item} -> {part})" for part in inner)]


def value_digest(df: DataFrame, columns, names=("digest_a", "digest_b")) -> list[Column]:
    """128 bits, as two longs, that are equal for rows equal in ``columns`` (atomic or
    nested lists): null equals null, NaN equals NaN and -0 equals 0."""
    columns = list(columns)
    parts = [q(c) for c in columns]
    for c in columns:
        parts += _shape_sql(q(c), df.schema[c].dataType)
    return [expr(f"xxhash64({', '.join([str(seed), *parts])})", name) for seed, name in enumerate(names)]
