"""Class label encodings: one-hot flags <-> class index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from slotframe.functions.sql import expr, q


def flags_at_sql(scalars: str, positions: Sequence[str]) -> str:
    """The class flags of a positional scalar vector, as ``array<double>``;
    ``positions`` are SQL (literals or per-row positions)."""
    return "array(" + ", ".join(f"get({scalars}, {p})" for p in positions) + ")"


def decode_flags_sql(flags: str) -> str:
    """0-based index of the first largest flag, as tinyint. Fractional flags are allowed
    (``(0.5, 0.5, 0, 0, 0)`` gives 0), all zeros give 0 and NaN counts as larger than
    any number (Spark orders NaN above every number): the running best only moves on
    a strictly greater value."""
    return (
        f"CAST(aggregate(sequence(0, greatest(size({flags}) - 1, 0)), 0, "
        f"(_b, _i) -> IF(coalesce(get({flags}, _i) > get({flags}, _b), false), _i, _b)) AS TINYINT)"
    )


def flag_sum_sql(flags: str) -> str:
    """Left-to-right sum of the flags in double."""
    return f"aggregate({flags}, 0D, (_a, _x) -> _a + _x)"


def one_hot_sql(label: str, n_classes: int, dtype: str = "float") -> str:
    """``array<dtype>`` of ``n_classes`` with 1 at ``label``. Labels outside
    ``[0, n_classes)`` must be rejected beforehand (they would give all zeros)."""
    return "array(" + ", ".join(f"CAST({label} = {i} AS {dtype})" for i in range(n_classes)) + ")"


def decode_flags(flags: str) -> Column:
    return expr(decode_flags_sql(q(flags)))


def flag_sum(flags: str) -> Column:
    return expr(flag_sum_sql(q(flags)))


def one_hot(label: str, n_classes: int) -> Column:
    return expr(one_hot_sql(q(label), n_classes))
