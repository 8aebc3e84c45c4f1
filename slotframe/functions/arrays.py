"""Expressions that reshape a record's aligned element lists.

A record stores its elements as parallel lists (one list per feature, element ``i`` of
every list is element ``i`` of the record) or as a dense padded block
``array<array<double>>`` (slots x features). These helpers convert between the two,
rank elements and truncate, all with built-in higher-order functions. Each ``*_sql``
function returns Spark SQL text over SQL operands; the plain functions wrap it in a
Column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotframe.functions.sql import double_literal, expr, q


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_real_slot_sql(row: str) -> str:
    """A dense slot holds data when any value is nonzero: -0.0 counts as zero, NaN as
    nonzero (``NaN != 0`` is true)."""
    return f"exists({row}, _x -> _x != 0D)"


def real_slots_sql(block: str) -> str:
    """The slots of a padded block that hold data, in slot order; interior all-zero
    slots are dropped as well as trailing ones."""
    return f"filter({block}, _r -> {is_real_slot_sql('_r')})"


def slot_feature_sql(slots: str, position: str, dtype: str = "float") -> str:
    """One feature of every slot as a list; ``position`` is SQL (a literal or a per-row
    position, as when each file names its own feature order)."""
    return f"transform({slots}, _r -> CAST(get(_r, {position}) AS {dtype}))"


def descending_order_sql(key: str) -> str:
    """0-based indices of a list's elements ranked by descending value.

    Ties (including -0.0 against 0.0) keep stored order and NaN ranks after every
    number: the sort runs ascending on ``(-value, index)``; Spark orders NaN above all
    numbers and compares -0.0 equal to 0.0. One sort serves every feature."""
    return (
        f"transform(array_sort(transform({key}, (_v, _i) -> named_struct('k', -_v, 'i', _i))), _s -> _s.i)"
    )


def gather_sql(values: str, order: str) -> str:
    """``values`` permuted by the index list ``order`` (0-based)."""
    return f"transform({order}, _i -> get({values}, _i))"


def pad_to_sql(values: str, length: int, dtype: str = "float") -> str:
    """Append zeros until the list has ``length`` elements (never truncates)."""
    return f"concat({values}, array_repeat(CAST(0 AS {dtype}), greatest({int(length)} - size({values}), 0)))"


def leading_sql(order: str, k: int) -> str:
    return f"slice({order}, 1, {int(k)})"


def stack_slots_sql(lists: Sequence[str], dtype: str = "float", scale=None) -> str:
    """Equal-length parallel lists -> ``array<array<dtype>>`` (slot-major). With
    ``scale`` (one divisor per list), each value is divided in double first."""
    zipped = "arrays_zip(" + ", ".join(lists) + ")"
    fields = []
    for j, name in enumerate(lists):
        v = f"_z.{q(name.strip('`'))}"
        if scale is not None:
            v = f"CAST(CAST({v} AS DOUBLE) / {double_literal(scale[j])} AS {dtype})"
        else:
            v = f"CAST({v} AS {dtype})"
        fields.append(v)
    return f"transform({zipped}, _z -> array({', '.join(fields)}))"


def dense_block_sql(lists: Sequence[str], width: int, dtype: str = "double") -> str:
    """Parallel lists -> ``array<array<dtype>>`` of ``width`` slots: slot ``i`` holds
    element ``i`` of every list, then all-zero slots. Lists must share one length of at
    most ``width``."""
    zero_slot = f"array_repeat(CAST(0 AS {dtype}), {len(lists)})"
    return (
        f"concat({stack_slots_sql(lists, dtype)}, "
        f"array_repeat({zero_slot}, greatest({int(width)} - size({lists[0]}), 0)))"
    )


def sum_double_sql(values: str) -> str:
    """Left-to-right sum of a list, widened to double (0 for an empty list)."""
    return f"aggregate({values}, 0D, (_a, _x) -> _a + CAST(_x AS DOUBLE))"


# Column forms -----------------------------------------------------------------------


def real_slots(block: str) -> Column:
    return expr(real_slots_sql(q(block)))


def descending_order(key: str) -> Column:
    return expr(descending_order_sql(q(key)))




def leading(order: str, k: int) -> Column:
    return expr(leading_sql(q(order), k))


def dense_block(lists: Sequence[str], width: int, dtype: str = "double") -> Column:
    return expr(dense_block_sql([q(c) for c in lists], width, dtype))
