"""Row-level predicates for the rules a record must satisfy before it is densified,
truncated or scaled. Each ``*_sql`` returns Spark SQL text that is never null; the
plain functions take column names and return a Column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from slotframe.functions.sql import any_of, expr, q

# Names of the record checks, in the order they are reported.
NULL_LIST = "null_list"
NULL_ELEMENT = "null_element"
NAN_ELEMENT = "nan_element"
UNEQUAL_LENGTHS = "unequal_lengths"
TOO_LONG = "too_long"
BAD_LABEL = "bad_label"


def _names(lists: Sequence[str]) -> list[str]:
    return [q(c) for c in lists]


def any_null_list_sql(lists) -> str:
    return any_of(f"{c} IS NULL" for c in _names(lists))


def any_null_element_sql(lists) -> str:
    return any_of(f"coalesce(exists({c}, _x -> _x IS NULL), false)" for c in _names(lists))


def any_nan_element_sql(lists) -> str:
    return any_of(f"coalesce(exists({c}, _x -> isnan(_x)), false)" for c in _names(lists))


def _sizes(lists) -> str:
    return ", ".join(f"CASE WHEN {c} IS NOT NULL THEN size({c}) END" for c in _names(lists))


def max_length_sql(lists) -> str:
    """Longest non-null list (null when all are null)."""
    return f"greatest({_sizes(lists)})"


def min_length_sql(lists) -> str:
    return f"least({_sizes(lists)})"


def unequal_lengths_sql(lists) -> str:
    """True when two non-null lists differ in length."""
    return f"coalesce({max_length_sql(lists)} != {min_length_sql(lists)}, false)"


def too_long_sql(lists, width: int) -> str:
    return f"coalesce({max_length_sql(lists)} > {int(width)}, false)"


def bad_label_sql(label: str, n_classes: int) -> str:
    return f"coalesce(NOT ({q(label)} BETWEEN 0 AND {int(n_classes) - 1}), true)"


def clean_list_sql(c: str, element_type: str = "FLOAT") -> str:
    """True exactly when list ``c`` is non-null and holds no null and no NaN element.
    ``array_contains`` compares NaN equal to NaN and returns NULL (not false) when the
    list holds a null and no match, so one compiled call covers both element rules."""
    return f"array_contains({c}, CAST('NaN' AS {element_type})) = false"


def clean_lists_sql(lists, element_type: str = "FLOAT") -> str:
    """No list is null or holds a null or NaN, and all have one length. Kept compact (one
    compiled call and one size test per list) so the generated code of a 16-list filter
    stays small enough to be JIT-compiled."""
    names = _names(lists)
    clean = " AND ".join(f"coalesce({clean_list_sql(c, element_type)}, false)" for c in names)
    same = " AND ".join(f"size({c}) = size({names[0]})" for c in names[1:]) or "true"
    return f"{clean} AND {same}"


def valid_lists_sql(lists, width: int, element_type: str = "FLOAT") -> str:
    """Lists can be densified: clean, and no longer than ``width``."""
    return f"{clean_lists_sql(lists, element_type)} AND size({q(lists[0])}) <= {int(width)}"


def valid_record_sql(lists, width: int, label: str, n_classes: int) -> str:
    return f"{valid_lists_sql(lists, width)} AND coalesce({q(label)} BETWEEN 0 AND {int(n_classes) - 1}, false)"


def failed_check_sql(lists, width: int, label: str, n_classes: int) -> str:
    return (
        f"CASE WHEN {any_null_list_sql(lists)} THEN '{NULL_LIST}' "
        f"WHEN {any_null_element_sql(lists)} THEN '{NULL_ELEMENT}' "
        f"WHEN {any_nan_element_sql(lists)} THEN '{NAN_ELEMENT}' "
        f"WHEN {unequal_lengths_sql(lists)} THEN '{UNEQUAL_LENGTHS}' "
        f"WHEN {too_long_sql(lists, width)} THEN '{TOO_LONG}' "
        f"WHEN {bad_label_sql(label, n_classes)} THEN '{BAD_LABEL}' END"
    )


def lists_aligned_sql(lists) -> str:
    """No list is null, none holds a null and all have one length (NaN allowed)."""
    return f"NOT ({any_null_list_sql(lists)} OR {any_null_element_sql(lists)} OR {unequal_lengths_sql(lists)})"


def descending_violation_sql(key: str) -> str:
    """True when some element is greater than the element just before it; pairs with a
    null or NaN member are ignored, equal neighbours are in order."""
    k = q(key)
    return (
        f"coalesce(exists(sequence(1, greatest(size({k}) - 1, 1)), _i -> _i < size({k}) "
        f"AND get({k}, _i) IS NOT NULL AND NOT isnan(get({k}, _i)) "
        f"AND get({k}, _i - 1) IS NOT NULL AND NOT isnan(get({k}, _i - 1)) "
        f"AND get({k}, _i) > get({k}, _i - 1)), false)"
    )


def has_tie_sql(key: str) -> str:
    """True when the list holds two equal non-null, non-NaN values (-0.0 equals 0.0)."""
    finite = (
        f"transform(filter({q(key)}, _x -> _x IS NOT NULL AND NOT isnan(_x)), "
        f"_x -> CASE WHEN _x = 0 THEN 0D ELSE CAST(_x AS DOUBLE) END)"
    )
    return f"coalesce(size(array_distinct({finite})) < size({finite}), false)"


# Column forms -----------------------------------------------------------------------

def any_null_list(lists) -> Column:
    return expr(any_null_list_sql(lists))


def any_null_element(lists) -> Column:
    return expr(any_null_element_sql(lists))


def unequal_lengths(lists) -> Column:
    return expr(unequal_lengths_sql(lists))


def max_length(lists) -> Column:
    return expr(max_length_sql(lists))


def min_length(lists) -> Column:
    return expr(min_length_sql(lists))


def bad_label(label: str, n_classes: int) -> Column:
    return expr(bad_label_sql(label, n_classes))


def clean_lists(lists) -> Column:
    return expr(clean_lists_sql(lists))


def valid_lists(lists, width: int) -> Column:
    return expr(valid_lists_sql(lists, width))


def valid_record(lists, width: int, label: str, n_classes: int) -> Column:
    return expr(valid_record_sql(lists, width, label, n_classes))


def failed_check(lists, width: int, label: str, n_classes: int) -> Column:
    return expr(failed_check_sql(lists, width, label, n_classes))


def lists_aligned(lists) -> Column:
    return expr(lists_aligned_sql(lists))


def descending_violation(key: str) -> Column:
    return expr(descending_violation_sql(key))


def has_tie(key: str) -> Column:
    return expr(has_tie_sql(key))
