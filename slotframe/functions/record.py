"""Expressions over the published record's storage columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotframe.functions.arrays import col

# <split>-NNNNN-of-NNNNN.parquet, both numbers five digits.
SHARD_PATTERN = r"^([^-/]+)-([0-9]{5})-of-([0-9]{5})\.parquet$"


# Shard numbers of splits with 100,000 shards or more have more digits.
LONG_SHARD_PATTERN = r"^[^-/]+-([0-9]{5,})-of-[0-9]{5,}\.parquet$"


def shard_order(shard_file="shard_file") -> Column:
    """The shard's number for ordering, with five digits or more; null for other names."""
    c = col(shard_file)
    return F.when(c.rlike(LONG_SHARD_PATTERN), F.regexp_extract(c, LONG_SHARD_PATTERN, 1).cast("int"))


def split_of(shard_file="shard_file") -> Column:
    """The split a shard belongs to: the file name's text before the first '-'."""
    return F.substring_index(col(shard_file), "-", 1)


def split_is(split: str, shard_file="shard_file") -> Column:
    """``split_of(shard_file) == split``, written as a prefix test (or an exact match
    for names without '-') so the Parquet scan can skip row groups of other splits."""
    c = col(shard_file)
    return c.startswith(split + "-") | (c == F.lit(split))


def _shard_part(shard_file, group: int) -> Column:
    c = col(shard_file)
    return F.when(c.rlike(SHARD_PATTERN), F.regexp_extract(c, SHARD_PATTERN, group))


def shard_split(shard_file="shard_file") -> Column:
    """Split of a well-formed shard name, null otherwise."""
    return _shard_part(shard_file, 1)


def shard_index(shard_file="shard_file") -> Column:
    return _shard_part(shard_file, 2).cast("int")


def shard_count(shard_file="shard_file") -> Column:
    return _shard_part(shard_file, 3).cast("int")


def shard_stem(shard_file="shard_file") -> Column:
    return F.regexp_replace(col(shard_file), r"\.parquet$", "")


def shard_name(split, index, count) -> Column:
    """``<split>-<index>-of-<count>.parquet`` with five-digit numbers."""
    return F.format_string("%s-%05d-of-%05d.parquet", col(split), col(index), col(count))
