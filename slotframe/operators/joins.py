"""Joins against small derived tables (per-file counts, offsets, layouts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Derived lookup tables (~100 bytes a row) at or below this many rows (~20 MB) are broadcast.
MAX_BROADCAST_ROWS = 200_000


def join_bounded(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a derived table whose size grows slowly with the data (one row
    per file or per bucket). The small side is counted first; it is broadcast only
    when that count is within ``max_rows``; otherwise a sort-merge join shuffles both
    sides (hinted, so the choice does not rest on a size estimate)."""
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small.hint("merge")
    return big.join(side, on, how)
