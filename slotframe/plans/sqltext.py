"""Shared fragments for the DuckDB statements that state what the record jobs return
(used by the test suite as an independent second computation)."""

from slotframe.spec import JETS

FEATURES = JETS.features
OBSERVABLES = [f"j_obs{i:02d}" for i in range(JETS.n_observables)]

# Distinct records tagged with their split.
RECORDS = """records AS (
  SELECT DISTINCT ON (shard_file, shard_row) *, split_part(shard_file, '-', 1) AS split
  FROM record_jets)"""


def no_bad_element(col: str) -> str:
    return f"len(list_filter({col}, lambda v: v IS NULL OR isnan(v))) = 0"


# A record fit for densifying, truncation and scaling.
VALID = " AND ".join(
    [f"{f} IS NOT NULL" for f in FEATURES]
    + [no_bad_element(f) for f in FEATURES]
    + [f"len({f}) = len(j1_px)" for f in FEATURES[1:]]
    + ["len(j1_px) <= 150", "label BETWEEN 0 AND 4"]
)

# Stored indices (1-based) in descending j1_pt order, ties by stored order.
PT_ORDER = "list_transform(list_sort(list_transform(j1_pt, lambda v, i: {'k': -v, 'i': i})), lambda s: s.i)"


def top_k(col: str, k: int, order: str = "o") -> str:
    """Feature list gathered by the first k order entries, padded with zeros to k."""
    return f"list_resize(list_transform({order}[1:{k}], lambda i: {col}[i]), {k}, 0.0::FLOAT)"
