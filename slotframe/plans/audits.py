"""Audit jobs over the published record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotframe.operators import audits as au
from slotframe.operators.record import RECORD_KEY, observable_columns
from slotframe.plans.common import record_table, valid_rows
from slotframe.plans.sqltext import FEATURES as _features
from slotframe.plans.sqltext import OBSERVABLES as _observables
from slotframe.plans.sqltext import RECORDS as _RECORDS
from slotframe.plans.sqltext import VALID as _VALID
from slotframe.spec import JETS, SlotSpec


def order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: records whose elements are not stored in descending key order."""
    return au.order_audit(record_table(spark, tables_dir))


def pt_tie_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: records holding equal key values, ranked only by stored order."""
    return au.pt_tie_audit(record_table(spark, tables_dir))


def constituent_multiplicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of elements per record in each split."""
    return au.multiplicity(record_table(spark, tables_dir))


def multiplicity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of elements per record."""
    return au.multiplicity_quantiles(record_table(spark, tables_dir))


def truncation_coverage(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Per split and k: how much of the records top-k truncation keeps."""
    return au.truncation_coverage(valid_rows(record_table(spark, tables_dir), spec), spec)


def non_finite_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and feature: NaN and infinite element counts."""
    return au.non_finite_audit(record_table(spark, tables_dir))


def feature_ranges(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Per split and feature over the elements of valid records: count, min, max, mean."""
    return au.feature_ranges(valid_rows(record_table(spark, tables_dir), spec), spec)


def jet_feature_ranges(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Per split and record-level observable: count, NaN count, min, max, mean."""
    df = record_table(spark, tables_dir)
    return au.scalar_ranges(df, observable_columns(df, spec))


def duplicate_record_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys stored more than once, and whether the copies agree."""
    return au.duplicate_rows(record_table(spark, tables_dir), RECORD_KEY)


def provenance_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw jets carried by more than one distinct record row."""
    return au.provenance_duplicates(record_table(spark, tables_dir))


def split_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: size, source files, and files shared across the test boundary."""
    return au.split_audit(record_table(spark, tables_dir))


def width_check(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Records that cannot be padded to the dense width."""
    return au.width_violations(record_table(spark, tables_dir), spec)


def label_check(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Records whose label is not a valid class index."""
    return au.label_violations(record_table(spark, tables_dir), spec)


# -- DuckDB statements of the results (tests) ----------------------------------------

_UNSORTED = (
    "len(list_filter(range(2, len(j1_pt) + 1), lambda i: j1_pt[i] IS NOT NULL AND NOT isnan(j1_pt[i])"
    " AND j1_pt[i - 1] IS NOT NULL AND NOT isnan(j1_pt[i - 1]) AND j1_pt[i] > j1_pt[i - 1])) > 0"
)

ORDER_AUDIT_SQL = f"""WITH {_RECORDS}
SELECT split, count(*)::BIGINT AS rows, count(*) FILTER (coalesce({_UNSORTED}, false))::BIGINT AS unsorted
FROM records GROUP BY split"""

_FINITE_PT = "list_transform(list_filter(j1_pt, lambda v: v IS NOT NULL AND NOT isnan(v)), lambda v: v + 0.0::FLOAT)"

PT_TIE_AUDIT_SQL = f"""WITH {_RECORDS}
SELECT split, count(*)::BIGINT AS rows,
       count(*) FILTER (coalesce(len(list_distinct({_FINITE_PT})) < len({_FINITE_PT}), false))::BIGINT AS tied_jets
FROM records GROUP BY split"""

CONSTITUENT_MULTIPLICITY_SQL = f"""WITH {_RECORDS}
SELECT split, len(j1_pt)::INT AS n_constituents, count(*)::BIGINT AS jets
FROM records WHERE j1_pt IS NOT NULL GROUP BY ALL"""

LABEL_CHECK_SQL = f"""WITH {_RECORDS}
SELECT shard_file, shard_row, split, label FROM records
WHERE label IS NULL OR label NOT BETWEEN 0 AND 4"""

_LENS = ", ".join(f"len({f})" for f in _features)
_HAS_NULL = " OR ".join(
    f"{f} IS NULL OR len(list_filter({f}, lambda v: v IS NULL)) > 0" for f in _features
)

WIDTH_CHECK_SQL = f"""WITH {_RECORDS},
sized AS (SELECT shard_file, shard_row, split, greatest({_LENS})::INT AS n_max, least({_LENS})::INT AS n_min,
                 ({_HAS_NULL}) AS has_null FROM records)
SELECT * FROM sized WHERE n_max > 150 OR n_max <> n_min OR has_null"""

SPLIT_AUDIT_SQL = f"""WITH {_RECORDS},
files AS (SELECT source_file, bool_or(split = 'test') AS in_test,
                 bool_or(split IN ('train', 'validation')) AS in_rest FROM records GROUP BY source_file),
per AS (SELECT DISTINCT split, source_file FROM records)
SELECT split,
       (SELECT count(*) FROM records r WHERE r.split = p.split)::BIGINT AS rows,
       count(*)::BIGINT AS source_files,
       count(*) FILTER (CASE WHEN split = 'test' THEN in_rest
                             WHEN split IN ('train', 'validation') THEN in_test ELSE false END)::BIGINT AS shared_files
FROM per p JOIN files USING (source_file) GROUP BY split"""

PROVENANCE_DUPLICATES_SQL = f"""WITH {_RECORDS}
SELECT source_file, source_row, count(*)::INT AS n_rows, list_sort(list_distinct(list(split))) AS splits
FROM records GROUP BY source_file, source_row HAVING count(*) > 1"""

NON_FINITE_AUDIT_SQL = f"""WITH {_RECORDS}
""" + "\nUNION ALL\n".join(
    f"""SELECT split, '{f}' AS feature,
       sum(len(list_filter(coalesce({f}, []), lambda v: v IS NOT NULL)))::BIGINT AS n_values,
       sum(len(list_filter(coalesce({f}, []), lambda v: isnan(v))))::BIGINT AS n_nan,
       sum(len(list_filter(coalesce({f}, []), lambda v: isinf(v))))::BIGINT AS n_inf
FROM records GROUP BY split"""
    for f in _features
)

FEATURE_RANGES_SQL = f"""WITH {_RECORDS}, valid AS (SELECT * FROM records WHERE {_VALID})
""" + "\nUNION ALL\n".join(
    f"""SELECT split, '{f}' AS feature, count(v)::BIGINT AS n, min(v)::DOUBLE AS min, max(v)::DOUBLE AS max,
       (sum(v::DOUBLE) / nullif(count(v), 0))::DOUBLE AS mean
FROM (SELECT split, unnest({f}) AS v FROM valid UNION ALL SELECT split, NULL FROM valid) GROUP BY split"""
    for f in _features
)

JET_FEATURE_RANGES_SQL = f"""WITH {_RECORDS}
""" + "\nUNION ALL\n".join(
    f"""SELECT split, '{o}' AS feature,
       count({o}) FILTER (NOT isnan({o}))::BIGINT AS n, count(*) FILTER (isnan({o}))::BIGINT AS n_nan,
       min({o}::DOUBLE) FILTER (NOT isnan({o})) AS min, max({o}::DOUBLE) FILTER (NOT isnan({o})) AS max,
       (sum({o}::DOUBLE) FILTER (NOT isnan({o})) / nullif(count({o}) FILTER (NOT isnan({o})), 0)) AS mean
FROM records GROUP BY split"""
    for o in _observables
)

_DESC_PT = "list_sort(j1_pt, 'DESC')"

TRUNCATION_COVERAGE_SQL = f"""WITH {_RECORDS}, valid AS (SELECT * FROM records WHERE {_VALID}),
ks AS (SELECT unnest([8, 16, 32, 64, 128, 150]) AS k)
SELECT split, k::INT AS k, count(*)::BIGINT AS jets, count(*) FILTER (len(j1_pt) > k)::BIGINT AS truncated,
       sum(least(len(j1_pt), k))::DOUBLE / nullif(sum(len(j1_pt)), 0) AS kept_constituents,
       sum(coalesce(list_sum(list_transform({_DESC_PT}[1:k], lambda v: v::DOUBLE)), 0))
         / nullif(sum(coalesce(list_sum(list_transform(j1_pt, lambda v: v::DOUBLE)), 0)), 0) AS kept_pt
FROM valid, ks GROUP BY split, k"""

DUPLICATE_RECORD_ROWS_SQL = """SELECT shard_file, shard_row, count(*)::INT AS copies,
       count(DISTINCT md5(CAST(r AS VARCHAR))) = 1 AS identical
FROM record_jets r GROUP BY shard_file, shard_row HAVING count(*) > 1"""
