"""Jobs that reshape each record's elements: ranking, truncation, dense blocks,
labels, long form and the raw padded layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotframe.functions import checks as C
from slotframe.operators import record as rec
from slotframe.operators.record import RECORD_KEY
from slotframe.plans.common import record_table, tagged, top_k_valid, valid_rows
from slotframe.plans.sqltext import FEATURES as _features
from slotframe.plans.sqltext import OBSERVABLES as _observables
from slotframe.plans.sqltext import PT_ORDER as _PT_ORDER
from slotframe.plans.sqltext import RECORDS as _RECORDS
from slotframe.plans.sqltext import VALID as _VALID
from slotframe.plans.sqltext import top_k as _top_k
from slotframe.spec import JETS, SlotSpec


def sort_elements(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Every record's elements in descending sort-key order, with the permutation."""
    df = record_table(spark, tables_dir)
    return rec.sort_elements(df, spec).dropDuplicates(list(RECORD_KEY))


def top_k_elements(spark: SparkSession, tables_dir: str, k: int = 32, spec: SlotSpec = JETS) -> DataFrame:
    """The leading k elements of every valid record, zero-padded to k."""
    df = record_table(spark, tables_dir)
    out = top_k_valid(df, spec, k, distinct=True)
    return out.select("shard_file", "shard_row", "split", *spec.features, "n_real")


def densify(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """The dense (width, features) double block of every valid record. Copies are
    dropped before densifying, so the shuffle moves the lists, not the padded block."""
    df = record_table(spark, tables_dir)
    distinct = valid_rows(df, spec).select(*RECORD_KEY, *spec.features).dropDuplicates(list(RECORD_KEY))
    return rec.densify(tagged(distinct), spec)


def one_hot(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """The one-hot label vector of every record with a valid class."""
    df = tagged(record_table(spark, tables_dir))
    return rec.one_hot_labels(df, spec).dropDuplicates(list(RECORD_KEY))


def explode_constituents(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """One row per element of every record, with its stored index."""
    df = record_table(spark, tables_dir)
    aligned = df.where(~(C.any_null_list(spec.features) | C.unequal_lengths(spec.features)))
    distinct = tagged(
        aligned.select(*RECORD_KEY, *spec.features, "label").dropDuplicates(list(RECORD_KEY))
    )
    return rec.explode_elements(distinct, spec)


def restore_blocks(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Valid records back in the raw padded layout (block and scalar vector)."""
    df = record_table(spark, tables_dir)
    obs = rec.observable_columns(df, spec)
    valid = tagged(valid_rows(df, spec).dropDuplicates(list(RECORD_KEY)))
    return rec.restore_blocks(valid, spec, obs)


# -- DuckDB statements of the results (tests) ----------------------------------------

_ALIGNED = " AND ".join(
    [f"{f} IS NOT NULL AND len(list_filter({f}, lambda v: v IS NULL)) = 0" for f in _features]
    + [f"len({f}) = len(j1_px)" for f in _features[1:]]
)

SORT_ELEMENTS_SQL = f"""WITH {_RECORDS},
ordered AS (SELECT *, {_PT_ORDER} AS o FROM records WHERE {_ALIGNED})
SELECT shard_file, shard_row, list_transform(o, lambda i: (i - 1)::INT) AS "order",
       {", ".join(f"list_transform(o, lambda i: {f}[i]) AS {f}" for f in _features)}
FROM ordered"""

TOP_K_ELEMENTS_SQL = f"""WITH {_RECORDS},
ordered AS (SELECT *, {_PT_ORDER} AS o FROM records WHERE {_VALID})
SELECT shard_file, shard_row, split, {", ".join(f"{_top_k(f, 32)} AS {f}" for f in _features)},
       least(len(j1_pt), 32)::INT AS n_real
FROM ordered"""

DENSIFY_SQL = f"""WITH {_RECORDS}
SELECT shard_file, shard_row, split,
       list_resize(list_transform(range(1, len(j1_px) + 1),
                                  lambda i: [{", ".join(f"{f}[i]::DOUBLE" for f in _features)}]),
                   150, [{", ".join("0.0::DOUBLE" for _ in _features)}]) AS x
FROM records WHERE {_VALID}"""

ONE_HOT_SQL = f"""WITH {_RECORDS}
SELECT shard_file, shard_row, split, list_transform(range(5), lambda c: (c = label)::FLOAT) AS y
FROM records WHERE label BETWEEN 0 AND 4"""

_ZIP_OK = " AND ".join([f"{f} IS NOT NULL" for f in _features] + [f"len({f}) = len(j1_px)" for f in _features[1:]])

EXPLODE_CONSTITUENTS_SQL = f"""WITH {_RECORDS},
e AS (SELECT *, unnest(range(1, len(j1_px) + 1)) AS i FROM records WHERE {_ZIP_OK})
SELECT shard_file, shard_row, split, (i - 1)::INT AS idx, {", ".join(f"{f}[i] AS {f}" for f in _features)}, label
FROM e"""

RESTORE_BLOCKS_SQL = f"""WITH {_RECORDS}
SELECT CASE WHEN split = 'test' THEN 'val' ELSE 'train' END AS archive, source_file, source_row,
       list_resize(list_transform(range(1, len(j1_px) + 1),
                                  lambda i: [{", ".join(f"{f}[i]::DOUBLE" for f in _features)}]),
                   150, [{", ".join("0.0::DOUBLE" for _ in _features)}]) AS block,
       [{", ".join(f"{o}::DOUBLE" for o in _observables)}]
         || list_transform(range(5), lambda c: (c = label)::DOUBLE) || [0.0::DOUBLE] AS scalars
FROM records WHERE {_VALID}"""
