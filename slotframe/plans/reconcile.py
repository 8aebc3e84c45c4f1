"""Reconciling the published record with the raw blocks it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions import arrays as A
from slotframe.functions.digest import value_digest
from slotframe.functions.labels import decode_flags_sql
from slotframe.functions.record import split_is
from slotframe.functions.sql import expr, q
from slotframe.operators import blocks as bl
from slotframe.operators.record import RECORD_KEY, observable_columns, records_once
from slotframe.operators.similar import similar_records
from slotframe.plans.common import record_table
from slotframe.plans.raw import with_layout
from slotframe.plans.sqltext import FEATURES as _features
from slotframe.plans.sqltext import OBSERVABLES as _observables
from slotframe.spec import JETS, SlotSpec

IDENTITY = ("source_file", "source_row")


def raw_side(jets: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Per identity: how many distinct raw jets carry it and (when one does) its
    digest of its stripped lists and rounded observables, and the decoded label. Copies
    of a raw jet are exact repeats, so counting distinct archives per identity counts
    distinct jets and any row's values are that jet's."""
    lists = [A.slot_feature_sql("_real", bl.feature_pos_sql(spec, i), "float") for i in range(spec.n_features)]
    real = jets.select(*bl.BLOCK_KEY, "scalars", "flag_pos", expr(A.real_slots_sql("block"), "_real"), "feature_pos")
    flagged = real.select(*bl.BLOCK_KEY, "scalars", "_real", "feature_pos", expr(bl.flags_sql(spec), "_flags"))
    values = flagged.select(
        *bl.BLOCK_KEY,
        expr(f"array({', '.join(lists)})", "lists"),
        expr(f"transform(slice(scalars, 1, {spec.n_observables}), _x -> CAST(_x AS FLOAT))", "observables"),
        expr(decode_flags_sql("_flags"), "label"),
    )
    return _one_per_identity(values, F.count_distinct("archive").cast("int").alias("_raw_n"), "_raw")


def _one_per_identity(values: DataFrame, count, name: str) -> DataFrame:
    """``count`` and the narrow values of each identity; lists stay where they are read."""
    counted = [c for c in (*bl.BLOCK_KEY, "shard_file", "shard_row") if c in values.columns]
    narrow = values.select(*counted, "label", *value_digest(values, ["lists", "observables"]))
    return narrow.groupBy(*IDENTITY).agg(count, F.first(F.struct("digest_a", "digest_b", "label")).alias(name))


def record_side(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    obs = observable_columns(df, spec)
    values = df.select(
        *IDENTITY,
        "shard_file",
        "shard_row",
        F.array(*map(q, spec.features)).alias("lists"),
        F.array(*[F.col(q(c)).cast("float") for c in obs]).alias("observables"),
        F.col("label").cast("tinyint").alias("label"),
    )
    rows = F.count_distinct(F.struct("shard_file", "shard_row")).cast("int").alias("record_rows")
    return _one_per_identity(values, rows, "_rec")


def reconcile(jets_with_layout: DataFrame, record: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """One row per jet identity seen on either side: where it occurs, how many record
    rows carry it, and (when it occurs once on each side) whether the values agree,
    NaN equal to NaN."""
    raw = raw_side(jets_with_layout, spec)
    rec = record_side(record, spec)
    j = raw.join(rec, list(IDENTITY), "full")
    once = (F.col("_raw_n") == 1) & (F.col("record_rows") == 1)
    same = F.coalesce(
        (F.col("_raw.digest_a") == F.col("_rec.digest_a"))
        & (F.col("_raw.digest_b") == F.col("_rec.digest_b"))
        & (F.col("_raw.label") == F.col("_rec.label")),
        F.lit(False),
    )
    return j.select(
        *IDENTITY,
        F.col("_raw_n").isNotNull().alias("in_raw"),
        F.col("record_rows").isNotNull().alias("in_record"),
        F.coalesce("record_rows", F.lit(0)).cast("int").alias("record_rows"),
        F.when(F.coalesce(once, F.lit(False)), same).alias("same_values"),
    )


def mirror_reconcile(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Jets missing from the record or from the raw blocks, and jets whose values differ."""
    return reconcile(with_layout(spark, tables_dir, spec), record_table(spark, tables_dir), spec)


def similar_jets(record: DataFrame, least: int = 50, spec: SlotSpec = JETS) -> DataFrame:
    """Test jets that also stand in train almost unchanged: at least ``least`` of their
    observables agree within 1 %."""
    rows = record.select(*RECORD_KEY, *spec.observables)
    test, train = (records_once(rows.where(split_is(split))) for split in ("test", "train"))
    found = similar_records(test, train, RECORD_KEY, spec.observables, least)
    return found.select(
        F.col("left_shard_file").alias("test_file"), F.col("left_shard_row").alias("test_row"),
        F.col("right_shard_file").alias("train_file"), F.col("right_shard_row").alias("train_row"), "agreeing",
    )


# -- DuckDB statement of the result (tests) ------------------------------------------

_RAW_FLAGS = ", ".join(f"scalars[list_position(jet_names, '{f}')]" for f in ("j_g", "j_q", "j_w", "j_z", "j_t"))

MIRROR_RECONCILE_SQL = f"""WITH raw AS (
  SELECT DISTINCT ON (archive, source_file, source_row) j.*, n.particle_names, n.jet_names
  FROM jet_blocks j LEFT JOIN block_names n USING (source_file)),
stripped AS (
  SELECT *, list_filter(block, lambda r: len(list_filter(r, lambda v: v <> 0)) > 0) AS slots, [{_RAW_FLAGS}] AS flags
  FROM raw),
raw_side AS (
  SELECT source_file, source_row, count(DISTINCT archive) AS raw_n,
         any_value([{", ".join(f"list_transform(slots, lambda r: r[list_position(particle_names, '{f}')]::FLOAT)" for f in _features)}])
           AS lists,
         any_value(list_transform(scalars[1:53], lambda v: v::FLOAT)) AS obs,
         any_value(list_position(flags, list_max(flags)) - 1) AS label
  FROM stripped GROUP BY source_file, source_row),
records AS (SELECT DISTINCT ON (shard_file, shard_row) * FROM record_jets),
record_side AS (
  SELECT source_file, source_row, count(*) AS record_rows,
         any_value([{", ".join(_features)}]) AS lists, any_value([{", ".join(_observables)}]) AS obs,
         any_value(label) AS label
  FROM records GROUP BY source_file, source_row)
SELECT coalesce(r.source_file, c.source_file) AS source_file, coalesce(r.source_row, c.source_row) AS source_row,
       r.source_file IS NOT NULL AS in_raw, c.source_file IS NOT NULL AS in_record,
       coalesce(c.record_rows, 0)::INT AS record_rows,
       CASE WHEN r.raw_n = 1 AND c.record_rows = 1
            THEN coalesce(r.lists = c.lists AND r.obs = c.obs AND r.label = c.label, false) END AS same_values
FROM raw_side r FULL JOIN record_side c ON r.source_file = c.source_file AND r.source_row = c.source_row"""

