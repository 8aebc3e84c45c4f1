"""Operators over the published record: one row per record with aligned element lists,
jet-level observables, a label and its storage position (shard file, row in shard).

Copies of a record (same shard file and row) are exact repeats and count once; every
operator that needs distinct records deduplicates on the key *after* projecting the
columns it needs, so the shuffle carries only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotframe.functions import arrays as A
from slotframe.functions import checks as C
from slotframe.functions.labels import one_hot, one_hot_sql
from slotframe.functions.record import split_of
from slotframe.functions.sql import expr, q
from slotframe.session import stored
from slotframe.spec import JETS, SlotSpec

RECORD_KEY = ("shard_file", "shard_row")


def distinct_records(df: DataFrame, key=RECORD_KEY) -> DataFrame:
    """One row per record key (copies are exact repeats)."""
    return df.dropDuplicates(list(key))


def records_once(df: DataFrame, key=RECORD_KEY) -> DataFrame:
    """One row per record key, for jobs that need whole records: only keys are counted, and
    only the few records stored more than once are shuffled."""
    key = list(key)
    repeated = stored(df.groupBy(*key).count().where("count > 1").select(*key), "repeated-records")
    return df.join(repeated, key, "left_anti").unionByName(df.join(repeated, key, "left_semi").dropDuplicates(key))


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_of("shard_file"))


def records(df: DataFrame) -> DataFrame:
    """Distinct records tagged with their split."""
    return with_split(distinct_records(df))


def observable_columns(df: DataFrame, spec: SlotSpec = JETS) -> list[str]:
    """Record-level scalar columns: everything that is not a list, a key or reserved."""
    reserved = {"shard_file", "shard_row", "label", "source_file", "source_row", "split", "position"}
    from pyspark.sql.types import ArrayType

    return [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, ArrayType) and f.name not in reserved
    ]



def invalid_records(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Distinct records that fail a check, with the name of the first failed check.
    The compact validity predicate drops passing rows first, so the check-by-check
    verdict runs only on failing ones; each is reduced to its key and verdict before
    copies are dropped, so only failing keys cross the network."""
    valid = C.valid_record(spec.features, spec.width, "label", spec.n_classes)
    return (
        df.where(~F.coalesce(valid, F.lit(False)))
        .select(
            "shard_file",
            "shard_row",
            split_of("shard_file").alias("split"),
            C.failed_check(spec.features, spec.width, "label", spec.n_classes).alias("failed_check"),
        )
        .where(F.col("failed_check").isNotNull())
        .distinct()
    )


def sort_elements(df: DataFrame, spec: SlotSpec = JETS, keep=("shard_file", "shard_row")) -> DataFrame:
    """Reorder every record's elements by descending sort key, moving all features
    together. Ties keep stored order; NaN ranks last. ``order`` lists the stored
    indices in the new order. Records whose lists are null, hold nulls or differ in
    length are left out. The order is computed once, in its own projection, and
    shared by every feature."""
    ordered = df.where(C.lists_aligned(spec.features)).select(
        *keep, *spec.features, expr(A.descending_order_sql(q(spec.sort_key)), "order")
    )
    return ordered.select(
        *keep,
        F.col("order"),
        *[expr(A.gather_sql(q(f), "`order`"), f) for f in spec.features],
    )


def top_k_elements(
    df: DataFrame, spec: SlotSpec = JETS, k: int | None = None, keep=("shard_file", "shard_row", "split")
) -> DataFrame:
    """Keep each record's leading ``k`` elements by descending sort key, zero-padded to
    exactly ``k``; ``n_real`` counts the real ones. Expects valid records."""
    k = spec.effective_k(k)
    ordered = df.select(
        *keep, *spec.features, expr(A.leading_sql(A.descending_order_sql(q(spec.sort_key)), k), "_order")
    )
    return ordered.select(
        *keep,
        *[expr(A.pad_to_sql(A.gather_sql(q(f), "_order"), k), f) for f in spec.features],
        F.size("_order").alias("n_real"),
    )


def densify(df: DataFrame, spec: SlotSpec = JETS, keep=("shard_file", "shard_row", "split")) -> DataFrame:
    """``x``: the dense (width, features) double block of each valid record, with
    trailing all-zero slots."""
    return df.select(*keep, A.dense_block(spec.features, spec.width, "double").alias("x"))


def one_hot_labels(df: DataFrame, spec: SlotSpec = JETS, keep=("shard_file", "shard_row", "split")) -> DataFrame:
    """``y``: the float one-hot vector of each record whose label is a valid class."""
    return df.where(~C.bad_label("label", spec.n_classes)).select(
        *keep, one_hot("label", spec.n_classes).alias("y")
    )


def explode_elements(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Long form: one row per element with its stored index ``idx``. Records whose
    lists are null or differ in length are left out; null elements stay null."""
    aligned = df.where(~(C.any_null_list(spec.features) | C.unequal_lengths(spec.features)))
    zipped = aligned.select(
        "shard_file",
        "shard_row",
        "split",
        "label",
        F.posexplode(F.arrays_zip(*[F.col(f).alias(f) for f in spec.features])).alias("idx", "e"),
    )
    return zipped.select(
        "shard_file",
        "shard_row",
        "split",
        F.col("idx").cast("int").alias("idx"),
        *[F.col("e")[f].cast("float").alias(f) for f in spec.features],
        F.col("label").cast("tinyint").alias("label"),
    )


def restore_blocks(df: DataFrame, spec: SlotSpec = JETS, observables=None) -> DataFrame:
    """The raw padded layout of each valid record: a (width, features) double block and
    the scalar vector (observables, one-hot class flags, a zero for the undefined
    class). Test records came from the ``val`` archive, the rest from ``train``."""
    obs = observables if observables is not None else observable_columns(df, spec)
    scalars = (
        "concat(array(" + ", ".join(f"CAST({q(c)} AS DOUBLE)" for c in obs) + "), "
        + one_hot_sql("`label`", spec.n_classes, "double") + ", array(0D))"
    )
    return df.select(
        expr("CASE WHEN split = 'test' THEN 'val' ELSE 'train' END", "archive"),
        "source_file",
        "source_row",
        A.dense_block(spec.features, spec.width, "double").alias("block"),
        expr(scalars, "scalars"),
    )
