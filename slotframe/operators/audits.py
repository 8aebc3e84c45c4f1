"""Audits of the published record: per-split counts and profiles that check the
record's promises (descending order, no ties, finite values, split hygiene).

Each audit first reduces every record to a few narrow per-row values, then drops
repeated copies on the record key, then aggregates per split. The dedup shuffle
therefore moves a handful of numbers per record, not its lists, and the final
aggregation is a partial (map-side) plus final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotframe.functions import arrays as A
from slotframe.functions import checks as C
from slotframe.functions.digest import value_digest
from slotframe.functions.record import split_of
from slotframe.functions.sql import expr, q
from slotframe.operators.record import RECORD_KEY
from slotframe.spec import JETS, SlotSpec


def narrow_records(df: DataFrame, *cols: Column, key=RECORD_KEY) -> DataFrame:
    """Distinct records reduced to ``key``, ``split`` and the given per-row columns.
    Copies of a record are exact repeats, so their narrow values agree and a plain
    ``distinct`` (a hash aggregate on the narrow columns) keeps one row per key."""
    return df.select(*key, split_of("shard_file").alias("split"), *cols).distinct()


def _unpivot(df: DataFrame, by, names, fields) -> DataFrame:
    """Wide per-feature columns ``<name>__<field>`` -> one row per (by, feature)."""
    structs = [
        F.struct(F.lit(n).alias("feature"), *[F.col(f"{n}__{fl}").alias(fl) for fl in fields])
        for n in names
    ]
    return df.select(*by, F.inline(F.array(*structs)))


def order_audit(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    rows = narrow_records(df, C.descending_violation(spec.sort_key).alias("unsorted"))
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("unsorted").alias("unsorted")
    )


def pt_tie_audit(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    rows = narrow_records(df, C.has_tie(spec.sort_key).alias("tied"))
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("tied").alias("tied_jets")
    )


def element_counts(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Distinct records with a non-null key list and their element count ``n``."""
    key = spec.sort_key
    return narrow_records(df, F.when(F.col(key).isNotNull(), F.size(key)).cast("int").alias("n")).where(
        F.col("n").isNotNull()
    )


def multiplicity(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    return (
        element_counts(df, spec)
        .groupBy("split", F.col("n").alias("n_constituents"))
        .agg(F.count(F.lit(1)).alias("jets"))
    )


def multiplicity_quantiles(df: DataFrame, spec: SlotSpec = JETS, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the element count per split
    (relative rank error at most ``1 / accuracy``)."""
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        element_counts(df, spec)
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("jets"), q.alias("q"))
        .select(
            "split",
            "jets",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def truncation_coverage(df: DataFrame, spec: SlotSpec = JETS, ks=(8, 16, 32, 64, 128, 150)) -> DataFrame:
    """Per split and k: records truncated by keeping k elements, and the fractions of
    elements and of key sum that survive. Expects valid records."""
    key = q(spec.sort_key)
    desc = f"sort_array({key}, false)"
    per_row = [F.size(spec.sort_key).alias("n"), expr(A.sum_double_sql(key), "total")]
    for k in ks:
        per_row.append(expr(A.sum_double_sql(f"slice({desc}, 1, {k})"), f"kept_{k}"))
    rows = narrow_records(df, *per_row)
    aggs = [F.count(F.lit(1)).alias("jets"), F.sum("n").alias("n_sum"), F.sum("total").alias("total_sum")]
    for k in ks:
        aggs += [
            F.count_if(F.col("n") > k).alias(f"trunc_{k}"),
            F.sum(F.least(F.col("n"), F.lit(k))).alias(f"keptn_{k}"),
            F.sum(f"kept_{k}").alias(f"keptpt_{k}"),
        ]
    agg = rows.groupBy("split").agg(*aggs)
    structs = [
        F.struct(
            F.lit(k).alias("k"),
            F.col("jets").alias("jets"),
            F.col(f"trunc_{k}").alias("truncated"),
            _ratio(F.col(f"keptn_{k}"), F.col("n_sum")).alias("kept_constituents"),
            _ratio(F.col(f"keptpt_{k}"), F.col("total_sum")).alias("kept_pt"),
        )
        for k in ks
    ]
    return agg.select("split", F.inline(F.array(*structs)))


def non_finite_audit(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    per_row = []
    for f in spec.features:
        c = f"coalesce({q(f)}, array())"
        per_row += [
            expr(f"size(filter({c}, _x -> _x IS NOT NULL))", f"{f}__n_values"),
            expr(f"size(filter({c}, _x -> isnan(_x)))", f"{f}__n_nan"),
            expr(f"size(filter({c}, _x -> NOT isnan(_x) AND abs(_x) = CAST('Infinity' AS FLOAT)))", f"{f}__n_inf"),
        ]
    rows = narrow_records(df, *per_row)
    fields = ("n_values", "n_nan", "n_inf")
    agg = rows.groupBy("split").agg(
        *[F.sum(f"{f}__{fl}").cast("long").alias(f"{f}__{fl}") for f in spec.features for fl in fields]
    )
    return _unpivot(agg, ["split"], spec.features, fields)


def feature_ranges(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Per split and feature over every element of valid records: count, min, max and
    mean (sum over count) in double."""
    per_row = []
    for f in spec.features:
        per_row += [
            F.size(f).alias(f"{f}__n"),
            F.array_min(f).cast("double").alias(f"{f}__min"),
            F.array_max(f).cast("double").alias(f"{f}__max"),
            expr(A.sum_double_sql(q(f)), f"{f}__sum"),
        ]
    rows = narrow_records(df, *per_row)
    aggs = []
    for f in spec.features:
        aggs += [
            F.sum(f"{f}__n").cast("long").alias(f"{f}__n"),
            F.min(f"{f}__min").alias(f"{f}__min"),
            F.max(f"{f}__max").alias(f"{f}__max"),
            F.sum(f"{f}__sum").alias(f"{f}__sum"),
        ]
    agg = rows.groupBy("split").agg(*aggs)
    out = _unpivot(agg, ["split"], spec.features, ("n", "min", "max", "sum"))
    return out.select(
        "split",
        "feature",
        "n",
        F.when(F.col("n") > 0, F.col("min")).alias("min"),
        F.when(F.col("n") > 0, F.col("max")).alias("max"),
        _ratio(F.col("sum"), F.col("n")).alias("mean"),
    )


def scalar_ranges(df: DataFrame, columns) -> DataFrame:
    """Per split and scalar column: non-NaN count, NaN count, min, max and mean."""
    per_row = [F.col(c).cast("double").alias(c) for c in columns]
    rows = narrow_records(df, *per_row)
    aggs = []
    for c in columns:
        finite = F.when(~F.isnan(c), F.col(c))
        aggs += [
            F.count(finite).alias(f"{c}__n"),
            F.count_if(F.isnan(c)).alias(f"{c}__n_nan"),
            F.min(finite).alias(f"{c}__min"),
            F.max(finite).alias(f"{c}__max"),
            F.sum(finite).alias(f"{c}__sum"),
        ]
    agg = rows.groupBy("split").agg(*aggs)
    out = _unpivot(agg, ["split"], columns, ("n", "n_nan", "min", "max", "sum"))
    return out.select(
        "split", "feature", "n", "n_nan", "min", "max", _ratio(F.col("sum"), F.col("n")).alias("mean")
    )


def duplicate_rows(df: DataFrame, key) -> DataFrame:
    """Keys held by more than one row: ``copies`` and whether every copy is equal in
    every column (NaN equal to NaN, null equal to null).

    Rows are reduced to a digest of their values before they are grouped, so one
    aggregate over narrow rows finds and compares all copies."""
    key = list(key)
    narrow = df.select(*key, *value_digest(df, [c for c in df.columns if c not in key]))
    same = [F.min(c) == F.max(c) for c in ("digest_a", "digest_b")]
    copies = narrow.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("copies"), (same[0] & same[1]).alias("identical"))
    return copies.where(F.col("copies") > 1)


def provenance_duplicates(df: DataFrame) -> DataFrame:
    """Raw jets carried by more than one distinct record row, with their splits."""
    rows = narrow_records(df, "source_file", "source_row")
    return (
        rows.groupBy("source_file", "source_row")
        .agg(F.count(F.lit(1)).cast("int").alias("n_rows"), F.array_sort(F.collect_set("split")).alias("splits"))
        .where(F.col("n_rows") > 1)
    )


def split_audit(df: DataFrame, held_out: str = "test", others=("train", "validation")) -> DataFrame:
    """Per split: rows, distinct source files, and how many of those files also occur in
    the other group (the held-out split on one side, the rest on the other)."""
    rows = narrow_records(df, "source_file")
    group = F.when(F.col("split") == held_out, F.lit("held_out")).when(
        F.col("split").isin(*others), F.lit("rest")
    )
    per_file_split = rows.groupBy("split", "source_file").agg(F.count(F.lit(1)).alias("rows"))
    file_groups = per_file_split.groupBy("source_file").agg(
        F.max((F.col("split") == held_out).cast("int")).alias("in_held_out"),
        F.max(F.col("split").isin(*others).cast("int")).alias("in_rest"),
    )
    joined = per_file_split.join(file_groups, "source_file").withColumn("group", group)
    shared = (
        F.when(F.col("group") == "held_out", F.col("in_rest") == 1)
        .when(F.col("group") == "rest", F.col("in_held_out") == 1)
        .otherwise(F.lit(False))
    )
    return joined.groupBy("split").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("source_files"),
        F.count_if(shared).cast("long").alias("shared_files"),
    )


def width_violations(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Records that cannot be padded to the dense width."""
    f = spec.features
    has_null = C.any_null_list(f) | C.any_null_element(f)
    rows = narrow_records(
        df,
        C.max_length(f).cast("int").alias("n_max"),
        C.min_length(f).cast("int").alias("n_min"),
        has_null.alias("has_null"),
        C.unequal_lengths(f).alias("_unequal"),
    )
    return rows.where(
        F.coalesce(F.col("n_max") > spec.width, F.lit(False)) | F.col("_unequal") | F.col("has_null")
    ).select("shard_file", "shard_row", "split", "n_max", "n_min", "has_null")


def label_violations(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    rows = narrow_records(df, F.col("label").cast("tinyint").alias("label"))
    return rows.where(C.bad_label("label", spec.n_classes))


def require_width(df: DataFrame, spec: SlotSpec = JETS) -> None:
    """Fail when some record cannot be padded to the dense width, stating the longest
    length found."""
    bad = width_violations(df, spec)
    row = bad.agg(F.count(F.lit(1)).alias("n"), F.max("n_max").alias("longest")).collect()[0]
    if row["n"]:
        raise ValueError(
            f"{row['n']} record(s) cannot be padded to width {spec.width}; "
            f"longest list holds {row['longest']} elements"
        )
