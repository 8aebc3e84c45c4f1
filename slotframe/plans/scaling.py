"""Jobs that fit, store, check and apply per-feature scales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from slotframe.operators import scaling as sc
from slotframe.operators.audits import _unpivot
from slotframe.plans.common import record_table, tagged, top_k_valid, train_rows, valid_rows
from slotframe.plans.sqltext import FEATURES as _features
from slotframe.plans.sqltext import PT_ORDER as _PT_ORDER
from slotframe.plans.sqltext import RECORDS as _RECORDS
from slotframe.plans.sqltext import VALID as _VALID
from slotframe.plans.sqltext import top_k as _top_k
from slotframe.session import read_table, scratch_path
from slotframe.spec import JETS, KINDS, SlotSpec


def fitted(spark: SparkSession, tables_dir: str, k: int | None = 32, spec: SlotSpec = JETS):
    """Scales fitted on the valid train records truncated to k. Copies of a record
    cannot move a minimum or maximum, so the fit needs no deduplication: it is one
    scan and a single global aggregate."""
    df = record_table(spark, tables_dir)
    return sc.fit_scales(train_rows(valid_rows(df, spec)), spec, k)


def fit_scales(spark: SparkSession, tables_dir: str, k: int = 32, spec: SlotSpec = JETS) -> DataFrame:
    """One scale per feature, fitted on the truncated, padded train split."""
    return sc.scales_frame(spark, fitted(spark, tables_dir, k, spec))


def fit_scales_full_width(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Scales fitted keeping every slot up to the dense width."""
    return sc.scales_frame(spark, fitted(spark, tables_dir, 0, spec))


def apply_scales(spark: SparkSession, tables_dir: str, k: int = 32, eps: float = sc.DEFAULT_EPS, spec: SlotSpec = JETS) -> DataFrame:
    """Every valid record's truncated lists divided by the train-fitted scales."""
    scales = fitted(spark, tables_dir, k, spec)
    topk = top_k_valid(record_table(spark, tables_dir), spec, k)
    return sc.apply_scales(topk, scales, spec, eps)


def scale_drift(spark: SparkSession, tables_dir: str, k: int = 32, spec: SlotSpec = JETS, baseline: str = "train") -> DataFrame:
    """Scales fitted on each split separately, against the baseline split's."""
    df = tagged(valid_rows(record_table(spark, tables_dir), spec))
    per_split = sc.ranges_to_scales(sc.kept_ranges(df, spec, k, by=["split"]), spec, by=["split"])
    ref = per_split.where(F.col("split") == baseline).select("feature", F.col("scale").alias("_ref"))
    return per_split.join(ref, "feature", "left").select(
        "split",
        "feature",
        "kind",
        "scale",
        F.when(F.col("_ref") != 0, F.col("scale") / F.col("_ref")).alias("ratio"),
    )


def scaled_range_audit(spark: SparkSession, tables_dir: str, k: int = 32, eps: float = sc.DEFAULT_EPS, spec: SlotSpec = JETS) -> DataFrame:
    """Per split and feature: scaled values outside [-1, 1] and the largest magnitude."""
    scales = fitted(spark, tables_dir, k, spec)
    kk = spec.effective_k(k)
    valid = tagged(valid_rows(record_table(spark, tables_dir), spec))
    from slotframe.operators.record import top_k_elements

    topk = top_k_elements(valid, spec, kk)
    scaled = sc.apply_scales(topk, scales, spec, eps)
    per_row = []
    for f in spec.features:
        per_row += [
            F.size(F.filter(f, lambda v: F.abs(v) > F.lit(1.0))).alias(f"{f}__out"),
            F.array_max(F.transform(f, lambda v: F.abs(v).cast("double"))).alias(f"{f}__max"),
        ]
    rows = scaled.select("shard_file", "shard_row", "split", *per_row).dropDuplicates(["shard_file", "shard_row"])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in spec.features:
        aggs += [F.sum(f"{f}__out").cast("long").alias(f"{f}__n_outside"), F.max(f"{f}__max").alias(f"{f}__max_abs")]
    agg = rows.groupBy("split").agg(*aggs)
    for f in spec.features:
        agg = agg.withColumn(f"{f}__n_values", (F.col("_rows") * F.lit(kk)).cast("long"))
    return _unpivot(agg, ["split"], spec.features, ("n_values", "n_outside", "max_abs"))


def saved_scales_audit_frame(saved: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Per saved scale set: missing, extra, misspelt-kind and zero-scale features, and
    whether the set can be applied."""
    expected = F.array(*[F.lit(f) for f in spec.features])
    rows = saved.dropDuplicates()
    per_fit = rows.groupBy("fit_id").agg(
        F.collect_set("feature").alias("_features"),
        F.count(F.lit(1)).alias("_rows"),
        F.array_sort(F.collect_set(F.when(~F.col("kind").isin(*KINDS), F.col("feature")))).alias("bad_kind"),
        F.array_sort(F.collect_set(F.when(F.col("scale") == 0, F.col("feature")))).alias("zero_scale"),
    )
    return per_fit.select(
        "fit_id",
        F.array_sort(F.array_except(expected, "_features")).alias("missing"),
        F.array_sort(F.array_except("_features", expected)).alias("extra"),
        "bad_kind",
        "zero_scale",
    ).withColumn(
        "usable",
        (F.size("missing") == 0) & (F.size("bad_kind") == 0),
    ).join(
        per_fit.select("fit_id", (F.size("_features") == F.col("_rows")).alias("_single")), "fit_id"
    ).select(
        "fit_id", "missing", "extra", "bad_kind", "zero_scale", (F.col("usable") & F.col("_single")).alias("usable")
    )


def saved_scales_audit(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    return saved_scales_audit_frame(read_table(spark, tables_dir, "saved_scales"), spec)


def saved_scale_set(saved: DataFrame, fit_id: str, spec: SlotSpec = JETS):
    """The scale set ``fit_id`` as ``[(idx, feature, kind, scale)]``; fails unless each
    feature has exactly one row with a known kind. Other features are ignored."""
    rows = (
        saved.where((F.col("fit_id") == fit_id) & F.col("feature").isin(*spec.features))
        .dropDuplicates()
        .select("feature", "kind", "scale")
        .collect()
    )
    by_feature: dict[str, list] = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append(r)
    out = []
    for i, f in enumerate(spec.features):
        got = by_feature.get(f, [])
        if len(got) != 1:
            raise ValueError(f"scale set {fit_id!r} holds {len(got)} rows for {f!r}; exactly one is needed")
        if got[0]["kind"] not in KINDS:
            raise ValueError(f"scale set {fit_id!r} gives {f!r} the unknown kind {got[0]['kind']!r}")
        out.append((i, f, got[0]["kind"], float(got[0]["scale"])))
    return out


def apply_saved_scales(
    spark: SparkSession, tables_dir: str, fit_id: str = "nconst_32", k: int = 32, eps: float = sc.DEFAULT_EPS, spec: SlotSpec = JETS
) -> DataFrame:
    """Every valid record scaled with a saved scale set instead of a new fit."""
    scales = saved_scale_set(read_table(spark, tables_dir, "saved_scales"), fit_id, spec)
    topk = top_k_valid(record_table(spark, tables_dir), spec, k)
    return sc.scaled_block(topk, scales, spec, eps)


def save_scales(scales: DataFrame, path: str) -> None:
    """Store fitted scales as a small table keyed by feature, in feature order."""
    scales.orderBy("feature_idx").coalesce(1).write.mode("overwrite").parquet(path)


def load_scales(spark: SparkSession, path: str) -> DataFrame:
    """Reload stored scales in feature order; a location never written is an error."""
    try:
        df = spark.read.schema(sc.SCALE_SCHEMA).parquet(path)
        df.limit(1).collect()
    except AnalysisException as e:
        raise FileNotFoundError(f"no stored scales at {path}") from e
    return df.orderBy("feature_idx")


def scale_store(spark: SparkSession, tables_dir: str, k: int = 32, spec: SlotSpec = JETS) -> DataFrame:
    """Fit, store and reload the scales."""
    path = scratch_path(spark, "scales")
    save_scales(fit_scales(spark, tables_dir, k, spec), path)
    return load_scales(spark, path)


# -- DuckDB statements of the results (tests) ----------------------------------------

def _kind(f: str) -> str:
    return JETS.kinds[f]


def _scale_of(f: str) -> str:
    return f"max_{f}" if _kind(f) == "positive" else f"0.5 * (max_{f} - min_{f})"


def _ranges_sql(k: int, where: str, by: str = "") -> str:
    cols = ", ".join(
        f"min(list_min({_top_k(f, k)}))::DOUBLE AS min_{f}, max(list_max({_top_k(f, k)}))::DOUBLE AS max_{f}"
        for f in _features
    )
    group = f" GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""ordered AS (SELECT *, {_PT_ORDER} AS o FROM records WHERE {_VALID} AND {where}),
ranges AS (SELECT {sel}{cols} FROM ordered{group})"""


def _fit_sql(k: int) -> str:
    rows = "\nUNION ALL\n".join(
        f"SELECT {i}::INT AS feature_idx, '{f}' AS feature, '{_kind(f)}' AS kind, ({_scale_of(f)})::DOUBLE AS scale FROM ranges"
        for i, f in enumerate(_features)
    )
    return f"WITH {_RECORDS},\n{_ranges_sql(k, "split = 'train'")}\n{rows}"


FIT_SCALES_SQL = _fit_sql(32)
FIT_SCALES_FULL_WIDTH_SQL = _fit_sql(150)

# Valid records truncated to 32 and scaled with the train-fitted scales, with labels.
_SCALED_LISTS_SQL = f"""WITH {_RECORDS},
{_ranges_sql(32, "split = 'train'")},
scales AS (SELECT {", ".join(f"({_scale_of(f)}) AS s_{f}" for f in _features)} FROM ranges),
all_ordered AS (SELECT *, {_PT_ORDER} AS o FROM records WHERE {_VALID})
SELECT shard_file, shard_row, split, label,
       {", ".join(f"list_transform({_top_k(f, 32)}, lambda v: (v::DOUBLE / (s_{f} + 1e-8))::FLOAT) AS {f}" for f in _features)}
FROM all_ordered, scales"""

APPLY_SCALES_SQL = f"""SELECT shard_file, shard_row, split, {", ".join(_features)} FROM ({_SCALED_LISTS_SQL})"""

PREPARE_FEATURES_SQL = f"""SELECT split, shard_file, shard_row,
       list_transform(range(1, 33), lambda i: [{", ".join(f"{f}[i]" for f in _features)}]) AS x,
       list_transform(range(5), lambda c: (c = label)::FLOAT) AS y
FROM ({_SCALED_LISTS_SQL})"""

# The same rows by their place in files of 10,000, in record order.
TENSOR_SHARDS_SQL = f"""SELECT split, (position // 10000)::INT AS file, (position % 10000)::INT AS row, x, y
FROM (SELECT *, row_number() OVER (PARTITION BY split
        ORDER BY coalesce(try_cast(regexp_extract(shard_file, '^[^-/]+-([0-9]+)-of-', 1) AS INT), -1), shard_file, shard_row) - 1 AS position
      FROM ({PREPARE_FEATURES_SQL}))"""

SCALED_RANGE_AUDIT_SQL = "WITH scaled AS (" + _SCALED_LISTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT split, '{f}' AS feature, count(*)::BIGINT AS n_values,
       count(*) FILTER (abs(v) > 1)::BIGINT AS n_outside, max(abs(v))::DOUBLE AS max_abs
FROM (SELECT split, unnest({f}) AS v FROM scaled) GROUP BY split"""
    for f in _features
)

SCALE_DRIFT_SQL = f"""WITH {_RECORDS},
{_ranges_sql(32, "true", "split")},
long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT split, '{f}' AS feature, '{_kind(f)}' AS kind, ({_scale_of(f)})::DOUBLE AS scale FROM ranges"
    for f in _features
) + """)
SELECT l.split, l.feature, l.kind, l.scale, CASE WHEN t.scale <> 0 THEN l.scale / t.scale END AS ratio
FROM long l LEFT JOIN (SELECT feature, scale FROM long WHERE split = 'train') t USING (feature)"""

SAVED_SCALES_AUDIT_SQL = f"""WITH s AS (SELECT DISTINCT * FROM saved_scales),
expected AS (SELECT unnest({list(_features)}) AS feature),
per AS (SELECT fit_id, list(DISTINCT feature) AS feats, count(*) AS n, count(DISTINCT feature) AS nd,
               list_sort(coalesce(list(DISTINCT feature) FILTER (kind NOT IN ('centered', 'positive')), [])) AS bad_kind,
               list_sort(coalesce(list(DISTINCT feature) FILTER (scale = 0), [])) AS zero_scale
        FROM s GROUP BY fit_id)
SELECT fit_id,
       list_sort(list_filter({list(_features)}, lambda f: NOT list_contains(feats, f))) AS missing,
       list_sort(list_filter(feats, lambda f: NOT list_contains({list(_features)}, f))) AS extra,
       bad_kind, zero_scale,
       len(list_filter({list(_features)}, lambda f: NOT list_contains(feats, f))) = 0 AND len(bad_kind) = 0 AND n = nd
         AS usable
FROM per"""

APPLY_SAVED_SCALES_SQL = f"""WITH {_RECORDS},
scales AS (
  SELECT {", ".join(f"max(scale) FILTER (feature = '{f}') AS s_{f}" for f in _features)}
  FROM saved_scales WHERE fit_id = 'nconst_32'),
ordered AS (SELECT *, {_PT_ORDER} AS o FROM records WHERE {_VALID})
SELECT split, shard_file, shard_row,
       list_transform(range(1, 33), lambda i: [{", ".join(f"({_top_k(f, 32)}[i]::DOUBLE / (s_{f} + 1e-8))::FLOAT" for f in _features)}]) AS x
FROM ordered, scales"""
