"""Fitting and applying per-feature scales.

A scale is fitted on the truncated, zero-padded training records: ``positive``
features take the maximum, ``centered`` ones half the range (max - min). Padding zeros
take part whenever some record has fewer than ``k`` real elements. Applying divides
each value by ``scale + eps`` in double and rounds to float; nothing is centred or
clipped, and padding stays zero.

The fit is one aggregate returning two doubles per feature; applying uses the scales
as literals, so scaling is a narrow projection with no shuffle or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotframe.functions import arrays as A
from slotframe.functions.sql import double_literal, expr, q
from slotframe.spec import JETS, KINDS, SlotSpec

DEFAULT_EPS = 1e-8

SCALE_SCHEMA = T.StructType(
    [
        T.StructField("feature_idx", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("scale", T.DoubleType(), False),
    ]
)


def kept_ranges(df: DataFrame, spec: SlotSpec = JETS, k: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``rows`` and, per feature, the min and max over the ``k`` leading
    slots of every record, padding zeros included (a zero enters when a record has
    fewer than ``k`` elements). Wide: one column pair per feature
    (``<feature>__min``, ``<feature>__max``). Expects valid records."""
    k = spec.effective_k(k)
    ordered = df.select(
        *by, *spec.features, expr(A.leading_sql(A.descending_order_sql(q(spec.sort_key)), k), "_order")
    )
    pad = f"CASE WHEN size(_order) < {k} THEN 0D END"
    per_row = []
    for f in spec.features:
        g = A.gather_sql(q(f), "_order")
        per_row += [
            expr(f"least(CAST(array_min({g}) AS DOUBLE), {pad})", f"{f}__min"),
            expr(f"greatest(CAST(array_max({g}) AS DOUBLE), {pad})", f"{f}__max"),
        ]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in spec.features:
        aggs += [F.min(f"{f}__min").alias(f"{f}__min"), F.max(f"{f}__max").alias(f"{f}__max")]
    return ordered.select(*by, *per_row).groupBy(*by).agg(*aggs)


def scale_expr(kind: str, vmin, vmax):
    if kind == "positive":
        return vmax
    return F.lit(0.5) * (vmax - vmin)


def ranges_to_scales(ranges: DataFrame, spec: SlotSpec = JETS, by: Sequence[str] = ()) -> DataFrame:
    """Long form of :func:`kept_ranges`: one row per group and feature with
    ``feature_idx, feature, kind, scale``."""
    structs = [
        F.struct(
            F.lit(i).alias("feature_idx"),
            F.lit(f).alias("feature"),
            F.lit(spec.kind_of(f)).alias("kind"),
            scale_expr(spec.kind_of(f), F.col(f"{f}__min"), F.col(f"{f}__max")).cast("double").alias("scale"),
        )
        for i, f in enumerate(spec.features)
    ]
    return ranges.select(*by, F.inline(F.array(*structs)))


def fit_scales(df: DataFrame, spec: SlotSpec = JETS, k: int | None = None) -> list[tuple[int, str, str, float]]:
    """Fit one scale per feature on ``df`` (the valid training records). Returns
    ``[(feature_idx, feature, kind, scale), ...]`` in feature order. An empty input is
    an error, as is a feature of unknown kind."""
    for f in spec.features:
        spec.kind_of(f)
    row = kept_ranges(df, spec, k).collect()
    if not row or row[0]["rows"] == 0:
        raise ValueError("cannot fit scales: the training split has no valid record")
    return scales_of(row[0], spec)


def scales_of(ranges, spec: SlotSpec = JETS) -> list[tuple[int, str, str, float]]:
    """The scales that one row of :func:`kept_ranges` gives, in feature order."""
    out = []
    for i, f in enumerate(spec.features):
        vmin, vmax = float(ranges[f"{f}__min"]), float(ranges[f"{f}__max"])
        kind = spec.kind_of(f)
        scale = vmax if kind == "positive" else 0.5 * (vmax - vmin)
        out.append((i, f, kind, scale))
    return out


def scales_frame(spark: SparkSession, scales) -> DataFrame:
    """Scale list -> DataFrame ``feature_idx, feature, kind, scale``."""
    return spark.createDataFrame([tuple(s) for s in scales], SCALE_SCHEMA)


def check_scales(scales, spec: SlotSpec = JETS, eps: float = DEFAULT_EPS) -> dict[str, float]:
    """Validate a scale set for :func:`apply_scales` and return ``{feature: scale}``.
    Every feature needs exactly one entry of a known kind, and ``scale + eps`` must not
    be zero."""
    by_feature: dict[str, list] = {}
    for _, feature, kind, scale in scales:
        by_feature.setdefault(feature, []).append((kind, scale))
    out = {}
    for f in spec.features:
        entries = by_feature.get(f, [])
        if len(entries) != 1:
            raise ValueError(f"scale set must hold exactly one entry for {f!r}, found {len(entries)}")
        kind, scale = entries[0]
        if kind not in KINDS:
            raise ValueError(f"unknown scale kind {kind!r} for feature {f!r}")
        if float(scale) + eps == 0.0:
            raise ValueError(f"scale of {f!r} plus eps is zero; division is undefined")
        out[f] = float(scale)
    return out


def apply_scales(
    df: DataFrame, scales, spec: SlotSpec = JETS, eps: float = DEFAULT_EPS, keep=("shard_file", "shard_row", "split")
) -> DataFrame:
    """Divide each (truncated, padded) feature list by its scale plus ``eps``, in
    double, rounding to float. The scales are literals: a narrow projection."""
    by_feature = check_scales(scales, spec, eps)
    return df.select(
        *keep,
        *[
            expr(f"transform({q(f)}, _x -> CAST(CAST(_x AS DOUBLE) / {double_literal(by_feature[f] + eps)} AS FLOAT))", f)
            for f in spec.features
        ],
    )


def scaled_block(
    df: DataFrame, scales, spec: SlotSpec = JETS, eps: float = DEFAULT_EPS, keep=("split", "shard_file", "shard_row")
) -> DataFrame:
    """``x``: the scaled lists stacked slot-major as ``array<array<float>>``."""
    by_feature = check_scales(scales, spec, eps)
    divisors = [by_feature[f] + eps for f in spec.features]
    return df.select(*keep, expr(A.stack_slots_sql([q(f) for f in spec.features], "float", divisors), "x"))
