"""What a jet looks like as a whole: its summed momentum, mass and shape, and its image.

Constituents are summed in sorted order, so their stored order changes no result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from slotframe.functions import arrays as A
from slotframe.functions import checks as C
from slotframe.functions.sql import expr
from slotframe.operators.record import RECORD_KEY
from slotframe.spec import JETS, SlotSpec

# Rows of the pair matrix computed at once, which bounds memory for very long jets.
PAIR_ROWS = 1024
# Jets whose pairs are held at once when whole batches are summarised.
BATCH_JETS = 512


def _pair_sum(pt: np.ndarray, eta: np.ndarray, phi: np.ndarray) -> float:
    """Both pT times the straight distance, summed over unordered pairs."""
    order = np.lexsort((phi, eta, pt))
    pt, eta, phi = pt[order], eta[order], phi[order]
    total = 0.0
    for first in range(0, len(pt), PAIR_ROWS):
        rows = slice(first, first + PAIR_ROWS)
        distance = np.hypot(eta[rows, None] - eta, phi[rows, None] - phi)
        total += float(np.triu(pt[rows, None] * pt * distance, first + 1).sum())
    return total


@F.arrow_udf(DoubleType())
def pair_sum(pt: pa.Array, eta: pa.Array, phi: pa.Array) -> pa.Array:
    """``_pair_sum`` of each jet. The pairs grow with the square of the constituents, which
    numpy handles far faster than nested SQL lambdas."""
    with np.errstate(all="ignore"):
        jets = zip(*([np.asarray(v.values, np.float64) for v in column] for column in (pt, eta, phi)))
        return pa.array([_pair_sum(*jet) for jet in jets], pa.float64())


def substructure(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Momentum, mass and shape of every distinct record whose lists are complete and of one
    length. Shapes are null where the constituents' pT adds up to 0."""

    def total(values: str) -> str:
        return A.sum_double_sql(f"array_sort({values})")

    widened = "transform(j1_pt, _v -> CAST(_v AS DOUBLE))"
    sums = df.where(C.clean_lists(spec.features)).select(
        *RECORD_KEY,
        F.size("j1_pt").alias("n"),
        *[expr(total(f"j1_{axis}"), f"_{axis}") for axis in ("px", "py", "pz", "e", "pt")],
        expr(total(f"zip_with({widened}, j1_deltaR, (_v, _r) -> _v * _r)"), "_width"),
        expr(total(f"transform({widened}, _v -> _v * _v)"), "_squares"),
        "j1_pt", "j1_etarel", "j1_phirel",
    )
    jets = sums.withColumn("_pairs", pair_sum("j1_pt", "j1_etarel", "j1_phirel")).dropDuplicates(list(RECORD_KEY))
    return jets.select(
        F.substring_index("shard_file", "-", 1).alias("split"),
        *RECORD_KEY,
        "n",
        expr("sqrt(_px * _px + _py * _py)", "pt"),
        expr("sqrt(greatest(_e * _e - _px * _px - _py * _py - _pz * _pz, 0D))", "mass"),
        expr("_width / nullif(_pt, 0D)", "girth"),
        expr("sqrt(_squares) / nullif(_pt, 0D)", "dispersion"),
        expr("_pairs / nullif(_pt * _pt, 0D)", "correlation"),
    )


def images(df: DataFrame, side: int = 100) -> DataFrame:
    """A sparse ``side`` x ``side`` image of every distinct record: the pixels that hold
    constituents, ascending, and the pT in each. It covers -1 up to 1 in both relative angles;
    constituents outside are dropped. Records whose three lists are incomplete are left out."""

    def step(angle: str) -> str:
        return f"floor({side / 2}D * (CAST(get({angle}, _i) AS DOUBLE) + 1))"

    def inside(angle: str) -> str:
        return f"get({angle}, _i) >= -1 AND get({angle}, _i) < 1"

    pixel = (
        f"IF({inside('j1_etarel')} AND {inside('j1_phirel')}, "
        f"CAST({side} * {step('j1_etarel')} + {step('j1_phirel')} AS INT), NULL)"
    )
    hits = df.where(C.clean_lists(("j1_pt", "j1_etarel", "j1_phirel"))).select(
        *RECORD_KEY,
        "label",
        expr(
            f"array_sort(filter(transform(j1_pt, (_v, _i) -> named_struct('pixel', {pixel}, 'pt', CAST(_v AS DOUBLE))), "
            "_h -> _h.pixel IS NOT NULL))",
            "_hits",
        ),
    )
    # Where each pixel's run of constituents starts in the sorted list.
    runs = hits.withColumn(
        "_starts",
        expr("filter(sequence(0, size(_hits)), _i -> _i < size(_hits) AND NOT get(_hits, _i).pixel <=> get(_hits, _i - 1).pixel)"),
    )
    return runs.select(
        F.substring_index("shard_file", "-", 1).alias("split"),
        *RECORD_KEY,
        expr("transform(_starts, _s -> get(_hits, _s).pixel)", "pixels"),
        expr(
            "transform(_starts, (_s, _j) -> aggregate(slice(_hits, _s + 1, coalesce(get(_starts, _j + 1), size(_hits)) - _s), "
            "0D, (_a, _h) -> _a + _h.pt))",
            "intensity",
        ),
        "label",
    ).dropDuplicates(list(RECORD_KEY))


def _prongs(pt: np.ndarray, eta: np.ndarray, phi: np.ndarray) -> np.ndarray:
    """A row of numbers for each jet (a row of slots) that show how many prongs it has and how
    heavy it is. Empty slots have no pT and so no weight."""
    total = pt.sum(axis=1, keepdims=True)
    share = np.divide(pt, total, out=np.zeros_like(pt), where=total > 0)
    apart = np.hypot(eta[:, :, None] - eta[:, None], phi[:, :, None] - phi[:, None])
    pairs = share[:, :, None] * share[:, None]
    half, one, two = ((pairs * apart**power).sum(axis=(1, 2)) for power in (0.5, 1, 2))
    three = (pairs * apart * (apart @ (share[:, :, None] * apart))).sum(axis=(1, 2))
    leading = -np.sort(-share, axis=1)[:, :4]
    leading = np.pad(leading, ((0, 0), (0, 4 - leading.shape[1])))
    return np.column_stack([
        (pt > 0).sum(axis=1), total, np.sqrt((share**2).sum(axis=1)), half, one, two, total[:, 0] * np.sqrt(two),
        three, three / np.maximum(one, 1e-12) ** 2, three / np.maximum(one, 1e-12) ** 3, leading,
    ])


def prongs(x: str, scales: dict[str, float], spec: SlotSpec = JETS) -> Column:
    """14 numbers for each jet of a column of scaled slots: its constituents and pT, how its pT
    is spread over pairs and triples of constituents, its mass in the limit of narrow jets, and
    the shares of its four leading constituents. ``scales`` are the features' divisors. Numbers
    that can't be computed are NaN."""
    wanted = [(spec.features.index(f), scales[f]) for f in ("j1_pt", "j1_etarel", "j1_phirel")]
    width = len(spec.features)

    @F.arrow_udf(ArrayType(DoubleType()))
    def summary(column: pa.Array) -> pa.Array:
        found = []
        with np.errstate(all="ignore"):
            for first in range(0, len(column), BATCH_JETS):
                part = column.slice(first, BATCH_JETS)
                slots = part.flatten().flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1, width)
                found += _prongs(*(slots[:, :, i].astype(np.float64) * scale for i, scale in wanted)).tolist()
        return pa.array(found, pa.list_(pa.float64()))

    return summary(x)
