"""Ranking, truncation, densifying and labels on hand-computed cases."""

import math

import pytest

from slotframe.functions import arrays as A
from slotframe.functions import labels as L


def tiny_frame(spark, pts):
    rows = [("s-00000-of-00001.parquet", i, [float(t) for t in range(len(p))], [float(x) for x in p], "s") for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "shard_file string, shard_row int, tag array<float>, pt array<float>, split string")


def test_nan_ranks_last_and_negative_zero_ties_with_zero(spark):
    df = spark.createDataFrame([([float("nan"), 1.0, -0.0, 0.0, 2.0],)], "pt array<float>")
    assert df.select(A.descending_order("pt").alias("o")).collect()[0]["o"] == [4, 1, 2, 3, 0]


def test_one_hot_and_decode_round_trip(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "label tinyint")
    y = df.select("label", L.one_hot("label", 5).alias("y"))
    back = y.select("label", L.decode_flags("y").alias("decoded")).collect()
    assert all(r["label"] == r["decoded"] for r in back)


@pytest.mark.parametrize(
    "flags,label",
    [
        ([0.5, 0.5, 0.0, 0.0, 0.0], 0),
        ([0.0, 0.0, 0.0, 0.0, 0.0], 0),
        ([0.0, 0.0, 0.0, 1.0, 0.0], 3),
        ([0.0, 1.0, float("nan"), 0.0, 0.0], 2),
        ([0.0, 0.2, 0.3, 0.3, 0.0], 2),
    ],
)
def test_decode_picks_the_first_largest_flag(spark, flags, label):
    df = spark.createDataFrame([(flags,)], "f array<double>")
    assert df.select(L.decode_flags("f").alias("l")).collect()[0]["l"] == label
