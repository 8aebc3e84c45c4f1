"""Ordinals and splits: exact sizes, gapless numbers, independence from partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotframe.operators import splits as sp


def keys(spark, files, partitions=1):
    rows = [("train", f, r) for f, n in files for r in range(n)]
    return spark.createDataFrame(rows, "archive string, source_file string, source_row int").repartition(partitions)


def test_ordinal_follows_code_point_file_order_then_row(spark):
    df = keys(spark, [("jetImage_2_150p_0_3", 3), ("jetImage_10_150p_0_2", 2)])
    out = {(r["source_file"], r["source_row"]): r["ordinal"] for r in sp.ordinal(df).collect()}
    assert out[("jetImage_10_150p_0_2", 0)] == 0
    assert out[("jetImage_2_150p_0_3", 0)] == 2
    assert sorted(out.values()) == list(range(5))


def test_ordinal_is_gapless_with_small_buckets_and_any_partitioning(spark):
    files = [("a", 37), ("b", 5), ("c", 64)]
    first = {tuple(r[:3]): r["ordinal"] for r in sp.ordinal(keys(spark, files, 1), rows_per_bucket=8).collect()}
    second = {tuple(r[:3]): r["ordinal"] for r in sp.ordinal(keys(spark, files, 7), rows_per_bucket=8).collect()}
    assert first == second
    assert sorted(first.values()) == list(range(106))


@pytest.mark.parametrize("n,val,train", [(12, 3, 9), (137, 28, 109), (5, 1, 4), (1, 1, 0)])
def test_seeded_split_sizes_are_exact(spark, n, val, train):
    df = keys(spark, [("f", n)]).select("source_file", "source_row")
    out = sp.seeded_split(df).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in out}
    assert counts.get("validation", 0) == val and counts.get("train", 0) == train


def test_seeded_split_is_repeatable_and_partition_independent(spark):
    df1 = keys(spark, [("f", 300), ("g", 77)], 1).select("source_file", "source_row")
    df2 = keys(spark, [("f", 300), ("g", 77)], 9).select("source_file", "source_row")
    a = sorted(tuple(r) for r in sp.seeded_split(df1, rows_per_bucket=16).collect())
    b = sorted(tuple(r) for r in sp.seeded_split(df2, rows_per_bucket=16).collect())
    assert a == b
    for split in ("train", "validation"):
        pos = sorted(r[3] for r in a if r[2] == split)
        assert pos == list(range(len(pos)))


def test_legacy_index_reproduces_the_seeded_permutation(spark):
    idx = sp.legacy_permutation_index(spark, 12).collect()
    val = [r["ordinal"] for r in sorted(idx, key=lambda r: r["position"]) if r["split"] == "validation"]
    train = [r["ordinal"] for r in sorted(idx, key=lambda r: r["position"]) if r["split"] == "train"]
    assert val == [10, 9, 0]
    assert train == [8, 5, 2, 1, 11, 4, 7, 3, 6]
    p = np.random.RandomState(42).permutation(137)
    big = sp.legacy_permutation_index(spark, 137).where(F.col("split") == "validation").orderBy("position").collect()
    assert [r["ordinal"] for r in big] == list(p[:28])


def test_take_by_index_selects_and_places_rows(spark):
    df = sp.ordinal(keys(spark, [("f", 12)]))
    index = sp.index_by_ordinal(df.select("ordinal"))
    out = sp.take_by_index(df, index).collect()
    val = sorted((r["position"], r["ordinal"]) for r in out if r["split"] == "validation")
    assert val == [(0, 0), (1, 5), (2, 10)]
    train = sorted((r["position"], r["ordinal"]) for r in out if r["split"] == "train")
    assert [o for _, o in train] == [1, 2, 3, 4, 6, 7, 8, 9, 11]


def test_take_by_index_does_not_depend_on_partitioning(spark):
    results = []
    for parts in (1, 5):
        df = sp.ordinal(keys(spark, [("b", 9), ("a", 14)], parts), rows_per_bucket=4)
        index = sp.index_by_ordinal(df.select("ordinal"))
        results.append(sorted(tuple(r) for r in sp.take_by_index(df, index).select("source_file", "source_row", "split", "position").collect()))
    assert results[0] == results[1]
