"""Ingest and record checks, in both forms: violating rows and a failing job."""

import pytest

from slotframe.operators import audits as au

BLOCK_SCHEMA = (
    "archive string, source_file string, source_row int, block array<array<double>>, "
    "scalars array<double>, feature_pos array<int>, key_pos int, flag_pos array<int>"
)
# Where the features, the sort key and the class flags stand in a file.
LAYOUT = (list(range(16)), 5, list(range(53, 58)))


def slot(pt):
    s = [0.0] * 16
    s[0], s[5] = 1.0, pt
    return s


def jet(row, pts, flags=(1.0, 0.0, 0.0, 0.0, 0.0), file="jetImage_0_150p_0_9"):
    block = [slot(p) for p in pts] + [[0.0] * 16] * (150 - len(pts))
    return ("train", file, row, block, [0.0] * 53 + list(flags) + [0.0], *LAYOUT)


def test_bounded_join_falls_back_to_a_shuffle_join(spark):
    from slotframe.operators.joins import join_bounded

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    plan = join_bounded(big, small, "k", max_rows=0)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan
    assert join_bounded(big, small, "k", max_rows=0).count() == 10


def test_clean_list_test_catches_nulls_and_nans(spark):
    from slotframe.functions import checks as C

    df = spark.createDataFrame(
        [([1.0, 2.0],), ([1.0, None],), ([float("nan")],), (None,), ([],), ([None, float("nan")],)],
        "c array<float>",
    )
    got = [r[0] for r in df.selectExpr(f"coalesce({C.clean_list_sql('c')}, false)").collect()]
    assert got == [True, False, False, False, True, False]


def test_copies_are_compared_by_digest(spark):
    nan = float("nan")
    pairs = {  # two rows of one key -> whether they are equal
        "nan": ([[1.0, nan]], [[1.0, nan]], True), "null list": (None, None, True), "zeros": ([[-0.0]], [[0.0]], True),
        "null moved": ([[None, 1.0]], [[1.0, None]], False), "border moved": ([[1.0], [2.0, 3.0]], [[1.0, 2.0], [3.0]], False),
        "null or empty": (None, [], False), "inner null or empty": ([None], [[]], False), "value": ([[1.0]], [[2.0]], False),
    }
    rows = [(key, value, 7) for key, (a, b, _) in pairs.items() for value in (a, b)] + [("single", [[1.0]], 7)]
    found = au.duplicate_rows(spark.createDataFrame(rows, "key string, v array<array<double>>, n int"), ["key"])
    assert {r["key"]: (r["copies"], r["identical"]) for r in found.collect()} == {k: (2, same) for k, (_, _, same) in pairs.items()}
    exchanged = found._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert " v#" not in exchanged and "SortMergeJoin" not in exchanged
