"""Record statistics that have no single exact answer, checked against their bounds."""

import os

from pyspark.sql import functions as F

from slotframe.operators import stats
from slotframe.plans import audits
from tests.conftest import tables_dir


def test_quantiles_fall_within_one_percent_of_their_rank(spark):
    t = tables_dir("sf0.01")
    got = {r["split"]: r for r in audits.multiplicity_quantiles(spark, t).collect()}
    rec = spark.read.parquet(os.path.join(t, "record_jets.parquet")).dropDuplicates(["shard_file", "shard_row"])
    rows = rec.where(F.col("j1_pt").isNotNull()).select(
        F.substring_index("shard_file", "-", 1).alias("split"), F.size("j1_pt").alias("n")
    ).collect()
    for split, r in got.items():
        ns = sorted(x["n"] for x in rows if x["split"] == split)
        assert r["jets"] == len(ns)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(ns) if v == r[col]]
            assert ranks, (split, col)
            target = q * len(ns)
            assert min(abs(rk - target) for rk in ranks) <= max(1.0, 0.01 * len(ns)) + 1


def test_card_table_keeps_its_heading_and_groups_digits(spark):
    labels = [("test-00000-of-00001.parquet", i, i % 2) for i in range(1234)] + [("train-00000-of-00001.parquet", 0, 5)]
    df = spark.createDataFrame(labels, "shard_file string, shard_row int, label tinyint")
    lines = [r["text"] for r in stats.card_table(df).orderBy("line").collect()]
    assert lines[2:] == ["| `train` | 1 | 0 | 0 | 0 | 0 | 0 |", "| `test` | 1,234 | 617 | 617 | 0 | 0 | 0 |"]
    assert [r["text"] for r in stats.card_table(df.limit(0)).orderBy("line").collect()] == lines[:2]
