"""The export from raw blocks to published shards."""

import glob
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from slotframe.operators import blocks as bl
from slotframe.plans import export
from slotframe.plans.publish import write_shards
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def inputs(spark):
    t = tables_dir("sf0.01")
    return spark.read.parquet(f"{t}/jet_blocks.parquet"), spark.read.parquet(f"{t}/block_names.parquet")


def test_dirty_blocks_fail_the_export_naming_a_file(spark, inputs):
    jets, names = inputs
    with pytest.raises(ValueError, match="first file"):
        export.build_record(jets, names)


def test_rejected_files_are_reported_with_their_jets(spark, inputs):
    jets, _ = inputs
    report = export.build_dataset(spark, tables_dir("sf0.01"))
    rows = {r["outcome"]: r["n"] for r in report.groupBy("outcome").agg(F.sum("rows").alias("n")).collect()}
    assert rows["rejected"] > 0
    assert rows["written"] + rows["rejected"] == jets.select(*bl.BLOCK_KEY).distinct().count()


def test_blocks_are_read_once(spark, inputs):
    checked = export.checked_jets(*inputs)
    record = export.split_record(checked, export.REJECT_FILES)
    assert "jet_blocks" not in " ".join(record.inputFiles())


def test_observables_follow_their_names_not_their_places(spark, inputs):
    jets, names = inputs
    swap = lambda c, i, j: F.concat(F.slice(c, j, 1), F.slice(c, 2, j - 2), F.slice(c, i, 1), F.slice(c, j + 1, 99))
    here = F.col("source_file") == names.agg(F.max("source_file")).first()[0]
    swapped_names = names.withColumn("jet_names", F.when(here, swap("jet_names", 1, 5)).otherwise(F.col("jet_names")))
    swapped_jets = jets.withColumn("scalars", F.when(here, swap("scalars", 1, 5)).otherwise(F.col("scalars")))
    columns = [*bl.BLOCK_KEY, "j_obs00", "j_obs04", "label"]
    want, got = (export.checked_jets(*x).select(*columns) for x in ((jets, names), (swapped_jets, swapped_names)))
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
