"""Fitting, applying and storing scales."""

import math

import pytest

from slotframe.operators import scaling as sc
from slotframe.plans import scaling as plans


def lists(spark, rows):
    return spark.createDataFrame(rows, "eta array<float>, pt array<float>")


def test_store_round_trips_bit_for_bit_and_missing_store_is_an_error(spark, tmp_path):
    scales = [(0, "eta", "centered", 0.5), (1, "pt", "positive", 2.0000000000000004)]
    path = str(tmp_path / "scales")
    plans.save_scales(sc.scales_frame(spark, scales), path)
    back = [tuple(r) for r in plans.load_scales(spark, path).collect()]
    assert back == scales
    with pytest.raises(FileNotFoundError):
        plans.load_scales(spark, str(tmp_path / "never-written"))
