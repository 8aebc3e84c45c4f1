"""Property tests against small independent NumPy models, and plan checks."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from slotframe.operators import splits as sp

values = st.floats(min_value=-4, max_value=4, allow_nan=False, width=32)
pts = st.sampled_from([0.5, 1.0, 1.0, 2.0, 3.5])  # repeats make ties common
element = st.tuples(values, pts, values)
records = st.lists(st.lists(element, min_size=0, max_size=6), min_size=1, max_size=12)


def model_top_k(x, k):
    order = np.argsort(-x[:, :, 1], axis=1, kind="stable")
    x = np.take_along_axis(x, order[:, :, None], axis=1)
    return x[:, :k, :] if k <= x.shape[1] else np.concatenate([x, np.zeros((x.shape[0], k - x.shape[1], 3))], axis=1)


def frame(spark, recs):
    rows = [
        (f"s-{i}", [float(e[0]) for e in r], [float(e[1]) for e in r], [float(e[2]) for e in r])
        for i, r in enumerate(recs)
    ]
    return spark.createDataFrame(rows, "shard_file string, a array<float>, pt array<float>, b array<float>")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records)
def test_stripping_inverts_padding(spark, recs):
    from slotframe.functions import arrays as A

    blocks = [([list(map(float, e)) for e in r if any(v != 0 for v in e)] + [[0.0, 0.0, 0.0]] * 3,) for r in recs]
    df = spark.createDataFrame(blocks, "block array<array<double>>")
    back = df.select(A.real_slots("block").alias("r")).collect()
    for (b,), row in zip(blocks, back):
        assert row["r"] == [s for s in b if any(v != 0 for v in s)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=1, max_value=400), parts=st.integers(min_value=1, max_value=6))
def test_split_is_disjoint_complete_and_exact(spark, n, parts):
    keys = spark.range(n).selectExpr("'f' AS source_file", "CAST(id AS INT) AS source_row").repartition(parts)
    out = sp.seeded_split(keys, rows_per_bucket=32).collect()
    assert sorted(r["source_row"] for r in out) == list(range(n))
    held = [r for r in out if r["split"] == "validation"]
    assert len(held) == -(-n // 5)
    assert sorted(r["position"] for r in held) == list(range(len(held)))
