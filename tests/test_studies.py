"""Splits, orders, distances, summaries and clusters of records, each against a plain model."""

import itertools
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from slotframe.operators.distributions import class_separation, split_distance, store_summaries, stored_quantiles
from slotframe.operators.epochs import epoch_orders, epoch_stretch
from slotframe.operators.holdout import balanced_holdout, grouped_split
from slotframe.operators.similar import similar_records
from slotframe.operators.subjets import cluster_subjets, clustered
from slotframe.plans import distributions, reconcile, shapes, splits
from slotframe.session import stored
from tests.conftest import duck
from tests.frames import assert_same_rows


def imbalance(counts, held):
    return np.abs(5 * counts[held].sum(axis=0) - counts.sum(axis=0)).sum()


@pytest.mark.parametrize("seed,groups,largest", [(1, 40, 30), (2, 90, 5), (3, 60, 9000), (4, 1, 5), (5, 0, 1)])
def test_no_change_of_one_or_two_groups_improves_a_holdout(seed, groups, largest):
    counts = np.random.default_rng(seed).integers(0, largest, (groups, 5))
    if groups > 1:
        counts[0] = counts.sum(axis=0) // 2  # a group with a third of all rows
    held = balanced_holdout(counts, 5)
    for i, j in itertools.combinations_with_replacement(range(groups), 2):
        changed = held.copy()
        changed[[i, j]] ^= True
        assert imbalance(counts, changed) >= imbalance(counts, held)


def test_a_grouped_split_keeps_groups_whole_and_depends_on_the_rows_alone(spark):
    rng = random.Random(2)
    rows = [(f"file{rng.randint(0, 30)}", i, rng.randint(0, 4)) for i in range(2000)]
    split = lambda rows, n: sorted(map(tuple, grouped_split(spark.createDataFrame(rows, "file string, row int, label int").repartition(n), "file", "label").collect()))
    first = split(rows, 3)
    assert len(first) == len(rows) and first == split(rng.sample(rows, len(rows)), 7)
    assert len({(file, side) for file, *_, side in first}) == len({file for file, *_ in rows})
    assert grouped_split(spark.createDataFrame([], "file string, row int, label int"), "file", "label").isEmpty()


def test_the_archive_is_split_by_source_file(spark, sf001):
    got = splits.grouped_split(spark, sf001).toPandas()
    jets = duck(sf001).execute("SELECT count(DISTINCT (source_file, source_row)) FROM jet_blocks WHERE archive = 'train'").fetchone()[0]
    assert len(got) == jets and (got.groupby("source_file").split.nunique() == 1).all()


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_an_epoch_uses_every_place_once_and_any_stretch_alone_gives_the_same(spark, n):
    rows = spark.range(n).withColumnRenamed("id", "ordinal")
    order = {(r.epoch, r.position): r.ordinal for r in epoch_orders(rows, n, 42, (0, 1)).collect()}
    assert sorted(order) == [(e, p) for e in (0, 1) for p in range(n)]
    for first, last in ((0, n), (n // 2, n // 2 + 3), (n, n + 5)):
        stretch = {(r.epoch, r.position): r.ordinal for r in epoch_stretch(rows, n, 42, 1, first, last).collect()}
        assert stretch == {(1, p): order[1, p] for p in range(first, min(last, n))}


def test_epochs_are_unlike_each_other_and_the_record(spark):
    n = 3000
    rows = spark.range(n).withColumnRenamed("id", "ordinal")
    found = epoch_orders(rows, n, 42, (0, 1, 2)).unionByName(epoch_orders(rows, n, 43, (0,)).withColumn("epoch", F.lit(3))).toPandas()
    orders = [np.arange(n), *(of.sort_values("position").ordinal.to_numpy() for _, of in found.groupby("epoch"))]
    for a, b in itertools.combinations(orders, 2):
        assert abs(np.corrcoef(np.argsort(a), np.argsort(b))[0, 1]) <= 5 / np.sqrt(n)
        following = dict(zip(a, a[1:]))
        assert np.mean([following.get(x) == y for x, y in zip(b, b[1:])]) <= 0.02


def test_train_records_get_an_order_for_each_epoch(spark, odd):
    got = splits.epoch_order(spark, odd).toPandas()
    n = duck(odd).execute("SELECT count(DISTINCT (shard_file, shard_row)) FROM record_jets WHERE shard_file LIKE 'train-%'").fetchone()[0]
    assert all(sorted(of.position) == list(range(n)) for _, of in got.groupby("epoch")) and len(got) == 3 * n


ODD_VALUES = [0.0, -0.0, float("nan"), float("inf"), float("-inf"), None, 1e-45, -1e-45, 1.0, 1.0000001]


def test_distances_equal_the_sorted_model(spark):
    rng = random.Random(4)
    value = lambda shift: rng.choice(ODD_VALUES) if rng.random() < 0.2 else np.float32(rng.gauss(shift, 1)).item()
    rows = [(s, value(i % 3), [value(0.2 * i) for _ in range(rng.randint(0, 9))], None) for i, s in enumerate(["train"] * 400 + ["a"] * 90 + ["b"] * 7)]
    df = spark.createDataFrame(rows, "split string, one float, many array<float>, none float")
    got = {(r.split, r.feature): r for r in split_distance(df, ["one", "many", "none"]).collect()}
    assert len(got) == 6
    for column, feature in ((1, "one"), (2, "many"), (3, "none")):
        of = lambda split: np.sort([v for r in rows if r[0] == split for v in (r[column] if column == 2 else [r[column]]) if v is not None and v == v])
        for split in ("a", "b"):
            x, y = of(split), of("train")
            row = got[split, feature]
            assert (row.n, row.n_train) == (len(x), len(y))
            if column == 3:
                assert row.distance is None
                continue
            points = np.concatenate([x, y])
            gaps = np.searchsorted(x, points, "right") / len(x) - np.searchsorted(y, points, "right") / len(y)
            assert row.distance == pytest.approx(np.abs(gaps).max(), abs=1e-15)


def nearly_alike(spark):
    """A feature of 80,000 values, nearly all different, in two splits; and its true distance."""
    rng = np.random.default_rng(5)
    values = {s: rng.uniform(1, 1.03, (n, 1000)).astype(np.float32) for s, n in (("train", 60), ("a", 20))}
    df = spark.createDataFrame([(s, v.tolist()) for s, of in values.items() for v in of], "split string, many array<float>")
    x, y = (np.sort(values[s].ravel()) for s in ("a", "train"))
    points = np.concatenate([x, y])
    return df, np.abs(np.searchsorted(x, points, "right") / len(x) - np.searchsorted(y, points, "right") / len(y)).max()


def test_few_counts_tell_how_far_apart_similar_splits_are(spark, monkeypatch):
    df, distance = nearly_alike(spark)
    rows = []

    def counted(df, purpose):
        rows.append((out := stored(df, purpose)).count())
        return out

    monkeypatch.setattr("slotframe.operators.distributions.stored", counted)
    assert split_distance(df, ["many"]).first().distance == pytest.approx(distance, abs=1e-15)
    assert max(rows) < 5000


def test_distances_are_the_same_when_too_many_ranges_are_open(spark, monkeypatch):
    df, distance = nearly_alike(spark)
    monkeypatch.setattr("slotframe.operators.distributions.MAX_BROADCAST_ROWS", 10)
    assert split_distance(df, ["many"]).first().distance == pytest.approx(distance, abs=1e-15)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_record_distances_equal_their_statement(spark, tables, request):
    path = request.getfixturevalue(tables)
    assert_same_rows(distributions.split_distance(spark, path).toPandas(), duck(path).execute(distributions.SPLIT_DISTANCE_SQL).fetchdf(), ["split", "feature"])


def test_separation_equals_a_count_of_all_pairs(spark):
    rng = random.Random(3)
    value = lambda shift: rng.choice(ODD_VALUES) if rng.random() < 0.3 else np.float32(rng.gauss(shift, 1)).item()
    labels = [rng.choice([0, 0, 1, 2, 7, None]) for _ in range(300)]
    rows = [(label, value(label or 0), None) for label in labels]
    df = spark.createDataFrame(rows, "label tinyint, one float, none float")
    got = {(r.label, r.feature): r for r in class_separation(df, ["one", "none"], 4).collect()}
    assert len(got) == 8 and all(got[c, "none"][2:] == (0, 0, None) for c in range(4))
    known = [(label, v) for label, v, _ in rows if label in (0, 1, 2) and v is not None and v == v]
    for c in range(4):
        own, other = ([v for label, v in known if (label == c) == same] for same in (True, False))
        wins = sum((a > b) + (a == b) / 2 for a in own for b in other)
        assert got[c, "one"][2:] == (len(own), len(other), pytest.approx(wins / len(own) / len(other), abs=1e-14) if own else None)
    assert {r.auc for r in class_separation(df.limit(0), ["one"], 4).collect()} == {None}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_observable_power_equals_its_statement(spark, tables, request):
    path = request.getfixturevalue(tables)
    assert_same_rows(distributions.observable_power(spark, path).toPandas(), duck(path).execute(distributions.OBSERVABLE_POWER_SQL).fetchdf(), ["label", "feature"])


def test_quantiles_come_from_stored_summaries_within_their_error(spark, tmp_path):
    draw = np.random.default_rng(1)
    data = {f"s-{i}": draw.normal(i, 1 + i, 4000).astype(np.float32) for i in range(8)}
    frame = lambda shards: spark.createDataFrame([(s, float(v), [float(v), None, float("nan")], None) for s in shards for v in data[s]], "shard_file string, v float, vs array<float>, w float")
    path = str(tmp_path / "summaries")
    store_summaries(frame(data), ["v", "vs", "w"], path)
    other = sorted(p.name for p in (tmp_path / "summaries" / "shard_file=s-1").iterdir())
    data["s-0"] = data["s-0"][:500] + np.float32(50)
    store_summaries(frame(["s-0"]), ["v", "vs", "w"], path)  # a shard that changed
    assert other == sorted(p.name for p in (tmp_path / "summaries" / "shard_file=s-1").iterdir())
    got = {r.feature: r for r in stored_quantiles(spark, path, F.array(F.lit("all")), {"low": 0.01, "middle": 0.5, "high": 0.99}).collect()}
    values = np.concatenate(list(data.values()))
    for feature in ("v", "vs"):
        assert got[feature].n == len(values)
        for q, found in ((0.01, got[feature].low), (0.5, got[feature].middle), (0.99, got[feature].high)):
            assert found in values and (values < found).mean() <= q + 0.005 and (values <= found).mean() >= q - 0.005
    assert (got["w"].n, got["w"].middle) == (0, None)


def agreeing(a, b):
    same = lambda x, y: x == y or (x != x and y != y) or (np.isfinite([x, y]).all() and abs(x - y) <= 0.01 * max(abs(x), abs(y)))
    return sum(x is not None and y is not None and same(x, y) for x, y in zip(a, b))


def test_similar_records_are_found_among_others(spark):
    rng = random.Random(8)
    names = [f"o{i}" for i in range(20)]
    left = [[rng.choice([rng.gauss(0, 9), 0.0, float("nan"), float("inf"), -5.0]) for _ in names] for _ in range(300)]
    right = [[v * 1.009 for v in row[:18]] + [1.0, 2.0] for row in left[:200]] + [[rng.gauss(0, 9) for _ in names] for _ in range(300)] + [[None] * 20]
    frame = lambda rows: spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, " + ", ".join(f"{n} double" for n in names))
    got = {(r.left_id, r.right_id): r.agreeing for r in similar_records(frame(left), frame(right), ["id"], names, 18).collect()}
    expected = {(i, j): n for i, a in enumerate(left) for j, b in enumerate(right) if (n := agreeing(a, b)) >= 18}
    assert got.items() <= expected.items() and len(got) >= 0.95 * len(expected) >= 190


def test_no_test_jet_stands_in_train(spark, sf001):
    record = spark.read.parquet(f"{sf001}/record_jets.parquet")
    leaked = record.where("shard_file LIKE 'test-%' AND shard_row < 3").withColumn("shard_file", F.concat(F.lit("train-x-"), "shard_file"))
    got = reconcile.similar_jets(record.unionByName(leaked)).where("train_file LIKE 'train-x-%' AND test_row = train_row").distinct()
    assert {r.agreeing for r in got.collect()} == {53} and got.count() == leaked.select("shard_file", "shard_row").distinct().count()


def clusters_model(pt, eta, phi, radius):
    left = [(p, e, f, [i]) for i, (p, e, f) in enumerate(zip(pt, eta, phi))]
    while True:
        pairs = [(np.sqrt((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2), a[3][0], b[3][0], a, b) for a, b in itertools.combinations(left, 2)]
        apart, *_, a, b = min(pairs, key=lambda p: p[:3], default=(radius, None, None))
        if apart >= radius:
            return [(p, e, f, sorted(m)) for p, e, f, m in sorted(left, key=lambda c: (-c[0], c[3][0]))]
        total = a[0] + b[0]
        merged = (total, (a[0] * a[1] + b[0] * b[1]) / total, (a[0] * a[2] + b[0] * b[2]) / total, a[3] + b[3])
        left = [merged if c is a else c for c in left if c is not b]


@pytest.mark.parametrize("seed", range(12))
def test_clusters_equal_the_pairwise_model(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(0, 30))
    # Places on a grid, so that many pairs are equally near.
    pt, eta, phi = draw.integers(1, 5, n).astype(float), draw.integers(0, 8, n) / 16, draw.integers(0, 8, n) / 16
    assert clustered(pt, eta, phi, 0.2) == clusters_model(pt, eta, phi, 0.2)


def test_subjets_are_rows_and_empty_jets_give_none(spark):
    jets = spark.createDataFrame([("a", [3.0, 1.0, 2.0], [0.0, 1.0, 0.1], [0.0, 1.0, 0.0]), ("b", [], [], [])], "id string, pt array<float>, eta array<float>, phi array<float>")
    got = [(r.id, r.subjet, r.pt, r.constituents) for r in cluster_subjets(jets, "pt", "eta", "phi", ["id"]).orderBy("subjet").collect()]
    assert got == [("a", 0, 5.0, [0, 2]), ("a", 1, 1.0, [1])]


def test_every_usable_constituent_is_in_one_subjet(spark, odd):
    got = shapes.cluster_subjets(spark, odd).toPandas()
    used = got.groupby(["shard_file", "shard_row"]).constituents.apply(lambda c: sorted(i for part in c for i in part))
    lengths = duck(odd).execute("SELECT shard_file, shard_row, max(len(j1_pt)) AS n FROM record_jets GROUP BY ALL").fetchdf().set_index(["shard_file", "shard_row"]).n
    assert len(used) > 100 and all(of == list(range(lengths[key])) for key, of in used.items())
