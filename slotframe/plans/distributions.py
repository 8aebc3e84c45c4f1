"""Jobs that compare and summarise the values of all features of the record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions.record import split_is, split_of
from slotframe.operators import distributions as ds
from slotframe.operators.record import RECORD_KEY, records_once
from slotframe.plans.common import record_table, tagged
from slotframe.plans.sqltext import RECORDS
from slotframe.session import scratch_path
from slotframe.spec import JETS, SlotSpec

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def split_distance(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """How far each feature of validation and test is distributed differently from train."""
    return ds.split_distance(tagged(records_once(record_table(spark, tables_dir))), [*spec.observables, *spec.features])


def feature_sketches(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Quantiles of every feature for each split and for all shards, from summaries that are
    stored for each shard first."""
    path = scratch_path(spark, "feature-summaries")
    ds.store_summaries(records_once(record_table(spark, tables_dir)), [*spec.observables, *spec.features], path)
    return ds.stored_quantiles(spark, path, F.array(split_of("shard_file"), F.lit("all")), QUANTILES)


def observable_power(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """How well each jet observable alone tells each class of the train split from the others,
    to choose a tagger's inputs."""
    train = record_table(spark, tables_dir).where(split_is("train")).select(*RECORD_KEY, "label", *spec.observables)
    return ds.class_separation(records_once(train), spec.observables, spec.n_classes)


# -- DuckDB statements of the results (tests) ----------------------------------------

_LONG = "\nUNION ALL\n".join(
    [f"SELECT split, '{f}' AS feature, {f} AS v FROM records" for f in JETS.observables]
    + [f"SELECT split, '{f}' AS feature, unnest({f}) AS v FROM records" for f in JETS.features]
)
SPLIT_DISTANCE_SQL = f"""WITH {RECORDS},
long AS (SELECT split, feature, v + 0 AS v FROM ({_LONG}) WHERE v IS NOT NULL AND NOT isnan(v)),
sides AS (SELECT s.split, l.feature, l.v, (l.split <> 'train')::INT AS own
  FROM long l JOIN (SELECT DISTINCT split FROM records WHERE split <> 'train') s ON l.split IN (s.split, 'train')),
counts AS (SELECT split, feature, v, sum(own) AS n, sum(1 - own) AS t FROM sides GROUP BY ALL),
cumulated AS (SELECT split, feature, sum(n) OVER w AS n_to, sum(t) OVER w AS t_to,
    sum(n) OVER (PARTITION BY split, feature) AS n, sum(t) OVER (PARTITION BY split, feature) AS t
  FROM counts WINDOW w AS (PARTITION BY split, feature ORDER BY v))
SELECT split, feature, max(n)::BIGINT AS n, max(t)::BIGINT AS n_train,
       CASE WHEN max(n) > 0 AND max(t) > 0 THEN max(abs(n_to / n - t_to / t)) END AS distance
FROM cumulated GROUP BY split, feature"""

# Ranks instead of running counts: a class's mean rank among all values gives its share of wins.
_OBSERVED = "\nUNION ALL\n".join(f"SELECT label, '{f}' AS feature, {f} + 0 AS v FROM train" for f in JETS.observables)
OBSERVABLE_POWER_SQL = f"""WITH {RECORDS},
train AS (SELECT * FROM records WHERE split = 'train' AND label BETWEEN 0 AND {JETS.n_classes - 1}),
ranked AS (SELECT label, feature,
    rank() OVER (PARTITION BY feature ORDER BY v) + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS r
  FROM ({_OBSERVED}) WHERE v IS NOT NULL AND NOT isnan(v)),
sums AS (SELECT feature, label, count(*) AS n, sum(r) AS r FROM ranked GROUP BY ALL),
wanted AS (SELECT c.label::TINYINT AS label, f.feature
  FROM range({JETS.n_classes}) c(label), unnest([{", ".join(f"'{f}'" for f in JETS.observables)}]) f(feature)),
sized AS (SELECT w.label, w.feature, coalesce(s.n, 0) AS n_class, s.r,
    sum(coalesce(s.n, 0)) OVER (PARTITION BY w.feature) - coalesce(s.n, 0) AS n_other
  FROM wanted w LEFT JOIN sums s USING (label, feature))
SELECT label, feature, n_class::BIGINT AS n_class, n_other::BIGINT AS n_other,
       CASE WHEN n_class > 0 AND n_other > 0 THEN (r - n_class * (n_class + 1) / 2) / (n_class * n_other) END AS auc
FROM sized"""
