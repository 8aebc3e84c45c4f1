"""Jet taggers fitted on the train split: a baseline over the record's observables, and one
over the prepared constituents."""

from __future__ import annotations

import logging

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions.record import split_is
from slotframe.functions.sql import expr, q
from slotframe.operators.record import RECORD_KEY, observable_columns
from slotframe.operators.scaling import DEFAULT_EPS
from slotframe.operators.shapes import prongs
from slotframe.plans.common import record_table, tagged
from slotframe.plans.features import current_build, features_dir, prepare_features
from slotframe.session import scratch_path, stored
from slotframe.spec import JETS, SlotSpec

log = logging.getLogger(__name__)

# Depths to choose from by accuracy on the validation split; the first is used without one.
DEPTHS = (5, 9)
TREES = 60
# Trees only compare values, so a missing one becomes a value below all others.
MISSING, LIMIT = -2e38, 1e38
ROWS_PER_PARTITION = 50_000


def _class_column(label, spec: SlotSpec):
    """``label``, with the number of classes, so that a class absent from train still counts."""
    return label.alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": spec.n_classes}})


def labelled_vectors(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Distinct records with a valid label: ``split``, the key, ``label`` and the observables
    as ``features``."""
    names = list(spec.observables) or observable_columns(df, spec)
    numbers = [
        expr(f"CASE WHEN {q(n)} IS NULL OR isnan({q(n)}) THEN {MISSING}D ELSE greatest(least({q(n)}, {LIMIT}D), -{LIMIT}D) END", n)
        for n in names
    ]
    rows = tagged(df.where(F.col("label").between(0, spec.n_classes - 1))).dropDuplicates(list(RECORD_KEY))
    narrow = rows.select("split", *RECORD_KEY, _class_column(F.col("label"), spec), *numbers)
    return VectorAssembler(inputCols=names, outputCol="features").transform(narrow).drop(*names)


def fit_tagger(vectors: DataFrame, depths=DEPTHS, trees: int = TREES, seed: int = 42) -> RandomForestClassificationModel:
    """A forest fitted on the train rows; validation rows choose its depth."""
    train, validation = (vectors.where(F.col("split") == s) for s in ("train", "validation"))
    if train.isEmpty():
        raise ValueError("cannot fit a tagger: the train split has no labelled record")
    if validation.isEmpty():
        depths = depths[:1]
    forest = RandomForestClassifier(numTrees=trees, featureSubsetStrategy="onethird", minInstancesPerNode=3, seed=seed)
    models = [forest.copy({forest.maxDepth: depth}).fit(train) for depth in depths]
    if len(models) == 1:
        return models[0]
    return max(models, key=lambda m: accuracy(m.transform(validation)).where("label IS NULL").first()["accuracy"])


def accuracy(classified: DataFrame) -> DataFrame:
    """The share of rows predicted right, for each label and (null label) overall."""
    return classified.rollup("label").agg(
        F.count(F.lit(1)).alias("rows"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    )


def classify(model: RandomForestClassificationModel, vectors: DataFrame) -> DataFrame:
    """Each row's class probabilities and the first most probable class."""
    scored = model.transform(vectors).withColumn("probabilities", vector_to_array("probability"))
    first_best = F.array_position("probabilities", F.array_max("probabilities")) - 1
    return scored.select(*RECORD_KEY, "label", first_best.cast("tinyint").alias("prediction"), "probabilities")


def train_tagger(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Fits the tagger, saves it, and classifies the test split with the saved model. The
    model and its test accuracy, overall and per class, stay in a folder of their own."""
    out = scratch_path(spark, "tagger")
    record = record_table(spark, tables_dir)
    # Test rows are kept apart, so that they can't even change how train rows are partitioned.
    known = labelled_vectors(record.where(split_is("train") | split_is("validation")), spec)
    unseen = labelled_vectors(record.where(split_is("test")), spec)
    fit_tagger(stored(known, "tagger-vectors")).save(f"{out}/model")
    classified = classify(RandomForestClassificationModel.load(f"{out}/model"), unseen)
    accuracy(classified).coalesce(1).write.parquet(f"{out}/accuracy")
    for row in spark.read.parquet(f"{out}/accuracy").orderBy("label").collect():  # a row a class
        log.info("test accuracy, %s: %.3f of %d", "all" if row["label"] is None else row["label"], row["accuracy"], row["rows"])
    log.info("tagger saved in %s", out)
    return classified


def constituent_vectors(features: DataFrame, scales: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Prepared jets with what their constituents ``x`` show as ``features``: ``split``, the
    key, ``label``, ``features``."""
    divisors = {r["feature"]: r["scale"] + DEFAULT_EPS for r in scales.collect()}  # a row a feature
    usable = F.transform(prongs("x", divisors, spec), lambda v: F.when(F.isnan(v), MISSING).otherwise(F.greatest(F.least(v, F.lit(LIMIT)), F.lit(-LIMIT))))
    label = (F.array_position("y", F.lit(1).cast("float")) - 1).cast("tinyint")
    return features.select("split", *RECORD_KEY, _class_column(label, spec), array_to_vector(usable).alias("features"))


def constituent_tagger(spark: SparkSession, tables_dir: str, k: int = 32, spec: SlotSpec = JETS) -> DataFrame:
    """Fits a tagger on the ``k`` leading constituents of the prepared train jets, saves it with
    their scales, and classifies the test split with what was saved. Its test accuracy, overall
    and per class, is stored and logged beside that of the tagger of observables."""
    out = scratch_path(spark, "constituent-tagger")
    jets = prepare_features(spark, tables_dir, k, spec)
    spark.read.parquet(f"{current_build(features_dir(spark, tables_dir, k))}/scales").coalesce(1).write.parquet(f"{out}/scales")
    scales = spark.read.parquet(f"{out}/scales")

    known = stored(constituent_vectors(jets.where("split IN ('train', 'validation')"), scales, spec), "tagger-vectors")
    # A forest draws its samples by partition and row. Both follow from the keys here, so that
    # nothing about the test jets, stored in the same folder, can change the model.
    placed = known.repartition(1 + known.count() // ROWS_PER_PARTITION, *RECORD_KEY).sortWithinPartitions(*RECORD_KEY)
    known = placed.select("split", *RECORD_KEY, _class_column(F.col("label"), spec), "features")
    fit_tagger(known).save(f"{out}/model")

    unseen = constituent_vectors(jets.where("split = 'test'"), scales, spec)
    classified = classify(RandomForestClassificationModel.load(f"{out}/model"), unseen)
    taggers = {"constituents": classified, "observables": train_tagger(spark, tables_dir, spec)}
    reports = [accuracy(found).select(F.lit(name).alias("tagger"), "*") for name, found in taggers.items()]
    reports[0].unionByName(reports[1]).coalesce(1).write.parquet(f"{out}/accuracy")
    for row in spark.read.parquet(f"{out}/accuracy").orderBy("label", "tagger").collect():  # two rows a class
        log.info("test accuracy from %s, %s: %.3f of %d", row["tagger"], "all" if row["label"] is None else row["label"], row["accuracy"], row["rows"])
    log.info("tagger saved in %s", out)
    return classified
