"""How the values of features are distributed: the largest gap between two splits, how well
a feature tells classes apart, and quantiles from small summaries kept for each shard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotframe.operators.joins import MAX_BROADCAST_ROWS
from slotframe.session import stored

# Items a summary keeps; its rank error is about 0.0025 and doesn't grow when summaries merge.
SKETCH_ITEMS = 2000
LOW_BITS = 16


def value_keys(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the given 32-bit floats, 0 and -0 being equal."""
    bits = (values + np.float32(0)).view(np.int32).astype(np.int64)
    return np.where(bits < 0, -(bits & 0x7FFFFFFF), bits)


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every number in a column of floats or lists of floats."""
    rows = np.arange(len(column))
    if pa.types.is_list(column.type):
        rows = np.repeat(rows, pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
        column = column.flatten()
    numbers = column.to_numpy(zero_copy_only=False).astype(np.float32)
    known = ~np.isnan(numbers)  # nulls have become NaN
    return rows[known], numbers[known]


def _counts(df: DataFrame, features: Sequence[str], dropped_bits: int = LOW_BITS, inside: DataFrame | None = None, inside_bits: int = LOW_BITS) -> DataFrame:
    """``split, feature, key, n``: how often values occur, told apart by all but their lowest
    ``dropped_bits`` bits. Given ranges ``inside`` (``feature, key``, a key being all but the lowest
    ``inside_bits`` bits), only values in those count. Values are counted where they are, so at
    most 65,536 rows a task, split and feature are shuffled if 16 bits are dropped. Without
    ``dropped_bits``, every value is counted by itself."""
    wanted = None
    if inside is not None:
        ranges = {f: np.unique(k.to_numpy()) for f, k in inside.toPandas().groupby("feature")["key"]}
        features = [f for f in features if f in ranges]
        wanted = df.sparkSession.sparkContext.broadcast(ranges)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = batch["split"].dictionary_encode()
            codes, names = splits.indices.to_numpy(), splits.dictionary
            for feature in features:
                rows, numbers = _values(batch[feature])
                keys = value_keys(numbers)
                if wanted is not None:
                    chosen = np.isin(keys >> inside_bits, wanted.value[feature])
                    rows, keys = rows[chosen], keys[chosen]
                keys >>= dropped_bits
                pairs, n = np.unique((codes[rows].astype(np.int64) << 33) + keys, return_counts=True)
                of = (pairs + (1 << 32)) >> 33
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(of)), pa.array([feature] * len(n), pa.string()), pa.array(pairs - (of << 33)), pa.array(n)], ["split", "feature", "key", "n"]
                )

    columns = [F.col(f).cast("array<float>" if t.startswith("array") else "float").alias(f) for f, t in df.select(*features).dtypes]
    found = df.select("split", *columns).mapInArrow(counted, "split string, feature string, key long, n long")
    return stored(found.groupBy("split", "feature", "key").agg(F.sum("n").alias("n")), "value-counts")


def split_distance(df: DataFrame, features: Sequence[str], baseline: str = "train") -> DataFrame:
    """How differently each feature (a number, or a list of numbers) is distributed in each
    ``split`` of ``df`` and in the ``baseline``: ``split, feature, n, n_train, distance``,
    where ``distance`` is the largest difference, over all numbers t, between the shares of
    values that are at most t. It is null without values on either side. Nulls and NaN are
    left out. Values are compared as 32-bit floats.

    Values are never sorted or shuffled. They are counted in ranges first; only ranges in
    which the difference could exceed that at every range's end are divided into 256 and
    counted again, and only what is still open then is counted value by value. So the rows
    to count hardly grow with the data, even where two splits are nearly alike and many of
    the first ranges stay open.
    """
    others = [r["split"] for r in df.select("split").distinct().collect() if r["split"] != baseline]
    schema = "split string, feature string"
    expected = df.sparkSession.createDataFrame([(s, f) for s in others for f in features], schema)

    def beside(counts: DataFrame) -> DataFrame:
        """Each split's counts ``n`` beside the baseline's ``t``."""
        every = F.explode(F.lit(others or [""]).cast("array<string>")).alias("split")
        known = counts.where(F.col("split") == baseline).select(every, "feature", "key", F.lit(0).cast("long").alias("n"), F.col("n").alias("t"))
        own = counts.where(F.col("split") != baseline).select("split", "feature", "key", "n", F.lit(0).cast("long").alias("t"))
        return own.unionByName(known).groupBy("split", "feature", "key").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))

    whole, so_far = Window.partitionBy("split", "feature"), Window.partitionBy("split", "feature").orderBy("key")
    gap = lambda n, t: F.col(n) / F.col("n_all") - F.col(t) / F.col("t_all")
    largest = lambda level: level.groupBy("split", "feature").agg(F.max(F.abs(gap("n_to", "t_to"))).alias("distance"))
    coarse = beside(_counts(df, features)).select(
        "*", F.sum("n").over(whole).alias("n_all"), F.sum("t").over(whole).alias("t_all"), F.sum("n").over(so_far).alias("n_to"), F.sum("t").over(so_far).alias("t_to")
    )
    coarse = stored(coarse, "value-ranges")
    level = coarse.where("n_all > 0 AND t_all > 0")
    distance = largest(level)

    so_far = Window.partitionBy("split", "feature", "range").orderBy("key")
    inside, inside_bits = None, LOW_BITS
    for range_bits, bits in ((LOW_BITS, LOW_BITS // 2), (LOW_BITS // 2, 0)):
        before = level.where("n > 0 AND t > 0").withColumns({"n_from": F.col("n_to") - F.col("n"), "t_from": F.col("t_to") - F.col("t")})
        most = F.greatest(gap("n_to", "t_from"), -gap("n_from", "t_to"))
        open_ranges = before.join(distance, ["split", "feature"]).where(most > F.col("distance"))
        open_ranges = stored(open_ranges.select("split", "feature", F.col("key").alias("range"), "n_from", "t_from", "n_all", "t_all"), "open-ranges")
        ranges = open_ranges.select("feature", F.col("range").alias("key")).distinct()
        if ranges.count() <= MAX_BROADCAST_ROWS:  # else the wider ranges, which hold these, select the values
            inside, inside_bits = ranges, range_bits

        counts = beside(_counts(df, features, bits, inside, inside_bits)).withColumn("range", F.shiftright("key", range_bits - bits))
        level = counts.join(open_ranges, ["split", "feature", "range"]).select(
            "split", "feature", "key", "n", "t", "n_all", "t_all",
            (F.col("n_from") + F.sum("n").over(so_far)).alias("n_to"), (F.col("t_from") + F.sum("t").over(so_far)).alias("t_to"),
        )
        level = stored(level, "value-ranges")
        distance = distance.unionByName(largest(level)).groupBy("split", "feature").agg(F.max("distance").alias("distance"))

    totals = coarse.groupBy("split", "feature").agg(F.max("n_all").alias("n"), F.max("t_all").alias("n_train"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    joined = expected.join(totals, ["split", "feature"], "left").join(distance, ["split", "feature"], "left")
    return joined.select("split", "feature", count("n"), count("n_train"), "distance")


def class_separation(df: DataFrame, features: Sequence[str], n_classes: int) -> DataFrame:
    """How well each feature (a number) alone tells each class of ``label`` from the others:
    ``label, feature, n_class, n_other, auc``. ``auc`` is the share, among all pairs of a value
    of the class and one of another class, in which the class's value is larger, equal values
    counting half; it is null without values on either side. Nulls and NaN are left out, as are
    labels that aren't a class. Values are compared as 32-bit floats.

    Pairs are never formed: a value beats all smaller ones, whose number is a running count.
    Counts run over ranges of values first and then inside each range, which holds at most
    65,536 different values, so no feature is sorted in one task.
    """
    classes = range(n_classes)
    rows = df.where(F.col("label").between(0, n_classes - 1)).select(F.col("label").cast("string").alias("split"), *features)
    of_class = lambda c: F.sum(F.when(F.col("split") == str(c), F.col("n")).otherwise(0)).alias(f"n{c}")
    values = _counts(rows, features, dropped_bits=0).groupBy("feature", F.shiftright("key", LOW_BITS).alias("range"), "key").agg(*map(of_class, classes))
    values = stored(values, "class-counts")

    def before(order: str, *by: str):
        window = Window.partitionBy("feature", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return lambda c: F.coalesce(F.sum(f"n{c}").over(window), F.lit(0))

    lower, smaller = before("range"), before("key", "range")
    ranges = values.groupBy("feature", "range").agg(*(F.sum(f"n{c}").alias(f"n{c}") for c in classes))
    ranges = ranges.select("feature", "range", *(lower(c).alias(f"lower{c}") for c in classes))
    placed = values.select("*", *(smaller(c).alias(f"smaller{c}") for c in classes)).join(ranges, ["feature", "range"])

    def wins(c: int):
        beaten = sum(F.col(f"lower{o}") + F.col(f"smaller{o}") + F.col(f"n{o}") / 2 for o in classes if o != c)
        return F.sum(F.col(f"n{c}") * beaten).alias(f"wins{c}")

    found = placed.groupBy("feature").agg(*(F.sum(f"n{c}").alias(f"n{c}") for c in classes), *map(wins, classes))
    every = df.sparkSession.createDataFrame([(f,) for f in features], "feature string").join(found, "feature", "left")
    count = lambda c: F.coalesce(f"n{c}", F.lit(0))
    one = lambda c: F.struct(
        F.lit(c).cast("tinyint").alias("label"), count(c).alias("n_class"), sum(count(o) for o in classes if o != c).alias("n_other"), F.col(f"wins{c}").alias("wins")
    )
    pairs = F.col("n_class").cast("double") * F.col("n_other")
    return every.select("feature", F.inline(F.array(*map(one, classes)))).select(
        "label", "feature", "n_class", "n_other", F.when(pairs > 0, F.col("wins") / pairs).alias("auc")
    )


def store_summaries(df: DataFrame, features: Sequence[str], path: str) -> None:
    """Stores a quantile summary of every feature (a number, or a list of numbers) for each
    ``shard_file`` of ``df`` in a folder of its own under ``path``. Shards stored before and
    not in ``df`` stay as they are."""
    lists = [f for f, t in df.select(*features).dtypes if t.startswith("array")]
    numbers = [f for f in features if f not in lists]

    def summed(rows: DataFrame, names: Sequence[str]) -> DataFrame:
        value = lambda f: F.when(~F.isnan(f), F.col(f).cast("double"))
        one = lambda f: F.struct(F.lit(f).alias("feature"), F.count(value(f)).alias("n"), F.kll_sketch_agg_double(value(f), SKETCH_ITEMS).alias("summary"))
        return rows.groupBy("shard_file").agg(F.array(*map(one, names)).alias("found")).select("shard_file", F.inline("found"))

    out = summed(df, numbers) if numbers else None
    if lists:
        elements = F.arrays_zip(*(F.coalesce(F.col(f), F.array()).alias(f) for f in lists))
        found = summed(df.select("shard_file", F.explode_outer(elements).alias("e")).select("shard_file", "e.*"), lists)
        out = found if out is None else out.unionByName(found)
    out.repartition("shard_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard_file").parquet(path)


def stored_quantiles(spark: SparkSession, path: str, set_of: Column, quantiles: dict[str, float]) -> DataFrame:
    """``shards, feature, n`` and a column for each of ``quantiles``, from the summaries under
    ``path`` alone. ``set_of`` is an array of the names of the sets that a ``shard_file``
    belongs to. Quantiles are values that occur; they are null where there are none."""
    schema = "feature string, n long, summary binary, shard_file string"
    sets = spark.read.schema(schema).parquet(path).select(F.explode(set_of).alias("shards"), "feature", "n", "summary")
    merged = sets.groupBy("shards", "feature").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("summary")), SKETCH_ITEMS).alias("summary")
    )
    asked = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("summary", F.lit(float(q)))).alias(name) for name, q in quantiles.items()]
    return merged.select("shards", "feature", "n", *asked)
