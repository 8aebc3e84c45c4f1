"""Mixing sources to target weights, as DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotframe.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sizes`` (one row a source: ``source``, ``source_size``).

    Sources in name order, null last, take ``weights`` in turn and divide ``share`` of the
    total size. No target exceeds ``most`` times its source; what a full source can't take
    goes to the others by weight. So each target is ``min(most * size, level * weight)``,
    and the level is the largest that any set of fullest sources leaves to the rest.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    turn = F.array(*map(F.lit, weights))
    return (
        sizes.withColumn("weight", F.get(turn, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(rows: DataFrame, source_col: str, size_col: str, weights: tuple[int, ...] = (3, 1, 2),
                share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``taken``: how much of each row's size
    the mix takes, repeats counted.

    Every source is put in a random order (by a hash of the seed and the whole row, so
    reruns agree) and read from the start until its target is met, again from the start if
    the target exceeds the source. The budget is met exactly: the row at the cut counts
    with the part that fits. The order is cut into buckets of about a thousand rows; the
    running total is the sum of the earlier buckets plus that inside the bucket, so a
    source with a third of all rows spreads over many tasks.

    A null source is a source of its own, a null size counts as 0. Columns of ``rows``
    named like a result column are replaced.
    """
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("source_size", "target", "taken")]
    bits = max(1, (rows.count() // BUCKET_ROWS).bit_length())
    keyed = rows.select(
        F.struct(*rows.columns).alias("row"), F.col(source_col).alias("source"),
        F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), *rows.columns).alias("key"),
    ).withColumn("bucket", F.shiftright("key", 64 - bits))

    buckets = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, most)
    offsets = buckets.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source")).select("o.*", "source_size", "target")

    inside = Window.partitionBy("source", "bucket").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("upto", F.sum("size").over(inside))
    budget = F.round("target").cast("long")
    start = F.col("offset") + F.col("upto") - F.col("size")
    again = F.greatest(F.lit(0), F.least("size", F.pmod(budget, F.greatest("source_size", F.lit(1))) - start))
    full = F.floor(budget / F.greatest("source_size", F.lit(1)))
    joined = placed.alias("p").join(offsets.alias("o"), F.expr("p.source <=> o.source AND p.bucket = o.bucket"))
    return joined.select(*kept, "source_size", "target", (full * F.col("size") + again).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its source's target asks for. Documents
    stay whole, so the one at a source's cut is taken when at least half of it fits."""
    sized = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"))
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    mixed = mix_sources(sized, "source", "size").select("doc", F.explode(F.array_repeat(F.lit(0), times)))
    return mixed.select("doc.*")


def source_mix(spark, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of sources takes from every document."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sized, "source", "size").select("doc_id", "size", "source_size", "target", "taken")
