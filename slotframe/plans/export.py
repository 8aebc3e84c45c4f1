"""The export: raw padded blocks to a published, sharded record.

blocks -> padding and flag checks -> distinct jets -> strip padding, decode labels,
name the observables -> number each archive's jets in concatenation order -> the train
archive is cut into train and a seeded validation holdout, the val archive becomes
test in its own order -> numbered Parquet shards per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions import arrays as A
from slotframe.functions.labels import decode_flags_sql
from slotframe.functions.sql import expr
from slotframe.operators import blocks as bl
from slotframe.operators import splits as sp
from slotframe.operators.blocks import BLOCK_KEY
from slotframe.plans.features import prepare, read_features
from slotframe.plans.publish import write_shards
from slotframe.plans.raw import observable_names
from slotframe.plans.splits import freeze_index
from slotframe.session import read_table, scratch_path, stored
from slotframe.sources.record import read_shards
from slotframe.spec import JETS, SlotSpec

RAISE = "raise"
REJECT_FILES = "reject_files"


def checked_jets(jets: DataFrame, block_names: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Distinct jets as record rows (the 16 stripped lists, the named observables as float,
    the decoded label and the provenance), with ``bad_pt`` and ``bad_flags`` telling which
    rule a jet breaks. The padded blocks are read once, for all of this; the narrow rows
    are stored in the shared folder and everything after works on them."""
    observables = observable_names(block_names, spec)
    with_layout = bl.attach_layout(jets, bl.file_layouts(block_names, spec, observables))
    real = with_layout.select(
        *BLOCK_KEY, "scalars", "feature_pos", "flag_pos", "obs_pos", expr(A.real_slots_sql("block"), "_real"),
        bl.bad_pt_flag(spec).alias("bad_pt"), bl.bad_flag_sum(spec).alias("bad_flags"),
    )
    rows = real.select(
        *BLOCK_KEY,
        "bad_pt",
        "bad_flags",
        *[expr(A.slot_feature_sql("_real", bl.feature_pos_sql(spec, i), "float"), f) for i, f in enumerate(spec.features)],
        *[expr(f"CAST(get(scalars, get(obs_pos, {i})) AS FLOAT)", o) for i, o in enumerate(observables)],
        expr(decode_flags_sql(bl.flags_sql(spec)), "label"),
    )
    return stored(rows.dropDuplicates(list(BLOCK_KEY)), "checked-jets")


def rejected_files(checked: DataFrame) -> DataFrame:
    """Block files holding a jet that breaks a rule: how many jets the file has, and how
    many break the padding rule and the flag rule."""
    per_file = checked.groupBy("archive", "source_file").agg(
        F.count(F.lit(1)).alias("jets"), F.count_if("bad_pt").alias("bad_pt"), F.count_if("bad_flags").alias("bad_flags")
    )
    return per_file.where("bad_pt + bad_flags > 0")


def split_record(
    checked: DataFrame,
    on_violation: str = RAISE,
    seed: int = 42,
    fraction: float = 0.2,
    index: DataFrame | None = None,
) -> DataFrame:
    """Record rows with ``split`` and ``position``, from checked jets. Jets of the ``train``
    archive are split by a seeded holdout (or by ``index``: ``ordinal, split, position``
    over the archive's concatenation order); jets of ``val`` become ``test`` in
    concatenation order. ``on_violation`` is ``raise`` (fail naming the first bad file) or
    ``reject_files`` (leave out whole files that break a rule)."""
    bad = rejected_files(checked)
    if on_violation == RAISE:
        first = bad.orderBy("archive", "source_file").first()
        if first:
            raise ValueError(
                f"padding or flag rule broken; first file: {first['archive']}/{first['source_file']} "
                f"({first['bad_pt']} jet(s) with a bad slot, {first['bad_flags']} with bad flags)"
            )
        rows = checked
    elif on_violation == REJECT_FILES:
        rows = checked.join(bad, ["archive", "source_file"], "left_anti")
    else:
        raise ValueError(f"unknown violation mode {on_violation!r}")
    rows = rows.drop("bad_pt", "bad_flags")
    keys = rows.select(*BLOCK_KEY)
    train_keys = keys.where(F.col("archive") == "train")
    if index is None:
        placed_train = sp.seeded_split(train_keys.select("source_file", "source_row"), seed=seed, fraction=fraction)
    else:
        numbered = sp.ordinal(train_keys).select("source_file", "source_row", "ordinal")
        placed_train = sp.take_by_index(numbered, index).select("source_file", "source_row", "split", "position")
    test = sp.ordinal(keys.where(F.col("archive") == "val"), out="position").select(
        "source_file", "source_row", F.lit("test").alias("split"), "position"
    )
    placed = placed_train.withColumn("archive", F.lit("train")).unionByName(test.withColumn("archive", F.lit("val")))
    return rows.join(placed, list(BLOCK_KEY)).drop("archive")


def build_record(jets: DataFrame, block_names: DataFrame, spec: SlotSpec = JETS, **how) -> DataFrame:
    """Raw blocks as record rows with ``split`` and ``position`` (see ``split_record``)."""
    return split_record(checked_jets(jets, block_names, spec), **how)


def build_dataset(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Export the raw blocks as a published record; files breaking a rule are left out.

    One row per shard file written (``outcome`` is ``written``) and one per block file left
    out (``rejected``; ``split`` names its archive and ``rows`` says how many jets it has)."""
    checked = checked_jets(read_table(spark, tables_dir, "jet_blocks"), read_table(spark, tables_dir, "block_names"), spec)
    record = stored(split_record(checked, REJECT_FILES), "split-record")
    written = write_shards(record, scratch_path(spark, "export"), spec=spec)
    rejected = rejected_files(checked).select(
        F.lit("rejected").alias("outcome"), F.col("archive").alias("split"), F.col("source_file").alias("file"), F.col("jets").alias("rows")
    )
    return written.select(F.lit("written").alias("outcome"), "split", F.col("shard_file").alias("file"), "rows").unionByName(rejected)


def raw_to_features(spark: SparkSession, tables_dir: str, k: int = 32, every: int = 5, spec: SlotSpec = JETS) -> DataFrame:
    """The whole way from raw blocks to model inputs: export the jets as shards, read the
    shards back and prepare their features, each with the raw jet it stems from. A frozen index
    holds out every fifth jet of the train archive, in concatenation order."""
    checked = checked_jets(read_table(spark, tables_dir, "jet_blocks"), read_table(spark, tables_dir, "block_names"), spec)
    left = checked.where(F.col("archive") == "train").join(rejected_files(checked), ["archive", "source_file"], "left_anti")
    index = freeze_index(sp.index_by_ordinal(spark.range(left.count()).toDF("ordinal"), every), scratch_path(spark, "split-index"))
    out = scratch_path(spark, "raw-to-features")
    write_shards(stored(split_record(checked, REJECT_FILES, index=index), "split-record"), f"{out}/shards", spec=spec)
    origin = ("source_file", "source_row")
    prepare(spark, read_shards(spark, f"{out}/shards"), f"{out}/features", spec, k, carry=origin)
    return read_features(spark, f"{out}/features", carry=origin).select("split", *origin, "x", "y")
