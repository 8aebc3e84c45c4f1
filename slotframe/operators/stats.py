"""Statistics and catalogues of a written record: split sizes, class balance, shard
files and column roles. All of them read only labels, storage columns or the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotframe.functions import record as R
from slotframe.operators.audits import narrow_records
from slotframe.spec import JETS, RECORD_RESERVED, SlotSpec


def split_counts(df: DataFrame) -> DataFrame:
    """Rows per split and per stored label value (labels outside the classes too)."""
    rows = narrow_records(df, F.col("label").cast("tinyint").alias("label"))
    return rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))


def _class_columns(n_classes: int):
    return [F.count_if(F.col("label") == i).alias(f"label_{i}") for i in range(n_classes)]


def class_balance(df: DataFrame, spec: SlotSpec = JETS, total_name: str = "total") -> DataFrame:
    """Split x class table with row totals, a grand-total row and zeros for absent
    classes; a rollup yields the grand total in the same aggregation."""
    rows = narrow_records(df, F.col("label").cast("tinyint").alias("label"))
    agg = rows.rollup("split").agg(
        F.grouping("split").alias("_total"), F.count(F.lit(1)).alias("rows"), *_class_columns(spec.n_classes)
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(total_name)).otherwise(F.col("split")).alias("split"),
        "rows",
        *[f"label_{i}" for i in range(spec.n_classes)],
    )


def column_roles(schema: T.StructType, reserved=RECORD_RESERVED) -> list[tuple[str, str, int]]:
    """``(column, role, ordinal)`` for every non-reserved column: lists are
    'constituent', the rest 'jet'; ordinals count within each role in schema order."""
    out, seen = [], {"constituent": 0, "jet": 0}
    for f in schema.fields:
        if f.name in reserved:
            continue
        role = "constituent" if isinstance(f.dataType, T.ArrayType) else "jet"
        out.append((f.name, role, seen[role]))
        seen[role] += 1
    return out


def column_roles_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("column", T.StringType(), False),
            T.StructField("role", T.StringType(), False),
            T.StructField("ordinal", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(column_roles(df.schema), schema)


def describe_record(df: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Per split: shard files, rows, class counts and the schema's column roles."""
    roles = column_roles(df.schema)
    n_const = sum(1 for _, r, _ in roles if r == "constituent")
    n_jet = len(roles) - n_const
    rows = narrow_records(df, F.col("label").cast("tinyint").alias("label"))
    return rows.groupBy("split").agg(
        F.count_distinct("shard_file").cast("int").alias("n_shards"),
        F.count(F.lit(1)).alias("rows"),
        *_class_columns(spec.n_classes),
    ).select(
        "split",
        "n_shards",
        "rows",
        *[f"label_{i}" for i in range(spec.n_classes)],
        F.lit(n_const).cast("int").alias("constituent_columns"),
        F.lit(n_jet).cast("int").alias("jet_columns"),
    )


def card_table(df: DataFrame, spec: SlotSpec = JETS, splits=("train", "validation", "test")) -> DataFrame:
    """The dataset card's Markdown table of splits and classes, one row per line: a heading,
    then each split present with its rows and its rows of each class."""
    def row(cells) -> str:
        return "| " + " | ".join(cells) + " |"

    rows = narrow_records(df, F.col("label").cast("tinyint").alias("label"))
    counts = rows.where(F.col("split").isin(*splits)).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), *_class_columns(spec.n_classes)
    )
    numbers = [F.format_number(c, 0) for c in ("rows", *[f"label_{i}" for i in range(spec.n_classes)])]
    body = counts.select(
        F.array_position(F.array(*map(F.lit, splits)), F.col("split")).alias("place"),
        F.concat(F.lit("| `"), "split", F.lit("` | "), F.concat_ws(" | ", *numbers), F.lit(" |")).alias("text"),
    )
    heading = [row(["split", "jets", *spec.class_names]), "|" + "---|" * (spec.n_classes + 2)]
    table = body.agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("body"))  # a line a split
    lines = F.concat(F.array(*map(F.lit, heading)), F.col("body.text"))
    return table.select(F.posexplode(lines).alias("line", "text"))



def provenance(df: DataFrame) -> DataFrame:
    """Where each record is stored: split, shard stem, shard number and count, row."""
    return df.select(
        "shard_file",
        "shard_row",
        R.shard_stem().alias("shard"),
        R.shard_split().alias("split"),
        R.shard_index().alias("shard_index"),
        R.shard_count().alias("shard_count"),
        "source_file",
        "source_row",
    ).dropDuplicates(["shard_file", "shard_row"])


def shard_catalog(df: DataFrame) -> DataFrame:
    """One row per shard file with its stated number and count, its rows, and whether
    its split's shard set is complete (one stated count c, indexes exactly 0..c-1)."""
    files = (
        narrow_records(df)
        .groupBy("shard_file", "split")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "shard_file",
            "split",
            R.shard_index().alias("shard_index"),
            R.shard_count().alias("shard_count"),
            "rows",
        )
    )
    w = Window.partitionBy("split")
    complete = (
        (F.size(F.collect_set("shard_count").over(w)) == 1)
        & (F.count(F.col("shard_count")).over(w) == F.count(F.lit(1)).over(w))
        & (F.count(F.col("shard_index")).over(w) == F.count(F.lit(1)).over(w))
        & (F.size(F.collect_set("shard_index").over(w)) == F.max("shard_count").over(w))
        & (F.count(F.lit(1)).over(w) == F.max("shard_count").over(w))
        & (F.min("shard_index").over(w) == 0)
        & (F.max("shard_index").over(w) == F.max("shard_count").over(w) - 1)
    )
    return files.select(
        "shard_file", "split", "shard_index", "shard_count", "rows", F.coalesce(complete, F.lit(False)).alias("split_complete")
    )


SHARD_TARGET_BYTES = 500 * 1024 * 1024


def row_bytes(spec: SlotSpec = JETS, n_observables: int | None = None):
    """In-memory size of one record: per list 4 bytes of offset plus 4 per element, 4
    per observable, 1 for the label, 4 plus the name for source_file, 4 for
    source_row."""
    n_obs = spec.n_observables if n_observables is None else n_observables
    lists = sum(
        (F.lit(4) + F.lit(4) * F.coalesce(F.size(f), F.lit(0))).cast("long") for f in spec.features
    )
    return lists + F.lit(4 * n_obs + 1 + 4 + 4) + F.octet_length("source_file").cast("long")


def shard_plan(df: DataFrame, spec: SlotSpec = JETS, target_bytes: int = SHARD_TARGET_BYTES) -> DataFrame:
    """Per split of the record (copies counted once): rows, in-memory bytes, rows per
    shard (so a shard holds about ``target_bytes``) and shard count."""
    return split_sizes_to_plan(narrow_records(df, row_bytes(spec).alias("b")), target_bytes)


def split_plan(df: DataFrame, spec: SlotSpec = JETS, target_bytes: int = SHARD_TARGET_BYTES) -> DataFrame:
    """The same plan for distinct rows already tagged with ``split``."""
    return split_sizes_to_plan(df.select("split", row_bytes(spec).alias("b")), target_bytes)


def split_sizes_to_plan(rows: DataFrame, target_bytes: int) -> DataFrame:
    agg = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("b").cast("long").alias("bytes"))
    per_shard = F.greatest(
        F.lit(1).cast("long"),
        F.expr(f"CAST(rows AS DECIMAL(20,0)) * {int(target_bytes)} div greatest(bytes, 1)").cast("long"),
    )
    return agg.select(
        "split",
        "rows",
        "bytes",
        per_shard.alias("per_shard"),
    ).select(
        "split",
        "rows",
        "bytes",
        "per_shard",
        F.ceil(F.col("rows") / F.col("per_shard")).cast("int").alias("n_shards"),
    )
