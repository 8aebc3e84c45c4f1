"""Publishing the record: statistics for its card, the shard plan, writing and
rewriting splits as numbered Parquet shards, and reading a split back in order.

Layout: ``<root>/<split>/<split>-NNNNN-of-NNNNN.parquet``. A split is written with
Spark's overwrite of its own folder, so the split's old shards vanish whatever their
count while other splits stay untouched; the library then only renames the part
files it has just written to their published names.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.functions import record as R
from slotframe.operators import stats as st
from slotframe.operators.record import RECORD_KEY, observable_columns
from slotframe.operators.splits import ordinal
from slotframe.plans.common import record_table, tagged
from slotframe.plans.sqltext import FEATURES as _features
from slotframe.plans.sqltext import RECORDS as _RECORDS
from slotframe.session import scratch_path
from slotframe.sources import fs
from slotframe.spec import JETS, SlotSpec

SPLITS = ("train", "validation", "test")
ROW_GROUP_ROWS = 10_000


# -- statistics ---------------------------------------------------------------------

def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split and stored label, reading only the label and storage columns."""
    return st.split_counts(record_table(spark, tables_dir).select("shard_file", "shard_row", "label"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split x class table with a grand total."""
    return st.class_balance(record_table(spark, tables_dir).select("shard_file", "shard_row", "label"))


def describe_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: shard files, rows, class counts and column roles, for the card."""
    return st.describe_record(record_table(spark, tables_dir))


def card_split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the card's Markdown table of splits and classes."""
    return st.card_table(record_table(spark, tables_dir).select("shard_file", "shard_row", "label"))


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituent-list and jet-level columns of the record, from its schema."""
    return st.column_roles_frame(spark, record_table(spark, tables_dir))


def provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage position of every record."""
    return st.provenance(record_table(spark, tables_dir))


def shard_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record's shard files and whether each split's set is complete."""
    return st.shard_catalog(record_table(spark, tables_dir).select("shard_file", "shard_row"))


def shard_plan(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Rows per shard for each split so a shard holds about 500 MiB in memory."""
    return st.shard_plan(record_table(spark, tables_dir), spec)


# -- record order -------------------------------------------------------------------

def with_position(df: DataFrame) -> DataFrame:
    """``position``: gapless record order within each split, by shard number then row
    in the shard. Expects distinct records tagged with ``split``."""
    keyed = df.withColumn("_shard_index", F.coalesce(R.shard_order(), F.lit(-1)))
    return ordinal(
        keyed, group=("split",), file_order=("_shard_index", "shard_file"), row="shard_row", out="position",
        rows_per_bucket=ROW_GROUP_ROWS,  # whole records are wide
    ).drop("_shard_index")


def split_scan(spark: SparkSession, tables_dir: str, split: str = "validation", features=None, spec: SlotSpec = JETS) -> DataFrame:
    """One split's records in record order, with only the requested features and the
    label, as stored."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {', '.join(SPLITS)}")
    features = list(features or spec.features)
    stored = record_table(spark, tables_dir).where(R.split_is(split))
    if stored.isEmpty():
        raise ValueError(f"split {split!r} has no rows")
    rows = tagged(stored.select(*RECORD_KEY, *features, "label").dropDuplicates(list(RECORD_KEY)))
    return with_position(rows).select(
        "position", "shard_file", "shard_row", *features, F.col("label").cast("tinyint").alias("label")
    )


# -- writing ------------------------------------------------------------------------

def published_columns(df: DataFrame, spec: SlotSpec = JETS) -> list[str]:
    return [*spec.features, *observable_columns(df, spec), "label", "source_file", "source_row"]


def _writer(df: DataFrame):
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")  # old shards of the split vanish
        .option("maxRecordsPerFile", 0)  # one file a shard, whatever the session says
        .option("compression", "snappy")
        .option("parquet.block.row.count.limit", ROW_GROUP_ROWS)
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#source_file", "true")
    )


def move_apart(moves: list[tuple[str, str]]) -> None:
    """Rename written files; two files for one name would lose rows, so that is an error."""
    names = [new for _, new in moves]
    twice = {n for n in names if names.count(n) > 1} if len(set(names)) < len(names) else set()
    if twice:
        raise RuntimeError(f"more than one file was written for {', '.join(sorted(twice))}")
    fs.move_all(moves)


def _name_parts(split_dir: str, part_col: str, name_of) -> list[tuple[str, str]]:
    """Rename the part file in each ``<part_col>=<v>`` folder of a finished write to
    ``name_of(v)``; returns (old, new) pairs."""
    moved = []
    for path, _ in fs.list_files(split_dir, recursive=True):
        parent = posixpath.basename(posixpath.dirname(path))
        if not parent.startswith(part_col + "=") or not path.endswith(".parquet"):
            continue
        value = parent[len(part_col) + 1:]
        moved.append((path, posixpath.join(posixpath.dirname(posixpath.dirname(path)), name_of(value))))
    move_apart(moved)
    fs.remove_own_dirs(posixpath.dirname(old) for old, _ in moved)
    return moved


def write_split(df: DataFrame, root: str, split: str, per_shard: int, n_shards: int, columns) -> None:
    """Write one split (``position`` numbered) as ``n_shards`` files of ``per_shard``
    rows in position order under ``<root>/<split>/``, replacing whatever was there."""
    split_dir = f"{root.rstrip('/')}/{split}"
    sharded = df.withColumn("_shard", F.floor(F.col("position") / F.lit(per_shard)).cast("int"))
    ordered = sharded.repartitionById(n_shards, F.col("_shard")).sortWithinPartitions("_shard", "position")
    _writer(ordered.select("_shard", *columns)).partitionBy("_shard").parquet(split_dir)
    _name_parts(split_dir, "_shard", lambda v: f"{split}-{int(v):05d}-of-{n_shards:05d}.parquet")


def write_shards(df: DataFrame, root: str, splits=None, spec: SlotSpec = JETS, target_bytes: int = st.SHARD_TARGET_BYTES) -> DataFrame:
    """Write each split of ``df`` (distinct records tagged with ``split``) as numbered
    shards in record order: by ``position`` when given, else by shard number and row. The shard plan is one narrow aggregate; every requested
    split is checked against it before any file is touched (an empty split is an
    error). Each split is then numbered and written by its own job. Returns the
    written files' rows."""
    plan = {r["split"]: r for r in st.split_plan(df, spec, target_bytes).collect()}
    wanted = list(splits) if splits is not None else sorted(plan)
    empty = [s for s in wanted if s not in plan or plan[s]["rows"] == 0]
    if empty:
        raise ValueError(f"refusing to write empty split(s): {', '.join(empty)}")
    columns = published_columns(df, spec)
    if splits is None:
        write_all_splits(df, root, plan, columns)
        return written_files(df.sparkSession, root, wanted)
    for s in wanted:
        p = plan[s]
        rows = df.where(F.col("split") == s)
        if "position" not in rows.columns:
            rows = with_position(rows)
        write_split(rows, root, s, int(p["per_shard"]), int(p["n_shards"]), columns)
    return written_files(df.sparkSession, root, wanted)


def write_all_splits(df: DataFrame, root: str, plan: dict, columns) -> None:
    """Write every split in one job: positions are numbered once for all splits, each
    shard is a partition of its own, and the write replaces the whole ``root``.
    The part files are then renamed to their published names."""
    rows = df if "position" in df.columns else with_position(df)
    per_shard, before, n_shards = F.lit(None).cast("long"), F.lit(0), 0
    for s, p in plan.items():
        per_shard = F.when(F.col("split") == s, F.lit(int(p["per_shard"]))).otherwise(per_shard)
        before = F.when(F.col("split") == s, F.lit(n_shards)).otherwise(before)
        n_shards += int(p["n_shards"])
    sharded = rows.withColumn("_shard", F.floor(F.col("position") / per_shard).cast("int"))
    ordered = sharded.repartitionById(max(1, n_shards), before + F.col("_shard")).sortWithinPartitions("split", "_shard", "position")
    base = root.rstrip("/")
    _writer(ordered.select("split", "_shard", *columns)).partitionBy("split", "_shard").parquet(base)
    for s, p in plan.items():
        staged = f"{base}/split={s}"
        n = int(p["n_shards"])
        moves = []
        for path, _ in fs.list_files(staged, recursive=True):
            parent = posixpath.basename(posixpath.dirname(path))
            if not (parent.startswith("_shard=") and path.endswith(".parquet")):
                continue
            moves.append((path, f"{base}/{s}/{s}-{int(parent[len('_shard='):]):05d}-of-{n:05d}.parquet"))
        move_apart(moves)
        fs.remove_own_dir(staged)


def written_files(spark: SparkSession, root: str, splits=None) -> DataFrame:
    """Rows and row groups of every shard file under ``root``."""
    below = len(root.rstrip("/")) + 1
    files = [p for p, _ in fs.list_files(root.rstrip("/")) if p.endswith(".parquet") and "/_" not in f"/{p[below:]}"]
    if splits is not None:
        files = [p for p in files if posixpath.basename(posixpath.dirname(p)) in set(splits)]
    if not files:
        return spark.createDataFrame([], "split string, shard_file string, rows bigint, row_groups int")
    counted = (
        spark.read.parquet(*files)
        .select(F.col("_metadata.file_name").alias("shard_file"))
        .groupBy("shard_file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select(
        R.split_of("shard_file").alias("split"),
        "shard_file",
        "rows",
        F.ceil(F.col("rows") / F.lit(ROW_GROUP_ROWS)).cast("int").alias("row_groups"),
    )


def write_as_published(df: DataFrame, root: str) -> None:
    """Mirror a record table to files named by its ``shard_file`` column, rows in
    ``shard_row`` order, under ``<root>/<split>/``. Rows stored twice are written twice."""
    rows = tagged(df)
    columns = [c for c in df.columns if c not in ("shard_file", "shard_row")]
    for (split,) in rows.select("split").distinct().collect():
        split_dir = f"{root.rstrip('/')}/{split}"
        part = rows.where(F.col("split") == split)
        ordered = part.repartition("shard_file").sortWithinPartitions("shard_file", "shard_row")
        _writer(ordered.select("shard_file", *columns)).partitionBy("shard_file").parquet(split_dir)
        _name_parts(split_dir, "shard_file", lambda v: v)


def shard_write(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Write every split of the record as numbered shards; one row per written file."""
    root = scratch_path(spark, "record")
    rows = tagged(record_table(spark, tables_dir).dropDuplicates(list(RECORD_KEY)))
    return write_shards(rows, root, spec=spec)


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every shard file under ``root`` with its split and rows."""
    return written_files(spark, root).select("split", "shard_file", "rows")


def rewrite_split(spark: SparkSession, df: DataFrame, root: str, split: str, spec: SlotSpec = JETS) -> DataFrame:
    """Rewrite one split's shards under ``root`` from ``df``; the split's old shards
    vanish, other splits are untouched, and an empty split is refused first."""
    rows = tagged(df.dropDuplicates(list(RECORD_KEY))).where(F.col("split") == split)
    write_shards(rows, root, splits=[split], spec=spec)
    return file_listing(spark, root)


def new_root(spark: SparkSession, purpose: str = "record") -> str:
    return scratch_path(spark, f"{purpose}-{uuid.uuid4().hex[:8]}")


# -- DuckDB statements of the results (tests) ----------------------------------------


SPLIT_COUNTS_SQL = f"""WITH {_RECORDS}
SELECT split, label, count(*)::BIGINT AS n FROM records GROUP BY split, label"""

CLASS_BALANCE_SQL = f"""WITH {_RECORDS},
per_split AS (
  SELECT split, count(*)::BIGINT AS rows,
         count(*) FILTER (label = 0)::BIGINT AS label_0, count(*) FILTER (label = 1)::BIGINT AS label_1,
         count(*) FILTER (label = 2)::BIGINT AS label_2, count(*) FILTER (label = 3)::BIGINT AS label_3,
         count(*) FILTER (label = 4)::BIGINT AS label_4
  FROM records GROUP BY split)
SELECT * FROM per_split
UNION ALL
SELECT 'total', sum(rows)::BIGINT, sum(label_0)::BIGINT, sum(label_1)::BIGINT, sum(label_2)::BIGINT,
       sum(label_3)::BIGINT, sum(label_4)::BIGINT FROM per_split"""

DESCRIBE_RECORD_SQL = f"""WITH {_RECORDS},
roles AS (
  SELECT count(*) FILTER (data_type LIKE '%[]')::INT AS constituent_columns,
         count(*) FILTER (data_type NOT LIKE '%[]')::INT AS jet_columns
  FROM information_schema.columns
  WHERE table_name = 'record_jets'
    AND column_name NOT IN ('shard_file', 'shard_row', 'label', 'source_file', 'source_row'))
SELECT split, count(DISTINCT shard_file)::INT AS n_shards, count(*)::BIGINT AS rows,
       count(*) FILTER (label = 0)::BIGINT AS label_0, count(*) FILTER (label = 1)::BIGINT AS label_1,
       count(*) FILTER (label = 2)::BIGINT AS label_2, count(*) FILTER (label = 3)::BIGINT AS label_3,
       count(*) FILTER (label = 4)::BIGINT AS label_4,
       any_value(constituent_columns) AS constituent_columns, any_value(jet_columns) AS jet_columns
FROM records, roles GROUP BY split"""

CARD_SPLIT_TABLE_SQL = f"""WITH {_RECORDS},
counts AS (
  SELECT list_position(['train', 'validation', 'test'], split) AS place, split, format('{{:,}}', count(*)) AS jets,
         [format('{{:,}}', count(*) FILTER (label = 0)), format('{{:,}}', count(*) FILTER (label = 1)),
          format('{{:,}}', count(*) FILTER (label = 2)), format('{{:,}}', count(*) FILTER (label = 3)),
          format('{{:,}}', count(*) FILTER (label = 4))] AS classes
  FROM records WHERE split IN ('train', 'validation', 'test') GROUP BY split)
SELECT 0::INT AS line, '| split | jets | gluon | light quark | W boson | Z boson | top quark |' AS text
UNION ALL SELECT 1, '|---|---|---|---|---|---|---|'
UNION ALL SELECT (row_number() OVER (ORDER BY place) + 1)::INT,
                 '| `' || split || '` | ' || jets || ' | ' || array_to_string(classes, ' | ') || ' |' FROM counts"""

PROVENANCE_SQL = f"""WITH {_RECORDS},
parsed AS (SELECT *, regexp_matches(shard_file, '^[^-/]+-[0-9]{{5}}-of-[0-9]{{5}}\\.parquet$') AS ok FROM records)
SELECT shard_file, shard_row, regexp_replace(shard_file, '\\.parquet$', '') AS shard,
       CASE WHEN ok THEN split_part(shard_file, '-', 1) END AS split,
       CASE WHEN ok THEN CAST(split_part(shard_file, '-', 2) AS INT) END AS shard_index,
       CASE WHEN ok THEN CAST(split_part(split_part(shard_file, '-', 4), '.', 1) AS INT) END AS shard_count,
       source_file, source_row
FROM parsed"""

SHARD_CATALOG_SQL = f"""WITH {_RECORDS},
files AS (
  SELECT shard_file, any_value(split) AS split, count(*)::BIGINT AS rows,
         CASE WHEN regexp_matches(shard_file, '^[^-/]+-[0-9]{{5}}-of-[0-9]{{5}}\\.parquet$')
              THEN CAST(split_part(shard_file, '-', 2) AS INT) END AS shard_index,
         CASE WHEN regexp_matches(shard_file, '^[^-/]+-[0-9]{{5}}-of-[0-9]{{5}}\\.parquet$')
              THEN CAST(split_part(split_part(shard_file, '-', 4), '.', 1) AS INT) END AS shard_count
  FROM records GROUP BY shard_file),
per_split AS (
  SELECT split,
         count(DISTINCT shard_count) = 1 AND count(shard_count) = count(*) AND count(shard_index) = count(*)
         AND count(*) = max(shard_count) AND count(DISTINCT shard_index) = max(shard_count)
         AND min(shard_index) = 0 AND max(shard_index) = max(shard_count) - 1 AS split_complete
  FROM files GROUP BY split)
SELECT shard_file, split, shard_index, shard_count, rows, coalesce(split_complete, false) AS split_complete
FROM files JOIN per_split USING (split)"""

SHARD_PLAN_SQL = f"""WITH {_RECORDS},
sized AS (
  SELECT split, {" + ".join(f"4 + 4 * coalesce(len({f}), 0)" for f in _features)} + 4 * 53 + 1 + 4 + octet_length(encode(source_file)) + 4 AS b
  FROM records),
agg AS (SELECT split, count(*)::BIGINT AS rows, sum(b)::BIGINT AS bytes FROM sized GROUP BY split)
SELECT split, rows, bytes,
       greatest(1, floor(rows::HUGEINT * 524288000 / greatest(bytes, 1)))::BIGINT AS per_shard,
       ceil(rows / greatest(1, floor(rows::HUGEINT * 524288000 / greatest(bytes, 1))))::INT AS n_shards
FROM agg"""

COLUMN_ROLES_SQL = """SELECT column_name AS "column",
       CASE WHEN data_type LIKE '%[]' THEN 'constituent' ELSE 'jet' END AS role,
       (row_number() OVER (PARTITION BY data_type LIKE '%[]' ORDER BY ordinal_position) - 1)::INT AS ordinal
FROM information_schema.columns
WHERE table_name = 'record_jets'
  AND column_name NOT IN ('shard_file', 'shard_row', 'label', 'source_file', 'source_row')"""

SPLIT_SCAN_SQL = f"""WITH {_RECORDS}
SELECT (row_number() OVER (ORDER BY CAST(split_part(shard_file, '-', 2) AS INT), shard_file, shard_row) - 1)::BIGINT
         AS position,
       shard_file, shard_row, {", ".join(_features)}, label
FROM records WHERE split = 'validation'"""

PLANNED_SHARDS = f"""plan AS ({SHARD_PLAN_SQL}),
shards AS (SELECT split, per_shard, n_shards, rows AS split_rows, unnest(range(n_shards)) AS i FROM plan)"""

SHARD_WRITE_SQL = f"""WITH {PLANNED_SHARDS}
SELECT split, printf('%s-%05d-of-%05d.parquet', split, i, n_shards) AS shard_file,
       least(per_shard, split_rows - i * per_shard)::BIGINT AS rows,
       ceil(least(per_shard, split_rows - i * per_shard) / 10000)::INT AS row_groups
FROM shards"""
