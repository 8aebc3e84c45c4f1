"""Jobs over the raw padded blocks as read from the block files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotframe.operators import blocks as bl
from slotframe.operators.audits import duplicate_rows
from slotframe.operators.blocks import BLOCK_KEY
from slotframe.plans.sqltext import FEATURES as _features
from slotframe.plans.sqltext import OBSERVABLES as _observables
from slotframe.session import read_table
from slotframe.spec import JETS, SlotSpec


def _jets(spark, tables_dir):
    return read_table(spark, tables_dir, "jet_blocks")


def _names(spark, tables_dir):
    return read_table(spark, tables_dir, "block_names")


def observable_names(block_names: DataFrame, spec: SlotSpec = JETS) -> list[str]:
    """Names of the leading observables, in the order of the first file. All files must
    hold the same names, in any order; only two small rows reach the driver."""
    names = F.slice("jet_names", 1, spec.n_observables)
    files = block_names.select("source_file", names.alias("names"), F.array_sort(names).alias("sorted"))
    first, last = files.agg(
        F.min(F.struct("source_file", "names")), F.count_distinct("sorted") + F.count_if(F.col("sorted").isNull())
    ).first()
    if first is None:
        raise ValueError("no block file names found; cannot name the observables")
    if last > 1:
        raise ValueError("block files name different observables")
    return list(first["names"])


def with_layout(spark, tables_dir, spec: SlotSpec = JETS, observables=None) -> DataFrame:
    names = _names(spark, tables_dir)
    return bl.attach_layout(_jets(spark, tables_dir), bl.file_layouts(names, spec, observables))


def strip_padding(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Every raw jet's real slots as one float list per feature."""
    return bl.strip_padding(with_layout(spark, tables_dir, spec), spec).dropDuplicates(list(BLOCK_KEY))


def decode_label(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Every raw jet's class index decoded from its one-hot flags."""
    return bl.decode_labels(with_layout(spark, tables_dir, spec), spec).dropDuplicates(list(BLOCK_KEY))


def named_features(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Every raw jet's observables as named float columns."""
    obs = observable_names(_names(spark, tables_dir), spec)
    jets = with_layout(spark, tables_dir, spec, obs)
    return bl.named_observables(jets, obs, spec).dropDuplicates(list(BLOCK_KEY))


def padding_check(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Real slots whose sort key is not above zero."""
    return bl.padding_violations(with_layout(spark, tables_dir, spec), spec).dropDuplicates(
        [*BLOCK_KEY, "slot"]
    )


def one_hot_check(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Jets whose class flags do not sum to exactly one."""
    sums = bl.flag_sums(with_layout(spark, tables_dir, spec), spec)
    return sums.where(F.col("flag_sum") != F.lit(1.0)).dropDuplicates(list(BLOCK_KEY))


def require_padding_rule(jets_with_layout: DataFrame, spec: SlotSpec = JETS) -> None:
    """Fail when a real slot's sort key is not above zero, naming the first file."""
    bad = bl.padding_violations(jets_with_layout, spec)
    first = bad.agg(F.min(F.struct("archive", "source_file")).alias("f"), F.count(F.lit(1)).alias("n")).collect()[0]
    if first["n"]:
        raise ValueError(
            f"padding rule broken in {first['n']} slot(s); first file: "
            f"{first['f']['archive']}/{first['f']['source_file']}"
        )


def require_one_hot(jets_with_layout: DataFrame, spec: SlotSpec = JETS) -> None:
    """Fail when some jet's class flags do not sum to one, naming the first file."""
    bad = bl.flag_sums(jets_with_layout, spec).where(F.col("flag_sum") != F.lit(1.0))
    first = bad.agg(F.min(F.struct("archive", "source_file")).alias("f"), F.count(F.lit(1)).alias("n")).collect()[0]
    if first["n"]:
        raise ValueError(
            f"class flags do not sum to one in {first['n']} jet(s); first file: "
            f"{first['f']['archive']}/{first['f']['source_file']}"
        )


def file_violation_report(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Per block file: jets breaking the padding or flag rules, and whether to reject it."""
    jets = with_layout(spark, tables_dir, spec)
    per_jet = jets.select(
        *BLOCK_KEY, bl.bad_pt_flag(spec).alias("bad_pt"), bl.bad_flag_sum(spec).alias("bad_flag")
    ).dropDuplicates(list(BLOCK_KEY))
    return per_jet.groupBy("archive", "source_file").agg(
        F.count(F.lit(1)).alias("jets"),
        F.count_if("bad_pt").alias("bad_pt_jets"),
        F.count_if("bad_flag").alias("bad_flag_jets"),
    ).withColumn("rejected", (F.col("bad_pt_jets") > 0) | (F.col("bad_flag_jets") > 0))


def name_vector_check(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Per block file: whether its name vectors can name the columns."""
    return bl.name_vector_status(_names(spark, tables_dir), _jets(spark, tables_dir), spec)


def duplicate_block_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw jets delivered more than once, and whether the copies agree."""
    return duplicate_rows(_jets(spark, tables_dir), BLOCK_KEY)


def float32_loss_audit(spark: SparkSession, tables_dir: str, spec: SlotSpec = JETS) -> DataFrame:
    """Per block file: values that change when narrowed to float32."""
    per_jet = _jets(spark, tables_dir).select(
        *BLOCK_KEY, bl.value_count(spec).alias("n_values"), bl.float32_lossy_count(spec).alias("n_lossy")
    )
    return (
        per_jet.dropDuplicates(list(BLOCK_KEY))
        .groupBy("archive", "source_file")
        .agg(F.sum("n_values").cast("long").alias("n_values"), F.sum("n_lossy").cast("long").alias("n_lossy"))
    )


# -- DuckDB statements of the results (tests) ----------------------------------------

# Distinct raw jets with their file's name vectors.
_JETS = """jets AS (
  SELECT DISTINCT ON (archive, source_file, source_row) j.*, n.particle_names, n.jet_names
  FROM jet_blocks j LEFT JOIN block_names n USING (source_file))"""

_REAL = "len(list_filter(r, lambda v: v <> 0)) > 0"
_FLAGS = "[scalars[list_position(jet_names, 'j_g')], scalars[list_position(jet_names, 'j_q')], " \
         "scalars[list_position(jet_names, 'j_w')], scalars[list_position(jet_names, 'j_z')], " \
         "scalars[list_position(jet_names, 'j_t')]]"

STRIP_PADDING_SQL = f"""WITH {_JETS},
real AS (SELECT *, list_filter(block, lambda r: {_REAL}) AS slots FROM jets)
SELECT archive, source_file, source_row,
       {", ".join(f"list_transform(slots, lambda r: r[list_position(particle_names, '{f}')]::FLOAT) AS {f}" for f in _features)},
       len(slots)::INT AS n_constituents
FROM real"""

DECODE_LABEL_SQL = f"""WITH {_JETS}, f AS (SELECT *, {_FLAGS} AS flags FROM jets)
SELECT archive, source_file, source_row, (list_position(flags, list_max(flags)) - 1)::TINYINT AS label FROM f"""

NAMED_FEATURES_SQL = f"""WITH {_JETS}
SELECT archive, source_file, source_row,
       {", ".join(f"scalars[{i + 1}]::FLOAT AS {o}" for i, o in enumerate(_observables))}
FROM jets"""

PADDING_CHECK_SQL = f"""WITH {_JETS},
slots AS (SELECT archive, source_file, source_row, unnest(range(len(block))) AS slot, unnest(block) AS r,
                 list_position(particle_names, 'j1_pt') AS p FROM jets)
SELECT archive, source_file, source_row, slot::INT AS slot, r[p]::DOUBLE AS pt FROM slots
WHERE {_REAL} AND NOT coalesce(r[p] > 0 AND NOT isnan(r[p]), false)"""

ONE_HOT_CHECK_SQL = f"""WITH {_JETS}, f AS (SELECT *, {_FLAGS} AS flags FROM jets)
SELECT archive, source_file, source_row, list_reduce(flags, lambda a, b: a + b)::DOUBLE AS flag_sum,
       len(list_filter(flags, lambda v: v <> 0))::INT AS n_set
FROM f WHERE list_reduce(flags, lambda a, b: a + b) <> 1"""

FILE_VIOLATION_REPORT_SQL = f"""WITH {_JETS},
per AS (
  SELECT archive, source_file,
         len(list_filter(block, lambda r: {_REAL} AND NOT coalesce(r[list_position(particle_names, 'j1_pt')] > 0
             AND NOT isnan(r[list_position(particle_names, 'j1_pt')]), false))) > 0 AS bad_pt,
         coalesce(list_reduce({_FLAGS}, lambda a, b: a + b) <> 1, true) AS bad_flag
  FROM jets)
SELECT archive, source_file, count(*)::BIGINT AS jets, count(*) FILTER (bad_pt)::BIGINT AS bad_pt_jets,
       count(*) FILTER (bad_flag)::BIGINT AS bad_flag_jets,
       (count(*) FILTER (bad_pt) > 0 OR count(*) FILTER (bad_flag) > 0) AS rejected
FROM per GROUP BY archive, source_file"""

NAME_VECTOR_CHECK_SQL = f"""WITH files AS (SELECT source_file FROM jet_blocks UNION SELECT source_file FROM block_names)
SELECT f.source_file, n.source_file IS NOT NULL AS has_names,
       coalesce(list_filter(n.particle_names, lambda x: x <> 'j1_pdgid') = {list(_features)}, false) AS particle_ok,
       coalesce(len(n.jet_names) = 59 AND n.jet_names[54:59] = ['j_g', 'j_q', 'j_w', 'j_z', 't_placeholder']
                AND len(list_distinct(n.jet_names[1:53])) = 53, false) AS jet_ok
FROM files f LEFT JOIN block_names n USING (source_file)""".replace("'t_placeholder'", "'j_t', 'j_undef'")

DUPLICATE_BLOCK_ROWS_SQL = """SELECT archive, source_file, source_row, count(*)::INT AS copies,
       count(DISTINCT md5(CAST(j AS VARCHAR))) = 1 AS identical
FROM jet_blocks j GROUP BY archive, source_file, source_row HAVING count(*) > 1"""

_LOSSY = "len(list_filter(xs, lambda v: NOT isnan(v) AND v::FLOAT::DOUBLE <> v))"

FLOAT32_LOSS_AUDIT_SQL = f"""WITH jets AS (SELECT DISTINCT ON (archive, source_file, source_row) * FROM jet_blocks)
SELECT archive, source_file,
       sum(list_sum(list_transform(block, lambda r: len(r))) + least(len(scalars), 53))::BIGINT AS n_values,
       sum(coalesce(list_sum(list_transform(block, lambda xs: {_LOSSY})), 0)
           + (SELECT {_LOSSY} FROM (SELECT scalars[1:53] AS xs)))::BIGINT AS n_lossy
FROM jets GROUP BY archive, source_file"""
