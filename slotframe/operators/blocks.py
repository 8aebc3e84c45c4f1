"""Operators over raw padded blocks: one row per jet as read from a block file, with a
dense (slots x features) double ``block``, a positional ``scalars`` vector (observables,
class flags, undefined flag) and provenance ``archive, source_file, source_row``.

Each block file stores its own name vectors; a file's *layout* (where each named
feature and flag sits) is derived from them once per file and joined to the jets.
The layout table has one small row per file and is broadcast only when its row count
is within a checked bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotframe.functions import arrays as A
from slotframe.functions.labels import decode_flags_sql, flag_sum_sql, flags_at_sql
from slotframe.functions.sql import expr, string_array
from slotframe.spec import JETS, SlotSpec

BLOCK_KEY = ("archive", "source_file", "source_row")

# A layout row is about 80 ints (~400 bytes): up to this many files (~20 MB) it is broadcast.
MAX_BROADCAST_LAYOUTS = 50_000


def distinct_jets(df: DataFrame, key=BLOCK_KEY) -> DataFrame:
    """One row per jet key (copies are exact repeats)."""
    return df.dropDuplicates(list(key))


def _positions_sql(names: str, wanted) -> str:
    """0-based positions of ``wanted`` in a name vector (null when absent)."""
    return (
        f"transform({string_array(wanted)}, _n -> "
        f"CASE WHEN array_position({names}, _n) > 0 THEN CAST(array_position({names}, _n) - 1 AS INT) END)"
    )


def file_layouts(block_names: DataFrame, spec: SlotSpec = JETS, observables=None) -> DataFrame:
    """Per block file: the slot position of every feature (element i of the particle
    names, less the name that carries no data, names slot value i), the position of the
    sort key in the full particle name vector, the position of every class flag and
    (optionally) of named observables in the jet name vector."""
    named = f"array_remove(particle_names, '{spec.empty_name}')" if spec.empty_name else "particle_names"
    cols = [
        "source_file",
        expr(_positions_sql(named, spec.features), "feature_pos"),
        expr(f"array_position(particle_names, '{spec.sort_key}') - 1", "key_pos"),
        expr(_positions_sql("jet_names", spec.flags), "flag_pos"),
    ]
    if observables:
        cols.append(expr(_positions_sql("jet_names", observables), "obs_pos"))
    return block_names.select(*cols)


def attach_layout(jets: DataFrame, layouts: DataFrame, max_broadcast: int = MAX_BROADCAST_LAYOUTS) -> DataFrame:
    """Join each jet to its file's layout. A position is never guessed: a file that lacks
    a wanted name is an error, and so is a jet whose file has no names.

    The layout table is broadcast when it has at most ``max_broadcast`` rows (checked with
    a count on that small table); beyond that it is a shuffle join, where adaptive skew
    handling splits hot files."""
    vectors = [c for c in ("feature_pos", "flag_pos", "obs_pos") if c in layouts.columns]
    lacking = " OR ".join(["coalesce(key_pos, -1) < 0", *(f"coalesce(exists({c}, _p -> _p IS NULL), true)" for c in vectors)])
    found = layouts.agg(F.count(F.lit(1)).alias("n"), F.min(F.when(expr(lacking), F.col("source_file"))).alias("file")).first()
    if found["file"] is not None:
        raise ValueError(f"the name vectors of block file {found['file']} lack an expected name")
    side = F.broadcast(layouts) if found["n"] <= max_broadcast else layouts.hint("merge")
    joined = jets.join(side, "source_file", "left")
    unnamed = "raise_error(concat('no name vectors for block file ', coalesce(source_file, 'null')))"
    return joined.withColumns({c: expr(f"coalesce({c}, {unnamed})") for c in ("key_pos", *vectors)})


def feature_pos_sql(spec: SlotSpec, i: int) -> str:
    """Position of feature ``i`` in the jet's file."""
    return f"get(feature_pos, {i})"


def key_pos_sql(spec: SlotSpec) -> str:
    """Position of the sort key in the file's full particle name vector."""
    return "key_pos"


def flag_positions_sql(spec: SlotSpec) -> list[str]:
    return [f"get(flag_pos, {j})" for j in range(len(spec.flags))]


def flags_sql(spec: SlotSpec = JETS) -> str:
    return flags_at_sql("scalars", flag_positions_sql(spec))


def strip_padding(jets: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Padded block -> one float list per feature holding only the real slots, in slot
    order. A slot is padding when every value is zero (-0.0 is zero, NaN is not); such
    slots are dropped wherever they stand. Expects jets with their layout attached."""
    real = jets.select(*BLOCK_KEY, "feature_pos", expr(A.real_slots_sql("block"), "_real"))
    return real.select(
        *BLOCK_KEY,
        *[expr(A.slot_feature_sql("_real", feature_pos_sql(spec, i), "float"), f) for i, f in enumerate(spec.features)],
        F.size("_real").cast("int").alias("n_constituents"),
    )


def decode_labels(jets: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Class index of each jet from its one-hot flags (first largest flag wins)."""
    flags = jets.select(*BLOCK_KEY, expr(flags_sql(spec), "_flags"))
    return flags.select(*BLOCK_KEY, expr(decode_flags_sql("_flags"), "label"))


def named_observables(jets: DataFrame, observables, spec: SlotSpec = JETS) -> DataFrame:
    """The leading observables of the scalar vector as float columns named by the
    file's jet name vector; the class flags and the undefined flag are dropped."""
    return jets.select(
        *BLOCK_KEY,
        *[expr(f"CAST(get(scalars, get(obs_pos, {i})) AS FLOAT)", o) for i, o in enumerate(observables)],
    )


def not_positive_sql(v: str) -> str:
    # Spark ranks NaN above every number, so 'NaN > 0' is true: test NaN explicitly.
    return f"(isnan({v}) OR NOT coalesce({v} > 0, false))"


def padding_violations(jets: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """One row per real slot whose sort-key value is not above zero (zero, negative or
    NaN): such a slot breaks the rule that a slot holds data exactly when its key is
    positive."""
    pt = key_pos_sql(spec)
    bad = (
        f"filter(transform(block, (_r, _i) -> named_struct('slot', _i, 'pt', get(_r, {pt}), "
        f"'real', {A.is_real_slot_sql('_r')})), _s -> _s.real AND {not_positive_sql('_s.pt')})"
    )
    rows = jets.select(*BLOCK_KEY, expr(bad, "_bad")).where(F.size("_bad") > 0)
    return rows.select(*BLOCK_KEY, F.inline("_bad")).select(
        *BLOCK_KEY, F.col("slot").cast("int"), F.col("pt").cast("double")
    )


def bad_pt_flag(spec: SlotSpec = JETS) -> Column:
    """True when the jet has a real slot whose sort key is not above zero."""
    pt = f"get(_r, {key_pos_sql(spec)})"
    return expr(f"coalesce(exists(block, _r -> {A.is_real_slot_sql('_r')} AND {not_positive_sql(pt)}), false)")


def bad_flag_sum(spec: SlotSpec = JETS) -> Column:
    """True when the jet's class flags do not sum to exactly one (in double)."""
    return expr(f"coalesce({flag_sum_sql(flags_sql(spec))} != 1D, true)")


def flag_sums(jets: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Per jet: the sum of its class flags (double, left to right) and how many are
    nonzero (NaN counts as nonzero)."""
    flags = jets.select(*BLOCK_KEY, expr(flags_sql(spec), "_flags"))
    return flags.select(
        *BLOCK_KEY,
        expr(flag_sum_sql("_flags"), "flag_sum"),
        expr("CAST(size(filter(_flags, _x -> _x != 0D)) AS INT)", "n_set"),
    )


def _lossy_sql(arr: str) -> str:
    return f"size(filter({arr}, _x -> NOT isnan(_x) AND CAST(CAST(_x AS FLOAT) AS DOUBLE) != _x))"


def float32_lossy_count(spec: SlotSpec = JETS) -> Column:
    """How many of the block values and leading observables change when rounded to the
    nearest float32 and widened back (NaN excluded; -0.0 is unchanged)."""
    return expr(
        f"aggregate(block, 0L, (_a, _r) -> _a + {_lossy_sql('_r')}) "
        f"+ {_lossy_sql(f'slice(scalars, 1, {spec.n_observables})')}"
    )


def value_count(spec: SlotSpec = JETS) -> Column:
    """Number of block values plus leading observables of a jet."""
    return expr(
        f"aggregate(block, 0L, (_a, _r) -> _a + size(_r)) + least(size(scalars), {spec.n_observables})"
    )


def name_vector_status(block_names: DataFrame, jet_files: DataFrame, spec: SlotSpec = JETS) -> DataFrame:
    """Per file seen in the jets or the name table: whether names exist, whether the
    particle names (less the empty name) are the spec's features in order, and whether
    the jet names hold distinct observables followed by the flags and undefined flag."""
    tail = list(spec.flags) + ([spec.undef] if spec.undef else [])
    n_jet = spec.n_observables + len(tail)
    particles = f"array_remove(particle_names, '{spec.empty_name}')" if spec.empty_name else "particle_names"
    jet_ok = (
        f"coalesce(size(jet_names) = {n_jet} "
        f"AND slice(jet_names, {spec.n_observables + 1}, {len(tail)}) = {string_array(tail)} "
        f"AND size(array_distinct(slice(jet_names, 1, {spec.n_observables}))) = {spec.n_observables}, false)"
    )
    checked = block_names.select(
        "source_file",
        F.lit(True).alias("has_names"),
        expr(f"coalesce({particles} = {string_array(spec.features)}, false)", "particle_ok"),
        expr(jet_ok, "jet_ok"),
    )
    files = jet_files.select("source_file").unionByName(block_names.select("source_file")).distinct()
    return files.join(checked, "source_file", "left").select(
        "source_file",
        F.coalesce("has_names", F.lit(False)).alias("has_names"),
        F.coalesce("particle_ok", F.lit(False)).alias("particle_ok"),
        F.coalesce("jet_ok", F.lit(False)).alias("jet_ok"),
    )
