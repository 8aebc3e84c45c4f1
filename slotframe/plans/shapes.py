"""Jobs that describe each jet of the record as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotframe.functions.sql import expr
from slotframe.operators import shapes
from slotframe.operators import subjets as sj
from slotframe.operators.record import RECORD_KEY, records_once
from slotframe.plans.common import record_table, tagged
from slotframe.plans.sqltext import FEATURES, RECORDS, no_bad_element


def jet_substructure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momentum, mass and shape of each jet, which tell W, Z and top jets from the rest."""
    return shapes.substructure(record_table(spark, tables_dir))


def jet_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sparse image of each jet, for image models."""
    return shapes.images(record_table(spark, tables_dir))


def cluster_subjets(spark: SparkSession, tables_dir: str, radius: float = 0.2) -> DataFrame:
    """The subjets of each jet, which show the two prongs of W and Z and the three of top.
    Jets without usable momenta and positions are left out."""
    lists = ("j1_pt", "j1_etarel", "j1_phirel")
    finite = " AND ".join(f"forall({c}, _v -> _v IS NOT NULL AND NOT isnan(_v) AND abs(_v) < float('inf')) AND size({c}) = size(j1_pt)" for c in lists)
    jets = record_table(spark, tables_dir).select(*RECORD_KEY, *lists).where(expr(f"{finite} AND forall(j1_pt, _v -> _v > 0)"))
    return sj.cluster_subjets(tagged(records_once(jets)), *lists, ["split", *RECORD_KEY], radius)


# -- DuckDB statements of the results (tests) ----------------------------------------

def _complete(lists) -> str:
    return " AND ".join(f"{f} IS NOT NULL AND {no_bad_element(f)} AND len({f}) = len(j1_pt)" for f in lists)


JET_SUBSTRUCTURE_SQL = f"""WITH {RECORDS},
jets AS (SELECT * FROM records WHERE {_complete(FEATURES)}),
parts AS (
  SELECT shard_file, shard_row, unnest(range(len(j1_pt))) AS i, unnest(j1_px)::DOUBLE AS px, unnest(j1_py)::DOUBLE AS py,
         unnest(j1_pz)::DOUBLE AS pz, unnest(j1_e)::DOUBLE AS e, unnest(j1_pt)::DOUBLE AS pt,
         unnest(j1_deltaR)::DOUBLE AS r, unnest(j1_etarel)::DOUBLE AS eta, unnest(j1_phirel)::DOUBLE AS phi
  FROM jets),
sums AS (
  SELECT shard_file, shard_row, sum(px) AS x, sum(py) AS y, sum(pz) AS z, sum(e) AS e, sum(pt) AS s,
         sum(pt * r) AS w, sum(pt * pt) AS q
  FROM parts GROUP BY ALL),
pairs AS (
  SELECT a.shard_file, a.shard_row, sum(a.pt * b.pt * sqrt((a.eta - b.eta) ** 2 + (a.phi - b.phi) ** 2)) AS c
  FROM parts a JOIN parts b ON a.shard_file = b.shard_file AND a.shard_row = b.shard_row AND a.i < b.i GROUP BY ALL)
SELECT split, shard_file, shard_row, len(j1_pt)::INT AS n, coalesce(sqrt(x * x + y * y), 0) AS pt,
       coalesce(sqrt(greatest(e * e - x * x - y * y - z * z, 0)), 0) AS mass,
       w / nullif(s, 0) AS girth, sqrt(q) / nullif(s, 0) AS dispersion,
       CASE WHEN s <> 0 THEN coalesce(c, 0) / (s * s) END AS correlation
FROM jets LEFT JOIN sums USING (shard_file, shard_row) LEFT JOIN pairs USING (shard_file, shard_row)"""

JET_IMAGES_SQL = f"""WITH {RECORDS},
jets AS (SELECT * FROM records WHERE {_complete(("j1_pt", "j1_etarel", "j1_phirel"))}),
parts AS (
  SELECT shard_file, shard_row, unnest(j1_pt)::DOUBLE AS pt, floor(50 * (unnest(j1_etarel)::DOUBLE + 1)) AS y,
         floor(50 * (unnest(j1_phirel)::DOUBLE + 1)) AS x
  FROM jets),
lit AS (
  SELECT shard_file, shard_row, (100 * y + x)::INT AS pixel, sum(pt) AS pt
  FROM parts WHERE x BETWEEN 0 AND 99 AND y BETWEEN 0 AND 99 GROUP BY ALL),
drawn AS (
  SELECT shard_file, shard_row, list(pixel ORDER BY pixel) AS pixels, list(pt ORDER BY pixel) AS intensity
  FROM lit GROUP BY ALL)
SELECT split, shard_file, shard_row, coalesce(pixels, []) AS pixels, coalesce(intensity, []) AS intensity, label
FROM jets LEFT JOIN drawn USING (shard_file, shard_row)"""
