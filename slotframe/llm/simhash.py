"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles, compared
exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotframe.llm.components import connected_components, merge_labels
from slotframe.llm.text import pieces
from slotframe.session import read_table, stored

SEED = 42
BITS = 64
# Fingerprints compared as one numpy block, and rows gathered before blocks are compared.
BLOCK = 512
TILE = 4096


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The SimHash of one text: words are split at ASCII white space after lower-casing
    A-Z, every run of ``width`` words is hashed (XXH64), and a bit is set when more than
    half of the hashes set it. A shorter text is one shingle; a text without words is 0."""
    counts, total, carry = np.zeros(BITS, np.int64), 0, []
    for piece in pieces(text or b""):
        words = carry + piece.lower().split()
        if len(words) >= width:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            counts += _set_bits(shingles)
            total += len(words) - width + 1
        carry = words[max(0, len(words) - width + 1) :]
    if not total and carry:
        counts, total = _set_bits([b" ".join(carry)]), 1
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def _set_bits(shingles) -> np.ndarray:
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    return np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def simhash(text: Column, width: int = 3) -> Column:
    """The fingerprint of a text column as a (signed) long."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py(), width) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return hashed(text.cast("binary"))


def near_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``prints`` (unsigned 64-bit) at most ``radius`` bits apart, block by
    block. Blocks are cut in order of population count: two numbers whose population
    counts differ by more than the radius cannot be near, so such blocks are skipped."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(int)
    for i in range(0, len(prints), BLOCK):
        last = ones[min(i + BLOCK, len(prints)) - 1]
        for j in range(i, len(prints), BLOCK):
            if ones[j] - last > radius:
                break
            apart = np.bitwise_count(prints[i : i + BLOCK, None] ^ prints[None, j : j + BLOCK])
            a, b = np.nonzero(apart <= radius)
            a, b = a + i, b + j
            yield order[a[a < b]], order[b[a < b]]


def _links_in_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows ``(tile, print, node)`` sorted by tile -> links ``(a, b)`` that join the nodes
    of near fingerprints. Whole tiles are gathered up to ``TILE`` rows and compared at
    once; the links form a forest, so a crowd of near copies gives one link a node."""
    held = np.empty((3, 0), np.int64)

    def compared(rows: np.ndarray) -> pa.RecordBatch:
        prints, nodes = rows[1].view(np.uint64), rows[2]
        labels = np.arange(len(nodes))
        for a, b in near_pairs(prints, radius):
            labels = merge_labels(labels, a, b)
        joined = np.flatnonzero(labels != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes[joined]), pa.array(nodes[labels[joined]])], names=["a", "b"]
        )

    for batch in batches:
        held = np.concatenate([held, np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        while held.shape[1] > TILE:
            starts = np.flatnonzero(np.diff(held[0])) + 1
            if not len(starts):
                break
            cut = starts[max(0, np.searchsorted(starts, TILE, "right") - 1)]
            yield compared(np.ascontiguousarray(held[:, :cut]))
            held = held[:, cut:]
    yield compared(np.ascontiguousarray(held))


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the nodes of distinct fingerprints (``print``, ``node``)
    at most ``radius`` bits apart; connected nodes are those of connected fingerprints.

    The bits are cut into ``radius + 1`` parts. Near fingerprints agree in at least one
    part, so only fingerprints sharing a part meet in a tile, and no near pair is missed.
    A part shared by very many is dealt over several tiles, and every pair of those tiles
    meets once.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    parts = [
        F.shiftrightunsigned("print", low).bitwiseAND((1 << (high - low)) - 1) * (radius + 1) + i
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    if radius == 0:
        parts = [F.xxhash64("print")]
    keyed = prints.select("print", "node", F.explode(F.array(*parts)).alias("part"))
    # At most one row for each TILE fingerprints of a part, so small beside the table.
    crowded = keyed.groupBy("part").count().where(F.col("count") > TILE)
    tiles = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1))
    own = F.pmod(F.xxhash64("print", F.lit(1)), F.col("tiles"))
    tiled = (
        keyed.join(crowded, "part", "left")
        .select("part", "print", "node", tiles.alias("tiles"))
        .select("part", "print", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .select(
            F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "print", "node"
        )
    )
    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        lambda batches: _links_in_tiles(batches, radius), "a long, b long"
    )


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Copies share a fingerprint
    and are folded into one before anything is compared. Null and empty texts have
    fingerprint 0 and are linked like any other. A fingerprint that only rows without an
    id have gets a null component.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), width).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("node")), "distinct-fingerprints")
    groups = connected_components(near_links(prints.where("node IS NOT NULL"), radius))
    named = stored(
        prints.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id")),
        "components",
    )
    hexed = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.join(named, "print").select(F.col("id").alias(id_col), hexed.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near copies.
    Rows without an id stay."""
    found = near_duplicates(docs, width, radius, id_col, text_col)
    copies = found.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(copies, id_col, "left_anti")


def simhash_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
