"""A prefix trie of conversations: which begin with the same turns, and how many words a
model that remembers beginnings need not read again."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotframe.session import stored

# A shard holds the conversations whose ids agree in all but their last SHARD_BITS bits.
SHARD_BITS = 12
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"
_LOCAL = "shard long, node binary, parent binary, depth int, conv_id long, members int, ending int, words long, ends string"
_SUMS = "node binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the turns of each conversation counted from 0 in
    order of ``turn`` (null first; then role and text). A null role or text becomes empty."""
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return conversations.select("conv_id", "turn", empty("role"), empty("text")).select(
        "conv_id", (F.row_number().over(order) - 1).alias("position"), "role", "text"
    )


def _arrow_type(name: str) -> pa.DataType:
    return {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}[name]


def _packed(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """``rows`` as batches of bounded length."""
    fields = pa.schema([(name, _arrow_type(kind)) for name, kind in (f.split() for f in schema.split(", "))])
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def shard_nodes(shard: int, turns: Iterator[tuple[int, int | None, bytes, int]]) -> Iterator[tuple]:
    """The nodes of one shard's trie from its turns ``(conv_id, position, digest, words)`` in
    order of conversation and position.

    ``postings`` is the vertical index: for a position and a turn, the bitset of the
    conversations that have this turn there. Depth first, a node's bitset is cut with the
    posting of the next turn of its first conversation, then of the first one left over,
    until none is; so each cut gives one child, its number of members and its id.
    """
    first = shard << SHARD_BITS
    turns_of, postings, words_in, over, everyone = defaultdict(list), defaultdict(int), {}, defaultdict(int), 0
    for conv_id, of_one in groupby(turns, itemgetter(0)):
        member, length = conv_id - first, 0
        for _, position, digest, words in of_one:
            if position is not None:
                turns_of[member].append(digest)
                postings[length, digest] |= 1 << member
                words_in[digest] = words
                length += 1
        over[length] |= 1 << member
        everyone |= 1 << member
    todo = [(ROOT, None, 0, everyone, 0)]
    while todo:
        node, parent, depth, members, words = todo.pop()
        ending = members & over[depth] if depth in over else 0
        ends = ",".join(str(first + i) for i in _set_bits(ending)) if ending else None
        yield shard, node, parent, depth, first + _lowest(members), members.bit_count(), ending.bit_count(), words, ends
        left = members ^ ending
        while left:
            digest = turns_of[_lowest(left)][depth]
            child = left & postings[depth, digest]
            left ^= child
            todo.append((hashlib.blake2b(node + digest, digest_size=16).digest(), node, depth + 1, child, words_in[digest]))


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _set_bits(bits: int) -> Iterator[int]:
    while bits:
        low = _lowest(bits)
        yield low
        bits ^= 1 << low


def _subtree_sums(nodes: list[tuple]) -> Iterator[tuple]:
    """One shard's nodes, deepest first -> sums over their subtrees. A node that several
    shards have counts in that of its smallest member alone, where all its ancestors are
    too; so the shards' sums add up to those of the whole trie."""
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    smallest = {node: conv_id for _, node, _, _, conv_id, *_ in nodes}
    for _, node, parent, depth, conv_id, n_convs, is_leaf, words, here in nodes:
        if here:
            leaves[node] += is_leaf
            saved[node] += (n_convs - 1) * words
            children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
        known = (depth, conv_id, smallest.get(parent), n_convs) if here else (None,) * 4
        yield node, *known, children.pop(node, 0), leaves.pop(node), saved.pop(node)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(node, ids)`` sorted by node and shard -> the SHA-256 of all ids of a node, with
    a comma between any two. A row's ids are hashed as they come, so a node with very many
    is never held."""

    def hashed() -> Iterator[tuple]:
        for node, parts in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256(next(parts)[1].encode())
            for _, ids in parts:
                digest.update(b"," + ids.encode())
            yield node, digest.hexdigest()

    yield from _packed(hashed(), "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``,
    ``position`` from 0 without gaps, ``role``, ``text``; a row without a position stands
    for a conversation without turns). Rows without a ``conv_id`` are left out.

    ``conv_id``        the smallest conversation that begins so
    ``depth``          number of turns; 0 for the root, with which all begin
    ``parent_conv_id`` the ``conv_id`` of the node one turn shorter; null for the root
    ``n_convs, n_children, n_leaves``  conversations that begin so, nodes one turn longer,
                       and nodes in the subtree (its top included) that nothing continues
    ``saved_tokens``   words that need not be read again when each node of the subtree is
                       read once: the words of its last turn for every conversation but one
    ``ends_sha256``    digest of the ids of the conversations that end here, in order

    Each shard builds its trie from bitsets; only digests of turns are moved there. Nodes
    of several shards are then added up.
    """
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    keyed = turns.where("conv_id IS NOT NULL").select(
        F.shiftright(F.col("conv_id").cast("long"), SHARD_BITS).alias("shard"), F.col("conv_id").cast("long"), F.col("position").cast("int"),
        F.when(F.col("position").isNotNull(), key).alias("digest"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_rows(batches), itemgetter(0)):
            yield from _packed(shard_nodes(shard, (row[1:] for row in rows)), _LOCAL)

    local = stored(keyed.repartition("shard").sortWithinPartitions("shard", "conv_id", "position").mapInArrow(tries, _LOCAL), "shard-tries")
    whole = local.groupBy("node").agg(
        F.min("conv_id").alias("smallest"), F.sum("members").alias("n_convs"), (F.sum("members") == F.sum("ending")).cast("long").alias("is_leaf")
    )
    placed = local.join(whole, "node").select(
        "shard", "node", "parent", "depth", "smallest", "n_convs", "is_leaf", "words", (F.col("conv_id") == F.col("smallest")).alias("here")
    )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            yield from _packed(_subtree_sums(list(rows)), _SUMS)

    sums = placed.repartition("shard").sortWithinPartitions("shard", F.desc("depth")).mapInArrow(summed, _SUMS)
    nodes = sums.groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))
    )
    ends = local.where("ends IS NOT NULL").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = ends.select("node", "ends").mapInArrow(_digests, "node binary, ends_sha256 string")
    return nodes.join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
