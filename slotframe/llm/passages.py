"""Passages that repeat across documents, found by the shingles that short paragraphs share."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotframe.llm.components import connected_components
from slotframe.llm.text import pieces, words_of
from slotframe.session import read_table, stored

SHINGLE = 5
# A paragraph has PARAGRAPH words and starts at the smallest shingle hash of some SPREAD
# neighbouring ones. So any passage of PARAGRAPH + SPREAD - 1 = 50 words has one inside,
# the same wherever the passage was pasted: lines often don't begin or end with it.
PARAGRAPH, SPREAD = 24, 27
INSIDE = PARAGRAPH - SHINGLE + 1
# If no two neighbouring words of a paragraph come again in it, only those are similar to it
# that share all but two of its words in a row: a shared run could go on elsewhere only where
# two words repeat. So such a run is all there is to look for.
RUN = PARAGRAPH - 2
RUN_SHINGLES = RUN - SHINGLE + 1
# Up to this many different paragraphs with one key are compared as they are; more are looked
# up again by their rarest shingles.
CROWD = 200
# A key stands for at least ENOUGH shingles, so that a frequent one alone brings nothing
# together. Where a part of a set has fewer, parts are added, up to LEVELS in all.
ENOUGH, LEVELS = 2, 4
MIX = np.uint64(0x9E3779B97F4A7C15)
NONE = np.uint64(2**64 - 1)


def keys_for(similarity: float) -> int:
    """How many of its shingles a paragraph must be found by. Two sets with this Jaccard
    similarity differ so little that, in any one order of all shingles, their first ones
    overlap: at most this many less one of a set are missing in the other."""
    return math.floor((1 - similarity) * INSIDE + 1e-9) + 1


def most_apart(similarity: float) -> int:
    """How many shingles at most stand in only one of two sets that are this similar."""
    return math.floor((1 - similarity) / (1 + similarity) * 2 * INSIDE + 1e-9)


def found_by_runs(similarity: float) -> bool:
    """Whether sharing a run of RUN words and having this similarity are the same for
    paragraphs without repeated pairs of words."""
    return 0.8 <= similarity <= RUN_SHINGLES / (2 * INSIDE - RUN_SHINGLES)


def word_hashes(text: str) -> np.ndarray:
    words = [np.fromiter(map(xxhash.xxh3_64_intdigest, words_of(p)), np.uint64) for p in pieces(text)]
    return np.concatenate(words) if words else np.zeros(0, np.uint64)


def _in_a_row(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = (out ^ words[i : i + len(out)]) * MIX
        out ^= out >> np.uint64(31)
    return out


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of all runs of five words of a text."""
    return _in_a_row(word_hashes(text), SHINGLE)


def repeats_pairs(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether two neighbouring words come again within the ``length`` words from each start."""
    pairs = _in_a_row(words, 2)
    order = np.argsort(pairs, kind="stable")
    again = np.flatnonzero(pairs[order[1:]] == pairs[order[:-1]])
    before = np.full(len(pairs), -1)
    before[order[again + 1]] = order[again]
    return np.maximum.accumulate(before)[starts + length - 2] >= starts


def paragraph_starts(shingles: np.ndarray) -> np.ndarray:
    """Numbers of the words at which the paragraphs of a text begin."""
    last = len(shingles) - (PARAGRAPH - SHINGLE)
    if last <= 0:
        return np.zeros(0, np.int64)
    spread = min(SPREAD, last)
    low = np.lib.stride_tricks.sliding_window_view(shingles[:last], spread).argmin(axis=1)
    return np.unique(low + np.arange(len(low)))


def _inside(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return shingles[starts[:, None] + np.arange(INSIDE)]


def _sets(inside: np.ndarray) -> np.ndarray:
    """The different shingles of each paragraph in order, filled up with NONE."""
    found = np.sort(inside, axis=1)
    again = found[:, 1:] == found[:, :-1]
    if again.any():
        found[:, 1:][again] = NONE
        found.sort(axis=1)
    return found


def _parity(sets: np.ndarray) -> np.ndarray:
    """32 bits for each set, of which every shingle turns one: sets differ in at least as many
    shingles as their parities do in bits."""
    turned = np.where(sets == NONE, 0, np.uint32(1) << (sets & np.uint64(31)).astype(np.uint32))
    return np.bitwise_xor.reduce(turned.astype(np.uint32), axis=1)


def meeting_keys(sets: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of sets of shingles, of which any two sets with this similarity share one: the
    numbers of the sets, their keys, and whether a key is the set's main one (each has one).

    Shingles are dealt into one part more than two such sets can differ in, so one part is the
    same in both, and its shingles together are a key. Where they are too few, all shingles
    are dealt anew to add a part to them. Small sets, as of text that repeats itself, and those
    of which low similarities ask for many parts, have their first shingles as keys."""
    parts, known = most_apart(similarity) + 1, sets != NONE
    size = known.sum(axis=1)
    least = INSIDE // 2 if INSIDE >= 2 * ENOUGH * parts else INSIDE + 1
    # Sets between both limits have both kinds, as similar ones can lie on either side.
    for place in range(keys_for(similarity)):
        some = np.flatnonzero((size * similarity < least) & (place <= (1 - similarity) * size + 1e-9) & known[:, place])
        yield some, sets[some, place], (size[some] < least) & (place == 0)
    rows = np.flatnonzero(size >= least)
    taken = np.zeros((len(rows), INSIDE), bool)
    for level in range(LEVELS):
        part = (sets[rows] >> np.uint64(8 + 12 * level)) % np.uint64(parts)
        chosen = [taken | (known[rows] & (part == p)) for p in range(parts)]
        sizes = np.array([c.sum(axis=1) for c in chosen])
        for p in range(parts):
            main = (sizes.argmax(axis=0) == p) & (level == 0)
            done = main | (sizes[p] >= ENOUGH) | (level == LEVELS - 1)
            yield rows[done], np.where(chosen[p][done], sets[rows[done]], np.uint64(0)).sum(axis=1), main[done]
        few = sizes < ENOUGH
        taken = np.concatenate([c[f] for c, f in zip(chosen, few)])
        rows = np.concatenate([rows[f] for f in few])


def _repeats(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, the first one with its value; whether it is neither that nor the first of
    another document; and whether its value stands in several documents."""
    _, first, of = np.unique(values, return_index=True, return_inverse=True)
    elsewhere = np.flatnonzero(ids != ids[first[of]])
    several, second = np.unique(of[elsewhere], return_index=True)
    more = np.ones(len(of), bool)
    more[first] = more[elsewhere[second]] = False
    return first[of], more, np.isin(of, several)


def _keyed(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Documents -> a row for each key of each paragraph: its runs of RUN words (with content
    0), and the keys of its set of shingles if it repeats pairs of words. Of equal paragraphs
    or runs in a batch only the first gets such rows, and the first of another document; the
    others become links to the first at once, so a passage in a third of all documents sends
    two rows a batch to its bucket."""
    by_runs, offsets = found_by_runs(similarity), range(PARAGRAPH - RUN + 1)
    places = np.arange(INSIDE, dtype=np.uint64) * np.uint64(2) + MIX
    for batch in batches:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, INSIDE), np.uint64), np.zeros((0, 1 + len(offsets)), bool))]
        for row, text in enumerate(batch["text"]):
            words = word_hashes(text.as_py())
            shingles = _in_a_row(words, SHINGLE)
            starts = paragraph_starts(shingles)
            if len(starts):
                begin = [starts, *(starts + i for i in offsets)]
                again = repeats_pairs(words, np.array(begin).T, np.array([PARAGRAPH] + [RUN] * len(offsets)))
                parts.append((np.full(len(starts), row), starts, _inside(shingles, starts), again))
        rows, starts, inside, again = map(np.concatenate, zip(*parts))
        ids = batch["id"].to_numpy(zero_copy_only=False)[rows]
        content = (inside * places).sum(axis=1)
        to, more, _ = _repeats(content, ids)
        yield _linked_at_once(ids, starts, np.flatnonzero(more), to[more])
        inside, ids, starts, content, again = (c[~more] for c in (inside, ids, starts, content, again))
        if by_runs:
            some = [np.flatnonzero(~again[:, 1 + i]) for i in offsets]
            keys = np.concatenate([(inside[s, i : i + RUN_SHINGLES] * places[:RUN_SHINGLES]).sum(axis=1) for i, s in zip(offsets, some)])
            some = np.concatenate(some)
            to, more, several = _repeats(keys, ids[some])
            more &= several
            yield _linked_at_once(ids, starts, some[more], some[to[more]])
            for part in np.array_split(np.flatnonzero(~more), len(offsets)):
                at = some[part]
                yield _key_rows(keys[part], ids[at], starts[at], np.zeros(len(at), np.uint64), np.ones(len(at), bool))
            inside, ids, starts, content = (c[again[:, 0]] for c in (inside, ids, starts, content))
        sets = _sets((inside ^ (inside >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
        content = (_parity(sets).astype(np.uint64) << np.uint64(32)) | (content * MIX >> np.uint64(32))
        for some, keys, main in meeting_keys(sets, similarity):
            yield _key_rows(keys, ids[some], starts[some], content[some], main)


def _linked_at_once(ids: np.ndarray, starts: np.ndarray, rows: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
    none = np.zeros(len(rows), np.uint64)
    return _key_rows(ids[rows].astype(np.uint64) * MIX, ids[rows], starts[rows], none, none.astype(bool), ids[to], starts[to])


def _key_rows(key, ids, starts, content, main, other=None, other_start=None) -> pa.RecordBatch:
    none = pa.nulls(len(key), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(ids), pa.array(starts), pa.array(content.view(np.int64)), pa.array(main),
         none if other is None else pa.array(other), none if other is None else pa.array(other_start)],
        names=["key", "id", "start", "content", "main", "other", "other_start"],
    )


def _link_rows(ids, starts, other, other_start, equal: bool | None) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in (ids, starts, other)]
    columns.append(pa.nulls(len(ids), pa.int64()) if other_start is None else pa.array(other_start, pa.int64()))
    return pa.RecordBatch.from_arrays([*columns, pa.repeat(pa.scalar(equal, pa.bool_()), len(ids))], ["id", "start", "other", "other_start", "equal"])


def _apart(first_a, last_a, first_b, last_b):
    """Whether two contents stand in different documents, given the smallest and the largest
    id of each."""
    return (first_a != first_b) | (first_a != last_a) | (first_b != last_b)


def _linked(batches: Iterator[pa.RecordBatch], apart: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key, content and id -> links of equal paragraphs, and of those with an
    equal run, with the first of them if they stand in several documents; candidates, which
    are all pairs of contents in a bucket whose parities differ in at most ``apart`` bits; and,
    with ``equal`` null, the contents of crowded buckets, each with the largest id it has."""
    held = np.zeros((5, 0), np.int64)  # key, content, first id and start, last id: the bucket may go on
    waiting = np.zeros((5, 0), np.int64)  # rows of one document, until another one has the same content
    for batch in chain(batches, [None]):
        rows, waiting = waiting, waiting[:, :0]
        if batch is not None:
            done = batch["other"].is_valid()
            yield _link_rows(*(batch.filter(done)[c] for c in ("id", "start", "other", "other_start")), True)
            batch = batch.filter(pc.invert(done))
            rows = np.concatenate([rows, [batch[c].to_numpy(zero_copy_only=False) for c in ("key", "content", "id", "start", "main")]], axis=1)
            if rows.shape[1]:
                cut = int(np.argmax((rows[:3] == rows[:3, -1:]).all(axis=0)))
                if not cut or (rows[:2, cut - 1] != rows[:2, -1]).any():
                    rows, waiting = rows[:, :cut], rows[:, cut:]
        if not rows.shape[1]:
            continue
        key, content, ids, starts, main = rows
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (content[1:] != content[:-1])])
        at, run = np.flatnonzero(new), np.cumsum(new) - 1
        runs = np.array([key[at], content[at], ids[at], starts[at], ids[np.append(at[1:], len(key)) - 1]])
        if held.shape[1] and (held[:2, -1] == runs[:2, 0]).all():
            runs[2:4, 0] = held[2:4, -1]
            held = held[:, :-1]
        # Equal paragraphs share all their keys, so the main key links them.
        first, start, last = runs[2:, run]
        equal = (main == 1) & (first != last) & ((ids != first) | (starts != start))
        yield _link_rows(ids[equal], starts[equal], first[equal], start[equal], True)
        runs = np.concatenate([held, runs], axis=1)
        cut = int(np.argmax(runs[0] == runs[0, -1]))
        yield from _candidates(runs[:, :cut], apart)
        held = runs[:, cut:]
        if held.shape[1] > 2 * CROWD:
            yield from _candidates(held[:, :-1], apart)
            held = held[:, -CROWD - 1 :]
    yield from _candidates(held, apart)


def _candidates(runs: np.ndarray, apart: int) -> Iterator[pa.RecordBatch]:
    key, content, ids, starts, last = runs = runs[:, runs[1] != 0]
    if not len(key):
        return
    _, first, of, size = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    place, crowded = np.arange(len(key)) - first[of], size[of] > CROWD
    yield _link_rows(ids[crowded], starts[crowded], last[crowded], None, None)
    parity = (content >> 32).astype(np.uint32)
    left, distance, pairs = np.flatnonzero(~crowded & (place > 0)), 1, [np.zeros((2, 0), np.int64)]
    while len(left):
        near = left[np.bitwise_count(parity[left] ^ parity[left - distance]) <= apart]
        pairs.append(np.array([near, near - distance]))
        distance += 1
        left = left[place[left] >= distance]
    a, b = np.concatenate(pairs, axis=1)
    chosen = _apart(ids[a], last[a], ids[b], last[b])
    a, b = a[chosen], b[chosen]
    yield _link_rows(ids[a], starts[a], ids[b], starts[b], False)


def _joined(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Contents with their shingles, sorted by key -> links that join all similar ones in
    each bucket, directly or through others."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        key = table["key"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else [0]
        yield from _joined_buckets(table[: cuts[-1]], cuts, similarity)
        held = table[cuts[-1] :]
    if held is not None:
        yield from _joined_buckets(held, [0, len(held)], similarity)


def _joined_buckets(table: pa.Table, cuts, similarity: float) -> Iterator[pa.RecordBatch]:
    if not len(table):
        return
    ids, starts, last = (table[c].to_numpy() for c in ("id", "start", "last"))
    sets = _sets(table["shingles"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, INSIDE))
    parity, size, apart = _parity(sets), (sets != NONE).sum(axis=1), most_apart(similarity)
    pairs = []
    for begin, end in zip(cuts[:-1], cuts[1:]):
        left, found = np.arange(begin, end), []
        while len(left):
            # What was found near another goes first; nothing is compared with what is joined.
            if found:
                one = found.pop()
            else:
                one, left = left[0], left[1:]
            near = np.bitwise_count(parity[left] ^ parity[one]) <= apart
            near &= _apart(ids[left], last[left], ids[one], last[one])
            close = np.flatnonzero(near)
            shared = (np.isin(sets[left[close]], sets[one]) & (sets[left[close]] != NONE)).sum(axis=1)
            close = close[shared / (size[left[close]] + size[one] - shared) >= similarity]
            pairs += [(one, other) for other in left[close]]
            found += left[close].tolist()
            left = np.delete(left, close)
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[a], starts[a], ids[b], starts[b])], ["id", "start", "other", "other_start"])


def _shingles_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, starts, found = [], [], []
        for row, (text, at) in enumerate(zip(batch["text"], batch["starts"])):
            at = np.array(at.as_py(), np.int64)
            ids += [row] * len(at)
            starts.append(at)
            found += _inside(shingle_hashes(text.as_py()), at).view(np.int64).tolist()
        starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(ids, pa.int64())), pa.array(starts), pa.array(found, pa.list_(pa.int64()))], ["id", "start", "shingles"])


def _crowded_links(crowded: DataFrame, similarity: float) -> DataFrame:
    """Links between contents (``id, start, last, shingles``) that share frequent keys.
    Each is looked up by its rarest shingles, so those that have only a common phrase
    don't meet."""
    crowded = stored(crowded.withColumn("number", F.monotonically_increasing_id()), "crowded-paragraphs")
    each = crowded.select("number", F.explode(F.array_distinct("shingles")).alias("key"))
    counts = each.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("n", "key"))), 1, keys_for(similarity))
    keys = each.join(counts, "key").groupBy("number").agg(rarest.alias("keys")).select("number", F.inline("keys")).where("n > 1")
    keyed = crowded.join(keys, "number").select("key", "id", "start", "last", "shingles")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda b: _joined(b, similarity), "id long, start long, other long, other_start long"
    )


def repeated_passages(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Paragraphs that occur in more than one document, exactly or nearly: ``id``,
    ``first_word`` (the number of the word where it starts), ``words``, ``passage_id`` (the
    same for all its occurrences) and ``removable``, false for the occurrence to keep, that
    of the smallest id.

    Paragraphs of different documents are linked when they are equal or their sets of
    five-word shingles have at least ``similarity`` in common; linked paragraphs form one
    passage. No such link is missed. Every passage of 50 words has a paragraph of its own,
    shorter ones may have none. Ids are integers; null texts and rows without an id have no
    paragraphs, and rows with the same id count as one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    apart = most_apart(similarity)
    keyed = rows.mapInArrow(
        lambda b: _keyed(b, similarity),
        "key long, id long, start long, content long, main boolean, other long, other_start long",
    )
    links = keyed.repartition("key").sortWithinPartitions("key", "content", "id", "start").mapInArrow(
        lambda b: _linked(b, apart), "id long, start long, other long, other_start long, equal boolean"
    )
    links = stored(links.distinct(), "paragraph-links")

    unlike, crowded = links.where("NOT equal"), links.where("equal IS NULL")
    ends = links.where("equal IS NULL OR NOT equal").select("id", "start").unionByName(unlike.select(F.col("other").alias("id"), F.col("other_start").alias("start")))
    wanted = ends.groupBy("id").agg(F.collect_set("start").alias("starts"))
    known = stored(rows.join(wanted, "id").mapInArrow(_shingles_at, "id long, start long, shingles array<long>"), "paragraph-shingles")
    other = known.select(F.col("id").alias("other"), F.col("start").alias("other_start"), F.col("shingles").alias("other_shingles"))
    shared = F.size(F.array_intersect("shingles", "other_shingles")) / F.size(F.array_union("shingles", "other_shingles"))
    near = unlike.join(known, ["id", "start"]).join(other, ["other", "other_start"]).where(shared >= similarity)
    common = _crowded_links(crowded.join(known, ["id", "start"]).select("id", "start", F.col("other").alias("last"), "shingles"), similarity)

    columns = ["id", "start", "other", "other_start"]
    same = stored(links.where("equal").select(columns).unionByName(near.select(columns)).unionByName(common).select(
        "*", F.xxhash64("id", "start").alias("a"), F.xxhash64("other", "other_start").alias("b")), "passage-links")
    places = same.select("id", "start", F.col("a").alias("node")).unionByName(
        same.select(F.col("other").alias("id"), F.col("other_start").alias("start"), F.col("b").alias("node"))
    ).distinct()
    members = stored(places.join(connected_components(same.select("a", "b")), "node"), "passages")
    # Equal paragraphs of one document are linked too; alone they are no passage.
    kept = members.groupBy("component").agg(F.min(F.struct("id", "start")).alias("kept"), F.max("id").alias("last")).where("kept.id < last")
    return members.join(stored(kept.drop("last"), "kept-passages"), "component").select(
        F.col("id").alias(id_col), F.col("start").alias("first_word"), F.lit(PARAGRAPH).alias("words"),
        F.col("component").alias("passage_id"), (F.struct("id", "start") != F.col("kept")).alias("removable"),
    )


def document_passages(spark, tables_dir: str) -> DataFrame:
    """Passages that repeat across documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
