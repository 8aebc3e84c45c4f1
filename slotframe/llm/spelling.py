"""Spelling variants: words one edit apart, found by composing the acceptor of the
vocabulary with a one-edit transducer and the acceptor again."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotframe.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words under one key that are compared in one task; keys with more are cut further.
CROWD = 20_000


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters of a text, in lower case as far as A-Z goes."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(LETTERS), F.lit(0))


def vocabulary(words: DataFrame, least_chars: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs in ``words`` (one column, ``word``), of words
    long and frequent enough to be worth comparing."""
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def acceptor(words: list[str]) -> tuple[list[tuple[bool, dict[str, int]]], int]:
    """The smallest automaton that accepts exactly ``words``: its states, each with whether a
    word may end there and where each character leads, and the number of the first one.
    Words are added in order; what no later word can change is merged with an equal state."""
    states, known, open_states, last = [], {}, [[False, []]], ""

    def number(final: bool, arcs: list) -> int:
        state = final, tuple(arcs)
        if state not in known:
            known[state] = len(states)
            states.append((final, dict(arcs)))
        return known[state]

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            closed = number(*open_states.pop())
            open_states[-1][1].append((last[len(open_states) - 1], closed))

    for word in sorted(set(words)):
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        open_states += [[False, []] for _ in word[shared:]]
        open_states[-1][0], last = True, word
    close(0)
    return states, number(*open_states[0])


def near_words(words: list[str]) -> Iterator[tuple[str, str]]:
    """Every pair of ``words`` that differ by exactly one inserted, deleted or replaced
    character, once: the accepted pairs of acceptor, one-edit transducer and acceptor in
    a row. Until the edit both sides are in the same state; after it they read the same."""
    states, first = acceptor(words)
    same, edited = [(first, "")], []
    while same:
        at, read = same.pop()
        arcs = states[at][1]
        for a, left in arcs.items():
            same.append((left, read + a))
            edited += [(left, right, read + a, read + b, "") for b, right in arcs.items() if a < b]
            # The other side has one more character. If the same one follows, the pair comes
            # up again there, so it is left for later.
            edited.append((at, left, read, read + a, a))
        while edited:
            left, right, x, y, barred = edited.pop()
            (ends, arcs), (also_ends, others) = states[left], states[right]
            if ends and also_ends:
                yield x, y
            edited += [(to, others[c], x + c, y + c, "") for c, to in arcs.items() if c in others and c != barred]


def _pieces(words: DataFrame) -> DataFrame:
    """A row for each word and each length ``m`` that the shorter word of a pair may have: its
    own, or one less. The edit then lies somewhere in characters ``start`` to ``stop``."""
    n = F.length("word")
    return words.select("word", "n", F.explode(F.array(n, n - 1)).alias("m")).where("m > 0").withColumns({"start": F.lit(0), "stop": F.col("m")})


def _halved(pieces: DataFrame) -> DataFrame:
    """Each piece cut in two. The edit lies in one half, so both words of a pair agree in all
    that lies outside it, which becomes the ``key``: what leads from the first state to the
    ones worth comparing, and from there to the end."""
    middle = F.floor((F.col("start") + F.col("stop") + 1) / 2).cast("int")
    halves = F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop"))
    cut = pieces.select("word", "n", "m", F.explode(halves).alias("half")).select("word", "n", "m", "half.*").where("start < stop")
    outside = F.expr("concat(substring(word, 1, start), substring(word, length(word) - m + stop + 1))")
    return cut.withColumn("key", F.concat_ws(" ", "m", "start", "stop", outside))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(key, word, n, m, start, stop)`` sorted by key -> near words, both ways."""
    names = ["word", "n", "other", "other_n"]

    def packed(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, [pa.string(), pa.int64()] * 2)], names)

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for _, group in groupby(rows, itemgetter(0)):
        _, word, _, m, start, stop = first = next(group)
        group = [first, *group]
        if len(group) == 1:
            continue
        # What lies outside the piece is the same in all words.
        head, tail = word[:start], word[len(word) - m + stop :]
        counts = {w[start : len(w) - len(tail)]: n for _, w, n, *_ in group}
        for x, y in near_words(list(counts)):
            # A character added at the piece's end belongs to the next piece.
            if stop < m and len(x) != len(y) and max(x, y, key=len).startswith(min(x, y, key=len)):
                continue
            # Words of both lengths meet here; two of the longer ones have a key of their own.
            if min(len(x), len(y)) == stop - start:
                a, b = (head + x + tail, counts[x]), (head + y + tail, counts[y])
                found += [a + b, b + a]
        if len(found) > 50_000:
            yield packed(found)
            found = []
    yield packed(found)


def near_word_pairs(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``word, n, other, other_n`` for every two words of ``words`` (distinct ``word``, with
    ``n``) that are one edit apart, both ways.

    Words are dealt out by all but the half of their characters in which the edit lies, and
    each key's words are compared by an automaton of their own. Where more than ``crowd``
    words share a key, the half is halved again, and so on, so no task gets an unbounded
    group and no pair is lost.
    """
    dealt, done = stored(_halved(_pieces(words)), "word-pieces"), []
    while True:
        crowded = stored(dealt.where("stop - start > 1").groupBy("key").count().where(F.col("count") > crowd).select("key"), "crowded-pieces")
        if crowded.isEmpty():
            done.append(dealt)
            break
        done.append(dealt.join(crowded, "key", "left_anti"))
        dealt = stored(_halved(dealt.join(crowded, "key", "left_semi")), "word-pieces")
    rows = done[0]
    for more in done[1:]:
        rows = rows.unionByName(more)
    rows = rows.select("key", "word", "n", "m", "start", "stop")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_compared, "word string, n long, other string, other_n long")


def spelling_variants(words: DataFrame, times: float = 2.0, crowd: int = CROWD) -> DataFrame:
    """``words`` (distinct ``word``, with ``n``, how often it occurs) with the spelling each one
    is a variant of.

    ``n_near``   number of words one edit apart
    ``form``     the most frequent of those (the first in code-point order, of equals) if it
                 is at least ``times`` as frequent as the word, else null; with ``form_n``
    ``root``     the last form in the row of forms; the word itself if it has none
    """
    near = near_word_pairs(words, crowd).groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("n").alias("n"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    )
    usual = -F.col("best.n") >= F.col("n") * times
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "near-words")
    rooted = near.join(last_forms(near.where("form IS NOT NULL").select("word", "form")), "word", "left")
    return words.select("word", "n").join(rooted, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends. Every pass
    doubles the steps taken; frequencies grow along the way, so there are no rings."""
    rows = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = rows.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(rows.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        rows = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return rows
