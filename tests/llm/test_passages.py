"""Repeated passages against a comparison of all pairs of paragraphs."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from slotframe.llm.passages import CROWD, INSIDE, PARAGRAPH, RUN, _keyed, meeting_keys, paragraph_starts, repeated_passages, shingle_hashes
from slotframe.llm.text import words_of


def some_words(draw, n):
    return [f"w{draw.randrange(20_000)}" for _ in range(n)]


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def passages_model(texts, similarity=0.8):
    """Sets of the paragraphs that are linked, by comparing all pairs."""
    found = [(i, int(s), words_of(t)[s : s + PARAGRAPH]) for i, t in enumerate(texts) for s in paragraph_starts(shingle_hashes(t))]
    of = {p[:2]: {p[:2]} for p in found}
    sets = {p[:2]: shingles(p[2]) for p in found}
    for a, b in itertools.combinations(sets, 2):
        if a[0] != b[0] and of[a] is not of[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= similarity:
            of[a] |= of[b]
            for p in of[b]:
                of[p] = of[a]
    return {frozenset(s) for s in of.values() if len(s) > 1}


@pytest.mark.parametrize("endings", [40, CROWD, 3 * CROWD])
def test_no_link_between_similar_paragraphs_is_missed(spark, endings):
    # Made-up texts: a phrase that all share, before endings of which pairs differ in one word,
    # copies with changed words inside other text, repeats within a text, and few words over and over.
    draw = random.Random(6)
    phrase, texts = some_words(draw, 18), []
    for _ in range(endings):
        ending = some_words(draw, 6)
        texts += [phrase + ending, phrase + ending[:-1] + ["changed"]]
    stock = [some_words(draw, 40) for _ in range(8)]
    for _ in range(60):
        copy = list(draw.choice(stock))
        copy[draw.randrange(40)] = "changed"
        texts.append(some_words(draw, 10) + copy + some_words(draw, 10) + copy)
    texts += [[draw.choice("ab") if draw.random() < 0.1 else "a" for _ in range(40)] for _ in range(40)]
    draw.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    got = {}
    for r in repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        got.setdefault(r.passage_id, set()).add((r.doc_id, r.first_word))
    expected = passages_model(texts)
    assert len(expected) > endings and {frozenset(s) for s in got.values()} == expected


def test_a_frequent_phrase_alone_brings_no_paragraphs_together():
    # Made-up shingles: five that all sets have, and one set in ten has a near copy.
    draw = np.random.default_rng(3)
    sets = draw.integers(0, 2**63, (20 * CROWD, INSIDE), np.uint64) * np.uint64(2)
    sets[:, :5] = sets[0, :5]
    near = sets[::10].copy()
    near[:, -2:] += np.uint64(2**40)
    sets = np.sort(np.concatenate([sets, near]), axis=1)
    found = [(rows, keys, main) for rows, keys, main in meeting_keys(sets, 0.8)]
    rows, keys, main = map(np.concatenate, zip(*found))
    assert np.unique(keys, return_counts=True)[1].max() <= CROWD
    assert sorted(rows[main]) == list(range(len(sets)))
    of = [set() for _ in sets]
    for row, key in zip(rows.tolist(), keys.tolist()):
        of[row].add(key)
    assert all(of[10 * i] & of[20 * CROWD + i] for i in range(len(near)))


def test_similar_paragraphs_share_a_run_unless_pairs_of_words_come_again():
    # Made-up paragraphs of few words, and copies that are shifted, turned round or changed.
    draw, similar = random.Random(4), 0
    for _ in range(20_000):
        one = [draw.randrange(9)]
        while len(one) < PARAGRAPH:  # a walk that uses no pair twice
            onward = [b for b in range(9) if (one[-1], b) not in set(zip(one, one[1:]))]
            one.append(draw.choice(onward) if onward else 9 + len(one))
        cut, shift = draw.randrange(PARAGRAPH), draw.randrange(4)
        other = draw.choice([one[cut:] + one[:cut], one[shift:] + draw.choices(one, k=shift), draw.choices(one, k=shift) + one[: PARAGRAPH - shift]])
        other[draw.choice([0, 1, -2, -1])] = draw.choice(one)
        a, b = shingles(one), shingles(other)
        runs = [{tuple(p[i : i + RUN]) for i in range(PARAGRAPH - RUN + 1)} for p in (one, other)]
        assert (len(a & b) / len(a | b) >= 0.8) == bool(runs[0] & runs[1])
        similar += len(a & b) / len(a | b) >= 0.8
    assert 1_000 < similar < 19_000


def test_ordinary_paragraphs_are_sent_on_three_times_at_most():
    draw = random.Random(8)
    texts = [" ".join(some_words(draw, 400)) for _ in range(50)]
    paragraphs = sum(len(paragraph_starts(shingle_hashes(t))) for t in texts)
    batch = pa.RecordBatch.from_arrays([pa.array(range(50), pa.int64()), pa.array(texts)], names=["id", "text"])
    sent = sum(len(b) for b in _keyed(iter([batch]), 0.8))
    assert paragraphs > 1_000 and sent <= 3 * paragraphs
