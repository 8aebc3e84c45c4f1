"""Spelling variants of words made up for the tests, against a comparison of all pairs."""

import random

import pytest

from slotframe.llm.spelling import acceptor, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up(n, seed, letters="abé", longest=9):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(n)})


def test_the_acceptor_takes_its_words_and_no_others():
    words = made_up(200, 1)
    states, first = acceptor(words)

    def accepts(word):
        at = first
        for c in word:
            at = states[at][1].get(c)
            if at is None:
                return False
        return states[at][0]

    assert all(accepts(w) == (w in set(words)) for w in words + made_up(500, 2))
    assert len(set((final, tuple(arcs.items())) for final, arcs in states)) == len(states)


@pytest.mark.parametrize("words", [[], ["a"], ["a", "aa", "aaa", "ab"], made_up(150, 3), made_up(150, 4, "xy", 12)])
def test_near_words_are_all_pairs_one_edit_apart(words):
    found = [tuple(sorted(p)) for p in near_words(words)]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_variants_equal_the_pairwise_model(spark, crowd):
    rng = random.Random(6)
    counts = {w: rng.choice([3, 3, 4, 7, 15, 40, 200]) for w in made_up(250, 5) + ["lighthouse", "lighthuose", "ligthouse", "lighthouses", "x" * 300, "x" * 301]}
    got = {r.word: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), crowd=crowd).collect()}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x.encode()), default=None) for w, o in near.items()}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}
    assert got.keys() == counts.keys()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        row = got[word]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form[word], root, counts[word], len(near[word]), counts.get(form[word]))


def test_no_words_give_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).isEmpty()
