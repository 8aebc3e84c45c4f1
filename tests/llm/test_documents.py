"""Text operators on small documents made up for the tests, against plain Python models."""

import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import xxhash

from slotframe.llm.components import connected_components, merge_labels
from slotframe.llm.decontamination import Benchmark, drop_contaminated, find_benchmark_passages, words_of
from slotframe.llm.language import drop_unknown_languages, identify_languages, learn_languages
from slotframe.llm.licenses import TEXTS, find_licenses, known_texts
from slotframe.llm.merkle import likeness, paragraph_digests
from slotframe.llm.mixing import mix_sources, mixed_documents
from slotframe.llm.passages import repeated_passages
from slotframe.llm.sharding import hypergeometric, matrix_row, shuffle_into_shards
from slotframe.llm.simhash import drop_near_duplicates, near_duplicates, near_pairs
from slotframe.llm.tokens import count_tokens

DOCS = "doc_id long, text string, lang string, source string, shard int, row string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def frame(spark, texts, **columns):
    rows = [(i, t, None, None, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", "   ", "one", "two words", "Ünï cödé", "a\tb\nc  d ", "| | |", "x" * 5000, prose(3000, 1), prose(3000, 1), "one"]


def simhash_model(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_model(nodes, linked):
    found = {n: n for n in nodes}
    while True:
        new = {n: min([found[n]] + [found[m] for m in nodes if linked(n, m)]) for n in nodes}
        if new == found:
            return found
        found = new


def test_near_duplicates_equal_the_pairwise_model(spark):
    base = prose(400, 2)
    texts = ODD + [base] + [base.replace(w, "changed", 1) for w in base.split()[::40]] + [prose(60, s) for s in range(20)]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts)).collect()}
    prints = {i: simhash_model(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert all(len(r.fingerprint) == 16 for r in got.values())
    groups = components_model(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == groups
    kept = drop_near_duplicates(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "shard", "row"]
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


@pytest.mark.parametrize("radius", [0, 1, 3, 9])
def test_near_pairs_are_all_found(radius):
    prints = np.random.default_rng(1).integers(0, 2**64, 1500, dtype=np.uint64)
    prints[700:] = prints[:800] ^ (np.uint64(1) << np.arange(800, dtype=np.uint64) % np.uint64(64)) * np.uint64(3)
    found = {tuple(sorted(p)) for a, b in near_pairs(prints, radius) for p in zip(a.tolist(), b.tolist())}
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(apart <= radius)) if a < b}


def test_links_given_in_several_calls_are_all_kept():
    known = np.array([0, 1, 2, 3, 4, 3, 4])
    assert not merge_labels(known, np.array([3, 2, 5, 4]), np.array([2, 1, 6, 0])).any()
    draw = np.random.default_rng(4)
    for _ in range(300):
        n = int(draw.integers(20, 200))
        labels, roots = np.arange(n), np.arange(n)
        for _ in range(3):
            left, right = draw.integers(0, n, (2, n // 4))
            labels = merge_labels(labels, left, right)
            for a, b in zip(left.tolist(), right.tolist()):
                low, high = sorted((roots[a], roots[b]))
                roots[roots == high] = low
        assert labels.tolist() == roots.tolist()


def test_components_of_chains_and_stars(spark):
    chain = list(range(100, 160))
    random.Random(3).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in (1, 2, 3, 9)] + [(5, 5), (None, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 160)} | {i: 1 for i in (1, 2, 3, 7, 9)} | {5: 5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_languages_are_learned_and_odd_texts_are_undetermined(spark):
    alphabets = {"aa": "abcde", "bb": "efghi"}
    def text(lang, seed):
        r = random.Random(seed)
        return " ".join("".join(r.choices(alphabets[lang], k=r.randint(2, 6))) for _ in range(60))
    rows = [(i, text(lang, i), lang, None, 0, "x") for i in range(100) for lang in [("aa", "bb")[i % 2]]]
    rows += [(200, None, "aa", None, 0, "x"), (201, "12 -- ", "bb", None, 0, "x"), (202, "abcd dcba", None, None, 0, "x"), (None, "ghi ihg", None, None, 0, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert [got[i].lang_pred for i in range(100)] == ["aa", "bb"] * 50
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (200, 201, 202, None)] == ["und", "und", "aa", "bb"]
    assert {r.doc_id for r in drop_unknown_languages(docs).collect()} == set(range(100)) | {202, None}
    assert {r.lang_pred for r in identify_languages(docs.where("lang IS NULL")).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).count() == 0


def test_a_rare_language_is_learned_beside_a_large_one(spark):
    rows = [(i, "abcd dcba", "aa", None, 0, "x") for i in range(3000)] + [(9000 + i, "wxyz zyxw", "bb", None, 0, "x") for i in range(2)]
    assert learn_languages(spark.createDataFrame(rows, DOCS), sample_rows=100).languages == ("aa", "bb")


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD + [" lead", "trail ", "a▁b", "<s> the </s>", "line\n\n next", "the " * 2000, "\x00 ﬁ １"]
    got = {r.doc_id: r for r in count_tokens(frame(spark, texts), path, limit=100).collect()}
    plain = SentencePieceProcessor(model_file=path)
    assert [got[i].n_tokens for i in range(len(texts))] == [len(plain.encode(t or "")) for t in texts]
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 100) for r in got.values())


def test_licences_are_found_in_any_spelling(spark):
    mit = dict(known_texts())["MIT"]
    texts = [None, "", "Copyright (c) 2020 Someone\n" + mit.upper().replace(", ", " ,  "), "text\nreleased under the M.I.T. licence\nmore",
             "Text\nReleased under the MIT licence!\nmore", "This is not released under the MIT License, honestly."]
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    got = {(r.doc_id, r.line, r.license_id) for r in find_licenses(frame(spark, texts), known).collect()}
    assert got == {(2, 0, "MIT"), (4, 2, "MIT")}


def test_whole_licence_texts_are_found(spark):
    folder = "/usr/share/common-licenses"
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0"}
    held = [(open(f"{folder}/{name}", encoding="utf-8").read(), i) for name, i in files.items() if os.path.exists(f"{folder}/{name}")]
    held += [("Copyright 2001 Someone\n" + TEXTS[i][0].replace(", ", ",\n  "), i) for i in ("BSD-2-Clause", "BSD-3-Clause")]
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    got = {(r.doc_id, r.license_id) for r in find_licenses(frame(spark, [t for t, _ in held]), known).where("line = 0").collect()}
    assert got == {(n, i) for n, (_, i) in enumerate(held)}


COMMON = "/usr/share/common-licenses"
LONG = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0"}


@pytest.mark.skipif(not os.path.isdir(COMMON), reason="this system keeps no licence texts")
def test_line_breaks_of_a_licence_do_not_matter_but_its_words_do(spark):
    """Whole licences wrapped anew, with an owner's statement before them; and made-up
    changes of their terms, one of them on a line that begins with "(c)"."""
    held = {i: open(f"{COMMON}/{name}", encoding="utf-8").read() for name, i in LONG.items()} | {i: TEXTS[i][0] for i in ("MIT", "Zlib", "Unlicense")}
    wrapped = lambda text, width: "\n\n".join(textwrap.fill(part, width) for part in re.split(r"\n\s*\n", text))
    texts = [(wrapped(text, width), i) for i, text in held.items() for width in (60, 80, 100, 100_000)]
    texts += [("Copyright (c) 2019 Some One\n(c) 2020 Another\n\n" + text, i) for i, text in held.items()]
    altered = [held["Apache-2.0"].replace("(c) You must retain", "(c) You may delete"), held["MIT"].replace("without restriction", "with restriction"),
               "Copyright 2020 Some One\n\n" + held["GPL-3.0-only"].replace("You may not", "You may", 1)]
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    got = find_licenses(frame(spark, [t for t, _ in texts] + altered), known).where("line = 0").collect()
    assert sorted((r.doc_id, r.license_id) for r in got) == [(n, i) for n, (_, i) in enumerate(texts)]
    assert all(a not in held.values() for a in altered[:2])


def test_rows_without_an_id_are_judged_by_their_text(spark):
    item = "seven small boats left the harbour before the rain came down"
    rows = [(None, item, "a"), (None, "nothing of it", "b"), (1, None, "c"), (1, f"so {item} again", "d"), (1, "", "e")]
    benchmark = spark.createDataFrame([("q", item), ("r", None)], "item_id string, text string")
    kept = drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string, item string"), benchmark)
    assert sorted(r.item for r in kept.collect()) == ["b", "c", "e"] and kept.columns == ["doc_id", "text", "item"]


def test_benchmark_items_are_found_within_a_fifth_of_their_words(spark):
    items = [prose(n, 100 + n) for n in (14, 20, 33, 59)]
    def edited(text, n, seed):
        words, r = text.split(), random.Random(seed)
        for _ in range(n):
            at = r.randrange(len(words))
            words[at : at + r.choice((0, 1))] = r.choice(([], ["zzz"]))
        return " ".join(words)
    texts, expected = [None, "", "short"], {}
    for i, item in enumerate(items):
        for k in range(12):
            expected[len(texts)] = i
            copy = item.upper() if k == 0 else edited(item, int(0.2 * len(item.split())) * (k % 3) // 2, k)
            texts.append(f"{prose(80, k)} {copy}. {prose(50, k + 50)}")
    clean = [prose(300, 900 + s) for s in range(30)] + [" ".join(items[3].split()[:20])]
    docs = frame(spark, texts + clean)
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(8, None), (9, " - ")], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == expected
    assert all(r.edits <= 0.2 * r.item_words for r in found)
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == set(range(len(texts + clean))) - set(expected)
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("n", [150, 300, 600])
def test_long_benchmark_items_are_found_at_the_limit(n):
    items = [prose(n, 3000 + s) for s in range(8)]
    benchmark, texts = Benchmark(list(range(8)), items), []
    for s, item in enumerate(items):
        words, r = item.split(), random.Random(s)
        for _ in range(n // 5):
            at = r.randrange(len(words))
            words[at : at + (s + _) % 2] = ["zzz"]
        texts.append(f"{prose(90, s)} {' '.join(words)} {prose(40, s + 9)}")
    assert [(text, item) for text, item, *_ in benchmark.search(texts)] == [(i, i) for i in range(8)]


def test_long_texts_without_breaks_have_several_leaves(spark):
    # Characters drawn at random, not real sentences.
    r = random.Random(8)
    texts = ["".join(chr(r.randrange(low, low + span)) for _ in range(3000)) for low, span in ((0x4E00, 3000), (0x0E01, 40), (0x1F300, 200))]
    texts += ["漢字" * 5 + "。" + "仮名" * 6 + "。" + "文字" * 4, "x" * 2000]
    rows = spark.createDataFrame([(i, t, t[: len(t) * 3 // 4] + "?" * 9) for i, t in enumerate(texts)], "i int, a string, b string")
    a, b = paragraph_digests(rows.a), paragraph_digests(rows.b)
    got = {x.i: x for x in rows.select("i", a.alias("leaves"), likeness(a, b).alias("near")).collect()}
    assert all(len(got[i].leaves) > 20 and got[i].near > 0.7 for i in range(3))
    assert len(got[3].leaves) == 3 and len(got[4].leaves) > 5


def test_every_shared_passage_of_fifty_words_is_found(spark):
    passage, near = prose(50, 77), prose(200, 78)
    texts = [None, "", "few words", prose(20, 3)] + [prose(200, s) for s in range(10, 20)]
    at = len(texts)
    texts += [f"{prose(30 + s, s)} {passage}\n{prose(40, s + 40)}" for s in range(6)]
    texts += [near, near.replace(near.split()[90], "other"), passage]
    got = repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id for r in got} == set(range(at, len(texts)))
    groups = Counter(r.passage_id for r in got if not r.removable)
    assert set(groups.values()) == {1} and set(groups) == {r.passage_id for r in got}
    for r in got:
        assert r.first_word + r.words <= len(words_of(texts[r.doc_id]))
    assert repeated_passages(frame(spark, texts[:at])).count() == 0


def test_sources_meet_their_targets(spark):
    rows = [(i, f"s{i % 5}" if i % 7 else None, (i * 37) % 50) for i in range(3000)] + [(1, "s1", None), (1, "s1", 10), (1, "s1", 10)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, taken long"), "source", "taken")
    pdf = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix_sources(pdf, "source", "size").toPandas()
    sums = got.fillna({"source": "~"}).groupby("source").agg({"size": "sum", "taken": "sum", "target": "first", "source_size": "first"})
    assert (sums["size"] == sums.source_size).all() and ((sums.taken - sums.target).abs() <= 1).all()
    assert abs(sums.target.sum() - 1.5 * sums.source_size.sum()) < 1e-6 * sums.target.sum()
    weights, rest, targets = dict(zip(sorted(sums.index), (3, 1, 2) * 2)), 1.5 * sums.source_size.sum(), {}
    while True:
        open_ = [s for s in weights if s not in targets]
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * sums.source_size[s]]
        if not full:
            targets |= share
            break
        targets |= {s: 2 * sums.source_size[s] for s in full}
        rest = 1.5 * sums.source_size.sum() - sum(targets.values())
    assert sums.target.to_dict() == pytest.approx(targets)
    assert (got.taken <= 2 * got["size"].fillna(0)).all()
    again = mix_sources(pdf.repartition(7), "source", "size").toPandas()
    order = ["doc_id", "source", "size", "taken"]
    assert got[order].sort_values(order).values.tolist().__repr__() == again[order].sort_values(order).values.tolist().__repr__()
    assert mix_sources(pdf.limit(0), "source", "size").count() == 0


def test_mixed_documents_stay_whole(spark):
    docs = frame(spark, ODD)
    texts = {t for t in ODD}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} <= texts


def test_shards_are_a_uniform_shuffle_of_exact_sizes(spark, tmp_path):
    spark.range(1003).selectExpr("id", "'x' shard", "1 AS `row`").repartition(5).write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    for rows, n in ((stored, 1003), (stored.where("id % 2 = 0"), 502), (spark.range(10).unionAll(spark.range(10)), 20), (stored.limit(0), 0)):
        got = shuffle_into_shards(rows, 8).toPandas()
        assert sorted(got.id) == sorted(r.id for r in rows.collect())
        sizes = got.groupby("shard").size().reindex(range(8), fill_value=0)
        assert sizes.sum() == n and sizes.max() - sizes.min() <= 1
        assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    first = shuffle_into_shards(stored, 8).toPandas().sort_values("id")
    assert (first.shard.values == shuffle_into_shards(stored, 8).toPandas().sort_values("id").shard.values).all()


def test_the_communication_matrix_has_exact_sums():
    sources, targets = np.array([5, 0, 700, 31, 64]), np.array([300, 100, 400])
    upto = np.concatenate([[0], np.cumsum(sources)])
    rows = np.array([[matrix_row(i, upto, targets, seed) for i in range(5)] for seed in range(400)])
    assert (rows.sum(axis=2) == sources).all() and (rows.sum(axis=1) == targets).all()
    assert rows.mean(axis=0) == pytest.approx(np.outer(sources, targets) / 800, abs=2)


def test_large_draws_follow_the_distribution():
    draws = [hypergeometric(np.random.default_rng(s), 3 * 10**9, 10**9, 10**6) for s in range(300)]
    assert np.mean(draws) == pytest.approx(750_000, abs=120)
    assert np.std(draws) == pytest.approx(433, rel=0.2)
