"""Personal data in texts made up for the tests; no address or number is anyone's."""

import random
import re

import pytest

from slotframe.llm.personal import luhn, personal_data, personal_spans, sanitize

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def spans_model(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return (
        [("email", *m.span()) for m in EMAIL.finditer(text)]
        + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
        + [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    )


def test_luhn():
    assert luhn("4539578763621486") and not luhn("4539578763621487")


@pytest.mark.parametrize("seed", range(8))
def test_spans_equal_the_plain_patterns(seed):
    rng = random.Random(seed)
    parts = ["a", "Z9", "@", "@", ".", ".", "-", " ", "+", "+1 (20", "é", "7", "255", "0", "300", "1.2.3.4", "x@y.z", "4539 5787 6362 1486", "0000", "("]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert personal_spans(text) == spans_model(text), text


def test_long_rows_of_one_character_are_read_once():
    for character in "a1@.+ -":
        personal_spans(character * 300_000)
    assert personal_spans("1" * 300_000 + ".2.3.4") == []


SCHEMA = "doc_id long, text string, row string"


def corpus():
    """Five texts name a made-up address beside the word "Quillfeather"; the words around it
    are all over the corpus."""
    rng = random.Random(3)
    common = "the a to of and with about this note letter person from here wrote said".split()
    filler = lambda n: " ".join(rng.choices(common, k=n))
    texts = [f"{filler(30)} Quillfeather wrote to q.f@mail.example about {filler(30)}" for _ in range(5)]
    return texts + [filler(40) for _ in range(60)] + [filler(10) + " Quillfeather " + filler(10), None, "", "q.f@mail.example"]


def test_a_word_that_reveals_a_value_is_found_where_the_value_stands(spark):
    texts = corpus()
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in spans_model(text or ""))
        terms = [f"term:{m.start()}:{m.end()}" for m in re.finditer("Quillfeather", text or "")] if i < 5 else []
        assert got[i].base == base and got[i].spans == ",".join(([base] if base else []) + terms)
        assert (got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) == (base.count("email"), 0, 0, 0)


def test_near_copies_are_no_evidence(spark):
    text = "Quillfeather keeps a small shop by the old harbour and answers at q.f@mail.example every day but sunday"
    rows = [(i, f"{text} {i}", None) for i in range(40)]
    assert all("term" not in r.spans for r in personal_data(spark.createDataFrame(rows, SCHEMA)).collect())


def test_sanitized_texts_keep_their_rows(spark):
    rows = [(None if i % 7 == 0 else i % 50, t, str(i)) for i, t in enumerate(corpus() + corpus())]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.row: r for r in sanitize(docs, {"quillfeather": "someone"}).collect()}
    assert len(got) == len(rows) and sanitize(docs).columns == docs.columns
    for doc_id, text, row in rows:
        assert got[row].doc_id == doc_id
        if text and "@" in text:
            assert got[row].text == text.replace("Quillfeather", "someone").replace("q.f@mail.example", "[email]")
        else:
            assert got[row].text == text


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert personal_data(docs).isEmpty() and sanitize(docs).isEmpty()
