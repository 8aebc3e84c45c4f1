"""Personal data in texts: e-mail and network addresses, card and phone numbers, and the
words that would reveal them after they are gone."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotframe.llm.text import words_of
from slotframe.session import read_table, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Looking behind keeps long rows of digits from being tried at every digit.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\W\d_]+(?:['’-][^\W\d_]+)*+")

# Words this near to a protected value are in its context.
REACH = 10
# Texts count as one family if they share the smallest hash of their runs of five words.
SHINGLE = 5
# Bits of the fixed-size filter of candidate words that every task gets, and how many words
# of at most LONGEST characters a task remembers the filter's answer for.
FILTER_BITS = 1 << 23
REMEMBERED, LONGEST = 500_000, 40


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data in a text, by kind as in ``KINDS``, then by
    place, in code points."""
    found, last = [], 0
    for domain in DOMAIN.finditer(text) if "@" in text else ():
        before = text[last : domain.start()]
        start = last + len(before.rstrip(LOCAL_PART))
        if start < domain.start():
            found.append(("email", start, domain.end()))
            last = domain.end()
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def value_key(kind: str, value: str) -> bytes:
    """A digest of a protected value, the same however it is spaced or capitalised."""
    kept = value.lower() if kind == "email" else re.sub(r"[^0-9.]" if kind == "ip" else "[^0-9]", "", value)
    return xxhash.xxh3_128_digest(f"{kind}:{kept}")


def other_words(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, str]]:
    """``(start, end, word)`` of the words of a text, in lower case, that are no part of the
    personal data at ``spans``."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"x" * (end - start)
    return [(*m.span(), m.group().lower()) for m in WORD.finditer(text) if not covered[m.start()] and not covered[m.end() - 1]]


def context(text: str, wanted: set[bytes]) -> set[tuple[bytes, str]]:
    """``(value, word)`` for the words near each of the ``wanted`` values of a text."""
    spans = personal_spans(text)
    words = other_words(text, spans)
    starts, found = [start for start, *_ in words], set()
    for kind, start, end in spans:
        value = value_key(kind, text[start:end])
        if value in wanted:
            at = bisect_left(starts, start)
            found.update((value, word) for *_, word in words[max(0, at - REACH) : at + REACH])
    return found


def family(text: str) -> int:
    """A number that near copies of a text mostly share, and other texts don't."""
    words = words_of(text)
    runs = (b" ".join(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1)))
    return min(map(xxhash.xxh3_64_intdigest, runs)) >> 1


def _base(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, text)`` -> counts and spans; the text stays only where something was found."""
    for batch in batches:
        spans = [personal_spans(t.as_py() or "") for t in batch["text"]]
        counts = [Counter(kind for kind, *_ in found) for found in spans]
        held = pa.array([bool(found) for found in spans], pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], *(pa.array([c[kind] for c in counts], pa.int64()) for kind in KINDS), pa.array(map(written, spans), pa.string()),
             pc.if_else(held, batch["text"].cast(pa.string()), None)],
            names=["id", *(f"n_{kind}" for kind in KINDS), "base", "text"],
        )


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(row, value) for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist())
                 for value in {value_key(kind, text[start:end]) for kind, start, end in personal_spans(text)}]
        yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in found], pa.int64()), pa.array([v for _, v in found], pa.binary())], ["row", "value"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(row, value, word, family(text)) for row, text, wanted in zip(*(batch[c].to_pylist() for c in ("row", "text", "wanted")))
                 for value, word in context(text, set(wanted))]
        columns = zip(*found) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.string(), pa.int64()))], ["row", "value", "word", "family"])


class WordFilter(dict):
    """Whether a word, in lower case, passes a filter of ``FILTER_BITS`` bits."""

    def __init__(self, bits: bytes):
        self.bits = bits

    def __missing__(self, word: str) -> bool:
        bit = crc32(word.lower().encode()) % FILTER_BITS
        passes = bool(self.bits[bit >> 3] >> (bit & 7) & 1)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = passes
        return passes


def document_counts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``word`` and ``n_docs``, in how many of ``texts`` (column ``text``) it occurs, for the
    distinct ``words``. Each task gets a filter of fixed size that lets those through, so no
    text is shuffled."""
    bit = F.pmod(F.crc32("word"), F.lit(FILTER_BITS))
    packed = words.select(F.shiftright(bit, 5).cast("int").alias("at"), F.expr(f"shiftleft(1L, int(crc32(word) % {FILTER_BITS} % 32))").alias("bit"))
    packed = packed.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    known = np.zeros(FILTER_BITS // 32, np.uint32)
    known[packed["at"].to_numpy()] = packed["bits"].to_numpy().astype(np.uint32)
    filtered = texts.sparkSession.sparkContext.broadcast(known.tobytes())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = WordFilter(filtered.value)
        for batch in batches:
            n = Counter()
            for text in batch["text"]:
                n.update({w.lower() for w in set(WORD.findall(text.as_py() or "")) if passes[w]})
            yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64())], ["word", "n"])

    found = texts.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n_docs"))
    return found.join(words, "word", "left_semi")


def revealing_words(contexts: DataFrame, texts: DataFrame, least: int, open_bits: float) -> DataFrame:
    """``value, word`` where the word reveals the value: of the information that the value
    carries, IC = -log2 p(value), the word leaves at most ``open_bits`` open, as their
    pointwise mutual information PMI = log2 p(value, word) / (p(value) p(word)) says.
    IC - PMI is -log2 p(value | word), so the size of the corpus cancels out.

    ``least`` texts of different families must have both, and no family may supply over
    half of them: a crowd of near copies is no evidence.
    """
    families = contexts.groupBy("value", "word", "family").agg(F.count("*").alias("n"))
    together = families.groupBy("value", "word").agg(F.sum("n").alias("n"), F.max("n").alias("largest"), F.count("*").alias("families"))
    together = stored(together.where((F.col("families") >= least) & (2 * F.col("largest") <= F.col("n"))), "words-near-values")
    counted = together.join(document_counts(texts, together.select("word").distinct()), "word")
    return counted.where(-F.log2(F.col("n") / F.col("n_docs")) <= open_bits).select("value", "word")


def _word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, words in zip(batch["text"].to_pylist(), batch["words"].to_pylist()):
            words = set(words)
            found.append(written([("term", start, end) for start, end, word in other_words(text, personal_spans(text)) if word in words]))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.string())], ["row", "terms"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 3, open_bits: float = 1.0) -> DataFrame:
    """The personal data in every text: ``id``, the number of e-mail addresses, network
    addresses, card and phone numbers (``n_email, n_ip, n_card, n_phone``), ``base``, where
    they stand, and ``spans``, the same followed by the words that would reveal them. Spans
    are written ``kind:start:end`` in code points and joined by commas.

    In a text with a protected value, words from its context are ``term`` spans if they
    reveal it by how often both occur together over all texts (see ``revealing_words``).
    Texts without personal data have no spans. Null texts count as empty; rows are kept
    whatever their id is.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    found = rows.mapInArrow(_base, f"id {rows.schema['id'].dataType.simpleString()}, {counts}, base string, text string")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    held = found.where("text IS NOT NULL").select("row", "text")

    values = stored(held.mapInArrow(_values, "row long, value binary"), "protected-values")
    repeated = values.groupBy("value").count().where(F.col("count") >= least).select("value")
    wanted = values.join(repeated, "value").groupBy("row").agg(F.collect_list("value").alias("wanted"))
    contexts = stored(held.join(wanted, "row").mapInArrow(_contexts, "row long, value binary, word string, family long"), "value-contexts")
    terms = contexts.join(revealing_words(contexts, rows, least, open_bits), ["value", "word"]).groupBy("row").agg(F.collect_set("word").alias("words"))
    terms = held.join(terms, "row").mapInArrow(_word_spans, "row long, terms string")

    return found.join(terms, "row", "left").select(
        F.col("id").alias(id_col), *(f"n_{kind}" for kind in KINDS), "base", F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), "terms").alias("spans")
    )


def without_personal_data(text: str, spans: str, broader: dict[str, str]) -> str:
    """``text`` with personal data replaced by its kind, and revealing words by the broader
    word that ``broader`` gives, or by nothing."""
    out, at = [], 0
    parts = sorted((int(start), int(end), kind) for kind, start, end in (s.split(":") for s in spans.split(",") if s))
    for start, end, kind in parts:
        if start >= at:
            new = broader.get(text[start:end].lower(), "") if kind == "term" else f"[{kind}]"
            out += [text[at:start], new]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitize(docs: DataFrame, broader: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with the personal data taken out of the texts: each value is replaced by its
    kind, as in ``[email]``, and each word that reveals one is generalised to the word that
    ``broader`` (a small table) has for it, or removed. All columns and rows stay."""
    broader = broader or {}
    key = lambda text: F.md5(F.coalesce(text, F.lit("")))
    digested = docs.select(key(F.col(text_col)).alias("digest"), F.col(text_col).alias("text"))
    spans = personal_data(digested, "digest", "text", **how).where("spans != ''").groupBy("digest").agg(F.max("spans").alias("spans"))

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_personal_data(t, s, broader) if s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"), key(F.col(text_col)).alias("digest"))
    joined = rows.join(spans, "digest", "left").select("row", cleaned("text", "spans").alias("cleaned"))
    return joined.select(*(F.col("cleaned" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns))


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")
