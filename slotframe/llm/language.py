"""Language identification with one Bloom filter per language, stored as bit slices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotframe.session import read_table

GRAM = 4
WINDOW = 1 << 20
UNKNOWN = "und"
# Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


def grams(text: bytes) -> Iterator[np.ndarray]:
    """The four-byte grams of a text with spaces around it, window by window."""
    data = np.frombuffer(b"  " + text + b"  ", np.uint8)
    for start in range(0, len(data) - GRAM + 1, WINDOW):
        part = data[start : start + WINDOW + GRAM - 1].astype(np.uint32)
        gram = part[: len(part) - GRAM + 1].copy()
        for i in range(1, GRAM):
            gram |= part[i : len(part) - GRAM + 1 + i] << np.uint32(8 * i)
        yield gram


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of the common grams of each language. Slot ``s`` of slice ``k`` holds
    one bit for each of the languages ``8k .. 8k+7``, so one look-up answers for all
    languages at once."""

    languages: tuple[str, ...]
    slices: np.ndarray
    bits: int

    @classmethod
    def of(cls, languages: list[str], index: np.ndarray, gram: np.ndarray) -> LanguageFilters:
        """Filters holding ``gram[i]`` for language ``index[i]``, at least 16 bits for
        each gram of the largest language."""
        most = int(np.bincount(index, minlength=1).max()) if len(index) else 1
        bits = max(16, int(most * 16 - 1).bit_length())
        slices = np.zeros(((len(languages) + 7) // 8, 1 << bits), np.uint8)
        for k in HASHES:
            np.bitwise_or.at(slices, (index // 8, cls._slot(gram, k, bits)), np.left_shift(1, index % 8).astype(np.uint8))
        return cls(tuple(languages), slices, bits)

    @staticmethod
    def _slot(gram: np.ndarray, k: int, bits: int) -> np.ndarray:
        return (gram * np.uint32(k)) >> np.uint32(32 - bits)

    def false_positive_rate(self) -> np.ndarray:
        """Of each language: the chance that a gram it lacks passes its filter."""
        full = [np.mean(self.slices[i // 8] >> (i % 8) & 1) for i in range(len(self.languages))]
        return np.array(full) ** len(HASHES)

    def predict(self, text: str | None, false_rate: np.ndarray) -> tuple[str, float]:
        """The language whose filter holds most of the text's grams once expected false
        positives are taken off, and the share it holds. Ties go to the first by name."""
        total, votes = 0, np.zeros((len(self.slices), 256), np.int64)
        for gram in grams(text.lower().encode()):
            total += len(gram)
            slots = [self._slot(gram, k, self.bits) for k in HASHES]
            for i, held in enumerate(self.slices):
                mask = held[slots[0]]
                for slot in slots[1:]:
                    mask &= held[slot]
                votes[i] += np.bincount(mask, minlength=256)
        ones = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        hits = (votes @ ones).ravel()[: len(self.languages)]
        share = (hits / total - false_rate) / (1 - false_rate)
        best = int(np.argmax(share))
        return self.languages[best], float(np.clip(share[best], 0, 1))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                    sample_rows: int = 20_000, least_share: float = 2e-5) -> LanguageFilters:
    """Filters learned from labelled rows.

    At most about ``sample_rows`` rows of each language are read closely (chosen by a hash
    of the key), so a rare language keeps all of its rows, however large the others are. A
    gram belongs to a language when it makes up ``least_share`` of the language's grams,
    so each language has at most ``1 / least_share`` of them, whatever the input's size.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(key_col).alias("key"))
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    large = labelled.groupBy("lang").count().where(F.col("count") > sample_rows).collect()
    if large:
        limits = F.create_map(*(F.lit(x) for row in large for x in (row["lang"], int(sample_rows / row["count"] * (1 << 30)))))
        labelled = labelled.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 30)) < F.coalesce(limits[F.col("lang")], F.lit(1 << 30)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[str, list[np.ndarray]] = {}
            size: dict[str, int] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                for gram in grams(text.lower().encode()):
                    held.setdefault(lang, []).append(gram)
                    size[lang] = size.get(lang, 0) + len(gram)
                    if size[lang] > 4 * WINDOW:
                        size[lang] = 0
                        yield totals(lang, held.pop(lang))
            for lang, found in held.items():
                yield totals(lang, found)

    def totals(lang: str, found: list[np.ndarray]) -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"]
        )

    counts = labelled.select("text", "lang").mapInArrow(counted, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length(F.lower("text")) + 5 - GRAM).alias("size"))
    common = counts.join(sizes, "lang").where(F.col("n") >= F.col("size") * least_share).select("lang", "gram").toArrow()
    names = sorted(set(common["lang"].to_pylist()))
    index = pc.index_in(common["lang"].combine_chunks(), pa.array(names, pa.string())).to_numpy(zero_copy_only=False)
    return LanguageFilters.of(names, index.astype(np.int64), common["gram"].to_numpy().astype(np.uint32))


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """``struct<lang, score>`` of a text column. A null text or one without a letter is
    ``und`` with score 0, and so is every text when nothing was learned."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        rate = filters.false_positive_rate()
        letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        found = [
            filters.predict(t.as_py(), rate) if has and len(filters.languages) else (UNKNOWN, 0.0)
            for t, has in zip(texts, letters.to_pylist())
        ]
        lang, score = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return predicted(text)


def held_out(key: Column) -> Column:
    """Rows kept from learning, a fifth of all, by a checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document, predicted
    from its text by filters learned from the labelled documents not held out."""
    filters = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def drop_unknown_languages(docs: DataFrame, least_score: float = 0.1) -> DataFrame:
    """``docs`` without the texts that have no letters or are in none of the languages of
    the labelled documents."""
    filters = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select(F.struct(*docs.columns).alias("row"), language_of(F.col("text"), filters).alias("found"))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
