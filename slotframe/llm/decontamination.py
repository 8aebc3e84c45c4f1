"""Benchmark passages in documents, found within a bounded edit distance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotframe.llm.text import pieces, words_of
from slotframe.session import read_table

# Items (and bytes of their texts) compared in one pass over the documents.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 32 << 20
# Share of places in which the embeddings of an item of 60 words and of a copy with a fifth
# of its words edited agree; shorter items agree more (tests measure the recall).
AGREEING = 0.4
# Longer items agree less, so they are looked up in parts of at most PART words. Of an item
# within its bound, at least one part is within its own.
PART = 60
# Windows embedded at once.
WINDOWS = 4096
PRIME = np.uint64(0x100000001B3)


def walk(words: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """The random-walk embedding of word sequences (one a row, padded with 0) into
    sequences of fixed length: step by step the current word is copied, and a random bit
    that depends on the step and the word says whether to move on. Sequences a few edits
    apart fall into step again and so agree in most places."""
    rows, at = np.arange(len(words)), np.zeros(len(words), np.int64)
    padded = np.concatenate([words, np.zeros((len(words), 1), words.dtype)], axis=1).astype(np.uint64)
    out = np.empty((len(words), steps), np.uint64)
    for step in range(steps):
        out[:, step] = padded[rows, at]
        salt = np.uint64((seed * 0x9E3779B1 + step) * 0xC2B2AE3D27D4EB4F % 2**64)
        mixed = (out[:, step] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ salt
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        at = np.minimum(at + (mixed >> np.uint64(63)).astype(np.int64), words.shape[1])
    return out


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least number of word insertions, deletions and replacements between ``item``
    and any run of words in ``text``, and where in ``text`` that run ends."""
    row, lanes = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        best = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(best - lanes) + lanes
    return int(row.min()), int(row.argmin())


@dataclass
class Benchmark:
    """A block of benchmark items, ready to be looked up in documents.

    ``most`` is the share of an item's words that may be edited. The sampled places of
    ``tables`` embeddings are chosen so that a passage at that distance shares a bucket
    with its item in one of them with probability ``recall``.
    """

    ids: list[int]
    texts: list[str]
    most: float = 0.2
    recall: float = 0.999
    sampled: int = 2
    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        split = [words_of(t) for t in self.texts]
        for words in split:
            for word in words:
                self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
        self.items = [np.array([self.vocabulary[w] for w in words], np.int64) for words in split]
        self.parts, self.part_of = [], []
        for i, item in enumerate(self.items):
            at = 0
            for part in np.array_split(item, max(1, math.ceil(len(item) / PART))):
                self.parts.append(part)
                self.part_of.append((i, at))
                at += len(part)
        self.tables = math.ceil(math.log(1 - self.recall) / math.log(1 - AGREEING**self.sampled))
        self._index_grams()
        self._index_buckets()

    def edits(self, words: int) -> int:
        return int(self.most * words)

    def _index_grams(self) -> None:
        """A part with k edits keeps a run of at least (n - k) / (k + 1) words. Each run of
        that length says where in a part it stands, and so where to lay a window."""
        places: dict[int, list[tuple[int, int, int]]] = {}
        for part in self.parts:
            n, k = len(part), self.edits(len(part))
            if n:
                size = math.ceil((n - k) / (k + 1))
                places.setdefault(size, []).extend((int(h), at, n) for at, h in enumerate(_gram_hashes(part, np.arange(n - size + 1), size)))
        self.grams = {size: np.array(sorted(set(found)), dtype=[("gram", "u8"), ("at", "i8"), ("n", "i8")]) for size, found in places.items()}

    def _index_buckets(self) -> None:
        longest = max((len(part) for part in self.parts), default=0)
        draws = np.random.default_rng(0).random((self.tables, longest + 1, self.sampled))
        self.places = (draws * 2 * np.arange(longest + 1)[:, None]).astype(np.int64)
        self.buckets: dict[tuple, list[int]] = {}
        some = [i for i, part in enumerate(self.parts) if len(part)]
        windows = np.zeros((len(some), longest), np.int64)
        for row, i in enumerate(some):
            windows[row, : len(self.parts[i])] = self.parts[i]
        for key, row in self._keys(windows, np.array([len(self.parts[i]) for i in some], np.int64)):
            self.buckets.setdefault(key, []).append(some[row])

    def _keys(self, windows: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[tuple, int]]:
        """Bucket keys of windows (padded with 0): a few sampled places of each embedding,
        the same for all windows of one size."""
        for table in range(self.tables if len(windows) else 0):
            walked = walk(windows, 2 * int(sizes.max()), table)
            sample = np.take_along_axis(walked, self.places[table, sizes], axis=1)
            for row, key in enumerate(zip(sizes.tolist(), *sample.T.tolist())):
                yield (table, *key), row

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """``(text, item, edits, end, n)`` of the items within their bound in each text: how
        many words were edited, the number of the passage's last word, the item's length."""
        look_up, parts, begins = self.vocabulary.get, [np.zeros(0, np.int64)], [0]
        for text in texts:
            own = [np.fromiter(map(look_up, words_of(p), repeat(0)), np.int64) for p in pieces(text)]
            parts += [*own, np.zeros(1, np.int64)]  # the 0 keeps runs from crossing into the next text
            begins.append(begins[-1] + sum(map(len, own)) + 1)
        words, begins = np.concatenate(parts), np.array(begins)
        laid = sorted({(max(start, int(begins[number])), number, n) for start, number, n in self._windows(words, begins)})
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for low in range(0, len(laid), WINDOWS):
            part = laid[low : low + WINDOWS]
            windows = np.zeros((len(part), max(n for *_, n in part)), np.int64)
            for row, (start, number, n) in enumerate(part):
                passage = words[start : min(start + n, int(begins[number + 1]))]
                windows[row, : len(passage)] = passage
            near = set()
            for key, row in self._keys(windows, np.array([n for *_, n in part])):
                for piece in self.buckets.get(key, ()):
                    i, at = self.part_of[piece]
                    near.add((i, part[row][1], part[row][0] - at))
            for i, number, start in near:
                n = len(self.items[i])
                most, begin = self.edits(n), int(begins[number])
                first = max(begin, start - 2 * most)
                edits, end = edit_distance(self.items[i], words[first : min(start + n + 2 * most, int(begins[number + 1]) - 1)])
                if edits <= most:
                    here = edits, first - begin + end
                    found[number, i] = min(found.get((number, i), here), here)
        return [(number, i, *best, len(self.items[i])) for (number, i), best in sorted(found.items())]

    def _windows(self, words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Start, text and size of the windows worth comparing: those where a run of words
        stands at the place it has in some item of that size."""
        known = np.cumsum(np.concatenate([[0], words > 0]))
        for size, table in self.grams.items():
            runs = np.flatnonzero(known[size:] - known[:-size] == size)
            hashes = _gram_hashes(words, runs, size)
            first, last = (np.searchsorted(table["gram"], hashes, side) for side in ("left", "right"))
            for hit in np.flatnonzero(last > first).tolist():
                number = int(np.searchsorted(begins, runs[hit], "right")) - 1
                for _, place, n in table[first[hit] : last[hit]].tolist():
                    yield int(runs[hit]) - place, number, n


def _gram_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words at each of ``starts``."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(size):
        out = out * PRIME + words[starts + i].astype(np.uint64)
    return out


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, most: float) -> Iterator[tuple[Broadcast, pa.DataType]]:
    """The benchmark in blocks of bounded size, each sent to all tasks ready to be looked up,
    with the type of the item ids."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / BLOCK_ITEMS), math.ceil(size / BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        known = Benchmark(rows["item"].to_pylist(), rows["text"].to_pylist(), most)
        yield benchmark.sparkSession.sparkContext.broadcast(known), rows.schema.field("item").type


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", most: float = 0.2) -> DataFrame:
    """One row for each document and benchmark item that occurs in it with at most ``most``
    of the item's words edited (case and punctuation don't count): ``id``, ``item_id``,
    ``edits``, ``item_words`` and ``last_word``, the number of the word in the document
    where the passage ends. Of several passages the closest is given, then the first.

    Runs of words that an edited item must keep say where in a document a window of the
    item's size is worth laying; the windows' embeddings are hashed by sampled places, and
    items in the same bucket are compared with the text exactly. The benchmark is taken in
    blocks of bounded size, each compared with all documents in one pass without a
    shuffle. Null texts and items without words match nothing.
    """
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    id_type = packed.schema["id"].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    result = None
    for known, kind in benchmark_blocks(benchmark, item_col, item_text_col, most):

        def searched(batches: Iterator[pa.RecordBatch], known=known, kind=kind) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["id"]
                found = known.value.search(batch["text"].to_pylist())
                row, item, edits, end, n = np.array(found, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), pa.array([known.value.ids[i] for i in item], kind),
                     pa.array(edits), pa.array(n), pa.array(end)],
                    names=["id", "item_id", "edits", "item_words", "last_word"],
                )

        part = packed.mapInArrow(searched, f"id {id_type}, item_id {item_type}, edits long, item_words long, last_word long")
        result = part if result is None else result.unionByName(part)
    return result.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", most: float = 0.2) -> DataFrame:
    """``docs`` without those that hold a benchmark item (see ``find_benchmark_passages``). Rows
    are dropped where they are read, so nothing is shuffled, and each is judged by its text
    alone, whatever its id. Null texts stay."""
    for known, _ in benchmark_blocks(benchmark, item_col, item_text_col, most):

        def kept(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = {row for row, *_ in known.value.search([text or "" for text in batch[text_col].to_pylist()])}
                yield batch.filter(pa.array([row not in found for row in range(len(batch))], pa.bool_()))

        docs = docs.mapInArrow(kept, docs.schema)
    return docs


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
