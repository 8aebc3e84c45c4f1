"""Token counts of whole texts as a sentencepiece model gives them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slotframe.llm.text import pieces
from slotframe.session import read_table

SPACE_MARK = "▁"
# Spaces with the word after them: no token reaches from one of these into the next.
UNIT = re.compile(" +[^ ]*")
UNIT_START = re.compile("(?<=[^ ]) ")
# How many units a task remembers, and how long they may be: text without spaces is one unit.
REMEMBERED, LONGEST = 500_000, 64


def splits_at_spaces(model: SentencePieceProcessor) -> bool:
    """Whether a text's tokens are those of its units: no vocabulary string has a space
    after another character, and texts are encoded as they are, after one added space."""
    vocabulary = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    probe = "ﬁ  Å\t１ "
    return (
        not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocabulary)
        and model.normalize(probe) == SPACE_MARK + probe.replace(" ", SPACE_MARK)
    )


def whole_tokens(model: SentencePieceProcessor) -> frozenset[str]:
    """The units that are one token: vocabulary strings of a space and a word that the
    model encodes as themselves when they stand alone."""
    units = (model.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(model.get_piece_size()))
    units = [u for u in units if UNIT.fullmatch(u) and len(u) > 1]
    single = [u for u, ids in zip(units, model.encode([u[1:] for u in units])) if len(ids) == 1]
    lone_space = len(model.encode("a ")) == len(model.encode("a")) + 1
    return frozenset(single + [" "] * lone_space)


class UnitCounts(dict):
    """Number of tokens of units. Those known to be one token are there from the start; the
    model merges the others when they first occur, and short ones are remembered."""

    def __init__(self, model: SentencePieceProcessor, whole: frozenset[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model, self.whole = model, whole

    def __missing__(self, unit: str) -> int:
        count = len(self.model.encode(unit[1:]))
        if len(unit) <= LONGEST:
            if len(self) > REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[unit] = count
        return count

    def of_text(self, text: str) -> int:
        units = pieces(" " + text.replace(SPACE_MARK, " "), cut_before=UNIT_START) if text else ()
        return sum(sum(map(self.__getitem__, UNIT.findall(piece))) for piece in units)


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of a text column, without begin, end or other added tokens; 0 for
    null and empty texts. The model is read here and sent to the tasks."""
    with open(model_file, "rb") as file:
        proto = file.read()
    model = SentencePieceProcessor(model_proto=proto)
    whole = whole_tokens(model) if splits_at_spaces(model) else None

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=proto)
        count = UnitCounts(model, whole).of_text if whole else lambda text: len(model.encode(text))
        for texts in batches:
            yield pa.array(np.fromiter((count(t.as_py() or "") for t in texts), np.int64, len(texts)))

    return counted(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """Token counts of all documents by the 32,000-piece model in ``$TOKENIZER_DIR``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, tables_dir, "documents"), model_file)
