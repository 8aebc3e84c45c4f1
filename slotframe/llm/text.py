"""Helpers shared by the text operators: words, and reading long texts piece by piece."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE_BYTES = 1 << 20
_SPACE = {bytes: re.compile(rb"[\x20\x09-\x0D]"), str: re.compile(r"\s")}

_WORDS_ONLY = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text for comparisons in which case and ASCII punctuation don't count."""
    return text.lower().encode().translate(_WORDS_ONLY).split()


def pieces(text, size: int = PIECE_BYTES, cut_before: re.Pattern | None = None) -> Iterator:
    """``text`` (bytes or str) in pieces of about ``size``, each cut before white space (or
    another pattern), so that no word is split and a very long text needs no list of all
    its words."""
    start, space = 0, cut_before or _SPACE[type(text)]
    while start < len(text):
        cut = space.search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end
