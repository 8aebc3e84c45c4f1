"""Document fingerprints: a Merkle tree of each text, as DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines are paragraphs, cut further where a clause ends, so that a text of one line has
# several leaves too. Full-width and other scripts' marks need no space after them.
PARAGRAPH_END = r"(?<=[.!?:;,|])[ \t]+|(?<=[。！？；：，、．｡､।॥؟،؛።၊။])[ \t]*(?=[^ \t\n])|\n"
# What is longer still is cut after about one character in 32, chosen by the characters
# around it, so that an edit moves no later cut; and after LONGEST characters at the latest.
LONGEST, ONE_IN = 160, 32
# A section ends after a paragraph whose digest ends in 0, about one in ten. So its
# end depends on that paragraph alone, and text put in before it moves no later section.
SECTION_END = "(?<=0) "


def paragraph_digests(text: Column) -> Column:
    """The leaves of a text's tree: a 64-bit digest of each paragraph, in order. A null
    text counts as empty."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    cut = F.flatten(F.transform(paragraphs, lambda p: F.when(F.length(p) > LONGEST, _parts(p)).otherwise(F.array(p))))
    return F.transform(cut, lambda p: F.xxhash64(p))


def _parts(paragraph: Column) -> Column:
    """A long paragraph (without line breaks) in parts."""
    characters = F.split(paragraph, "")
    around = F.arrays_zip(characters.alias("a"), F.slice(characters, 2, F.length(paragraph)).alias("b"), F.slice(characters, 3, F.length(paragraph)).alias("c"))
    ends = F.transform(around, lambda x: F.when(F.pmod(F.xxhash64(x), F.lit(ONE_IN)) == 0, F.concat(x["a"], F.lit("\n"))).otherwise(x["a"]))
    return F.split(F.regexp_replace(F.array_join(ends, ""), f"([^\n]{{{LONGEST}}})(?=[^\n])", "$1\n"), "\n")


def section_digests(paragraphs: Column) -> Column:
    """The level above: a digest of each run of paragraphs."""
    return F.transform(F.split(F.array_join(paragraphs.cast("array<string>"), " "), SECTION_END), lambda s: F.sha2(s, 256))


def root_digest(sections: Column) -> Column:
    """The root, equal for equal texts."""
    return F.sha2(F.array_join(sections, " "), 256)


def likeness(left: Column, right: Column) -> Column:
    """Share of different leaves that two trees have in common, from 0 to 1."""
    left, right = F.array_distinct(left), F.array_distinct(right)
    return 2.0 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def edited_paragraphs(left: Column, right: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``left`` that ``right`` lacks: where a text
    was edited."""
    numbered = F.transform(left, lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    return F.transform(F.filter(numbered, lambda x: ~F.array_contains(right, x["p"])), lambda x: x["i"])
