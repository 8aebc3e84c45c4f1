"""Licence texts and notices found by the digest of their canonical form, as DataFrame
operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotframe.session import read_table

# Spellings that licences use for the same word; the first becomes the second.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "acknowledgement": "acknowledgment",
    "authorisation": "authorization", "authorised": "authorized", "organisation": "organization",
    "recognised": "recognized", "copyright owner": "copyright holder", "non commercial": "noncommercial",
    "per cent": "percent", "https": "http", "version ": "v",
}
# What may stand before a licence begins: a title, and copyright statements, which differ from
# owner to owner. A "(c)" alone is no statement; clauses have that number too.
STATEMENT = r"[^\n\p{L}\p{N}]*(?:copyright\b(?! (?:notice|holder|owner|licen[cs]e|law))|©|\(c\) ?[0-9]{4})[^\n]*\n\s*"
HEADER = rf"\A(\s*(?:[^\n]+\n\s*)??)(?:{STATEMENT})+"

# Names under which notices mention a licence.
NAMES = {
    "MIT": ("MIT License", "MIT Licence", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL-2.0"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL-3.0"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL-2.0"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"),
    "CC0-1.0": ("CC0 1.0",), "CC-BY-4.0": ("CC BY 4.0",), "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",), "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
}
OPENINGS = ("Licensed under", "Released under", "This work is licensed under", "Distributed under", "SPDX-License-Identifier:")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
UNLICENSE = """This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
UNLICENSE_LINK = "For more information, please refer to <https://unlicense.org/>"
ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""
BSD_KEEP = """{0} Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = "{2} Neither the name of {3} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(title: str, conditions: str) -> tuple[str, ...]:
    """The usual forms of a BSD licence: with or without a title and "All rights reserved",
    with numbers or bullets, and naming the holder in one of three ways."""
    openings = [a + b for a in ("", title + "\n") for b in ("", "All rights reserved.\n")]
    terms = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
    forms = {
        (terms + conditions + BSD_DISCLAIMER).format(*marks, holder)
        for marks in (("1.", "2.", "3."), ("*", "*", "*")) for holder in ("the copyright holder", "the copyright holders", "the author")
    }
    return tuple(opening + form for opening in openings for form in sorted(forms))


TEXTS = {
    "BSD-2-Clause": _bsd("BSD 2-Clause License", BSD_KEEP),
    "BSD-3-Clause": _bsd("BSD 3-Clause License", BSD_KEEP + BSD_NAMES),
    "MIT": (MIT, "MIT License\n" + MIT, "The MIT License (MIT)\n" + MIT, "The MIT License\n" + MIT),
    "ISC": tuple(
        f"{title}{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_DISCLAIMER}"
        for title in ("", "ISC License\n", "The ISC License\n")
    ),
    "Unlicense": (UNLICENSE, UNLICENSE + UNLICENSE_LINK),
    "Zlib": (ZLIB, "zlib License\n" + ZLIB, "The zlib License\n" + ZLIB),
    "0BSD": (f"{ISC_GRANT}.\n{ISC_DISCLAIMER}",),
}

# Digests of the canonical form (see ``digests``) of long licences: of the published text
# and, where it ends in advice on how to apply it, of the text without that. They change
# with SPELLINGS.
DIGESTS = {
    "Apache-2.0": (
        "02c45dea1d7b36c457b5fbeae275cc72af7bb566c16f4af5b666a5803431ac70",
        "e907751f13f9220b90685b496828bb33734e448e744e3da2dc12f859dc804fc5",
        "3fc528f1e7bfd87e823da07ba261cfda1bf56ba0e859fb34a2acccd1761038a3",
    ),
    "Artistic-1.0-Perl": (
        "7ca7ea00324a3cce7d71501c09b807cce6bbfcdd1a7af690c0fe02b8ae411fc0",
    ),
    "CC0-1.0": (
        "efa01e1f98bc5d90ca373f597e31e8f26b9c2e392a701828ae8cab513d864640",
    ),
    "GFDL-1.2-only": (
        "9f5ac8a89ace6dd3aa3578f13903d40b6658e5c580ad54d5c745edb0602158cc",
    ),
    "GFDL-1.3-only": (
        "af3f620c175d5871121dfc2400637e2e336c142775332e9df496244e20044fbf",
    ),
    "GPL-1.0-only": (
        "4b017a503fadd12661c2f0341be1d5232d5a37fc1b0b46220baa829ba2acef41",
        "f743cfe2b0450424c16d9540a0fd753dfcca05bf6a2f7cc70b8677ae2e3b0380",
        "0cb6fcc6414893199a981814fad235c1b358ca4b708beb7ab58706495d9eb8ed",
    ),
    "GPL-2.0-only": (
        "a4d592664cbd833b5033d3ccc57d17a78826186037e4e645e312e9b65339d2cf",
        "6b17abbfc1c4574906bb2b96faac04e56d60c0a8abb5e98e14c57f8ff1ba9cfc",
        "4597fa7fa4c965fca081ba57427328fd899ddb8294fec555f8a9a6e7a30aaf15",
    ),
    "GPL-3.0-only": (
        "b9c1979e83275715fdf8700d8270985baa4fd2e478ae56a2bc72ebfa120ac1c1",
        "3d4146a4377ba98caafcaed13d66c01dd48febf1bc60474f76c66a65167ace54",
        "3667853c02a332d89bd0aed812f58816e37c9a7ab8b1a65fd1030c327b0514a9",
    ),
    "LGPL-2.0-only": (
        "30524585accd8df3dd8ed239a3e2b8c42cd05d81907cc2964be7841590c744a8",
        "7ef5c241b867348dbff30036ece0181a4b71ce8d29339a0be92897dd314976e6",
        "48e65046086cc862d9fd1655b8b4dcaac2955e1933a7f5ce0a68d7f54b66d7e2",
    ),
    "LGPL-2.1-only": (
        "e5cd055b49c98d0044e62e41439f1cc4ff51ea087db02def1b806ef42e2c8ef4",
        "c315caeff2eb7b46735e7a8e16383c0365e5fb5f6e9c9caefc1886f9314a9655",
        "ed49e71ee034990e8d74475fe3cc323c6e5eea379886bff1b123f8efe14603b5",
    ),
    "LGPL-3.0-only": (
        "7d7d171c95cd50d9689d94d6f67240b2b67b4f51a456fcac541488a1c328fead",
    ),
    "MPL-1.1": (
        "d1c409c06863ea5d010d8645fc2d052c41f9e7455881253bba9fc60e73d24e36",
    ),
    "MPL-2.0": (
        "f6a2ef54d59a266467829981b63f859b19bcb19ad792b40143c765f026802ee3",
    ),
}


def known_texts() -> list[tuple[str, str]]:
    """``(license_id, text)``: whole short licences, and notices such as "Licensed under
    the MIT License". Callers add the texts of further licences they hold."""
    notices = [(i, f"{how} {the}{name}") for i, names in NAMES.items() for name in names for how in OPENINGS for the in ("", "the ")]
    return notices + [(i, text) for i, texts in TEXTS.items() for text in texts]


def canonical(text: Column) -> Column:
    """A text in lower case, without punctuation and line breaks, in one spelling."""
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    for old, new in SPELLINGS.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return F.trim(text)


def digests(texts: DataFrame, text_col: str, lines: bool) -> DataFrame:
    """``texts`` (packed in column ``row``) with the digest of the canonical text (``line``
    0), of the same without copyright statements before it, and, with ``lines``, of each of
    its lines (counted from 1). Nothing is given for what has no letters or digits."""
    unit = lambda line, text: F.struct(line.alias("line"), text.alias("unit"))
    text = F.col(text_col)
    units = F.array(unit(F.lit(0), canonical(text)))
    if lines:
        lowered = F.lower(text)
        opened = F.when(lowered.rlike(HEADER), F.array(unit(F.lit(0), canonical(F.regexp_replace(lowered, HEADER, "$1")))))
        each = F.transform(F.split(text, "\n"), lambda line, i: unit(i + 1, canonical(line)))
        units = F.concat(units, F.coalesce(opened, F.array()), F.when(F.contains(text, F.lit("\n")), each).otherwise(F.array()))
    found = texts.select(F.struct(*texts.columns).alias("row"), F.explode(units).alias("found")).where("found.unit != ''")
    return found.select("row", "found.line", F.sha2("found.unit", 256).alias("digest"))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  known_digests: dict[str, tuple[str, ...]] = DIGESTS) -> DataFrame:
    """``id``, ``line`` and ``license_id`` of each licence text in ``docs``: the entire
    document (``line`` 0), whatever its line breaks are, or one entire line of it equals a
    text in ``known`` (columns ``license_id`` and ``text``) or one of ``known_digests`` in
    canonical form. Before a whole licence, a title and copyright statements may stand on
    lines of their own. Null texts match nothing; a text that two licences share gives both."""
    listed = digests(known, "text", lines=False).select("digest", F.col("row.license_id").alias("license_id"))
    held = docs.sparkSession.createDataFrame([(d, i) for i, found in known_digests.items() for d in found], "digest string, license_id string")
    listed = listed.unionByName(held).distinct()
    found = digests(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", lines=True)
    return found.select(F.col("row.id").alias(id_col), "line", "digest").join(listed, "digest").drop("digest").distinct()


def license_scan(spark, tables_dir: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    known = spark.createDataFrame(known_texts(), "license_id string, text string")
    return find_licenses(read_table(spark, tables_dir, "documents"), known)
