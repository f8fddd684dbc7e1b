"""Find known licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling
and, above all, in who holds the copyright. The canonical form drops those
differences, so a single hash join tells which texts are a known licence, as a
whole. The same join over single lines finds the notices that documents carry
("Licensed under the Apache License, Version 2.0.").

The folder ``license_texts`` has a file for each licence, named by its SPDX
identifier, the names of licences and their standard notices. The text of a GNU
licence doesn't tell whether later versions hold too; it counts as "only".
"""

from __future__ import annotations

import re
from functools import cache
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import text_of

# First words of terms that can follow a copyright holder on one line.
TERMS_BEGIN = (r"permission is hereby granted|permission to use|redistribution and use|this software is provided|this program|this library"
               r"|licensed under|everyone is permitted|notice to user")
# Statements of who holds the copyright, up to the end of the line or the terms; they say nothing about the terms. Terms speak
# of "copyright holders" and "copyright notices" too, so a statement needs a sign, a year or a place for one, or a paragraph to itself.
COPYRIGHT = (r"(?:copyrights?[\s:,]*(?:\(c\)|©|[<\[{]|(?:19|20)\d\d)|\(c\)\s*(?:19|20)\d\d|©)[^\n]{0,300}?(?=\n|\z|\s(?:" + TERMS_BEGIN + r"))"
             r"|(?:\A|\n[ \t]*\n)\s*copyright\b(?![^\n]*\b(?:notices?|holders?|licen[cs]e)\b)[^\n]{1,120}(?=\n[ \t]*\n)"
             r"|(?m:^\W*all\s+rights\s+reserved\W*$)")
# Equivalent spellings: what may stand in a text -> what the canonical form has.
SPELLINGS = {
    "licence": "license", "sub-license": "sublicense", "non-infringement": "noninfringement", "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment", "favour": "favor", "&": " and ", "https": "http",
}

# Names that each holder puts into the terms, between the words around them.
HOLDER_NAMES = r"\b(neither the names? of|provided by|in no event (?:shall|will)) .{1,120}? (may be used to endorse|as is|be liable)\b"
# What a line or paragraph has to say to be a notice.
SPEAKS_OF_LICENSE = r"licen[cs]e|(?:releas|distribut)ed under|available under"
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"

TEXTS = Path(__file__).with_name("license_texts")
# Licences up to this length come with or without a title, and with or without numbers before their conditions.
SHORT = 3_000
NOTICE_BEGINS = [f"{subject}{verb} under {article}" for subject, verb, article in product(
    ("", "this work is ", "this project is ", "this software is "), ("licensed", "released", "distributed", "available"), ("", "the ", "the terms of the "))]
# The Free Software Foundation has moved: its licences differ in the address.
ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA", "https://fsf.org/")

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ZLIB_TERMS = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

# (SPDX identifier, a text or notice that stands for it)
KNOWN = [
    ("MIT", "MIT License\n" + MIT_TERMS), ("MIT", "The MIT License (MIT)\n" + MIT_TERMS), ("MIT", MIT_TERMS),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("ISC", "ISC License\n" + ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies.\n" + ISC_WARRANTY),
    ("ISC", ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies.\n" + ISC_WARRANTY),
    ("0BSD", ISC_GRANT + ".\n" + ISC_WARRANTY), ("0BSD", "BSD Zero Clause License\n" + ISC_GRANT + ".\n" + ISC_WARRANTY),
    ("Zlib", ZLIB_TERMS), ("Zlib", "zlib License\n" + ZLIB_TERMS),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def _editions(text: str) -> set[str]:
    """The forms in which a licence is handed on: with each address, with and without what stands around the terms."""
    online = re.sub(r"write to the Free\s+Software\s+Foundation,\s+Inc.,\s+" + ADDRESS.pattern, "see https://www.gnu.org/licenses/", text)
    found = {text, *(ADDRESS.sub(address, text) for address in ADDRESSES), ADDRESS.sub(ADDRESSES[-1], online).replace("Ty Coon", "Moe Ghost")}
    for whole in list(found):
        if end := re.search(r"\n\s*END OF TERMS AND CONDITIONS", whole):
            found |= {whole[:end.start()], whole[:end.end()]}
        if len(parts := re.split(r"\n={20,}\n", whole)) > 2:
            found |= {parts[2], parts[0] + parts[2]}
    # On one line, the licence's own copyright stands among its terms.
    return found | {" ".join(edition.split()) for edition in found}


@cache
def known_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all licences and notices that are recognised."""
    names, notices = ([tuple(line.split("\t")) for line in (TEXTS / file).read_text("utf-8").splitlines()] for file in ("names.tsv", "notices.tsv"))
    names += [(license, f"{name} License") for license, name in names if "License" not in name]
    found = {*KNOWN, *notices, *((license, begin + name) for license, name in names for begin in NOTICE_BEGINS)}
    for file in TEXTS.glob("*.txt"):
        text = file.read_text("utf-8")
        if len(text) < SHORT:
            titles = ["", *(article + name + "\n" for license, name in names if license == file.stem for article in ("", "The "))]
            found |= {(file.stem, title + terms) for title in titles for terms in (text, re.sub(r"(?m)^\s*\d\.\s", "", text))}
        else:
            found |= {(file.stem, edition) for edition in _editions(text)}
    return sorted(found | {(license, f"SPDX-License-Identifier: {license}") for license, _ in found})


def canonical(text: Column) -> Column:
    """Lower case, one spelling, no copyright holders, and letters and digits in words set apart by one blank."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT, "\n")
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), HOLDER_NAMES, "$1 $2")


def known_licenses(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Digest and licence of every known text: one row for each, whatever the corpus."""
    texts = spark.createDataFrame(known_texts() if known is None else known, "license string, text string")
    return texts.select(F.md5(canonical(F.col("text"))).alias("digest"), "license").dropDuplicates(["digest"])


def scan(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for every row of ``docs``: id, digest, license and notices.

    ``license`` is the licence that the whole text is, or NULL; ``notices``
    has the licences that single lines or paragraphs of it stand for, sorted,
    each once. A
    NULL text is scanned as an empty one, which is no licence. Rows with the
    same id each get their own result.
    """
    known = F.broadcast(known_licenses(docs.sparkSession) if known is None else known)
    text = text_of(text_column)
    # Only what speaks of a licence can be a notice; most texts and lines end here, before any digest.
    paragraphs = F.filter(F.split(text, PARAGRAPH_BREAK), lambda part: part.contains("\n"))
    notices = F.filter(F.concat(F.split(text, "\n"), paragraphs), lambda part: F.lower(part).rlike(SPEAKS_OF_LICENSE))
    notices = F.when(F.lower(text).rlike(SPEAKS_OF_LICENSE), notices)
    # Rows are numbered before their lines are told apart.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.md5(canonical(text)).alias("digest"),
                       F.transform(notices, lambda line: F.md5(canonical(line))).alias("lines"))
    rows = rows.select("row", "id", "digest", F.explode_outer("lines").alias("line"))
    lines = known.select(F.col("digest").alias("line"), F.col("license").alias("notice"))
    found = rows.join(lines, "line", "left").groupBy("row", "id", "digest").agg(F.array_sort(F.collect_set("notice")).alias("notices"))
    return found.join(known, "digest", "left").select("id", "digest", "license", "notices")
