"""Find known licence texts by the digest of their canonical form.

Canonical means lower case, equivalent spellings made one, lines that state a
copyright removed, and everything but letters and digits reduced to single
spaces. Two licence texts that differ in no more than that have one digest, so
a hash join finds them. Every run of whole lines that opens like a known text and
has its length is looked up, however the lines are wrapped. This covers licence
files as well as licences and notices inside other documents.

Known are the short notices below and the full texts in ``licenses/``, without
titles of short licences and appendices on how to apply one, which copies fill in
or leave out.

Defined cases: NULL and empty texts match nothing. Known licences that share a
canonical form are all reported. A licence repeated in a text is reported once,
with its number of places.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same thing.
EQUIVALENT = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("merchantibility", "merchantability"),
    ("https", "http"),
)
# So many characters of a known text must agree before a run is worth a digest.
OPENING_CHARS = 24
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(copyright|\(c\)|©)[^\n]*(\d{4}|all rights reserved)[^\n]*$"

NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
        "USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
}


def full_texts() -> list[tuple[str, str]]:
    """Name and text of each file in ``licenses/``; what follows ``_`` in a file's name tells wordings apart."""
    files = sorted((resources.files("staffline.llm") / "licenses").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt").partition("_")[0], f.read_text("utf-8")) for f in files if f.name.endswith(".txt")]


def canonical_lines(text: Column) -> Column:
    """The text in canonical form, with single line breaks kept in place of spaces."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, "")), r"[^\p{L}\p{Nd}\n]+", " ")
    plain = F.trim(F.regexp_replace(plain, r" ?\n[ \n]*", "\n"), F.lit(" \n"))
    for spelling, one in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(one))
        if " " in spelling:
            plain = F.replace(plain, F.lit(spelling.replace(" ", "\n")), F.lit(one.replace(" ", "\n")))
    return plain


def one_line(canonical: Column) -> Column:
    return F.translate(canonical, "\n", " ")


def text_digest(canonical: Column) -> Column:
    return F.unhex(F.sha2(one_line(canonical), 256))


def known_licenses(spark: SparkSession, texts: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """``license, digest, opening, length`` for named licence texts, by default all notices and full texts."""
    texts = [*NOTICES.items(), *full_texts()] if texts is None else texts
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in texts]
    canonical = spark.range(1).select(F.inline(F.array(*rows))).select("license", canonical_lines(F.col("text")).alias("text"))
    opening = F.substring(one_line(F.col("text")), 1, OPENING_CHARS)
    return canonical.select("license", text_digest(F.col("text")).alias("digest"), opening.alias("opening"), F.length("text").alias("length"))


def _runs(opening: str, length: int) -> Column:
    """All runs of whole lines in ``canonical`` with this opening and length, overlapping ones too."""
    start = opening.replace(" ", "[ \n]")
    run = rf"(?s)(?<![^\n])(?=({start}.{{{length - len(opening)}}})(?![^\n]))"
    return F.when(F.contains("flat", F.lit(opening)), F.regexp_extract_all("canonical", F.lit(run), F.lit(1)))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, license, whole_text, places``: one row per document (``doc_id, text``) and licence in it.

    ``whole_text`` tells whether the licence is all there is in the text.
    """
    shapes = sorted({(r["opening"], r["length"]) for r in known.select("opening", "length").collect()})
    canonical = docs.select("doc_id", canonical_lines(F.col("text")).alias("canonical"))
    canonical = canonical.select("doc_id", "canonical", one_line(F.col("canonical")).alias("flat"))
    runs = F.flatten(F.array_compact(F.array(*(_runs(*shape) for shape in shapes))))
    places = canonical.select("doc_id", F.length("canonical").alias("all"), F.explode(runs).alias("run"))
    found = places.select("doc_id", (F.length("run") == F.col("all")).alias("whole"), text_digest(F.col("run")).alias("digest")).join(known, "digest")
    return found.groupBy("doc_id", "license").agg(F.bool_or("whole").alias("whole_text"), F.count(F.lit(1)).alias("places"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The known licences each document carries."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_licenses(spark))
