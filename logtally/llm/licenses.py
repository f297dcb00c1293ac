"""Licence texts and notices, recognised by the digest of their canonical form.

Case, punctuation, line breaks, copyright lines and equivalent spellings do not
tell licences apart, so they are normalised away. What is left of an entire
text is hashed and joined to the digests of known licences. A document's lines
are texts of their own too, which finds notices that stand on a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.license_texts import FULL_DIGESTS, FULL_TEXTS, NAMES
from logtally.sources.readers import load_table

# A notice names a year or has a sign or placeholder after "copyright", or begins
# a paragraph. Other lines that begin so are wrapped sentences of the licence.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:copyright[^\p{L}\p{N}\n]*(?:\(c\)|©|[<\[{]|\d{4})|all rights reserved)[^\n]*$"
    r"|(?:\A|(?<=\n[ \t\r]{0,9}\n))[^\p{L}\p{N}\n\"“]*copyright\b(?![\"”])[^\n]*$"
)
# The number of a list item, which follows the end of a sentence or a colon; some texts have bullets instead.
LIST_NUMBER = r"\b\d{1,2}[.)](?=\s)(?<=[.;:][^\p{L}\p{N}]{1,999}\d{1,2}[.)])"
# Equivalent spellings in canonical form, each replaced by the second.
SPELLINGS = [
    (" all rights reserved ", " "),
    (" licence ", " license "),
    (" licenced ", " licensed "),
    (" released under ", " licensed under "),
    (" distributed under ", " licensed under "),
    (" available under ", " licensed under "),
    (" under terms of ", " under "),
    (" under the terms of ", " under "),
    (" this work is licensed ", " licensed "),
    (" this software is licensed ", " licensed "),
    (" this file is licensed ", " licensed "),
    (" creative commons attribution ", " cc by "),
    (" noncommercial ", " nc "),
    (" sharealike ", " sa "),
    (" gnu gpl ", " gnu general public license "),
    (" merchantibility ", " merchantability "),
    (" version ", " "),
    (" v2 ", " 2 "),
    (" v3 ", " 3 "),
    (" copyright owner ", " copyright holder "),
]
# Who holds the rights, which differs between copies of a licence, and postal
# addresses that the same text gave over the years.
HOLDERS = [
    (r" neither the names? of [^\n]{1,200}? nor the names of (?:its|their|other) contributors ", " neither the name of the copyright holder nor the names of its contributors "),
    (r" software is provided by [^\n]{1,200}? as is ", " software is provided by the copyright holders and contributors as is "),
    (r" in no event shall [^\n]{1,200}? be liable ", " in no event shall the copyright holders be liable "),
    (r" (?:59 temple place suite 330 boston ma 02111 1307|675 mass ave cambridge ma 02139) ", " 51 franklin street fifth floor boston ma 02110 1301 "),
]


def plain_words(text: Column) -> Column:
    """Words in lower case between single spaces, without copyright lines and list numbers; lines stay apart."""
    lines = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), LIST_NUMBER, "")
    words = F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " ")
    return F.concat(F.lit(" "), F.regexp_replace(words, r" *\n[ \n]*", " \n "), F.lit(" "))


def canonical(words: Column) -> Column:
    """``plain_words`` in standard spelling."""
    for spelling, standard in SPELLINGS:
        words = F.replace(words, F.lit(spelling), F.lit(standard))
    return words


def one_line(words: Column) -> Column:
    """The canonical form of ``plain_words`` without line breaks, which may stand inside a spelling, and without names of holders."""
    words = canonical(F.replace(words, F.lit(" \n "), F.lit(" ")))
    for holder, standard in HOLDERS:
        words = F.regexp_replace(words, holder, standard)
    return F.trim(words)


def known_digests(spark: SparkSession) -> DataFrame:
    """``digest``, ``license`` and whether it is the licence itself or a notice; some dozen rows."""
    rows = [(name, text, True) for name, text in FULL_TEXTS] + [(name, f"Licensed under {text}", False) for name, text in NAMES]
    known = spark.createDataFrame(rows, "license string, text string, full boolean")
    digests = known.select("license", "full", F.sha2(one_line(plain_words(F.col("text"))), 256).alias("digest"))
    long = spark.createDataFrame([(name, True, digest) for name, digest in FULL_DIGESTS], "license string, full boolean, digest string")
    return digests.union(long).dropDuplicates(["digest"])


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``whole`` and ``licenses`` for every row of ``docs`` (doc_id, text).

    ``whole`` is the licence that the entire text is, or says to be under, if
    any; ``licenses`` are all that the text or one of its lines is or names,
    sorted. A null or empty text has none. Repeated rows each give a row.
    """
    text = plain_words(F.coalesce("text", F.lit("")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("words"))
    lines = F.transform(F.split(canonical(F.col("words")), "\n"), lambda x: F.trim(x))
    pieces = rows.select(
        "row",
        "doc_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(True).alias("entire"), F.sha2(one_line(F.col("words")), 256).alias("digest"))),
                F.transform(
                    F.filter(lines, lambda x: x != ""), lambda x: F.struct(F.lit(False).alias("entire"), F.sha2(x, 256).alias("digest"))
                ),
            )
        ).alias("piece"),
    ).select("row", "doc_id", "piece.entire", "piece.digest")
    # The known digests are a fixed list of this library.
    found = pieces.join(F.broadcast(known_digests(docs.sparkSession)), "digest", "left").where("entire OR license IS NOT NULL")
    return found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("entire"), F.col("license"))).alias("whole"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
    ).drop("row")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document is, or names on a line."""
    return find_licenses(load_table(spark, base_dir, "documents").select("doc_id", "text"))
