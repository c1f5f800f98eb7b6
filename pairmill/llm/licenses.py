"""Recognise licences by the digest of a text's canonical form, in built-in SQL functions only.

Following the SPDX matching guidelines, the canonical form ignores case, punctuation, white space, list bullets,
copyright statements, the usual headings and the differences between equivalent spellings. Any other change makes it
a different text, also one on the line of a copyright statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

from pairmill.llm.documents import text_or_empty
from pairmill.operators.barrier import with_pushdown_barrier
from pairmill.operators.skew import lookup_join

# Spellings and word stems, each with the one that stands for it.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Words that state terms or begin a licence. No holder's name has them, so they end a copyright statement.
TERMS_WORDS = (
    "all any are be by can cannot commercial distributed do everyone except forbidden if is laws? licen[cs]\\w* may "
    "must no non not notices? only permission prohibited redistribution released shall spdx this unless use[ds]? void"
).split()
# What the headings of the short licences are made of.
HEADING_WORDS = "the mit expat isc bsd zlib new modified revised simplified zero two three clause license [0-4]".split()

_LETTER = r"[\p{L}\p{N}]"
# A full stop ends a name, except inside an address, after an initial, or before a comma.
_NAME_WORD = rf"(?!(?:{'|'.join(TERMS_WORDS)})\b)(?:\p{{L}}\.|{_LETTER}++(?:[.@]{_LETTER}++)*+(?:\.(?=,))?)"
_GAP = r"[^\p{L}\p{N}\n.;]*+"
_HOLDER = rf"(?:{_GAP}{_NAME_WORD}){{1,40}}+(?:\.?\h*<[^\s<>]*>)?"
# The word or sign for copyright, with a sign, a year or a placeholder; "(c) You must" is none.
_MARKED_COPYRIGHT = r"(?:portions )?(?:copyright:?\h*(?=\(c\)|©|\d{4}|[<\[{])|\(c\)\h*(?=\d{4}|copyright)|©)"
# The bare word only counts at the start of a line near the top; in the body it belongs to the licence.
_BARE_COPYRIGHT = r"copyright(?<=^[^\p{L}\p{N}\n]{0,8}copyright)(?<=\A[\s\S]{0,120})\h"
_COPYRIGHT_STATEMENT = rf"(?md)(?:{_MARKED_COPYRIGHT}|{_BARE_COPYRIGHT})(?:{_GAP}(?:\d++|c\b|by\b))*+(?:{_HOLDER}|(?<=[\dc©]))"
_OTHER_LINE_END = r"\r\n?|[\x85  ]"
_BULLET = r"(?md)^[^\p{L}\p{N}\n(]*+\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h)"
_HEADING = (
    rf"^(?:(?:{'|'.join(HEADING_WORDS)}){{2,12}})?(?:allrightsreserved(?=.)){{0,12}}"
)


def _alphanumeric_lines(text: Column) -> Column:
    for spelling, standard in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(spelling), lit(standard))
    return array_remove(split(regexp_replace(text, r"[^\p{L}\p{N}\n]+", ""), "\n"), "")


def _with_canonical_forms(texts: DataFrame, key: str) -> DataFrame:
    """``key``, the canonical ``lines`` that are not empty, and the ``wholes``: first the canonical form of it all.

    How far a copyright statement or a bullet reaches depends on the line breaks. So a text that speaks of
    copyright has a second whole in which they remain, and which is the same however it is wrapped.
    """
    text = col("lowered")
    lowered = with_pushdown_barrier(
        texts.select(key, "text"), lowered=lower(text_or_empty())
    )
    unified = regexp_replace(text, _OTHER_LINE_END, "\n")
    mentions = text.contains("copyright")
    stripped = when(
        mentions | text.contains("(c)") | text.contains("©"),
        regexp_replace(unified, _COPYRIGHT_STATEMENT, ""),
    )
    lines = _alphanumeric_lines(
        regexp_replace(stripped.otherwise(unified), _BULLET, "")
    )
    canonical = regexp_replace(array_join("lines", ""), _HEADING, "")
    as_written = when(mentions, array_join(_alphanumeric_lines(text), ""))
    formed = with_pushdown_barrier(
        with_pushdown_barrier(lowered, lines=lines), wholes=array(canonical, as_written)
    )
    return formed.select(key, "lines", "wholes")


def _digest(canonical: Column) -> Column:
    return unhex(sha2(canonical, 256)).alias("digest")


def catalog_digests(catalog: DataFrame) -> DataFrame:
    """``digest, license`` for a ``catalog (license, text)``. Of licences with one text, the first counts."""
    canonical = _with_canonical_forms(catalog, "license").select(
        "license", explode("wholes").alias("canonical")
    )
    named = canonical.where("license IS NOT NULL AND canonical != ''")
    return named.groupBy(_digest(col("canonical"))).agg(
        F.min("license").alias("license")
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``doc_id, text_digest, license, notices``: which licence each document is, and which it mentions.

    ``license`` is the one whose canonical form equals that of the entire text, or null. ``notices`` lists, by name,
    those that equal one whole line. The known digests are broadcast if they are small enough, and only digests
    are ever shuffled. A null text is empty and matches nothing; a long one costs linear time. Rows with the same id
    and the same canonical text give one row, also if the id is null. Other columns are ignored, and an empty table
    gives no rows.
    """
    digests = transform(concat("wholes", "lines"), _digest)
    units = with_pushdown_barrier(
        _with_canonical_forms(docs, "doc_id"), digests=digests
    ).select(
        "doc_id",
        col("digests")[0].alias("text_digest"),
        posexplode("digests").alias("place", "digest"),
    )
    matched = lookup_join(
        units,
        catalog_digests(catalog),
        ["digest"],
        "left",
        spread_by=["doc_id", "place"],
    )
    is_line = col("place") > 1
    found = (
        matched.where("place = 0 OR license IS NOT NULL")
        .groupBy("doc_id", "text_digest")
        .agg(
            F.min(when(~is_line, col("license"))).alias("license"),
            sort_array(collect_set(when(is_line, col("license")))).alias("notices"),
        )
    )
    return found.withColumn("text_digest", lower(F.hex("text_digest")))
