"""Licence detection by canonical text digest, using only DataFrame operations.

Two copies of a licence may differ in case, punctuation, layout, copyright statements and a few spellings without
differing in meaning. Once those are normalised, detection is an equi-join on the digest. A copy with any other
change of wording, even a single word, intentionally does not match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    trim,
    when,
)

from passerby.llm.frames import let_bind, deduplicate_documents
from passerby.operators.joins import join_lookup

# Variants that licence texts use interchangeably, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# Words that follow "copyright" in the body of a licence, where it does not start a copyright statement.
_NON_HOLDER_WORDS = (
    "notices?|holders?|owners?|laws?|licen[cs]es?|interests?|disclaimers?|statements?|permission|protection|treaty"
    "|doctrines|claims?|and|or|for|in|is|of|on|to|that|the (?:software|library)"
)
# Abbreviations whose full stop does not end a statement, and the opening phrases of licences and notices.
_ABBREVIATIONS = r"\p{L}|inc|ltd|co|corp|jr|dr|st"
_LICENCE_OPENINGS = (
    "all rights reserved|permission (?:is|to)|redistribution and use|everyone is permitted|spdx"
    "|(?:licen[cs]ed|released|distributed|available) under|this (?:work|file|code|software|project|program|text) is"
)
# A copyright statement has a symbol, a year or a placeholder, or starts its line. The list item "(c) ..." is excluded.
_COPYRIGHT_PREFIX = (
    r"\bcopyright[\s:]*+(?=\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*+(?=\d{4}|copyright)"
    rf"|^[^\p{{L}}\p{{N}}]*+copyright:?\s++(?!(?:{_NON_HOLDER_WORDS})\b)(?=\p{{L}})"
)
# Holder names run to the end of the sentence or line. Longer runs are indistinguishable from body text and are kept.
_COPYRIGHT_HOLDERS = rf".{{0,160}}?(?:(?<!\b(?:{_ABBREVIATIONS}))\.(?=\s)|$|(?=\b(?:{_LICENCE_OPENINGS})\b))"
_COPYRIGHT_STATEMENT = f"(?:{_COPYRIGHT_PREFIX})(?:{_COPYRIGHT_HOLDERS})?"
_RIGHTS_RESERVED = "all rights reserved"


def canonicalize_text(text: Column) -> Column:
    """Reduce a text to lower-case words in canonical spelling, with copyright statements removed."""
    return let_bind(_normalize_lines(text), _join_lines)


def licence_digests(texts: DataFrame) -> DataFrame:
    """Hash a catalogue of ``licence`` and ``text`` into one row per ``digest``, keeping the name that sorts first."""
    canonical = texts.select(
        "licence", explode(array(canonicalize_text(col("text")))).alias("canonical")
    )
    valid = canonical.filter("licence IS NOT NULL AND canonical <> ''")
    return valid.groupBy(_digest(col("canonical")).alias("digest")).agg(
        F.min("licence").alias("licence")
    )


def scan_licences(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """Match each document's full text, paragraphs and lines against the output of ``licence_digests``.

    Returns one row per ``doc_id`` with the ``canonical_sha256`` of the full text, the ``licence`` it matches, if any,
    and the sorted list of all ``licences`` matched by the full text or any part of it. Null text is treated as empty
    and matches nothing. Duplicate ids are resolved to the row with the greatest text, rows with a null id are dropped,
    other columns are ignored, and empty input returns no rows. Texts and lines are never truncated before hashing.
    """
    parts = posexplode(let_bind(_normalize_lines(col("text")), _part_digests)).alias(
        "part", "digest"
    )
    hashed = deduplicate_documents(documents).select("doc_id", parts)
    matched = join_lookup(
        hashed, digests.select("digest", "licence"), ["digest"], "left", ["doc_id"]
    )
    return (
        matched.filter("part = 0 OR licence IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            expr("max(digest) FILTER (WHERE part = 0) AS canonical_sha256"),
            expr("max(licence) FILTER (WHERE part = 0) AS licence"),
            expr("sort_array(collect_set(licence)) AS licences"),
        )
    )


def _normalize_lines(text: Column) -> Column:
    """Split a text into lines of lower-case, single-spaced words, with copyright statements removed."""

    def normalize_line(line: Column) -> Column:
        has_copyright_marker = (
            line.contains("copyright") | line.contains("©") | line.contains("(c)")
        )
        stripped = when(
            has_copyright_marker, regexp_replace(line, _COPYRIGHT_STATEMENT, " ")
        ).otherwise(line)
        expanded = replace(stripped, lit("&"), lit(" and "))
        # The pattern skips single spaces, which are already correct, to avoid one replacement per word.
        return trim(
            regexp_replace(expanded, r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]++|(?<! ))", " ")
        )

    return transform(split(lower(coalesce(text, lit(""))), r"\R"), normalize_line)


def _join_lines(lines: Column) -> Column:
    """Join lines into one text, dropping "all rights reserved" as copyright boilerplate unless nothing else remains."""

    def strip_rights_reserved(text: Column) -> Column:
        stripped = trim(regexp_replace(text, f"(?:^| ){_RIGHTS_RESERVED}(?= |$)", ""))
        return when(
            text.contains(_RIGHTS_RESERVED) & (stripped != ""), stripped
        ).otherwise(text)

    return _normalize_spelling(
        let_bind(array_join(array_remove(lines, ""), " "), strip_rights_reserved)
    )


def _part_digests(lines: Column) -> Column:
    """Return the digest of the full text, followed by the digests of its paragraphs and lines."""
    paragraphs = transform(
        split(array_join(lines, " "), "  "), lambda paragraph: trim(paragraph)
    )
    parts = concat(
        when(array_contains(lines, ""), paragraphs).otherwise(array()), lines
    )
    digests = transform(
        array_remove(parts, ""), lambda part: _digest(_normalize_spelling(part))
    )
    return concat(array(_digest(_join_lines(lines))), digests)


def _normalize_spelling(words: Column) -> Column:
    def replace_variants(padded: Column) -> Column:
        rules = [
            (f" {variant}(?= )", f" {canonical}")
            for variant, canonical in EQUIVALENT_SPELLINGS.items()
        ]
        normalized = reduce(
            lambda text, rule: regexp_replace(text, *rule), rules, padded
        )
        return trim(
            when(
                padded.rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)}) "), normalized
            ).otherwise(padded)
        )

    return let_bind(concat(lit(" "), words, lit(" ")), replace_variants)


def _digest(canonical: Column) -> Column:
    return sha2(canonical, 256)
