"""Extract identifiers from text, with their offsets and context, using only DataFrame operations.

Four kinds are recognised by pattern. Any other possible identifier is a *candidate*. The regexes limit backtracking,
so even a megabyte of letters or digits is matched in linear time without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from passerby.llm.frames import let_bind

CONTEXT_CHARS = 48


@dataclass(frozen=True)
class IdentifierPattern:
    """A regex whose leftmost, non-overlapping matches are validated by ``passes``. ``sign`` is a prefilter regex."""

    pattern: str
    sign: str
    passes: Callable[[Column], Column] = lambda found: lit(True)


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _has_valid_octets(found: Column) -> Column:
    return found.rlike(
        r"^(?:(?>0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]))\.?){4}\z"
    )


def _passes_luhn(found: Column) -> Column:
    """Validate the Luhn checksum, replacing every second digit from the right with the digit sum of its double."""
    weighted_digits = transform(
        split(reverse(_extract_digits(found)), ""),
        lambda digit, index: when(
            index % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit.cast("int"))
        % 10
        == 0
    )


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
IDENTIFIER_PATTERNS = {
    "email": IdentifierPattern(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": IdentifierPattern(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _has_valid_octets
    ),
    # A complete run of 12 to 19 digits, optionally separated by single spaces or hyphens.
    "card": IdentifierPattern(
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
        "[0-9]",
        _passes_luhn,
    ),
    "phone": IdentifierPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+",
        lambda found: length(_extract_digits(found)).between(9, 15),
    ),
}

# Candidates are digit groups, or tokens (inner punctuation allowed) containing a digit, "@", "[at]" or "(at)".
_AT_SIGN_PATTERN = r"(?:@|\[at\]|\(at\))"
_TOKEN_CHAR = r"[\p{L}0-9_.:%+/-]"
_CANDIDATE_PATTERN = IdentifierPattern(
    rf"(?<!{_TOKEN_CHAR})(?:[+(]{{0,2}}+[0-9]++(?:[ ().-]{{1,2}}+[0-9]++)++(?![\p{{L}}@_])"
    rf"|(?=[\p{{L}}_.:%+/-]*+(?:[0-9]|{_AT_SIGN_PATTERN}))(?:[_.:%+/-]*+(?:[\p{{L}}0-9]++|{_AT_SIGN_PATTERN}))++)",
    r"[0-9@]|at[\])]",
    lambda found: length(regexp_replace(found, r"[^\p{L}0-9]", "")) >= 6,
)


def extract_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per identifier or candidate. Document ids must be unique.

    ``start`` and ``end`` (exclusive) are code point offsets. ``kind`` is null for candidates, which never overlap a
    recognised identifier; identifiers of different kinds may overlap each other. ``found`` is the matched text, and
    ``before`` and ``after`` hold the surrounding context.
    """
    text = col("text")
    matches = concat(
        *(
            _find_matches(text, kind, spec)
            for kind, spec in [*IDENTIFIER_PATTERNS.items(), (None, _CANDIDATE_PATTERN)]
        )
    )
    matches_df = documents.select("doc_id", inline(matches)).repartition("doc_id")

    cumulative_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans_df = matches_df.withColumn(
        "end", F.sum("advance").over(cumulative_window)
    ).filter("found IS NOT NULL")
    spans_df = spans_df.withColumn("start", col("end") - length("found"))

    # This ordering puts each candidate after every recognised identifier that starts before the candidate ends.
    overlap_window = Window.partitionBy("doc_id").orderBy(
        expr("if(kind IS NULL, end - 1, start)")
    )
    coverage_df = spans_df.withColumn(
        "covered_to", expr("max(if(kind IS NULL, 0, end))").over(overlap_window)
    )
    mentions_df = coverage_df.filter("kind IS NOT NULL OR covered_to <= start")
    return mentions_df.select(
        "doc_id", "kind", "start", "end", "found", "before", "after"
    )


def _find_matches(text: Column, kind: str | None, spec: IdentifierPattern) -> Column:
    """Return each match with its ``advance`` from the previous match's end. ``found`` is null if validation fails."""

    def build_match_struct(gaps: Column, found: Column, index: Column) -> Column:
        return struct(
            lit(kind).cast("string").alias("kind"),
            index.alias("place"),
            (length(gaps[index]) + length(found)).alias("advance"),
            when(spec.passes(found), found).alias("found"),
            right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, spec.pattern))
        return let_bind(
            gaps,
            lambda bound_gaps: transform(
                matches,
                lambda found, index: build_match_struct(bound_gaps, found, index),
            ),
        )

    matches = when(
        text.rlike(spec.sign), regexp_extract_all(text, lit(spec.pattern), 0)
    )
    return let_bind(coalesce(matches, array()), annotate_matches)
