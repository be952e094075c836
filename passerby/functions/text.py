"""Normalise manually entered and inconsistently cased text in the feeds and site sheets."""

import itertools
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from passerby.functions.sql import text, string_literals
from passerby.vocabulary import ALL

# Accepted spellings of boolean values in the site sheets.
TRUE_VALUES = ("true", "1", "1.0", "yes", "y", "active")
FALSE_VALUES = ("false", "0", "0.0", "no", "n", "inactive")


def title_case(column: str, common_values: Iterable[str] = (ALL,)) -> Column:
    """Convert to title case, treating any non-letter as a word boundary: ``CAR_CITY`` becomes ``Car_City``.

    ``initcap`` only splits on spaces, so a temporary space is inserted after each non-letter. As a fast
    path, the upper- and title-case spellings of ``common_values`` are resolved with a map lookup.
    """
    spellings = {
        spelling: title
        for title in common_values
        for spelling in (title.upper(), title)
    }
    lookup = f"try_element_at(map({string_literals(itertools.chain(*spellings.items()))}), {column})"
    spaced = rf"regexp_replace({column}, r'(\P{{L}})', '$1 ')"
    return expr(
        rf"coalesce({lookup}, regexp_replace(initcap({spaced}), r'(\P{{L}}) ', '$1'))"
    )


def all_modalities_flag(movement: str, visitation: str) -> Column:
    """Return 1 if both modalities are ``All`` (case-insensitive), otherwise 0.

    Case variants are enumerated instead of case-folding the columns, so a filter on the flag is pushed
    down to the Parquet scan.
    """
    spellings = string_literals(
        map("".join, itertools.product(*zip(ALL.upper(), ALL.lower())))
    )
    predicates = (
        f"{column} IS NOT NULL AND {column} IN ({spellings})"
        for column in (movement, visitation)
    )
    return expr(f"CAST({' AND '.join(predicates)} AS INT)")


def normalize_site_id(column: str) -> Column:
    """Normalise a site id to an integer string (``' 041.0'`` becomes ``'41'``), or null if it is not a whole number."""
    digits = rf"regexp_extract({column}, r'^ *0*([0-9]+)', 1)"
    return expr(
        rf"CASE WHEN {column} RLIKE r'^ *[0-9]{{1,18}}(\.0+)? *\z' THEN {digits} END"
    )


def extract_site_code(column: str) -> Column:
    """Extract the leading site code from a display name such as ``41337 - Arcade``."""
    return expr(f"trim(substring({column}, 1, 5))")


def parse_boolean_flag(column: str) -> Column:
    """Parse free text as 1, 0 or null, ignoring case and surrounding whitespace."""

    def matches_any(words: Iterable[str]) -> str:
        return rf"{column} RLIKE r'(?i)^[\s\p{{Z}}]*({'|'.join(map(re.escape, words))})[\s\p{{Z}}]*\z'"

    return expr(
        f"CASE WHEN {matches_any(TRUE_VALUES)} THEN 1 WHEN {matches_any(FALSE_VALUES)} THEN 0 END"
    )


def map_labels(column: str, labels: Mapping[str, str]) -> Column:
    """Map values to their labels, leaving unmapped values unchanged."""
    when_clauses = " ".join(
        f"WHEN {text(value)} THEN {text(label)}" for value, label in labels.items()
    )
    return expr(f"CASE {column} {when_clauses} ELSE {column} END")


def movement_group(movement: str) -> Column:
    """Map a footfall movement modality to the coarser groups used by the other two feeds."""
    return expr(
        f"IF({movement} IN ('{ALL}', 'Pedestrians'), {movement}, 'Non_Pedestrians')"
    )


def site_label(site_id: str, name: str) -> Column:
    """Format a site's display label, such as ``41337 - Arcade``."""
    return expr(f"concat({site_id}, ' - ', coalesce({name}, ''))")
