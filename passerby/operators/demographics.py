"""Clean the demographics feed and unpivot its percentage columns."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number

from passerby.functions.dates import year_month_key, month_start
from passerby.functions.sql import quoted, row_sum, stack_rows, text, nan_to_null_exprs
from passerby.functions.text import extract_site_code, title_case
from passerby.sources.feeds import (
    AGE_COLUMNS,
    AGE_TOTALS,
    PROFILE_BASE_COLUMNS,
    LayoutError,
)
from passerby.sources.tables import require_columns
from passerby.vocabulary import (
    AGE_BRACKETS,
    BREAKDOWNS,
    CLASS_SEGMENTS,
    GENDERS,
    MOVEMENT_GROUPS,
    ZERO_PROFILE,
    age_column,
)

# Deduplication key. Radius is excluded because additional radii repeat the same percentages.
PROFILE_KEY = ("source_file", "code", "year_month", "hour", "movement_modality")
PROFILE_ID_COLUMNS = ("code", "year_month", "hour", "radius", "movement_modality")
HAS_ALL_PROFILE_IDS = " AND ".join(f"{name} IS NOT NULL" for name in PROFILE_ID_COLUMNS)


class AgeSlice(NamedTuple):
    """One of the 14 combinations of age bracket and gender."""

    bracket: str
    sort: int
    gender: str

    @property
    def column(self) -> str:
        """The name of this slice's column in the output of ``aggregate_age_bands``."""
        return f"age_{self.sort}_{self.gender.lower()}"


AGE_SLICES = tuple(
    AgeSlice(bracket, sort, gender)
    for sort, bracket in enumerate(AGE_BRACKETS)
    for gender in GENDERS
)


def get_percentage_columns(columns: Iterable[str]) -> list[str]:
    """Return the percentage columns of a raw or clean table, including unknown ones and excluding totals."""
    excluded = {"row_no", *PROFILE_BASE_COLUMNS, *PROFILE_KEY, *AGE_TOTALS}
    return [name for name in columns if name not in excluded]


def get_class_columns(columns: Iterable[str]) -> dict[str, str]:
    """Map each class column in ``columns`` to its breakdown."""
    return {
        name: breakdown
        for name in columns
        for prefix, breakdown in BREAKDOWNS.items()
        if name.startswith(prefix)
    }


def is_empty_profile(columns: Iterable[str]) -> str:
    """Return a SQL predicate for rows whose panel was too small: the male columns, total included, sum to about zero."""
    return f"({row_sum(name for name in columns if re.fullmatch(age_column('.*', 'm'), name))} < {ZERO_PROFILE}D)"


def with_profile_key(raw: DataFrame) -> DataFrame:
    """Add the site code, month and title-cased movement modality in the format used by the other feeds."""
    return raw.withColumns(
        {
            "code": extract_site_code("display_name"),
            "year_month": year_month_key("year", "month"),
            "movement_modality": title_case("movement_modality", MOVEMENT_GROUPS),
        }
    )


def filter_measured_profiles(raw: DataFrame) -> DataFrame:
    """Drop empty profiles and add the key columns. The result still has one row per radius."""
    return with_profile_key(raw.filter(f"NOT {is_empty_profile(raw.columns)}"))


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Keep one row per profile key, preferring the smallest radius and then the first row loaded.

    Duplicates would double-count the audience. Never apply this to footfall, whose radius rings are additive.
    Spark keeps only each task's top-ranked row per key before the shuffle.
    """
    dedup_window = Window.partitionBy(*PROFILE_KEY).orderBy(
        asc_nulls_last("radius"), "row_no"
    )
    return (
        profiles.withColumn("_rank", row_number().over(dedup_window))
        .filter("_rank = 1")
        .drop("_rank", "row_no")
    )


def clean_demographics(raw: DataFrame) -> DataFrame:
    """Return one row of percentages per file, site, month, hour and movement, without the redundant totals."""
    percentages = nan_to_null_exprs(
        dict.fromkeys(get_percentage_columns(raw.columns), "double")
    )
    return deduplicate_profiles(
        filter_measured_profiles(raw).selectExpr(
            *PROFILE_ID_COLUMNS, *percentages, "source_file", "row_no"
        )
    )


def find_unknown_age_bands(columns: Iterable[str]) -> list[str]:
    """Return the male and female age columns that are not mapped to any bracket."""
    band_columns = {
        name
        for name in get_percentage_columns(columns)
        if re.fullmatch(age_column(".*", "[mf]"), name)
    }
    return sorted(band_columns - set(AGE_COLUMNS))


def check_age_bands(columns: Sequence[str]) -> None:
    """Raise a ``LayoutError`` if an age band is missing or unknown."""
    require_columns("The profile table", columns, AGE_COLUMNS)
    if unknown := find_unknown_age_bands(columns):
        raise LayoutError(f"No age bracket holds the columns {', '.join(unknown)}.")


def aggregate_age_bands(profiles: DataFrame) -> DataFrame:
    """Sum each profile's 68 age columns into one column per ``AgeSlice``."""
    check_age_bands(profiles.columns)
    sum_exprs = (
        f"{row_sum(age_column(band, age_slice.gender) for band in AGE_BRACKETS[age_slice.bracket])} AS {age_slice.column}"
        for age_slice in AGE_SLICES
    )
    lineage_columns = (
        name for name in ("source_file", "row_no") if name in profiles.columns
    )
    return profiles.selectExpr(*PROFILE_ID_COLUMNS, *sum_exprs, *lineage_columns)


def age_profiles(raw: DataFrame) -> DataFrame:
    """Return clean profiles by age slice, aggregating before deduplication to shuffle 14 columns instead of 68."""
    return deduplicate_profiles(aggregate_age_bands(filter_measured_profiles(raw)))


def age_long(profiles: DataFrame) -> DataFrame:
    """Unpivot each aggregated profile into 14 rows, one per age bracket and gender, dropping those with a null ID."""
    slices = stack_rows(
        ("age_bracket", "age_sort", "gender", "gender_label", "reach_pct"),
        (
            (
                text(age_slice.bracket),
                age_slice.sort,
                text(age_slice.gender),
                text(GENDERS[age_slice.gender]),
                age_slice.column,
            )
            for age_slice in AGE_SLICES
        ),
    )
    return profiles.filter(HAS_ALL_PROFILE_IDS).select(
        *PROFILE_ID_COLUMNS, slices, "source_file"
    )


def pivot_ages(age_rows: DataFrame) -> DataFrame:
    """Pivot ``age_long`` rows back to wide format. Null slices count as zero; all-null profiles are dropped."""
    predicates = {
        age_slice.column: f"age_bracket = {text(age_slice.bracket)} AND gender = '{age_slice.gender}'"
        for age_slice in AGE_SLICES
    }
    sum_exprs = (
        expr(f"sum(IF({predicate}, reach_pct, 0D)) AS {column}")
        for column, predicate in predicates.items()
    )
    return (
        age_rows.filter("reach_pct IS NOT NULL")
        .groupBy(*PROFILE_ID_COLUMNS, "source_file")
        .agg(*sum_exprs)
    )


def class_long(profiles: DataFrame) -> DataFrame:
    """Return one labelled row per clean profile and non-null class column. Unknown columns are labelled by name."""
    segments = stack_rows(
        ("breakdown", "segment_column", "segment", "reach_pct"),
        (
            (
                text(breakdown),
                text(name),
                text(CLASS_SEGMENTS.get(name, name)),
                quoted(name),
            )
            for name, breakdown in get_class_columns(profiles.columns).items()
        ),
    )
    return (
        profiles.withColumn("month_start", month_start("year_month"))
        .select(
            "code",
            "year_month",
            "month_start",
            "hour",
            "radius",
            "movement_modality",
            segments,
            "source_file",
        )
        .filter("reach_pct IS NOT NULL")
    )
